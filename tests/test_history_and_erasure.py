"""Customers' details over time, late deliveries, and erasure from every table."""

import datetime as dt
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from salescope.plans import erasure, history, prepare
from salescope.sources import snapshot
from tests.compare import same_rows


def delivery_date(file_name):
    found = re.fullmatch(r"ventas_(\d{8})_\d{6}\.csv", file_name)
    try:
        return dt.datetime.strptime(found[1], "%Y%m%d").date() if found else None
    except ValueError:
        return None


@pytest.fixture(scope="module")
def odd_lines(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "raw_extract.parquet"))
    return raw, prepare.typed_lines(raw).where("valid").orderBy("line_id").collect()


@pytest.mark.parametrize("lines_at_once", [7, 1_000_000])
def test_history_matches_a_walk_through_the_lines(spark, odd_lines, tmp_path, lines_at_once):
    raw, valid = odd_lines
    # all customers are taken for three, so that details change often and return
    busy = spark.createDataFrame([(r["customer_id"] % 3, r["line_id"], r["file_name"], *(r[c] if c in ("age", "gender") else None for c in history.DETAILS))
                                  for r in valid], "customer_id long, line_id long, file_name string, age short, gender short, "
                                 "total_spend decimal(12,2), purchase_count short, newsletter short, voucher short")
    busy = busy.withColumn("age", (F.col("age") / 40).cast("short"))
    expected = defaultdict(list)
    for r in sorted(busy.collect(), key=lambda r: r["line_id"]):
        mine, details = expected[r["customer_id"]], tuple(r[c] for c in history.DETAILS)
        if mine and mine[-1][0] == details:
            mine[-1][1] += 1
        else:
            mine.append([details, 1, delivery_date(r["file_name"])])
    got = history.versions(history.customer_runs(busy, lines_at_once)).collect()
    assert not same_rows(got, [(c, i + 1, *d, n, day) for c, mine in expected.items() for i, (d, n, day) in enumerate(mine)])
    assert max(r["version"] for r in got) > 5


def test_history_is_stored_and_complete(spark, data_root, odd_lines):
    folder = os.path.join(data_root, "odd")
    rows = history.customer_history(spark, folder).collect()
    assert sum(r["lines"] for r in rows) == len(odd_lines[1])
    by_key = {(r["customer_id"], r["version"]): r for r in rows}
    assert len(by_key) == len(rows)
    for (customer, version), r in by_key.items():
        following = by_key.get((customer, version + 1))
        assert r["current"] == (following is None) and r["valid_to"] == (following and following["valid_from"])
        assert not following or any(r[c] != following[c] for c in history.DETAILS)
    assert not same_rows(history.customer_history(spark, folder).collect(), rows)


def test_months_fill_up(spark, data_root, odd_lines):
    amounts = defaultdict(list)
    for r in odd_lines[1]:
        if delivery_date(r["file_name"]):
            amounts[f"{r['purchase_date']:%Y-%m}"].append((delivery_date(r["file_name"]), r["amount"]))
    got = history.month_completeness(spark, os.path.join(data_root, "odd")).collect()
    assert {(r["year_month"], r["delivered_on"]) for r in got} == {(m, d) for m, rows in amounts.items() for d, _ in rows}
    for r in got:
        rows = amounts[r["year_month"]]
        today, so_far = ([a for d, a in rows if keep(d)] for keep in (lambda d: d == r["delivered_on"], lambda d: d <= r["delivered_on"]))
        assert (r["purchases"], r["amount"], r["purchases_so_far"], r["amount_so_far"]) == (len(today), sum(today), len(so_far), sum(so_far))
        assert abs(r["complete_pct"] - float(100 * sum(so_far) / sum(a for _, a in rows))) <= 0.00501


def test_delivery_dates(spark):
    names = ["ventas_20210302_000001.csv", "ventas_20210231_000001.csv", "ventas_2021032_000001.csv", "x", "", None]
    got = spark.createDataFrame([(n,) for n in names], "file_name string").select(history.delivered_on()).collect()
    assert [r[0] for r in got] == [dt.date(2021, 3, 2)] + [None] * 5


def test_erasure_reaches_every_table(spark, tmp_path):
    # Made-up lines: the second file has its id last; customer 5 also has a line with too few and one with too many fields.
    first = "Id_cliente;Edad;Genero;Venta_total;N_Compras;FechaCompra;MontoCompra;MetodoPago;Tiempo;Navegador;Boletin;Vale"
    second = ";".join([*first.split(";")[1:], "Id_cliente"])
    texts = [("a", first), ("a", "5;30"), ("a", " 5.0 ;1;2;3;4;5;6;7;8;9;0;1;2;3\r"), ("a", "6;5"), ("a", ""), ("a", "x5;1"),
             ("b", second), ("b", "5;0;10;1;02.01.21;2.5;0;60;0;0;0;6"), ("b", "6;0;10;1;02.01.21;2.5;0;60;0;0;0;5"), ("c", "5;no header")]
    numbers = defaultdict(int)
    rows = []
    for i, (file, text) in enumerate(texts):
        numbers[file] += 1
        rows.append((i, file, numbers[file], text))
    people = lambda *ids: spark.createDataFrame([(i, "x") for i in ids], "customer_id long, other string")
    tables = {"raw_extract": spark.createDataFrame(rows, "line_id long, file_name string, line_no int, text string"),
              "shopper": people(5, 6), "shop_purchase": people(5, 5, 6, None), "staged_sale": people(6, 5, 5, 5, None)}
    when = [dt.datetime(2022, 1, day) for day in (3, 2, 4)]
    requests = spark.createDataFrame([(5, when[0]), (5, when[1]), (9, when[2])], "customer_id long, requested_at timestamp")
    root = str(tmp_path / "erased")
    snap = erasure.run_erasure(spark, tables, requests, root)
    assert snapshot.current_snapshot(spark, root) == snap
    receipt = sorted(tuple(r) for r in spark.read.parquet(f"{snap}/receipt").collect())
    assert receipt == [(5, 2, when[1], True, 2, 3, 3), (9, 1, when[2], False, 0, 0, 0)]
    kept = {name: spark.read.parquet(f"{snap}/{name}") for name in tables}
    assert {r["line_id"] for r in kept["raw_extract"].collect()} == {0, 3, 4, 5, 6, 7, 9}
    assert all(kept[name].columns == tables[name].columns for name in tables)
    assert [kept[name].count() for name in ("shopper", "shop_purchase", "staged_sale")] == [1, 2, 2]


def test_erasure_of_the_given_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = erasure.erase_from_all_tables(spark, folder).collect()
    requests = spark.read.parquet(f"{folder}/erasure_request.parquet").collect()
    assert sum(r["requests"] for r in rows) == len(requests) and len(rows) == len({r["customer_id"] for r in requests})
    assert not same_rows(erasure.erase_from_all_tables(spark, folder).collect(), rows)


def regexes(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("RLIKE")


@pytest.fixture(scope="module")
def few_valid(spark):
    raw = spark.range(3).selectExpr("id AS line_id", "cast(id AS string) AS file_name", "cast(id + 1 AS int) AS line_no", "'1;2' AS text")
    return prepare.typed_lines(raw).where("valid")


def test_history_parses_each_line_once(few_valid):
    # one for each money field and the date
    assert regexes(history.customer_runs(few_valid)) == 3


def test_months_read_the_delivery_date_once_for_each_file(few_valid):
    months = history.month_completeness_of(few_valid)
    assert regexes(months) == 3
    lines = months._jdf.queryExecution().optimizedPlan().toString().splitlines()
    dated = next(i for i, line in enumerate(lines) if "AS delivered_on" in line)
    assert sum("Aggregate" in line for line in lines[dated:]) == 1
