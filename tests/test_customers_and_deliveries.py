"""How customers buy over time, and deliveries merged into the star."""

import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescope.plans import customers, deliveries, load, prepare, reference_sql, sales
from salescope.schema import CUSTOMER_COLUMNS, PURCHASE_COLUMNS
from salescope.sources import snapshot
from tests.compare import duck, same_rows

SQL_CASES = {
    "channel_switching": customers.channel_switching,
    "cohort_retention": customers.cohort_retention,
    "customer_value_scores": customers.customer_value_scores,
    "sales_cube": sales.sales_cube,
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_query_matches_reference_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    got = SQL_CASES[name](spark, folder)
    expected = duck(folder).execute(reference_sql(name))
    assert [c.lower() for c in got.columns] == [d[0].lower() for d in expected.description]
    rows = got.collect()
    assert rows and not same_rows(rows, expected.fetchall())


HEADER = "Id_cliente;Edad;Genero;Venta_total;N_Compras;FechaCompra;MontoCompra;MetodoPago;Tiempo;Navegador;Boletin;Vale"
RAW = "line_id bigint, file_name string, line_no int, text string"
# Made-up deliveries: customer 1 repeats a line, customer 2 changes its age, customer 3 has an impossible date.
FIRST = [HEADER, "1;30;0;10;1;02.01.21;2.5;0;60;0;0;0", "1;30;0;10;1;02.01.21;2.5;0;60;0;0;0", "2;40;1;20;2;03.02.21;4;1;70;1;1;0", ""]
SECOND = [HEADER, "2;41;1;20;2;04.03.21;5.125;1;70;1;1;0", "3;50;0;30;3;31.02.21;6;2;80;2;0;1"]


def lines(spark, *files):
    rows = [(text, f"ventas_{i}.csv", number + 1) for i, file in enumerate(files) for number, text in enumerate(file)]
    return spark.createDataFrame([(100 + i, name, number, text) for i, (text, name, number) in enumerate(rows)], RAW)


def table(spark, snap, name):
    return spark.read.parquet(f"{snap}/{name}")


def test_every_delivered_line_is_accounted_for(spark, tmp_path):
    root = str(tmp_path / "star")
    snap = deliveries.run_extract_to_star(spark, lines(spark, FIRST, SECOND, [HEADER]), root)
    assert snapshot.current_snapshot(spark, root) == snap
    files = {r["file_name"]: tuple(r)[1:6] for r in table(spark, snap, "files").collect()}
    assert files == {"ventas_0.csv": (3, 0, 1, 2, Decimal("5.000")), "ventas_1.csv": (2, 1, 1, 0, Decimal("0.000")),
                     "ventas_2.csv": (0, 0, 0, 0, Decimal("0.000"))}
    assert [r["customer_id"] for r in table(spark, snap, "shopper").collect()] == [1]
    assert [tuple(r) for r in table(spark, snap, "monthly_sales").collect()] == [("2021-01", 2, Decimal("5.000"))]


def test_accounts_match_the_judged_lines(spark, data_root):
    folder = os.path.join(data_root, "odd")
    judged = prepare.quarantine_extract(spark, folder).collect()
    details = defaultdict(set)
    for r in judged:
        if r["valid"]:
            details[r["customer_id"]].add(tuple(r[c] for c in CUSTOMER_COLUMNS))
    want = Counter((r["file_name"], "invalid" if not r["valid"] else "loaded" if len(details[r["customer_id"]]) == 1 else "conflicting")
                   for r in judged)
    got = deliveries.extract_to_star(spark, folder).collect()
    assert {(r["file_name"], k): r[k] for r in got for k in ("invalid", "loaded", "conflicting") if r[k]} == dict(want)
    assert all(r["data_lines"] == r["invalid"] + r["loaded"] + r["conflicting"] for r in got)


def test_merging_twice_adds_nothing_twice(spark, tmp_path):
    root = str(tmp_path / "merged")
    shopper = spark.createDataFrame([(2, 40, 1, Decimal(20), 2, 1, 0), (9, 20, 0, Decimal(5), 1, 0, 0)],
                                    "customer_id long, age short, gender short, total_spend decimal(12,2), purchase_count short, newsletter short, voucher short")
    purchases = spark.createDataFrame([(7, 9)], "purchase_id long, customer_id long").select(
        "*", F.lit("2021-01-01").cast("date").alias("purchase_date"), F.lit(1).cast("decimal(12,3)").alias("amount"),
        *[F.lit(1).cast("short").alias(c) for c in ("payment_id", "channel_id", "session_seconds")])
    first = deliveries.run_merge(spark, lines(spark, FIRST), shopper, purchases, root)
    both = deliveries.run_merge(spark, lines(spark, FIRST, SECOND), shopper, purchases, root)
    again = deliveries.run_merge(spark, lines(spark, FIRST, SECOND), shopper, purchases, root)
    assert [table(spark, s, "shop_purchase").count() for s in (first, both, again)] == [4, 5, 5]
    assert {r["customer_id"]: r["age"] for r in table(spark, again, "shopper").collect()} == {1: 30, 2: 41, 9: 20}
    ids = [r["purchase_id"] for r in table(spark, again, "shop_purchase").collect()]
    assert len(set(ids)) == 5 and 7 in ids
    assert [r["reasons"] for r in table(spark, again, "rejects").collect()] == [["type:purchase_date"]]


def test_merge_keeps_and_counts(spark, data_root):
    folder = os.path.join(data_root, "odd")
    once = deliveries.merge_delivery(spark, folder)
    rows = once.collect()
    judged = [r for r in prepare.quarantine_extract(spark, folder).collect() if r["valid"]]
    counts = Counter(r["customer_id"] for r in judged)
    known = {r["customer_id"]: tuple(r[c] for c in CUSTOMER_COLUMNS) for r in spark.read.parquet(f"{folder}/shopper.parquet").collect()}
    assert {r["customer_id"] for r in rows} == set(known) | set(counts) and len(rows) == len(set(known) | set(counts))
    for r in rows:
        assert r["added_purchases"] == counts[r["customer_id"]]
        old = known.get(r["customer_id"])
        assert r["change"] == ("new" if old is None else "unchanged" if old == tuple(r[c] for c in CUSTOMER_COLUMNS) else "changed")
    assert sorted(map(tuple, deliveries.merge_delivery(spark, folder).collect()), key=repr) == sorted(map(tuple, rows), key=repr)


def test_accepted_tables_stay_when_later_ones_are_rejected(spark, sf001):
    for job in (prepare.prepare_sales, load.load_star):
        first = job(spark, sf001).collect()
        assert first and not same_rows(job(spark, sf001).collect(), first)
    staged = spark.read.parquet(f"{sf001}/accepted_staging.parquet").select(*PURCHASE_COLUMNS[1:])
    assert not same_rows([tuple(r)[1:] for r in first], staged.collect())
