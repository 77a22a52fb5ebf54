"""Row-level star queries, snapshots, exports and loads."""

import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescope.plans import load, star
from salescope.schema import PURCHASE_COLUMNS, STAGED_COLUMNS, STAGED_SCHEMA
from salescope.sources import snapshot
from salescope.sources.csv_io import HeaderMismatch, read_staged_csv
from salescope.sources.tables import Star
from tests.compare import duck, same_rows

SQL_CASES = {
    "sales_view": star.sales_view,
    "calendar_columns": star.calendar_columns,
    "decode_labels": star.decode_labels,
    "ordered_sales": star.ordered_sales,
    "sales_page": star.sales_page,
    "write_star": star.write_star,
    "cascade_delete": star.cascade_delete,
    "split_customers": load.split_customers,
}


@pytest.mark.parametrize("limit,offset", [(0, 0), (201, 0), (10, -1)])
def test_sales_page_rejects_bad_parameters(spark, sf001, limit, offset):
    with pytest.raises(ValueError):
        star.sales_page(spark, sf001, limit=limit, offset=offset)


def test_sales_page_edges(spark, sf001):
    total = star.sales_view(spark, sf001).count()
    last = star.sales_page(spark, sf001, limit=3, offset=total - 3).collect()
    assert len(last) == 3 and not any(r["has_more"] for r in last)
    assert star.sales_page(spark, sf001, limit=3, offset=total).count() == 0
    first = star.sales_page(spark, sf001, limit=3, offset=0).collect()
    assert [r["position"] for r in first] == [1, 2, 3] and all(r["has_more"] for r in first)


def test_export_json_round_trips_the_view(spark, data_root):
    folder = os.path.join(data_root, "odd")
    view = star.sales_view(spark, folder)
    exported = star.export_json(spark, folder)
    back = spark.read.schema(view.schema).json(exported.select("record").rdd.map(lambda r: r[0]))
    assert not same_rows(back.collect(), view.collect())
    sample = json.loads(exported.first()["record"])
    assert set(sample) == set(view.columns)


def test_json_keeps_nulls(spark, tmp_path):
    # A made-up one-purchase star whose customer has no age or gender.
    shopper = spark.createDataFrame([(1, None, None, Decimal("10.00"), 1, 0, 0)],
                                    "customer_id long, age smallint, gender smallint, total_spend decimal(12,2), "
                                    "purchase_count smallint, newsletter smallint, voucher smallint")
    purchases = spark.createDataFrame([(5, 1, None, Decimal("2.500"), 0, 0, None)],
                                      "purchase_id long, customer_id long, purchase_date date, amount decimal(12,3), "
                                      "payment_id smallint, channel_id smallint, session_seconds smallint")
    payments = spark.createDataFrame([(0, "Cash", True)], "payment_id smallint, payment_name string, is_cash boolean")
    channels = spark.createDataFrame([(0, "Store", False)], "channel_id smallint, channel_name string, is_online boolean")
    path = star.export_json_to(Star(shopper, purchases, payments, channels), str(tmp_path / "json"))
    record = json.loads(spark.read.text(path).first()[0])
    assert record["age"] is None and record["purchase_date"] is None and "session_seconds" in record
    assert record["amount"] == 2.5 and record["gender_name"] == "Masculino"


def test_write_star_publishes_and_partitions(spark, sf001, tmp_path):
    root = str(tmp_path / "star")
    snap = star.write_star_snapshot(spark, Star.read(spark, sf001), root)
    assert snapshot.current_snapshot(spark, root) == snap
    months = {p.split("=")[1] for p in os.listdir(f"{snap}/shop_purchase") if p.startswith("year_month=")}
    assert "2021-06" in months
    second = star.write_star_snapshot(spark, Star.read(spark, sf001), root)
    assert second != snap and snapshot.current_snapshot(spark, root) == second
    assert os.path.exists(f"{snap}/shopper")


def test_cascade_delete_leaves_other_customers(spark, data_root):
    folder = os.path.join(data_root, "odd")
    s = Star.read(spark, folder)
    requests = spark.read.parquet(os.path.join(folder, "erasure_request.parquet"))
    reduced = star.cascade_delete_of(s, requests)
    erased = {r[0] for r in requests.select("customer_id").collect()}
    assert not reduced.shopper.where(F.col("customer_id").isin(list(erased))).count()
    kept = s.purchases.where(~F.col("customer_id").isin(list(erased))).count()
    assert reduced.purchases.count() == kept


def test_split_purchases_ids_are_unique_and_stable(spark, data_root):
    folder = os.path.join(data_root, "odd")
    a = load.split_purchases(spark, folder)
    rows = a.collect()
    ids = [r["purchase_id"] for r in rows]
    assert None not in ids and len(set(ids)) == len(ids)
    staged = spark.read.parquet(os.path.join(folder, "staged_sale.parquet"))
    assert not same_rows([r[1:] for r in rows], staged.select(*PURCHASE_COLUMNS[1:]).collect())
    again = {tuple(r) for r in load.split_purchases(spark, folder).collect()}
    assert again == {tuple(r) for r in rows}


def _clean_staged(spark):
    # Made-up staging rows that pass every load rule.
    rows = [(1, 18, 0, Decimal("50.50"), 1, "2021-01-01", Decimal("10.005"), 0, 180, 0, 0, 0),
            (2, 27, 1, Decimal("98.00"), 2, "2021-01-15", Decimal("20.000"), 1, 300, 0, 1, 0),
            (3, 100, 1, Decimal("3000.00"), 25, "2021-12-31", Decimal("50.667"), 2, 1443, 4, 1, 0)]
    df = spark.createDataFrame(rows, "customer_id long, age smallint, gender smallint, total_spend decimal(12,2), "
                               "purchase_count smallint, purchase_date string, amount decimal(12,3), payment_id smallint, "
                               "session_seconds smallint, channel_id smallint, newsletter smallint, voucher smallint")
    return df.withColumn("purchase_date", F.to_date("purchase_date")).select(*STAGED_COLUMNS)


def test_load_star_all_or_nothing(spark, sf001, tmp_path):
    staged_path = str(tmp_path / "staged")
    _clean_staged(spark).coalesce(1).write.parquet(staged_path)
    cats = Star.read(spark, sf001)
    root = str(tmp_path / "loaded")
    snap = load.run_load_star(spark, load.with_source_position(spark.read.parquet(staged_path)),
                              cats.payments, cats.channels, root)
    assert snapshot.current_snapshot(spark, root) == snap
    purchases = spark.read.parquet(f"{snap}/shop_purchase").collect()
    assert sorted(r["purchase_id"] for r in purchases) == [1, 2, 3]
    again = load.run_load_star(spark, load.with_source_position(spark.read.parquet(staged_path)),
                               cats.payments, cats.channels, str(tmp_path / "loaded2"))
    assert sorted(map(tuple, spark.read.parquet(f"{again}/shop_purchase").collect())) == sorted(map(tuple, purchases))
    dirty_path = str(tmp_path / "dirty")
    _clean_staged(spark).union(_clean_staged(spark).limit(1)).coalesce(1).write.parquet(dirty_path)
    dirty_root = str(tmp_path / "dirty_loaded")
    with pytest.raises(load.LoadRejected):
        load.run_load_star(spark, load.with_source_position(spark.read.parquet(dirty_path)),
                           cats.payments, cats.channels, dirty_root)
    assert not os.path.exists(dirty_root)


def test_load_star_rejects_dirty_staging(spark, sf001, tmp_path):
    cats = Star.read(spark, sf001)
    with pytest.raises(load.LoadRejected):
        load.run_load_star(spark, load.read_staged_with_position(spark, sf001), cats.payments, cats.channels, str(tmp_path / "dirty"))
    assert not os.path.exists(tmp_path / "dirty")
    out = load.load_star(spark, sf001)
    accepted = spark.read.parquet(f"{sf001}/accepted_staging.parquet")
    assert out.columns == list(PURCHASE_COLUMNS) and out.count() == accepted.count()


def test_load_with_rejects_matches_rules(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = load.load_star_with_rejects(spark, folder)
    con = duck(folder)
    expected = con.execute("""
        WITH ok AS (
          SELECT * FROM staged_sale
          WHERE customer_id IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL AND total_spend IS NOT NULL
            AND purchase_count IS NOT NULL AND purchase_date IS NOT NULL AND amount IS NOT NULL
            AND payment_id IS NOT NULL AND session_seconds IS NOT NULL AND channel_id IS NOT NULL
            AND newsletter IS NOT NULL AND voucher IS NOT NULL
            AND age BETWEEN 18 AND 100 AND gender IN (0, 1) AND newsletter IN (0, 1) AND voucher IN (0, 1)
            AND total_spend > 0 AND purchase_count >= 1 AND amount > 0 AND session_seconds > 0
            AND purchase_date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
            AND payment_id IN (SELECT payment_id FROM payment_method)
            AND channel_id IN (SELECT channel_id FROM sales_channel)),
        conflict AS (
          SELECT customer_id FROM (SELECT DISTINCT customer_id, age, gender, total_spend, purchase_count, newsletter, voucher FROM ok)
          GROUP BY customer_id HAVING count(*) > 1)
        SELECT customer_id, purchase_date, amount, payment_id, channel_id, session_seconds FROM ok
        WHERE customer_id NOT IN (SELECT customer_id FROM conflict)""").fetchall()
    rows = got.collect()
    assert len({r["purchase_id"] for r in rows}) == len(rows)
    assert not same_rows([r[1:] for r in rows], expected)


def test_csv_round_trip_and_strict_header(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    back = load.write_clean_csv(spark, folder)
    staged = spark.read.parquet(os.path.join(folder, "staged_sale.parquet"))
    assert not same_rows(back.collect(), staged.collect())
    reversed_path = str(tmp_path / "reversed")
    staged.select(*reversed(STAGED_COLUMNS)).write.option("header", True).option("dateFormat", "yyyy-MM-dd").csv(reversed_path)
    assert not same_rows(read_staged_csv(spark, reversed_path).collect(), staged.collect())
    wrong = str(tmp_path / "wrong")
    staged.withColumnRenamed("age", "edad").write.option("header", True).csv(wrong)
    with pytest.raises(HeaderMismatch):
        read_staged_csv(spark, wrong)
    bad = str(tmp_path / "bad")
    spark.createDataFrame([tuple("x" for _ in STAGED_COLUMNS)], ", ".join(f"{c} string" for c in STAGED_COLUMNS)) \
        .write.option("header", True).csv(bad)
    with pytest.raises(Exception):
        read_staged_csv(spark, bad, STAGED_SCHEMA).collect()


def test_csv_export_replaces_earlier_output(spark, data_root, tmp_path):
    from salescope.sources.csv_io import current_csv, write_clean_csv_of

    root = str(tmp_path / "clean_csv")
    staged = spark.read.parquet(os.path.join(data_root, "odd", "staged_sale.parquet"))
    first = write_clean_csv_of(staged.limit(10), root)
    second = write_clean_csv_of(staged, root)
    assert current_csv(spark, root) == second != first
    assert read_staged_csv(spark, current_csv(spark, root)).count() == staged.count()
    assert os.path.exists(first)
