"""Joins that guard against large broadcasts."""

from pyspark.sql import functions as F

from salescope.operators.joins import bounded_broadcast, fits


def test_bounded_broadcast_checks_the_size(spark):
    small = spark.range(10)
    large = spark.range(50)
    assert fits(small, 10) and not fits(large, 10)
    assert bounded_broadcast(large, 10) is large


def test_long_texts_are_not_broadcast(spark):
    wide = spark.range(20).select(F.repeat(F.lit("x"), 1000).alias("t"))
    assert fits(wide, 50) and not fits(wide, 50, max_bytes=10_000)


def test_sales_follow_a_catalogue_that_grows_in_place(spark, tmp_path):
    from salescope.plans import sales

    # made up for the test: ten purchases, half of them with a payment code that is catalogued later
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))

    save("shopper", [(1, 30, 0, 1, 0, 0)], "customer_id long, age short, gender short, purchase_count short, newsletter short, voucher short")
    save("sales_channel", [(0, "shop", False)], "channel_id short, channel_name string, is_online boolean")
    catalogue = "payment_id short, payment_name string, is_cash boolean"
    spark.sql("SELECT id AS purchase_id, 1L AS customer_id, DATE'2021-03-01' AS purchase_date, CAST(2 AS DECIMAL(12,3)) AS amount, "
              "CAST(id % 2 AS SMALLINT) AS payment_id, 0S AS channel_id FROM range(10)").write.parquet(str(tmp_path / "shop_purchase.parquet"))
    for codes, expected in (([0], 5), ([0, 1], 10)):
        save("payment_method", [(c, f"Pago {c} S.A.", c == 0) for c in codes], catalogue)
        assert sum(r["purchases"] for r in sales.monthly_sales(spark, str(tmp_path)).collect()) == expected


def test_spread_only_splits_narrow_inputs(spark):
    from salescope.operators.partitioning import spread

    narrow = spark.range(100).coalesce(1)
    assert spread(narrow, 4).rdd.getNumPartitions() == 4
    wide = spark.range(100).repartition(8)
    assert spread(wide, 4) is wide
    assert sorted(r[0] for r in spread(narrow, 4).collect()) == list(range(100))


def test_row_ids_over_many_files_are_dense_and_stable(spark, tmp_path):
    from salescope.operators.keys import stable_row_ids, with_source_position

    path = str(tmp_path / "rows")
    spark.range(1000).select((F.col("id") % 7).alias("v")).repartition(5).write.parquet(path)
    first = stable_row_ids(with_source_position(spark.read.parquet(path))).select("row_id", "v").collect()
    again = stable_row_ids(with_source_position(spark.read.parquet(path))).select("row_id", "v").collect()
    assert sorted(r["row_id"] for r in first) == list(range(1, 1001))
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


def test_positions_follow_the_order_across_partitions(spark):
    from salescope.operators.keys import with_positions

    df = spark.range(5000).select(((F.col("id") * 7919) % 5000).alias("k")).repartition(7)
    rows = with_positions(df, ["k"]).collect()
    assert sorted((r["position"], r["k"]) for r in rows) == [(i + 1, i) for i in range(5000)]
