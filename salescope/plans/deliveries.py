"""Bringing delivered extract lines into the star.

* :func:`extract_to_star` loads a star from delivered files alone and accounts for every line;
* :func:`merge_delivery` brings an existing star up to date with newly delivered lines.

Both write one new snapshot at a fixed place and publish it last, so a stopped run changes
nothing, and a rerun ends with the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions import labels as L
from salescope.plans.prepare import clean_rows, quarantined_rows, typed_lines, write_typed_lines
from salescope.schema import CUSTOMER_COLUMNS, PURCHASE_COLUMNS
from salescope.session import job_root
from salescope.sources import snapshot
from salescope.sources.tables import read_table

#: What a delivered line says about its customer.
DETAILS = tuple(c for c in CUSTOMER_COLUMNS if c != "customer_id")


class Unbalanced(RuntimeError):
    """The written tables do not add up to the delivered lines; nothing was published."""


def run_extract_to_star(spark: SparkSession, raw: DataFrame, root: str) -> str:
    """Load ``raw`` extract lines into a new star.  Returns the published snapshot folder.

    Tables: ``lines`` (typed, split by ``valid``; invalid ones keep their reasons and text),
    ``conflicting_customers`` and ``conflicts`` (their rows), ``shopper``, ``shop_purchase``,
    ``monthly_sales`` and ``files``, the account of every file.  Purchases are numbered by line.
    Raises :class:`Unbalanced` if the account and the written purchases differ.
    """
    snap = snapshot.new_snapshot(root)
    write_typed_lines(raw, snap)
    valid = clean_rows(spark, snap, "line_id")
    details = valid.groupBy(*CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    # stored, so that Spark broadcasts it if it is small
    conflicting = spark.read.parquet(snapshot.write_table(
        details.groupBy("customer_id").agg(F.count(F.lit(1)).alias("versions")).where("versions > 1").select("customer_id"),
        snap, "conflicting_customers"))
    accepted = valid.join(conflicting, "customer_id", "left_anti")
    snapshot.write_table(valid.join(conflicting, "customer_id", "left_semi"), snap, "conflicts")
    snapshot.write_table(details.select(*CUSTOMER_COLUMNS).join(conflicting, "customer_id", "left_anti"), snap, "shopper")
    loaded = spark.read.parquet(snapshot.write_table(
        accepted.select(F.col("line_id").alias("purchase_id"), *PURCHASE_COLUMNS[1:], "file_name"), snap, "shop_purchase"))
    months = loaded.groupBy(L.year_month("purchase_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("amount"))
    snapshot.write_table(months.coalesce(1), snap, "monthly_sales")

    parts = [raw.groupBy("file_name").agg(F.lit(0).alias("_none")).select("file_name"),
             quarantined_rows(spark, snap).groupBy("file_name").agg(F.count(F.lit(1)).alias("invalid")),
             spark.read.parquet(f"{snap}/conflicts").groupBy("file_name").agg(F.count(F.lit(1)).alias("conflicting")),
             loaded.groupBy("file_name").agg(F.count(F.lit(1)).alias("loaded"), F.sum("amount").alias("amount"),
                                             F.min("purchase_date").alias("first_date"), F.max("purchase_date").alias("last_date"))]
    files = parts[0]
    for part in parts[1:]:
        files = files.join(part, "file_name", "left")
    invalid, conflicts, good = (F.coalesce(F.col(c), F.lit(0)) for c in ("invalid", "conflicting", "loaded"))
    account = spark.read.parquet(snapshot.write_table(files.select(
        "file_name", (invalid + conflicts + good).alias("data_lines"), invalid.alias("invalid"), conflicts.alias("conflicting"),
        good.alias("loaded"), F.coalesce("amount", F.lit(0)).cast("decimal(22,3)").alias("amount"), "first_date", "last_date"), snap, "files"))
    _check_balance(spark, snap, account, loaded)
    snapshot.publish(spark, root, snap)
    return snap


def _check_balance(spark: SparkSession, snap: str, account: DataFrame, loaded: DataFrame) -> None:
    counted = tuple(account.agg(F.sum("data_lines"), F.sum("loaded"), F.sum("amount")).first())
    lines = spark.read.parquet(f"{snap}/lines").count()
    stored = tuple(loaded.agg(F.count(F.lit(1)), F.sum("amount")).first())
    if tuple(x or 0 for x in counted) != (lines, stored[0], stored[1] or 0):
        raise Unbalanced(f"{snap}: files account for {counted}, written were {lines} lines and {stored}")


def extract_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered files into a star and return, for each file, what became of its lines."""
    snap = run_extract_to_star(spark, read_table(spark, folder, "raw_extract"), job_root(spark, "extract_to_star", folder))
    return spark.read.parquet(f"{snap}/files")


def run_merge(spark: SparkSession, delivery: DataFrame, shopper: DataFrame, purchases: DataFrame, root: str) -> str:
    """Merge the extract lines of ``delivery`` into a star.  Returns the published snapshot folder.

    The first merge under ``root`` starts from ``shopper`` and ``purchases``, later ones from what the one before
    published.  Both tables carry ``line_id``, the delivered line that a purchase comes from or that
    last set a customer's details, so lines merged before add nothing again.  Tables: ``shopper``,
    ``shop_purchase`` and ``rejects``, the invalid lines with their reasons.
    """
    current = snapshot.current_snapshot(spark, root)
    if current:
        shopper, purchases = (spark.read.parquet(f"{current}/{name}") for name in ("shopper", "shop_purchase"))
    else:
        shopper, purchases = (df.withColumn("line_id", F.lit(None).cast("long")) for df in (shopper, purchases))
    snap = snapshot.new_snapshot(root)
    # typed once, and read by the writes below
    typed = spark.read.parquet(snapshot.write_table(typed_lines(delivery), snap, "typed_lines"))
    snapshot.write_table(typed.where("NOT valid").select("line_id", "file_name", "line_no", "line", "reasons"), snap, "rejects")
    valid = typed.where("valid")
    known = purchases.where("line_id IS NOT NULL").select("line_id")
    new = valid.join(known, "line_id", "left_anti")
    last_id = purchases.agg(F.coalesce(F.max("purchase_id"), F.lit(0))).first()[0]
    first_line = valid.agg(F.coalesce(F.min("line_id"), F.lit(0))).first()[0]
    added = new.select((F.col("line_id") - F.lit(first_line) + F.lit(last_id) + 1).alias("purchase_id"), *PURCHASE_COLUMNS[1:], "line_id")
    snapshot.write_table(purchases.select(*PURCHASE_COLUMNS, "line_id").unionByName(added), snap, "shop_purchase")

    newest = valid.groupBy("customer_id").agg(F.max_by(F.struct(*DETAILS, "line_id"), "line_id").alias("new"))
    both = shopper.join(newest, "customer_id", "full")
    newer = F.col("new").isNotNull() & (F.coalesce("line_id", F.lit(-1)) < F.col("new.line_id"))
    merged = both.select("customer_id", *[F.when(newer, F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in (*DETAILS, "line_id")])
    snapshot.write_table(merged, snap, "shopper")
    snapshot.publish(spark, root, snap)
    return snap


def _differ(old: str, new: str) -> Column:
    """Whether any detail differs; null differs from any value."""
    changed = F.lit(False)
    for c in DETAILS:
        changed = changed | ~F.col(f"{old}.{c}").eqNullSafe(F.col(f"{new}.{c}"))
    return changed


def merge_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered lines into the star and return every customer with what the deliveries changed."""
    shopper = read_table(spark, folder, "shopper")
    snap = run_merge(spark, read_table(spark, folder, "raw_extract"), shopper, read_table(spark, folder, "shop_purchase"),
                     job_root(spark, "merge_delivery", folder))
    merged = spark.read.parquet(f"{snap}/shopper").alias("new")
    added = spark.read.parquet(f"{snap}/shop_purchase").where("line_id IS NOT NULL").groupBy(
        F.col("customer_id").alias("_buyer")).agg(F.count(F.lit(1)).alias("added_purchases"))
    before = shopper.withColumn("_known", F.lit(True)).alias("old")
    rows = merged.join(before, F.col("new.customer_id") == F.col("old.customer_id"), "left").join(
        added, F.col("new.customer_id") == F.col("_buyer"), "left")
    change = F.when(F.col("_known").isNull(), "new").when(_differ("old", "new"), "changed").otherwise("unchanged")
    return rows.select(*[F.col(f"new.{c}").alias(c) for c in CUSTOMER_COLUMNS], change.alias("change"),
                       F.coalesce("added_purchases", F.lit(0)).cast("long").alias("added_purchases"))
