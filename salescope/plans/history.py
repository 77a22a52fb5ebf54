"""What delivered lines tell over time: customers' details, and how late months fill up.

Both take the valid lines of all deliveries, as typed by :func:`salescope.plans.prepare.typed_lines`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions import labels as L
from salescope.functions.numeric import rounded_ratio
from salescope.plans.prepare import typed_lines
from salescope.schema import CUSTOMER_COLUMNS
from salescope.session import job_root
from salescope.sources import snapshot
from salescope.sources.tables import read_table

#: What a delivered line says about its customer.
DETAILS = tuple(c for c in CUSTOMER_COLUMNS if c != "customer_id")
#: Line ids of a customer that are put in order in one task.
LINES_AT_ONCE = 1_000_000


def delivered_on(file_name: str = "file_name") -> Column:
    """Delivery date in a file's name ``ventas_YYYYMMDD_NNNNNN.csv``; null if there is no real date."""
    return F.try_to_date(F.nullif(F.regexp_extract(file_name, r"^ventas_([0-9]{8})_[0-9]{6}\.csv\z", 1), F.lit("")), "yyyyMMdd")


def customer_runs(valid: DataFrame, lines_at_once: int = LINES_AT_ONCE) -> DataFrame:
    """Runs of a customer's lines with equal details, within each ``part`` of the line ids.

    Columns: ``customer_id, part, run`` (from 0), ``details``, ``lines``, and ``first``, the id and file of
    the run's first line.  Since parts are bounded, a customer with most of the lines is dealt out to many tasks.
    """
    part = F.floor(F.col("line_id") / lines_at_once)
    rows = valid.select("customer_id", "line_id", "file_name", F.struct(*DETAILS).alias("details"), part.alias("part"))
    order = Window.partitionBy("customer_id", "part").orderBy("line_id")
    before = F.lag("details").over(order)
    changed = (before.isNotNull() & ~before.eqNullSafe(F.col("details"))).cast("long")
    numbered = rows.withColumn("changed", changed).withColumn("run", F.sum("changed").over(order))
    return numbered.groupBy("customer_id", "part", "run").agg(
        F.first("details").alias("details"), F.count(F.lit(1)).alias("lines"), F.min(F.struct("line_id", "file_name")).alias("first"))


def versions(runs: DataFrame) -> DataFrame:
    """Join the runs of :func:`customer_runs` across parts into numbered versions of each customer."""
    # one row for each customer and part
    parts = runs.groupBy("customer_id", "part").agg(
        F.min_by("details", "run").alias("head"), F.max_by("details", "run").alias("tail"), F.max("run").alias("changes"))
    order = Window.partitionBy("customer_id").orderBy("part")
    before = F.lag("tail").over(order)
    continues = before.isNotNull() & before.eqNullSafe(F.col("head"))
    started = F.col("changes") + F.when(continues, 0).otherwise(1)
    offsets = parts.withColumn("started", started).select(
        "customer_id", "part", (F.sum("started").over(order) - F.col("changes")).alias("offset"))
    return (runs.join(offsets, ["customer_id", "part"])
            .groupBy("customer_id", (F.col("offset") + F.col("run")).cast("int").alias("version"))
            .agg(F.first("details").alias("details"), F.sum("lines").alias("lines"), F.min("first").alias("first"))
            .select("customer_id", "version", "details.*", "lines", delivered_on("first.file_name").alias("valid_from")))


def run_history(spark: SparkSession, raw: DataFrame, root: str, lines_at_once: int = LINES_AT_ONCE) -> str:
    """Write the history of all customers in the extract lines ``raw``.  Returns the published snapshot folder.

    Tables: ``runs`` and ``versions``, the steps on the way, and ``customer_history``.
    """
    snap = snapshot.new_snapshot(root)
    runs = spark.read.parquet(snapshot.write_table(customer_runs(typed_lines(raw).where("valid"), lines_at_once), snap, "runs"))
    found = spark.read.parquet(snapshot.write_table(versions(runs), snap, "versions"))
    # a join rather than a window: a customer may have any number of versions
    following = found.select("customer_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"),
                             F.lit(False).alias("current"))
    history = found.join(following, ["customer_id", "version"], "left").select(
        "customer_id", "version", *DETAILS, "lines", "valid_from", "valid_to", F.coalesce("current", F.lit(True)).alias("current"))
    snapshot.write_table(history, snap, "customer_history")
    snapshot.publish(spark, root, snap)
    return snap


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """How each customer's details changed from delivery to delivery, to look up what was known on a date.

    A version lasts while all details of the customer's valid lines, in order of arrival, stay the same.
    """
    snap = run_history(spark, read_table(spark, folder, "raw_extract"), job_root(spark, "customer_history", folder))
    return spark.read.parquet(f"{snap}/customer_history")


def month_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each sales month had arrived by each delivery, to know when its figures can be trusted."""
    return month_completeness_of(typed_lines(read_table(spark, folder, "raw_extract")).where("valid"))


def month_completeness_of(valid: DataFrame) -> DataFrame:
    """:func:`month_completeness` of valid lines ``(file_name, purchase_date, amount)``.

    Lines are first reduced to one row for each file and month, then for each month and delivery date.  Lines of files without a date in their
    name are left out.
    """
    files = valid.groupBy("file_name", L.year_month("purchase_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("amount"))
    days = (files.select("year_month", delivered_on().alias("delivered_on"), "purchases", "amount")
            .where("delivered_on IS NOT NULL").groupBy("year_month", "delivered_on")
            .agg(F.sum("purchases").alias("purchases"), F.sum("amount").cast("decimal(22,3)").alias("amount")))
    month = Window.partitionBy("year_month")
    so_far = month.orderBy("delivered_on")
    total = lambda column, window: F.sum(column).over(window)
    return days.select(
        "year_month", "delivered_on", "purchases", "amount", total("purchases", so_far).alias("purchases_so_far"),
        total("amount", so_far).cast("decimal(22,3)").alias("amount_so_far"),
        rounded_ratio(total("amount", so_far), total("amount", month), scale=3, factor=100).alias("complete_pct"))
