"""Row-level views of the star, paging, export and snapshot maintenance.

These questions return or write one row per purchase, so they build the full sales view
(a shuffle join of purchases with customers; AQE splits the partition of a customer that
carries a large share of all purchases).  Writes go to new snapshot folders that are
published only once complete, and a snapshot that is being read is never overwritten.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions import labels as L
from salescope.operators.keys import with_positions
from salescope.operators.model import SALES_VIEW_COLUMNS, customer_rollup, sales_view as sales_view_of
from salescope.schema import PURCHASE_COLUMNS, PURCHASE_SCHEMA
from salescope.session import job_root, run_dir
from salescope.sources import snapshot
from salescope.sources.tables import Star, read_table

ORDER = ("purchase_date", "customer_id", "purchase_id")
PAGE_COLUMNS = ("purchase_id", "purchase_date", "customer_id", "amount", "payment_name", "channel_name")
MAX_PAGE = 200


def sales_view(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per purchase with its customer, payment method, channel and labels."""
    return sales_view_of(Star.read(spark, folder))


def calendar_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Month number, Spanish month name and year-month of each purchase."""
    p = read_table(spark, folder, "shop_purchase")
    month = L.month_number("purchase_date")
    return p.select("purchase_id", month.alias("month"), L.month_name(month).alias("month_name"),
                    L.year_month("purchase_date").alias("year_month"))


def decode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Display labels of each customer's gender, newsletter and voucher codes."""
    s = read_table(spark, folder, "shopper")
    return s.select("customer_id", L.gender_name("gender").alias("gender_name"),
                    L.flag_name("newsletter").alias("newsletter_name"),
                    L.flag_name("voucher").alias("voucher_name"))


def ordered_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The whole sales set ordered by date, customer and purchase, with 1-based positions.

    Positions come from a distributed sort plus per-partition offsets, never from a
    single-partition window.
    """
    view = sales_view_of(Star.read(spark, folder)).select(*PAGE_COLUMNS, "gender_name")
    ranked = with_positions(view, list(ORDER))
    return ranked.select("position", *PAGE_COLUMNS[:4], "payment_name", "channel_name", "gender_name")


def sales_page(spark: SparkSession, folder: str, limit: int = MAX_PAGE, offset: int = 1000) -> DataFrame:
    """Rows ``offset + 1 .. offset + limit`` of the ordered sales set, with the total row
    count and whether more rows follow.

    A small job counts the sales of each date.  The counts give the total and the dates on
    which the page lies, and only the purchases of those dates are joined and sorted.
    """
    if not isinstance(limit, int) or not 1 <= limit <= MAX_PAGE:
        raise ValueError(f"limit must be between 1 and {MAX_PAGE}")
    if not isinstance(offset, int) or offset < 0:
        raise ValueError("offset must not be negative")
    star = Star.read(spark, folder)
    dates = customer_rollup(star, {"purchase_date": F.col("purchase_date")}, amount=False).groupBy("purchase_date").agg(
        F.sum("purchases").alias("rows"))
    # one row per date
    before = F.sum("rows").over(Window.orderBy("purchase_date")) - F.col("rows")
    index = dates.select("purchase_date", "rows", before.alias("before"))
    shown = (F.col("before") < offset + limit) & (F.col("before") + F.col("rows") > offset)
    total, first, days = index.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.min(F.when(shown, F.col("before"))),
                                   F.collect_list(F.when(shown, F.struct("purchase_date")))).first()
    on_page = F.lit(False)
    for day in days:
        on_page = on_page | F.col("purchase_date").eqNullSafe(F.lit(day[0]))
    view = sales_view_of(replace(star, purchases=star.purchases.where(on_page)))
    page = view.select(*PAGE_COLUMNS).orderBy(*ORDER).offset(offset - (first or 0) if days else 0).limit(limit)
    # The page holds at most ``limit`` rows.
    position = F.lit(offset) + F.row_number().over(Window.orderBy(*ORDER))
    returned = F.count(F.lit(1)).over(Window.partitionBy())
    return page.select(
        position.cast("long").alias("position"), *PAGE_COLUMNS,
        F.lit(total).cast("long").alias("total_rows"),
        (F.lit(offset) + returned < F.lit(total)).alias("has_more"))


def export_json_to(star: Star, path: str) -> str:
    """Write the sales view as JSON lines (nulls kept, ISO dates) into a new folder."""
    view = sales_view_of(star)
    record = F.to_json(F.struct(*SALES_VIEW_COLUMNS), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
    view.select(record.alias("value")).write.mode("errorifexists").text(path)
    return path


def export_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export the sales rows as JSON records and return them as written."""
    path = export_json_to(Star.read(spark, folder), f"{run_dir(spark, 'export_json')}/sales")
    written = spark.read.text(path)
    return written.select(F.get_json_object("value", "$.purchase_id").cast("long").alias("purchase_id"),
                          F.col("value").alias("record"))


def write_star_snapshot(spark: SparkSession, star: Star, root: str, name: str | None = None) -> str:
    """Write catalogues, customers and purchases (by ``year_month``) as a new snapshot and
    publish it once every table is written.  Returns the snapshot folder."""
    snap = snapshot.new_snapshot(root, name)
    snapshot.write_table(star.payments, snap, "payment_method")
    snapshot.write_table(star.channels, snap, "sales_channel")
    snapshot.write_table(star.shopper, snap, "shopper")
    # a month's rows meet in as few tasks as their size asks for, so that each month gets few files
    purchases = star.purchases.withColumn("year_month", L.year_month("purchase_date")).hint("rebalance", "year_month")
    snapshot.write_table(purchases, snap, "shop_purchase", partition_by=("year_month",))
    snapshot.publish(spark, root, snap)
    return snap


def read_snapshot_purchases(spark: SparkSession, snap: str) -> DataFrame:
    schema = T.StructType(PURCHASE_SCHEMA.fields + [T.StructField("year_month", T.StringType())])
    return spark.read.schema(schema).parquet(f"{snap}/shop_purchase")


def write_star(spark: SparkSession, folder: str) -> DataFrame:
    """Write the star as a new snapshot and read the purchases back with ``year_month``."""
    snap = write_star_snapshot(spark, Star.read(spark, folder), job_root(spark, "write_star", folder))
    return read_snapshot_purchases(spark, snap)


def cascade_delete_of(star: Star, requests: DataFrame) -> Star:
    """The star without the requested customers and all their purchases.

    The requests are a small table next to the purchases, so Spark broadcasts them and both
    anti joins leave the big tables in place.
    """
    erased = requests.select("customer_id")
    return Star(shopper=star.shopper.join(erased, "customer_id", "left_anti"),
                purchases=star.purchases.join(erased, "customer_id", "left_anti"),
                payments=star.payments, channels=star.channels)


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Erase requested customers with their purchases into a new snapshot; return its
    purchase table."""
    star = Star.read(spark, folder)
    reduced = cascade_delete_of(star, read_table(spark, folder, "erasure_request"))
    snap = write_star_snapshot(spark, reduced, job_root(spark, "cascade_delete", folder))
    return read_snapshot_purchases(spark, snap).select(*PURCHASE_COLUMNS)
