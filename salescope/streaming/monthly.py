"""Monthly sales kept current while purchases arrive as a stream.

Purchases stream in (in ``purchase_id`` order, possibly late-booked for earlier months);
customers and catalogues are static.  The running totals per calendar month are Spark's
own streaming aggregation state, kept in the stream checkpoint, so after a stop the
query resumes from the last committed offsets and state version and no purchase counts
twice.  There are at most 12 groups, so the state stays tiny whatever the volume and no
watermark is needed: a purchase arriving long after others of later dates still lands in
its own month.

Each trigger emits the complete table (``complete`` output mode), which is written as a
new published snapshot; readers take the latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salescope.functions import labels as L
from salescope.functions.numeric import exact_mean, round_half_up
from salescope.schema import PURCHASE_SCHEMA
from salescope.sources import snapshot
from salescope.sources.tables import Star


def running_monthly_totals(purchases: DataFrame, star: Star) -> DataFrame:
    """Streaming aggregate: purchases and exact amount per month of the sales set."""
    sales = (purchases
             .join(star.payments.select("payment_id"), "payment_id", "left_semi")
             .join(star.channels.select("channel_id"), "channel_id", "left_semi")
             .join(star.shopper.select("customer_id"), "customer_id", "left_semi"))
    return (sales.groupBy(L.month_number("purchase_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("total")))


def monthly_report(totals: DataFrame) -> DataFrame:
    return totals.where(F.col("month").isNotNull()).select(
        F.col("month").cast("smallint").alias("month"),
        L.month_name("month").alias("month_name"),
        F.col("purchases").cast("long").alias("purchases"),
        round_half_up("total", 2).alias("amount"),
        exact_mean("total", "purchases", scale=3).alias("avg_ticket"),
    )


def _write_epoch(batch: DataFrame, batch_id: int, out_root: str) -> None:
    snap = snapshot.batch_snapshot(out_root, batch_id)
    snapshot.write_table(monthly_report(batch).coalesce(1), snap, "monthly_sales")
    snapshot.publish(batch.sparkSession, out_root, f"{snap}/monthly_sales", batch_id)


def start_monthly_sales_stream(spark: SparkSession, source: str, star: Star, out_root: str,
                               checkpoint: str, max_files_per_trigger: int = 1,
                               available_now: bool = True) -> StreamingQuery:
    """Start keeping monthly sales of the purchases arriving under ``source`` current."""
    purchases = (spark.readStream.schema(PURCHASE_SCHEMA)
                 .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    writer = (running_monthly_totals(purchases, star).writeStream
              .outputMode("complete")
              .foreachBatch(lambda df, batch_id: _write_epoch(df, batch_id, out_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_monthly_sales(spark: SparkSession, out_root: str) -> DataFrame:
    """The most recently published monthly sales table."""
    current = snapshot.current_snapshot(spark, out_root)
    return spark.read.parquet(current)
