"""Erasing customers from everything that is stored about them, delivered lines included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.session import job_root
from salescope.sources import snapshot
from salescope.sources.extract import lines_with_customer
from salescope.sources.tables import read_table

#: Tables with customers' data, and the receipt's count of the rows erased from each.
ERASED_FROM = {"shopper": "_shopper", "shop_purchase": "purchases", "staged_sale": "staged_rows", "raw_extract": "extract_lines"}


class NotErased(RuntimeError):
    """A written table still holds a customer to be erased; nothing was published."""


def run_erasure(spark: SparkSession, tables: dict[str, DataFrame], requests: DataFrame, root: str) -> str:
    """Write the tables of :data:`ERASED_FROM` without the customers of ``requests``.  Returns the published snapshot folder.

    Beside them stands ``receipt``, with the rows removed for each requested customer.  Extract lines belong to the
    customer whose id they carry, whatever else is wrong with them.  Each written table is read again before all
    are published together; raises :class:`NotErased` if a requested customer is left in one.
    """
    snap = snapshot.new_snapshot(root)
    # stored, so that Spark broadcasts it if it is small
    asked = spark.read.parquet(snapshot.write_table(requests.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("first_requested_at")), snap, "requested"))
    ids, receipt = asked.select(F.col("customer_id").alias("_asked")), asked
    for name, count in ERASED_FROM.items():
        rows = _with_owner(name, tables[name])
        held = rows["_owner"] == ids["_asked"]
        written = spark.read.parquet(snapshot.write_table(rows.join(ids, held, "left_anti").drop("_owner"), snap, name))
        left = _with_owner(name, written)
        if not left.join(ids, left["_owner"] == ids["_asked"], "left_semi").isEmpty():
            raise NotErased(f"{snap}/{name} still holds a requested customer")
        removed = rows.join(ids, held, "left_semi").groupBy(F.col("_owner").alias("customer_id")).agg(F.count(F.lit(1)).alias(count))
        receipt = receipt.join(removed, "customer_id", "left")
    counts = [F.coalesce(count, F.lit(0)).cast("long").alias(count) for name, count in ERASED_FROM.items() if name != "shopper"]
    snapshot.write_table(receipt.select("customer_id", "requests", "first_requested_at", F.col("_shopper").isNotNull().alias("was_customer"),
                                        *counts), snap, "receipt")
    snapshot.publish(spark, root, snap)
    return snap


def _with_owner(name: str, rows: DataFrame) -> DataFrame:
    """Rows with the customer that they belong to as ``_owner``."""
    return lines_with_customer(rows, "_owner") if name == "raw_extract" else rows.withColumn("_owner", F.col("customer_id"))


def erase_from_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the requested customers from the star, staging and the delivered lines; return the receipt."""
    snap = run_erasure(spark, {name: read_table(spark, folder, name) for name in ERASED_FROM},
                       read_table(spark, folder, "erasure_request"), job_root(spark, "erase_from_all_tables", folder))
    return spark.read.parquet(f"{snap}/receipt")
