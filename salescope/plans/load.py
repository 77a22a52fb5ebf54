"""Loading staging rows into the customer/purchase star.

Every staging row carries one customer's yearly figures and one purchase, so a row
becomes one customer row and one purchase row.  Two loads are offered:

* :func:`run_load_star` -- all or nothing: every table rule, key and catalogue reference
  is checked first; any violation stops the load before anything is written.  The
  written snapshot is reconciled with the staging totals before it is published.
* :func:`run_load_with_rejects` -- for large, dirty inputs: rows that pass every rule
  are loaded (identical customer copies collapse to one customer) and the rest are
  written to a rejects table with the rules they break.

Purchase ids come from each staging row's position in its source file, so they are
unique, need no shuffle, and a rerun assigns the same ids.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators.keys import stable_row_ids, with_source_position
from salescope.plans.staging import check_rules, control_totals_of
from salescope.schema import CUSTOMER_COLUMNS, PURCHASE_COLUMNS, PURCHASE_SCHEMA, STAGED_COLUMNS
from salescope.session import job_root
from salescope.sources import snapshot
from salescope.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


#: Staging tables in the order in which they are loaded.
STAGING_TABLES = ("accepted_staging", "staged_sale")


class LoadRejected(RuntimeError):
    """The staging rows break table rules; nothing was written."""

    def __init__(self, report: dict):
        super().__init__(f"load rejected: {report}")
        self.report = report


def read_staged_with_position(spark: SparkSession, folder: str, table: str = "staged_sale") -> DataFrame:
    return with_source_position(spark.read.parquet(table_path(folder, table)))


def split_customers_of(staged: DataFrame) -> DataFrame:
    return staged.select(*CUSTOMER_COLUMNS)


def split_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customer columns of every staging row; repeats are kept."""
    return split_customers_of(read_table(spark, folder, "staged_sale"))


def split_purchases_of(staged_with_position: DataFrame) -> DataFrame:
    ids = stable_row_ids(staged_with_position, out="purchase_id")
    return ids.select(*PURCHASE_COLUMNS)


def split_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase columns of every staging row with a unique surrogate ``purchase_id``."""
    return split_purchases_of(read_staged_with_position(spark, folder))


def _row_rules() -> list[tuple[str, Column]]:
    return ([(f"not_null:{c}", F.col(c).isNull()) for c in STAGED_COLUMNS]
            + [(f"check:{c}", cond) for c, cond in check_rules()])


def _with_catalogue_flags(staged: DataFrame, payments: DataFrame, channels: DataFrame) -> DataFrame:
    """Add ``_payment_known`` and ``_channel_known`` (true, or null when unknown).

    Small catalogues are broadcast, so staging rows are not shuffled.
    """
    out = staged
    for catalogue, column, flag in ((payments, "payment_id", "_payment_known"),
                                    (channels, "channel_id", "_channel_known")):
        out = out.join(catalogue.select(column, F.lit(True).alias(flag)), column, "left")
    return out


def broken_rules(staged: DataFrame, payments: DataFrame, channels: DataFrame) -> DataFrame:
    """Staging rows with ``broken``: the sorted names of the row rules they break."""
    flagged = _with_catalogue_flags(staged, payments, channels)
    rules = _row_rules() + [
        ("catalogue:payment_id", F.col("payment_id").isNotNull() & F.col("_payment_known").isNull()),
        ("catalogue:channel_id", F.col("channel_id").isNotNull() & F.col("_channel_known").isNull()),
    ]
    broken = F.array_sort(F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])))
    return flagged.withColumn("broken", broken).drop("_payment_known", "_channel_known")


def load_report(staged: DataFrame, payments: DataFrame, channels: DataFrame) -> dict:
    """Rows breaking row rules and rows sharing a customer id, counted in two small jobs."""
    rules = broken_rules(staged, payments, channels)
    row_faults = rules.agg(F.count_if(F.size("broken") > 0).alias("rows_breaking_rules")).collect()[0][0]
    shared = (staged.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
              .agg(F.coalesce(F.sum("n"), F.lit(0))).collect()[0][0])
    return {"rows_breaking_rules": int(row_faults), "rows_sharing_customer_id": int(shared)}


def _reconcile(staged: DataFrame, snap: str, spark: SparkSession) -> list[str]:
    customers = spark.read.parquet(f"{snap}/shopper")
    purchases = spark.read.parquet(f"{snap}/shop_purchase")
    totals = control_totals_of(staged, customers, purchases).collect()
    return [r["metric"] for r in totals if not r["ok"]]


def run_load_star(spark: SparkSession, staged_with_position: DataFrame, payments: DataFrame,
                  channels: DataFrame, root: str) -> str:
    """The all-or-nothing load.  Returns the published snapshot folder.

    Raises :class:`LoadRejected` before writing when any row breaks a rule, shares its
    customer id, or references an unknown payment method or channel; and without
    publishing when the written tables do not reconcile with staging.
    """
    staged = staged_with_position.select(*STAGED_COLUMNS)
    report = load_report(staged, payments, channels)
    if any(report.values()):
        raise LoadRejected(report)
    snap = snapshot.new_snapshot(root)
    snapshot.write_table(payments, snap, "payment_method")
    snapshot.write_table(channels, snap, "sales_channel")
    snapshot.write_table(split_customers_of(staged), snap, "shopper")
    snapshot.write_table(split_purchases_of(staged_with_position), snap, "shop_purchase")
    mismatched = _reconcile(staged, snap, spark)
    if mismatched:
        raise LoadRejected({"control_totals_mismatch": mismatched})
    snapshot.publish(spark, root, snap)
    return snap


def _empty_purchases(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], PURCHASE_SCHEMA)


def load_star(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staging tables of ``folder`` one after the other, each all or nothing.

    An accepted load replaces the current star; a rejected one leaves it as it was, and its report is
    logged.  Returns the purchases of the star that is current in the end, if any.
    """
    root = job_root(spark, "load_star", folder)
    payments, channels = (read_table(spark, folder, name) for name in ("payment_method", "sales_channel"))
    for table in STAGING_TABLES:
        try:
            run_load_star(spark, read_staged_with_position(spark, folder, table), payments, channels, root)
        except LoadRejected as rejected:
            log.warning("load of %s rejected, the star stays as it was: %s", table, rejected.report)
    current = snapshot.current_snapshot(spark, root)
    return spark.read.schema(PURCHASE_SCHEMA).parquet(f"{current}/shop_purchase") if current else _empty_purchases(spark)


def run_load_with_rejects(spark: SparkSession, staged_with_position: DataFrame, payments: DataFrame,
                          channels: DataFrame, root: str) -> str:
    """Load the rows that pass every rule; write the others with their reasons.

    Among passing rows, a customer id whose rows disagree in any customer column is
    rejected with all its rows (``key:customer_conflict``).  Conflicting ids are found on
    the distinct customer tuples (reduced map-side) and removed with an anti join, which
    broadcasts them when their number allows.
    """
    snap = snapshot.new_snapshot(root)
    # read by the writes below, so the rules are checked once
    checked = spark.read.parquet(snapshot.write_table(
        broken_rules(staged_with_position, payments, channels), snap, "checked_rows"))
    passing = checked.where(F.size("broken") == 0)
    conflicts = (passing.select(*CUSTOMER_COLUMNS).distinct()
                 .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                 .select("customer_id"))
    # stored, so that Spark knows its size and broadcasts it if it is small
    conflicts = spark.read.parquet(snapshot.write_table(conflicts, snap, "conflicting_customers"))
    accepted = passing.join(conflicts, "customer_id", "left_anti")
    refused = (checked.where(F.size("broken") > 0)
               .unionByName(passing.join(conflicts, "customer_id", "left_semi")
                            .withColumn("broken", F.array(F.lit("key:customer_conflict")))))
    snapshot.write_table(payments, snap, "payment_method")
    snapshot.write_table(channels, snap, "sales_channel")
    snapshot.write_table(accepted.select(*CUSTOMER_COLUMNS).distinct(), snap, "shopper")
    snapshot.write_table(split_purchases_of(accepted), snap, "shop_purchase")
    snapshot.write_table(refused.select(*STAGED_COLUMNS, F.col("broken").alias("reasons")), snap, "rejects")
    snapshot.publish(spark, root, snap)
    return snap


def load_star_with_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Load the passing staging rows of ``folder`` and return the written purchases."""
    snap = run_load_with_rejects(spark, read_staged_with_position(spark, folder),
                                 read_table(spark, folder, "payment_method"),
                                 read_table(spark, folder, "sales_channel"),
                                 job_root(spark, "load_star_with_rejects", folder))
    return spark.read.schema(PURCHASE_SCHEMA).parquet(f"{snap}/shop_purchase")


def write_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the staging rows as comma-separated text and read the export back."""
    from salescope.sources.csv_io import read_staged_csv, write_clean_csv_of

    path = write_clean_csv_of(read_table(spark, folder, "staged_sale"), job_root(spark, "clean_csv", folder))
    return read_staged_csv(spark, path)
