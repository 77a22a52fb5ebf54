"""Questions about how customers buy over time.

All start from purchases reduced map-side to a few rows per customer, so a customer with a
large share of all purchases weighs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.numeric import exact_mean, pct
from salescope.operators.model import catalogued_purchases, customer_rollup
from salescope.operators.quantiles import to_long, value_counts, values_at_ranks
from salescope.sources.tables import Star

SCORES = 5


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months, and for how much."""
    return cohort_retention_of(Star.read(spark, folder))


def cohort_retention_of(star: Star) -> DataFrame:
    """:func:`cohort_retention` of any star.  Purchases without a date belong to no month and are left out."""
    months = customer_rollup(star, {"month": F.trunc("purchase_date", "month")}).where("month IS NOT NULL")
    # a customer has one row for each month
    first = F.min("month").over(Window.partitionBy("customer_id"))
    activity = months.withColumn("first", first).withColumn("months_since", F.months_between("month", "first").cast("int"))
    sums = activity.groupBy("first", "months_since").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("amount").cast("decimal(22,3)").alias("amount"))
    # everyone buys in the first month
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    return sums.withColumn("cohort_size", size).select(
        F.date_format("first", "yyyy-MM").alias("cohort"), "months_since", "cohort_size", "customers", "amount",
        pct(F.col("customers"), F.col("cohort_size")).alias("retention"))


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every buying customer scored from 1 to 5 by how recently, how often and for how much they bought."""
    return customer_value_scores_of(Star.read(spark, folder))


def customer_value_scores_of(star: Star) -> DataFrame:
    """:func:`customer_value_scores` of any star.

    A score says how many fifths of all customers do worse.  With ``n`` customers, ``k`` fifths do
    worse than those whose value lies above the one at place ``ceil(k * n / 5)``, so four exact
    order statistics of each measure settle all scores and no customer is ranked against all others.
    """
    days = customer_rollup(star, {"purchase_date": F.col("purchase_date")})
    latest = days.select(F.max("purchase_date")).scalar()
    measures = days.groupBy("customer_id").agg(
        F.date_diff(latest, F.max("purchase_date")).alias("recency_days"), F.sum("purchases").alias("frequency"),
        F.sum("amount").cast("decimal(22,3)").alias("monetary"))
    goodness = {"recency": -F.col("recency_days"), "frequency": F.col("frequency"), "monetary": F.col("monetary")}
    wide = measures.select(*[c.cast("decimal(22,3)").alias(name) for name, c in goodness.items()])
    counts = value_counts(to_long(wide, goodness, value_type="decimal(22,3)"))
    places = lambda n: [-(-k * n // SCORES) - 1 for k in range(1, SCORES)]
    limits = values_at_ranks(counts, places)
    scores = []
    for name, value in goodness.items():
        score = F.lit(1)
        for limit in limits.get(name, ()):
            score = score + F.when(value > F.lit(limit), 1).otherwise(0)
        scores.append(score.cast("int").alias(f"{name}_score"))
    return measures.select("customer_id", "recency_days", "frequency", "monetary", *scores)


def channel_switching(spark: SparkSession, folder: str) -> DataFrame:
    """How customers move between the store and the web channels from one purchase to the next."""
    return channel_switching_of(Star.read(spark, folder))


def channel_switching_of(star: Star) -> DataFrame:
    """:func:`channel_switching` of any star.

    Purchases are put in order within a customer's day, and days are then joined by the last channel of the
    day before.  So a customer with a large share of all purchases is dealt out by day.
    """
    day = Window.partitionBy("customer_id", "purchase_date").orderBy("purchase_id", "channel_id")
    ordered = catalogued_purchases(star).select(
        "customer_id", "purchase_date", "channel_id", F.lag("channel_id").over(day).alias("before"),
        F.lead("channel_id").over(day).isNull().alias("last"))
    # a few rows a day: the pairs of channels that follow each other, and the day's first purchase with none before
    days = (ordered.groupBy("customer_id", "purchase_date", "before", "channel_id")
            .agg(F.count(F.lit(1)).alias("steps"), F.bool_or("last").alias("last"))
            .join(star.shopper.select("customer_id"), "customer_id")
            .withColumn("day", F.coalesce(F.unix_date("purchase_date"), F.lit(-1_000_000))))
    earlier = Window.partitionBy("customer_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    closing = F.last(F.when(F.col("last"), F.struct("channel_id", "purchase_date")), ignorenulls=True).over(earlier)
    steps = days.withColumn("closing", closing).select(
        "customer_id", F.coalesce("before", "closing.channel_id").alias("from_channel"), F.col("channel_id").alias("to_channel"), "steps",
        F.when(F.col("before").isNull(), F.date_diff("purchase_date", "closing.purchase_date")).otherwise(0).alias("days"))
    each = steps.where("from_channel IS NOT NULL").groupBy("customer_id", "from_channel", "to_channel").agg(
        F.sum("steps").alias("steps"), F.sum("days").alias("days"))
    moves = each.groupBy("from_channel", "to_channel").agg(
        F.sum("steps").alias("steps"), F.count(F.lit(1)).alias("customers"), F.sum("days").alias("days"))
    name = lambda side: star.channels.select(F.col("channel_id").alias(f"{side}_channel"), F.col("channel_name").alias(f"{side}_name"))
    leaving = F.sum("steps").over(Window.partitionBy("from_channel"))
    return moves.withColumn("leaving", leaving).join(name("from"), "from_channel").join(name("to"), "to_channel").select(
        "from_channel", "to_channel", "from_name", "to_name", "steps", "customers", pct("steps", "leaving").alias("share"),
        exact_mean("days", "steps").alias("mean_days"))
