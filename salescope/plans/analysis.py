"""Answer every fixed analysis question in one run, and build the chart datasets.

The sales questions all aggregate the same purchases, so the run first reduces them to
the sales cube (one row per customer, date, payment method and channel; see
:func:`salescope.operators.model.sales_cube`) and writes it once.  Every sales question
then reads that small table instead of the purchase table; customer questions read the
customer table.  Each answer is written as its own table of the run folder, and the run
returns an index of what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salescope.operators.model import sales_cube
from salescope.plans import sales, staging
from salescope.session import job_root
from salescope.sources import snapshot
from salescope.sources.tables import Star

INDEX_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("path", T.StringType()),
])


def _cube_star(spark: SparkSession, star: Star, snap: str) -> Star:
    path = snapshot.write_table(sales_cube(star), snap, "_sales_cube")
    return Star(shopper=star.shopper, purchases=spark.read.parquet(path),
                payments=star.payments, channels=star.channels)


def fixed_questions(star: Star, cube: Star) -> dict[str, Callable[[], DataFrame]]:
    """The fixed questions, each bound to the star (customer grain, raw purchases) or to
    the cube (sales aggregates)."""
    return {
        "basic_statistics": lambda: staging.basic_statistics_of(star),
        "monthly_distribution": lambda: sales.monthly_sales_of(cube).drop("avg_ticket"),
        "payment_distribution": lambda: sales.payment_distribution_of(cube),
        "channel_distribution": lambda: sales.channel_distribution_of(cube),
        "newsletter_distribution": lambda: sales.flag_distribution_of(star, "newsletter"),
        "voucher_distribution": lambda: sales.flag_distribution_of(star, "voucher"),
        "monthly_sales": lambda: sales.monthly_sales_of(cube),
        "extreme_months": lambda: sales.extreme_months_of(cube),
        "extreme_channels": lambda: sales.extreme_channels_of(cube),
        "payment_sales": lambda: sales.payment_sales_of(cube),
        "cash_vs_card": lambda: sales.cash_vs_card_of(cube),
        "monthly_promotions": lambda: sales.monthly_promotions_of(cube),
        "peak_promotion_months": lambda: sales.peak_promotion_months_of(cube),
        "age_segments": lambda: sales.age_segments_of(star),
        "gender_segments": lambda: sales.gender_segments_of(star),
        "promotion_segments": lambda: sales.promotion_segments_of(star),
        "age_spend_correlation": lambda: sales.age_spend_correlation_of(star),
        "gender_payment_association": lambda: sales.gender_payment_association_of(cube),
        "promotion_association": lambda: sales.promotion_association_of(star),
    }


def chart_questions(star: Star, cube: Star) -> dict[str, Callable[[], DataFrame]]:
    """The data behind the eight standard charts."""
    return {
        "chart_monthly_sales": lambda: sales.monthly_sales_with_extremes_of(cube),
        "chart_payment_methods": lambda: sales.payment_distribution_of(cube),
        "chart_channels": lambda: sales.channel_distribution_of(cube).orderBy("purchases", "channel_name"),
        "chart_newsletter_voucher": lambda: sales.flag_comparison_of(star),
        "chart_promotions_by_month": lambda: sales.monthly_promotions_of(cube),
        "chart_age_segments": lambda: sales.age_segments_of(star),
        "chart_gender_comparison": lambda: sales.gender_segments_of(star),
        "chart_age_spend_points": lambda: sales.customer_points_of(cube),
        "chart_age_spend_trend": lambda: sales.linear_trend_of(cube),
    }


def _write_all(spark: SparkSession, questions: dict[str, Callable[[], DataFrame]], snap: str,
               parallelism: int) -> DataFrame:
    """Write every answer as its own table; independent small jobs run side by side."""

    def one(item):
        name, build = item
        # No coalesce: the scatter points hold one row per customer; AQE already merges
        # the small partitions of the aggregated answers.
        path = snapshot.write_table(build(), snap, name)
        return name, spark.read.parquet(path).count(), path

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        written = list(pool.map(one, questions.items()))
    return spark.createDataFrame(written, INDEX_SCHEMA)


def run_questions(spark: SparkSession, star: Star, root: str, charts: bool = False,
                  parallelism: int = 8) -> tuple[str, DataFrame]:
    """Answer the fixed questions (or build the chart datasets) into a new published
    snapshot under ``root``; return the snapshot folder and its index."""
    snap = snapshot.new_snapshot(root)
    cube = _cube_star(spark, star, snap)
    questions = chart_questions(star, cube) if charts else fixed_questions(star, cube)
    index = _write_all(spark, questions, snap, parallelism)
    snapshot.write_table(index.coalesce(1), snap, "_index")
    snapshot.publish(spark, root, snap)
    return snap, spark.read.parquet(f"{snap}/_index")


def analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every fixed analysis question over the star of ``folder``; each answer is
    stored as its own table.  Returns the index: question, rows and table path."""
    _, index = run_questions(spark, Star.read(spark, folder), job_root(spark, "analysis_run", folder))
    return index


def chart_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Write the data behind the eight standard charts; returns the index of tables."""
    _, index = run_questions(spark, Star.read(spark, folder), job_root(spark, "chart_datasets", folder), charts=True)
    return index
