"""The fixed sales questions over the loaded star.

Every public function takes ``(spark, folder)``, reads the star tables of ``folder`` and
returns a lazy DataFrame; the ``*_of`` variants take a :class:`Star` of DataFrames so that
callers can run the same question over any source.

Grain rules: customer measures (age, gender, flags, supplied yearly spend and purchase
count) are aggregated over the customer table, once per customer; purchase measures over
the sales set (purchases whose customer, payment method and channel exist).  Money, means
and shares are rounded once, half away from zero, from their exact values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions import labels as L
from salescope.functions.numeric import exact_mean, pct, rounded_ratio, round_half_up
from salescope.operators.model import catalogued_purchases, customer_rollup
from salescope.operators.stats import chi_square, dense_counts, linear_trend, pearson
from salescope.sources.tables import Star

def _all_rows():
    """A whole-table window, used only over results bounded by a catalogue or the 12
    months: the single partition it needs holds a handful of rows."""
    return Window.partitionBy()


def _star(spark: SparkSession, folder: str) -> Star:
    return Star.read(spark, folder)


# --------------------------------------------------------------------------- months


def _by_month(star: Star, customer_columns=()) -> DataFrame:
    return customer_rollup(star, {"month": L.month_number("purchase_date")}, customer_columns)


def monthly_sales_of(star: Star) -> DataFrame:
    m = (_by_month(star).where(F.col("month").isNotNull())
         .groupBy("month").agg(F.sum("purchases").alias("purchases"), F.sum("amount").alias("total")))
    return m.select(
        F.col("month").cast("smallint").alias("month"),
        L.month_name("month").alias("month_name"),
        F.col("purchases").cast("long").alias("purchases"),
        round_half_up("total", 2).alias("amount"),
        exact_mean("total", "purchases", scale=3).alias("avg_ticket"),
    )


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, amount and average ticket per calendar month (year ignored)."""
    return monthly_sales_of(_star(spark, folder))


def monthly_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Number and amount of sales per calendar month (year ignored)."""
    return monthly_sales_of(_star(spark, folder)).drop("avg_ticket")


def year_month_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales keyed by calendar year and month, so other years stay apart."""
    star = _star(spark, folder)
    m = (customer_rollup(star, {"year_month": L.year_month("purchase_date")})
         .where(F.col("year_month").isNotNull())
         .groupBy("year_month").agg(F.sum("purchases").alias("purchases"), F.sum("amount").alias("total")))
    return m.select(
        "year_month",
        F.col("purchases").cast("long").alias("purchases"),
        round_half_up("total", 2).alias("amount"),
        exact_mean("total", "purchases", scale=3).alias("avg_ticket"),
    )


def _best_and_worst(months: DataFrame) -> DataFrame:
    picked = months.agg(
        F.min_by(F.struct("month", "month_name", "amount"),
                 F.struct(-F.col("amount"), F.col("month"))).alias("best"),
        F.min_by(F.struct("month", "month_name", "amount"),
                 F.struct(F.col("amount"), F.col("month"))).alias("worst"),
    ).where(F.col("best").isNotNull())
    return picked.select(F.inline(F.array(
        F.struct(F.lit("best").alias("extreme"), F.col("best.month").alias("month"),
                 F.col("best.month_name").alias("month_name"), F.col("best.amount").alias("amount")),
        F.struct(F.lit("worst").alias("extreme"), F.col("worst.month").alias("month"),
                 F.col("worst.month_name").alias("month_name"), F.col("worst.amount").alias("amount")),
    )))


def extreme_months_of(star: Star) -> DataFrame:
    return _best_and_worst(monthly_sales_of(star))


def extreme_months(spark: SparkSession, folder: str) -> DataFrame:
    """Best and worst month by rounded total amount; ties go to the earlier month."""
    return extreme_months_of(_star(spark, folder))


def monthly_sales_with_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Every month's sales figures with the best and worst month marked."""
    return monthly_sales_with_extremes_of(_star(spark, folder))


def monthly_sales_with_extremes_of(star: Star) -> DataFrame:
    months = monthly_sales_of(star)
    best = F.row_number().over(Window.orderBy(F.desc("amount"), F.asc("month"))) == 1
    worst = F.row_number().over(Window.orderBy(F.asc("amount"), F.asc("month"))) == 1
    return months.withColumns({"is_best": best, "is_worst": worst})


def monthly_promotions_of(star: Star) -> DataFrame:
    r = _by_month(star, ("newsletter", "voucher")).where(F.col("month").isNotNull())
    m = r.groupBy("month").agg(
        F.sum(F.when(F.col("newsletter") == 1, F.col("purchases")).otherwise(0)).alias("nl"),
        F.sum(F.when(F.col("voucher") == 1, F.col("purchases")).otherwise(0)).alias("vo"),
    )
    return m.select(
        F.col("month").cast("smallint").alias("month"),
        L.month_name("month").alias("month_name"),
        F.col("nl").cast("long").alias("newsletter_purchases"),
        F.col("vo").cast("long").alias("voucher_purchases"),
    )


def monthly_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, purchases made by newsletter subscribers and by voucher users."""
    return monthly_promotions_of(_star(spark, folder))


def peak_promotion_months(spark: SparkSession, folder: str) -> DataFrame:
    """Month with most newsletter purchases and month with most voucher purchases."""
    return peak_promotion_months_of(_star(spark, folder))


def peak_promotion_months_of(star: Star) -> DataFrame:
    m = monthly_promotions_of(star)
    picked = m.agg(
        F.min_by(F.struct("month", "month_name", F.col("newsletter_purchases").alias("n")),
                 F.struct(-F.col("newsletter_purchases"), F.col("month"))).alias("nl"),
        F.min_by(F.struct("month", "month_name", F.col("voucher_purchases").alias("n")),
                 F.struct(-F.col("voucher_purchases"), F.col("month"))).alias("vo"),
    ).where(F.col("nl").isNotNull())
    return picked.select(F.inline(F.array(
        F.struct(F.lit("newsletter").alias("promotion"), F.col("nl.month").alias("month"),
                 F.col("nl.month_name").alias("month_name"), F.col("nl.n").alias("purchases")),
        F.struct(F.lit("voucher").alias("promotion"), F.col("vo.month").alias("month"),
                 F.col("vo.month_name").alias("month_name"), F.col("vo.n").alias("purchases")),
    )))


# ------------------------------------------------------------- payment and channel


def _named(star: Star, code: str, catalogue: DataFrame, extra=()) -> DataFrame:
    """Sales per catalogue code with the catalogue columns attached."""
    r = customer_rollup(star, {code: F.col(code)})
    per_code = r.groupBy(code).agg(F.sum("purchases").alias("purchases"), F.sum("amount").alias("total"))
    return per_code.join(catalogue, code)


def _distribution(star: Star, code: str, name: str, catalogue: DataFrame) -> DataFrame:
    per = (_named(star, code, catalogue)
           .groupBy(name).agg(F.sum("purchases").alias("purchases"), F.sum("total").alias("total")))
    return per.select(
        name,
        F.col("purchases").cast("long").alias("purchases"),
        round_half_up("total", 2).alias("amount"),
        pct(F.col("purchases"), F.sum("purchases").over(_all_rows())).alias("pct"),
    )


def payment_distribution_of(star: Star) -> DataFrame:
    return _distribution(star, "payment_id", "payment_name", star.payments)


def channel_distribution_of(star: Star) -> DataFrame:
    return _distribution(star, "channel_id", "channel_name", star.channels)


def payment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per payment method with its share of the number of purchases."""
    return payment_distribution_of(_star(spark, folder))


def channel_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per channel, the physical store included, with its share of purchases."""
    return channel_distribution_of(_star(spark, folder))


def payment_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Number and amount of sales per payment method with its cash flag."""
    return payment_sales_of(_star(spark, folder))


def payment_sales_of(star: Star) -> DataFrame:
    per = (_named(star, "payment_id", star.payments)
           .groupBy("payment_name", "is_cash")
           .agg(F.sum("purchases").alias("purchases"), F.sum("total").alias("total")))
    return per.select("payment_name", "is_cash", F.col("purchases").cast("long").alias("purchases"),
                      round_half_up("total", 2).alias("amount"))


def cash_vs_card(spark: SparkSession, folder: str) -> DataFrame:
    """Cash sales against every other payment method, with each side's share of amount."""
    return cash_vs_card_of(_star(spark, folder))


def cash_vs_card_of(star: Star) -> DataFrame:
    group = F.when(F.col("is_cash"), F.lit(L.CASH_GROUP)).otherwise(F.lit(L.CARD_GROUP))
    per = (_named(star, "payment_id", star.payments)
           .groupBy(group.alias("group_name"))
           .agg(F.sum("purchases").alias("purchases"), F.sum("total").alias("total")))
    return per.select(
        "group_name",
        F.col("purchases").cast("long").alias("purchases"),
        round_half_up("total", 2).alias("amount"),
        rounded_ratio(F.col("total"), F.sum("total").over(_all_rows()), scale=3, factor=100).alias("pct"),
    )


def extreme_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Most and least used channel by purchases; ties go to the first name."""
    return extreme_channels_of(_star(spark, folder))


def extreme_channels_of(star: Star) -> DataFrame:
    d = channel_distribution_of(star)
    picked = d.agg(
        F.min_by(F.struct("channel_name", "purchases"),
                 F.struct(-F.col("purchases"), F.col("channel_name"))).alias("most"),
        F.min_by(F.struct("channel_name", "purchases"),
                 F.struct(F.col("purchases"), F.col("channel_name"))).alias("least"),
    ).where(F.col("most").isNotNull())
    return picked.select(F.inline(F.array(
        F.struct(F.lit("most").alias("extreme"), F.col("most.channel_name").alias("channel_name"),
                 F.col("most.purchases").alias("purchases")),
        F.struct(F.lit("least").alias("extreme"), F.col("least.channel_name").alias("channel_name"),
                 F.col("least.purchases").alias("purchases")),
    )))


# ------------------------------------------------------------------- customers


def flag_distribution_of(star: Star, flag: str) -> DataFrame:
    per = star.shopper.groupBy(flag).agg(F.count(F.lit(1)).alias("customers"))
    return per.select(
        F.col(flag).cast("smallint").alias(flag),
        L.flag_name(flag).alias("label"),
        F.col("customers").cast("long").alias("customers"),
        pct(F.col("customers"), F.sum("customers").over(_all_rows())).alias("pct"),
    )


def newsletter_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by newsletter code with their share; null is its own group."""
    return flag_distribution_of(_star(spark, folder), "newsletter")


def voucher_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by voucher code with their share; null is its own group."""
    return flag_distribution_of(_star(spark, folder), "voucher")


def flag_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Customer counts for newsletter and voucher by yes/no state, zeros included."""
    return flag_comparison_of(_star(spark, folder))


def flag_comparison_of(star: Star) -> DataFrame:
    s = star.shopper
    c = s.agg(
        F.count(F.lit(1)).alias("all"),
        F.count_if(F.col("newsletter") == 1).alias("nl"),
        F.count_if(F.col("voucher") == 1).alias("vo"),
    )
    return c.select(F.inline(F.array(
        F.struct(F.lit("No").alias("state"), (F.col("all") - F.col("nl")).alias("newsletter_customers"),
                 (F.col("all") - F.col("vo")).alias("voucher_customers")),
        F.struct(F.lit("Si").alias("state"), F.col("nl").alias("newsletter_customers"),
                 F.col("vo").alias("voucher_customers")),
    )))


def _segment_measures():
    return [
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_spend").alias("spend_total"),
        F.count("total_spend").alias("spend_n"),
        F.sum("purchase_count").alias("pc_total"),
        F.count("purchase_count").alias("pc_n"),
    ]


def age_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's ten-year age band and its sort ordinal."""
    s = _star(spark, folder).shopper
    return s.select("customer_id", L.age_band("age").alias("age_band"),
                    L.age_band_order("age").alias("band_order"))


def age_segments_of(star: Star) -> DataFrame:
    per = (star.shopper
           .groupBy(L.age_band("age").alias("age_band"), L.age_band_order("age").alias("band_order"))
           .agg(*_segment_measures()))
    return per.select(
        "age_band", "band_order",
        F.col("customers").cast("long").alias("customers"),
        exact_mean("spend_total", "spend_n", scale=2).alias("mean_spend"),
        exact_mean("pc_total", "pc_n").alias("mean_purchases"),
        round_half_up("spend_total", 2).alias("segment_spend"),
    )


def age_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customer count and spending per ten-year age band."""
    return age_segments_of(_star(spark, folder))


def gender_segments_of(star: Star) -> DataFrame:
    per = star.shopper.groupBy("gender").agg(
        *_segment_measures(), F.sum("age").alias("age_total"), F.count("age").alias("age_n"))
    return per.select(
        F.col("gender").cast("smallint").alias("gender"),
        L.gender_name("gender").alias("gender_name"),
        F.col("customers").cast("long").alias("customers"),
        exact_mean("age_total", "age_n", digits=1).alias("mean_age"),
        exact_mean("spend_total", "spend_n", scale=2).alias("mean_spend"),
        exact_mean("pc_total", "pc_n").alias("mean_purchases"),
        round_half_up("spend_total", 2).alias("segment_spend"),
    )


def gender_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customer counts, mean age and spending per gender code."""
    return gender_segments_of(_star(spark, folder))


def promotion_segments_of(star: Star) -> DataFrame:
    per = star.shopper.groupBy("newsletter", "voucher").agg(*_segment_measures())
    return per.select(
        F.col("newsletter").cast("smallint").alias("newsletter"),
        F.col("voucher").cast("smallint").alias("voucher"),
        L.flag_name("newsletter").alias("newsletter_name"),
        L.flag_name("voucher").alias("voucher_name"),
        F.col("customers").cast("long").alias("customers"),
        exact_mean("spend_total", "spend_n", scale=2).alias("mean_spend"),
        exact_mean("pc_total", "pc_n").alias("mean_purchases"),
    )


def promotion_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customer count and spending per newsletter x voucher combination."""
    return promotion_segments_of(_star(spark, folder))


def _code_text(c: str):
    return F.coalesce(F.col(c).cast("string"), F.lit("null"))


def customer_segment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Age band, gender and promotion segmentations in one long table.

    One scan of the customer table: the three segmentations are grouping sets of a
    single aggregation.
    """
    return customer_segment_report_of(_star(spark, folder))


def customer_segment_report_of(star: Star) -> DataFrame:
    band, order = L.age_band("age").alias("age_band"), L.age_band_order("age").alias("band_order")
    shaped = star.shopper.select(band, order, "gender", "newsletter", "voucher", "total_spend", "purchase_count")
    sets = [[F.col("age_band"), F.col("band_order")], [F.col("gender")], [F.col("newsletter"), F.col("voucher")]]
    per = shaped.groupingSets(sets, "age_band", "band_order", "gender", "newsletter", "voucher").agg(
        *_segment_measures(), F.grouping("age_band").alias("_g_age"), F.grouping("gender").alias("_g_gender"))
    segmentation = (F.when(F.col("_g_age") == 0, F.lit("age"))
                    .when(F.col("_g_gender") == 0, F.lit("gender")).otherwise(F.lit("promotion")))
    segment = (F.when(F.col("_g_age") == 0, F.col("age_band"))
               .when(F.col("_g_gender") == 0, _code_text("gender"))
               .otherwise(F.concat_ws("/", _code_text("newsletter"), _code_text("voucher"))))
    label = (F.when(F.col("_g_age") == 0, F.col("age_band"))
             .when(F.col("_g_gender") == 0, L.gender_name("gender"))
             .otherwise(F.concat_ws("/", L.flag_name("newsletter"), L.flag_name("voucher"))))
    return per.select(
        segmentation.alias("segmentation"), segment.alias("segment"), label.alias("label"),
        F.col("customers").cast("long").alias("customers"),
        exact_mean("spend_total", "spend_n", scale=2).alias("mean_spend"),
        exact_mean("pc_total", "pc_n").alias("mean_purchases"),
    )


def _flag_distributions(star: Star) -> DataFrame:
    """Newsletter and voucher distributions from one scan of the customer table."""
    per = star.shopper.groupingSets([[F.col("newsletter")], [F.col("voucher")]], "newsletter", "voucher").agg(
        F.count(F.lit(1)).alias("n"), F.grouping("newsletter").alias("_g_nl"))
    flag = F.when(F.col("_g_nl") == 0, F.lit("newsletter")).otherwise(F.lit("voucher"))
    code = F.when(F.col("_g_nl") == 0, F.col("newsletter")).otherwise(F.col("voucher"))
    shaped = per.select(flag.alias("distribution"), code.alias("code"), "n")
    return shaped.select(
        "distribution", F.coalesce(F.col("code").cast("string"), F.lit("null")).alias("category"),
        L.flag_name("code").alias("label"), F.col("n").cast("long").alias("n"),
        F.lit(None).cast("double").alias("amount"),
        pct(F.col("n"), F.sum("n").over(Window.partitionBy("distribution"))).alias("pct"))


def _sales_distributions(star: Star) -> DataFrame:
    """Month, payment and channel distributions from one scan of the purchases: they are
    rolled up once by customer, month, payment method and channel, and the three
    distributions are grouping sets of one aggregation over that reduced table."""
    r = customer_rollup(star, {"month": L.month_number("purchase_date"), "payment_id": F.col("payment_id"),
                               "channel_id": F.col("channel_id")})
    per = r.groupingSets([[F.col("month")], [F.col("payment_id")], [F.col("channel_id")]],
                         "month", "payment_id", "channel_id").agg(
        F.sum("purchases").alias("purchases"), F.sum("amount").alias("total"),
        F.grouping("month").alias("_g_month"), F.grouping("payment_id").alias("_g_payment"))
    names = (per
             .join(star.payments.select("payment_id", "payment_name"), "payment_id", "left")
             .join(star.channels.select("channel_id", "channel_name"), "channel_id", "left"))
    distribution = (F.when(F.col("_g_month") == 0, F.lit("month"))
                    .when(F.col("_g_payment") == 0, F.lit("payment")).otherwise(F.lit("channel")))
    category = (F.when(F.col("_g_month") == 0, F.col("month").cast("string"))
                .when(F.col("_g_payment") == 0, F.col("payment_name")).otherwise(F.col("channel_name")))
    label = (F.when(F.col("_g_month") == 0, L.month_name("month"))
             .when(F.col("_g_payment") == 0, F.col("payment_name")).otherwise(F.col("channel_name")))
    # month, payment and channel rows are few (12 months and the catalogues)
    grouped = (names.where(category.isNotNull())
               .groupBy(distribution.alias("distribution"), category.alias("category"), label.alias("label"))
               .agg(F.sum("purchases").alias("n"), F.sum("total").alias("total")))
    share = pct(F.col("n"), F.sum("n").over(Window.partitionBy("distribution")))
    return grouped.select(
        "distribution", "category", "label", F.col("n").cast("long").alias("n"),
        round_half_up("total", 2).alias("amount"),
        F.when(F.col("distribution") == "month", F.lit(None).cast("double")).otherwise(share).alias("pct"))


def all_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Month, payment, channel, newsletter and voucher distributions in one long table.

    One scan of the purchases (three grouping sets over one reduced rollup) and one of
    the customers (two grouping sets).
    """
    star = _star(spark, folder)
    return _sales_distributions(star).unionByName(_flag_distributions(star))


# ------------------------------------------------------------- customer points


def _buying_customers(star: Star) -> DataFrame:
    """Distinct customers with at least one sales-set purchase (reduced map-side)."""
    return catalogued_purchases(star).select("customer_id").distinct()


def customer_points_of(star: Star) -> DataFrame:
    return (star.shopper.join(_buying_customers(star), "customer_id", "left_semi")
            .select("customer_id", "age", "total_spend"))


def customer_points(spark: SparkSession, folder: str) -> DataFrame:
    """Age and yearly spend of every customer with at least one sale, once each."""
    return customer_points_of(_star(spark, folder))


def share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each buying customer's sales amount and its percentage of all sales."""
    star = _star(spark, folder)
    per = customer_rollup(star, {})
    # The grand total is a scalar subquery: computed once, then applied to every row
    # without moving the per-customer rows.
    grand = per.agg(F.sum("amount")).scalar()
    return per.select(
        "customer_id",
        F.col("purchases").cast("long").alias("purchases"),
        round_half_up("amount", 2).alias("amount"),
        rounded_ratio(F.col("amount"), grand, scale=3, factor=100).alias("share"),
    )


def customer_purchase_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's supplied yearly totals next to the purchases recorded for them."""
    star = _star(spark, folder)
    recorded = star.purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("recorded_purchases"), F.sum("amount").alias("recorded_amount"))
    joined = star.shopper.join(recorded, "customer_id", "left")
    rec_n = F.coalesce(F.col("recorded_purchases"), F.lit(0).cast("long"))
    rec_amount = F.coalesce(F.col("recorded_amount"), F.lit(0).cast("decimal(22,3)")).cast("decimal(22,3)")
    return joined.select(
        "customer_id",
        F.col("purchase_count").alias("supplied_purchases"),
        rec_n.alias("recorded_purchases"),
        F.col("total_spend").alias("supplied_spend"),
        rec_amount.alias("recorded_amount"),
        (rec_n == F.col("purchase_count")).alias("count_matches"),
        (F.col("total_spend") - rec_amount).cast("decimal(23,3)").alias("spend_gap"),
    )


# --------------------------------------------------------------- associations


def contingency_table_of(star: Star) -> DataFrame:
    return dense_counts(_gender_payment_counts(star), "gender_name", "payment_name")


def contingency_table(spark: SparkSession, folder: str) -> DataFrame:
    """Dense counts of gender label against payment method over the sales rows."""
    return contingency_table_of(_star(spark, folder))


def chi_square_channel_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test with Cramér's V of sales channel against payment method."""
    star = _star(spark, folder)
    r = customer_rollup(star, {"payment_id": F.col("payment_id"), "channel_id": F.col("channel_id")},
                        amount=False)
    per = r.groupBy("payment_id", "channel_id").agg(F.sum("purchases").alias("n"))
    counts = (per.join(star.payments.select("payment_id", "payment_name"), "payment_id")
              .join(star.channels.select("channel_id", "channel_name"), "channel_id")
              .groupBy("channel_name", "payment_name").agg(F.sum("n").alias("n")))
    return chi_square(counts, "channel_name", "payment_name")


def _gender_payment_counts(star: Star) -> DataFrame:
    """Observed (gender label, payment method) cells over the sales rows."""
    r = customer_rollup(star, {"payment_id": F.col("payment_id")}, ("gender",), amount=False)
    return (r.join(star.payments.select("payment_id", "payment_name"), "payment_id")
            .groupBy(L.gender_name("gender").alias("gender_name"), "payment_name")
            .agg(F.sum("purchases").alias("n")))


def gender_payment_association_of(star: Star) -> DataFrame:
    test = chi_square(_gender_payment_counts(star), "gender_name", "payment_name")
    return test.select("n", "dof", "chi2", "p", "cramers_v", "significant")


def gender_payment_association(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test of gender against payment method, one count per purchase."""
    return gender_payment_association_of(_star(spark, folder))


def promotion_association_of(star: Star) -> DataFrame:
    counts = (star.shopper.where(F.col("newsletter").isNotNull() & F.col("voucher").isNotNull())
              .groupBy("newsletter", "voucher").agg(F.count(F.lit(1)).alias("n")))
    test = chi_square(counts, "newsletter", "voucher")
    return test.select("n", "dof", "chi2", "p", "cramers_v", "significant")


def promotion_association(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test of newsletter against voucher, one count per customer."""
    return promotion_association_of(_star(spark, folder))


def age_spend_correlation_of(star: Star) -> DataFrame:
    return pearson(star.shopper, "age", "total_spend").select(
        F.lit("edad").alias("variable_x"), F.lit("venta_total").alias("variable_y"),
        "r", "p", "significant", "n")


def age_spend_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of customer age and yearly spend with its p-value."""
    return age_spend_correlation_of(_star(spark, folder))


def linear_trend_of(star: Star) -> DataFrame:
    t = linear_trend(customer_points_of(star), "age", "total_spend")
    return t.select("n", "r", "slope", "intercept",
                    F.col("min_x").cast("int").alias("min_age"), F.col("max_x").cast("int").alias("max_age"),
                    "fit_at_min", "fit_at_max")


def linear_trend_age_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of yearly spend on age over the buying customers."""
    return linear_trend_of(_star(spark, folder))


def association_report(spark: SparkSession, folder: str) -> DataFrame:
    """Gender x payment, newsletter x voucher and age x spend tests in one table."""
    star = _star(spark, folder)
    cols = ["test", "statistic", "dof", "p", "effect", "n", "significant"]
    gp = gender_payment_association_of(star).select(
        F.lit("gender_payment").alias("test"), F.col("chi2").alias("statistic"), "dof", "p",
        F.col("cramers_v").alias("effect"), "n", "significant")
    nv = promotion_association_of(star).select(
        F.lit("newsletter_voucher").alias("test"), F.col("chi2").alias("statistic"), "dof", "p",
        F.col("cramers_v").alias("effect"), "n", "significant")
    ages = age_spend_correlation_of(star).select(
        F.lit("age_spend").alias("test"), F.col("r").alias("statistic"),
        F.lit(None).cast("int").alias("dof"), "p", F.col("r").alias("effect"), "n", "significant")
    return gp.select(cols).unionByName(nv.select(cols)).unionByName(ages.select(cols))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """All sales reduced to one row per customer, date, payment method and channel."""
    keys = {c: F.col(c) for c in ("purchase_date", "payment_id", "channel_id")}
    cube = customer_rollup(Star.read(spark, folder), keys)
    return cube.select("customer_id", *keys, "purchases", F.col("amount").cast("decimal(22,3)").alias("amount"))
