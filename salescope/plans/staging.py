"""Profiling and validation of the staging rows, and integrity checks of the star.

Staging rows (``staged_sale``) are typed but unconstrained: any column may be null, rows
repeat and customer ids repeat with other values.  These questions measure that before a
load, and check the loaded star against its keys and catalogues.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions import labels as L
from salescope.functions.numeric import exact_mean, pct
from salescope.operators import profile
from salescope.schema import CODED_COLUMNS, CUSTOMER_COLUMNS, NUMERIC_COLUMNS, STAGED_COLUMNS
from salescope.sources.tables import Star, read_table


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staged_sale")


# ----------------------------------------------------------------- rule books


def in_2021(date_col: str = "purchase_date") -> Column:
    return F.col(date_col).between(F.lit("2021-01-01").cast("date"), F.lit("2021-12-31").cast("date"))


def range_rules() -> list[tuple[str, Column]]:
    """Plausibility rules of the staging profile; a null date breaks the year rule."""
    return [
        ("Edad entre 18 y 100", (F.col("age") < 18) | (F.col("age") > 100)),
        ("Montos estrictamente positivos", (F.col("total_spend") <= 0) | (F.col("amount") <= 0)),
        ("Fecha dentro del anio 2021",
         F.col("purchase_date").isNull() | (F.year("purchase_date") != 2021)),
        ("N_Compras mayor o igual a 1", F.col("purchase_count") < 1),
    ]


def check_rules() -> list[tuple[str, Column]]:
    """Check constraints of the customer and purchase tables, as violation conditions.

    A check passes on null, as in SQL; nulls are the business of the not-null rules.
    """
    return [
        ("age", ~F.col("age").between(18, 100)),
        ("gender", ~F.col("gender").isin(0, 1)),
        ("total_spend", F.col("total_spend") <= 0),
        ("purchase_count", F.col("purchase_count") < 1),
        ("newsletter", ~F.col("newsletter").isin(0, 1)),
        ("voucher", ~F.col("voucher").isin(0, 1)),
        ("purchase_date", ~in_2021()),
        ("amount", F.col("amount") <= 0),
        ("session_seconds", F.col("session_seconds") <= 0),
    ]


def domain_rules() -> list[tuple[str, Column]]:
    """A non-null code outside its allowed list."""
    return [(c, ~F.col(c).isin(*allowed)) for c, allowed in L.ALLOWED_CODES.items()]


# --------------------------------------------------------------- profile queries


def missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and share of every staging column."""
    return profile.missing_values(_staged(spark, folder), STAGED_COLUMNS)


def duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus whole-row copies, surplus customer-key copies and distinct customer keys."""
    return profile.duplicate_summary(_staged(spark, folder), "customer_id", STAGED_COLUMNS)


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Number of staging rows, columns and the purchase date span."""
    return profile.dataset_overview(_staged(spark, folder).select(*STAGED_COLUMNS), "purchase_date")


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, median, mode, deviation, min and max of each numeric staging column."""
    return profile.describe_numeric(_staged(spark, folder), NUMERIC_COLUMNS)


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, fences and values outside 1.5 IQR of each numeric staging column."""
    return profile.iqr_outliers(_staged(spark, folder), NUMERIC_COLUMNS)


def decimal_scale_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Money values by the number of decimals they really use."""
    return profile.decimal_scale_profile(_staged(spark, folder), ("total_spend", "amount"))


def derived_column_check(spark: SparkSession, folder: str, tolerance: str = "0.0005") -> DataFrame:
    """Whether the purchase amount is the yearly spend divided by the purchase count.

    The comparison is exact: ``|amount * count - spend| <= tolerance * |count|``.
    """
    s = _staged(spark, folder)
    usable = (F.col("amount").isNotNull() & F.col("total_spend").isNotNull()
              & F.col("purchase_count").isNotNull() & (F.col("purchase_count") != 0))
    count = F.col("purchase_count").cast("decimal(5,0)")
    gap = F.abs(F.col("amount") * count - F.col("total_spend"))
    close = gap <= F.lit(tolerance).cast("decimal(10,6)") * F.abs(count)
    agg = s.agg(F.count_if(usable).alias("checked"), F.count_if(usable & close).alias("matches"))
    return agg.select("checked", "matches", pct(F.col("matches"), F.col("checked")).alias("pct"))


def catalogs_of(star: Star) -> DataFrame:
    """Every code-to-label list as ``(dimension, code, label, flag)``."""
    spark = star.payments.sparkSession
    schema = T.StructType([T.StructField("dimension", T.StringType()), T.StructField("code", T.ShortType()),
                           T.StructField("label", T.StringType()), T.StructField("flag", T.BooleanType())])
    fixed = ([("gender", k, v, None) for k, v in L.GENDER_LABELS.items()]
             + [(d, k, v, None) for d in ("newsletter", "voucher") for k, v in L.FLAG_LABELS.items()]
             + [("month", i + 1, name, None) for i, name in enumerate(L.MONTH_NAMES)])
    payments = star.payments.select(F.lit("payment").alias("dimension"), F.col("payment_id").cast("smallint"),
                                    "payment_name", "is_cash")
    channels = star.channels.select(F.lit("channel").alias("dimension"), F.col("channel_id").cast("smallint"),
                                    "channel_name", "is_online")
    return (spark.createDataFrame(fixed, schema)
            .unionByName(payments.toDF(*schema.names))
            .unionByName(channels.toDF(*schema.names)))


def catalogs(spark: SparkSession, folder: str) -> DataFrame:
    """Code-to-label lists of gender, flags, months, payment methods and channels."""
    return catalogs_of(Star.read(spark, folder))


def _code_labels(star: Star) -> DataFrame:
    """Labels keyed by the staging column they decode."""
    column = {"gender": "gender", "newsletter": "newsletter", "voucher": "voucher",
              "payment": "payment_id", "channel": "channel_id"}
    mapping = F.create_map(*[F.lit(x) for kv in column.items() for x in kv])
    return (catalogs_of(star).where(F.col("dimension") != "month")
            .select(F.element_at(mapping, F.col("dimension")).alias("column_name"), "code", "label"))


def category_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows per observed code of each coded column, with label and share."""
    labels = _code_labels(Star.read(spark, folder))
    return profile.code_frequencies(_staged(spark, folder), CODED_COLUMNS, labels)


def domain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Found, allowed and invalid codes of each coded staging column, and its nulls."""
    return domain_check_of(_staged(spark, folder))


def domain_check_of(s: DataFrame) -> DataFrame:
    """:func:`domain_check` of any staging rows.

    Codes are ``smallint``, so a column's list of found codes has a hard size bound.
    """
    long = s.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("smallint").alias("code")) for c in CODED_COLUMNS
    ])).alias("kv")).select("kv.*")
    per_code = long.groupBy("column_name", "code").agg(F.count(F.lit(1)).alias("rows"))
    summary = per_code.groupBy("column_name").agg(
        F.sort_array(F.collect_list("code")).alias("found"),
        F.sum(F.when(F.col("code").isNull(), F.col("rows")).otherwise(0)).alias("nulls"))
    schema = T.StructType([T.StructField("column_name", T.StringType()), T.StructField("_order", T.IntegerType()),
                           T.StructField("allowed", T.ArrayType(T.ShortType()))])
    spec = s.sparkSession.createDataFrame(
        [(c, i, list(L.ALLOWED_CODES[c])) for i, c in enumerate(CODED_COLUMNS)], schema)
    joined = spec.join(F.broadcast(summary), "column_name", "left")
    found = F.coalesce(F.col("found"), F.array().cast("array<smallint>"))
    invalid = F.array_except(found, F.col("allowed"))
    nulls = F.coalesce(F.col("nulls"), F.lit(0)).cast("long")
    return joined.orderBy("_order").select(
        "column_name", found.alias("found"), "allowed", invalid.alias("invalid"), nulls.alias("nulls"),
        F.when((F.size(invalid) == 0) & (nulls == 0), F.lit("OK")).otherwise(F.lit("FALLA")).alias("status"))


def range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each plausibility rule, with OK or REVISAR."""
    counts = profile.rule_counts(_staged(spark, folder), range_rules())
    return counts.select("rule", "rows",
                         F.when(F.col("rows") == 0, F.lit("OK")).otherwise(F.lit("REVISAR")).alias("status"))


def constraint_rules() -> list[tuple[str, Column]]:
    return ([(f"not_null:{c}", F.col(c).isNull()) for c in STAGED_COLUMNS]
            + [(f"check:{c}", cond) for c, cond in check_rules()])


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each not-null and check rule of the customer and purchase tables."""
    counts = profile.rule_counts(_staged(spark, folder), constraint_rules(), count_name="violations")
    return counts.select("rule", "violations", (F.col("violations") == 0).alias("ok"))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys that would break the customer primary key: null or on 2+ rows."""
    s = _staged(spark, folder)
    per_key = s.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*STAGED_COLUMNS)).alias("distinct_rows"))
    bad = per_key.where(F.col("customer_id").isNull() | (F.col("rows") > 1))
    kind = (F.when(F.col("customer_id").isNull(), F.lit("null"))
            .when(F.col("distinct_rows") == 1, F.lit("copies")).otherwise(F.lit("conflict")))
    return bad.select("customer_id", "rows", F.col("distinct_rows").cast("long").alias("distinct_rows"),
                      kind.alias("kind"))


def collapse_customer_copies_of(staged: DataFrame) -> DataFrame:
    tuples = (staged.where(F.col("customer_id").isNotNull())
              .groupBy(*CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("copies")))
    per_id = tuples.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_tuples"))
    return (tuples.join(per_id, "customer_id")
            .select(*CUSTOMER_COLUMNS, "copies", (F.col("_tuples") > 1).alias("conflict")))


def collapse_customer_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Identical customer rows merged with their copy count; disagreeing ids flagged."""
    return collapse_customer_copies_of(_staged(spark, folder))


def staged_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, domain, constraint, key and catalogue checks of staging in one table."""
    s = _staged(spark, folder)
    star = Star.read(spark, folder)
    rules = ([(f"missing\t{c}", F.col(c).isNull()) for c in STAGED_COLUMNS]
             + [(f"domain\t{c}", cond) for c, cond in domain_rules()]
             + [(f"constraint\t{c}", cond) for c, cond in check_rules()])
    one_pass = profile.rule_counts(s, rules)
    total = s.select(F.count(F.lit(1))).scalar()
    keyed = (s.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
             .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"))
             .select(F.lit("key\tcustomer_id").alias("rule"), "rows"))
    parts = [one_pass.select("rule", "rows"), keyed]
    for code, cat in (("payment_id", star.payments), ("channel_id", star.channels)):
        per_code = s.where(F.col(code).isNotNull()).groupBy(code).agg(F.count(F.lit(1)).alias("n"))
        unknown = per_code.join(cat.select(code), code, "left_anti")
        parts.append(unknown.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"))
                     .select(F.lit(f"catalogue\t{code}").alias("rule"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    name = F.split(F.col("rule"), "\t")
    return out.select(name[0].alias("check_name"), name[1].alias("subject"),
                      F.col("rows").cast("long").alias("rows"), pct(F.col("rows"), total).alias("pct"))


# ------------------------------------------------------------ star integrity


def orphan_rows_of(star: Star) -> DataFrame:
    """Purchases whose customer, payment method or channel has no parent row.

    Purchases are read once, and only their keys.  The catalogues are broadcast; the customer keys meet
    in a shuffle join, in which adaptive execution splits the partition of a hot customer.
    """
    keys = (("customer", "customer_id", star.shopper), ("payment", "payment_id", star.payments),
            ("channel", "channel_id", star.channels))
    rows = star.purchases.select("purchase_id", *[key for _, key, _ in keys])
    for label, key, parent in reversed(keys):
        rows = rows.join(parent.select(key, F.lit(True).alias(f"_{label}")), key, "left")
    broken = F.array_compact(F.array(*[
        F.when(F.col(key).isNotNull() & F.col(f"_{label}").isNull(),
               F.struct(F.lit(label).alias("foreign_key"), F.col(key).cast("long").alias("value")))
        for label, key, _ in keys]))
    return rows.select("purchase_id", F.inline(broken))


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases with an unmatched customer, payment method or channel key."""
    return orphan_rows_of(Star.read(spark, folder))


def control_totals_of(staged: DataFrame, shopper: DataFrame, purchases: DataFrame) -> DataFrame:
    """Row counts and exact money sums of staging (expected) against the loaded tables
    (actual).  One aggregate per table, reshaped to one row per metric."""
    money = "decimal(38,3)"

    def side(df: DataFrame, role: str, metrics: dict) -> DataFrame:
        other = "actual" if role == "expected" else "expected"
        one = df.agg(*[agg.cast(money).alias(name) for name, agg in metrics.items()])
        return one.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("metric"), F.col(name).alias(role), F.lit(None).cast(money).alias(other))
            for name in metrics])))

    rows = F.count(F.lit(1))
    parts = (side(staged, "expected", {"customer_rows": rows, "purchase_rows": rows,
                                       "total_spend": F.sum("total_spend"), "amount": F.sum("amount")})
             .unionByName(side(shopper, "actual", {"customer_rows": rows, "total_spend": F.sum("total_spend")}))
             .unionByName(side(purchases, "actual", {"purchase_rows": rows, "amount": F.sum("amount")})))
    order = F.create_map(*[F.lit(x) for i, m in enumerate(("customer_rows", "purchase_rows", "total_spend", "amount"))
                           for x in (m, i)])
    merged = parts.groupBy("metric").agg(F.max("expected").alias("expected"), F.max("actual").alias("actual"))
    return merged.orderBy(F.element_at(order, F.col("metric"))).select(
        "metric", "expected", "actual",
        F.coalesce(F.col("expected") == F.col("actual"), F.lit(False)).alias("ok"))


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts and money sums of staging against the loaded tables."""
    star = Star.read(spark, folder)
    return control_totals_of(_staged(spark, folder), star.shopper, star.purchases)


# ----------------------------------------------------------- star statistics


def _summary_rows(df: DataFrame, columns) -> DataFrame:
    s = profile.numeric_summary(df, columns)
    return s.select(
        "column_name", "_order",
        exact_mean("total", "n", scale=3).alias("mean"),
        F.col("median").cast("double").alias("median"),
        F.col("mode").cast("double").alias("mode"),
        F.round("std", 2).alias("std"),
        F.col("min").cast("double").alias("min"),
        F.col("max").cast("double").alias("max"),
    )


def basic_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, median, mode, deviation and range, each variable at its own grain.

    Age, spend and purchase count come from the customer table (one row per customer);
    amount and session length from the purchase table.  No join is needed.
    """
    return basic_statistics_of(Star.read(spark, folder))


def basic_statistics_of(star: Star) -> DataFrame:
    customers = _summary_rows(star.shopper, ("age", "total_spend", "purchase_count"))
    purchases = _summary_rows(star.purchases, ("amount", "session_seconds")).withColumn(
        "_order", F.col("_order") + 3)
    return (customers.unionByName(purchases).orderBy("_order")
            .select(F.col("column_name").alias("variable"), "mean", "median", "mode", "std", "min", "max"))


def approx_numeric_profile(spark: SparkSession, folder: str, accuracy: int = 10_000,
                           rsd: float = 0.01) -> DataFrame:
    """Approximate quartiles and distinct counts with exact n, min and max.

    ``percentile_approx`` keeps a bounded sketch per column (rank error below
    ``n / accuracy``) and ``approx_count_distinct`` a HyperLogLog++ sketch, both merged
    map-side, so the cost is one scan with small state regardless of table size.
    """
    star = Star.read(spark, folder)

    def one(df: DataFrame, cols, start: int) -> DataFrame:
        wide = df.agg(*[x for i, c in enumerate(cols) for x in (
            F.count(c).alias(f"n{i}"),
            F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"),
            F.approx_count_distinct(c, rsd).cast("double").alias(f"d{i}"),
            F.min(F.col(c).cast("double")).alias(f"lo{i}"),
            F.max(F.col(c).cast("double")).alias(f"hi{i}"),
        )])
        return wide.select(F.inline(F.array(*[F.struct(
            F.lit(c).alias("variable"), F.lit(start + i).alias("_order"), F.col(f"n{i}").alias("n"),
            F.col(f"q{i}")[0].alias("q1"), F.col(f"q{i}")[1].alias("median"), F.col(f"q{i}")[2].alias("q3"),
            F.col(f"d{i}").alias("distinct_values"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
            for i, c in enumerate(cols)])))

    out = one(star.shopper, ("age", "total_spend", "purchase_count"), 0).unionByName(
        one(star.purchases, ("amount", "session_seconds"), 3))
    return out.orderBy("_order").drop("_order")


def approx_distinct_buyers_by_month(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Exact purchases and approximate distinct buyers per year-month of all purchases."""
    p = Star.read(spark, folder).purchases
    per = p.groupBy(L.year_month("purchase_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.approx_count_distinct("customer_id", rsd).alias("approx"))
    buyers = F.least(F.greatest(F.col("approx"), F.lit(1)), F.col("purchases")).cast("double")
    return per.where(F.col("year_month").isNotNull()).select("year_month", "purchases", buyers.alias("buyers"))
