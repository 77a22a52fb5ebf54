"""Single faults in otherwise clean staging rows are reported by the expected rule."""

from decimal import Decimal

from pyspark.sql import functions as F

from salescope.functions import labels as L
from salescope.operators import profile
from salescope.plans import staging
from salescope.schema import STAGED_COLUMNS

# Made-up clean staging rows for the test.
BASE = [
    (1, 18, 0, Decimal("50.50"), 1, "2021-01-01", Decimal("10.005"), 0, 180, 0, 0, 0),
    (2, 27, 1, Decimal("98.00"), 2, "2021-01-15", Decimal("20.000"), 1, 300, 0, 1, 0),
    (3, 28, 0, Decimal("98.00"), 2, "2021-02-02", Decimal("60.125"), 1, 450, 1, 1, 1),
]


def staged(spark, rows):
    df = spark.createDataFrame([tuple(None if v is None else v for v in r) for r in rows],
                               "customer_id long, age smallint, gender smallint, total_spend decimal(12,2), "
                               "purchase_count smallint, purchase_date string, amount decimal(12,3), payment_id smallint, "
                               "session_seconds smallint, channel_id smallint, newsletter smallint, voucher smallint")
    return df.withColumn("purchase_date", F.to_date("purchase_date")).select(*STAGED_COLUMNS)


def _with(i, **changes):
    row = list(BASE[i])
    for k, v in changes.items():
        row[STAGED_COLUMNS.index(k)] = v
    return tuple(row)


def rule_counts(df, rules):
    return {r[0]: r[1] for r in profile.rule_counts(df, rules).collect()}


def test_copy_of_a_row(spark):
    df = staged(spark, BASE + [BASE[0]])
    d = profile.duplicate_summary(df, "customer_id", STAGED_COLUMNS).collect()[0]
    assert tuple(d) == (1, 1, 3)


def test_same_customer_other_purchase(spark):
    df = staged(spark, BASE + [_with(0, amount=Decimal("11.000"))])
    assert tuple(profile.duplicate_summary(df, "customer_id", STAGED_COLUMNS).collect()[0]) == (0, 1, 3)


def test_missing_gender(spark):
    df = staged(spark, [_with(0, gender=None)] + BASE[1:])
    m = {r["column_name"]: (r["missing"], r["pct"]) for r in profile.missing_values(df, STAGED_COLUMNS).collect()}
    assert m["gender"] == (1, 33.33)


def test_age_17(spark):
    df = staged(spark, [_with(0, age=17)] + BASE[1:])
    assert rule_counts(df, staging.range_rules())["Edad entre 18 y 100"] == 1
    assert rule_counts(df, staging.constraint_rules())["check:age"] == 1
    assert df.select(L.age_band("age")).first()[0] == "68+"


def test_both_money_columns_zero_count_once(spark):
    df = staged(spark, [_with(0, total_spend=Decimal(0), amount=Decimal(0))] + BASE[1:])
    assert rule_counts(df, staging.range_rules())["Montos estrictamente positivos"] == 1
    checks = rule_counts(df, staging.constraint_rules())
    assert checks["check:total_spend"] == 1 and checks["check:amount"] == 1


def test_missing_date(spark):
    df = staged(spark, [_with(0, purchase_date=None)] + BASE[1:])
    assert rule_counts(df, staging.range_rules())["Fecha dentro del anio 2021"] == 1
    checks = rule_counts(df, staging.constraint_rules())
    assert checks["not_null:purchase_date"] == 1 and checks["check:purchase_date"] == 0


def test_zero_session(spark):
    df = staged(spark, [_with(0, session_seconds=0)] + BASE[1:])
    assert all(v == 0 for v in rule_counts(df, staging.range_rules()).values())
    assert rule_counts(df, staging.constraint_rules())["check:session_seconds"] == 1
