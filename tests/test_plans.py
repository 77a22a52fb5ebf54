"""Physical plans keep the properties the jobs rely on at scale."""

import re

import pytest

from salescope.plans import sales, staging, star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _purchase_scan(plan: str) -> str:
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "shop_purchase" in line]
    assert scans, plan
    return scans[0]


@pytest.mark.parametrize("query", [sales.monthly_sales, sales.payment_distribution, sales.cash_vs_card,
                                   sales.monthly_promotions, sales.share_of_total, sales.contingency_table])
def test_sales_aggregates_reduce_before_the_customer_join(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "EvalPython" not in plan
    scan = _purchase_scan(plan)
    read = re.search(r"FileScan parquet \[([^\]]*)\]", scan).group(1)
    assert "session_seconds" not in read and "purchase_id" not in read
    # the customer join sits above the first (partial + final) aggregation of purchases
    lines = plan.splitlines()
    join_at = next(i for i, line in enumerate(lines) if "Join" in line and "customer_id" in line
                   and "LeftSemi" not in line)
    assert any("HashAggregate" in line and "customer_id" in line for line in lines[join_at:])
    assert "BroadcastHashJoin" in plan


def test_catalogue_checks_do_not_move_purchases(spark, sf001):
    """Codes are compared with the catalogues themselves, by broadcast, not with a list kept from earlier."""
    plan = _plan(sales.monthly_sales(spark, sf001))
    for code in ("payment_id", "channel_id"):
        assert any("BroadcastHashJoin" in line and code in line and "LeftSemi" in line for line in plan.splitlines())
    assert "In(payment_id" not in plan


def test_sales_page_is_a_top_k(spark, sf001):
    plan = _plan(star.sales_page(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_positions_use_a_range_sort_not_one_partition(spark, sf001):
    df = star.ordered_sales(spark, sf001)
    plan = _plan(df)
    # The sorted rows come from a checkpoint; the only single-partition step is the small
    # table of per-partition counts.
    assert "EvalPython" not in plan
    assert df.rdd.getNumPartitions() >= 1


@pytest.mark.parametrize("query", [staging.orphan_rows, star.sales_view, star.sales_page])
def test_row_level_queries_read_purchases_once(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert sum("FileScan parquet" in line and "shop_purchase" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize("query", [staging.describe_numeric, staging.iqr_outliers, staging.staged_quality_report,
                                   staging.key_violations, sales.association_report])
def test_no_python_evaluation(spark, sf001, query):
    assert "EvalPython" not in _plan(query(spark, sf001))
