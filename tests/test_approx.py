"""Approximate profiles stay within their promised error of the exact figures."""

import math
import os

import duckdb
import pytest

from salescope.plans import staging

VARIABLES = {"age": "shopper", "total_spend": "shopper", "purchase_count": "shopper",
             "amount": "shop_purchase", "session_seconds": "shop_purchase"}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_numeric_profile(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    got = {r["variable"]: r for r in staging.approx_numeric_profile(spark, folder).collect()}
    assert list(got) == list(VARIABLES)
    for var, table in VARIABLES.items():
        values = sorted(float(v[0]) for v in duckdb.sql(
            f"SELECT {var} FROM '{folder}/{table}.parquet' WHERE {var} IS NOT NULL").fetchall())
        n = len(values)
        row = got[var]
        assert row["n"] == n and row["min"] == values[0] and row["max"] == values[-1]

        def at(x):
            return values[min(max(math.ceil(x * n), 1), n) - 1]

        for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert at(q - 0.01) <= row[name] <= at(q + 0.01), (var, name)
            assert row[name] in set(values)
        distinct = len(set(values))
        assert abs(row["distinct_values"] - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_distinct_buyers_by_month(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    exact = {ym: (n, d) for ym, n, d in duckdb.sql(
        f"SELECT strftime(purchase_date, '%Y-%m'), count(*), count(DISTINCT customer_id) "
        f"FROM '{folder}/shop_purchase.parquet' GROUP BY 1").fetchall()}
    got = {r["year_month"]: (r["purchases"], r["buyers"])
           for r in staging.approx_distinct_buyers_by_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for ym, (n, buyers) in got.items():
        assert n == exact[ym][0]
        assert 1 <= buyers <= n
        assert abs(buyers - exact[ym][1]) <= 0.05 * exact[ym][1]
