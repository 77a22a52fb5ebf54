"""Exact rounding, exact quantiles and the tests of association on small built inputs."""

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescope.functions.numeric import exact_mean, pct, rounded_ratio
from salescope.operators import quantiles, stats


def test_mean_rounds_once_from_the_exact_value(spark):
    # 10,000 values of 1.01 and 10,001 of 1.00: the true mean 1.00499975 rounds to 1.00.
    df = spark.range(20001).select(F.when(F.col("id") < 10000, F.lit(Decimal("1.01"))).otherwise(F.lit(Decimal("1.00")))
                                   .cast("decimal(12,2)").alias("x"))
    got = df.agg(exact_mean(F.sum("x"), F.count("x"), scale=2).alias("m")).collect()[0]["m"]
    assert got == 1.00
    assert df.agg(F.round(F.avg("x"), 2)).collect()[0][0] == Decimal("1.01")


@pytest.mark.parametrize("num,den,digits,expected", [
    (1, 8, 2, 12.5), (1, 3, 2, 33.33), (2, 3, 2, 66.67), (1, 16, 2, 6.25), (1, 32, 2, 3.13),
    (0, 5, 2, 0.0), (5, 5, 2, 100.0), (1, 0, 2, None), (-1, 32, 2, -3.13),
])
def test_percentages_round_half_away_from_zero(spark, num, den, digits, expected):
    got = spark.range(1).select(pct(F.lit(num), F.lit(den), digits)).collect()[0][0]
    assert got == expected


def test_rounded_ratio_of_decimals(spark):
    got = spark.range(1).select(rounded_ratio(F.lit(Decimal("2.675")), F.lit(1), digits=2, scale=3)).collect()[0][0]
    assert got == 2.68


def _percentile(values, q):
    s = sorted(values)
    h = (len(s) - 1) * q
    lo, hi = math.floor(h), math.ceil(h)
    return s[lo] + (h - lo) * (s[hi] - s[lo])


@pytest.mark.parametrize("buckets,limit", [(1, 0), (3, 0), (64, 0), (64, 200_000)])
def test_exact_quantiles_match_linear_interpolation(spark, buckets, limit):
    rng = random.Random(7)
    rows = ([("a", Decimal(rng.randint(0, 50))) for _ in range(301)]
            + [("b", Decimal(rng.randint(0, 99999)) / 1000) for _ in range(1000)]
            + [("c", Decimal(5))] + [("d", Decimal(v)) for v in (1, 2)])
    df = spark.createDataFrame(rows, "variable string, value decimal(18,3)")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {(r["variable"], r["prob"]): float(r["quantile"])
           for r in quantiles.exact_quantiles(quantiles.value_counts(df), probs, buckets=buckets,
                                                       small=limit).collect()}
    for key in "abcd":
        values = [float(v) for k, v in rows if k == key]
        for q in probs:
            assert got[(key, q)] == pytest.approx(_percentile(values, q), abs=1e-9)


def test_mode_is_smallest_of_the_most_frequent(spark):
    df = spark.createDataFrame([("x", Decimal(v)) for v in (3, 3, 1, 1, 2)], "variable string, value decimal(18,3)")
    assert quantiles.modes(quantiles.value_counts(df)).collect()[0]["mode"] == Decimal(1)


def _chi(spark, table):
    cells = [(f"r{i}", f"c{j}", n) for i, row in enumerate(table) for j, n in enumerate(row)]
    df = spark.createDataFrame(cells, "row string, col string, n long")
    return stats.chi_square(df, "row", "col").collect()[0]


@pytest.mark.parametrize("table,chi2,dof,p,v", [
    ([[10, 20], [30, 40]], 0.4464, 1, 0.504036, 0.0668),
    ([[10, 0], [0, 10]], 16.2, 1, 0.000057, 0.9),
    ([[5, 5], [5, 6]], 0.0, 1, 1.0, 0.0),
    ([[10, 0, 5], [5, 10, 10]], 11.5556, 2, 0.003096, 0.5375),
    ([[2, 4, 0], [1, 2, 3]], 4.0, 2, 0.135335, 0.5774),
    ([[5, 1], [3, 3]], 0.375, 1, 0.540291, 0.1768),
])
def test_chi_square_known_tables(spark, table, chi2, dof, p, v):
    got = _chi(spark, table)
    assert (got["chi2"], got["dof"], got["p"], got["cramers_v"]) == (chi2, dof, p, v)
    assert got["significant"] == (p < 0.05)


def test_chi_square_is_unchanged_by_transposition(spark):
    table = [[10, 0, 5], [5, 10, 10]]
    transposed = [list(r) for r in zip(*table)]
    a, b = _chi(spark, table), _chi(spark, transposed)
    assert (a["chi2"], a["p"], a["cramers_v"]) == (b["chi2"], b["p"], b["cramers_v"])


def test_single_level_gives_null_effect(spark):
    got = _chi(spark, [[4, 6]])
    assert got["dof"] == 0 and got["p"] == 1.0 and got["cramers_v"] is None


def test_dense_counts_fill_missing_pairs(spark):
    counts = spark.createDataFrame([("a", "x", 2), ("b", "y", 3)], "r string, c string, n long")
    got = sorted(tuple(r) for r in stats.dense_counts(counts, "r", "c").collect())
    assert got == [("a", "x", 2), ("a", "y", 0), ("b", "x", 0), ("b", "y", 3)]


def test_pearson_known_values_and_edges(spark):
    # age and spend of a made-up twelve-customer sample
    ages = [18, 27, 28, 37, 38, 47, 48, 57, 58, 67, 68, 100]
    spend = [50.5, 98.0, 98.0, 120.3, 150.0, 150.0, 175.4, 200.0, 240.8, 260.0, 300.1, 3000.0]
    df = spark.createDataFrame(list(zip(ages, spend)), "x int, y double")
    got = stats.pearson(df, "x", "y").collect()[0]
    assert (got["r"], got["p"], got["n"]) == (0.7656, 0.0037, 12)
    trend = stats.linear_trend(df, "x", "y").collect()[0]
    assert trend["slope"] == pytest.approx(27.8935, abs=1e-4)
    assert trend["intercept"] == pytest.approx(-974.8101, abs=1e-4)
    constant = spark.createDataFrame([(30, 1.0), (30, 2.0), (30, 5.0)], "x int, y double")
    c = stats.pearson(constant, "x", "y").collect()[0]
    assert c["r"] is None and c["p"] is None and c["significant"] is None
    assert stats.linear_trend(constant, "x", "y").collect()[0]["slope"] is None
    two = spark.createDataFrame([(1, 1.0), (2, 3.0)], "x int, y double")
    assert stats.pearson(two, "x", "y").collect()[0]["p"] == 1.0


@pytest.mark.parametrize("seed", range(6))
def test_chi_square_needs_no_zero_cells(spark, seed):
    rng = random.Random(seed)
    rows, cols = rng.randint(2, 4), rng.randint(2, 4)
    table = [[rng.choice([0, 0, rng.randint(1, 40)]) for _ in range(cols)] for _ in range(rows)]
    for i in range(rows):
        table[i][i % cols] += 1
    for j in range(cols):
        table[j % rows][j] += 1
    dense = [(f"r{i}", f"c{j}", n) for i, row in enumerate(table) for j, n in enumerate(row)]
    sparse = [cell for cell in dense if cell[2] > 0]
    a = stats.chi_square(spark.createDataFrame(dense, "row string, col string, n long"), "row", "col").collect()[0]
    b = stats.chi_square(spark.createDataFrame(sparse, "row string, col string, n long"), "row", "col").collect()[0]
    assert a == b
    # the textbook sum over every cell, zero cells included
    n = sum(map(sum, table))
    rt = [sum(r) for r in table]
    ct = [sum(table[i][j] for i in range(rows)) for j in range(cols)]
    dof = (rows - 1) * (cols - 1)
    terms = []
    for i in range(rows):
        for j in range(cols):
            e = rt[i] * ct[j] / n
            d = abs(table[i][j] - e)
            terms.append((max(d - 0.5, 0) if dof == 1 else d) ** 2 / e)
    assert a["chi2"] == pytest.approx(round(sum(terms), 4), abs=1e-4)
