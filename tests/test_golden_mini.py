"""From extract lines to answers on a small clean sample with known results."""

import pytest

from salescope.operators import profile
from salescope.plans import load, prepare, sales
from salescope.schema import NUMERIC_COLUMNS, STAGED_COLUMNS
from salescope.sources.tables import Star

# A made-up twelve-customer extract for the test: every code, both edges of every age
# band, months without sales, ties and half-cent totals.
MINI = """Id_cliente;Edad;Genero;Venta_total;N_Compras;FechaCompra;MontoCompra;MetodoPago;Tiempo;Navegador;Boletin;Vale
1;18;0;50.5;1;01.01.21;10.005;0;180;0;0;0
2;27;1;98.0;2;15.01.21;20.000;1;300;0;1;0
3;28;0;98.0;2;02.02.21;60.125;1;450;1;1;1
4;37;1;120.3;3;13.02.21;39.875;2;600;0;0;0
5;38;0;150.0;4;01.03.21;100.000;1;700;2;1;1
6;47;1;150.0;4;27.08.21;35.500;0;750;0;0;0
7;48;0;175.4;5;28.08.21;25.250;1;800;1;1;0
8;57;1;200.0;6;05.09.21;7.250;2;850;3;0;0
9;58;0;240.8;7;10.10.21;45.125;1;900;0;0;1
10;67;1;260.0;8;11.11.21;30.000;1;950;2;1;1
11;68;0;300.1;9;30.12.21;41.333;0;1000;1;0;0
12;100;1;3000.0;25;31.12.21;50.667;2;1443;4;1;0"""

PAYMENTS = [(0, "Efectivo", True), (1, "Tarjeta de Credito", False), (2, "Tarjeta de Debito", False)]
CHANNELS = [(0, "Tienda Fisica", False), (1, "Navegador 1", True), (2, "Navegador 2", True),
            (3, "Navegador 3", True), (4, "Navegador 4", True)]


@pytest.fixture(scope="module")
def mini(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("mini")
    raw = spark.createDataFrame([(i + 1, "ventas_20220101_000001.csv", i + 1, t) for i, t in enumerate(MINI.splitlines())],
                                "line_id bigint, file_name string, line_no int, text string")
    prepared = prepare.run_prepare(spark, raw, str(root / "prepared"))
    staged_path = f"{prepared}/staged_sale"
    payments = spark.createDataFrame(PAYMENTS, "payment_id smallint, payment_name string, is_cash boolean")
    channels = spark.createDataFrame(CHANNELS, "channel_id smallint, channel_name string, is_online boolean")
    staged = load.with_source_position(spark.read.parquet(staged_path))
    snap = load.run_load_star(spark, staged, payments, channels, str(root / "star"))
    star = Star(shopper=spark.read.parquet(f"{snap}/shopper"), purchases=spark.read.parquet(f"{snap}/shop_purchase"),
                payments=spark.read.parquet(f"{snap}/payment_method"), channels=spark.read.parquet(f"{snap}/sales_channel"))
    return star, spark.read.parquet(staged_path).select(*STAGED_COLUMNS)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_load_reconciles(mini):
    star, staged = mini
    assert star.shopper.count() == 12 and star.purchases.count() == 12
    assert float(star.shopper.agg({"total_spend": "sum"}).collect()[0][0]) == 4843.10
    assert float(star.purchases.agg({"amount": "sum"}).collect()[0][0]) == 465.130


def test_months_and_extremes(mini):
    star, _ = mini
    assert rows(sales.monthly_sales_of(star), "month", "purchases", "amount") == [
        (1, 2, 30.01), (2, 2, 100.0), (3, 1, 100.0), (8, 2, 60.75), (9, 1, 7.25), (10, 1, 45.13),
        (11, 1, 30.0), (12, 2, 92.0)]
    assert rows(sales.extreme_months_of(star), "extreme", "month_name", "amount") == [
        ("best", "Febrero", 100.0), ("worst", "Septiembre", 7.25)]
    assert rows(sales.peak_promotion_months_of(star), "promotion", "month_name", "purchases") == [
        ("newsletter", "Enero", 1), ("voucher", "Febrero", 1)]


def test_payment_and_channel_shares(mini):
    star, _ = mini
    assert rows(sales.payment_distribution_of(star), "payment_name", "purchases", "amount", "pct") == [
        ("Efectivo", 3, 86.84, 25.0), ("Tarjeta de Credito", 6, 280.5, 50.0), ("Tarjeta de Debito", 3, 97.79, 25.0)]
    assert rows(sales.channel_distribution_of(star), "channel_name", "purchases", "amount", "pct") == [
        ("Navegador 1", 3, 126.71, 25.0), ("Navegador 2", 2, 130.0, 16.67), ("Navegador 3", 1, 7.25, 8.33),
        ("Navegador 4", 1, 50.67, 8.33), ("Tienda Fisica", 5, 150.51, 41.67)]
    assert rows(sales.extreme_channels_of(star), "extreme", "channel_name", "purchases") == [
        ("least", "Navegador 3", 1), ("most", "Tienda Fisica", 5)]
    assert rows(sales.cash_vs_card_of(star), "group_name", "purchases", "amount", "pct") == [
        ("Efectivo (contra entrega)", 3, 86.84, 18.67), ("Tarjeta (credito o debito)", 9, 378.29, 81.33)]


def test_segments(mini):
    star, _ = mini
    assert rows(sales.age_segments_of(star), "band_order", "customers", "mean_spend") == [
        (1, 2, 74.25), (2, 2, 109.15), (3, 2, 150.0), (4, 2, 187.7), (5, 2, 250.4), (6, 2, 1650.05)]
    assert rows(sales.gender_segments_of(star), "gender", "customers", "mean_age", "mean_spend", "mean_purchases",
                "segment_spend") == [(0, 6, 43.0, 169.13, 4.67, 1014.8), (1, 6, 55.8, 638.05, 8.0, 3828.3)]
    assert rows(sales.promotion_segments_of(star), "newsletter_name", "voucher_name", "customers", "mean_spend",
                "mean_purchases") == [("No", "No", 5, 164.18, 4.6), ("No", "Si", 1, 240.8, 7.0),
                                      ("Si", "No", 3, 1091.13, 10.67), ("Si", "Si", 3, 169.33, 4.67)]


def test_statistics(mini):
    star, staged = mini
    from salescope.plans.staging import basic_statistics_of
    spend = [r for r in basic_statistics_of(star).collect() if r["variable"] == "total_spend"][0]
    assert (spend["mean"], spend["median"], spend["mode"], spend["std"]) == (403.59, 162.7, 98.0, 820.92)
    outliers = profile.iqr_outliers(staged, NUMERIC_COLUMNS).collect()
    assert [r["outliers"] for r in outliers] == [1, 1, 1, 1, 1]
    assert [(r["q1"], r["q3"]) for r in outliers if r["column_name"] == "total_spend"] == [(114.73, 245.6)]
    gp = sales.gender_payment_association_of(star).collect()[0]
    assert (gp["chi2"], gp["dof"], gp["p"], gp["cramers_v"]) == (4.0, 2, 0.135335, 0.5774)
    nv = sales.promotion_association_of(star).collect()[0]
    assert (nv["chi2"], nv["dof"], nv["p"], nv["cramers_v"]) == (0.375, 1, 0.540291, 0.1768)
    corr = sales.age_spend_correlation_of(star).collect()[0]
    assert (corr["r"], corr["p"], corr["n"]) == (0.7656, 0.0037, 12)
    trend = sales.linear_trend_of(star).collect()[0]
    assert round(trend["slope"], 4) == 27.8935 and round(trend["intercept"], 4) == -974.8101
