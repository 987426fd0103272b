"""A small hand-worked case: namesakes, trade direction, idle counterparties."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kwhlake.plans import reports, transforms

T = dt.datetime


@pytest.fixture()
def tables(spark):
    # made-up clients, providers and trades with hand-computed expectations
    p = spark.createDataFrame([
        ("PRV001", "Alfa", "wind", 100.0, "North"),
        ("PRV002", "Beta", "hydro", 300.0, "South"),
        ("PRV003", " Gamma ", "eólica", 200.0, "East"),
    ], "provider_id string, provider_name string, energy_type string, capacity_mw double, region string")
    c = spark.createDataFrame([
        ("CLI001", "Ana", "Lima", "residential"),
        ("CLI002", "Ana", "Cusco", "residential"),
        ("CLI003", "Sol", "Lima", "commercial"),
    ], "client_id string, client_name string, city string, client_type string")
    tx = spark.createDataFrame([
        ("TRX0001", T(2023, 1, 31, 23), "venta", "CLI001", 100.0, 0.125, "wind", 12.5),
        ("TRX0002", T(2023, 2, 1, 0), "venta", "CLI002", 200.0, 0.0625, "hydro", 12.5),
        ("TRX0003", T(2023, 2, 1, 1), "compra", "PRV001", 400.0, 0.0625, "hydro", 25.0),
        ("TRX0004", T(2023, 2, 2, 0), "venta", "PRV001", 800.0, 0.125, "wind", 100.0),
        ("TRX0005", T(2023, 2, 3, 0), "compra", "CLI003", 160.0, 0.125, "wind", 20.0),
        ("TRX0006", T(2023, 2, 4, 0), "compra", "PRV002", 240.0, 0.125, "hydro", 30.0),
        ("TRX0007", T(2023, 2, 5, 0), "venta", "CLI999", 320.0, 0.125, "wind", 40.0),
    ], "transaction_id string, transaction_date timestamp_ntz, transaction_type string, entity_id string, "
       "quantity_kwh double, price_per_kwh double, energy_type string, total_amount double")
    return tx, c, p


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_total_energy_by_type(tables):
    tx, _, _ = tables
    assert [tuple(r) for r in reports.total_energy_by_type(tx).collect()] == [
        ("wind", 1220.0, 0.125), ("hydro", 200.0, 0.0625)]


def test_top_clients_merges_namesakes(tables):
    tx, c, _ = tables
    assert rows(reports.top_clients(tx, c)) == [("Ana", "residential", 2, 300.0, 25.0)]


def test_provider_performance_uses_provider_type(tables):
    tx, _, p = tables
    assert rows(reports.provider_performance(tx, p)) == [
        ("Alfa", "wind", 1, 400.0, 0.0625), ("Beta", "hydro", 1, 240.0, 0.125)]


def test_provider_supply_by_type_both_ways(tables):
    tx, _, p = tables
    assert rows(reports.provider_supply_by_type(tx, p)) == [("hydro", 1, 240.0, 0.125), ("wind", 1, 400.0, 0.0625)]
    assert rows(reports.provider_supply_by_type(tx, p, by="transaction")) == [("hydro", 2, 640.0, 0.09375)]


def test_provider_analysis_keeps_idle(tables):
    tx, _, p = tables
    got = {r["provider_id"]: tuple(r)[5:] for r in reports.provider_analysis(p, tx).collect()}
    assert got == {"PRV001": (2, 800.0, 400.0, 0.09375), "PRV002": (1, 0.0, 240.0, 0.125),
                   "PRV003": (0, 0.0, 0.0, None)}


def test_customer_analysis_keeps_clients_without_sales(tables):
    tx, c, _ = tables
    got = {r["client_id"]: tuple(r)[4:] for r in reports.customer_analysis(c, tx).collect()}
    assert got == {"CLI001": (1, 100.0, 0.125, 12.5), "CLI002": (1, 200.0, 0.0625, 12.5),
                   "CLI003": (0, None, None, None)}


def test_transform_providers_default_keeps_eolica(spark, tables):
    _, _, p = tables
    raw = p.withColumn("capacity_mw", F.col("capacity_mw").cast("string"))
    out = transforms.transform_providers(raw, now=dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc))
    got = out.select("provider_id", "provider_name", "processing_date").collect()
    assert [tuple(r) for r in got] == [("PRV003", "gamma", "2024-01-02")]


def test_daily_energy_balance(tables):
    tx, _, _ = tables
    got = {(r["trade_day"], r["energy_type"]): (r["sold_kwh"], r["bought_kwh"], r["net_kwh"], r["other_rows"])
           for r in reports.daily_energy_balance(tx).collect()}
    assert got[(dt.date(2023, 2, 1), "hydro")] == (200.0, 400.0, 200.0, 0)
    assert got[(dt.date(2023, 2, 2), "wind")] == (800.0, 0.0, -800.0, 0)


def test_counterparty_exposure(tables):
    tx, _, _ = tables
    got = {(r["entity_id"], r["month"]): tuple(r)[2:] for r in reports.counterparty_exposure_by_month(tx).collect()}
    # PRV001 in February: bought 400 (paid 25), sold 800 (receivable 100)
    assert got[("PRV001", dt.date(2023, 2, 1))] == (2, 800.0, 400.0, -400.0, 100.0, 25.0, 75.0)
    assert got[("CLI001", dt.date(2023, 1, 1))] == (1, 100.0, 0.0, -100.0, 12.5, 0.0, 12.5)


def test_forecast_counts_months_without_sales(spark):
    from kwhlake.plans.forecast import forecast_monthly_energy

    # Wind: 40, 0, 20 from January on; hydro starts in February with 10 and sells nothing in March.
    tx = spark.createDataFrame([("venta", T(2024, 1, 5), "wind", 40.0), ("venta", T(2024, 3, 5), "wind", 20.0), ("venta", T(2024, 2, 5), "hydro", 10.0)],
                               "transaction_type string, transaction_date timestamp_ntz, energy_type string, quantity_kwh double")
    got = {r["energy_type"]: (r["months"], r["forecast_month"].month, r["slope_kwh_per_month"], r["forecast_kwh"]) for r in forecast_monthly_energy(tx).collect()}
    assert got["wind"] == pytest.approx((3, 4, -10.0, 0.0)) and got["hydro"] == pytest.approx((2, 4, -10.0, 0.0))
