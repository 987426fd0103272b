"""Hand-worked cases of repaired ids, margins without purchases, calendar days and restated revenue."""

from __future__ import annotations

import datetime as dt

import pytest

from kwhlake.plans import reports, restatements, standardize

T = dt.datetime
TRADE = ("transaction_id string, transaction_date timestamp_ntz, transaction_type string, entity_id string, quantity_kwh double, "
         "price_per_kwh double, energy_type string, total_amount double")


def trade(number, day, kind="venta", who="CLI1", q=10.0, price=0.5, energy="wind"):
    return (f"TRX{number}", day, kind, who, q, price, energy, q * price)


def test_spellings_and_ids_are_repaired(spark):
    day = T(2024, 1, 1)
    tx = spark.createDataFrame([
        trade(1, day, " Venta\t", "cli1 "), trade(2, day, "PURCHASE", "PRV1", energy="EÓLICA"), trade(3, day, "gift", "Cli2", energy="eólica\n"),
        trade(4, day, "venta", "CLI2", energy="coal"), trade(5, day, "venta", "nobody"), trade(6, day, "sale", "cli2")], TRADE)
    c = spark.createDataFrame([("CLI1",), ("CLI2",), ("cli2",)], "client_id string")
    p = spark.createDataFrame([("PRV1",)], "provider_id string")
    want = {"TRX1": ("venta", "CLI1", "wind", True), "TRX2": ("compra", "PRV1", "wind", True), "TRX3": ("unknown", "Cli2", "wind", True),
            "TRX4": ("venta", "CLI2", "unknown", True), "TRX5": ("venta", "nobody", "wind", False), "TRX6": ("venta", "cli2", "wind", True)}
    for hot in ([], ["cli1"]):
        got = standardize.standardized_trades(tx, c, p, hot).collect()
        assert {r["transaction_id"]: (r["transaction_type"], r["entity_id"], r["energy_type"], r["changed"]) for r in got} == want


def test_margin_needs_purchases_of_the_month(spark):
    tx = spark.createDataFrame([trade(1, T(2024, 1, 5), q=100.0, price=0.3), trade(2, T(2024, 1, 6), "compra", q=50.0, price=0.1),
                                trade(3, T(2024, 2, 1), "SALE", q=10.0, price=0.2), trade(4, T(2024, 2, 1), "lent")], TRADE)
    got = {r["month"].month: (r["revenue"], r["unit_cost"], r["gross_margin"]) for r in standardize.monthly_gross_margin(tx).collect()}
    assert got[1] == pytest.approx((30.0, 0.1, 20.0)) and got[2] == (2.0, None, None)


def test_load_profile_counts_days_without_sales(spark):
    # Thursday 4 January to Tuesday 23 January: three Thursdays, two Wednesdays.
    tx = spark.createDataFrame([trade(1, T(2024, 1, 4, 7)), trade(2, T(2024, 1, 23, 7)), trade(3, T(2024, 1, 10, 7)), trade(4, T(2024, 3, 1), who="X")], TRADE)
    c = spark.createDataFrame([("CLI1", "home")], "client_id string, client_type string")
    got = {r["weekday"]: (r["days"], r["avg_kwh"]) for r in reports.hourly_load_profile(tx, c).collect()}
    assert got == {4: (3, 10.0 / 3), 2: (3, 10.0 / 3), 3: (2, 5.0)}


def test_revenue_moves_by_late_corrected_and_withdrawn_sales(spark):
    # Made-up deliveries: (id, trade day, direction, quantity, load date); the price is 1.
    rows = [("A", "2024-01-10", "venta", 5, "20240111"),
            ("B", "2024-01-10", "venta", 5, "20240111"), ("B", "2024-01-10", "venta", 7, "20240205"), ("B", "2024-01-10", "venta", 7, "20240206"),
            ("C", "2024-01-31", "venta", 3, "20240203"),                                                # late
            ("D", "2024-01-10", "venta", 2, "20240201"), ("D", "2024-01-10", "compra", 2, "20240202"),  # no sale any more
            ("E", "2024-01-10", "venta", 1, "20240111"), ("E", "2024-02-10", "venta", 1, "20240211"),   # moved to February
            ("F", "2024-01-10", "venta", 4, None), ("F", "2024-01-10", "venta", 4, "20240301")]
    raw = spark.createDataFrame([(i, f"{d} 00:00:00", kind, "CLI1", f"{q}", "1", "wind", f"{q}", f"raw/{load}.csv") for i, d, kind, q, load in rows],
                                "transaction_id string, transaction_date string, transaction_type string, entity_id string, quantity_kwh string, "
                                "price_per_kwh string, energy_type string, total_amount string, source_file string")
    got = sorted(map(tuple, restatements.revenue_restatements(raw).collect()))
    assert got == [(dt.date(2024, 1, 1), 17.0, 19.0, 1, 2, 1), (dt.date(2024, 2, 1), 1.0, 1.0, 0, 0, 0)]
