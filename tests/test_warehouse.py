"""Warehouse loads, incremental appends, merges and reconciliation."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kwhlake.plans import warehouse

T = dt.datetime
SCHEMA = ("transaction_id string, transaction_date timestamp_ntz, transaction_type string, entity_id string, "
          "quantity_kwh double, price_per_kwh double, energy_type string, total_amount double")
NOW1 = dt.datetime(2024, 7, 1, 3, 0, tzinfo=dt.timezone.utc)
NOW2 = dt.datetime(2024, 7, 2, 3, 0, tzinfo=dt.timezone.utc)


# Trades below are made up for the tests.
def trades(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_load_replace_append_and_merge(spark, workdir):
    db = "wh_case_" + os.path.basename(workdir).replace("-", "_")
    loc, staging = os.path.join(workdir, "tables"), os.path.join(workdir, "staging")
    first = trades(spark, [("T1", T(2023, 1, 1, 10), "venta", "CLI1", 10.0, 0.1, "wind", 1.0),
                           ("T2", T(2023, 1, 2, 10), "compra", "PRV1", 20.0, 0.1, "hydro", 2.0)])
    table = warehouse.load_warehouse(spark, warehouse.conform_trades(first, NOW1), db, "transactions",
                                     staging, loc)
    assert table.count() == 2
    assert {r["year"] for r in table.collect()} == {2023}
    # a full refresh replaces the rows
    warehouse.load_warehouse(spark, warehouse.conform_trades(first.limit(1), NOW1), db, "transactions",
                             staging, loc)
    assert spark.table(f"{db}.transactions").count() == 1

    current = trades(spark, [("T1", T(2023, 1, 1, 10), "venta", "CLI1", 10.0 + 1e-12, 0.1, "wind", 1.0),
                             ("T2", T(2023, 1, 2, 10), "compra", "PRV1", 25.0, 0.1, "hydro", 2.5),
                             ("T3", T(2023, 1, 3, 10), "venta", "CLI2", 30.0, 0.1, "wind", 3.0)])
    added = warehouse.append_new_trades(spark, current, f"{db}.transactions", staging, NOW2)
    assert added.count() == 2
    assert warehouse.append_new_trades(spark, current, f"{db}.transactions", staging, NOW2).count() == 0

    # T2 changed since it was appended from this same current set: nothing differs now
    merged = warehouse.upsert_trades(spark, current, f"{db}.transactions", staging, NOW2)
    assert {r["transaction_id"]: r["action"] for r in merged.collect()} == {
        "T1": "unchanged", "T2": "unchanged", "T3": "unchanged"}
    changed = trades(spark, [("T1", T(2023, 1, 1, 10), "venta", "CLI1", 11.0, 0.1, "wind", 1.1),
                             ("T4", T(2023, 1, 4, 10), "venta", "CLI3", 40.0, 0.1, "wind", 4.0)])
    merged = warehouse.upsert_trades(spark, changed, f"{db}.transactions", staging, NOW2)
    actions = {r["transaction_id"]: r["action"] for r in merged.collect()}
    assert actions == {"T1": "updated", "T2": "kept", "T3": "kept", "T4": "inserted"}
    after = {r["transaction_id"]: r["quantity_kwh"] for r in spark.table(f"{db}.transactions").collect()}
    assert after == {"T1": 11.0, "T2": 25.0, "T3": 30.0, "T4": 40.0}
    rerun = warehouse.upsert_trades(spark, changed, f"{db}.transactions", staging, NOW2)
    assert {r["action"] for r in rerun.collect()} <= {"unchanged", "kept"}


def test_reconcile_issues(spark):
    current = trades(spark, [("T1", T(2023, 1, 1), "venta", "C", 1.0, 0.1, "wind", 0.1),
                             ("T2", T(2023, 1, 1), "venta", "C", 1.0, 0.1, "wind", 0.1),
                             ("T3", T(2023, 1, 1), "venta", "C", 1.0, 0.1, "wind", 0.1),
                             ("T5", T(2023, 1, 1), "venta", "C", 1.0, 0.1, "wind", 0.1)])
    wh_rows = trades(spark, [("T2", T(2023, 1, 1), "venta", "C", 1.0, 0.1, "wind", 0.1),
                             ("T2", T(2023, 1, 1), "venta", "C", 1.0, 0.1, "wind", 0.1),
                             ("T3", T(2023, 1, 1), "venta", "C", 2.0, 0.1, "wind", 0.2),
                             ("T4", T(2023, 1, 1), "venta", "C", 1.0, 0.1, "wind", 0.1),
                             ("T5", T(2023, 1, 1), "venta", "C", 1.0 + 1e-13, 0.1, "wind", 0.1)])
    wh = warehouse.conform_trades(wh_rows, NOW1)
    got = {r["transaction_id"]: (r["issue"], r["warehouse_rows"])
           for r in warehouse.reconcile_trades(current, wh).collect()}
    assert got == {"T1": ("missing", 0), "T2": ("duplicated", 2), "T3": ("different", 1), "T4": ("orphan", 1)}


def test_failed_refresh_keeps_the_old_rows(spark, workdir):
    db = "wh_failed_" + os.path.basename(workdir).replace("-", "_")
    loc, staging = os.path.join(workdir, "tables"), os.path.join(workdir, "staging")
    long_name, padded = "x" * 300, "sale" + " " * 60
    rows = warehouse.conform_trades(trades(spark, [("T1", T(2023, 1, 1), padded, long_name, 1.0, 0.1, "wind", 0.1)]), NOW1)
    warehouse.load_warehouse(spark, rows, db, "transactions", staging, loc)
    broken = rows.withColumn("status", F.raise_error(F.lit("broken on purpose")).cast("string"))
    with pytest.raises(Exception, match="broken on purpose"):
        warehouse.load_warehouse(spark, broken, db, "transactions", staging, loc)
    kept = spark.table(f"{db}.transactions").collect()
    assert [(r["transaction_type"], r["entity_id"]) for r in kept] == [(padded, long_name)]


def test_customer_columns(spark):
    client = spark.createDataFrame([("C1", "DNI", "00123", "Ana", "Lima", "residential", dt.date(2022, 1, 1))],
                                   "client_id string, id_type string, identification string, client_name string, "
                                   "city string, client_type string, contract_start_date date")
    row = warehouse.conform_customers(client, NOW1).first()
    assert (row["customer_id"], row["id_number"], row["customer_name"], row["customer_type"], row["registration_date"]) == (
        "C1", "00123", "Ana", "residential", dt.date(2022, 1, 1))
