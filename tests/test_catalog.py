"""Catalog registration, evolution, SQL runs and report runs on built tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kwhlake.plans import catalog
from kwhlake.schemas import TRADES
from kwhlake.sources.files import write_partitioned


def _db(workdir, stem):
    return stem + "_" + os.path.basename(workdir).replace("-", "_")


def test_discover_and_evolve(spark, workdir):
    zone = os.path.join(workdir, "processed")
    first = spark.createDataFrame([("T1", 1.0, 2023, 1, 5)], "transaction_id string, q double, year int, month int, day int")
    write_partitioned(first, os.path.join(zone, "transactions"), ["year", "month", "day"])
    db = _db(workdir, "disc")
    names = catalog.discover_tables(spark, zone, db, prefix="p_", datasets=("transactions", "clients"))
    assert names == [f"{db}.p_transactions"]
    assert spark.table(names[0]).count() == 1
    second = spark.createDataFrame([("T2", "n", 2023, 1, 6)], "transaction_id string, note string, year int, month int, day int")
    write_partitioned(second, os.path.join(zone, "transactions"), ["year", "month", "day"])
    change = catalog.evolve_table(spark, names[0])
    assert change.added == ["note"] and change.vanished == []
    rows = {r["transaction_id"]: (r["q"], r["note"]) for r in spark.table(names[0]).collect()}
    assert rows == {"T1": (1.0, None), "T2": (None, "n")}


def test_views_and_sql(spark, workdir):
    tx = spark.createDataFrame([("T1", dt.datetime(2023, 1, 2), "venta", "C1", 2.0, 0.5, "wind", 1.0)],
                               "transaction_id string, transaction_date timestamp_ntz, transaction_type string, "
                               "entity_id string, quantity_kwh double, price_per_kwh double, energy_type string, "
                               "total_amount double")
    c = spark.createDataFrame([("C1", "Ana", "residential", "Lima")], "client_id string, client_name string, client_type string, city string")
    p = spark.createDataFrame([("P1", "Alfa", "wind", 1.0, "North")],
                              "provider_id string, provider_name string, energy_type string, capacity_mw double, region string")
    catalog.register_current(spark, tx, c, p)
    assert catalog.create_views(spark) == ["provider_analysis", "customer_analysis", "energy_type_analysis"]
    assert spark.table("customer_analysis").collect()[0]["total_spent"] == 1.0
    assert spark.table("provider_analysis").collect()[0]["total_transactions"] == 0
    db = _db(workdir, "views")
    spark.sql(f"CREATE DATABASE {db}")
    for name in ("current_trades", "current_clients", "current_providers"):
        spark.table(name).write.option("path", os.path.join(workdir, name)).saveAsTable(f"{db}.{name}")
    catalog.create_views(spark, db)
    assert tuple(spark.table(f"{db}.customer_analysis").first()) == ("C1", "Ana", "residential", "Lima", 1, 2.0, 0.5, 1.0)
    assert tuple(spark.table(f"{db}.provider_analysis").first()) == ("P1", "Alfa", "wind", 1.0, "North", 0, 0.0, 0.0, None)
    assert tuple(spark.table(f"{db}.energy_type_analysis").first()) == (
        "wind", "venta", dt.datetime(2023, 1, 1), 1, 2.0, 0.5, 0.5, 0.5)
    df = catalog.run_sql(spark, "SELECT COUNT(*) AS n FROM current_trades")
    assert df.collect()[0]["n"] == 1
    with pytest.raises(catalog.QueryError, match="no_such_table"):
        catalog.run_sql(spark, "SELECT * FROM no_such_table")


def test_run_reports_continues_after_failure(spark, workdir):
    ok = spark.range(3).withColumn("x", F.col("id") * 2)
    statuses = catalog.run_reports(spark, {"good": lambda: ok, "bad": lambda: spark.sql("SELECT * FROM missing_t"),
                                           "also_good": lambda: ok},
                                   out_dir=os.path.join(workdir, "out"),
                                   run_ts=dt.datetime(2024, 2, 3, 4, 5, 6))
    assert [(s.report, s.succeeded) for s in statuses] == [("good", True), ("bad", False), ("also_good", True)]
    assert statuses[0].output.endswith("good_20240203_040506")
    assert spark.read.option("header", True).csv(statuses[0].output).count() == 3
    shown = catalog.run_reports(spark, {"good": lambda: ok})
    assert shown[0].rows_shown == 3


def test_land_exports_and_missing(spark, workdir):
    raw = spark.createDataFrame([("TRX1", "a", "raw/t/transactions_20230105_000.csv"),
                                 ("TRX2", " b ", "raw/t/manual/sample.csv")],
                                "transaction_id string, transaction_date string, source_file string")
    for c in TRADES.data_columns[2:]:
        raw = raw.withColumn(c, F.lit("x"))
    root = os.path.join(workdir, "raw")
    catalog.land_exports(raw.select(*TRADES.data_columns, "source_file"), root, TRADES)
    back = catalog.read_landed(spark, root, TRADES)
    from kwhlake.functions.parsing import path_load_date
    got = sorted((r["transaction_id"], r["transaction_date"], r["d"])
                 for r in back.withColumn("d", path_load_date("source_file").cast("string")).collect())
    assert got == [("TRX1", "a", "2023-01-05"), ("TRX2", " b ", None)]
    landed = spark.createDataFrame([("transactions", dt.date(2023, 1, 5)), ("clients", dt.date(2023, 1, 5))],
                                   "dataset string, load_date date")
    assert [tuple(r) for r in catalog.missing_exports(landed).collect()] == [(dt.date(2023, 1, 5), "providers")]


def test_discover_raw_csv_keeps_text(spark, workdir):
    zone = os.path.join(workdir, "raw")
    os.makedirs(os.path.join(zone, "clients", "year=2023"), exist_ok=True)
    with open(os.path.join(zone, "clients", "year=2023", "clients_20230101.csv"), "w") as f:
        f.write("client_id,id_type,identification,client_name,city,client_type,contract_start_date\n"
                "CLI1,DNI,00123456,Ana,Lima,residential,2022-01-01\n")
    db = _db(workdir, "rawcsv")
    (name,) = catalog.discover_tables(spark, zone, db, prefix="raw_", datasets=("clients",), file_format="csv")
    row = spark.table(name).collect()[0]
    assert row["identification"] == "00123456"


def test_refresh_takes_in_new_files_partitions_and_columns(spark, workdir):
    raw, processed, state = (os.path.join(workdir, n) for n in ("raw", "processed", "state"))
    db = _db(workdir, "lake")
    keys = ["year", "month", "day"]

    def land(day, header, row, columns):
        folder = os.path.join(raw, "transactions", f"load=transactions_{day}")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"{header.count(',')}.csv"), "w") as f:
            f.write(f"{header}\n{row}\n")
        parts = ", ".join(f"{int(day[a:b])} as {k}" for k, a, b in zip(keys, (0, 4, 6), (4, 6, 8)))
        write_partitioned(spark.sql(f"select {columns}, {parts}"), os.path.join(processed, "transactions"), keys, "append")

    def refresh():
        return {r.table.split(".")[1]: r for r in catalog.refresh_catalog(spark, raw, processed, db, state)}

    names = ",".join(TRADES.data_columns)
    land("20240105", names, "T1,2024-01-05 00:00:00,venta,C1,1,1,wind,1", "'T1' as transaction_id, 1D as q")
    first = refresh()
    assert set(first) == {"raw_transactions", "processed_transactions"}
    assert all(r.new_files == 1 and not r.added and not r.vanished for r in first.values())
    land("20240105", names + ",note", "T2,2024-01-05 00:00:00,venta,C1,1,1,wind,1,late", "'T2' as transaction_id, 2D as q")
    land("20240106", names, "T3,2024-01-06 00:00:00,venta,C1,1,1,wind,1", "'T3' as transaction_id, 'x' as extra")
    second = refresh()
    assert second["raw_transactions"].added == ["note"] and second["processed_transactions"].added == ["extra"]
    got = {r["transaction_id"]: r["note"] for r in spark.table(f"{db}.raw_transactions").collect()}
    assert got == {"T1": None, "T2": "late", "T3": None}
    got = {r["transaction_id"]: (r["q"], r["extra"], r["day"]) for r in spark.table(f"{db}.processed_transactions").collect()}
    assert got == {"T1": (1.0, None, 5), "T2": (2.0, None, 5), "T3": (None, "x", 6)}
    versions = {d: sorted(os.listdir(os.path.join(state, d))) for d in os.listdir(state)}
    third = refresh()
    assert all(r.new_files == r.gone_files == 0 for r in third.values())
    assert versions == {d: sorted(os.listdir(os.path.join(state, d))) for d in os.listdir(state)}
    # A column that new files lack stays in the table.
    land("20240107", names, "T4,2024-01-07 00:00:00,venta,C1,1,1,wind,1", "'T4' as transaction_id")
    assert refresh()["processed_transactions"].vanished == ["q", "extra"]
    assert "q" in spark.table(f"{db}.processed_transactions").columns


def test_partition_clause_names_nulls():
    assert catalog._partition_clause("year=2024/month=__HIVE_DEFAULT_PARTITION__") == "PARTITION (`year` = '2024', `month` = NULL)"
