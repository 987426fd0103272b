"""Zone jobs on real files: CSV in, partitioned Parquet out, reruns idempotent."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from kwhlake.plans import ingest
from kwhlake.plans import transforms
from kwhlake.schemas import TRADES
from kwhlake.sources.files import land_raw, scan_csv

# Made-up export lines for the tests; ROW_BAD and ROW_EMPTY are deliberately broken.
HEADER = "transaction_id,transaction_date,transaction_type,entity_id,quantity_kwh,price_per_kwh,energy_type,total_amount"
ROW_A = "TRX1,2023-01-05 10:00:00,venta,CLI1,100.00,0.1250,wind,12.500000"
ROW_B = "TRX2,2023-01-05 11:00:00,compra,PRV1,200.00,0.0625,hydro,12.500000"
ROW_BAD = "TRX3,2023-01-05 12:00:00,venta,CLI1,abc,0.1000,wind,1.000000"
ROW_EMPTY = "TRX4,2023-01-05 13:00:00,,CLI1,1.00,0.1000,wind,0.100000"
ROW_SPACED = 'TRX5,2023-01-06 09:00:00,"venta ",CLI2,5.00,0.1000," nuclear",0.500000'


def write(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


@pytest.fixture()
def raw_zone(workdir):
    # A run folder whose own digits must not be read as a load date.
    root = os.path.join(workdir, "run-123456", "raw")
    t = "transactions"
    write(root, f"{t}/year=2023/month=01/day=05/transactions_20230105_000.csv", [HEADER, ROW_A, ROW_A, ROW_B, ROW_BAD])
    write(root, f"{t}/year=2023/month=01/day=05/transactions_20230105_000_resend.csv", [HEADER, ROW_A, ROW_B])
    write(root, f"{t}/20230106_transactions_000.csv", [HEADER, ROW_A, ROW_EMPTY, ROW_SPACED])
    write(root, f"{t}/manual/sample_001.csv", [HEADER, ROW_B])
    write(root, "clients/clients_20230101.csv",
          ["client_id,id_type,identification,client_name,city,client_type,contract_start_date",
           "CLI1,DNI,00123456,Ana ,Lima,residential,2022-01-01",
           "CLI2,RUC,00000000001,Sol,Cusco,commercial,2022-13-01"])
    write(root, "providers/providers_20230101.csv",
          ["provider_id,provider_name,energy_type,capacity_mw,region,contract_start_date",
           "PRV1,Alfa,wind,100.50,North,2021-03-01", "PRV1,Alfa,wind,100.50,North,2021-03-01"])
    return root


def test_raw_to_processed_and_curated(spark, raw_zone, workdir):
    processed = os.path.join(workdir, "processed")
    counts = ingest.run_raw_to_processed(spark, raw_zone, processed)
    assert counts["transactions"]["rows_read"] == 10
    assert counts["transactions"]["rows_invalid"] == 2
    assert counts["transactions"]["rows_written"] == 7
    tx = spark.read.parquet(os.path.join(processed, "transactions"))
    got = sorted(((r["transaction_id"], r["transaction_type"], r["year"], r["month"], r["day"]) for r in tx.collect()),
                 key=repr)
    assert got == sorted([
        ("TRX1", "venta", 2023, 1, 5), ("TRX2", "compra", 2023, 1, 5),   # first file, repeat removed
        ("TRX1", "venta", 2023, 1, 5), ("TRX2", "compra", 2023, 1, 5),   # re-sent file stays
        ("TRX1", "venta", 2023, 1, 6), ("TRX5", "venta ", 2023, 1, 6),   # text kept exactly
        ("TRX2", "compra", None, None, None),                            # undated file
    ], key=repr)
    assert os.path.isdir(os.path.join(processed, "transactions", "year=2023", "month=1", "day=5"))
    clients = spark.read.parquet(os.path.join(processed, "clients")).collect()
    assert [(r["identification"], r["client_name"]) for r in clients] == [("00123456", "Ana ")]
    # rerun replaces its partitions
    ingest.run_raw_to_processed(spark, raw_zone, processed)
    assert spark.read.parquet(os.path.join(processed, "transactions")).count() == 7
    curated = os.path.join(workdir, "curated")
    ingest.run_processed_to_curated(spark, processed, curated)
    ingest.run_processed_to_curated(spark, processed, curated)
    ct = spark.read.parquet(os.path.join(curated, "transactions"))
    assert ct.count() == 5
    assert spark.read.parquet(os.path.join(curated, "providers")).count() == 1


def test_reordered_columns_fail(spark, raw_zone, workdir):
    write(raw_zone, "transactions/transactions_20230107_000.csv",
          ["transaction_date,transaction_id,transaction_type,entity_id,quantity_kwh,price_per_kwh,energy_type,total_amount",
           "2023-01-07 10:00:00,TRX9,venta,CLI1,1.00,0.1000,wind,0.100000"])
    with pytest.raises(Exception):
        ingest.run_raw_to_processed(spark, raw_zone, os.path.join(workdir, "p2"), datasets=("transactions",))


def test_land_raw_and_read_back(spark, workdir):
    df = spark.createDataFrame([("TRX1", " x ", "")], "transaction_id string, a string, b string")
    root = os.path.join(workdir, "landing")
    target = land_raw(df, root, "transactions", dt.date(2024, 3, 9))
    assert target.endswith(os.path.join("year=2024", "month=03", "day=09", "transactions_20240309"))
    assert land_raw(None, root, "clients", dt.date(2024, 3, 9)) is None
    back = scan_csv(spark, os.path.join(root, "transactions"), root=root)
    row = back.collect()[0]
    assert row["a"] == " x "
    assert ingest.path_load_dates(back).collect()[0]["load_date"] == dt.date(2024, 3, 9)


def test_transform_transactions_requires_columns(spark):
    raw = spark.createDataFrame([("T1", "venta", "wind", "2", "0.5")],
                                "transaction_id string, transaction_type string, energy_type string, "
                                "quantity_kwh string, price_per_kwh string")
    with pytest.raises(ValueError, match="transaction_date"):
        transforms.transform_transactions(raw)


def test_transform_transactions_types_and_recomputes(spark):
    raw = spark.createDataFrame([
        ("T1", "2023-01-05 10:00:00", "venta", "C", "2.00", "0.5000", "wind", "9.9", "f.csv"),
        ("T1", "2023-01-05 10:00:00", "venta", "C", "2.00", "0.5000", "wind", "9.9", "f.csv"),
        ("T2", "bad", "venta", "C", "abc", "0.5000", "wind", "1", "f.csv"),
    ], "transaction_id string, transaction_date string, transaction_type string, entity_id string, "
       "quantity_kwh string, price_per_kwh string, energy_type string, total_amount string, source_file string")
    now = dt.datetime(2024, 5, 6, 23, 30, tzinfo=dt.timezone.utc)
    rows = sorted(transforms.transform_transactions(raw, now).collect(), key=lambda r: r["transaction_id"])
    assert len(rows) == 3
    assert rows[0]["total_amount"] == 1.0 and rows[0]["year"] == 2023 and rows[0]["processing_date"] == "2024-05-06"
    assert rows[2]["total_amount"] is None and rows[2]["year"] is None and rows[2]["transaction_date"] is None


def test_short_line_is_dropped_counted_and_quarantined(spark, workdir):
    root = os.path.join(workdir, "raw")
    write(root, "transactions/transactions_20230108_000.csv",
          [HEADER, ROW_A, "TRX8,2023-01-08 10:00:00,venta"])
    quarantine = os.path.join(workdir, "quarantine")
    counts = ingest.run_raw_to_processed(spark, root, os.path.join(workdir, "p3"), datasets=("transactions",),
                                         quarantine_root=quarantine)
    assert {k: v for k, v in counts["transactions"].items() if k != "quarantine"} == {
        "rows_read": 2, "rows_invalid": 1, "rows_written": 1}
    bad = ingest.read_quarantine(spark, quarantine, TRADES).collect()
    assert [(r["transaction_id"], r["reason"]) for r in bad] == [("TRX8", "entity_id:null")]


def test_curation_of_an_undated_zone_keeps_int_parts(spark, workdir):
    raw_root = os.path.join(workdir, "raw")
    write(raw_root, "transactions/manual/sample_001.csv", [HEADER, ROW_A, ROW_B])
    processed, curated = os.path.join(workdir, "p"), os.path.join(workdir, "c")
    ingest.run_raw_to_processed(spark, raw_root, processed, datasets=("transactions",))
    ingest.run_processed_to_curated(spark, processed, curated, datasets=("transactions",))
    from kwhlake.schemas import TRADES
    back = spark.read.schema(TRADES.processed_schema).parquet(os.path.join(curated, "transactions"))
    assert back.count() == 2 and dict(back.dtypes)["year"] == "int"
    assert {r["year"] for r in back.collect()} == {None}


def test_quarantine_keeps_the_rows_of_other_load_dates(spark, workdir):
    raw, processed, quarantine = (os.path.join(workdir, n) for n in ("raw", "processed", "quarantine"))

    def load(day, lines):
        write(raw, f"{day}/transactions/transactions_{day}_000.csv", [HEADER, *lines])
        ingest.run_raw_to_processed(spark, os.path.join(raw, day), processed, ("transactions",), quarantine_root=quarantine)
        return sorted((r["transaction_id"], str(r["load_date"])) for r in ingest.read_quarantine(spark, quarantine, TRADES).collect())

    assert load("20230105", [ROW_A, ROW_BAD]) == [("TRX3", "2023-01-05")]
    assert load("20230106", [ROW_EMPTY, ROW_B]) == [("TRX3", "2023-01-05"), ("TRX4", "2023-01-06")]
    assert load("20230105", [ROW_A]) == [("TRX4", "2023-01-06")]
