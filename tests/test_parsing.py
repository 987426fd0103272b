"""Raw text readers and the load-date rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kwhlake.functions.parsing import (path_load_date, plain_decimal, readable, strict_date, strict_timestamp, typed,
                                       typed_readable)
from kwhlake.plans.ingest import processed_rows
from kwhlake.schemas import DATE, DECIMAL, TEXT, TIMESTAMP, TRADES


def test_load_date_layouts(spark):
    cases = [
        ("raw/t/year=2023/month=01/day=05/transactions_20230105_007.csv", dt.date(2023, 1, 5)),
        ("raw/t/transactions_20230107/part-00007-31405577-ab12-c000.csv", dt.date(2023, 1, 7)),
        ("raw/t/manual/sample_007.csv", None),
        ("run-123456/raw/transactions/20230210_transactions_000.csv", dt.date(2023, 2, 10)),
        ("raw/transactions/year=2023/month=01/day=05/transactions_20230105_000_resend.csv", dt.date(2023, 1, 5)),
        ("raw/clients/clients_20251399.csv", None),
        ("20250529_clients/sample.csv", dt.date(2025, 5, 29)),
        ("clients_20250529/part-00000-12345678-ab12.csv", dt.date(2025, 5, 29)),
        ("raw/x/123456789/file.csv", None),
        ("raw/x/a20240101b/c20240202.csv", dt.date(2024, 2, 2)),
        ("part-20240101.csv", None),
    ]
    df = spark.createDataFrame([(p,) for p, _ in cases], "p string")
    got = dict(df.select("p", path_load_date("p").alias("d")).collect())
    for path, expected in cases:
        assert got[path] == expected, path


def test_plain_decimal_rejects_junk(spark):
    # made-up junk values, as found in hand-typed exports
    values = ["12.50", "-3", "007", "abc", "n/a", "-", "1.2.3", "12,5", "NaN?", "", " 1.0", "1.", ".5", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r[0]: r[1] for r in df.select("v", plain_decimal("v")).collect()}
    assert got["12.50"] == 12.5 and got["-3"] == -3.0 and got["007"] == 7.0
    for bad in ["abc", "n/a", "-", "1.2.3", "12,5", "NaN?", "", " 1.0", "1.", ".5", None]:
        assert got[bad] is None, bad


def test_strict_time_and_date(spark):
    df = spark.createDataFrame([("2023-01-05 10:00:00", "2023-01-05"), ("2023-02-30 10:00:00", "2023-02-30"),
                                ("2023-01-05T10:00:00", "2023/01/05"), ("2023-01-05 10:00", "2023-1-5")],
                               "t string, d string")
    rows = df.select(strict_timestamp("t").alias("t"), strict_date("d").alias("d")).collect()
    assert rows[0]["t"] == dt.datetime(2023, 1, 5, 10) and rows[0]["d"] == dt.date(2023, 1, 5)
    assert all(r["t"] is None and r["d"] is None for r in rows[1:])


def test_typed_values_stay_in_codegen(spark):
    df = spark.range(3).select(F.col("id").cast("string").alias("v"))
    plan = df.select(plain_decimal("v"), path_load_date("v"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_readable_text_is_what_can_be_typed(spark):
    # made-up junk values among good ones
    values = ["12.50", "-3", "1" * 400, "abc", "1.", ".5", " 1", "1\n", "", None, "2023-01-05", "2023-02-30", "2023-01-05 10:00:00", "2023-01-05 25:00:00"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for kind in (TEXT, DECIMAL, DATE, TIMESTAMP):
        rows = df.select(typed("v", kind), F.coalesce(readable("v", kind), F.lit(False)), F.when(readable("v", kind), typed_readable("v", kind))).collect()
        assert all((r[0] is not None) == r[1] and r[0] == r[2] for r in rows), kind


def test_processed_rows_check_each_field_once(spark):
    raw = spark.createDataFrame([], ", ".join(f"{c} string" for c in [*TRADES.data_columns, "source_file"]))
    raw = spark.createDataFrame(raw.rdd, raw.schema)  # Spark would plan nothing for a table that it knows to be empty
    plan = processed_rows(raw, TRADES, spread_scan=False)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == sum(kind != TEXT for _, kind in TRADES.columns)
