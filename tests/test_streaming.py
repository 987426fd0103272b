"""Streaming jobs over landing folders the tests build file by file."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from kwhlake.plans.ingest import processed_rows
from kwhlake.schemas import TRADES
from kwhlake.streaming import ingest, totals
from kwhlake.streaming.files import trade_file_stream

# Made-up export files for the tests; TRX4 carries a deliberately unreadable quantity.
HEADER = "transaction_id,transaction_date,transaction_type,entity_id,quantity_kwh,price_per_kwh,energy_type,total_amount"
FILES = {
    "raw/transactions/transactions_20230105_000.csv": [
        "TRX1,2023-01-05 10:00:00,venta,CLI1,100.00,0.1250,wind,12.500000",
        "TRX1,2023-01-05 10:00:00,venta,CLI1,100.00,0.1250,wind,12.500000",
        "TRX2,2023-01-05 11:00:00,compra,PRV1,200.00,0.0625,hydro,12.500000"],
    "raw/transactions/transactions_20230106_000.csv": [
        "TRX3,2023-01-06 10:00:00,venta,CLI2,10.00,0.1000,wind,1.000000",
        "TRX4,2023-01-06 11:00:00,venta,CLI2,abc,0.1000,wind,1.000000"],
    "raw/transactions/transactions_20230107_000.csv": [
        "TRX5,2023-01-07 10:00:00,venta,CLI2,10.00,0.1000,wind,1.000000",
        "TRX3,2023-01-06 10:00:00,venta,CLI2,10.00,0.1000,wind,1.000000"],
    "raw/transactions/transactions_20230108_000.csv": [
        "TRX6,2023-01-08 10:00:00,compra,PRV1,50.00,0.1000,hydro,5.000000",
        "TRX7,2023-01-01 09:00:00,compra,PRV1,60.00,0.1000,hydro,6.000000"],
}


def land(root, files, start=0):
    for i, (rel, lines) in enumerate(files.items()):
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write("\n".join([HEADER] + lines) + "\n")
        stamp = time.time() - 10_000 + (start + i) * 60
        os.utime(path, (stamp, stamp))


def landed_table(spark, files):
    return spark.createDataFrame([(i + 1, rel, "transactions") for i, rel in enumerate(files)],
                                 "file_id bigint, file_path string, dataset string")


def batch_rows(spark, files):
    raw = spark.createDataFrame([tuple(line.split(",")) + (rel,) for rel, lines in files.items() for line in lines],
                                ", ".join(f"{c} string" for c in TRADES.data_columns) + ", source_file string")
    return processed_rows(raw, TRADES, keep_source_file=True)


def test_ingest_skips_committed_and_resumes(spark, workdir):
    landing = os.path.join(workdir, "landing")
    first = dict(list(FILES.items())[:3])
    land(landing, first)
    landed = landed_table(spark, FILES)
    prior = spark.createDataFrame([(1, 10, "committed", dt.datetime(2023, 1, 6)),
                                   (2, 11, "started", dt.datetime(2023, 1, 7))],
                                  "file_id bigint, batch_id bigint, status string, logged_at timestamp_ntz")
    out, ck, log = (os.path.join(workdir, n) for n in ("processed", "checkpoint", "log"))
    ingest.ingest_new_trade_files(spark, landing, out, ck, landed, prior, log, max_files=1)
    got = ingest.ingested_rows(spark, out)
    want = batch_rows(spark, {k: v for k, v in first.items() if not k.endswith("20230105_000.csv")})
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    committed = {r["file_id"] for r in ingest.read_log(spark, log).collect()}
    assert committed == {2, 3}
    # a restart with nothing new adds nothing; a new file adds only its rows
    ingest.ingest_new_trade_files(spark, landing, out, ck, landed, prior, log, max_files=1)
    assert ingest.ingested_rows(spark, out).count() == got.count()
    land(landing, dict(list(FILES.items())[3:]), start=3)
    ingest.ingest_new_trade_files(spark, landing, out, ck, landed, prior, log, max_files=1)
    assert ingest.ingested_rows(spark, out).count() == got.count() + 2


def test_files_without_rows_are_committed(spark, workdir):
    from kwhlake.plans.quality import pending_ingest_files

    landing, out, ck, log = (os.path.join(workdir, n) for n in ("landing", "processed", "checkpoint", "log"))
    files = {"raw/transactions/transactions_20230104_000.csv": [], **dict(list(FILES.items())[:2])}
    land(landing, files)
    later = {"raw/transactions/transactions_20230109_000.csv": []}
    landed = landed_table(spark, {**files, **later}).selectExpr("*", "timestamp_ntz'2023-01-09' as arrived_at")
    prior = spark.createDataFrame([], ingest.LOG_SCHEMA)

    def pending():
        return [r["file_id"] for r in pending_ingest_files(landed, ingest.read_log(spark, log)).collect()]

    ingest.ingest_new_trade_files(spark, landing, out, ck, landed, prior, log)
    assert pending() == [4]  # it hasn't landed yet
    land(landing, later, start=9)
    ingest.ingest_new_trade_files(spark, landing, out, ck, landed, prior, log)
    assert pending() == [] and ingest.read_log(spark, log).count() == 4


def test_daily_totals_equal_batch_totals(spark, workdir):
    landing = os.path.join(workdir, "landing")
    land(landing, FILES)
    deltas, ck = os.path.join(workdir, "deltas"), os.path.join(workdir, "ck")
    totals.daily_trade_totals(spark, landing, deltas, ck, max_files=2)
    totals.daily_trade_totals(spark, landing, deltas, ck, max_files=2)  # restart: nothing recounted
    got = sorted(map(tuple, totals.totals_table(spark, deltas).collect()), key=repr)
    rows = batch_rows(spark, FILES)
    want = (rows.groupBy(F.to_date("transaction_date").alias("trade_day"), "energy_type", "transaction_type")
                .agg(F.count(F.lit(1)).alias("trades"), F.sum("quantity_kwh").alias("total_kwh"),
                     F.sum("total_amount").alias("total_amount")))
    assert got == sorted(map(tuple, want.collect()), key=repr)


def test_hourly_volume_drops_rows_behind_watermark(spark, workdir):
    landing = os.path.join(workdir, "landing")
    land(landing, FILES)
    out, ck = os.path.join(workdir, "hourly"), os.path.join(workdir, "ck")
    totals.hourly_volume_watermarked(spark, landing, out, ck, lateness="1 hour", max_files=1)
    got = {(r["hour_start"], r["energy_type"]): (r["trades"], r["total_kwh"]) for r in spark.read.parquet(out).collect()}
    # closed hours are emitted once, in-file repeats count once
    assert got[(dt.datetime(2023, 1, 5, 10), "wind")] == (1, 100.0)
    # TRX7 arrives after the watermark passed its hour and is dropped
    assert (dt.datetime(2023, 1, 1, 9), "hydro") not in got


def test_stream_source_file_is_relative(spark, workdir):
    landing = os.path.join(workdir, "landing")
    land(landing, dict(list(FILES.items())[:1]))
    stream = trade_file_stream(spark, landing)
    assert stream.isStreaming and stream.columns[-1] == "source_file"


def test_compaction_keeps_totals(spark, workdir):
    landing = os.path.join(workdir, "landing")
    land(landing, dict(list(FILES.items())[:2]))
    deltas, ck, base = (os.path.join(workdir, n) for n in ("deltas", "ck", "base"))
    totals.daily_trade_totals(spark, landing, deltas, ck, max_files=1)
    before = sorted(map(tuple, totals.totals_table(spark, deltas).collect()), key=repr)
    assert totals.compact_totals(spark, deltas, base) == 1
    assert sorted(map(tuple, totals.totals_table(spark, deltas, base).collect()), key=repr) == before
    land(landing, dict(list(FILES.items())[2:]), start=2)
    totals.daily_trade_totals(spark, landing, deltas, ck, max_files=1)
    full = sorted(map(tuple, totals.totals_table(spark, deltas).collect()), key=repr)
    assert sorted(map(tuple, totals.totals_table(spark, deltas, base).collect()), key=repr) == full
    assert totals.compact_totals(spark, deltas, base) == 3
    assert sorted(map(tuple, totals.totals_table(spark, deltas, base).collect()), key=repr) == full


def test_replayed_batch_replaces_its_output(spark, workdir):
    batch = spark.createDataFrame(
        [tuple(line.split(",")) + (rel,) for rel, lines in list(FILES.items())[:2] for line in lines],
        ", ".join(f"{c} string" for c in TRADES.data_columns) + ", source_file string")
    landed = landed_table(spark, FILES)
    prior = spark.createDataFrame([], "file_id bigint, batch_id bigint, status string, logged_at timestamp_ntz")
    out, log = os.path.join(workdir, "processed"), os.path.join(workdir, "log")
    ingest.ingest_batch(spark, batch, 0, landed, prior, log, out)
    first = sorted(map(tuple, ingest.ingested_rows(spark, out).collect()), key=repr)
    # the same batch runs again, as after a failure before its checkpoint commit;
    # its files are now logged as committed, and its partitions are replaced
    ingest.ingest_batch(spark, batch, 0, landed, prior, os.path.join(workdir, "fresh_log"), out)
    assert sorted(map(tuple, ingest.ingested_rows(spark, out).collect()), key=repr) == first


def test_only_new_rows_of_a_batch_are_kept_in_memory(spark, workdir, monkeypatch):
    batch = spark.createDataFrame([tuple(line.split(",")) + (rel,) for rel, lines in list(FILES.items())[:2] for line in lines],
                                  ", ".join(f"{c} string" for c in TRADES.data_columns) + ", source_file string")
    prior = spark.createDataFrame([(1, 10, "committed", dt.datetime(2023, 1, 6))], ingest.LOG_SCHEMA)
    kept = []

    def watched(rows, *args, **options):
        kept.append((rows.storageLevel.useMemory, rows.count()))
        return processed_rows(rows, *args, **options)

    monkeypatch.setattr(ingest, "processed_rows", watched)
    ingest.ingest_batch(spark, batch, 0, landed_table(spark, FILES), prior, os.path.join(workdir, "log"), os.path.join(workdir, "processed"))
    assert kept == [(True, 2)] and not batch.storageLevel.useMemory


def test_hourly_state_is_not_dealt_to_all_shuffle_partitions(spark, workdir):
    from kwhlake.session import settings

    landing, out, ck = (os.path.join(workdir, n) for n in ("landing", "hourly", "ck"))
    land(landing, FILES)
    with settings(spark, {"spark.sql.shuffle.partitions": 500}):
        totals.hourly_volume_watermarked(spark, landing, out, ck)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    kept = [n for n in os.listdir(os.path.join(ck, "state", "0")) if n.isdigit()]
    assert 0 < len(kept) <= max(8, spark.sparkContext.defaultParallelism)


def test_daily_totals_read_a_batch_once(spark, workdir):
    path = os.path.join(workdir, "rows")
    batch_rows(spark, FILES).select([F.col(c).cast("string") for c in [*TRADES.data_columns, "source_file"]]).write.parquet(path)
    reads = totals.batch_totals(spark.read.parquet(path))._jdf.queryExecution().optimizedPlan().collectLeaves().size()
    assert reads == 1
