"""Incremental ingest of newly landed trade files into the processed zone.

Each micro-batch takes the next landed files in arrival order, skips files a
previous run already committed (from that run's log and this job's own log),
and lands the rest exactly as the batch processed load does: typed,
incomplete rows dropped, repeats inside a file removed, tagged with the load
date, ``source_file`` kept.  Output is partitioned by load date and then by
the micro-batch id, and each batch overwrites only its own partitions, so a
batch replayed after a failure replaces its output instead of doubling it.
Once a batch's rows are written, its files are recorded as committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from ..plans.ingest import processed_rows
from ..schemas import LOAD_DATE_PARTS, SOURCE_FILE, TRADES
from ..sources.files import path_exists, write_partitioned
from ..session import ensure_checkpoint_dir, grouped_listing
from .files import landed_paths, trade_file_stream

LOG_SCHEMA = StructType([
    StructField("file_id", LongType(), False),
    StructField("batch_id", LongType(), False),
    StructField("status", StringType(), False),
    StructField("logged_at", TimestampNTZType(), False),
])
BATCH_COLUMN = "ingest_batch"


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """This job's own commit log (empty before its first batch)."""
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(log_path)


def committed_files(landed: DataFrame, logs: list[DataFrame]) -> DataFrame:
    """Paths of landed trade files some log marks as committed."""
    ids = None
    for log in logs:
        part = log.filter(F.col("status") == "committed").select("file_id")
        ids = part if ids is None else ids.unionByName(part)
    return (landed.filter(F.col("dataset") == TRADES.dataset)
                  .join(ids.distinct(), "file_id", "left_semi")
                  .select(F.col("file_path").alias(SOURCE_FILE)))


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, landed: DataFrame,
                 prior_log: DataFrame, log_path: str, processed_root: str) -> None:
    """Land one micro-batch of raw trade rows and record its files as committed.

    The rows go to ``ingest_batch=<batch_id>`` partitions, overwriting only
    those, so running the same batch again (a replay after a failure) replaces
    its output instead of adding to it.
    """
    landed = landed.select("file_id", "file_path", "dataset")
    listed = (landed.filter(F.col("dataset") == TRADES.dataset)
                    .select(F.col("file_path").alias(SOURCE_FILE)))
    # The new rows are read several times (file dates, rows, committed files);
    # keeping them reads the landed files once.  A lost executor only
    # recomputes its part from the files.
    done = committed_files(landed, [prior_log, read_log(spark, log_path)])
    fresh = batch.join(listed, SOURCE_FILE, "left_semi").join(done, SOURCE_FILE, "left_anti").persist()
    try:
        rows = (processed_rows(fresh, TRADES, keep_source_file=True, spread_scan=False)
                .withColumn(BATCH_COLUMN, F.lit(batch_id)))
        write_partitioned(rows, processed_root, [*LOAD_DATE_PARTS, BATCH_COLUMN], mode="overwrite")
        record_committed(landed, fresh.select(SOURCE_FILE).distinct(), batch_id, log_path)
    finally:
        fresh.unpersist()


def record_committed(landed: DataFrame, files: DataFrame, batch_id: int, log_path: str) -> None:
    """Log the landed trade files among ``files`` as committed."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    (landed.filter(F.col("dataset") == TRADES.dataset)
           .join(files, landed["file_path"] == files[SOURCE_FILE], "left_semi")
           .select("file_id", F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit("committed").alias("status"),
                   F.lit(now).cast("timestamp_ntz").alias("logged_at"))
           .write.mode("append").parquet(log_path))


def ingest_new_trade_files(spark: SparkSession, landing_root: str, processed_root: str,
                           checkpoint: str, landed: DataFrame, prior_log: DataFrame, log_path: str,
                           max_files: int = 64) -> None:
    """Run the ingest until every landed file has been taken, then stop.

    ``landed`` lists the landed files (``file_id``, ``file_path``, ``dataset``),
    ``prior_log`` is the log of an earlier run that stopped, and ``log_path``
    receives this job's commit records.  Restarting with the same checkpoint
    resumes after the last completed batch.  Files without rows never show up in a batch, so
    those that lay there at the start are recorded once all batches are done.
    """
    ensure_checkpoint_dir(spark)
    present = landed_paths(spark, landing_root).checkpoint()

    def process(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, batch_id, landed, prior_log, log_path, processed_root)

    with grouped_listing(spark):
        query = (trade_file_stream(spark, landing_root, max_files)
                 .writeStream.foreachBatch(process)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()
    empty = present.join(committed_files(landed, [prior_log, read_log(spark, log_path)]), SOURCE_FILE, "left_anti").checkpoint()
    if not empty.isEmpty():
        record_committed(landed, empty, query.lastProgress["batchId"] if query.lastProgress else -1, log_path)


def ingested_rows(spark: SparkSession, processed_root: str) -> DataFrame:
    """The processed trade rows the ingest has written, without its batch column."""
    return spark.read.parquet(processed_root).select(*TRADES.data_columns, SOURCE_FILE, *LOAD_DATE_PARTS)
