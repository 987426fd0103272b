"""Running trade totals maintained as trade files arrive.

``daily_trade_totals`` keeps per-batch deltas: each micro-batch aggregates
its own rows (typed, complete, repeats inside a file removed) by trade day,
energy type and direction, and overwrites only its
own ``batch=<id>`` folder.  The result table is the sum of all deltas, so a
replayed batch replaces its delta and a restart from the checkpoint neither
loses nor recounts a file.  ``compact_totals`` folds the deltas into a base
version now and then, so a read sums one base and the few deltas after it.

``hourly_volume_watermarked`` is a native stateful stream: rows are
deduplicated within the watermark and summed into one-hour event-time
windows; a window is emitted and its state dropped once the watermark
(latest trade time seen minus the lateness allowance) passes its end, and
rows older than the watermark are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import all_present
from ..plans.ingest import processed_rows, typed_columns
from ..schemas import SOURCE_FILE, TRADES
from ..session import grouped_listing, settings
from ..sources.files import path_exists, write_partitioned
from .files import trade_file_stream

KEYS = ["trade_day", "energy_type", "transaction_type"]

# State is kept in a partition per core, and in this many at least.
LEAST_STATE_PARTITIONS = 8


def complete_rows(raw: DataFrame) -> DataFrame:
    """Typed trade rows with every column present and readable, with their source file."""
    return raw.select(*typed_columns(TRADES), SOURCE_FILE).filter(all_present([F.col(c) for c in TRADES.data_columns]))


def batch_totals(rows: DataFrame) -> DataFrame:
    """Per (trade day, energy type, direction) delta of one batch of raw rows.

    Load dates are worked out row by row, as looking them up per file would read the batch two more times.
    """
    kept = processed_rows(rows, TRADES, spread_scan=False, max_files=0)
    return (kept.withColumn("trade_day", F.to_date("transaction_date"))
                .groupBy(*KEYS)
                .agg(F.count(F.lit(1)).alias("trades"),
                     F.sum("quantity_kwh").alias("total_kwh"),
                     F.sum("total_amount").alias("total_amount")))


def daily_trade_totals(spark: SparkSession, landing_root: str, deltas_root: str, checkpoint: str,
                       max_files: int = 64) -> None:
    """Consume all landed files, writing one delta per micro-batch, then stop."""

    def process(batch: DataFrame, batch_id: int) -> None:
        delta = batch_totals(batch).withColumn("batch", F.lit(batch_id))
        write_partitioned(delta, deltas_root, ["batch"], mode="overwrite")

    with grouped_listing(spark):
        query = (trade_file_stream(spark, landing_root, max_files)
                 .writeStream.foreachBatch(process)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()


def _latest_base(spark: SparkSession, base_root: str | None) -> tuple[DataFrame | None, int]:
    if base_root is None or not path_exists(spark, base_root):
        return None, -1
    bases = spark.read.parquet(base_root)
    upto = bases.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    return bases.filter(F.col("upto") == upto).drop("upto"), int(upto)


def _summed(spark: SparkSession, deltas_root: str, base_root: str | None) -> tuple[DataFrame, int]:
    """Totals: the latest compacted base plus the deltas after it."""
    base, upto = _latest_base(spark, base_root)
    deltas = spark.read.parquet(deltas_root).filter(F.col("batch") > upto).drop("batch")
    parts = deltas if base is None else base.unionByName(deltas)
    summed = parts.groupBy(*KEYS).agg(F.sum("trades").alias("trades"), F.sum("total_kwh").alias("total_kwh"),
                                      F.sum("total_amount").alias("total_amount"))
    return summed, upto


def totals_table(spark: SparkSession, deltas_root: str, base_root: str | None = None) -> DataFrame:
    """The maintained totals: the latest compacted base plus every later batch delta."""
    summed, _ = _summed(spark, deltas_root, base_root)
    return summed.select(*KEYS, F.col("trades").cast("bigint").alias("trades"),
                         F.col("total_kwh").cast("double").alias("total_kwh"),
                         F.col("total_amount").cast("double").alias("total_amount"))


def compact_totals(spark: SparkSession, deltas_root: str, base_root: str) -> int:
    """Fold every delta written so far into a new base version; returns the last batch folded.

    The base is written as ``upto=<batch>`` next to the earlier ones, so later
    reads take one base plus only the deltas after it (the batch folders are
    pruned by their partition value).  Nothing is deleted.
    """
    last = spark.read.parquet(deltas_root).agg(F.max("batch")).first()[0]
    if last is None:
        return -1
    summed, upto = _summed(spark, deltas_root, base_root)
    if int(last) <= upto:
        return upto
    write_partitioned(summed.withColumn("upto", F.lit(int(last))), base_root, ["upto"], mode="overwrite")
    return int(last)


def state_partitions(spark: SparkSession) -> int:
    """How many partitions a new stream keeps its state in.

    Every task of a stateful stream reports on each of them, so what a micro-batch sends to
    the driver grows with their square.  What they hold depends on a batch and the lateness
    allowance, not on all that has landed, so shuffle partitions meant for whole tables are too many.
    """
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(LEAST_STATE_PARTITIONS, spark.sparkContext.defaultParallelism))


def hourly_volume_watermarked(spark: SparkSession, landing_root: str, output: str, checkpoint: str,
                              lateness: str = "1 day", max_files: int = 64) -> None:
    """Hourly energy per energy type, closing each hour after ``lateness``."""
    with grouped_listing(spark):
        events = complete_rows(trade_file_stream(spark, landing_root, max_files)).withColumn(
            "event_time", F.col("transaction_date").cast("timestamp"))
        hourly = (events.withWatermark("event_time", lateness)
                        .dropDuplicatesWithinWatermark([*TRADES.data_columns, SOURCE_FILE])
                        .groupBy(F.window("event_time", "1 hour"), "energy_type")
                        .agg(F.count(F.lit(1)).alias("trades"),
                             F.sum("quantity_kwh").alias("total_kwh"))
                        .select(F.col("window.start").cast("timestamp_ntz").alias("hour_start"),
                                F.col("window.end").cast("timestamp_ntz").alias("hour_end"),
                                "energy_type", "trades", "total_kwh"))
        with settings(spark, {"spark.sql.shuffle.partitions": state_partitions(spark)}):  # a stream keeps those it starts with
            query = (hourly.writeStream.outputMode("append").format("parquet")
                     .option("path", output).option("checkpointLocation", checkpoint)
                     .trigger(availableNow=True).start())
        query.awaitTermination()
