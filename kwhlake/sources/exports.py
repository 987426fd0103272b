"""The landed export tables of a lake folder.

A folder holds one Parquet table per input: ``trade_exports``,
``client_exports`` and ``provider_exports`` (every field text, plus the
``source_file`` each row was landed in), ``landed_files``, ``ingest_log`` and
``warehouse_trades``.  Reads are lazy, so filters and column pruning reach the
Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..schemas import CLIENTS, PROVIDERS, TRADES, ExportSpec


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a lake folder by name."""
    return spark.read.parquet(table_path(folder, name))


def is_narrow(df: DataFrame) -> bool:
    """True when a scan yields fewer partitions than the cluster has cores.

    Ask this of a plain scan: planning it lists files but runs no job.
    """
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame, narrow: bool | None = None) -> DataFrame:
    """Spread the rows of a narrow scan over all cores.

    A table stored as a few large row groups is scanned by as many tasks, and
    the typing that follows (regular expressions per field) would run on only
    those cores.  A round-robin repartition to the default parallelism fixes
    that; a large table already scans in many splits and is left alone.
    """
    if narrow is None:
        narrow = is_narrow(df)
    if narrow:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def read_exports(spark: SparkSession, folder: str, spec: ExportSpec) -> DataFrame:
    """The landed rows of one dataset, in file column order plus ``source_file``."""
    return read_table(spark, folder, spec.table).select(*spec.data_columns, "source_file")


def trade_exports(spark: SparkSession, folder: str) -> DataFrame:
    return read_exports(spark, folder, TRADES)


def client_exports(spark: SparkSession, folder: str) -> DataFrame:
    return read_exports(spark, folder, CLIENTS)


def provider_exports(spark: SparkSession, folder: str) -> DataFrame:
    return read_exports(spark, folder, PROVIDERS)


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files")


def ingest_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ingest_log")


def warehouse_trades(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "warehouse_trades")
