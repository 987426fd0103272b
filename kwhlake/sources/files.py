"""File sources and sinks of the zones: headed CSV in, partitioned Parquet out."""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..functions.columns import with_source_file

log = logging.getLogger(__name__)

# CSV as exported: a header, doubled-quote escaping, and text kept exactly
# (Spark's writer trims surrounding spaces unless told not to).
CSV_WRITE_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
                     "ignoreTrailingWhiteSpace": False}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists where Spark reads it; without a scheme, in the default store."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             with_file: bool = True, root: str | None = None) -> DataFrame:
    """Read every headed CSV file below ``path``, recursively.

    With a schema, the header of each file is checked against it
    (``enforceSchema=false``), so a file whose columns are missing or reordered
    fails the read instead of being silently misread; a malformed line inside a
    file reads with NULLs, so the cleaning step drops and counts it.  Without
    a schema all columns stay text.  ``source_file`` carries each row's file, relative to ``root``
    (default ``path``) so digits in the root never look like a load date.
    """
    reader = spark.read.options(header=True, recursiveFileLookup=True, escape='"')
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    df = reader.csv(path)
    if with_file:
        df = with_source_file(df, root=root if root is not None else path)
    return df


def scan_parquet(spark: SparkSession, path: str, recursive: bool = False,
                 schema: StructType | None = None) -> DataFrame:
    """Read Parquet below ``path``.

    Partition discovery stays on by default so ``year=/month=/day=`` folders
    become columns and filters on them prune folders; ``recursive`` reads any
    nesting but gives up partition columns.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return reader.parquet(path)


def scan_table(spark: SparkSession, database: str | None, table: str) -> DataFrame:
    """Read a catalog table by name."""
    return spark.table(f"{database}.{table}" if database else table)


def write_partitioned(df: DataFrame, path: str, keys: list[str] | tuple[str, ...],
                      mode: str = "overwrite") -> None:
    """Write Parquet partitioned by ``keys``.

    ``overwrite`` replaces only the partitions present in ``df`` (dynamic
    partition overwrite), so a rerun of a load date replaces it instead of
    appending duplicates; ``append`` adds files.  Rows are rebalanced on the
    partition keys first so each partition folder gets few, well-sized files;
    adaptive execution splits a key that holds too much data.
    """
    out = df.hint("rebalance", *keys) if keys else df
    writer = out.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if keys:
        writer = writer.partitionBy(*keys)
    writer.parquet(path)


def export_csv(df: DataFrame, out_dir: str, name: str, run_ts: dt.datetime) -> str:
    """Save a result as headed CSV in ``<out_dir>/<name>_<yyyyMMdd_HHmmss>``.

    One run passes one timestamp to every export so the files of a run share
    their suffix.  Returns the folder written.
    """
    target = os.path.join(out_dir, f"{name}_{run_ts.strftime('%Y%m%d_%H%M%S')}")
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(target)
    return target


def land_raw(df: DataFrame | None, root: str, dataset: str, load_date: dt.date) -> str | None:
    """Land one day's export of a dataset in the raw zone.

    Files go to ``<root>/<dataset>/year=Y/month=MM/day=DD/<dataset>_<yyyyMMdd>/``
    as headed CSV.  A missing export (``df`` is None) only logs a warning, so
    the other datasets of the day still land.  Returns the folder written.
    """
    if df is None:
        log.warning("no %s export for %s; nothing landed", dataset, load_date.isoformat())
        return None
    stamp = load_date.strftime("%Y%m%d")
    target = os.path.join(root, dataset, f"year={load_date.year:04d}", f"month={load_date.month:02d}",
                          f"day={load_date.day:02d}", f"{dataset}_{stamp}")
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(target)
    return target
