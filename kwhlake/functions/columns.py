"""Derived columns used by the pipelines: source file, audit stamps, calendar parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .parsing import date_parts, path_load_date


def with_source_file(df: DataFrame, name: str = "source_file", root: str | None = None) -> DataFrame:
    """Add the path of the file each row was read from.

    ``_metadata.file_path`` is resolved by the file scan itself, so this must be
    applied directly on a file-based DataFrame.  With ``root`` the path is made
    relative to it, which keeps digits in the root out of the load-date rule.
    """
    path = F.col("_metadata.file_path")
    if root is not None:
        prefix = qualified_prefix(root)
        path = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)
    return df.withColumn(name, path)


def qualified_prefix(root: str) -> str:
    """The file-path prefix Spark reports for files below ``root``, in whatever store it is."""
    context = SparkSession.active().sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(root)
    store = path.getFileSystem(context._jsc.hadoopConfiguration())
    return store.makeQualified(path).toString().rstrip("/") + "/"


def with_path_date(df: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Add ``load_date`` and integer ``year``, ``month``, ``day`` from a file path."""
    return (df.withColumn("load_date", path_load_date(path_col))
              .withColumns(date_parts("load_date")))


def run_instant(now: dt.datetime | None = None) -> dt.datetime:
    """The single processing instant of a run, as an aware UTC datetime."""
    if now is None:
        return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    if now.tzinfo is None:
        return now.replace(tzinfo=dt.timezone.utc)
    return now.astimezone(dt.timezone.utc)


def with_processing_time(df: DataFrame, now: dt.datetime | None = None,
                         date_as_text: bool = True) -> DataFrame:
    """Stamp every row with one run instant and its UTC calendar date.

    The instant is fixed on the driver once, so every table of one run agrees
    and a retried task writes the same value.
    """
    instant = run_instant(now)
    day = instant.date()
    date_col = F.lit(day.isoformat()) if date_as_text else F.lit(day)
    return df.withColumns({
        "processing_timestamp": F.lit(instant).cast("timestamp"),
        "processing_date": date_col,
    })


def with_date_parts(df: DataFrame, column: str) -> DataFrame:
    """Add integer ``year``, ``month``, ``day`` of a timestamp or date column."""
    return df.withColumns(date_parts(column))


def month_start(column: Column | str) -> Column:
    """Timestamp truncated to the first instant of its month, without a zone."""
    c = F.col(column) if isinstance(column, str) else column
    return F.date_trunc("month", c).cast("timestamp_ntz")


def month_first_day(column: Column | str) -> Column:
    """First calendar day of the month of a timestamp, as a DATE."""
    c = F.col(column) if isinstance(column, str) else column
    return F.trunc(F.to_date(c), "month")


def normalize_name(column: Column | str) -> Column:
    """Trim leading and trailing spaces, then lowercase; tabs and accents stay."""
    c = F.col(column) if isinstance(column, str) else column
    return F.lower(F.btrim(c, F.lit(" ")))


def with_total_amount(df: DataFrame) -> DataFrame:
    """Recompute ``total_amount`` as quantity times price, unrounded."""
    return df.withColumn("total_amount", F.col("quantity_kwh") * F.col("price_per_kwh"))
