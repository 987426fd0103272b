"""One row per business key: the latest load wins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sorts before every real load date, so undated rows lose to any dated row.
OLDEST = "0001-01-01"


def dedup_by_key(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """Keep the first row of each key under ``order_by``.

    Planned as ``row_number() == 1`` over a window, which Spark turns into a
    per-partition group limit before the shuffle, so at most one row per key
    and map task crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("_rank", F.row_number().over(w))
              .filter(F.col("_rank") == 1)
              .drop("_rank"))


def latest_by_load(df: DataFrame, key: str, load_date: str = "load_date",
                   source_file: str = "source_file") -> DataFrame:
    """Latest row of each key by load date, ties to the greatest source file.

    A NULL load date counts as older than any date; text compares in code-point
    order (Spark compares UTF-8 bytes, which orders code points the same way).
    """
    order = [F.coalesce(F.col(load_date), F.lit(OLDEST).cast("date")).desc(),
             F.col(source_file).desc()]
    return dedup_by_key(df, [key], order)
