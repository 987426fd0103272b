"""Ordering helpers used by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_desc(df: DataFrame, *keys: str, tie_keys: list[str] | None = None) -> DataFrame:
    """Descending sort, NULLs last, ties broken by ``tie_keys`` ascending."""
    order = [F.desc_nulls_last(k) for k in keys] + [F.asc_nulls_last(k) for k in (tie_keys or [])]
    return df.orderBy(*order)


def top_k(df: DataFrame, key: str, k: int = 10, tie_keys: list[str] | None = None) -> DataFrame:
    """The ``k`` rows with the largest ``key``; Spark plans a bounded top-k."""
    return sort_desc(df, key, tie_keys=tie_keys).limit(k)
