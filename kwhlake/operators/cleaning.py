"""Cleaning operators of the zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnError(ValueError):
    """A required input column is absent."""


def require_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise naming the first missing column.

    The check is case-sensitive and extra columns pass.
    """
    present = set(df.columns)
    for name in names:
        if name not in present:
            raise MissingColumnError(f"required column missing: {name}")
    return df


def all_present(columns: list[Column]) -> Column:
    """True when none of ``columns`` is NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & c.isNotNull()
    return cond
