"""Profiles of raw export columns for data-quality review."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import plain_decimal, strict_date, strict_timestamp
from ..schemas import DATE, DECIMAL, SOURCE_FILE, TIMESTAMP, ExportSpec


def value_counts(raw: DataFrame, spec: ExportSpec) -> DataFrame:
    """Rows per column and distinct value of an export, all columns counted in one scan."""
    columns = [*spec.data_columns, SOURCE_FILE]
    pairs = raw.select(*columns).unpivot([], columns, "column_name", "value")
    counts = pairs.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    kinds = F.create_map(*[F.lit(x) for c in spec.columns for x in c], F.lit(SOURCE_FILE), F.lit("text"))
    # One more entry per column keeps those of an empty export.
    empty = raw.sparkSession.createDataFrame([(c,) for c in columns], "column_name string").select(
        "column_name", F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("n"))
    return counts.unionByName(empty).select(F.lit(spec.dataset).alias("dataset"), "column_name", kinds[F.col("column_name")].alias("kind"), "value", "n")


def profile_exports(exports: dict[ExportSpec, DataFrame]) -> DataFrame:
    """Per dataset and column: rows, nulls, unreadable and padded values, distinct values and the most frequent one.

    Checks run once per distinct value.  Counts are exact; values are compared as stored.
    """
    counts = reduce(DataFrame.unionByName, [value_counts(raw, spec) for spec, raw in exports.items()])
    value, n = F.col("value"), F.col("n")
    read = {DECIMAL: plain_decimal("value"), DATE: strict_date("value"), TIMESTAMP: strict_timestamp("value")}
    unreadable = reduce(lambda a, b: a | b, [(F.col("kind") == kind) & typed.isNull() for kind, typed in read.items()])
    padded = value.startswith(" ") | value.endswith(" ")

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0))

    # The first of the most frequent values: counts ascend with a minus sign, values by code point.
    top = F.min(F.when(value.isNotNull(), F.struct((-n).alias("n"), "value")))
    return counts.groupBy("dataset", "column_name").agg(
        F.sum("n").alias("rows"), rows(value.isNull()).alias("nulls"), rows(value.isNotNull() & unreadable).alias("unreadable"),
        rows(padded).alias("padded"), F.count("value").alias("distinct_values"), top.alias("top")).select(
        "dataset", "column_name", "rows", "nulls", "unreadable", "padded", "distinct_values",
        F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_rows"))
