"""Catalog-to-Parquet transforms that stamp raw rows with the run's processing time.

Each job takes a source database and table, reads the raw table from the
catalog, applies its transform and writes Parquet partitioned by the
processing date (clients, providers) or the trade date (trades).  All tables
of one run share one processing instant, fixed on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import normalize_name, with_processing_time
from ..functions.parsing import date_parts, plain_decimal, strict_timestamp
from ..operators.cleaning import require_columns
from ..sources.files import scan_table, write_partitioned

# Columns a trade table must have before it is transformed, in check order.
REQUIRED_TRADE_COLUMNS = ["transaction_type", "energy_type", "quantity_kwh", "price_per_kwh",
                          "transaction_date"]
# Default energy type kept by the provider transform: 'eólica' (wind, in Spanish).
DEFAULT_ENERGY_TYPES = ("eólica",)


def transform_clients(raw: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Every raw client row unchanged, stamped with the run's processing time."""
    return with_processing_time(raw, now)


def transform_providers(raw: DataFrame, energy_types: tuple[str, ...] = DEFAULT_ENERGY_TYPES,
                        now: dt.datetime | None = None) -> DataFrame:
    """Providers of the chosen energy types (exact match) with normalised names."""
    kept = raw.filter(F.col("energy_type").isin(list(energy_types)))
    return with_processing_time(kept.withColumn("provider_name", normalize_name("provider_name")), now)


def transform_transactions(raw: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Typed trades with recomputed amounts and trade-date parts; no row dropped.

    Fails naming the first missing required column.  Quantities and prices that
    are not plain decimal text, and dates that do not read, become NULL; the
    amount is recomputed as quantity times price.
    """
    require_columns(raw, REQUIRED_TRADE_COLUMNS)
    typed = raw.withColumns({
        "transaction_type": F.col("transaction_type").cast("string"),
        "energy_type": F.col("energy_type").cast("string"),
        "quantity_kwh": plain_decimal("quantity_kwh"),
        "price_per_kwh": plain_decimal("price_per_kwh"),
        "transaction_date": strict_timestamp("transaction_date"),
    })
    typed = typed.withColumn("total_amount", F.col("quantity_kwh") * F.col("price_per_kwh"))
    return with_processing_time(typed, now).withColumns(date_parts("transaction_date"))


def run_transform_clients(spark: SparkSession, database: str | None, table: str, output: str,
                          now: dt.datetime | None = None) -> None:
    df = transform_clients(scan_table(spark, database, table), now)
    write_partitioned(df, output, ["processing_date"])


def run_transform_providers(spark: SparkSession, database: str | None, table: str, output: str,
                            energy_types: tuple[str, ...] = DEFAULT_ENERGY_TYPES,
                            now: dt.datetime | None = None) -> None:
    df = transform_providers(scan_table(spark, database, table), energy_types, now)
    write_partitioned(df, output, ["processing_date"])


def run_transform_transactions(spark: SparkSession, database: str | None, table: str, output: str,
                               now: dt.datetime | None = None, partial: bool = False) -> None:
    """Write trades by trade ``year/month/day``.

    A full run replaces the partitions it produces; ``partial`` input (only
    some of a day's trades) appends instead, so earlier rows of those days stay.
    """
    df = transform_transactions(scan_table(spark, database, table), now)
    write_partitioned(df, output, ["year", "month", "day"], mode="append" if partial else "overwrite")
