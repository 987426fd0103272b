"""Sample exports generated on the cluster.

Each value is drawn from a hash of (seed, column, row id), so the output is
the same whatever the number of partitions or executors, and any size can be
generated without a driver-side loop.  Value domains follow the sample
exports: providers of wind, hydro or nuclear energy in four regions, clients
in five cities and three segments, and hourly trades between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Value lists of the sample exports.
ENERGY_TYPES = ["wind", "hydro", "nuclear"]
REGIONS = ["North", "South", "East", "West"]
ID_TYPES = ["DNI", "RUC", "CE"]
CITIES = ["Lima", "Arequipa", "Trujillo", "Cusco", "Piura"]
CLIENT_TYPES = ["residential", "commercial", "industrial"]
DIRECTIONS = ["compra", "venta"]


def _unit(seed: int, column: str) -> Column:
    """A uniform value in [0, 1) from the row id, the column name and the seed."""
    h = F.xxhash64(F.lit(seed), F.lit(column), F.col("id"))
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def _pick(seed: int, column: str, values: list[str]) -> Column:
    idx = (_unit(seed, column) * len(values)).cast("int") + 1
    return F.elt(idx, *[F.lit(v) for v in values])


def _between(seed: int, column: str, low: float, high: float, digits: int) -> Column:
    return F.round(F.lit(low) + _unit(seed, column) * (high - low), digits)


def generate_providers(spark: SparkSession, n: int = 50, seed: int = 42) -> DataFrame:
    ids = spark.range(1, n + 1)
    return ids.select(
        F.format_string("PRV%03d", "id").alias("provider_id"),
        F.format_string("Provider_%d", "id").alias("provider_name"),
        _pick(seed, "energy_type", ENERGY_TYPES).alias("energy_type"),
        _between(seed, "capacity_mw", 100, 1000, 2).alias("capacity_mw"),
        _pick(seed, "region", REGIONS).alias("region"),
        F.date_add(F.lit("2022-01-01").cast("date"), (F.col("id") - 1).cast("int")).alias("contract_start_date"))


def generate_clients(spark: SparkSession, n: int = 200, seed: int = 42) -> DataFrame:
    ids = spark.range(1, n + 1)
    ident = (F.lit(10_000_000) + (_unit(seed, "identification") * 89_999_999).cast("long")).cast("string")
    return ids.select(
        F.format_string("CLI%03d", "id").alias("client_id"),
        _pick(seed, "id_type", ID_TYPES).alias("id_type"),
        ident.alias("identification"),
        F.format_string("Customer_%d", "id").alias("client_name"),
        _pick(seed, "city", CITIES).alias("city"),
        _pick(seed, "client_type", CLIENT_TYPES).alias("client_type"),
        F.date_add(F.lit("2022-01-01").cast("date"), (F.col("id") - 1).cast("int")).alias("contract_start_date"))


def generate_transactions(spark: SparkSession, n: int = 1000, providers: int = 50, clients: int = 200,
                          seed: int = 42, step_minutes: int = 60) -> DataFrame:
    """Trades every ``step_minutes`` from 2023-01-01, each with a random counterparty."""
    ids = spark.range(1, n + 1)
    pick = (_unit(seed, "entity_id") * (providers + clients)).cast("long")
    entity = F.when(pick < providers, F.format_string("PRV%03d", pick + 1)).otherwise(
        F.format_string("CLI%03d", pick - providers + 1))
    start = F.lit("2023-01-01 00:00:00").cast("timestamp_ntz")
    out = ids.select(
        F.format_string("TRX%04d", "id").alias("transaction_id"),
        F.timestamp_add("MINUTE", (F.col("id") - 1) * step_minutes, start).alias("transaction_date"),
        _pick(seed, "transaction_type", DIRECTIONS).alias("transaction_type"),
        entity.alias("entity_id"),
        _between(seed, "quantity_kwh", 100, 10000, 2).alias("quantity_kwh"),
        _between(seed, "price_per_kwh", 0.05, 0.15, 4).alias("price_per_kwh"),
        _pick(seed, "energy_type", ENERGY_TYPES).alias("energy_type"))
    return out.withColumn("total_amount", F.col("quantity_kwh") * F.col("price_per_kwh"))
