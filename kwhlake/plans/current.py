"""Current records: one row per business key, the latest valid load.

Each dataset's landed rows are typed, incomplete rows dropped, and per key the
row of the latest load date (undated rows oldest, ties to the greatest source
file) is kept.  This is one shuffle on the key; the window's group limit keeps
one row per key and map task before it.  Most reports read these tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.latest import latest_by_load
from ..schemas import CLIENTS, PROVIDERS, TRADES, ExportSpec
from ..sources import exports
from ..sources.files import write_partitioned
from .ingest import valid_exports


def current_records(raw: DataFrame, spec: ExportSpec) -> DataFrame:
    """Latest complete row of every key, with its ``load_date``."""
    rows = valid_exports(raw, spec).select(*spec.data_columns, "source_file", "load_date")
    latest = latest_by_load(rows, spec.key)
    return latest.select(*spec.data_columns, "load_date")


def current_trades(raw: DataFrame) -> DataFrame:
    """One current version of each trade (key ``transaction_id``)."""
    return current_records(raw, TRADES)


def current_clients(raw: DataFrame) -> DataFrame:
    """One current record of each client (key ``client_id``)."""
    return current_records(raw, CLIENTS)


def current_providers(raw: DataFrame) -> DataFrame:
    """One current record of each provider (key ``provider_id``)."""
    return current_records(raw, PROVIDERS)


def write_current(df: DataFrame, curated_root: str, name: str) -> str:
    """Write a current table to ``<curated_root>/current_<name>``, replacing it."""
    dst = os.path.join(curated_root, f"current_{name}")
    write_partitioned(df, dst, [], mode="overwrite")
    return dst


def read_current(spark: SparkSession, curated_root: str, name: str) -> DataFrame:
    """Read a current table written by ``run_current_tables`` (``trades``, ``clients``, ``providers``).

    Reports built on the curated zone read this instead of re-deriving the
    current rows from every landed export.
    """
    return spark.read.parquet(os.path.join(curated_root, f"current_{name}"))


def run_current_tables(spark: SparkSession, tables_folder: str, curated_root: str) -> dict[str, str]:
    """Write the current trade, client and provider tables to the curated zone."""
    return {
        "trades": write_current(current_trades(exports.trade_exports(spark, tables_folder)), curated_root, "trades"),
        "clients": write_current(current_clients(exports.client_exports(spark, tables_folder)), curated_root,
                                 "clients"),
        "providers": write_current(current_providers(exports.provider_exports(spark, tables_folder)),
                                   curated_root, "providers"),
    }


# ----------------------------------------------------------------------------
# Daily upkeep of a current table without re-reading history
# ----------------------------------------------------------------------------

def _versioned_name(table: str, version: int) -> str:
    return f"{table}__v{version}"


def latest_version(spark: SparkSession, table: str) -> int | None:
    """Highest stored version of a current table, or None before the first."""
    database, _, name = table.rpartition(".")
    names = [t.name for t in spark.catalog.listTables(database or None)]
    versions = [int(n.rsplit("__v", 1)[1]) for n in names if n.startswith(f"{name}__v")]
    return max(versions) if versions else None


def merge_current(spark: SparkSession, table: str, new_raw: DataFrame, spec: ExportSpec = TRADES,
                  buckets: int = 64) -> str:
    """Fold newly landed export rows into a current table kept bucketed by key.

    Each version of the table is a catalog table bucketed and sorted by the
    business key, holding the latest valid row per key with its load date and
    source file.  A merge reduces only the new rows to their latest per key
    (one shuffle of the new rows), then meets the stored version in a full
    outer join that reads the stored buckets in place: the stored side is
    never shuffled, so a daily merge costs the size of the day, not of the
    history.  The newer row by load date (then source file) wins.  The result
    becomes a new version and the view ``table`` points at it; earlier
    versions stay until their owner drops them.
    """
    database, _, _ = table.rpartition(".")
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    key = spec.key
    cols = spec.data_columns + ["source_file", "load_date"]
    # Partition the new rows the way the stored buckets are, so the latest-row
    # window and the join below both reuse that one shuffle.
    fresh = latest_by_load(valid_exports(new_raw, spec).select(*cols).repartition(buckets, key), key)
    version = latest_version(spark, table)
    if version is None:
        merged = fresh
        version = 0
    else:
        stored = spark.table(_versioned_name(table, version)).alias("s")
        incoming = fresh.alias("n")
        oldest = F.lit("0001-01-01").cast("date")
        newer = (F.col(f"s.{key}").isNull()
                 | (F.col(f"n.{key}").isNotNull()
                    & ((F.coalesce(F.col("n.load_date"), oldest) > F.coalesce(F.col("s.load_date"), oldest))
                       | ((F.coalesce(F.col("n.load_date"), oldest) == F.coalesce(F.col("s.load_date"), oldest))
                          & (F.col("n.source_file") > F.col("s.source_file"))))))
        j = stored.join(incoming, F.col(f"s.{key}") == F.col(f"n.{key}"), "full")
        merged = j.select(*[F.when(newer, F.col(f"n.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in cols])
        version += 1
    target = _versioned_name(table, version)
    (merged.write.mode("errorifexists").format("parquet")
           .bucketBy(buckets, key).sortBy(key).saveAsTable(target))
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT {', '.join(spec.data_columns)}, load_date FROM {target}")
    return target
