"""Warehouse loads: conform current tables to the warehouse schema and apply them.

Loads are Spark SQL over catalog tables (``CREATE TABLE ... USING parquet``).
A full refresh and a merge write the table's new rows to a folder of their own and
then point the table at it, which is one change in the catalog.  A run that fails
before that leaves the old rows in place.  Incremental loads append only trades
the table lacks.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import run_instant
from ..functions.parsing import date_parts
from ..schemas import TRADES, WAREHOUSE_DDL, WAREHOUSE_TRADE_COLUMNS
from ..session import scratch_path

TRADE_COLUMNS = TRADES.data_columns
TEXT_COLUMNS = ["transaction_id", "transaction_type", "entity_id", "energy_type"]
NUMBER_COLUMNS = ["quantity_kwh", "price_per_kwh", "total_amount"]


def _stamps(now: dt.datetime | None) -> dict[str, Column]:
    instant = run_instant(now)
    return {"processing_timestamp": F.lit(instant).cast("timestamp"),
            "processing_date": F.lit(instant.date())}


def conform_trades(tx: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Current trades in the warehouse trade schema.

    The eight trade columns are unchanged (ids stay text), ``status`` is NULL,
    ``year``/``month``/``day`` are the trade date's parts, and every row gets
    the run's single processing instant and its UTC date.
    """
    stamps = _stamps(now)
    out = tx.select(*TRADE_COLUMNS).withColumns({
        "status": F.lit(None).cast("string"), **stamps, **date_parts("transaction_date")})
    return out.select(*WAREHOUSE_TRADE_COLUMNS)


def conform_customers(c: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Current clients under the warehouse customer column names."""
    return c.select(
        F.col("client_id").alias("customer_id"), "id_type",
        F.col("identification").alias("id_number"), F.col("client_name").alias("customer_name"),
        "city", F.col("client_type").alias("customer_type"),
        F.col("contract_start_date").alias("registration_date")).withColumns(_stamps(now))


def conform_providers(p: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Current providers in the warehouse provider schema (no contract date)."""
    return (p.select("provider_id", "provider_name", "energy_type", "capacity_mw", "region")
             .withColumns(_stamps(now)))


def create_warehouse_tables(spark: SparkSession, database: str, location: str | None = None,
                            tables: tuple[str, ...] = ("customers", "providers", "transactions")) -> list[str]:
    """Create the typed warehouse tables if they do not exist; return their names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = []
    for table in tables:
        where = f" LOCATION '{os.path.join(location, table)}'" if location else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table} ({WAREHOUSE_DDL[table]}) "
                  f"USING parquet{where}")
        names.append(f"{database}.{table}")
    return names


def replace_table_rows(spark: SparkSession, df: DataFrame, table: str, versions_root: str) -> None:
    """Replace a table's rows by a new version in a folder of its own.

    The table changes in one catalog statement, after every row is written.  The folder of
    the earlier version stays, for readers that still use it and for going back.
    """
    version = os.path.join(versions_root, f"{table.replace('.', '_')}-{uuid.uuid4().hex}")
    df.select(*[F.col(f.name).cast(f.dataType) for f in spark.table(table).schema]).write.parquet(version)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
    spark.catalog.refreshTable(table)


def load_warehouse(spark: SparkSession, df: DataFrame, database: str, table: str,
                   staging_root: str, location: str | None = None) -> DataFrame:
    """Create the table if absent and replace its rows with ``df``; return the table."""
    create_warehouse_tables(spark, database, location, (table,))
    replace_table_rows(spark, df, f"{database}.{table}", staging_root)
    return spark.table(f"{database}.{table}")


def new_trades(current: DataFrame, existing: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Conformed current trades whose id the warehouse does not hold yet."""
    held = existing.select("transaction_id").distinct()
    fresh = current.join(held, "transaction_id", "left_anti")
    return conform_trades(fresh, now)


def append_new_trades(spark: SparkSession, current: DataFrame, table: str,
                      staging_root: str, now: dt.datetime | None = None) -> DataFrame:
    """Append to ``table`` the current trades it lacks; returns the rows appended.

    The new rows are staged first so the anti join against the table is
    evaluated once, before the table changes.  Running it again right after
    appends nothing.
    """
    staging = os.path.join(staging_root, f"append-{uuid.uuid4().hex}")
    new_trades(current, spark.table(table), now).write.parquet(staging)
    staged = spark.read.parquet(staging)
    staged.select(*spark.table(table).columns).write.insertInto(table)
    return staged


def _differs(a: Column, b: Column, relative: float = 1e-9) -> Column:
    """NULL-safe difference: numbers by more than ``relative`` of the larger magnitude."""
    both = a.isNotNull() & b.isNotNull()
    gap = F.abs(a - b) > F.lit(relative) * F.greatest(F.abs(a), F.abs(b))
    return F.when(both, gap).otherwise(~a.eqNullSafe(b))


def rows_differ(left: str, right: str) -> Column:
    """True when two aliased trade rows differ in any of the eight trade columns."""
    cond = F.lit(False)
    for c in TEXT_COLUMNS + ["transaction_date"]:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    for c in NUMBER_COLUMNS:
        cond = cond | _differs(F.col(f"{left}.{c}"), F.col(f"{right}.{c}"))
    return cond


def latest_warehouse_rows(warehouse: DataFrame) -> DataFrame:
    """One warehouse row per id (latest processing time, then largest quantity) and the id's row count.

    The count is a grouped aggregate and the pick a ``row_number() == 1``
    window, so both collapse repeated rows of an id on the map side; an id
    appended many times never lands whole on one task.  Both come out
    partitioned by id, so joining them needs no further shuffle.
    """
    order = Window.partitionBy("transaction_id").orderBy(F.col("processing_timestamp").desc_nulls_last(),
                                                         F.col("quantity_kwh").desc_nulls_last())
    latest = (warehouse.withColumn("_rank", F.row_number().over(order))
                       .filter(F.col("_rank") == 1).drop("_rank"))
    counts = warehouse.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("warehouse_rows"))
    return latest.join(counts, "transaction_id")


def merge_trades(current: DataFrame, warehouse: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """The warehouse trade table after merging current trades, with each row's action.

    New ids are ``inserted``, changed ones ``updated`` (both with current values,
    NULL status and this run's processing time), equal ones ``unchanged`` and ids
    only in the warehouse ``kept``, each once.
    """
    cur = conform_trades(current, now).alias("c")
    wh = latest_warehouse_rows(warehouse).drop("warehouse_rows").alias("w")
    j = cur.join(wh, F.col("c.transaction_id") == F.col("w.transaction_id"), "full")
    action = (F.when(F.col("w.transaction_id").isNull(), F.lit("inserted"))
               .when(F.col("c.transaction_id").isNull(), F.lit("kept"))
               .when(rows_differ("c", "w"), F.lit("updated"))
               .otherwise(F.lit("unchanged")))
    j = j.withColumn("action", action)
    take_current = F.col("action").isin("inserted", "updated")
    cols = {c: F.when(take_current, F.col(f"c.{c}")).otherwise(F.col(f"w.{c}"))
            for c in WAREHOUSE_TRADE_COLUMNS if c not in ("year", "month", "day")}
    out = j.select(*[v.alias(k) for k, v in cols.items()], "action")
    return out.withColumns(date_parts("transaction_date")).select(*WAREHOUSE_TRADE_COLUMNS, "action")


def upsert_trades(spark: SparkSession, current: DataFrame, table: str, staging_root: str,
                  now: dt.datetime | None = None) -> DataFrame:
    """Apply the merge to a warehouse table in one catalog change.

    Returns the merged rows with their actions.
    """
    staging = os.path.join(staging_root, f"merge-{uuid.uuid4().hex}")
    merge_trades(current, spark.table(table), now).write.parquet(staging)
    staged = spark.read.parquet(staging)
    replace_table_rows(spark, staged, table, staging_root)
    return staged


def reconcile_trades(current: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Every trade id that is missing, orphaned, duplicated or different in the warehouse."""
    cur = current.select(*TRADE_COLUMNS).alias("c")
    wh = latest_warehouse_rows(warehouse).alias("w")
    j = cur.join(wh, F.col("c.transaction_id") == F.col("w.transaction_id"), "full")
    rows = F.coalesce(F.col("w.warehouse_rows"), F.lit(0)).cast("bigint")
    issue = (F.when(F.col("w.transaction_id").isNull(), F.lit("missing"))
              .when(F.col("c.transaction_id").isNull(), F.lit("orphan"))
              .when(rows > 1, F.lit("duplicated"))
              .when(rows_differ("c", "w"), F.lit("different")))
    return (j.select(F.coalesce("c.transaction_id", "w.transaction_id").alias("transaction_id"),
                     issue.alias("issue"), rows.alias("warehouse_rows"))
             .filter(F.col("issue").isNotNull()))


def scratch_warehouse(spark: SparkSession) -> tuple[str, str, str]:
    """A fresh database name, table location and staging folder for one run."""
    root = scratch_path(spark, "warehouse")
    database = "warehouse_" + os.path.basename(root).split("-")[-1]
    return database, os.path.join(root, "tables"), os.path.join(root, "staging")
