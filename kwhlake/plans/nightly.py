"""The nightly load of the whole lake: ingest, curate, merge, publish, and report rows per stage.

A run goes through its stages in order and records each one once its work is stored.  A
run that broke off is taken up by the next call: finished stages are skipped and the
unfinished one is repeated, which replaces whatever it had written.  No stage changes
stored rows in place, so readers and a failed run leave each other alone.

Below its root folder a lake keeps ``processed``, ``quarantine`` and ``curated`` tables per
dataset, partitioned by load date, the ``current`` record of every key, the ``history`` of
clients and providers, the ``log`` of committed trade files, and the record of its runs.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from ..operators.latest import latest_by_load
from ..schemas import CLIENTS, LOAD_DATE_PARTS, PROVIDERS, SOURCE_FILE, TRADES, ExportSpec
from ..session import ensure_checkpoint_dir, grouped_listing
from ..sources.partitions import partition_names, read_partitions, write_partitions
from ..sources.versions import latest_version, write_version
from ..streaming.ingest import read_log, record_committed
from . import catalog, quality, warehouse
from .ingest import curated_rows, processed_rows, quarantine_rows

log = logging.getLogger(__name__)

KEYS = list(LOAD_DATE_PARTS)
ACTIONS = ("inserted", "updated", "unchanged", "kept")
REPORT = "dataset string, stage string, rows long"
DATASETS = (TRADES, CLIENTS, PROVIDERS)
CURRENT_NAMES = {TRADES: "current_trades", CLIENTS: "current_clients", PROVIDERS: "current_providers"}


def stored_schema(spec: ExportSpec) -> StructType:
    """Processed rows with their source file."""
    return StructType([*spec.processed_schema.fields, StructField(SOURCE_FILE, StringType())])


def quarantine_schema(spec: ExportSpec) -> StructType:
    return StructType([*spec.raw_schema.fields, StructField(SOURCE_FILE, StringType()), StructField("reason", StringType()),
                       StructField("load_date", DateType())])


class NightlyRun:
    """One run over a lake; ``exports`` holds the landed rows of each dataset, ``landed`` the landed files."""

    def __init__(self, spark: SparkSession, root: str, exports: dict[ExportSpec, DataFrame], landed: DataFrame,
                 earlier_log: DataFrame, database: str, warehouse_table: str):
        ensure_checkpoint_dir(spark)
        self.spark, self.root, self.exports, self.landed, self.earlier_log = spark, root, exports, landed, earlier_log
        self.database, self.warehouse_table = database, warehouse_table
        last = latest_version(spark, f"{root}/runs/finished")
        self.number = 0 if last is None else int(os.path.basename(last)[1:]) + 1
        self.run = f"night{self.number}"

    def stage(self, name: str, work: Callable[[], dict[tuple[str, str], int]]) -> DataFrame:
        """Do a stage's work unless this run has recorded it already; returns its rows of the report."""
        record = f"{self.root}/runs/{self.run}/{name}"
        if latest_version(self.spark, record) is None:
            rows = [(dataset, stage, n) for (dataset, stage), n in work().items()]
            write_version(self.spark.createDataFrame(rows, REPORT).coalesce(1), record)
            log.info("%s: %s %s", self.run, name, rows)
        return self.spark.read.schema(REPORT).parquet(latest_version(self.spark, record))

    def plan(self) -> dict:
        """Settle which files this run takes, so that a repeated stage takes the same ones."""
        logs = self.earlier_log.select("file_id", "status").unionByName(read_log(self.spark, f"{self.root}/log").select("file_id", "status"))
        write_version(quality.pending_ingest_files(self.landed, logs).select(F.col("file_path").alias(SOURCE_FILE)), self.files)
        return {}

    @property
    def files(self) -> str:
        return f"{self.root}/runs/{self.run}/files"

    def pending(self) -> DataFrame:
        return self.spark.read.parquet(latest_version(self.spark, self.files))

    def ingest(self, spec: ExportSpec) -> dict:
        """New trade files are added; clients and providers are loaded in full."""
        raw, adds = self.exports[spec], spec is TRADES
        if adds:
            raw = raw.join(self.pending(), SOURCE_FILE, "left_semi")
        rows = processed_rows(raw, spec, keep_source_file=True, spread_scan=not adds)
        write_partitions(rows, self.zone("processed", spec), KEYS, replace=not adds, run=self.run)
        write_partitions(quarantine_rows(raw, spec), self.zone("quarantine", spec), ["load_date"], replace=not adds, run=self.run)
        return {(spec.dataset, "ingested"): self.processed(spec, run=self.run + "-").count(),
                (spec.dataset, "quarantined"): read_partitions(self.spark, self.zone("quarantine", spec), quarantine_schema(spec), self.run + "-").count()}

    def commit(self) -> dict:
        record_committed(self.landed, self.pending(), self.number, f"{self.root}/log")
        return {}

    def zone(self, name: str, spec: ExportSpec) -> str:
        return f"{self.root}/{name}/{spec.dataset}"

    def processed(self, spec: ExportSpec, **only) -> DataFrame:
        return read_partitions(self.spark, self.zone("processed", spec), stored_schema(spec), **only)

    def curate(self, spec: ExportSpec) -> dict:
        """Curate the load dates that this run wrote to, or all of them the first time."""
        target = self.zone("curated", spec)
        touched = partition_names(self.spark, self.zone("processed", spec), self.run + "-") if partition_names(self.spark, target) else None
        if touched is None or touched:
            write_partitions(curated_rows(self.processed(spec, within=touched).drop(SOURCE_FILE)), target, KEYS)
        return {(spec.dataset, "curated"): read_partitions(self.spark, target, spec.processed_schema).count()}

    def current(self, spec: ExportSpec) -> DataFrame:
        return self.spark.read.parquet(latest_version(self.spark, self.zone("current", spec)))

    def renew_current(self, spec: ExportSpec) -> dict:
        """Fold this run's rows into the current record of every key; the history isn't read again."""
        first = latest_version(self.spark, self.zone("current", spec)) is None
        columns = [*spec.data_columns, SOURCE_FILE, "load_date"]
        fresh = self.processed(spec, run="" if first else self.run + "-").withColumn("load_date", F.make_date(*KEYS)).select(columns)
        rows = fresh if first or spec is not TRADES else self.current(spec).select(columns).unionByName(fresh)
        write_version(latest_by_load(rows, spec.key), self.zone("current", spec))
        return {(spec.dataset, "current"): self.current(spec).count()}

    def merge_warehouse(self) -> dict:
        merged = warehouse.merge_trades(self.current(TRADES), self.spark.table(self.warehouse_table))
        counts = {r["action"]: r["count"] for r in self.spark.read.parquet(write_version(merged, f"{self.root}/warehouse")).groupBy("action").count().collect()}
        return {(TRADES.dataset, action): counts.get(action, 0) for action in ACTIONS}

    def publish(self) -> dict:
        """Point the warehouse table, the catalog's tables and the views at this run's state."""
        catalog.register_folder(self.spark, self.warehouse_table, latest_version(self.spark, f"{self.root}/warehouse"))
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        for spec in DATASETS:
            catalog.register_folder(self.spark, f"{self.database}.{CURRENT_NAMES[spec]}", latest_version(self.spark, self.zone("current", spec)))
            catalog.register_partitions(self.spark, f"{self.database}.processed_{spec.dataset}", self.zone("processed", spec), KEYS, stored_schema(spec))
            catalog.register_partitions(self.spark, f"{self.database}.curated_{spec.dataset}", self.zone("curated", spec), KEYS, spec.processed_schema)
        catalog.create_views(self.spark, self.database)
        return {}

    def histories(self) -> dict:
        for spec in (CLIENTS, PROVIDERS):
            curated = read_partitions(self.spark, self.zone("curated", spec), spec.processed_schema)
            quality.update_history(self.spark, self.zone("history", spec), curated, spec.dataset)
        return {}

    def go(self) -> DataFrame:
        """Run all stages and return the report: ``dataset``, ``stage`` and ``rows``."""
        report = self.stage("plan", self.plan)
        for spec in DATASETS:
            report = report.unionByName(self.stage(f"ingest-{spec.dataset}", lambda: self.ingest(spec)))
        report = report.unionByName(self.stage("commit", self.commit))
        for spec in DATASETS:
            report = report.unionByName(self.stage(f"curate-{spec.dataset}", lambda: self.curate(spec)))
            report = report.unionByName(self.stage(f"current-{spec.dataset}", lambda: self.renew_current(spec)))
        report = report.unionByName(self.stage("merge-warehouse", self.merge_warehouse))
        self.stage("histories", self.histories)
        self.stage("publish", self.publish)
        return self.spark.read.parquet(write_version(report.coalesce(1), f"{self.root}/runs/finished"))


def nightly_run(spark: SparkSession, root: str, exports: dict[ExportSpec, DataFrame], landed: DataFrame, earlier_log: DataFrame,
                database: str, warehouse_table: str) -> DataFrame:
    """Load everything that landed since the last run, or take up the run that broke off."""
    with grouped_listing(spark):
        return NightlyRun(spark, root, exports, landed, earlier_log, database, warehouse_table).go()
