"""Every report and job of the lake as a function of (spark, tables folder).

Each function reads the landed tables of ``folder`` (one Parquet file per
table, see ``sources.exports``), derives the current tables with Spark and
returns the result as a lazy DataFrame.  Jobs that must write (warehouse
loads, catalog registration) write below the session's shared checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.skew import hot_keys
from ..schemas import CLIENTS, PROVIDERS, TRADES
from ..sources import exports
from ..session import ensure_checkpoint_dir, scratch_path
from ..sources.files import export_csv
from ..sources.versions import write_version
from . import (catalog, current, forecast, ingest, kpis, point_in_time, profile, quality, reports, restatements, segments, standardize,
               transforms, warehouse)

log = logging.getLogger(__name__)

# Trade count and energy per energy type and direction, over the current trades.
TRADES_BY_TYPE_SQL = ("SELECT energy_type, transaction_type, COUNT(*) AS trades, "
                      "SUM(quantity_kwh) AS total_kwh "
                      "FROM current_trades GROUP BY energy_type, transaction_type")


# ----------------------------------------------------------------------------
# Shared derivations
# ----------------------------------------------------------------------------

def _tx(spark: SparkSession, folder: str) -> DataFrame:
    return current.current_trades(exports.trade_exports(spark, folder))


def _clients(spark: SparkSession, folder: str) -> DataFrame:
    return current.current_clients(exports.client_exports(spark, folder))


def _providers(spark: SparkSession, folder: str) -> DataFrame:
    return current.current_providers(exports.provider_exports(spark, folder))


def _curated(spark: SparkSession, folder: str, spec) -> DataFrame:
    raw = exports.read_exports(spark, folder, spec)
    return ingest.curated_rows(ingest.processed_rows(raw, spec))


# ----------------------------------------------------------------------------
# Zones
# ----------------------------------------------------------------------------

def path_load_date(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.path_load_dates(exports.trade_exports(spark, folder),
                                  exports.client_exports(spark, folder),
                                  exports.provider_exports(spark, folder))


def raw_to_processed_trades(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.raw_to_processed_trades(exports.trade_exports(spark, folder))


def raw_to_processed_clients(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.raw_to_processed_clients(exports.client_exports(spark, folder))


def raw_to_processed_providers(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.raw_to_processed_providers(exports.provider_exports(spark, folder))


def processed_to_curated_trades(spark: SparkSession, folder: str) -> DataFrame:
    return _curated(spark, folder, TRADES)


def processed_to_curated_clients(spark: SparkSession, folder: str) -> DataFrame:
    return _curated(spark, folder, CLIENTS)


def processed_to_curated_providers(spark: SparkSession, folder: str) -> DataFrame:
    return _curated(spark, folder, PROVIDERS)


def quarantine_bad_trades(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.quarantine_bad_trades(exports.trade_exports(spark, folder))


def quarantine_bad_clients(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.quarantine_bad_clients(exports.client_exports(spark, folder))


def quarantine_bad_providers(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.quarantine_bad_providers(exports.provider_exports(spark, folder))


def trade_validation_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.validation_counts(exports.trade_exports(spark, folder), TRADES)


def current_trades(spark: SparkSession, folder: str) -> DataFrame:
    return _tx(spark, folder)


def current_clients(spark: SparkSession, folder: str) -> DataFrame:
    return _clients(spark, folder)


def current_providers(spark: SparkSession, folder: str) -> DataFrame:
    return _providers(spark, folder)


def transform_clients(spark: SparkSession, folder: str) -> DataFrame:
    return transforms.transform_clients(exports.client_exports(spark, folder))


def transform_providers(spark: SparkSession, folder: str) -> DataFrame:
    return transforms.transform_providers(exports.provider_exports(spark, folder))


def transform_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return transforms.transform_transactions(exports.trade_exports(spark, folder))


# ----------------------------------------------------------------------------
# Master data
# ----------------------------------------------------------------------------

def client_history(spark: SparkSession, folder: str) -> DataFrame:
    return quality.client_history(_curated(spark, folder, CLIENTS))


def provider_history(spark: SparkSession, folder: str) -> DataFrame:
    return quality.provider_history(_curated(spark, folder, PROVIDERS))


def identification_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.identification_conflicts(_clients(spark, folder))


def client_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    return quality.client_identity_groups(_curated(spark, folder, CLIENTS))


def provider_capacity_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.provider_capacity_by_region(_providers(spark, folder))


# ----------------------------------------------------------------------------
# Quality and audits
# ----------------------------------------------------------------------------

def unknown_counterparty_trades(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_counterparty_trades(_tx(spark, folder), _clients(spark, folder),
                                               _providers(spark, folder))


def amount_mismatch_trades(spark: SparkSession, folder: str) -> DataFrame:
    return reports.amount_mismatch_trades(_tx(spark, folder))


def late_trade_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_trade_arrivals(_curated(spark, folder, TRADES))


def trade_duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.trade_duplicate_summary(exports.trade_exports(spark, folder))


def inactive_clients(spark: SparkSession, folder: str) -> DataFrame:
    return quality.inactive_clients(_clients(spark, folder), _tx(spark, folder))


def inactive_providers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.inactive_providers(_providers(spark, folder), _tx(spark, folder))


def counterparty_activity(spark: SparkSession, folder: str) -> DataFrame:
    return quality.counterparty_activity(_tx(spark, folder), _clients(spark, folder),
                                         _providers(spark, folder))


def enriched_trades(spark: SparkSession, folder: str) -> DataFrame:
    # Hot counterparties are found on the landed rows' one entity_id column.
    hot = hot_keys(exports.trade_exports(spark, folder).select("entity_id"), "entity_id")
    return quality.enriched_trades(_tx(spark, folder), _clients(spark, folder),
                                   _providers(spark, folder), hot=hot)


def point_in_time_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Write the trades with their counterparties' attributes of the day to a curated zone and read them back."""
    hot = hot_keys(exports.trade_exports(spark, folder).select("entity_id"), "entity_id")
    trades = point_in_time.point_in_time_trades(_tx(spark, folder), client_history(spark, folder), provider_history(spark, folder), hot)
    return spark.read.parquet(write_version(trades, f"{scratch_path(spark, 'curated')}/point_in_time_trades"))


def standardized_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Write the standardised trade table to a curated zone and read it back."""
    hot = hot_keys(exports.trade_exports(spark, folder).select(standardize.comparable("entity_id").alias("key")), "key")
    trades = standardize.standardized_trades(_tx(spark, folder), _clients(spark, folder), _providers(spark, folder), hot)
    return spark.read.parquet(write_version(trades, f"{scratch_path(spark, 'curated')}/standardized_trades"))


def profile_exports(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_exports({spec: exports.read_exports(spark, folder, spec) for spec in (TRADES, CLIENTS, PROVIDERS)})


def landing_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.landing_audit(exports.landed_files(spark, folder),
                                 exports.trade_exports(spark, folder),
                                 exports.client_exports(spark, folder),
                                 exports.provider_exports(spark, folder))


def pending_ingest_files(spark: SparkSession, folder: str) -> DataFrame:
    return quality.pending_ingest_files(exports.landed_files(spark, folder),
                                        exports.ingest_log(spark, folder))


# ----------------------------------------------------------------------------
# Reports
# ----------------------------------------------------------------------------

def total_energy_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.total_energy_by_type(_tx(spark, folder))


def top_clients(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_clients(_tx(spark, folder), _clients(spark, folder))


def provider_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.provider_performance(_tx(spark, folder), _providers(spark, folder))


def clients_by_type_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.clients_by_type_city(_clients(spark, folder))


def revenue_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_type(_tx(spark, folder))


def providers_by_energy_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.providers_by_energy_type(_providers(spark, folder))


def monthly_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_price_trend(_tx(spark, folder))


def provider_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.provider_summary(_curated(spark, folder, PROVIDERS))


def transaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.transaction_summary(_tx(spark, folder))


def customer_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_transactions(_tx(spark, folder), _clients(spark, folder))


def customer_consumption(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_consumption(_tx(spark, folder), _clients(spark, folder))


def provider_supply_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.provider_supply_by_type(_tx(spark, folder), _providers(spark, folder))


def provider_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.provider_analysis(_providers(spark, folder), _tx(spark, folder))


def customer_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_analysis(_clients(spark, folder), _tx(spark, folder))


def energy_type_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.energy_type_analysis(_tx(spark, folder))


def daily_energy_balance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_energy_balance(_tx(spark, folder))


def daily_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_price_stats(_tx(spark, folder))


def client_monthly_consumption(spark: SparkSession, folder: str) -> DataFrame:
    return reports.client_monthly_consumption(_tx(spark, folder), _clients(spark, folder))


def provider_monthly_supply(spark: SparkSession, folder: str) -> DataFrame:
    return reports.provider_monthly_supply(_tx(spark, folder), _providers(spark, folder))


def revenue_by_city_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_city_month(_tx(spark, folder), _clients(spark, folder))


def approx_distinct_buyers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_buyers_by_month(_tx(spark, folder), _clients(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_price_quantiles(_tx(spark, folder))


def top_counterparties_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_counterparties_by_volume(_tx(spark, folder))


def counterparty_exposure_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.counterparty_exposure_by_month(_tx(spark, folder))


def forecast_monthly_energy(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_monthly_energy(_tx(spark, folder))


def hourly_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_load_profile(_tx(spark, folder), _clients(spark, folder))


def client_load_segments(spark: SparkSession, folder: str) -> DataFrame:
    return segments.client_load_segments(_tx(spark, folder), _clients(spark, folder))


def monthly_gross_margin(spark: SparkSession, folder: str) -> DataFrame:
    return standardize.monthly_gross_margin(_tx(spark, folder))


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return restatements.revenue_restatements(exports.trade_exports(spark, folder))


# ----------------------------------------------------------------------------
# Warehouse
# ----------------------------------------------------------------------------

def load_warehouse_trades(spark: SparkSession, folder: str) -> DataFrame:
    database, location, staging = warehouse.scratch_warehouse(spark)
    return warehouse.load_warehouse(spark, warehouse.conform_trades(_tx(spark, folder)),
                                    database, "transactions", staging, location)


def load_warehouse_customers(spark: SparkSession, folder: str) -> DataFrame:
    database, location, staging = warehouse.scratch_warehouse(spark)
    return warehouse.load_warehouse(spark, warehouse.conform_customers(_clients(spark, folder)),
                                    database, "customers", staging, location)


def load_warehouse_providers(spark: SparkSession, folder: str) -> DataFrame:
    database, location, staging = warehouse.scratch_warehouse(spark)
    return warehouse.load_warehouse(spark, warehouse.conform_providers(_providers(spark, folder)),
                                    database, "providers", staging, location)


def _stored_trades(spark: SparkSession, folder: str) -> tuple[str, str]:
    """A copy of the warehouse trade table to change, and its staging folder."""
    database, location, staging = warehouse.scratch_warehouse(spark)
    warehouse.load_warehouse(spark, exports.warehouse_trades(spark, folder), database, "transactions", staging, location)
    return f"{database}.transactions", staging


def load_incremental_trades(spark: SparkSession, folder: str) -> DataFrame:
    table, staging = _stored_trades(spark, folder)
    return warehouse.append_new_trades(spark, _tx(spark, folder), table, staging)


def upsert_warehouse_trades(spark: SparkSession, folder: str) -> DataFrame:
    table, staging = _stored_trades(spark, folder)
    return warehouse.upsert_trades(spark, _tx(spark, folder), table, staging)


def reconcile_warehouse_trades(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.reconcile_trades(_tx(spark, folder), exports.warehouse_trades(spark, folder))


# ----------------------------------------------------------------------------
# Catalog, report runs and landing
# ----------------------------------------------------------------------------

def create_views(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "views")
    database = "analysis_" + root.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE {database}")
    tables = {"current_trades": _tx, "current_clients": _clients, "current_providers": _providers}
    for name, build in tables.items():
        build(spark, folder).write.option("path", f"{root}/{name}").saveAsTable(f"{database}.{name}")
    counts = catalog.table_row_counts(spark, catalog.create_views(spark, database))
    return counts.withColumn("name", F.substring_index("name", ".", -1))


def create_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    database, location, _ = warehouse.scratch_warehouse(spark)
    names = warehouse.create_warehouse_tables(spark, database, location)
    loads = {"customers": warehouse.conform_customers(_clients(spark, folder)),
             "providers": warehouse.conform_providers(_providers(spark, folder)),
             "transactions": warehouse.conform_trades(_tx(spark, folder))}
    for table, df in loads.items():
        df.select(*spark.table(f"{database}.{table}").columns).write.insertInto(f"{database}.{table}")
    return catalog.table_row_counts(spark, names)


def discover_tables(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "processed")
    for spec in (TRADES, CLIENTS, PROVIDERS):
        ingest.write_processed(exports.read_exports(spark, folder, spec), spec, root)
    database = "processed_" + root.rsplit("-", 1)[-1]
    names = catalog.discover_tables(spark, root, database)
    return catalog.table_row_counts(spark, names)


def attach_external(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "curated")
    tx, c, p = _tx(spark, folder), _clients(spark, folder), _providers(spark, folder)
    for name, df in (("trades", tx), ("clients", c), ("providers", p)):
        current.write_current(df, root, name)
    schema = "curated_" + root.rsplit("-", 1)[-1]
    names = catalog.attach_external(spark, schema, root,
                                    ["current_trades", "current_clients", "current_providers"])
    return catalog.table_row_counts(spark, names)


def run_sql(spark: SparkSession, folder: str) -> DataFrame:
    catalog.register_current(spark, _tx(spark, folder), _clients(spark, folder), _providers(spark, folder))
    return catalog.run_sql(spark, TRADES_BY_TYPE_SQL)


def _report_set(tx: DataFrame, c: DataFrame, p: DataFrame) -> dict:
    return {
        "total_energy_by_type": lambda: reports.total_energy_by_type(tx),
        "top_clients": lambda: reports.top_clients(tx, c),
        "provider_performance": lambda: reports.provider_performance(tx, p),
        "revenue_by_type": lambda: reports.revenue_by_type(tx),
        "customer_consumption": lambda: reports.customer_consumption(tx, c),
    }


def run_reports(spark: SparkSession, folder: str) -> DataFrame:
    # The current tables are derived once and checkpointed to the shared
    # folder, so the reports of the run share them instead of each re-deriving
    # them from the landed exports.
    ensure_checkpoint_dir(spark)
    tx = _tx(spark, folder).checkpoint()
    c = _clients(spark, folder).checkpoint()
    p = _providers(spark, folder).checkpoint()
    out_dir = scratch_path(spark, "reports")
    statuses = catalog.run_reports(spark, _report_set(tx, c, p), out_dir=out_dir)
    return catalog.statuses_frame(spark, statuses)


def export_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    report = revenue_by_type(spark, folder)
    target = export_csv(report, scratch_path(spark, "exports"), "revenue_by_type", dt.datetime.now(dt.timezone.utc))
    # Read the file back under the report's own schema: a round trip, typed.
    return spark.read.options(header=True, escape='"').schema(report.schema).csv(target)


def land_raw_exports(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "raw")
    counts = None
    for spec in (TRADES, CLIENTS, PROVIDERS):
        catalog.land_exports(exports.read_exports(spark, folder, spec), root, spec)
        back = catalog.read_landed(spark, root, spec)
        part = catalog.rows_by_load_date(back, F.col("source_file")).withColumn("dataset", F.lit(spec.dataset))
        counts = part if counts is None else counts.unionByName(part)
    ensure_checkpoint_dir(spark)
    counts = counts.checkpoint()  # a few rows per load date; else the files would be read twice
    missing = catalog.missing_exports(counts).count()
    if missing:
        log.warning("%d (load date, dataset) exports are missing", missing)
    return counts.select("dataset", "load_date", "rows")


def build_curated_kpis(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "curated")
    paths = kpis.build_curated_kpis(spark, _tx(spark, folder), _clients(spark, folder),
                                    _providers(spark, folder), root)
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("kpi"), "rows")
             for n, p in paths.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
