"""Catalog access: views, table discovery and evolution, external tables, SQL and report runs.

Tables are registered with Spark SQL DDL over the zone folders
(``CREATE TABLE ... USING parquet LOCATION``), so every engine that shares the
catalog reads the files in place, and partition folders become partitions
after ``RECOVER PARTITIONS``.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.parsing import path_load_date
from ..schemas import SOURCE_FILE, SPECS, ExportSpec
from ..session import ensure_checkpoint_dir, grouped_listing
from ..sources.files import CSV_WRITE_OPTIONS, export_csv, path_exists, scan_csv
from ..sources.partitions import RUN
from ..sources.versions import latest_version, write_version
from .ingest import with_load_date

log = logging.getLogger(__name__)

# --- views -----------------------------------------------------------------------

# The analysis views.  Trades are summed per counterparty before they meet the master
# tables, so a counterparty with very many trades is one row in the join.
PER_COUNTERPARTY = """WITH traded AS (
    SELECT entity_id, {measures}, avg(price_per_kwh) AS mean_price, count(*) AS n
    FROM {db}current_trades {only} GROUP BY entity_id)
"""

ANALYSIS_VIEWS = {
    "provider_analysis": PER_COUNTERPARTY.replace("{only}", "").replace(
        "{measures}", "sum(quantity_kwh) FILTER (WHERE transaction_type = 'venta') AS sold, "
                      "sum(quantity_kwh) FILTER (WHERE transaction_type = 'compra') AS bought") + """
        SELECT provider_id, provider_name, energy_type, capacity_mw, region AS location,
               coalesce(n, 0) AS total_transactions, coalesce(sold, 0) AS total_energy_sold,
               coalesce(bought, 0) AS total_energy_bought, mean_price AS avg_price_per_kwh
        FROM {db}current_providers LEFT JOIN traded ON entity_id = provider_id""",
    "customer_analysis": PER_COUNTERPARTY.replace("{only}", "WHERE transaction_type = 'venta'").replace(
        "{measures}", "sum(quantity_kwh) AS energy, sum(total_amount) AS money") + """
        SELECT client_id, client_name, client_type, city, coalesce(n, 0) AS total_transactions,
               energy AS total_energy_purchased, mean_price AS avg_price_per_kwh, money AS total_spent
        FROM {db}current_clients LEFT JOIN traded ON entity_id = client_id""",
    "energy_type_analysis": """
        WITH monthly AS (SELECT *, CAST(trunc(transaction_date, 'MM') AS TIMESTAMP_NTZ) AS month FROM {db}current_trades)
        SELECT energy_type, transaction_type, month, count(*) AS transaction_count, sum(quantity_kwh) AS total_energy,
               avg(price_per_kwh) AS avg_price, min(price_per_kwh) AS min_price, max(price_per_kwh) AS max_price
        FROM monthly GROUP BY ALL""",
}


def register_current(spark: SparkSession, tx: DataFrame, c: DataFrame, p: DataFrame) -> None:
    """Expose the current tables to SQL as temporary views."""
    tx.createOrReplaceTempView("current_trades")
    c.createOrReplaceTempView("current_clients")
    p.createOrReplaceTempView("current_providers")


def create_views(spark: SparkSession, database: str | None = None) -> list[str]:
    """Create or replace the analysis views; temporary unless a database is given.

    A database view must read catalog tables named ``current_*`` in that
    database; a temporary view may also read temporary views.
    """
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    qualifier, kind = (f"{database}.", "VIEW") if database else ("", "TEMP VIEW")
    for name, body in ANALYSIS_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE {kind} {qualifier}{name} AS {body.replace('{db}', qualifier)}")
    return [qualifier + name for name in ANALYSIS_VIEWS]


def table_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per table or view with its row count, as a lazy union of aggregates."""
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("name"), "rows")
             for n in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- discovery and evolution ----------------------------------------------------------

def discover_tables(spark: SparkSession, zone_root: str, database: str, prefix: str = "",
                    datasets: tuple[str, ...] = tuple(SPECS), file_format: str = "parquet",
                    only_new: bool = False) -> list[str]:
    """Register each dataset folder of a zone as ``<database>.<prefix><dataset>``.

    Parquet schemas come from the file footers and partition folders become
    partition columns (recovered into the catalog); a CSV zone has its schema
    inferred from the headed files.  Missing datasets are skipped with a warning.
    With ``only_new`` tables that are registered already are left as they are.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = []
    for dataset in datasets:
        path = os.path.join(zone_root, dataset)
        if not path_exists(spark, path):
            log.warning("no %s folder under %s", dataset, zone_root)
            continue
        name = f"{database}.{prefix}{dataset}"
        if only_new and spark.catalog.tableExists(name):
            names.append(name)
            continue
        if file_format == "csv":
            spec = SPECS.get(dataset)
            if spec is not None:
                # Known exports keep every field as text: inferring would read
                # an identification such as 00123456 as the number 123456.
                cols = ", ".join(f"`{c}` STRING" for c in spec.data_columns)
                spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING csv "
                          f"OPTIONS (header 'true', escape '\"', recursiveFileLookup 'true') "
                          f"LOCATION '{path}'")
            else:
                spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING csv "
                          f"OPTIONS (header 'true', inferSchema 'true', recursiveFileLookup 'true') "
                          f"LOCATION '{path}'")
        else:
            spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
            if spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Partition Provider'").count():
                spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        names.append(name)
    return names


@dataclass
class Evolution:
    table: str
    added: list[str]
    vanished: list[str]


def evolve_table(spark: SparkSession, table: str) -> Evolution:
    """Bring a registered Parquet table in line with the files now at its location.

    Columns that appeared in the files are added to the table, new partition
    folders are recovered, and columns no file holds any more are only logged
    (they stay in the table and read as NULL).
    """
    location = (spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
                     .filter("col_name = 'Location'").select("data_type").first()[0])
    scanned = spark.read.option("mergeSchema", True).parquet(location)
    current = spark.table(table)
    known = {f.name for f in current.schema.fields}
    present = {f.name for f in scanned.schema.fields}
    added = [f for f in scanned.schema.fields if f.name not in known]
    vanished = [n for n in current.columns if n not in present]
    if added:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
    for name in vanished:
        log.warning("column %s of %s is no longer in its files", name, table)
    partitioned = bool(spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
                            .filter("col_name = 'Partition Provider'").count())
    if partitioned:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)
    return Evolution(table, [f.name for f in added], vanished)


@dataclass
class Refresh:
    table: str
    new_files: int
    gone_files: int
    added: list[str]      # columns that new files brought
    vanished: list[str]   # columns that no new file has; they stay in the table


def _files_below(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
            .select("path", "length", "modificationTime"))


def _partition_clause(folder: str) -> str:
    """``year=2024/month=7`` as the PARTITION clause of a statement."""
    parts = [p.split("=", 1) for p in folder.split("/")]
    return "PARTITION (" + ", ".join(f"`{k}` = " + ("NULL" if v == "__HIVE_DEFAULT_PARTITION__" else f"'{v}'") for k, v in parts) + ")"


def refresh_table(spark: SparkSession, table: str, path: str, state: str, spec: ExportSpec | None = None,
                  file_format: str = "parquet") -> Refresh:
    """Bring a registered table up to date with the files that appeared since its last refresh.

    ``state`` keeps the list of files seen.  Only new files are looked into: their columns are
    added to the table, and their partition folders to a catalog that tracks partitions.  Files
    and columns that vanished are logged.  Without new or vanished files nothing changes.
    """
    files = _files_below(spark, path).checkpoint()
    known = latest_version(spark, state)
    seen = spark.read.parquet(known) if known else files.limit(0)
    new, gone = files.exceptAll(seen).checkpoint(), seen.join(files, "path", "left_anti")
    result = Refresh(table, new.count(), gone.count(), [], [])
    if not result.new_files and not result.gone_files:
        return result
    if result.gone_files:
        log.warning("%d files of %s are gone", result.gone_files, table)
    folders = [r[0] for r in new.select(F.regexp_extract("path", "^(.*)/[^/]*$", 1)).distinct().collect()]  # one per new partition
    if folders and known:
        if file_format == "csv":
            # Only a header line holds the key's name.
            lines = spark.read.text(folders).select(F.split("value", ",").alias("names")).filter(F.array_contains("names", spec.key))
            fields = {c: "STRING" for r in lines.distinct().collect() for c in r["names"]}
        else:
            fresh = spark.read.options(mergeSchema=True, basePath=path).parquet(*folders)
            fields = {f.name: f.dataType.simpleString() for f in fresh.schema}
        columns = spark.table(table).columns
        result.added = [c for c in fields if c not in columns]
        result.vanished = [c for c in columns if c not in fields]
        if result.added:
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'`{c}` {fields[c]}' for c in result.added)})")
        for name in result.vanished:
            log.warning("column %s of %s is not in its new files", name, table)
        if spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Partition Provider'").count():
            below = sorted({f[f.index("/" + os.path.basename(path) + "/") + len(os.path.basename(path)) + 2:] for f in folders})
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(_partition_clause(f) for f in below)}")
    spark.catalog.refreshTable(table)
    write_version(files, state)
    return result


def refresh_catalog(spark: SparkSession, raw_root: str, processed_root: str, database: str, state_root: str) -> list[Refresh]:
    """Register the tables of the raw and processed zones and pick up what appeared since the last refresh.

    Tables are named ``raw_<dataset>`` and ``processed_<dataset>``; ``state_root`` keeps what
    earlier refreshes saw.  Datasets without a folder are left out until they have one.
    """
    ensure_checkpoint_dir(spark)
    done = []
    with grouped_listing(spark):
        for root, prefix, kind in ((raw_root, "raw_", "csv"), (processed_root, "processed_", "parquet")):
            for table in discover_tables(spark, root, database, prefix, file_format=kind, only_new=True):
                dataset = table.split(f".{prefix}", 1)[1]
                done.append(refresh_table(spark, table, os.path.join(root, dataset), os.path.join(state_root, prefix + dataset), SPECS[dataset], kind))
                log.info("refreshed %s", done[-1])
    return done


def register_folder(spark: SparkSession, table: str, folder: str) -> None:
    """Register a Parquet folder as ``table``, or point the table there if it exists, in one catalog change."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}'")


def register_partitions(spark: SparkSession, table: str, root: str, keys: list[str], schema: StructType) -> None:
    """Make a partition table (see ``sources.partitions``) readable by name.

    ``table`` is a view of the files that the table's current list of folders names, so SQL
    readers see the same rows as ``read_partitions``.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*schema, StructField(RUN, StringType())])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table}_files ({columns}) USING parquet PARTITIONED BY ({', '.join([*keys, RUN])}) LOCATION '{root}/data'")
    if spark.sql(f"DESCRIBE TABLE EXTENDED {table}_files").filter("col_name = 'Partition Provider'").count():
        spark.sql(f"ALTER TABLE {table}_files RECOVER PARTITIONS")
    spark.catalog.refreshTable(f"{table}_files")
    register_folder(spark, f"{table}_folders", latest_version(spark, f"{root}/folders"))
    folder = ", '/', ".join(f"'{k}=', coalesce(string({k}), '__HIVE_DEFAULT_PARTITION__')" for k in [*keys, RUN])
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT {', '.join(schema.names)} FROM {table}_files "
              f"LEFT SEMI JOIN {table}_folders ON folder = concat({folder})")


def attach_external(spark: SparkSession, schema: str, zone_root: str, tables: list[str]) -> list[str]:
    """Expose curated folders as external tables ``<schema>.<table>``; no data is copied."""
    return discover_tables(spark, zone_root, schema, datasets=tuple(tables))


# --- SQL and report runs ----------------------------------------------------------

class QueryError(RuntimeError):
    """A SQL statement failed; the message carries the engine's reason."""


def run_sql(spark: SparkSession, sql: str, database: str | None = None) -> DataFrame:
    """Run ``sql`` with ``database`` as the default database and return a typed DataFrame.

    Analysis happens now, so a bad statement raises ``QueryError`` with the
    reason here; the rows are computed when the result is used.
    """
    previous = spark.catalog.currentDatabase()
    try:
        if database:
            spark.catalog.setCurrentDatabase(database)
        df = spark.sql(sql)
        df.schema  # resolve now so failures surface here
        return df
    except Exception as exc:
        raise QueryError(f"query failed: {exc}") from exc
    finally:
        if database:
            spark.catalog.setCurrentDatabase(previous)


@dataclass
class ReportStatus:
    report: str
    succeeded: bool
    rows_shown: int | None
    output: str | None
    error: str | None


def run_reports(spark: SparkSession, reports: dict[str, Callable[[], DataFrame]],
                out_dir: str | None = None, run_ts: dt.datetime | None = None,
                show_rows: int = 5) -> list[ReportStatus]:
    """Run named reports in turn; show the first rows or export each as CSV.

    A failing report is recorded with its reason and the others still run.
    All exports of one run share one timestamp in their names.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    statuses = []
    for name, build in reports.items():
        try:
            df = build()
            if out_dir:
                target = export_csv(df, out_dir, name, run_ts)
                statuses.append(ReportStatus(name, True, None, target, None))
            else:
                shown = df.limit(show_rows).collect()
                for row in shown:
                    log.info("%s: %s", name, row)
                statuses.append(ReportStatus(name, True, len(shown), None, None))
        except Exception as exc:
            log.error("report %s failed: %s", name, exc)
            statuses.append(ReportStatus(name, False, None, None, str(exc).splitlines()[0][:500]))
    return statuses


def statuses_frame(spark: SparkSession, statuses: list[ReportStatus]) -> DataFrame:
    schema = "report STRING, succeeded BOOLEAN, rows_shown INT, output STRING, error STRING"
    return spark.createDataFrame([(s.report, s.succeeded, s.rows_shown, s.output, s.error)
                                  for s in statuses], schema)


# --- landing ------------------------------------------------------------------------

def land_exports(raw: DataFrame, root: str, spec: ExportSpec, mode: str = "overwrite") -> str:
    """Land landed-table rows back as headed CSV files, one folder per load date.

    Rows go to ``<root>/<dataset>/load=<dataset>_<yyyyMMdd>/``, or
    ``load=<dataset>_undated`` when their source path carries no date; the
    folder name keeps the date readable by the load-date rule.  Mode ``append`` adds to
    what has landed before.
    """
    stamp = F.date_format("load_date", "yyyyMMdd")
    folder = F.concat_ws("_", F.lit(spec.dataset), F.coalesce(stamp, F.lit("undated")))
    target = os.path.join(root, spec.dataset)
    # Rebalancing on the folder groups each day's rows into few files, while
    # adaptive execution still splits a day too large for one task.
    (with_load_date(raw).select(*spec.data_columns, folder.alias("load"))
        .hint("rebalance", "load").write.mode(mode).partitionBy("load")
        .options(**CSV_WRITE_OPTIONS).csv(target))
    return target


def missing_exports(landed: DataFrame) -> DataFrame:
    """Load dates on which some dataset landed but another did not.

    ``landed`` has ``dataset`` and ``load_date``; one row per missing
    (load date, dataset) pair.
    """
    present = landed.filter(F.col("load_date").isNotNull()).select("load_date", "dataset").distinct()
    per_date = present.groupBy("load_date").agg(F.collect_set("dataset").alias("_have"))
    expected = F.array(*[F.lit(d) for d in SPECS])
    return (per_date.select("load_date", F.explode(F.array_except(expected, F.col("_have"))).alias("dataset")))


def rows_by_load_date(rows: DataFrame, path: Column) -> DataFrame:
    """Number of ``rows`` by the load date in the ``path`` of their file, which is read once per file."""
    files = rows.groupBy(path.alias("_path")).agg(F.count(F.lit(1)).alias("rows"))
    return files.groupBy(path_load_date("_path").alias("load_date")).agg(F.sum("rows").alias("rows"))


def read_landed(spark: SparkSession, root: str, spec: ExportSpec) -> DataFrame:
    """Read a dataset's landed CSV files back, checking headers against its schema."""
    return scan_csv(spark, os.path.join(root, spec.dataset), schema=spec.raw_schema, root=root)
