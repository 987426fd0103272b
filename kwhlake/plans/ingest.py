"""Raw zone to processed zone to curated zone.

The processed load types every field, drops incomplete rows, removes repeats
inside one file and tags each row with the load date stamped in its file's
path.  Curation then removes rows repeated across the files of one load date.
Both are narrow projections plus one hash aggregate (the dedup shuffle), so
they scale with the cluster; the job entry points read landed CSV and write
Parquet partitioned by load date with dynamic partition overwrite, so a rerun
replaces its own partitions instead of appending.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from ..functions.parsing import date_parts, path_load_date, readable, typed, typed_readable
from ..operators.cleaning import all_present
from ..schemas import (CLIENTS, LOAD_DATE_PARTS, PROVIDERS, SOURCE_FILE, SPECS, TEXT, TRADES,
                       ExportSpec)
from ..sources.exports import is_narrow, spread
from ..sources.files import scan_csv, scan_parquet, write_partitioned
from ..sources.partitions import read_partitions, write_partitions

log = logging.getLogger(__name__)


# ----------------------------------------------------------------------------
# Row-level typing and validation
# ----------------------------------------------------------------------------

def typed_columns(spec: ExportSpec) -> list[Column]:
    return [typed(name, kind).alias(name) for name, kind in spec.columns]


def failure_reason(spec: ExportSpec) -> Column:
    """First failing data column of a raw row: ``<column>:null`` or ``<column>:unreadable``.

    NULL when every data field is present and readable.  Empty text is not
    NULL.  Columns are checked in file order.
    """
    reason = None
    for name, kind in spec.columns:
        raw = F.col(name)
        branch_null = raw.isNull()
        if reason is None:
            reason = F.when(branch_null, F.lit(f"{name}:null"))
        else:
            reason = reason.when(branch_null, F.lit(f"{name}:null"))
        if kind != TEXT:
            reason = reason.when(typed(name, kind).isNull(), F.lit(f"{name}:unreadable"))
    return reason


# Most distinct landed files whose load dates are broadcast to every task.
# Paths are ~100 bytes, so this bounds the broadcast table near 50 MB.
MAX_BROADCAST_FILES = 500_000


# Tasks that count whole rows, for each split of the scan that reads them.
TASKS_PER_SPLIT = 16


# Distinct-file counts already taken in this process, by plan and input files.
_FILE_COUNTS: dict[tuple[int, int], int] = {}


def distinct_file_count(files: DataFrame) -> int:
    """Row count of a per-file aggregate, remembered for the same plan over the same files.

    Reports read the same landed tables again and again; the key combines the
    plan's semantic hash with the list of input files, so new or replaced
    files give a new count.
    """
    key = (files.semanticHash(), hash(tuple(sorted(files.inputFiles()))))
    if key not in _FILE_COUNTS:
        _FILE_COUNTS[key] = files.count()
    return _FILE_COUNTS[key]


def with_load_date(raw: DataFrame, max_files: int = MAX_BROADCAST_FILES) -> DataFrame:
    """Add ``load_date`` of each row's ``source_file``.

    Files are far fewer than rows, so the path rule runs once per distinct
    file and the result is broadcast and looked up per row; filters on the
    load date then apply to the small file table.  The file count is checked
    first (a scan of one dictionary-encoded column); beyond ``max_files`` the
    rule is evaluated per row instead, with no join.  With ``max_files`` 0 nothing is
    counted, so ``raw`` is read only once.
    """
    if not max_files:
        return raw.withColumn("load_date", path_load_date(SOURCE_FILE))
    files = raw.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("_rows"))
    if distinct_file_count(files) <= max_files:
        # Tying the date to the aggregate's row count keeps a later filter on
        # the load date above the aggregate, so it runs once per file rather
        # than being pushed down to every scanned row.
        dated = files.select(SOURCE_FILE, F.when(F.col("_rows") > 0, path_load_date(SOURCE_FILE))
                                           .alias("load_date"))
        return raw.join(F.broadcast(dated), SOURCE_FILE, "left")
    return raw.withColumn("load_date", path_load_date(SOURCE_FILE))


def typed_exports(raw: DataFrame, spec: ExportSpec, spread_scan: bool = True, complete_only: bool = False,
                  max_files: int = MAX_BROADCAST_FILES) -> DataFrame:
    """Typed data columns, ``source_file``, ``load_date`` and its parts.

    With ``spread_scan`` a narrow file scan is spread over all cores before
    typing; pass False when ``raw`` is not a plain scan (a streaming
    micro-batch, a join), where asking for its partitioning would run it.
    ``complete_only`` drops rows with a column that is absent or unreadable.  They are
    told by their text, as a filter on the typed columns would type every row twice.
    """
    narrow = is_narrow(raw) if spread_scan else False
    dated = spread(with_load_date(raw, max_files), narrow=narrow)
    values = typed_columns(spec)
    if complete_only:
        for name, kind in spec.columns:
            dated = dated.filter(readable(name, kind))
        values = [typed_readable(name, kind).alias(name) for name, kind in spec.columns]
    out = dated.select(*values, F.col(SOURCE_FILE), F.col("load_date"))
    return out.withColumns(date_parts("load_date"))


def valid_exports(raw: DataFrame, spec: ExportSpec) -> DataFrame:
    """Typed rows with every data column present and readable."""
    return typed_exports(raw, spec, complete_only=True)


# ----------------------------------------------------------------------------
# Processed zone
# ----------------------------------------------------------------------------

def processed_rows(raw: DataFrame, spec: ExportSpec, keep_source_file: bool = False,
                   observation: Observation | None = None, spread_scan: bool = True,
                   max_files: int = MAX_BROADCAST_FILES) -> DataFrame:
    """Rows of the processed zone for one dataset.

    Typed, incomplete rows dropped, one copy kept of rows equal in all data
    columns and ``source_file`` (equal rows of different files all stay), with
    integer ``year``, ``month``, ``day`` of the file's load date (NULL when the
    path is undated).  With an ``observation`` the rows read, dropped as
    incomplete and kept are counted while the plan runs.
    """
    df = typed_exports(raw, spec, spread_scan, observation is None, max_files)
    if observation is not None:
        complete = all_present([F.col(c) for c in spec.data_columns])
        df = df.observe(observation,
                        F.count(F.lit(1)).alias("rows_read"),
                        F.sum(F.when(~complete, 1).otherwise(0)).alias("rows_invalid")).filter(complete)
    keyed = spec.data_columns + [SOURCE_FILE]
    # Load-date parts are a function of source_file, so they ride along
    # through the distinct without widening its key.
    df = df.select(*keyed, *LOAD_DATE_PARTS).dropDuplicates()
    cols = spec.data_columns + ([SOURCE_FILE] if keep_source_file else []) + list(LOAD_DATE_PARTS)
    return df.select(*cols)


def raw_to_processed_trades(raw: DataFrame) -> DataFrame:
    return processed_rows(raw, TRADES)


def raw_to_processed_clients(raw: DataFrame) -> DataFrame:
    return processed_rows(raw, CLIENTS)


def raw_to_processed_providers(raw: DataFrame) -> DataFrame:
    return processed_rows(raw, PROVIDERS)


def quarantine_rows(raw: DataFrame, spec: ExportSpec) -> DataFrame:
    """Every raw row the processed load drops as incomplete, with its first failure.

    Repeats stay (one output row per input row); columns are the raw text,
    ``source_file``, ``load_date`` and ``reason``.
    """
    flagged = raw.withColumn("reason", failure_reason(spec)).filter(F.col("reason").isNotNull())
    return with_load_date(flagged).select(*spec.data_columns, SOURCE_FILE, "load_date", "reason")


def quarantine_bad_trades(raw: DataFrame) -> DataFrame:
    return quarantine_rows(raw, TRADES)


def quarantine_bad_clients(raw: DataFrame) -> DataFrame:
    return quarantine_rows(raw, CLIENTS)


def quarantine_bad_providers(raw: DataFrame) -> DataFrame:
    return quarantine_rows(raw, PROVIDERS)


def validation_counts(raw: DataFrame, spec: ExportSpec = TRADES) -> DataFrame:
    """Per landed file: rows read, invalid, removed as in-file repeats, and kept.

    Two aggregations: distinct rows per file, then counts per file.
    ``rows_kept`` equals the file's share of the processed load.  ``raw`` is a plain scan.
    """
    # Few rows have copies, so a task of the scan that counted them would hold nearly its
    # whole split in memory.  Rows are dealt to more tasks first, and counted there.
    tasks = TASKS_PER_SPLIT * max(1, raw.rdd.getNumPartitions())
    row = [SOURCE_FILE, *spec.data_columns]
    # A row is valid or not as a whole, so the number of distinct valid ones is kept rows.
    per_row = (raw.select(*row).repartition(tasks, *row).groupBy(*row).agg(F.count(F.lit(1)).alias("_copies"))
                  .select(SOURCE_FILE, "_copies", failure_reason(spec).alias("_reason")))
    per_file = per_row.groupBy(SOURCE_FILE).agg(
        F.sum("_copies").alias("rows_read"),
        F.coalesce(F.sum(F.when(F.col("_reason").isNotNull(), F.col("_copies"))), F.lit(0))
         .alias("rows_invalid"),
        F.coalesce(F.sum(F.when(F.col("_reason").isNull(), F.col("_copies") - 1)), F.lit(0))
         .alias("rows_repeated"),
    )
    return per_file.select(
        SOURCE_FILE,
        path_load_date(SOURCE_FILE).alias("load_date"),
        F.col("rows_read").cast("bigint").alias("rows_read"),
        F.col("rows_invalid").cast("bigint").alias("rows_invalid"),
        F.col("rows_repeated").cast("bigint").alias("rows_repeated"),
        (F.col("rows_read") - F.col("rows_invalid") - F.col("rows_repeated")).cast("bigint")
         .alias("rows_kept"),
    )


def path_load_dates(*raw_tables: DataFrame) -> DataFrame:
    """One row per distinct ``source_file`` of the given tables, with its load date."""
    files = None
    for t in raw_tables:
        part = t.select(SOURCE_FILE)
        files = part if files is None else files.unionByName(part)
    files = files.distinct()
    return (files.withColumn("load_date", path_load_date(SOURCE_FILE))
                 .withColumns(date_parts("load_date")))


# ----------------------------------------------------------------------------
# Curated zone
# ----------------------------------------------------------------------------

def curated_rows(processed: DataFrame) -> DataFrame:
    """One copy of each set of processed rows equal in every column.

    Load-date parts are part of the row, so a file re-sent on the same date
    adds nothing while the same record on two load dates stays twice; NULL
    parts compare equal.
    """
    return processed.dropDuplicates()


def processed_to_curated_trades(processed: DataFrame) -> DataFrame:
    return curated_rows(processed)


def processed_to_curated_clients(processed: DataFrame) -> DataFrame:
    return curated_rows(processed)


def processed_to_curated_providers(processed: DataFrame) -> DataFrame:
    return curated_rows(processed)


# ----------------------------------------------------------------------------
# Job entry points
# ----------------------------------------------------------------------------

def run_raw_to_processed(spark: SparkSession, raw_root: str, processed_root: str,
                         datasets: tuple[str, ...] = ("transactions", "clients", "providers"),
                         mode: str = "overwrite", quarantine_root: str | None = None) -> dict[str, dict]:
    """Land each dataset's CSV files from ``<raw_root>/<dataset>`` in ``<processed_root>/<dataset>``.

    Files are read recursively with a header and the declared schema (a file
    with missing or reordered columns fails the job), typed, cleaned, and
    written partitioned by load-date ``year/month/day``.  Returns per dataset
    the counts of rows read, dropped as null or unreadable, and written, all
    gathered while the write runs (no second pass over the data).  With
    ``quarantine_root`` the dropped rows, each with its first failing column,
    are written to ``<quarantine_root>/<dataset>`` as well.
    """
    results: dict[str, dict] = {}
    for name in datasets:
        spec = SPECS[name]
        src = os.path.join(raw_root, spec.dataset)
        raw = scan_csv(spark, src, schema=spec.raw_schema, root=raw_root)
        obs = Observation(f"raw_to_processed_{name}")
        kept = Observation(f"raw_to_processed_{name}_kept")
        rows = processed_rows(raw, spec, observation=obs).observe(kept, F.count(F.lit(1)).alias("rows_written"))
        dst = os.path.join(processed_root, spec.dataset)
        write_partitioned(rows, dst, list(LOAD_DATE_PARTS), mode=mode)
        read, written = dict(obs.get), dict(kept.get)
        metrics = {"rows_read": int(read.get("rows_read") or 0),
                   "rows_invalid": int(read.get("rows_invalid") or 0),
                   "rows_written": int(written.get("rows_written") or 0)}
        if quarantine_root is not None:
            metrics["quarantine"] = write_quarantine(raw, spec, quarantine_root)
        log.info("raw_to_processed %s: %s", name, metrics)
        results[name] = metrics
    return results


def run_processed_to_curated(spark: SparkSession, processed_root: str, curated_root: str,
                             datasets: tuple[str, ...] = ("transactions", "clients", "providers"),
                             ) -> dict[str, str]:
    """Curate each dataset of the processed zone into its own curated table.

    Each dataset is read and deduplicated apart (reading all three as one
    frame would mix their columns) and written with dynamic partition
    overwrite, so a rerun gives the same rows.
    """
    out: dict[str, str] = {}
    for name in datasets:
        spec = SPECS[name]
        src = os.path.join(processed_root, spec.dataset)
        df = scan_parquet(spark, src, schema=spec.processed_schema).select(*spec.data_columns, *LOAD_DATE_PARTS)
        dst = os.path.join(curated_root, spec.dataset)
        write_partitioned(curated_rows(df), dst, list(LOAD_DATE_PARTS), mode="overwrite")
        out[name] = dst
    return out


def write_processed(raw: DataFrame, spec: ExportSpec, processed_root: str) -> str:
    """Write one dataset's processed rows to ``<processed_root>/<dataset>`` by load date."""
    dst = os.path.join(processed_root, spec.dataset)
    write_partitioned(processed_rows(raw, spec), dst, list(LOAD_DATE_PARTS), mode="overwrite")
    return dst


def write_quarantine(raw: DataFrame, spec: ExportSpec, quarantine_root: str) -> str:
    """Write the quarantined rows of a dataset to their own table beside the processed zone.

    They replace the table's rows of the load dates that ``raw`` covers, whether or not it
    still has bad rows there; rows of other dates stay.  ``read_quarantine`` reads the table.
    """
    dst = os.path.join(quarantine_root, spec.dataset)
    write_partitions(quarantine_rows(raw, spec), dst, ["load_date"], covered=with_load_date(raw).select("load_date"))
    return dst


def read_quarantine(spark: SparkSession, quarantine_root: str, spec: ExportSpec) -> DataFrame:
    """The quarantined rows of a dataset: its raw columns, ``source_file``, ``load_date`` and ``reason``."""
    schema = StructType([*spec.raw_schema.fields, StructField(SOURCE_FILE, StringType()), StructField("load_date", DateType()),
                         StructField("reason", StringType())])
    return read_partitions(spark, os.path.join(quarantine_root, spec.dataset), schema)
