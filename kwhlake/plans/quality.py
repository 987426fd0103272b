"""Data-quality checks and audits of the landed files and current tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import path_load_date
from ..operators.components import component_sizes, connected_components
from ..operators.history import SNAPSHOT_DATES, build_history, merge_history, version_changes
from ..operators.skew import hot_key_lookup
from ..schemas import CLIENTS, PROVIDERS, TRADES
from ..sources.files import write_partitioned
from ..sources.versions import latest_version, write_version
from .ingest import valid_exports

TRADE_COLUMNS = TRADES.data_columns


def _entity_ids(tx: DataFrame) -> DataFrame:
    """Distinct counterparties of the trades (collapsed per map task first)."""
    return tx.select("entity_id").distinct()


def unknown_counterparty_trades(tx: DataFrame, c: DataFrame, p: DataFrame) -> DataFrame:
    """Trades whose ``entity_id`` is neither a client id nor a provider id.

    One anti join of the trades against the known ids (client and provider ids
    together, a dimension-sized table): adaptive execution broadcasts it when it
    proves small, so the trades are read once and not shuffled; a NULL
    counterparty matches nothing and is kept.
    """
    known = (c.select(F.col("client_id").alias("entity_id"))
              .unionByName(p.select(F.col("provider_id").alias("entity_id")))
              .distinct())
    return tx.join(known, "entity_id", "left_anti").select(*TRADE_COLUMNS)


def inactive_clients(c: DataFrame, tx: DataFrame) -> DataFrame:
    """Current clients with no current trade of any kind."""
    ids = _entity_ids(tx)
    return (c.join(ids, c["client_id"] == ids["entity_id"], "left_anti")
             .select("client_id", "client_name", "client_type", "city", "contract_start_date"))


def inactive_providers(p: DataFrame, tx: DataFrame) -> DataFrame:
    """Current providers with no current trade of any kind."""
    ids = _entity_ids(tx)
    return (p.join(ids, p["provider_id"] == ids["entity_id"], "left_anti")
             .select("provider_id", "provider_name", "energy_type", "capacity_mw", "region"))


def _sides(c: DataFrame, p: DataFrame) -> DataFrame:
    """Known ids with ``kind`` and the attributes of the matching dimension row."""
    prov = p.select(F.col("provider_id").alias("id"), F.lit(True).alias("_is_provider"),
                    "provider_name", F.col("energy_type").alias("provider_energy_type"), "region")
    cli = c.select(F.col("client_id").alias("id"), F.lit(True).alias("_is_client"),
                   "client_type", "city")
    both = prov.join(cli, "id", "full")
    kind = (F.when(F.col("_is_provider"), F.lit("provider"))
             .when(F.col("_is_client"), F.lit("client")))
    return both.select(
        "id", kind.alias("counterparty_kind"),
        F.when(~F.coalesce("_is_provider", F.lit(False)), F.col("client_type")).alias("client_type"),
        F.when(~F.coalesce("_is_provider", F.lit(False)), F.col("city")).alias("city"),
        "provider_name", "provider_energy_type", "region")


def enriched_trades(tx: DataFrame, c: DataFrame, p: DataFrame, hot_share: float = 0.01,
                    hot: list | None = None) -> DataFrame:
    """Every current trade with its counterparty's side and attributes.

    The trades meet one combined counterparty table (unique per id) in a
    single lookup join whose hot keys are split off and broadcast, so a
    counterparty holding a large share of trades does not load one task.
    ``hot`` may name the hot counterparties up front (for instance found on
    the raw exports, which is cheaper than on the current trades); any list
    gives the same rows, it only decides which keys are split off.
    """
    sides = _sides(c, p)
    j = hot_key_lookup(tx, sides, "entity_id", "id", how="left", hot_share=hot_share, keys=hot)
    return j.select(*TRADE_COLUMNS,
                    F.coalesce("counterparty_kind", F.lit("unknown")).alias("counterparty_kind"),
                    "client_type", "city", "provider_name", "provider_energy_type", "region")


def write_enriched(enriched: DataFrame, curated_root: str) -> str:
    """Write the enriched trade table partitioned by trade year and month."""
    dst = os.path.join(curated_root, "enriched_trades")
    out = enriched.withColumns({"year": F.year("transaction_date").cast("int"),
                                "month": F.month("transaction_date").cast("int")})
    write_partitioned(out, dst, ["year", "month"], mode="overwrite")
    return dst


def counterparty_activity(tx: DataFrame, c: DataFrame, p: DataFrame) -> DataFrame:
    """Per counterparty: side, first and last trade, trade count and active days."""
    per = tx.groupBy("entity_id").agg(
        F.min("transaction_date").alias("first_trade"),
        F.max("transaction_date").alias("last_trade"),
        F.count(F.lit(1)).alias("trades"),
        F.count_distinct(F.to_date("transaction_date")).alias("active_days"))
    sides = _sides(c, p).select("id", "counterparty_kind")
    j = per.join(sides, per["entity_id"] == sides["id"], "left")
    return j.select("entity_id", F.coalesce("counterparty_kind", F.lit("unknown")).alias("kind"),
                    "first_trade", "last_trade", "trades", "active_days")


def late_trade_arrivals(curated_trades: DataFrame) -> DataFrame:
    """Per load date: curated rows, rows more than a day late, and the latest one's lateness."""
    dated = curated_trades.filter(F.col("year").isNotNull() & F.col("month").isNotNull()
                                  & F.col("day").isNotNull())
    load_date = F.make_date("year", "month", "day")
    lateness = F.datediff(load_date, F.to_date("transaction_date"))
    return (dated.select(load_date.alias("load_date"), lateness.alias("lateness_days"))
                 .groupBy("load_date")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.count(F.when(F.col("lateness_days") > 1, 1)).alias("late_rows"),
                      F.max("lateness_days").cast("int").alias("max_lateness_days")))


def trade_duplicate_summary(raw_trades: DataFrame) -> DataFrame:
    """Per load date: repeats inside files, across files, re-deliveries and corrections.

    Valid dated rows are reduced to distinct (row, file) and then distinct
    (row, load date) with their copy counts, both partial-aggregated.  Two
    windows then find, for each distinct row, the first date it was delivered
    and, for each trade id, the first date it appeared.
    """
    v = (valid_exports(raw_trades, TRADES).filter(F.col("load_date").isNotNull())
         .select(*TRADE_COLUMNS, "source_file", "load_date"))
    per_file = v.groupBy(*TRADE_COLUMNS, "source_file", "load_date").agg(F.count(F.lit(1)).alias("copies"))
    per_date = (per_file.groupBy(*TRADE_COLUMNS, "load_date")
                        .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("files")))
    first_row = F.min("load_date").over(Window.partitionBy(*TRADE_COLUMNS))
    first_id = F.min("load_date").over(Window.partitionBy("transaction_id"))
    marked = per_date.withColumns({"_first_row": first_row, "_first_id": first_id})
    return (marked.groupBy("load_date")
                  .agg(F.sum("copies").cast("bigint").alias("valid_rows"),
                       F.sum("files").cast("bigint").alias("_file_rows"),
                       F.count(F.lit(1)).alias("_rows"),
                       F.count(F.when(F.col("load_date") > F.col("_first_row"), 1)).alias("redelivered"),
                       F.count(F.when((F.col("load_date") == F.col("_first_row"))
                                      & (F.col("_first_id") < F.col("load_date")), 1)).alias("corrections"))
                  .select("load_date", "valid_rows",
                          (F.col("valid_rows") - F.col("_file_rows")).alias("in_file_repeats"),
                          (F.col("_file_rows") - F.col("_rows")).alias("cross_file_repeats"),
                          "redelivered", "corrections"))


def landing_audit(landed: DataFrame, trades_raw: DataFrame, clients_raw: DataFrame,
                  providers_raw: DataFrame) -> DataFrame:
    """Per landed file: load date, rows delivered and hours after its date it arrived."""
    counts = None
    for dataset, raw in (("transactions", trades_raw), ("clients", clients_raw),
                         ("providers", providers_raw)):
        part = (raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
                   .withColumn("dataset", F.lit(dataset)))
        counts = part if counts is None else counts.unionByName(part)
    j = landed.join(counts, (landed["file_path"] == counts["source_file"])
                    & (landed["dataset"] == counts["dataset"]), "left")
    load_date = path_load_date(landed["file_path"])
    micros = F.timestamp_diff("MICROSECOND", load_date.cast("timestamp_ntz"), landed["arrived_at"])
    return j.select(landed["file_id"], landed["file_path"], landed["dataset"], landed["arrived_at"],
                    load_date.alias("load_date"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                    (micros / F.lit(3.6e9)).alias("arrival_delay_hours"))


def pending_ingest_files(landed: DataFrame, log: DataFrame) -> DataFrame:
    """Landed trade files never committed by the ingest, noting those it started."""
    committed = log.filter(F.col("status") == "committed").select("file_id").distinct()
    started = (log.filter(F.col("status") == "started").select("file_id").distinct()
                  .withColumn("_started", F.lit(True)))
    trades = landed.filter(F.col("dataset") == "transactions")
    pending = trades.join(committed, "file_id", "left_anti").join(started, "file_id", "left")
    return pending.select("file_id", "file_path", "arrived_at",
                          F.coalesce("_started", F.lit(False)).alias("was_started"))


def identification_conflicts(c: DataFrame) -> DataFrame:
    """Identity numbers held by two or more current clients, with their ids sorted."""
    pairs = c.select("id_type", "identification", "client_id").distinct()
    return (pairs.groupBy("id_type", "identification")
                 .agg(F.count(F.lit(1)).alias("client_count"),
                      F.sort_array(F.collect_list("client_id")).alias("client_ids"))
                 .filter(F.col("client_count") >= 2))


def client_identity_groups(curated_clients: DataFrame) -> DataFrame:
    """Client ids linked transitively through identity numbers held in any snapshot."""
    edges = curated_clients.select(
        "client_id",
        F.when(F.col("id_type").isNotNull() & F.col("identification").isNotNull(),
               F.struct("id_type", "identification")).alias("identity"))
    labels = connected_components(edges, "client_id", "identity")
    return component_sizes(labels, "client_id")


CLIENT_ATTRIBUTES = ["id_type", "identification", "client_name", "city", "client_type",
                     "contract_start_date"]
PROVIDER_ATTRIBUTES = ["provider_name", "energy_type", "capacity_mw", "region", "contract_start_date"]


def _with_load_date(curated: DataFrame) -> DataFrame:
    return curated.withColumn("load_date", F.make_date("year", "month", "day"))


# Key, attributes and order of snapshots of one date, per kind of history.
HISTORIES = {
    "clients": (CLIENTS.key, CLIENT_ATTRIBUTES, ["client_name", "city", "client_type"]),
    "providers": (PROVIDERS.key, PROVIDER_ATTRIBUTES, ["provider_name", "energy_type", "capacity_mw"]),
}


def client_history(curated_clients: DataFrame) -> DataFrame:
    """Versions of each client from its curated snapshots."""
    return build_history(_with_load_date(curated_clients), *HISTORIES["clients"])


def provider_history(curated_providers: DataFrame) -> DataFrame:
    """Versions of each provider from its curated monthly snapshots."""
    return build_history(_with_load_date(curated_providers), *HISTORIES["providers"])


def update_history(spark: SparkSession, history_path: str, curated: DataFrame, kind: str = "clients") -> str:
    """Merge curated snapshots, late ones included, into the history stored at ``history_path``.

    The first run builds the history.  Snapshots it holds already are set aside first, so
    a repeated run writes nothing.  Otherwise the merged history becomes a new version
    next to the previous one, which stays current if the run fails.  Returns the folder
    of the current version; ``read_history`` reads it.
    """
    key, attributes, ties = HISTORIES[kind]
    snapshots = _with_load_date(curated).filter(F.col("load_date").isNotNull()).select(key, *attributes, "load_date").distinct()
    current = latest_version(spark, history_path)
    if current is None:
        return write_version(build_history(snapshots, key, attributes, ties, with_dates=True), history_path)
    stored = spark.read.parquet(current)
    held = stored.select(key, *attributes, F.explode(SNAPSHOT_DATES).alias("load_date"))
    fresh = snapshots.exceptAll(held)
    if fresh.isEmpty():
        return current
    return write_version(merge_history(stored, fresh, key, attributes, ties), history_path)


def read_history(spark: SparkSession, version: str) -> DataFrame:
    """A stored history without its snapshot dates."""
    return spark.read.parquet(version).drop(SNAPSHOT_DATES)


def history_changes(spark: SparkSession, before: str, after: str, kind: str = "clients") -> DataFrame:
    """The versions of a stored history with their ``change`` since an earlier state of it."""
    key, attributes, _ = HISTORIES[kind]
    return version_changes(read_history(spark, after), read_history(spark, before), key, attributes)
