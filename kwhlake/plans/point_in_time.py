"""Trades with their counterparty as it was on the day of the trade.

Reports on past months built on current attributes change whenever a client moves or a
provider is renamed.  Here every trade keeps the version that was valid on its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.skew import hot_key_lookup
from .quality import HISTORIES, TRADE_COLUMNS

ATTRIBUTES = {"client_type": "string", "city": "string", "provider_name": "string", "provider_energy_type": "string",
              "capacity_mw": "double", "region": "string"}


def _versions(history: DataFrame, kind: str, columns: dict[str, str]) -> DataFrame:
    """One row per counterparty with its versions in order; ``columns`` says where its attributes come from."""
    key, attributes, ties = HISTORIES[f"{kind}s"]
    order = ["valid_from", *ties, *[a for a in attributes if a not in ties]]
    version = F.struct("valid_from", *[(F.col(columns[a]) if a in columns else F.lit(None)).cast(t).alias(a) for a, t in ATTRIBUTES.items()])
    placed = F.sort_array(F.collect_list(F.struct(*order, version.alias("version"))))
    return history.groupBy(F.col(key).alias("id")).agg(F.transform(placed, lambda x: x["version"]).alias("versions")).withColumn("kind", F.lit(kind))


def point_in_time_trades(tx: DataFrame, client_versions: DataFrame, provider_versions: DataFrame, hot: list | None = None) -> DataFrame:
    """Every trade once, with its counterparty's attributes on the trade's day.

    The last version that began on or before that day counts, or the first one for older
    trades.  An id that is both a provider's and a client's is the provider's.  Versions
    are few per counterparty, so they travel as one list and no trade is ever doubled by
    the join.  ``hot`` may name very frequent counterparties, which are looked up apart.
    """
    providers = _versions(provider_versions, "provider", {"provider_name": "provider_name", "provider_energy_type": "energy_type",
                                                          "capacity_mw": "capacity_mw", "region": "region"})
    clients = _versions(client_versions, "client", {"client_type": "client_type", "city": "city"})
    known = providers.unionByName(clients.join(providers.select("id"), "id", "left_anti"))
    rows = hot_key_lookup(tx, known, "entity_id", "id", how="left", keys=hot)
    begun = "filter(versions, v -> v.valid_from <= to_date(transaction_date))"
    rows = rows.withColumn("version", F.expr(f"get(versions, greatest(size({begun}), 1) - 1)"))
    return rows.select(*TRADE_COLUMNS, F.coalesce("kind", F.lit("unknown")).alias("counterparty_kind"),
                       *[F.col(f"version.{a}").alias(a) for a in ATTRIBUTES], F.col("version.valid_from").alias("version_from"))
