"""Change history (slowly changing dimension, type 2) from dated snapshots.

A version is a maximal run of consecutive snapshots of one key with identical
attributes.  It is found with window functions partitioned by the key: a new
version starts where the attributes differ from the previous snapshot, a
running count numbers the versions, and ``lead`` closes each version at the
start of the next.  All work is per key, so it spreads over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Column of a stored history: the dates of the snapshots that showed a version.
SNAPSHOT_DATES = "snapshot_dates"


def build_history(snapshots: DataFrame, key: str, attributes: list[str], order_ties: list[str],
                  date_col: str = "load_date", with_dates: bool = False) -> DataFrame:
    """Versions of each key from its snapshots.

    ``snapshots`` holds one row per (key, attributes, snapshot date); rows with
    a NULL date are ignored.  Two different rows of a key on one date each form
    a version, ordered by ``order_ties`` then the remaining attributes.
    Returns the key, the attributes, ``valid_from``, ``valid_to`` (NULL for
    the last version) and ``is_current``; ``with_dates`` adds the dates of each
    version's snapshots, which a stored history needs for later merges.
    """
    rows = snapshots.filter(F.col(date_col).isNotNull()).select(key, *attributes, date_col).distinct()
    tie = order_ties + [a for a in attributes if a not in order_ties]
    w = Window.partitionBy(key).orderBy(F.col(date_col), *[F.col(t).asc_nulls_first() for t in tie])
    prev = F.struct(*[F.lag(a).over(w).alias(a) for a in attributes])
    cur = F.struct(*[F.col(a) for a in attributes])
    first = F.row_number().over(w) == 1
    changed = first | ~prev.eqNullSafe(cur)
    flagged = rows.withColumn("_new", changed.cast("int"))
    numbered = flagged.withColumn(
        "_version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # Every snapshot of a version has the same attributes, so grouping by them
    # as well keeps one row per version and stays a hash aggregation.
    versions = (numbered.groupBy(key, "_version", *attributes)
                        .agg(F.min(date_col).alias("valid_from"),
                             *([F.sort_array(F.collect_list(date_col)).alias(SNAPSHOT_DATES)] if with_dates else [])))
    wv = Window.partitionBy(key).orderBy("_version")
    out = versions.withColumn("valid_to", F.lead("valid_from").over(wv))
    return out.select(key, *attributes, "valid_from", "valid_to",
                      F.col("valid_to").isNull().alias("is_current"), *([SNAPSHOT_DATES] if with_dates else []))


def merge_history(history: DataFrame, snapshots: DataFrame, key: str, attributes: list[str],
                  order_ties: list[str], date_col: str = "load_date") -> DataFrame:
    """Merge snapshots of any date into a stored history (built ``with_dates``).

    A late snapshot may split, shorten or extend stored versions.  Each key is rebuilt
    from the version that was valid at its first merged snapshot on: the stored snapshot
    dates of those versions are replayed together with the new ones.  Versions that ended
    before stay as they are, and so do keys without new snapshots.  The result equals
    the history of all snapshots at once; merging the same snapshots again changes nothing.
    """
    fresh = snapshots.filter(F.col(date_col).isNotNull()).select(key, *attributes, date_col)
    starts = fresh.groupBy(key).agg(F.min(date_col).alias("_start"))
    marked = history.join(starts, key, "left").withColumn(
        "_closed", F.col("_start").isNull() | F.coalesce(F.col("valid_to") < F.col("_start"), F.lit(False)))
    replay = (marked.filter(~F.col("_closed"))
                    .select(key, *attributes, F.explode(SNAPSHOT_DATES).alias(date_col)))
    rebuilt = build_history(replay.unionByName(fresh), key, attributes, order_ties, date_col, with_dates=True)
    return marked.filter("_closed").select(rebuilt.columns).unionByName(rebuilt)


def version_changes(merged: DataFrame, stored: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Add ``change`` to the versions of a merged history: ``new``, ``revised`` (it ends at another date) or ``unchanged``."""
    same = [key, *attributes, "valid_from"]
    before = stored.select(*[F.col(c).alias(f"_{c}") for c in same], F.col("valid_to").alias("_valid_to"), F.lit(True).alias("_stored"))
    matches = merged[key] == before[f"_{key}"]
    for c in same[1:]:
        matches &= merged[c].eqNullSafe(before[f"_{c}"])
    change = (F.when(F.col("_stored").isNull(), "new").when(F.col("valid_to").eqNullSafe(F.col("_valid_to")), "unchanged").otherwise("revised"))
    return merged.join(before, matches, "left").select(*merged.columns, change.alias("change"))
