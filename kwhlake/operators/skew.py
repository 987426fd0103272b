"""Lookup joins that stay balanced when a few keys hold much of the fact table.

A sort-merge or shuffled hash join sends every row of one key to one task; if
one counterparty holds a third of all trades, that task does a third of the
work.  ``hot_key_lookup`` finds the keys that each hold at least a given share
of the fact rows (an exact count, partial-aggregated per map task), joins the
rows of those keys against a broadcast of their dimension rows, and joins the
remaining rows normally.  The broadcast holds at most ``1 / hot_share`` keys,
a bound that does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(fact: DataFrame, key: str, hot_share: float = 0.01) -> list:
    """Keys holding at least ``hot_share`` of the rows of ``fact``.

    At most ``floor(1 / hot_share)`` keys can qualify, so the list is small by
    construction whatever the size of ``fact``.
    """
    if not 0 < hot_share <= 1:
        raise ValueError("hot_share must be in (0, 1]")
    per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    # The row total is summed from the per-key counts, so both read one shuffle.
    total = per_key.agg(F.sum("_n")).scalar()
    counts = per_key.filter(F.col(key).isNotNull() & (F.col("_n") >= total * F.lit(hot_share)))
    bound = int(1 / hot_share) + 1
    return [r[0] for r in counts.select(key).limit(bound).collect()]


def hot_key_lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                   how: str = "left", hot_share: float = 0.01,
                   keys: list | None = None) -> DataFrame:
    """Join ``fact`` to ``dim`` (unique on ``dim_key``), splitting hot keys.

    ``how`` is ``inner`` or ``left``.  Rows of hot keys meet a broadcast of the
    matching dimension rows; all other rows (NULL keys included) take the
    ordinary join, which adaptive execution may still broadcast when the
    dimension proves small at runtime.  The result equals
    ``fact.join(dim, fact[fact_key] == dim[dim_key], how)``.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    hot = hot_keys(fact, fact_key, hot_share) if keys is None else keys
    def cond(f: DataFrame, d: DataFrame):
        return f[fact_key] == d[dim_key]

    if not hot:
        return fact.join(dim, cond(fact, dim), how)
    is_hot = F.col(fact_key).isin(hot)
    fact_hot = fact.filter(is_hot)
    fact_cold = fact.filter(F.coalesce(~is_hot, F.lit(True)))
    dim_hot = dim.filter(F.col(dim_key).isin(hot))
    dim_cold = dim.filter(~F.col(dim_key).isin(hot))
    joined_hot = fact_hot.join(F.broadcast(dim_hot), cond(fact_hot, dim_hot), how)
    joined_cold = fact_cold.join(dim_cold, cond(fact_cold, dim_cold), how)
    return joined_hot.unionByName(joined_cold)
