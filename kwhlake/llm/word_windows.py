"""Hashes of word windows, and where windows repeat within a text, in built-in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEW = 64


def with_windows(rows: DataFrame, words: str, width: int, whole_if_short: bool) -> DataFrame:
    """Add ``__h``, ``__s``, ``__d`` and ``__r`` for the windows of ``width`` words.

    ``__h`` has a 64-bit hash per window in text order, ``__s`` the same sorted, ``__d``
    those that occur twice or more, each once.  ``__r`` lists (h, i) sorted, with i
    the window's place: of the repeated windows alone while they are of few kinds, else
    of all windows.  Most texts repeat little, so plain numbers are sorted for all of
    them and pairs only where they are needed.  A text of fewer words has no window,
    or a single one of all its words with ``whole_if_short``.
    """
    window = ", ".join(["x", *(f"get({words}, i + {j})" for j in range(1, width))])
    least = f"least(size({words}), 1)" if whole_if_short else "0"
    pair = "named_struct('h', x, 'i', i)"
    return (rows
            .withColumn("__h", F.expr(f"slice(transform({words}, (x, i) -> xxhash64({window})), 1, greatest(size({words}) - {width - 1}, {least}))"))
            .withColumn("__s", F.sort_array("__h"))
            .withColumn("__d", F.expr("array_distinct(filter(__s, (x, i) -> x = get(__s, i - 1)))"))
            .withColumn("__r", F.expr(f"""case
                when size(__d) = 0 then cast(array() as array<struct<h:bigint,i:int>>)
                when size(__d) <= {FEW} then sort_array(filter(transform(__h, (x, i) -> if(array_contains(__d, x), {pair}, null)), x -> x is not null))
                else sort_array(transform(__h, (x, i) -> {pair})) end""")))
