"""Arrow helpers shared by the text operators that run numpy inside Spark tasks.

A task receives its rows as Arrow batches.  ``sized_slices`` cuts them by the
bytes of their texts, so memory stays bounded however long single texts are,
and ``add_columns`` turns a function of a text array into new DataFrame columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 2 << 20


def sized_slices(batches: Iterator[pa.RecordBatch], column: str,
                 limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so the texts of a slice stay near ``limit`` bytes (one text at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(group)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(start, end - start)


def add_columns(docs: DataFrame, text: str, compute: Callable[[pa.Array], list],
                fields: list[T.StructField], keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the columns that ``compute`` makes from the text column.

    ``keep`` names the input columns to return (all when None); one that has the
    name of a new column is replaced.  Null texts reach ``compute`` as ''.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    source = "__text"
    rows = docs.select(*[docs[c] for c in kept], docs[text].alias(source))
    schema = T.StructType([*(rows.schema[c] for c in kept), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_slices(batches, source):
            texts = pc.fill_null(batch.column(source), "")
            columns = [batch.column(c) for c in kept] + [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(texts)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, *(f.name for f in fields)])

    return rows.mapInArrow(run, schema)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words between ASCII white space: (word count per text, distinct words, index per word)."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    owner = pc.list_parent_indices(parts).filter(filled)
    encoded = words.filter(filled).dictionary_encode()
    counts = np.bincount(owner.to_numpy(), minlength=len(texts))
    return counts, encoded.dictionary, encoded.indices.to_numpy()


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per word that is the same in every process."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
