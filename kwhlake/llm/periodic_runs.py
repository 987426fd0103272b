"""Periodic runs: stretches of words that repeat themselves with a fixed period.

Spam, broken exports and looping generators write the same few words, lines or
paragraphs over and over.  A run of period q is a stretch in which words q apart are
equal and that no neighbouring word extends.  Short periods are found by comparing the
text with itself at each lag.  For longer ones every scale covers periods up to k words:

1. Hash all k words long grams and keep the minimum of each window of grams.  Inside a
   run the minima repeat at exactly the period's distance, since grams of a whole period
   only recur there.
2. Neighbouring equal minima at a distance of that scale are seeds, which are extended
   word by word in both directions.

The windows are narrow enough for every run of at least ``cycles`` periods to hold two
equal minima, so no run is missed.  The texts of a task are searched together, apart by
length, and a text costs a few passes for each scale that fits into it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .arrow_text import add_columns, split_words
from .jaccard_join import mix

LONGEST_LAG = 8  # periods up to this one are found by lag scans
U = np.uint64


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every window of ``width`` neighbours."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = pick(values[:-step], values[step:])
        reach += step
    return values


def _minima(values: np.ndarray, width: int) -> np.ndarray:
    """Places that hold the minimum of some window of ``width`` neighbours, ties included."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    lows = np.zeros(len(values) + width - 1, values.dtype)
    lows[width - 1:len(values)] = _sliding(values, width, np.minimum)
    return np.flatnonzero(_sliding(lows, width, np.maximum) == values)


def _lag_seeds(words: np.ndarray, shortest: int) -> list[np.ndarray]:
    """(place, lag) where words equal those a short lag later, looked up at a stride that hits every run."""
    seeds = []
    for lag in range(1, LONGEST_LAG + 1):
        stride = max(1, (shortest - lag) // 2)
        same = words[:-lag:stride] == words[lag::stride]
        at = np.flatnonzero(same[:-1] & same[1:]) * stride
        seeds.append(np.stack([at, np.full(len(at), lag)], 1))
    return seeds


def _scale_seeds(words: np.ndarray, longest: int, cycles: int) -> list[np.ndarray]:
    """(place, distance) of neighbouring equal minima, for every scale up to periods of ``longest`` words."""
    seeds, below = [], LONGEST_LAG
    grams, width = mix(words.astype(U), 31), 1  # grams of the largest power of two that fits
    while below < longest:
        k = below * 3 // 2
        while width * 2 <= k:
            grams = mix(grams[:-width] + mix(grams[width:], 32), 33)
            width *= 2
        over = k - width
        if len(grams) <= over:
            break
        own = mix(grams[:-over] + mix(grams[over:], 34), 35) if over else grams
        # A run has cycles * period words, so this many windows fit beside a gram and its repeat.
        at = _minima(own, (cycles - 1) * (below + 1) - k + 1)
        order = np.argsort(own[at], kind="stable")
        at, value = at[order], own[at[order]]
        distance = np.diff(at)
        found = (value[1:] == value[:-1]) & (distance > below) & (distance <= k)
        seeds.append(np.stack([at[:-1][found], distance[found]], 1))
        below = k
    return seeds


def _equal_until(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements are equal."""
    at, step, size = 0, 64, min(len(left), len(right))
    while at < size:
        differ = left[at:min(at + step, size)] != right[at:min(at + step, size)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return size


def find_runs(words: np.ndarray, longest: int, shortest: int = 24, cycles: int = 3) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and then period.

    ``words`` holds one number per word.  A run has at least ``shortest`` words and
    ``cycles`` periods (3 or more) of up to ``longest`` words; its period is the smallest.
    """
    seeds = np.concatenate([*_lag_seeds(words, shortest), *_scale_seeds(words, longest, cycles)])
    seeds = seeds[np.lexsort((seeds[:, 0], seeds[:, 1]))]
    runs: dict[tuple[int, int], int] = {}
    lag, end = 0, 0
    for at, period in seeds.tolist():
        if period == lag and at < end:
            continue  # inside the run before it
        start = at - _equal_until(words[:at][::-1], words[:at + period][::-1])
        lag, end = period, at + _equal_until(words[at:], words[at + period:])
        length = end + period - start
        if length >= max(shortest, cycles * period):
            runs.setdefault((start, length), period)  # periods ascend: its multiples span the same words
    found = np.array([(s, n, p) for (s, n), p in runs.items()], np.int64).reshape(-1, 3)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def runs_of_texts(counts: np.ndarray, index: np.ndarray, shortest: int, cycles: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of many texts, as (text number per run, rows with starts within the text), by text."""
    first = np.cumsum(counts) - counts
    owners, rows = [np.zeros(0, np.int64)], [np.zeros((0, 3), np.int64)]
    size = np.log2(np.maximum(counts, 1)).astype(int) // 2  # texts of like length share their scales
    for group in np.unique(size[counts >= shortest]):
        texts = np.flatnonzero((size == group) & (counts >= shortest))
        n = counts[texts]
        begin = np.cumsum(n + 1) - n - 1
        words = np.empty(int((n + 1).sum()), np.int64)
        words[begin + n] = -1 - np.arange(len(texts))  # a word of its own ends each text
        inside = np.ones(len(words), bool)
        inside[begin + n] = False
        words[inside] = index[np.repeat(first[texts] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        found = find_runs(words, int(n.max()) // cycles, shortest, cycles)
        own = np.searchsorted(begin, found[:, 0], side="right") - 1
        owners.append(texts[own])
        rows.append(found - np.stack([begin[own], 0 * own, 0 * own], 1))
    owner, found = np.concatenate(owners), np.concatenate(rows)
    order = np.argsort(owner, kind="stable")
    return owner[order], found[order]


def collapse_runs(docs: DataFrame, text: str = "text", shortest: int = 24, cycles: int = 3,
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``runs``, an array of (start, length, period) in words, and the ``collapsed`` text.

    Words lie between ASCII white space and are compared exactly.  The collapsed text
    keeps one period of every run and joins its words by single spaces.  Null texts and
    texts without words have no runs and collapse to ''; every row stays.
    """
    def compute(texts: pa.Array) -> list:
        counts, words, index = split_words(texts)
        owner, found = runs_of_texts(counts, index, shortest, cycles)
        first = np.cumsum(counts) - counts
        kept = np.ones(len(index), bool)
        for at, (start, length, period) in zip(first[owner].tolist(), found.tolist()):
            kept[at + start + period:at + start + length] = False
        ends = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], np.cumsum(counts)])]
        rest = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.take(pa.array(index[kept])))
        limits = np.searchsorted(owner, np.arange(len(texts) + 1))
        rows = pa.StructArray.from_arrays([pa.array(c) for c in found.T.copy()], names=["start", "length", "period"])
        return [pa.ListArray.from_arrays(pa.array(limits, pa.int32()), rows), pc.binary_join(rest, " ")]

    run = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])
    return add_columns(docs, text, compute, [T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())], keep)
