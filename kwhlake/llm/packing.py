"""Pack tokenised texts into training sequences of fixed length with little slack.

Texts become token ids, and only those longer than a sequence are cut.  How pieces
fit together depends on their lengths alone, so the plan is made from the count of
pieces per length, which has at most one entry per possible length however many
texts there are.  Minimum bin slack fills one kind of sequence at a time: with the
longest piece left set, a subset-sum over the lengths still available, held as the
bits of one integer, finds the fullest combination.  It is used as often as the
counts allow.  Spark then ranks the pieces of each length and looks up their places.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_checkpoint_dir
from .arrow_text import sized_slices, split_words

END_ID = 1
SLICE_BYTES = 6 << 20  # words are looked up once per slice
PIECES = T.StructType([T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                       T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())])


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """One row per piece of each text: ``key``, piece, start, length and ids_crc32.

    ``tokenizer_json`` is the content of a tokenizer file.  A text's ids are followed by
    the id 1; a null or empty text has that id alone.  The tokenizer must drop white space.
    """
    rows = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_json)
        for batch in sized_slices(batches, "__text", SLICE_BYTES):
            owner, made = [], []
            for i, ids in enumerate(tokens.encode(batch.column("__text"))):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                for n, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    owner.append(i)
                    made.append((n, start, len(part), zlib.crc32(part)))
            columns = [pa.array(c, t) for c, t in zip(zip(*made), (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), *columns], names=[key, *PIECES.names])

    return rows.mapInArrow(run, T.StructType([rows.schema[key], *PIECES]))


class WordTokens:
    """Encodes texts word by word, each distinct word once.

    Right for tokenizers that drop white space, because then no token spans two words.
    Known words stay for later batches, up to a bound on memory.  A tokenizer that puts all
    text in lower case gets it that way, so that a word is known in every spelling.
    """

    def __init__(self, tokenizer_json: str, most_words: int = 700_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each core its own task
        from tokenizers import Tokenizer

        self.tokenizer, self.most_words = Tokenizer.from_str(tokenizer_json), most_words
        # A-Z only: other letters may change with their neighbours.
        self.lower = '"Lowercase"' in json.dumps(json.loads(tokenizer_json).get("normalizer"))
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        counts, words, index = split_words(pc.ascii_lower(texts) if self.lower else texts)
        names = words.to_pylist()
        found = [self.known.get(w) for w in names]
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, one in zip(new, self.tokenizer.encode_batch_fast([names[i] for i in new], add_special_tokens=False)):
            found[i] = np.array(one.ids, np.uint32).tobytes()
            if len(self.known) < self.most_words:
                self.known[names[i]] = found[i]
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        pool = np.frombuffer(b"".join(found), np.uint32)
        # Ids of all words in text order: where each word's ids begin, then one by one from there.
        own = lengths[index]
        ends = np.cumsum(own)
        ids = pool[np.repeat((np.cumsum(lengths) - lengths)[index] - (ends - own), own) + np.arange(own.sum())]
        stops = np.concatenate([[0], ends])[np.cumsum(counts)]
        return iter(np.split(ids, stops[:-1]))


@lru_cache(maxsize=1)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """One encoder per Python worker, kept between its tasks."""
    return WordTokens(tokenizer_json)


def fullest(available: dict[int, int], room: int) -> dict[int, int]:
    """The lengths, with multiplicity, whose sum comes closest to ``room`` from below."""
    reach, mask, steps = 1, (2 << room) - 1, []
    for length in sorted((x for x in available if x <= room), reverse=True):
        left, take = min(available[length], room // length), 1
        while left and not reach >> room & 1:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << length * take & mask
            left, take = left - take, take * 2
        if reach >> room & 1:
            break
    at, chosen = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> at & 1:  # only reachable with this step
            chosen[length] = chosen.get(length, 0) + take
            at -= length * take
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths and how many sequences use each, until no piece is left."""
    left, plan = dict(counts), []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest({k: n for k, n in left.items() if n}, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[k] // n for k, n in chosen.items())
        plan.append((chosen, times))
        for k, n in chosen.items():
            left[k] -= n * times
            if not left[k]:
                del left[k]
    return plan


def places(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: where the pieces of a length go.

    The pieces ranked from ``first rank`` on fill as many sequences in a row.
    """
    used, out, sequence = {}, [], 0
    for chosen, times in plan:
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            for _ in range(n):
                out.append((length, used.get(length, 0), sequence, offset))
                used[length] = used.get(length, 0) + times
                offset += length
        sequence += times
    return np.array(sorted(out), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int, key: str = "doc_id", buckets: int = 256) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces; the sequences are gapless from offset 0.

    Pieces are ranked within their length in two steps, by bucket and within it, so a
    length that many pieces share is spread over tasks.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.withColumn("__bucket", F.pmod(F.xxhash64(key, "piece", "ids_crc32"), F.lit(buckets))).checkpoint()
    counts = pieces.groupBy("length", "__bucket").agg(F.count(F.lit(1)).alias("n"))
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = places(plan_sequences(by_length, capacity))
    earlier = Window.partitionBy("length").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "__bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__from"))
    within = Window.partitionBy("length", "__bucket").orderBy(key, "piece", "ids_crc32")
    ranked = (pieces.withColumn("__n", F.row_number().over(within) - 1).join(starts, ["length", "__bucket"])
              .withColumn("__rank", F.col("__from") + F.col("__n")))
    codes = table[:, 0] << 48 | table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        own = table[np.searchsorted(codes, length.to_numpy() << 48 | rank.to_numpy(), side="right") - 1]
        return pd.DataFrame({"sequence_id": own[:, 2] + rank.to_numpy() - own[:, 1], "offset": own[:, 3]})

    columns = [c for c in pieces.columns if c != "__bucket"]
    return ranked.withColumn("__at", place("length", "__rank")).select(*columns, "__at.sequence_id", "__at.offset")
