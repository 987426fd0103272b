"""Language identification with a string kernel.

Two texts are alike when they share many distinct character n-grams (a blended
spectrum of 1 to 4 bytes of the lower-cased text, presence only).  Long texts hold
nearly every n-gram, so texts are compared in segments of like length that cover
them from end to end, and the values of a text's segments are averaged.  A bounded
set of labelled landmarks spans the kernel space (Nystroem); one ridge regression
per language, one against the rest, is fitted on it.  Texts are scored in batches
by matrix products inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .arrow_text import add_columns
from .sampling import distinct_texts

BUCKETS = 8192
ORDERS = 4
SEGMENT = 512  # bytes; natural text of that length fills about a tenth of the buckets
SEGMENTS_AT_ONCE = 1024
UNDETERMINED = "und"


def segment_presence(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Which hashed byte n-grams of 1 to 4 bytes begin in each segment, as (text numbers, one row per segment).

    A text has as many equal segments as keep each within ``SEGMENT`` bytes, one at least.
    """
    joined = pc.binary_join_element_wise("  ", pc.utf8_lower(texts), "  ", "")
    sizes = pc.binary_length(joined).to_numpy(zero_copy_only=False).astype(np.int64)
    # The two spaces around each text keep n-grams from joining words of neighbours.
    data = np.frombuffer(("".join(joined.to_pylist()) + "   ").encode(), np.uint8)
    counts = -(-sizes // SEGMENT)
    owner = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
    bounds = np.append((np.cumsum(sizes) - sizes)[owner] + sizes[owner] * number // counts[owner], sizes.sum())
    for at in range(0, len(owner), SEGMENTS_AT_ONCE):
        cuts = bounds[at:at + SEGMENTS_AT_ONCE + 1]
        out = np.zeros((len(cuts) - 1, BUCKETS), np.float32)
        base = np.repeat(np.arange(len(out)) * BUCKETS, np.diff(cuts))
        part = data[cuts[0]:cuts[-1] + ORDERS - 1].astype(np.uint32)
        code = np.zeros(len(part), np.uint32)
        for order in range(1, ORDERS + 1):
            code = code[:len(part) - order + 1] * np.uint32(257) + part[order - 1:]
            mixed = (code * np.uint32(2654435769) + np.uint32(order)) >> np.uint32(32 - 13)
            out.reshape(-1)[base + mixed[:len(base)]] = 1
        yield owner[at:at + SEGMENTS_AT_ONCE], out


def normalised(presence: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Products of the rows, scaled to length 1, with ``weights``."""
    return presence @ weights / np.sqrt(presence.sum(axis=1, keepdims=True))


def common_share(presence: np.ndarray, typical: np.ndarray) -> np.ndarray:
    """Share of each row's n-grams that a training text of each language holds on average."""
    return presence @ typical / presence.sum(axis=1, keepdims=True)


def resemblance(shares: np.ndarray) -> np.ndarray:
    """How far the highest share stands out from the next one.

    Foreign text may have n-grams in common with the languages, but about as many with each.
    """
    ordered = np.sort(shares, axis=1)
    return ordered[:, -1] - (ordered[:, -2] if shares.shape[1] > 1 else 0)


def least_resemblance(presence: np.ndarray, labels: np.ndarray, languages: int) -> np.ndarray:
    """By language, a seventh of what half of its texts reach that had no part in the shares they are held against.

    The median stays where it is when some of the labelled texts are foreign or no language at all.
    """
    seen = np.arange(len(labels)) % 2 == 0
    reached = resemblance(common_share(presence[~seen], typical_presence(presence[seen], labels[seen], languages)))
    own = [reached[labels[~seen] == k] for k in range(languages)]
    return np.array([np.median(x) / 7 if len(x) else 0.0 for x in own])


def typical_presence(presence: np.ndarray, labels: np.ndarray, languages: int) -> np.ndarray:
    means = [presence[labels == k].sum(axis=0) / max(1, (labels == k).sum()) for k in range(languages)]
    return np.column_stack(means).astype(np.float32)


def text_means(texts: pa.Array, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Per text the mean over its segments of the rows that ``values`` makes of their n-grams."""
    parts = [(owner, values(presence)) for owner, presence in segment_presence(texts)]
    owner, rows = (np.concatenate(x) for x in zip(*parts))
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    return np.add.reduceat(rows, first) / np.bincount(owner)[:, None]


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # buckets x languages
    constant: np.ndarray  # by language
    typical: np.ndarray  # buckets x languages: share of the training texts that hold an n-gram
    least: np.ndarray  # by language: resemblance below which a text nearest to it is foreign to all

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Regression values per text and language, near 1 for the right one and 0 for others."""
        return text_means(texts, lambda presence: normalised(presence, self.weights) + self.constant)

    def knows(self, texts: pa.Array) -> np.ndarray:
        """Whether each text resembles one of the languages; all do when the model has none."""
        if not self.languages:
            return np.ones(len(texts), bool)

        def values(presence: np.ndarray) -> np.ndarray:
            shares = common_share(presence, self.typical)
            return np.column_stack([resemblance(shares), shares])

        means = text_means(texts, values)
        return means[:, 0] >= self.least[means[:, 1:].argmax(axis=1)]


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                         per_language: int = 1000, landmarks: int = 192,
                         ridge: float = 0.1) -> LanguageModel:
    """Fit on at most ``per_language`` distinct texts of each language, drawn by a hash of the text.

    The middle segment of each is turned into n-gram bits inside the tasks, so the
    driver gets 1 kB for each text, however long it is.  Rows without text or language
    are ignored.  With no labelled row at all the model knows no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    drawn = distinct_texts(rows, "lang", per_language)

    def bits(texts: pa.Array) -> list:
        owners, packed = zip(*[(owner, np.packbits(presence.astype(bool), axis=1)) for owner, presence in segment_presence(texts)])
        counts = np.bincount(np.concatenate(owners))
        return [[row.tobytes() for row in np.concatenate(packed)[np.cumsum(counts) - counts + counts // 2]]]

    got = add_columns(drawn, "text", bits, [T.StructField("bits", T.BinaryType())], keep=["lang", "hash"]).collect()
    got.sort(key=lambda r: (r["lang"], r["hash"]))
    got = [r for _, own in groupby(got, lambda r: r["lang"]) for r in islice(own, per_language)]
    languages = sorted({r["lang"] for r in got})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    presence = np.unpackbits(np.frombuffer(b"".join(bytes(r["bits"]) for r in got), np.uint8).reshape(len(got), -1), axis=1)
    length = np.sqrt(presence.sum(axis=1, keepdims=True, dtype=np.float32))
    labels = np.array([languages.index(r["lang"]) for r in got])
    chosen = np.random.default_rng(7).permutation(len(got))
    chosen = np.concatenate([chosen[labels[chosen] == k][:max(2, landmarks // len(languages))] for k in range(len(languages))])
    marks = presence[chosen] / length[chosen]
    # As floats the rows take four times the room of the bits, so only some are turned into floats at once.
    blocks = [slice(at, at + SEGMENTS_AT_ONCE) for at in range(0, len(got), SEGMENTS_AT_ONCE)]
    kernel = np.concatenate([presence[rows] / length[rows] @ marks.T for rows in blocks])
    values, vectors = np.linalg.eigh(kernel[chosen].astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-3))
    space = np.column_stack([kernel @ root, np.ones(len(got))])
    target = np.eye(len(languages))[labels]
    weight = 1 / np.bincount(labels, minlength=len(languages))[labels]  # each language counts alike
    gram = (space * weight[:, None]).T @ space + ridge / 100 * np.eye(space.shape[1])
    solved = np.linalg.solve(gram, (space * weight[:, None]).T @ target)
    return LanguageModel(languages, (marks.T @ (root @ solved[:-1])).astype(np.float32), solved[-1],
                         typical_presence(presence, labels, len(languages)), least_resemblance(presence, labels, len(languages)))


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text",
                     keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1).

    A null text, a text without any letter, and every text when the model knows
    no language get ``und`` with score 0.
    """
    def compute(texts: pa.Array) -> list:
        lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        if not model.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        values = model.scores(texts)
        best = values.argmax(axis=1)
        score = np.clip(values.max(axis=1), 0, 1).astype(float)
        names = np.where(lettered, np.array(model.languages, object)[best], UNDETERMINED)
        return [names, np.where(lettered, score, 0.0)]

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return add_columns(docs, text, compute, fields, keep)


def in_known_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows whose text has a letter and resembles a language of the model."""
    def compute(texts: pa.Array) -> list:
        return [pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False) & model.knows(texts)]

    return add_columns(docs, text, compute, [T.StructField("__known", T.BooleanType())]).filter("__known").drop("__known")
