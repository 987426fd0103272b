"""Toxic span tagging with a linear-chain conditional random field.

Each word is tagged clean or toxic.  Word features are hashes of the lower-cased
word and of its prefixes, so inflected forms share weight.  Training starts from
texts labelled as a whole: words that turn up in toxic texts far more often than
in clean ones get the toxic label, all others the clean one, and the field is
fitted on those labelled tokens.  Forward-backward marginals of whole texts then
give the offsets of the words at fault and, summed up per text, its score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .arrow_text import add_columns, hash_words, split_words
from .sampling import distinct_texts

FEATURE_BITS = 18
PREFIXES = (3, 4, 5, 6, 7, 8)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_features(words: pa.Array) -> np.ndarray:
    """Hashed features per distinct word: the word itself and its prefixes."""
    bare = pc.replace_substring_regex(pc.utf8_lower(words), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    columns = [hash_words(bare)]
    columns += [hash_words(pc.utf8_slice_codeunits(bare, 0, n)) + np.uint64(n) for n in PREFIXES]
    mixed = np.column_stack(columns) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _messages(odds: np.ndarray, first: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """What each token hears from all tokens before it, as odds of toxic to clean.

    All tokens send to their right neighbour at once, again and again until nothing
    changes; a message fades within a few words, so few sweeps give the exact result.
    """
    heard = np.ones(len(odds))
    while True:
        told = np.clip(odds * heard, 1e-12, 1e12)[:-1]
        new = np.concatenate([[1.0], (moves[0, 1] + moves[1, 1] * told) / (moves[0, 0] + moves[1, 0] * told)])
        new[first] = 1.0  # a new text knows nothing of the last one
        if np.allclose(new, heard, rtol=1e-7, atol=0):
            return new
        heard = new


def marginals(scores: np.ndarray, first: np.ndarray, stay: np.ndarray) -> np.ndarray:
    """Probability that each token is toxic, by the forward-backward algorithm.

    ``scores`` are log odds of the tokens of many texts in a row, ``first`` marks
    each text's first token, ``stay`` is the 2x2 table of transition weights.
    """
    if not len(scores):
        return np.zeros(0)
    odds, moves = np.exp(np.clip(scores, -27, 27)), np.exp(stay)
    last = np.roll(first, -1)
    last[-1] = True
    both = odds * _messages(odds, first, moves) * _messages(odds[::-1], last[::-1], moves.T)[::-1]
    return both / (1 + both)


@dataclass
class SpanTagger:
    weights: np.ndarray
    bias: float
    stay: np.ndarray
    verdict: np.ndarray  # weights of document_evidence

    def token_probabilities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(words per text, toxic probability per word)."""
        counts, words, index = split_words(texts)
        if not len(index):
            return counts, np.zeros(0)
        known = self.weights[word_features(words)].sum(axis=1) + self.bias
        return counts, marginals(known[index], first_tokens(counts), self.stay)


def document_evidence(counts: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Per text: surest toxic word (log odds), expected toxic words (log), length (log), 1."""
    highest, expected = np.zeros(len(counts)), np.zeros(len(counts))
    filled = counts > 0
    if filled.any():
        at = (np.cumsum(counts) - counts)[filled]
        highest[filled] = np.maximum.reduceat(chance, at)
        expected[filled] = np.add.reduceat(np.where(chance > 0.3, chance, 0), at)
    highest = np.clip(highest, 1e-3, 1 - 1e-3)
    return np.column_stack([np.log(highest / (1 - highest)), np.log(expected + 0.1), np.log(counts + 10.0), np.ones(len(counts))])


def fit_logistic(evidence: np.ndarray, target: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Logistic regression by Newton steps."""
    weights = np.zeros(evidence.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(evidence @ weights, -30, 30)))
        bend = (evidence * (p * (1 - p))[:, None]).T @ evidence + ridge * np.eye(len(weights))
        weights += np.linalg.solve(bend, evidence.T @ (target - p) - ridge * weights)
    return weights


def first_tokens(counts: np.ndarray) -> np.ndarray:
    first = np.zeros(counts.sum(), bool)
    first[(np.cumsum(counts) - counts)[counts > 0]] = True
    return first


def token_labels(features: np.ndarray, index: np.ndarray, owner: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Label the tokens of toxic texts that have a feature nearly confined to toxic texts."""
    odds = np.full(len(features), -np.inf)
    pairs = np.unique(owner * len(features) + index)
    text, word = pairs // len(features), pairs % len(features)
    prior = np.log((toxic.sum() + 1) / ((~toxic).sum() + 1))
    for column in features.T:
        seen = np.unique(text << FEATURE_BITS | column[word])
        bad = toxic[seen >> FEATURE_BITS]
        feature = seen & (1 << FEATURE_BITS) - 1
        n_bad = np.bincount(feature[bad], minlength=1 << FEATURE_BITS)
        n_good = np.bincount(feature[~bad], minlength=1 << FEATURE_BITS)
        ratio = np.where(n_bad >= 4, np.log((n_bad + 0.1) / (n_good + 0.1)) - prior, -np.inf)
        odds = np.maximum(odds, ratio[column])
    return (odds > np.log(30))[index] & toxic[owner]


def _learn(features: np.ndarray, index: np.ndarray, counts: np.ndarray, flags: np.ndarray, steps: int) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights of the features, bias and transitions of a tagger for these texts."""
    owner = np.repeat(np.arange(len(counts)), counts)
    labels = token_labels(features, index, owner, flags)
    # Keep the toxic words' texts and clean texts; a toxic text in which no word could be
    # labelled would teach that its words are clean.
    told = ~flags | (np.bincount(owner[labels], minlength=len(flags)) > 0)
    keep = told[owner]
    index, labels, counts = index[keep], labels[keep].astype(float), np.where(told, counts, 0)
    first, bias, weights = first_tokens(counts), -4.0, np.zeros(1 << FEATURE_BITS)
    within = np.flatnonzero(~first)
    before = labels[within - 1].astype(int)
    seen = np.bincount(before * 2 + labels[within].astype(int), minlength=4).reshape(2, 2) + 1.0
    # Transition weights relative to how often the next tag occurs at all.
    stay = np.log(seen / seen.sum(axis=1, keepdims=True)) - np.log(seen.sum(axis=0) / seen.sum())
    # AdaGrad ascent of the likelihood; features are summed by distinct word first.
    past, bias_past = np.full(len(weights), 1e-8), 1e-8
    flat = features.ravel()
    for _ in range(steps):
        known = weights[features].sum(axis=1) + bias
        miss = labels - marginals(known[index], first, stay)
        by_word = np.bincount(index, weights=miss, minlength=len(features))
        slope = np.bincount(flat, weights=np.repeat(by_word, features.shape[1]), minlength=len(weights)) - 0.01 * weights
        past += slope ** 2
        weights += 0.5 * slope / np.sqrt(past)
        bias_past += by_word.sum() ** 2
        bias += 0.2 * by_word.sum() / np.sqrt(bias_past)
    return weights, bias, stay


def train_tagger(labelled: DataFrame, text: str = "text", toxic: str = "toxic", per_class: int = 2000, steps: int = 30) -> SpanTagger:
    """Fit on at most ``per_class`` toxic and as many clean texts, all distinct, drawn by a hash of the text.

    The verdict on whole texts is fitted on texts that the tagger has not learned from: each half
    of the sample is tagged by what the other half teaches.  Rows without text or
    label are ignored; without toxic examples nothing is ever tagged.
    """
    rows = labelled.select(F.col(text).alias("text"), (F.col(toxic) == 1).alias("toxic")).dropna()
    rows = distinct_texts(rows, "toxic", per_class)
    got = [r for flag in (True, False)
           for r in rows.filter(F.col("toxic") == flag).orderBy("hash", "text").limit(per_class).collect()]
    flags = np.array([r["toxic"] for r in got], bool)
    if not flags.any():
        return SpanTagger(np.zeros(1 << FEATURE_BITS), -30.0, np.zeros((2, 2)), np.array([0.0, 0.0, 0.0, -30.0]))
    counts, words, index = split_words(pa.array([r["text"] for r in got]))
    features = word_features(words)

    def of(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return index[np.repeat(texts, counts)], counts[texts]

    evidence = None
    halves = np.arange(len(got)) % 2 == 0
    for half in (halves, ~halves) if flags[halves].any() and flags[~halves].any() else ():
        weights, bias, stay = _learn(features, *of(~half), flags[~half], steps)
        own, lengths = of(half)
        part = document_evidence(lengths, marginals((weights[features].sum(axis=1) + bias)[own], first_tokens(lengths), stay))
        evidence = np.zeros((len(got), part.shape[1])) if evidence is None else evidence
        evidence[half] = part
    weights, bias, stay = _learn(features, index, counts, flags, steps)
    if evidence is None:  # a single toxic text
        evidence = document_evidence(counts, marginals((weights[features].sum(axis=1) + bias)[index], first_tokens(counts), stay))
    return SpanTagger(weights, bias, stay, fit_logistic(evidence, flags.astype(float)))


def tag_toxic(docs: DataFrame, tagger: SpanTagger, text: str = "text", cut: float = 0.5,
              keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic_spans``, the start:end offsets of toxic words.

    The score weighs the surest toxic word, the expected number of toxic words and
    the length of the text; a text that is null or has no word scores 0.  Offsets count code points, ends are exclusive.
    """
    def compute(texts: pa.Array) -> list:
        counts, chance = tagger.token_probabilities(texts)
        ends = np.cumsum(counts)
        score = 1 / (1 + np.exp(-np.clip(document_evidence(counts, chance) @ tagger.verdict, -30, 30)))
        score[counts == 0] = 0.0
        spans = [""] * len(texts)
        flagged = np.searchsorted(ends, np.flatnonzero(chance >= cut), side="right")
        for i in np.unique(flagged):
            own = chance[ends[i] - counts[i]:ends[i]]
            spans[i] = ",".join(f"{m.start()}:{m.end()}" for m, p in zip(WORD.finditer(texts[i].as_py()), own) if p >= cut)
        return [score, spans]

    return add_columns(docs, text, compute, [T.StructField("score", T.DoubleType()),
                                             T.StructField("toxic_spans", T.StringType())], keep)
