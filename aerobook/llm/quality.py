"""Text quality by a generalised additive model with pairwise interactions.

Every feature of a text has a lookup table of scores by value range, and so have
the strongest pairs of features. The tables are learned by boosting shallow
trees in turn, one feature after another. Scoring is finding each feature's
range and adding up the tables, for a whole batch at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import text_parts, texts_of
from .hashing import hash_ranges, join_texts, mix, running_sums, word_spans
from .toxicity import labelled_sample

BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE, SMOOTH = 150, 60, 0.15, 2.0
LABELLED_ROWS = 30_000
FEATURES = (
    "words", "characters_per_word", "words_per_line", "capitals", "digits", "sentence_marks", "other_signs",
    "bars", "beyond_ascii", "repeated_words", "words_like_the_one_before", "repeated_word_pairs", "repeated_lines", "long_words",
)


def _class(characters: str) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(characters.encode())] = 1
    return table


CAPITALS, DIGITS, MARKS, BARS = _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _class("0123456789"), _class(".,;:?'\"-()"), _class("|<>{}[]")
SIGNS = _class("!#$%&*+/=@\\^_`~")


def repeats(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Per owner, how many of its values also occur earlier in it."""
    distinct = np.unique(mix(values + mix(owner.astype(np.uint64), 3)), return_index=True)[1]
    return np.bincount(owner, minlength=n) - np.bincount(owner[distinct], minlength=n)


def text_features(texts: list[str]) -> np.ndarray:
    """One row per text with the numbers named in ``FEATURES``; all 0 for a text without words."""
    n = len(texts)
    data, offsets = join_texts(texts)
    size = np.maximum(np.diff(offsets) - 1, 1)
    share = lambda table: np.add.reduceat(table[data], offsets[:-1], dtype=np.int64) / size
    start, end = word_spans(data)
    sums = running_sums(data)
    word, owner = hash_ranges(sums, start, end), np.searchsorted(offsets, start, side="right") - 1
    words = np.bincount(owner, minlength=n)
    some = np.maximum(words, 1)
    follows = owner[1:] == owner[:-1]
    line_end = np.flatnonzero(data == 10)
    line_start = np.concatenate(([0], line_end[:-1] + 1))
    filled = line_end > line_start
    line, line_owner = hash_ranges(sums, line_start[filled], line_end[filled]), np.searchsorted(offsets, line_start[filled], side="right") - 1
    lines = np.maximum(np.bincount(line_owner, minlength=n), 1)
    out = np.stack([
        np.log1p(words), np.bincount(owner, end - start, minlength=n) / some, np.log1p(words / lines), share(CAPITALS), share(DIGITS),
        share(MARKS), share(SIGNS), share(BARS), np.add.reduceat(data > 127, offsets[:-1], dtype=np.int64) / size,
        repeats(word, owner, n) / some, np.bincount(owner[1:][follows & (word[1:] == word[:-1])], minlength=n) / some,
        repeats(mix(word[1:] * np.uint64(31) + word[:-1])[follows], owner[1:][follows], n) / some,
        repeats(line, line_owner, n) / lines, np.bincount(owner[end - start > 20], minlength=n) / some,
    ], axis=1)
    return np.where(words[:, None] > 0, out, 0)


def shallow_tree(slope: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """The step for every bin, constant on up to ``leaves`` ranges of bins chosen greedily."""
    slopes, weights = np.concatenate(([0], np.cumsum(slope))), np.concatenate(([0], np.cumsum(weight)))
    gain = lambda a, b: (slopes[b] - slopes[a]) ** 2 / (weights[b] - weights[a] + SMOOTH)
    edges = [0, len(slope)]
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(edges[:-1], edges[1:]):
            if b - a > 1:
                cut = np.arange(a + 1, b)
                gains = gain(a, cut) + gain(cut, b) - gain(a, b)
                best = max(best, (float(gains.max()), int(cut[gains.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        edges = sorted([*edges, best[1]])
    step = [-(slopes[b] - slopes[a]) / (weights[b] - weights[a] + SMOOTH) for a, b in zip(edges[:-1], edges[1:])]
    return np.repeat(step, np.diff(edges))


def corner_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The step for every cell of a grid, constant on the four parts left by the best cut of each side, and its gain."""
    grid = np.zeros((2, PAIR_BINS + 1, PAIR_BINS + 1))
    grid[:, 1:, 1:] = np.stack((slope, weight)).cumsum(axis=1).cumsum(axis=2)
    inner = grid[:, 1:-1, 1:-1]
    right, below, all_ = grid[:, 1:-1, -1:], grid[:, -1:, 1:-1], grid[:, -1:, -1:]
    parts = np.stack((inner, right - inner, below - inner, all_ - right - below + inner))
    gains = (parts[:, 0] ** 2 / (parts[:, 1] + SMOOTH)).sum(axis=0)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    values = -parts[:, 0, i, j] / (parts[:, 1, i, j] + SMOOTH)
    low, left = np.arange(PAIR_BINS)[:, None] <= i, np.arange(PAIR_BINS)[None, :] <= j
    return np.where(low, np.where(left, values[0], values[1]), np.where(left, values[2], values[3])), float(gains[i, j])


@dataclass
class AdditiveModel:
    edges: np.ndarray
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray
    bias: float

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, f, side="right") for e, f in zip(self.edges, features.T)], axis=1)

    def scores(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = self.bias + self.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[bins[:, a] * PAIR_BINS // BINS, bins[:, b] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def fit_additive_model(features: np.ndarray, label: np.ndarray) -> AdditiveModel:
    """Boost the feature tables in turn, then tables for the pairs that explain most of what is left."""
    n, width = features.shape
    share = (label.sum() + 0.5) / (n + 1)
    model = AdditiveModel(np.zeros((width, BINS - 1)), np.zeros((width, BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)), float(np.log(share / (1 - share))))
    if not n or label.min() == label.max():
        return model
    model.edges = np.quantile(features, np.arange(1, BINS) / BINS, axis=0).T.copy()
    bins, total = model.bins(features), np.full(n, model.bias)

    def slopes(cell: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cell, p - label, minlength=cells), np.bincount(cell, p * (1 - p), minlength=cells)

    for _ in range(ROUNDS):
        for k in range(width):
            step = RATE * shallow_tree(*slopes(bins[:, k], BINS))
            model.tables[k] += step
            total += step[bins[:, k]]
    coarse = bins * PAIR_BINS // BINS
    cell = lambda a, b: coarse[:, a] * PAIR_BINS + coarse[:, b]
    grid = lambda a, b: (x.reshape(PAIR_BINS, PAIR_BINS) for x in slopes(cell(a, b), PAIR_BINS**2))
    every = [(a, b) for a in range(width) for b in range(a + 1, width)]
    model.pairs = sorted(every, key=lambda p: -corner_tree(*grid(*p))[1])[:PAIRS]
    model.pair_tables = np.zeros((len(model.pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(PAIR_ROUNDS):
        for k, pair in enumerate(model.pairs):
            step = RATE * corner_tree(*grid(*pair))[0]
            model.pair_tables[k] += step
            total += step.ravel()[cell(*pair)]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, rows: int = LABELLED_ROWS) -> AdditiveModel:
    """Fit the model to at most ``rows`` labelled documents; ``labels`` has doc_id and quality (0 or 1).

    ``learn_from`` says which rows of ``labels`` may be used. Without examples of
    both kinds every text scores the same.
    """

    def measure(batches):
        for part in text_parts(batches):
            yield pa.RecordBatch.from_arrays([pa.array(text_features(texts_of(part)).tolist()), part.column("label")], ["features", "label"])

    sample = labelled_sample(docs, labels, "quality", F.lit(True) if learn_from is None else learn_from, rows)
    found = sample.mapInArrow(measure, "features array<double>, label int").toPandas()
    features = np.array(found["features"].tolist(), float).reshape(-1, len(FEATURES))
    return fit_additive_model(features, found["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """(doc_id, score) for every row; the higher the score (0 to 1), the likelier is good quality. Null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for part in text_parts(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(shared.value.scores(text_features(texts_of(part))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
