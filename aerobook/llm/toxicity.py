"""Toxicity scores that see through disguised spelling.

Disguised words (leetspeak, spaced letters, stretched letters) are treated as a
noisy channel: each written character stands for one of several letters, and the
likeliest reading under a character language model of the whole corpus replaces
the word. The restored text is then scored by terms learned from labelled
documents, words and word beginnings that are commoner in toxic ones, weighted by
a sparse logistic model.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import text_parts, texts_of
from .hashing import hash_ranges, join_texts, running_sums, word_spans

# What else a character may stand for in disguised writing.
READINGS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
ALPHABET = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿœ"
SIZE = 64
CODES = np.zeros(0x10000, np.int32)
CODES[[ord(c) for c in ALPHABET]] = np.arange(1, len(ALPHABET) + 1)
LETTER = {c: i + 1 for i, c in enumerate(ALPHABET)}
SIGNS = "0-9@$!|+(€£"
LETTERS, GAP = r"[^\W\d_]", r"[ .\-_*]"
DISGUISED = re.compile(
    # s p a c e d, also with signs, but with two letters at least
    rf"(?<!\S)(?=(?:[{SIGNS}]{GAP})*+{LETTERS}[{SIGNS}]*{GAP}(?:[{SIGNS}]{GAP})*+{LETTERS})(?:{LETTERS}|[{SIGNS}])[{SIGNS}]*(?:{GAP}(?:{LETTERS}|[{SIGNS}])){{3,}}(?!\w)"
    rf"|(?<![\w{SIGNS}])[^\W\d_{SIGNS}]*[{SIGNS}]+{LETTERS}[\w{SIGNS}]*"  # l33t
    rf"|(?<![\w{SIGNS}]){LETTERS}+[{SIGNS}]*[0-9@$€£](?!\w)"  # signs at the end only; a last ! or ( is punctuation
    r"|\b\w*([^\W\d_])\1\1\w*"  # stretchhhed
)
REMEMBERED = 32

BETWEEN = np.ones(256, bool)
BETWEEN[list(b"abcdefghijklmnopqrstuvwxyz0123456789")] = False
BETWEEN[128:] = False
BEGINNINGS = range(4, 11)
BUCKETS = 1 << 20
LABELLED_ROWS = 30_000


def letter_triples(docs: DataFrame) -> np.ndarray:
    """Counts of letter triples, word ends included, over all texts: the corpus side of the language model."""

    def count(batches):
        total = np.zeros(SIZE**3, np.int64)
        for part in text_parts(batches):
            codes = np.frombuffer(" ".join(texts_of(part)).lower().encode("utf-32-le", "surrogatepass"), np.uint32)
            letter = CODES[np.minimum(codes, 0xFFFF)]
            total += np.bincount((letter[:-2] * SIZE + letter[1:-1]) * SIZE + letter[2:], minlength=SIZE**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["triple", "n"])

    out = np.zeros(SIZE**3)
    for row in docs.select("text").mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).toLocalIterator():
        out[row.triple] = row.n
    return out


@dataclass
class Restorer:
    """Reads disguised words as the corpus would most likely spell them."""

    triples: np.ndarray
    known: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        counts = self.triples.reshape(SIZE * SIZE, SIZE)
        pairs = counts.reshape(SIZE, SIZE, SIZE).sum(axis=0)
        wide = (pairs + 0.1) / (pairs.sum(axis=1, keepdims=True) + 0.1 * SIZE)
        near = (counts + 5 * np.tile(wide, (SIZE, 1))) / (counts.sum(axis=1, keepdims=True) + 5)
        self.cost = -np.log(near).reshape(SIZE, SIZE, SIZE)

    def restore(self, text: str) -> str:
        return DISGUISED.sub(lambda m: self.read(m.group()), text.lower())

    def read(self, word: str) -> str:
        word = re.sub(r"(.)\1{3,}", r"\1\1\1", word)
        if len(word) > REMEMBERED:
            return self.decode(word)
        if word not in self.known:
            if len(self.known) >= 1 << 16:
                self.known.clear()
            self.known[word] = self.decode(word)
        return self.known[word]

    def decode(self, word: str) -> str:
        """Viterbi search over what each character may mean; states are the last two letters.

        A letter equal to the one before may also be a stretch of it, and signs
        between letters may mean nothing. Letters of other alphabets stand for themselves.
        """
        stretched = re.search(r"(.)\1\1", word) is not None
        # Each reading is a chain (last letter, chain before it), so that long words take no longer a letter.
        paths = {(0, 0): (0.0, None)}
        for c in word:
            options = [(r, 0.5) for r in READINGS.get(c, "")] + ([(c, 0.0)] if c.isalpha() else [])
            ahead: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, read) in paths.items():
                steps = [((b, LETTER.get(r, 0)), cost + extra + self.cost[a, b, LETTER.get(r, 0)], (r, read)) for r, extra in options]
                if not options or (stretched and read and any(r == read[0] for r, _ in options)):
                    steps.append(((a, b), cost + 0.1, read))
                for state, total, chain in steps:
                    if state not in ahead or total < ahead[state][0]:
                        ahead[state] = (total, chain)
            paths = ahead
        _, read = min(paths.items(), key=lambda path: path[1][0] + self.cost[*path[0], 0])[1]
        letters = []
        while read:
            letters.append(read[0])
            read = read[1]
        return "".join(reversed(letters)) or word


def term_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed terms of all texts, words and their beginnings, with the text each belongs to."""
    data, offsets = join_texts(texts)
    start, end = word_spans(data, BETWEEN)
    sums, owner = running_sums(data), np.searchsorted(offsets, start, side="right") - 1
    terms, owners = [hash_ranges(sums, start, end) + np.uint64(1)], [owner]
    for n in BEGINNINGS:
        long = end - start >= n
        start, end, owner = start[long], end[long], owner[long]
        terms.append(hash_ranges(sums, start, start + n))
        owners.append(owner)
    return (np.concatenate(terms) >> np.uint64(44)).astype(np.int64), np.concatenate(owners)


def document_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each term once per text: (text, term bucket)."""
    bucket, owner = term_buckets(texts)
    pairs = np.unique(owner * BUCKETS + bucket)
    return pairs // BUCKETS, pairs % BUCKETS


@dataclass
class ToxicityModel:
    restorer: Restorer
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic."""
        bucket, owner = term_buckets([self.restorer.restore(t) for t in texts])
        weighted = np.flatnonzero(self.weights[bucket])
        pairs = np.unique(owner[weighted] * BUCKETS + bucket[weighted])
        evidence = np.bincount(pairs // BUCKETS, self.weights[pairs % BUCKETS], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(evidence + self.bias, -50, 50)))


def fit_weights(text: np.ndarray, term: np.ndarray, toxic: np.ndarray, rounds: int = 300, penalty: float = 0.3) -> tuple[np.ndarray, float]:
    """Non-negative weights of a logistic model with an L1 penalty, by adaptive gradient steps, and its bias."""
    names, column = np.unique(term, return_inverse=True)
    weight, squares = np.zeros(len(names)), np.full(len(names), 1e-6)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    bias, bias_squares = float(np.log(share / (1 - share))), 1e-6
    for _ in range(rounds):
        evidence = np.bincount(text, weight[column], minlength=len(toxic)) + bias
        error = 1 / (1 + np.exp(-np.clip(evidence, -50, 50))) - toxic
        slope = np.bincount(column, error[text], minlength=len(names))
        squares += slope**2
        weight = np.maximum(weight - 0.5 / np.sqrt(squares) * (slope + penalty), 0)
        bias_squares += error.sum() ** 2
        bias -= 0.5 * error.sum() / np.sqrt(bias_squares)
    out = np.zeros(BUCKETS, np.float32)
    out[names] = weight
    return out, float(bias)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column, rows: int) -> DataFrame:
    """(text, label) of up to ``rows`` labelled documents, chosen by a hash of the id; small enough to broadcast."""
    chosen = labels.where(learn_from & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "label").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Learn the language model from all ``docs`` and the terms from at most ``rows`` labelled ones.

    ``labels`` has doc_id and toxic (0 or 1); ``learn_from`` says which of its
    rows may be used. Terms of at least three toxic documents that make up a third
    of all documents with the term are weighted. Without toxic examples every
    text scores the same, low value.
    """
    restorer = Restorer(letter_triples(docs))
    spark = docs.sparkSession

    def count(batches):
        counts = np.zeros((2, BUCKETS), np.int64)
        for part in text_parts(batches):
            text, term = document_terms([restorer.restore(t) for t in texts_of(part)])
            label = np.array(part.column("label").to_pylist(), np.int64)[text]
            for kind in (0, 1):
                counts[kind] += np.bincount(term[label == kind], minlength=BUCKETS)
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[1, seen]), pa.array(counts.sum(axis=0)[seen])], ["term", "toxic", "n"])

    sample = labelled_sample(docs, labels, "toxic", F.lit(True) if learn_from is None else learn_from, rows)
    counts = sample.mapInArrow(count, "term long, toxic long, n long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    telling = np.zeros(BUCKETS, bool)
    telling[[row.term for row in counts.where("toxic >= 3 and toxic >= 0.3 * n").select("term").toLocalIterator()]] = True
    shared = spark.sparkContext.broadcast(telling)

    def keep_telling(batches):
        for part in text_parts(batches):
            text, term = document_terms([restorer.restore(t) for t in texts_of(part)])
            kept = shared.value[term]
            cuts = np.searchsorted(text[kept], np.arange(1, part.num_rows))
            yield pa.RecordBatch.from_arrays([pa.array([t.tobytes() for t in np.split(term[kept], cuts)], pa.binary()), part.column("label")], ["terms", "label"])

    # The sample is bounded, and so is what it sends to the driver.
    found = sample.mapInArrow(keep_telling, "terms binary, label int").collect()
    terms = [np.frombuffer(row.terms, np.int64) for row in found]
    text = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    weights, bias = fit_weights(text, np.concatenate(terms or [np.empty(0, np.int64)]), np.array([row.label for row in found], float))
    return ToxicityModel(restorer, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row; null counts as an empty text, which scores the model's lowest value."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for part in text_parts(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(shared.value.scores(texts_of(part)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def without_toxic_documents(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``."""
    toxic = score_toxicity(docs, learn_toxicity(docs, labels, learn_from)).where(F.col("score") >= limit)
    return docs.join(toxic.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
