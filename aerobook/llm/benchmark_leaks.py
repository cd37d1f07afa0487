"""Find benchmark items inside documents, also when they were slightly edited.

An item may differ from the passage by a tenth of its characters. Cut into
pieces of eight (items under 32 characters: of five), an item then keeps some
pieces intact, and these anchor item-sized windows in the text. Each edit also
spoils at most as many of the item's overlapping runs as a piece has characters,
which rules out most windows. The other windows and the
items are embedded by random walks that turn edit distance into Hamming distance; repeated samples of positions
serve as hash keys, as many as the target recall needs. Windows that share a key
with their item are verified by exact edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .batches import text_parts, texts_of
from .hashing import mix

PIECE, SHORT_PIECE, SHORT, EDIT_RATE = 8, 5, 32, 0.1
WALKS, SAMPLED, AGREEMENT, RECALL = 8, 4, 0.5, 0.99
WINDOWS_AT_ONCE = 4096
BLOCK_CHARACTERS = 4_000_000


def plain(text: str) -> str:
    return " ".join(text.lower().split())


def codes_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def runs_of(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` code points from each position on."""
    value, width = codes.astype(np.uint64), 1
    while width < length:
        step = min(width, length - width)
        value = value[:-step] * np.uint64(pow(0x9E3779B97F4A7C15, step, 1 << 64)) + value[step:]
        width += step
    return value


def edit_distance_within(item: str, text: str) -> int:
    """Smallest edit distance between ``item`` and any part of ``text`` (bit-parallel dynamic programming)."""
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    up, down, score = full, 0, len(item)
    best = score
    for c in text:
        match = where.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        score += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1, fall << 1
        up, down = (fall | ~(diagonal | rise)) & full, rise & diagonal & full
        best = min(best, score)
    return best


class Items:
    """Benchmark items in plain form, of at least ``piece`` characters, with their pieces and sampled keys."""

    def __init__(self, ids: list[int], texts: list[str], piece: int):
        self.ids, self.texts, self.piece = ids, texts, piece
        self.length = np.array([len(t) for t in self.texts], np.int64)
        pieces = self.length // piece
        self.edits = (self.length * EDIT_RATE).astype(np.int64)
        self.needed = pieces - self.edits
        self.runs = [np.unique(runs_of(codes_of(t), piece)) for t in self.texts]
        values, owner, offset = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for k, text in enumerate(self.texts):
            at = np.arange(pieces[k]) * piece
            values.append(runs_of(codes_of(text), piece)[at])
            owner.append(np.full(len(at), k))
            offset.append(at)
        order = np.argsort(np.concatenate(values), kind="stable")
        self.pieces, self.owner, self.offset = (np.concatenate(x)[order] for x in (values, owner, offset))
        self.seen = np.zeros(1 << 20, bool)
        self.seen[mix(self.pieces) >> np.uint64(44)] = True
        repeats = math.ceil(math.log(1 - RECALL) / math.log(1 - AGREEMENT**SAMPLED))
        self.samples = np.random.default_rng(8).random((WALKS, math.ceil(repeats / WALKS), SAMPLED))
        self.keys = self.sampled_keys(self.texts, np.arange(len(self.texts)))

    def windows(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(item, start) of each window in which enough pieces of the item lie in place; starts can be off by the edits."""
        value = runs_of(codes, self.piece)
        at = np.flatnonzero(self.seen[mix(value) >> np.uint64(44)])
        low, high = np.searchsorted(self.pieces, value[at]), np.searchsorted(self.pieces, value[at], side="right")
        n = high - low
        entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        item, start = self.owner[entry], np.repeat(at, n) - self.offset[entry]
        width = self.edits[item] + 1
        cell = item * (1 << 40) + (start + (1 << 20)) // width
        cells, which, count = np.unique(cell, return_inverse=True, return_counts=True)
        after = np.append(np.where(np.diff(cells) == 1, count[1:], 0), 0) if len(cells) else count
        before = np.insert(np.where(np.diff(cells) == 1, count[:-1], 0), 0, 0) if len(cells) else count
        enough = (count + np.maximum(after, before))[which] >= self.needed[item]
        found = np.unique(np.stack((item[enough], start[enough])), axis=1)
        likely = [self.runs_left(value, k, at) for k, at in found.T.tolist()]
        return found[0][likely], found[1][likely]

    def runs_left(self, value: np.ndarray, item: int, start: int) -> bool:
        """Whether as many of the item's distinct runs lie around the window as the allowed edits must leave."""
        own, edits = self.runs[item], int(self.edits[item])
        around = value[max(0, start - edits) : max(0, start + int(self.length[item]) + edits)]
        at = np.minimum(np.searchsorted(own, around), len(own) - 1)
        return len(np.unique(at[own[at] == around])) >= len(own) - self.piece * edits

    def sampled_keys(self, texts: list[str], item: np.ndarray) -> np.ndarray:
        """Keys (texts x repeats) from sampled positions of the random-walk embeddings.

        A walk reads a character, writes it, and moves on by one or stays, as a
        random bit for that step and character says. Texts that differ by a few
        edits fall into step again after each of them.
        """
        n, longest = len(texts), max(map(len, texts), default=0)
        if not n:
            return np.empty((0, self.samples.shape[0] * self.samples.shape[1]), np.uint64)
        table = np.zeros((n, longest + 1), np.uint32)
        for k, text in enumerate(texts):
            table[k, : len(text)] = codes_of(text)
        at = np.zeros((n, WALKS), np.int64)
        rows = np.arange(n)[:, None]
        written = np.zeros((3 * longest, n, WALKS), np.uint32)
        walk = np.arange(WALKS, dtype=np.uint64) << np.uint64(32)
        for step in range(3 * longest):
            written[step] = table[rows, at]
            at = np.minimum(at + (mix(written[step] + walk, step) & np.uint64(1)).astype(np.int64), longest)
        position = (self.samples[None] * (3 * self.length[item])[:, None, None, None]).astype(np.int64)
        taken = written[np.minimum(position, 3 * longest - 1), np.arange(n)[:, None, None, None], np.arange(WALKS)[None, :, None, None]]
        key = np.zeros(taken.shape[:3], np.uint64)
        for k in range(SAMPLED):
            key = mix(key * np.uint64(31) + taken[..., k])
        return key.reshape(n, -1)

    def verify(self, found: list[tuple]) -> Iterator[tuple[int, int, int]]:
        """(doc_id, item_id, distance) of the windows (doc_id, item, window, surroundings) that hold their item."""
        if not found:
            return
        item = np.array([f[1] for f in found])
        shared = (self.sampled_keys([f[2] for f in found], item) == self.keys[item]).any(axis=1)
        best: dict[tuple[int, int], int] = {}
        for k in np.flatnonzero(shared):
            doc, own, _, around = found[k]
            if best.get((doc, own), 1 << 30) > 0:
                best[doc, own] = min(best.get((doc, own), 1 << 30), edit_distance_within(self.texts[own], around))
        yield from ((doc, self.ids[own], d) for (doc, own), d in best.items() if d <= self.edits[own])


def by_piece(ids: list[int], texts: list[str]) -> list[Items]:
    """The items of a block, short ones apart from the others."""
    known = [(i, t) for i, t in zip(ids, map(plain, texts)) if len(t) >= PIECE]
    short, others = [k for k in known if len(k[1]) < SHORT], [k for k in known if len(k[1]) >= SHORT]
    return [Items([i for i, _ in kept], [t for _, t in kept], piece) for kept, piece in ((short, SHORT_PIECE), (others, PIECE)) if kept]


def item_blocks(benchmark: DataFrame) -> Iterator[list[Items]]:
    """The benchmark in blocks of limited text volume, each small enough to send to every task."""
    ids, texts, size = [], [], 0
    for row in benchmark.where("text is not null and item_id is not null").select("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
        if size >= BLOCK_CHARACTERS:
            yield by_piece(ids, texts)
            ids, texts, size = [], [], 0
    yield by_piece(ids, texts)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, distance) for every benchmark item found in a document.

    Letter case and the kind and amount of white space do not matter. An item
    counts as found when some part of the text is within a tenth of the item's
    length in edits. Items under eight characters and null items match nothing;
    null and empty texts hold nothing. A benchmark of any size is searched block
    by block.
    """
    out = None
    for items in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def search(batches, shared=shared):
            waiting = [[] for _ in shared.value]
            schema = ["doc_id", "item_id", "distance"]

            def settled():
                rows = [row for own, found in zip(shared.value, waiting) for row in own.verify(found)]
                return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], []))], schema)

            for part in text_parts(batches):
                ids = part.column("doc_id").to_pylist()
                texts = [plain(t) for t in texts_of(part)]
                starts = np.cumsum([0] + [len(t) + PIECE for t in texts])
                joined = ("\0" * PIECE).join(texts) + "\0" * PIECE
                codes = codes_of(joined)
                for own, found in zip(shared.value, waiting):
                    for item, start in zip(*(x.tolist() for x in own.windows(codes))):
                        n, slack = len(own.texts[item]), int(own.edits[item])
                        middle = min(max(start + n // 2, 0), len(joined) - 1)
                        doc = int(np.searchsorted(starts, middle, side="right")) - 1
                        text, at = texts[doc], start - int(starts[doc])
                        found.append((ids[doc], item, text[max(0, at) : max(0, at) + n], text[max(0, at - 2 * slack) : max(0, at + n + 2 * slack)]))
                if sum(map(len, waiting)) >= WINDOWS_AT_ONCE:
                    yield settled()
                    waiting = [[] for _ in shared.value]
            yield settled()

        found = docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, distance long")
        out = found if out is None else out.union(found)
    return out.groupBy("doc_id", "item_id").min("distance").withColumnRenamed("min(distance)", "distance")


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found."""
    return docs.join(find_benchmark_passages(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
