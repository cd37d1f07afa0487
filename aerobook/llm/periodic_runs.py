"""Find stretches of a text that repeat one group of words over and over.

A run is a stretch of at least ``LEAST`` words and four periods that no
neighbouring word extends. For periods from B up to 2B, with B a power of two, it
holds a whole block of B words, counted off from the start of the sequence, which
occurs again one period later. The squared differences between a block and every
place of the window after it come from one convolution, computed in whole numbers
modulo a prime: equal words give exactly zero. Each zero is a distance from which
the stretch is then extended, comparing words, to both sides.

The texts of a batch form one sequence with a word of its own between any two, so
no run reaches from one text into another.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .batches import text_parts

LEAST, PERIODS = 6, 4
#: The prime 119 * 2**23 + 1 has roots of unity for all lengths up to 2**23, and 3 generates them.
PRIME, GENERATOR = 998244353, 3
LONGEST_BLOCK = 1 << 22
#: Numbers that are transformed at once.
AT_ONCE = 1 << 20
RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


@cache
def _twiddles(half: int, inverse: bool) -> np.ndarray:
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root, powers = pow(root, -1, PRIME) if inverse else root, np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % np.uint64(PRIME)])
    return powers


def _to_frequencies(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in an order that ``_from_frequencies`` undoes."""
    prime, half = np.uint64(PRIME), rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(low + high) % prime, (low + prime - high) * _twiddles(half, False) % prime], axis=2).reshape(len(rows), -1)
        half //= 2
    return rows


def _from_frequencies(rows: np.ndarray) -> np.ndarray:
    prime, half, size = np.uint64(PRIME), 1, rows.shape[1]
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * _twiddles(half, True) % prime
        rows = np.stack([(low + high) % prime, (low + prime - high) % prime], axis=2).reshape(len(rows), -1)
        half *= 2
    return rows * np.uint64(pow(size, -1, PRIME)) % prime


def _recurrences(words: np.ndarray, starts: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks occur again ``block`` to ``2 * block - 1`` words later: their starts and the distances, in this order."""
    found, rows = [], max(1, AT_ONCE // (2 * block))
    for first in range(0, len(starts), rows):
        own = starts[first : first + rows]
        windows = words[own[:, None] + block + np.arange(2 * block)]
        blocks = np.zeros_like(windows)
        blocks[:, -np.arange(block)] = words[own[:, None] + np.arange(block)]
        products = _from_frequencies(_to_frequencies(blocks) * _to_frequencies(windows) % np.uint64(PRIME))[:, :block]
        squares = np.cumsum(windows * windows % np.uint64(PRIME), axis=1)
        within = squares[:, block - 1 : -1].copy()
        within[:, 1:] -= squares[:, : block - 1]
        differences = within + (blocks * blocks % np.uint64(PRIME)).sum(axis=1, keepdims=True) + np.uint64(2) * (np.uint64(PRIME) - products)
        row, place = np.nonzero(differences % np.uint64(PRIME) == 0)
        found.append((own[row], place + block))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (starts, starts)


def _agreeing(words: np.ndarray, start: int, distance: int) -> tuple[int, int]:
    """The widest range around ``start`` whose words equal those ``distance`` later."""
    first, last, step = start, start, 32
    while first:
        size = min(step, first)
        unlike = np.flatnonzero(words[first - size : first] != words[first - size + distance : first + distance])
        if len(unlike):
            first += int(unlike[-1]) + 1 - size
            break
        first, step = first - size, step * 2
    step = 32
    while (size := min(step, len(words) - distance - last)) > 0:
        unlike = np.flatnonzero(words[last : last + size] != words[last + distance : last + distance + size])
        if len(unlike):
            last += int(unlike[0])
            break
        last, step = last + size, step * 2
    return first, last


def periodic_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of every run in a sequence of word numbers below 2**30, by period's power of two.

    ``longest`` bounds the length of a run.
    """
    size, runs, block = len(words), [], 1
    order = np.argsort(words, kind="stable")
    again = np.full(size, size, dtype=np.int64)
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]
    while PERIODS * block <= longest and block <= LONGEST_BLOCK:
        # Every word of a block inside a run recurs within one period; ``again`` holds the farthest recurrence per block.
        starts = np.flatnonzero(again < 2 * block) * block
        if len(starts):
            padded = np.concatenate([words, np.full(3 * block, size + 1)]).astype(np.uint64)
            starts, distances = _recurrences(padded, starts, block)
            open_ = np.ones(len(starts), dtype=bool)

            def close(first: int, end: int, period: int) -> None:
                """Take away all recurrences that a stretch explains."""
                near = slice(np.searchsorted(starts, first), np.searchsorted(starts, end))
                open_[near] &= (starts[near] + block + distances[near] > end) | (distances[near] % period != 0)

            for run in runs:
                close(*run)
            for i in np.flatnonzero(open_):
                if open_[i]:
                    start, period = int(starts[i]), int(distances[i])
                    first, last = _agreeing(words, start, period)
                    if last - start >= block:
                        close(first, last + period, period)
                        if last + period - first >= max(LEAST, PERIODS * period):
                            runs.append((first, last + period, period))
        again = again[: len(again) // 2 * 2].reshape(-1, 2).max(axis=1)
        block *= 2
    return runs


def _search(texts: list[bytes]) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """Each text's runs as (start, length, period), by start and period, and the text without the repetitions."""
    split = [t.split() for t in texts]
    ends = np.cumsum([len(words) + 1 for words in split])
    numbers = np.empty(int(ends[-1]), dtype=np.int64)
    inside = np.ones(len(numbers), dtype=bool)
    inside[ends - 1] = False
    coded = pa.array([w for words in split for w in words], pa.binary()).dictionary_encode()
    numbers[inside] = coded.indices.to_numpy()
    numbers[~inside] = len(coded.dictionary) + np.arange(len(split))
    runs: list[list] = [[] for _ in split]
    for start, end, period in sorted(periodic_runs(numbers, max(map(len, split)))):
        of = int(np.searchsorted(ends, start, side="right"))
        runs[of].append((start - int(ends[of]) + len(split[of]) + 1, end - start, period))
    collapsed = []
    for words, own in zip(split, runs):
        if own:
            own.sort(key=lambda run: (run[0], run[2]))
            keep = np.ones(len(words), dtype=bool)
            for start, length, period in own:
                keep[start + period : start + length] = False
            words = [words[i] for i in np.flatnonzero(keep)]
        collapsed.append(b" ".join(words))
    return runs, collapsed


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with the ``runs`` of their texts, whose ``text`` keeps each run's first period only.

    Words are separated by ASCII white space. ``runs`` lists start (word number
    from 0), length and smallest period in words, ordered by start and period; a
    word that any run repeats is dropped, and one space stands between those
    left. Null counts as empty: no runs and an empty text. A column ``runs`` of
    ``docs`` is replaced. Periods reach up to 2**23 - 1 words.
    """
    names = docs.drop("text", "runs").columns

    def search(batches):
        for part in text_parts(batches):
            runs, texts = _search([t or b"" for t in part.column("text").cast(pa.binary()).to_pylist()])
            flat = np.array([r for own in runs for r in own], dtype=np.int64).reshape(-1, 3)
            listed = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()),
                pa.StructArray.from_arrays([pa.array(c) for c in flat.T], ["start", "length", "period"]),
            )
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(texts, pa.binary()).cast(pa.string()), listed], [*names, "text", "runs"])

    schema = T.StructType([*docs.select(*names).schema, T.StructField("text", T.StringType()), T.StructField("runs", RUNS)])
    return docs.select(*names, "text").mapInArrow(search, schema)
