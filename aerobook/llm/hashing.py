"""Vectorised hashing of words and character shingles over batches of texts.

A batch is one array of bytes. Prefix sums of ``byte * BASE**position`` modulo
2**64 give the polynomial hash of any byte range with two lookups, so no Python
object is made per word. Equal ranges have equal hashes on every machine.
"""

from __future__ import annotations

from functools import cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit values (the SplitMix64 finaliser)."""
    x = values + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``hash_ranges`` takes the hash of any byte range of ``data``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, _bits(data))[: len(data)], out=sums[1:])
    return sums


def hash_ranges(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * _powers(INVERSE, _bits(sums[1:]))[start])


def _bits(data: np.ndarray) -> int:
    return max(16, int(len(data)).bit_length())


def join_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes with a line feed after each, and where each starts (n + 1 offsets)."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    offsets = np.zeros(len(encoded) + 1, dtype=np.int64)
    np.cumsum([len(e) + 1 for e in encoded], out=offsets[1:])
    return np.frombuffer(b"".join(e + b"\n" for e in encoded), dtype=np.uint8), offsets


def word_spans(data: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that do not separate words; ``data`` ends with a line feed."""
    edge = np.flatnonzero(np.diff(between[data], prepend=True))
    return edge[::2], edge[1::2]


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and n + 1 offsets into them."""
    data, offsets = join_texts(texts)
    start, end = word_spans(data)
    return hash_ranges(running_sums(data), start, end), np.searchsorted(start, offsets)


def word_shingles(texts: list[str], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words of each text, and n + 1 offsets.

    A text of fewer words has one shingle, all its words; a text without words has none.
    """
    words, offsets = word_hashes(texts)
    n = np.diff(offsets)
    padded = np.concatenate((words, np.zeros(width, np.uint64)))
    value = np.zeros(len(words), np.uint64)
    for k in range(width):
        value = mix(value * np.uint64(31) + padded[k : k + len(words)], k + 1)
    for i in np.flatnonzero((n > 0) & (n < width)):
        value[offsets[i]] = mix(words[offsets[i] : offsets[i + 1]] * _powers(BASE, 16)[1 : n[i] + 1]).sum()
    at = np.arange(len(words)) - np.repeat(offsets[:-1], n)
    kept = at < np.repeat(np.maximum(n - width + 1, np.minimum(n, 1)), n)
    return value[kept], np.concatenate(([0], np.cumsum(np.maximum(n - width + 1, np.minimum(n, 1)))))


def character_shingles(texts: list[str], width: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` code points of each text, and n + 1 offsets.

    A shorter text has one shingle, padded with zeros; an empty text has none.
    """
    codes = np.frombuffer("".join(t + "\0" * width for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    value = np.zeros(max(0, len(codes) - width), np.uint64)
    for k in range(width):
        value = value * np.uint64(BASE) + codes[k : k + len(value)]
    n = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    starts = np.cumsum(sizes + width) - sizes - width
    offsets = np.concatenate(([0], np.cumsum(n)))
    return mix(value[np.repeat(starts - offsets[:-1], n) + np.arange(offsets[-1])]), offsets


def minhash(values: np.ndarray, offsets: np.ndarray, n_hashes: int) -> np.ndarray:
    """MinHash signatures (rows x n_hashes, uint32) by one hash and ``n_hashes`` bins.

    Each value falls into one bin by its low bits and competes there with its
    high bits. An empty bin takes the value of another bin, tried in an order
    that depends on the bin alone, which keeps the chance of agreement at the
    Jaccard similarity. Rows without values hold the maximum.
    """
    rows, top = len(offsets) - 1, np.uint32(0xFFFFFFFF)
    out = np.full(rows * n_hashes, top, dtype=np.uint32)
    bins = (values & np.uint64(0xFFFFFFF)) % np.uint64(n_hashes)
    at = np.repeat(np.arange(rows) * n_hashes, np.diff(offsets)) + bins.astype(np.int64)
    np.minimum.at(out, at, np.minimum((values >> np.uint64(32)).astype(np.uint32), top - np.uint32(1)))
    out = out.reshape(rows, n_hashes)
    own, todo = out.copy(), np.flatnonzero((out == top).any(axis=1) & (np.diff(offsets) > 0))
    for attempt in range(1, 1 << 30):
        if not len(todo):
            return out
        other = (mix(np.arange(n_hashes, dtype=np.uint64), attempt) % np.uint64(n_hashes)).astype(np.int64)
        part = out[todo]
        taken = own[todo][:, other]
        salted = np.where(taken == top, top, taken ^ np.uint32(attempt & 0xFF))
        out[todo] = np.where(part == top, salted, part)
        todo = todo[(out[todo] == top).any(axis=1)]
    return out
