"""Groups of similar sets: banded MinHash buckets, pruned pairs, distributed union-find.

The work is split three ways. ``band_blobs`` packs the band keys of a batch into
one row per target partition, so that Spark shuffles few large rows. In each
partition ``bucket_links`` sorts the keys and compares the sketches of the sets
that share one. It reports which sets belong together as stars (set, smallest
set), never as all pairs. ``components`` joins the stars of all partitions.
``compare_blocks`` then measures exact similarities within each group, block by
block, so a group of any size is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import mix
from .storage import Scratch, shuffle_partitions

BLOBS = "part int, keys binary, ids binary, sketches binary"
LINKS = "node long, root long"
BLOCK_ROWS, UNITS_ROWS, SMALL_UNIT = 512, 256, 8
UNIT = ["root", "low", "high"]


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per set and band of ``rows`` MinHash values."""
    values = signatures[:, : bands * rows].astype(np.uint64).reshape(-1, bands, rows)
    key = np.zeros(values.shape[:2], np.uint64) + np.arange(bands, dtype=np.uint64)
    for k in range(rows):
        key = mix(key * np.uint64(31) + values[:, :, k])
    return key


def sketch(signatures: np.ndarray, words: int) -> np.ndarray:
    """The lowest bit of each of the first 64 x ``words`` MinHash values, as 64-bit words."""
    bits = (signatures[:, : 64 * words] & 1).astype(np.uint8)
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)


def band_blobs(ids: np.ndarray, keys: np.ndarray, sketches: np.ndarray, parts: int) -> Iterator[dict]:
    """Rows of ``BLOBS``: the entries (key, id, sketch) of a batch by target partition."""
    ids, first = np.unique(ids, return_index=True)
    flat = keys[first].ravel()
    owner = np.repeat(np.arange(len(ids)), keys.shape[1])
    target = ((flat >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(target, kind="stable")
    cuts = np.searchsorted(target[order], np.arange(parts + 1))
    words = sketches[first]
    for part in np.flatnonzero(np.diff(cuts)):
        own = order[cuts[part] : cuts[part + 1]]
        rows = owner[own]
        yield {"part": int(part), "keys": flat[own].tobytes(), "ids": ids[rows].tobytes(), "sketches": words[rows].tobytes()}


def find(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    root = parent[at]
    while not np.array_equal(up := parent[root], root):
        root = up
    return root


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of each pair; every root is the smallest index of its tree."""
    while len(a):
        a, b = find(parent, a), find(parent, b)
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def similar_stars(keys: np.ndarray, ids: np.ndarray, sketches: np.ndarray, limits: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """(id, smallest id) of the sets that agree with others of their bucket.

    Sketches are compared word by word; a pair is dropped after word w when
    fewer than ``limits[w]`` bits agree so far.
    """
    order = np.lexsort((ids, keys))
    keys, ids, sketches = keys[order], ids[order], sketches[order]
    if len(keys):
        new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])))
        keys, ids, sketches = keys[new], ids[new], sketches[new]
        same = keys[1:] == keys[:-1]
        shared = np.concatenate((same, [False])) | np.concatenate(([False], same))
        keys, ids, sketches = keys[shared], ids[shared], sketches[shared]
    names, node = np.unique(ids, return_inverse=True)
    parent = np.arange(len(names))
    left = np.arange(len(keys))
    for step in range(1, len(keys) + 1):
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        if not len(left):
            break
        pairs = left[find(parent, node[left]) != find(parent, node[left + step])]
        agree = np.zeros(len(pairs), np.int64)
        for word, limit in enumerate(limits):
            agree += 64 - np.bitwise_count(sketches[pairs, word] ^ sketches[pairs + step, word]).astype(np.int64)
            pairs, agree = pairs[agree >= limit], agree[agree >= limit]
        unite(parent, node[pairs], node[pairs + step])
    root = find(parent, np.arange(len(names)))
    linked = root != np.arange(len(names))
    return names[linked], names[root[linked]]


def bucket_links(blobs: DataFrame, limits: list[int]) -> DataFrame:
    """Stars (node, root) of the similar sets in the buckets of each partition."""

    def links(batches):
        read = [(b.column(n).to_pylist()) for b in batches for n in ("keys", "ids", "sketches")]
        if not read:
            return
        keys, ids, words = (np.frombuffer(b"".join(x for part in read[k::3] for x in part), t) for k, t in enumerate((np.uint64, np.int64, np.uint64)))
        node, root = similar_stars(keys, ids, words.reshape(len(keys), -1), limits)
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(root)], ["node", "root"])

    parts = shuffle_partitions(blobs.sparkSession)
    return blobs.repartition(parts, "part").drop("part").mapInArrow(links, LINKS)


def components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(node, root) for every linked node: the smallest node of its connected component.

    Each round hooks every node to its smallest neighbour, follows the hooks one
    step and replaces the ends of all links by where they lead, until no link
    joins two different nodes. Components at least halve in every round.
    """
    spark, kept = links.sparkSession, []
    edges = scratch.store(links.select(F.col("node").alias("a"), F.col("root").alias("b")).where("a <> b"), f"{name}-edges-0")
    while not edges.isEmpty():
        n = len(kept)
        both = edges.union(edges.select("b", "a"))
        hook = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("up"))
        hook = scratch.store(hook, f"{name}-hook-{n}")
        above = hook.select(F.col("node").alias("up"), F.col("up").alias("top"))
        hook = scratch.store(hook.join(above, "up").select("node", F.col("top").alias("up")), f"{name}-up-{n}")
        for side in ("a", "b"):
            edges = edges.join(hook.select(F.col("node").alias(side), "up"), side).drop(side).withColumnRenamed("up", side)
        edges = scratch.store(edges.where("a <> b").select(F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")).distinct(), f"{name}-edges-{n + 1}")
        scratch.drop(f"{name}-edges-{n}", f"{name}-hook-{n}")
        kept.append(hook)
    if not kept:
        return spark.createDataFrame([], LINKS)
    out = kept[-1]
    for earlier in reversed(kept[:-1]):
        later = out.select(F.col("node").alias("up"), F.col("up").alias("top"))
        out = earlier.join(later, "up", "left").select("node", F.coalesce("top", "up").alias("up"))
    return out.select("node", F.col("up").alias("root"))


def blocks(members: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Copy the rows of each ``root`` so that any two of them meet under one (root, low, high).

    A group of up to ``block_rows`` rows is one block. A larger one is cut into
    blocks, and each pair of blocks is a task's unit of work.
    """
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("n_blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")
    return (
        members.join(sizes, "root")
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("n_blocks", "other")
    )


def for_whole_units(rows: DataFrame, function: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``function`` to frames of whole (root, low, high) units: a large unit alone, small ones together."""

    def run(frames):
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat((rest, frame), ignore_index=True)
            start = before = 0
            for end in unit_ends(frame)[:-1]:
                large = end - before > SMALL_UNIT
                if large and before > start:
                    yield function(frame.iloc[start:before])
                    start = before
                if large or end - start >= UNITS_ROWS:
                    yield function(frame.iloc[start:end])
                    start = end
                before = end
            rest = frame.iloc[start:]
        if rest is not None and len(rest):
            last = unit_ends(rest)[-2:-1]
            for a, b in zip([0, *last], [*last, len(rest)]):
                yield function(rest.iloc[a:b])

    return rows.repartition(shuffle_partitions(rows.sparkSession), *UNIT).sortWithinPartitions(*UNIT).mapInPandas(run, schema)


def unit_ends(frame: pd.DataFrame) -> np.ndarray:
    key = frame[UNIT].to_numpy()
    return np.append(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1, len(key))


def for_each_unit(rows: DataFrame, function: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``function`` to the rows of every (root, low, high), many units to a task."""

    def one_by_one(frame: pd.DataFrame) -> pd.DataFrame:
        ends = unit_ends(frame)
        return pd.concat([function(frame.iloc[a:b]) for a, b in zip([0, *ends[:-1]], ends)], ignore_index=True)

    return for_whole_units(rows, one_by_one, schema)


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of arrays of distinct values, as a matrix."""
    n = len(sets)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    value = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    order = np.argsort(value, kind="stable")
    value, row = value[order], row[order]
    new = np.concatenate(([True], value[1:] != value[:-1])) if len(value) else np.empty(0, bool)
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1 if len(value) else new
    row, column = row[common], column[common]
    if len(column):
        column = np.cumsum(np.concatenate(([False], column[1:] != column[:-1])))
    out = np.diag([float(len(s)) for s in sets])
    found = np.zeros((n, n), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, (start, start + width)))
        dense = np.zeros((n, width), np.float32)
        dense[row[part], column[part] - start] = 1
        found += dense @ dense.T
    np.fill_diagonal(found, 0)
    return out + found


def pairs_in_common(sets: list[np.ndarray], unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, later row, size of their intersection) for the rows of one unit that share a value."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    value = mix(np.concatenate(sets) + mix(unit[row].astype(np.uint64), 9)) if len(sets) else np.empty(0, np.uint64)
    order = np.argsort(value, kind="stable")
    value, row, left, pairs = value[order], row[order], np.arange(len(row)), [np.empty(0, np.int64)]
    for step in range(1, len(row)):
        left = left[left + step < len(row)]
        left = left[value[left] == value[left + step]]
        if not len(left):
            break
        pairs.append(row[left] * len(sets) + row[left + step])
    pair, shared = np.unique(np.concatenate(pairs), return_counts=True)
    return pair // max(1, len(sets)), pair % max(1, len(sets)), shared


def compare_blocks(members: DataFrame, sets_of: Callable[[pd.DataFrame], list[np.ndarray]], threshold: float) -> DataFrame:
    """Exact links within each group: per node (and block) the weight linked to it, and a star root.

    ``members`` has root, node, weight and what ``sets_of`` needs to give each
    row's distinct values. Rows come back as (node, linked, star): ``linked``
    adds the weights of other nodes at or above ``threshold``; ``star`` is the
    smallest node reachable by links inside the block pair.
    """

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values([*UNIT, "node"], ignore_index=True)
        ends = unit_ends(frame)
        unit = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        sets = sets_of(frame)
        if len(ends) == 1:
            shared = intersections(sets)
            a, b = np.nonzero(np.triu(shared, 1))
            common = shared[a, b]
        else:
            a, b, common = pairs_in_common(sets, unit)
        size = np.array([len(s) for s in sets])
        close = common >= threshold * (size[a] + size[b] - common) - 1e-9
        block = frame["block"].to_numpy()
        close &= (block[a] != block[b]) | (frame["low"] == frame["high"]).to_numpy()[a]
        a, b = a[close], b[close]
        node, weight, parent = frame["node"].to_numpy(), frame["weight"].to_numpy(), np.arange(len(frame))
        unite(parent, a, b)
        linked = np.bincount(a, weight[b], minlength=len(node)) + np.bincount(b, weight[a], minlength=len(node))
        return pd.DataFrame({"node": node, "linked": linked.astype(np.int64), "star": node[find(parent, np.arange(len(node)))]})

    return for_whole_units(blocks(members), compare, "node long, linked long, star long")
