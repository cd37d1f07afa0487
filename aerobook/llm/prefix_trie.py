"""The prefix trie of conversations: which of them begin with the same turns.

A node is a distinct sequence of first turns. Nodes are found from the deepest
level up: those that survive from the level below lose their last turn, meet the
conversations that end at this level, and whatever is now equal becomes one node.
Each regrouping adds up what is below a node, so one pass gives all figures.

Sequences shared by many conversations are short, so each of the first levels is a
grouping of its own, which Spark combines before it shuffles. What lies deeper
falls into many small subtrees; one task peels a subtree whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import Scratch

#: Levels that are regrouped one by one, at least.
SHALLOW = 8
#: A subtree with more turns than this is not left to one task; more levels are regrouped instead.
SUBTREE_TURNS = 1 << 20
#: Conversations whose ids are alike but for so many last bits are listed together.
LISTED_BITS = 12

CLASS = "path array<binary>, tokens array<int>, conv_id long, n_convs long, ends string"
NODE = "depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string, path array<binary>, tokens array<int>"


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: a digest and the length in code points of each of its turns, in order."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    said = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.length(text).alias("tokens")).alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.select("conv_id", F.lit(None).cast(said.schema["said"].dataType).alias("said")))
    return said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")).select("conv_id", F.col("said.digest").alias("path"), F.col("said.tokens").alias("tokens"))


def _classes(paths: DataFrame) -> DataFrame:
    """One row per distinct conversation: its smallest id, how many are equal, and the digest of all their ids in order.

    The ids of one class can be a large part of all. They are listed in blocks,
    and the blocks run through the digest one after another.
    """
    blocks = paths.groupBy("path", "tokens", F.shiftright("conv_id", LISTED_BITS).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n")
    )
    key = F.md5(F.array_join(F.transform("path", F.hex), "").cast("binary"))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("path", pa.list_(pa.binary())), ("tokens", pa.list_(pa.int32())), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends", pa.string())])
        last, row, ids = None, None, None
        for batch in batches:
            done = []
            for i, (key, listed, conv_id, n) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("key", "ids", "conv_id", "n")))):
                if key == last:
                    ids.update(b"," + listed.encode())
                    row["n_convs"] += n
                    continue
                if row:
                    done.append(row | {"ends": ids.hexdigest()})
                last, ids = key, hashlib.sha256(listed.encode())
                row = {"path": batch.column("path")[i].as_py(), "tokens": batch.column("tokens")[i].as_py(), "conv_id": conv_id, "n_convs": n}
            yield pa.RecordBatch.from_pylist(done, kinds)
        if row:
            yield pa.RecordBatch.from_pylist([row | {"ends": ids.hexdigest()}], kinds)

    return blocks.withColumn("key", key).repartition("key").sortWithinPartitions("key", "block").mapInArrow(digest, CLASS)


def _peel(top: int):
    """A function that finds all nodes deeper than ``top`` of a subtree, given its distinct conversations."""

    def peel(rows: pd.DataFrame) -> pd.DataFrame:
        numbers: dict[tuple, int] = {}
        nodes: list[dict] = []
        ending: dict[int, list] = {}
        for row in rows.to_dict("records"):
            way, at = [], -1
            for digest in row["path"]:
                at = numbers.setdefault((at, digest), len(numbers))
                way.append(at)
            ending.setdefault(len(way), []).append(row | {"way": way, "n_children": 0, "n_leaves": 0, "saved_tokens": 0})
        level: dict[int, dict] = {}
        for depth in range(max(ending), top, -1):
            for row in ending.get(depth, []):
                merge(level, row["way"][depth - 1], row, row["ends"], 0)
            above: dict[int, dict] = {}
            for node in level.values():
                node |= {"depth": depth, "n_leaves": node["n_leaves"] or 1}
                node["saved_tokens"] += (node["n_convs"] - 1) * int(node["tokens"][depth - 1])
                nodes.append(node)
                if depth > top + 1:
                    node["parent"] = merge(above, node["way"][depth - 2], node, None, 1)
            level = above
        for node in nodes:
            head = node["depth"] == top + 1
            node["parent_conv_id"] = None if head else node["parent"]["conv_id"]
            node |= {c: node[c][: top + 1] if head else None for c in ("path", "tokens")}
        return pd.DataFrame(nodes, columns=[c.split()[0] for c in NODE.split(", ")]).astype({"parent_conv_id": "Int64"})

    def merge(level: dict[int, dict], at: int, row: dict, ends: str | None, children: int) -> dict:
        node = level.setdefault(at, {c: row[c] for c in ("way", "path", "tokens", "conv_id")} | {"n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0, "ends": None})
        node["conv_id"] = min(node["conv_id"], row["conv_id"])
        node["n_children"] += children
        node["ends"] = node["ends"] or ends
        for c in ("n_convs", "n_leaves", "saved_tokens"):
            node[c] += row[c]
        return node

    return peel


def _first(n: int, column: str = "path") -> Column:
    return F.slice(column, 1, n).alias(column)


def _regroup(below: DataFrame | None, ended: DataFrame, depth: int) -> DataFrame:
    """The nodes of a level: those below it without their last turn, and the conversations that end here."""
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("string").alias("ends")
    rows = ended.select("path", "tokens", "conv_id", "n_convs", zero.alias("n_children"), zero.alias("n_leaves"), zero.alias("saved_tokens"), "ends")
    if below is not None:
        rows = rows.unionByName(below.select(_first(depth), _first(depth, "tokens"), "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens", none))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = rows.groupBy("path", "tokens").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends").alias("ends"))
    own = (F.col("n_convs") - 1) * F.element_at("tokens", -1) if depth else F.lit(0)
    return nodes.select(
        F.lit(depth).alias("depth"), "conv_id", F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children",
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), (F.col("saved_tokens") + own).alias("saved_tokens"), "ends", "path", "tokens",
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``turns`` (conv_id, turn, role, text).

    A conversation's turns are ordered by ``turn``, null first, and equal numbers
    by content; null roles and texts count as empty. Repeated rows are turns of
    their own. ``conversations`` may name further conv_ids: those without a turn
    belong to the root alone. Without any conversation there is no node.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that start with
    the node's turns, ``depth`` the number of turns, ``parent_conv_id`` the
    parent's conv_id (root: null). ``n_leaves`` counts the nodes without children
    in the subtree, the node included. ``saved_tokens`` is what a store that keeps
    each shared turn once would save in the subtree, in code points.
    ``ends_sha256`` is the digest of the ids, ascending and joined by commas, of
    the conversations that end at the node.

    The digests of one conversation's turns (16 bytes a turn) are held by one task.
    """
    scratch = Scratch(turns.sparkSession, "trie")
    classes = scratch.store(_classes(_paths(turns, conversations)).withColumn("depth", F.size("path")), "classes")
    deepest = classes.agg(F.max("depth")).first()[0] or 0
    top = SHALLOW
    while deepest > top and classes.where(F.col("depth") > top).groupBy(_first(top + 1)).agg(F.sum("depth").alias("n")).agg(F.max("n")).first()[0] > SUBTREE_TURNS:
        top *= 2
    levels, deep = [], None
    if deepest > top:
        subtrees = classes.where(F.col("depth") > top).drop("depth").groupBy(_first(top + 1).alias("head"))
        deep = scratch.store(subtrees.applyInPandas(_peel(top), NODE), "deep")
        levels.append(deep.where(F.col("depth") == top + 1))
    for depth in range(min(top, deepest), -1, -1):
        ended = classes.where(F.col("depth") == depth)
        levels.append(scratch.store(_regroup(levels[-1] if levels else None, ended, depth), f"depth-{depth}"))
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.unionByName(level)
    parents = nodes.where("n_children > 0").select(F.col("path").alias("above"), F.col("conv_id").alias("above_conv_id"))
    above = F.when(F.col("depth") > 0, F.slice("path", F.lit(1), F.col("depth") - 1))
    nodes = nodes.join(parents, above == F.col("above"), "left").withColumn("parent_conv_id", F.col("above_conv_id"))
    if deep is not None:
        nodes = nodes.select(*deep.columns).unionByName(deep.where(F.col("depth") > top + 1))
    ends = F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    return nodes.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ends)
