"""Pack tokenised documents into training sequences with little padding.

Documents are cut into full sequences; their remainders are packed by minimum
bin slack. For the counts of all remaining lengths, a subset-sum over bitsets
finds the multiset of lengths that fills a window best, and the window is
repeated as often as the counts allow. The plan therefore has at most a few
thousand kinds of windows however large the corpus is. Pieces find their places
by their rank among the pieces of equal length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import text_parts, texts_of
from .storage import Scratch

SEQUENCE, END = 2048, 1
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Texts with a special token, or with white space so long that the fast encoder fails on it.
UNUSUAL = re.compile(r"<\|endoftext\|>|\s{2000}")


@cache
def encoder(folder: str):
    """A function from a text to its ids under ``byte_bpe_50k.json``; most texts are encoded from its rank file, which is faster."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    return lambda text: exact.encode(text, add_special_tokens=False).ids if UNUSUAL.search(text) else fast.encode_ordinary(text)


def fullest_window(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """The lengths, with how many of each, whose sum comes closest to ``capacity``, the largest length included.

    ``counts[length]`` pieces of each length are left. Bit s of a bitset says
    that sum s can be reached; the bitsets before each step lead back to the counts.
    """
    lengths = np.flatnonzero(counts)[::-1].tolist()
    first = lengths[0]
    room = capacity - first
    limit, reach, steps = (1 << room + 1) - 1, 1, []
    for length in lengths:
        left, some = min(int(counts[length]) - (length == first), room // length), 1
        while left > 0:
            some = min(some, left)
            steps.append((reach, length, some))
            reach |= reach << length * some & limit
            left, some = left - some, some * 2
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, {first: 1}
    for before, length, some in reversed(steps):
        if not before >> total & 1:
            total -= length * some
            used[length] = used.get(length, 0) + some
    return used


def window_plan(counts: np.ndarray, capacity: int = SEQUENCE) -> pd.DataFrame:
    """Where the pieces of each length go: (length, from_rank, to_rank, per_window, first_window, offset).

    Pieces of one length are ranked from 0. Those from ``from_rank`` up to
    ``to_rank`` fill windows from ``first_window`` on, ``per_window`` in each,
    side by side from ``offset``.
    """
    counts, window, placed, rows = counts.copy(), 0, np.zeros(len(counts), np.int64), []
    while counts.any():
        used = fullest_window(counts, capacity)
        repeats = min(int(counts[length]) // n for length, n in used.items())
        offset = 0
        for length, n in used.items():
            rows.append((length, int(placed[length]), int(placed[length]) + n * repeats, n, window, offset))
            placed[length] += n * repeats
            counts[length] -= n * repeats
            offset += n * length
        window += repeats
    return pd.DataFrame(rows, columns=["length", "from_rank", "to_rank", "per_window", "first_window", "offset"], dtype="int64")


PIECES = "task int, doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_documents(docs: DataFrame, tokenizer_dir: str, keep_ids: bool = False) -> DataFrame:
    """One row per piece of each document: full sequences, then the remainder, with ``task`` numbering the Spark task."""

    def cut(batches):
        from pyspark import TaskContext

        task, encode = TaskContext.get().partitionId(), encoder(tokenizer_dir)
        for part in text_parts(batches):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), texts_of(part)):
                ids = np.array([*encode(text), END], dtype="<u4")
                for start in range(0, len(ids), SEQUENCE):
                    piece = ids[start : start + SEQUENCE]
                    data = piece.tobytes()
                    rows.append((task, doc_id, start, len(piece), zlib.crc32(data), len(ids), *([data] if keep_ids else [])))
            types = [pa.int32(), *[pa.int64()] * 5, *([pa.binary()] if keep_ids else [])]
            names = ["task", "doc_id", "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if keep_ids else [])]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES + (", ids binary" if keep_ids else ""))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    A document's ids end with id 1, so a null or empty text is that id alone.
    ``start`` counts the document's ids before the piece and ``offset`` the ids
    before it in its sequence of at most 2048. ``ids_crc32`` is the checksum of
    the ids as little-endian 32-bit integers; ``keep_ids`` adds these as binary.
    Rows with equal doc_id are packed as documents of their own. ``tokenizer_dir``
    holds the vocabulary on every machine and defaults to TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "packing")
    pieces = scratch.store(cut_documents(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], keep_ids), "pieces")
    # At most tasks x 2048 rows: how many pieces of each length every task has cut.
    cells = scratch.store(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "cells")
    counts = np.zeros(SEQUENCE + 1, np.int64)
    for row in cells.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    plan = window_plan(counts).sort_values(["length", "from_rank"], ignore_index=True)
    keys = (plan["length"].to_numpy() << 48) + plan["from_rank"].to_numpy()

    def place(frames):
        for piece in frames:
            rule = plan.iloc[np.searchsorted(keys, (piece["length"].to_numpy() << 48) + piece["rank"].to_numpy(), side="right") - 1].reset_index(drop=True)
            at = piece["rank"].to_numpy() - rule["from_rank"].to_numpy()
            piece["sequence_id"] = (rule["first_window"] + at // rule["per_window"]).to_numpy()
            piece["offset"] = (rule["offset"] + at % rule["per_window"] * rule["length"]).to_numpy()
            yield piece[columns]

    # Rows that tie in this order are equal, so a task that runs again places them alike.
    ranked = (
        pieces.withColumn("in_task", F.expr("row_number() OVER (PARTITION BY length, task ORDER BY doc_id, start, ids_crc32) - 1"))
        .join(cells.selectExpr("length", "task", "sum(n) OVER (PARTITION BY length ORDER BY task) - n AS before"), ["length", "task"])
        .withColumn("rank", F.col("before") + F.col("in_task"))
        .select(*pieces.drop("task").columns, "rank")
    )
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *(["ids"] if keep_ids else [])]
    return ranked.mapInPandas(place, ", ".join(f"{c} {'binary' if c == 'ids' else 'long'}" for c in columns))
