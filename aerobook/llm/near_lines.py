"""Remove lines that nearly repeat other lines of the corpus, keeping one of each group.

Lines are compared by their sets of character shingles: MinHash signatures with
high-recall banding find candidates, exact Jaccard similarity confirms them, and
distributed union-find forms the groups. Equal lines are counted before that, so
a line that a million documents share takes part once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import text_parts, texts_of
from .hashing import character_shingles, minhash
from .near_texts import agreement_limits
from .similar import BLOBS, band_blobs, band_keys, bucket_links, compare_blocks, components, sketch
from .storage import Scratch, bloom_filtered_joins, shuffle_partitions

CHARACTERS, THRESHOLD = 8, 0.8
HASHES, BANDS, BAND_ROWS = 64, 8, 3
SCAN = f"doc_id long, line_ids array<long>, {BLOBS}"
SCAN_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("line_ids", pa.list_(pa.int64())), ("part", pa.int32()), ("keys", pa.binary()), ("ids", pa.binary()), ("sketches", pa.binary())]
)


def plain_line(line: str) -> str:
    """The form in which lines are compared: lower case, one space between words."""
    return " ".join(line.lower().split())


def line_id(line: str) -> int:
    """Identity of a plain line; 0 for a blank one."""
    return (xxhash.xxh3_64_intdigest(line.encode("utf-8", "surrogatepass")) | 1) - (1 << 63) if line else 0


def line_sets(lines: list[str]) -> list[np.ndarray]:
    values, offsets = character_shingles(lines, CHARACTERS)
    return [np.unique(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]


def scan_lines(docs: DataFrame, parts: int) -> DataFrame:
    """Per document its line ids, and per batch the band entries of its lines."""

    def scan(batches):
        for part in text_parts(batches):
            ids = []
            distinct: dict[int, str] = {}
            for text in texts_of(part):
                plain = [plain_line(line) for line in text.split("\n")]
                own = [line_id(line) for line in plain]
                distinct.update(zip(own, plain))
                ids.append(own)
            distinct.pop(0, None)
            blank = [None] * part.num_rows
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.list_(pa.int64())), *(pa.array(blank, f.type) for f in list(SCAN_ARROW)[2:])], schema=SCAN_ARROW)
            if distinct:
                signatures = minhash(*character_shingles(list(distinct.values()), CHARACTERS), HASHES)
                rows = band_blobs(np.array(list(distinct), np.int64), band_keys(signatures, BANDS, BAND_ROWS), sketch(signatures, 1), parts)
                yield pa.RecordBatch.from_pylist(list(rows), SCAN_ARROW)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, SCAN)


def repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, drop): the positions, from 0, of the lines of each document that repeat an earlier line.

    Two lines belong together when the Jaccard similarity of their sets of
    eight-character shingles is at least ``threshold``, directly or through
    others. The first line of each group, by doc_id and position, stays.
    """
    spark = docs.sparkSession
    scratch, parts = Scratch(spark, "near-lines"), shuffle_partitions(spark)
    scan = scan_lines(docs, parts).withColumn("banded", F.col("part").isNotNull())
    banded, by_text = scratch.store_apart(scan, "scan", "banded")
    stars = scratch.store(bucket_links(banded.select("part", "keys", "ids", "sketches"), agreement_limits(threshold, 1e-4, 1)), "stars")
    scratch.drop("scan/banded=true")
    candidates = components(stars, scratch, "candidates")
    lines = by_text.select("doc_id", F.posexplode("line_ids").alias("pos", "line_id")).where("line_id <> 0")
    firsts = scratch.store(lines.groupBy("line_id").agg(F.min(F.struct("doc_id", "pos")).alias("first"), F.count("*").alias("n")), "firsts")

    wanted = candidates.join(firsts, F.col("node") == F.col("line_id")).select("root", "node", "first.doc_id", "first.pos")
    by_document = scratch.store(wanted.groupBy("doc_id").agg(F.collect_list(F.struct("root", "node", "pos")).alias("wanted")), "wanted")
    members = (
        docs.select("doc_id", "text").join(by_document.where("size(wanted) > 0"), "doc_id")
        .select(F.split("text", "\n", -1).alias("lines"), F.explode("wanted").alias("w"))
        .select("w.root", "w.node", F.lit(1).alias("weight"), F.get("lines", F.col("w.pos")).alias("line"))
        .where("line is not null")
        .dropDuplicates(["node"])
    )
    with bloom_filtered_joins(spark):
        members = scratch.store(members, "members")
    verified = compare_blocks(members, lambda group: line_sets([plain_line(x) for x in group["line"]]), threshold)
    groups = components(verified.select("node", F.col("star").alias("root")), scratch, "groups")

    grouped = groups.join(firsts, F.col("node") == F.col("line_id")).select("line_id", "root", "first")
    keepers = grouped.groupBy("root").agg(F.min("first").alias("keep"))
    rules = (
        firsts.where("n > 1").select("line_id", "first")
        .join(grouped.join(keepers, "root").select("line_id", "keep"), "line_id", "full")
        .select("line_id", F.coalesce("keep", "first").alias("keep"))
    )
    out = lines.join(scratch.store(rules, "rules"), "line_id").where("struct(doc_id, pos) <> keep").groupBy("doc_id").agg(F.collect_set("pos").alias("drop"))
    return scratch.store(out, "drops")


def _without_repeats(docs: DataFrame, threshold: float) -> DataFrame:
    """``docs`` without repeated lines, and ``repeated lines``: the positions of those dropped, null if none was."""
    drops = repeated_lines(docs, threshold).withColumnRenamed("drop", "repeated lines")
    kept = F.expr("array_join(filter(split(text, '\\n', -1), (line, i) -> not array_contains(`repeated lines`, i)), '\\n')")
    joined = docs.withColumn("lines before", F.size(F.split("text", "\n", -1))).join(drops.hint("merge"), "doc_id", "left")
    return joined.withColumn("text", F.when(F.col("repeated lines").isNull(), F.col("text")).otherwise(kept))


def drop_repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without repeated lines, with ``n_lines`` and ``n_dropped`` added, which replace columns of these names.

    Blank lines stay. A null or empty text stays as it is. Rows that share a
    doc_id count as one document. Other columns pass through unchanged.
    """
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    dropped = F.coalesce(F.size("repeated lines"), F.lit(0))
    return _without_repeats(docs, threshold).select(*others, F.col("lines before").alias("n_lines"), dropped.alias("n_dropped"))


def keep_documents_with_own_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines; a document of which nothing but blank lines is left goes."""
    cleaned = _without_repeats(docs, THRESHOLD).where("`repeated lines` is null or trim(BOTH ' \\t\\r\\n' FROM text) <> ''")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)
