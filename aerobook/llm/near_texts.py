"""Similarity join of texts on the Jaccard similarity of their word shingles.

Candidates come from banded MinHash buckets. Their MinHash values are compared
piece by piece, and a pair is dropped as soon as the posterior probability that
it reaches the threshold falls below a tolerance. The pairs that remain are
verified exactly. Texts with equal shingle sets form one class, which takes part
once and counts with its number of documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import text_parts, texts_of
from .hashing import minhash, mix, word_shingles
from .similar import BLOBS, band_blobs, band_keys, bucket_links, compare_blocks, components, sketch
from .storage import Scratch, shuffle_partitions

WORDS, THRESHOLD = 5, 0.8
HASHES, BANDS, BAND_ROWS = 128, 25, 5
TOLERANCE = 1e-4


def agreement_limits(threshold: float, tolerance: float, words: int) -> list[int]:
    """Fewest agreeing bits after each 64-bit sketch word that keep a pair alive.

    One MinHash bit agrees with probability (1 + J) / 2. With J uniform in
    advance, the posterior after m of n agreements is summed over a grid, and a
    pair lives while P(J >= threshold) >= tolerance.
    """
    similarity = np.linspace(0, 1, 2001)
    agree = np.log((1 + similarity) / 2)
    differ = np.log(np.maximum((1 - similarity) / 2, 1e-300))
    limits = []
    for n in range(64, 64 * words + 1, 64):
        for m in range(n + 1):
            weight = m * agree + (n - m) * differ
            posterior = np.exp(weight - weight.max())
            if posterior[similarity >= threshold].sum() >= tolerance * posterior.sum():
                limits.append(m)
                break
    return limits


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    values, offsets = word_shingles(texts, WORDS)
    return [np.unique(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]


def text_signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, set_id, signature) of each text that has words; equal shingle sets have equal set ids."""

    def sign(batches):
        for part in text_parts(batches):
            sets = shingle_sets(texts_of(part))
            offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)
            values = np.concatenate(sets)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values, 77))))
            set_id = mix(sums[offsets[1:]] - sums[offsets[:-1]], 5).view(np.int64)
            signatures = minhash(values, offsets, HASHES)
            full = np.flatnonzero(np.diff(offsets))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(full)), pa.array(set_id[full]), pa.array([signatures[i].tobytes() for i in full], pa.binary())],
                ["doc_id", "set_id", "signature"],
            )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, set_id long, signature binary")


def signature_blobs(signatures: DataFrame, parts: int) -> DataFrame:
    def spread(batches):
        for batch in batches:
            if batch.num_rows:
                values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, HASHES)
                ids = batch.column("set_id").to_numpy(zero_copy_only=False)
                rows = band_blobs(ids, band_keys(values, BANDS, BAND_ROWS), sketch(values, HASHES // 64), parts)
                yield pa.RecordBatch.from_pylist(list(rows), pa.schema([("part", pa.int32()), ("keys", pa.binary()), ("ids", pa.binary()), ("sketches", pa.binary())]))

    return signatures.select("set_id", "signature").mapInArrow(spread, BLOBS)


def link_near_texts(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """(doc_id, class_id, n_links) for every row of ``docs`` (doc_id, text; other columns are ignored).

    Two documents are linked when the Jaccard similarity of their sets of five-word
    shingles is at least ``threshold``. ``class_id`` is the smallest doc_id that
    links lead to, the document's own included; ``n_links`` counts the documents
    linked directly. Words are split at white space, case counts. Null, empty and
    blank texts have no shingles and link with nothing. Rows that repeat a doc_id
    count as documents of their own and get one row each.
    """
    spark = docs.sparkSession
    scratch, parts = Scratch(spark, "near-texts"), shuffle_partitions(spark)
    signatures = scratch.store(text_signatures(docs), "signatures")
    stars = bucket_links(signature_blobs(signatures, parts), agreement_limits(threshold, tolerance, HASHES // 64))
    groups = components(stars, scratch, "candidates")

    sets = scratch.store(signatures.groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("weight")), "sets")
    members = groups.join(sets, F.col("node") == F.col("set_id")).drop("set_id")
    one_text = docs.select("doc_id", "text").join(members, F.col("doc_id") == F.col("first_id"), "inner").dropDuplicates(["node"])
    verified = scratch.store(compare_blocks(one_text.select("root", "node", "weight", "text"), lambda group: shingle_sets(group["text"].tolist()), threshold), "verified")

    linked = verified.groupBy("node").agg(F.sum("linked").alias("linked"))
    joined = components(verified.select("node", F.col("star").alias("root")), scratch, "classes")
    smallest = joined.join(sets, F.col("node") == F.col("set_id")).groupBy("root").agg(F.min("first_id").alias("class_first"))
    classes = (
        sets.join(linked, F.col("set_id") == linked["node"], "left").drop("node")
        .join(joined, F.col("set_id") == F.col("node"), "left").drop("node")
        .join(smallest, "root", "left")
        .select("set_id", F.coalesce("class_first", "first_id").alias("class_id"), (F.col("weight") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    )
    found = signatures.select("doc_id", "set_id").join(scratch.store(classes, "classes"), "set_id").select("doc_id", "class_id", "n_links")
    blank = docs.where("text is null or not text rlike '[^ \\\\t\\\\n\\\\r\\\\f\\\\x0B]'").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return found.unionByName(blank)


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each class of linked texts the one with the smallest doc_id."""
    classes = link_near_texts(docs)
    return docs.join(classes.where("doc_id <> class_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
