"""Jobs over a folder of stored tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .benchmark_leaks import find_benchmark_passages
from .licences import find_licences
from .near_lines import drop_repeated_lines
from .near_texts import link_near_texts
from .near_vectors import link_near_vectors
from .packing import pack_documents
from .personal_data import find_personal_data
from .quality import learn_quality, score_quality
from .subword_pieces import decode_texts, default_model, encode_texts
from .toxicity import learn_toxicity, score_toxicity

GOOD_QUALITY, TOXIC = 0.7, 0.5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that models never learn from, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def near_text_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return link_near_texts(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every document, as counts and spans."""
    return find_personal_data(table(spark, folder, "documents"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from three quarters of the labels."""
    docs, aside = table(spark, folder, "documents"), held_out(4, 2)
    scored = score_quality(docs, learn_quality(docs, table(spark, folder, "labels"), ~aside))
    return scored.select("doc_id", aside.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack_documents(table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that nearly repeat others."""
    return drop_repeated_lines(table(spark, folder, "documents")).select("doc_id", "text", "n_lines", "n_dropped")


def near_vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links and component."""
    return link_near_vectors(table(spark, folder, "embeddings"))


def licences_held(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a known licence, with the licence."""
    return find_licences(table(spark, folder, "documents"))


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learned from four fifths of the labels."""
    docs, aside = table(spark, folder, "documents"), held_out(5, 0)
    scored = score_toxicity(docs, learn_toxicity(docs, table(spark, folder, "labels"), ~aside))
    return scored.select("doc_id", aside.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids and what they decode to, as digests."""
    model = default_model()
    decoded = decode_texts(encode_texts(table(spark, folder, "documents").select("doc_id", "text"), model), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
