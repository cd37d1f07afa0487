"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents its predecessor kept. Its result is stored before
the next one starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerobook.llm.benchmark_leaks import without_benchmark_passages
from aerobook.llm.jobs import held_out, table
from aerobook.llm.near_lines import keep_documents_with_own_lines
from aerobook.llm.near_texts import keep_one_of_each_class
from aerobook.llm.packing import pack_documents
from aerobook.llm.storage import Scratch
from aerobook.llm.toxicity import without_toxic_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score as toxic go."""
    return without_toxic_documents(docs, table(spark, sf_dir, "labels"), ~held_out(5, 0))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of near-equal lines stays; documents left without a line go."""
    return keep_documents_with_own_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return keep_one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return without_benchmark_passages(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents are cut and packed into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-copy dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; the result has one row per packed piece."""
    scratch, docs = Scratch(spark, "corpus"), table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
