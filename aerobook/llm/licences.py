"""Recognise licence texts by the digest of their canonical form.

Case, punctuation, white space, copyright lines and equivalent spellings do not
matter. Whole documents, their paragraphs and their lines are each reduced to a
canonical digest and looked up among the digests of known licences. A licence of
several paragraphs counts when all of them are present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .licence_texts import INCLUDES, LICENCE_TEXTS

# Spellings that licences use for the same word: British or hyphenated, and the common one.
EQUIVALENT = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "sub license": "sublicense", "non infringement": "noninfringement", "non commercial": "noncommercial",
    "acknowledgement": "acknowledgment", "merchantibility": "merchantability", "favour": "favor", "http": "https", "copyright holder": "copyright owner",
    "per cent": "percent", "whilst": "while", "organisation": "organization", "version": "v",
}
# Some licences name their holder once more in this clause; who it is doesn't matter.
HOLDER_CLAUSE, ANY_HOLDER = r" neither the names? of .*? nor ", " neither the name of the holder nor "
COPYRIGHT_LINE = r"(?mi)^[\s#*/;-]*(copyright\b|\(c\)|©)[^\n]*([0-9]{4}|<year>)[^\n]*$"


def plain_words(text: Column) -> Column:
    """Lower-case words without punctuation and copyright lines; line ends stay."""
    low = F.lower(text)
    marked = F.contains(low, F.lit("copyright")) | F.contains(low, F.lit("(c)")) | F.contains(low, F.lit("©"))
    return F.regexp_replace(F.when(marked, F.regexp_replace(low, COPYRIGHT_LINE, "")).otherwise(low), r"[^\p{L}\p{N}\n]+", " ")


def units_of(words: Column) -> Column:
    """The lines, the paragraphs and the whole of a text of plain words."""
    return F.array_distinct(F.concat(F.split(words, "\n"), F.split(words, "\n ?\n"), F.array(words)))


def one_spelling(words: Column) -> Column:
    """The words of a unit in one line, each in its common spelling."""
    spaced = F.concat(F.lit(" "), F.trim(F.regexp_replace(words, r"\s+", " ")), F.lit(" "))
    for spelling, common in EQUIVALENT.items():
        spaced = F.replace(spaced, F.lit(f" {spelling} "), F.lit(f" {common} "))
    return F.trim(F.when(F.contains(spaced, F.lit(" neither the name")), F.regexp_replace(spaced, HOLDER_CLAUSE, ANY_HOLDER)).otherwise(spaced))


def known_digests(spark: SparkSession, texts: dict[str, list[str]]) -> DataFrame:
    """(digest, licence, variant, parts): one row per paragraph of each known text."""
    rows = [(name, k, text) for name, variants in texts.items() for k, text in enumerate(variants)]
    known = spark.createDataFrame(rows, "licence string, variant int, text string")
    split = known.select("licence", "variant", F.explode(F.split(plain_words(F.col("text")), "\n ?\n")).alias("part"))
    split = split.select("licence", "variant", one_spelling(F.col("part")).alias("part")).where("part <> ''")
    parts = split.groupBy("licence", "variant").agg(F.countDistinct("part").alias("parts"))
    return split.join(parts, ["licence", "variant"]).select(F.sha2("part", 256).alias("digest"), "licence", "variant", "parts").distinct()


def find_licences(docs: DataFrame, texts: dict[str, list[str]] | None = None) -> DataFrame:
    """(doc_id, licence) for every known licence that a document holds.

    ``texts`` maps licence names to the texts by which each is known. Null and empty texts
    hold no licence; rows that share a doc_id count as one document.
    """
    texts = texts or LICENCE_TEXTS
    # The known texts are a fixed list, so their digests are always small.
    known = F.broadcast(known_digests(docs.sparkSession, texts))
    # Known texts are looked up by paragraph. Spellings and wrapping at most double its length, so longer units match nothing.
    longest = 2 * max(len(part) for variants in texts.values() for text in variants for part in text.split("\n\n"))
    units = docs.where("text is not null").select("doc_id", F.explode(units_of(plain_words(F.col("text")))).alias("unit")).where((F.length("unit") <= longest) & (F.trim("unit") != ""))
    held = (
        units.select("doc_id", F.sha2(one_spelling(F.col("unit")), 256).alias("digest")).join(known, "digest")
        .groupBy("doc_id", "licence", "variant").agg(F.countDistinct("digest").alias("n"), F.first("parts").alias("parts"))
    )
    whole = held.where("n = parts").groupBy("doc_id").agg(F.collect_set("licence").alias("licences"))
    for larger, smaller in INCLUDES.items():
        whole = whole.withColumn("licences", F.when(F.array_contains("licences", larger), F.array_remove("licences", smaller)).otherwise(F.col("licences")))
    return whole.select("doc_id", F.explode("licences").alias("licence"))
