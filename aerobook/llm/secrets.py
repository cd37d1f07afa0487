"""Find secrets in texts and tell them from harmless strings with a random forest.

Every long string with a digit in it is a finding, and so is whatever is assigned
to a name like "password", of any length. The forest judges it by its length, how its characters change, how much of it the corpus uses as ordinary
words, the path it comes from and the words beside it. It learns from findings
that someone has labelled. All steps are DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import Scratch

FINDING = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{12,}+"
# A name that speaks for a secret with a sign of assignment (1), then the value: quoted (2, 3) or up to white space (4).
ASSIGNED = (
    r"""(?i)((?:key|token|secret|passw|pwd|auth|credential|bearer|private)[\w.-]*+["'\]]*+\s*+(?::=|=>|==?|:)\s*+(?:(?:bearer|basic)\s++)?+)"""
    r"""(?:"([^"\n]++)"|'([^'\n]++)'|["']*+([^\s"']\S*?)(?=[,;.)}>\]"']*+(?:\s|$)))"""
)
START, END = "\x01", "\x02"
TREES, DEPTH, LABELLED_ROWS = 40, 8, 20_000
PATH_GROUPS = 8
# A word of letters between white space, with or without punctuation around it.
WHOLE_WORD = r"""(?<!\S)["'(\[]*+(\p{L}{3,}+)[.,;:!?)"'\]]*+(?!\S)"""
KNOWN_SHARE = 1e-5

# Words beside a string that speak for a secret, and words that speak for something public.
SECRET_WORDS = r"(?i)(key|token|secret|passw|pwd|auth|credential|bearer|private)"
PUBLIC_WORDS = r"(?i)(commit|sha|hash|digest|checksum|uuid|guid|\bid\b|version|build|order|card|phone|isbn|example|sample|dummy|test)"
TEST_PATH = r"(?i)(test|spec|example|sample|mock|fixture|docs?/|\.lock|\.min\.)"


def find_candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, word_no, path, token, before, after) for every long string with a digit and every assigned value.

    ``word_no`` counts white-space separated words from 0; ``before`` holds what
    precedes the string in its word and the two words before it.
    """
    return long_strings(docs).unionByName(assigned_values(docs))


def assigned_values(docs: DataFrame) -> DataFrame:
    """The values assigned to names that speak for a secret, except those that ``long_strings`` finds whole."""
    plain = F.translate("text", START + END, "\x03\x03")
    marked = F.regexp_replace(plain, F.lit(ASSIGNED), F.lit(f"$1{START}$2$3$4{END}"))
    parts = docs.where(F.col("text").rlike(ASSIGNED)).select("doc_id", F.col("source").alias("path"), F.split(marked, START).alias("parts"))
    # White space between words, part by part, gives the number of the word in which a value begins.
    counted = parts.withColumn("gaps", F.transform("parts", lambda part: F.size(F.split(part, r"\s+")) - 1))

    def value(k: Column) -> Column:
        part, earlier = F.get("parts", k), F.translate(F.right(F.get("parts", k - 1), F.lit(200)), END, "")
        return F.struct(
            F.aggregate(F.slice("gaps", 1, k), F.lit(0), lambda total, n: total + n).alias("word_no"),
            F.substring_index(part, END, 1).alias("token"),
            F.regexp_extract(earlier, r"(?:\S+\s+){0,2}\S*$", 0).alias("before"),
            F.regexp_extract(F.substring(F.substring_index(part, END, -1), 1, 200), r"^\S*\s+(\S+)", 1).alias("after"),
        )

    values = counted.select("doc_id", "path", F.explode(F.transform(F.sequence(F.lit(1), F.size("parts") - 1), value)).alias("value"))
    return values.select("doc_id", "path", "value.*").where(~F.col("token").rlike(f"^{FINDING}$"))


def long_strings(docs: DataFrame) -> DataFrame:
    """Every string of twelve or more characters with a digit."""
    words = docs.where(F.col("text").rlike(FINDING)).select("doc_id", F.col("source").alias("path"), F.split("text", r"\s+").alias("words"))
    at = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i).rlike(FINDING))
    word = words.select("*", F.explode(at).alias("word_no")).select(
        "doc_id", "path", "word_no", F.get("words", F.col("word_no")).alias("word"),
        F.concat_ws(" ", F.get("words", F.col("word_no") - 2), F.get("words", F.col("word_no") - 1)).alias("earlier"),
        F.coalesce(F.get("words", F.col("word_no") + 1), F.lit("")).alias("after"),
    )
    tokens = word.withColumn("token", F.explode(F.regexp_extract_all("word", F.lit(f"({FINDING})"), 1)))
    return tokens.select("doc_id", "word_no", "path", "token", F.concat_ws(" ", "earlier", F.expr("substring_index(word, token, 1)")).alias("before"), "after")


def known_words(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """(part): the letter runs of the findings that ``docs`` use as ordinary words.

    Only whole words of letters count, so no string vouches for its own parts. A word
    is ordinary when at least two documents and a ``KNOWN_SHARE`` of all have it.
    """
    parts = findings.select(F.explode(letter_runs("token")).alias("part")).distinct()
    text = F.when(F.col("text").rlike(ASSIGNED), F.regexp_replace("text", ASSIGNED, "$1=")).otherwise(F.col("text"))
    words = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WHOLE_WORD), 1))).alias("part"))
    enough = max(2, math.ceil(KNOWN_SHARE * docs.count()))
    return words.join(parts, "part", "left_semi").groupBy("part").agg(F.count("*").alias("n")).where(F.col("n") >= enough).select("part")


def letter_runs(token: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(token), F.lit(r"(\p{L}{3,})"), 1))


def share(pattern: str) -> Column:
    return 1 - F.length(F.regexp_replace("token", pattern, "")) / F.length("token")


def describe(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``findings`` with a number for everything the forest looks at."""
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("token", "[0-9]+", "0"), "[A-Z]+", "A"), "[a-z]+", "a")
    known = (
        findings.select("token", F.explode(letter_runs("token")).alias("part")).distinct()
        .join(dictionary, "part").groupBy("token").agg(F.sum(F.length("part")).alias("known"))
    )
    return findings.join(known, "token", "left").withColumns({
        "size": F.length("token"),
        "changes": F.length(kinds) / F.length("token"),
        "variety": F.size(F.array_distinct(F.split("token", ""))) / F.length("token"),
        "digits": share("[0-9]"), "capitals": share("[A-Z]"), "hexadecimal": share("[0-9a-f]"), "signs": share("[^A-Za-z0-9]"),
        "dictionary": F.coalesce("known", F.lit(0)) / F.length("token"),
        "test_path": F.coalesce(F.col("path").rlike(TEST_PATH), F.lit(False)).cast("int"),
        "path_group": F.pmod(F.xxhash64("path"), F.lit(PATH_GROUPS)),
        "secret_words": F.col("before").rlike(SECRET_WORDS).cast("int"),
        "public_words": F.concat_ws(" ", "before", "after").rlike(PUBLIC_WORDS).cast("int"),
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$").cast("int"),
    }).drop("known")


FEATURES = [
    "size", "changes", "variety", "digits", "capitals", "hexadecimal", "signs", "dictionary", "test_path", "path_group", "secret_words", "public_words", "assigned",
]


def learn_secrets(labelled: DataFrame, dictionary: DataFrame, rows: int = LABELLED_ROWS) -> PipelineModel:
    """A forest from up to ``rows`` labelled findings: token, before, after, path and label (1: a secret)."""
    scratch = Scratch(labelled.sparkSession, "secret-forest")
    sample = labelled.where("token is not null and label is not null").orderBy(F.xxhash64("token", "before"), "label").limit(rows)
    described = scratch.store(describe(sample, dictionary).withColumn("label", F.col("label").cast("double")), "examples")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="sqrt")
    return PipelineModel([assembler, forest.fit(assembler.transform(described))])


def scan_secrets(docs: DataFrame, labelled: DataFrame, limit: float = 0.5) -> DataFrame:
    """(doc_id, word_no, token_sha256, size, score, is_secret) for every finding in ``docs`` (doc_id, text, source).

    The secrets themselves are not repeated: ``token_sha256`` identifies them.
    ``score`` is the share of trees' votes for a secret. Null and empty texts have
    no findings; a null source counts as a path like any other.
    """
    scratch = Scratch(docs.sparkSession, "secrets")
    findings = scratch.store(find_candidates(docs), "findings")
    if findings.isEmpty():
        nothing = findings.select("doc_id", "word_no", F.sha2("token", 256).alias("token_sha256"), F.length("token").alias("size"))
        return nothing.withColumns({"score": F.lit(0.0), "is_secret": F.lit(False)})
    labelled = scratch.store(labelled, "labelled")
    dictionary = scratch.store(known_words(docs, findings.select("token").union(labelled.select("token"))), "dictionary")
    scored = learn_secrets(labelled, dictionary).transform(describe(findings, dictionary))
    score = vector_to_array("probability")[1]
    return scored.select("doc_id", "word_no", F.sha2("token", 256).alias("token_sha256"), "size", score.alias("score"), (score >= limit).alias("is_secret"))
