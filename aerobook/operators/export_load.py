"""Sort the rows of an export into those that keep its declared keys and references, and the others by reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.sources.sinks import materialize

TIMETABLE_UNIQUE = [["departure", "origin", "dest"]]
PROFILE_UNIQUE = [["passenger_code"], ["name", "address", "age"]]


def settle_rows(typed: DataFrame, unique: list[list[str]], references: dict[str, DataFrame] | None = None) -> DataFrame:
    """``typed`` with ``outcome`` and ``copies``, the number of input rows that a row stands for.

    The first reason that applies counts: ``unparsed``, ``repeat`` (all but one
    of equal rows), ``conflict`` (shares the values of one of the column lists in
    ``unique`` with another row), ``unknown_reference`` (the column's value is not
    in the one-column table of ``references``), else ``stored``. All rows of a
    conflict get that outcome, so row order has no effect. Equal rows are counted,
    not listed, so a row repeated any number of times stays small.
    """
    columns = typed.columns
    counted = materialize(typed.groupBy(*columns).agg(F.count("*").alias("n")))
    unparsed = counted.filter("parse_errors > 0").select(*columns, F.lit("unparsed").alias("outcome"), F.col("n").alias("copies"))
    parsed = counted.filter("parse_errors = 0")
    repeats = parsed.filter("n > 1").select(*columns, F.lit("repeat").alias("outcome"), (F.col("n") - 1).alias("copies"))

    rows = parsed.select(*columns, F.lit(None).cast("string").alias("outcome"))
    for keys in unique:
        shared = parsed.groupBy(*keys).agg(F.count("*").alias("rows")).filter("rows > 1").select(*keys, F.lit("conflict").alias("found"))
        rows = rows.join(shared, keys, "left").withColumn("outcome", F.coalesce("outcome", "found")).drop("found")
    for column, known in (references or {}).items():
        keys = known.toDF(column).distinct().withColumn("found", F.lit(True))
        missing = F.when(F.col("found").isNull(), "unknown_reference")
        rows = rows.join(keys, column, "left").withColumn("outcome", F.coalesce("outcome", missing)).drop("found")
    rows = rows.select(*columns, F.coalesce("outcome", F.lit("stored")).alias("outcome"), F.lit(1).cast("bigint").alias("copies"))
    return rows.unionByName(repeats).unionByName(unparsed)
