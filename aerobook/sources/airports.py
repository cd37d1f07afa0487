"""The airport list: one code per line of a text file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerobook.functions.text import strip_text


def read_airport_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file as (line_no, line), line numbers from 1 in file order."""
    lines = spark.read.text(path).withColumn("_id", F.monotonically_increasing_id())
    from aerobook.operators.numbering import number_within

    numbered = number_within(lines, [], ["_id"], [F.floor(F.col("_id") / F.lit(1 << 33))], pos_name="line_no")
    return numbered.select("line_no", F.col("value").alias("line"))


def load_airport_list(lines: DataFrame) -> DataFrame:
    """Airports table: distinct stripped codes of non-blank lines, compared case-sensitively."""
    code = strip_text("line")
    return lines.select(code.alias("airport_id")).filter(F.col("airport_id") != "").distinct()


def _ws_sql() -> str:
    from aerobook.sources.workbook import _WS

    return _WS


# Reference SQL (DuckDB) over the airport_lines view.
LOAD_AIRPORT_LIST_SQL = f"""
SELECT DISTINCT trim(line, {_ws_sql()}) AS airport_id FROM airport_lines
WHERE trim(line, {_ws_sql()}) <> ''
"""
