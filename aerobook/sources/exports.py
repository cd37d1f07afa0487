"""The timetable, passenger-profile and ticket exports.

The exports are read as text with a fixed column order, then typed with
strict parsers: a field that does not parse (an empty one included) becomes
null and is counted in ``parse_errors``, so bad rows can be quarantined
instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerobook.functions.timefmt import parse_day_first_timestamp, parse_digits_int

TIMETABLE_FIELDS = ["flight_code", "carrier", "origin", "departure", "dest", "arrival",
                    "duration_hours", "total_seats", "status"]
PROFILE_FIELDS = ["flight_code", "passenger_code", "name", "address", "phone", "email", "gender",
                  "nationality", "age", "luggage_count"]
TICKET_FIELDS = ["flight_code", "ticket_no", "seat_no", "meal", "category", "departure", "origin",
                 "arrival", "dest", "luggage_count", "gate"]


def read_export_csv(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    """Read a CSV export by position as text columns (header skipped, quoted commas kept)."""
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    return (
        spark.read.option("header", True)
        .option("enforceSchema", True)
        .option("quote", '"')
        .option("multiLine", False)
        .schema(schema)
        .csv(path)
    )


def _typed(df: DataFrame, parsers: dict[str, Column], order: list[str]) -> DataFrame:
    errors = sum(
        (F.when(expr.isNull(), 1).otherwise(0) for expr in parsers.values()), F.lit(0)
    ).cast("int")
    cols = [parsers[c].alias(c) if c in parsers else F.col(c) for c in order]
    return df.select(*cols, errors.alias("parse_errors"))


def load_timetable(text: DataFrame) -> DataFrame:
    parsers = {
        "departure": parse_day_first_timestamp("departure"),
        "arrival": parse_day_first_timestamp("arrival"),
        "duration_hours": parse_digits_int("duration_hours"),
        "total_seats": parse_digits_int("total_seats"),
    }
    return _typed(text, parsers, TIMETABLE_FIELDS)


def load_profiles(text: DataFrame) -> DataFrame:
    parsers = {"age": parse_digits_int("age"), "luggage_count": parse_digits_int("luggage_count")}
    return _typed(text, parsers, PROFILE_FIELDS)


def load_tickets(text: DataFrame) -> DataFrame:
    parsers = {
        "seat_no": parse_digits_int("seat_no"),
        "departure": parse_day_first_timestamp("departure"),
        "arrival": parse_day_first_timestamp("arrival"),
        "luggage_count": parse_digits_int("luggage_count"),
        "gate": parse_digits_int("gate"),
    }
    typed = _typed(text, parsers, TICKET_FIELDS)
    return typed.withColumn("meal", F.coalesce(F.col("meal") == "YES", F.lit(False)))


def quarantined(typed: DataFrame) -> DataFrame:
    """Rows of a typed export with at least one field that failed to parse."""
    return typed.filter(F.col("parse_errors") > 0)


# Reference SQL (DuckDB) over the timetable, profiles and tickets views.
def _ts(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({col}, '%d/%m/%Y %H:%M') END")


def _int(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[0-9]+') THEN try_cast({col} AS INTEGER) END"


def _errors(exprs: list[str]) -> str:
    return " + ".join(f"CASE WHEN ({e}) IS NULL THEN 1 ELSE 0 END" for e in exprs)


LOAD_TIMETABLE_SQL = f"""
SELECT flight_code, carrier, origin, {_ts('departure')} AS departure, dest, {_ts('arrival')} AS arrival,
  {_int('duration_hours')} AS duration_hours, {_int('total_seats')} AS total_seats, status,
  CAST({_errors([_ts('departure'), _ts('arrival'), _int('duration_hours'), _int('total_seats')])} AS INTEGER)
    AS parse_errors
FROM timetable
"""
LOAD_PROFILES_SQL = f"""
SELECT flight_code, passenger_code, name, address, phone, email, gender, nationality,
  {_int('age')} AS age, {_int('luggage_count')} AS luggage_count,
  CAST({_errors([_int('age'), _int('luggage_count')])} AS INTEGER) AS parse_errors
FROM profiles
"""
LOAD_TICKETS_SQL = f"""
SELECT flight_code, ticket_no, {_int('seat_no')} AS seat_no, coalesce(meal = 'YES', false) AS meal, category,
  {_ts('departure')} AS departure, origin, {_ts('arrival')} AS arrival, dest,
  {_int('luggage_count')} AS luggage_count, {_int('gate')} AS gate,
  CAST({_errors([_int('seat_no'), _ts('departure'), _ts('arrival'), _int('luggage_count'), _int('gate')])}
    AS INTEGER) AS parse_errors
FROM tickets
"""
