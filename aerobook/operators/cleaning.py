"""Validation and typing of raw booking records.

Each row gets exactly one status, the first that applies:

* ``incomplete``: a field that routing needs (origin, dest, travel date, npass)
  is missing and carries its default;
* ``bad_value``: a field is present but malformed (age, npass, class, date or
  booking time);
* ``party_too_large``: npass is 300 or more, so the party cannot fit a flight;
* ``valid`` otherwise.

Typed columns (age, npass, travel_day, party_size) are set only on valid rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerobook.config import CLASSES, FIELD_DEFAULTS
from aerobook.functions.text import is_time_shape, pad_time

CLEAN_COLUMNS = [
    "booking_seq",
    "first_name",
    "last_name",
    "address",
    "age",
    "origin",
    "dest",
    "travel_day",
    "requested_class",
    "booking_time",
    "npass",
    "party_size",
    "status",
]

IDENTITY = ["first_name", "last_name", "address", "age"]
ROUTE_DAY = ["travel_day", "origin", "dest"]


def _is_incomplete() -> Column:
    return (
        (F.col("origin") == FIELD_DEFAULTS["origin"])
        | (F.col("dest") == FIELD_DEFAULTS["dest"])
        | (F.col("travel_date") == FIELD_DEFAULTS["travel_date"])
        | (F.col("npass") == FIELD_DEFAULTS["npass"])
    )


def booking_status(max_companions: int = 300) -> Column:
    """Status expression over the raw text columns."""
    age_ok = F.col("age").rlike(r"^-?[0-9]+$") & F.col("age").try_cast("int").isNotNull()
    npass_ok = F.col("npass").rlike(r"^[0-9]+$")
    class_ok = F.col("requested_class").isin(*CLASSES)
    date_ok = F.col("travel_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(
        F.col("travel_date"), "yyyy-MM-dd"
    ).isNotNull()
    time_ok = is_time_shape("booking_time")
    significant = F.regexp_replace(F.col("npass"), "^0+", "")
    too_large = (F.length(significant) > 6) | (significant.try_cast("int") >= max_companions)
    return (
        F.when(_is_incomplete(), "incomplete")
        .when(~(age_ok & npass_ok & class_ok & date_ok & time_ok), "bad_value")
        .when(too_large, "party_too_large")
        .otherwise("valid")
    )


def clean_bookings(raw: DataFrame) -> DataFrame:
    """Classify and type raw bookings; one output row per input row."""
    staged = raw.withColumn("status", booking_status())
    valid = F.col("status") == "valid"
    npass = F.when(valid, F.col("npass").cast("int"))
    extra = [c for c in raw.columns if c not in FIELD_DEFAULTS and c != "booking_seq"]
    return staged.select(
        "booking_seq",
        "first_name",
        "last_name",
        "address",
        F.when(valid, F.col("age").cast("int")).alias("age"),
        "origin",
        "dest",
        F.when(valid, F.try_to_date("travel_date", "yyyy-MM-dd")).alias("travel_day"),
        "requested_class",
        pad_time("booking_time").alias("booking_time"),
        npass.alias("npass"),
        (npass + 1).alias("party_size"),
        "status",
        *extra,
    )


def valid_bookings(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("status") == "valid")


def rejected_bookings(clean: DataFrame) -> DataFrame:
    """Quarantine: rows that are not valid, with their status."""
    return clean.filter(F.col("status") != "valid")


# Reference SQL (DuckDB) over the pnr_rows view.
def _clean_sql() -> str:
    from aerobook.sources.workbook import RAW_BOOKINGS_SQL

    shape = "'[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}'"
    return f"""
WITH raw AS ({RAW_BOOKINGS_SQL}),
st AS (
  SELECT *, CASE
    WHEN origin = '***' OR dest = '***' OR travel_date = '0000-00-00' OR npass = '-1' THEN 'incomplete'
    WHEN NOT (regexp_full_match(age, '-?[0-9]+') AND try_cast(age AS INTEGER) IS NOT NULL)
      OR NOT regexp_full_match(npass, '[0-9]+')
      OR requested_class NOT IN ('first', 'business', 'economy')
      OR NOT regexp_full_match(travel_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      OR try_strptime(travel_date, '%Y-%m-%d') IS NULL
      OR NOT regexp_full_match(booking_time, {shape}) THEN 'bad_value'
    WHEN length(ltrim(npass, '0')) > 6 OR try_cast(npass AS INTEGER) >= 300 THEN 'party_too_large'
    ELSE 'valid' END AS status
  FROM raw
)
SELECT booking_seq, first_name, last_name, address,
  CASE WHEN status = 'valid' THEN CAST(age AS INTEGER) END AS age,
  origin, dest,
  CASE WHEN status = 'valid' THEN CAST(strptime(travel_date, '%Y-%m-%d') AS DATE) END AS travel_day,
  requested_class,
  CASE WHEN regexp_full_match(booking_time, {shape}) THEN
    lpad(split_part(booking_time, ':', 1), 2, '0') || ':' || lpad(split_part(booking_time, ':', 2), 2, '0')
    || ':' || lpad(split_part(booking_time, ':', 3), 2, '0') ELSE booking_time END AS booking_time,
  CASE WHEN status = 'valid' THEN CAST(npass AS INTEGER) END AS npass,
  CASE WHEN status = 'valid' THEN CAST(npass AS INTEGER) + 1 END AS party_size,
  status, file_name
FROM st
"""


CLEAN_BOOKINGS_WITH_FILE_SQL = _clean_sql()
CLEAN_BOOKINGS_SQL = f"SELECT * EXCLUDE (file_name) FROM ({CLEAN_BOOKINGS_WITH_FILE_SQL})"
VALID_BOOKINGS_SQL = f"SELECT * FROM ({CLEAN_BOOKINGS_WITH_FILE_SQL}) WHERE status = 'valid'"
