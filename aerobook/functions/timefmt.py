"""Strict parsers for exported text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"


def parse_digits_int(col: Column | str) -> Column:
    """Integer written in ASCII digits only; anything else (empty, sign, 'N/A') is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("int"))


def parse_day_first_timestamp(col: Column | str) -> Column:
    """``dd/MM/yyyy HH:mm`` as timestamp_ntz; malformed or impossible values are null."""
    c = F.col(col) if isinstance(col, str) else col
    part = [F.regexp_extract(c, _DAY_FIRST, i).try_cast("int") for i in range(1, 6)]
    day, month, year, hour, minute = part
    return F.when(
        c.rlike(_DAY_FIRST),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0)),
    )


def micros(column: str) -> Column:
    """Microseconds from 1970 to a zone-free time, the same in every session time zone."""
    gap = f"({column} - TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    return F.expr(
        f"(extract(DAY FROM {gap}) * 86400L + extract(HOUR FROM {gap}) * 3600L + extract(MINUTE FROM {gap}) * 60L) * 1000000L"
        f" + CAST(extract(SECOND FROM {gap}) * 1000000 AS BIGINT)"
    )


def hour_start(column: str) -> Column:
    """The full hour a zone-free time falls in."""
    return F.expr(f"make_timestamp_ntz(year({column}), month({column}), day({column}), hour({column}), 0, 0)")
