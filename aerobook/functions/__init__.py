"""Column-level helpers built from Spark SQL functions (JVM-side, codegen friendly)."""

from aerobook.functions.text import pad_time, strip_text, time_of_day_seconds
from aerobook.functions.timefmt import parse_day_first_timestamp, parse_digits_int

__all__ = [
    "pad_time",
    "strip_text",
    "time_of_day_seconds",
    "parse_day_first_timestamp",
    "parse_digits_int",
]
