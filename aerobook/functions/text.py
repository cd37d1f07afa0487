"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, LF, VT, FF, CR, space, NEL, no-break space,
# ogham space mark, en quad .. hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_TIME_SHAPE = r"^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"


def strip_text(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    Plain trim() only removes spaces; btrim over the White_Space set is a
    character-set trim that stays in generated code, unlike a regex.
    """
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE))


def pad_time(col: Column | str) -> Column:
    """Zero-pad each one-digit group of an ``H:M:S`` time (7:5:3 -> 07:05:03).

    Values of any other shape are returned unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(c, ":")
    padded = F.concat_ws(":", *[F.lpad(parts.getItem(i), 2, "0") for i in range(3)])
    return F.when(c.rlike(_TIME_SHAPE), padded).otherwise(c)


def is_time_shape(col: Column | str) -> Column:
    """True when the text is three groups of one or two digits joined by ':'."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(_TIME_SHAPE)


def time_of_day_seconds(col: Column | str) -> Column:
    """Seconds of a padded ``HH:MM:SS`` time, as hours x 3600 + minutes x 60 + seconds."""
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(c, ":")
    return (
        parts.getItem(0).cast("bigint") * 3600
        + parts.getItem(1).cast("bigint") * 60
        + parts.getItem(2).cast("bigint")
    )
