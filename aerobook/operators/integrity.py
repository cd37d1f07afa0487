"""Declared keys and references of the stored tables, checked as data.

Each check counts offending rows; all checks are reported, also when zero.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerobook.functions.text import strip_text
from aerobook.functions.timefmt import parse_day_first_timestamp
from aerobook.sources.sinks import materialize


def _repeats(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key value occurs more than once (all of them counted)."""
    per = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per.filter(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v"))


def _seat_repeats(inventory: DataFrame) -> DataFrame:
    """Inventory rows whose flight and seat occur more than once.

    Each flight's rows and different seats are counted first, which shuffles one row
    per flight. Only flights with more rows than seats are then looked at seat by seat.
    """
    seats = inventory.groupBy("flight_id").agg(F.count(F.lit(1)).alias("n"), F.collect_set("seat_number").alias("seats"))
    doubtful = materialize(seats.filter(F.col("n") > F.size("seats")).select(F.col("flight_id").alias("doubtful")))
    rows = inventory.join(doubtful, F.col("flight_id").eqNullSafe(F.col("doubtful")), "left_semi")
    return _repeats(rows, ["flight_id", "seat_number"])


def _orphans(child: DataFrame, parent: DataFrame, on: list[str]) -> DataFrame:
    return child.join(parent.select(*on).distinct(), on, "left_anti").agg(F.count(F.lit(1)).alias("v"))


def built_table_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    flights, inv, seats = tables["flights"], tables["seat_inventory"], tables["seats"]
    manifest, pax, airports = tables["manifest"], tables["passengers"], tables["airports"]
    ids = airports.select(F.col("airport_id").alias("code"))
    bad_airport = flights.join(
        ids.withColumnRenamed("code", "origin"), "origin", "left_anti"
    ).unionByName(flights.join(ids.withColumnRenamed("code", "dest"), "dest", "left_anti")).select(
        "flight_id"
    ).distinct().agg(F.count(F.lit(1)).alias("v"))
    checks = [
        ("flight_key", _repeats(flights, ["flight_id"])),
        ("flight_slot", _repeats(flights, ["departure", "origin", "dest"])),
        ("inventory_key", _seat_repeats(inv)),
        ("inventory_seat", _orphans(inv, seats, ["seat_number"])),
        ("manifest_flight", _orphans(manifest, flights, ["flight_id"])),
        ("manifest_passenger", _orphans(manifest, pax, ["passenger_id"])),
        ("flight_airport", bad_airport),
    ]
    rows = [df.select(F.lit(name).alias("check"), F.col("v").cast("bigint").alias("violations")) for name, df in checks]
    return reduce(DataFrame.unionByName, rows)


def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a null in any of ``cols`` (declared required), in one scan."""
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.filter(cond)


def check_unique(df: DataFrame, cols: list[str]) -> DataFrame:
    """Key values occurring more than once, with their row count."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def check_primary_key(df: DataFrame, cols: list[str]) -> DataFrame:
    """Key values that are missing or repeated; a null key is reported with its count too."""
    return check_unique(df, cols).unionByName(
        check_not_null(df, cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
    ).distinct()


def check_foreign_key(child: DataFrame, parent: DataFrame, on: list[str], parent_cols: list[str] | None = None) -> DataFrame:
    """Child rows whose key matches no parent row."""
    keys = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols or on, on)]).distinct()
    return child.join(keys, on, "left_anti")


# Declared widths in characters. Text that is not listed may have 100; a width that holds in one table only is listed with it.
TEXT_WIDTH = 100
TEXT_WIDTHS = {
    "address": 200, "airport_id": 3, "meal": 3, "origin": 3, "dest": 3, "gender": 1, "luggage_count": 1,
    ("timetable", "origin"): 100, ("timetable", "dest"): 100,
}
# Whole numbers in exports, with their width if one is declared.
NUMBER_WIDTHS = {"age": None, "seat_no": None, "phone": 10, "total_seats": 3, "duration_hours": 2, "gate": 2}
TIMES = ("departure", "arrival")


def column_problem(table: str, field: T.StructField) -> Column:
    """What is wrong with a value: 'missing', else 'type', else 'width'; null if nothing is.

    Surrounding white space does not count. A column stored as a number or time
    has the right type already and can only be missing.
    """
    name = field.name
    if not isinstance(field.dataType, T.StringType):
        return F.when(F.col(name).isNull(), "missing")
    value = strip_text(name)
    problem = F.when(value.isNull() | (value == ""), "missing")
    if name in TIMES:
        return problem.when(parse_day_first_timestamp(value).isNull(), "type")
    if name in NUMBER_WIDTHS:
        width, problem = NUMBER_WIDTHS[name], problem.when(~value.rlike("^-?[0-9]+$"), "type")
    else:
        width = TEXT_WIDTHS.get((table, name), TEXT_WIDTHS.get(name, TEXT_WIDTH))
    return problem.when(F.length(value) > width, "width") if width else problem


def declared_column_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, problem, violations): values that break the declared NOT NULL, type or width.

    Every column of every table is required. Each table is scanned once.
    """
    found = []
    for table, df in tables.items():
        checked = df.select(*(column_problem(table, field).alias(field.name) for field in df.schema))
        kinds = [(field.name, problem) for field in df.schema for problem in ("missing", "type", "width")]
        counts = checked.agg(*(F.count_if(F.col(column) == problem).alias(f"{column} {problem}") for column, problem in kinds))
        rows = F.array(*(F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("problem"), F.col(f"`{c} {p}`").alias("violations")) for c, p in kinds))
        found.append(counts.select(F.explode(rows).alias("row")).select(F.lit(table).alias("table_name"), "row.*"))
    return reduce(DataFrame.unionByName, found).filter("violations > 0")
