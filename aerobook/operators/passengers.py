"""The passenger register: one row per identity, numbered by its last valid booking.

Valid bookings are numbered 1, 2, 3, ... in booking_seq order over the whole
input; an identity (first name, last name, address, age, compared exactly)
keeps the largest number among its bookings, so numbers have gaps.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerobook.operators.cleaning import IDENTITY
from aerobook.operators.numbering import number_within, seq_block
from aerobook.sources.sinks import materialize

PASSENGER_COLUMNS = ["passenger_id", *IDENTITY]


def register_passengers(valid: DataFrame, offset: int = 0) -> DataFrame:
    """One row per identity with the number of its last booking, plus ``offset``, as passenger_id.

    Numbers follow booking_seq, so an identity's last booking is known before any is
    numbered, and names and addresses are not carried through the numbering.
    """
    last = valid.groupBy(*IDENTITY).agg(F.max("booking_seq").alias("booking_seq"))
    numbered = number_within(valid.select("booking_seq"), [], ["booking_seq"], [seq_block("booking_seq")], pos_name="booking_no")
    return last.join(numbered, "booking_seq").select((F.col("booking_no") + F.lit(offset)).alias("passenger_id"), *IDENTITY)


def booking_holders(valid: DataFrame, register: DataFrame, digest: Callable[..., Column] = F.xxhash64) -> DataFrame:
    """(booking_seq, passenger_id) of every valid booking, so that later steps need no names and addresses.

    Bookings meet their passenger by a 64-bit digest of the identity, so names and
    addresses are not shuffled either. The few identities that share a digest with
    another one are compared in full.
    """
    key = digest(*IDENTITY).alias("digest")
    bookings, people = valid.select("booking_seq", *IDENTITY, key), register.select("passenger_id", *IDENTITY, key)
    held = lambda b, p, by: b.select("booking_seq", *by).join(p.select("passenger_id", *by), by).select("booking_seq", "passenger_id")
    shared = materialize(people.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("digest"))
    if shared.isEmpty():
        return held(bookings, people, ["digest"])
    among, apart = ([df.join(shared, "digest", how) for df in (bookings, people)] for how in ("left_semi", "left_anti"))
    return held(*apart, ["digest"]).unionByName(held(*among, IDENTITY))


def merge_register(stored: DataFrame, delivery_valid: DataFrame, numbered_so_far: int) -> DataFrame:
    """Merge a later delivery into a stored register.

    The delivery's valid bookings are numbered after the ``numbered_so_far``
    bookings of earlier deliveries. An identity seen again takes its new,
    larger number and its old row is replaced.
    """
    fresh = register_passengers(delivery_valid, numbered_so_far)
    kept = stored.join(fresh.select(*IDENTITY), IDENTITY, "left_anti")
    return kept.unionByName(fresh).select(*PASSENGER_COLUMNS)


@F.pandas_udf(T.StringType())
def casefold(values: pd.Series) -> pd.Series:
    """Unicode case folding (for example 'Straße' and 'STRASSE' both fold to 'strasse')."""
    return values.str.casefold()


def near_duplicate_passengers(passengers: DataFrame) -> DataFrame:
    """Pairs of registered passengers whose names and address match ignoring case, ages within one.

    Rows meet on the case-folded (first, last, address) key and an exact age:
    each passenger is offered at its own age and one year younger, so the join
    only forms pairs that are already within one year, never all pairs of a key.
    """
    keyed = passengers.select(
        "passenger_id",
        casefold("first_name").alias("kf"),
        casefold("last_name").alias("kl"),
        casefold("address").alias("ka"),
        "age",
    )
    older = keyed.select(
        F.col("passenger_id").alias("other"),
        "kf",
        "kl",
        "ka",
        F.explode(F.array(F.col("age"), F.col("age") - 1)).alias("age"),
    )
    pairs = keyed.join(older, ["kf", "kl", "ka", "age"]).filter(F.col("passenger_id") != F.col("other"))
    return pairs.select(
        F.least("passenger_id", "other").alias("passenger_id"),
        F.greatest("passenger_id", "other").alias("other_id"),
    ).distinct()


def merge_duplicate_passengers(passengers: DataFrame) -> DataFrame:
    """(passenger_id, person_id): one number for all passengers linked by near-duplicate pairs, however long the chain.

    Under one case-folded name and address, a person ends where the next age is
    more than a year higher. ``person_id`` is the person's smallest passenger_id.
    """
    keys = ["first", "last", "home"]
    keyed = passengers.select(
        "passenger_id", "age",
        casefold("first_name").alias("first"), casefold("last_name").alias("last"), casefold("address").alias("home"),
    )
    by_age = Window.partitionBy(*keys).orderBy("age")
    gap = F.coalesce(F.col("age") - F.lag("age").over(by_age) > 1, F.lit(False)).cast("int")
    persons = keyed.withColumn("gap", gap).withColumn("person", F.sum("gap").over(by_age))
    return persons.select("passenger_id", F.min("passenger_id").over(Window.partitionBy(*keys, "person")).alias("person_id"))


def _register_sql() -> str:
    from aerobook.operators.cleaning import VALID_BOOKINGS_SQL

    return f"""
WITH v AS (SELECT *, row_number() OVER (ORDER BY booking_seq) AS n FROM ({VALID_BOOKINGS_SQL}))
SELECT max(n) AS passenger_id, first_name, last_name, address, age
FROM v GROUP BY first_name, last_name, address, age
"""


# Reference SQL (DuckDB) over the pnr_rows view.
REGISTER_PASSENGERS_SQL = _register_sql()
