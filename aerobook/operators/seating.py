"""Seat maps and cabin assignment.

Per flight, travellers are taken in (queue position, party member) order. Each
gets the requested cabin if it has a free seat, otherwise the first cabin with
room in layout order (first, business, economy), and the n-th traveller given a
cabin takes its n-th seat. A flight never carries more travellers than seats.

The rule is sequential, but its state changes only when a cabin fills. Each
round assumes the cabin fill points found so far, counts travellers per cabin
with running windows, and fixes the earliest new fill point, which cannot
depend on later choices. With three cabins, two rounds find every fill point.
All windows are partitioned by flight, a group of at most one aircraft load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerobook.config import SeatLayout

SEAT_MAP_SCHEMA = T.StructType(
    [
        T.StructField("cabin", T.StringType(), False),
        T.StructField("ordinal", T.IntegerType(), False),
        T.StructField("seat_number", T.StringType(), False),
    ]
)

ASSIGNMENT_COLUMNS = ["flight_id", "seat_number", "cabin", "passenger_id", "booking_seq", "member", "requested_class"]

# Travellers that a single task sorts and seats.
SEATED_IN_ONE_TASK = 1 << 17


def build_seat_map(spark: SparkSession, layout: SeatLayout | None = None) -> DataFrame:
    """Every seat of the aircraft with its cabin and fill ordinal (300 rows by default)."""
    layout = layout or SeatLayout()
    return spark.createDataFrame(layout.rows(), SEAT_MAP_SCHEMA)


def _first_open(cabins: list[str], is_full: dict[str, Column]) -> Column:
    expr = F.lit(None).cast("string")
    for cabin in reversed(cabins):
        expr = F.when(~is_full[cabin], F.lit(cabin)).otherwise(expr)
    return expr


def choose_cabins(travellers: DataFrame, layout: SeatLayout | None = None) -> DataFrame:
    """Add ``cabin`` and ``ordinal`` to travellers carrying flight_id, queue_pos, member and requested_class."""
    layout = layout or SeatLayout()
    cabins = layout.cabins
    caps = layout.capacities()
    order = Window.partitionBy("flight_id").orderBy("queue_pos", "member")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("flight_id")

    df = travellers.withColumn("_pos", F.row_number().over(order))
    for cabin in cabins:
        df = df.withColumn(f"_fill_{cabin}", F.lit(None).cast("int"))

    def effective() -> Column:
        full = {c: F.coalesce(F.col(f"_fill_{c}") < F.col("_pos"), F.lit(False)) for c in cabins}
        wanted_full = F.lit(False)
        for c in cabins:
            wanted_full = F.when(F.col("requested_class") == c, full[c]).otherwise(wanted_full)
        return F.when(wanted_full, _first_open(cabins, full)).otherwise(F.col("requested_class"))

    for _ in range(len(cabins) - 1):
        df = df.withColumn("_eff", effective())
        # All running counts share one window, and all fill points another.
        df = df.withColumns(
            {f"_cnt_{c}": F.sum(F.when(F.col("_eff") == c, 1).otherwise(0)).over(running) for c in cabins}
        )
        df = df.withColumns(
            {
                f"_new_{c}": F.min(F.when(F.col(f"_cnt_{c}") == caps[c], F.col("_pos"))).over(whole)
                for c in cabins
            }
        )
        fills = {c: F.when(F.col(f"_fill_{c}").isNull(), F.col(f"_new_{c}")) for c in cabins}
        earliest = F.least(*fills.values())
        df = df.withColumns(
            {
                f"_fill_{c}": F.coalesce(
                    F.col(f"_fill_{c}"), F.when(fills[c] == earliest, fills[c])
                )
                for c in cabins
            }
        )
        df = df.drop(*[f"_cnt_{c}" for c in cabins], *[f"_new_{c}" for c in cabins])

    df = df.withColumn("cabin", effective())
    # Counted in the order the travellers are in already, so that they are sorted only once.
    nth = {c: F.sum(F.when(F.col("cabin") == c, 1).otherwise(0)).over(running) for c in cabins}
    df = df.withColumn("ordinal", F.coalesce(*(F.when(F.col("cabin") == c, nth[c]) for c in cabins)).cast("int"))
    return df.drop("_pos", "_eff", *[f"_fill_{c}" for c in cabins])


def expand_parties(parties: DataFrame) -> DataFrame:
    """One row per traveller (member 1 to party_size) of each confirmed party."""
    return parties.withColumn("member", F.explode(F.sequence(F.lit(1), F.col("party_size"))))


def assign_seats(
    parties: DataFrame, seat_map: DataFrame, layout: SeatLayout | None = None, keep: Sequence[str] = (), in_one_task: int = SEATED_IN_ONE_TASK
) -> DataFrame:
    """Seat every traveller of confirmed parties carrying flight_id, queue_pos and party_size, and the columns of ``parties`` named in ``keep``.

    The seat map has a fixed size (one aircraft), so it is broadcast. Parties are
    gathered in ranges of flights before they are expanded to travellers. Flights
    are numbered by day, so each file of the result spans few travel days.

    Travellers are counted first, which reads one column of ``parties``. A range has
    about ``in_one_task`` of them, so a task sorts them in memory however many there are.
    """
    needed = ["flight_id", "passenger_id", "booking_seq", "queue_pos", "party_size", "requested_class"]
    ranges = (parties.agg(F.sum("party_size")).first()[0] or 0) // in_one_task + 1
    travellers = expand_parties(parties.select(*needed, *keep).repartitionByRange(ranges, "flight_id"))
    seated = choose_cabins(travellers, layout)
    return seated.join(F.broadcast(seat_map), ["cabin", "ordinal"]).select(
        "flight_id", "seat_number", "cabin", "passenger_id", "booking_seq",
        F.col("member").cast("int").alias("member"), "requested_class", *keep,
    )
