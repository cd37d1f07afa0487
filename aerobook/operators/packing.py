"""Routing and first-come-first-served packing of parties into flights.

Each valid booking is routed (self-routes and destinations that are never an
origin are set aside), then queued in its route-day by booking time. A queue is
walked with a current leg (from 0) and its free seats: a party that fits is
confirmed there; one that does not is cancelled as ``low_demand`` when fewer
than ``threshold`` passengers are waiting, cancelled as ``no_slot`` on the last
leg, and otherwise opens the next leg and is confirmed on it. Seats left on
earlier legs are never offered again.

The walk is sequential and keeps only the current leg and its free seats, so a
task walks the queues of its route-days as they stream by. A very long queue is
not handed whole to one task, as only a bounded part of it can change the state:

* before the last leg opens every booking is confirmed, so that phase holds at
  most ``capacity x slots`` bookings (the queue head);
* once the waiting count falls below the threshold, fewer than ``threshold``
  bookings remain (the queue tail);
* in between, the last leg is open and its free seats only decrease, so of the
  bookings with party size s only the first ``capacity // s`` can ever fit; all
  others are ``no_slot`` without looking at the walk.

Of such a queue only the head, the tail and those few candidates are walked, at
most a few thousand rows however hot the route-day is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerobook.config import AllocationConfig
from aerobook.operators.cleaning import ROUTE_DAY
from aerobook.operators.numbering import in_stretches, number_within, seq_block
from aerobook.sources.sinks import materialize

ALLOCATION_COLUMNS = ["booking_seq", "travel_day", "origin", "dest", "queue_pos", "waiting", "leg", "outcome"]

CONFIRMED = "confirmed"
LOW_DEMAND = "low_demand"
NO_SLOT = "no_slot"
SELF_ROUTE = "self_route"
UNSERVED_DEST = "unserved_dest"

# Bookings of one route-day that a single task still queues and walks.
QUEUE_IN_ONE_TASK = 1 << 19


def served_airports(valid: DataFrame) -> DataFrame:
    """Airports that get flights: distinct origins of valid bookings."""
    return valid.select(F.col("origin").alias("airport_id")).distinct()


def travel_dates(valid: DataFrame) -> DataFrame:
    """Travel days that get flights: distinct days of valid bookings."""
    return valid.select("travel_day").distinct()


def route_outcome(valid: DataFrame) -> DataFrame:
    """Valid bookings with ``route_status``: self_route, unserved_dest or null when queued."""
    # Stored first, so that the few airports are broadcast and no booking is shuffled by its destination.
    served = materialize(served_airports(valid)).select(
        F.col("airport_id").alias("dest"), F.lit(True).alias("_served")
    )
    routed = valid.join(served, "dest", "left")
    status = F.when(F.col("origin") == F.col("dest"), SELF_ROUTE).when(
        F.col("_served").isNull(), UNSERVED_DEST
    )
    return routed.withColumn("route_status", status).drop("_served")


def booking_queues(queued: DataFrame) -> DataFrame:
    """Add ``queue_pos`` (booking time, then booking_seq), ``ahead`` and ``waiting`` per route-day.

    ahead is the party size of all earlier bookings of the queue, waiting that of
    this and every later one.
    """
    order = ["booking_time", "booking_seq"]
    q = number_within(
        in_stretches(queued, [*ROUTE_DAY, *order]),
        ROUTE_DAY,
        order,
        [F.col("stretch")],
        weight_col="party_size",
        pos_name="queue_pos",
        cum_name="_cum",
        total_name="_total",
    )
    return q.withColumns(
        {
            "queue_pos": F.col("queue_pos").cast("int"),
            "ahead": F.col("_cum") - F.col("party_size"),
            "waiting": F.col("_total") - F.col("_cum") + F.col("party_size"),
        }
    ).drop("_cum", "_total", "stretch")


def _queue_walker(config: AllocationConfig):
    """mapInArrow function over rows sorted by (route-day, queue_pos).

    Parties that fit into the first aircraft together with all ahead of them board
    it. The next row of the route-day finds the seats of leg 0 taken by those ahead.
    Route-days may span Arrow batches, so the walk state is carried across them.
    """
    capacity, threshold, last_leg = config.capacity, config.threshold, config.last_leg
    outcomes = pa.array([CONFIRMED, LOW_DEMAND, NO_SLOT])

    def walk(batches):
        current, leg, free = None, 0, capacity
        for batch in batches:
            sizes, waiting, ahead = (
                batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("party_size", "waiting", "ahead")
            )
            legs, outcome = np.zeros(len(sizes), dtype=np.int32), np.zeros(len(sizes), dtype=np.int32)
            later = np.flatnonzero(ahead + sizes > capacity)
            keys = zip(*(batch.column(c).take(pa.array(later)).to_pylist() for c in ROUTE_DAY))
            for i, key, p, w, taken in zip(later.tolist(), keys, sizes[later].tolist(), waiting[later].tolist(), ahead[later].tolist()):
                if key != current:
                    current, leg, free = key, 0, capacity - taken
                if p <= free:
                    free -= p
                elif w < threshold:
                    outcome[i] = 1
                elif leg >= last_leg:
                    outcome[i] = 2
                else:
                    leg += 1
                    free = capacity - p
                legs[i] = leg
            kept = [c for c in batch.schema.names if c != "ahead"]
            settled = [pa.array(legs, mask=outcome > 0), outcomes.take(pa.array(outcome))]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + settled, names=[*kept, "leg", "outcome"])

    return walk


def _walk_queues(queues: DataFrame, config: AllocationConfig) -> DataFrame:
    """Settle queues whose rows lie in one partition per route-day, sorted by queue position; replaces ``ahead`` by ``leg`` and ``outcome``."""
    settled = [T.StructField("leg", T.IntegerType()), T.StructField("outcome", T.StringType())]
    return queues.mapInArrow(_queue_walker(config), T.StructType(queues.drop("ahead").schema.fields + settled))


def pack_bookings(queued: DataFrame, config: AllocationConfig, longest: int = QUEUE_IN_ONE_TASK) -> DataFrame:
    """Queue the bookings of every route-day and settle them; adds ``queue_pos``, ``waiting``, ``leg`` and ``outcome``.

    Bookings are shuffled once: a task numbers its queues and walks them as they
    stream by. Queues of more than ``longest`` bookings are numbered in ranges
    instead, and only the part of them that can change the walk is gathered.
    """
    sizes = queued.groupBy(*ROUTE_DAY).agg(F.count(F.lit(1)).alias("n"))
    long = materialize(sizes.filter(F.col("n") > longest).select(*ROUTE_DAY))
    some_long = not long.isEmpty()
    short = queued.join(long, ROUTE_DAY, "left_anti").select(*queued.columns) if some_long else queued

    queue, order = Window.partitionBy(*ROUTE_DAY), ["booking_time", "booking_seq"]
    in_order = queue.orderBy(*order)
    so_far = F.sum("party_size").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    queues = short.withColumns({"queue_pos": F.row_number().over(in_order), "ahead": so_far - F.col("party_size")})
    queues = queues.withColumn("waiting", F.sum("party_size").over(queue) - F.col("ahead"))
    # The windows leave the rows in this order already; it is named because the walk depends on it.
    packed = _walk_queues(queues.sortWithinPartitions(*ROUTE_DAY, *order), config)
    if not some_long:
        return packed
    rest = materialize(booking_queues(queued.join(long, ROUTE_DAY, "left_semi").select(*queued.columns)))
    return packed.unionByName(pack_queues(rest, config))


def pack_queues(queues: DataFrame, config: AllocationConfig) -> DataFrame:
    """Settle every route-day queue; adds ``leg`` (null unless confirmed) and ``outcome``, drops ``ahead``.

    Parties that fit into the first aircraft together with all ahead of them are
    confirmed as they are; only the rest of a queue is walked.
    """
    first_load = F.col("ahead") + F.col("party_size") <= config.capacity
    boarded = queues.filter(first_load).drop("ahead").withColumns({"leg": F.lit(0), "outcome": F.lit(CONFIRMED)})
    queues = queues.filter(~first_load)
    # One more than all seats of a day, so that the row after the first load is always walked.
    head_len = max(config.capacity, 1) * config.slots + 1
    head_or_tail = (F.col("queue_pos") <= head_len) | (F.col("waiting") < config.threshold)
    middle = queues.filter(~head_or_tail)

    # Middle rows: the last leg is open; per party size only the earliest few can fit.
    ranked = number_within(
        middle.filter(F.col("party_size") <= config.capacity),
        ROUTE_DAY + ["party_size"],
        ["queue_pos"],
        [seq_block("queue_pos")],
        pos_name="_size_rank",
    )
    may_fit = F.col("_size_rank") <= F.floor(F.lit(config.capacity) / F.col("party_size"))
    candidates = ranked.filter(may_fit).drop("_size_rank")
    never_fit = ranked.filter(~may_fit).drop("_size_rank").unionByName(
        middle.filter(F.col("party_size") > config.capacity)
    )

    walked_rows = queues.filter(head_or_tail).unionByName(candidates)
    walked = _walk_queues(walked_rows.repartition(*ROUTE_DAY).sortWithinPartitions(*ROUTE_DAY, "queue_pos"), config)
    rest = never_fit.drop("ahead").withColumns({"leg": F.lit(None).cast("int"), "outcome": F.lit(NO_SLOT)})
    return boarded.unionByName(walked).unionByName(rest)


def place_bookings(valid: DataFrame, config: AllocationConfig | None = None, longest: int = QUEUE_IN_ONE_TASK) -> DataFrame:
    """Every valid booking with its routing and packing result (wide form)."""
    config = config or AllocationConfig()
    routed = route_outcome(valid)
    packed = pack_bookings(routed.filter(F.col("route_status").isNull()).drop("route_status"), config, longest)
    unrouted = routed.filter(F.col("route_status").isNotNull()).select(
        *[c for c in routed.columns if c != "route_status"],
        F.lit(None).cast("int").alias("queue_pos"),
        F.lit(None).cast("bigint").alias("waiting"),
        F.lit(None).cast("int").alias("leg"),
        F.col("route_status").alias("outcome"),
    )
    return packed.unionByName(unrouted)


def allocate_parties(placed: DataFrame) -> DataFrame:
    """The packing result in its published columns: one row per valid booking."""
    return placed.select(*ALLOCATION_COLUMNS)


def route_day_summary(placed: DataFrame) -> DataFrame:
    """Per route-day: demand, confirmed and cancelled parties, and flights needed."""
    q = placed.filter(F.col("queue_pos").isNotNull())
    confirmed = F.col("outcome") == CONFIRMED
    return q.groupBy(*ROUTE_DAY).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("party_size").cast("bigint").alias("passengers"),
        F.count(F.when(confirmed, 1)).alias("confirmed_parties"),
        F.coalesce(F.sum(F.when(confirmed, F.col("party_size"))), F.lit(0)).cast("bigint").alias("confirmed_passengers"),
        F.count(F.when(F.col("outcome") == LOW_DEMAND, 1)).alias("low_demand"),
        F.count(F.when(F.col("outcome") == NO_SLOT, 1)).alias("no_slot"),
        (F.coalesce(F.max(F.when(confirmed, F.col("leg"))), F.lit(0)) + 1).cast("int").alias("flights"),
    )


def route_demand(placed: DataFrame) -> DataFrame:
    """Passengers and bookings requested per route-day among queued bookings."""
    q = placed.filter(F.col("queue_pos").isNotNull())
    return q.groupBy(*ROUTE_DAY).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("party_size").cast("bigint").alias("passengers"),
    )


def _valid_sql():
    from aerobook.operators.cleaning import VALID_BOOKINGS_SQL

    return VALID_BOOKINGS_SQL


# Reference SQL (DuckDB) over the pnr_rows view.
SERVED_AIRPORTS_SQL = f"SELECT DISTINCT origin AS airport_id FROM ({_valid_sql()})"
TRAVEL_DATES_SQL = f"SELECT DISTINCT travel_day FROM ({_valid_sql()})"


def unroutable_bookings(placed: DataFrame) -> DataFrame:
    """Valid bookings set aside before queueing, with the reason (self_route or unserved_dest)."""
    return placed.filter(F.col("outcome").isin(SELF_ROUTE, UNSERVED_DEST)).select(
        "booking_seq", "travel_day", "origin", "dest", "party_size", F.col("outcome").alias("reason")
    )


def _allocation_sql() -> str:
    from aerobook.operators.cleaning import VALID_BOOKINGS_SQL

    return f"""
WITH RECURSIVE v AS ({VALID_BOOKINGS_SQL}),
served AS (SELECT DISTINCT origin AS a FROM v),
q AS (
  SELECT booking_seq, travel_day, origin, dest, party_size,
    row_number() OVER (PARTITION BY travel_day, origin, dest ORDER BY booking_time, booking_seq) AS pos,
    sum(party_size) OVER (PARTITION BY travel_day, origin, dest ORDER BY booking_time, booking_seq
                          ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS waiting
  FROM v WHERE origin <> dest AND dest IN (SELECT a FROM served)
),
walk(travel_day, origin, dest, pos, leg, free, got_leg, outcome) AS (
  SELECT DISTINCT travel_day, origin, dest, 0::BIGINT, 0, 300, NULL::INTEGER, NULL::VARCHAR FROM q
  UNION ALL
  SELECT w.travel_day, w.origin, w.dest, q.pos,
    CASE WHEN q.party_size <= w.free OR q.waiting < 150 OR w.leg = 17 THEN w.leg ELSE w.leg + 1 END,
    CASE WHEN q.party_size <= w.free THEN w.free - q.party_size
         WHEN q.waiting < 150 OR w.leg = 17 THEN w.free ELSE 300 - q.party_size END,
    CASE WHEN q.party_size <= w.free THEN w.leg
         WHEN q.waiting < 150 OR w.leg = 17 THEN NULL ELSE w.leg + 1 END,
    CASE WHEN q.party_size <= w.free THEN 'confirmed' WHEN q.waiting < 150 THEN 'low_demand'
         WHEN w.leg = 17 THEN 'no_slot' ELSE 'confirmed' END
  FROM walk w JOIN q ON q.travel_day = w.travel_day AND q.origin = w.origin AND q.dest = w.dest
   AND q.pos = w.pos + 1
)
SELECT q.booking_seq, q.travel_day, q.origin, q.dest, CAST(q.pos AS INTEGER) AS queue_pos,
  CAST(q.waiting AS BIGINT) AS waiting, w.got_leg AS leg, w.outcome, q.party_size
FROM q JOIN walk w ON w.travel_day = q.travel_day AND w.origin = q.origin AND w.dest = q.dest AND w.pos = q.pos
UNION ALL
SELECT booking_seq, travel_day, origin, dest, NULL, NULL, NULL,
  CASE WHEN origin = dest THEN 'self_route' ELSE 'unserved_dest' END, party_size
FROM v WHERE origin = dest OR dest NOT IN (SELECT a FROM served)
"""


# Reference SQL (DuckDB) over the pnr_rows view: every queue walked one position per step.
PLACED_SQL = _allocation_sql()
ALLOCATE_PARTIES_SQL = f"SELECT * EXCLUDE (party_size) FROM ({PLACED_SQL})"
ROUTE_DEMAND_SQL = f"""
SELECT travel_day, origin, dest, count(*) AS bookings, sum(party_size) AS passengers
FROM ({PLACED_SQL}) WHERE queue_pos IS NOT NULL GROUP BY ALL
"""
ROUTE_DAY_SUMMARY_SQL = f"""
SELECT travel_day, origin, dest, count(*) AS bookings, sum(party_size) AS passengers,
  count(*) FILTER (WHERE outcome = 'confirmed') AS confirmed_parties,
  coalesce(sum(party_size) FILTER (WHERE outcome = 'confirmed'), 0) AS confirmed_passengers,
  count(*) FILTER (WHERE outcome = 'low_demand') AS low_demand,
  count(*) FILTER (WHERE outcome = 'no_slot') AS no_slot,
  1 + coalesce(max(leg) FILTER (WHERE outcome = 'confirmed'), 0) AS flights
FROM ({PLACED_SQL}) WHERE queue_pos IS NOT NULL GROUP BY ALL
"""
UNROUTABLE_BOOKINGS_SQL = f"""
SELECT booking_seq, travel_day, origin, dest, party_size, outcome AS reason
FROM ({PLACED_SQL}) WHERE outcome IN ('self_route', 'unserved_dest')
"""
