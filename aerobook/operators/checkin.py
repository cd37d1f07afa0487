"""Check-in: applying requests to the manifest, and reports on the request stream.

A request names a booking by its booking_seq. A request counts when that
booking holds a reservation; it then checks in every seat its passenger holds
on that flight. The flag only ever goes from 0 to 1, so repeated, re-sent and
late requests are harmless and the result does not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerobook.functions.timefmt import hour_start, micros
from aerobook.operators.inventory import MANIFEST_COLUMNS

LATE_AFTER_MINUTES = 120


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; rows with the same request_id are copies of one message."""
    return requests.dropDuplicates(["request_id"])


def checked_in_pairs(requests: DataFrame, reservations: DataFrame) -> DataFrame:
    """Distinct (passenger_id, flight_id) named by requests that match a reservation."""
    booked = requests.filter(F.col("booking_seq").isNotNull()).select("booking_seq").distinct()
    return (
        reservations.select("booking_seq", "passenger_id", "flight_id")
        .join(booked, "booking_seq", "left_semi")
        .select("passenger_id", "flight_id")
        .distinct()
    )


def apply_check_ins(manifest: DataFrame, pairs: DataFrame) -> DataFrame:
    """Set checked_in = 1 on every manifest seat of a named (passenger, flight); keep the rest."""
    flagged = pairs.select("passenger_id", "flight_id", F.lit(1).alias("_hit"))
    joined = manifest.join(flagged, ["passenger_id", "flight_id"], "left")
    return joined.select(
        *[c for c in MANIFEST_COLUMNS if c != "checked_in"],
        F.greatest(F.col("checked_in"), F.coalesce("_hit", F.lit(0))).cast("int").alias("checked_in"),
    )


def check_in_batch(manifest: DataFrame, reservations: DataFrame, requests: DataFrame) -> DataFrame:
    return apply_check_ins(manifest, checked_in_pairs(requests, reservations))


def check_in_passenger(manifest: DataFrame, passenger_id: int, flight_id: int) -> DataFrame:
    """The manifest with every seat of one passenger on one flight checked in; an unknown pair changes nothing."""
    named = (F.col("passenger_id") == passenger_id) & (F.col("flight_id") == flight_id)
    return manifest.withColumn("checked_in", F.when(named, 1).otherwise(F.col("checked_in")))


def no_show_passengers(checked: DataFrame) -> DataFrame:
    per = checked.groupBy("passenger_id", "flight_id", "departure").agg(
        F.max("checked_in").alias("any_in"), F.count(F.lit(1)).alias("seats")
    )
    return per.filter(F.col("any_in") == 0).select("passenger_id", "flight_id", "departure", "seats")


def checkin_rate_by_flight(checked: DataFrame) -> DataFrame:
    per = checked.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("seats_sold"), F.sum("checked_in").cast("bigint").alias("checked_in")
    )
    return per.withColumn("rate", F.col("checked_in") / F.col("seats_sold").cast("double"))


def unmatched_checkin_requests(requests: DataFrame, clean: DataFrame, reservations: DataFrame) -> DataFrame:
    """Requests naming no confirmed reservation, with the reason."""
    reqs = distinct_requests(requests).select("request_id", "booking_seq")
    unmatched = reqs.join(reservations.select("booking_seq"), "booking_seq", "left_anti")
    with_status = unmatched.join(clean.select("booking_seq", "status"), "booking_seq", "left")
    reason = (
        F.when(F.col("booking_seq").isNull(), "no_reference")
        .when(F.col("status").isNull(), "not_a_booking")
        .when(F.col("status") != "valid", "rejected")
        .otherwise("not_confirmed")
    )
    return with_status.select("request_id", "booking_seq", reason.alias("reason"))


def _minutes_between(earlier: str, later: str) -> Column:
    return F.floor((micros(later) - micros(earlier)) / F.lit(60_000_000)).cast("bigint")


def late_checkin_requests(requests: DataFrame, reservations: DataFrame) -> DataFrame:
    """Matched requests made after their flight's departure."""
    reqs = distinct_requests(requests).filter(F.col("booking_seq").isNotNull())
    joined = reqs.join(reservations.select("booking_seq", "flight_id", "departure"), "booking_seq")
    late = joined.filter(F.col("requested_at") > F.col("departure"))
    return late.select(
        "request_id", "booking_seq", "flight_id", "departure", "requested_at",
        _minutes_between("departure", "requested_at").alias("minutes_late"),
    )


def late_arrival_quarantine(requests: DataFrame, late_after_minutes: int = LATE_AFTER_MINUTES) -> DataFrame:
    """Requests that arrive more than two hours behind the newest request already received.

    For each row, M is the largest requested_at among rows received strictly
    earlier. Rows are split into hourly blocks of received_at: the running
    maximum is taken inside each block, and the maxima of earlier blocks come
    from a prefix maximum over the small per-hour table, so arrival order is
    never funnelled through one task.
    """
    reqs = distinct_requests(requests).withColumns(
        {"_rmic": micros("received_at"), "_qmic": micros("requested_at")}
    )
    hour = F.floor(F.col("_rmic") / F.lit(3_600_000_000))
    reqs = reqs.withColumn("_blk", hour)
    inside = Window.partitionBy("_blk").orderBy("_rmic").rangeBetween(Window.unboundedPreceding, -1)
    reqs = reqs.withColumn("_m_in", F.max("_qmic").over(inside))
    blocks = reqs.groupBy("_blk").agg(F.max("_qmic").alias("_bmax"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_m_before", F.max("_bmax").over(before)).drop("_bmax")
    joined = reqs.join(blocks, "_blk")
    m = F.greatest("_m_in", "_m_before")
    late = joined.withColumn("_m", m).filter(
        F.col("_m") - F.col("_qmic") > F.lit(late_after_minutes * 60_000_000)
    )
    return late.select(
        "request_id", "booking_seq", "requested_at", "received_at",
        F.floor((F.col("_m") - F.col("_qmic")) / F.lit(60_000_000)).cast("bigint").alias("lateness_minutes"),
    )


def first_checkin_per_booking(requests: DataFrame) -> DataFrame:
    """First request (earliest requested_at, then smallest request_id) per booking."""
    reqs = distinct_requests(requests).filter(F.col("booking_seq").isNotNull())
    per = reqs.groupBy("booking_seq").agg(
        F.min(F.struct("requested_at", "request_id", "channel")).alias("first"),
        F.count(F.lit(1)).alias("requests"),
    )
    return per.select(
        "booking_seq", "first.request_id", "first.requested_at", "first.channel", "requests"
    )


def checkin_by_channel(requests: DataFrame) -> DataFrame:
    reqs = distinct_requests(requests)
    return reqs.groupBy(F.to_date("requested_at").alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("requests")
    )


def checkin_hourly_counts(log: DataFrame) -> DataFrame:
    """Distinct requests and bookings per hour of requested_at."""
    reqs = distinct_requests(log)
    return reqs.groupBy(hour_start("requested_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("booking_seq").alias("bookings")
    )


# Reference SQL (DuckDB) over the checkin_requests view.
_DISTINCT_REQUESTS = "(SELECT DISTINCT ON (request_id) * FROM checkin_requests)"
CHECKIN_BY_CHANNEL_SQL = f"""
SELECT CAST(requested_at AS DATE) AS day, channel, count(*) AS requests
FROM {_DISTINCT_REQUESTS} GROUP BY ALL
"""
FIRST_CHECKIN_PER_BOOKING_SQL = f"""
SELECT booking_seq, request_id, requested_at, channel, requests FROM (
  SELECT *, row_number() OVER (PARTITION BY booking_seq ORDER BY requested_at, request_id) AS k,
         count(*) OVER (PARTITION BY booking_seq) AS requests
  FROM {_DISTINCT_REQUESTS} WHERE booking_seq IS NOT NULL
) WHERE k = 1
"""
LATE_ARRIVAL_QUARANTINE_SQL = f"""
WITH r AS {_DISTINCT_REQUESTS},
m AS (
  SELECT r.*, (SELECT max(e.requested_at) FROM r e WHERE e.received_at < r.received_at) AS newest
  FROM r
)
SELECT request_id, booking_seq, requested_at, received_at,
  CAST(floor(date_diff('second', requested_at, newest) / 60) AS BIGINT) AS lateness_minutes
FROM m WHERE newest - requested_at > INTERVAL 2 HOUR
"""
CHECKIN_HOURLY_SQL = f"""
SELECT date_trunc('hour', requested_at) AS window_start, count(*) AS requests,
  count(DISTINCT booking_seq) AS bookings
FROM {_DISTINCT_REQUESTS} GROUP BY ALL
"""
