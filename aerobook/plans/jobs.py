"""Ready-to-run jobs: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the input tables as Parquet (``pnr_rows``, ``airport_lines``,
``checkin_requests``, ``timetable``, ``profiles``, ``tickets``). Jobs of one
session share one pipeline per folder, so its derived tables are built once.
Jobs with parameters take them as keyword arguments; without them, values are
chosen from the data (for example the busiest route), so every job can run on
any folder.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerobook.operators import (
    checkin,
    cleaning,
    estimates,
    exports_quality,
    followup,
    ground,
    integrity,
    network,
    packing,
    passengers,
    places,
    rebooking,
    reports,
    reseating,
    risk,
)
from aerobook.plans import batch, updates
from aerobook.plans.pipeline import BookingPipeline
from aerobook.plans.scratch import scratch_dir
from aerobook.sources import exports
from aerobook.sources import airports as airport_list
from aerobook.sources.sinks import materialize, write_table
from aerobook.sources.tables import read_table, table_path, table_version
from aerobook.streaming import bookings as ingest
from aerobook.streaming import checkins
from aerobook.sources.workbook import RAW_BOOKING_SCHEMA, missing_booking_fields

_PIPELINES: dict[tuple, BookingPipeline] = {}


def pipeline(spark: SparkSession, folder: str) -> BookingPipeline:
    key = (spark.sparkContext.applicationId, folder, table_version(spark, table_path(folder, "pnr_rows")))
    if key not in _PIPELINES:
        _PIPELINES[key] = BookingPipeline.from_folder(spark, folder)
    return _PIPELINES[key]


def _busiest_route(p: BookingPipeline) -> tuple[str, str]:
    row = (
        p.placed.filter(F.col("queue_pos").isNotNull())
        .groupBy("origin", "dest").agg(F.sum("party_size").alias("n"))
        .orderBy(F.desc("n"), "origin", "dest").first()
    )
    return row["origin"], row["dest"]


def _first_days(p: BookingPipeline, n: int) -> list[dt.date]:
    rows = p.valid.select("travel_day").distinct().orderBy("travel_day").limit(n).collect()
    return [r["travel_day"] for r in rows]


def _store(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None = None, by: list[str] | None = None) -> DataFrame:
    """Write a job's result to ``out_dir``, or to a new folder of this run, and read it back."""
    path = out_dir or scratch_dir(spark, name)
    write_table(df, path, by)
    return spark.read.parquet(path).select(*df.columns)


# --- workbook ingest and cleaning ---------------------------------------------------------

def assemble_booking_rows(spark, folder):
    return pipeline(spark, folder).raw.select(*RAW_BOOKING_SCHEMA.fieldNames())


def clean_bookings(spark, folder):
    return pipeline(spark, folder).clean.select(*cleaning.CLEAN_COLUMNS)


def register_passengers(spark, folder):
    return pipeline(spark, folder).passengers


def served_airports(spark, folder):
    return packing.served_airports(pipeline(spark, folder).valid)


def travel_dates(spark, folder):
    return packing.travel_dates(pipeline(spark, folder).valid)


def load_airport_list(spark, folder):
    return airport_list.load_airport_list(read_table(spark, folder, "airport_lines"))


def unlisted_airports(spark, folder):
    airports = airport_list.load_airport_list(read_table(spark, folder, "airport_lines"))
    return reports.unlisted_airports(pipeline(spark, folder).valid, airports)


def rejection_summary(spark, folder):
    return reports.rejection_summary(pipeline(spark, folder).clean)


def resubmitted_bookings(spark, folder):
    raw = assemble_booking_rows(spark, folder)
    return reports.resubmitted_bookings(raw, RAW_BOOKING_SCHEMA.fieldNames()[1:])


def booking_missing_fields(spark, folder):
    return missing_booking_fields(read_table(spark, folder, "pnr_rows"))


def booking_field_width_violations(spark, folder):
    return reports.booking_field_width_violations(assemble_booking_rows(spark, folder))


# --- allocation and stored tables ---------------------------------------------------------

def allocate_parties(spark, folder):
    return pipeline(spark, folder).allocation


def route_demand(spark, folder):
    return packing.route_demand(pipeline(spark, folder).placed)


def build_flights(spark, folder):
    return pipeline(spark, folder).flights


def build_reservations(spark, folder):
    return pipeline(spark, folder).reservations


def assign_seats(spark, folder):
    return pipeline(spark, folder).assignments


def build_seat_inventory(spark, folder):
    return pipeline(spark, folder).inventory


def build_manifest(spark, folder):
    return pipeline(spark, folder).manifest


_STORED_RUNS: dict[tuple, str] = {}


def _run_key(spark, folder) -> tuple:
    versions = (table_version(spark, table_path(folder, name)) for name in ("pnr_rows", "airport_lines"))
    return spark.sparkContext.applicationId, folder, *versions


def reservation_batch_run(spark, folder, out_dir: str | None = None):
    out_dir = out_dir or scratch_dir(spark, "batch")
    counts = batch.reservation_batch_run(
        spark, read_table(spark, folder, "airport_lines"), read_table(spark, folder, "pnr_rows"), out_dir
    )
    _STORED_RUNS[_run_key(spark, folder)] = out_dir
    return counts


def _stored_run(spark, folder) -> str:
    """Where this session's batch run over the present input is stored; without one, it runs first."""
    if _run_key(spark, folder) not in _STORED_RUNS:
        reservation_batch_run(spark, folder)
    return _STORED_RUNS[_run_key(spark, folder)]


def built_table_integrity(spark, folder, out_dir: str | None = None):
    """Checks over the tables of the batch run stored under ``out_dir``, by default over this session's own."""
    return integrity.built_table_integrity(batch.stored_tables(spark, out_dir or _stored_run(spark, folder)))


def declared_column_violations(spark, folder, out_dir: str | None = None):
    """Values of the exports and of a stored run that break the declared NOT NULL, type or width."""
    stored = batch.stored_tables(spark, out_dir or _stored_run(spark, folder))
    exported = {name: read_table(spark, folder, name) for name in ("timetable", "profiles", "tickets")}
    return integrity.declared_column_violations(exported | {name: stored[name] for name in ("airports", "passengers", "seats", "flights", "reservations")})


def _middle_file(pnr_rows: DataFrame) -> str:
    mid = pnr_rows.select(F.percentile_approx("row_seq", 0.5).alias("m")).first()["m"]
    return pnr_rows.filter(F.col("row_seq") >= mid).agg(F.min("file_name")).first()[0]


def upsert_passenger_register(spark, folder, split_file: str | None = None, out_dir: str | None = None):
    pnr = read_table(spark, folder, "pnr_rows")
    split_file = split_file or _middle_file(pnr)
    return batch.upsert_passenger_register(spark, pnr, split_file, out_dir or scratch_dir(spark, "register"))


def _last_file(pnr_rows: DataFrame) -> str:
    return pnr_rows.agg(F.max("file_name")).first()[0]


def incremental_allocation(spark, folder, split_file: str | None = None, out_dir: str | None = None):
    """Store a run over the files before ``split_file`` (default: the last file), then add the others to it."""
    pnr, out_dir = read_table(spark, folder, "pnr_rows"), out_dir or scratch_dir(spark, "incremental")
    split_file = split_file or _last_file(pnr)
    batch.store_run(BookingPipeline(spark, pnr.filter(F.col("file_name") < split_file)), read_table(spark, folder, "airport_lines"), out_dir)
    updates.add_delivery(spark, out_dir, pnr.filter(F.col("file_name") >= split_file))
    return updates.seated_travellers(spark, out_dir)


def flight_manifest_changes(spark, folder, split_file: str | None = None, received_before: str = "2026-05-01 00:00:00", out_dir: str | None = None):
    """What changed on the checked-in manifest since the run over earlier files and requests.

    Both manifests and the changes are stored side by side under ``out_dir``. Seats
    are compared by passenger number, which both runs share, so that names and
    addresses are only joined to what is stored.
    """
    p, out_dir = pipeline(spark, folder), out_dir or scratch_dir(spark, "changes")
    manifest, reservations = updates.run_before(p, split_file or _last_file(p.pnr_rows))
    early = _requests(spark, folder).filter(F.col("received_at") < F.lit(received_before).cast("timestamp_ntz"))
    earlier, later = materialize(checkin.check_in_batch(manifest, reservations, early)), materialize(_checked_in(spark, folder))
    for name, checked in {"earlier": earlier, "later": later}.items():
        write_table(followup.manifest_with_holders(checked, p.passengers), os.path.join(out_dir, name))
    changes = followup.manifest_changes(earlier, later, ["passenger_id"])
    return _store(spark, followup.changes_with_holders(changes, p.passengers), "feed", os.path.join(out_dir, "feed"))


def unroutable_bookings(spark, folder):
    return packing.unroutable_bookings(pipeline(spark, folder).placed)


def route_day_summary(spark, folder):
    return packing.route_day_summary(pipeline(spark, folder).placed)


def allocation_what_if(spark, folder, capacity: int = 300, threshold: int = 150, slots: int = 18):
    from aerobook.config import AllocationConfig

    p = pipeline(spark, folder)
    config = AllocationConfig(capacity=capacity, threshold=threshold, slots=slots)
    needed = p.valid.select("booking_seq", *cleaning.ROUTE_DAY, "booking_time", "party_size")
    return packing.route_day_summary(packing.place_bookings(needed, config))


def rebook_cancelled_parties(spark, folder):
    p = pipeline(spark, folder)
    return rebooking.rebook_cancelled_parties(p.placed, p.flights, p.config.capacity)


def impossible_reservations(spark, folder):
    p = pipeline(spark, folder)
    return followup.impossible_reservations(p.reservations, passengers.merge_duplicate_passengers(p.passengers))


def store_tables_for_lookup(spark, folder, out_dir: str | None = None):
    """Store flights, reservations, seat inventory, manifest and passengers under ``out_dir`` for lookups of a few rows."""
    return batch.store_tables_for_lookup(pipeline(spark, folder), out_dir or scratch_dir(spark, "lookup"))


def store_tables_for_joins(spark, folder, out_dir: str | None = None, buckets: int = 4):
    """Store flights, reservations, seat assignments and manifest under ``out_dir`` for joins by flight without a shuffle."""
    return batch.store_tables_for_joins(pipeline(spark, folder), out_dir or scratch_dir(spark, "joins"), buckets)


def booking_confirmations(spark, folder):
    p = pipeline(spark, folder)
    return followup.booking_confirmations(p.clean, p.placed, p.reservations, p.assignments)


def seat_map_usage(spark, folder):
    p = pipeline(spark, folder)
    return followup.seat_map_usage(p.assignments, p.placed, p.seat_map)


def merge_duplicate_passengers(spark, folder, out_dir: str | None = None):
    return _store(spark, passengers.merge_duplicate_passengers(pipeline(spark, folder).passengers), "persons", out_dir)


# --- reports over the built tables ---------------------------------------------------------

def cabin_moves(spark, folder):
    return reports.cabin_moves(pipeline(spark, folder).assignments)


def load_factor_by_flight(spark, folder):
    p = pipeline(spark, folder)
    return reports.load_factor_by_flight(p.flights, p.manifest, p.config.capacity)


def daily_seats_by_origin(spark, folder):
    p = pipeline(spark, folder)
    return reports.daily_seats_by_origin(p.flights, p.manifest)


def departure_hour_profile(spark, folder):
    p = pipeline(spark, folder)
    return reports.departure_hour_profile(p.flights, p.manifest)


def frequent_flyers(spark, folder, k: int = 20):
    p = pipeline(spark, folder)
    return reports.frequent_flyers(p.parties, p.passengers, k)


def near_duplicate_passengers(spark, folder):
    return passengers.near_duplicate_passengers(pipeline(spark, folder).passengers)


def party_size_outcomes(spark, folder):
    return reports.party_size_outcomes(pipeline(spark, folder).placed)


def cancelled_demand_by_route(spark, folder):
    return reports.cancelled_demand_by_route(pipeline(spark, folder).placed)


def booking_time_profile(spark, folder):
    return reports.booking_time_profile(pipeline(spark, folder).valid)


def flight_schedule(spark, folder, a: str | None = None, b: str | None = None, days=None):
    p = pipeline(spark, folder)
    if a is None or b is None:
        a, b = _busiest_route(p)
    days = days if days is not None else _first_days(p, 2)
    return reports.flight_schedule(p.flights, a, b, days)


def top_routes(spark, folder, start=None, days: int = 7, k: int = 3):
    p = pipeline(spark, folder)
    start = start or _first_days(p, 1)[0]
    return reports.top_routes(p.manifest, start, days, k)


def next_available_flight(spark, folder, origin: str | None = None, dest: str | None = None):
    p = pipeline(spark, folder)
    if origin is None or dest is None:
        origin, dest = _busiest_route(p)
    return reports.next_available_flight(p.flights, p.assignments, origin, dest, p.config.layout)


def occupancy_between(spark, folder, a: str | None = None, b: str | None = None):
    p = pipeline(spark, folder)
    if a is None or b is None:
        a, b = _busiest_route(p)
    return reports.occupancy_between(p.manifest, a, b, p.config.capacity)


def seats_sold_by_route(spark, folder):
    return reports.seats_sold_by_route(pipeline(spark, folder).manifest)


def remaining_seats(spark, folder):
    p = pipeline(spark, folder)
    return reports.remaining_seats(p.flights, p.assignments, p.config.layout)


def route_occupancy(spark, folder):
    p = pipeline(spark, folder)
    return reports.route_occupancy(p.manifest, p.config.capacity)


def vacant_seats_by_cabin(spark, folder):
    p = pipeline(spark, folder)
    return reports.vacant_seats_by_cabin(p.flights, p.assignments, p.config.layout)


def weekly_top_routes(spark, folder):
    return reports.weekly_top_routes(pipeline(spark, folder).manifest)


def seats_sold_by_cabin(spark, folder):
    p = pipeline(spark, folder)
    return reports.seats_sold_by_cabin(p.assignments, p.flights)


def route_network_hops(spark, folder):
    return network.route_network_hops(pipeline(spark, folder).reservations)


# --- check-in -----------------------------------------------------------------------------

def _checked_in(spark, folder):
    p = pipeline(spark, folder)
    return checkin.check_in_batch(p.manifest, p.reservations, _requests(spark, folder))


def _requests(spark, folder):
    return read_table(spark, folder, "checkin_requests")


def check_in_batch(spark, folder, out_dir: str | None = None):
    """The manifest after all requests, stored apart from the one it was read from."""
    return _store(spark, _checked_in(spark, folder), "checked-manifest", out_dir)


def check_in_passenger(spark, folder, passenger_id: int | None = None, flight_id: int | None = None, out_dir: str | None = None):
    """Check in one passenger (by default the first one of the first flight) in the stored manifest."""
    manifest = pipeline(spark, folder).manifest
    if passenger_id is None or flight_id is None:
        first = manifest.agg(F.min(F.struct("flight_id", "passenger_id")).alias("k")).select("k.*").first()
        flight_id, passenger_id = first.flight_id, first.passenger_id
    return batch.check_in_at_counter(manifest, out_dir or scratch_dir(spark, "counter"), passenger_id, flight_id)


def boarding_lists(spark, folder, out_dir: str | None = None):
    """Boarding lists, stored by travel day so that one day is read without the others."""
    lists = followup.boarding_lists(_checked_in(spark, folder), pipeline(spark, folder).passengers)
    return _store(spark, lists.hint("rebalance", "travel_day"), "boarding", out_dir, ["travel_day"])


def no_show_passengers(spark, folder):
    return checkin.no_show_passengers(_checked_in(spark, folder))


def checkin_rate_by_flight(spark, folder):
    return checkin.checkin_rate_by_flight(_checked_in(spark, folder))


def unmatched_checkin_requests(spark, folder, out_dir: str | None = None):
    p = pipeline(spark, folder)
    unmatched = checkin.unmatched_checkin_requests(_requests(spark, folder), p.clean, p.reservations)
    return _store(spark, unmatched, "unmatched-requests", out_dir)


def late_checkin_requests(spark, folder):
    return checkin.late_checkin_requests(_requests(spark, folder), pipeline(spark, folder).reservations)


def late_arrival_quarantine(spark, folder, out_dir: str | None = None):
    return _store(spark, checkin.late_arrival_quarantine(_requests(spark, folder)), "late-requests", out_dir)


def first_checkin_per_booking(spark, folder):
    return checkin.first_checkin_per_booking(_requests(spark, folder))


def checkin_by_channel(spark, folder):
    return checkin.checkin_by_channel(_requests(spark, folder))


# --- streams over stored tables -------------------------------------------------------------
#
# Each reads the files of a stored table as a stream until none is left. ``out_dir``
# keeps what it stores and its checkpoint: a second call goes on where the first stopped.

def _files_of(folder: str, name: str) -> str:
    """A pattern that only the stored table matches; a stream reads a single file by pattern, but not by its plain path."""
    path = table_path(folder, name)
    return f"{path[:-1]}[{path[-1]}]"


def check_in_stream(spark, folder, out_dir: str | None = None, files_per_batch: int | None = None):
    """The manifest after a stream of all check-in requests."""
    p, out_dir = pipeline(spark, folder), out_dir or scratch_dir(spark, "checkin")
    log, checkpoint = os.path.join(out_dir, "log"), os.path.join(out_dir, "checkpoint")
    checkins.start_check_in_stream(
        spark, _files_of(folder, "checkin_requests"), p.reservations, log, checkpoint, files_per_batch
    ).awaitTermination()
    return checkins.manifest_with_log(p.manifest, spark.read.parquet(log))


def checkin_stream_hourly_table(spark, folder, out_dir: str | None = None, files_per_batch: int | None = None):
    """Requests and bookings per hour, in a stored table that every micro-batch updates."""
    out_dir = out_dir or scratch_dir(spark, "hourly")
    checkins.start_hourly_count_stream(
        spark, _files_of(folder, "checkin_requests"), out_dir, os.path.join(out_dir, "checkpoint"), files_per_batch
    ).awaitTermination()
    return checkins.hourly_counts(spark, out_dir)


def streaming_booking_ingest(spark, folder, out_dir: str | None = None, files_per_batch: int | None = None):
    """Cleaned bookings, ingested as a stream; with ``files_per_batch``, files must hold whole workbooks."""
    out_dir = out_dir or scratch_dir(spark, "ingest")
    ingest.start_booking_ingest(
        spark, _files_of(folder, "pnr_rows"), out_dir, os.path.join(out_dir, "checkpoint"), files_per_batch
    ).awaitTermination()
    return ingest.stored_bookings(spark, out_dir)


def no_show_risk_model(spark, folder):
    p = pipeline(spark, folder)
    return risk.no_show_risk_model(p.reservations, _checked_in(spark, folder), read_table(spark, folder, "booking_sales"))


# --- exports ------------------------------------------------------------------------------

def _timetable(spark, folder):
    return exports.load_timetable(read_table(spark, folder, "timetable"))


def _profiles(spark, folder):
    return exports.load_profiles(read_table(spark, folder, "profiles"))


def _tickets(spark, folder):
    return exports.load_tickets(read_table(spark, folder, "tickets"))


def _store_typed(spark, typed: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Store a typed export, and its rows with parse errors once more as a quarantine table beside it."""
    base = out_dir or scratch_dir(spark, name)
    stored = _store(spark, typed, name, os.path.join(base, "typed"))
    write_table(exports.quarantined(stored), os.path.join(base, "quarantine"))
    return stored


def load_timetable(spark, folder, out_dir: str | None = None):
    return _store_typed(spark, _timetable(spark, folder), "timetable", out_dir)


def load_profiles(spark, folder, out_dir: str | None = None):
    return _store_typed(spark, _profiles(spark, folder), "profiles", out_dir)


def load_tickets(spark, folder, out_dir: str | None = None):
    return _store_typed(spark, _tickets(spark, folder), "tickets", out_dir)


def export_load_run(spark, folder, out_dir: str | None = None):
    """Load the three exports into tables whose keys and references hold; count rows by outcome."""
    return batch.run_export_load(
        _timetable(spark, folder), _profiles(spark, folder), _tickets(spark, folder), out_dir or scratch_dir(spark, "exports")
    )


def timetable_anomalies(spark, folder):
    return exports_quality.timetable_anomalies(_timetable(spark, folder))


def timetable_slot_conflicts(spark, folder):
    return exports_quality.timetable_slot_conflicts(_timetable(spark, folder))


def profile_key_conflicts(spark, folder):
    return exports_quality.profile_key_conflicts(read_table(spark, folder, "profiles"))


def duplicate_profile_identities(spark, folder):
    return exports_quality.duplicate_profile_identities(read_table(spark, folder, "profiles"))


def double_booked_ticket_seats(spark, folder):
    return exports_quality.double_booked_ticket_seats(_tickets(spark, folder))


def ticket_orphans(spark, folder):
    return exports_quality.ticket_orphans(
        read_table(spark, folder, "tickets"), read_table(spark, folder, "timetable"),
        read_table(spark, folder, "profiles"),
    )


def profile_unknown_flights(spark, folder):
    return exports_quality.profile_unknown_flights(
        read_table(spark, folder, "profiles"), read_table(spark, folder, "timetable")
    )


def rebook_cancelled_flights(spark, folder):
    return rebooking.rebook_cancelled_flights(_timetable(spark, folder), _tickets(spark, folder))


def resolve_airport_codes(spark, folder, out_dir: str | None = None):
    """Airport codes of every timetable flight; place names, and both exports with codes, are stored under ``out_dir``."""
    base, timetable, tickets = out_dir or scratch_dir(spark, "places"), _timetable(spark, folder), _tickets(spark, folder)
    codes = _store(spark, places.place_codes(timetable, tickets), "places", os.path.join(base, "places"))
    write_table(codes.filter("code IS NULL").select("place"), os.path.join(base, "places_without_code"))
    write_table(places.with_airport_codes(tickets, codes), os.path.join(base, "tickets"))
    flights = _store(spark, places.with_airport_codes(timetable, codes), "timetable", os.path.join(base, "timetable"))
    return flights.select("flight_code", "origin_code", "dest_code")


def _timetable_under_codes(spark, folder):
    timetable = _timetable(spark, folder)
    return places.under_codes(timetable, materialize(places.place_codes(timetable, _tickets(spark, folder))))


def assign_gates(spark, folder, out_dir: str | None = None):
    return _store(spark, ground.assign_gates(_timetable_under_codes(spark, folder)), "gates", out_dir)


def aircraft_needed(spark, folder):
    return ground.aircraft_needed(_timetable_under_codes(spark, folder))


def reseat_double_booked_tickets(spark, folder, out_dir: str | None = None):
    """New seats of all tickets. The export with its new seats, and the tickets left without one, are stored under ``out_dir``."""
    base, tickets = out_dir or scratch_dir(spark, "seats"), _tickets(spark, folder)
    seats = _store(spark, reseating.reseat_double_booked_tickets(tickets, _timetable(spark, folder)), "moves", os.path.join(base, "moves"))
    write_table(seats.filter("new_seat_no IS NULL"), os.path.join(base, "tickets_without_seat"))
    same = [tickets[c].eqNullSafe(seats[c]) for c in reseating.TICKET]
    write_table(tickets.join(seats, same).select(*[tickets[c] for c in tickets.columns], "new_seat_no"), os.path.join(base, "tickets"))
    return seats


def flight_service_counts(spark, folder):
    return exports_quality.flight_service_counts(_tickets(spark, folder))


def ticket_sales_vs_capacity(spark, folder):
    return exports_quality.ticket_sales_vs_capacity(_tickets(spark, folder), _timetable(spark, folder))


def gate_conflicts(spark, folder):
    return exports_quality.gate_conflicts(_tickets(spark, folder))


def ticket_timetable_mismatch(spark, folder):
    return exports_quality.ticket_timetable_mismatch(_tickets(spark, folder), _timetable(spark, folder))


def passenger_itineraries(spark, folder):
    return exports_quality.passenger_itineraries(
        _tickets(spark, folder), _profiles(spark, folder), _timetable(spark, folder)
    )


def timetable_connections(spark, folder):
    return network.timetable_connections(_timetable(spark, folder))


def earliest_arrival_paths(spark, folder, origin: str | None = None, start=None):
    tt = _timetable(spark, folder)
    usable = network.usable_timetable(tt)
    if origin is None:
        origin = (
            usable.groupBy("origin").count().orderBy(F.desc("count"), "origin").first()["origin"]
        )
    if start is None:
        start = usable.filter(F.col("origin") == origin).agg(F.min("departure")).first()[0]
    return network.earliest_arrival_paths(tt, origin, start)


def carrier_status_share(spark, folder):
    return exports_quality.carrier_status_share(read_table(spark, folder, "timetable"))


def timetable_airport_traffic(spark, folder):
    return exports_quality.timetable_airport_traffic(_timetable(spark, folder))


# --- estimates ----------------------------------------------------------------------------

def approx_distinct_travellers_by_route(spark, folder):
    return estimates.approx_distinct_travellers_by_route(pipeline(spark, folder).reservations)


def approx_booking_time_quantiles(spark, folder):
    return estimates.approx_booking_time_quantiles(pipeline(spark, folder).placed)


def approx_frequent_identities(spark, folder):
    return estimates.frequent_identities(pipeline(spark, folder).valid)


def route_demand_forecast(spark, folder):
    return estimates.route_demand_forecast(route_demand(spark, folder), travel_dates(spark, folder))
