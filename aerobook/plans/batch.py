"""The batch run from raw inputs to the seven stored tables, and its incremental forms."""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerobook.config import AllocationConfig
from aerobook.operators import checkin, cleaning, inventory, packing, passengers, schedule, seating
from aerobook.operators.export_load import PROFILE_UNIQUE, TIMETABLE_UNIQUE, settle_rows
from aerobook.plans.pipeline import BookingPipeline
from aerobook.sources.airports import load_airport_list
from aerobook.sources.sinks import materialize, write_table
from aerobook.sources.tables import path_exists
from aerobook.sources.workbook import assemble_booking_rows

STORED_TABLES = ["airports", "passengers", "seats", "flights", "reservations", "seat_inventory", "manifest"]


def day_tables(flights: DataFrame, parties: DataFrame, seated: DataFrame, seat_map: DataFrame) -> dict[str, DataFrame]:
    """The tables stored in one folder per ``travel_day``, so that one day is read or replaced without the others."""
    day = F.to_date("departure").alias("travel_day")
    return {
        "flights": flights,
        "reservations": inventory.build_reservations(parties).select("*", day),
        "seat_inventory": inventory.build_seat_inventory(flights, seat_map, seated, keep=["travel_day"]),
        "manifest": inventory.build_manifest(seated).select("*", day),
        "seat_assignments": seated.select(*seating.ASSIGNMENT_COLUMNS, day),
    }


#: The order in which each stored table is laid out, by what its rows are looked up.
LOOKUP_ORDER = {
    "flights": ["travel_day", "origin", "dest", "leg"],
    "reservations": ["travel_day", "flight_id", "booking_seq"],
    "seat_inventory": ["travel_day", "flight_id", "seat_number"],
    "manifest": ["travel_day", "flight_id", "passenger_id"],
    "passengers": ["last_name", "first_name", "address", "age"],
}


def store_tables_for_lookup(p: BookingPipeline, out_dir: str) -> DataFrame:
    """Store the built tables so that one day, flight, passenger or identity is read without the rest.

    Tables of flights lie in one folder per travel day. Within a day, and for all
    passengers, each file holds one range of ``LOOKUP_ORDER`` in that order, so a
    filter on those columns skips all other files and row groups by their
    statistics. A second run replaces the tables. Returns (table_name, travel_day, row_count).
    """
    tables = day_tables(p.flights, p.parties, p.seated, p.seat_map) | {"passengers": p.passengers}
    counts = []
    for name, order in LOOKUP_ORDER.items():
        path, by = os.path.join(out_dir, name), ["travel_day"] if order[0] == "travel_day" else []
        write_table(tables[name].repartitionByRange(*order).sortWithinPartitions(*order), path, by)
        day = F.col("travel_day") if by else F.lit(None).cast("date")
        counts.append(p.spark.read.parquet(path).groupBy(F.lit(name).alias("table_name"), day.alias("travel_day")).agg(F.count("*").alias("row_count")))
    return reduce(DataFrame.unionByName, counts)


#: Tables that are joined with each other by flight.
JOINED_BY_FLIGHT = ["flights", "reservations", "seat_assignments", "manifest"]


def bucketed_table(spark: SparkSession, path: str, buckets: int, schema: StructType) -> str:
    """The catalog's name for the table at ``path``, entered if it is new. The name follows from the path."""
    table = f"by_flight_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY (travel_day) "
        f"CLUSTERED BY (flight_id) SORTED BY (flight_id) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return table


def bucketed_path(out_dir: str, buckets: int, name: str) -> str:
    return os.path.join(out_dir, f"buckets-{buckets}", name)


def open_tables_for_joins(spark: SparkSession, out_dir: str, buckets: int = 4) -> dict[str, DataFrame]:
    """The tables stored by ``store_tables_for_joins`` with the same ``out_dir`` and ``buckets``, in any session."""
    opened = {}
    for name in JOINED_BY_FLIGHT:
        path = bucketed_path(out_dir, buckets, name)
        table = bucketed_table(spark, path, buckets, spark.read.parquet(path).schema)
        spark.sql(f"MSCK REPAIR TABLE {table}")
        opened[name] = spark.table(table)
    return opened


def store_tables_for_joins(p: BookingPipeline, out_dir: str, buckets: int = 4) -> DataFrame:
    """Store the tables of flights so that they join by ``flight_id`` without a shuffle, for any range of travel days.

    Each travel day is a folder with up to ``buckets`` files, and a flight has the
    same bucket in every table. The default suits small tables; on a cluster choose
    ``buckets`` so that one holds a few hundred MB of the days usually read together. A second run replaces the rows. For joins on
    ``flight_id`` and further columns, set
    ``spark.sql.requireAllClusterKeysForCoPartition`` to false. Returns (table_name, row_count).
    """
    built = day_tables(p.flights, p.parties, p.seated, p.seat_map)
    counts = []
    for name in JOINED_BY_FLIGHT:
        # Columns are stored by position, the folder's column last.
        df = built[name].select(*(c for c in built[name].columns if c != "travel_day"), "travel_day")
        table = bucketed_table(p.spark, bucketed_path(out_dir, buckets, name), buckets, df.schema)
        # A task writes few buckets of few days, and a large bucket is split between tasks, so none has to sort much.
        dealt = df.withColumn("_bucket", F.pmod(F.hash("flight_id"), F.lit(buckets))).hint("rebalance", "travel_day", "_bucket")
        dealt.drop("_bucket").write.insertInto(table, overwrite=True)
        counts.append(p.spark.table(table).select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, counts)


def gathered_by_day(name: str, df: DataFrame) -> DataFrame:
    """Rows of a table of ``day_tables`` with few travel days in each task.

    Tables of seats are the largest. They come in ranges of flights, which lie on
    few days each, so they are not shuffled again.
    """
    return df if name in ("seat_inventory", "manifest", "seat_assignments") else df.hint("rebalance", "travel_day")


def replace_days(df: DataFrame, path: str) -> None:
    """Replace the days that the rows belong to in a table stored by travel day."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("travel_day").parquet(path)


def in_day_order(bookings: DataFrame) -> DataFrame:
    """Bookings as their files are stored: not shuffled by travel day, but sorted, so that readers of some days skip most pages."""
    return bookings.sortWithinPartitions("travel_day")


def store_run(p: BookingPipeline, airport_lines: DataFrame, out_dir: str) -> None:
    """Store a run's tables under ``out_dir``, replacing what an earlier run stored there.

    Beside the seven tables these are rejected and unroutable bookings with their
    reasons, and what later deliveries build on: valid bookings and seat assignments.
    """
    whole = {
        "airports": load_airport_list(airport_lines),
        "passengers": p.passengers,
        "seats": p.seat_map,
        "rejected_bookings": cleaning.rejected_bookings(p.clean),
        "unroutable_bookings": packing.unroutable_bookings(p.placed),
    }
    for name, df in whole.items():
        write_table(df, os.path.join(out_dir, name))
    write_table(in_day_order(p.valid), os.path.join(out_dir, "bookings"))
    for name, df in day_tables(p.flights, p.parties, p.seated, p.seat_map).items():
        write_table(gathered_by_day(name, df), os.path.join(out_dir, name), ["travel_day"])


def reservation_batch_run(
    spark: SparkSession,
    airport_lines: DataFrame,
    pnr_rows: DataFrame,
    out_dir: str,
    config: AllocationConfig | None = None,
) -> DataFrame:
    """Build and store the seven tables under ``out_dir`` (see ``store_run``); return (table_name, row_count)."""
    store_run(BookingPipeline(spark, pnr_rows, config), airport_lines, out_dir)
    counts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in stored_tables(spark, out_dir).items()]
    return reduce(DataFrame.unionByName, counts)


def run_export_load(timetable: DataFrame, profiles: DataFrame, tickets: DataFrame, out_dir: str) -> DataFrame:
    """Store the typed exports under ``out_dir`` so that their declared keys and references hold.

    All other rows go to ``quarantine`` with their outcome. A second run replaces
    the tables. Returns (table_name, outcome, row_count).
    """
    spark = timetable.sparkSession

    def store(name: str, settled: DataFrame) -> tuple[DataFrame, DataFrame]:
        settled = materialize(settled)
        write_table(settled.filter("outcome = 'stored'").drop("outcome", "copies", "parse_errors"), os.path.join(out_dir, name))
        write_table(settled.filter("outcome <> 'stored'"), os.path.join(out_dir, "quarantine", name))
        counts = settled.groupBy(F.lit(name).alias("table_name"), "outcome").agg(F.sum("copies").alias("row_count"))
        return spark.read.parquet(os.path.join(out_dir, name)), counts

    flights, flight_counts = store("timetable", settle_rows(timetable, TIMETABLE_UNIQUE))
    people, people_counts = store("profiles", settle_rows(profiles, PROFILE_UNIQUE))
    known = {"flight_code": flights.select("flight_code"), "ticket_no": people.select("passenger_code")}
    _, ticket_counts = store("tickets", settle_rows(tickets, [], known))
    return flight_counts.unionByName(people_counts).unionByName(ticket_counts)


def check_in_at_counter(manifest: DataFrame, out_dir: str, passenger_id: int, flight_id: int) -> DataFrame:
    """Check in one passenger on one flight in the manifest stored under ``out_dir``; return the new manifest.

    ``manifest`` is stored as version 0 if nothing is there yet. Every call adds
    a version built on the last one and never overwrites the one it reads.
    """
    spark = manifest.sparkSession
    version = lambda n: os.path.join(out_dir, f"version={n:06d}")
    if not path_exists(spark, version(0)):
        manifest.write.parquet(version(0))
    last = 0
    while path_exists(spark, version(last + 1)):
        last += 1
    checkin.check_in_passenger(spark.read.parquet(version(last)), passenger_id, flight_id).write.parquet(version(last + 1))
    return spark.read.parquet(version(last + 1))


STORED_COLUMNS = {
    "flights": schedule.FLIGHT_COLUMNS,
    "reservations": inventory.RESERVATION_COLUMNS,
    "seat_inventory": inventory.INVENTORY_COLUMNS,
    "manifest": inventory.MANIFEST_COLUMNS,
}


def stored_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The seven tables of a stored run, without the columns that only serve their layout."""
    return {name: spark.read.parquet(os.path.join(out_dir, name)).select(*STORED_COLUMNS.get(name, ["*"])) for name in STORED_TABLES}


def upsert_passenger_register(spark: SparkSession, pnr_rows: DataFrame, split_file: str, out_dir: str) -> DataFrame:
    """Store the register of files before ``split_file``, then merge the remaining files into it."""
    first = pnr_rows.filter(F.col("file_name") < split_file)
    second = pnr_rows.filter(F.col("file_name") >= split_file)
    # Stored once per delivery, as numbering and counting both read the bookings.
    stored = lambda rows: cleaning.valid_bookings(materialize(cleaning.clean_bookings(materialize(assemble_booking_rows(rows)))))
    first_valid = stored(first)
    v1 = os.path.join(out_dir, "passengers_v1")
    write_table(passengers.register_passengers(first_valid), v1)
    numbered = first_valid.count()
    merged = passengers.merge_register(spark.read.parquet(v1), stored(second), numbered)
    v2 = os.path.join(out_dir, "passengers_v2")
    write_table(merged, v2)
    return spark.read.parquet(v2)
