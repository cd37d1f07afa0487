"""The booking pipeline as one object of lazily built, shared DataFrames.

``BookingPipeline`` starts from the workbook-row table and exposes every
derived table (raw and clean bookings, packing result, passengers, flights,
reservations, seat assignments, inventory and manifest). Each table is built
once per pipeline and reused by every report that needs it, so one Spark plan
serves many queries.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from aerobook.config import AllocationConfig
from aerobook.operators import cleaning, inventory, packing, passengers, schedule, seating
from aerobook.sources.sinks import materialize
from aerobook.sources.tables import read_table
from aerobook.sources.workbook import assemble_booking_rows


class BookingPipeline:
    def __init__(self, spark: SparkSession, pnr_rows: DataFrame, config: AllocationConfig | None = None):
        self.spark = spark
        self.pnr_rows = pnr_rows
        self.config = config or AllocationConfig()

    @classmethod
    def from_folder(cls, spark: SparkSession, base: str, config: AllocationConfig | None = None):
        return cls(spark, read_table(spark, base, "pnr_rows"), config)

    @cached_property
    def raw(self) -> DataFrame:
        return materialize(assemble_booking_rows(self.pnr_rows, keep_file=True))

    @cached_property
    def clean(self) -> DataFrame:
        return materialize(cleaning.clean_bookings(self.raw))

    @cached_property
    def valid(self) -> DataFrame:
        return cleaning.valid_bookings(self.clean)

    @cached_property
    def placed(self) -> DataFrame:
        return materialize(packing.place_bookings(self.valid.drop("file_name", "status", *cleaning.IDENTITY), self.config))

    @cached_property
    def allocation(self) -> DataFrame:
        return packing.allocate_parties(self.placed)

    @cached_property
    def passengers(self) -> DataFrame:
        return materialize(passengers.register_passengers(self.valid))

    @cached_property
    def flights(self) -> DataFrame:
        return materialize(schedule.build_flights(self.valid, self.placed, self.config))

    @cached_property
    def parties(self) -> DataFrame:
        holders = passengers.booking_holders(self.valid, self.passengers)
        parties = inventory.confirmed_parties(self.placed, holders, self.flights, ["booking_seq"])
        return materialize(parties.select(*inventory.PARTY_COLUMNS))

    @cached_property
    def reservations(self) -> DataFrame:
        return inventory.build_reservations(self.parties)

    @cached_property
    def seat_map(self) -> DataFrame:
        return seating.build_seat_map(self.spark, self.config.layout)

    @cached_property
    def seated(self) -> DataFrame:
        """Seat assignments with the departure and route of their flight."""
        return materialize(seating.assign_seats(self.parties, self.seat_map, self.config.layout, inventory.FLIGHT_DETAILS))

    @cached_property
    def assignments(self) -> DataFrame:
        return self.seated.select(*seating.ASSIGNMENT_COLUMNS)

    @cached_property
    def inventory(self) -> DataFrame:
        return inventory.build_seat_inventory(self.flights, self.seat_map, self.assignments)

    @cached_property
    def manifest(self) -> DataFrame:
        return inventory.build_manifest(self.seated)

    def register_views(self, prefix: str = "") -> list[str]:
        """Register the pipeline's tables as temporary views for ``spark.sql``; returns their names."""
        tables = {
            "raw_bookings": self.raw,
            "bookings": self.clean,
            "allocation": self.allocation,
            "passengers": self.passengers,
            "seats": self.seat_map,
            "flights": self.flights,
            "reservations": self.reservations,
            "seat_assignments": self.assignments,
            "seat_inventory": self.inventory,
            "manifest": self.manifest,
        }
        for name, df in tables.items():
            df.createOrReplaceTempView(prefix + name)
        return [prefix + n for n in tables]
