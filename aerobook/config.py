"""Fixed business rules of the booking system, gathered in one place.

The defaults describe a 300-seat aircraft (50 first, 100 business, 150 economy),
eighteen daily departures per route leaving hourly from 23:00 back to 06:00, and
a demand threshold of 150 waiting passengers before an extra flight is opened.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class CabinBlock:
    """Consecutive seat rows of one cabin.

    ``letters_by_parity`` gives the seat letters used on even rows and on odd
    rows; ``last_row_letters`` overrides the letters of the final row.
    """

    cabin: str
    first_row: int
    last_row: int
    even_letters: str
    odd_letters: str
    last_row_letters: str | None = None

    def seats(self) -> list[str]:
        out = []
        for row in range(self.first_row, self.last_row + 1):
            letters = self.even_letters if row % 2 == 0 else self.odd_letters
            if row == self.last_row and self.last_row_letters is not None:
                letters = self.last_row_letters
            out.extend(f"{row}{letter}" for letter in letters)
        return out


# Seat plan: first class rows 1-12 take A D G K and row 13 only A and K;
# business rows 14-38 take A D F H on even rows and C E G K on odd rows;
# economy rows 39-53 take A to K without I.
DEFAULT_BLOCKS = (
    CabinBlock("first", 1, 13, "ADGK", "ADGK", last_row_letters="AK"),
    CabinBlock("business", 14, 38, "ADFH", "CEGK"),
    CabinBlock("economy", 39, 53, "ABCDEFGHJK", "ABCDEFGHJK"),
)


@dataclass(frozen=True)
class SeatLayout:
    """Ordered cabins of one aircraft; the order is also the fallback order."""

    blocks: tuple[CabinBlock, ...] = DEFAULT_BLOCKS

    @property
    def cabins(self) -> list[str]:
        return [b.cabin for b in self.blocks]

    def capacities(self) -> dict[str, int]:
        return {b.cabin: len(b.seats()) for b in self.blocks}

    @property
    def capacity(self) -> int:
        return sum(self.capacities().values())

    def rows(self) -> list[tuple[str, int, str]]:
        """(cabin, ordinal from 1, seat_number) for every seat, in fill order."""
        return [(b.cabin, i + 1, s) for b in self.blocks for i, s in enumerate(b.seats())]


@dataclass(frozen=True)
class AllocationConfig:
    """Packing rules: seats per flight, demand threshold and daily departure slots."""

    capacity: int = 300
    threshold: int = 150
    slots: int = 18
    first_departure_hour: int = 23
    layout: SeatLayout = field(default_factory=SeatLayout)

    @property
    def last_leg(self) -> int:
        return self.slots - 1


# Values given to a booking field that is missing from the workbook.
FIELD_DEFAULTS = {
    "first_name": "AAAAA",
    "last_name": "AAAAA",
    "address": "AAAAA",
    "age": "0",
    "origin": "***",
    "dest": "***",
    "travel_date": "0000-00-00",
    "requested_class": "economy",
    "booking_time": "99:99:99",
    "npass": "-1",
}

# Booking fields in workbook column order (column 1 is first_name).
BOOKING_FIELDS = list(FIELD_DEFAULTS)

CLASSES = ("first", "business", "economy")
