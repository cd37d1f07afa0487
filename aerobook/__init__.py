"""aerobook: a flight-booking engine written as Spark DataFrame jobs.

It turns booking workbooks into flights, reservations, seat assignments and a
check-in manifest, and answers reporting questions about them. Every step is a
function from DataFrames to DataFrames, so the same code runs on a laptop and
on a cluster.
"""

from aerobook.config import AllocationConfig, SeatLayout

__all__ = ["AllocationConfig", "SeatLayout"]
