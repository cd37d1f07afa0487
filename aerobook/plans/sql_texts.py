"""Reference SQL texts of the queries that plain SQL can state, keyed by query name.

Each text is kept beside the code of its query and reads the input tables as
views named after them (``pnr_rows``, ``checkin_requests``, ...). Tests run
them in DuckDB and compare with the Spark result.
"""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    from aerobook.operators import (
        checkin, cleaning, exports_quality, inventory, network, packing, passengers, reports, schedule,
    )
    from aerobook.sources import airports, exports, workbook

    return {
        "assemble_booking_rows": workbook.ASSEMBLE_BOOKING_ROWS_SQL,
        "clean_bookings": cleaning.CLEAN_BOOKINGS_SQL,
        "register_passengers": passengers.REGISTER_PASSENGERS_SQL,
        "served_airports": packing.SERVED_AIRPORTS_SQL,
        "travel_dates": packing.TRAVEL_DATES_SQL,
        "load_airport_list": airports.LOAD_AIRPORT_LIST_SQL,
        "unlisted_airports": reports.UNLISTED_AIRPORTS_SQL,
        "rejection_summary": reports.REJECTION_SUMMARY_SQL,
        "resubmitted_bookings": reports.RESUBMITTED_BOOKINGS_SQL,
        "booking_field_width_violations": reports.BOOKING_FIELD_WIDTH_VIOLATIONS_SQL,
        "booking_time_profile": reports.BOOKING_TIME_PROFILE_SQL,
        "checkin_by_channel": checkin.CHECKIN_BY_CHANNEL_SQL,
        "first_checkin_per_booking": checkin.FIRST_CHECKIN_PER_BOOKING_SQL,
        "late_arrival_quarantine": checkin.LATE_ARRIVAL_QUARANTINE_SQL,
        "checkin_hourly_stream": checkin.CHECKIN_HOURLY_SQL,
        "load_timetable": exports.LOAD_TIMETABLE_SQL,
        "load_profiles": exports.LOAD_PROFILES_SQL,
        "load_tickets": exports.LOAD_TICKETS_SQL,
        "timetable_anomalies": exports_quality.TIMETABLE_ANOMALIES_SQL,
        "timetable_slot_conflicts": exports_quality.TIMETABLE_SLOT_CONFLICTS_SQL,
        "profile_key_conflicts": exports_quality.PROFILE_KEY_CONFLICTS_SQL,
        "duplicate_profile_identities": exports_quality.DUPLICATE_PROFILE_IDENTITIES_SQL,
        "double_booked_ticket_seats": exports_quality.DOUBLE_BOOKED_TICKET_SEATS_SQL,
        "ticket_orphans": exports_quality.TICKET_ORPHANS_SQL,
        "profile_unknown_flights": exports_quality.PROFILE_UNKNOWN_FLIGHTS_SQL,
        "flight_service_counts": exports_quality.FLIGHT_SERVICE_COUNTS_SQL,
        "ticket_sales_vs_capacity": exports_quality.TICKET_SALES_VS_CAPACITY_SQL,
        "gate_conflicts": exports_quality.GATE_CONFLICTS_SQL,
        "ticket_timetable_mismatch": exports_quality.TICKET_TIMETABLE_MISMATCH_SQL,
        "passenger_itineraries": exports_quality.PASSENGER_ITINERARIES_SQL,
        "carrier_status_share": exports_quality.CARRIER_STATUS_SHARE_SQL,
        "timetable_airport_traffic": exports_quality.TIMETABLE_AIRPORT_TRAFFIC_SQL,
        "timetable_connections": network.TIMETABLE_CONNECTIONS_SQL,
        "allocate_parties": packing.ALLOCATE_PARTIES_SQL,
        "route_demand": packing.ROUTE_DEMAND_SQL,
        "route_day_summary": packing.ROUTE_DAY_SUMMARY_SQL,
        "unroutable_bookings": packing.UNROUTABLE_BOOKINGS_SQL,
        "build_flights": schedule.BUILD_FLIGHTS_SQL,
        "build_reservations": inventory.BUILD_RESERVATIONS_SQL,
        "seats_sold_by_route": reports.SEATS_SOLD_BY_ROUTE_SQL,
        "route_occupancy": reports.ROUTE_OCCUPANCY_SQL,
        "load_factor_by_flight": reports.LOAD_FACTOR_BY_FLIGHT_SQL,
        "daily_seats_by_origin": reports.DAILY_SEATS_BY_ORIGIN_SQL,
        "departure_hour_profile": reports.DEPARTURE_HOUR_PROFILE_SQL,
        "remaining_seats": reports.REMAINING_SEATS_SQL,
        "top_routes": reports.TOP_ROUTES_SQL,
        "weekly_top_routes": reports.WEEKLY_TOP_ROUTES_SQL,
        "frequent_flyers": reports.FREQUENT_FLYERS_SQL,
        "flight_schedule": reports.FLIGHT_SCHEDULE_SQL,
        "next_available_flight": reports.NEXT_AVAILABLE_FLIGHT_SQL,
        "occupancy_between": reports.OCCUPANCY_BETWEEN_SQL,
        "party_size_outcomes": reports.PARTY_SIZE_OUTCOMES_SQL,
        "cancelled_demand_by_route": reports.CANCELLED_DEMAND_BY_ROUTE_SQL,
    }
