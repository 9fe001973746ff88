"""Declared schemas of the six ticketing tables.

Every timestamp is a UTC instant (Spark ``timestamp``); ids are 64-bit. The
schemas are what the loaders guarantee to every operator: a table whose
files lack a column or hold a type that cannot be widened to the declared one
is rejected at load time instead of being guessed.
"""

from __future__ import annotations

from pyspark.sql import types as T

STAFF = T.StructType(
    [
        T.StructField("staff_id", T.LongType()),
        T.StructField("staff_name", T.StringType()),
    ]
)

FLIGHTS = T.StructType(
    [
        T.StructField("flight_id", T.LongType()),
        T.StructField("flight_no", T.StringType()),
        T.StructField("departs_at", T.TimestampType()),
    ]
)

PASSENGERS = T.StructType(
    [
        T.StructField("passenger_id", T.LongType()),
        T.StructField("passenger_name", T.StringType()),
    ]
)

RESERVATIONS = T.StructType(
    [
        T.StructField("reservation_id", T.LongType()),
        T.StructField("passenger_id", T.LongType()),
        T.StructField("flight_id", T.LongType()),
        T.StructField("reserved_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)

TICKETS = T.StructType(
    [
        T.StructField("ticket_no", T.StringType()),
        T.StructField("reservation_id", T.LongType()),
        T.StructField("staff_id", T.LongType()),
        T.StructField("issued_at", T.TimestampType()),
        T.StructField("request_id", T.LongType()),
    ]
)

TICKET_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("reservation_id", T.LongType()),
        T.StructField("staff_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

FLIGHT_SEATS = T.StructType([T.StructField("flight_id", T.LongType()), T.StructField("seats", T.LongType())])

DESK_POSTINGS = T.StructType(
    [
        T.StructField("posting_id", T.LongType()),
        T.StructField("staff_id", T.LongType()),
        T.StructField("desk", T.StringType()),
        T.StructField("starts_at", T.TimestampType()),
    ]
)

# Table name -> declared schema, in load order (dimensions first).
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "staff": STAFF,
    "flights": FLIGHTS,
    "passengers": PASSENGERS,
    "reservations": RESERVATIONS,
    "tickets": TICKETS,
    "ticket_requests": TICKET_REQUESTS,
}

# Planning tables that some jobs read besides; no ticket needs them to be valid.
PLANNING_SCHEMAS: dict[str, T.StructType] = {"flight_seats": FLIGHT_SEATS, "desk_postings": DESK_POSTINGS}

# Columns that identify one request: rows equal in these four columns are the
# same request, whatever their arrival time.
REQUEST_KEY = ["request_id", "reservation_id", "staff_id", "requested_at"]

# The two status values a reservation may legally store.
RESERVED = "RESERVED"
TICKETED = "TICKETED"
