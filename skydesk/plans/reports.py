"""Report, integrity, timing and sketch jobs over a folder of ticketing tables.

Each job takes ``(spark, base_dir)``, loads what it reads under the declared
schemas and returns a lazy DataFrame over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skydesk.operators import integrity, names, reports, sketches, status, timing
from skydesk.sources.tables import load_tables, read_table


def _t(spark: SparkSession, base_dir: str):
    return load_tables(spark, base_dir)


# Standing reports -----------------------------------------------------------

def ticket_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """One readable row per distinct ticket whose reservation, passenger, flight and staff exist."""
    t = _t(spark, base_dir)
    return reports.ticket_details(t.tickets, t.reservations, t.passengers, t.flights, t.staff)


def pending_reservations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reservations (one per id, as stored) that no tickets row names."""
    t = _t(spark, base_dir)
    return reports.pending_reservations(t.reservations, t.tickets)


def staff_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per roster member, idle ones included: tickets issued, first and last issue instant."""
    t = _t(spark, base_dir)
    return reports.staff_activity(t.staff, t.tickets)


def flight_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per departure, empty ones included: reservations, ticketed and pending."""
    t = _t(spark, base_dir)
    return reports.flight_summary(t.flights, t.reservations, t.tickets)


def flight_number_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per flight number over its departures: departures, reservations, tickets, first and last departure."""
    t = _t(spark, base_dir)
    return reports.flight_number_summary(t.flights, t.reservations, t.tickets)


def tickets_by_departure_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC departure date: departures, their reservations and the ticketed ones."""
    t = _t(spark, base_dir)
    return reports.tickets_by_departure_day(t.flights, t.reservations, t.tickets)


def pending_by_departure_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC departure date, zeros included: reservations still without a ticket."""
    t = _t(spark, base_dir)
    return reports.pending_by_departure_day(t.flights, t.reservations, t.tickets)


def top_flights_by_reservations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten departures with most distinct reservations, ranked, ties by flight id."""
    t = _t(spark, base_dir)
    return reports.top_flights_by_reservations(t.flights, t.reservations, n=10)


def passenger_multi_reservations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passenger and departure pairs holding two or more distinct reservations."""
    return reports.passenger_multi_reservations(read_table(spark, base_dir, "reservations"))


def most_requested_reservations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty reservation ids named by most requests, with distinct requesting staff."""
    return reports.most_requested_reservations(read_table(spark, base_dir, "ticket_requests"), n=20)


def passenger_ticket_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per passenger, those without reservations included: reservations and ticketed ones."""
    t = _t(spark, base_dir)
    return reports.passenger_ticket_counts(t.passengers, t.reservations, t.tickets)


def ticketless_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers holding reservations of which none is ticketed."""
    t = _t(spark, base_dir)
    return reports.ticketless_passengers(t.passengers, t.reservations, t.tickets)


def idle_staff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster members who neither issued a ticket nor sent a request."""
    t = _t(spark, base_dir)
    return reports.idle_staff(t.staff, t.tickets, t.ticket_requests)


def empty_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures that no reservation names."""
    t = _t(spark, base_dir)
    return reports.empty_flights(t.flights, t.reservations)


def stuck_reservations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested reservations with no ticket and no valid request, with counts of why."""
    t = _t(spark, base_dir)
    return reports.stuck_reservations(t.ticket_requests, t.staff, t.reservations, t.tickets)


def daily_tickets_by_staff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tickets per staff id and UTC issue date."""
    from pyspark.sql import functions as F

    from skydesk.functions.time import utc_date

    tk = reports.distinct_tickets(read_table(spark, base_dir, "tickets"))
    return tk.groupBy("staff_id", utc_date("issued_at").alias("issue_date")).agg(
        F.count(F.lit(1)).alias("n_tickets")
    )


# Reservation status ---------------------------------------------------------

def sync_reservation_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct reservation with status derived from the tickets table."""
    t = _t(spark, base_dir)
    return status.sync_reservation_status(t.reservations, t.tickets)


def status_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct reservations whose stored status differs from the derived one."""
    t = _t(spark, base_dir)
    return status.status_mismatches(t.reservations, t.tickets)


def reservation_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per reservation id as stored, with the number of export rows holding it."""
    return status.reservation_dedup(read_table(spark, base_dir, "reservations"))


# Integrity ------------------------------------------------------------------

def duplicate_reservation_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reservation ids held by more than one export row."""
    return integrity.check_unique(read_table(spark, base_dir, "reservations"), ["reservation_id"])


def duplicate_ticket_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket numbers held by more than one tickets row."""
    return integrity.check_unique(read_table(spark, base_dir, "tickets"), ["ticket_no"])


def duplicate_request_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request ids held by more than one feed row."""
    return integrity.check_unique(read_table(spark, base_dir, "ticket_requests"), ["request_id"])


def duplicate_tickets_per_reservation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reservations holding two or more distinct ticket numbers."""
    from pyspark.sql import functions as F

    pairs = read_table(spark, base_dir, "tickets").select("reservation_id", "ticket_no").distinct()
    return (
        pairs.groupBy("reservation_id")
        .agg(F.count("ticket_no").alias("n_tickets"))
        .where(F.col("n_tickets") >= 2)
    )


def duplicate_dimension_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated keys of staff, flights and passengers, per table."""
    from pyspark.sql import functions as F

    out = None
    for table, key in (("staff", "staff_id"), ("flights", "flight_id"), ("passengers", "passenger_id")):
        dups = integrity.check_unique(read_table(spark, base_dir, table), [key]).select(
            F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "n_rows"
        )
        out = dups if out is None else out.unionByName(dups)
    return out


def orphan_reservation_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reservation rows naming a passenger that does not exist."""
    t = _t(spark, base_dir)
    return integrity.check_references(t.reservations, t.passengers, "passenger_id")


def orphan_reservation_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reservation rows naming a flight that does not exist."""
    t = _t(spark, base_dir)
    return integrity.check_references(t.reservations, t.flights, "flight_id")


def orphan_ticket_reservations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket rows naming a reservation that does not exist."""
    t = _t(spark, base_dir)
    return integrity.check_references(t.tickets, t.reservations, "reservation_id")


def orphan_ticket_staff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket rows issued by someone not on the roster."""
    t = _t(spark, base_dir)
    return integrity.check_references(t.tickets, t.staff, "staff_id")


def reservation_rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reservation rows breaking a column rule, once per rule."""
    return integrity.check_rules(read_table(spark, base_dir, "reservations"), integrity.reservation_rules())


def ticket_rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket rows whose number is not TK followed by the reservation id."""
    return integrity.check_rules(read_table(spark, base_dir, "tickets"), integrity.ticket_rules())


def request_rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows with missing fields or arrival before request, once per rule."""
    return integrity.check_rules(read_table(spark, base_dir, "ticket_requests"), integrity.request_rules())


def passenger_rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passenger rows whose name is missing or badly typed, once per rule."""
    return integrity.passenger_rule_violations(read_table(spark, base_dir, "passengers"))


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of each table and whether it has the minimum of seven rows."""
    return integrity.table_row_counts(_t(spark, base_dir).as_dict(), minimum=7)


def duplicate_passenger_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name forms shared by two or more passenger ids."""
    return names.duplicate_passenger_names(read_table(spark, base_dir, "passengers"))


# Timing ---------------------------------------------------------------------

def late_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows received more than an hour after they were requested."""
    return timing.late_requests(read_table(spark, base_dir, "ticket_requests"))


def request_lag_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC arrival date: rows, timed rows, late rows and the worst lag."""
    return timing.request_lag_by_day(read_table(spark, base_dir, "ticket_requests"))


def tickets_before_reservation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tickets stamped before their reservation was made."""
    t = _t(spark, base_dir)
    return timing.tickets_before_reservation(t.tickets, t.reservations)


def tickets_after_departure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tickets issued after their flight departed."""
    t = _t(spark, base_dir)
    return timing.tickets_after_departure(t.tickets, t.reservations, t.flights)


def reservations_after_departure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct reservations made after their flight departed."""
    t = _t(spark, base_dir)
    return timing.reservations_after_departure(t.reservations, t.flights)


def time_to_ticket_by_flight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per departure with tickets: count, mean and largest reservation-to-ticket delay."""
    t = _t(spark, base_dir)
    return timing.time_to_ticket_by_flight(t.flights, t.reservations, t.tickets)


# Sketches -------------------------------------------------------------------

def approx_distinct_passengers_by_flight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct passengers booked per departure, counted exactly."""
    return sketches.approx_distinct_passengers_by_flight(read_table(spark, base_dir, "reservations"))


def approx_distinct_requested_reservations_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct reservations requested per UTC day, counted exactly."""
    return sketches.approx_distinct_requested_reservations_by_day(
        read_table(spark, base_dir, "ticket_requests")
    )


def approx_time_to_ticket_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the reservation-to-ticket delay."""
    t = _t(spark, base_dir)
    return sketches.approx_time_to_ticket_quantiles(t.tickets, t.reservations)


def approx_heavy_staff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff ids sending at least 5% of all feed rows, with their share."""
    return sketches.heavy_staff(read_table(spark, base_dir, "ticket_requests"), min_share=0.05)


def reissued_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reservations with a reissued ticket, the original ticket and the time between."""
    return reports.reissued_tickets(read_table(spark, base_dir, "tickets"))


def flight_ticketing_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per departure and hour before it, the tickets issued so far, to spot flights that ticket late."""
    t = _t(spark, base_dir)
    return reports.flight_ticketing_progress(t.flights, t.reservations, t.tickets)


def flight_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per departure, how full it is and by how many reservations it is overbooked."""
    t = _t(spark, base_dir)
    return reports.flight_load(t.flights, read_table(spark, base_dir, "flight_seats"), t.reservations, t.tickets)
