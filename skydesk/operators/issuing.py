"""Validating ticket requests, settling competitors and issuing tickets.

A *request* is one distinct (request_id, reservation_id, staff_id,
requested_at); the raw feed repeats rows and resubmits them with a later
received_at. Each request takes the first outcome whose test applies:

1. INVALID_REQUEST: one of the four identifying columns is null;
2. UNKNOWN_STAFF: staff_id is not on the staff roster;
3. NO_RESERVATION: reservation_id names no reservation;
4. NOT_YET_RESERVED: the reservation was made after the request
   (equal instants pass);
5. ALREADY_TICKETED: the tickets table already names the reservation;
6. otherwise ELIGIBLE.

Among the ELIGIBLE requests for one reservation the first by
(requested_at, request_id, staff_id) is ISSUED and the rest become
ALREADY_TICKETED, so a reservation never receives two tickets from one batch.

Plan shape, chosen for very large feeds with hot keys:

- Requests are collapsed with a grouped aggregate on the four columns; map-side
  partial aggregation removes repeats before the shuffle, and the shuffle key
  is the whole request, which no single reservation or desk can skew.
- Rows with a null column never enter the joins of validation.
- Joins are ordinary ones at every size; adaptive execution broadcasts the staff
  roster and splits the partitions of hot reservations and desks. Reservations
  and ticket keys are reduced to one row per key before they are joined.
- The winner of each reservation is a ``min(struct(...))`` aggregate, which
  partial aggregation reduces per task however many requests compete. New
  tickets are made from the winners alone; only callers that need the outcome
  of every request join the winners back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skydesk.sources.schemas import REQUEST_KEY

ISSUED = "ISSUED"
ALREADY_TICKETED = "ALREADY_TICKETED"
INVALID_REQUEST = "INVALID_REQUEST"
UNKNOWN_STAFF = "UNKNOWN_STAFF"
NO_RESERVATION = "NO_RESERVATION"
NOT_YET_RESERVED = "NOT_YET_RESERVED"
ELIGIBLE = "ELIGIBLE"

# The six final outcomes, in the order the validation rules are tried
# (ISSUED first, as the successful one).
FINAL_OUTCOMES = [
    ISSUED,
    ALREADY_TICKETED,
    INVALID_REQUEST,
    UNKNOWN_STAFF,
    NO_RESERVATION,
    NOT_YET_RESERVED,
]

RESOLVED_COLUMNS = [*REQUEST_KEY, "outcome"]
TICKET_COLUMNS = ["ticket_no", "reservation_id", "staff_id", "issued_at", "request_id"]


def ticket_no_for(reservation_id: Column | str) -> Column:
    """Ticket number of a reservation's ticket: ``TK`` and the id in decimal."""
    rid = F.col(reservation_id) if isinstance(reservation_id, str) else reservation_id
    return F.concat(F.lit("TK"), rid.cast("string"))


def complete_request(prefix: str = "") -> Column:
    """True when none of the four identifying request columns is null."""
    cond = F.lit(True)
    for c in REQUEST_KEY:
        cond = cond & F.col(prefix + c).isNotNull()
    return cond


def dedup_requests(requests: DataFrame) -> DataFrame:
    """One row per request (null equals null in the four key columns).

    Columns: the four key columns, ``received_at`` (earliest arrival) and
    ``n_rows`` (feed rows that carried the request).
    """
    return requests.groupBy(*REQUEST_KEY).agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def known_staff(staff: DataFrame) -> DataFrame:
    """Distinct roster ids with a ``_known_staff`` flag."""
    ids = staff.select("staff_id").where(F.col("staff_id").isNotNull()).distinct()
    return ids.withColumn("_known_staff", F.lit(True))


def distinct_reservations(reservations: DataFrame) -> DataFrame:
    """One row per reservation id (rows with one id are copies of each other)."""
    return reservations.dropDuplicates(["reservation_id"])


def ticketed_reservation_ids(tickets: DataFrame) -> DataFrame:
    """Distinct reservation ids named by at least one tickets row."""
    return (
        tickets.select("reservation_id")
        .where(F.col("reservation_id").isNotNull())
        .distinct()
    )


def reservation_facts(reservations: DataFrame, tickets: DataFrame) -> DataFrame:
    """Distinct reservations with ``ticketed``: does a tickets row name it.

    The stored ``status`` column is carried as stored and never consulted.
    """
    flags = ticketed_reservation_ids(tickets).withColumn("ticketed", F.lit(True))
    return (
        distinct_reservations(reservations)
        .join(flags, "reservation_id", "left")
        .withColumn("ticketed", F.coalesce(F.col("ticketed"), F.lit(False)))
    )


def _reservation_checks(reservations: DataFrame, tickets: DataFrame) -> DataFrame:
    keys = (
        reservations.select("reservation_id", "reserved_at")
        .where(F.col("reservation_id").isNotNull())
        .dropDuplicates(["reservation_id"])
    )
    flags = ticketed_reservation_ids(tickets).withColumn("_ticketed", F.lit(True))
    return keys.withColumn("_exists", F.lit(True)).join(flags, "reservation_id", "left")


def classify_requests(
    requests: DataFrame,
    staff: DataFrame,
    reservations: DataFrame,
    tickets: DataFrame,
) -> DataFrame:
    """Add ``outcome`` (a validation outcome or ELIGIBLE) to de-duplicated requests.

    ``requests`` must already hold one row per request; its other columns are
    carried through unchanged.
    """
    cols = requests.columns
    incomplete = requests.where(~complete_request()).withColumn(
        "outcome", F.lit(INVALID_REQUEST)
    )
    checks = _reservation_checks(reservations, tickets)
    complete = requests.where(complete_request()).join(known_staff(staff), "staff_id", "left")
    checked = (
        complete.join(checks, "reservation_id", "left")
        .withColumn(
            "outcome",
            F.when(F.col("_known_staff").isNull(), F.lit(UNKNOWN_STAFF))
            .when(F.col("_exists").isNull(), F.lit(NO_RESERVATION))
            .when(F.col("reserved_at") > F.col("requested_at"), F.lit(NOT_YET_RESERVED))
            .when(F.col("_ticketed").isNotNull(), F.lit(ALREADY_TICKETED))
            .otherwise(F.lit(ELIGIBLE)),
        )
        .select(*cols, "outcome")
    )
    return incomplete.select(*cols, "outcome").unionByName(checked)


SETTLING_ORDER = ["requested_at", "request_id", "staff_id"]


def winning_requests(classified: DataFrame, order_prefix: Sequence[str] = ()) -> DataFrame:
    """The first ELIGIBLE request of each reservation: reservation_id and the ordering columns.

    The order is ``order_prefix`` (for instance a batch date, earlier batches
    winning) followed by requested_at, request_id and staff_id.
    """
    eligible = classified.where(F.col("outcome") == ELIGIBLE)
    first = F.min(F.struct(*order_prefix, *SETTLING_ORDER)).alias("_w")
    return eligible.groupBy("reservation_id").agg(first).select("reservation_id", "_w.*")


def settle_eligible(classified: DataFrame, order_prefix: Sequence[str] = ()) -> DataFrame:
    """Turn ELIGIBLE into ISSUED for each reservation's first request, else ALREADY_TICKETED.

    See :func:`winning_requests` for the order. Other outcomes pass through
    unchanged.
    """
    order = [*order_prefix, *SETTLING_ORDER]
    winners = winning_requests(classified, order_prefix).select("reservation_id", F.struct(*order).alias("_w"))
    wins = F.lit(True)
    for c in order:
        wins = wins & (F.col(c) == F.col(f"_w.{c}"))
    settled = (
        classified.where(F.col("outcome") == ELIGIBLE)
        .join(winners, "reservation_id", "left")
        .withColumn("outcome", F.when(wins, F.lit(ISSUED)).otherwise(F.lit(ALREADY_TICKETED)))
        .select(*classified.columns)
    )
    return classified.where(F.col("outcome") != ELIGIBLE).unionByName(settled)


def validate_requests(
    requests: DataFrame,
    staff: DataFrame,
    reservations: DataFrame,
    tickets: DataFrame,
) -> DataFrame:
    """One row per request with its validation outcome (ELIGIBLE if none fails)."""
    return classify_requests(dedup_requests(requests).select(*REQUEST_KEY), staff, reservations, tickets)


def resolve_competing_requests(
    requests: DataFrame, staff: DataFrame, reservations: DataFrame, tickets: DataFrame
) -> DataFrame:
    """One row per request with its final outcome; at most one ISSUED per reservation."""
    return settle_eligible(validate_requests(requests, staff, reservations, tickets))


def replay_without_days(classified: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Who wins each reservation day by day, with all requests (``old``) and without those of some days (``new``).

    ``classified`` has each request's ``batch_date``; both days count as left
    out. The structs hold batch_date, requested_at, request_id and staff_id;
    ``new`` is null if no request is left for the reservation. Days are
    replayed one after the other, so the earliest day's first request wins.
    """
    winner = F.struct("batch_date", *SETTLING_ORDER)
    left_out = F.col("batch_date").between(first_day, last_day)
    eligible = classified.where(F.col("outcome") == ELIGIBLE)
    return eligible.groupBy("reservation_id").agg(F.min(winner).alias("old"), F.min(F.when(~left_out, winner)).alias("new"))


def tickets_from_issued(resolved: DataFrame) -> DataFrame:
    """The ticket rows of ISSUED requests."""
    return tickets_of(resolved.where(F.col("outcome") == ISSUED))


def tickets_of(winners: DataFrame, *cols: str) -> DataFrame:
    """The tickets that winning requests get, ``issued_at`` the request instant; ``cols`` are kept."""
    return winners.select(
        ticket_no_for("reservation_id").alias("ticket_no"),
        "reservation_id",
        "staff_id",
        F.col("requested_at").alias("issued_at"),
        "request_id",
        *cols,
    )


def issue_tickets(
    requests: DataFrame, staff: DataFrame, reservations: DataFrame, tickets: DataFrame
) -> DataFrame:
    """New tickets that a batch of requests issues against prior reservations."""
    return tickets_of(winning_requests(validate_requests(requests, staff, reservations, tickets)))


def rejected_requests(resolved: DataFrame) -> DataFrame:
    """Every resolved request that did not produce a ticket, with its outcome."""
    return resolved.where(F.col("outcome") != ISSUED).select(*RESOLVED_COLUMNS)


def current_tickets(tickets: DataFrame, new_tickets: DataFrame) -> DataFrame:
    """Distinct stored tickets plus the newly issued ones."""
    return tickets.select(*TICKET_COLUMNS).distinct().unionByName(
        new_tickets.select(*TICKET_COLUMNS)
    )


def count_by_outcome(resolved: DataFrame) -> DataFrame:
    """Requests per final outcome, one row for each of the six, zeros included.

    A pivot on the fixed outcome list is one global aggregation with partial
    counts per task; its single row is unpivoted back into six rows.
    """
    pivoted = resolved.groupBy().pivot("outcome", FINAL_OUTCOMES).count()
    stacked = ", ".join(f"'{o}', `{o}`" for o in FINAL_OUTCOMES)
    return pivoted.selectExpr(f"stack({len(FINAL_OUTCOMES)}, {stacked}) AS (outcome, n)").select(
        "outcome", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_requests")
    )


def competing_request_groups(classified: DataFrame) -> DataFrame:
    """Reservations with two or more ELIGIBLE requests: size, winner and tie flag.

    Two grouped aggregates: per (reservation, instant) and then per
    reservation; both partially aggregate before their shuffle, and the second
    reuses the first one's partitioning on reservation_id.
    """
    per_instant = (
        classified.where(F.col("outcome") == ELIGIBLE)
        .groupBy("reservation_id", "requested_at")
        .agg(
            F.count(F.lit(1)).alias("n_at"),
            F.min(F.struct("request_id", "staff_id")).alias("first_at"),
        )
    )
    return (
        per_instant.groupBy("reservation_id")
        .agg(
            F.sum("n_at").alias("n_eligible"),
            F.min(F.struct("requested_at", "first_at", "n_at")).alias("_w"),
        )
        .where(F.col("n_eligible") >= 2)
        .select(
            "reservation_id",
            F.col("n_eligible").cast("long").alias("n_eligible"),
            F.col("_w.first_at.request_id").alias("winner_request_id"),
            F.col("_w.first_at.staff_id").alias("winner_staff_id"),
            F.col("_w.requested_at").alias("first_requested_at"),
            (F.col("_w.n_at") > 1).alias("tied_at_first"),
        )
    )


def valid_request(prefix: str = "") -> Column:
    """Validity test for rows joined to roster and reservation flags.

    Expects ``_known_staff`` and ``reserved_at`` (null when the reservation is
    missing) next to the request columns.
    """
    return (
        complete_request(prefix)
        & F.col("_known_staff").isNotNull()
        & F.col("reserved_at").isNotNull()
        & (F.col("reserved_at") <= F.col(prefix + "requested_at"))
    )
