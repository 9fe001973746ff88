"""Integrity checks that report violations instead of raising.

Spark enforces no key, reference or CHECK constraint on parquet, so these
operators find the rows that break one. They work on any DataFrame.

- :func:`check_unique`: key values held by more than one row.
- :func:`check_references`: child rows whose key has no parent.
- :func:`check_rules`: one output row per input row and failed rule, where a
  rule is a boolean Column; a null test passes, as a SQL CHECK does.
- :func:`table_row_counts`: row counts against a minimum.
- :func:`integrity_audit`: every check over the six ticketing tables, one
  violation count per table and check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skydesk.functions.names import name_flags
from skydesk.operators.issuing import ticket_no_for
from skydesk.sources.schemas import RESERVED, TICKETED


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur on more than one row, with ``n_rows``; nulls group together."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_references(child: DataFrame, parent: DataFrame, keys: Sequence[str] | str,
                     parent_keys: Sequence[str] | str | None = None) -> DataFrame:
    """Child rows (all columns, repeats kept) whose non-null key is absent from the parent.

    Rows with a null key column are skipped. The parent side is reduced to its
    distinct keys before the anti-join, so duplicate parents cost nothing.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    parent_keys = keys if parent_keys is None else (
        [parent_keys] if isinstance(parent_keys, str) else list(parent_keys)
    )
    parent_ids = parent.select(
        *[F.col(p).alias(k) for p, k in zip(parent_keys, keys)]
    ).distinct()
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return child.where(present).join(parent_ids, keys, "left_anti").select(*child.columns)


def check_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """The input row plus ``rule`` once per rule whose test is false.

    A test that is null passes, so a rule requiring a value must test
    ``isNotNull`` itself. One pass over the input: failed rule names are
    gathered into an array per row and exploded.
    """
    failed = F.array_compact(
        F.array(*[F.when(~test, F.lit(name)) for name, test in rules.items()])
    )
    return df.select(*df.columns, F.explode(failed).alias("rule"))


# Column rules of each table. Required-value rules test isNotNull themselves.
def reservation_rules() -> dict[str, Column]:
    return {
        "passenger_required": F.col("passenger_id").isNotNull(),
        "status_required": F.col("status").isNotNull(),
        "status_valid": F.col("status").isin(RESERVED, TICKETED),
    }


def ticket_rules() -> dict[str, Column]:
    return {
        "ticket_no_format": F.col("ticket_no") == ticket_no_for("reservation_id"),
    }


def request_rules() -> dict[str, Column]:
    return {
        "request_id_required": F.col("request_id").isNotNull(),
        "reservation_id_required": F.col("reservation_id").isNotNull(),
        "staff_id_required": F.col("staff_id").isNotNull(),
        "requested_at_required": F.col("requested_at").isNotNull(),
        "received_after_request": F.col("received_at") >= F.col("requested_at"),
    }


def passenger_rule_violations(passengers: DataFrame) -> DataFrame:
    """Passenger rows breaking a name rule, once per rule.

    The name flags come from one vectorised UDF call per row; the rules read
    fields of its result.
    """
    flagged = passengers.select("passenger_id", "passenger_name").withColumn(
        "_flags", name_flags(F.col("passenger_name"))
    )
    rules = {
        "name_required": F.col("passenger_name").isNotNull(),
        "name_trimmed": F.col("_flags.trimmed"),
        "name_single_spaced": F.col("_flags.single_spaced"),
        "name_nfc": F.col("_flags.nfc"),
    }
    return check_rules(flagged, rules).drop("_flags")


def table_row_counts(tables: Mapping[str, DataFrame], minimum: int = 7) -> DataFrame:
    """``table_name, n_rows, meets_minimum`` for each table, repeats and nulls counted."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("meets_minimum", F.col("n_rows") >= F.lit(minimum))


# (child table, column, parent table, parent column) for every reference.
REFERENCES = [
    ("reservations", "passenger_id", "passengers", "passenger_id"),
    ("reservations", "flight_id", "flights", "flight_id"),
    ("tickets", "reservation_id", "reservations", "reservation_id"),
    ("tickets", "staff_id", "staff", "staff_id"),
    ("ticket_requests", "reservation_id", "reservations", "reservation_id"),
    ("ticket_requests", "staff_id", "staff", "staff_id"),
]

# Columns that may legally be null (desk tickets carry no request id).
NULLABLE = {("tickets", "request_id")}


def _counts_row(table: str, checks: Sequence[tuple[str, Column]], df: DataFrame) -> DataFrame:
    """One pass over ``df`` counting rows per check, unpivoted to (table, check, n)."""
    agg = df.agg(*[F.count(F.when(cond, 1)).alias(f"c{i}") for i, (_, cond) in enumerate(checks)])
    stacked = ", ".join(f"'{name}', c{i}" for i, (name, _) in enumerate(checks))
    return agg.selectExpr(
        f"'{table}' AS table_name", f"stack({len(checks)}, {stacked}) AS (check_name, n_violations)"
    )


def integrity_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violation counts for every check over the six tables, zeros included.

    Checks: ``unique:<first column>`` (rows whose value occurs more than once,
    null counting as a value), ``not_null:<column>`` for every column that must
    be filled, ``refers:<column>`` for each reference (non-null values absent
    from the parent) and ``valid:status`` on reservations. Per table, the
    not-null, validity and reference counts are one aggregation over the table
    with anti-join flags; uniqueness is one grouped aggregate.
    """
    parts = []
    for table, df in tables.items():
        key = df.columns[0]
        dup_rows = (
            df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("c0"))
            .selectExpr(f"'{table}' AS table_name", f"'unique:{key}' AS check_name", "c0 AS n_violations")
        )
        parts.append(dup_rows)

        checks: list[tuple[str, Column]] = [
            (f"not_null:{c}", F.col(c).isNull()) for c in df.columns if (table, c) not in NULLABLE
        ]
        if table == "reservations":
            checks.append(
                ("valid:status", F.col("status").isNotNull() & ~F.col("status").isin(RESERVED, TICKETED))
            )
        flagged = df
        for i, (child, col, parent, pcol) in enumerate(REFERENCES):
            if child != table:
                continue
            parent_ids = (
                tables[parent].select(F.col(pcol).alias(col)).where(F.col(col).isNotNull()).distinct()
                .withColumn(f"_has_parent{i}", F.lit(True))
            )
            flagged = flagged.join(parent_ids, col, "left")
            checks.append(
                (f"refers:{col}", F.col(col).isNotNull() & F.col(f"_has_parent{i}").isNull())
            )
        parts.append(_counts_row(table, checks, flagged))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "check_name", F.col("n_violations").cast("long"))
