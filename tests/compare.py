"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["staff", "flights", "passengers", "reservations", "tickets", "ticket_requests"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in [*TABLES, "flight_seats", "desk_postings"]:
        if not Path(f"{base_dir}/{name}.parquet").exists():
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("v", v)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = df.select(*cols).collect()
    ts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    out = []
    for r in rows:
        out.append(tuple(("ts", r[c]) if c in ts and r[c] is not None else _norm(r[c]) for c in df.columns))
    return df.columns, out


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names = rel.columns
    return names, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def diff(spark_df: DataFrame, con, sql: str, rel_tol: float = 1e-9) -> str | None:
    """None when equal as multisets; otherwise a short description."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(con, sql)
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    if Counter(s_rows) == Counter(d_rows):
        return None
    if len(s_rows) == len(d_rows):
        a, b = sorted(s_rows, key=repr), sorted(d_rows, key=repr)
        if all(_close(x, y, rel_tol) for x, y in zip(a, b)):
            return None
    extra = Counter(s_rows) - Counter(d_rows)
    missing = Counter(d_rows) - Counter(s_rows)
    return (
        f"{len(s_rows)} rows vs {len(d_rows)}; "
        f"only in spark: {list(extra.elements())[:3]}; only in sql: {list(missing.elements())[:3]}"
    )


def _close(x: tuple, y: tuple, rel_tol: float) -> bool:
    for a, b in zip(x, y):
        if a == b:
            continue
        if a[0] == "f" and b[0] == "f" and isinstance(a[1], float) and isinstance(b[1], float):
            if math.isclose(a[1], b[1], rel_tol=rel_tol, abs_tol=1e-9):
                continue
        return False
    return True
