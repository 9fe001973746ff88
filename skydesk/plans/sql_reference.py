"""Reference SQL for the batch jobs, as an independent statement of their results.

Each ``sql/<job>.sql`` file states in plain SQL (DuckDB dialect, over views
named like the tables) what the job of the same name returns. Files starting
with ``-- uses request_outcomes`` build on the shared request-settlement
definitions in ``sql/request_outcomes.sql``. The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_USES = "-- uses request_outcomes"


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``, with shared definitions expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    if text.startswith(_USES):
        shared = (SQL_DIR / "request_outcomes.sql").read_text()
        text = shared + text[len(_USES):]
    return text


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "request_outcomes")
