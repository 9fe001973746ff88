"""Every job with reference SQL returns what its SQL states, on small and odd tables."""

from __future__ import annotations

import pytest
from compare import diff, duck

from skydesk.plans import issuing, planning, reports, runs
from skydesk.plans.sql_reference import reference_sql, reference_sql_names

JOBS = {}
for module in (issuing, planning, reports, runs):
    for name in reference_sql_names():
        job = getattr(module, name, None)
        if callable(job) and job.__module__ == module.__name__:
            JOBS[name] = job


def test_every_sql_file_has_a_job():
    assert sorted(JOBS) == reference_sql_names()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    base = f"{data_dir}/{folder}"
    problem = diff(JOBS[name](spark, base), duck(base), reference_sql(name))
    assert problem is None, problem


def scans(df):
    """Parquet scans in the plan of ``df``."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")


@pytest.mark.parametrize("name", ["new_ticket_details", "ticket_details", "integrity_audit", "issue_tickets"])
def test_without_broadcasts(spark, data_dir, name):
    """Where no side is small enough to broadcast, plans stay as small and answers the same."""
    base = f"{data_dir}/odd"
    before = scans(JOBS[name](spark, base))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        job = JOBS[name](spark, base)
        assert scans(job) == before <= 20
        problem = diff(job, duck(base), reference_sql(name))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert problem is None, problem
