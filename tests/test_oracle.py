"""Each job with an independent DuckDB statement returns the same rows (order ignored)."""

import pytest

from loanlens import jobs
from loanlens.jobs_sql import oracle_queries
from oracle_compare import compare

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf001, name):
    ok, msg = compare(getattr(jobs, name)(spark, sf001), sf001, oracle_queries()[name])
    assert ok, msg


@pytest.mark.parametrize("name", ["quality_verdicts", "star_join", "status_summary",
                                  "geographic_risk", "member_exposure"])
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    ok, msg = compare(getattr(jobs, name)(spark, odd), odd, oracle_queries()[name])
    assert ok, msg
