"""Plan shape checks the row comparisons cannot see: no Python in the hot path, pruning and
pushdown reach the scan, and the reports run without joins and with one de-duplication shuffle."""

import pytest

from loanlens import jobs
from loanlens.operators import reports
from loanlens.plans import layers
from loanlens.session import read_table

REPORT_JOBS = ("segment_default_rates", "status_summary", "geographic_risk", "vintage_curve",
               "portfolio_kpis", "default_rate_rollup", "filtered_kpis_per_request")


def _report(spark, folder, name):
    """The report itself, where the job returns what it exported."""
    if name in ("status_summary", "geographic_risk"):
        return getattr(reports, name)(layers.build_star(read_table(spark, folder, "loans_raw")))
    return getattr(jobs, name)(spark, folder)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORT_JOBS + ("quality_verdicts", "bronze_ingest", "status_transitions"))
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(_report(spark, sf001, name))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", REPORT_JOBS[:5])
def test_reports_have_no_join_and_prune_columns(spark, sf001, name):
    df = _report(spark, sf001, name)
    plan = _plan(df)
    assert "Join" not in plan
    assert "PushedFilters: [IsNotNull(id)]" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "desc:" not in scan and "url:" not in scan


def test_latest_record_uses_window_group_limit(spark, sf001):
    plan = _plan(jobs.quality_verdicts(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 1


def test_loans_are_parsed_once_before_the_shuffle(spark, sf001):
    after, before = _plan(jobs.silver_build(spark, sf001)).split("Exchange", 1)
    assert "try_cast(annual_inc" in before and "try_cast(annual_inc" not in after
