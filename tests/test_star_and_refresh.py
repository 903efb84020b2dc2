"""The join-free reporting star equals the seven-way star join; builds pass their assertions."""

import datetime as dt

from pyspark.sql import functions as F

from loanlens.operators import gold, silver, star
from loanlens.plans import layers, publish
from loanlens.session import read_table


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_reporting_star_equals_star_join(spark, odd):
    stg = silver.accepted_loans(layers.build_silver(read_table(spark, odd, "loans_raw")))
    joined = star.star_join(gold.fct_loans(stg), gold.build_dimensions(stg))
    direct = star.reporting_star(stg)
    cols = [c for c in star.STAR_COLUMNS if c != "home_ownership"] + [
        "calendar_year", "year_quarter_label", "vintage_era", "vintage_cohort_label",
        "performance_category", "application_type"]
    assert _rows(joined, cols) == _rows(direct, cols)


def test_star_join_broadcasts_bounded_dimensions(spark, sf001):
    stg = silver.accepted_loans(layers.build_silver(read_table(spark, sf001, "loans_raw")))
    plan = star.star_join(gold.fct_loans(stg), gold.build_dimensions(stg))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_publish_builds_every_table_and_passes_assertions(spark, sf001, workdir):
    built = publish.publish_layers(spark, read_table(spark, sf001, "loans_raw"), workdir,
                                   dt.date(2021, 6, 15))
    audit = {r.table_name: r for r in built.audit.collect()}
    assert len(audit) == 12
    assert audit["INT_LOANS_CLEANED"].rows_loaded == (
        audit["STG_LOANS"].rows_loaded + audit["STG_LOANS_REJECTED"].rows_loaded)
    results = built.assertions.collect()
    assert len(results) == 35 and all(r.passed for r in results)


def test_assertions_catch_planted_faults(spark, sf001, workdir):
    from loanlens.operators import checks

    built = publish.publish_layers(spark, read_table(spark, sf001, "loans_raw"), workdir,
                                   dt.date(2021, 6, 15))
    tables = dict(built.tables)
    stg = tables["stg_loans"]
    # Made-up faults: a repeated loan, an out-of-range FICO score and a failed verdict.
    bad = stg.limit(1).withColumn("fico_range_high", F.lit(900)).withColumn("is_dq_passed", F.lit(False))
    tables["stg_loans"] = stg.unionByName(bad)
    failed = {r.test_name for r in checks.table_assertions(tables).collect() if not r.passed}
    assert {"unique_stg_loans_loan_id", "assert_fico_range_valid", "assert_stg_loans_dq_passed",
            "assert_row_count_reconciliation"} <= failed
