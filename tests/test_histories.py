"""Reports on deliveries and payment histories, from small made-up rows and plain recomputation."""

import calendar
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from loanlens import jobs
from loanlens.operators import deliveries
from loanlens.session import read_table

D = dt.date
PAYMENTS = "loan_id string, due_on date, due_amount decimal(18,2), paid_on date, paid_amount decimal(18,2)"
RAW = "id string, _loaded_at timestamp_ntz, _source_file string, loan_status string, grade string"
AS_OF = D(2021, 6, 15)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_status_history_and_migration(spark):
    at = lambda day: dt.datetime(2021, 1, day)
    raw = spark.createDataFrame([
        ("1", at(1), "a", "Current", "b"), ("1", at(1), "a", "Current", "b"), ("1", at(3), "b", "Late", " B"),
        ("1", at(2), "c", "Current", "C"), ("1", at(4), "d", "Current", None), ("1", at(4), "c", "Late", "B"),
        ("2", at(1), "a", None, None), ("2", at(2), "c", None, None), (None, at(1), "a", "x", "A")], RAW)
    assert _rows(deliveries.loan_status_history(raw)) == _rows(spark.createDataFrame([
        ("1", 1, "Current", at(1), at(3), False), ("1", 2, "Late", at(3), at(4), False),
        ("1", 3, "Current", at(4), None, True), ("2", 1, None, at(1), None, True)],
        "a string, b int, c string, d timestamp_ntz, e timestamp_ntz, f boolean"))
    assert _rows(deliveries.grade_migration(raw)) == [
        ("a", "c", 2, 1, 0, 1), ("b", "c", 1, 0, 0, 0), ("c", "b", 1, 1, 1, 1), ("c", "d", 1, 1, 1, 1)]


def test_past_kpis_equal_those_of_the_rows_loaded_by_then(spark, sf001):
    raw = read_table(spark, sf001, "loans_raw")
    from loanlens.operators import reports
    from loanlens.plans import layers

    for row in deliveries.kpis_as_known(raw, AS_OF).collect():
        then = raw.where(F.col("_loaded_at") < F.date_add(F.lit(row.known_at), 1).cast("timestamp_ntz"))
        kpis = reports.portfolio_kpis(layers.build_star(then, AS_OF)).first()
        assert all(row[c] == kpis[c] for c in ("total_loans", "total_funded", "default_rate", "outstanding", "total_loss"))


def test_repairs_agree_with_the_quarantine(spark, sf001):
    now = {r.reason: r.rejected_loans for r in jobs.quarantine_reason_counts(spark, sf001).collect()}
    rows = jobs.quarantine_repairs(spark, sf001).collect()
    assert {r.reason: r.still_failing for r in rows if r.still_failing} == now
    assert all(r.failed_loans >= r.repaired + r.still_failing for r in rows) and any(r.repaired for r in rows)
