"""Refreshed tables equal full builds, and files of loans that weren't delivered stay as they are."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loanlens.operators import gold, reports, silver, star
from loanlens.plans import incremental
from loanlens.session import read_table

DAY, LATER = dt.date(2021, 6, 15), dt.date(2021, 8, 1)


def _same(a, b):
    columns = [c for c in b.columns if not c.endswith("_processed_at")]
    rows = [sorted(map(repr, df.select(columns).collect())) for df in (a, b)]
    return rows[0] == rows[1] != []


def _files(tables):
    return {f"{folder}/{name}": os.stat(f"{folder}/{name}").st_mtime_ns
            for table in ("silver", "fact") for folder in tables.files(table) for name in os.listdir(folder) if name.startswith("part-")}


@pytest.fixture()
def loads(spark, odd):
    """Deliveries in order of time; the last one holds a few loans of one bucket only."""
    raw = read_table(spark, odd, "loans_raw")
    few = (raw.where("id is not null").orderBy("id").limit(5)
           .withColumns({"_loaded_at": F.expr("_loaded_at + interval 1 year"), "loan_status": F.lit("Charged Off"), "issue_d": F.lit("Jan-2016")}))
    cutoff = silver.timestamp_literal(dt.datetime(2021, 2, 1))
    return [raw.where(F.col("_loaded_at") < cutoff), raw.where(F.col("_loaded_at") >= cutoff), few]


def test_each_refresh_equals_a_full_build(spark, workdir, loads):
    tables, rows = incremental.LoanTables(spark, f"{workdir}/loans", ids_per_bucket=500), None
    for k, load in enumerate(loads):
        before = _files(tables)
        # The first build is of a day on which some issue dates still lay ahead.
        tables.refresh(load, dt.date(2016, 3, 1) if k == 0 else DAY)
        rows = load if rows is None else rows.unionByName(load)
        if k == 2:
            kept = before.items() & _files(tables).items()
            assert len(before) - 2 == len(kept) > 10  # one file of each table is replaced
        for day in [(DAY,), (LATER,), (DAY,)][k]:
            full = silver.clean_loans(rows, day)
            assert _same(tables.silver(day), full)
            assert _same(tables.fact(day), gold.fct_loans(silver.accepted_loans(full)))
            mart = reports.vintage_performance_mart(star.reporting_star(silver.accepted_loans(full), day))
            assert _same(tables.vintage_mart(day), mart)
    dims = tables.dimensions(DAY)
    assert all(_same(dims[name], dim) for name, dim in gold.build_dimensions(silver.accepted_loans(full), DAY).items())


def test_changes_add_up_and_a_load_counts_once(spark, workdir, loads):
    raw = loads[0].unionByName(loads[1]).unionByName(loads[2])
    tables = incremental.LoanTables(spark, workdir, ids_per_bucket=5000)
    total = incremental.apply_loads(tables, raw).groupBy("vintage_date_key").agg(
        F.sum(F.col("entered") - F.col("left")).alias("loans"), F.sum("defaults_change").alias("defaults"), F.sum("funded_change").alias("funded"))
    mart = tables.vintage_mart()
    assert _same(total.where("loans > 0"), mart.select("vintage_date_key", "loans", "defaults", "funded"))
    before = sorted(map(repr, mart.collect()))
    assert tables.refresh(loads[2]).isEmpty()
    assert sorted(map(repr, tables.vintage_mart().collect())) == before


def test_loads_applied_together_equal_single_refreshes(spark, workdir, loads):
    raw = loads[1].unionByName(loads[2])
    tables, single = (incremental.LoanTables(spark, f"{workdir}/{name}", ids_per_bucket=5000) for name in ("together", "single"))
    for t in (tables, single):
        t.refresh(loads[0], DAY)
    changes = incremental.apply_loads(tables, raw, DAY).cache()
    times = [r[0] for r in raw.select("_loaded_at").distinct().orderBy("_loaded_at").collect()]
    assert len(times) > 2 and len(os.listdir(f"{tables.root}/mart")) == 2  # one refresh for all loads
    for at in times:
        want = single.refresh(raw.where(F.col("_loaded_at") == silver.timestamp_literal(at)), DAY)
        got = changes.where(F.col("loaded_at") == silver.timestamp_literal(at)).drop("loaded_at")
        assert sorted(map(repr, got.select(want.columns).collect())) == sorted(map(repr, want.collect()))
        assert _same(tables.vintage_mart(DAY, load=at), single.vintage_mart(DAY))
    assert _same(tables.fact(DAY), single.fact(DAY))


def test_changes_of_single_loans(spark):
    # Invented Silver rows: one loan moves to another quarter, one defaults, one stays, one fails a rule, one is new.
    flags = {f: F.lit(True) for f in silver.FLAG_COLUMNS}
    empty = spark.createDataFrame([], silver.silver_schema())

    def loans(*rows):
        df = spark.createDataFrame(rows, "loan_id string, issue_date date, loan_status string, is_default int, funded_amnt int, ok boolean")
        filled = {c: F.lit("x") for c in ("credit_profile_key", "addr_state", "purpose", "loan_terms_key")}
        df = df.withColumns({**flags, **filled, "is_valid_grade": F.col("ok"), "funded_amnt": F.col("funded_amnt").cast("decimal(18,2)"),
                             "vintage_quarter": F.trunc("issue_date", "quarter")}).drop("ok")
        return empty.unionByName(df, allowMissingColumns=True)

    q1, q2 = dt.date(2016, 1, 1), dt.date(2016, 4, 1)
    before = loans(("a", q1, "Current", 0, 10, True), ("b", q1, "Current", 0, 20, True), ("c", q1, "Current", 0, 5, True), ("d", q2, "Current", 0, 7, True))
    after = loans(("a", q2, "Current", 0, 10, True), ("b", q1, "Charged Off", 1, 20, True), ("c", q1, "Current", 0, 5, True),
                  ("d", q2, "Current", 0, 7, False), ("e", q2, "Current", 0, 1, True), ("f", dt.date(2031, 1, 1), "Current", 0, 1, True))
    rows = incremental.vintage_changes(before, after).orderBy("vintage_date_key").collect()
    assert [tuple(map(float, r[1:])) for r in rows] == [(0, 1, 1, 1, -10, 0), (2, 1, 0, 0, 4, 0)]


def test_tables_without_loans(spark, workdir, loads):
    tables = incremental.LoanTables(spark, workdir)
    assert tables.vintage_mart().isEmpty() and tables.silver().isEmpty() and tables.fact().isEmpty()
    assert tables.refresh(loads[0].limit(0)).isEmpty() and tables.fact().isEmpty()
