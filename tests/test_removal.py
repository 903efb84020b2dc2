"""Withdrawn files and erased borrowers leave every layer, stay away, and take nothing else with them."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loanlens.operators import gold, silver
from loanlens.plans import publish, removal
from loanlens.session import read_table

DAY = dt.date(2021, 6, 15)


def rows_of(df):
    return Counter(map(repr, df.select([c for c in df.columns if not c.endswith("_processed_at")]).collect()))


def assert_built_from(spark, store, raw):
    tables = publish.published_tables(spark, store.keeper.root)
    full = silver.clean_loans(raw, DAY)
    assert rows_of(tables["int_loans_cleaned"]) == rows_of(full)
    assert rows_of(tables["fct_loans"]) == rows_of(gold.fct_loans(silver.accepted_loans(full)))


def test_withdrawn_file(spark, odd, workdir, monkeypatch):
    raw = read_table(spark, odd, "loans_raw")
    file = raw.agg(F.max(F.struct("_loaded_at", "_source_file"))).first()[0]._source_file
    others = raw.where(~F.col("_source_file").eqNullSafe(F.lit(file)))
    store = removal.LoanStore(spark, workdir)
    late = F.col("_loaded_at") >= F.lit("2021-02-01").cast("timestamp_ntz")
    store.add(removal.BRONZE, raw.where(~late))
    store.add(removal.BRONZE, raw.where(late | late.isNull()))
    first = store._parts()[1][removal.BRONZE][0]

    # The run stops before the layers are rebuilt; the next one completes it.
    with monkeypatch.context() as m:
        m.setattr(store.keeper, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.withdraw_file(file, DAY)
    again = removal.LoanStore(spark, workdir)
    assert len(again.resume(DAY)) == 1 and again.resume(DAY) == []
    assert rows_of(again.rows(removal.BRONZE)) == rows_of(others)
    assert (first in again._parts()[1][removal.BRONZE]) == raw.where(~late & (F.col("_source_file") == file)).isEmpty()
    assert_built_from(spark, again, others)
    assert [r.path for r in again.withdrawn_files().collect()] == [file]
    again.add(removal.BRONZE, raw.where(F.col("_source_file") == file))
    assert rows_of(again.rows(removal.BRONZE)) == rows_of(others)
    log = spark.read.parquet(f"{again.keeper.root}/audit/pipeline_audit_log").where("status = 'WITHDRAWN'").collect()
    assert [(r.source_file, r.rows_rejected) for r in log] == [(file, raw.count() - others.count())]


def test_loans_of_a_withdrawn_file(spark, odd):
    from loanlens import jobs
    raw = read_table(spark, odd, "loans_raw")
    for file in (None, raw.agg(F.min("_source_file")).first()[0]):
        got = {r.loan_id: tuple(r[1:]) for r in jobs.withdraw_bad_file(spark, odd, file).collect()}
        gone = file or raw.agg(F.max(F.struct("_loaded_at", "_source_file"))).first()[0]._source_file
        states = [{r.loan_id: (("rejected", "accepted")[r.is_dq_passed], r._source_file) for r in silver.clean_loans(df, DAY).collect()}
                  for df in (raw, raw.where(~F.col("_source_file").eqNullSafe(F.lit(gone))))]
        removed = Counter(r.id for r in raw.where(F.col("_source_file") == gone).select("id").collect() if r.id is not None)
        assert got == {k: (n, states[0][k][0], *states[1].get(k, ("absent", None))) for k, n in removed.items()} != {}


def test_removal_from_a_current_build(spark, odd, workdir):
    raw = read_table(spark, odd, "loans_raw")
    file = raw.agg(F.max(F.struct("_loaded_at", "_source_file"))).first()[0]._source_file
    store = removal.LoanStore(spark, workdir)
    store.add(removal.BRONZE, raw)
    store.build(DAY)
    before = store._built_silver()
    assert before is not None
    store._begin("one", file)
    # Few marks are sent to the rows, which stay where they are.
    assert "Exchange hashpartitioning(_source_file" not in store._marked(removal.BRONZE, raw)._jdf.queryExecution().executedPlan().toString()
    removal._counts({"LOANS_RAW": raw.where(F.col("_source_file") == file)}).write.parquet(f"{workdir}/removed/one/counts")
    assert store.resume(DAY) == ["one"]
    assert_built_from(spark, store, raw.where(F.col("_source_file") != file))
    store.add(removal.BRONZE, raw.limit(5))
    assert store._built_silver() is None  # the build doesn't know the new rows


def test_erased_borrowers(spark, odd, workdir):
    raw, payments = read_table(spark, odd, "loans_raw"), read_table(spark, odd, "loan_payments")
    store = removal.LoanStore(spark, workdir, secret="invented for the test")
    store.add(removal.BRONZE, raw)
    store.add(removal.PAYMENTS, payments)
    store.keeper.publish(store.rows(removal.BRONZE), DAY)
    requests = raw.where("member_id like '%00'").select("member_id")
    members = {r.member_id for r in requests.collect()}
    loans = defaultdict(set)
    for r in raw.select("id", "member_id").collect():
        loans[r.id].add(r.member_id)
    erased = {k for k, m in loans.items() if k is not None and m & members}
    gone = F.coalesce(F.col("member_id").isin(list(members)), F.lit(False)) | F.coalesce(F.col("id").isin(list(erased)), F.lit(False))
    left = raw.where(~gone)
    counts = {r.table_name: tuple(r[2:]) for r in store.erase_borrowers(requests, DAY).collect()}
    kept_payments = payments.where(~F.coalesce(F.col("loan_id").isin(list(erased)), F.lit(False)))
    assert counts["LOANS_RAW"] == (raw.count(), raw.where(gone).count(), left.count()) and counts["LOANS_RAW"][1] > 0
    assert counts["LOAN_PAYMENTS"] == (payments.count(), payments.count() - kept_payments.count(), kept_payments.count())
    before, after = silver.clean_loans(raw, DAY), silver.clean_loans(left, DAY)
    for name, verdict in (("INT_LOANS_CLEANED", "true"), ("STG_LOANS", "is_dq_passed"), ("STG_LOANS_REJECTED", "not is_dq_passed"), ("FCT_LOANS", "is_dq_passed")):
        a, b = before.where(verdict).count(), after.where(verdict).count()
        assert counts[name] == (a, a - b, b)
    assert_built_from(spark, store, left)

    # Nothing else under the root names them, and a later delivery doesn't bring them back.
    assert store.leftovers() == []
    folders = {folder for folder, _, files in os.walk(workdir) if any(f.endswith(".parquet") for f in files)}
    for folder in folders:
        df = spark.read.parquet(folder)
        for column, keys in (("member_id", members), ("id", erased), ("loan_id", erased)):
            assert column not in df.columns or df.where(F.col(column).isin(list(keys))).isEmpty()
    store.add(removal.BRONZE, raw.where(gone))
    assert rows_of(store.rows(removal.BRONZE)) == rows_of(left)
    assert all(r.rows_erased == 0 for r in store.erase_borrowers(requests, DAY).collect())
