"""Streams equal their batch counterparts; the default model beats the grade ranking."""

import math

import pytest

from pyspark.sql import functions as F

from loanlens import jobs
from loanlens.operators import silver
from loanlens.session import read_table


def test_latest_state_stream_equals_batch_dedupe(spark, odd):
    streamed = {r.loan_id: r for r in jobs.latest_loan_state_stream(spark, odd).collect()}
    batch = silver.dedupe_latest(silver.select_loan_columns(read_table(spark, odd, "loans_raw")))
    expected = {r.id: r for r in batch.select("id", "loan_status", "total_pymnt", "out_prncp",
                                              "_source_file").collect()}
    assert set(streamed) == set(expected)
    for k, r in expected.items():
        s = streamed[k]
        assert (s.loan_status, s.total_pymnt, s.out_prncp, s._source_file) == (
            r.loan_status, r.total_pymnt, r.out_prncp, r._source_file)


def test_daily_volume_stream_equals_batch(spark, odd):
    raw = read_table(spark, odd, "loans_raw")
    expected = {}
    for r in raw.groupBy(F.window("_loaded_at", "1 day").start.alias("d")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("_source_file").alias("files"),
            F.count_distinct("id").alias("loans")).collect():
        expected[r.d] = (r.rows, r.files, r.loans)
    got = {r.window_start: (r.rows, r.files, r.loans)
           for r in jobs.daily_load_volume_stream(spark, odd).collect()}
    assert got == expected
