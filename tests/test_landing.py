"""Landing records: field splitting, quarantine of ragged records, the gate and re-runs."""

import csv
import datetime as dt
import io

import duckdb
import pytest
from pyspark.sql import functions as F

from loanlens.plans import ingest
from loanlens.session import read_table
from loanlens.sources import landing
from loanlens.sources.schemas import BRONZE_FIELDS, LANDING_FIELDS

LOADED_AT = dt.datetime(2021, 6, 15, 6)


def _python_rows(folder):
    """Brute force: Python's csv module over every data record of the records table."""
    recs = duckdb.sql(f"SELECT source_file, line_number, record FROM "
                      f"read_parquet('{folder}/landing_records.parquet') WHERE line_number > 1").fetchall()
    good, bad = [], []
    for source, line, record in recs:
        fields = next(csv.reader(io.StringIO(record, newline="")))
        if len(fields) == len(LANDING_FIELDS):
            row = dict(zip(LANDING_FIELDS, fields))
            good.append(tuple(None if row[f] in ("", "NA") else row[f] for f in BRONZE_FIELDS)
                        + (source,))
        else:
            bad.append((source, line, len(fields)))
    return good, bad


def test_parse_matches_python_csv(spark, odd):
    listing = read_table(spark, odd, "landing_files")
    records = read_table(spark, odd, "landing_records")
    csv_files = listing.where(landing.is_csv_name("path"))
    data = landing.data_records(records, csv_files)
    rows = landing.parse_records(data, F.lit(LOADED_AT.isoformat(sep=" ")))
    got = sorted(tuple(r) for r in rows.select(*BRONZE_FIELDS, "_source_file").collect())
    good, bad = _python_rows(odd)
    assert got == sorted(good)
    malformed = sorted((r.source_file, r.line_number, r.field_count)
                       for r in landing.malformed_records(data).collect())
    assert malformed == sorted(bad)


def test_made_up_quoting_cases(spark):
    # Made-up records exercising quoting: a quoted comma, a doubled quote and a quoted newline.
    fields = ["x"] * len(LANDING_FIELDS)
    fields[19] = '"a, b ""quoted""\nsecond line"'
    fields[1] = '""'
    fields[2] = "NA"
    fields[3] = " kept "
    record = ",".join(fields)
    df = spark.createDataFrame([("landing/a.csv", 2, record), ("landing/a.csv", 3, "1,2")],
                               "source_file string, line_number long, record string")
    df = landing.with_fields(df)
    assert [r.field_count for r in df.orderBy("line_number").collect()] == [151, 2]
    (row,) = landing.parse_records(df, F.lit("2021-06-15 06:00:00")).collect()
    assert row.desc == 'a, b "quoted"\nsecond line'
    assert row.member_id is None and row.loan_amnt is None and row.funded_amnt == " kept "


def test_gate_and_new_files(spark, sf001):
    listing = read_table(spark, sf001, "landing_files")
    seen = landing.loaded_files(read_table(spark, sf001, "loans_raw"))
    new = landing.new_files(listing, seen)
    gate = [r.path for r in landing.landing_format_gate(new).collect()]
    assert gate == sorted(gate)
    assert all(not p.lower().endswith(".csv") for p in gate)
    assert any(p.endswith(".CSV") for p in (r.path for r in new.collect()))


def test_ingest_run_is_idempotent_and_blocks_on_strays(spark, sf001, workdir):
    listing = read_table(spark, sf001, "landing_files")
    records = read_table(spark, sf001, "landing_records")
    seen = landing.loaded_files(read_table(spark, sf001, "loans_raw"))
    bronze, ledger = f"{workdir}/bronze", f"{workdir}/ledger"
    blocked = ingest.run_ingest(spark, listing, records, bronze, ledger, LOADED_AT, seen=seen)
    assert blocked.blocked is not None and blocked.rows is None
    csv_only = listing.where(landing.is_csv_name("path"))
    first = ingest.run_ingest(spark, csv_only, records, bronze, ledger, LOADED_AT, seen=seen)
    expected = ingest.plan_new_rows(csv_only, records, seen, LOADED_AT)[1]
    assert first.rows.count() == expected.count() > 0
    audit = {r.source_file: r for r in first.audit.collect()}
    assert any(r.status == "PARTIAL" for r in audit.values())
    assert all(r.rows_loaded + r.rows_rejected >= 0 for r in audit.values())
    again_seen = seen.unionByName(ingest.loaded_file_set(spark, bronze))
    second = ingest.run_ingest(spark, csv_only, records, bronze, ledger, LOADED_AT, seen=again_seen)
    assert second.loaded_files == [] and second.rows is None
    assert spark.read.parquet(bronze).count() == expected.count()


def test_real_csv_files_read_like_the_records_table(spark, sf001, workdir):
    """Writes the records of one landing file back as a file and reads it with the CSV reader."""
    import os

    records = read_table(spark, sf001, "landing_records")
    name = sorted(r.source_file for r in records.select("source_file").distinct().collect())[0]
    lines = [r.record for r in records.where(F.col("source_file") == name).orderBy("line_number")
             .select("record").collect()]
    path = os.path.join(workdir, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    cols = list(BRONZE_FIELDS) + ["_source_file"]
    read = landing.read_landing_csv(spark, path, landing_root=workdir).select(*cols, "_corrupt_record").collect()
    good = sorted(tuple(r)[:-1] for r in read if r._corrupt_record is None)
    data = landing.data_records(records, spark.createDataFrame([(name,)], "path string"))
    parsed = landing.parse_records(data, F.lit("2021-06-15 06:00:00"))
    assert good == sorted(tuple(r) for r in parsed.select(*cols).collect())
    assert sum(r._corrupt_record is not None for r in read) == landing.malformed_records(data).count()


def test_export_report_keeps_order(spark, sf001, workdir):
    from loanlens import jobs
    from loanlens.operators import reports

    report = jobs.status_summary(spark, sf001)
    reports.export_report(report, f"{workdir}/status_summary")
    back = spark.read.option("header", True).csv(f"{workdir}/status_summary")
    assert [r.status_name for r in back.collect()] == [r.status_name for r in report.collect()]


def test_listing_leaves_no_file_out(spark, workdir):
    for name in ("a.csv", "empty.csv", "_marker", ".hidden", "r.txt"):
        with open(f"{workdir}/{name}", "w") as f:
            f.write("" if name == "empty.csv" else "x")
    found = {r.path: r.size_bytes for r in landing.landing_inventory(spark, workdir).collect()}
    assert found == {"a.csv": 1, "empty.csv": 0, "_marker": 1, ".hidden": 1, "r.txt": 1}


@pytest.mark.parametrize("stop", ["rows", "ledger", "manifest"])
def test_stopped_run_loses_and_repeats_nothing(spark, sf001, workdir, monkeypatch, stop):
    listing = read_table(spark, sf001, "landing_files").where(landing.is_csv_name("path"))
    records = read_table(spark, sf001, "landing_records")
    seen = landing.loaded_files(read_table(spark, sf001, "loans_raw"))
    new = sorted(r.path for r in landing.new_files(listing, seen).select("path").collect())
    early = listing.where(F.col("path") != new[-1])
    run = lambda files: ingest.run_ingest(spark, files, records, f"{workdir}/b", f"{workdir}/l", LOADED_AT, seen)
    with monkeypatch.context() as m:
        # Fails right before, or right after, the step in question.
        if stop == "rows":
            m.setattr(ingest, "plan_new_rows", lambda *a: 1 / 0)
        elif stop == "ledger":
            m.setattr(ingest.audit, "load_audit", lambda *a: 1 / 0)
        else:
            m.setattr(ingest, "_manifest_path", lambda d, n=iter(range(9)): f"{d}/_loaded_files" if next(n) < 2 else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run(early)
    assert run(listing).loaded_files == new
    assert run(listing).loaded_files == []
    want = ingest.plan_new_rows(listing, records, seen, LOADED_AT)
    assert spark.read.parquet(f"{workdir}/b").count() == want[1].count()
    assert spark.read.parquet(f"{workdir}/l").count() == len(new)
