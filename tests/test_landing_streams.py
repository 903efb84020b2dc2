"""Landing streams load every file once, over stops, repeated listings and empty files."""

from pyspark.sql import functions as F

from loanlens import jobs
from loanlens.session import read_table
from loanlens.sources import landing
from loanlens.sources.schemas import BRONZE_FIELDS, LANDING_FIELDS
from loanlens.streaming import bronze

COLUMNS = list(BRONZE_FIELDS) + ["_source_file"]


def _rows(df):
    return sorted((tuple(r) for r in df.select(*COLUMNS).collect()), key=repr)


def test_listing_stream_equals_batch_ingest(spark, sf001):
    streamed, batch = jobs.bronze_stream_ingest(spark, sf001), jobs.bronze_ingest(spark, sf001)
    assert _rows(streamed) == _rows(batch) != []
    assert streamed.columns == batch.columns and streamed.where("_loaded_at is null").isEmpty()


def test_listing_stream_goes_on_after_a_stop(spark, sf001, workdir):
    listing, records = (read_table(spark, sf001, t) for t in ("landing_files", "landing_records"))
    loaded = landing.loaded_files(read_table(spark, sf001, "loans_raw"))
    new = landing.new_files(listing, loaded).where(landing.is_csv_name("path"))
    paths = sorted(r.path for r in new.select("path").collect())

    def run(table, stop=False):
        table.coalesce(1).write.mode("append").parquet(f"{workdir}/listing")
        source = bronze.table_stream(spark, f"{workdir}/listing", max_files_per_trigger=1)
        query = bronze.start_listing_ingest(spark, source, records.withColumn("record", F.expr("raise_error('stop')")) if stop else records,
                                            loaded, f"{workdir}/bronze", f"{workdir}/ledger", f"{workdir}/checkpoint")
        try:
            query.awaitTermination()
        except Exception:
            assert stop

    run(listing.where(F.col("path") == paths[0]), stop=True)
    run(listing.where(F.col("path") != paths[-1]))  # lists the first file again
    run(listing)
    assert _rows(bronze.read_stream_output(spark, f"{workdir}/bronze")) == _rows(jobs.bronze_ingest(spark, sf001))
    ledger = bronze.read_stream_output(spark, f"{workdir}/ledger").collect()
    assert sorted(r.source_file for r in ledger) == paths and any(r.rows_loaded == r.rows_rejected == 0 for r in ledger)


def test_file_stream_reads_new_files_only(spark, workdir):
    import os

    def put(name, ids, extra=""):
        # Made-up records: an id and empty fields.
        lines = [",".join(LANDING_FIELDS)] + [i + "," * (len(LANDING_FIELDS) - 1) + extra for i in ids]
        with open(f"{workdir}/landing/{name}", "w") as f:
            f.write("\n".join(lines) + "\n")

    def run():
        bronze.start_landing_ingest(spark, f"{workdir}/landing", f"{workdir}/bronze", f"{workdir}/ledger",
                                    f"{workdir}/checkpoint").awaitTermination()
        return sorted(r.id for r in bronze.read_stream_output(spark, f"{workdir}/bronze").collect())

    os.mkdir(f"{workdir}/landing")
    open(f"{workdir}/landing/empty.csv", "w").close()
    put("a.csv", ["1", "2"])
    put("bad.CSV", ["3"], extra=",")
    assert run() == ["1", "2"]
    put("b.csv", ["4"])
    assert run() == ["1", "2", "4"]
    ledger = bronze.read_stream_output(spark, f"{workdir}/ledger").collect()
    assert sorted((r.source_file, r.rows_loaded, r.rows_rejected) for r in ledger) == [
        ("landing/a.csv", 2, 0), ("landing/b.csv", 1, 0), ("landing/bad.CSV", 0, 1), ("landing/empty.csv", 0, 0)]


def test_latest_state_over_snapshots(spark, odd, workdir):
    raw = read_table(spark, odd, "loans_raw")
    for part in range(5):  # one batch each, in no order of time
        raw.where(F.pmod(F.hash("_loaded_at", "loan_status"), F.lit(5)) == part).coalesce(1).write.mode("append").parquet(f"{workdir}/raw")
    source = bronze.table_stream(spark, f"{workdir}/raw", max_files_per_trigger=1)
    bronze.start_latest_state(spark, source, f"{workdir}/state", f"{workdir}/checkpoint", snapshot_every=2).awaitTermination()
    got, want = bronze.latest_state(spark, f"{workdir}/state"), jobs.latest_loan_state_stream(spark, odd)
    assert got.exceptAll(want).isEmpty() and got.count() == want.count() > 0
    bronze.start_daily_load_volume(spark, source, f"{workdir}/volume", f"{workdir}/volume-checkpoint").awaitTermination()
    days = bronze.daily_load_volume(spark, f"{workdir}/volume")
    assert days.exceptAll(jobs.daily_load_volume_stream(spark, odd)).isEmpty() and not days.isEmpty()


def test_load_audit_names_every_new_file(spark, sf001):
    rows = jobs.bronze_load_audit(spark, sf001).collect()
    loaded = {r._source_file: r["count"] for r in jobs.bronze_ingest(spark, sf001).groupBy("_source_file").count().collect()}
    assert {r.source_file: r.rows_loaded for r in rows if r.rows_loaded} == loaded
    assert all(r.status == ("PARTIAL" if r.rows_rejected else "SUCCESS") and r.completed_at >= r.started_at for r in rows)
