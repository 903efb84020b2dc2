"""Structured Streaming over the landing folder and the Bronze table.

Four restartable streams, each with a checkpoint:

* `start_landing_ingest` reads landing CSV files as they appear and appends well-formed rows
  to Bronze, with one audit row per file, empty ones included. The checkpoint records every file
  listed, so a restart resumes without loss or repeats, a path is never read twice and a batch's work depends on
  its new files alone.
* `start_listing_ingest` does the same where the landing folder is given as a listing and the records of its
  files as a table.
* `start_latest_state` keeps the latest delivered record of each loan. A streaming aggregate
  keeps, per loan, the greatest (load time, source file, record) in the state store, so an
  older record arriving late can never replace a newer one. Each batch appends the loans that it changed;
  now and then a batch also writes a snapshot of all loans, from which readers go on.
* `start_daily_load_volume` counts rows, distinct files and distinct loans per one-day window
  of load time. Distinct counts are kept exact by remembering which (day, file) and (day, loan)
  pairs were already counted; no row is dropped as late.

Every batch writes into folders named by its batch id and replaces them whole, so a batch that
is replayed after a failure overwrites its own output instead of duplicating it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlens.operators.audit import load_audit
from loanlens.operators.silver import latest_order_struct, timestamp_literal
from loanlens.session import path_exists
from loanlens.sources import landing
from loanlens.sources.csv_records import literal_path

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

LATEST_STATE_COLUMNS = ("loan_id", "loan_status", "total_pymnt", "out_prncp", "_source_file",
                        "_loaded_at")


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table as a stream. `path` is its folder, or a single Parquet file."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        # A single file: stream its folder filtered to that one name.
        folder, name = path.rsplit("/", 1)
        return reader.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


# --- Landing CSV → Bronze ----------------------------------------------------------------------

def landing_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Landing CSV files (any letter case of '.csv') as a stream of their paths; Spark passes over empty ones.

    The checkpoint of a query over it is the log of files listed so far. No file is opened here.
    """
    return (spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
            .option("recursiveFileLookup", True).option("pathGlobFilter", "*.[cC][sS][vV]").option("maxFileAge", "36500d")
            .option("maxFilesPerTrigger", max_files_per_trigger).load(landing_dir).select("path"))


def log_empty_files(spark: SparkSession, landing_dir: str, ledger_dir: str) -> None:
    """Appends an audit row for each empty CSV file of the folder that has none yet."""
    root, part = landing_dir.rstrip("/"), f"{ledger_dir.rstrip('/')}/stream_batch=-1"
    empty = landing.landing_inventory(spark, root).where((F.col("size_bytes") == 0) & landing.is_csv_name("path"))
    files = empty.select(F.concat(F.lit(root.rsplit("/", 1)[-1] + "/"), "path").alias("path"))
    if path_exists(spark, f"{part}/_SUCCESS"):
        files = landing.new_files(files, spark.read.parquet(part).select(F.col("source_file").alias("path")))
    if not files.isEmpty():
        zero, now = F.lit(0).cast("bigint"), _utc_now()
        counts = files.select(F.col("path").alias("source_file"), zero.alias("rows_loaded"), zero.alias("rows_rejected"))
        load_audit(counts, "empty", now, now).coalesce(1).write.mode("append").parquet(part)


def start_landing_ingest(spark: SparkSession, landing_dir: str, bronze_dir: str, ledger_dir: str,
                         checkpoint: str, max_files_per_trigger: int = 1000,
                         available_now: bool = True) -> StreamingQuery:
    """Starts the landing → Bronze stream; `_loaded_at` is the time of the reading trigger.

    `_source_file` is the file's path relative to the parent of `landing_dir`, so files under
    `.../landing/20210614/` are recorded as `landing/20210614/<name>`. A batch reads its own files only; their
    names, `max_files_per_trigger` at most, pass through Spark's driver. Empty files are logged at each start.
    """
    parent = landing_dir.rstrip("/").rsplit("/", 1)[0]
    log_empty_files(spark, landing_dir, ledger_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        s, part, started = batch.sparkSession, f"stream_batch={batch_id}", _utc_now()
        paths = [r.path for r in batch.select("path").collect()]
        root = parent.split("://")[-1] + "/"
        files = s.createDataFrame([(p.split(root, 1)[-1],) for p in paths], "path string")
        records = landing.landing_file_records(s, [literal_path(p) for p in paths], parent)
        data = landing.with_fields(records.where("line_number > 1"))
        landing.parse_records(data, timestamp_literal(started)).write.mode("overwrite").parquet(f"{bronze_dir.rstrip('/')}/{part}")
        counts = landing.file_load_counts(files, data)
        load_audit(counts, part, started, _utc_now()).write.mode("overwrite").parquet(f"{ledger_dir.rstrip('/')}/{part}")

    files = landing_file_stream(spark, landing_dir, max_files_per_trigger)
    return _start(files.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def start_listing_ingest(spark: SparkSession, listing: DataFrame, records: DataFrame, loaded: DataFrame,
                         bronze_dir: str, ledger_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts the landing → Bronze stream over a streamed listing of files and the table of their records.

    A path is loaded once, however often it is listed; `loaded` (column `path`) names files loaded before the
    stream. Every CSV file gets an audit row, empty ones too.
    """
    files_dir = f"{bronze_dir.rstrip('/')}/_stream_files"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        s, part, started = batch.sparkSession, f"stream_batch={batch_id}", _utc_now()
        new = landing.new_files(batch.dropDuplicates(["path"]), loaded).where(landing.is_csv_name("path"))
        if path_exists(s, files_dir):
            earlier = s.read.schema("path string, stream_batch long").parquet(files_dir)
            new = landing.new_files(new, earlier.where(F.col("stream_batch") < batch_id).select("path"))
        new.select("path").write.mode("overwrite").parquet(f"{files_dir}/{part}")
        files = s.read.schema("path string").parquet(f"{files_dir}/{part}")
        data = landing.data_records(records, files)
        rows = landing.parse_records(data, timestamp_literal(started))
        rows.write.mode("overwrite").parquet(f"{bronze_dir.rstrip('/')}/{part}")
        counts = landing.file_load_counts(files, data)
        load_audit(counts, part, started, _utc_now()).write.mode("overwrite").parquet(f"{ledger_dir.rstrip('/')}/{part}")

    return _start(listing.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_stream_output(spark: SparkSession, folder: str) -> DataFrame:
    """All batches a stream wrote under `folder`, without the batch partition column."""
    df = spark.read.parquet(folder)
    return df.drop("stream_batch")


# --- Latest state per loan ---------------------------------------------------------------------

SNAPSHOT_EVERY = 20  # batches


def start_latest_state(spark: SparkSession, bronze: DataFrame, state_dir: str, checkpoint: str,
                       available_now: bool = True, snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Starts the current-state upsert stream over a Bronze stream; read the result with `latest_state`."""
    order = latest_order_struct()
    latest = (bronze.where(F.col("id").isNotNull())
              .groupBy(F.col("id").alias("loan_id"))
              .agg(F.max(F.struct(order.alias("o"), F.col("loan_status"), F.col("total_pymnt"),
                                  F.col("out_prncp"))).alias("m")))
    changed = latest.select("loan_id", "m.loan_status", "m.total_pymnt", "m.out_prncp",
                            F.col("m.o._source_file").alias("_source_file"),
                            F.col("m.o._loaded_at").alias("_loaded_at"))
    root = state_dir.rstrip("/")

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")
        if (batch_id + 1) % snapshot_every == 0:
            state = latest_state(batch.sparkSession, root, before=batch_id)
            state.write.mode("overwrite").parquet(f"{root}/snapshots/batch={batch_id}")

    return _start(changed.writeStream.outputMode("update").foreachBatch(append_batch),
                  checkpoint, available_now)


def latest_state(spark: SparkSession, state_dir: str, before: int | None = None) -> DataFrame:
    """The current state per loan: the newest snapshot (older than batch `before`) and the changes since."""
    root = state_dir.rstrip("/")
    newest = _newest_snapshot(spark, f"{root}/snapshots", before)
    rows = spark.read.parquet(f"{root}/changes")
    if newest is not None:
        stored = spark.read.parquet(f"{root}/snapshots/batch={newest}").withColumn("batch", F.lit(newest))
        rows = rows.where(F.col("batch") > newest).unionByName(stored)
    values = [c for c in LATEST_STATE_COLUMNS if c != "loan_id"]
    last = rows.groupBy("loan_id").agg(F.max(F.struct("batch", *values)).alias("s"))
    return last.select("loan_id", *[F.col(f"s.{c}").alias(c) for c in values])


def _newest_snapshot(spark: SparkSession, folder: str, before: int | None) -> int | None:
    """The batch of the newest finished snapshot, if there is one."""
    if not path_exists(spark, folder):
        return None
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = [int(f.getPath().getName().split("=")[1])
             for f in root.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(root)]
    done = [n for n in found if (before is None or n < before) and path_exists(spark, f"{folder}/batch={n}/_SUCCESS")]
    return max(done, default=None)


# --- Daily load volume -------------------------------------------------------------------------

SEEN_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, member string, batch long, day date"


def start_daily_load_volume(spark: SparkSession, bronze: DataFrame, out_dir: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Starts the per-day load volume stream; read the result with `daily_load_volume`.

    The files and loans already counted are kept by day, and a batch reads only those of its own days.
    """
    root = out_dir.rstrip("/")
    window = F.window(F.col("_loaded_at"), "1 day")
    keyed = bronze.select(window.start.alias("window_start"), window.end.alias("window_end"), "_source_file", "id")

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        batch.persist()
        total = batch.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("rows"))
        days = [r.day for r in total.select(F.to_date("window_start").alias("day")).collect()]
        increments = [total]
        for kind, col in (("files", "_source_file"), ("loans", "id")):
            fresh = (batch.where(F.col(col).isNotNull())
                     .select("window_start", "window_end", F.col(col).alias("member")).distinct())
            seen_dir = f"{root}/_seen_{kind}"
            if path_exists(s, seen_dir):
                seen = s.read.schema(SEEN_SCHEMA).parquet(seen_dir).where((F.col("batch") < batch_id) & F.col("day").isin(days))
                fresh = fresh.join(seen, ["window_start", "member"], "left_anti")
            path = f"{seen_dir}/batch={batch_id}"
            fresh.withColumn("day", F.to_date("window_start")).write.mode("overwrite").partitionBy("day").parquet(path)
            counted = s.read.schema(SEEN_SCHEMA).parquet(path).groupBy("window_start", "window_end")
            increments.append(counted.agg(F.count(F.lit(1)).alias(kind)))
        out = increments[0]
        for more in increments[1:]:
            out = out.unionByName(more, allowMissingColumns=True)
        out.write.mode("overwrite").parquet(f"{root}/increments/batch={batch_id}")
        batch.unpersist()

    return _start(keyed.writeStream.foreachBatch(add_batch), checkpoint, available_now)


def daily_load_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-day totals from the increments the stream wrote."""
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    return (spark.read.parquet(f"{out_dir.rstrip('/')}/increments").groupBy("window_start", "window_end")
            .agg(total("rows"), total("files"), total("loans")))
