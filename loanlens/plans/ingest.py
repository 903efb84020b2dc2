"""Batch ingest of new landing files into Bronze, with a per-file audit and a loaded-file set.

A run lists the landing folder, gates it (any non-CSV new file blocks the run), parses the
new CSV files, appends the well-formed rows to Bronze, appends one audit row per file and only
then records the files as loaded. The Bronze write goes to a folder named after the batch's
file set, replaced whole on retry, so a run that stops between the write and the commit
repeats the same batch instead of duplicating it; a finished run makes the next one a no-op.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.operators import audit
from loanlens.operators.silver import timestamp_literal
from loanlens.session import path_exists
from loanlens.sources import landing
from loanlens.sources.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA


@dataclass
class IngestResult:
    blocked: DataFrame | None
    loaded_files: list[str]
    rows: DataFrame | None
    audit: DataFrame | None


def _manifest_path(bronze_dir: str) -> str:
    # Folders starting with '_' are invisible to readers of the Bronze folder itself.
    return f"{bronze_dir.rstrip('/')}/_loaded_files"


def _plan_path(bronze_dir: str) -> str:
    return f"{bronze_dir.rstrip('/')}/_planned_files"


def _files(spark: SparkSession, path: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema("path string, batch string").parquet(path)
    return spark.createDataFrame([], "path string, batch string")


def loaded_file_set(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Paths recorded as loaded by earlier runs (empty before the first run)."""
    return _files(spark, _manifest_path(bronze_dir)).select("path")


def appended_rows(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """All rows of the batches that earlier runs completed (none before the first run)."""
    if not path_exists(spark, _manifest_path(bronze_dir)):
        return spark.createDataFrame([], BRONZE_SCHEMA)
    rows = spark.read.schema(T.StructType(BRONZE_SCHEMA.fields + [T.StructField("batch", T.StringType())])).parquet(bronze_dir)
    done = _files(spark, _manifest_path(bronze_dir)).select("batch").distinct()
    return rows.join(done, "batch", "left_semi").select(*BRONZE_COLUMNS)


def plan_new_rows(listing: DataFrame, records: DataFrame, seen: DataFrame,
                  loaded_at: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(new CSV files, their Bronze rows, their per-file counts) for files not yet seen."""
    new = landing.new_files(listing, seen)
    csv = new.where(landing.is_csv_name("path"))
    data = landing.data_records(records, csv)
    rows = landing.parse_records(data, timestamp_literal(loaded_at)).select(*BRONZE_COLUMNS)
    return csv, rows, landing.file_load_counts(csv, data)


def run_ingest(spark: SparkSession, listing: DataFrame, records: DataFrame, bronze_dir: str,
               ledger_dir: str, loaded_at: dt.datetime | None = None,
               seen: DataFrame | None = None, gated: bool = True) -> IngestResult:
    """One run over a listing and the records of its files. See the module docstring.

    With `gated`, a new file that isn't CSV blocks the run; without, such files are passed over.
    `seen` adds files that were loaded before this Bronze folder kept its own record.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    done = loaded_file_set(spark, bronze_dir)
    planned = _files(spark, _plan_path(bronze_dir)).join(done, "path", "left_anti")
    results = []
    for (batch,) in planned.select("batch").distinct().collect():
        files = planned.where(F.col("batch") == batch)
        results.append(_load(spark, listing.join(files, "path", "left_semi"), records, bronze_dir, ledger_dir, loaded_at, batch))
    done = loaded_file_set(spark, bronze_dir)
    seen = done if seen is None else done.unionByName(seen.select("path"))
    new = landing.new_files(listing, seen)
    blocked = landing.landing_format_gate(new)
    if gated and not blocked.isEmpty():
        return _joined(results, blocked)
    new = new.where(landing.is_csv_name("path"))
    if not new.isEmpty():
        batch = uuid.uuid4().hex[:16]
        new.select("path", F.lit(batch).alias("batch")).write.mode("append").parquet(_plan_path(bronze_dir))
        files = _files(spark, _plan_path(bronze_dir)).where(F.col("batch") == batch)
        results.append(_load(spark, listing.join(files, "path", "left_semi"), records, bronze_dir, ledger_dir, loaded_at, batch))
    return _joined(results, None)


def _load(spark: SparkSession, files: DataFrame, records: DataFrame, bronze_dir: str, ledger_dir: str,
          loaded_at: dt.datetime, batch: str) -> IngestResult:
    """Writes a planned batch: its rows, then its audit rows unless they are there, then its files as loaded."""
    nothing = spark.createDataFrame([], "path string")
    csv, rows, counts = plan_new_rows(files, records, nothing, loaded_at)
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    folder = f"{bronze_dir.rstrip('/')}/batch={batch}"
    rows.write.mode("overwrite").parquet(folder)
    completed = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    ledger = audit.load_audit(counts, batch, started, completed)
    if path_exists(spark, ledger_dir):
        ledger = ledger.join(spark.read.parquet(ledger_dir).select("audit_id"), "audit_id", "left_anti").select(ledger.columns)
    ledger.write.mode("append").parquet(ledger_dir)
    csv.select("path", F.lit(batch).alias("batch")).write.mode("append").parquet(_manifest_path(bronze_dir))
    own = spark.read.parquet(_manifest_path(bronze_dir)).where(F.col("batch") == batch)
    logged = audit.load_audit(counts, batch, started, completed)
    return IngestResult(None, sorted(r.path for r in own.select("path").collect()), spark.read.parquet(folder), logged)


def _joined(results: list[IngestResult], blocked: DataFrame | None) -> IngestResult:
    if not results:
        return IngestResult(blocked, [], None, None)
    return IngestResult(blocked, sorted(p for r in results for p in r.loaded_files),
                        functools.reduce(DataFrame.unionByName, [r.rows for r in results]),
                        functools.reduce(DataFrame.unionByName, [r.audit for r in results]))
