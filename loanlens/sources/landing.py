"""Landing zone: file listing, the CSV format gate, new-file detection and record parsing.

Landing files arrive as CSV with one header line and 151 fields by position. A file's content
is available either as real files (`read_landing_csv`) or as a table of its records
(`source_file`, `line_number`, `record`) where a record is one CSV row, possibly spanning
several physical lines. Both are split by the same rule (`csv_records`), which also counts the fields: a
record is loaded with the values that this rule gives or set aside, never with values in other columns.
Nothing is grouped by file, so one huge file spreads over as many tasks as its records need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.parsing import null_tokens
from loanlens.sources.csv_records import quotes_closed, read_records, split_fields
from loanlens.sources.schemas import BRONZE_FIELDS, LANDING_FIELDS, NULL_TOKENS


def is_csv_name(path: Column | str) -> Column:
    """True when the name ends in '.csv' in any letter case."""
    p = F.col(path) if isinstance(path, str) else path
    return F.lower(p).endswith(".csv")


def loaded_files(bronze: DataFrame) -> DataFrame:
    """Distinct source files already present in Bronze (column `path`)."""
    return bronze.select(F.col("_source_file").alias("path")).distinct()


def new_files(listing: DataFrame, seen: DataFrame) -> DataFrame:
    """Listed files whose exact path was never loaded: the work of the next run."""
    return listing.join(seen, on="path", how="left_anti")


def landing_format_gate(new: DataFrame) -> DataFrame:
    """New files whose names are not CSV, by path; any row blocks a polling run."""
    return new.where(~is_csv_name("path")).select("path").orderBy("path")


def landing_inventory(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lists a landing folder as (path, size_bytes, modified_at), paths relative to the folder.

    Every file is listed, empty ones and those named like hidden files too, so that nothing in the
    folder escapes the gate or the audit. Only names, sizes and times are read.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(landing_dir)
    store = root.getFileSystem(spark._jsc.hadoopConfiguration())
    start = len(store.makeQualified(root).toString().rstrip("/")) + 1
    files, rows = store.listFiles(root, True), []
    while files.hasNext():
        f = files.next()
        rows.append((f.getPath().toString()[start:], f.getLen(), f.getModificationTime()))
    return (spark.createDataFrame(rows, "path string, size_bytes long, modified long")
            .select("path", "size_bytes", F.timestamp_millis("modified").cast("timestamp_ntz").alias("modified_at")))


def landing_states(listing: DataFrame, seen: DataFrame) -> DataFrame:
    """Every listed file with its state: loaded, pending, or blocking the next polling run."""
    done = seen.select("path").distinct().withColumn("done", F.lit(True))
    return listing.join(done, "path", "left").select(
        "path", "size_bytes", "modified_at",
        F.when(F.col("done"), "loaded").when(is_csv_name("path"), "pending").otherwise("blocking").alias("state"))


def with_fields(records: DataFrame) -> DataFrame:
    """`records` with their `fields`, `field_count`, and whether they are `well_formed`: 151 fields and no open quote."""
    # Through explode, a record is split once, and not again for every condition and column that reads its fields.
    return (records.select("*", F.explode(F.array(split_fields("record"))).alias("fields"))
            .withColumn("field_count", F.size("fields"))
            .withColumn("well_formed", (F.col("field_count") == len(LANDING_FIELDS)) & quotes_closed("record")))


def data_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """Records of the given files (column `path`), without each file's header line, with their fields."""
    chosen = records.join(files.select(F.col("path").alias("source_file")), "source_file", "left_semi")
    return with_fields(chosen.where(F.col("line_number") > 1))


def _bronze_fields() -> list[Column]:
    """The Bronze fields by position."""
    return [null_tokens(F.get("fields", F.lit(LANDING_FIELDS.index(name))), NULL_TOKENS).alias(name) for name in BRONZE_FIELDS]


def parse_records(data: DataFrame, loaded_at: Column) -> DataFrame:
    """Well-formed data records as Bronze rows: text fields by position, lineage attached."""
    return data.where("well_formed").select(
        *_bronze_fields(), F.col("source_file").alias("_source_file"), loaded_at.cast("timestamp_ntz").alias("_loaded_at"))


def malformed_records(data: DataFrame) -> DataFrame:
    """Data records with a wrong number of fields or an open quote, kept aside with the record unchanged."""
    return data.where("not well_formed").select("source_file", "line_number", "field_count", "record")


def file_load_counts(files: DataFrame, data: DataFrame) -> DataFrame:
    """Per file (every file listed, also those without data records): loaded and rejected rows."""
    ok = F.col("well_formed")
    counts = data.groupBy("source_file").agg(
        F.count_if(ok).alias("rows_loaded"), F.count_if(~ok).alias("rows_rejected"))
    return (files.select(F.col("path").alias("source_file"))
            .join(counts, "source_file", "left")
            .select("source_file",
                    F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
                    F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected")))


def landing_file_records(spark: SparkSession, paths: list[str] | str, landing_root: str | None = None) -> DataFrame:
    """The records of real landing files as (source_file, line_number, record), by many tasks for a large file.

    With `landing_root`, `source_file` is relative to that folder, as `landing_inventory` lists it.
    """
    path = F.col("path")
    if landing_root:
        root = landing_root.rstrip("/").split("://")[-1] + "/"
        path = F.substring_index(path, root, -1) if root != "/" else path
    return read_records(spark, paths).select(path.alias("source_file"), "line_number", "record")


def read_landing_csv(spark: SparkSession, paths: list[str] | str, landing_root: str | None = None,
                     loaded_at: Column | None = None) -> DataFrame:
    """Reads real landing CSV files by position as text, with lineage and a malformed marker.

    Returns the Bronze columns plus `_corrupt_record`: the whole record where it is malformed, else NULL.
    """
    data = with_fields(landing_file_records(spark, paths, landing_root).where("line_number > 1"))
    return data.select(
        *_bronze_fields(), F.col("source_file").alias("_source_file"),
        (loaded_at if loaded_at is not None else F.current_timestamp()).cast("timestamp_ntz").alias("_loaded_at"),
        F.when(~F.col("well_formed"), F.col("record")).alias("_corrupt_record"))
