"""Load and build auditing over the audit ledger and Bronze.

All counts are partial-then-final aggregates; thresholds that depend on data (the latest load
time) are scalar subqueries, evaluated once and used as a literal by the outer plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.silver import timestamp_literal


def audit_id(*parts: Column) -> Column:
    """A stable id from the run and the row's identity, so retried rows can be matched."""
    return F.xxhash64(*parts)


def load_audit(counts: DataFrame, run_id: str, started_at: dt.datetime,
               completed_at: dt.datetime) -> DataFrame:
    """One BRONZE ledger row per loaded file from its (source_file, rows_loaded, rows_rejected)."""
    started, completed = timestamp_literal(started_at), timestamp_literal(completed_at)
    return counts.select(
        audit_id(F.lit(run_id), F.lit("BRONZE"), F.lit("LOANS_RAW"), F.col("source_file"))
        .alias("audit_id"),
        F.lit("BRONZE").alias("layer"), F.lit("LOANS_RAW").alias("table_name"), "source_file",
        "rows_loaded", "rows_rejected",
        F.when(F.col("rows_rejected") == 0, "SUCCESS").otherwise("PARTIAL").alias("status"),
        started.alias("started_at"), completed.alias("completed_at"),
        F.lit((completed_at - started_at).total_seconds()).cast("double").alias("duration_seconds"),
    )


def layer_audit(spark, model_counts: Mapping[str, tuple[str, int, dt.datetime, dt.datetime]],
                run_id: str, status: str = "SUCCESS") -> DataFrame:
    """One ledger row per built model, from {TABLE_NAME: (layer, rows, started, completed)}."""
    rows = [(layer, name, int(count), started.isoformat(sep=" "), completed.isoformat(sep=" "),
             (completed - started).total_seconds())
            for name, (layer, count, started, completed) in model_counts.items()]
    df = spark.createDataFrame(
        rows, "layer string, table_name string, rows_loaded bigint, started string, "
              "completed string, duration_seconds double")
    return df.select(
        audit_id(F.lit(run_id), F.col("layer"), F.col("table_name")).alias("audit_id"),
        "layer", "table_name", F.lit(None).cast("string").alias("source_file"), "rows_loaded",
        F.lit(0).cast("bigint").alias("rows_rejected"), F.lit(status).alias("status"),
        F.col("started").cast("timestamp_ntz").alias("started_at"),
        F.col("completed").cast("timestamp_ntz").alias("completed_at"),
        "duration_seconds",
    )


def load_history(ledger: DataFrame, as_of: dt.datetime | None = None, hours: int = 1) -> DataFrame:
    """BRONZE loads whose start lies in (as_of − hours, as_of]; default as_of the latest such start."""
    end = (timestamp_literal(as_of) if as_of is not None
           else ledger.where(F.col("layer") == "BRONZE").select(F.max("started_at")).scalar())
    start = end - F.make_dt_interval(hours=F.lit(hours))
    return (ledger.where((F.col("layer") == "BRONZE") & (F.col("started_at") > start)
                         & (F.col("started_at") <= end))
            .select("audit_id", "source_file", "rows_loaded", "rows_rejected", "status",
                    "started_at", "completed_at"))


def bronze_row_count(bronze: DataFrame, expected: int | None = None) -> DataFrame:
    """Total rows, and whether they match an expected total (NULL when none is given)."""
    total = bronze.agg(F.count(F.lit(1)).alias("total_rows"))
    match = (F.col("total_rows") == F.lit(expected)) if expected is not None else F.lit(None).cast("boolean")
    return total.select("total_rows", match.alias("matches"))


def rows_per_file(bronze: DataFrame) -> DataFrame:
    """Row count per source file, ordered by file."""
    return bronze.groupBy("_source_file").agg(F.count(F.lit(1)).alias("rows")).orderBy("_source_file")


def load_delta(bronze: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Rows before a load, rows up to and including it, and the difference, in one pass."""
    at = (timestamp_literal(loaded_at) if loaded_at is not None
          else bronze.select(F.max("_loaded_at")).scalar())
    counts = bronze.agg(F.count_if(F.col("_loaded_at") < at).alias("rows_before"),
                        F.count_if(F.col("_loaded_at") <= at).alias("rows_after"))
    return counts.select("rows_before", "rows_after",
                         (F.col("rows_after") - F.col("rows_before")).alias("added"))


def ledger_vs_bronze(ledger: DataFrame, bronze: DataFrame) -> DataFrame:
    """Files whose latest logged count differs from Bronze, or that only one side knows."""
    logged = (ledger.where(F.col("layer") == "BRONZE")
              .groupBy("source_file")
              .agg(F.max_by("rows_loaded", F.struct("started_at", "audit_id")).alias("logged_rows")))
    present = bronze.groupBy(F.col("_source_file").alias("source_file")).agg(
        F.count(F.lit(1)).alias("bronze_rows"))
    both = logged.join(present, "source_file", "full_outer")
    bronze_rows = F.coalesce(F.col("bronze_rows"), F.lit(0)).cast("bigint")
    return (both.where(F.col("logged_rows").isNull() | F.col("bronze_rows").isNull()
                       | (F.col("logged_rows") != F.col("bronze_rows")))
            .select("source_file", F.col("logged_rows").cast("bigint").alias("logged_rows"),
                    bronze_rows.alias("bronze_rows")))


def out_of_order_loads(bronze: DataFrame) -> DataFrame:
    """Files loaded earlier than some file whose name sorts before them, with how many such files.

    Counts as a merge sort does, without pairing files. Files are numbered by name, and on each level blocks of
    1, 2, 4, ... neighbours meet the block on their left: in the order of load times, latest first, a running total
    of the left block's files tells each file of the right one how many of them were loaded later.
    """
    files = (bronze.groupBy(F.col("_source_file").alias("source_file")).agg(F.min("_loaded_at").alias("loaded_at"))
             .where("source_file is not null and loaded_at is not null"))
    numbered = files.select("*", (F.row_number().over(Window.orderBy("source_file")) - 1).alias("place"),
                            F.count("*").over(Window.partitionBy()).alias("files"))
    halves = numbered.select("source_file", "loaded_at", "place", F.explode(F.expr("sequence(0, length(bin(files - 1)) - 1)")).alias("level"))
    halves = halves.selectExpr("source_file", "loaded_at", "level", "shiftright(place, level + 1) as block",
                               "1 - (shiftright(place, level) & 1) as is_left")
    latest_first = (Window.partitionBy("level", "block").orderBy(F.desc("loaded_at"), "is_left")
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (halves.withColumn("later", F.sum("is_left").over(latest_first)).where("is_left = 0 and later > 0")
            .groupBy("source_file", "loaded_at").agg(F.sum("later").alias("later_files")))
