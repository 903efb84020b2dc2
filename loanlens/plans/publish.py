"""The daily build: write Silver once, derive the Gold tables, test them, log them, publish them.

Silver is written once and every Gold table, count and assertion reads that written copy, so
the de-duplication shuffle runs once per build and the lineage of Gold starts at a stored
table (a lost executor costs a re-read, not a rebuild). Rows are counted while they are written. Each run writes to its own folder under the
output root. Readers ask `published_tables` for the current build. A build becomes current by one
small write after its assertions have passed, so all tables change together; a build that fails is logged as
FAILED and changes nothing for readers.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import rules
from loanlens.operators import audit, checks, gold, reports, silver, star
from loanlens.plans.layers import utc_now, write_counted, write_together

GOLD_TABLES = ("fct_loans",) + gold.DIMENSION_NAMES


class BuildAssertionError(RuntimeError):
    """Raised when a build's table assertions find violations."""


@dataclass
class PublishedBuild:
    run_dir: str
    tables: dict[str, DataFrame]
    audit: DataFrame
    assertions: DataFrame


def new_run_id() -> str:
    return uuid.uuid4().hex


def _builds_path(output_root: str) -> str:
    return f"{output_root.rstrip('/')}/published_builds"


def run_folder(output_root: str, run_id: str) -> str:
    return f"{output_root.rstrip('/')}/build-{run_id}"


def published_builds(spark: SparkSession, output_root: str) -> list[str]:
    """Folders of all builds ever published under `output_root`, the current one last."""
    return [r.run_dir for r in spark.read.parquet(_builds_path(output_root)).orderBy("published_at").select("run_dir").collect()]


def current_build(spark: SparkSession, output_root: str) -> str:
    """The folder of the build published last."""
    return spark.read.parquet(_builds_path(output_root)).agg(F.max_by("run_dir", "published_at")).first()[0]


def stored_tables(spark: SparkSession, run_dir: str) -> dict[str, DataFrame]:
    """The tables of one build, by name."""
    cleaned = spark.read.parquet(f"{run_dir}/silver/int_loans_cleaned")
    return {"int_loans_cleaned": cleaned, "stg_loans": silver.accepted_loans(cleaned),
            "stg_loans_rejected": silver.rejected_loans(cleaned),
            **{name: spark.read.parquet(f"{run_dir}/gold/{name}") for name in GOLD_TABLES + ("mart_vintage_performance",)}}


def published_tables(spark: SparkSession, output_root: str) -> dict[str, DataFrame]:
    """The tables of the build published last under `output_root`, by name."""
    return stored_tables(spark, current_build(spark, output_root))


def publish_layers(spark: SparkSession, bronze: DataFrame, output_root: str,
                   as_of: dt.date = rules.DEFAULT_AS_OF, fail_on_violation: bool = True,
                   run_id: str | None = None,
                   adjust: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
                   cleaned: DataFrame | None = None) -> PublishedBuild:
    """Rebuilds Silver and the nine Gold tables in a new folder and publishes them if they pass all assertions.

    Returns the tables (read back from storage), one audit row per model and the assertion
    results. A build that fails an assertion is never published; it raises BuildAssertionError too if
    `fail_on_violation`. `adjust` holds last changes to Gold tables by name, made before they are written.
    `cleaned` holds the Silver rows of `bronze` where they are known already.
    """
    run_id = run_id or new_run_id()
    run_dir = run_folder(output_root, run_id)
    counts: dict[str, tuple[str, int, dt.datetime, dt.datetime]] = {}

    started = utc_now()
    silver_path = f"{run_dir}/silver/int_loans_cleaned"
    if cleaned is None:
        cleaned = silver.clean_loans(bronze, as_of)
    cleaned = cleaned.withColumn("_silver_processed_at", silver.timestamp_literal(started))
    written = write_counted(cleaned, silver_path, accepted=F.count_if("is_dq_passed"))
    for name, rows in (("INT_LOANS_CLEANED", written["rows"]), ("STG_LOANS", written["accepted"]),
                       ("STG_LOANS_REJECTED", written["rows"] - written["accepted"])):
        counts[name] = ("SILVER", rows, started, utc_now())

    stg = silver.accepted_loans(spark.read.parquet(silver_path))
    built = {"fct_loans": gold.fct_loans(stg, processed_at=started), **gold.build_dimensions(stg, as_of)}
    built |= {name: change(built[name]) for name, change in (adjust or {}).items()}
    built["mart_vintage_performance"] = reports.vintage_performance_mart(star.reporting_star(stg, as_of))
    times = write_together(built, f"{run_dir}/gold")
    counts |= {name.upper(): ("GOLD", *times[name]) for name in GOLD_TABLES}

    tables = stored_tables(spark, run_dir)
    checks.table_assertions(tables).write.mode("errorifexists").parquet(f"{run_dir}/assertions")
    assertions = spark.read.parquet(f"{run_dir}/assertions")
    failed = [r.test_name for r in assertions.where(~F.col("passed")).select("test_name").collect()]
    ledger = audit.layer_audit(spark, counts, run_id, "FAILED" if failed else "SUCCESS")
    ledger.write.mode("append").parquet(f"{output_root.rstrip('/')}/audit/pipeline_audit_log")
    if failed and fail_on_violation:
        raise BuildAssertionError(f"build {run_id} failed table assertions: {failed}")
    if not failed:
        spark.createDataFrame([(run_dir, utc_now().isoformat())], "run_dir string, published_at string").coalesce(1).write.mode("append").parquet(_builds_path(output_root))
    return PublishedBuild(run_dir, tables, ledger, assertions)
