"""The daily run from new landing files to the headline KPIs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import rules
from loanlens.operators import reports, star
from loanlens.operators.silver import accepted_loans, clean_loans
from loanlens.plans import ingest, publish


def _stage(name: str, bronze: DataFrame, cleaned: DataFrame, as_of: dt.date) -> DataFrame:
    """The headline KPIs of one stage with its row counts; `cleaned` is a stored table."""
    accepted = accepted_loans(cleaned)
    n_accepted = accepted.count()
    kpis = reports.portfolio_kpis(star.reporting_star(accepted, as_of))
    return kpis.select(F.lit(name).alias("stage"), F.lit(bronze.count()).cast("bigint").alias("bronze_rows"),
                       F.lit(n_accepted).cast("bigint").alias("accepted_loans"),
                       F.lit(cleaned.count() - n_accepted).cast("bigint").alias("rejected_loans"), *kpis.columns)


def daily_load(spark: SparkSession, history: DataFrame, listing: DataFrame, records: DataFrame, seen: DataFrame,
               root: str, loaded_at: dt.datetime | None = None, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Loads the new landing files, publishes all layers and returns the KPIs before and after.

    Bronze is `history` (whose files are `seen`) and every row that runs under `root` appended. A run
    after a stop completes the batch that was open; one without new files reports the same figures twice.
    """
    bronze_dir = f"{root}/bronze"
    before = history.unionByName(ingest.appended_rows(spark, bronze_dir))
    stored = f"{root}/before-{publish.new_run_id()}"
    clean_loans(before, as_of).write.parquet(stored)
    first = _stage("before", before, spark.read.parquet(stored), as_of)
    first.write.parquet(f"{stored}-kpis")

    ingest.run_ingest(spark, listing, records, bronze_dir, f"{root}/ledger", loaded_at, seen, gated=False)
    after = history.unionByName(ingest.appended_rows(spark, bronze_dir))
    built = publish.publish_layers(spark, after, f"{root}/warehouse", as_of)
    return spark.read.parquet(f"{stored}-kpis").unionByName(
        _stage("after", after, built.tables["int_loans_cleaned"], as_of))
