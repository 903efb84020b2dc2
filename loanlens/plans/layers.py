"""Compositions of the layer operators (Bronze → Silver → Gold → star) and writers of their tables.

The former build lazy plans only. A caller that runs many actions over one build (the daily publish)
writes Silver once and derives everything from that copy; see `loanlens.plans.publish`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import rules
from loanlens.operators import checks, gold, silver, star


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass
class GoldLayer:
    fact: DataFrame
    dims: dict[str, DataFrame]


def build_silver(raw: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF,
                 processed_at: dt.datetime | None = None) -> DataFrame:
    """int_loans_cleaned from Bronze rows."""
    return silver.clean_loans(raw, as_of, processed_at)


def build_gold(stg: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF,
               processed_at: dt.datetime | None = None, carry: tuple[str, ...] = ()) -> GoldLayer:
    """Fact and dimensions from accepted loans. `carry` adds Silver columns to the fact."""
    fact = gold.fct_loans(stg, processed_at, carry)
    return GoldLayer(fact, gold.build_dimensions(stg, as_of))


def build_star(raw: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """The reporting star from Bronze rows (see `star.reporting_star`)."""
    stg = silver.accepted_loans(build_silver(raw, as_of))
    return star.reporting_star(stg, as_of)


def write_counted(df: DataFrame, path: str, **counts: Column) -> dict[str, int]:
    """Writes a table to a new folder; returns its number of `rows` and further aggregates, taken while it is written."""
    seen = Observation()
    columns = df.columns
    df.observe(seen, F.count(F.lit(1)).alias("rows"), *[c.alias(n) for n, c in counts.items()]).select(columns).write.parquet(path)
    return seen.get


def write_together(tables: Mapping[str, DataFrame], folder: str) -> dict[str, tuple[int, dt.datetime, dt.datetime]]:
    """Writes several tables to `<folder>/<name>` at the same time; returns each one's rows, start and end.

    Small tables don't fill a cluster one by one, so their jobs share it.
    """
    def write(item: tuple[str, DataFrame]) -> tuple[str, tuple[int, dt.datetime, dt.datetime]]:
        name, df = item
        started = utc_now()
        rows = write_counted(df, f"{folder}/{name}")["rows"]
        return name, (rows, started, utc_now())

    with ThreadPool(max(1, len(tables))) as pool:
        return dict(pool.map(write, tables.items()))


def write_loan_tables(spark: SparkSession, raw: DataFrame, folder: str,
                      as_of: dt.date = rules.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Writes all cleaned loans, the accepted and the quarantined ones, each with all Silver columns.

    Raises ValueError unless every cleaned loan is in exactly one of the other two tables.
    """
    tables: dict[str, DataFrame] = {}

    def write(name: str, df: DataFrame) -> None:
        df.write.parquet(f"{folder}/{name}")
        tables[name] = spark.read.parquet(f"{folder}/{name}")

    write("int_loans_cleaned", build_silver(raw, as_of))
    write("stg_loans", silver.accepted_loans(tables["int_loans_cleaned"]))
    write("stg_loans_rejected", silver.rejected_loans(tables["int_loans_cleaned"]))
    missing = checks.check_reconciliation(*tables.values()).first()
    if missing:
        raise ValueError(f"accepted and quarantined loans don't add up to the cleaned ones: {missing.asDict()}")
    return tables
