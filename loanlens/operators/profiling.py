"""Data-quality profiles of Bronze and Silver: copies, fill rates, re-deliveries and quarantine.

Each profile is a grouped aggregate with map-side partial aggregation; the "first" and
"latest" records of a loan come from min_by / max_by over an ordering struct, so no loan's
history is ever gathered into one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions import rules
from loanlens.operators.silver import latest_order_struct
from loanlens.sources.schemas import BRONZE_FIELDS


def exact_duplicate_records(bronze: DataFrame) -> DataFrame:
    """One row per distinct full row that occurs more than once, with its number of copies.

    NULLs compare as equal. All text fields but the two returned ones, some of them several KB long, go
    through the shuffle as one SHA-256 digest of their names and values.
    """
    shown = ["id", "_source_file"]
    texts = [f.name for f in bronze.schema if isinstance(f.dataType, T.StringType) and f.name not in shown]
    others = [c for c in bronze.columns if c not in texts]
    digest = F.sha2(F.to_json(F.struct(*texts)), 256).alias("_digest")
    return (bronze.select(*others, digest).groupBy(*others, "_digest").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("id", "_source_file", "copies"))


def field_fill_rates(bronze: DataFrame, fields=BRONZE_FIELDS) -> DataFrame:
    """Share of non-NULL values per field, from one global aggregate (blank text counts as filled)."""
    counts = bronze.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count(F.col(f)).alias(f) for f in fields])
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("filled")) for f in fields])
    return counts.select(F.col("_rows"), F.inline(pairs)).select(
        "field", "filled", F.try_divide(F.col("filled").cast("double"), F.col("_rows")).alias("fill_rate"))


def redelivered_loans(bronze: DataFrame) -> DataFrame:
    """Loans delivered more than once: deliveries, files, load span and whether the status changed."""
    g = (bronze.where(F.col("id").isNotNull()).groupBy("id")
         .agg(F.count(F.lit(1)).alias("deliveries"),
              F.count_distinct("_source_file").alias("files"),
              F.min("_loaded_at").alias("first_loaded_at"),
              F.max("_loaded_at").alias("last_loaded_at"),
              F.count_distinct("loan_status").alias("_statuses")))
    return (g.where(F.col("deliveries") >= 2)
            .select(F.col("id").alias("loan_id"), "deliveries", "files", "first_loaded_at",
                    "last_loaded_at", (F.col("_statuses") > 1).alias("status_changed")))


def status_transitions(bronze: DataFrame) -> DataFrame:
    """Roll rates between each loan's first and latest delivery (loans with two load times)."""
    per_loan = (bronze.where(F.col("id").isNotNull()).groupBy("id")
                .agg(F.min_by("loan_status", latest_order_struct()).alias("from_status"),
                     # The same order as Silver's de-duplication, so "latest" is the same record.
                     F.max_by("loan_status", latest_order_struct()).alias("to_status"),
                     F.count_distinct("_loaded_at").alias("_loads"))
                .where(F.col("_loads") >= 2))
    counts = per_loan.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("loans"))
    # The window runs over the aggregated transition pairs only (a few dozen rows).
    per_from = Window.partitionBy("from_status")
    return counts.select("from_status", "to_status", "loans",
                         (F.col("loans") / F.sum("loans").over(per_from)).alias("share"))


def quarantine_reason_counts(silver: DataFrame) -> DataFrame:
    """How many cleaned loans fail each rule, and their share of all cleaned loans."""
    counts = silver.agg(F.count(F.lit(1)).alias("_total"),
                        *[F.count_if(~F.col(flag)).alias(flag) for flag, _ in rules.QUALITY_RULES])
    pairs = F.array(*[F.struct(F.lit(code).alias("reason"), F.col(flag).alias("rejected_loans"))
                      for flag, code in rules.QUALITY_RULES])
    return (counts.select("_total", F.inline(pairs)).where(F.col("rejected_loans") > 0)
            .select("reason", "rejected_loans", (F.col("rejected_loans") / F.col("_total")).cast("double").alias("share")))


def quarantine_rate_by_file(silver: DataFrame) -> DataFrame:
    """Per source file of the kept records: loans, quarantined loans and their rate."""
    g = silver.groupBy("_source_file").agg(F.count(F.lit(1)).alias("loans"),
                                           F.count_if(~F.col("is_dq_passed")).alias("rejected"))
    return g.select("_source_file", "loans", "rejected",
                    (F.col("rejected") / F.col("loans")).cast("double").alias("reject_rate"))
