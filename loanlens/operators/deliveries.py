"""What changed between the deliveries of a loan: status history, migrations, repairs, past views.

A loan is delivered again whenever a landing file holds it. Each function reads all deliveries, not only
the latest; rows without a loan id are left out, and exact copies of a row change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import measures, rules
from loanlens.functions.parsing import upper_trim
from loanlens.operators import silver, star


def loan_status_history(raw: DataFrame) -> DataFrame:
    """One row per loan and unbroken stretch of one status, with its validity period.

    Of the rows that a loan has at one load time, the one of the greatest file counts.
    """
    states = (raw.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("loan_id"), "_loaded_at")
              .agg(F.max(F.struct("_source_file", "loan_status"))["loan_status"].alias("loan_status")))
    w = Window.partitionBy("loan_id").orderBy("_loaded_at")
    began = (states.withColumns({"_nth": F.row_number().over(w), "_before": F.lag("loan_status").over(w)})
             .where((F.col("_nth") == 1) | ~F.col("loan_status").eqNullSafe(F.col("_before"))))
    valid_to = F.lead("_loaded_at").over(w)
    return began.select("loan_id", F.row_number().over(w).alias("version"), "loan_status",
                        F.col("_loaded_at").alias("valid_from"), valid_to.alias("valid_to"),
                        valid_to.isNull().alias("is_current"))


def grade_migration(raw: DataFrame) -> DataFrame:
    """Loans compared, and changed in grade or status, per pair of files that delivered them in turn."""
    deliveries = (raw.where(F.col("id").isNotNull()).groupBy("id", "_loaded_at", "_source_file")
                  .agg(F.max(upper_trim("grade")).alias("grade"), F.max("loan_status").alias("status")))
    w = Window.partitionBy("id").orderBy("_loaded_at", "_source_file")
    pairs = deliveries.select(
        "id", F.lag("_source_file").over(w).alias("from_file"), F.col("_source_file").alias("to_file"),
        (~F.col("grade").eqNullSafe(F.lag("grade").over(w))).alias("grade_changed"),
        (~F.col("status").eqNullSafe(F.lag("status").over(w))).alias("status_changed"),
    ).where(F.col("from_file").isNotNull())
    # Two files may follow each other more than once for a loan, which still counts once.
    per_loan = pairs.groupBy("id", "from_file", "to_file").agg(
        F.max("grade_changed").alias("grade"), F.max("status_changed").alias("status"))
    return per_loan.groupBy("from_file", "to_file").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if("grade").alias("grade_changed"),
        F.count_if("status").alias("status_changed"),
        F.count_if(F.col("grade") | F.col("status")).alias("either_changed"))


def quarantine_repairs(raw: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Per reason code, the loans that ever failed it and how their latest record stands."""
    columns = silver.silver_columns(as_of)
    judged = silver.select_loan_columns(raw).select(
        "id", *[columns[flag].alias(flag) for flag, _ in rules.QUALITY_RULES],
        silver.latest_order_struct().alias("_order"))
    flags = [flag for flag, _ in rules.QUALITY_RULES]
    loans = judged.groupBy("id").agg(
        F.max_by(F.struct(*flags), "_order").alias("_latest"), *[F.max(~F.col(f)).alias(f) for f in flags])
    passes = F.forall(F.array(*[F.col("_latest")[f] for f in flags]), lambda ok: ok)
    codes = F.array(*[F.struct(F.lit(code).alias("reason"), F.col(flag).alias("ever"),
                               (~F.col("_latest")[flag]).alias("still"), F.col("_passes").alias("passes"))
                      for flag, code in rules.QUALITY_RULES])
    failed = loans.withColumn("_passes", passes).select(F.inline(codes)).where("ever")
    return (failed.groupBy("reason").agg(
        F.count(F.lit(1)).alias("failed_loans"), F.count_if("passes").alias("repaired"),
        F.count_if("still").alias("still_failing"))
        .withColumn("repaired_share", F.col("repaired") / F.col("failed_loans")))


def kpis_as_known(raw: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Headline KPIs at each month end, from the rows loaded by then.

    A record counts from its load month until the month of the loan's next one. It enters the sums once and
    leaves them once, so the months need no copy of the portfolio each.
    """
    month = F.trunc("_loaded_at", "month")
    rows = silver.select_loan_columns(raw).withColumn("_from", month)
    w = Window.partitionBy("id").orderBy("_from")
    latest = silver.latest_per_key(rows, ["id", "_from"], [F.col("_loaded_at"), F.col("_source_file"), silver.record_digest()])
    known = latest.withColumn("_until", F.lead("_from").over(w)).select(
        *[c.alias(n) for n, c in silver.silver_columns(as_of).items()], "_from", "_until")
    loans = star.reporting_star(silver.accepted_loans(known), as_of)
    figures = {"total_loans": F.lit(1), "total_funded": F.col("funded_amnt"), "defaults": F.col("is_default"),
               "outstanding": F.col("outstanding_principal"), "total_loss": F.col("net_loss_amount"),
               "losses": F.col("net_loss_amount").isNotNull().cast("int")}
    moves = F.array(*[F.struct(F.col(when).alias("month"), *[(F.lit(sign) * c).alias(n) for n, c in figures.items()])
                      for when, sign in (("_from", 1), ("_until", -1))])
    changes = loans.select(F.inline(moves)).where("month is not null").groupBy("month").agg(*[F.sum(n).alias(n) for n in figures])
    months = raw.agg(F.min(month).alias("a"), F.max(month).alias("b")).select(
        F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one row a month
    sums = months.join(changes, "month", "left").select(
        "month", *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in figures])
    money = lambda name, count: F.when(F.col(count) > 0, F.col(name)).cast("decimal(38,2)").alias(name)
    return sums.select(
        F.last_day("month").alias("known_at"), F.col("total_loans").cast("bigint").alias("total_loans"),
        money("total_funded", "total_loans"), measures.default_rate("defaults", "total_loans").alias("default_rate"),
        money("outstanding", "total_loans"), money("total_loss", "losses"))
