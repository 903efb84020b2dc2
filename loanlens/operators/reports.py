"""Dashboard reports over the star.

Each report is one grouped aggregate: partial aggregation on the map side, a shuffle of at most
one row per group and task, then a final aggregate and, where the report has an order, a sort
of the few result rows. Sums stay exact decimals until the final rounding (half up).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import bands, measures, rules


def _defaults() -> Column:
    return F.sum(F.col("is_default")).cast("bigint")


def _sum_money(c: str) -> Column:
    return F.sum(F.col(c)).cast("decimal(38,2)")


def _group_measures() -> list[Column]:
    """Exact partial sums shared by the grouped reports."""
    return [
        F.count(F.lit(1)).alias("loans"),
        _defaults().alias("_defaults"),
        _sum_money("funded_amnt").alias("_funded"),
        _sum_money("outstanding_principal").alias("_outstanding"),
        _sum_money("net_loss_amount").alias("_loss"),
        _sum_money("int_rate").alias("_rate_sum"),
        F.count("int_rate").alias("_rate_n"),
        F.sum("fico_avg").cast("bigint").alias("_fico_sum"),
        F.count("fico_avg").alias("_fico_n"),
    ]


def _rate() -> Column:
    return measures.default_rate("_defaults", "loans").alias("default_rate")


def _avg_fico() -> Column:
    return measures.mean("_fico_sum", "_fico_n", 0).alias("avg_fico")


def _avg_rate() -> Column:
    return measures.mean("_rate_sum", "_rate_n", 2).alias("avg_rate")


def _ordered(df: DataFrame, *cols: Column) -> DataFrame:
    # A sort of the handful of grouped rows; one partition keeps the report order on write.
    return df.orderBy(*cols).coalesce(1)


def date_bounds(fact: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Earliest and latest issue date, and the default end of the date filter."""
    b = fact.agg(F.min("date_key").alias("min_date"), F.max("date_key").alias("max_date"))
    return b.select("min_date", "max_date",
                    F.greatest(F.col("max_date"), F.lit(as_of)).alias("default_end"))


def filter_options(star_or_loans: DataFrame) -> DataFrame:
    """Distinct choices per dashboard filter, numbered in ascending order; rate bands fixed.

    The loans are reduced to their distinct combinations of the attributes before each one is turned
    into (filter, value) pairs, so the second aggregate sees a number of rows that data size doesn't raise.
    """
    attrs = [("grade", "grade", False), ("risk_segment", "risk_segment", False),
             ("us_region", "us_region", False), ("vintage_year", "vintage_year", True),
             ("purpose_name", "purpose_name", False), ("status_name", "status_name", False),
             ("term_months", "term_months", True)]
    pairs = F.array(*[F.struct(F.lit(name).alias("filter"), F.col(col).cast("string").alias("value"),
                               (F.col(col).cast("double") if numeric else F.lit(None).cast("double"))
                               .alias("num"))
                      for name, col, numeric in attrs])
    combinations = star_or_loans.select(*[col for _, col, _ in attrs]).distinct()
    distinct = (combinations.select(F.inline(pairs)).where(F.col("value").isNotNull())
                .distinct())
    w = Window.partitionBy("filter").orderBy(F.col("num").asc_nulls_last(), F.col("value"))
    ranked = distinct.select("filter", "value", F.row_number().over(w).cast("int").alias("position"))
    fixed = ranked.sparkSession.createDataFrame(
        [("rate_band", v, i + 1) for i, v in enumerate(rules.RATE_BAND_OPTIONS)],
        "filter string, value string, position int")
    return ranked.unionByName(fixed)


def portfolio_kpis(star: DataFrame) -> DataFrame:
    """One row of headline KPIs; an empty star gives 0 loans and NULLs."""
    agg = star.agg(
        F.count(F.lit(1)).alias("total_loans"),
        _sum_money("funded_amnt").alias("total_funded"),
        _defaults().alias("_defaults"),
        F.sum(F.col("int_rate") * F.col("funded_amnt")).cast("decimal(38,4)").alias("_rate_x_funded"),
        F.sum("fico_avg").cast("bigint").alias("_fico_sum"), F.count("fico_avg").alias("_fico_n"),
        _sum_money("dti").alias("_dti_sum"), F.count("dti").alias("_dti_n"),
        _sum_money("outstanding_principal").alias("outstanding"),
        _sum_money("loan_amnt").alias("_loan_sum"), F.count("loan_amnt").alias("_loan_n"),
        _sum_money("total_pymnt").alias("total_payments"),
        _sum_money("net_loss_amount").alias("total_loss"),
    )
    wavg = F.round(F.try_divide(F.col("_rate_x_funded").cast("decimal(30,4)"),
                                F.col("total_funded").cast("decimal(22,2)")), 2).cast("double")
    return agg.select(
        "total_loans", "total_funded",
        measures.default_rate("_defaults", "total_loans").alias("default_rate"),
        wavg.alias("wavg_rate"),
        measures.mean("_fico_sum", "_fico_n", 0).alias("avg_fico"),
        measures.mean("_dti_sum", "_dti_n", 2).alias("avg_dti"),
        "outstanding",
        measures.mean("_loan_sum", "_loan_n", 0).alias("avg_loan"),
        "total_payments", "total_loss",
    )


def lifecycle_waterfall(kpis: DataFrame) -> DataFrame:
    """Funded, payments, outstanding and absolute loss in $M with their share of funded."""
    f, p, o = F.col("total_funded"), F.col("total_payments"), F.col("outstanding")
    loss = F.abs(F.col("total_loss"))
    one = F.lit(1).cast("decimal(20,2)")
    million = F.lit(1000000).cast("decimal(20,2)")

    def share(x: Column, floor: Column) -> Column:
        return F.round(F.try_divide(x.cast("decimal(22,2)") * F.lit(100).cast("decimal(3,0)"),
                                    F.greatest(f, floor).cast("decimal(22,2)")), 1).cast("double")

    def step(label: str, amount: Column, pct_of_funded: Column) -> Column:
        return F.struct(F.lit(label).alias("stage"), amount.cast("decimal(38,2)").alias("amount"),
                        pct_of_funded.cast("double").alias("pct_of_funded"))

    rows = F.array(
        step("Funded", f, F.lit(100.0)),
        step("Payments Received", p, share(p, one)),
        step("Outstanding", o, share(o, million)),
        step("Net Loss", loss, share(loss, million)),
    )
    return kpis.select(F.inline(rows)).select(
        "stage", measures.millions("amount", 2).alias("amount_m"), "pct_of_funded")


def volume_by_year(star: DataFrame) -> DataFrame:
    g = star.groupBy("calendar_year").agg(*_group_measures())
    return _ordered(g.select("calendar_year", "loans", F.col("_funded").alias("funded"), _rate()),
                    F.col("calendar_year"))


def volume_by_quarter(star: DataFrame, year: int = 2016) -> DataFrame:
    g = (star.where(F.col("calendar_year") == year)
         .groupBy("year_quarter_label").agg(*_group_measures()))
    return _ordered(g.select("year_quarter_label", "loans", F.col("_funded").alias("funded"), _rate()),
                    F.col("year_quarter_label"))


def status_summary(star: DataFrame) -> DataFrame:
    g = star.groupBy("status_name", "performance_category").agg(*_group_measures())
    return _ordered(g.select(
        "status_name", "performance_category", "loans",
        measures.millions("_funded", 1).alias("funded_m"), _avg_rate(), _avg_fico(),
        measures.millions("_outstanding", 1).alias("outstanding_m"),
        measures.millions("_loss", 1).alias("loss_m"), "_funded"),
        F.col("_funded").desc(), F.col("status_name"), F.col("performance_category")).drop("_funded")


def risk_segment_profile(star: DataFrame) -> DataFrame:
    g = star.groupBy("risk_segment").agg(*_group_measures())
    return _ordered(g.select("risk_segment", "loans", _rate(), _avg_fico(), _avg_rate(),
                             measures.millions("_loss", 2).alias("loss_m")),
                    F.col("default_rate"), F.col("risk_segment"))


def segment_default_rates(star: DataFrame) -> DataFrame:
    g = star.groupBy("risk_segment").agg(*_group_measures())
    return _ordered(g.select("risk_segment", "loans", _rate()),
                    F.col("default_rate").desc(), F.col("risk_segment"))


def fico_histogram(star: DataFrame, width: int = 20) -> DataFrame:
    bucket = (F.floor(F.col("fico_avg") / F.lit(width)) * F.lit(width)).cast("int")
    g = (star.where(F.col("fico_avg").isNotNull()).withColumn("fico_bucket", bucket)
         .groupBy("fico_bucket").agg(*_group_measures()))
    return _ordered(g.select("fico_bucket", "loans", _rate()), F.col("fico_bucket"))


def geographic_risk(star: DataFrame, min_loans: int = 100) -> DataFrame:
    g = (star.groupBy("us_region", "state_code").agg(*_group_measures())
         .where(F.col("loans") >= min_loans))
    return _ordered(g.select("us_region", "state_code", "loans",
                             measures.millions("_funded", 1).alias("funded_m"), _rate(), _avg_fico(),
                             _avg_rate(), measures.millions("_loss", 2).alias("loss_m")),
                    F.col("default_rate").desc(), F.col("us_region"), F.col("state_code"))


def vintage_era_profile(star: DataFrame, top: int = 5) -> DataFrame:
    g = (star.withColumn("vintage_era", bands.vintage_era("vintage_year"))
         .groupBy("vintage_era").agg(*_group_measures()))
    out = g.select("vintage_era", "loans", _rate(), _avg_fico(), _avg_rate())
    # The report shows the top eras only; a limit after a sort is a top-k, not a row cap.
    return out.orderBy(F.col("default_rate").desc(), F.col("vintage_era")).limit(top).coalesce(1)


def vintage_curve(star: DataFrame) -> DataFrame:
    g = star.groupBy("vintage_year").agg(*_group_measures())
    return _ordered(g.select("vintage_year", "loans", _rate(), _avg_rate(),
                             measures.millions("_funded", 1).alias("funded_m")),
                    F.col("vintage_year"))


def borrower_risk(star: DataFrame, min_loans: int = 100) -> DataFrame:
    """Per purpose and home ownership with at least `min_loans` loans, of the loans with a known borrower profile.

    Home ownership is part of the borrower key, so the borrower dimension has nothing to add.
    """
    g = (star.where(F.col("borrower_key").isNotNull()).groupBy("purpose_name", "home_ownership")
         .agg(*_group_measures(), _sum_money("annual_inc").alias("_inc_sum"),
              F.count("annual_inc").alias("_inc_n"))
         .where(F.col("loans") >= min_loans))
    return _ordered(g.select("purpose_name", "home_ownership", "loans", _rate(), _avg_fico(),
                             measures.mean("_inc_sum", "_inc_n", 0).alias("avg_income")),
                    F.col("default_rate").desc(), F.col("purpose_name"), F.col("home_ownership"))


VINTAGE_SUMS = {"loans": "bigint", "_defaults": "bigint", "_funded": "decimal(38,2)", "_rate_sum": "decimal(38,2)", "_rate_n": "bigint"}


def vintage_sums(star: DataFrame, *keys: str, sign: int = 1) -> DataFrame:
    """The exact sums behind the vintage mart, per `keys`; negative ones take rows off other sums."""
    one = F.lit(1)
    sums = {"loans": F.count(one), "_defaults": _defaults(), "_funded": _sum_money("funded_amnt"),
            "_rate_sum": _sum_money("int_rate"), "_rate_n": F.count("int_rate")}
    grouped = star.groupBy(*keys).agg(*[c.alias(n) for n, c in sums.items()])
    return grouped.select(*keys, *[(F.lit(sign) * F.col(n)).cast(t).alias(n) for n, t in VINTAGE_SUMS.items()])


def total_sums(parts: list[DataFrame], *keys: str) -> DataFrame:
    """The sums of several `vintage_sums` together; keys without a loan left have no row."""
    total = reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(*[F.sum(n).cast(t).alias(n) for n, t in VINTAGE_SUMS.items()])
    return total.where("loans <> 0")


def _vintage_mart(sums: DataFrame) -> DataFrame:
    return sums.select(
        "vintage_date_key", "vintage_cohort_label", "loans", F.col("_defaults").alias("defaults"),
        (F.col("_defaults") / F.col("loans")).alias("default_rate"),
        _avg_rate(), F.col("_funded").alias("funded"))


def vintage_performance_mart(star: DataFrame) -> DataFrame:
    """Pre-aggregated vintage mart at quarter grain; default rate as a 0..1 fraction."""
    return _vintage_mart(vintage_sums(star, "vintage_date_key", "vintage_cohort_label"))


def vintage_mart_of_sums(sums: DataFrame) -> DataFrame:
    """The vintage mart from `vintage_sums` per issue date (`date_key`)."""
    label = F.concat(F.year("vintage_date_key"), F.lit("-Q"), F.quarter("vintage_date_key"))
    quarters = (sums.withColumn("vintage_date_key", F.trunc("date_key", "quarter"))
                .withColumn("vintage_cohort_label", label).drop("date_key"))
    return _vintage_mart(total_sums([quarters], "vintage_date_key", "vintage_cohort_label"))


def export_report(df: DataFrame, path: str) -> None:
    """Writes a report as one CSV file with a header, keeping the report's row order."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
