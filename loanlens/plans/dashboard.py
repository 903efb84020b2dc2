"""Saved dashboard filters applied to the star, one request or all of them at once.

Matching many requests against the loans never pairs loans with requests. The star is first
reduced to one row per combination of the filterable attributes with exact partial sums. A bitmap
index tells which of these cells a request selects, and they are summed per request. The number of
cells is bounded by the attribute domains, not by the number of loans.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions import measures, rules
from loanlens.operators import filter_index, reports, star
from loanlens.session import scratch_dir

FILTER_ATTRIBUTES = ("issue_date",) + tuple(c for _, c in star.FILTER_LISTS)


def request_columns(requests: DataFrame) -> DataFrame:
    """Request rows with their fields prefixed by 'r_' for joining against star columns."""
    return requests.select(*[F.col(c).alias("r_" + c) for c in requests.columns])


def select_request(requests: DataFrame, request_id: int | None = None) -> DataFrame:
    """One request: the given id, or the earliest requested one (ties: smallest id)."""
    if request_id is not None:
        return requests.where(F.col("request_id") == request_id)
    first = requests.select(F.min_by("request_id", F.struct("requested_at", "request_id"))).scalar()
    return requests.where(F.col("request_id") == first)


def filtered_portfolio(star_df: DataFrame, requests: DataFrame,
                       request_id: int | None = None) -> DataFrame:
    """Loan ids of the star rows matched by one saved request, with the request id."""
    req = request_columns(select_request(requests, request_id))
    matched = star_df.join(F.broadcast(req), star.request_predicate(prefix="r_"), "inner")
    return matched.select(F.col("r_request_id").alias("request_id"), "loan_id")


def filtered_kpis_per_request(star_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Headline KPIs for every saved request, including requests that match nothing.

    The cells are written once to the shared checkpoint folder, where the index and the sums read them.
    """
    cells = star_df.groupBy(*FILTER_ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("funded_amnt").cast("decimal(38,2)").alias("funded"),
        F.sum("is_default").cast("bigint").alias("defaults"),
        F.sum("fico_avg").cast("bigint").alias("fico_sum"),
        F.count("fico_avg").alias("fico_n"))
    cells = filter_index.numbered(cells, scratch_dir(star_df.sparkSession, "cells"), "issue_date")
    index = filter_index.value_bitmaps(cells, "issue_date", FILTER_ATTRIBUTES[1:])
    matched = filter_index.matching_cells(requests, index, "issue_date", dict(star.FILTER_LISTS)).join(cells, "cell")
    per_request = matched.groupBy("request_id").agg(
        F.sum("loans").alias("total_loans"), F.sum("funded").cast("decimal(38,2)").alias("total_funded"),
        F.sum("defaults").alias("_defaults"), F.sum("fico_sum").alias("_fico_sum"),
        F.sum("fico_n").alias("_fico_n"))
    return requests.select("request_id").join(per_request, "request_id", "left").select(
        "request_id",
        F.coalesce(F.col("total_loans"), F.lit(0)).cast("bigint").alias("total_loans"),
        "total_funded",
        measures.default_rate("_defaults", "total_loans").alias("default_rate"),
        measures.mean("_fico_sum", "_fico_n", 0).alias("avg_fico"))


# What the reports, options and filters read of an accepted loan.
RENDER_FIELDS = (
    "loan_id", "issue_date", "vintage_year", "vintage_quarter", "grade", "risk_segment", "us_region", "addr_state",
    "purpose", "purpose_category", "loan_status", "term_months", "int_rate_band", "application_type", "home_ownership",
    "credit_profile_key", "loan_terms_key", "borrower_key", "is_default", "fico_avg", "int_rate", "dti", "annual_inc",
    "loan_amnt", "funded_amnt", "outstanding_principal", "total_pymnt", "recoveries")


def dashboard_render(stg: DataFrame, requests: DataFrame, work_dir: str, request_id: int | None = None,
                     as_of: dt.date = rules.DEFAULT_AS_OF, drill_year: int = 2016) -> DataFrame:
    """One cold render: options, date bounds and every report for one saved filter selection.

    Returns (section, position, row) with each report row encoded as JSON; `position`
    increases with the report's own row order. The accepted loans, then the selected ones, are written to
    `work_dir` once, so that no report cleans the loans or filters them again.
    """
    spark = stg.sparkSession
    stg.select(*RENDER_FIELDS).write.parquet(f"{work_dir}/loans")
    loans = spark.read.parquet(f"{work_dir}/loans")
    req = request_columns(select_request(requests, request_id))
    selected = star.reporting_star(loans, as_of).join(F.broadcast(req), star.request_predicate(prefix="r_"), "left_semi")
    selected.write.parquet(f"{work_dir}/selected")
    sliced = spark.read.parquet(f"{work_dir}/selected")
    kpis = reports.portfolio_kpis(sliced)
    named = {"purpose": "purpose_name", "loan_status": "status_name", "issue_date": "date_key"}
    sections = {
        "filter_options": reports.filter_options(loans.withColumnsRenamed(named)),
        "date_bounds": reports.date_bounds(loans.withColumnsRenamed(named), as_of),
        "portfolio_kpis": kpis,
        "lifecycle_waterfall": reports.lifecycle_waterfall(kpis),
        "volume_by_year": reports.volume_by_year(sliced),
        "volume_by_quarter": reports.volume_by_quarter(sliced, drill_year),
        "status_summary": reports.status_summary(sliced),
        "risk_segment_profile": reports.risk_segment_profile(sliced),
        "segment_default_rates": reports.segment_default_rates(sliced),
        "fico_histogram": reports.fico_histogram(sliced),
        "geographic_risk": reports.geographic_risk(sliced),
        "vintage_era_profile": reports.vintage_era_profile(sliced),
        "vintage_curve": reports.vintage_curve(sliced),
        "borrower_risk": reports.borrower_risk(sliced),
    }
    parts = []
    for name, df in sections.items():
        numbered = df.select(F.to_json(F.struct(*df.columns)).alias("row"),
                             F.monotonically_increasing_id().alias("position"))
        parts.append(numbered.select(F.lit(name).alias("section"), "position", "row"))
    return reduce(DataFrame.unionByName, parts)
