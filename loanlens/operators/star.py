"""Star join and portfolio slicing.

`star_join` joins the fact to seven dimensions with inner equi-joins on their keys, so a loan with
any unknown key drops out of reporting. Dimensions whose size is bounded by the validation rules
(geography: the 51 accepted states; status: the 9 accepted statuses; credit profile: 7 grades × 4
segments) are broadcast outright. The others are left to the planner: a stored dimension carries
file statistics and a derived one gets runtime statistics under adaptive execution, so Spark
broadcasts it only when it is measured to be small and shuffles otherwise.

Filters are Column predicates, never SQL text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from typing import Any
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions import rules
from loanlens.operators import gold

# Star columns published as the reportable loan view.
STAR_COLUMNS = (
    "loan_id", "issue_date", "vintage_year", "grade", "risk_segment", "us_region", "state_code",
    "purpose_name", "status_name", "term_months", "int_rate_band", "is_default", "fico_avg",
    "int_rate", "dti", "annual_inc", "loan_amnt", "funded_amnt", "outstanding_principal",
    "total_pymnt", "net_loss_amount", "home_ownership",
)

# Report filter lists: (list column of a saved request, star column it restricts).
FILTER_LISTS = (
    ("grades", "grade"),
    ("risk_segments", "risk_segment"),
    ("regions", "us_region"),
    ("vintage_years", "vintage_year"),
    ("purposes", "purpose_name"),
    ("statuses", "status_name"),
    ("terms", "term_months"),
    ("rate_bands", "int_rate_band"),
)

# Dimension attributes the star carries, by dimension.
_DIM_ATTRIBUTES = {
    "dim_credit_profile": ("credit_profile_key", ("grade", "risk_segment")),
    "dim_geography": ("state_code", ("us_region",)),
    "dim_date": ("date_key", ("calendar_year", "calendar_quarter", "year_quarter_label")),
    "dim_vintage": ("vintage_date_key", ("vintage_year", "vintage_era", "vintage_cohort_label")),
    "dim_purpose": ("purpose_name", ("purpose_category",)),
    "dim_loan_status": ("status_name", ("performance_category", "is_active")),
    "dim_loan_terms": ("loan_terms_key", ("term_months", "int_rate_band", "application_type")),
}

# Dimensions whose row count is bounded by the quality rules, safe to broadcast at any scale.
BOUNDED_DIMENSIONS = ("dim_credit_profile", "dim_geography", "dim_loan_status")


def star_join(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Fact rows whose seven keys all match a dimension row, with the dimension attributes."""
    star = fact
    for name, (key, attrs) in _DIM_ATTRIBUTES.items():
        dim = dims[name].select(key, *attrs)
        if name in BOUNDED_DIMENSIONS:
            dim = F.broadcast(dim)
        star = star.join(dim, on=key, how="inner")
    return star.withColumn("issue_date", F.col("date_key"))


# The seven keys a loan needs to be reportable.
STAR_KEYS = ("credit_profile_key", "state_code", "date_key", "vintage_date_key", "purpose_name",
             "status_name", "loan_terms_key")


def reportable_loans(stg: DataFrame) -> DataFrame:
    """Accepted loans with the fact's keys, all seven of them known."""
    return gold.with_fact_keys(stg).where(reduce(and_, [F.col(k).isNotNull() for k in STAR_KEYS]))


def reporting_star(stg: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """The star of the accepted loans, without joins.

    Every Gold dimension is a function of its key over the accepted loans, and every non-NULL
    key of the fact has its dimension row. The seven inner joins therefore reduce to non-NULL
    key filters, and the attributes are computed by the same expressions the dimensions use.
    This keeps the reporting path to one scan and one shuffle at any scale. Use `star_join` for
    dimensions that are stored or maintained separately.
    """
    date_attrs = gold.date_attributes("date_key", as_of)
    vintage_attrs = gold.vintage_attributes("vintage_date_key", "vintage_year", as_of)
    status_attrs = gold.status_attributes("status_name")
    return reportable_loans(stg).withColumns({
        "issue_date": F.col("date_key"),
        **{n: date_attrs[n] for n in ("calendar_year", "calendar_quarter", "year_quarter_label")},
        **{n: vintage_attrs[n] for n in ("vintage_era", "vintage_cohort_label")},
        **{n: status_attrs[n] for n in ("performance_category", "is_active")},
    })


def borrower_join(star: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Adds the borrower dimension; loans without a borrower key drop out."""
    borrower = dims["dim_borrower"].select(
        "borrower_key", F.col("home_ownership").alias("borrower_home_ownership"),
        "verification_status", "emp_length_bucket", "income_band")
    return star.join(borrower, on="borrower_key", how="inner")


def reportable_view(star: DataFrame) -> DataFrame:
    """The published star columns."""
    return star.select(*STAR_COLUMNS)


def request_predicate(request: Mapping[str, Any] | None = None, *, prefix: str = "") -> Column:
    """Predicate of a saved filter request on star rows.

    With `request` given as a mapping, its values become literals. Without it, the predicate
    refers to request columns (optionally prefixed) of a joined request row, so many requests
    can be matched in one pass. An empty list means no filter on that attribute.
    """
    def value(name: str) -> Column:
        if request is None:
            return F.col(prefix + name)
        v = request[name]
        if isinstance(v, (list, tuple)):
            return F.array(*[F.lit(x) for x in v]) if v else F.array().cast("array<string>")
        return F.lit(v)

    pred = F.col("issue_date").between(value("date_from"), value("date_to"))
    for list_col, star_col in FILTER_LISTS:
        values = value(list_col)
        if request is not None:
            v = request[list_col]
            if not v:
                continue
            pred = pred & F.col(star_col).isin(*v)
        else:
            pred = pred & ((F.size(values) == 0) | F.array_contains(values, F.col(star_col)))
    return F.coalesce(pred, F.lit(False))


def filter_portfolio(star: DataFrame, request: Mapping[str, Any]) -> DataFrame:
    """Star rows selected by one filter request given as a mapping of its fields."""
    return star.where(request_predicate(request))
