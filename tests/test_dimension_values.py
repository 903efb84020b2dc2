"""Hand-worked rows of the eight dimensions, and the star's borrower join and filter."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanlens.operators import gold, silver, star

AS_OF = dt.date(2021, 6, 15)

# Invented accepted loans, in the fields that the dimensions read.
FIELDS = ("loan_id", "issue_date", "addr_state", "us_region", "purpose", "purpose_category", "loan_status", "grade", "sub_grade",
          "risk_segment", "term_months", "int_rate_band", "application_type", "home_ownership", "verification_status", "emp_length",
          "emp_length_bucket", "annual_inc", "income_band")
LOANS = [
    ("1", dt.date(2008, 2, 1), "CA", "West", "Small_business", "Business", "Charged Off", "A", "A3", "Prime", 60, "High", "Joint",
     "Mortgage", "Verified", "10+ years", "10+ years", 90000, "high"),
    ("2", dt.date(2021, 4, 1), "MS", "South", "Car", "Major Purchase", "In Grace Period", "A", "A1", "Prime", 36, "Low", "Individual",
     "Rent", "Not Verified", "n/a", "Unknown", None, "high"),
    ("3", dt.date(2016, 12, 1), "WY", "West", "Wedding", "Personal", "Late (31-120 days)", "G", "G5", "Deep-Subprime", 36, "Medium", "Individual",
     "Mortgage", "Verified", "10+ years", "10+ years", 120000, "high"),
]


@pytest.fixture(scope="module")
def stg(spark):
    from loanlens.functions import rules

    bands = dict(zip(("Low", "Medium", "High"), rules.RATE_BAND_OPTIONS))
    rows = [tuple({**bands, "high": rules.INCOME_BAND_LAST}.get(v, v) for v in row) for row in LOANS]
    types = {"issue_date": "date", "term_months": "int", "annual_inc": "int"}
    df = spark.createDataFrame(rows, ", ".join(f"{f} {types.get(f, 'string')}" for f in FIELDS))
    quarter = F.trunc("issue_date", "quarter")
    return df.withColumns({
        "annual_inc": F.col("annual_inc").cast("decimal(18,2)"), "vintage_quarter": quarter, "vintage_year": F.year("issue_date"),
        "credit_profile_key": F.concat_ws("||", "grade", "risk_segment"), "borrower_key": F.concat_ws("|", "home_ownership", "verification_status"),
        "loan_terms_key": F.concat_ws("|", "term_months", "int_rate_band", "application_type")})


def values(dim, key, *columns):
    return {r[0]: tuple(r)[1:] for r in dim.select(key, *columns).collect()}


def test_date_and_vintage(stg):
    assert values(gold.dim_date(stg, AS_OF), "date_key", "calendar_quarter", "month_name", "day_of_week", "day_name", "year_quarter_label",
                  "quarter_end_date", "half_year", "season", "months_since_issue") == {
        dt.date(2008, 2, 1): (1, "Feb", 5, "Fri", "2008-Q1", dt.date(2008, 3, 31), "H1", "Winter", 160),
        dt.date(2021, 4, 1): (2, "Apr", 4, "Thu", "2021-Q2", dt.date(2021, 6, 30), "H1", "Spring", 2),
        dt.date(2016, 12, 1): (4, "Dec", 4, "Thu", "2016-Q4", dt.date(2016, 12, 31), "H2", "Winter", 54)}
    assert values(gold.dim_vintage(stg, AS_OF), "vintage_date_key", "vintage_cohort_label", "vintage_era", "seasoning_bucket", "months_on_book",
                  "economic_phase_at_origination", "maturity_status") == {
        dt.date(2008, 1, 1): ("2008-Q1", "Financial Crisis", "Fully Seasoned", 161, "Recession", "All Loans Matured"),
        dt.date(2021, 4, 1): ("2021-Q2", "Late Cycle", "Fresh", 2, "Early Recovery", "Still Maturing"),
        dt.date(2016, 10, 1): ("2016-Q4", "Mature", "Well Seasoned", 56, "Expansion", "Short-Term Matured")}


def test_borrower_takes_the_loan_with_the_highest_income(stg):
    dim = gold.dim_borrower(stg)
    assert values(dim, "borrower_key", "employment_stability_score", "borrower_trust_level", "housing_stability") == {
        "Mortgage|Verified": (5, "High Trust", "Stable Housing"), "Rent|Not Verified": (0, "Low Trust", "Renting")}
    low = stg.where("loan_id = '1'").withColumns({"emp_length": F.lit("1 year"), "annual_inc": F.lit(1).cast("decimal(18,2)")})
    assert gold.dim_borrower(stg.unionByName(low)).where("emp_length = '1 year'").isEmpty()


def test_geography_and_purpose(stg):
    assert values(gold.dim_geography(stg), "state_code", "us_region", "market_size_tier", "regulatory_environment", "cost_of_living_tier",
                  "geographic_risk_zone") == {
        "CA": ("West", "Top 10 Population", "High Regulation", "High Cost", "Mixed Risk Zone"),
        "MS": ("South", "Smaller Market", "Standard Regulation", "Low Cost", "Higher Risk Zone"),
        "WY": ("West", "Smaller Market", "Standard Regulation", "Medium Cost", "Mixed Risk Zone")}
    assert values(gold.dim_purpose(stg), "purpose_name", "purpose_risk_expectation", "borrower_intent", "portfolio_strategy_bucket", "typical_loan_size") == {
        "Small_business": ("High Risk", "Business Investment", "High-Yield Portfolio", "Large Ticket"),
        "Car": ("Standard Risk", "Asset Acquisition", "Growth Portfolio", "Medium Ticket"),
        "Wedding": ("Discretionary Risk", "Personal Consumption", "Diversification Portfolio", "Small Ticket")}


def test_status_profile_and_terms(stg):
    assert values(gold.dim_loan_status(stg), "status_name", "performance_category", "is_active", "is_defaulted", "delinquency_stage",
                  "loss_severity_bucket", "ifrs9_stage") == {
        "Charged Off": ("Loss", False, True, 4, "Confirmed Loss", "Stage 3 - Credit Impaired"),
        "In Grace Period": ("Early Delinquency", True, False, 1, "Potential Loss", "Stage 2 - Watch List"),
        "Late (31-120 days)": ("Delinquent - 60+ DPD", True, False, 3, "Probable Loss", "Stage 2 - Significant Increase")}
    assert values(gold.dim_credit_profile(stg), "credit_profile_key", "sub_grade", "grade_rank", "credit_tier", "risk_return_profile", "pricing_strategy") == {
        "A||Prime": ("A1", 1, "Investment Grade", "Low Risk - Low Return", "Competitive Pricing"),
        "G||Deep-Subprime": ("G5", 7, "Speculative Grade", "Very High Risk - Very High Return", "Premium Pricing")}
    terms = gold.dim_loan_terms(stg).orderBy("term_months", F.col("margin_tier").desc()).collect()
    assert [(r.term_label, r.rate_environment, r.application_complexity, r.prepayment_expectation, r.margin_tier, r.duration_risk) for r in terms] == [
        ("Short Term (36 months)", "Standard Rate", "Individual Application", "Moderate Prepay Risk", "Standard Margin", "Lower Duration Risk"),
        ("Short Term (36 months)", "Low Rate Environment", "Individual Application", "Low Prepay Risk", "Low Margin", "Lower Duration Risk"),
        ("Long Term (60 months)", "High Rate / Subprime", "Joint Application", "High Prepay Risk", "Highest Margin", "Higher Duration Risk")]


def test_borrower_join_and_filter(spark, sf001):
    from loanlens import jobs
    from loanlens.session import read_table

    stg = silver.accepted_loans(jobs.silver_build(spark, sf001))
    reporting = star.reporting_star(stg)
    joined = star.borrower_join(reporting, gold.build_dimensions(stg))
    known = reporting.where("borrower_key is not null").count()
    assert joined.count() == known > 0 and joined.where("borrower_home_ownership <> home_ownership").isEmpty()
    request = read_table(spark, sf001, "report_filters").orderBy("requested_at", "request_id").first().asDict()
    chosen = star.filter_portfolio(reporting, request).select("loan_id").collect()
    assert sorted(chosen) == sorted(jobs.filtered_portfolio(spark, sf001).select("loan_id").collect())
