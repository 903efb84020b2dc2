"""Gold: the loan fact and its eight dimensions, all derived from accepted Silver loans.

Dimensions are small by construction: their keys come from validated or banded values (51
states, 9 statuses, 7 grades × 4 segments, issue months), so each is one partial-then-final
aggregate over the accepted loans and a tiny result. The fact is a narrow projection of the
accepted loans with no join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import bands, rules
from loanlens.functions.cache import per_jvm
from loanlens.functions.parsing import months_between_calendar
from loanlens.operators.silver import timestamp_literal

DIMENSION_NAMES = ("dim_date", "dim_borrower", "dim_geography", "dim_purpose", "dim_loan_status",
                   "dim_credit_profile", "dim_loan_terms", "dim_vintage")

FACT_COLUMNS = (
    "loan_id", "date_key", "borrower_key", "credit_profile_key", "loan_terms_key", "state_code",
    "purpose_name", "status_name", "vintage_date_key", "loan_amnt", "funded_amnt", "installment",
    "int_rate", "annual_inc", "dti", "outstanding_principal", "total_pymnt", "recoveries",
    "fico_avg", "fico_range_low", "fico_range_high", "credit_history_years", "open_acc",
    "total_acc", "revol_bal", "revol_util", "pub_rec", "pub_rec_bankruptcies", "mort_acc",
    "delinq_2yrs", "inq_last_6mths", "is_default", "expected_annual_interest", "net_loss_amount",
    "loss_given_default", "repayment_ratio", "_loaded_at", "_gold_processed_at",
)


def _case(col: str, mapping, default=None):
    """CASE over exact values: mapping is a sequence of (values, result)."""
    expr = None
    for values, result in mapping:
        cond = F.col(col).isin(*values)
        expr = F.when(cond, result) if expr is None else expr.when(cond, result)
    return expr.otherwise(default) if default is not None else expr


@per_jvm
def date_attributes(col: str, as_of: dt.date) -> dict[str, Column]:
    """Calendar attributes of a date column, keyed by dim_date's column names."""
    d = F.col(col)
    month = F.month(d)
    return {
        "calendar_year": F.year(d),
        "calendar_quarter": F.quarter(d),
        "calendar_month": month,
        "month_name": F.date_format(d, "MMM"),
        "day_of_month": F.dayofmonth(d),
        "day_of_week": F.dayofweek(d) - 1,
        "day_name": F.date_format(d, "EEE"),
        "week_of_year": F.weekofyear(d),
        "year_quarter_label": F.concat(F.year(d), F.lit("-Q"), F.quarter(d)),
        "year_month_label": F.date_format(d, "yyyy-MM"),
        "quarter_start_date": F.trunc(d, "quarter"),
        "quarter_end_date": F.last_day(F.add_months(F.trunc(d, "quarter"), 2)),
        "half_year": F.when(month <= 6, "H1").otherwise("H2"),
        "season": F.when(month.isin(12, 1, 2), "Winter").when(month.isin(3, 4, 5), "Spring")
        .when(month.isin(6, 7, 8), "Summer").otherwise("Fall"),
        "months_since_issue": months_between_calendar(F.lit(as_of), d),
    }


def _aliased(attrs: dict[str, Column]) -> list[Column]:
    return [c.alias(name) for name, c in attrs.items()]


def dim_date(stg: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """One row per observed issue date with calendar attributes."""
    return (stg.select(F.col("issue_date").alias("date_key")).where(F.col("date_key").isNotNull())
            .distinct()
            .select("date_key", *_aliased(date_attributes("date_key", as_of))))


def dim_borrower(stg: DataFrame) -> DataFrame:
    """One row per borrower key: the attributes of its highest-income loan."""
    w = Window.partitionBy("borrower_key").orderBy(
        F.col("annual_inc").desc_nulls_first(), F.col("emp_length").asc(), F.col("loan_id"))
    top = (stg.where(F.col("borrower_key").isNotNull())
           .select("borrower_key", "home_ownership", "verification_status", "emp_length",
                   "emp_length_bucket", "income_band", "annual_inc", "loan_id")
           .withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1))
    return top.select(
        "borrower_key", "home_ownership", "verification_status", "emp_length",
        "emp_length_bucket", "income_band",
        _case("income_band", [((label,), i + 1) for i, label in enumerate(
            [b[1] for b in rules.INCOME_BANDS] + [rules.INCOME_BAND_LAST])]).alias("income_tier_rank"),
        _case("emp_length_bucket", [(("10+ years",), 5), (("7-9 years",), 4), (("4-6 years",), 3),
                                    (("1-3 years",), 2), (("<1 year",), 1)], 0)
        .alias("employment_stability_score"),
        _case("verification_status", [(("Verified",), "High Trust"),
                                      (("Source Verified",), "Medium Trust")], "Low Trust")
        .alias("borrower_trust_level"),
        _case("home_ownership", [(("Mortgage", "Own"), "Stable Housing"), (("Rent",), "Renting")],
              "Other/Unknown").alias("housing_stability"),
    )


def dim_geography(stg: DataFrame) -> DataFrame:
    """One row per state with market, regulation, cost-of-living and risk-zone labels."""
    return (stg.where(F.col("addr_state").isNotNull())
            .select(F.col("addr_state").alias("state_code"), "us_region").distinct()
            .select(
                "state_code", "us_region",
                _case("state_code", [
                    (("CA", "TX", "FL", "NY", "PA", "IL", "OH", "GA", "NC", "MI"), "Top 10 Population"),
                    (("NJ", "VA", "WA", "AZ", "MA", "TN", "IN", "MO", "MD", "WI"), "Mid-High Population"),
                ], "Smaller Market").alias("market_size_tier"),
                _case("state_code", [
                    (("CA", "NY", "MA", "CT", "NJ", "IL"), "High Regulation"),
                    (("TX", "FL", "GA", "AZ", "NC", "TN"), "Moderate Regulation"),
                ], "Standard Regulation").alias("regulatory_environment"),
                _case("state_code", [
                    (("CA", "NY", "MA", "HI", "DC", "CT", "NJ", "MD", "WA"), "High Cost"),
                    (("MS", "AR", "WV", "AL", "KY", "OK", "IN", "IA", "KS"), "Low Cost"),
                ], "Medium Cost").alias("cost_of_living_tier"),
                _case("us_region", [(("South",), "Higher Risk Zone"), (("Midwest",), "Moderate Risk Zone"),
                                    (("Northeast",), "Lower Risk Zone"), (("West",), "Mixed Risk Zone")],
                      "Unknown").alias("geographic_risk_zone"),
            ))


def dim_purpose(stg: DataFrame) -> DataFrame:
    """One row per cleaned purpose with intent, strategy and ticket-size labels."""
    return (stg.where(F.col("purpose").isNotNull())
            .select(F.col("purpose").alias("purpose_name"), "purpose_category").distinct()
            .select(
                "purpose_name", "purpose_category",
                _case("purpose_name", [
                    (("Small_business",), "High Risk"),
                    (("Debt_consolidation", "Credit_card"), "Medium Risk"),
                    (("Home_improvement", "Major_purchase"), "Low-Medium Risk"),
                    (("Wedding", "Vacation"), "Discretionary Risk"),
                ], "Standard Risk").alias("purpose_risk_expectation"),
                _case("purpose_category", [
                    (("Debt Related",), "Refinancing Existing Debt"),
                    (("Major Purchase",), "Asset Acquisition"),
                    (("Business",), "Business Investment"),
                    (("Personal",), "Personal Consumption"),
                ], "Unclassified").alias("borrower_intent"),
                _case("purpose_category", [
                    (("Debt Related",), "Core Portfolio"),
                    (("Major Purchase",), "Growth Portfolio"),
                    (("Business",), "High-Yield Portfolio"),
                ], "Diversification Portfolio").alias("portfolio_strategy_bucket"),
                _case("purpose_name", [
                    (("Debt_consolidation", "Small_business", "Home_improvement"), "Large Ticket"),
                    (("Credit_card", "Car", "Major_purchase"), "Medium Ticket"),
                ], "Small Ticket").alias("typical_loan_size"),
            ))


@per_jvm
def status_attributes(status: str = "status_name") -> dict[str, Column]:
    """Lifecycle attributes of a loan status, keyed by dim_loan_status's column names."""
    loss = rules.DEFAULT_STATUSES
    p = rules.POLICY_PREFIX
    return {
        "performance_category": _case(status, [
            (("Fully Paid",), "Performing - Closed"), (("Current",), "Performing - Active"),
            (("In Grace Period",), "Early Delinquency"), (("Late (16-30 days)",), "Delinquent - 30 DPD"),
            (("Late (31-120 days)",), "Delinquent - 60+ DPD"), (loss, "Loss"),
            ((p + "Fully Paid",), "Performing - Legacy"),
        ]),
        "is_active": F.col(status).isin(*rules.ACTIVE_STATUSES),
        "is_defaulted": F.col(status).isin(*loss),
        "delinquency_stage": _case(status, [
            (("Current", "Fully Paid"), 0), (("In Grace Period",), 1), (("Late (16-30 days)",), 2),
            (("Late (31-120 days)",), 3), (loss, 4)], 0),
        "loss_severity_bucket": _case(status, [
            (("Fully Paid", "Current"), "No Loss"),
            (("In Grace Period", "Late (16-30 days)"), "Potential Loss"),
            (("Late (31-120 days)",), "Probable Loss"), (loss, "Confirmed Loss")], "No Loss"),
        "ifrs9_stage": _case(status, [
            (loss, "Stage 3 - Credit Impaired"),
            (("Late (31-120 days)",), "Stage 2 - Significant Increase"),
            (("In Grace Period", "Late (16-30 days)"), "Stage 2 - Watch List")],
            "Stage 1 - Performing"),
    }


def dim_loan_status(stg: DataFrame) -> DataFrame:
    """One row per status with lifecycle, delinquency, loss and IFRS 9 attributes."""
    return (stg.where(F.col("loan_status").isNotNull())
            .select(F.col("loan_status").alias("status_name")).distinct()
            .select("status_name", *_aliased(status_attributes("status_name"))))


def dim_credit_profile(stg: DataFrame) -> DataFrame:
    """One row per grade and risk segment, with the smallest sub-grade seen and tier labels."""
    grade_groups = [(("A", "B"), 0), (("C", "D"), 1), (("E", "F", "G"), 2)]
    tiers = ("Investment Grade", "Near-Investment Grade", "Speculative Grade")
    pricing = ("Competitive Pricing", "Risk-Adjusted Pricing", "Premium Pricing")
    allocation = ("Core Holdings (60-70%)", "Balanced Allocation (20-30%)", "Opportunistic (<10%)")
    return (stg.where(F.col("credit_profile_key").isNotNull())
            .groupBy("credit_profile_key")
            .agg(F.first("grade").alias("grade"), F.min("sub_grade").alias("sub_grade"),
                 F.first("risk_segment").alias("risk_segment"))
            .select(
                "credit_profile_key", "grade", "sub_grade", "risk_segment",
                _case("grade", [((g,), i + 1) for i, g in enumerate(rules.VALID_GRADES)])
                .alias("grade_rank"),
                _case("grade", [(g, tiers[i]) for g, i in grade_groups]).alias("credit_tier"),
                _case("risk_segment", [
                    (("Prime",), "Low Risk - Low Return"),
                    (("Near-Prime",), "Moderate Risk - Moderate Return"),
                    (("Subprime",), "High Risk - High Return"),
                    (("Deep-Subprime",), "Very High Risk - Very High Return"),
                ]).alias("risk_return_profile"),
                _case("grade", [(g, pricing[i]) for g, i in grade_groups]).alias("pricing_strategy"),
                _case("grade", [(g, allocation[i]) for g, i in grade_groups]).alias("allocation_guidance"),
            ))


def dim_loan_terms(stg: DataFrame) -> DataFrame:
    """One row per term, rate band and application type, with product labels."""
    term = F.col("term_months")
    band = F.col("int_rate_band")
    low, medium, high = rules.RATE_BAND_OPTIONS
    return (stg.where(F.col("loan_terms_key").isNotNull())
            .select("loan_terms_key", "term_months", "int_rate_band", "application_type").distinct()
            .select(
                "loan_terms_key", "term_months", "int_rate_band", "application_type",
                F.when(term == 36, "Short Term (36 months)").when(term == 60, "Long Term (60 months)")
                .otherwise(F.concat(term.cast("string"), F.lit(" months"))).alias("term_label"),
                F.when(band == low, "Low Rate Environment").when(band == medium, "Standard Rate")
                .when(band == high, "High Rate / Subprime").alias("rate_environment"),
                F.when(F.col("application_type") == "Joint", "Joint Application")
                .otherwise("Individual Application").alias("application_complexity"),
                F.when((term == 36) & (band == low), "Low Prepay Risk")
                .when((term == 60) & (band == high), "High Prepay Risk")
                .otherwise("Moderate Prepay Risk").alias("prepayment_expectation"),
                F.when((band == high) & (term == 60), "Highest Margin")
                .when((band == high) & (term == 36), "High Margin")
                .when(band == medium, "Standard Margin").otherwise("Low Margin").alias("margin_tier"),
                F.when(term == 60, "Higher Duration Risk").otherwise("Lower Duration Risk")
                .alias("duration_risk"),
            ))


@per_jvm
def vintage_attributes(key: str, year: str, as_of: dt.date) -> dict[str, Column]:
    """Cohort labels of a vintage quarter start date and its year, keyed by dim_vintage's names."""
    k, y = F.col(key), F.col(year)
    mob = months_between_calendar(F.lit(as_of), k)
    return {
        "vintage_quarter_label": F.concat(F.lit("Q"), F.quarter(k)),
        "vintage_cohort_label": F.concat(y.cast("string"), F.lit("-Q"), F.quarter(k)),
        "vintage_era": bands.vintage_era(y),
        "seasoning_bucket": F.when(mob > 60, "Fully Seasoned")
        .when(mob > 36, "Well Seasoned").when(mob > 12, "Partially Seasoned")
        .otherwise("Fresh"),
        "months_on_book": mob,
        "economic_phase_at_origination": F.when(y.isin(2008, 2009, 2020), "Recession")
        .when(y.isin(2010, 2011, 2021), "Early Recovery")
        .otherwise("Expansion"),
        "maturity_status": F.when(mob > 60, "All Loans Matured").when(mob > 36, "Short-Term Matured")
        .otherwise("Still Maturing"),
    }


def dim_vintage(stg: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """One row per issue quarter with era, seasoning and maturity labels."""
    return (stg.where(F.col("vintage_quarter").isNotNull())
            .select(F.col("vintage_quarter").alias("vintage_date_key"), "vintage_year").distinct()
            .select("vintage_date_key", "vintage_year",
                    *_aliased(vintage_attributes("vintage_date_key", "vintage_year", as_of))))


def build_dimensions(stg: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """All eight dimensions by name."""
    return {
        "dim_date": dim_date(stg, as_of),
        "dim_borrower": dim_borrower(stg),
        "dim_geography": dim_geography(stg),
        "dim_purpose": dim_purpose(stg),
        "dim_loan_status": dim_loan_status(stg),
        "dim_credit_profile": dim_credit_profile(stg),
        "dim_loan_terms": dim_loan_terms(stg),
        "dim_vintage": dim_vintage(stg, as_of),
    }


def loss_measures(df: DataFrame) -> DataFrame:
    """Adds expected interest, signed net loss, loss given default and repayment ratio."""
    loan, paid, rec = F.col("loan_amnt"), F.col("total_pymnt"), F.col("recoveries")
    defaulted = F.col("is_default") == 1
    net = loan - paid - rec
    zero2 = F.lit(0).cast("decimal(18,2)")
    return df.withColumns({
        "expected_annual_interest": (loan * F.col("int_rate") / F.lit(100).cast("decimal(3,0)"))
        .cast("decimal(24,6)"),
        "net_loss_amount": F.when(defaulted, net.cast("decimal(18,2)")).otherwise(zero2),
        "loss_given_default": F.when(
            defaulted, F.round(F.try_divide(net, F.nullif(loan, zero2)), 4).cast("decimal(18,4)"))
        .otherwise(F.lit(0).cast("decimal(18,4)")),
        "repayment_ratio": F.round(F.try_divide(paid, F.nullif(F.col("funded_amnt"), zero2)), 6)
        .cast("decimal(24,6)"),
    })


def with_fact_keys(stg: DataFrame) -> DataFrame:
    """Accepted loans with loss measures and the fact's key names."""
    return loss_measures(stg).withColumns({
        "date_key": F.col("issue_date"),
        "state_code": F.col("addr_state"),
        "purpose_name": F.col("purpose"),
        "status_name": F.col("loan_status"),
        "vintage_date_key": F.col("vintage_quarter"),
    })


def fct_loans(stg: DataFrame, processed_at: dt.datetime | None = None,
              carry: tuple[str, ...] = ()) -> DataFrame:
    """The loan fact: keys, carried measures, loss measures and timestamps; no join.

    `carry` appends further Silver columns for callers that need them downstream.
    """
    df = with_fact_keys(stg).withColumn("_gold_processed_at", timestamp_literal(processed_at))
    return df.select(*FACT_COLUMNS, *carry)
