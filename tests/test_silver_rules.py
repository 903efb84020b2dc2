"""Boundary rows for the Silver rules, bands and loss measures.

All loan rows here are made up for the test: one valid base loan, changed one field at a time.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanlens.operators import gold, silver, star
from loanlens.sources.schemas import BRONZE_FIELDS, BRONZE_SCHEMA

BASE = {
    "loan_amnt": "10000", "funded_amnt": "10000", "funded_amnt_inv": "10000", "term": " 36 months",
    "int_rate": "13.56%", "grade": "B", "sub_grade": "B3", "addr_state": "CA",
    "loan_status": "Current", "fico_range_low": "700", "fico_range_high": "704",
    "issue_d": "Dec-2015", "earliest_cr_line": "Aug-2003", "dti": "18", "revol_util": "50",
    "open_acc": "5", "total_acc": "10", "pub_rec": "0", "revol_bal": "1000", "out_prncp": "4000",
    "total_pymnt": "7000", "recoveries": "0", "annual_inc": "60000", "emp_length": "5 years",
    "home_ownership": "RENT", "verification_status": "Verified", "purpose": "debt_consolidation",
    "application_type": "Individual",
}
LOADED = dt.datetime(2021, 6, 1)


def _rows(spark, changes):
    rows = []
    for i, change in enumerate(changes):
        rec = {f: None for f in BRONZE_FIELDS}
        rec.update(BASE)
        rec["id"] = str(i)
        rec.update(change)
        rows.append(tuple(rec[f] for f in BRONZE_FIELDS) + ("landing/test.csv", LOADED))
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def _clean(spark, changes):
    out = silver.clean_loans(_rows(spark, changes)).orderBy(F.col("loan_id").cast("int")).collect()
    return out


def test_base_loan_passes_with_derived_values(spark):
    (r,) = _clean(spark, [{}])
    assert r.is_dq_passed and r.dq_fail_reasons == ""
    assert r.fico_avg == 702 and r.risk_segment == "Near-Prime"
    assert r.credit_history_years == 12 and r.vintage_quarter == dt.date(2015, 10, 1)
    assert r.loan_age_months == 66 and r.term_months == 36
    assert r.credit_profile_key == "B||Near-Prime"
    assert r.loan_terms_key == "36|Medium (10-20%)|Individual"


@pytest.mark.parametrize("change,reasons", [
    ({"fico_range_high": "851"}, "invalid_fico"),
    ({"fico_range_high": "699"}, "invalid_fico"),
    ({"int_rate": "40.01"}, "invalid_int_rate"),
    ({"int_rate": "abc"}, "invalid_int_rate"),
    ({"dti": "200"}, "invalid_dti"),
    ({"revol_util": "150.1"}, "invalid_revol_util"),
    ({"funded_amnt_inv": "10100.01"}, "invalid_financials"),
    ({"funded_amnt": None}, "invalid_financials, invalid_payment"),
    ({"issue_d": "2015-12-01"}, "invalid_credit_history, invalid_loan_date"),
    ({"addr_state": "PR"}, "invalid_state"),
    ({"loan_status": "current"}, "invalid_loan_status"),
    ({"grade": "Z", "addr_state": "ZZ"}, "invalid_state, invalid_grade"),
    ({"loan_amnt": "60000", "funded_amnt": "60000", "funded_amnt_inv": "60000"}, "invalid_loan_amount"),
    ({"total_pymnt": "-1"}, "invalid_payment"),
    ({"revol_bal": "-1"}, "invalid_revolving_balance"),
    ({"open_acc": "99"}, "invalid_credit_accounts"),
    ({"issue_d": "Dec-2031"}, "invalid_loan_date"),
    ({"earliest_cr_line": "Jan-2016"}, "invalid_credit_history"),
])
def test_each_rule_fires_alone(spark, change, reasons):
    (r,) = _clean(spark, [change])
    assert not r.is_dq_passed
    assert r.dq_fail_reasons == reasons


@pytest.mark.parametrize("change", [
    {"int_rate": "40"}, {"dti": "199.99"}, {"revol_util": "150"}, {"revol_util": None},
    {"funded_amnt_inv": "10100"}, {"addr_state": " ca "}, {"dti": "abc"}, {"total_acc": None},
])
def test_boundary_values_pass(spark, change):
    (r,) = _clean(spark, [change])
    assert r.is_dq_passed, r.dq_fail_reasons


def test_bands_and_defaults(spark):
    rows = _clean(spark, [
        {"fico_range_low": "719", "fico_range_high": "720"},
        {"int_rate": "9.50"},
        {"annual_inc": "25000"},
        {"annual_inc": None},
        {"emp_length": "< 1 year"},
        {"emp_length": "1 year"},
        {"emp_length": None},
        {"dti": "abc"},
        {"revol_util": None},
        {"addr_state": " ca "},
        {"addr_state": "PR"},
        {"purpose": " DEBT_CONSOLIDATION "},
        {"application_type": "JOINT APP"},
    ])
    assert (rows[0].fico_avg, rows[0].risk_segment) == (720, "Prime")
    assert rows[1].int_rate_band == "Low (<10%)"
    assert rows[2].income_band == "25K-50K"
    assert rows[3].income_band == "150K+"
    assert [r.emp_length_bucket for r in rows[4:7]] == ["<1 year", "Unknown", "Unknown"]
    assert rows[6].emp_length == "Unknown"
    assert float(rows[7].dti) == 0.0
    assert rows[8].revol_util_band == "High (70%+)"
    assert (rows[9].addr_state, rows[9].us_region) == ("CA", "West")
    assert rows[10].us_region == "Other"
    assert (rows[11].purpose, rows[11].purpose_category) == ("Debt_consolidation", "Debt Related")
    assert rows[12].application_type == "Joint App"


def test_history_counts_calendar_boundaries(spark):
    (r,) = _clean(spark, [{"earliest_cr_line": "Dec-2014", "issue_d": "Jan-2015"}])
    assert r.credit_history_years == 1


def test_loss_measures(spark):
    stg = silver.clean_loans(_rows(spark, [
        {"loan_status": "Charged Off", "total_pymnt": "4000", "recoveries": "500", "out_prncp": "0"},
        {"loan_status": "Charged Off", "total_pymnt": "11000", "out_prncp": "0"},
        {},
    ]))
    out = {r.loan_id: r for r in gold.loss_measures(stg).collect()}
    assert float(out["0"].net_loss_amount) == 5500 and float(out["0"].loss_given_default) == 0.55
    assert float(out["0"].repayment_ratio) == 0.4
    assert float(out["1"].net_loss_amount) == -1000
    assert float(out["2"].net_loss_amount) == 0
    assert float(out["2"].expected_annual_interest) == 1356


def test_latest_record_wins_and_null_ids_drop(spark):
    rows = _rows(spark, [{}, {}]).union(
        _rows(spark, [{"grade": "Z"}]).withColumn("_loaded_at", F.lit(dt.datetime(2021, 6, 2)).cast("timestamp_ntz"))
    ).union(_rows(spark, [{}]).withColumn("id", F.lit(None).cast("string")))
    out = {r.loan_id: r for r in silver.clean_loans(rows).collect()}
    assert set(out) == {"0", "1"}
    assert not out["0"].is_dq_passed and out["0"].dq_fail_reasons == "invalid_grade"
    assert out["1"].is_dq_passed


def test_term_null_leaves_star_but_stays_in_fact(spark):
    stg = silver.accepted_loans(silver.clean_loans(_rows(spark, [{"term": None}, {}])))
    assert gold.fct_loans(stg).count() == 2
    assert [r.loan_id for r in star.reporting_star(stg).collect()] == ["1"]


def test_silver_has_84_columns_in_order(spark):
    df = silver.clean_loans(_rows(spark, [{}]))
    assert tuple(df.columns) == silver.SILVER_COLUMNS and len(df.columns) == 84
