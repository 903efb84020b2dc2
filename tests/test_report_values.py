"""Report values worked out by hand from small made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanlens.operators import analytics, reports
from loanlens.plans import dashboard

D = dt.date
MONEY = ("funded_amnt", "loan_amnt", "outstanding_principal", "total_pymnt", "net_loss_amount", "int_rate", "dti", "annual_inc")
LOAN = dict(loan_id="1", issue_date=D(2016, 5, 1), vintage_year=2016, grade="A", risk_segment="Low Risk", us_region="West",
            state_code="CA", purpose_name="Car", status_name="Current", term_months=36, int_rate_band="Medium (10-20%)",
            home_ownership="Rent", borrower_key="Rent|x", is_default=0, fico_avg=701, funded_amnt="1000000", loan_amnt="1000001",
            outstanding_principal="250000", total_pymnt="600000", net_loss_amount="0", int_rate="10", dti="10", annual_inc="50000")
LATE = LOAN | dict(loan_id="2", grade="B", status_name="Default", is_default=1, fico_avg=702, funded_amnt="3000000", loan_amnt="3000000",
                   outstanding_principal="0", total_pymnt="1000000", net_loss_amount="-2000000", int_rate="20", dti="15.01")
INTEGERS = ("vintage_year", "term_months", "is_default", "fico_avg")


def _star(spark, rows):
    kind = lambda c: "date" if c == "issue_date" else "int" if c in INTEGERS else "string"
    df = spark.createDataFrame([tuple(r.values()) for r in rows], ", ".join(f"{c} {kind(c)}" for c in LOAN))
    return df.withColumns({c: F.col(c).cast("decimal(18,2)") for c in MONEY})


def test_kpis_and_waterfall(spark):
    kpis = reports.portfolio_kpis(_star(spark, [LOAN, LATE]))
    assert kpis.first().asDict() == dict(
        total_loans=2, total_funded=Decimal(4_000_000), default_rate=50.0, wavg_rate=17.5, avg_fico=702.0, avg_dti=12.51,
        outstanding=Decimal(250_000), avg_loan=2000001.0, total_payments=Decimal(1_600_000), total_loss=Decimal(-2_000_000))
    assert [tuple(r) for r in reports.lifecycle_waterfall(kpis).collect()] == [
        ("Funded", 4.0, 100.0), ("Payments Received", 1.6, 40.0), ("Outstanding", 0.25, 6.3), ("Net Loss", 2.0, 50.0)]
    nothing = reports.portfolio_kpis(_star(spark, [LOAN]).where("false")).first().asDict()
    assert nothing.pop("total_loans") == 0 and set(nothing.values()) == {None}


def test_borrower_risk_shows_groups_of_100(spark):
    rows = ([LOAN] * 99 + [LATE] + [LOAN | {"borrower_key": None}] * 50 + [LOAN | {"home_ownership": "Own"}] * 99)
    assert [tuple(r) for r in reports.borrower_risk(_star(spark, rows)).collect()] == [("Car", "Rent", 100, 1.0, 701.0, 50000.0)]


def test_filter_options_are_numbered_in_order(spark):
    rows = [LOAN | {"vintage_year": y, "term_months": t, "grade": g} for y, t, g in ((2016, 60, "B"), (2007, 36, None), (2016, 36, "A"))]
    got = {}
    for r in reports.filter_options(_star(spark, rows)).orderBy("filter", "position").collect():
        got.setdefault(r["filter"], []).append((r.position, r.value))
    assert got["vintage_year"] == [(1, "2007"), (2, "2016")] and got["term_months"] == [(1, "36"), (2, "60")]
    assert got["grade"] == [(1, "A"), (2, "B")] and [v for _, v in got["rate_band"]][0] == "Low (<10%)" and len(got) == 8


def test_saved_filters(spark):
    lists = "grades array<string>, risk_segments array<string>, regions array<string>, purposes array<string>, statuses array<string>, rate_bands array<string>, vintage_years array<int>, terms array<int>"
    request = lambda n, a, b, grades=(): (n, dt.datetime(2021, 1, n), a, b, list(grades), [], [], [], [], [], [], [])
    requests = spark.createDataFrame([
        request(3, D(2016, 5, 1), D(2016, 5, 1)), request(2, D(2017, 1, 1), D(2016, 1, 1)),
        request(4, D(2016, 1, 1), D(2017, 1, 1), ["B", "B", "none"])],
        f"request_id long, requested_at timestamp, date_from date, date_to date, {lists}")
    star = _star(spark, [LOAN, LATE])
    got = {r.request_id: (r.total_loans, r.default_rate, r.avg_fico) for r in dashboard.filtered_kpis_per_request(star, requests).collect()}
    assert got == {2: (0, None, None), 3: (2, 50.0, 702.0), 4: (1, 100.0, 702.0)}
    assert dashboard.filtered_portfolio(star, requests).isEmpty()  # the first one requested selects nothing
    assert [tuple(r) for r in dashboard.filtered_portfolio(star, requests, 4).collect()] == [(4, "2")]


def test_status_projection_moves_loans(spark):
    loans = spark.createDataFrame([("Current",)] * 8 + [("Paid",)] * 2, "status string")
    moves = spark.createDataFrame([("Current", "Current", 0.5), ("Current", "Late", 0.25), ("Current", "Paid", 0.25)],
                                  "from_status string, to_status string, share double")
    rows = {(r.step, r.status): r.loans for r in analytics.status_projection(loans, moves, 2).collect()}
    assert rows == {(0, "Current"): 8, (0, "Paid"): 2, (1, "Current"): 4, (1, "Late"): 2, (1, "Paid"): 4,
                    (2, "Current"): 2, (2, "Late"): pytest.approx(3), (2, "Paid"): pytest.approx(5)}
