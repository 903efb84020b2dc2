"""Forecasts equal loops over single loans and payments; the loss distribution equals exact ones."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import NormalDist

import pytest

from loanlens import jobs
from loanlens.operators import outlook


def pay_off(owed, rate, instalment):
    """(interest, principal, balance) of every payment, one after the other."""
    while owed:
        interest = owed * rate / 1200
        repaid = min(owed, instalment - interest)
        if owed - repaid < 0.005:
            repaid = owed
        owed -= repaid
        yield interest, repaid, owed


LOANS = "outstanding_principal decimal(18,2), int_rate decimal(18,2), installment decimal(18,2), is_active boolean"


def test_cash_flows_of_single_loans(spark):
    # Invented loans: even and odd last payments, no interest, one that never repays, and some that take no part.
    loans = [("100", "12", "60"), ("12345.67", "17.99", "401.10"), ("100", "0", "33.33"), ("0.01", "5", "10"), ("5000", "6", "25.01"), ("99.99", "0", "33.33")]
    left_out = [("1000", "12", "10", True), ("1000", "12", None, True), ("0", "12", "10", True), (None, "12", "10", True), ("10", "12", "20", False)]
    rows = [tuple(None if x is None else Decimal(x) for x in r[:3]) + (r[3],) for r in [(*x, True) for x in loans] + left_out]
    want = defaultdict(lambda: [0, 0, 0, 0])
    for loan in loans:
        for k, flow in enumerate(pay_off(*map(float, loan))):
            want[dt.date(2021 + (k + 6) // 12, (k + 6) % 12 + 1, 1)] = [a + b for a, b in zip(want[dt.date(2021 + (k + 6) // 12, (k + 6) % 12 + 1, 1)], (1, *flow))]
    got = {r[0]: r[1:] for r in outlook.cash_flow_forecast(spark.createDataFrame(rows, LOANS)).collect()}
    assert got.keys() == want.keys()
    assert all(got[m] == pytest.approx(want[m], abs=1e-5) for m in got)
    assert got[max(got)][3] == 0
    assert outlook.cash_flow_forecast(spark.createDataFrame([], LOANS)).isEmpty()


def test_cash_flows_of_all_loans(spark, odd):
    star = jobs._star(spark, odd).where("is_active and outstanding_principal > 0").select("outstanding_principal", "int_rate", "installment")
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r in star.where("installment is not null").collect():
        owed, rate, instalment = map(float, r)
        if instalment > owed * rate / 1200:
            for k, flow in enumerate(pay_off(owed, rate, instalment)):
                want[k] = [a + b for a, b in zip(want[k], (1, *flow))]
    got = sorted(jobs.cash_flow_forecast(spark, odd).collect())
    assert [r[1:] for r in got] == [pytest.approx(want[k], rel=1e-8, abs=1e-4) for k in sorted(want)]


STAR = "grade string, is_default int, net_loss_amount decimal(18,2), loan_amnt decimal(18,2), outstanding_principal decimal(18,2)"


def loans_of(spark, grade, defaulted, lgd, owed):
    """Invented loans of one grade: so many defaulted ones that lost a share `lgd`, and the running ones."""
    money = lambda x: Decimal(x).quantize(Decimal("0.01"))
    return spark.createDataFrame([(grade, 1, money(100 * lgd), money(100), money(0))] * defaulted
                                 + [(grade, 0, money(0), money(100), money(x)) for x in owed], STAR)


def given_shock(chance, z):
    normal = NormalDist()
    return normal.cdf((normal.inv_cdf(chance) - 0.1 ** 0.5 * z) / 0.9 ** 0.5)


def test_losses_of_few_loans_are_exact(spark):
    owed = [100, 250, 250, 900, 40]
    rows = {r.level: r for r in outlook.portfolio_loss_distribution(loans_of(spark, "A", 5, 0.5, owed)).collect()}
    shocks = [NormalDist().inv_cdf((k + 0.5) / 2000) for k in range(2000)]
    chances, law = [given_shock(0.5, z) for z in shocks], Counter()
    for defaults in itertools.product((0, 1), repeat=5):
        n = sum(defaults)
        law[sum(x * d for x, d in zip(owed, defaults))] += sum(p ** n * (1 - p) ** (5 - n) for p in chances) / len(chances)
    for level, r in rows.items():
        loss, slack = r.loss_rate * sum(owed) / 0.5, 0.04 * (level * (1 - level)) ** 0.5
        below = sum(p for x, p in law.items() if x < loss - 1e-6)
        within = sum(p for x, p in law.items() if x <= loss + 1e-6)
        assert below - slack <= level <= within + slack
        assert r.expected_loss_rate == pytest.approx(0.25)


def test_losses_of_many_loans_follow_the_common_shock(spark, monkeypatch):
    monkeypatch.setattr(outlook, "CELLS", 100)
    loans = loans_of(spark, "B", 1000, 0.8, [1000 + k / 100 for k in range(9000)])
    for r in outlook.portfolio_loss_distribution(loans).collect():
        # With very many loans, only the common shock is left to chance.
        assert r.loss_rate == pytest.approx(0.8 * given_shock(0.1, NormalDist().inv_cdf(1 - r.level)), rel=0.04)
        assert r.expected_loss_rate == pytest.approx(0.08)


def test_no_loans_no_loss_rate(spark):
    rows = outlook.portfolio_loss_distribution(spark.createDataFrame([], STAR)).collect()
    assert [r.level for r in sorted(rows)] == list(outlook.LEVELS) and all(r.loss_rate is None for r in rows)
