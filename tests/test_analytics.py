"""Analytics against brute-force restatements over the same star."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from loanlens import jobs
from loanlens.operators import analytics, profiling, silver
from loanlens.plans import layers
from loanlens.session import read_table


def _star(spark, folder):
    return layers.build_star(read_table(spark, folder, "loans_raw"))


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    s = _star(spark, sf001)
    by_grade = defaultdict(list)
    for r in s.select("grade", "fico_avg").collect():
        by_grade[r.grade].append(r.fico_avg)
    for r in analytics.approx_fico_quantiles_by_grade(s).collect():
        values = sorted(by_grade[r.grade])
        n = len(values)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo = values[max(0, math.ceil((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
            assert lo <= got <= hi


def test_approx_distinct_members_within_five_percent(spark, sf001):
    raw = read_table(spark, sf001, "loans_raw")
    exact = {r.state: r.n for r in raw.where(F.col("member_id").isNotNull())
             .select(F.upper(F.trim("addr_state")).alias("state"), "member_id")
             .where(F.col("state").isNotNull()).groupBy("state")
             .agg(F.count_distinct("member_id").alias("n")).collect()}
    got = {r.state: r.members for r in analytics.approx_distinct_members_by_state(raw).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_woe_matches_brute_force(spark, sf001):
    s = _star(spark, sf001)
    rows = s.select("risk_segment", "is_default").collect()
    counts = Counter((r.risk_segment, r.is_default) for r in rows)
    goods = sum(v for (k, d), v in counts.items() if d == 0)
    bads = sum(v for (k, d), v in counts.items() if d == 1)
    for r in analytics.woe_by_risk_segment(s).collect():
        g = counts[(r.risk_segment, 0)] / goods
        b = counts[(r.risk_segment, 1)] / bads
        assert math.isclose(r.woe, math.log(g / b), rel_tol=1e-9)
        assert math.isclose(r.iv_part, (g - b) * math.log(g / b), rel_tol=1e-9, abs_tol=1e-12)


def test_state_concentration_shares_sum_to_one(spark, sf001):
    rows = analytics.state_concentration(_star(spark, sf001)).collect()
    assert math.isclose(sum(r.share for r in rows), 1.0, rel_tol=1e-9)
    assert math.isclose(rows[0].hhi, sum(r.share ** 2 for r in rows), rel_tol=1e-9)


def test_status_projection_conserves_loans(spark, odd):
    rows = jobs.status_projection(spark, odd, steps=3).collect()
    per_step = defaultdict(float)
    for r in rows:
        per_step[r.step] += r.loans
    assert len(per_step) == 4
    assert all(math.isclose(v, per_step[0], rel_tol=1e-9) for v in per_step.values())


def test_transition_shares_sum_to_one(spark, odd):
    rows = profiling.status_transitions(read_table(spark, odd, "loans_raw")).collect()
    per_from = defaultdict(float)
    for r in rows:
        per_from[r.from_status] += r.share
    assert all(math.isclose(v, 1.0, rel_tol=1e-9) for v in per_from.values())


def test_exact_duplicates_and_fill_rates(spark, odd):
    raw = read_table(spark, odd, "loans_raw")
    dupes = profiling.exact_duplicate_records(raw).collect()
    total_rows = raw.count()
    assert total_rows - raw.distinct().count() == sum(r.copies - 1 for r in dupes)
    fills = {r.field: r for r in profiling.field_fill_rates(raw).collect()}
    assert fills["id"].filled == raw.where(F.col("id").isNotNull()).count()
    assert len(fills) == 54


def test_quarantine_reason_counts_cover_rejected(spark, odd):
    s = silver.clean_loans(read_table(spark, odd, "loans_raw"))
    reasons = {r.reason: r.rejected_loans for r in profiling.quarantine_reason_counts(s).collect()}
    rejected = s.where(~F.col("is_dq_passed")).select("dq_fail_reasons").collect()
    expected = Counter(code for r in rejected for code in r.dq_fail_reasons.split(", "))
    assert reasons == dict(expected)
