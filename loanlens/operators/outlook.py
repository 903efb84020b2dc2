"""What the portfolio is expected to earn and to lose: cash flows, provisions and losses in bad times."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import rules
from loanlens.operators import analytics, gold
from loanlens.operators.payments import delinquency_state

PERFORMING_MONTHS, TROUBLED_MONTHS = 12, 36


def cash_flow_forecast(star: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Interest, principal and remaining balance per month after `as_of`, if every active loan pays as agreed.

    A loan pays its instalment until less than half a cent is left, which goes with the last payment. The balance after
    each payment has a closed form, so no month waits for the one before it. Loans whose instalment is unknown or doesn't
    cover the first month's interest are left out.
    """
    owed, rate = F.col("outstanding_principal").cast("double"), F.col("int_rate").cast("double") / 1200
    loans = (star.where(F.col("is_active") & (F.col("outstanding_principal") > 0))
             .select(owed.alias("owed"), rate.alias("rate"), (F.col("installment").cast("double") - owed * rate).alias("repaid"))
             .where("repaid > 0"))

    def left(payments: Column) -> Column:
        """What is owed after some payments: the first repays `repaid`, each later one more by the interest saved."""
        growth = F.when(F.col("rate") > 0, F.expm1(payments * F.log1p("rate")) / F.col("rate")).otherwise(payments)
        return F.col("owed") - F.col("repaid") * growth

    target = (F.col("owed") - 0.005) / F.col("repaid")
    exact = F.when(F.col("rate") > 0, F.log1p(F.col("rate") * target) / F.log1p("rate")).otherwise(target)
    months = loans.withColumn("n", (F.floor(exact) + 1).cast("int")).select("*", F.explode(F.sequence(F.lit(1), "n")).alias("k"))
    before, after = left(F.col("k") - 1), F.when(F.col("k") < F.col("n"), left(F.col("k"))).otherwise(0.0)
    first = (as_of.replace(day=1) + dt.timedelta(32)).replace(day=1)
    return (months.select("k", (before * F.col("rate")).alias("interest"), (before - after).alias("principal"), after.alias("balance"))
            .groupBy("k").agg(F.count("*").alias("loans"), *[F.sum(c).alias(c) for c in ("interest", "principal", "balance")])
            .select(F.add_months(F.lit(first), F.col("k") - 1).alias("month"), "loans", "interest", "principal", "balance"))


def default_shares(payments: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """(state, months, pd): of the loans in a state so many months before the last month end, the share in default since.

    States are those of `month_end_states`. The earliest open instalment sets a loan's state, so a few minima over its instalments
    tell it at one month end, and whether any open one ever waited long enough for a default; no loan's months are listed.
    """
    last = (as_of + dt.timedelta(1)).replace(day=1) - dt.timedelta(1)
    at = lambda months: F.last_day(F.add_months(F.lit(last), -months))
    horizons, due = (PERFORMING_MONTHS, TROUBLED_MONTHS), F.col("due_on")
    open_until = F.coalesce(F.last_day(F.add_months("paid_on", -1)), F.lit(last))  # the last month end before it was paid
    in_default = lambda day, since: delinquency_state(F.datediff(day, since)) == "Default"
    first_due = lambda condition: F.min(F.when(condition, due))
    loans = payments.where("due_on is not null").groupBy("loan_id").agg(
        F.min("due_on").alias("first"), F.least(F.last_day(F.max("due_on")), F.lit(last)).alias("end"),
        *[first_due((due <= at(m)) & (open_until >= at(m))).alias(f"open_{m}") for m in horizons],
        *[first_due(in_default(open_until, due) & (open_until > at(m))).alias(f"lost_{m}") for m in horizons])
    starts = loans.select("first", "end", F.inline(F.array(*[
        F.struct(F.lit(m).alias("months"), at(m).alias("start"), F.col(f"open_{m}").alias("open"), F.col(f"lost_{m}").alias("lost")) for m in horizons])))
    later = (F.col("end") > F.col("start")) & F.col("lost").isNotNull() & in_default(F.col("end"), F.col("lost"))
    state = delinquency_state(F.datediff("start", "open"))
    return (starts.where("start between first and end").groupBy(state.alias("state"), "months")
            .agg((F.count_if(later) / F.count("*")).alias("pd")))


def loan_loss_provision(star: DataFrame, payments: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """Expected loss per loan status: exposure, times the chance of default, times the share lost in one.

    Performing loans (stage 1) are provided for over the next PERFORMING_MONTHS months, troubled ones (stage 2) over
    TROUBLED_MONTHS; the chances are those that payment histories show. Defaulted loans are certain to be lost, closed ones can't be.
    """
    known = (F.col("is_default") == 1) & F.col("net_loss_amount").isNotNull()
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")
    per_status = star.groupBy("status_name").agg(
        F.count("*").alias("loans"), money("outstanding_principal").alias("exposure"),
        F.sum(F.when(known, F.col("net_loss_amount"))).alias("lost"), F.sum(F.when(known, F.col("loan_amnt"))).alias("lent"))
    # From here on there is a row per status, of which the quality rules allow nine.
    everything = Window.partitionBy()
    lgd = F.try_divide(F.sum("lost").over(everything).cast("double"), F.sum("lent").over(everything).cast("double"))
    status = gold.status_attributes("status_name")
    months = F.when(status["ifrs9_stage"].startswith("Stage 1"), PERFORMING_MONTHS).otherwise(TROUBLED_MONTHS)
    rows = per_status.withColumns({"ifrs9_stage": status["ifrs9_stage"], "months": months, "state": F.col("status_name"), "lgd": lgd})
    rows = rows.join(default_shares(payments, as_of), ["state", "months"], "left")
    pd_ = F.when(status["is_defaulted"], 1.0).when(status["is_active"], F.col("pd")).otherwise(0.0)
    return rows.select("status_name", "ifrs9_stage", "loans", "exposure", pd_.alias("pd"), "lgd",
                       (F.col("exposure").cast("double") * pd_ * F.col("lgd")).alias("provision"))


LEVELS = (0.5, 0.9, 0.95, 0.99, 0.999)
CELLS = 5000  # groups of loans with equal exposure that a scenario draws defaults for


def _scenarios(cells: np.ndarray, correlation: float, total: float):
    """Scenario numbers to loss rates. `cells` has rows of (pd, loans, loss of one of them)."""
    chance, loans, loss = cells[0], cells[1].astype(np.int64), cells[2]
    grades, grade = np.unique(chance, return_inverse=True)
    normal = NormalDist()
    bar = np.array([normal.inv_cdf(p) if 0 < p < 1 else np.inf * (p - 0.5) for p in grades])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = np.zeros(batch.num_rows)
            for k, number in enumerate(batch.column(0).to_numpy()):
                draw = np.random.default_rng([29, number])
                bars = (bar - correlation ** 0.5 * draw.standard_normal()) / (1 - correlation) ** 0.5
                share = np.array([normal.cdf(b) for b in bars])
                rates[k] = draw.binomial(loans, share[grade]) @ loss / total
            yield pa.RecordBatch.from_arrays([pa.array(rates)], ["rate"])

    return run


def portfolio_loss_distribution(star: DataFrame, correlation: float = 0.1, scenarios: int = 40_000) -> DataFrame:
    """The share of the portfolio that is lost at most with the probability of each of LEVELS, and the mean share.

    A common shock and one of its own decide whether a loan defaults, so defaults come together in bad times. The loss is
    drawn in many scenarios. Loans of a grade that owe the same are alike and drawn at once, by how many of them default; where over
    CELLS such groups exist, loans that owe the same to two digits share one, with their mean. A scenario thus costs
    the same however many loans there are.
    """
    spark = star.sparkSession
    grades = analytics.expected_loss_by_grade(star).select("grade", "pd", F.coalesce("lgd", F.lit(0.0)).alias("lgd"))
    owed = F.col("outstanding_principal")
    loans = star.where((F.col("is_default") == 0) & (owed > 0)).select("grade", owed.alias("owed"))
    size = F.pow(F.lit(10.0), F.floor(F.log10(F.col("owed").cast("double"))))
    two_digits = F.round(F.col("owed").cast("double") / size, 1) * size
    exact = loans.groupBy("grade", "owed").agg(F.count("*").alias("loans"))
    many = exact.limit(CELLS + 1).count() > CELLS
    key = two_digits if many else F.col("owed")
    cells = (exact.groupBy("grade", key.alias("cell")).agg(F.sum("loans").alias("loans"), F.sum(F.col("owed") * F.col("loans")).cast("double").alias("owed"))
             .join(grades, "grade").select("pd", "lgd", "loans", "owed").orderBy("pd", "lgd", "owed", "loans").toArrow())
    chance, lgd, count, owed_all = (cells.column(c).to_numpy() for c in ("pd", "lgd", "loans", "owed"))
    levels = spark.createDataFrame([(x,) for x in LEVELS], "level double")
    if not len(chance):
        return levels.select("level", F.lit(None).cast("double").alias("loss_rate"), F.lit(None).cast("double").alias("expected_loss_rate"))
    total = float(owed_all.sum())
    run = _scenarios(np.stack([chance, count, lgd * owed_all / count]), correlation, total)
    rates = spark.range(scenarios).mapInArrow(run, "rate double")
    found = rates.agg(*[F.expr(f"percentile_disc({x}) within group (order by rate)").alias(str(k)) for k, x in enumerate(LEVELS)])
    mean = float((chance * lgd * owed_all).sum() / total)
    return found.select(F.inline(F.array(*[F.struct(F.lit(x).alias("level"), F.col(str(k)).alias("loss_rate"), F.lit(mean).alias("expected_loss_rate"))
                                           for k, x in enumerate(LEVELS)])))
