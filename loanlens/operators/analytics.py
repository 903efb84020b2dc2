"""Portfolio analytics over the star and the accepted loans.

Grouped measures use map-side partial aggregation. Where a measure needs a total over all
groups (shares, weights of evidence, running sums), the total is taken over the already
aggregated groups, which are few by construction (grades, segments, states, quarters).
Approximate distinct counts and quantiles use Spark's mergeable sketches, so a hot group costs
one sketch per task rather than one task for the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import measures
from loanlens.functions.parsing import upper_trim
from loanlens.session import checkpoint_dir


def approx_distinct_members_by_state(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct borrowers per trimmed, upper-cased state (HyperLogLog++)."""
    return (bronze.where(F.col("member_id").isNotNull())
            .select(upper_trim("addr_state").alias("state"), "member_id")
            .where(F.col("state").isNotNull())
            .groupBy("state")
            .agg(F.approx_count_distinct("member_id", rsd).cast("bigint").alias("members")))


def approx_fico_quantiles_by_grade(star: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate FICO quartiles and median per grade (rank error at most 1/accuracy)."""
    q = F.percentile_approx("fico_avg", [0.25, 0.5, 0.75], accuracy)
    return (star.groupBy("grade").agg(q.alias("_q"))
            .select("grade", F.col("_q")[0].cast("int").alias("p25"),
                    F.col("_q")[1].cast("int").alias("p50"), F.col("_q")[2].cast("int").alias("p75")))


def approx_loan_amount_median_by_vintage(star: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median funded amount per vintage year, with exact loan counts."""
    return (star.groupBy("vintage_year")
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.percentile_approx("funded_amnt", 0.5, accuracy).cast("double").alias("median_funded")))


def woe_by_risk_segment(star: DataFrame) -> DataFrame:
    """Weight of evidence and information-value part of each risk segment for default."""
    g = star.groupBy("risk_segment").agg(F.count(F.lit(1)).alias("loans"),
                                         F.sum("is_default").cast("bigint").alias("defaults"))
    everything = Window.partitionBy()  # over the aggregated segments only
    goods = F.try_divide(F.col("loans") - F.col("defaults"), F.sum(F.col("loans") - F.col("defaults")).over(everything))
    bads = F.try_divide(F.col("defaults"), F.sum("defaults").over(everything))
    with_gb = g.select("risk_segment", "loans", "defaults", goods.alias("g"), bads.alias("b"))
    woe = F.when((F.col("g") > 0) & (F.col("b") > 0), F.log(F.col("g") / F.col("b")))
    return with_gb.select("risk_segment", "loans", "defaults", woe.alias("woe"),
                          ((F.col("g") - F.col("b")) * woe).alias("iv_part"))


def expected_loss_by_grade(star: DataFrame) -> DataFrame:
    """Observed default probability, loss given default, exposure and expected loss per grade."""
    d = F.col("is_default") == 1
    g = star.groupBy("grade").agg(
        F.count(F.lit(1)).alias("_loans"), F.sum("is_default").alias("_defaults"),
        F.sum(F.when(d, F.col("net_loss_amount"))).alias("_loss"),
        F.sum(F.when(d, F.col("loan_amnt"))).alias("_loan"),
        F.sum(F.when(~d, F.col("outstanding_principal"))).alias("_ead"))
    pd_ = (F.col("_defaults") / F.col("_loans")).cast("double")
    lgd = F.try_divide(F.col("_loss"), F.col("_loan")).cast("double")
    ead = F.coalesce(F.col("_ead"), F.lit(0)).cast("double")
    return g.select("grade", pd_.alias("pd"), lgd.alias("lgd"), ead.alias("ead"),
                    (pd_ * lgd * ead).alias("expected_loss"))


def state_concentration(star: DataFrame) -> DataFrame:
    """Funding share per state and the Herfindahl-Hirschman index over all states."""
    g = star.groupBy("state_code").agg(F.sum("funded_amnt").cast("decimal(38,2)").alias("funded"))
    everything = Window.partitionBy()  # over one row per state
    # Doubles: a decimal quotient of two wide sums would keep only six places.
    share = F.col("funded").cast("double") / F.sum(F.col("funded").cast("double")).over(everything)
    with_share = g.select("state_code", "funded", share.alias("share"))
    return with_share.select("state_code", "funded", "share",
                             F.sum(F.col("share") * F.col("share")).over(everything).alias("hhi"))


def member_exposure(stg: DataFrame) -> DataFrame:
    """Borrowers with at least two accepted loans: count, funded, outstanding, any default."""
    g = (stg.where(F.col("member_id").isNotNull()).groupBy("member_id")
         .agg(F.count(F.lit(1)).alias("loans"),
              F.sum("funded_amnt").cast("decimal(38,2)").alias("funded"),
              F.sum("outstanding_principal").cast("decimal(38,2)").alias("outstanding"),
              F.bool_or(F.col("is_default") == 1).alias("any_default")))
    return g.where(F.col("loans") >= 2)


def default_rate_rollup(star: DataFrame) -> DataFrame:
    """Default rate by grade and region, with per-grade subtotals and a grand total."""
    g = star.rollup("grade", "us_region").agg(F.count(F.lit(1)).alias("loans"),
                                              F.sum("is_default").cast("bigint").alias("defaults"))
    return g.select("grade", "us_region", "loans", "defaults",
                    measures.default_rate("defaults", "loans").alias("default_rate"))


def cumulative_defaults_by_vintage(star: DataFrame) -> DataFrame:
    """Loans and defaults per vintage quarter with running totals over earlier quarters."""
    g = star.groupBy("vintage_date_key").agg(F.count(F.lit(1)).alias("loans"),
                                             F.sum("is_default").cast("bigint").alias("defaults"))
    # Running totals over one row per quarter.
    running = Window.orderBy("vintage_date_key").rowsBetween(Window.unboundedPreceding, 0)
    cum = g.select("vintage_date_key", "loans", "defaults",
                   F.sum("loans").over(running).cast("bigint").alias("cum_loans"),
                   F.sum("defaults").over(running).cast("bigint").alias("cum_defaults"))
    return cum.select("*", measures.default_rate("cum_defaults", "cum_loans").alias("cum_default_rate"))


def status_projection(latest_status: DataFrame, transitions: DataFrame, steps: int = 12) -> DataFrame:
    """Projects the status mix `steps` periods ahead with the observed roll-rate matrix.

    `latest_status` has one row per loan with `status`; `transitions` has from_status,
    to_status and share. A status with no observed transitions keeps its loans. The mix has one row per
    status and the matrix one per status pair, as delivered, so Spark chooses the join by their measured sizes.
    Each step is an aggregate over the checkpointed step before it.
    """
    mix = latest_status.groupBy("status").agg(F.count(F.lit(1)).cast("double").alias("loans"))
    moves = transitions.select(F.col("from_status").alias("status"), "to_status", "share")
    every = mix.select("status").unionByName(moves.select(F.col("to_status").alias("status")))
    movers = moves.select(F.col("status").alias("_from")).distinct()
    keep = (every.join(movers, F.col("status").eqNullSafe(F.col("_from")), "left_anti").distinct()
            .select("status", F.col("status").alias("to_status"), F.lit(1.0).alias("share")))
    # NULL is a status of its own here, so the joins compare NULL-safely.
    matrix = moves.unionByName(keep).withColumnRenamed("status", "_from")
    checkpoint_dir(mix.sparkSession)  # a reliable checkpoint folder must be configured
    matrix = matrix.checkpoint()
    current = mix.checkpoint()
    frames = [current.withColumn("step", F.lit(0))]
    for step in range(1, steps + 1):
        # Each step is checkpointed so the plan of step k does not repeat steps 1..k-1.
        current = (current.join(matrix, F.col("status").eqNullSafe(F.col("_from")))
                   .groupBy(F.col("to_status").alias("status"))
                   .agg(F.sum(F.col("loans") * F.col("share")).alias("loans"))).checkpoint()
        frames.append(current.withColumn("step", F.lit(step)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    per_step = Window.partitionBy("step")  # over the handful of statuses of one step
    return out.select("step", "status", "loans",
                      (F.col("loans") / F.sum("loans").over(per_step)).alias("share"))
