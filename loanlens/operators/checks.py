"""Table assertions run after each build. Each check returns the violating rows; empty passes.

`table_assertions` runs the whole suite and reports one row per test with its violation count.
Checks of one table share its scan: the counts are conditional aggregates of a single pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions import rules


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def fico_out_of_range(c_low: Column | None = None, c_high: Column | None = None) -> Column:
    low = c_low if c_low is not None else F.col("fico_range_low")
    high = c_high if c_high is not None else F.col("fico_range_high")
    return (~low.between(rules.FICO_MIN, rules.FICO_MAX) | ~high.between(rules.FICO_MIN, rules.FICO_MAX)
            | (high < low))


def check_fico_range(stg: DataFrame) -> DataFrame:
    """Accepted loans with a FICO score outside 300..850, or high below low."""
    return stg.where(F.coalesce(fico_out_of_range(), F.lit(False)))


def check_rate_bounds(mart: DataFrame) -> DataFrame:
    """Mart rows whose default rate is outside 0..1."""
    return mart.where((F.col("default_rate") < 0) | (F.col("default_rate") > 1))


def check_reconciliation(silver: DataFrame, stg: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row (cleaned, accepted, rejected) when cleaned ≠ accepted + rejected, else none."""
    counts = (silver.agg(F.count(F.lit(1)).alias("cleaned"))
              .select("cleaned",
                      stg.select(F.count(F.lit(1))).scalar().alias("accepted"),
                      rejected.select(F.count(F.lit(1))).scalar().alias("rejected")))
    return counts.where(F.col("cleaned") != F.col("accepted") + F.col("rejected"))


def check_only_passed(stg: DataFrame) -> DataFrame:
    """Accepted rows whose verdict is false."""
    return stg.where(~F.col("is_dq_passed"))


# The schema tests of the build: (table, column) pairs per kind.
NOT_NULL_TESTS = (
    ("int_loans_cleaned", "loan_id"), ("stg_loans", "loan_id"), ("stg_loans", "loan_amnt"),
    ("stg_loans_rejected", "loan_id"), ("stg_loans_rejected", "dq_fail_reasons"),
    ("dim_date", "date_key"), ("dim_borrower", "borrower_key"), ("dim_geography", "state_code"),
    ("dim_purpose", "purpose_name"), ("dim_loan_status", "status_name"),
    ("dim_credit_profile", "credit_profile_key"), ("dim_loan_terms", "loan_terms_key"),
    ("dim_vintage", "vintage_date_key"), ("fct_loans", "loan_id"), ("fct_loans", "loan_amnt"),
)
UNIQUE_TESTS = (
    ("stg_loans", "loan_id"), ("dim_date", "date_key"), ("dim_borrower", "borrower_key"),
    ("dim_geography", "state_code"), ("dim_purpose", "purpose_name"),
    ("dim_loan_status", "status_name"), ("dim_credit_profile", "credit_profile_key"),
    ("dim_loan_terms", "loan_terms_key"), ("dim_vintage", "vintage_date_key"), ("fct_loans", "loan_id"),
)
ACCEPTED_VALUES_TESTS = (
    ("stg_loans", "grade", rules.VALID_GRADES),
    ("stg_loans", "loan_status", rules.VALID_STATUSES),
    ("stg_loans", "is_default", (0, 1)),
    ("stg_loans", "risk_segment", rules.RISK_SEGMENTS),
    ("dim_credit_profile", "grade", rules.VALID_GRADES),
    ("fct_loans", "is_default", (0, 1)),
)


def table_assertions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Runs the 35 build tests; one row per test with its violation count and verdict.

    `tables` holds int_loans_cleaned, stg_loans, stg_loans_rejected, the eight dimensions,
    fct_loans and mart_vintage_performance.
    """
    per_table: dict[str, list[tuple[str, Column]]] = {}
    for table, col in NOT_NULL_TESTS:
        per_table.setdefault(table, []).append(
            (f"not_null_{table}_{col}", F.count_if(F.col(col).isNull())))
    for table, col, values in ACCEPTED_VALUES_TESTS:
        per_table.setdefault(table, []).append(
            (f"accepted_values_{table}_{col}",
             F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(*values))))
    per_table["stg_loans"].append(
        ("assert_fico_range_valid", F.count_if(F.coalesce(fico_out_of_range(), F.lit(False)))))
    per_table["stg_loans"].append(("assert_stg_loans_dq_passed", F.count_if(~F.col("is_dq_passed"))))
    per_table.setdefault("mart_vintage_performance", []).append(
        ("assert_rate_between_0_and_1",
         F.count_if((F.col("default_rate") < 0) | (F.col("default_rate") > 1))))

    results: list[DataFrame] = []
    for table, tests in per_table.items():
        counts = tables[table].agg(*[expr.alias(f"t{i}") for i, (_, expr) in enumerate(tests)])
        pairs = F.array(*[F.struct(F.lit(name).alias("test_name"), F.col(f"t{i}").alias("violations"))
                          for i, (name, _) in enumerate(tests)])
        results.append(counts.select(F.inline(pairs)))
    for table, col in UNIQUE_TESTS:
        dupes = check_unique(tables[table].select(col), col).agg(F.count(F.lit(1)).alias("violations"))
        results.append(dupes.select(F.lit(f"unique_{table}_{col}").alias("test_name"), "violations"))
    recon = check_reconciliation(tables["int_loans_cleaned"], tables["stg_loans"],
                                 tables["stg_loans_rejected"])
    results.append(recon.agg(F.count(F.lit(1)).alias("violations"))
                   .select(F.lit("assert_row_count_reconciliation").alias("test_name"), "violations"))
    out = reduce(DataFrame.unionByName, results)
    return out.select("test_name", F.col("violations").cast("bigint").alias("violations"),
                      (F.col("violations") == 0).alias("passed"))
