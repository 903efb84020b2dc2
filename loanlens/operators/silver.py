"""Silver: de-duplicate, type, standardize, enrich and validate Bronze loan records.

`clean_loans` is the whole chain as one Catalyst plan. Its only shuffle is the hash partitioning
on the loan id that keeps each loan's latest record; Spark applies the top-1 limit on both sides
of that shuffle, so a loan delivered many times still sends one row per map task. Text is parsed
before the shuffle: typed rows are smaller to sort and send, and every band, key and rule after it
reads parsed values instead of parsing them again.

Order matters: de-duplication comes before validation, so a newer bad record replaces an older
good one and sends the loan to quarantine.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from loanlens.functions import bands, rules
from loanlens.functions.cache import per_jvm
from loanlens.functions.parsing import (
    blank_to_null,
    months_between_calendar,
    title_case,
    to_decimal,
    to_int,
    to_month,
    upper_trim,
)

# The Bronze fields that Silver reads.
SILVER_SOURCE_FIELDS = (
    "id", "member_id", "loan_amnt", "funded_amnt", "funded_amnt_inv", "term", "int_rate",
    "installment", "grade", "sub_grade", "emp_title", "emp_length", "home_ownership", "annual_inc",
    "verification_status", "issue_d", "loan_status", "purpose", "title", "zip_code", "addr_state",
    "dti", "delinq_2yrs", "fico_range_low", "fico_range_high", "inq_last_6mths", "open_acc",
    "pub_rec", "revol_bal", "revol_util", "total_acc", "out_prncp", "total_pymnt", "recoveries",
    "application_type", "tot_coll_amt", "all_util", "inq_fi", "avg_cur_bal", "bc_open_to_buy",
    "chargeoff_within_12_mths", "delinq_amnt", "mort_acc", "pub_rec_bankruptcies",
    "tot_hi_cred_lim", "total_bc_limit", "hardship_flag", "debt_settlement_flag",
    "earliest_cr_line", "_source_file", "_loaded_at",
)

# Text that no rule, band or key reads; it is cleaned for the latest records only.
UNJUDGED_TEXT = ("emp_title", "title", "zip_code", "sub_grade", "hardship_flag", "debt_settlement_flag")

FLAG_COLUMNS = tuple(flag for flag, _ in rules.QUALITY_RULES)

# Final Silver layout (int_loans_cleaned), in order.
SILVER_COLUMNS = (
    "loan_id", "member_id", "loan_amnt", "funded_amnt", "funded_amnt_inv", "term_months",
    "int_rate", "installment", "grade", "sub_grade", "emp_title", "emp_length",
    "emp_length_bucket", "home_ownership", "annual_inc", "income_band", "verification_status",
    "issue_date", "vintage_year", "vintage_quarter", "loan_age_months", "loan_status", "purpose",
    "purpose_category", "title", "dti", "delinq_2yrs", "earliest_cr_line_date",
    "credit_history_years", "fico_range_low", "fico_range_high", "fico_avg", "risk_segment",
    "inq_last_6mths", "open_acc", "pub_rec", "revol_bal", "revol_util", "revol_util_band",
    "total_acc", "outstanding_principal", "total_pymnt", "recoveries", "application_type",
    "tot_coll_amt", "all_util", "inq_fi", "avg_cur_bal", "bc_open_to_buy",
    "chargeoff_within_12_mths", "delinq_amnt", "mort_acc", "pub_rec_bankruptcies",
    "tot_hi_cred_lim", "total_bc_limit", "hardship_flag", "debt_settlement_flag", "addr_state",
    "us_region", "zip_code", "is_default", "int_rate_band", "borrower_key", "credit_profile_key",
    "loan_terms_key",
) + FLAG_COLUMNS + ("is_dq_passed", "dq_fail_reasons", "_source_file", "_loaded_at",
                    "_silver_processed_at")


def timestamp_literal(value: dt.datetime | None = None) -> Column:
    """A timezone-free timestamp literal; the current UTC time when no value is given."""
    if value is None:
        value = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def select_loan_columns(raw: DataFrame) -> DataFrame:
    """Keep the fields Silver reads and drop records without a loan id."""
    return raw.select(*SILVER_SOURCE_FIELDS).where(F.col("id").isNotNull())


# Order that picks a loan's latest record: load time, then source file, both descending. Records
# of one file load that tie on both are told apart by a digest of their fields, which keeps
# the choice repeatable (any engine can compute an MD5) while only 32 characters travel
# through the shuffle instead of every field.
TIEBREAK_FIELDS = tuple(f for f in SILVER_SOURCE_FIELDS if f not in ("id", "_loaded_at", "_source_file"))
FIELD_SEPARATOR = "\u001f"
NULL_MARK = "\u0001"


@per_jvm
def record_digest() -> Column:
    """MD5 of a record's Silver fields, each NULL written as U+0001, joined by U+001F."""
    fields = F.transform(F.array(*TIEBREAK_FIELDS), lambda field: F.coalesce(field, F.lit(NULL_MARK)))
    return F.md5(F.array_join(fields, FIELD_SEPARATOR))


def latest_order_struct() -> Column:
    """The latest-record order as one struct; the greatest struct is the latest record."""
    return F.struct(F.col("_loaded_at"), F.col("_source_file"), record_digest().alias("_digest"))


def latest_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """Keep one row per key: the greatest `order` values (descending, NULLs last).

    row_number() = 1 plans as a window group limit, applied before and after the shuffle.
    """
    columns = df.columns
    w = Window.partitionBy(key).orderBy(*[c.desc_nulls_last() for c in order])
    ranked = df.select("*", F.row_number().over(w).alias("_rank"))
    return ranked.where(F.col("_rank") == 1).select(*columns)


def dedupe_latest(df: DataFrame, key: str | list[str] = "id") -> DataFrame:
    """The most recently loaded record of each loan (ties: greatest source file, then digest)."""
    return latest_per_key(df, key, [F.col("_loaded_at"), F.col("_source_file"), record_digest()])


def standardized_columns(scale: int = 2) -> dict[str, Column]:
    """Typed numbers and months, cleaned text and business defaults, over Bronze field names.

    Returns expressions rather than a DataFrame so the whole Silver projection is analysed once;
    `dti_raw` keeps the DTI before the fill for the DTI rule.
    """
    money = {c: to_decimal(c, scale) for c in (
        "loan_amnt", "funded_amnt", "funded_amnt_inv", "installment", "annual_inc", "revol_bal",
        "out_prncp", "total_pymnt", "recoveries", "avg_cur_bal", "bc_open_to_buy",
        "tot_hi_cred_lim", "total_bc_limit")}
    counts = {c: to_int(c) for c in (
        "delinq_2yrs", "fico_range_low", "fico_range_high", "inq_last_6mths", "open_acc",
        "pub_rec", "total_acc", "inq_fi", "chargeoff_within_12_mths")}
    zero = F.lit(0).cast(f"decimal(18,{scale})")
    dti_raw = to_decimal("dti", scale)
    return {
        **money,
        **counts,
        "id": F.col("id"),
        "member_id": F.col("member_id"),
        "loan_status": F.col("loan_status"),
        "term_months": to_int("term", strip=" months"),
        "int_rate": to_decimal("int_rate", scale, strip="%"),
        "revol_util": to_decimal("revol_util", scale, strip="%"),
        "all_util": to_decimal("all_util", scale, strip="%"),
        "dti_raw": dti_raw,
        "dti": F.coalesce(dti_raw, zero),
        "issue_date": to_month("issue_d"),
        "earliest_cr_line_date": to_month("earliest_cr_line"),
        "grade": upper_trim("grade"),
        "sub_grade": upper_trim("sub_grade"),
        "emp_title": blank_to_null("emp_title"),
        "title": blank_to_null("title"),
        "emp_length": F.coalesce(F.col("emp_length"), F.lit("Unknown")),
        "home_ownership": title_case("home_ownership"),
        "verification_status": title_case("verification_status"),
        "purpose": title_case("purpose"),
        "addr_state": upper_trim("addr_state"),
        "application_type": title_case("application_type"),
        "hardship_flag": upper_trim("hardship_flag"),
        "debt_settlement_flag": upper_trim("debt_settlement_flag"),
        "zip_code": upper_trim("zip_code"),
        "mort_acc": F.coalesce(to_int("mort_acc"), F.lit(0)),
        "pub_rec_bankruptcies": F.coalesce(to_int("pub_rec_bankruptcies"), F.lit(0)),
        "tot_coll_amt": F.coalesce(to_decimal("tot_coll_amt", scale), zero),
        "delinq_amnt": F.coalesce(to_decimal("delinq_amnt", scale), zero),
        "_source_file": F.col("_source_file"),
        "_loaded_at": F.col("_loaded_at"),
    }


def enriched_columns(c: dict[str, Column], as_of: dt.date = rules.DEFAULT_AS_OF) -> dict[str, Column]:
    """Derived measures, bands and dimension keys over standardized expressions `c`."""
    fico_avg = bands.fico_average(c["fico_range_low"], c["fico_range_high"])
    risk = bands.risk_segment(fico_avg)
    income = bands.income_band(c["annual_inc"])
    employment = bands.employment_bucket(c["emp_length"])
    rate_band = bands.rate_band(c["int_rate"])
    return {
        "fico_avg": fico_avg,
        "credit_history_years": F.year(c["issue_date"]) - F.year(c["earliest_cr_line_date"]),
        "vintage_year": F.year(c["issue_date"]),
        "vintage_quarter": F.trunc(c["issue_date"], "quarter"),
        "loan_age_months": months_between_calendar(F.lit(as_of), c["issue_date"]),
        "is_default": bands.default_flag(c["loan_status"]),
        "income_band": income,
        "emp_length_bucket": employment,
        "us_region": bands.us_region(c["addr_state"]),
        "purpose_category": bands.purpose_category(c["purpose"]),
        "int_rate_band": rate_band,
        "revol_util_band": bands.utilization_band(c["revol_util"]),
        "risk_segment": risk,
        "borrower_key": bands.key_of(c["home_ownership"], c["verification_status"], employment,
                                     income),
        "credit_profile_key": bands.key_of(c["grade"], risk, sep="||"),
        "loan_terms_key": bands.key_of(c["term_months"], rate_band, c["application_type"]),
    }


def quality_flags(c: dict[str, Column], as_of: dt.date = rules.DEFAULT_AS_OF) -> dict[str, Column]:
    """The fourteen rule predicates over standardized expressions `c`; unknown counts as a failure."""
    inv_tol = F.lit(rules.INVESTOR_TOLERANCE).cast("decimal(3,2)")
    out_tol = F.lit(rules.OUTSTANDING_TOLERANCE).cast("decimal(3,2)")
    preds = {
        "is_valid_state": c["addr_state"].isin(*rules.VALID_STATES),
        "is_valid_loan_status": c["loan_status"].isin(*rules.VALID_STATUSES),
        "is_valid_grade": c["grade"].isin(*rules.VALID_GRADES),
        "is_valid_fico": (c["fico_range_low"].between(rules.FICO_MIN, rules.FICO_MAX)
                          & c["fico_range_high"].between(rules.FICO_MIN, rules.FICO_MAX)
                          & (c["fico_range_high"] >= c["fico_range_low"])),
        "is_valid_financials": ((c["loan_amnt"] > 0) & (c["funded_amnt"] > 0)
                                & (c["funded_amnt"] <= c["loan_amnt"])
                                & (c["funded_amnt_inv"] <= c["funded_amnt"] * inv_tol)),
        "is_valid_loan_amnt": c["loan_amnt"].between(rules.LOAN_AMOUNT_MIN, rules.LOAN_AMOUNT_MAX),
        "is_valid_dti": c["dti_raw"].isNull()
        | ((c["dti_raw"] >= 0) & (c["dti_raw"] < rules.DTI_LIMIT)),
        "is_valid_int_rate": c["int_rate"].between(rules.INT_RATE_MIN, rules.INT_RATE_MAX),
        "is_valid_revol_util": c["revol_util"].isNull()
        | c["revol_util"].between(rules.REVOL_UTIL_MIN, rules.REVOL_UTIL_MAX),
        "is_valid_payment": ((c["total_pymnt"] >= 0) & (c["out_prncp"] >= 0)
                             & (c["out_prncp"] <= c["funded_amnt"] * out_tol)),
        "is_valid_credit_history": c["earliest_cr_line_date"].isNotNull()
        & (c["earliest_cr_line_date"] <= c["issue_date"]),
        "is_valid_revolving": c["revol_bal"] >= 0,
        "is_valid_credit_accounts": ((c["open_acc"] >= 0) & (c["pub_rec"] >= 0)
                                     & (c["total_acc"].isNull() | (c["open_acc"] <= c["total_acc"]))),
        "is_valid_loan_date": c["issue_date"].isNotNull() & (c["issue_date"] <= F.lit(as_of)),
    }
    return {name: F.coalesce(pred, F.lit(False)) for name, pred in preds.items()}


def verdict_columns(flags: dict[str, Column]) -> dict[str, Column]:
    """The overall verdict and the failed reason codes in rule order, joined by ', '."""
    return {
        "is_dq_passed": reduce(and_, [flags[f] for f in FLAG_COLUMNS]),
        "dq_fail_reasons": F.concat_ws(", ", *[F.when(~flags[flag], F.lit(code)) for flag, code in rules.QUALITY_RULES]),
    }


@per_jvm
def _silver_expressions(as_of: dt.date, scale: int, parsed: bool = False) -> dict[str, Column]:
    std = standardized_columns(scale)
    if parsed:
        std = {name: c if name in UNJUDGED_TEXT else F.col(name) for name, c in std.items()}
        std["dti"] = F.coalesce(F.col("dti_raw"), F.lit(0).cast(f"decimal(18,{scale})"))
    enr = enriched_columns(std, as_of)
    flags = quality_flags(std, as_of)
    return {**std, **enr, **flags, **verdict_columns(flags),
            "loan_id": std["id"], "outstanding_principal": std["out_prncp"]}


def silver_columns(as_of: dt.date = rules.DEFAULT_AS_OF, processed_at: dt.datetime | None = None,
                   scale: int = 2, parsed: bool = False) -> dict[str, Column]:
    """All 84 Silver expressions in Silver order, over Bronze fields or, if `parsed`, over `latest_parsed`."""
    every = {**_silver_expressions(as_of, scale, parsed),
             "_silver_processed_at": timestamp_literal(processed_at)}
    return {name: every[name] for name in SILVER_COLUMNS}


def latest_parsed(raw: DataFrame, key: str | list[str] = "id", scale: int = 2) -> DataFrame:
    """The `standardized_columns` of the records that `dedupe_latest` keeps, without `dti` and with `UNJUDGED_TEXT` as delivered."""
    columns = {n: F.col(n) if n in UNJUDGED_TEXT else c for n, c in standardized_columns(scale).items() if n != "dti"}
    parsed = select_loan_columns(raw).select(*[c.alias(n) for n, c in columns.items()], record_digest().alias("_digest"))
    return latest_per_key(parsed, key, [F.col("_loaded_at"), F.col("_source_file"), F.col("_digest")])


def clean_loans(raw: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF,
                processed_at: dt.datetime | None = None, scale: int = 2) -> DataFrame:
    """int_loans_cleaned: one row per loan id, the 84 Silver columns in order."""
    columns = silver_columns(as_of, processed_at, scale, parsed=True)
    return latest_parsed(raw, scale=scale).select(*[c.alias(n) for n, c in columns.items()])


def clean_deliveries(raw: DataFrame, as_of: dt.date = rules.DEFAULT_AS_OF) -> DataFrame:
    """As `clean_loans`, but one row per loan and load: its latest record of that load."""
    latest = latest_parsed(raw, ["id", "_loaded_at"])
    return latest.select(*[c.alias(n) for n, c in silver_columns(as_of, parsed=True).items()])


def as_of_day(silver: DataFrame, as_of: dt.date) -> DataFrame:
    """Silver rows with everything that depends on the day of the build (age, date rule, verdict) as of `as_of`."""
    issued = F.col("issue_date")
    flags = {f: F.col(f) for f in FLAG_COLUMNS}
    flags["is_valid_loan_date"] = F.coalesce(issued <= F.lit(as_of), F.lit(False))
    return silver.withColumns({"loan_age_months": months_between_calendar(F.lit(as_of), issued),
                               "is_valid_loan_date": flags["is_valid_loan_date"], **verdict_columns(flags)})


def passes_but_date() -> Column:
    """Whether a Silver row passes all rules on the day of its issue or later."""
    return reduce(and_, [F.col(f) for f in FLAG_COLUMNS if f != "is_valid_loan_date"]) & F.col("issue_date").isNotNull()


def accepted_on_some_day(silver: DataFrame) -> DataFrame:
    """Loans that pass every rule, now or once their issue date has come."""
    return silver.where(passes_but_date())


@per_jvm
def silver_schema() -> StructType:
    """The columns of int_loans_cleaned."""
    raw = ", ".join(f"{f} {'timestamp_ntz' if f == '_loaded_at' else 'string'}" for f in SILVER_SOURCE_FIELDS)
    return StructType([StructField(f.name, f.dataType) for f in clean_loans(SparkSession.active().createDataFrame([], raw)).schema])


def quality_verdicts(silver: DataFrame) -> DataFrame:
    """Verdict and ordered failure reasons per loan."""
    return silver.select("loan_id", "is_dq_passed", "dq_fail_reasons")


def accepted_loans(silver: DataFrame) -> DataFrame:
    """stg_loans: loans that pass every rule."""
    return silver.where(F.col("is_dq_passed"))


def rejected_loans(silver: DataFrame) -> DataFrame:
    """stg_loans_rejected: loans that fail at least one rule, with their reasons."""
    return silver.where(~F.col("is_dq_passed"))
