"""Independent DuckDB statements of what the jobs return, used to test the Spark jobs.

The statements read the same Parquet tables, registered as views under their table names. They
restate the rules from the business definitions rather than from the Spark code: integer
arithmetic for half-up rounding (DuckDB's decimal division returns doubles), an explicit
'Mon-YYYY' pattern for month parsing, and word-wise capitalisation for title case.
"""

from __future__ import annotations

# ---------------------------------------------------------------------------------------------
# Building blocks
# ---------------------------------------------------------------------------------------------

_FIELDS_AFTER_KEY = (
    "member_id", "loan_amnt", "funded_amnt", "funded_amnt_inv", "term", "int_rate",
    "installment", "grade", "sub_grade", "emp_title", "emp_length", "home_ownership", "annual_inc",
    "verification_status", "issue_d", "loan_status", "purpose", "title", "zip_code", "addr_state",
    "dti", "delinq_2yrs", "fico_range_low", "fico_range_high", "inq_last_6mths", "open_acc",
    "pub_rec", "revol_bal", "revol_util", "total_acc", "out_prncp", "total_pymnt", "recoveries",
    "application_type", "tot_coll_amt", "all_util", "inq_fi", "avg_cur_bal", "bc_open_to_buy",
    "chargeoff_within_12_mths", "delinq_amnt", "mort_acc", "pub_rec_bankruptcies",
    "tot_hi_cred_lim", "total_bc_limit", "hardship_flag", "debt_settlement_flag",
    "earliest_cr_line",
)


def _dec(col: str, strip: str | None = None) -> str:
    c = f"replace({col}, '{strip}', '')" if strip else col
    return f"try_cast({c} AS DECIMAL(18,2))"


def _int(col: str, strip: str | None = None) -> str:
    return f"try_cast(trunc({_dec(col, strip)}) AS INTEGER)"


def _month(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[A-Za-z]{{3}}-[0-9]{{4}}') "
            f"THEN CAST(try_strptime({col}, '%b-%Y') AS DATE) END")


def _title(col: str) -> str:
    return (f"CASE WHEN {col} IS NOT NULL THEN array_to_string(list_transform("
            f"string_split(trim({col}), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') END")


def _rate(defaults: str, loans: str) -> str:
    """round(100 × defaults / loans, 2) half up, as a double."""
    return (f"CAST(((20000 * CAST({defaults} AS HUGEINT) + {loans}) // (2 * {loans})) AS DOUBLE) / 100")


def _mean(total: str, n: str, places: int, total_scale: int = 0) -> str:
    """Half-up mean of non-negative values whose sum is `total` × 10^-total_scale."""
    shift = places - total_scale
    num = f"CAST({total} AS HUGEINT)" + (f" * {10 ** shift}" if shift > 0 else "")
    den = f"{n}" + (f" * {10 ** -shift}" if shift < 0 else "")
    return (f"CASE WHEN {n} > 0 THEN CAST(((2 * {num} + {den}) // (2 * {den})) AS DOUBLE) "
            f"/ {10 ** places} END")


def _millions(cents: str, places: int) -> str:
    """round(sum / 1e6, places), half away from zero, from a sum in cents."""
    unit = 10 ** (8 - places)
    return (f"CAST(sign({cents}) * ((2 * abs(CAST({cents} AS HUGEINT)) + {unit}) // (2 * {unit})) "
            f"AS DOUBLE) / {10 ** places}")


_DIGEST = ("md5(concat_ws(chr(31), "
           + ", ".join(f"coalesce({c}, chr(1))" for c in _FIELDS_AFTER_KEY) + "))")
_ORDER = f"_loaded_at DESC NULLS LAST, _source_file DESC NULLS LAST, {_DIGEST} DESC"

_STATES = ("'AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY',"
           "'LA','ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND',"
           "'OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV','WI','WY','DC'")
_STATUSES = ("'Fully Paid','Current','Charged Off','Late (31-120 days)','In Grace Period',"
             "'Late (16-30 days)','Does not meet the credit policy. Status:Fully Paid',"
             "'Does not meet the credit policy. Status:Charged Off','Default'")
_DEFAULTS = "'Charged Off','Default','Does not meet the credit policy. Status:Charged Off'"

# Cleaned loans: the latest record per id, typed, banded and judged by the fourteen rules.
CLEANED_LOANS_SQL = f"""
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_ORDER}) AS rn
        FROM loans_raw WHERE id IS NOT NULL) WHERE rn = 1
),
typed AS (
    SELECT id AS loan_id, member_id, loan_status, _source_file, _loaded_at,
        {_dec('loan_amnt')} AS loan_amnt, {_dec('funded_amnt')} AS funded_amnt,
        {_dec('funded_amnt_inv')} AS funded_amnt_inv, {_int('term', ' months')} AS term_months,
        {_dec('int_rate', '%')} AS int_rate, {_dec('annual_inc')} AS annual_inc,
        {_dec('dti')} AS dti_raw, {_int('fico_range_low')} AS fico_range_low,
        {_int('fico_range_high')} AS fico_range_high, {_int('open_acc')} AS open_acc,
        {_int('pub_rec')} AS pub_rec, {_dec('revol_bal')} AS revol_bal,
        {_dec('revol_util', '%')} AS revol_util, {_int('total_acc')} AS total_acc,
        {_dec('out_prncp')} AS outstanding_principal, {_dec('total_pymnt')} AS total_pymnt,
        {_dec('recoveries')} AS recoveries,
        {_month('issue_d')} AS issue_date, {_month('earliest_cr_line')} AS earliest_cr_line_date,
        upper(trim(grade)) AS grade, upper(trim(sub_grade)) AS sub_grade,
        upper(trim(addr_state)) AS addr_state, {_title('purpose')} AS purpose,
        {_title('home_ownership')} AS home_ownership,
        {_title('verification_status')} AS verification_status,
        {_title('application_type')} AS application_type,
        coalesce(emp_length, 'Unknown') AS emp_length
    FROM latest
),
banded AS (
    SELECT *,
        coalesce(dti_raw, 0) AS dti,
        CAST(round((fico_range_low + fico_range_high) / 2.0) AS INTEGER) AS fico_avg,
        CASE WHEN loan_status IN ({_DEFAULTS}) THEN 1 ELSE 0 END AS is_default,
        CASE WHEN int_rate < 10 THEN 'Low (<10%)' WHEN int_rate < 20 THEN 'Medium (10-20%)'
             ELSE 'High (20%+)' END AS int_rate_band,
        CASE WHEN revol_util < 30 THEN 'Low (<30%)' WHEN revol_util < 70 THEN 'Moderate (30-70%)'
             ELSE 'High (70%+)' END AS revol_util_band,
        CASE WHEN annual_inc < 25000 THEN '<25K' WHEN annual_inc < 50000 THEN '25K-50K'
             WHEN annual_inc < 75000 THEN '50K-75K' WHEN annual_inc < 100000 THEN '75K-100K'
             WHEN annual_inc < 150000 THEN '100K-150K' ELSE '150K+' END AS income_band,
        CASE WHEN emp_length LIKE '<%' OR emp_length = '0 years' THEN '<1 year'
             WHEN emp_length IN ('1 years','2 years','3 years') THEN '1-3 years'
             WHEN emp_length IN ('4 years','5 years','6 years') THEN '4-6 years'
             WHEN emp_length IN ('7 years','8 years','9 years') THEN '7-9 years'
             WHEN emp_length = '10+ years' THEN '10+ years' ELSE 'Unknown' END AS emp_length_bucket,
        CASE WHEN addr_state IN ('CT','ME','MA','NH','RI','VT','NJ','NY','PA') THEN 'Northeast'
             WHEN addr_state IN ('IL','IN','MI','OH','WI','IA','KS','MN','MO','NE','ND','SD') THEN 'Midwest'
             WHEN addr_state IN ('DE','FL','GA','MD','NC','SC','VA','DC','WV','AL','KY','MS','TN',
                                 'AR','LA','OK','TX') THEN 'South'
             WHEN addr_state IN ('AZ','CO','ID','MT','NV','NM','UT','WY','AK','CA','HI','OR','WA')
                  THEN 'West'
             ELSE 'Other' END AS us_region,
        CASE WHEN purpose IN ('Debt_consolidation','Credit_card') THEN 'Debt Related'
             WHEN purpose IN ('Home_improvement','Major_purchase','Car','House') THEN 'Major Purchase'
             WHEN purpose = 'Small_business' THEN 'Business'
             WHEN purpose IN ('Medical','Moving','Vacation','Wedding') THEN 'Personal'
             ELSE 'Other' END AS purpose_category,
        year(issue_date) AS vintage_year,
        CAST(date_trunc('quarter', issue_date) AS DATE) AS vintage_quarter,
        year(issue_date) - year(earliest_cr_line_date) AS credit_history_years,
        12 * (2021 - year(issue_date)) + (6 - month(issue_date)) AS loan_age_months
    FROM typed
),
flagged AS (
    SELECT *,
        CASE WHEN fico_avg >= 720 THEN 'Prime' WHEN fico_avg >= 660 THEN 'Near-Prime'
             WHEN fico_avg >= 600 THEN 'Subprime' ELSE 'Deep-Subprime' END AS risk_segment,
        coalesce(addr_state IN ({_STATES}), false) AS v1,
        coalesce(loan_status IN ({_STATUSES}), false) AS v2,
        coalesce(grade IN ('A','B','C','D','E','F','G'), false) AS v3,
        coalesce(fico_range_low BETWEEN 300 AND 850 AND fico_range_high BETWEEN 300 AND 850
                 AND fico_range_high >= fico_range_low, false) AS v4,
        coalesce(loan_amnt > 0 AND funded_amnt > 0 AND funded_amnt <= loan_amnt
                 AND funded_amnt_inv <= funded_amnt * 1.01, false) AS v5,
        coalesce(loan_amnt BETWEEN 500 AND 50000, false) AS v6,
        coalesce(dti_raw IS NULL OR (dti_raw >= 0 AND dti_raw < 200), false) AS v7,
        coalesce(int_rate BETWEEN 0 AND 40, false) AS v8,
        coalesce(revol_util IS NULL OR revol_util BETWEEN 0 AND 150, false) AS v9,
        coalesce(total_pymnt >= 0 AND outstanding_principal >= 0
                 AND outstanding_principal <= funded_amnt * 1.01, false) AS v10,
        coalesce(earliest_cr_line_date IS NOT NULL AND earliest_cr_line_date <= issue_date, false) AS v11,
        coalesce(revol_bal >= 0, false) AS v12,
        coalesce(open_acc >= 0 AND pub_rec >= 0 AND (total_acc IS NULL OR open_acc <= total_acc),
                 false) AS v13,
        coalesce(issue_date IS NOT NULL AND issue_date <= DATE '2021-06-15', false) AS v14
    FROM banded
),
cleaned AS (
    SELECT *,
        v1 AND v2 AND v3 AND v4 AND v5 AND v6 AND v7 AND v8 AND v9 AND v10 AND v11 AND v12
            AND v13 AND v14 AS is_dq_passed,
        concat_ws(', ',
            CASE WHEN NOT v1 THEN 'invalid_state' END, CASE WHEN NOT v2 THEN 'invalid_loan_status' END,
            CASE WHEN NOT v3 THEN 'invalid_grade' END, CASE WHEN NOT v4 THEN 'invalid_fico' END,
            CASE WHEN NOT v5 THEN 'invalid_financials' END,
            CASE WHEN NOT v6 THEN 'invalid_loan_amount' END, CASE WHEN NOT v7 THEN 'invalid_dti' END,
            CASE WHEN NOT v8 THEN 'invalid_int_rate' END, CASE WHEN NOT v9 THEN 'invalid_revol_util' END,
            CASE WHEN NOT v10 THEN 'invalid_payment' END,
            CASE WHEN NOT v11 THEN 'invalid_credit_history' END,
            CASE WHEN NOT v12 THEN 'invalid_revolving_balance' END,
            CASE WHEN NOT v13 THEN 'invalid_credit_accounts' END,
            CASE WHEN NOT v14 THEN 'invalid_loan_date' END) AS dq_fail_reasons,
        grade || '||' || risk_segment AS credit_profile_key,
        CAST(term_months AS VARCHAR) || '|' || int_rate_band || '|' || application_type AS loan_terms_key
    FROM flagged
),
accepted AS (SELECT * FROM cleaned WHERE is_dq_passed),
star AS (
    SELECT *,
        CASE WHEN is_default = 1 THEN loan_amnt - total_pymnt - recoveries ELSE 0 END AS net_loss_amount,
        year(issue_date) AS calendar_year
    FROM accepted
    WHERE credit_profile_key IS NOT NULL AND issue_date IS NOT NULL AND vintage_quarter IS NOT NULL
      AND addr_state IS NOT NULL AND purpose IS NOT NULL AND loan_status IS NOT NULL
      AND loan_terms_key IS NOT NULL
)
"""


def _with(body: str) -> str:
    return "WITH " + CLEANED_LOANS_SQL.strip() + "\n" + body


def _grouped(key_cols: str, select: str, where: str = "", having: str = "") -> str:
    return _with(f"""
SELECT {key_cols}, {select}
FROM star {where}
GROUP BY {key_cols} {having}""")


_LOANS = "CAST(count(*) AS BIGINT) AS loans"
_DEFAULT_RATE = _rate("sum(is_default)", "count(*)") + " AS default_rate"
_AVG_FICO = _mean("sum(fico_avg)", "count(fico_avg)", 0) + " AS avg_fico"
_AVG_RATE = _mean("sum(int_rate * 100)", "count(int_rate)", 2, 2) + " AS avg_rate"

# ---------------------------------------------------------------------------------------------
# Statements, named for what they compute
# ---------------------------------------------------------------------------------------------

QUALITY_VERDICTS_SQL = _with("SELECT loan_id, is_dq_passed, dq_fail_reasons FROM cleaned")

QUARANTINE_REJECTED_LOANS_SQL = _with(
    "SELECT loan_id, _source_file, CAST(_loaded_at AS TIMESTAMP) AS _loaded_at, dq_fail_reasons "
    "FROM cleaned WHERE NOT is_dq_passed")

LOAN_RISK_BANDS_SQL = _with(
    "SELECT loan_id, fico_avg, risk_segment, is_default, int_rate_band, revol_util_band, income_band "
    "FROM cleaned")

LOAN_PROFILE_BANDS_SQL = _with(
    "SELECT loan_id, emp_length_bucket, us_region, purpose_category FROM cleaned")

LOAN_DATES_SQL = _with(
    "SELECT loan_id, issue_date, earliest_cr_line_date, vintage_year, vintage_quarter, "
    "credit_history_years, loan_age_months FROM cleaned")

RISK_SEGMENT_ENTRY_SQL = _with(
    f"SELECT risk_segment, {_LOANS}, {_DEFAULT_RATE} FROM accepted GROUP BY risk_segment")

STAR_JOIN_SQL = _with("""
SELECT loan_id, issue_date, vintage_year, grade, risk_segment, us_region, addr_state AS state_code,
    purpose AS purpose_name, loan_status AS status_name, term_months, int_rate_band, is_default,
    fico_avg, int_rate, dti, annual_inc, loan_amnt, funded_amnt, outstanding_principal, total_pymnt,
    CAST(net_loss_amount AS DECIMAL(18,2)) AS net_loss_amount, home_ownership
FROM star""")

SEGMENT_DEFAULT_RATES_SQL = _grouped("risk_segment", f"{_LOANS}, {_DEFAULT_RATE}")

RISK_SEGMENT_PROFILE_SQL = _grouped(
    "risk_segment", f"{_LOANS}, {_DEFAULT_RATE}, {_AVG_FICO}, {_AVG_RATE}, "
    + _millions("sum(net_loss_amount * 100)", 2) + " AS loss_m")

VOLUME_BY_YEAR_SQL = _grouped(
    "calendar_year", f"{_LOANS}, CAST(sum(funded_amnt) AS DECIMAL(38,2)) AS funded, {_DEFAULT_RATE}")

VOLUME_BY_QUARTER_SQL = _with(f"""
SELECT year_quarter_label, {_LOANS}, CAST(sum(funded_amnt) AS DECIMAL(38,2)) AS funded, {_DEFAULT_RATE}
FROM (SELECT *, CAST(year(issue_date) AS VARCHAR) || '-Q' || CAST(quarter(issue_date) AS VARCHAR)
             AS year_quarter_label FROM star WHERE year(issue_date) = 2016)
GROUP BY year_quarter_label""")

VINTAGE_CURVE_SQL = _grouped(
    "vintage_year", f"{_LOANS}, {_DEFAULT_RATE}, {_AVG_RATE}, "
    + _millions("sum(funded_amnt * 100)", 1) + " AS funded_m")

FICO_HISTOGRAM_SQL = _with(f"""
SELECT fico_bucket, {_LOANS}, {_DEFAULT_RATE}
FROM (SELECT *, CAST(floor(fico_avg / 20) * 20 AS INTEGER) AS fico_bucket FROM star
      WHERE fico_avg IS NOT NULL)
GROUP BY fico_bucket""")

GEOGRAPHIC_RISK_SQL = _with(f"""
SELECT us_region, addr_state AS state_code, {_LOANS},
    {_millions("sum(funded_amnt * 100)", 1)} AS funded_m, {_DEFAULT_RATE}, {_AVG_FICO}, {_AVG_RATE},
    {_millions("sum(net_loss_amount * 100)", 2)} AS loss_m
FROM star GROUP BY us_region, addr_state HAVING count(*) >= 100""")

STATUS_SUMMARY_SQL = _with(f"""
SELECT loan_status AS status_name,
    CASE WHEN loan_status = 'Fully Paid' THEN 'Performing - Closed'
         WHEN loan_status = 'Current' THEN 'Performing - Active'
         WHEN loan_status = 'In Grace Period' THEN 'Early Delinquency'
         WHEN loan_status = 'Late (16-30 days)' THEN 'Delinquent - 30 DPD'
         WHEN loan_status = 'Late (31-120 days)' THEN 'Delinquent - 60+ DPD'
         WHEN loan_status IN ({_DEFAULTS}) THEN 'Loss'
         WHEN loan_status = 'Does not meet the credit policy. Status:Fully Paid' THEN 'Performing - Legacy'
    END AS performance_category,
    {_LOANS}, {_millions("sum(funded_amnt * 100)", 1)} AS funded_m, {_AVG_RATE}, {_AVG_FICO},
    {_millions("sum(outstanding_principal * 100)", 1)} AS outstanding_m,
    {_millions("sum(net_loss_amount * 100)", 1)} AS loss_m
FROM star GROUP BY 1, 2""")

DATE_BOUNDS_SQL = _with("""
SELECT min(issue_date) AS min_date, max(issue_date) AS max_date,
    greatest(max(issue_date), DATE '2021-06-15') AS default_end
FROM accepted""")

DIM_CREDIT_PROFILE_SQL = _with("""
SELECT credit_profile_key, min(grade) AS grade, min(sub_grade) AS sub_grade,
    min(risk_segment) AS risk_segment,
    CAST(instr('ABCDEFG', min(grade)) AS INTEGER) AS grade_rank,
    CASE WHEN min(grade) IN ('A','B') THEN 'Investment Grade'
         WHEN min(grade) IN ('C','D') THEN 'Near-Investment Grade' ELSE 'Speculative Grade' END AS credit_tier,
    CASE min(risk_segment) WHEN 'Prime' THEN 'Low Risk - Low Return'
         WHEN 'Near-Prime' THEN 'Moderate Risk - Moderate Return'
         WHEN 'Subprime' THEN 'High Risk - High Return'
         ELSE 'Very High Risk - Very High Return' END AS risk_return_profile,
    CASE WHEN min(grade) IN ('A','B') THEN 'Competitive Pricing'
         WHEN min(grade) IN ('C','D') THEN 'Risk-Adjusted Pricing' ELSE 'Premium Pricing' END AS pricing_strategy,
    CASE WHEN min(grade) IN ('A','B') THEN 'Core Holdings (60-70%)'
         WHEN min(grade) IN ('C','D') THEN 'Balanced Allocation (20-30%)'
         ELSE 'Opportunistic (<10%)' END AS allocation_guidance
FROM accepted WHERE credit_profile_key IS NOT NULL GROUP BY credit_profile_key""")

DIM_VINTAGE_SQL = _with("""
SELECT vintage_date_key, vintage_year, 'Q' || CAST(quarter(vintage_date_key) AS VARCHAR) AS vintage_quarter_label,
    CAST(vintage_year AS VARCHAR) || '-Q' || CAST(quarter(vintage_date_key) AS VARCHAR) AS vintage_cohort_label,
    CASE WHEN vintage_year BETWEEN 2007 AND 2009 THEN 'Financial Crisis'
         WHEN vintage_year BETWEEN 2010 AND 2012 THEN 'Recovery'
         WHEN vintage_year BETWEEN 2013 AND 2015 THEN 'Growth'
         WHEN vintage_year BETWEEN 2016 AND 2018 THEN 'Mature'
         WHEN vintage_year >= 2019 THEN 'Late Cycle' ELSE 'Pre-Crisis' END AS vintage_era,
    CASE WHEN mob > 60 THEN 'Fully Seasoned' WHEN mob > 36 THEN 'Well Seasoned'
         WHEN mob > 12 THEN 'Partially Seasoned' ELSE 'Fresh' END AS seasoning_bucket,
    mob AS months_on_book,
    CASE WHEN vintage_year IN (2008, 2009, 2020) THEN 'Recession'
         WHEN vintage_year IN (2010, 2011, 2021) THEN 'Early Recovery'
         ELSE 'Expansion' END AS economic_phase_at_origination,
    CASE WHEN mob > 60 THEN 'All Loans Matured' WHEN mob > 36 THEN 'Short-Term Matured'
         ELSE 'Still Maturing' END AS maturity_status
FROM (SELECT DISTINCT vintage_quarter AS vintage_date_key, vintage_year,
          CAST(12 * (2021 - year(vintage_quarter)) + (6 - month(vintage_quarter)) AS INTEGER) AS mob
      FROM accepted WHERE vintage_quarter IS NOT NULL)""")

CUMULATIVE_DEFAULTS_BY_VINTAGE_SQL = _with(f"""
SELECT vintage_date_key, loans, defaults, cum_loans, cum_defaults,
    {_rate("cum_defaults", "cum_loans")} AS cum_default_rate
FROM (SELECT vintage_date_key, loans, defaults,
          CAST(sum(loans) OVER (ORDER BY vintage_date_key) AS BIGINT) AS cum_loans,
          CAST(sum(defaults) OVER (ORDER BY vintage_date_key) AS BIGINT) AS cum_defaults
      FROM (SELECT vintage_quarter AS vintage_date_key, CAST(count(*) AS BIGINT) AS loans,
                   CAST(sum(is_default) AS BIGINT) AS defaults FROM star GROUP BY 1))""")

DEFAULT_RATE_ROLLUP_SQL = _with(f"""
SELECT grade, us_region, {_LOANS}, CAST(sum(is_default) AS BIGINT) AS defaults, {_DEFAULT_RATE}
FROM star GROUP BY ROLLUP (grade, us_region)""")

MEMBER_EXPOSURE_SQL = _with("""
SELECT member_id, CAST(count(*) AS BIGINT) AS loans, CAST(sum(funded_amnt) AS DECIMAL(38,2)) AS funded,
    CAST(sum(outstanding_principal) AS DECIMAL(38,2)) AS outstanding, bool_or(is_default = 1) AS any_default
FROM accepted WHERE member_id IS NOT NULL GROUP BY member_id HAVING count(*) >= 2""")

QUARANTINE_RATE_BY_FILE_SQL = _with("""
SELECT _source_file, CAST(count(*) AS BIGINT) AS loans,
    CAST(count(*) FILTER (WHERE NOT is_dq_passed) AS BIGINT) AS rejected,
    count(*) FILTER (WHERE NOT is_dq_passed) / count(*) AS reject_rate
FROM cleaned GROUP BY _source_file""")

RECONCILIATION_CHECK_SQL = _with("""
SELECT * FROM (SELECT CAST(count(*) AS BIGINT) AS cleaned,
    CAST(count(*) FILTER (WHERE is_dq_passed) AS BIGINT) AS accepted,
    CAST(count(*) FILTER (WHERE NOT is_dq_passed) AS BIGINT) AS rejected FROM cleaned)
WHERE cleaned <> accepted + rejected""")

FICO_RANGE_CHECK_SQL = _with("""
SELECT loan_id FROM accepted
WHERE NOT (fico_range_low BETWEEN 300 AND 850) OR NOT (fico_range_high BETWEEN 300 AND 850)
   OR fico_range_high < fico_range_low""")

BRONZE_ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(NULL AS BOOLEAN) AS matches FROM loans_raw"

ROWS_PER_FILE_SQL = "SELECT _source_file, CAST(count(*) AS BIGINT) AS rows FROM loans_raw GROUP BY 1"

LOAD_DELTA_SQL = """
SELECT rows_before, rows_after, rows_after - rows_before AS added FROM (
    SELECT CAST(count(*) FILTER (WHERE _loaded_at < m) AS BIGINT) AS rows_before,
           CAST(count(*) FILTER (WHERE _loaded_at <= m) AS BIGINT) AS rows_after
    FROM loans_raw, (SELECT max(_loaded_at) AS m FROM loans_raw))"""

REDELIVERED_LOANS_SQL = """
SELECT id AS loan_id, CAST(count(*) AS BIGINT) AS deliveries,
    CAST(count(DISTINCT _source_file) AS BIGINT) AS files,
    min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at,
    count(DISTINCT loan_status) > 1 AS status_changed
FROM loans_raw WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2"""

NEW_LANDING_FILES_SQL = """
SELECT path, size_bytes, modified_at FROM landing_files
WHERE path NOT IN (SELECT DISTINCT _source_file FROM loans_raw)"""

LANDING_FORMAT_GATE_SQL = """
SELECT path FROM landing_files
WHERE path NOT IN (SELECT DISTINCT _source_file FROM loans_raw) AND NOT lower(path) LIKE '%.csv'"""

LOAD_HISTORY_SQL = """
SELECT audit_id, source_file, rows_loaded, rows_rejected, status, started_at, completed_at
FROM load_audit_log, (SELECT max(started_at) AS m FROM load_audit_log WHERE layer = 'BRONZE')
WHERE layer = 'BRONZE' AND started_at > m - INTERVAL 1 HOUR AND started_at <= m"""

LEDGER_VS_BRONZE_SQL = """
WITH logged AS (
    SELECT source_file, arg_max(rows_loaded, (started_at, audit_id)) AS logged_rows
    FROM load_audit_log WHERE layer = 'BRONZE' GROUP BY source_file),
present AS (SELECT _source_file AS source_file, count(*) AS bronze_rows FROM loans_raw GROUP BY 1)
SELECT coalesce(l.source_file, p.source_file) AS source_file, CAST(l.logged_rows AS BIGINT) AS logged_rows,
    CAST(coalesce(p.bronze_rows, 0) AS BIGINT) AS bronze_rows
FROM logged l FULL OUTER JOIN present p ON l.source_file = p.source_file
WHERE l.logged_rows IS NULL OR p.bronze_rows IS NULL OR l.logged_rows <> p.bronze_rows"""

OUT_OF_ORDER_LOADS_SQL = """
WITH f AS (SELECT _source_file AS source_file, min(_loaded_at) AS loaded_at FROM loans_raw GROUP BY 1)
SELECT a.source_file, a.loaded_at, CAST(count(*) AS BIGINT) AS later_files
FROM f a JOIN f b ON b.source_file < a.source_file AND b.loaded_at > a.loaded_at
GROUP BY a.source_file, a.loaded_at"""


def oracle_queries() -> dict[str, str]:
    """Job name → DuckDB statement of its result."""
    return {
        "quality_verdicts": QUALITY_VERDICTS_SQL,
        "quarantine_rejected_loans": QUARANTINE_REJECTED_LOANS_SQL,
        "loan_risk_bands": LOAN_RISK_BANDS_SQL,
        "loan_profile_bands": LOAN_PROFILE_BANDS_SQL,
        "loan_dates": LOAN_DATES_SQL,
        "risk_segment_entry": RISK_SEGMENT_ENTRY_SQL,
        "star_join": STAR_JOIN_SQL,
        "segment_default_rates": SEGMENT_DEFAULT_RATES_SQL,
        "risk_segment_profile": RISK_SEGMENT_PROFILE_SQL,
        "volume_by_year": VOLUME_BY_YEAR_SQL,
        "volume_by_quarter": VOLUME_BY_QUARTER_SQL,
        "vintage_curve": VINTAGE_CURVE_SQL,
        "fico_histogram": FICO_HISTOGRAM_SQL,
        "geographic_risk": GEOGRAPHIC_RISK_SQL,
        "status_summary": STATUS_SUMMARY_SQL,
        "date_bounds": DATE_BOUNDS_SQL,
        "dim_credit_profile": DIM_CREDIT_PROFILE_SQL,
        "dim_vintage": DIM_VINTAGE_SQL,
        "cumulative_defaults_by_vintage": CUMULATIVE_DEFAULTS_BY_VINTAGE_SQL,
        "default_rate_rollup": DEFAULT_RATE_ROLLUP_SQL,
        "member_exposure": MEMBER_EXPOSURE_SQL,
        "quarantine_rate_by_file": QUARANTINE_RATE_BY_FILE_SQL,
        "reconciliation_check": RECONCILIATION_CHECK_SQL,
        "fico_range_check": FICO_RANGE_CHECK_SQL,
        "bronze_row_count": BRONZE_ROW_COUNT_SQL,
        "rows_per_file": ROWS_PER_FILE_SQL,
        "load_delta": LOAD_DELTA_SQL,
        "redelivered_loans": REDELIVERED_LOANS_SQL,
        "new_landing_files": NEW_LANDING_FILES_SQL,
        "landing_format_gate": LANDING_FORMAT_GATE_SQL,
        "load_history": LOAD_HISTORY_SQL,
        "ledger_vs_bronze": LEDGER_VS_BRONZE_SQL,
        "out_of_order_loads": OUT_OF_ORDER_LOADS_SQL,
    }
