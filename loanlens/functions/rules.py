"""Business vocabularies and thresholds used by the cleaning, validation and Gold rules.

Everything here is plain data so that a caller can pass an amended copy to the functions that use
it. The values are the portfolio's domain vocabulary and must be spelled exactly as below.
"""

from __future__ import annotations

import datetime as _dt

# Default reporting date of the build: the day after the last landing load.
DEFAULT_AS_OF = _dt.date(2021, 6, 15)

# The 50 US states and DC, the only accepted values of addr_state after trimming and upper-casing.
VALID_STATES = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL", "IN", "IA",
    "KS", "KY", "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ",
    "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC", "SD", "TN", "TX", "UT", "VT",
    "VA", "WA", "WV", "WI", "WY", "DC",
)

# Prefix of the two legacy statuses for loans issued outside the credit policy.
POLICY_PREFIX = "Does not meet the credit policy. Status:"

# The nine loan statuses accepted as delivered (exact text, no trimming or case folding).
VALID_STATUSES = (
    "Fully Paid", "Current", "Charged Off", "Late (31-120 days)", "In Grace Period",
    "Late (16-30 days)", POLICY_PREFIX + "Fully Paid", POLICY_PREFIX + "Charged Off", "Default",
)

# Statuses that count as a default (a realised loss).
DEFAULT_STATUSES = ("Charged Off", "Default", POLICY_PREFIX + "Charged Off")

# Statuses of loans that are still running.
ACTIVE_STATUSES = ("Current", "In Grace Period", "Late (16-30 days)", "Late (31-120 days)")

VALID_GRADES = ("A", "B", "C", "D", "E", "F", "G")

RISK_SEGMENTS = ("Prime", "Near-Prime", "Subprime", "Deep-Subprime")

# US census regions by state code; any other code falls into "Other".
REGIONS = (
    ("Northeast", ("CT", "ME", "MA", "NH", "RI", "VT", "NJ", "NY", "PA")),
    ("Midwest", ("IL", "IN", "MI", "OH", "WI", "IA", "KS", "MN", "MO", "NE", "ND", "SD")),
    ("South", ("DE", "FL", "GA", "MD", "NC", "SC", "VA", "DC", "WV", "AL", "KY", "MS", "TN", "AR",
               "LA", "OK", "TX")),
    ("West", ("AZ", "CO", "ID", "MT", "NV", "NM", "UT", "WY", "AK", "CA", "HI", "OR", "WA")),
)

# Purpose categories keyed by the cleaned purpose spelling (trimmed, first letter upper).
PURPOSE_CATEGORIES = (
    ("Debt Related", ("Debt_consolidation", "Credit_card")),
    ("Major Purchase", ("Home_improvement", "Major_purchase", "Car", "House")),
    ("Business", ("Small_business",)),
    ("Personal", ("Medical", "Moving", "Vacation", "Wedding")),
)

# Employment-length buckets; the match is on the raw text, so "1 year" is not listed.
EMPLOYMENT_BUCKETS = (
    ("1-3 years", ("1 years", "2 years", "3 years")),
    ("4-6 years", ("4 years", "5 years", "6 years")),
    ("7-9 years", ("7 years", "8 years", "9 years")),
    ("10+ years", ("10+ years",)),
)

# Ordered (exclusive upper bound, label) bands; a value at or above every bound, or NULL,
# takes the final label.
RISK_SEGMENT_FLOORS = ((720, "Prime"), (660, "Near-Prime"), (600, "Subprime"))
RISK_SEGMENT_LAST = "Deep-Subprime"
INCOME_BANDS = ((25000, "<25K"), (50000, "25K-50K"), (75000, "50K-75K"), (100000, "75K-100K"),
                (150000, "100K-150K"))
INCOME_BAND_LAST = "150K+"
RATE_BANDS = ((10, "Low (<10%)"), (20, "Medium (10-20%)"))
RATE_BAND_LAST = "High (20%+)"
UTILIZATION_BANDS = ((30, "Low (<30%)"), (70, "Moderate (30-70%)"))
UTILIZATION_BAND_LAST = "High (70%+)"

# Rate bands in the order the dashboard offers them.
RATE_BAND_OPTIONS = ("Low (<10%)", "Medium (10-20%)", "High (20%+)")

# Quality rules: flag column and reason code, in the order reasons are reported.
QUALITY_RULES = (
    ("is_valid_state", "invalid_state"),
    ("is_valid_loan_status", "invalid_loan_status"),
    ("is_valid_grade", "invalid_grade"),
    ("is_valid_fico", "invalid_fico"),
    ("is_valid_financials", "invalid_financials"),
    ("is_valid_loan_amnt", "invalid_loan_amount"),
    ("is_valid_dti", "invalid_dti"),
    ("is_valid_int_rate", "invalid_int_rate"),
    ("is_valid_revol_util", "invalid_revol_util"),
    ("is_valid_payment", "invalid_payment"),
    ("is_valid_credit_history", "invalid_credit_history"),
    ("is_valid_revolving", "invalid_revolving_balance"),
    ("is_valid_credit_accounts", "invalid_credit_accounts"),
    ("is_valid_loan_date", "invalid_loan_date"),
)

# Numeric limits of the quality rules.
FICO_MIN, FICO_MAX = 300, 850
LOAN_AMOUNT_MIN, LOAN_AMOUNT_MAX = 500, 50000
INVESTOR_TOLERANCE = "1.01"
OUTSTANDING_TOLERANCE = "1.01"
DTI_LIMIT = 200
INT_RATE_MIN, INT_RATE_MAX = 0, 40
REVOL_UTIL_MIN, REVOL_UTIL_MAX = 0, 150
