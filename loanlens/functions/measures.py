"""Exact report arithmetic.

Report figures are rounded half up on exact decimals. Spark's plain decimal division keeps only
six places when operands are wide, which can round twice; these helpers narrow the operands
first so the quotient keeps enough places that the final rounding is the only one. Every helper
returns a double, the type the reports publish.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str, places: int, scale: float | int = 1) -> Column:
    """round(scale × num / den, places), half up, NULL when den is 0 or NULL."""
    n = _col(num).cast("decimal(20,2)")
    if scale != 1:
        n = n * F.lit(scale).cast("decimal(3,0)")
    # decimal(24,2) / decimal(13,0) keeps 16 places, enough that rounding happens once.
    q = F.try_divide(n, _col(den).cast("decimal(13,0)"))
    return F.round(q, places).cast("double")


def pct(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """Percentage of num over den, half up to `places`."""
    return ratio(num, den, places, scale=100)


def mean(sum_col: Column | str, count_col: Column | str, places: int) -> Column:
    """Mean from an exact sum and a count, half up to `places`."""
    return ratio(sum_col, count_col, places)


def millions(sum_col: Column | str, places: int) -> Column:
    """A money sum in millions, half up to `places`."""
    q = _col(sum_col).cast("decimal(24,2)") / F.lit(1000000).cast("decimal(7,0)")
    return F.round(q, places).cast("double")


def default_rate(defaults: Column | str, loans: Column | str) -> Column:
    """round(100 × defaults / loans, 2) over all loans of a group."""
    return pct(defaults, loans, 2)
