"""Tolerant parsing and text standardization as Spark column expressions.

Every function returns a Column and never raises on bad input: a value that does not parse
becomes NULL, so one dirty record cannot fail a build (Spark's ANSI mode stays on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_decimal(c: Column | str, scale: int = 2, strip: str | None = None) -> Column:
    """Text to decimal(18, scale), after removing an optional suffix such as '%'. NULL on failure."""
    c = _col(c)
    if strip is not None:
        c = F.replace(c, F.lit(strip), F.lit(""))
    return c.try_cast(f"decimal(18,{scale})")


def to_int(c: Column | str, strip: str | None = None) -> Column:
    """Text to int through a decimal, so '1.0' is 1. NULL on failure or overflow."""
    return to_decimal(c, 2, strip).try_cast("int")


def to_month(c: Column | str) -> Column:
    """'Dec-2015' (any case) to 2015-12-01; other spellings give NULL."""
    return F.try_to_date(_col(c), "MMM-yyyy")


def title_case(c: Column | str) -> Column:
    """Trimmed text with each blank-separated word capitalised and the rest lower-cased."""
    return F.initcap(F.trim(_col(c)))


def upper_trim(c: Column | str) -> Column:
    return F.upper(F.trim(_col(c)))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, NULL when nothing is left."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def months_between_calendar(later: Column, earlier: Column) -> Column:
    """Whole calendar months from `earlier` to `later`, counting month boundaries crossed."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def null_tokens(c: Column | str, tokens=("", "NA")) -> Column:
    """NULL when the value equals one of the tokens."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)
