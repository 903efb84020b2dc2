"""Banding and labelling of loans as Spark column expressions.

Bands test their thresholds in order and a NULL input falls through to the last label, which is
the portfolio's documented behaviour (a missing income counts as the top income band).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.functions import rules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def below_bands(c: Column | str, bands: Sequence[tuple[float, str]], last: str) -> Column:
    """First label whose exclusive upper bound exceeds the value; `last` otherwise (NULL too)."""
    c = _col(c)
    expr = None
    for bound, label in bands:
        cond = c < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(last)


def at_least_bands(c: Column | str, floors: Sequence[tuple[float, str]], last: str) -> Column:
    """First label whose inclusive lower bound the value reaches; `last` otherwise (NULL too)."""
    c = _col(c)
    expr = None
    for bound, label in floors:
        cond = c >= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(last)


def lookup(c: Column | str, groups: Sequence[tuple[str, Sequence[str]]], other: str | None) -> Column:
    """Label of the group whose member list contains the value; `other` otherwise."""
    c = _col(c)
    expr = None
    for label, members in groups:
        cond = c.isin(*members)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(other) if other is not None else expr


def fico_average(low: Column | str, high: Column | str) -> Column:
    """Mean of the two FICO bounds rounded half up to a whole number."""
    total = _col(low).cast("decimal(12,0)") + _col(high).cast("decimal(12,0)")
    return F.round(total / F.lit(2), 0).try_cast("int")


def risk_segment(fico_avg: Column | str) -> Column:
    return at_least_bands(fico_avg, rules.RISK_SEGMENT_FLOORS, rules.RISK_SEGMENT_LAST)


def income_band(annual_inc: Column | str) -> Column:
    return below_bands(annual_inc, rules.INCOME_BANDS, rules.INCOME_BAND_LAST)


def rate_band(int_rate: Column | str) -> Column:
    return below_bands(int_rate, rules.RATE_BANDS, rules.RATE_BAND_LAST)


def utilization_band(revol_util: Column | str) -> Column:
    return below_bands(revol_util, rules.UTILIZATION_BANDS, rules.UTILIZATION_BAND_LAST)


def default_flag(loan_status: Column | str) -> Column:
    """1 for a realised loss status (exact text), else 0 (NULL too)."""
    return F.when(_col(loan_status).isin(*rules.DEFAULT_STATUSES), 1).otherwise(0)


def employment_bucket(emp_length: Column | str) -> Column:
    """Bucket of the raw employment length; 'Unknown' for anything unlisted."""
    c = _col(emp_length)
    expr = F.when(c.startswith("<") | (c == "0 years"), "<1 year")
    for label, members in rules.EMPLOYMENT_BUCKETS:
        expr = expr.when(c.isin(*members), label)
    return expr.otherwise("Unknown")


def us_region(state: Column | str) -> Column:
    return lookup(state, rules.REGIONS, "Other")


def purpose_category(purpose: Column | str) -> Column:
    return lookup(purpose, rules.PURPOSE_CATEGORIES, "Other")


def vintage_era(year: Column | str) -> Column:
    """Market-cycle era of an origination year."""
    y = _col(year)
    return (F.when(y.between(2007, 2009), "Financial Crisis")
            .when(y.between(2010, 2012), "Recovery")
            .when(y.between(2013, 2015), "Growth")
            .when(y.between(2016, 2018), "Mature")
            .when(y >= 2019, "Late Cycle")
            .otherwise("Pre-Crisis"))


def key_of(*parts: Column | str, sep: str = "|") -> Column:
    """Composite key of the parts; NULL when any part is NULL (unlike concat_ws)."""
    cols = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(_col(p).cast("string"))
    return F.concat(*cols)
