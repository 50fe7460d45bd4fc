"""Severity bands, exploitation brackets and exploit windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity bands by lower score bound, highest first.
SEVERITY_BANDS = [
    (9.0, "Critical (9-10)"),
    (7.0, "High (7-8.9)"),
    (4.0, "Medium (4-6.9)"),
    (0.1, "Low (0.1-3.9)"),
]
NO_SCORE = "No Score"
BAND_ORDER = [name for _, name in SEVERITY_BANDS] + [NO_SCORE]

# Brackets of days from publication to exploitation, by upper bound.
TIME_BRACKETS = [
    (7, "Within a week"),
    (30, "Within a month"),
    (90, "1-3 months"),
    (365, "3-12 months"),
]
OVER_A_YEAR = "Over a year"
BRACKET_ORDER = [name for _, name in TIME_BRACKETS] + [OVER_A_YEAR]

# Exploit windows of the signed lag, by upper bound.
MISSING_DATES = "Unknown (missing dates)"
NEGATIVE_LAG = "Negative (zero-day / embargoed)"
EXPLOIT_WINDOWS = [
    (7, "0-7 days (immediate)"),
    (30, "8-30 days (fast)"),
    (90, "31-90 days (moderate)"),
    (365, "91-365 days (slow)"),
]
VERY_SLOW = "Over 1 year (very slow)"


def severity_band(score: Column) -> Column:
    expr = None
    for bound, name in SEVERITY_BANDS:
        cond = score >= F.lit(bound)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(NO_SCORE)


def band_rank(band: Column) -> Column:
    expr = None
    for i, name in enumerate(BAND_ORDER, start=1):
        expr = F.when(band == name, i) if expr is None else expr.when(band == name, i)
    return expr


def time_bracket(days: Column) -> Column:
    expr = None
    for bound, name in TIME_BRACKETS:
        cond = days <= bound
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(OVER_A_YEAR)


def bracket_rank(bracket: Column) -> Column:
    expr = None
    for i, name in enumerate(BRACKET_ORDER, start=1):
        expr = F.when(bracket == name, i) if expr is None else expr.when(bracket == name, i)
    return expr


def exploit_window(days: Column) -> Column:
    expr = F.when(days.isNull(), MISSING_DATES).when(days < 0, NEGATIVE_LAG)
    for bound, name in EXPLOIT_WINDOWS:
        expr = expr.when(days <= bound, name)
    return expr.otherwise(VERY_SLOW)


def is_critical(score: Column) -> Column:
    return score >= 9


def is_high(score: Column) -> Column:
    return (score >= 7) & (score < 9)
