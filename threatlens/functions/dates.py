"""Mixed-format date text to dates, with the detected format and an outcome."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.functions.sqltext import quote
from threatlens.functions.text import strip

# Values (compared after trimming, in any case) that mean "no date given".
SKIP_VALUES = ["", "none", "null", "n/a", "unknown", "-"]

# Month names accepted by the "month and year" shape: full and three-letter.
MONTH_NAMES = ("january|february|march|april|may|june|july|august|september|october|"
               "november|december|jan|feb|mar|apr|jun|jul|aug|sep|oct|nov|dec")

# Shapes tried in order; the first that matches names the format.
SHAPES = [
    ("iso_datetime", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"),
    ("iso_date", r"^\d{4}-\d{2}-\d{2}$"),
    ("us_slash", r"^\d{1,2}/\d{1,2}/\d{4}$"),
    ("month_year_slash", r"^\d{1,2}/\d{4}$"),
    ("text_month_year", rf"(?i)^({MONTH_NAMES})\s+\d{{4}}$"),
    ("year_only", r"^\d{4}$"),
]
UNKNOWN = "unknown"

# Patterns tried, in order, for text of no known shape.
DEFAULT_PATTERNS = [
    "MMMM d, yyyy", "MMM d, yyyy", "d MMMM yyyy", "d MMM yyyy", "d-M-yyyy",
    "M-d-yyyy", "d.M.yyyy", "yyyy/M/d", "yyyyMMdd", "yyyy-MM-dd HH:mm:ss",
]

SUCCESS, FAILED, SKIPPED = "success", "failed", "skipped"


def _ymd(y: Column, m: Column, d: Column) -> Column:
    return F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-M-d")


def date_format_of(text: Column) -> Column:
    """Name of the first shape the trimmed text matches, else ``unknown``."""
    expr = None
    for name, pattern in SHAPES:
        cond = text.rlike(pattern)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(UNKNOWN)


def _parse_steps(patterns: list[str]) -> tuple[Column, Column, Column]:
    """Expressions over the staged columns ``_dtext`` (trimmed) and ``_dfmt``."""
    text = F.col("_dtext")
    fmt = F.col("_dfmt")
    slash = F.split(text, "/")
    first = slash.getItem(0).cast("int")
    second = slash.getItem(1).cast("int")
    us_slash = F.when(first > 12, _ymd(slash.getItem(2), second, first)) \
        .otherwise(_ymd(slash.getItem(2), first, second))
    month_year = _ymd(slash.getItem(1), first, F.lit(1))
    spaced = F.regexp_replace(text, r"\s+", " ")
    text_month = F.coalesce(F.try_to_date(spaced, "MMMM yyyy"), F.try_to_date(spaced, "MMM yyyy"))
    rewritten = "regexp_replace(_dtext, '(?i)\\\\bsept\\\\b', 'Sep')"
    unknown = F.expr("coalesce(" + ", ".join(f"try_to_date({rewritten}, {quote(p)})" for p in patterns) + ")")
    parsed = (
        F.when(F.col("_dskip"), F.lit(None).cast("date"))
        .when(fmt.isin("iso_datetime", "iso_date"), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
        .when(fmt == "us_slash", us_slash)
        .when(fmt == "month_year_slash", month_year)
        .when(fmt == "text_month_year", text_month)
        .when(fmt == "year_only", _ymd(text, F.lit(1), F.lit(1)))
        .otherwise(unknown)
    )
    out_fmt = F.when(F.col("_dskip"), F.lit(None).cast("string")).otherwise(fmt)
    status = (F.when(F.col("_dskip"), F.lit(SKIPPED))
              .when(F.col("_dparsed").isNotNull(), F.lit(SUCCESS)).otherwise(F.lit(FAILED)))
    return parsed, out_fmt, status


def with_parsed_date(df: DataFrame, col: str, date_out: str, format_out: str | None = None,
                     status_out: str | None = None, patterns: list[str] | None = None) -> DataFrame:
    """Add the parsed date (and optionally the format and status) of ``col``.

    Skipped text has neither a date nor a format. A shape that matches but
    names an impossible date (``2021-02-30``) keeps its format and fails.
    The trimmed text and its shape are staged as columns so that every rule
    reads them once.
    """
    patterns = DEFAULT_PATTERNS if patterns is None else patterns
    staged = df.withColumn("_dtext", strip(F.col(col))) \
        .withColumn("_dskip", F.col(col).isNull() | F.lower(F.col("_dtext")).isin(SKIP_VALUES)) \
        .withColumn("_dfmt", date_format_of(F.col("_dtext")))
    parsed, out_fmt, status = _parse_steps(patterns)
    # there is no year 0
    staged = staged.withColumn("_dparsed", parsed).withColumn(
        "_dparsed", F.when(F.year("_dparsed") > 0, F.col("_dparsed")))
    if format_out:
        staged = staged.withColumn(format_out, out_fmt)
    if status_out:
        staged = staged.withColumn(status_out, status)
    return staged.withColumn(date_out, F.col("_dparsed")).drop("_dtext", "_dskip", "_dfmt", "_dparsed")
