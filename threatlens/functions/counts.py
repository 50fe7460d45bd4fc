"""Free-text record counts (``12,500``, ``4.1 million``, ``100-200``) to numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatlens.functions.text import strip

MAX_RECORDS = 10_000_000_000
PLAIN = r"^[+-]?(\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?$"
MULTIPLIED = r"^(\d+(?:\.\d*)?|\.\d+)\s*(thousand|k|m|b)"
# Powers of ten by the first letter of the word after the number.
MULTIPLIERS = {"k": 3, "t": 3, "m": 6, "b": 9}

#: An exponent beyond any count, for those too long to read.
ENDLESS = 10_000


def _shifted(number: Column, places: Column) -> Column:
    """The whole part of ``number`` times ten to the power ``places``, if it is a possible count.

    The decimal point moves within the digits as text, so nothing is rounded.
    """
    whole, part = F.regexp_extract(number, r"^(\d*)", 1), F.regexp_extract(number, r"\.(\d*)", 1)
    digits = F.concat(whole, part)
    end = F.least(F.greatest(F.length(whole) + places, F.lit(0)), F.length(digits) + 20).cast("int")
    count = F.regexp_replace(F.rpad(F.substr(digits, F.lit(1), end), end, F.lit("0")), "^0+", "")
    value = F.when(F.length(count) <= 11, count.try_cast("bigint"))
    return F.when(value.between(1, MAX_RECORDS), value)


def parse_record_count(raw: Column) -> Column:
    """Struct ``(records, rule)``: the count and the rule that produced it."""
    text = F.regexp_replace(F.lower(strip(raw)), ",", "")
    power = F.regexp_extract(text, r"e([+-]?\d+)$", 1)
    places = F.when(power == "", 0).otherwise(
        F.coalesce(power.try_cast("int"), F.when(power.startswith("-"), -ENDLESS).otherwise(ENDLESS)))
    places = F.greatest(F.least(places, F.lit(ENDLESS)), F.lit(-ENDLESS))
    plain = F.when(~text.startswith("-"), _shifted(F.regexp_replace(text, r"^\+|e.*$", ""), places))
    word = F.substring(F.regexp_extract(text, MULTIPLIED, 2), 1, 1)
    factor = F.try_element_at(
        F.create_map(*[F.lit(x) for kv in MULTIPLIERS.items() for x in kv]), word)
    multiplied = _shifted(F.regexp_extract(text, MULTIPLIED, 1), factor)
    joined = _shifted(F.regexp_replace(text, r"[^0-9]", ""), F.lit(0))
    rule = F.when(text.rlike(PLAIN), "plain").when(text.rlike(MULTIPLIED), "multiplier").otherwise("digits")
    records = F.when(rule == "plain", plain).when(rule == "multiplier", multiplied).otherwise(joined)
    return F.struct(records.alias("records"), F.when(records.isNotNull(), rule).alias("rule"))


def record_count(raw: Column) -> Column:
    return parse_record_count(raw).getField("records")
