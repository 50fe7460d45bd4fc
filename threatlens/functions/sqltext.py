"""Building large literal-heavy expressions as one SQL expression string.

A rule table of a few hundred entries becomes one ``F.expr`` call instead of
hundreds of separate ``lit`` calls between Python and the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def map_literal(pairs: Iterable[tuple[str, str]]) -> str:
    """SQL text of a constant string-to-string map."""
    pairs = list(pairs)
    if not pairs:
        return "map_from_arrays(cast(array() as array<string>), cast(array() as array<string>))"
    keys = ", ".join(quote(k) for k, _ in pairs)
    values = ", ".join(quote(v) for _, v in pairs)
    return f"map_from_arrays(array({keys}), array({values}))"


def first_match(branches: Sequence[tuple[str, str]], default_sql: str = "NULL") -> Column:
    """``CASE WHEN cond THEN value ...`` from (condition SQL, value) pairs in order."""
    if not branches:
        return F.expr(default_sql)
    whens = " ".join(f"WHEN {cond} THEN {quote(value)}" for cond, value in branches)
    return F.expr(f"CASE {whens} ELSE {default_sql} END")
