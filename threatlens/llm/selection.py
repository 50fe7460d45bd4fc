"""The k-th row in an order, found by distributed quickselect.

Each round draws a few rows at random from those still in question as pivots and
counts, in one pass over these rows, how many lie between neighbouring pivots and how
many equal each. The counts show where the wanted row lies, and only rows there go on.
Only pivots and counts reach the driver, and nothing is sorted but the pivots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pivots of a round.
PIVOTS = 16


def _literal(key: list[int]) -> str:
    return f"array({', '.join(f'{value}L' for value in key)})"


def kth_key(rows: DataFrame, names: list[str], k: int) -> list[int] | None:
    """The ``names`` of the k-th row, from 1, in ascending order of these columns; none if there are fewer rows.

    The columns hold whole numbers without nulls. ``rows`` is read twice a round and must be the same each time.
    """
    rows = rows.select(F.array(*(F.col(name).cast("long") for name in names)).alias("key"))
    inside = rows
    while k > 0:
        drawn = inside.orderBy(F.rand()).limit(PIVOTS).collect()
        if not drawn:
            return None
        pivots = sorted({tuple(row["key"]) for row in drawn})
        upto = F.expr(f"filter(array({', '.join(map(_literal, pivots))}), pivot -> pivot <= key)")
        counts = {(row["place"], row["equal"]): row["count"] for row in inside.select("key", upto.alias("upto")).groupBy(
            F.size("upto").alias("place"), F.expr("size(upto) > 0 AND upto[size(upto) - 1] = key").alias("equal"))
            .count().collect()}
        for place in range(len(pivots) + 1):
            equal, between = counts.get((place, True), 0), counts.get((place, False), 0)
            if k <= equal:
                return list(pivots[place - 1])
            if k <= equal + between:
                k -= equal
                bounds = [f"key > {_literal(pivots[place - 1])}"] if place else []
                bounds += [f"key < {_literal(pivots[place])}"] if place < len(pivots) else []
                inside = inside.where(" AND ".join(bounds))
                break
            k -= equal + between
        else:
            return None
    return None


def split_at(rows: DataFrame, names: list[str], key: list[int] | None) -> tuple[DataFrame, DataFrame]:
    """The rows up to a key that ``kth_key`` gave, and the rest; without a key all rows are the rest."""
    if key is None:
        return rows.limit(0), rows
    first = F.array(*(F.col(name).cast("long") for name in names)) <= F.expr(_literal(key))
    return rows.where(first), rows.where(~first)
