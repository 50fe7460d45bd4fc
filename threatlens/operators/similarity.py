"""Pairs of similar sets, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def similar_sets(sets: DataFrame, owner: str, item: str, least: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of owners whose item sets have a Jaccard similarity of ``least`` or more, and ``jaccard``.

    ``sets`` has one row for each owner and item. With its items ordered from the rarest on, a set of n items
    must share one of its first n - least * n + 1 with any set that similar. Only owners that meet there, and
    whose sets are close enough in size, are compared item by item.
    """
    rows = sets.select(F.col(owner).alias("owner"), F.col(item).alias("item"))
    often = rows.groupBy("item").agg(F.count(F.lit(1)).alias("often"))
    sizes = rows.groupBy("owner").agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy("owner").orderBy("often", "item"))
    # a little more than needed, so that rounding loses no pair
    needed = F.col("n") - F.ceil(least * F.col("n") - 1e-6) + 1
    first = (rows.join(often, "item").join(sizes, "owner").withColumn("place", place).where(F.col("place") <= needed)
             .select("owner", "item", "n"))
    a, b = (first.select(F.col("owner").alias(name), F.col("n").alias(f"n_{name}"), "item") for name in "ab")
    near = F.least("n_a", "n_b") >= least * F.greatest("n_a", "n_b") - 1e-6
    pairs = a.join(b, "item").where((F.col("a") < F.col("b")) & near).select("a", "b", "n_a", "n_b").distinct()
    left, right = (rows.select(F.col("owner").alias(name), "item") for name in "ab")
    shared = pairs.join(left, "a").join(right, ["b", "item"]).groupBy("a", "b", "n_a", "n_b").agg(
        F.count(F.lit(1)).alias("shared"))
    jaccard = F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))
    return shared.select("a", "b", jaccard.alias("jaccard")).where(F.col("jaccard") >= least)
