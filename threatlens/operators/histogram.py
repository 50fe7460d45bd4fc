"""Equal-width histograms with every bin present, in exact integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.functions.numbers import int_div


def equal_width_bins(values: DataFrame, units: Column, bins: int, scale: int = 1,
                     extra: dict[str, str] | None = None) -> DataFrame:
    """Histogram of ``units / scale`` in ``bins`` equal bins between min and max.

    ``units`` must be integral (scale decimals first, e.g. scores times 10), so
    bin membership is decided exactly: bin i holds [lo + (i-1)w, lo + iw), the
    maximum falls in the last bin and equal bounds put everything in bin 1.
    ``extra`` names SQL aggregates over ``units`` and ``times``, how often each
    value occurs; they are repeated on every row.
    No values, no rows.

    The input is read once and counted by value; bounds, bins and extras come
    from those counts.
    """
    counts = values.select(units.cast("long").alias("units")).where("units IS NOT NULL").groupBy("units").agg(
        F.count(F.lit(1)).alias("times"))
    everything = Window.partitionBy(F.lit(1))  # a row for each distinct value
    lo, hi = F.min("units").over(everything), F.max("units").over(everything)
    span = F.col("hi") - F.col("lo")
    place = F.when(span == 0, F.lit(1).cast("long")).otherwise(
        F.least(int_div((F.col("units") - F.col("lo")) * F.lit(bins), span) + 1, F.lit(bins).cast("long")))
    binned = counts.withColumns({"lo": lo, "hi": hi}).withColumn("place", place)
    grid = F.array(*(F.sum(F.when(F.col("place") == k, F.col("times")).otherwise(0)) for k in range(1, bins + 1)))
    whole = binned.groupBy("lo", "hi").agg(grid.alias("counts"), *(F.expr(value).alias(name) for name, value in (extra or {}).items()))
    width, start = span / F.lit(float(bins)) / F.lit(float(scale)), F.col("lo") / F.lit(float(scale))
    return whole.select("*", F.posexplode("counts").alias("at", "count")).select(
        (F.col("at") + 1).cast("int").alias("bin"), (start + F.col("at") * width).cast("double").alias("bin_start"),
        (start + (F.col("at") + 1) * width).cast("double").alias("bin_end"), F.col("count").cast("bigint").alias("count"),
        *(extra or {}))
