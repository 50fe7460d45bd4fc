"""Order-sensitive operators expressed as aggregates, so hot keys stay cheap.

Each raw row carries an orderable value fixed at ingest (file position, page
and array position, or topic partition and offset). "First" and "last" per key
are ``min``/``max`` over a struct that starts with that value: a partial
aggregate on the map side, so a key holding a third of all rows is combined
before the shuffle instead of being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.session import checkpoint_root

_ROW = "_row"


def _pick(df: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column],
          agg) -> DataFrame:
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    payload = [c for c in df.columns]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                       F.struct(*payload).alias(_ROW))
    grouped = df.groupBy(*[k.alias(f"_k{i}") for i, k in enumerate(key_cols)]).agg(
        agg(ordered).alias("_pick"))
    return grouped.select(f"_pick.{_ROW}.*")


def first_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column]) -> DataFrame:
    """The row with the smallest ``order`` for each key (null keys form one group)."""
    return _pick(df, keys, order, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column]) -> DataFrame:
    """The row with the greatest ``order`` for each key; the whole row wins."""
    return _pick(df, keys, order, F.max)


def number_rows(df: DataFrame, order: Sequence[str], out: str = "id", start: int = 1,
                partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ``order`` without a single-task sort.

    Rows are range-partitioned on the order and sorted within each partition;
    each partition's offset is the running total of the row counts of the
    partitions before it (one small row per partition). ``order`` must be unique.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    # The counts and the numbering must see the same partitions: fix them once in
    # the checkpoint folder (this also runs the input plan only once).
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    ranged = ranged.withColumn("_pid", F.shiftright("_mid", 33)) \
        .withColumn("_pos", F.col("_mid").bitwiseAND((1 << 33) - 1))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_pid", "_off")
    numbered = ranged.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(out, (F.col("_off") + F.col("_pos") + F.lit(start)).cast("bigint")) \
        .drop("_mid", "_pid", "_pos", "_off")


def with_previous(df: DataFrame, keys: Sequence[str], order: str, value: Column, out: str,
                  bucket_rows: int = 1 << 20) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key in ``order``.

    ``order`` is an integral position. Rows are windowed per key and per
    bucket of ``bucket_rows`` positions, so no task sorts more than one bucket
    of a hot key; the first rows of a key's buckets then meet in a second
    window, where each takes the last value of the bucket before. Rows are
    shuffled twice with all their columns, so pass a narrow ``df``.
    """
    within = Window.partitionBy(*keys, "_bucket").orderBy(order)
    last = F.last(value).over(within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    # what a row gives to the second window: the first of a bucket its last value, any other its own result
    known = F.when(F.col("_first"), last).otherwise(F.lag(value).over(within))
    tagged = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_rows))) \
        .withColumn("_first", F.row_number().over(within) == 1).withColumn("_known", known)
    firsts = Window.partitionBy(*keys, "_first", F.when(~F.col("_first"), F.col("_bucket"))).orderBy("_bucket")
    return tagged.withColumn(out, F.when(F.col("_first"), F.lag("_known").over(firsts)).otherwise(F.col("_known"))) \
        .drop("_bucket", "_first", "_known")
