"""Helpers that the text operators share."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatlens.session import checkpoint_root
from threatlens.sources.tables import read_table


#: Bytes of text that Spark hands to a Python worker at once, so long texts don't add up.
BATCH_BYTES = 8 << 20


def open_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored table, read by a session whose Python workers can import this package.

    Workers on the same machine find it by its path; a cluster gets it with ``--py-files``.
    The session's batches for Python workers are bounded by ``BATCH_BYTES`` from then on.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return read_table(spark, base_dir, name)


def kept_once(df: DataFrame) -> DataFrame:
    """The same rows, computed once and read from the shared checkpoint folder from then on."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def number_rows(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, however large a group is.

    A group is dealt into parts by a hash of ``order``; parts are numbered on
    their own and start where the part before ends, so no task sorts a whole
    group. ``df`` is read twice and must give the same rows each time.
    """
    parts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*group, "_part").agg(F.count("*").alias("_rows"))
              .select(*group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy(*group, "_part").orderBy(*order)) - 1
    return (dealt.withColumn("_place", place).join(starts, [*group, "_part"])
            .withColumn(name, F.col("_start") + F.col("_place")).drop("_part", "_place", "_start"))


def deal_in_order(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """The rows stored in ranges of ``group`` and ``order``, with each row's range in ``part``.

    ``order`` tells all rows of a group apart, so a range takes only a part of a very large group.
    """
    return kept_once(df.repartitionByRange(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *group, *order)
                     .withColumn("part", F.spark_partition_id()))


def running_sums(dealt: DataFrame, group: list[str], order: list[str], sums: dict[str, Column]) -> DataFrame:
    """Add running sums within each group in order, however large a group is.

    ``dealt`` comes from ``deal_in_order``. Sums run within each range and go on from the ranges before. Two
    neighbouring ranges share one group at most, so the table of groups over several ranges stays small.
    """
    inner = Window.partitionBy(*group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    split = dealt.groupBy(*group).agg(F.min("part").alias("_first"), F.max("part").alias("_last")).where("_first < _last")
    carried = (dealt.join(F.broadcast(split.select(*group)), group, "left_semi").groupBy(*group, "part")
               .agg(*(F.sum(value).alias(f"_{name}") for name, value in sums.items()))
               .select(*group, "part", *(F.sum(f"_{name}").over(earlier).alias(f"_{name}") for name in sums)))
    return (dealt.withColumns({name: F.sum(value).over(inner) for name, value in sums.items()})
            .join(F.broadcast(carried), [*group, "part"], "left")
            .withColumns({name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in sums})
            .drop(*(f"_{name}" for name in sums)))
