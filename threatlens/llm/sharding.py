"""Deal documents into shards of nearly equal bytes by ranges of a key.

The key is a hash of the text, so equal texts share a key and a range. A sample
of keys, drawn in proportion to size, gives the boundaries of many small ranges;
a text sampled twice is large enough to be a range of its own. The exact bytes of
each range then decide its shard, the largest first to the emptiest shard. A range
that would overfill a shard is subdivided by document, and its parts are summed and
dealt like ranges. Sizes are the UTF-8 bytes of the text (null: none) plus
``overhead``. Repeated rows are dealt each time.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.common import kept_once, number_rows


def sample_splitters(rows: DataFrame, total: int, draws: int) -> np.ndarray:
    """Sorted lower bounds of the key ranges, from about ``draws`` keys drawn by size."""
    chance = F.col("size") / F.lit(total / draws)
    draw = F.pmod(F.xxhash64("doc_id", "key", F.lit(1)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = Counter(r["key"] for r in rows.where(draw < chance).select("key").collect())
    own = {key + 1 for key, times in drawn.items() if times > 1 and key < 2 ** 63 - 1}
    return np.array(sorted({-2 ** 63, *drawn, *own}), dtype="int64")


def deal_parts(parts: list[tuple[int, int, int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """Rows of range, its number of parts, part and shard for parts of (bytes, range, number of parts, part)."""
    filled = [(0, shard) for shard in range(shards)]
    out = []
    for size, key, n, part in sorted(parts, reverse=True):
        load, shard = heapq.heappop(filled)
        heapq.heappush(filled, (load + size, shard))
        out.append((key, n, part, shard))
    return out


def shard_documents(docs: DataFrame, shards: int = 40, overhead: int = 16, draws_per_shard: int = 100) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, the row's number in its shard."""
    spark, text = docs.sparkSession, F.coalesce("text", F.lit(""))
    rows = kept_once(docs.select("doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"),
                                 F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    splitters = sample_splitters(rows, max(total, 1), shards * draws_per_shard)

    @F.pandas_udf("int")
    def range_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            yield pd.Series(np.searchsorted(splitters, keys.to_numpy("int64"), side="right") - 1, dtype="int32")

    ranged = rows.withColumn("range", range_of("key"))
    # a row for each range, of which there are about shards * draws_per_shard
    sizes = [(r["range"], r["size"]) for r in ranged.groupBy("range").agg(F.sum("size").alias("size")).collect()]
    goal = total / shards
    parts = [(size, key, 1, 0) for key, size in sizes if size <= goal]
    part = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("parts"))
    overfull = [(key, int(np.ceil(8 * size / goal))) for key, size in sizes if size > goal]
    if overfull:
        # about eight rows for each shard that these ranges fill
        split = ranged.join(F.broadcast(spark.createDataFrame(overfull, "range int, parts int")), "range")
        parts += [(r["size"], r["range"], r["parts"], r["part"]) for r in split.groupBy(
            "range", "parts", part.alias("part")).agg(F.sum("size").alias("size")).collect()]
    plan = spark.createDataFrame(deal_parts(parts, shards), "range int, parts int, part int, shard int")
    dealt = ranged.join(F.broadcast(plan), "range").where(part == F.col("part")).drop("range", "parts", "part", "key")
    return number_rows(dealt, ["shard"], ["doc_id", "text_crc32"], "slot")


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write the documents under ``path``, a folder for each shard, for documents with unique ids."""
    rows = docs.join(placed.select("doc_id", "shard", "slot"), "doc_id")
    rows.repartition("shard", F.floor(F.col("slot") / 100_000)).sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard").parquet(path)
