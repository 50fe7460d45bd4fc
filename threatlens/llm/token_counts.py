"""Token totals for every context limit from one exact histogram of document lengths.

Documents are encoded once and counted by length. Sums over the longer lengths
then answer, for any limit, how many documents are cut, how many tokens remain
and which share of documents fits. A null text counts as empty (length 0); an
empty table gives an empty report; repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.llm.common import kept_once
from threatlens.llm.tokens import text_encoder

#: Lengths in one block of the two-level sums.
BLOCK = 4096


def length_histogram(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Documents by encoded length: ``length``, ``documents``."""

    @F.pandas_udf("long")
    def length(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = text_encoder(vocabulary)
        for texts in batches:
            yield pd.Series([len(encode(text)) for text in texts], dtype="int64")

    return (docs.select(length(F.coalesce("text", F.lit(""))).alias("length"))
            .groupBy("length").agg(F.count("*").alias("documents")))


def limit_report(histogram: DataFrame) -> DataFrame:
    """What each occurring length means as a context limit.

    Columns: ``length``, ``documents`` of that length, ``longer_documents`` and
    ``longer_tokens`` beyond it, ``kept_tokens`` when every document is cut to
    it, ``total_documents``, ``total_tokens`` and ``share`` of documents that fit.
    """
    rows = kept_once(histogram).withColumns({"block": F.floor(F.col("length") / BLOCK),
                                  "tokens": F.col("length") * F.col("documents")})
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding,
                                                             Window.unboundedFollowing)
    # one row for each 4,096 lengths, so this window stays small
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "block", *(F.coalesce(F.sum(c).over(after), F.lit(0)).alias(f"{c}_after") for c in "dt"),
        F.sum("d").over(everything).alias("total_documents"), F.sum("t").over(everything).alias("total_tokens"))
    within = (Window.partitionBy("block").orderBy(F.desc("length"))
              .rowsBetween(Window.unboundedPreceding, -1))
    longer = {"longer_documents": ("documents", "d_after"), "longer_tokens": ("tokens", "t_after")}
    sums = rows.join(blocks, "block").withColumns(
        {name: F.coalesce(F.sum(c).over(within), F.lit(0)) + F.col(rest) for name, (c, rest) in longer.items()})
    return sums.select(
        "length", "documents", "longer_documents", "longer_tokens",
        (F.col("total_tokens") - F.col("longer_tokens")
         + F.col("length") * F.col("longer_documents")).alias("kept_tokens"),
        "total_documents", "total_tokens",
        (1 - F.col("longer_documents") / F.col("total_documents")).alias("share"))


def at_limits(report: DataFrame, limits: list[int]) -> DataFrame:
    """Kept tokens and cut documents for any limits, occurring lengths or not."""
    wanted = report.sparkSession.createDataFrame([(n,) for n in limits], "limit long")
    last = F.max_by(F.struct("longer_documents", "longer_tokens"), "length")
    whole = report.agg(F.max("total_documents").alias("documents"), F.max("total_tokens").alias("tokens"))
    found = (F.broadcast(wanted).join(report, F.col("length") <= F.col("limit"), "left")
             .groupBy("limit").agg(last.alias("last")).crossJoin(whole))  # one row
    cut = F.coalesce("last.longer_documents", "documents")
    return found.select("limit", cut.alias("cut_documents"),
                        (F.col("tokens") - F.coalesce("last.longer_tokens", "tokens")
                         + F.col("limit") * cut).alias("kept_tokens"))


def length_quantiles(report: DataFrame, shares: list[float]) -> DataFrame:
    """The smallest length that holds at least each share of the documents."""
    wanted = report.sparkSession.createDataFrame([(float(q),) for q in shares], "quantile double")
    return (F.broadcast(wanted).join(report, F.col("share") >= F.col("quantile"))
            .groupBy("quantile").agg(F.min("length").alias("length")))
