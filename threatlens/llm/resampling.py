"""Draw documents that resemble a target text collection, by importance resampling.

Words and word pairs are hashed into buckets. How much more often a bucket occurs in
the target than in the documents is its gain, and a document's weight is the mean gain
of its features, looked up in an array of all buckets. Gumbel noise from a hash of the
document's id turns the weights into draws without replacement: the documents with the
highest scores win. Quickselect finds the last winner's score, so that only winners are
sorted and ranked.

Words are runs of digits, letters and signs beyond ASCII, with A to Z lower-cased. A
null or empty text has no words and weight 0, and very long texts are read in parts.
Equal scores go by the smaller ``doc_id``, a null one last; of repeated rows each takes
part. Empty tables on either side give no features there, and no documents no result.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Iterator
from itertools import repeat
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.llm.common import kept_once
from threatlens.llm.selection import kth_key, split_at
from threatlens.operators.ordering import number_rows

BUCKETS = 10_000

#: Bytes of a text whose words are held at once.
STEP = 1 << 20

WORD_BYTES = string.digits.encode() + string.ascii_lowercase.encode() + bytes(range(128, 256))
#: Lower-cases A to Z and makes a space of every byte that is in no word.
TO_WORDS = bytes(
    lower if lower in WORD_BYTES else 32
    for lower in bytes(range(256)).translate(bytes.maketrans(string.ascii_uppercase.encode(),
                                                             string.ascii_lowercase.encode())))


def feature_buckets(text: str, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """For each part of a text the number of its words and the buckets of its words and word pairs."""
    data, start, last = text.encode().translate(TO_WORDS), 0, []
    while start < len(data):
        end = data.find(b" ", start + STEP)
        end = len(data) if end < 0 else end
        words = data[start:end].split()
        start = end
        if words:
            single = list(map(zlib.crc32, words))
            # a pair's checksum goes on from that of its first word
            pairs = map(zlib.crc32, map(add, repeat(b" "), words if last else words[1:]), last + single)
            found = np.concatenate([np.array(single, dtype=np.uint32), np.fromiter(pairs, dtype=np.uint32)])
            last = single[-1:]
            yield len(words), found % np.uint32(buckets)


def bucket_counts(texts: Column, rows: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                for _, found in feature_buckets(text, buckets):
                    total += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": filled, "n": total[filled]})

    counts = (rows.select(texts.alias("text")).where("text IS NOT NULL").mapInPandas(count, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())  # at most a row for each bucket
    out = np.zeros(buckets, dtype=np.int64)
    out[counts["bucket"].to_numpy("int64")] = counts["n"]
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, with one more of each."""
    all_documents = float(documents.sum() + len(documents))
    all_target = float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_documents / ((s + 1.0) * all_target)))
                     for s, t in zip(documents.tolist(), target.tolist())], dtype=np.int64)


def weigh(text: Column, gains: np.ndarray) -> Column:
    """A struct of ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weights(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = np.zeros((len(texts), 3), dtype=np.int64)
            for row, text in zip(out, texts):
                for words, found in feature_buckets(text, len(gains)):
                    row += words, len(found), gains[found].sum()
            out[:, 2] //= np.maximum(out[:, 1], 1)
            yield pd.DataFrame(out, columns=["n_words", "n_features", "weight"])

    return weights(F.coalesce(text, F.lit("")))


def gumbel(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel value drawn by a hash of the seed and the id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
             seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more words.

    Returns for every document ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``, which
    counts the drawn ones from 1 by falling score and is null for the others.
    """
    text = F.col("text")
    gains = bucket_gains(bucket_counts(text, docs), bucket_counts(text, target))
    scored = docs.select("doc_id", weigh(text, gains).alias("found")).select(
        "doc_id", "found.*", (F.col("found.weight") + gumbel(F.col("doc_id"), seed)).alias("score"))
    order = {"behind": -F.col("score"), "nameless": F.col("doc_id").isNull(),
             "name": F.coalesce("doc_id", F.lit(0)), "row": F.monotonically_increasing_id()}
    scored = kept_once(scored.withColumns(order))
    able = F.col("n_words") >= least_words
    candidates = scored.where(able)
    last = kth_key(candidates, list(order), percent * candidates.count() // 100)
    drawn, left = split_at(candidates, list(order), last)
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    unranked = left.unionByName(scored.where(~able)).select(*columns, F.lit(None).cast("long").alias("rank"))
    if last is None:
        return unranked
    return number_rows(drawn, list(order), "rank").select(*columns, "rank").unionByName(unranked)
