"""Near duplicates by SimHash, found with multi-index hashing.

A fingerprint has a bit for each of the 64 bits of the shingle hashes, set if more
than half of the hashes have it. Two fingerprints with at most ``distance``
different bits differ in at most ``distance // segments`` bits of some segment. So
each fingerprint looks up every value that near in each segment of the table of
fingerprints, and the whole fingerprints of the matches are compared. Equal
fingerprints are looked up once, whatever number of documents shares them.

A null text counts as empty; texts without words have fingerprint zero. Documents
without an id get a fingerprint and no component; rows that repeat an id share one.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.llm.common import kept_once
from threatlens.llm.components import components

LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
SEED = 42

#: Shingles whose hashes are held at once.
STEP = 1 << 16


def fingerprint(text: str, shingle: int = 3) -> int:
    """The text's 64-bit fingerprint as a signed integer."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle + 1)
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, shingles, STEP):
        part = words[start:start + STEP + shingle - 1]
        runs = zip(*(part[k:] for k in range(shingle))) if len(part) >= shingle else [part]
        hashes = [xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs]
        octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > shingles, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns to ``keep`` and ``fingerprint`` of every document."""

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")

    return docs.select("doc_id", *keep, prints(F.coalesce("text", F.lit(""))).alias("fingerprint"))


def near_pairs(prints: DataFrame, distance: int = 3, segments: int = 2) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct values of ``fingerprint`` that differ in 1 to ``distance`` bits."""
    width = 64 // segments
    flips = [sum(1 << bit for bit in bits) for n in range(distance // segments + 1)
             for bits in combinations(range(width), n)]

    def part(k: int) -> Column:
        """Segment k, with its number in front."""
        value = F.shiftrightunsigned("fingerprint", k * width).bitwiseAND(F.lit((1 << width) - 1))
        return value.bitwiseOR(F.lit(k << width))

    parts = F.explode(F.array(*(part(k) for k in range(segments)))).alias("part")
    table = prints.select("fingerprint", parts)
    near = F.explode(F.array(*(F.lit(flip).cast("long") for flip in flips)))
    probes = table.select(F.col("fingerprint").alias("other"), "part", near.alias("flip")).select(
        "other", F.col("part").bitwiseXOR(F.col("flip")).alias("part"))
    differ = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    return (table.join(probes, "part").where((F.col("fingerprint") < F.col("other")) & (differ <= distance))
            .select(F.col("fingerprint").alias("a"), F.col("other").alias("b")).distinct())


def near_groups(docs: DataFrame, shingle: int = 3, distance: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns to ``keep``, ``fingerprint`` and ``component_id``: the least id reachable over links of
    near fingerprints."""
    rows = kept_once(fingerprints(docs, shingle, keep))
    nodes = kept_once(rows.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    links = (near_pairs(nodes.select("fingerprint"), distance)
             .join(nodes.toDF("a", "node_a"), "a").join(nodes.toDF("b", "node_b"), "b").select("node_a", "node_b"))
    least = nodes.join(components(links), "node", "left").select(
        "fingerprint", F.coalesce("least", "node").alias("component_id"))
    found = rows.join(least, "fingerprint", "left")
    return found.select("doc_id", *keep, "fingerprint",
                        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The documents without those that are linked to one with a smaller id, all columns as they were.

    Of rows that repeat an id, only those whose own text is linked go.
    """
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    found = near_groups(docs.select("doc_id", "text", text.alias("text_hash")), shingle, distance, ("text_hash",))
    gone = found.where("component_id != doc_id").select(F.col("doc_id").alias("gone"), "text_hash").distinct()
    return docs.join(gone, (docs["doc_id"] == gone["gone"]) & (text == gone["text_hash"]), "left_anti")
