"""Exact duplicates: a Bloom filter finds the rows whose text may repeat, and only those shuffle.

The first pass counts how often each position of a bit filter is hit and keeps
the positions hit more than once. In the second pass a text may repeat only if
both of its positions are kept; all other rows go straight to the result. A filter for
very many rows is worked through in slices of the hashes, each small enough to broadcast. Texts
are equal when they are the same after lower-casing A to Z; a null text counts
as empty. The row with the largest ``doc_id`` stays, one row if that repeats,
and a null ``doc_id`` comes last.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.llm.common import kept_once
from threatlens.session import fresh_folder

#: Bits of the filter for each row, and of a slice of it at most: 2^30 bits are 128 MB, the most that is broadcast.
BITS_PER_ROW = 16
MOST_BITS = 2 ** 30

#: Bits in one value of Spark's bitmap functions.
BITMAP = 8 * 4096


def text_sha256(text: Column) -> Column:
    """SHA-256 of the text with A to Z lower-cased."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.sha2(lower.cast("binary"), 256)


def _positions(sha: Column, bits: int) -> list[Column]:
    """Two filter positions of a text, from different digits of its hash."""
    return [F.pmod(F.conv(F.substring(sha, start, 15), 16, 10).cast("long"), F.lit(bits)) for start in (1, 20)]


def slices(rows: DataFrame, count: int) -> list[DataFrame]:
    """The rows with a ``sha`` in parts of one filter slice each; several parts are stored apart, so each is read once."""
    number = -(-BITS_PER_ROW * count // MOST_BITS)
    if number <= 1:
        return [rows]
    folder = fresh_folder(rows.sparkSession, "hash-slices")
    part = F.pmod(F.conv(F.substring("sha", 40, 12), 16, 10).cast("long"), F.lit(number))
    rows.withColumn("slice", part).write.partitionBy("slice").parquet(folder)
    stored = rows.sparkSession.read.schema(rows.schema.add("slice", "long")).parquet(folder)
    return [stored.where(F.col("slice") == k).drop("slice") for k in range(number)]


def repeated_positions(hashes: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """First pass over ``sha``: bitmaps of the filter positions hit more than once, and the filter's bits."""
    bits = BITMAP
    while bits < min(MOST_BITS, BITS_PER_ROW * rows):
        bits *= 2
    hits = hashes.select(F.explode(F.array(*_positions(F.col("sha"), bits))).alias("at")).groupBy("at").count()
    return hits.where("count > 1").groupBy(F.bitmap_bucket_number("at").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bitmap")), bits


def mark_repeats(rows: DataFrame, bitmaps: DataFrame, bits: int) -> DataFrame:
    """Second pass: add ``maybe``, false only where the row's ``sha`` occurs once."""
    for k, at in enumerate(_positions(F.col("sha"), bits)):
        bit = F.bitmap_bit_position(at)
        of = bitmaps.select(F.col("bucket").alias(f"bucket{k}"), F.col("bitmap").alias(f"bitmap{k}"))
        byte = F.conv(F.hex(F.substr(f"bitmap{k}", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10)
        rows = (rows.join(F.broadcast(of), F.bitmap_bucket_number(at) == F.col(f"bucket{k}"), "left")
                .withColumn(f"hit{k}", F.coalesce(F.getbit(byte.cast("int"), (bit % 8).cast("int")), F.lit(0)))
                .drop(f"bucket{k}", f"bitmap{k}"))
    return rows.withColumn("maybe", (F.col("hit0") == 1) & (F.col("hit1") == 1)).drop("hit0", "hit1")


def marked_rows(rows: DataFrame, hashes: DataFrame, count: int) -> DataFrame:
    """``rows`` with ``maybe``; ``hashes`` has the same ``count`` values of ``sha`` and is cheaper to read."""
    parts = slices(rows, count)
    found = [mark_repeats(part, *repeated_positions(hashes if len(parts) == 1 else part.select("sha"), count // len(parts)))
             for part in parts]
    return reduce(DataFrame.unionByName, found)


def copy_groups(docs: DataFrame) -> DataFrame:
    """Each document with its group of equal texts: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256``."""
    hashes = kept_once(docs.select("doc_id", text_sha256(F.col("text")).alias("sha"),
                                   F.monotonically_increasing_id().alias("row")))
    marked = marked_rows(hashes, hashes, hashes.count())
    once = marked.where(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("sha").alias("text_sha256"))
    repeated = marked.where("maybe")
    # stored, so that the join below deals both sides anew and can split a text with very many copies
    groups = kept_once(repeated.groupBy("sha").agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                                   F.count("*").alias("group_size")))
    return once.unionByName(repeated.join(groups, "sha").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), F.col("sha").alias("text_sha256")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row for each text, all columns as they were."""
    rows = docs.select(F.struct("*").alias("doc"), text_sha256(F.col("text")).alias("sha"))
    hashes = kept_once(rows.select("sha"))
    marked = marked_rows(rows, hashes, hashes.count())
    chosen = marked.where("maybe").groupBy("sha").agg(
        F.max_by("doc", F.coalesce(F.col("doc.doc_id"), F.lit(-2 ** 63))).alias("doc"))
    return marked.where(~F.col("maybe")).select("doc").unionByName(chosen.select("doc")).select("doc.*")
