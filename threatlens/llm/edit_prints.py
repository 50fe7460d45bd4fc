"""Fingerprints that stay alike under edits, from random walks over characters.

A walk starts at an anchor and reads a character at each step; a shared random
table of step and character says whether it moves on. Two texts that agree after
an edit soon walk in step again, so the characters read differ in few steps: edit
distance becomes Hamming distance. Each band samples some steps of a walk. Anchors
are the positions whose next characters hash least in some window, so an insertion
moves them along with the text and the walks cover all of it.

A fingerprint keeps the least band value in each of ``SLOTS`` slots. The share of
equal slots estimates the share of text in common. Equal texts have equal
fingerprints; an empty text has a fingerprint of zeros. Candidates for near copies
share a whole group of slots, as all near copies do, and are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 64
WINDOW = 32
STEPS = 2 * WINDOW
BANDS = 2

#: Characters walked at once.
BATCH = 1 << 20

_DRAWS = np.random.default_rng(20)
MOVES = _DRAWS.integers(0, 2, (STEPS, 256), dtype=np.int64)
#: For each step the band that samples it, if any.
SAMPLED = _DRAWS.integers(0, 2 * BANDS, STEPS)
MIX = np.uint64(0x9E3779B97F4A7C15)
HIGHEST = np.uint64(2 ** 64 - 1)


def _slide(values: np.ndarray, least: bool) -> np.ndarray:
    """Least of each value and the WINDOW - 1 after it, or greatest of it and those before it."""
    out, width = values.copy(), 1
    while width < WINDOW:
        if least:
            out[:-width] = np.minimum(out[:-width], out[width:])
        else:
            out[width:] = np.maximum(out[width:], out[:-width].copy())
        width *= 2
    return out


def walks(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors in ``codes``, texts of nonzero bytes parted by STEPS zeros, and their band values."""
    local = codes.astype(np.uint64)
    for back in (1, 2):
        local[:-back] = local[:-back] * MIX + local[back:]
    local = (local ^ (local >> np.uint64(29))) * MIX
    local[codes == 0] = HIGHEST
    chosen = (_slide(_slide(local, True), False) == local) & (codes != 0)
    chosen[1:] &= local[1:] != local[:-1]
    anchors = np.flatnonzero(chosen)
    at, bands = anchors.copy(), np.zeros((BANDS, len(anchors)), dtype=np.uint64)
    for step in range(STEPS):
        read = codes[at]
        if SAMPLED[step] < BANDS:
            bands[SAMPLED[step]] = bands[SAMPLED[step]] * MIX + read + np.uint64(step)
        at += MOVES[step][read]
    return anchors, bands


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of SLOTS bytes for each text."""
    out = np.full((len(texts), SLOTS), HIGHEST)
    gap = np.zeros(STEPS, dtype=np.uint8)
    parts, owners, size = [gap], [], 0

    def add() -> None:
        codes = np.concatenate(parts)
        anchors, bands = walks(codes)
        ends = np.cumsum([len(part) for part in parts])[1::2]
        owner = np.array(owners)[np.searchsorted(ends, anchors, side="right")]
        for band in range(BANDS):
            value = (bands[band] ^ (bands[band] >> np.uint64(31)) ^ np.uint64(band)) * MIX
            slot = (value >> np.uint64(58)).astype(np.int64)
            np.minimum.at(out, (owner, slot), (value ^ (value >> np.uint64(27))) * MIX)

    for k, text in enumerate(texts):
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        codes = (codes % 255 + 1).astype(np.uint8)
        # a long text is walked in parts that overlap by the reach of a window and a walk
        for start in range(0, len(codes), BATCH):
            parts += [codes[start:start + BATCH + 2 * STEPS], gap]
            owners.append(k)
            size += len(parts[-2])
            if size >= BATCH:
                add()
                parts, owners, size = [gap], [], 0
    if owners:
        add()
    return np.where(out == HIGHEST, 0, out % np.uint64(255) + np.uint64(1)).astype(np.uint8)


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of text that rows of fingerprints have in common, 1 for two empty texts."""
    either = ((left > 0) | (right > 0)).sum(axis=1)
    shared = ((left == right) & (left > 0)).sum(axis=1) / np.maximum(either, 1)
    return np.where(either == 0, 1.0, 2 * shared / (1 + shared))


def _rows(prints: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(prints), dtype=np.uint8).reshape(-1, SLOTS)


def edit_print(text: Column) -> Column:
    """The fingerprint of each text as binary."""

    @F.pandas_udf("binary")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([row.tobytes() for row in fingerprints(list(texts))], dtype=object)

    return prints(F.coalesce(text, F.lit("")))


def print_likeness(left: Column, right: Column) -> Column:
    """Likeness from 0 to 1 of two columns of fingerprints."""

    @F.pandas_udf("double")
    def compare(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for a, b in batches:
            yield pd.Series(likeness(_rows(a), _rows(b)))

    return compare(left, right)


def slot_groups(least: float) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Groups of slots, as start and length, of which two fingerprints with this likeness share one.

    They differ in so small a part of the slots filled in either that one more group than slots that can
    differ is enough if all slots are filled. Where some are empty in both, a shared group could be an empty
    one; the second list has groups so short that a filled one is shared too.
    """
    differing = 2 * (1 - least) / (2 - least) + 1e-9
    count = min(SLOTS, int(SLOTS * differing) + 1)
    bounds = [SLOTS * k // count for k in range(count + 1)]
    short = max(1, min(SLOTS, int(1 / differing)))
    return ([(a, b - a) for a, b in zip(bounds, bounds[1:])],
            [(a, min(short, SLOTS - a)) for a in range(0, SLOTS, short)])


def near_pairs(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct values of ``fingerprint`` with at least this likeness, above 0.

    Candidates agree in a whole group of slots; see ``slot_groups``.
    """
    distinct = prints.select("fingerprint").distinct()
    filled, partly = (F.array(*[
        F.struct(F.lit(start).alias("start"), F.substring("fingerprint", start + 1, length).alias("sample"))
        for start, length in groups]) for groups in slot_groups(least))
    keys = F.when(F.contains("fingerprint", F.lit(b"\0")), F.array_union(filled, partly)).otherwise(filled)
    keyed = distinct.select("fingerprint", F.explode(keys).alias("key")).where(
        F.ltrim(F.hex("key.sample"), F.lit("0")) != "")
    pairs = (keyed.toDF("a", "key").join(keyed.toDF("b", "key"), "key").where("a < b").select("a", "b").distinct())
    return pairs.withColumn("likeness", print_likeness(F.col("a"), F.col("b"))).where(F.col("likeness") >= least)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the document with the next smaller ``doc_id``; the last one gets the first's.

    Documents are dealt into ranges of ids. Each range also gets a copy of the first document of the
    range below, so neighbours always meet and every text moves once. A null id comes last.
    """
    key = F.coalesce("doc_id", F.lit(-2 ** 63))
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(key.cast("double").alias("id"))
    bounds = np.unique(ids.approxQuantile("id", [k / ranges for k in range(1, ranges)], 0.2 / ranges))

    @F.pandas_udf("int")
    def range_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in batches:
            yield pd.Series(np.searchsorted(bounds, values.to_numpy(), side="right"), dtype="int32")

    # the first document of each range, a few hundred rows
    tops = (docs.select(key.alias("id")).withColumn("range", range_of(F.col("id").cast("double")))
            .groupBy("range").agg(F.max("id").alias("id")).orderBy("range").collect())
    above = [(row["id"], tops[(k + 1) % len(tops)]["range"]) for k, row in enumerate(tops)]
    guests = docs.sparkSession.createDataFrame(above, "_key long, _above int")
    rows = docs.withColumn("_key", key).join(F.broadcast(guests), "_key", "left").withColumn(
        "_range", range_of(F.col("_key").cast("double")))
    places = F.array_compact(F.array(
        F.struct(F.lit(False).alias("guest"), F.col("_range").alias("range")),
        F.when(F.col("_above").isNotNull(), F.struct(F.lit(True).alias("guest"), F.col("_above").alias("range")))))
    order = Window.partitionBy("_place.range").orderBy("_place.guest", F.desc("_key"), *columns)
    dealt = rows.withColumn("_place", F.explode(places)).withColumns(
        {f"next_{column}": F.lead(column).over(order) for column in columns})
    return dealt.where(~F.col("_place.guest")).drop("_key", "_above", "_range", "_place")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited copy whose second half comes from the next document.

    Columns: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint`` in
    hexadecimal, and the likeness of the text to its edited copy and to the next document.
    """
    text = F.coalesce("text", F.lit(""))
    rows = with_next(docs.select("doc_id", text.alias("text"), edit_print(text).alias("print")), ["text", "print"])
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.left("text", length - half), F.left("next_text", half))
    rows = rows.select("doc_id", length.cast("long").alias("n_chars"), "print", "next_print", edited.alias("edited"))
    rows = rows.withColumn("edited_print", edit_print(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.lower(F.hex("print")).alias("fingerprint"), F.lower(F.hex("edited_print")).alias("edited_fingerprint"),
        print_likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        print_likeness(F.col("print"), F.col("next_print")).alias("near_next"))
