"""Canonical vendor names for raw vendor spellings.

Each distinct spelling is mapped once and joined back. Matches between a spelling and
the names it contains, or that contain it, are equi-joins on pieces of text: only pieces
as long as some name, or some spelling, are looked up, whatever the number of aliases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.functions.text import blank, printable, strip, title_case
from threatlens.session import checkpoint_root

# Company suffixes removed from the end of a name (up to three times), each the
# last word after a space or comma, in any case, with an optional final dot.
COMPANY_SUFFIXES = [
    "ltd", "limited", "llc", "llp", "inc", "incorporated", "corp", "corporation",
    "gmbh", "ag", "s.a", "b.v", "plc", "co", "company", "group", "holding", "holdings",
    "international", "technologie", "technologies", "software", "solution", "solutions",
    "service", "services", "system", "systems", "network", "networks",
]
SUFFIX_PATTERN = ("(?i)[ ,]+(" + "|".join(s.replace(".", r"\.") for s in COMPANY_SUFFIXES)
                  + r")\.?$")
MAX_SUFFIXES = 3
UNKNOWN = "Unknown"

EXACT, SUBSTRING, FALLBACK = "exact", "substring", "fallback"


def vendor_key(raw: Column) -> Column:
    """Lower-cased name without non-printables, company suffixes or repeated spaces."""
    text = strip(printable(raw))
    for _ in range(MAX_SUFFIXES):
        text = F.regexp_replace(text, SUFFIX_PATTERN, "")
    return F.lower(F.regexp_replace(text, r"\s+", " "))


def _explode_pieces(rows: DataFrame, column: str, lengths: Column, out: str) -> DataFrame:
    """A row for each distinct piece of the column's text that is as long as one of ``lengths``."""
    text = F.col(column)
    rows = rows.withColumn("_length", F.explode(lengths)).where(F.col("_length") <= F.char_length(text))
    starts = F.sequence(F.lit(1), F.char_length(text) - F.col("_length") + 1)
    found = F.array_distinct(F.transform(starts, lambda start: F.substring(text, start, F.col("_length"))))
    return rows.withColumn(out, F.explode(found)).drop("_length")


def _lengths(rows: DataFrame, column: str) -> Column:
    """The lengths that occur in a column; never more than the longest has characters."""
    return F.coalesce(rows.select(F.collect_set(F.char_length(column))).scalar(), F.array().cast("array<int>"))


def vendor_mapping(spellings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map distinct spellings ``raw_vendor`` to ``canonical_vendor`` and ``stage``.

    Stages: ``exact`` (alias table hit), ``substring`` (the longest canonical
    name that contains the key or is contained in it, ties to the smaller
    name), ``fallback`` (title case of the key); null for blank input, which
    maps to Unknown.
    """
    # stored, as every step below starts from the few distinct spellings
    checkpoint_root(spellings.sparkSession)
    names = spellings.select("raw_vendor").distinct().withColumn("key", vendor_key(F.col("raw_vendor"))).checkpoint()
    known = names.join(aliases.select(F.col("alias").alias("key"), F.col("canonical").alias("exact")), "key", "left")
    keys = known.where("exact IS NULL AND key IS NOT NULL").select("key").distinct()
    canon = aliases.select(F.col("canonical").alias("name")).distinct().withColumn("text", F.lower("name"))
    in_key = _explode_pieces(keys, "key", _lengths(canon, "text"), "text").join(canon, "text")
    in_name = _explode_pieces(canon, "text", _lengths(keys, "key"), "key").join(keys, "key")
    longest = F.min_by("name", F.struct(-F.char_length("text"), "name"))
    best = in_key.select("key", "name", "text").unionByName(in_name.select("key", "name", "text")).groupBy("key").agg(
        longest.alias("part"))
    is_blank, exact, part = blank(F.col("raw_vendor")), F.col("exact"), F.col("part")
    return known.join(best, "key", "left").select(
        "raw_vendor",
        F.when(is_blank, UNKNOWN).otherwise(F.coalesce(exact, part, title_case(F.col("key")))).alias("canonical_vendor"),
        F.when(is_blank, F.lit(None)).when(exact.isNotNull(), EXACT).when(part.isNotNull(), SUBSTRING)
        .otherwise(FALLBACK).alias("stage"))


def canonicalise_column(df: DataFrame, col: str, aliases: DataFrame, out: str, stage: str | None = None) -> DataFrame:
    """Add ``out`` (and optionally ``stage``) holding the canonical vendor of ``col``."""
    mapping = vendor_mapping(df.select(F.col(col).alias("raw_vendor")), aliases).where("raw_vendor IS NOT NULL").select(
        F.col("raw_vendor").alias("_raw"), F.col("canonical_vendor").alias("_canonical"), F.col("stage").alias("_stage"))
    joined = df.join(mapping, df[col] == mapping["_raw"], "left").withColumn(out, F.coalesce("_canonical", F.lit(UNKNOWN)))
    if stage:
        joined = joined.withColumn(stage, F.col("_stage"))
    return joined.drop("_raw", "_canonical", "_stage")
