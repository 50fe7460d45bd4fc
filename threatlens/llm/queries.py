"""The text operators applied to stored tables, each a function of a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm import (edit_prints, exact_dedup, html_text, language, packing, pieces, repetition, resampling,
                            sharding, simhash, token_counts, toxicity)
from threatlens.llm.common import held_out, open_table
from threatlens.llm.tokens import read_vocabulary

#: Scores from here on count as toxic.
TOXIC = 0.3


def context_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents and tokens kept under every context limit."""
    docs = open_table(spark, base_dir, "documents")
    return token_counts.limit_report(token_counts.length_histogram(docs, read_vocabulary()))


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every stored page."""
    pages = open_table(spark, base_dir, "pages").select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return packing.pack_documents(open_table(spark, base_dir, "documents"), read_vocabulary())


def encoded_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of every document and whether they decode to its text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoded = open_table(spark, base_dir, "documents").select(
        "doc_id", pieces.encode_checked(F.col("text"), model).alias("found"))
    return encoded.select("doc_id", F.size("found.ids").alias("n_pieces"), "found.ids", "found.restored")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes; equal texts stay together unless they exceed a shard."""
    placed = sharding.shard_documents(open_table(spark, base_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of equal texts and the one that stays."""
    return exact_dedup.copy_groups(open_table(spark, base_dir, "documents"))


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = open_table(spark, base_dir, "documents")
    trees = language.learn(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language.predict(F.col("text"), trees).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = open_table(spark, base_dir, "documents")
    model = toxicity.learn(docs.where(~held_out(F.col("doc_id"))), open_table(spark, base_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of near copies."""
    found = simhash.near_groups(open_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def edit_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edit fingerprints of every document, its edited copy and their likeness."""
    return edit_prints.compare_with_edits(open_table(spark, base_dir, "documents"))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the documents drawn for their likeness to the benchmark texts, with every document's weight."""
    return resampling.resample(open_table(spark, base_dir, "documents"), open_table(spark, base_dir, "benchmark"))


def repetition_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """What repeats within each document and whether the quality rules keep it."""
    found = repetition.judge_repetition(open_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words",
                        "longest_repeat", "base_failed", "kept")
