"""From raw documents to packed training sequences.

Toxic documents and those without a language go, one document of each group of
exact and near copies stays, and what is left is packed. Each stage takes the
documents its predecessor kept and returns them with the same columns; the last
returns the packed pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm import exact_dedup, language, packing, simhash, toxicity
from threatlens.llm.common import held_out, open_table
from threatlens.llm.queries import TOXIC
from threatlens.llm.tokens import read_vocabulary
from threatlens.session import fresh_folder


def _keep(docs: DataFrame, value: Column, condition: str) -> DataFrame:
    """The documents whose ``value`` meets the condition, all columns as they were."""
    return docs.select(F.struct("*").alias("doc"), value.alias("value")).where(condition).select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject; null and empty texts stay."""
    model = toxicity.learn(docs.where(~held_out(F.col("doc_id"))), open_table(spark, sf_dir, "labels"))
    return _keep(docs, toxicity.toxicity(F.col("text"), model), f"value < {TOXIC}")


def keep_spoken(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognised language; those without any letter go."""
    trees = language.learn(docs.where(~held_out(F.col("doc_id"))))
    if trees is None:  # no labelled text to learn from, so nothing can be rejected
        return docs
    return _keep(docs, language.predict(F.col("text"), trees), "value.lang_pred != 'und'")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as pieces in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, read_vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("language", keep_spoken),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each stage's result is stored for the next one."""
    docs = open_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        folder = fresh_folder(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return STAGES[-1][1](spark, docs, sf_dir)
