"""The stored feeds as messages on their topics, with a JSON backup of each feed.

A value that can't be read becomes null in its record, so a broken one never stops the run. Backups hold the
published records in feed order, a record on each line; ``layers.load_backups`` reads them again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from threatlens.functions.text import blank
from threatlens.plans import ingest
from threatlens.streaming import feed


def feed_records(pages: DataFrame, catalog: DataFrame, rows: DataFrame) -> DataFrame:
    """Every record of the three feeds with its topic, place and key, and its converted fields as JSON."""
    def records(topic: str, converted: DataFrame, source: str, position: Column, columns: list[str]) -> DataFrame:
        value = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
        return converted.select(F.lit(topic).alias("topic"), F.col(source).alias("source_id"),
                                position.cast("int").alias("position"), F.col(columns[0]).alias("key"), value.alias("value"))

    return (records(feed.CVE_TOPIC, ingest.flatten_nvd_items(ingest.nvd_items(pages)), "page_id", F.col("pos") + 1,
                    ingest.CVE_RAW_COLUMNS)
            .unionByName(records(feed.KEV_TOPIC, ingest.kev_entries(catalog), "snapshot_id", F.col("pos") + 1,
                                 ingest.KEV_RAW_COLUMNS))
            .unionByName(records(feed.BREACH_TOPIC, ingest.breach_export_lines(rows), "row_no", F.lit(1),
                                 ingest.BREACH_RAW_COLUMNS)))


def publish_feeds(spark: SparkSession, records: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write records that have a key to ``<folder>/messages`` and to a backup ``<folder>/<dataset>`` for each feed.

    Returns the written messages, and per ``topic`` the records ``fetched``, ``published``, ``skipped`` for want of
    a key and ``failed``, which are those without a value.
    """
    counts = Observation("feeds")
    skipped, failed = blank(F.col("key")), ~blank(F.col("key")) & F.col("value").isNull()
    figures = []
    for topic, dataset in feed.TOPIC_DATASETS.items():
        own = F.col("topic") == topic
        figures += [F.count_if(own).alias(f"{dataset}_fetched"), F.count_if(own & skipped).alias(f"{dataset}_skipped"),
                    F.count_if(own & failed).alias(f"{dataset}_failed")]
    # counted while the messages are written
    records.observe(counts, *figures).where(~skipped & ~failed).write.parquet(f"{folder}/messages")
    sent = spark.read.schema(records.schema).parquet(f"{folder}/messages")
    found, report = counts.get, []
    for topic, dataset in feed.TOPIC_DATASETS.items():
        fetched, without_key, broken = (found[f"{dataset}_{name}"] for name in ("fetched", "skipped", "failed"))
        report.append((topic, fetched, fetched - without_key - broken, without_key, broken))
        # the name of a backup's files tells what they hold
        sent.where(F.col("topic") == topic).orderBy("source_id", "position").select("value").write.option(
            "mapreduce.output.basename", dataset).text(f"{folder}/{dataset}")
    return sent, spark.createDataFrame(
        report, "topic string, fetched bigint, published bigint, skipped bigint, failed bigint")
