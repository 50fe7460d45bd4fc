"""Records of JSON backup files, whatever their layout, name ending or size.

A file is one JSON document, an array of records or a single record over any number of
lines, or else holds a record on each line. What its text says decides, not its name. Each
record keeps all its fields as text, so one that sets a field to null differs from one that
leaves it out. A file that is no whole document is read by lines, so a broken one loses only
its broken lines and never stops the others.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.functions.text import strip
from threatlens.session import is_folder, list_names
from threatlens.streaming import feed

# Starts of file names that name the dataset; other files hold CVE records.
PREFIXES = {"kev": "kev", "breach": "breach"}
DEFAULT_DATASET = "cve"
BROKEN = "_corrupt_record"


def dataset_of(file_name: Column) -> Column:
    """The dataset that a backup file holds, by the start of its name."""
    named = [F.when(F.lower(file_name).startswith(prefix), dataset) for prefix, dataset in PREFIXES.items()]
    return F.coalesce(*named, F.lit(DEFAULT_DATASET))


def _file_name() -> Column:
    """The name of the file that a row comes from; Spark gives it as part of an address."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("file_name")


def _literally(path: str) -> str:
    """The path with signs escaped that would match other names."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def _documents(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Records of files that hold one document; ``_corrupt_record`` is filled where they don't."""
    names = sorted({name for make in feed.RAW_TABLES.values() for name in (*make().keys, *make().fields)})
    # fields as variants: one that is left out is null, one that is set to null is not
    schema = ", ".join(f"{name} variant" for name in names) + f", {BROKEN} string"
    rows = (spark.read.schema(schema).option("multiLine", True).option("columnNameOfCorruptRecord", BROKEN)
            .option("allowSingleQuotes", False).json(list(map(_literally, paths))))
    fields = F.array(*(F.when(F.col(name).isNotNull(), F.struct(
        F.lit(name).alias("key"), F.try_variant_get(name, "$", "string").alias("value"))) for name in names))
    return rows.select(_file_name(), BROKEN,
                       F.lit(0).cast("long").alias("block"), F.monotonically_increasing_id().alias("row"),
                       F.map_from_entries(F.filter(fields, lambda field: field.isNotNull())).alias("_fields"))


def _lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines that are not blank, with their place in the file."""
    return spark.read.text(list(map(_literally, paths))).select(
        _file_name(), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"),
        "value").where(strip(F.col("value")) != "")


def _layouts(spark: SparkSession, path: str) -> tuple[list[str], list[str], DataFrame]:
    """Paths of the documents and of the files with a record on each line, and the number of files by dataset."""
    folder, _, name = path.rstrip("/").rpartition("/")
    names = list_names(spark, path) if is_folder(spark, path) else [name]
    folder = path.rstrip("/") if is_folder(spark, path) else folder
    # as Spark does, leave out hidden files
    listed = {name: f"{folder}/{name}" for name in names if name[0] not in "._"}
    place, end = F.struct("block", "row"), F.right(strip(F.col("value")), F.lit(1))
    ends = _lines(spark, list(listed.values())).groupBy("file_name").agg(
        F.min_by("value", place).alias("value"), F.max_by(end, place).alias("last"), F.count("*").alias("lines"))
    start = F.left(F.ltrim("value"), F.lit(1))
    # a first line that is a whole value of its own is a document only if nothing follows
    whole = F.when(F.col("lines") > 1, F.try_parse_json("value").isNotNull()).otherwise(start == "{")
    maybe = ends.where(~whole & (((start == "[") & (F.col("last") == "]")) | ((start == "{") & (F.col("last") == "}"))))
    documents = {row["file_name"] for row in maybe.select("file_name").collect()}
    if documents:
        tried = _documents(spark, [listed[name] for name in documents])
        # Spark reads the broken text only together with some field
        broken = tried.where(f"{BROKEN} IS NOT NULL AND size(_fields) >= 0")
        documents -= {row["file_name"] for row in broken.select("file_name").distinct().collect()}
    files = spark.createDataFrame([(name,) for name in listed], "file_name string")
    return ([listed[name] for name in sorted(documents)], [listed[name] for name in sorted(listed.keys() - documents)],
            files.groupBy(dataset_of(F.col("file_name")).alias("dataset")).agg(F.count("*").alias("files")))


def read_backups(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Records and malformed lines of a backup file or of all files in a folder, and the number of files.

    Records look like logged messages: ``topic``, ``reason`` (null unless the line is malformed) and ``_fields``,
    with ``dataset`` and ``place``, which orders them by file name and place in the file. The second result has the
    number of ``files`` of each ``dataset``.
    """
    documents, others, files = _layouts(spark, path)
    columns = ["file_name", "block", "row", "_fields"]
    parts = [_documents(spark, documents).select(*columns)] if documents else []
    parts += [feed.decode(_lines(spark, others)).select(*columns)] if others else []
    records = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    topics = {dataset: topic for topic, dataset in feed.TOPIC_DATASETS.items()}
    dataset = dataset_of(F.col("file_name"))
    topic = F.coalesce(*(F.when(dataset == name, topic) for name, topic in topics.items()))
    return records.select(topic.alias("topic"), dataset.alias("dataset"),
                          F.when(F.col("_fields").isNull(), "invalid_json").alias("reason"), "_fields",
                          F.struct("file_name", "block", "row").alias("place")), files
