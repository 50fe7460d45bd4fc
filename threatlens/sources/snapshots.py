"""JSON snapshots and headed CSV exports that read back to the same rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def _keeps_first_column(schema: T.StructType):
    """An always-true test on the first data column.

    Spark refuses scans of raw JSON that need only the corrupt-record column,
    which a count over a filter on that column would; this keeps a data column
    in the scan.
    """
    first = F.col(schema.fieldNames()[0]).cast("string")
    return F.length(F.concat_ws("", first)) >= 0


def _malformed(schema: T.StructType):
    """Rows holding a malformed line or document (which may keep partly parsed fields)."""
    return F.col(CORRUPT).isNotNull() & _keeps_first_column(schema)


def _well_formed(schema: T.StructType):
    return F.col(CORRUPT).isNull() & _keeps_first_column(schema)


def write_json_snapshot(df: DataFrame, folder: str) -> None:
    """UTF-8 JSON Lines with every column, nulls written explicitly."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").option("encoding", "UTF-8").json(folder)


def read_json_snapshot(spark: SparkSession, folder: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Rows read back with ``schema``, and the malformed lines (``_corrupt_record``)."""
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    raw = spark.read.schema(with_corrupt).option("mode", "PERMISSIVE") \
        .option("columnNameOfCorruptRecord", CORRUPT).json(folder)
    good = raw.filter(_well_formed(schema)).drop(CORRUPT)
    bad = raw.filter(_malformed(schema)).select(*schema.fieldNames(), CORRUPT)
    return good, bad


# Keeps spaces, quotes and line breaks. A null is an empty field and empty text a quoted one.
CSV_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Text that no field holds; any other mark than '' lets Spark tell empty text from null when it reads.
NO_TEXT = "\u0001"


def write_csv(df: DataFrame, folder: str) -> None:
    """Headed CSV files in a new folder, read back unchanged by ``read_csv``."""
    df.write.mode("errorifexists").options(**CSV_FORMAT).csv(folder)


def export_csv(results: Mapping[str, DataFrame], folder: str, skip_empty: bool = False) -> dict[str, str]:
    """Write each result as headed CSV under ``folder/<name>``.

    Empty results get a header only, or are left out with ``skip_empty`` (as
    graph exports do).
    """
    paths = {}
    for name, df in results.items():
        if skip_empty and df.isEmpty():
            continue
        path = f"{folder}/{name}"
        write_csv(df, path)
        paths[name] = path
    return paths


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a folder written by ``write_csv``."""
    return spark.read.options(**CSV_FORMAT, multiLine=True, nullValue=NO_TEXT).schema(schema).csv(path)


def exported_row_counts(spark: SparkSession, paths: Mapping[str, str],
                        schemas: Mapping[str, T.StructType]) -> DataFrame:
    """One row per exported result: its name and the rows read back from its file."""
    parts = [read_csv(spark, path, schemas[name]).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("result"), "row_count") for name, path in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
