"""Data-quality audits: null profiles, extraction and load counts, feed overlap.

Every audit is a single aggregate (or a few, joined as one-row scalar
subqueries), so it scans each table once and moves only counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.functions.counts import record_count
from threatlens.functions.numbers import round_ratio
from threatlens.functions.text import blank, digest
from threatlens.operators.ordering import with_previous
from threatlens.plans import ingest
from threatlens.session import checkpoint_root


def profile_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each table: rows, nulls and null share ('' is not null)."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(df.columns)]
        stats = df.agg(*aggs)
        stack = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("null_count"))
            for i, c in enumerate(df.columns)])).alias("s")
        parts.append(stats.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"), stack))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", F.col("s.column_name").alias("column_name"), "row_count",
        F.col("s.null_count").alias("null_count"),
        F.when(F.col("row_count") == 0, F.lit(0.0))
        .otherwise(F.col("s.null_count") * 100.0 / F.col("row_count")).cast("double").alias("null_pct"))


def extraction_audit(pages: DataFrame, catalog: DataFrame, rows: DataFrame) -> DataFrame:
    """Per feed: records fetched, published, skipped for a blank key, failed."""
    nvd = pages.select(F.explode("vulnerabilities.cve.id").alias("k"))
    kev = ingest.valid_snapshots(catalog).select(F.explode("vulnerabilities.cveID").alias("k"))
    breach = rows.select(F.col("organization_name").alias("k"))

    def audit(name: str, keys: DataFrame) -> DataFrame:
        return keys.agg(F.count(F.lit(1)).alias("fetched"),
                        F.count_if(blank(F.col("k"))).alias("skipped")) \
            .select(F.lit(name).alias("feed"), "fetched",
                    (F.col("fetched") - F.col("skipped")).alias("published"),
                    "skipped", F.lit(0).cast("bigint").alias("failed"))

    return audit("nvd", nvd).unionByName(audit("kev", kev)).unionByName(audit("breach", breach))


# Minimum row counts of the raw tables before cleaning may run.
ROW_MINIMUMS = {"cve_raw": 100, "kev_raw": 100, "breach_raw": 10}


def row_count_gate(raw_tables: dict[str, DataFrame], minimums: dict[str, int] = ROW_MINIMUMS) -> DataFrame:
    """Per raw table: its row count, the minimum and whether it passes."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(minimums[name]).cast("bigint").alias("minimum"))
        for name, df in raw_tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("row_count") >= F.col("minimum"))


def require_gate(gate: DataFrame) -> None:
    """Stop downstream jobs when any raw table is below its minimum."""
    failed = [r["table_name"] for r in gate.filter(~F.col("passed")).select("table_name").collect()]
    if failed:
        raise RuntimeError(f"raw tables below their minimum row count: {', '.join(failed)}")


def load_audit(rows: DataFrame) -> DataFrame:
    """Upsert of the breach export into an empty raw table, line by line in order.

    A line is skipped (blank organisation), inserted (new key), modified (a
    value differs from the key's previous line) or unchanged.
    """
    # only a digest of each line's values is shuffled, not its texts
    values = F.col("_values")
    lines = ingest.breach_export_lines(rows).select(
        *ingest.BREACH_KEYS, "row_no", digest(*[F.col(c) for c in ingest.BREACH_RAW_COLUMNS]).alias("_values"))
    with_prev = with_previous(lines, ingest.BREACH_KEYS, "row_no", values, "_prev")
    kept, known = F.col("organisation") != "", F.col("_prev").isNotNull()
    same = F.col("_prev").eqNullSafe(values)
    return with_prev.agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(kept & ~known).alias("inserted"),
                         F.count_if(kept & known & ~same).alias("modified"),
                         F.count_if(kept & known & same).alias("unchanged"),
                         F.count_if(~kept).alias("skipped"), F.lit(0).cast("bigint").alias("errors"))


def cve_kev_overlap(cve_raw: DataFrame, kev_raw: DataFrame, samples: int = 5) -> DataFrame:
    """How many catalogue ids the NVD feed knows, with the smallest unmatched ids."""
    # stored, as both the counts and the sample read it
    checkpoint_root(cve_raw.sparkSession)
    ids = cve_raw.select("cve_id", F.lit(False).alias("listed")).unionByName(
        kev_raw.select("cve_id", F.lit(True).alias("listed"))).filter(F.col("cve_id").isNotNull())
    listed = ids.groupBy("cve_id").agg(F.bool_or("listed").alias("listed"), F.bool_or(~F.col("listed")).alias("known")) \
        .filter("listed").select("cve_id", "known").checkpoint()
    sample = listed.filter(~F.col("known")).orderBy("cve_id").limit(samples).agg(
        F.sort_array(F.collect_list("cve_id")).alias("ids")).select("ids").scalar()
    total = F.count(F.lit(1))
    matched = F.count_if(F.col("known"))
    return listed.agg(total.alias("kev_total"), matched.alias("matched"),
                       (total - matched).alias("unmatched"),
                       round_ratio(matched, total, 1, scale=100).alias("overlap_pct")) \
        .withColumn("sample_unmatched", F.coalesce(sample, F.array().cast("array<string>")))


def vendor_name_comparison(cve_raw: DataFrame, kev_raw: DataFrame, top: int = 20) -> DataFrame:
    """The most frequent raw vendor spellings of each feed, side by side by rank."""
    def ranked(spellings: DataFrame, side: str) -> DataFrame:
        counts = spellings.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
        top_rows = counts.orderBy(F.desc("n"), "v").limit(top)
        w = Window.orderBy(F.desc("n"), "v")
        return top_rows.select(F.row_number().over(w).cast("int").alias("rank"),
                               F.col("v").alias(f"vendor_{side}"), F.col("n").alias(f"count_{side}"))

    nvd = cve_raw.select(F.explode("vendors").alias("v"))
    kev = kev_raw.select(F.col("vendor").alias("v")).filter(F.col("v").isNotNull())
    return ranked(nvd, "nvd").join(ranked(kev, "kev"), "rank", "full_outer") \
        .select("rank", "vendor_nvd", "count_nvd", "vendor_kev", "count_kev").orderBy("rank")


def raw_industry_counts(rows: DataFrame) -> DataFrame:
    """Raw breach lines per organisation type as given, with parsed record counts."""
    return rows.groupBy("organization_type").agg(
        F.count("organization_name").alias("breach_count"),
        F.coalesce(F.sum(record_count(F.col("records_impacted"))), F.lit(0)).cast("bigint")
        .alias("records_exposed"))
