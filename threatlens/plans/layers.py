"""Writing the raw and curated layers and the extracts other tools read.

Each table lives in its own folder of immutable versions (see
``sources.curated``): a step reads the newest version, computes the next one
and commits it, so a failed run leaves the previous version readable and a
rerun with the same input commits an identical table. Every step returns a
small DataFrame of counts describing what it did.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from threatlens.functions.text import strip
from threatlens.operators.ordering import first_per_key
from threatlens.operators.upsert import current_values, fold_states
from threatlens.plans import analysis, cleaning, enrich, ingest, quality
from threatlens.session import checkpoint_root
from threatlens.sources import curated, snapshots
from threatlens.sources.backups import read_backups
from threatlens.sources.tables import (BREACH_ROWS, BREACHES, BREACHES_SCHEMA, EXPLOITED, KEV_CATALOG, NVD_PAGES,
                                      VENDOR_ALIASES, VULNERABILITIES, WIDTH_LIMITS, read_table)
from threatlens.streaming import feed

CVE_RAW, KEV_RAW, BREACH_RAW = "cve_raw", "kev_raw", "breach_raw"
INDUSTRY_SUMMARY = "industry_summary"
# Date column each curated table is sorted by when written, for row-group skipping.
SORT_KEYS = {VULNERABILITIES: ["publish_date"], EXPLOITED: ["exploitation_date"], BREACHES: ["breach_date"]}
RAW_KEYS = {CVE_RAW: ["cve_id"], KEV_RAW: ["cve_id"], BREACH_RAW: ["organisation", "breach_date"]}


def _table(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


class MatchedRows(NamedTuple):
    """Rows of a table (``o_<column>``) beside the batch rows with their key (``b_<column>``)."""

    rows: DataFrame
    in_old: Column
    in_new: Column
    same: Column  # no value differs
    merged: list[Column]  # the batch row where there is one, else the old row


def match_rows(old: DataFrame, batch: DataFrame, keys: Sequence[str]) -> MatchedRows:
    """Every row of both tables, matched by ``keys``; null keys match each other."""
    columns = batch.columns
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in columns], F.lit(True).alias("_old"))
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in columns], F.lit(True).alias("_new"))
    cond = [o[f"o_{k}"].eqNullSafe(b[f"b_{k}"]) for k in keys]
    in_new, in_old = F.col("_new").isNotNull(), F.col("_old").isNotNull()
    same = F.lit(True)
    for c in columns:
        if c not in keys:
            same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"b_{c}"))
    return MatchedRows(o.join(b, cond, "full_outer"), in_old, in_new, same, [
        F.when(in_new, F.col(f"b_{c}")).otherwise(F.col(f"o_{c}")).alias(c) for c in columns])


def upsert_table(spark: SparkSession, folder: str, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``batch`` (one row per key) into the table in ``folder`` and commit it.

    Batch rows replace whole rows of their key; other rows stay. Returns one
    row: rows_in, inserted, modified (some value changed) and unchanged. A
    rerun with the same batch commits the same rows and counts no change.
    """
    old = curated.read_current(spark, folder)
    if old is None:
        old = spark.createDataFrame([], batch.schema)
    rows, in_old, in_new, same, merged = match_rows(old, batch, keys)
    counts = Observation("upsert")
    # counted while the rows are written
    joined = rows.observe(
        counts, F.count_if(in_new).alias("rows_in"), F.count_if(in_new & ~in_old).alias("inserted"),
        F.count_if(in_new & in_old & ~same).alias("modified"), F.count_if(in_new & in_old & same).alias("unchanged"))
    curated.commit_version(spark, folder, joined.select(*merged))
    found = counts.get
    names = ["rows_in", "inserted", "modified", "unchanged"]
    return spark.createDataFrame([tuple(found[name] for name in names)], ", ".join(f"{name} bigint" for name in names))


def upsert_fields(spark: SparkSession, folder: str, states: DataFrame, spec: feed.UpsertSpec) -> None:
    """Merge field states (see ``UpsertSpec.states``) into the table in ``folder`` and commit it.

    A field that no record of the batch sets keeps its old value.
    """
    names = list(spec.fields)
    states = states.select(*spec.keys, *names)
    old = curated.read_current(spark, folder)
    if old is not None:
        never = F.lit(None)  # comes before every record of the batch
        states = states.unionByName(old.select(*spec.keys, *(
            F.struct(never.cast(states.schema[name].dataType["o"].dataType).alias("o"), F.col(name).alias("v")).alias(name)
            for name in names)))
    curated.commit_version(spark, folder, current_values(fold_states(states, spec.keys, names), spec.keys, names))


def load_backups(spark: SparkSession, path: str, raw_root: str) -> DataFrame:
    """Upsert the records of a JSON backup file, or of all files in a folder, into the raw tables under ``raw_root``.

    Returns per ``dataset`` with a file: ``files``, ``records``, ``malformed`` lines, ``skipped`` records without a
    key, and ``row_count``, the distinct keys among the others.
    """
    records, files = read_backups(spark, path)
    checkpoint_root(spark)
    records = records.checkpoint()  # parsed once for the tables and the counts
    counts = None
    for name, make in feed.RAW_TABLES.items():
        spec = make()
        own = records.where(F.col("topic") == spec.topic)
        upsert_fields(spark, _table(raw_root, name), spec.states(own, F.col("place")), spec)
        row = feed.table_counts(own, spec).select(F.lit(feed.TOPIC_DATASETS[spec.topic]).alias("dataset"), "*")
        counts = row if counts is None else counts.unionByName(row)
    valid = F.col("messages") - F.col("invalid")
    return files.join(counts, "dataset").select("dataset", "files", valid.alias("records"), F.col("invalid").alias("malformed"),
                                                (valid - F.col("applied")).alias("skipped"), "row_count")


def refresh_raw_tables(spark: SparkSession, base_dir: str, raw_root: str) -> DataFrame:
    """Ingest the stored feeds and upsert them into the raw tables under ``raw_root``.

    The raw breach table also keeps ``first_row_no``, the export line where its
    key first appeared, which orders the breach table's numbering.

    Reports per table the records read, those dropped for a blank key, and the
    upsert counts. KEV snapshots with an incomplete envelope add nothing.
    """
    pages = read_table(spark, base_dir, NVD_PAGES)
    catalog = read_table(spark, base_dir, KEV_CATALOG)
    rows = read_table(spark, base_dir, BREACH_ROWS)
    batches = {
        CVE_RAW: ingest.ingest_nvd_feed(pages),
        KEV_RAW: ingest.ingest_kev_catalog(catalog),
        BREACH_RAW: ingest.ingest_breach_export_ordered(rows),
    }
    audit = quality.extraction_audit(pages, catalog, rows)
    feeds = {CVE_RAW: "nvd", KEV_RAW: "kev", BREACH_RAW: "breach"}
    out = None
    for name, batch in batches.items():
        counts = upsert_table(spark, _table(raw_root, name), batch, RAW_KEYS[name])
        seen = audit.filter(F.col("feed") == feeds[name]).select(
            F.col("fetched").alias("records_read"), F.col("skipped").alias("dropped_blank_key"))
        row = _one_row(seen, counts).select(F.lit(name).alias("table_name"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def _one_row(*frames: DataFrame) -> DataFrame:
    """Put the columns of one-row frames side by side.

    Each frame fills its own columns of a union and one aggregation keeps the
    single non-null value per column, so no join is needed.
    """
    columns = [c for f in frames for c in f.columns]
    types = {c: t for f in frames for c, t in f.dtypes}
    parts = [f.select(*[F.col(c) if c in f.columns else F.lit(None).cast(types[c]).alias(c) for c in columns])
             for f in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.agg(*[F.max(c).alias(c) for c in columns])


def read_raw(spark: SparkSession, raw_root: str, name: str) -> DataFrame:
    df = curated.read_current(spark, _table(raw_root, name))
    if df is None:
        raise FileNotFoundError(f"no committed version of raw table {name} under {raw_root}")
    return df


def _width_checked(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    return curated.split_by_width(df, WIDTH_LIMITS[table])


def _load_row(table: str, batch: DataFrame) -> DataFrame:
    """Attempted, written and rejected rows of a batch, counted in one pass."""
    fits = curated.fits_widths(WIDTH_LIMITS[table], batch.columns)
    return batch.agg(F.count(F.lit(1)).alias("attempted"), F.count_if(fits).alias("written")) \
        .select(F.lit(table).alias("table_name"), "attempted", "written",
                (F.col("attempted") - F.col("written")).alias("rejected"))


def refresh_curated_tables(spark: SparkSession, base_dir: str, raw_root: str, curated_root: str,
                           minimums: dict[str, int] | None = None) -> DataFrame:
    """Clean the raw tables into the three curated tables under ``curated_root``.

    Stops before writing anything when a raw table is below its minimum row
    count, or when no CVE row survives cleaning. Rows wider than the column
    limits are rejected and counted. The CVE and catalogue tables take the
    cleaned rows as upserts by ``cve_id`` (the catalogue keeps each CVE's first
    name); the breach table is replaced whole, unless cleaning left no row, in
    which case the old table stays. See ``load_curated`` for the report.
    """
    cve_raw, kev_raw = read_raw(spark, raw_root, CVE_RAW), read_raw(spark, raw_root, KEV_RAW)
    breach_raw = read_raw(spark, raw_root, BREACH_RAW)
    gate = quality.row_count_gate({CVE_RAW: cve_raw, KEV_RAW: kev_raw, BREACH_RAW: breach_raw},
                                  minimums or quality.ROW_MINIMUMS)
    quality.require_gate(gate)
    return load_curated(spark, cve_raw, kev_raw, breach_raw, read_table(spark, base_dir, VENDOR_ALIASES),
                        curated_root)


def load_curated(spark: SparkSession, cve_raw: DataFrame, kev_raw: DataFrame, breach_raw: DataFrame,
                 aliases: DataFrame, curated_root: str) -> DataFrame:
    """Clean raw tables, load the three curated tables and rebuild the industry summary.

    Returns attempted, written and rejected rows per table and the rows it holds afterwards.
    """
    # Each cleaned table is checked, written and counted; store it once for all three.
    checkpoint_root(spark)
    vulns = cleaning.clean_vulnerabilities(cve_raw, aliases).checkpoint()
    if vulns.isEmpty():
        raise ValueError("no CVE row survived cleaning; the curated tables were left unchanged")
    exploited = cleaning.clean_exploited(kev_raw, aliases).checkpoint()
    breaches = cleaning.distinct_breaches(breach_raw).checkpoint()
    counts = []
    for table, batch, keep_old in [(VULNERABILITIES, vulns, ()), (EXPLOITED, exploited, ("vulnerability_name",))]:
        update = [c for c in batch.columns if c not in ("cve_id", *keep_old)]
        counts += load_batch(spark, _table(curated_root, table), batch, table, update, keep_old).collect()
    accepted, _ = _width_checked(breaches, BREACHES)
    curated.replace_table(spark, _table(curated_root, BREACHES), cleaning.number_breaches(accepted), SORT_KEYS[BREACHES])
    counts += _load_row(BREACHES, breaches).collect()
    write_industry_summary(spark, curated_root)
    counts.append((INDUSTRY_SUMMARY, 1, 1, 0))
    rows = []
    for name, *figures in counts:
        table = curated.read_current(spark, _table(curated_root, name))
        rows.append((name, *figures, table.count() if table is not None else 0))
    return spark.createDataFrame(
        rows, "table_name string, attempted bigint, written bigint, rejected bigint, row_count bigint")


def raw_from_messages(log: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The raw CVE, KEV and breach tables that a message log describes, ready for ``load_curated``.

    Keys and breach fields are trimmed and null breach fields become empty. Rows count in the order of their
    key's first message, so of those that share a trimmed ``cve_id`` the first stays.
    """
    tables = []
    for spec in (feed.cve_upsert(), feed.kev_upsert()):
        rows = current_values(spec.states(log), [*spec.keys, "first"], list(spec.fields))
        tables.append(first_per_key(rows.withColumn("cve_id", strip(F.col("cve_id"))), ["cve_id"], ["first"]).drop("first"))
    spec = feed.breach_upsert()
    rows = current_values(spec.states(log), [*spec.keys, "first"], list(spec.fields))
    texts = [strip(F.coalesce(name, F.lit(""))).alias(name) for name in (*spec.keys, *spec.fields)]
    return *tables, rows.select(*texts, F.col("first").alias("first_row_no"))


def load_batch(spark: SparkSession, folder: str, batch: DataFrame, table: str, update: Sequence[str],
               keep_old: Sequence[str] = ()) -> DataFrame:
    """Merge a cleaned batch into a curated table by ``cve_id`` and commit the new state.

    Over-wide rows are rejected. Returns attempted, written and rejected rows.
    The old version stays readable until the new one is committed, and the
    same batch applied twice gives the same table.
    """
    accepted, _ = _width_checked(batch, table)
    old = curated.read_current(spark, folder)
    state = accepted if old is None else curated.merge_by_key(old, accepted, "cve_id", list(update),
                                                              keep_old=list(keep_old))
    curated.commit_version(spark, folder, state, SORT_KEYS.get(table, ()))
    return _load_row(table, batch)


def write_industry_summary(spark: SparkSession, curated_root: str) -> str:
    """Rebuild the per-industry summary from the curated tables and commit it as a new version."""
    breaches = curated.read_current(spark, _table(curated_root, BREACHES))
    if breaches is None:
        breaches = spark.createDataFrame([], BREACHES_SCHEMA)
    vulns = curated.read_current(spark, _table(curated_root, VULNERABILITIES))
    summary = analysis.industry_summary(breaches, vulns).withColumn("updated_at", F.current_timestamp())
    return curated.commit_version(spark, _table(curated_root, INDUSTRY_SUMMARY), summary)


def write_merged_extracts(spark: SparkSession, base_dir: str, folder: str) -> dict[str, str]:
    """The merged CVE table, its exploited rows and its lag rows as headed CSV under ``folder``.

    The merged table is also written as Parquet (``merged``) for the graph jobs.
    """
    merged = enrich.exploit_windows(read_table(spark, base_dir, VULNERABILITIES),
                                    read_table(spark, base_dir, EXPLOITED))
    merged.write.mode("errorifexists").parquet(f"{folder}/merged")
    merged = spark.read.parquet(f"{folder}/merged")
    return snapshots.export_csv({"merged_cve_kev": merged, "exploited_only": enrich.exploited_extract(merged),
                                 "time_to_exploit": enrich.time_to_exploit_extract(merged)}, folder)
