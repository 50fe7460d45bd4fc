"""Raw tables to the curated tables, and the rule outputs behind them.

Vendor canonicalisation maps each distinct spelling once and joins back on
the spelling; dates, sectors and record counts are column expressions, so
the cleaners are single narrow passes apart from deduplication, which is a
keyed ``min`` over each row's ingest order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.functions.counts import parse_record_count, record_count
from threatlens.functions.dates import FAILED, SKIPPED, SUCCESS, with_parsed_date
from threatlens.functions.industries import with_sector
from threatlens.functions.text import blank, strip
from threatlens.functions.vendors import (EXACT, FALLBACK, SUBSTRING, canonicalise_column,
                                          vendor_mapping)
from threatlens.operators.ordering import first_per_key, number_rows

MAX_DESCRIPTION = 2000
MAX_ACTION = 1000
MAX_ORGANISATION = 500
# Organisation names that stand for "no organisation" (any case).
NO_ORGANISATION = ["", "unknown", "n/a", "-"]


def standardise_dates(rows: DataFrame) -> DataFrame:
    """Each breach line's reported date: parsed date, detected format and outcome."""
    parsed = with_parsed_date(rows.select("row_no", F.col("reported_date").alias("raw")), "raw",
                              "parsed_date", "format", "status")
    return parsed.select("row_no", "raw", "parsed_date", "format", "status")


def date_audit(rows: DataFrame) -> DataFrame:
    """Counts of date parsing outcomes over all breach lines."""
    status = F.col("status")
    parsed = with_parsed_date(rows.select("reported_date"), "reported_date", "_date", status_out="status")
    return parsed.agg(F.count(F.lit(1)).alias("total"),
                    F.count_if(status == SUCCESS).alias("success"),
                    F.count_if(status == FAILED).alias("failed"),
                    F.count_if(status == SKIPPED).alias("skipped"))


def kev_vendor_spellings(catalog: DataFrame) -> DataFrame:
    """``vendorProject`` of every entry of every snapshot, repeats kept."""
    return catalog.select(F.explode("vulnerabilities").alias("e")) \
        .select(F.col("e.vendorProject").alias("raw_vendor"))


def canonicalise_vendors(catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each distinct raw KEV vendor spelling with its canonical name and stage."""
    return vendor_mapping(kev_vendor_spellings(catalog), aliases)


def vendor_audit(catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Canonicalisation outcomes by stage over every catalogue entry."""
    spellings = kev_vendor_spellings(catalog)
    per_spelling = spellings.groupBy("raw_vendor").agg(F.count(F.lit(1)).alias("n"))
    mapping = vendor_mapping(spellings, aliases).withColumnRenamed("raw_vendor", "m_raw")
    mapped = per_spelling.join(mapping, per_spelling["raw_vendor"].eqNullSafe(mapping["m_raw"]), "left")
    n = F.col("n")
    stage = F.col("stage")
    return mapped.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum(F.when(stage == EXACT, n)), F.lit(0)).cast("bigint").alias("exact"),
        F.coalesce(F.sum(F.when(stage == SUBSTRING, n)), F.lit(0)).cast("bigint").alias("substring"),
        F.coalesce(F.sum(F.when(stage == FALLBACK, n)), F.lit(0)).cast("bigint").alias("fallback"),
        F.coalesce(F.sum(F.when(stage.isNull(), n)), F.lit(0)).cast("bigint").alias("null"),
    )


def canonicalise_vendor_lists(cve_raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each CVE's vendor list mapped element by element, first occurrence kept."""
    elements = cve_raw.select("cve_id", F.posexplode_outer("vendors").alias("pos", "raw"))
    mapped = canonicalise_column(elements, "raw", aliases, "canonical")
    items = F.array_sort(F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", "canonical"))))
    return mapped.groupBy("cve_id").agg(items.alias("items")).select(
        "cve_id", F.array_distinct(F.col("items.canonical")).alias("canonical_vendors"))


def classify_industries(rows: DataFrame) -> DataFrame:
    """Each breach line's organisation type mapped to a sector."""
    raw = rows.select("row_no", F.col("organization_type").alias("raw"))
    return with_sector(raw, "raw", "sector")


def standardise_record_counts(rows: DataFrame) -> DataFrame:
    """Each breach line's free-text records figure as a count and the rule used."""
    p = parse_record_count(F.col("records_impacted"))
    return rows.select("row_no", F.col("records_impacted").alias("raw"),
                       p.getField("records").alias("records"), p.getField("rule").alias("rule"))


# Display labels for leftover unknown and code-like categories.
INDUSTRY_LABELS = {"Unknown": "All Others", "unknown": "All Others", "Unkn": "All Others",
                   "Bsr": "Business / Services"}
BREACH_TYPE_LABELS = {"Unknown": "All Others", "unknown": "All Others", "Unkn": "All Others",
                      "UNKN": "All Others"}


def relabel_categories(breaches: DataFrame) -> DataFrame:
    """Breach rows with display labels; rows are not regrouped."""
    def relabel(col: str, labels: dict[str, str]):
        m = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
        return F.coalesce(F.try_element_at(m, F.col(col)), F.col(col))

    return breaches.select("id", relabel("industry", INDUSTRY_LABELS).alias("industry_label"),
                           relabel("breach_type", BREACH_TYPE_LABELS).alias("breach_type_label"))


def _score(raw):
    return F.when(raw.between(0, 10), F.bround(raw, 1).cast("decimal(4,1)"))


def cve_rows_to_clean(cve_raw: DataFrame) -> DataFrame:
    """Raw CVE rows that pass the row filter (a non-blank id)."""
    return cve_raw.filter(~blank(F.col("cve_id")))


def clean_vulnerabilities(cve_raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Raw CVE rows to the curated table: checked scores, canonical vendor, dates.

    The raw table already holds one row per ``cve_id``, so no deduplication runs.
    """
    rows = cve_rows_to_clean(cve_raw).withColumn("_first_vendor", F.get(F.col("vendors"), 0))
    rows = canonicalise_column(rows, "_first_vendor", aliases, "_vendor")
    rows = with_parsed_date(rows, "publish_date", "_published")
    rows = with_parsed_date(rows, "modified_date", "_modified")
    cleaned = rows.select(
        "cve_id",
        _score(F.col("severity")).alias("severity"),
        F.col("_vendor").alias("vendor"),
        F.col("_published").alias("publish_date"),
        F.col("_modified").alias("modified_date"),
        F.substring("description", 1, MAX_DESCRIPTION).alias("description"),
    )
    return cleaned


def kev_rows_to_clean(kev_raw: DataFrame) -> DataFrame:
    return kev_raw.filter(~blank(F.col("cve_id")))


def clean_exploited(kev_raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Raw KEV rows to the curated exploited-vulnerability table."""
    rows = canonicalise_column(kev_rows_to_clean(kev_raw), "vendor", aliases, "_vendor")
    exploit_text = F.when(F.col("exploitation_date").isNull() | (F.col("exploitation_date") == ""),
                          F.col("date_added")).otherwise(F.col("exploitation_date"))
    rows = with_parsed_date(rows.withColumn("_exploit_text", exploit_text), "_exploit_text", "_exploited")
    cleaned = rows.select(
        "cve_id",
        F.col("_vendor").alias("vendor"),
        strip(F.col("product")).alias("product"),
        strip(F.col("vulnerability_name")).alias("vulnerability_name"),
        F.col("_exploited").alias("exploitation_date"),
        F.substring("required_action", 1, MAX_ACTION).alias("required_action"),
    )
    return cleaned


def _real_organisation(org: Column) -> Column:
    """The organisation names a real organisation (not blank, unknown, n/a or '-')."""
    return org.isNotNull() & ~F.lower(strip(org)).isin(NO_ORGANISATION)


def breach_rows_to_clean(breach_raw_ordered: DataFrame) -> DataFrame:
    """Raw breach rows with a real organisation, cleaned, before deduplication."""
    org = F.col("organisation")
    kept = breach_raw_ordered.filter(_real_organisation(org))
    sector_source = F.when(F.col("industry") == "", F.col("breach_type")).otherwise(F.col("industry"))
    kept = with_parsed_date(kept, "breach_date", "_date")
    kept = with_sector(kept.withColumn("_sector_source", sector_source), "_sector_source", "_sector")
    return kept.select(
        "first_row_no",
        F.substring(org, 1, MAX_ORGANISATION).alias("organisation"),
        F.col("_sector").alias("industry"),
        F.col("breach_type"),
        F.col("_date").alias("breach_date"),
        record_count(F.col("records_exposed")).alias("records_exposed"),
        F.col("state"),
    )


def distinct_breaches(breach_raw_ordered: DataFrame) -> DataFrame:
    """Cleaned breaches, the first of each (organisation, date), not numbered yet."""
    rows = breach_rows_to_clean(breach_raw_ordered)
    return first_per_key(rows, [F.lower(strip(F.col("organisation"))), F.col("breach_date")], ["first_row_no"])


def number_breaches(breaches: DataFrame, *others: str) -> DataFrame:
    """Distinct breaches with ids 1, 2, ... in input order, and the columns ``others``."""
    numbered = number_rows(breaches, ["first_row_no"], out="id")
    return numbered.select("id", "organisation", "industry", "breach_type", "breach_date",
                           "records_exposed", "state", *others)


def clean_breaches(breach_raw_ordered: DataFrame) -> DataFrame:
    """Cleaned breaches, first of each (organisation, date) kept, numbered in input order."""
    return number_breaches(distinct_breaches(breach_raw_ordered))


def merge_breach_sources(export_ordered: DataFrame, page_rows: DataFrame) -> DataFrame:
    """Breaches of the export and of the web pages, cleaned as one input that starts with the export.

    Of rows with the same organisation and date the first stays whole; ``in_export`` and ``in_pages`` say
    which sources have one.
    """
    def placed(rows: DataFrame, pages: bool, *place: str) -> DataFrame:
        order = F.struct(F.lit(pages).alias("pages"), *(
            F.col(name).cast("long").alias(f"place{i}") for i, name in enumerate(place)))
        return rows.select("organisation", "industry", "breach_type", "breach_date", "records_exposed", "state",
                           order.alias("first_row_no"))

    rows = breach_rows_to_clean(placed(export_ordered.withColumn("_none", F.lit(0)), False, "first_row_no", "_none")
                                .unionByName(placed(page_rows, True, "page_id", "row_index")))
    pages = F.col("first_row_no.pages")
    merged = rows.groupBy(F.lower(strip(F.col("organisation"))), F.col("breach_date").alias("_day")).agg(
        F.min(F.struct("first_row_no", *[name for name in rows.columns if name != "first_row_no"])).alias("first"),
        F.bool_or(~pages).alias("in_export"), F.bool_or(pages).alias("in_pages"))
    return number_breaches(merged.select("first.*", "in_export", "in_pages"), "in_export", "in_pages")


def _funnel(name: str, rows: DataFrame, kept: Column, key: Column | None = None) -> DataFrame:
    """One row of counts for a dataset in a single aggregation pass.

    ``kept`` marks rows that pass the row filters; ``key`` (when given) is the
    deduplication key, so the kept rows' distinct keys are the final rows.
    """
    final = F.count_if(kept) if key is None else F.count_distinct(F.when(kept, key))
    counts = rows.agg(F.count(F.lit(1)).alias("raw"), F.count_if(kept).alias("cleaned"), final.alias("final"))
    return counts.select(F.lit(name).alias("dataset"), "raw", "cleaned",
                         (F.col("raw") - F.col("cleaned")).alias("dropped"),
                         (F.col("cleaned") - F.col("final")).alias("duplicates"), "final")


def cleaning_funnel(cve_raw: DataFrame, kev_raw: DataFrame, breach_raw: DataFrame) -> DataFrame:
    """Per dataset: raw, cleaned (after row filters), dropped, duplicates and final rows.

    Only the keys of the raw tables are read. Each dataset is counted in one
    pass; the CVE and catalogue tables are already one row per key, so only
    breaches lose duplicates.
    """
    org = F.col("organisation")
    breaches = with_parsed_date(breach_raw, "breach_date", "_date")
    breach_key = F.struct(F.lower(strip(F.substring(org, 1, MAX_ORGANISATION))).alias("o"), F.col("_date").alias("d"))
    return (_funnel("cve", cve_raw, ~blank(F.col("cve_id")))
            .unionByName(_funnel("kev", kev_raw, ~blank(F.col("cve_id"))))
            .unionByName(_funnel("breach", breaches, _real_organisation(org), breach_key)))
