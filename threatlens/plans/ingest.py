"""Stored feed payloads to the raw tables.

NVD pages and KEV snapshots are exploded with their array positions, so every
record carries an orderable ``(page or snapshot, position)`` fixed at ingest;
"the latest copy wins" is then a ``max`` over that order per key. The breach
export is ordered by its line number, and stored breach web pages are parsed
with regular expressions (flat, well-formed tables only).
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.functions.text import blank, strip
from threatlens.operators.ordering import last_per_key

NVD_SOURCE = "NVD"
KEV_SOURCE = "CISA_KEV"
BREACH_SOURCE = "Privacy Rights Clearinghouse"

# A base score is usable only when it is a finite decimal number.
SCORE_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

CVE_RAW_COLUMNS = ["cve_id", "severity", "vendors", "publish_date", "modified_date",
                   "description", "source"]
KEV_RAW_COLUMNS = ["cve_id", "vendor", "product", "vulnerability_name", "date_added",
                   "exploitation_date", "required_action", "due_date", "source"]
BREACH_RAW_COLUMNS = ["organisation", "industry", "breach_type", "breach_date", "records_exposed",
                      "state", "city", "source", "pdf_url", "description", "verification_status",
                      "explanation_for_type_of_breach"]

# Breach export columns and the raw fields they fill.
BREACH_EXPORT_FIELDS = {
    "organisation": "organization_name",
    "industry": "organization_type",
    "breach_type": "type_of_breach",
    "breach_date": "reported_date",
    "records_exposed": "records_impacted",
    "source": "source",
    "pdf_url": "pdf",
    "description": "description",
    "verification_status": "verified",
    "explanation_for_type_of_breach": "breach_type_explanation",
}


def nvd_items(pages: DataFrame) -> DataFrame:
    """One row per feed item with its ``(page_id, pos)`` order."""
    return pages.select("page_id", F.posexplode("vulnerabilities").alias("pos", "item"))


def _first_score(entries: Column) -> Column:
    text = F.get(entries, 0).getField("cvssData").getField("baseScore")
    return F.when(text.rlike(SCORE_PATTERN), strip(text).cast("double"))


def _cpe_vendors(configs: Column) -> Column:
    def node_criteria(node):
        return F.transform(F.coalesce(node.getField("cpeMatch"), F.array()),
                           lambda m: m.getField("criteria"))

    def config_criteria(cfg):
        return F.flatten(F.transform(F.coalesce(cfg.getField("nodes"), F.array()), node_criteria))

    criteria = F.flatten(F.transform(F.coalesce(configs, F.array()), config_criteria))
    vendors = F.transform(criteria, lambda c: F.lower(F.get(F.split(c, ":"), 3)))
    kept = F.filter(vendors, lambda v: v.isNotNull() & ~v.isin("*", "-", ""))
    distinct = F.array_sort(F.array_distinct(kept))
    return F.when(F.size(distinct) > 0, distinct).otherwise(F.array(F.lit("unknown")))


def flatten_nvd_items(items: DataFrame) -> DataFrame:
    """Items to raw CVE records, keeping ``page_id`` and ``pos`` and blank ids."""
    cve = F.col("item.cve")
    metrics = F.coalesce(cve.getField("metrics"), F.col("item.metrics"))
    configs = F.coalesce(cve.getField("configurations"), F.col("item.configurations"))
    english = F.get(F.filter(cve.getField("descriptions"), lambda d: d.getField("lang") == "en"), 0)
    return items.select(
        "page_id", "pos",
        strip(cve.getField("id")).alias("cve_id"),
        F.coalesce(_first_score(metrics.getField("cvssMetricV31")),
                   _first_score(metrics.getField("cvssMetricV30")),
                   _first_score(metrics.getField("cvssMetricV2"))).alias("severity"),
        _cpe_vendors(configs).alias("vendors"),
        cve.getField("published").alias("publish_date"),
        cve.getField("lastModified").alias("modified_date"),
        F.coalesce(strip(english.getField("value")), F.lit("")).alias("description"),
        F.lit(NVD_SOURCE).alias("source"),
    )


def ingest_nvd_feed(pages: DataFrame, columns: Sequence[str] = tuple(CVE_RAW_COLUMNS)) -> DataFrame:
    """Raw CVE table: one row per id, the item at the greatest (page, position).

    Only ``columns``, which include ``cve_id``, are read and shuffled.
    """
    records = flatten_nvd_items(nvd_items(pages)).filter(~blank(F.col("cve_id")))
    return last_per_key(records.select("page_id", "pos", *columns), ["cve_id"], ["page_id", "pos"]).select(*columns)


def nvd_ids(pages: DataFrame) -> DataFrame:
    """The ids of the raw CVE table, without reading anything else of the feed."""
    ids = pages.select(F.explode("vulnerabilities.cve.id").alias("id")).select(strip(F.col("id")).alias("cve_id"))
    return ids.filter(~blank(F.col("cve_id"))).distinct()


def valid_snapshots(catalog: DataFrame) -> DataFrame:
    """Snapshots with a complete envelope; the others yield nothing."""
    return catalog.filter(F.col("catalogVersion").isNotNull() & F.col("dateReleased").isNotNull()
                          & F.col("vulnerabilities").isNotNull())


def kev_entries(catalog: DataFrame) -> DataFrame:
    """Every entry of every valid snapshot as a trimmed raw KEV record."""
    e = F.col("e")
    entries = valid_snapshots(catalog).select("snapshot_id", F.posexplode("vulnerabilities").alias("pos", "e"))
    return entries.select(
        "snapshot_id", "pos",
        strip(e.getField("cveID")).alias("cve_id"),
        strip(e.getField("vendorProject")).alias("vendor"),
        strip(e.getField("product")).alias("product"),
        strip(e.getField("vulnerabilityName")).alias("vulnerability_name"),
        strip(e.getField("dateAdded")).alias("date_added"),
        strip(e.getField("dateAdded")).alias("exploitation_date"),
        strip(e.getField("requiredAction")).alias("required_action"),
        strip(e.getField("dueDate")).alias("due_date"),
        F.lit(KEV_SOURCE).alias("source"),
    )


def ingest_kev_catalog(catalog: DataFrame, columns: Sequence[str] = tuple(KEV_RAW_COLUMNS)) -> DataFrame:
    """Raw KEV table: later snapshots overwrite earlier entries, nulls included.

    Only ``columns``, which include ``cve_id``, are read and shuffled.
    """
    records = kev_entries(catalog).filter(~blank(F.col("cve_id")))
    return last_per_key(records.select("snapshot_id", "pos", *columns), ["cve_id"],
                        ["snapshot_id", "pos"]).select(*columns)


def kev_ids(catalog: DataFrame) -> DataFrame:
    """The ids of the raw KEV table, without reading anything else of the entries."""
    ids = valid_snapshots(catalog).select(F.explode("vulnerabilities.cveID").alias("id")).select(
        strip(F.col("id")).alias("cve_id"))
    return ids.filter(~blank(F.col("cve_id"))).distinct()


def breach_export_lines(rows: DataFrame) -> DataFrame:
    """Export lines mapped to raw breach fields: nulls as '', trimmed, with ``row_no``."""
    def text(col: str) -> Column:
        return strip(F.coalesce(F.col(col), F.lit("")))

    mapped = [text(src).alias(dst) for dst, src in BREACH_EXPORT_FIELDS.items()]
    lines = rows.select("row_no", *mapped)
    return lines.withColumn("source", F.when(F.col("source") == "", BREACH_SOURCE).otherwise(F.col("source"))) \
        .withColumn("state", F.lit("")).withColumn("city", F.lit(""))


BREACH_KEYS = ("organisation", "breach_date")


def ingest_breach_export_ordered(rows: DataFrame, keys: tuple[str, ...] = BREACH_KEYS) -> DataFrame:
    """Raw breach rows keyed by (organisation, breach_date), the last line winning.

    ``first_row_no`` is the first line of each key, the order later jobs use.
    """
    lines = breach_export_lines(rows).filter(F.col("organisation") != "")
    keys = list(keys)
    values = [c for c in BREACH_RAW_COLUMNS if c not in keys]
    # One aggregation gives both the last line (the winner) and the first line
    # number of each key, combined map-side before the shuffle.
    per_key = lines.groupBy(*keys).agg(
        F.max(F.struct("row_no", *values)).alias("_last"), F.min("row_no").alias("first_row_no"))
    return per_key.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values], "first_row_no") \
        .select(*BREACH_RAW_COLUMNS, "first_row_no")


def breach_keys(rows: DataFrame) -> DataFrame:
    """The keys of the raw breach table, without reading anything else of the export."""
    return breach_export_lines(rows).filter(F.col("organisation") != "").select(*BREACH_KEYS).distinct()


def ingest_breach_export(rows: DataFrame, keys: tuple[str, ...] = BREACH_KEYS) -> DataFrame:
    """Raw breach table, one row per ``keys`` (organisation and raw date by default;
    ``("organisation",)`` keeps one row per organisation)."""
    return ingest_breach_export_ordered(rows, keys).select(*BREACH_RAW_COLUMNS)


# A character reference, a run of other text or a lone '&', so nothing is decoded twice.
HTML_PARTS = r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)|[^&]+|&"
# Names that also count without a semicolon, even with letters right after them.
SHORT_NAMES = {name: text for name, text in html5.items() if not name.endswith(";")}
# What browsers show for the numbers 128 to 159, which pages use as in Windows-1252.
WINDOWS_CHARACTERS = "".join(bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160))

# Header keywords in priority order and the field each one names.
HEADER_KEYWORDS = [
    ("organization", "organisation"), ("organisation", "organisation"), ("name of", "organisation"),
    ("type", "breach_type"),
    ("year", "breach_date"), ("date", "breach_date"),
    ("records", "records_exposed"),
    ("state", "state"),
    ("city", "city"),
    ("industry", "industry"), ("sector", "industry"),
]
PAGE_FIELDS = ["organisation", "industry", "breach_type", "breach_date", "records_exposed",
               "state", "city"]


def _character(reference: Column) -> Column:
    """The text that a reference such as ``&eacute;``, ``&#233;`` or ``&#xE9`` stands for, else null."""
    hexadecimal = F.lower(F.substring(reference, 3, 1)) == "x"
    digits = F.regexp_extract(reference, r"^&#[xX]?([0-9a-fA-F]+);?$", 1)
    number = F.when(hexadecimal, F.conv(digits, 16, 10)).otherwise(digits).try_cast("long")
    valid = number.between(1, 0xD7FF) | number.between(0xE000, 0x10FFFF)
    numbered = F.when(number.between(128, 159), F.substring(F.lit(WINDOWS_CHARACTERS), number.cast("int") - 127, F.lit(1))) \
        .otherwise(F.decode(F.unhex(F.lpad(F.hex(F.when(valid, number).otherwise(0xFFFD)), 8, "0")), "UTF-32"))

    def lookup(names: dict[str, str], name: Column) -> Column:
        return F.try_element_at(F.from_json(F.lit(json.dumps(names)), "map<string,string>"), name)

    begun = [F.concat(lookup(SHORT_NAMES, F.substring(reference, 2, length)), F.substring(reference, length + 2, 1 << 30))
             for length in range(max(map(len, SHORT_NAMES)), 1, -1)]
    named = F.coalesce(lookup(html5, F.substring(reference, 2, 1 << 30)), *begun)
    return F.when(reference == "&amp;", "&").when(F.startswith(reference, F.lit("&#")), numbered) \
        .when(F.startswith(reference, F.lit("&")), named)


def unescape_html(text: Column) -> Column:
    """Text with its HTML character references decoded once; unknown ones stay."""
    parts = F.regexp_extract_all(text, F.lit(HTML_PARTS), F.lit(0))
    decoded = F.array_join(F.transform(
        parts, lambda p: F.when(F.length(p) > 2, F.coalesce(_character(p), p)).otherwise(p)), "")
    return F.when(F.contains(text, F.lit("&")), decoded).otherwise(text)


def _cell_text(cell: Column) -> Column:
    return strip(unescape_html(F.regexp_replace(cell, r"<[^>]*>", "")))


def _header_fields(headers: Column) -> Column:
    """Map of field to column index: each header, left to right, takes the first
    keyword it contains whose field is still free."""
    indexed = F.transform(headers, lambda h, i: F.struct(F.lower(h).alias("h"), i.alias("i")))
    empty = F.create_map().cast("map<string,int>")

    def step(acc, hi):
        h = hi.getField("h")
        choice = None
        for kw, field in HEADER_KEYWORDS:
            cond = h.contains(kw) & ~F.map_contains_key(acc, F.lit(field))
            choice = F.when(cond, field) if choice is None else choice.when(cond, field)
        return F.when(choice.isNull(), acc).otherwise(
            F.map_concat(acc, F.create_map(choice, hi.getField("i"))))

    return F.aggregate(indexed, empty, step)


def extract_breach_tables(pages: DataFrame) -> DataFrame:
    """Breach rows from the first table of each stored page, by header keywords."""
    table = F.regexp_extract(F.col("html"), r"(?is)<table\b[^>]*>(.*?)</table>", 1)
    rows = F.regexp_extract_all(table, F.lit(r"(?is)<tr\b[^>]*>(.*?)</tr>"), F.lit(1))
    parsed = pages.select("page_id", rows.alias("rows")).filter(F.size("rows") > 0)

    def cells(row: Column) -> Column:
        found = F.regexp_extract_all(row, F.lit(r"(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>"), F.lit(1))
        return F.transform(found, _cell_text)

    with_header = parsed.select(
        "page_id",
        _header_fields(cells(F.get(F.col("rows"), 0))).alias("fields"),
        F.slice(F.col("rows"), 2, 1 << 30).alias("data"))
    exploded = with_header.select("page_id", "fields", F.posexplode("data").alias("pos", "row"))
    exploded = exploded.withColumn("cells", cells(F.col("row")))

    def field(name: str) -> Column:
        idx = F.try_element_at(F.col("fields"), F.lit(name))
        return F.coalesce(F.get(F.col("cells"), idx), F.lit(""))

    out = exploded.select("page_id", (F.col("pos") + 1).cast("int").alias("row_index"),
                          *[field(f).alias(f) for f in PAGE_FIELDS])
    return out.filter(F.col("organisation") != "")
