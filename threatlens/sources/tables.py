"""Named Parquet tables and the schemas of the curated layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VULNERABILITIES = "vulnerabilities"
EXPLOITED = "exploited_vulnerabilities"
BREACHES = "breaches"
NVD_PAGES = "nvd_pages"
KEV_CATALOG = "kev_catalog"
BREACH_ROWS = "breach_rows"
BREACH_PAGES = "breach_pages"
FEED_MESSAGES = "feed_messages"
VENDOR_ALIASES = "vendor_aliases"

SCORE = T.DecimalType(4, 1)

VULNERABILITIES_SCHEMA = T.StructType([
    T.StructField("cve_id", T.StringType()),
    T.StructField("severity", SCORE),
    T.StructField("vendor", T.StringType()),
    T.StructField("publish_date", T.DateType()),
    T.StructField("modified_date", T.DateType()),
    T.StructField("description", T.StringType()),
])

EXPLOITED_SCHEMA = T.StructType([
    T.StructField("cve_id", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("vulnerability_name", T.StringType()),
    T.StructField("exploitation_date", T.DateType()),
    T.StructField("required_action", T.StringType()),
])

BREACHES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("organisation", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("breach_type", T.StringType()),
    T.StructField("breach_date", T.DateType()),
    T.StructField("records_exposed", T.LongType()),
    T.StructField("state", T.StringType()),
])

# Stored NVD feed pages: one row per page, its items as the feed nests them.
# Scores stay text (the feed may hold non-numeric values); metrics and
# configurations can sit inside ``cve`` or beside it.
_SCORES = "array<struct<cvssData: struct<baseScore: string>>>"
_METRICS = f"struct<cvssMetricV31: {_SCORES}, cvssMetricV30: {_SCORES}, cvssMetricV2: {_SCORES}>"
_CONFIGS = "array<struct<nodes: array<struct<cpeMatch: array<struct<criteria: string>>>>>>"
NVD_PAGES_DDL = (
    "page_id bigint, start_index bigint, results_per_page int, total_results bigint, fetched_at timestamp, "
    "vulnerabilities array<struct<"
    "cve: struct<id: string, published: string, lastModified: string, "
    f"descriptions: array<struct<lang: string, value: string>>, metrics: {_METRICS}, configurations: {_CONFIGS}>, "
    f"metrics: {_METRICS}, configurations: {_CONFIGS}>>"
)

# Stored KEV catalogue snapshots: the envelope and its entries.
KEV_CATALOG_DDL = (
    "snapshot_id bigint, catalogVersion string, dateReleased string, count int, "
    "vulnerabilities array<struct<cveID: string, vendorProject: string, product: string, "
    "vulnerabilityName: string, dateAdded: string, requiredAction: string, dueDate: string>>"
)

FEED_SCHEMAS = {NVD_PAGES: NVD_PAGES_DDL, KEV_CATALOG: KEV_CATALOG_DDL}

# Column width limits of the curated tables; wider values are rejected on load.
WIDTH_LIMITS = {
    VULNERABILITIES: {"cve_id": 30, "vendor": 255},
    EXPLOITED: {"cve_id": 30, "vendor": 255, "product": 255},
    BREACHES: {"organisation": 500, "industry": 255, "breach_type": 100, "state": 100},
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables; nested feed tables with their declared schema."""
    reader = spark.read
    if name in FEED_SCHEMAS:
        reader = reader.schema(FEED_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
