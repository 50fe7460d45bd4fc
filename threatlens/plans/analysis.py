"""The standard analyses over the curated tables.

Every grouping runs as a partial aggregate before its shuffle, so a hot
vendor or industry is combined on the map side. Joins of the two CVE tables
are on the unique ``cve_id``; where only counts are needed the sides are
aggregated before they meet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.functions.bands import (band_rank, is_critical, is_high, severity_band,
                                        time_bracket)
from threatlens.functions.numbers import round_mean, round_ratio

UNKNOWN_INDUSTRY = "Unknown"
FIRST_YEAR, LAST_YEAR = 2010, 2024
MONTHLY_FROM = dt.date(2010, 1, 1)


def _year_bounds(col: str, first: int, last: int):
    """A year range as date bounds, so the filter reaches the Parquet scan."""
    return (F.col(col) >= F.lit(dt.date(first, 1, 1))) & (F.col(col) < F.lit(dt.date(last + 1, 1, 1)))


def known_industry_breaches(breaches: DataFrame, dated: bool = True) -> DataFrame:
    """Breaches with an industry other than null or exactly ``Unknown``."""
    cond = F.col("industry").isNotNull() & (F.col("industry") != UNKNOWN_INDUSTRY)
    if dated:
        cond = cond & F.col("breach_date").isNotNull()
    return breaches.filter(cond)


def _industry_aggregate(breaches: DataFrame) -> DataFrame:
    r = F.col("records_exposed")
    return known_industry_breaches(breaches).groupBy("industry").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(r).alias("_sum"),
        F.count(r).alias("_known"),
        F.max(r).alias("_max"),
        F.count_distinct("organisation").alias("_orgs"),
        F.min(F.year("breach_date")).alias("_from"),
        F.max(F.year("breach_date")).alias("_to"),
    )


def industry_impact(breaches: DataFrame) -> DataFrame:
    """Dated breaches per known industry, most breaches first."""
    a = _industry_aggregate(breaches)
    return a.select(
        "industry",
        F.col("_rows").alias("breach_count"),
        F.coalesce("_sum", F.lit(0)).cast("bigint").alias("total_records_exposed"),
        F.coalesce(round_mean(F.col("_sum"), F.col("_known"), 0), F.lit(0.0)).cast("bigint")
        .alias("avg_per_breach"),
        F.col("_max").alias("worst_single_breach"),
        F.col("_orgs").alias("organisations_hit"),
        F.col("_from").cast("int").alias("first_breach_year"),
        F.col("_to").cast("int").alias("latest_breach_year"),
    ).orderBy(F.desc("breach_count"), "industry")


def industry_profile(breaches: DataFrame) -> DataFrame:
    """The same groups as ``industry_impact``; the mean stays null with no known count."""
    a = _industry_aggregate(breaches)
    return a.select(
        "industry",
        F.col("_rows").alias("breach_count"),
        F.coalesce("_sum", F.lit(0)).cast("bigint").alias("total_records"),
        round_mean(F.col("_sum"), F.col("_known"), 0).cast("bigint").alias("avg_per_breach"),
        F.col("_max").alias("biggest_breach"),
        F.col("_orgs").alias("unique_orgs"),
        F.col("_from").cast("int").alias("from_year"),
        F.col("_to").cast("int").alias("to_year"),
    ).orderBy(F.desc("breach_count"), "industry")


def yearly_threat_landscape(vulns: DataFrame, breaches: DataFrame,
                            first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Per year with published CVEs: volume, severity mix and that year's breaches."""
    s = F.col("severity")
    cves = vulns.filter(_year_bounds("publish_date", first, last)).groupBy(
        F.year("publish_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("total_cves"),
        F.count_if(is_critical(s)).alias("critical_count"),
        F.count_if(is_high(s)).alias("high_count"),
        round_mean(F.sum(s), F.count(s), 2, unit_digits=1).alias("avg_severity"),
    )
    yearly_breaches = breaches.filter(_year_bounds("breach_date", first, last)).groupBy(
        F.year("breach_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("total_breaches"),
        F.sum("records_exposed").alias("_records"))
    return cves.join(yearly_breaches, "year", "left").select(
        "year", "total_cves", "critical_count", "high_count", "avg_severity",
        F.coalesce("total_breaches", F.lit(0)).cast("bigint").alias("total_breaches"),
        F.coalesce("_records", F.lit(0)).cast("bigint").alias("total_records_exposed"),
    ).orderBy("year")


def severity_exploitation(vulns: DataFrame, exploited: DataFrame) -> DataFrame:
    """Per severity band: CVEs, catalogued CVEs and the exploitation rate."""
    listed = exploited.select("cve_id").distinct().withColumn("_listed", F.lit(True))
    banded = vulns.select("cve_id", severity_band(F.col("severity")).alias("severity_band")) \
        .join(listed, "cve_id", "left")
    counts = banded.groupBy("severity_band").agg(
        F.count(F.lit(1)).alias("total_cves"),
        F.count_if(F.col("_listed").isNotNull()).alias("exploited_cves"))
    rate = round_ratio(F.col("exploited_cves"), F.col("total_cves"), 2, scale=100)
    safe = round_ratio(F.col("total_cves") - F.col("exploited_cves"), F.col("total_cves"), 2, scale=100)
    return counts.select("severity_band", "total_cves", "exploited_cves",
                         rate.alias("exploitation_rate_pct"), safe.alias("safe_rate_pct")) \
        .orderBy(band_rank(F.col("severity_band")))


def _catalogue_with_scores(exploited: DataFrame, vulns: DataFrame) -> DataFrame:
    """Catalogue entries with their score; the CVE table is cut to their ids before it is shuffled."""
    scores = vulns.select("cve_id", "severity").join(exploited.select("cve_id"), "cve_id", "left_semi")
    return exploited.select("cve_id", "vendor", "product", "exploitation_date").join(scores, "cve_id", "left")


def most_exploited_vendors(exploited: DataFrame, vulns: DataFrame, min_cves: int = 3,
                           limit: int = 20) -> DataFrame:
    """Catalogue vendors by exploited CVEs, with products, scores and active years."""
    s = F.col("severity")
    rows = _catalogue_with_scores(exploited, vulns).filter(
        F.col("vendor").isNotNull() & ~F.col("vendor").isin("", UNKNOWN_INDUSTRY))
    per_vendor = rows.groupBy("vendor").agg(
        F.count_distinct("cve_id").alias("exploited_cves"),
        F.count_distinct("product").alias("products_affected"),
        F.coalesce(round_mean(F.sum(s), F.count(s), 2, unit_digits=1), F.lit(0.0)).alias("avg_cvss_score"),
        F.max(s).alias("highest_cvss"),
        F.min("exploitation_date").alias("first_exploited"),
        F.max("exploitation_date").alias("most_recent_exploit"),
        # merged before the shuffle; one distinct count less keeps Spark from copying each row once more
        F.size(F.collect_set(F.year("exploitation_date"))).alias("years_active"),
    )
    return per_vendor.filter(F.col("exploited_cves") >= min_cves) \
        .orderBy(F.desc("exploited_cves"), "vendor").limit(limit)


def exploit_lags(vulns: DataFrame, exploited: DataFrame) -> DataFrame:
    """Catalogued CVEs with both dates and a lag of 0 days or more, in no order."""
    v = vulns.select("cve_id", "vendor", "severity", "publish_date") \
        .filter(F.col("publish_date").isNotNull())
    k = exploited.select("cve_id", "exploitation_date").filter(F.col("exploitation_date").isNotNull())
    joined = v.join(k, "cve_id").filter(F.col("exploitation_date") >= F.col("publish_date"))
    days = F.datediff("exploitation_date", "publish_date").cast("int")
    return joined.select("cve_id", "vendor", "severity", "publish_date", "exploitation_date",
                         days.alias("days_to_exploit"),
                         time_bracket(days).alias("time_bracket"))


def time_to_weaponisation(vulns: DataFrame, exploited: DataFrame) -> DataFrame:
    """The exploitation lags, fastest first."""
    return exploit_lags(vulns, exploited).orderBy("days_to_exploit", "cve_id")


def breach_types(breaches: DataFrame) -> DataFrame:
    """Per non-empty breach type: incidents, records and industries touched."""
    return breaches.filter(F.col("breach_type").isNotNull() & (F.col("breach_type") != "")) \
        .groupBy("breach_type").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.coalesce(F.sum("records_exposed"), F.lit(0)).cast("bigint").alias("total_records"),
        F.count_distinct("industry").alias("industries_affected"),
    ).orderBy(F.desc("incidents"), "breach_type")


def monthly_cve_volume(vulns: DataFrame, since: dt.date = MONTHLY_FROM) -> DataFrame:
    """CVEs per publication month from ``since`` on; empty months are absent."""
    s = F.col("severity")
    return vulns.filter(F.col("publish_date") >= F.lit(since)).groupBy(
        F.trunc("publish_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("cve_count"),
        F.count_if(is_critical(s)).alias("critical_count"),
        F.count_if(is_high(s)).alias("high_count"),
    ).orderBy("month")


def top_exploited_products(exploited: DataFrame, vulns: DataFrame, min_cves: int = 2,
                           limit: int = 25) -> DataFrame:
    """Vendor products by exploited CVEs, with mean score and first and last exploitation."""
    s = F.col("severity")
    rows = _catalogue_with_scores(exploited, vulns).filter(
        F.col("product").isNotNull() & ~F.col("product").isin("", UNKNOWN_INDUSTRY))
    per_product = rows.groupBy("vendor", "product").agg(
        F.count_distinct("cve_id").alias("exploited_count"),
        round_mean(F.sum(s), F.count(s), 2, unit_digits=1).alias("avg_cvss"),
        F.min("exploitation_date").alias("first_seen"),
        F.max("exploitation_date").alias("last_seen"),
    )
    return per_product.filter(F.col("exploited_count") >= min_cves).orderBy(
        F.desc("exploited_count"), F.asc_nulls_first("vendor"), F.asc_nulls_first("product")
    ).limit(limit)


def weaponisation_summary(vulns: DataFrame, exploited: DataFrame) -> DataFrame:
    """One row over the non-negative lags; with none, counts are 0 and the rest null."""
    d = F.col("days_to_exploit")
    n = F.count(F.lit(1))
    w30 = F.count_if(d <= 30)
    return exploit_lags(vulns, exploited).agg(
        n.alias("total_matched"),
        round_ratio(F.sum(d), n, 0).cast("bigint").alias("avg_days"),
        F.bround(F.percentile(d, 0.5), 0).cast("int").alias("median_days"),
        F.min(d).cast("int").alias("fastest_days"),
        F.max(d).cast("int").alias("slowest_days"),
        F.count_if(d <= 7).alias("within_7_days"),
        w30.alias("within_30_days"),
        round_ratio(w30, n, 1, scale=100).alias("pct_within_30"),
    )


def industry_summary(breaches: DataFrame, vulns: DataFrame) -> DataFrame:
    """The per-industry summary table, dated or not, with the overall mean CVE score."""
    r = F.col("records_exposed")
    s = F.col("severity")
    mean_score = vulns.agg(round_mean(F.sum(s), F.count(s), 1, unit_digits=1)
                           .cast("decimal(4,1)").alias("m")).scalar()
    return known_industry_breaches(breaches, dated=False).groupBy("industry").agg(
        F.count(F.lit(1)).cast("int").alias("breach_count"),
        F.coalesce(F.sum(r), F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce(round_mean(F.sum(r), F.count(r), 0), F.lit(0.0)).cast("bigint").alias("avg_records_breach"),
        F.coalesce(F.max(r), F.lit(0)).cast("bigint").alias("max_records"),
        F.min(F.year("breach_date")).cast("int").alias("first_breach_year"),
        F.max(F.year("breach_date")).cast("int").alias("last_breach_year"),
    ).withColumn("avg_severity", mean_score)
