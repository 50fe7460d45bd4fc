"""Figures behind the dashboard: filtered slices, KPIs, histograms and leaders.

Filters take their year range and industry list as arguments; year ranges
become date bounds so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.functions.bands import bracket_rank
from threatlens.operators.histogram import equal_width_bins
from threatlens.plans.analysis import UNKNOWN_INDUSTRY

DEFAULT_YEARS = (2005, 2024)


def _in_years(col: str, years: tuple[int, int]):
    first, last = years
    return (F.col(col) >= F.lit(dt.date(first, 1, 1))) & (F.col(col) < F.lit(dt.date(last + 1, 1, 1)))


def slice_by_year_industry(breaches: DataFrame, years: tuple[int, int] = (2015, 2020),
                           industries: Sequence[str] = ("Healthcare", "Retail")) -> DataFrame:
    """Breaches dated within ``years`` whose industry is one of ``industries`` (empty: all)."""
    out = breaches.filter(_in_years("breach_date", years))
    if industries:
        out = out.filter(F.col("industry").isin(list(industries)))
    return out


def cves_above_severity(vulns: DataFrame, minimum: float = 7.0) -> DataFrame:
    """Scored CVEs at or above ``minimum``, highest first."""
    return vulns.filter(F.col("severity").isNotNull() & (F.col("severity") >= minimum)) \
        .select("cve_id", "severity", "vendor", "publish_date").orderBy(F.desc("severity"), "cve_id")


def breach_trend(breaches: DataFrame, years: tuple[int, int] = DEFAULT_YEARS,
                 industries: Sequence[str] = ()) -> DataFrame:
    """Breaches and records per (year, industry) with a yearly total row per year."""
    rows = breaches.filter(_in_years("breach_date", years))
    if industries:
        rows = rows.filter(F.col("industry").isin(list(industries)))
    rows = rows.withColumn("year", F.year("breach_date").cast("int"))
    grouped = rows.groupingSets([["year", "industry"], ["year"]], "year", "industry").agg(
        F.count(F.lit(1)).alias("breach_count"),
        F.coalesce(F.sum("records_exposed"), F.lit(0)).cast("bigint").alias("records_exposed"),
        F.grouping("industry").alias("_total"))
    return grouped.select("year", "industry",
                          F.when(F.col("_total") == 1, "total").otherwise("industry").alias("level"),
                          "breach_count", "records_exposed").orderBy("year", "level", "industry")


def filtered_kpis(vulns: DataFrame, exploited: DataFrame, breaches: DataFrame,
                  years: tuple[int, int] = DEFAULT_YEARS, industries: Sequence[str] = ()) -> DataFrame:
    """All CVEs, all catalogue entries, and breaches and records within the filter."""
    rows = breaches.filter(_in_years("breach_date", years))
    if industries:
        rows = rows.filter(F.col("industry").isin(list(industries)))
    return rows.agg(F.count(F.lit(1)).alias("total_breaches"),
                    F.coalesce(F.sum("records_exposed"), F.lit(0)).cast("bigint").alias("total_records")) \
        .select(vulns.select(F.count(F.lit(1))).scalar().alias("total_cves"),
                exploited.select(F.count(F.lit(1))).scalar().alias("total_exploited"),
                "total_breaches", "total_records")


def headline_kpis(severity: DataFrame, impact: DataFrame) -> DataFrame:
    """The four headline figures summed from the severity and industry analyses."""
    return severity.agg(F.sum("total_cves").cast("bigint").alias("total_cves"),
                        F.sum("exploited_cves").cast("bigint").alias("total_exploited")) \
        .select("total_cves", "total_exploited",
                impact.select(F.sum("breach_count")).scalar().cast("bigint").alias("total_breaches"),
                impact.select(F.sum("total_records_exposed")).scalar().cast("bigint").alias("total_records"))


def filter_domains(breaches: DataFrame, vulns: DataFrame) -> DataFrame:
    """Breach year range, known industries and score range that the filters offer."""
    industries = breaches.filter(F.col("industry").isNotNull() & (F.col("industry") != UNKNOWN_INDUSTRY)) \
        .select("industry").distinct().agg(F.array_sort(F.collect_list("industry")).alias("industries"))
    scores = vulns.agg(F.min("severity").alias("lo"), F.max("severity").alias("hi"))
    years = breaches.agg(F.min(F.year("breach_date")).alias("y0"), F.max(F.year("breach_date")).alias("y1"))
    return years.select(
        F.coalesce("y0", F.lit(DEFAULT_YEARS[0])).cast("int").alias("min_year"),
        F.coalesce("y1", F.lit(DEFAULT_YEARS[1])).cast("int").alias("max_year"),
        F.coalesce(industries.select("industries").scalar(), F.array().cast("array<string>")).alias("industries"),
        F.coalesce(scores.select("lo").scalar().cast("double"), F.lit(0.0)).alias("min_severity"),
        F.coalesce(scores.select("hi").scalar().cast("double"), F.lit(10.0)).alias("max_severity"))


# Severity classes of the yearly mix, in display order.
SEVERITY_CLASSES = ["Critical", "High", "Medium / Low", "Total"]


def yearly_severity_mix(landscape: DataFrame) -> DataFrame:
    """Each year's CVEs as Critical, High, Medium / Low (the rest, unscored included) and Total."""
    rest = F.greatest(F.col("total_cves") - F.col("critical_count") - F.col("high_count"), F.lit(0))
    wide = landscape.select("year", F.col("critical_count").alias("Critical"), F.col("high_count").alias("High"),
                            rest.alias("Medium / Low"), F.col("total_cves").alias("Total"))
    return wide.unpivot("year", SEVERITY_CLASSES, "class", "cve_count") \
        .select("year", "class", F.col("cve_count").cast("bigint")).orderBy("year", "class")


def lag_histogram(weaponisation: DataFrame, max_days: int = 1500, bins: int = 50) -> DataFrame:
    """Lags of 0 to ``max_days`` days in equal bins, with the mean and median of all of them."""
    lags = weaponisation.filter(F.col("days_to_exploit") <= max_days).select("days_to_exploit")
    d = F.col("days_to_exploit")
    return equal_width_bins(lags, d, bins, extra={
        "mean_days": "sum(units * times) / sum(times)", "median_days": "percentile(units, 0.5, times)"})


def severity_histogram(vulns: DataFrame, minimum: float = 0.0, bins: int = 30) -> DataFrame:
    """Scores at or above ``minimum`` in equal bins, with the mean score."""
    s = F.col("severity")
    scores = vulns.filter(s.isNotNull() & (s >= minimum)).select("severity")
    return equal_width_bins(scores, (s * 10).cast("long"), bins, scale=10,
                            extra={"mean_severity": "sum(units * times) / sum(times) / 10"})


def lag_bracket_distribution(weaponisation: DataFrame) -> DataFrame:
    """Per time bracket: count, share of all lags and box-plot figures."""
    d, n = F.col("days_to_exploit"), F.col("n")
    # a row for each lag in days; all figures come from these
    days = weaponisation.groupBy("time_bracket", "days_to_exploit").agg(F.count(F.lit(1)).alias("n"))
    bracket = Window.partitionBy("time_bracket")
    days = days.withColumns({name: F.percentile(d, F.lit(share), n).over(bracket).cast("double")
                             for name, share in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))})
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    outlier = (d < F.col("q1") - reach) | (d > F.col("q3") + reach)
    per = days.groupBy("time_bracket", "q1", "median", "q3").agg(
        F.sum("n").alias("count"), F.sum(F.when(outlier, n).otherwise(0)).alias("outliers"))
    total = F.sum("count").over(Window.partitionBy(F.lit(1)))  # of one row for each bracket
    return per.select(
        "time_bracket", bracket_rank(F.col("time_bracket")).cast("int").alias("bracket_rank"), "count",
        (F.col("count") * 100.0 / total).cast("double").alias("share_pct"), "q1", "median", "q3",
        "outliers").orderBy("bracket_rank")


def top_vendors(vendors: DataFrame, threshold: float = 7.0, limit: int = 10) -> DataFrame:
    """Rows of the most exploited vendors whose mean score reaches ``threshold``."""
    return vendors.filter(F.col("avg_cvss_score") >= threshold) \
        .orderBy(F.desc("exploited_cves"), "vendor").limit(limit)


def _leaders(df: DataFrame, label: str, metrics: dict[str, str]) -> DataFrame:
    """For each finding the row with the largest value of its metric, ties to the smallest label; none if empty."""
    def best(finding: str, metric: str) -> Column:
        leader, value = F.col(label).cast("string"), F.col(metric).cast("double")
        row = F.struct(F.lit(finding).alias("finding"), leader.alias("leader"), value.alias("value"))
        return F.min_by(row, F.when(value.isNotNull(), F.struct(-value, leader)))

    found = df.agg(F.array_compact(F.array(*(best(f, m) for f, m in metrics.items()))).alias("rows"))
    return found.select(F.inline("rows"))


def key_findings(impact: DataFrame, landscape: DataFrame, severity: DataFrame, vendors: DataFrame) -> DataFrame:
    """Six leaders: sectors by breaches and records, peak CVE and breach years,
    riskiest severity band and most exploited vendor."""
    return (_leaders(impact, "industry", {"sector_by_breaches": "breach_count",
                                          "sector_by_records": "total_records_exposed"})
            .unionByName(_leaders(landscape, "year", {"year_by_cves": "total_cves",
                                                      "year_by_breaches": "total_breaches"}))
            .unionByName(_leaders(severity, "severity_band", {"band_by_exploitation": "exploitation_rate_pct"}))
            .unionByName(_leaders(vendors, "vendor", {"vendor_by_exploits": "exploited_cves"})))


def filtered_key_findings(impact: DataFrame, landscape: DataFrame, severity: DataFrame, vendors: DataFrame,
                          first_year: int = 2015, last_year: int | None = None,
                          industries: Sequence[str] = ("Healthcare", "Retail")) -> DataFrame:
    """The key findings under the dashboard's filters.

    Industries (none: all) narrow the sector findings and years the yearly ones; the other two stay.
    """
    if industries:
        impact = impact.filter(F.col("industry").isin(list(industries)))
    landscape = landscape.filter(F.col("year") >= first_year)
    if last_year is not None:
        landscape = landscape.filter(F.col("year") <= last_year)
    return key_findings(impact, landscape, severity, vendors)
