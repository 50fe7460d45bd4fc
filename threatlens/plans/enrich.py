"""CVEs joined with the exploited catalogue, and the lag from publication to exploitation.

The catalogue holds a few percent of all CVEs, so the join is a left outer
join on the unique ``cve_id``; adaptive execution broadcasts the catalogue while
its measured size allows and falls back to a sort-merge join beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.functions.bands import exploit_window
from threatlens.functions.numbers import round_ratio

MERGED_COLUMNS = [
    "cve_id", "severity", "vendor", "publish_date", "description", "kev_vendor", "product",
    "vulnerability_name", "exploitation_date", "required_action", "is_exploited",
]


def enrich_cves(vulns: DataFrame, exploited: DataFrame) -> DataFrame:
    """Every CVE with its catalogue entry (or nulls) and ``is_exploited``.

    ``is_exploited`` means the entry has an exploitation date, so a matched
    entry without one is not exploited.
    """
    k = exploited.select("cve_id", F.col("vendor").alias("kev_vendor"), "product",
                         "vulnerability_name", "exploitation_date", "required_action")
    v = vulns.select("cve_id", "severity", "vendor", "publish_date", "description")
    return v.join(k, "cve_id", "left").withColumn(
        "is_exploited", F.col("exploitation_date").isNotNull()).select(*MERGED_COLUMNS)


def match_counts(vulns: DataFrame, exploited: DataFrame) -> DataFrame:
    """One row: CVEs with and without a catalogue entry."""
    flagged = vulns.select("cve_id").join(
        exploited.select("cve_id", F.lit(True).alias("_hit")), "cve_id", "left")
    return flagged.agg(F.count_if(F.col("_hit").isNotNull()).alias("matched"),
                       F.count_if(F.col("_hit").isNull()).alias("unmatched"))


def exploit_windows(vulns: DataFrame, exploited: DataFrame) -> DataFrame:
    """The merged table plus the signed lag in days and its exploit window."""
    m = enrich_cves(vulns, exploited)
    lag = F.datediff("exploitation_date", "publish_date")
    return m.withColumn("time_to_exploit_days", lag.cast("int")) \
        .withColumn("exploit_window", exploit_window(F.col("time_to_exploit_days")))


def exploited_extract(merged: DataFrame) -> DataFrame:
    """Only the exploited rows of the merged table, every column kept."""
    return merged.filter(F.col("is_exploited"))


def time_to_exploit_extract(merged: DataFrame) -> DataFrame:
    """Rows with a signed lag, reduced to the lag columns."""
    return merged.filter(F.col("time_to_exploit_days").isNotNull()).select(
        "cve_id", "vendor", "severity", "publish_date", "exploitation_date",
        "time_to_exploit_days", "exploit_window", "kev_vendor", "product")


def exploit_window_stats(merged: DataFrame) -> DataFrame:
    """Per exploit window: count of known lags and their unrounded mean."""
    return merged.groupBy("exploit_window").agg(
        F.count("time_to_exploit_days").alias("count"),
        F.avg("time_to_exploit_days").cast("double").alias("avg_days"))


def exploit_lag_summary(merged: DataFrame) -> DataFrame:
    """Statistics of the non-negative lags; no lags, no row."""
    d = F.col("time_to_exploit_days")
    lags = merged.filter(d >= 0)
    n = F.count(d)

    def pct(days: int):
        return round_ratio(F.count_if(d <= days), n, 1, scale=100)

    return lags.agg(
        n.alias("count"),
        round_ratio(F.sum(d), n, 1).alias("mean_days"),
        F.round(F.percentile(d, 0.5), 1).cast("double").alias("median_days"),
        F.min(d).cast("int").alias("min_days"),
        F.max(d).cast("int").alias("max_days"),
        pct(7).cast("double").alias("pct_within_7"),
        pct(30).cast("double").alias("pct_within_30"),
        pct(90).cast("double").alias("pct_within_90"),
    ).filter(F.col("count") > 0)
