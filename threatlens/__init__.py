"""Spark jobs for vulnerability, exploitation and data-breach analytics.

Feeds (NVD CVE pages, KEV catalogue snapshots, breach exports and pages, a
message stream) are flattened into raw tables, cleaned into curated tables and
analysed with DataFrame plans: yearly and per-industry breach figures, time from
disclosure to exploitation, vendor exposure, data-quality audits and a threat
graph linking vulnerabilities, software, organisations and industries.

Every job is a function from DataFrames to a DataFrame; ``threatlens.jobs``
wires them to a folder of Parquet tables.
"""

__all__ = ["jobs"]
