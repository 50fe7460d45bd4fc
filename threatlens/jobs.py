"""Jobs by name: each reads a folder of Parquet tables and returns a DataFrame.

``base_dir`` is a folder holding ``<table>.parquet`` for the curated tables
(vulnerabilities, exploited_vulnerabilities, breaches), the raw feeds
(nvd_pages, kev_catalog, breach_rows, breach_pages, feed_messages) and the
vendor_aliases lookup. Jobs that write (snapshots, exports, streams, loads)
write under a new folder of the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.plans import (analysis, cleaning, dashboard, enrich, extraction, graph, graph_store, ingest, layers,
                              likelihood, quality, releases)
from threatlens.session import fresh_folder, is_folder
from threatlens.sources import curated, snapshots
from threatlens.streaming import feed
from threatlens.sources.tables import (BREACH_PAGES, BREACH_ROWS, BREACHES, BREACHES_SCHEMA, EXPLOITED,
                                      EXPLOITED_SCHEMA, KEV_CATALOG, FEED_MESSAGES, NVD_PAGES, VENDOR_ALIASES, VULNERABILITIES,
                                      VULNERABILITIES_SCHEMA, WIDTH_LIMITS, read_table,
                                       table_path)

LOG = logging.getLogger(__name__)


def _v(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, VULNERABILITIES)


def _k(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, EXPLOITED)


def _b(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, BREACHES)


# Standard analyses

def industry_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.industry_impact(_b(spark, base_dir))


def yearly_threat_landscape(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.yearly_threat_landscape(_v(spark, base_dir), _b(spark, base_dir))


def severity_exploitation(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.severity_exploitation(_v(spark, base_dir), _k(spark, base_dir))


def most_exploited_vendors(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.most_exploited_vendors(_k(spark, base_dir), _v(spark, base_dir))


def time_to_weaponisation(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.time_to_weaponisation(_v(spark, base_dir), _k(spark, base_dir))


def breach_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.breach_types(_b(spark, base_dir))


def monthly_cve_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.monthly_cve_volume(_v(spark, base_dir))


def industry_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.industry_profile(_b(spark, base_dir))


def top_exploited_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.top_exploited_products(_k(spark, base_dir), _v(spark, base_dir))


def weaponisation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.weaponisation_summary(_v(spark, base_dir), _k(spark, base_dir))


def industry_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return analysis.industry_summary(_b(spark, base_dir), _v(spark, base_dir))


# CVEs joined with the exploited catalogue

def enrich_cves(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.enrich_cves(_v(spark, base_dir), _k(spark, base_dir))


def enrich_match_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.match_counts(_v(spark, base_dir), _k(spark, base_dir))


def exploit_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.exploit_windows(_v(spark, base_dir), _k(spark, base_dir))


def exploited_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.exploited_extract(exploit_windows(spark, base_dir))


def time_to_exploit_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.time_to_exploit_extract(exploit_windows(spark, base_dir))


def exploit_window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.exploit_window_stats(exploit_windows(spark, base_dir))


def exploit_lag_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.exploit_lag_summary(exploit_windows(spark, base_dir))


# Feed ingestion

def ingest_nvd_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.ingest_nvd_feed(read_table(spark, base_dir, NVD_PAGES))


def ingest_kev_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.ingest_kev_catalog(read_table(spark, base_dir, KEV_CATALOG))


def ingest_breach_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.ingest_breach_export(read_table(spark, base_dir, BREACH_ROWS))


def extract_breach_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.extract_breach_tables(read_table(spark, base_dir, BREACH_PAGES))


# Cleaning rules over the raw feeds

def _aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, VENDOR_ALIASES)


def _cve_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_nvd_feed(spark, base_dir)


def _kev_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_kev_catalog(spark, base_dir)


def _breach_raw_ordered(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.ingest_breach_export_ordered(read_table(spark, base_dir, BREACH_ROWS))


def _nvd_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.nvd_ids(read_table(spark, base_dir, NVD_PAGES))


def _kev_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.kev_ids(read_table(spark, base_dir, KEV_CATALOG))


def _breach_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.breach_keys(read_table(spark, base_dir, BREACH_ROWS))


def standardise_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.standardise_dates(read_table(spark, base_dir, BREACH_ROWS))


def date_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.date_audit(read_table(spark, base_dir, BREACH_ROWS))


def canonicalise_vendors(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.canonicalise_vendors(read_table(spark, base_dir, KEV_CATALOG), _aliases(spark, base_dir))


def vendor_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.vendor_audit(read_table(spark, base_dir, KEV_CATALOG), _aliases(spark, base_dir))


def canonicalise_vendor_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    lists = ingest.ingest_nvd_feed(read_table(spark, base_dir, NVD_PAGES), ["cve_id", "vendors"])
    return cleaning.canonicalise_vendor_lists(lists, _aliases(spark, base_dir))


def classify_industries(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.classify_industries(read_table(spark, base_dir, BREACH_ROWS))


def standardise_record_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.standardise_record_counts(read_table(spark, base_dir, BREACH_ROWS))


def relabel_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.relabel_categories(_b(spark, base_dir))


def clean_vulnerabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_vulnerabilities(_cve_raw(spark, base_dir), _aliases(spark, base_dir))


def clean_exploited(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_exploited(_kev_raw(spark, base_dir), _aliases(spark, base_dir))


def clean_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_breaches(_breach_raw_ordered(spark, base_dir))


def cleaning_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.cleaning_funnel(_nvd_ids(spark, base_dir), _kev_ids(spark, base_dir),
                                    _breach_keys(spark, base_dir))


def kev_catalog_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each release of the exploited catalogue added, changed or withdrew."""
    return releases.kev_catalog_changes(read_table(spark, base_dir, KEV_CATALOG))


def exploitation_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each CVE is to be listed as exploited. What was learned is stored and then read back to score."""
    labelled = likelihood.with_listed(_v(spark, base_dir), _k(spark, base_dir))
    folder = fresh_folder(spark, "likelihood")
    likelihood.learn(labelled).write.parquet(folder)
    return likelihood.score(labelled, spark.read.parquet(folder), "listed").select("cve_id", "listed", "likelihood")


# Loads into the curated tables

def merge_breach_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """One breach table from the export and the archived web pages, written whole under the checkpoint root."""
    merged = cleaning.merge_breach_sources(_breach_raw_ordered(spark, base_dir),
                                           ingest.extract_breach_tables(read_table(spark, base_dir, BREACH_PAGES)))
    written = curated.replace_table(spark, fresh_folder(spark, "breaches"), merged, layers.SORT_KEYS[BREACHES])
    return merged if written is None else spark.read.parquet(written)


def load_vulnerabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    batch = clean_vulnerabilities(spark, base_dir)
    accepted, _ = curated.split_by_width(batch, WIDTH_LIMITS[VULNERABILITIES])
    return curated.merge_by_key(_v(spark, base_dir), accepted, "cve_id",
                                ["severity", "vendor", "publish_date", "modified_date", "description"])


def load_exploited(spark: SparkSession, base_dir: str) -> DataFrame:
    batch = clean_exploited(spark, base_dir)
    accepted, _ = curated.split_by_width(batch, WIDTH_LIMITS[EXPLOITED])
    return curated.merge_by_key(_k(spark, base_dir), accepted, "cve_id",
                                ["vendor", "product", "exploitation_date", "required_action"],
                                keep_old=["vulnerability_name"])


def raw_layer_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the stored feeds into raw tables under a new folder of the checkpoint root
    and report, per table, records read, dropped for a blank key, inserted, modified and unchanged."""
    return layers.refresh_raw_tables(spark, base_dir, fresh_folder(spark, "raw"))


def refresh_curated_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the cleaned feeds into a copy of the curated tables under the checkpoint root, rebuild the
    industry summary and report, per table, rows attempted, written, rejected and held afterwards."""
    return _refresh_curated(spark, base_dir, fresh_folder(spark, "curated"))


def _refresh_curated(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    for name in (VULNERABILITIES, EXPLOITED, BREACHES):
        curated.commit_version(spark, f"{root}/{name}", read_table(spark, base_dir, name))
    return layers.load_curated(spark, _cve_raw(spark, base_dir), _kev_raw(spark, base_dir),
                               _breach_raw_ordered(spark, base_dir), _aliases(spark, base_dir), root)


# Data-quality audits

def profile_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.profile_nulls({VULNERABILITIES: _v(spark, base_dir), EXPLOITED: _k(spark, base_dir),
                                  BREACHES: _b(spark, base_dir)})


def extraction_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.extraction_audit(read_table(spark, base_dir, NVD_PAGES),
                                    read_table(spark, base_dir, KEV_CATALOG),
                                    read_table(spark, base_dir, BREACH_ROWS))


def row_count_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.row_count_gate({"cve_raw": _nvd_ids(spark, base_dir), "kev_raw": _kev_ids(spark, base_dir),
                                   "breach_raw": _breach_keys(spark, base_dir)})


def load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.load_audit(read_table(spark, base_dir, BREACH_ROWS))


def cve_kev_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.cve_kev_overlap(_nvd_ids(spark, base_dir), _kev_ids(spark, base_dir))


def vendor_name_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.vendor_name_comparison(
        ingest.ingest_nvd_feed(read_table(spark, base_dir, NVD_PAGES), ["cve_id", "vendors"]),
        ingest.ingest_kev_catalog(read_table(spark, base_dir, KEV_CATALOG), ["cve_id", "vendor"]))


def raw_industry_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.raw_industry_counts(read_table(spark, base_dir, BREACH_ROWS))


# The threat graph

class Graph:
    """Vertices and the three edge tables built from the curated tables.

    Analyses that pass over the graph more than once call ``persist()`` first,
    so the edges are built from the scans once and read back from Parquet.
    """

    TABLES = ("vertices", "exploits", "affects", "breached")

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        breaches = _b(spark, base_dir)
        self.merged = enrich.exploit_windows(_v(spark, base_dir), _k(spark, base_dir))
        self.vertices = graph.graph_vertices(self.merged, breaches)
        self.exploits = graph.exploits_edges(self.merged)
        self.affects = graph.affects_edges(self.merged, breaches)
        self.breached = graph.breached_in_edges(breaches)

    def persist(self, folder: str | None = None, tables: tuple[str, ...] = TABLES) -> "Graph":
        """Write ``tables`` (vertices and edges by default) under ``folder`` (a new
        folder of the checkpoint root by default) and read them back from there."""
        folder = folder or fresh_folder(self.spark, "graph")
        for name in tables:
            getattr(self, name).write.mode("errorifexists").parquet(f"{folder}/{name}")
            setattr(self, name, self.spark.read.parquet(f"{folder}/{name}"))
        return self


def persist_graph(spark: SparkSession, base_dir: str, folder: str) -> Graph:
    """Build the graph from the curated tables and persist it under ``folder``."""
    return Graph(spark, base_dir).persist(folder)


def refresh_threat_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the graph of the curated tables, refresh these from the feeds, merge the graph that they give then and
    report, per kind of vertex and edge, what was created and changed."""
    root = fresh_folder(spark, "threat-graph")
    curated.commit_version(spark, f"{root}/graph", graph_store.graph_rows(
        _v(spark, base_dir), _k(spark, base_dir), _b(spark, base_dir)))
    _refresh_curated(spark, base_dir, root)
    refreshed = (curated.read_current(spark, f"{root}/{name}") for name in (VULNERABILITIES, EXPLOITED, BREACHES))
    return graph_store.merge_graph(spark, f"{root}/graph", graph_store.graph_rows(*refreshed))


def graph_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    return Graph(spark, base_dir).vertices


def exploits_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return Graph(spark, base_dir).exploits.select("src", "dst", "type", "days_to_exploit", "exploitation_date")


def breached_in_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.breached_in_edges(_b(spark, base_dir))


def affects_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return Graph(spark, base_dir).affects


def graph_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    g = Graph(spark, base_dir)
    return graph.graph_stats(g.vertices, g.exploits, g.affects, g.breached)


def vulnerability_centrality(spark: SparkSession, base_dir: str) -> DataFrame:
    g = Graph(spark, base_dir)
    return graph.vulnerability_centrality(g.vertices, g.exploits)


def most_connected_vulnerabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    g = Graph(spark, base_dir)
    return graph.most_connected_vulnerabilities(g.vertices, g.exploits)


def software_centrality(spark: SparkSession, base_dir: str) -> DataFrame:
    g = Graph(spark, base_dir)
    return graph.software_centrality(g.vertices, g.exploits, g.affects)


def organisation_centrality(spark: SparkSession, base_dir: str) -> DataFrame:
    g = Graph(spark, base_dir)
    return graph.organisation_centrality(g.vertices, g.breached)


def most_breached_industries(spark: SparkSession, base_dir: str) -> DataFrame:
    g = Graph(spark, base_dir)
    return graph.most_breached_industries(g.vertices, g.breached)


def graph_vendor_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    g = Graph(spark, base_dir)
    return graph.graph_vendor_exposure(g.exploits)


def vendor_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    g = Graph(spark, base_dir)
    return graph.vendor_risk_scores(g.exploits, g.affects)


def degree_by_exploitation(spark: SparkSession, base_dir: str) -> DataFrame:
    g = Graph(spark, base_dir)
    return graph.degree_by_exploitation(g.vertices, g.exploits)


def _industry_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    g = Graph(spark, base_dir).persist(tables=("vertices", "affects", "breached"))
    return graph.industry_vendor_sets(g.vertices, g.affects, g.breached)


def industry_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.industry_similarity(_industry_sets(spark, base_dir))


def top_similar_industry_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.top_similar_pairs(industry_similarity(spark, base_dir))


def industry_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.industry_communities(_industry_sets(spark, base_dir))


def community_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.community_members(industry_communities(spark, base_dir))


def shortest_exposure_path(spark: SparkSession, base_dir: str) -> DataFrame:
    # The search checkpoints its edge table itself, so the graph is not persisted first.
    g = Graph(spark, base_dir)
    return graph.shortest_exposure_path(g.vertices, g.exploits, g.affects, g.breached)


def organisation_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """The closest exploited vulnerability of every organisation within six edges of one, and the path to it."""
    g = Graph(spark, base_dir)
    return graph.organisation_exposure(g.vertices, g.exploits, g.affects, g.breached)


def graph_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    g = Graph(spark, base_dir).persist()
    risk = graph.vendor_risk_scores(g.exploits, g.affects)
    sets = graph.industry_vendor_sets(g.vertices, g.affects, g.breached)
    return graph.graph_summary(g.vertices, [g.exploits, g.affects, g.breached], risk, graph.industry_communities(sets))


def graph_insights_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persist the graph, run its analyses, export them as CSV and return the report's figures.

    Everything goes under one new folder of the checkpoint root; empty results are not exported.
    """
    folder = fresh_folder(spark, "insights")
    g = persist_graph(spark, base_dir, f"{folder}/graph")
    sets = graph.industry_vendor_sets(g.vertices, g.affects, g.breached)
    results = {
        "stats": graph.graph_stats(g.vertices, g.exploits, g.affects, g.breached),
        "vulnerabilities": graph.vulnerability_centrality(g.vertices, g.exploits),
        "software": graph.software_centrality(g.vertices, g.exploits, g.affects),
        "organisations": graph.organisation_centrality(g.vertices, g.breached),
        "similarity": graph.industry_similarity(sets),
        "communities": graph.industry_communities(sets),
        "vendors": graph.vendor_risk_scores(g.exploits, g.affects),
        "degree": graph.degree_by_exploitation(g.vertices, g.exploits),
    }
    # stored once for the exports, the summary and the report
    for name, result in results.items():
        result.write.parquet(f"{folder}/results/{name}")
        results[name] = spark.read.schema(result.schema).parquet(f"{folder}/results/{name}")
    results["summary"] = graph.graph_summary(g.vertices, [g.exploits, g.affects, g.breached], results["vendors"],
                                             results["communities"])
    exports = {name: df for name, df in results.items() if name != "degree"}
    written = snapshots.export_csv(exports, f"{folder}/csv", skip_empty=True)
    for name in exports.keys() - written.keys():
        LOG.warning("graph export %s left out: it has no rows", name)
    return graph.insights_report(results)


# Dashboard figures

def slice_by_year_industry(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.slice_by_year_industry(_b(spark, base_dir))


def cves_above_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.cves_above_severity(_v(spark, base_dir))


def breach_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.breach_trend(_b(spark, base_dir))


def filtered_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.filtered_kpis(_v(spark, base_dir), _k(spark, base_dir), _b(spark, base_dir))


def headline_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.headline_kpis(severity_exploitation(spark, base_dir), industry_impact(spark, base_dir))


def filter_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.filter_domains(_b(spark, base_dir), _v(spark, base_dir))


def yearly_severity_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.yearly_severity_mix(yearly_threat_landscape(spark, base_dir))


def lag_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.lag_histogram(analysis.exploit_lags(_v(spark, base_dir), _k(spark, base_dir)))


def severity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.severity_histogram(_v(spark, base_dir))


def lag_bracket_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.lag_bracket_distribution(analysis.exploit_lags(_v(spark, base_dir), _k(spark, base_dir)))


def top_vendors(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.top_vendors(most_exploited_vendors(spark, base_dir))


def key_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.key_findings(industry_impact(spark, base_dir), yearly_threat_landscape(spark, base_dir),
                                  severity_exploitation(spark, base_dir), most_exploited_vendors(spark, base_dir))


def filtered_key_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The key findings for Healthcare and Retail from 2015 on."""
    return dashboard.filtered_key_findings(
        industry_impact(spark, base_dir), yearly_threat_landscape(spark, base_dir),
        severity_exploitation(spark, base_dir), most_exploited_vendors(spark, base_dir))


# Snapshots, exports and streams (written under new folders of the checkpoint root)

def standard_analyses(vulns: DataFrame, exploited: DataFrame, breaches: DataFrame) -> dict[str, DataFrame]:
    """The ten standard analyses by name."""
    return {
        "industry_impact": analysis.industry_impact(breaches),
        "yearly_threat_landscape": analysis.yearly_threat_landscape(vulns, breaches),
        "severity_exploitation": analysis.severity_exploitation(vulns, exploited),
        "most_exploited_vendors": analysis.most_exploited_vendors(exploited, vulns),
        "time_to_weaponisation": analysis.time_to_weaponisation(vulns, exploited),
        "breach_types": analysis.breach_types(breaches),
        "monthly_cve_volume": analysis.monthly_cve_volume(vulns),
        "industry_profile": analysis.industry_profile(breaches),
        "top_exploited_products": analysis.top_exploited_products(exploited, vulns),
        "weaponisation_summary": analysis.weaponisation_summary(vulns, exploited),
    }


def json_snapshot_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = fresh_folder(spark, "snapshot")
    snapshots.write_json_snapshot(_v(spark, base_dir), folder)
    good, malformed = snapshots.read_json_snapshot(spark, folder, VULNERABILITIES_SCHEMA)
    LOG.info("JSON snapshot %s has %d malformed lines", folder, malformed.count())
    return good


def export_analysis_csv(spark: SparkSession, base_dir: str, names: list[str] | None = None) -> DataFrame:
    folder = fresh_folder(spark, "export")
    results = standard_analyses(_v(spark, base_dir), _k(spark, base_dir), _b(spark, base_dir))
    chosen = {name: results[name] for name in (names or results)}
    paths = snapshots.export_csv(chosen, folder)
    return snapshots.exported_row_counts(spark, paths, {n: df.schema for n, df in chosen.items()})


def publish_feed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = fresh_folder(spark, "published")
    delivered = feed.write_messages(feed.publish_records(_cve_raw(spark, base_dir)), folder)
    LOG.info("%d messages delivered to %s", delivered, folder)
    sent = spark.read.parquet(folder)
    return sent.select("topic", F.get_json_object("value", "$.cve_id").alias("cve_id"), "value")


def extract_and_publish_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every record of the three stored feeds, keep a JSON backup of each feed and return the messages."""
    records = extraction.feed_records(read_table(spark, base_dir, NVD_PAGES), read_table(spark, base_dir, KEV_CATALOG),
                                      read_table(spark, base_dir, BREACH_ROWS))
    sent, report = extraction.publish_feeds(spark, records, fresh_folder(spark, "feeds"))
    for row in report.collect():
        LOG.info("%(topic)s: %(fetched)d records fetched, %(published)d published, %(skipped)d skipped, %(failed)d failed",
                 row.asDict())
    return sent.withColumnRenamed("key", "record_key")


def _message_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored messages as a stream, whether the table is one file or a folder of part files."""
    path = table_path(base_dir, FEED_MESSAGES)
    if is_folder(spark, path):
        return feed.read_messages(spark, path)
    return feed.read_messages(spark, base_dir.rstrip("/"), file_glob=f"{FEED_MESSAGES}.parquet")


def _drained(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    """The log of all stored messages, or of one topic's, read as a stream."""
    out = fresh_folder(spark, "messages")
    stream = _message_stream(spark, base_dir)
    feed.log_messages(stream if topic is None else stream.where(F.col("topic") == topic), f"{out}/log", f"{out}/checkpoint")
    return feed.read_log(spark, f"{out}/log")


def route_feed_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    log = _drained(spark, base_dir)
    for row in feed.drop_reasons(log).collect():
        LOG.info("%d messages dropped: %s", row["messages"], row["reason"])
    return feed.route_messages(log)


def stream_upsert_cves(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.cve_upsert().table(_drained(spark, base_dir, feed.CVE_TOPIC))


def cve_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each CVE record in the message stream, written as a table under the checkpoint root."""
    history = feed.cve_upsert().history(_drained(spark, base_dir, feed.CVE_TOPIC))
    return spark.read.parquet(curated.commit_version(spark, fresh_folder(spark, "cve-history"), history))


def stream_upsert_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the CVE topic into the raw CVE table and report applied messages per micro-batch."""
    return feed.upsert_totals(_drained(spark, base_dir, feed.CVE_TOPIC), feed.cve_upsert())


def stream_upsert_kev(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.kev_upsert().table(_drained(spark, base_dir, feed.KEV_TOPIC))


def stream_upsert_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.breach_upsert().table(_drained(spark, base_dir, feed.BREACH_TOPIC))


def consume_feed_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring all three raw tables up to date from the stored messages and report, per table,
    messages of its topic, applied, skipped, and the rows of the table."""
    return feed.consumed_totals(_drained(spark, base_dir))


def findings_from_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the message stream to the key findings: drain the topics, clean the raw tables into new curated
    tables, rebuild the industry summary, export the standard analyses and return their leaders."""
    return findings(spark, _drained(spark, base_dir), _aliases(spark, base_dir), fresh_folder(spark, "findings"))


def findings(spark: SparkSession, log: DataFrame, aliases: DataFrame, folder: str) -> DataFrame:
    """The key findings of the messages in ``log``; curated tables and CSV exports go to ``folder``."""
    layers.load_curated(spark, *layers.raw_from_messages(log), aliases, folder)
    tables = [curated.read_current(spark, f"{folder}/{name}", schema) for name, schema in (
        (VULNERABILITIES, VULNERABILITIES_SCHEMA), (EXPLOITED, EXPLOITED_SCHEMA), (BREACHES, BREACHES_SCHEMA))]
    results = standard_analyses(*(spark.createDataFrame([], schema) if table is None else table for table, schema in zip(
        tables, (VULNERABILITIES_SCHEMA, EXPLOITED_SCHEMA, BREACHES_SCHEMA))))
    snapshots.export_csv(results, f"{folder}/csv")
    return dashboard.key_findings(results["industry_impact"], results["yearly_threat_landscape"],
                                  results["severity_exploitation"], results["most_exploited_vendors"])
