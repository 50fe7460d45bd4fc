"""Loading the curated layer, consuming the feed topics, exposure paths and lossless exports, on made-up rows."""

import os

import pytest

from threatlens import jobs
from threatlens.plans import dashboard, graph, ingest, layers
from threatlens.sources import snapshots

RAW_CVE = ("cve_id string, severity double, vendors array<string>, publish_date string, modified_date string, "
           "description string, source string")
RAW_KEV = ("cve_id string, vendor string, product string, vulnerability_name string, date_added string, "
           "exploitation_date string, required_action string, due_date string, source string")
RAW_BREACH = ("organisation string, industry string, breach_type string, breach_date string, records_exposed string, "
              "state string, city string, source string, pdf_url string, description string, "
              "verification_status string, explanation_for_type_of_breach string, first_row_no long")


def _raw(spark, cves):
    cve = spark.createDataFrame([(c, 5.0, ["acme"], "2020-01-01", None, "", "") for c in cves], RAW_CVE)
    kev = spark.createDataFrame([("CVE-1", "acme", "p", "n", "2020-02-01", "", "", "", "")], RAW_KEV)
    breaches = [("A", "MED", "HACK", "2020", "5", "", "", "", "", "", "", "", 1),
                ("B", "MED", "x" * 101, "2020", "5", "", "", "", "", "", "", "", 2),  # too wide
                ("C", "MED", "HACK", "2020", "5", "", "", "", "", "", "", "", 3)]
    return cve, kev, spark.createDataFrame(breaches, RAW_BREACH)


def test_load_numbers_accepted_breaches_and_reports_rejected_rows(spark, scratch):
    aliases = spark.createDataFrame([("acme", "Acme")], "alias string, canonical string")
    raw = _raw(spark, ["CVE-1", "CVE-" + "9" * 40])
    report = {r["table_name"]: tuple(r)[1:] for r in layers.load_curated(spark, *raw, aliases, scratch).collect()}
    assert report == {"vulnerabilities": (2, 1, 1, 1), "exploited_vulnerabilities": (1, 1, 0, 1),
                      "breaches": (3, 2, 1, 2), "industry_summary": (1, 1, 0, 1)}
    breaches = layers.curated.read_current(spark, f"{scratch}/breaches")
    assert sorted((r["id"], r["organisation"]) for r in breaches.collect()) == [(1, "A"), (2, "C")]


def test_load_without_any_cve_writes_nothing(spark, scratch):
    aliases = spark.createDataFrame([("acme", "Acme")], "alias string, canonical string")
    with pytest.raises(ValueError):
        layers.load_curated(spark, *_raw(spark, [" "]), aliases, scratch)
    assert os.listdir(scratch) == []


def test_exposure_takes_the_nearest_then_smallest_vulnerability(spark):
    edges = "src string, dst string"
    vertices = spark.createDataFrame([("Organization: O", "Organization", "O"), ("Organization: P", "Organization", "P")],
                                     "id string, label string, key string")
    exploits = spark.createDataFrame([("Vulnerability: C2", "s"), ("Vulnerability: C1", "s"), ("Vulnerability: C0", "t")],
                                     edges)
    affects = spark.createDataFrame([("s", "Organization: O")], edges)
    breached = spark.createDataFrame([("Organization: O", "i"), ("t", "far")], edges)
    rows = graph.organisation_exposure(vertices, exploits, affects, breached).collect()
    assert [tuple(r) for r in rows] == [("O", 2, "C1", ["Vulnerability: C1", "s", "Organization: O"])]


def test_exported_text_reads_back_unchanged(spark, scratch):
    texts = [" a ", "", None, 'say "hi", ok', "two\nlines", "back\\slash", "\\N", "\t"]
    rows = [(k, text, None) for k, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "id int, text string, n int")
    snapshots.write_csv(df, f"{scratch}/csv")
    assert sorted(map(tuple, snapshots.read_csv(spark, f"{scratch}/csv", df.schema).collect())) == rows


def test_character_references_are_decoded_once(spark):
    texts = {"caf&eacute; &#8217;&#x1F600;": "café ’😀", "&amp;lt; &unknown; & &;": "&lt; &unknown; & &;",
             "AT&amp;T &apos;&quot;": "AT&T '\"", "&#0;&#xD800;": "��", "plain": "plain", "": ""}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in df.select("t", ingest.unescape_html(df["t"])).collect()} == texts


def test_findings_under_filters(spark, sf001):
    every = {tuple(r) for r in jobs.key_findings(spark, sf001).collect()}
    sources = [jobs.industry_impact, jobs.yearly_threat_landscape, jobs.severity_exploitation, jobs.most_exploited_vendors]
    frames = [source(spark, sf001) for source in sources]
    assert {tuple(r) for r in dashboard.filtered_key_findings(*frames, 0, None, []).collect()} == every
    none = dashboard.filtered_key_findings(*frames, 3000, None, ["no such industry"]).collect()
    assert {r["finding"] for r in none} == {"band_by_exploitation", "vendor_by_exploits"}
