"""Hand-worked cases of single jobs, on small made-up inputs shaped like the real tables."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from threatlens.plans import analysis, cleaning, enrich, graph, ingest
from threatlens.sources.tables import BREACHES_SCHEMA, EXPLOITED_SCHEMA, VULNERABILITIES_SCHEMA

D = dt.date


def _schema_of(spark, sf001, table):
    return spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).schema


def test_score_falls_back_to_next_version_and_vendors_from_cpe(spark, sf001):
    item = {"cve": {"id": " CVE-1 ", "published": "2020-01-01", "lastModified": "2020-01-02",
                    "descriptions": [{"lang": "fr", "value": "x"}, {"lang": "en", "value": " text "}],
                    "metrics": {"cvssMetricV31": [{"cvssData": {"baseScore": None}},
                                                  {"cvssData": {"baseScore": "9.8"}}],
                                "cvssMetricV30": None,
                                "cvssMetricV2": [{"cvssData": {"baseScore": "5.0"}}]},
                    "configurations": [{"nodes": [{"cpeMatch": [
                        {"criteria": "cpe:2.3:a:Zeta:x:1"}, {"criteria": "cpe:2.3:a:acme:y:1"},
                        {"criteria": "cpe:2.3:a:*:z:1"}, {"criteria": "cpe:2.3:a:acme:w:1"}]}]}]},
            "metrics": None, "configurations": None}
    pages = spark.createDataFrame([(1, 0, 1, 1, None, [item])], _schema_of(spark, sf001, "nvd_pages"))
    row = ingest.ingest_nvd_feed(pages).collect()[0]
    assert (row["cve_id"], row["severity"], row["vendors"], row["description"]) == ("CVE-1", 5.0, ["acme", "zeta"], "text")


def test_headers_take_the_first_free_keyword(spark):
    html = ("<html><table><tr><th>Organization</th><th>Organization Type</th><th>Type of Breach</th></tr>"
            "<tr><td>Acme &amp; Co</td><td>HACK</td><td>ignored</td></tr><tr><td> </td><td>x</td></tr></table></html>")
    pages = spark.createDataFrame([(7, "https://example.invalid/page", html)], "page_id long, url string, html string")
    rows = ingest.extract_breach_tables(pages).collect()
    assert [(r["row_index"], r["organisation"], r["breach_type"], r["industry"]) for r in rows] == [(1, "Acme & Co", "HACK", "")]


def test_scores_outside_the_scale_are_dropped(spark):
    raw = spark.createDataFrame(
        [(f"CVE-{i}", s, ["acme"], "2020-01-01", "2020-01-01", "d", "NVD") for i, s in
         enumerate([10.0, 10.04, -1.0, None])],
        "cve_id string, severity double, vendors array<string>, publish_date string, modified_date string, "
        "description string, source string")
    aliases = spark.createDataFrame([("acme", "Acme")], "alias string, canonical string")
    got = {r["cve_id"]: r["severity"] for r in cleaning.clean_vulnerabilities(raw, aliases).collect()}
    assert got == {"CVE-0": Decimal("10.0"), "CVE-1": None, "CVE-2": None, "CVE-3": None}


def test_first_spelling_wins_for_undated_duplicates(spark):
    raw = spark.createDataFrame(
        [("Acme", "MED", "HACK", "", "10", "", 1), ("ACME", "MED", "HACK", "", "20", "", 2)],
        "organisation string, industry string, breach_type string, breach_date string, "
        "records_exposed string, state string, first_row_no long")
    rows = cleaning.clean_breaches(raw).collect()
    assert [(r["id"], r["organisation"], r["records_exposed"]) for r in rows] == [(1, "Acme", 10)]


def _vulns(spark, rows):
    return spark.createDataFrame(rows, VULNERABILITIES_SCHEMA)


def test_severity_bands(spark):
    scores = [None, "0.0", "0.1", "3.9", "4.0", "7.0", "9.0"]
    v = _vulns(spark, [(f"CVE-{i}", None if s is None else Decimal(s), "v", D(2020, 1, 1), None, "")
                       for i, s in enumerate(scores)])
    k = spark.createDataFrame([], EXPLOITED_SCHEMA)
    got = {r["severity_band"]: r["total_cves"] for r in analysis.severity_exploitation(v, k).collect()}
    assert got == {"No Score": 2, "Low (0.1-3.9)": 2, "Medium (4-6.9)": 1, "High (7-8.9)": 1, "Critical (9-10)": 1}


def _lagged(spark, lags):
    start = D(2020, 1, 1)
    v = _vulns(spark, [(f"CVE-{i}", Decimal("5.0"), "v", start, None, "") for i in range(len(lags))])
    k = spark.createDataFrame([(f"CVE-{i}", "v", "p", "n", start + dt.timedelta(days=d), "a")
                               for i, d in enumerate(lags)], EXPLOITED_SCHEMA)
    return v, k


def test_time_brackets(spark):
    v, k = _lagged(spark, [-1, 0, 7, 8, 30, 31, 90, 91, 365, 366])
    rows = analysis.time_to_weaponisation(v, k).groupBy("time_bracket").count().collect()
    assert {r["time_bracket"]: r["count"] for r in rows} == {
        "Within a week": 2, "Within a month": 2, "1-3 months": 2, "3-12 months": 2, "Over a year": 1}


def test_lag_summaries_round_differently(spark):
    v, k = _lagged(spark, [2, 3])
    summary = analysis.weaponisation_summary(v, k).collect()[0]
    assert (summary["avg_days"], summary["median_days"]) == (3, 2)
    stats = enrich.exploit_lag_summary(enrich.exploit_windows(v, k)).collect()[0]
    assert (stats["mean_days"], stats["median_days"]) == (2.5, 2.5)


def test_exposure_paths_through_a_shared_industry(spark):
    v = _vulns(spark, [("CVE-1", Decimal("9.0"), "Retail", D(2020, 1, 1), None, "")])
    k = spark.createDataFrame([("CVE-1", "Acme", "Widget", "n", D(2020, 2, 1), "a")], EXPLOITED_SCHEMA)
    b = spark.createDataFrame([(1, "X", "Retail", "HACK", D(2021, 1, 1), 5, "CA"),
                               (2, "Y", "Retail", "HACK", D(2021, 1, 2), 6, "NY")], BREACHES_SCHEMA)
    merged = enrich.exploit_windows(v, k)
    # With ten organisations allowed per industry both X and Y are affected; allow one so Y is reached via the industry.
    affects = graph.affects_edges(merged, b, per_industry=1)
    rows = graph.shortest_exposure_path(graph.graph_vertices(merged, b), graph.exploits_edges(merged), affects,
                                        graph.breached_in_edges(b)).collect()
    got = {r["organisation"]: (r["path_length"], list(r["path_nodes"])) for r in rows}
    assert got["X"] == (2, ["Vulnerability: CVE-1", "Software: Acme::Widget", "Organization: X"])
    assert got["Y"][0] == 4 and got["Y"][1][-2:] == ["Industry: Retail", "Organization: Y"]


def test_numbering_is_dense_and_ordered_across_partitions(spark):
    from threatlens.operators.ordering import number_rows

    # Enough rows in one input partition that range partitioning only samples them.
    n = 50_000
    df = spark.range(n).select((F.col("id") * 7 % n).alias("pos")).coalesce(1)
    rows = number_rows(df, ["pos"], partitions=16).select("pos", "id").collect()
    assert sorted((r["id"], r["pos"]) for r in rows) == [(i + 1, i) for i in range(n)]


def test_exposure_path_from_a_named_source_to_one_organisation(spark):
    v = _vulns(spark, [("CVE-1", Decimal("9.0"), "Retail", D(2020, 1, 1), None, ""),
                       ("CVE-2", Decimal("5.0"), "Other", D(2020, 1, 1), None, "")])
    k = spark.createDataFrame([("CVE-1", "Acme", "Widget", "n", D(2020, 2, 1), "a"),
                               ("CVE-2", "Zed", "Tool", "n", D(2020, 2, 1), "a")], EXPLOITED_SCHEMA)
    b = spark.createDataFrame([(1, "X", "Retail", "HACK", D(2021, 1, 1), 5, "CA"),
                               (2, "Y", "Retail", "HACK", D(2021, 1, 2), 6, "NY")], BREACHES_SCHEMA)
    merged = enrich.exploit_windows(v, k)
    parts = (graph.graph_vertices(merged, b), graph.exploits_edges(merged),
             graph.affects_edges(merged, b, per_industry=1), graph.breached_in_edges(b))
    rows = graph.shortest_exposure_path(*parts, source_cve="CVE-2").collect()
    assert rows == []
    rows = graph.shortest_exposure_path(*parts, source_cve="CVE-1", organisation="Y").collect()
    assert [(r["organisation"], r["path_length"]) for r in rows] == [("Y", 4)]
