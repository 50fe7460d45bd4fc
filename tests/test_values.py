"""Values of audits, curated loads, exports and summaries, worked by hand or in plain Python."""

import html

from pyspark.sql import functions as F

from threatlens import jobs
from threatlens.plans import cleaning, graph, ingest, quality
from threatlens.sources.tables import EXPLOITED, VULNERABILITIES, read_table

ALIASES = [("acme", "Acme"), ("red hat", "Red Hat"), ("n/a", "Unknown")]


def _aliases(spark):
    return spark.createDataFrame(ALIASES, "alias string, canonical string")


def test_date_audit_counts_every_line_once(spark):
    dates = ["3/14/2020", "2021-03-04", "2021-02-30", "soon", "N/A", "", None]
    audit = cleaning.date_audit(spark.createDataFrame([(d,) for d in dates], "reported_date string")).collect()
    assert [tuple(r) for r in audit] == [(7, 2, 2, 3)]


def test_vendor_audit_counts_repeats(spark):
    names = ["ACME", "ACME", "Acme Widgets", "Zeta", "zeta", "  ", None, "n/a"]
    catalog = spark.createDataFrame([([(n,) for n in names[:3]],), ([(n,) for n in names[3:]],), ([],), (None,)],
                                    "vulnerabilities array<struct<vendorProject string>>")
    audit = cleaning.vendor_audit(catalog, _aliases(spark)).collect()
    assert [tuple(r) for r in audit] == [(8, 3, 1, 2, 2)]


def test_vendor_lists_keep_the_first_of_each_name(spark):
    lists = {"C1": ["zeta", "acme", "Acme Inc", "redhat", "ZETA", "red hat linux"], "C2": [], "C3": None, "C4": [None, "n/a"]}
    raw = spark.createDataFrame(list(lists.items()), "cve_id string, vendors array<string>")
    found = {r["cve_id"]: r["canonical_vendors"] for r in cleaning.canonicalise_vendor_lists(raw, _aliases(spark)).collect()}
    assert found == {"C1": ["Zeta", "Acme", "Redhat", "Red Hat"], "C2": [], "C3": [], "C4": ["Unknown"]}


def test_gate_passes_from_the_minimum_on(spark):
    gate = quality.row_count_gate({"cve_raw": spark.range(100), "kev_raw": spark.range(99), "breach_raw": spark.range(0)})
    assert {tuple(r) for r in gate.collect()} == {
        ("cve_raw", 100, 100, True), ("kev_raw", 99, 100, False), ("breach_raw", 0, 10, False)}


def test_overlap_lists_the_smallest_unmatched_ids(spark):
    def ids(*names):
        return spark.createDataFrame([(n,) for n in names], "cve_id string")

    row = quality.cve_kev_overlap(ids("a", "a", "b", None), ids("b", "e", "d", "c", "c", None), samples=2).collect()
    assert [tuple(r) for r in row] == [(4, 1, 3, 25.0, ["c", "d"])]
    assert quality.cve_kev_overlap(ids("a"), ids()).select("kev_total", "sample_unmatched").collect() == [(0, [])]


def _merged(old, batch, keep_old=()):
    """The old rows by id, overwritten by those of the batch that are not too wide."""
    state = {row["cve_id"]: row.asDict() for row in old}
    for row in (row.asDict() for row in batch):
        if len(row["cve_id"]) <= 30 and all(len(row.get(name) or "") <= 255 for name in ("vendor", "product")):
            before = state.get(row["cve_id"])
            state[row["cve_id"]] = row | ({name: before[name] for name in keep_old} if before else {})
    return state


def test_curated_loads_equal_a_plain_merge(spark, sf001):
    for name, load, clean, keep_old in [(VULNERABILITIES, jobs.load_vulnerabilities, jobs.clean_vulnerabilities, ()),
                                        (EXPLOITED, jobs.load_exploited, jobs.clean_exploited, ("vulnerability_name",))]:
        found = load(spark, sf001).collect()
        expected = _merged(read_table(spark, sf001, name).collect(), clean(spark, sf001).collect(), keep_old)
        assert len(found) == len(expected)
        assert {row["cve_id"]: row.asDict() for row in found} == expected


def test_exports_hold_every_row(spark, odd):
    counts = {r["result"]: r["row_count"] for r in jobs.export_analysis_csv(spark, odd).collect()}
    assert len(counts) == 10
    assert counts == {name: getattr(jobs, name)(spark, odd).count() for name in counts}
    assert [r["result"] for r in jobs.export_analysis_csv(spark, odd, ["breach_types"]).collect()] == ["breach_types"]


def test_graph_summary_equals_its_parts(spark, odd):
    row = jobs.graph_summary(spark, odd).collect()[0]
    risk = jobs.vendor_risk_scores(spark, odd).collect()
    best = min(risk, key=lambda r: (-r["composite_risk_score"], r["vendor"]))
    edges = [jobs.exploits_edges, jobs.affects_edges, jobs.breached_in_edges]
    assert tuple(row) == (
        jobs.graph_vertices(spark, odd).count(), sum(edge(spark, odd).count() for edge in edges), best["vendor"],
        best["composite_risk_score"], len({r["community_id"] for r in jobs.industry_communities(spark, odd).collect()}))


def test_members_of_each_community(spark):
    rows = [("b", 0, "a"), ("a", 0, "a"), ("c", 1, "c")]
    members = graph.community_members(spark.createDataFrame(rows, "industry string, community_id int, founder string"))
    assert {(r["community_id"], r["founder"], tuple(r["members"]), r["member_count"]) for r in members.collect()} == {
        (0, "a", ("a", "b"), 2), (1, "c", ("c",), 1)}


def test_similarity_covers_every_pair(spark):
    sets = {f"i{k}": {k % 3, k % 5, 10 + k % 2} for k in range(40)}
    rows = [(name, str(item)) for name, items in sets.items() for item in items]
    found = graph.industry_similarity(spark.createDataFrame(rows, "industry string, item string")).collect()
    assert len(found) == len(sets) ** 2
    assert all(abs(r["jaccard"] - len(sets[r["industry_a"]] & sets[r["industry_b"]])
                   / len(sets[r["industry_a"]] | sets[r["industry_b"]])) < 1e-12 for r in found)
    single = spark.createDataFrame([("a", "x")], "industry string, item string")
    assert graph.industry_similarity(single).count() == 0


def test_character_references_as_browsers_read_them(spark):
    # Made-up cells with old, unknown and unfinished references.
    texts = ["caf&eacute au lait", "&#146;tis &#150 so &#x80;", "&NotEqualTilde;&hellip;&ampfoo&notit;", "&copy2024 &notin; &lt&gt",
             "&#xZZ; &#; &", "a&b;c &AMP; &quot", "&#99999999999;&#1114112;", "&frac12x&sup2;"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = {r["t"]: r["out"] for r in df.select("t", ingest.unescape_html(F.col("t")).alias("out")).collect()}
    assert found == {t: html.unescape(t) for t in texts}
