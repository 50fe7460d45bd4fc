"""Graph operators against small sequential versions, and hand-worked graph cases."""

import random
from collections import deque

import pytest

from threatlens.operators.graph import first_independent_set, shortest_paths, undirected
from threatlens.operators.similarity import similar_sets
from threatlens.plans import graph


def _bfs(edges, source, max_hops):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    dist = {source: 0}
    q = deque([source])
    while q:
        n = q.popleft()
        if dist[n] == max_hops:
            continue
        for m in adj.get(n, ()):
            if m not in dist:
                dist[m] = dist[n] + 1
                q.append(m)
    return dist, adj


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def _greedy(nodes, links):
    assigned = {}
    founders = []
    for n in sorted(nodes):
        if n in assigned:
            continue
        founders.append(n)
        assigned[n] = n
        for m in sorted(nodes):
            if m not in assigned and (n, m) in links:
                assigned[m] = n
    return assigned


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_shortest_paths_match_sequential_bfs(spark, seed):
    rnd = random.Random(seed)
    nodes = [f"n{i:02d}" for i in range(30)]
    edges = {tuple(rnd.sample(nodes, 2)) for _ in range(40)}
    df = spark.createDataFrame(sorted(edges), "src string, dst string")
    source = spark.createDataFrame([("n00",)], "node string")
    got = {r["node"]: r["path"] for r in shortest_paths(undirected(df), source, 4).collect()}
    dist, adj = _bfs(edges, "n00", 4)
    assert set(got) == set(dist)
    for node, path in got.items():
        assert len(path) - 1 == dist[node]
        assert path[0] == "n00" and path[-1] == node
        assert all(b in adj[a] for a, b in zip(path, path[1:]))


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_communities_match_sequential_greedy(spark, seed):
    rnd = random.Random(seed)
    nodes = [f"i{i:02d}" for i in range(15)]
    items = {n: set(rnd.sample("abcdefghijkl", rnd.randint(1, 6))) for n in nodes}
    sets = spark.createDataFrame([(n, item) for n in nodes for item in items[n]], "industry string, item string")
    rows = graph.industry_communities(sets).collect()
    links = {(a, b) for a in nodes for b in nodes if a != b and _jaccard(items[a], items[b]) >= 0.3}
    expected = _greedy(nodes, links)
    assert {r["industry"]: r["founder"] for r in rows} == expected
    ids = {founder: k for k, founder in enumerate(sorted(set(expected.values())))}
    assert all(r["community_id"] == ids[r["founder"]] for r in rows)


@pytest.mark.parametrize("least", [0.3, 0.5, 2 / 3, 1.0])
def test_similar_sets_equal_all_pairs(spark, least):
    rnd = random.Random(7)
    items = {f"s{k:02d}": set(rnd.sample(range(14), rnd.randint(1, 10))) for k in range(40)}
    rows = spark.createDataFrame([(name, item) for name in items for item in items[name]], "name string, thing int")
    found = {(r["a"], r["b"]): r["jaccard"] for r in similar_sets(rows, "name", "thing", least).collect()}
    assert found == {(a, b): _jaccard(items[a], items[b]) for a in items for b in items
                     if a < b and _jaccard(items[a], items[b]) >= least}


def test_independent_set_chain(spark):
    nodes = spark.createDataFrame([(c,) for c in "abcde"], "node string")
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c"), ("c", "b"), ("c", "d"), ("d", "c"),
                                   ("d", "e"), ("e", "d")], "a string, b string")
    got = {r["node"]: r["founder"] for r in first_independent_set(nodes, edges).collect()}
    assert got == {"a": True, "b": False, "c": True, "d": False, "e": True}


def test_similarity_and_communities_hand_case(spark):
    # Vendor sets A {1, 2}, B {2, 3}, C {3, 4}.
    sets = spark.createDataFrame([("A", "1"), ("A", "2"), ("B", "2"), ("B", "3"), ("C", "3"), ("C", "4")],
                                 "industry string, item string")
    sim = graph.industry_similarity(sets)
    got = {(r["industry_a"], r["industry_b"]): r["jaccard"] for r in sim.collect()}
    assert len(got) == 9
    assert got[("A", "A")] == 1.0 and got[("A", "B")] == pytest.approx(1 / 3)
    assert got[("B", "C")] == pytest.approx(1 / 3) and got[("A", "C")] == 0.0
    comm = {r["industry"]: r["community_id"] for r in graph.industry_communities(sets).collect()}
    assert comm == {"A": 0, "B": 0, "C": 1}
    top = graph.top_similar_pairs(sim, 5).collect()
    assert [(r["industry_a"], r["industry_b"]) for r in top] == [("A", "B"), ("B", "C"), ("A", "C")]


def test_similarity_needs_two_industries(spark):
    sets = spark.createDataFrame([("A", "1")], "industry string, item string")
    assert graph.industry_similarity(sets).count() == 0
    assert graph.industry_communities(sets).count() == 0


def test_breached_in_keeps_latest_null(spark):
    b = spark.createDataFrame([(1, "X", "Retail", None, 10, "S"), (2, "X", "Retail", None, None, "S")],
                              "id long, organisation string, industry string, breach_date date, "
                              "records_exposed long, state string")
    rows = graph.breached_in_edges(b).collect()
    assert len(rows) == 1 and rows[0]["records_exposed"] is None and rows[0]["incident_count"] == 2


def test_risk_score_weighted_mean(spark):
    exploits = spark.createDataFrame([("Vulnerability: c1", "Software: acme::a", "acme", "a", 10.0),
                                      ("Vulnerability: c2", "Software: acme::b", "acme", "b", 2.0)],
                                     "src string, dst string, vendor string, product string, severity double")
    affects = spark.createDataFrame([("Software: acme::a", f"Organization: o{i}") for i in range(3)],
                                    "src string, dst string")
    row = graph.vendor_risk_scores(exploits, affects).collect()[0]
    assert row["avg_severity"] == pytest.approx(8.0)
    assert (row["composite_risk_score"], row["exploited_cves"], row["affected_orgs"]) == (0.0, 2, 3)
    exposure = graph.graph_vendor_exposure(exploits).collect()
    assert [tuple(r) for r in exposure] == [("acme", 2, 6.0, 2)]


def test_affects_through_vendor_industry_table(spark):
    from datetime import date

    # Made-up merged rows and breaches: vendor "acme" serves the Retail industry.
    merged = spark.createDataFrame(
        [("CVE-1", "acme", "Acme", "Widget", True)],
        "cve_id string, vendor string, kev_vendor string, product string, is_exploited boolean")
    breaches = spark.createDataFrame(
        [(1, "Shop A", "Retail", date(2020, 1, 1), "CA"), (2, "Clinic B", "Healthcare", date(2020, 1, 2), "NY")],
        "id long, organisation string, industry string, breach_date date, state string")
    assert graph.affects_edges(merged, breaches).count() == 0
    table = spark.createDataFrame([("ACME", "retail")], "vendor string, industry string")
    edges = graph.affects_edges(merged, breaches, vendor_industries=table).collect()
    assert [(r["src"], r["dst"]) for r in edges] == [("Software: Acme::Widget", "Organization: Shop A")]


def test_insights_report_lists_the_figures_of_each_analysis(spark):
    # Made-up results of the analyses; degree has no rows.
    def one(schema, *rows):
        return spark.createDataFrame(list(rows), schema)

    results = {
        "stats": one("vulnerability_nodes long, software_nodes long", (5, 2)),
        "summary": one("total_nodes long, total_rels long, community_count long", (7, 3, 1)),
        "vulnerabilities": one("cve_id string, exploits_degree long", ("CVE-2", 1), ("CVE-1", 1), ("CVE-3", 0)),
        "software": one("vendor string, product string, total_degree long", ("A", "y", 1), ("A", "x", 4)),
        "communities": one("industry string, community_id int, founder string", ("E", 0, "E"), ("F", 0, "E"), ("G", 1, "G")),
        "vendors": one("vendor string, composite_risk_score double", ("B", 0.5), ("A", 0.5)),
        "degree": one("exploited_mean_degree double, other_mean_degree double"),
    }
    rows = [tuple(row) for row in graph.insights_report(results, top=2).collect()]
    assert sorted(rows) == [
        ("communities", 1, "E", 2.0), ("communities", 2, "G", 1.0),
        ("scale", 1, "vulnerability_nodes", 5.0), ("scale", 2, "software_nodes", 2.0),
        ("scale", 3, "total_nodes", 7.0), ("scale", 4, "total_rels", 3.0),
        ("software", 1, "A / x", 4.0), ("software", 2, "A / y", 1.0),
        ("vendors", 1, "A", 0.5), ("vendors", 2, "B", 0.5),
        ("vulnerabilities", 1, "CVE-1", 1.0), ("vulnerabilities", 2, "CVE-2", 1.0)]
