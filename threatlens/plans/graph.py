"""The threat graph and its analyses.

Vulnerability -EXPLOITS-> Software -AFFECTS-> Organization -BREACHED_IN-> Industry.
Vertices and edges are two DataFrames; a vertex id is ``'<Label>: <key>'``.
Degrees and similarities are aggregates over the edge table; only shortest
paths and the greedy communities iterate, one join round at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.operators.graph import first_independent_set, shortest_paths, undirected
from threatlens.operators.ordering import first_per_key, number_rows
from threatlens.operators.similarity import similar_sets
from threatlens.session import checkpoint_root

VULNERABILITY, SOFTWARE, INDUSTRY, ORGANIZATION = "Vulnerability", "Software", "Industry", "Organization"
EXPLOITS, AFFECTS, BREACHED_IN = "EXPLOITS", "AFFECTS", "BREACHED_IN"
UNKNOWN = "Unknown"
AFFECTS_PER_INDUSTRY = 10
SIMILARITY_THRESHOLD = 0.3
# Parts that one side of the matrix of all industries is dealt into.
GRID_PARTS = 16
MAX_PATH_EDGES = 6

VERTEX_COLUMNS = ["id", "label", "key", "severity", "publish_date", "vendor", "is_exploited",
                  "product", "industry", "state"]


def vid_prefix(label: str) -> str:
    return f"{label}: "


def vid(label: str, key) -> F.Column:
    return F.concat(F.lit(vid_prefix(label)), key)


def _product_key(col: str = "product") -> F.Column:
    return F.when(F.col(col).isNull() | (F.col(col) == ""), F.lit(UNKNOWN)).otherwise(F.col(col))


def _software_key() -> F.Column:
    return F.concat_ws("::", F.col("kev_vendor"), _product_key())


def exploited_rows(merged: DataFrame) -> DataFrame:
    return merged.filter(F.col("is_exploited") & F.col("kev_vendor").isNotNull())


def organisation_rows(breaches: DataFrame) -> DataFrame:
    """One row per exact organisation: industry and state of its lowest-id breach."""
    return first_per_key(breaches.select("organisation", "id", "industry", "state"),
                         ["organisation"], ["id"]).withColumnRenamed("id", "first_id")


def known_industries(breaches: DataFrame) -> DataFrame:
    return breaches.filter(F.col("industry").isNotNull() & (F.col("industry") != UNKNOWN))


def _typed(df: DataFrame) -> DataFrame:
    types = {"severity": "double", "publish_date": "date", "vendor": "string", "is_exploited": "boolean",
             "product": "string", "industry": "string", "state": "string"}
    cols = [F.col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c) for c in VERTEX_COLUMNS]
    return df.select(*cols)


def graph_vertices(merged: DataFrame, breaches: DataFrame) -> DataFrame:
    """All four vertex labels with their properties; others are null."""
    vulns = merged.select(vid(VULNERABILITY, F.col("cve_id")).alias("id"), F.lit(VULNERABILITY).alias("label"),
                          F.col("cve_id").alias("key"), F.col("severity").cast("double").alias("severity"),
                          "publish_date", "vendor", "is_exploited")
    software = exploited_rows(merged).select(F.col("kev_vendor").alias("vendor"),
                                             _product_key().alias("product")).distinct() \
        .select(vid(SOFTWARE, F.concat_ws("::", "vendor", "product")).alias("id"),
                F.lit(SOFTWARE).alias("label"), F.concat_ws("::", "vendor", "product").alias("key"),
                "vendor", "product")
    industries = known_industries(breaches).select("industry").distinct() \
        .select(vid(INDUSTRY, F.col("industry")).alias("id"), F.lit(INDUSTRY).alias("label"),
                F.col("industry").alias("key"), "industry")
    orgs = organisation_rows(breaches).select(
        vid(ORGANIZATION, F.col("organisation")).alias("id"), F.lit(ORGANIZATION).alias("label"),
        F.col("organisation").alias("key"), "industry", "state")
    return _typed(vulns).unionByName(_typed(software)).unionByName(_typed(industries)).unionByName(_typed(orgs))


def exploits_edges(merged: DataFrame) -> DataFrame:
    """Each exploited vulnerability to its software, with the lag, the exploitation date and what the two vertices
    say of severity, vendor and product."""
    return exploited_rows(merged).select(
        vid(VULNERABILITY, F.col("cve_id")).alias("src"), vid(SOFTWARE, _software_key()).alias("dst"),
        F.lit(EXPLOITS).alias("type"), F.col("time_to_exploit_days").cast("int").alias("days_to_exploit"),
        "exploitation_date", F.col("severity").cast("double").alias("severity"), F.col("kev_vendor").alias("vendor"),
        _product_key().alias("product"))


def breached_in_edges(breaches: DataFrame) -> DataFrame:
    """Each organisation to each known industry it was breached in, holding its latest breach."""
    latest = known_industries(breaches).groupBy("organisation", "industry").agg(
        F.max(F.struct("id", "breach_date", "records_exposed")).alias("last"),
        F.count(F.lit(1)).alias("incident_count"))
    return latest.select(vid(ORGANIZATION, F.col("organisation")).alias("src"),
                         vid(INDUSTRY, F.col("industry")).alias("dst"), F.lit(BREACHED_IN).alias("type"),
                         F.col("last.breach_date").alias("breach_date"),
                         F.col("last.records_exposed").alias("records_exposed"), "incident_count")


def affects_edges(merged: DataFrame, breaches: DataFrame, per_industry: int = AFFECTS_PER_INDUSTRY,
                  vendor_industries: DataFrame | None = None) -> DataFrame:
    """Software of each catalogue vendor's first exploited CVE to the first organisations
    whose industry equals that CVE's vendor, ignoring case.

    ``vendor_industries`` (columns ``vendor, industry``) may name the industries
    a vendor serves instead; the vendor is then matched to those industries.
    """
    firsts = first_per_key(exploited_rows(merged).select("kev_vendor", "cve_id", "product", "vendor"),
                           ["kev_vendor"], ["cve_id"]).filter(F.col("vendor").isNotNull())
    firsts = firsts.select(vid(SOFTWARE, _software_key()).alias("src"), F.lower("vendor").alias("_match"))
    if vendor_industries is not None:
        served = vendor_industries.select(F.lower("vendor").alias("_match"), F.lower("industry").alias("_served"))
        firsts = firsts.join(served, "_match").select("src", F.col("_served").alias("_match")).distinct()
    orgs = organisation_rows(breaches).filter(F.col("industry").isNotNull()) \
        .withColumn("_match", F.lower("industry"))
    rank = F.row_number().over(Window.partitionBy("_match").orderBy("first_id"))
    first_orgs = orgs.withColumn("_rank", rank).filter(F.col("_rank") <= per_industry) \
        .select("_match", vid(ORGANIZATION, F.col("organisation")).alias("dst"))
    return firsts.join(first_orgs, "_match").select("src", "dst", F.lit(AFFECTS).alias("type")).distinct()


def graph_stats(vertices: DataFrame, exploits: DataFrame, affects: DataFrame, breached: DataFrame) -> DataFrame:
    """One row: vertices per label and edges per type, counted in a single pass."""
    kinds = vertices.select(F.col("label").alias("kind")).unionByName(
        exploits.select(F.lit(EXPLOITS).alias("kind"))).unionByName(
        affects.select(F.lit(AFFECTS).alias("kind"))).unionByName(
        breached.select(F.lit(BREACHED_IN).alias("kind")))
    kind = F.col("kind")
    return kinds.agg(*[F.count_if(kind == k).alias(name) for k, name in [
        (VULNERABILITY, "vulnerability_nodes"), (SOFTWARE, "software_nodes"),
        (INDUSTRY, "industry_nodes"), (ORGANIZATION, "organization_nodes"),
        (EXPLOITS, "exploits_edges"), (AFFECTS, "affects_edges"), (BREACHED_IN, "breached_in_edges")]])


def _degrees(edges: DataFrame, end: str, name: str) -> DataFrame:
    return edges.groupBy(F.col(end).alias("id")).agg(F.count(F.lit(1)).alias(name))


def vulnerability_degrees(vertices: DataFrame, exploits: DataFrame) -> DataFrame:
    vulns = vertices.filter(F.col("label") == VULNERABILITY)
    return vulns.join(_degrees(exploits, "src", "exploits_degree"), "id", "left") \
        .withColumn("exploits_degree", F.coalesce("exploits_degree", F.lit(0)).cast("bigint"))


def vulnerability_centrality(vertices: DataFrame, exploits: DataFrame, top: int = 30) -> DataFrame:
    """Vulnerabilities by outgoing EXPLOITS edges, degree 0 kept."""
    return vulnerability_degrees(vertices, exploits).select(
        F.col("key").alias("cve_id"), "severity", "vendor", "is_exploited", "exploits_degree") \
        .orderBy(F.desc("exploits_degree"), "cve_id").limit(top)


def most_connected_vulnerabilities(vertices: DataFrame, exploits: DataFrame, top: int = 20) -> DataFrame:
    """Vulnerabilities with at least one EXPLOITS edge, most edges first."""
    return vulnerability_degrees(vertices, exploits).filter(F.col("exploits_degree") > 0).select(
        F.col("key").alias("cve_id"), "severity", "vendor", "is_exploited", "exploits_degree") \
        .orderBy(F.desc("exploits_degree"), "cve_id").limit(top)


def software_centrality(vertices: DataFrame, exploits: DataFrame, affects: DataFrame, top: int = 20) -> DataFrame:
    """Software by incoming exploited CVEs plus affected organisations."""
    soft = vertices.filter(F.col("label") == SOFTWARE)
    joined = soft.join(_degrees(exploits, "dst", "incoming_cves"), "id", "left") \
        .join(_degrees(affects, "src", "affected_orgs"), "id", "left")
    inc = F.coalesce("incoming_cves", F.lit(0)).cast("bigint")
    aff = F.coalesce("affected_orgs", F.lit(0)).cast("bigint")
    return joined.select("vendor", "product", inc.alias("incoming_cves"), aff.alias("affected_orgs"),
                         (inc + aff).alias("total_degree")) \
        .orderBy(F.desc("total_degree"), "vendor", "product").limit(top)


def organisation_centrality(vertices: DataFrame, breached: DataFrame, top: int = 20) -> DataFrame:
    """Organisations by BREACHED_IN edges, with their records exposed."""
    per_org = breached.groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("breach_events"),
        F.coalesce(F.sum("records_exposed"), F.lit(0)).cast("bigint").alias("total_records"))
    orgs = vertices.filter(F.col("label") == ORGANIZATION).select("id", "key", "industry")
    return per_org.join(orgs, "id").select(F.col("key").alias("organisation"), "industry",
                                           "breach_events", "total_records") \
        .orderBy(F.desc("breach_events"), "organisation").limit(top)


def most_breached_industries(vertices: DataFrame, breached: DataFrame) -> DataFrame:
    """Per industry vertex with an edge: organisations, edges, incidents and records."""
    per = breached.groupBy(F.col("dst").alias("id")).agg(
        F.count_distinct("src").alias("org_count"), F.count(F.lit(1)).alias("breach_events"),
        F.sum("incident_count").cast("bigint").alias("incidents"),
        F.coalesce(F.sum("records_exposed"), F.lit(0)).cast("bigint").alias("total_records_exposed"))
    inds = vertices.filter(F.col("label") == INDUSTRY).select("id", F.col("key").alias("industry"))
    return per.join(inds, "id").select("industry", "org_count", "breach_events", "incidents",
                                       "total_records_exposed").orderBy(F.desc("breach_events"), "industry")


def graph_vendor_exposure(exploits: DataFrame, top: int = 15) -> DataFrame:
    """Per software vendor: exploited CVEs, their mean severity and distinct products."""
    return exploits.groupBy("vendor").agg(
        F.count_distinct("src").alias("exploited_cve_count"), F.avg("severity").alias("avg_severity"),
        F.count_distinct("product").alias("distinct_products_affected")) \
        .orderBy(F.desc("exploited_cve_count"), "vendor").limit(top)


def vendor_risk_scores(exploits: DataFrame, affects: DataFrame, top: int = 20,
                       weights: tuple[float, float, float] = (0.5, 0.3, 0.2)) -> DataFrame:
    """Composite risk of the vendors with the most exploited CVEs.

    Each CVE's severity counts max(1, AFFECTS edges of its software) times in
    the vendor's mean. The three measures are min-max scaled over the kept
    vendors (0 when constant) and weighted.
    """
    # a CVE has a row for each organisation that its software affects, or one: as often as its severity counts
    reach = exploits.select("src", "dst", "vendor", "severity").join(
        affects.select(F.col("src").alias("dst"), F.col("dst").alias("organisation")), "dst", "left")
    kept = reach.groupBy("vendor").agg(
        F.count_distinct("src").alias("exploited_cves"), F.coalesce(F.avg("severity"), F.lit(0.0)).alias("avg_severity"),
        F.count_distinct("organisation").alias("affected_orgs")).orderBy(F.desc("exploited_cves"), "vendor").limit(top)
    whole = Window.partitionBy(F.lit(1))

    def scaled(col: str):
        lo, hi = F.min(col).over(whole), F.max(col).over(whole)
        return F.when(hi == lo, F.lit(0.0)).otherwise((F.col(col) - lo) / (hi - lo)).cast("double")

    out = kept.select("vendor", "exploited_cves", "avg_severity", "affected_orgs",
                      scaled("exploited_cves").alias("cves_norm"), scaled("avg_severity").alias("severity_norm"),
                      scaled("affected_orgs").alias("orgs_norm"))
    wc, ws, wo = weights
    score = F.round(F.col("cves_norm") * wc + F.col("severity_norm") * ws + F.col("orgs_norm") * wo, 4)
    return out.withColumn("composite_risk_score", score.cast("double")) \
        .orderBy(F.desc("composite_risk_score"), "vendor")


def degree_by_exploitation(vertices: DataFrame, exploits: DataFrame) -> DataFrame:
    """Mean EXPLOITS degree of exploited and of other vulnerabilities, when both occur."""
    deg = vulnerability_degrees(vertices, exploits)
    hit = F.coalesce(F.col("is_exploited"), F.lit(False))
    return deg.agg(F.avg(F.when(hit, F.col("exploits_degree"))).cast("double").alias("exploited_mean_degree"),
                   F.avg(F.when(~hit, F.col("exploits_degree"))).cast("double").alias("other_mean_degree"),
                   F.count_if(hit).alias("_hit"), F.count_if(~hit).alias("_miss")) \
        .filter((F.col("_hit") > 0) & (F.col("_miss") > 0)).drop("_hit", "_miss")


def industry_vendor_sets(vertices: DataFrame, affects: DataFrame, breached: DataFrame) -> DataFrame:
    """Distinct ``(industry, item)``: software vendors reaching the industry through
    AFFECTS then BREACHED_IN; with no such path at all, breached organisations'
    own industries instead."""
    soft = vertices.filter(F.col("label") == SOFTWARE).select(F.col("id").alias("software"), "vendor")
    inds = vertices.filter(F.col("label") == INDUSTRY).select(F.col("id").alias("ind_id"), F.col("key").alias("industry"))
    paths = affects.select(F.col("src").alias("software"), F.col("dst").alias("org")) \
        .join(breached.select(F.col("src").alias("org"), F.col("dst").alias("ind_id")), "org") \
        .join(soft, "software").join(inds, "ind_id") \
        .select("industry", F.col("vendor").alias("item")).distinct()
    orgs = vertices.filter(F.col("label") == ORGANIZATION).select(F.col("id").alias("org"),
                                                                  F.col("industry").alias("item"))
    fallback = breached.select(F.col("src").alias("org"), F.col("dst").alias("ind_id")).join(orgs, "org") \
        .join(inds, "ind_id").filter(F.col("item").isNotNull()).select("industry", "item").distinct()
    no_paths = paths.select(F.count(F.lit(1))).scalar() == 0
    return paths.unionByName(fallback.filter(no_paths))


def industry_similarity(sets: DataFrame) -> DataFrame:
    """Jaccard similarity of every ordered pair of industries with a non-empty set.

    Shared items are counted per distinct combination of industries an item
    belongs to, so the pair expansion is proportional to the number of
    distinct combinations, not to the number of items.
    """
    sizes = sets.groupBy("industry").agg(F.count(F.lit(1)).alias("n"))
    combos = sets.groupBy("item").agg(F.array_sort(F.collect_set("industry")).alias("combo")) \
        .groupBy("combo").agg(F.count(F.lit(1)).alias("weight"))
    shared = combos.select(F.explode("combo").alias("industry_a"), "combo", "weight") \
        .select("industry_a", F.explode("combo").alias("industry_b"), "weight") \
        .groupBy("industry_a", "industry_b").agg(F.sum("weight").alias("shared"))
    count = sizes.select(F.count(F.lit(1))).scalar()
    # every industry visits all parts of the other side, so no task sees all of them
    left = sizes.filter(count >= 2).select(F.col("industry").alias("industry_a"), F.col("n").alias("n_a"),
                                           F.explode(F.sequence(F.lit(0), F.lit(GRID_PARTS - 1))).alias("_part"))
    right = sizes.select(F.col("industry").alias("industry_b"), F.col("n").alias("n_b"),
                         F.pmod(F.hash("industry"), F.lit(GRID_PARTS)).alias("_part"))
    grid = left.join(right, "_part")
    pairs = grid.join(shared, ["industry_a", "industry_b"], "left")
    inter = F.coalesce("shared", F.lit(0))
    return pairs.select("industry_a", "industry_b",
                        (inter / (F.col("n_a") + F.col("n_b") - inter)).cast("double").alias("jaccard"))


def top_similar_pairs(similarity: DataFrame, top: int = 5) -> DataFrame:
    """The most similar distinct pairs (each unordered pair once)."""
    return similarity.filter(F.col("industry_a") < F.col("industry_b")) \
        .orderBy(F.desc("jaccard"), "industry_a", "industry_b").limit(top)


def industry_communities(sets: DataFrame, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Greedy single pass in name order: each unassigned industry founds a community
    and takes every unassigned industry at least ``threshold`` similar to it.

    ``sets`` comes from ``industry_vendor_sets``. Fewer than two industries have no communities.
    """
    checkpoint_root(sets.sparkSession)
    sets = sets.checkpoint()
    nodes = sets.select(F.col("industry").alias("node")).distinct()
    if len(nodes.take(2)) < 2:
        nodes = nodes.limit(0)
    links = undirected(similar_sets(sets, "industry", "item", threshold), "a", "b").checkpoint()
    state = first_independent_set(nodes, links)
    founders = state.filter("founder").select(F.col("node").alias("founder"))
    ids = number_rows(founders, ["founder"], out="community_id", start=0)
    own = founders.select(F.col("founder").alias("industry"), "founder")
    joined = links.join(founders.withColumnRenamed("founder", "b"), "b") \
        .join(state.filter(~F.col("founder")).select(F.col("node").alias("a")), "a") \
        .groupBy(F.col("a").alias("industry")).agg(F.min("b").alias("founder"))
    return own.unionByName(joined).join(ids, "founder").select(
        "industry", F.col("community_id").cast("int").alias("community_id"), "founder")


def community_members(communities: DataFrame) -> DataFrame:
    """Per community: its founder, the sorted member list and its size."""
    return communities.groupBy("community_id", "founder").agg(
        F.array_sort(F.collect_list("industry")).alias("members"),
        F.count(F.lit(1)).alias("member_count")).orderBy("community_id")


def shortest_exposure_path(vertices: DataFrame, exploits: DataFrame, affects: DataFrame,
                           breached: DataFrame, max_edges: int = MAX_PATH_EDGES,
                           source_cve: str | None = None, organisation: str | None = None) -> DataFrame:
    """Shortest undirected paths from a vulnerability to the organisations it can reach.

    The source is ``source_cve`` or, by default, the smallest CVE with an
    EXPLOITS edge; ``organisation`` keeps only the path to that organisation.
    """
    edges = exploits.select("src", "dst").unionByName(affects.select("src", "dst")) \
        .unionByName(breached.select("src", "dst"))
    if source_cve is None:
        source = exploits.select(F.min("src").alias("node")).filter(F.col("node").isNotNull())
    else:
        source = vertices.filter(F.col("id") == vid(VULNERABILITY, F.lit(source_cve))).select(F.col("id").alias("node"))
    orgs = vertices.filter(F.col("label") == ORGANIZATION).select(F.col("id").alias("node"), "key")
    if organisation is not None:
        orgs = orgs.filter(F.col("key") == organisation)
    reached = shortest_paths(undirected(edges), source, max_edges, orgs.select("node"))
    return reached.join(orgs, "node").select(F.col("key").alias("organisation"),
                                             (F.size("path") - 1).cast("int").alias("path_length"),
                                             F.col("path").alias("path_nodes"))


def organisation_exposure(vertices: DataFrame, exploits: DataFrame, affects: DataFrame, breached: DataFrame,
                          max_edges: int = MAX_PATH_EDGES) -> DataFrame:
    """Per organisation in reach: edges to the closest exploited vulnerability, its smallest id and a path.

    One search starts from all exploited vulnerabilities and keeps the smallest of the closest ones for each vertex.
    """
    edges = exploits.select("src", "dst").unionByName(affects.select("src", "dst")) \
        .unionByName(breached.select("src", "dst"))
    sources = exploits.select(F.col("src").alias("node")).distinct()
    orgs = vertices.filter(F.col("label") == ORGANIZATION).select(F.col("id").alias("node"), "key")
    reached = shortest_paths(undirected(edges), sources, max_edges, orgs.select("node")).join(orgs, "node")
    return reached.select(F.col("key").alias("organisation"), (F.size("path") - 1).cast("int").alias("path_length"),
                          F.substring(F.get("path", F.lit(0)), len(vid_prefix(VULNERABILITY)) + 1, 1 << 30)
                          .alias("nearest_cve"), F.col("path").alias("path_nodes"))


def graph_summary(vertices: DataFrame, edges: list[DataFrame], risk: DataFrame,
                  communities: DataFrame) -> DataFrame:
    """One row: graph size, top risk vendor and score, number of communities.

    The inputs are tagged and unioned so that one aggregation pass computes all of it.
    """
    def tagged(df: DataFrame, kind: str, vendor=None, score=None, community=None) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"),
                         (vendor if vendor is not None else F.lit(None)).cast("string").alias("vendor"),
                         (score if score is not None else F.lit(None)).cast("double").alias("score"),
                         (community if community is not None else F.lit(None)).cast("int").alias("community"))

    parts = [tagged(vertices, "node")] + [tagged(e, "rel") for e in edges] + [
        tagged(risk, "risk", F.col("vendor"), F.col("composite_risk_score")),
        tagged(communities, "community", community=F.col("community_id"))]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    kind, score = F.col("kind"), F.col("score")
    best = F.min_by(F.when(kind == "risk", F.struct("vendor", "score")),
                    F.when(kind == "risk", F.struct((-score).alias("s"), F.col("vendor").alias("v"))))
    return rows.agg(F.count_if(kind == "node").alias("total_nodes"), F.count_if(kind == "rel").alias("total_rels"),
                    best.alias("_best"),
                    F.count_distinct(F.when(kind == "community", F.col("community"))).alias("community_count")) \
        .select("total_nodes", "total_rels", F.col("_best.vendor").alias("top_risk_vendor"),
                F.col("_best.score").alias("top_risk_score"), "community_count")


def insights_report(results: dict[str, DataFrame], top: int = 10) -> DataFrame:
    """The report's figures, one per row: ``section``, ``position`` from 1, ``item`` and ``value``.

    ``results`` holds the graph's analyses by name. Centralities and vendor risk give their first ``top``
    rows; a section without rows is absent.
    """
    def ranked(section: str, item: F.Column, value: str, *ties: str) -> DataFrame:
        first = results[section].orderBy(F.desc(value), *ties).limit(top)
        place = F.row_number().over(Window.orderBy(F.desc(value), *ties))
        return first.select(F.lit(section).alias("section"), place.alias("position"), item.alias("item"),
                            F.col(value).cast("double").alias("value"))

    def listed(section: str, row: DataFrame, names: dict[str, str], start: int = 1) -> DataFrame:
        """The columns of a one-row result as rows."""
        figures = F.array(*[F.struct(F.lit(k).alias("position"), F.lit(item).alias("item"),
                                     F.col(column).cast("double").alias("value"))
                            for k, (column, item) in enumerate(names.items(), start)])
        return row.select(F.lit(section).alias("section"), F.inline(figures))

    stats = results["stats"].columns
    communities = results["communities"].groupBy("community_id", "founder").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("communities").alias("section"), (F.col("community_id") + 1).alias("position"),
        F.col("founder").alias("item"), F.col("n").cast("double").alias("value"))
    parts = [
        listed("scale", results["stats"], {name: name for name in stats}),
        listed("scale", results["summary"], {name: name for name in ("total_nodes", "total_rels")}, len(stats) + 1),
        ranked("vulnerabilities", F.col("cve_id"), "exploits_degree", "cve_id"),
        ranked("software", F.concat_ws(" / ", "vendor", "product"), "total_degree", "vendor", "product"),
        communities,
        ranked("vendors", F.col("vendor"), "composite_risk_score", "vendor"),
        listed("degree", results["degree"], {"exploited_mean_degree": "exploited", "other_mean_degree": "other"}),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
