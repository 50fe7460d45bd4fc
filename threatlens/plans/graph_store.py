"""The threat graph as one stored table, kept up to date by merging newly built graphs into it.

Vertices and edges share the table, so that one commit moves the whole graph from one state to the next.
A row is found by its ``kind`` and ``id`` (vertices) or ``src`` and ``dst`` (edges).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from threatlens.plans import enrich, graph
from threatlens.plans.layers import match_rows
from threatlens.sources import curated

KINDS = [graph.VULNERABILITY, graph.SOFTWARE, graph.INDUSTRY, graph.ORGANIZATION, graph.EXPLOITS, graph.AFFECTS,
         graph.BREACHED_IN]
KEYS = ["kind", "id", "src", "dst"]


def graph_rows(vulns: DataFrame, exploited: DataFrame, breaches: DataFrame) -> DataFrame:
    """All vertices and edges that the curated tables give, with their properties."""
    merged = enrich.exploit_windows(vulns, exploited)
    edges = [graph.exploits_edges(merged).select("src", "dst", "type", "days_to_exploit", "exploitation_date"),
             graph.affects_edges(merged, breaches), graph.breached_in_edges(breaches)]
    rows = graph.graph_vertices(merged, breaches).withColumnRenamed("label", "kind")
    for part in edges:
        rows = rows.unionByName(part.withColumnRenamed("type", "kind"), allowMissingColumns=True)
    return rows


def merge_graph(spark: SparkSession, folder: str, new: DataFrame) -> DataFrame:
    """Merge ``new`` into the graph in ``folder`` and commit it.

    New rows are created, known ones take the new properties, nulls included, and what ``new`` doesn't have stays.
    Returns per ``kind`` how many there were ``before``, ``created``, ``changed`` and in ``total``.
    """
    old = curated.read_current(spark, folder)
    if old is None:
        old = spark.createDataFrame([], new.schema)
    matched = match_rows(old, new, KEYS)
    counts, figures = Observation("graph"), []
    for kind in KINDS:
        own = F.coalesce("o_kind", "b_kind") == kind
        figures += [F.count_if(own & matched.in_old).alias(f"{kind}_before"),
                    F.count_if(own & ~matched.in_old).alias(f"{kind}_created"),
                    F.count_if(own & matched.in_old & matched.in_new & ~matched.same).alias(f"{kind}_changed")]
    curated.commit_version(spark, folder, matched.rows.observe(counts, *figures).select(*matched.merged))
    found, report = counts.get, []
    for kind in KINDS:
        before, created, changed = (found[f"{kind}_{name}"] for name in ("before", "created", "changed"))
        report.append((kind, before, created, changed, before + created))
    return spark.createDataFrame(report, "kind string, before bigint, created bigint, changed bigint, total bigint")
