"""Iterative graph operators over vertex and edge DataFrames.

Both loops run a few joins per round and read only a stop condition (a count)
on the driver. Each round's state is checkpointed to the session's checkpoint
folder, so lineage stays short and a lost executor recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.session import checkpoint_root


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, once each, as ``(a, b)``."""
    fwd = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    back = edges.select(F.col(dst).alias("a"), F.col(src).alias("b"))
    return fwd.unionByName(back).distinct()


def shortest_paths(adjacency: DataFrame, source: DataFrame, max_hops: int, targets: DataFrame | None = None) -> DataFrame:
    """Breadth-first search from the vertices in ``source`` (one column ``node``).

    Returns ``(node, path)`` for every vertex within ``max_hops`` edges, or for those
    also in ``targets``. ``path`` is a shortest path from the smallest of the nearest
    sources. Each round expands only the newly reached frontier, removes vertices
    already visited with an anti join and keeps one predecessor for each new vertex;
    paths are put together at the end. Every level is checkpointed, so the visited
    set is a union of at most ``max_hops + 1`` short plans.
    """
    spark = adjacency.sparkSession
    checkpoint_root(spark)
    adjacency = adjacency.checkpoint(eager=True)
    none = F.lit(None).cast("string").alias("before")
    levels = [source.select("node", F.col("node").alias("source"), none).checkpoint(eager=True)]
    for _ in range(max_hops):
        visited = _union(levels).select("node")
        step = levels[-1].join(adjacency, F.col("node") == F.col("a")).select(
            F.col("b").alias("node"), F.struct("source", F.col("a").alias("before")).alias("way"))
        step = step.join(visited, "node", "left_anti").groupBy("node").agg(F.min("way").alias("way"))
        step = step.select("node", "way.*").checkpoint(eager=True)
        if step.isEmpty():
            break
        levels.append(step)
    return _trace_back(levels, targets)


def _trace_back(levels: list[DataFrame], targets: DataFrame | None) -> DataFrame:
    """Paths to the targets from the search's levels, each a vertex and its predecessor one level up."""
    going = None
    for level in reversed(levels):
        ends = level if targets is None else level.join(targets.distinct(), "node", "left_semi")
        ends = ends.select("node", F.array("node").alias("path"), "before")
        if going is not None:
            step = going.join(level.select(F.col("node").alias("at"), F.col("before").alias("next")),
                              F.col("before") == F.col("at"))
            ends = ends.unionByName(step.select("node", F.concat(F.array("at"), "path").alias("path"),
                                                F.col("next").alias("before")))
        going = ends
    return going.select("node", "path")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def first_independent_set(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """The lexicographically first maximal independent set, in parallel rounds.

    ``nodes`` has column ``node``; ``edges`` holds ``(a, b)`` in both
    directions. Taking the nodes in ascending order and keeping each one that
    has no kept neighbour gives this set; here every round keeps each
    undecided node with no smaller undecided neighbour and rules out its
    neighbours, which reaches the same set. Returns ``node, founder`` flags.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    edges = edges.checkpoint(eager=True)
    state = nodes.select("node", F.lit(None).cast("boolean").alias("founder")).checkpoint(eager=True)
    while True:
        undecided = state.filter(F.col("founder").isNull()).select("node")
        if undecided.isEmpty():
            break
        und_edges = edges.join(undecided.withColumnRenamed("node", "a"), "a") \
            .join(undecided.withColumnRenamed("node", "b"), "b")
        blocked = und_edges.filter(F.col("b") < F.col("a")).select(F.col("a").alias("node")).distinct()
        chosen = undecided.join(blocked, "node", "left_anti")
        ruled_out = edges.join(chosen.withColumnRenamed("node", "a"), "a") \
            .select(F.col("b").alias("node")).distinct()
        update = chosen.select("node", F.lit(True).alias("_new")).unionByName(
            ruled_out.join(chosen, "node", "left_anti").select("node", F.lit(False).alias("_new")))
        state = state.join(update, "node", "left").select(
            "node", F.when(F.col("founder").isNull(), F.col("_new")).otherwise(F.col("founder")).alias("founder"))
        state = state.checkpoint(eager=True)
    return state
