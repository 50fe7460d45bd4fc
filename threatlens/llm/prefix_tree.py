"""The tree of shared beginnings of conversations, by collapsing equal sequences first.

A node stands for the first turns that some conversations have in common; the root for
none. Each turn's place and content are hashed, and the running sums of these hashes name
every beginning of a conversation, so that texts are read once and no conversation has to
fit into one task. Conversations with equal turns are collapsed into one weighted
sequence with a list of those that end there. Sequences that begin no other one are the
leaves. The weighted beginnings of the distinct sequences are then summed up by node.

Turns go by ``turn``, null first, then by a hash of their content. A null role or text
counts as empty. Turns without a ``conv_id`` belong to no conversation. Repeated rows are
turns of their own, an empty table gives an empty tree, and texts may be of any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.common import deal_in_order, kept_once, running_sums

#: Parts of a turn's hash that are summed; each has 32 bits, so sums stay exact for two thousand million turns.
PARTS = 4

#: Neighbouring ids that are joined to one piece of a list.
IDS = 4096


def _beginnings(turns: DataFrame) -> DataFrame:
    """Every turn with the node it leads to: ``conv_id``, ``depth``, ``node``, ``parent``, ``size``, ``before``."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    content = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", content.alias("content"), F.octet_length(text).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("row"))
    order = ["turn", "content", "row"]
    placed = kept_once(running_sums(deal_in_order(rows, ["conv_id"], order), ["conv_id"], order,
                                    {"depth": F.lit(1).cast("long")}))
    digest = F.sha2(F.concat(F.col("depth").cast("string"), F.lit(":"), "content").cast("binary"), 256)
    own = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(PARTS)]
    placed = kept_once(placed.select("conv_id", "depth", "size", "part", *(h.alias(f"h{k}") for k, h in enumerate(own))))
    summed = running_sums(placed, ["conv_id"], ["depth"],
                          {"upto": F.col("size")} | {f"s{k}": F.col(f"h{k}") for k in range(PARTS)})
    return summed.select(
        "conv_id", "depth", F.array("depth", *(f"s{k}" for k in range(PARTS))).alias("node"),
        F.array(F.col("depth") - 1, *(F.col(f"s{k}") - F.col(f"h{k}") for k in range(PARTS))).alias("parent"),
        "size", (F.col("upto") - F.col("size")).alias("before"))


def _list_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids at each ``node``, ascending and parted by commas: ``node``, ``ends_sha256``.

    Ids are joined to pieces of neighbouring ids first. A task then hashes the pieces of a node one after the
    other, as they come, so a node may have any number of ids.
    """
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / IDS).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for name, ids in zip(map(tuple, batch["node"]), batch["ids"]):
                if name == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = name, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])

    return (pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
            .mapInPandas(digest, "node array<long>, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the tree over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` names by ``conv_id`` those that count even if they have no turn; by default there are none
    such. Columns: ``conv_id``, the smallest conversation through the node, and ``depth`` name a node;
    ``parent_conv_id`` and ``depth`` - 1 its parent; ``n_convs`` conversations begin with it; ``n_children``;
    ``n_leaves`` nodes without children and ``saved_tokens`` in its subtree, itself included: the bytes of turns that
    need not be stored again because conversations share them; ``ends_sha256`` of the list of those that end here.
    """
    beginnings = kept_once(_beginnings(turns))
    top = F.array_repeat(F.lit(0).cast("long"), PARTS + 1)
    named = (turns if conversations is None else conversations).select("conv_id").where("conv_id IS NOT NULL")
    start = named.distinct().select("conv_id", top.alias("node"), F.lit(0).cast("long").alias("total"))
    # the deepest node comes last, as depth leads its name
    ends = kept_once(beginnings.select("conv_id", "node", (F.col("before") + F.col("size")).alias("total"))
                     .unionByName(start).groupBy("conv_id").agg(F.max(F.struct("node", "total")).alias("end"))
                     .select("conv_id", "end.*"))
    sequences = kept_once(ends.groupBy("node", "total").agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"))
                          .withColumnRenamed("node", "end"))

    # one conversation stands for all equal ones
    steps = beginnings.join(sequences.select("conv_id"), "conv_id", "left_semi").unionByName(sequences.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), top.alias("node"), F.lit(None).cast("array<long>").alias("parent"),
        F.lit(0).cast("long").alias("size"), F.lit(0).cast("long").alias("before")))
    steps = kept_once(steps)
    owners = steps.groupBy("node", "before").agg(F.min("conv_id").alias("conv_id"))
    # a sequence owns the nodes where it has the smallest id: all from some depth on
    owned = owners.groupBy("conv_id").agg(F.min("before").alias("since"))
    inner = steps.where("parent IS NOT NULL").select(F.col("parent").alias("end")).distinct()
    leaves = sequences.join(inner, "end", "left_anti").select("conv_id", F.lit(1).cast("long").alias("leaf"))
    weighted = kept_once(sequences.join(owned, "conv_id", "left").join(leaves, "conv_id", "left").select(
        "conv_id", "weight", "total", "since", F.coalesce("leaf", F.lit(0)).alias("leaf")))

    total, weight, before = F.col("total"), F.col("weight"), F.first("before")
    # bytes of all conversations from the node on, less those of each node in its subtree once
    stored = F.sum(F.coalesce(total - F.col("since"), F.lit(0))) - before + F.min_by("since", "conv_id")
    nodes = kept_once(steps.join(weighted, "conv_id").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("parent").alias("parent"), F.sum("weight").alias("n_convs"),
        F.sum("leaf").alias("n_leaves"),
        (F.sum(weight * total) - F.sum("weight") * before - stored).alias("saved_tokens")))

    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    none = hashlib.sha256().hexdigest()
    return (nodes.join(parents, "parent", "left").join(children, "node", "left").join(_list_hashes(ends), "node", "left")
            .select("conv_id", F.col("node")[0].alias("depth"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256")))
