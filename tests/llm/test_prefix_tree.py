"""The tree of shared beginnings of conversations."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from threatlens.llm import prefix_tree
from threatlens.llm.common import deal_in_order, running_sums


def plain_tree(conversations):
    """All nodes, from every beginning of every conversation. ``conversations``: id to list of turns."""
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        ends[turns].append(c)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node in members:
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
    return {(min(who), len(node), min(members[node[:-1]]) if node else None, len(who), children[node], leaves[node],
             saved[node], hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
            for node, who in members.items()}


# Made-up chats: a hot one with many copies, a hot first turn, one that begins others, one without turns.
CHATS = {k: [("user", "hi"), ("bot", "hello é")] for k in range(100, 160)}
CHATS |= {k: [("user", "hi"), ("bot", f"{k}"), *[("user", "more")] * (k % 3)] for k in range(40)}
CHATS |= {200: [("user", "hi")], 201: [], 202: [("", "")], 203: [("u", "ser")], 204: [("us", "er")],
          -5: [("user", "long")] * 70, 205: [("bot", "x"), ("user", "y")], 206: [("user", "y"), ("bot", "x")]}


@pytest.mark.parametrize("ids", [2, 4096])
def test_tree_equals_a_plain_one(spark, monkeypatch, ids):
    monkeypatch.setattr(prefix_tree, "IDS", ids)
    rows = [(c, place or None, role or None, text or None, 1, 2) for c, turns in CHATS.items()
            for place, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "hi", 1, 2)],
                                  "conv_id long, turn long, role string, text string, depth int, node int").repartition(5)
    names = spark.createDataFrame([(c,) for c in CHATS] + [(None,)], "conv_id long")
    found = [tuple(row) for row in prefix_tree.prefix_tree(turns, names).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_tree(CHATS)


def test_no_conversations(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_running_sums_over_a_very_large_group(spark):
    # one group has most rows, so it lies in several ranges
    rows = spark.range(1000).select(F.when(F.col("id") < 900, 1).otherwise(F.col("id") % 3).alias("g"), "id")
    dealt = deal_in_order(rows, ["g"], ["id"])
    assert dealt.where("g = 1").select("part").distinct().count() > 1
    found = running_sums(dealt, ["g"], ["id"], {"n": F.lit(1), "total": F.col("id")}).orderBy("id").collect()
    counts, totals = Counter(), Counter()
    for row in found:
        counts[row["g"]] += 1
        totals[row["g"]] += row["id"]
        assert (row["n"], row["total"]) == (counts[row["g"]], totals[row["g"]])
    assert len(found) == 1000
