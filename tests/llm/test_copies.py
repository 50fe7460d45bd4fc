"""Operators that compare documents: exact copies, near copies, shards, and the pipeline."""

import hashlib
import os
import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from threatlens.llm import exact_dedup, sharding, simhash
from threatlens.llm.components import components

ROWS = "doc_id long, text string, lang string, sha string, key int, shard int, maybe boolean"


def documents(spark, pairs):
    """Documents with columns named like those that operators use inside."""
    return spark.createDataFrame([(k, text, None, "s", 1, 2, None) for k, text in pairs], ROWS)


@pytest.fixture(scope="module")
def docs(spark):
    texts = ["Same TEXT", "same text", "É", "é", None, "", "alone", "same text"]
    return documents(spark, [*enumerate(texts), (None, "alone"), (6, "alone"), *((k, "hot") for k in range(50, 350))])


def test_copy_groups(docs):
    rows = exact_dedup.copy_groups(docs).collect()
    assert len(rows) == docs.count()
    groups = defaultdict(list)
    for row in rows:
        groups[row["text_sha256"]].append(row)
    assert len(groups) == 6
    for group in groups.values():
        assert sum(row["kept"] for row in group) == 1
        ids = [row["doc_id"] for row in group if row["doc_id"] is not None]
        assert {(row["keep_id"], row["group_size"]) for row in group} == {(max(ids), len(group))}
    assert exact_dedup.copy_groups(docs.limit(0)).count() == 0


def test_drop_copies_keeps_all_columns(docs):
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(row["doc_id"] for row in left.collect()) == [2, 3, 5, 6, 7, 349]


def normalised(text):
    """The text with A to Z lower-cased, null as empty."""
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("most_bits", [exact_dedup.MOST_BITS, exact_dedup.BITMAP])
def test_copies_equal_a_plain_grouping(spark, monkeypatch, most_bits):
    # the smaller bound cuts the filter for these rows into slices
    monkeypatch.setattr(exact_dedup, "MOST_BITS", most_bits)
    texts = [f"Text {k}" for k in range(9000)] + [f"TEXT {k}" for k in range(0, 9000, 90)] + [None, "", "É", "é"]
    docs = documents(spark, enumerate(texts)).repartition(4)
    groups = defaultdict(list)
    for k, text in enumerate(texts):
        groups[normalised(text)].append(k)
    expected = {(k, max(group), len(group), k == max(group), hashlib.sha256(text.encode()).hexdigest())
                for text, group in groups.items() for k in group}
    assert {tuple(row) for row in exact_dedup.copy_groups(docs).collect()} == expected
    assert {row["doc_id"] for row in exact_dedup.drop_copies(docs).collect()} == {max(group) for group in groups.values()}
    hashes = docs.select(exact_dedup.text_sha256(F.col("text")).alias("sha"))
    maybe = exact_dedup.marked_rows(hashes, hashes, hashes.count()).where("maybe").count()
    assert 202 <= maybe < 600  # the filter still lets most unique rows pass


def test_near_groups_equal_brute_force(spark):
    base = [f"w{k}" for k in range(400)]
    texts = [" ".join(base), " ".join(base[:399] + ["x"]), " ".join(base[:200]), "", None, "one two", "ONE two"]
    texts += [" ".join(base[k:] + base[:k]) for k in range(0, 40, 5)]
    docs = documents(spark, [*enumerate(texts), (None, "one two")])
    prints = [simhash.fingerprint(text or "") for text in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(prints):
            for b, y in enumerate(prints):
                if ((x ^ y) & (2 ** 64 - 1)).bit_count() <= 3:
                    least[a] = min(least[a], least[b])
    found = {row["doc_id"]: row["component_id"] for row in simhash.near_groups(docs).collect()}
    assert found.pop(None) is None
    assert found == dict(enumerate(least))
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {row["doc_id"] for row in kept.collect()} == {*least, None}
    assert simhash.near_groups(docs.limit(0)).count() == 0


def test_a_repeated_id_loses_only_its_near_copy(spark):
    docs = documents(spark, [(1, "a b c d"), (2, "a b c d"), (2, "some other text of its own")])
    assert sorted((r["doc_id"], r["text"]) for r in simhash.drop_near_copies(docs).collect()) == [
        (1, "a b c d"), (2, "some other text of its own")]


def test_fingerprints_equal_a_plain_count():
    for text in ["", " \t", "One", "a B c", "a b c a b c a b c", " ".join(f"É{k % 7}" for k in range(50))]:
        words = re.findall("[^\x20\x09-\x0d]+", normalised(text))
        runs = [words[k:k + 3] for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
        bits = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % 2 ** 64 == bits


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 60)] + [(100, 101), (7, 7)], "x long, y long")
    found = {row["node"]: row["least"] for row in components(links).collect()}
    assert found == {**{k: 1 for k in range(2, 61)}, 101: 100}


def test_shards(docs):
    rows = sharding.shard_documents(docs, shards=4).collect()
    assert len(rows) == docs.count()
    slots, sizes = defaultdict(list), defaultdict(int)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(sizes) == 4
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_shards_are_even_with_one_very_common_text(spark):
    # A third of all bytes are copies of one invented text.
    rows = [(k, "same" * 50 if k < 1000 else f"{k:0200d}") for k in range(3000)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=20)
    sizes = [row["size"] for row in placed.groupBy("shard").agg(F.sum("size").alias("size")).collect()]
    assert len(sizes) == 20 and sum(sizes) == 3000 * 216
    assert max(sizes) < 1.02 * sum(sizes) / 20


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).withColumn("extra value", F.lit(1))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns
        assert left.count() > 0.8 * docs.count()
        docs = left
