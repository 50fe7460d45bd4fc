"""Drawing documents that resemble a target, and the selection that it rests on."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from threatlens.llm import resampling
from threatlens.llm.selection import kth_key

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {code: code + 32 for code in range(65, 91)}

# Invented texts, with odd signs, ties and repeated rows.
TEXTS = [None, "", "!?", "one", *(" ".join(f"W{k * n % 7}x" for k in range(30)) for n in range(1, 9)), "É é 9a-b " * 30]
TARGET = ["w1x w2x w3x", None, "é é", "new words"]


def features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def bucket(feature):
    return zlib.crc32(feature.encode()) % 10_000


def plainly(rows, target):
    """The same draw, one document after the other."""
    here = Counter(bucket(f) for _, text in rows for f in features(text)[1])
    there = Counter(bucket(f) for text in target for f in features(text)[1])
    ratio = (here.total() + 10_000) / (there.total() + 10_000)
    out = []
    for doc_id, text in rows:
        words, found = features(text)
        gains = [math.floor(1000 * math.log((there[bucket(f)] + 1) * ratio / (here[bucket(f)] + 1))) for f in found]
        weight = sum(gains) // max(len(gains), 1)
        name = "" if doc_id is None else doc_id
        share = (int(hashlib.sha256(f"7:{name}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        out.append([doc_id, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None])
    able = sorted((row for row in out if row[1] >= 20), key=lambda row: (-row[4], row[0] is None, row[0] or 0))
    for place, row in enumerate(able[:25 * len(able) // 100]):
        row[5] = place + 1
    return out


def test_draw_equals_a_plain_one(spark):
    rows = [*((k, text) for k, text in enumerate(TEXTS * 3)), (4, TEXTS[4]), (None, TEXTS[5])]
    docs = spark.createDataFrame([(*row, 1, 2, 3) for row in rows], "doc_id long, text string, rank int, key int, row int")
    found = resampling.resample(docs, spark.createDataFrame([(text,) for text in TARGET], "text string"))
    expected = plainly(rows, TARGET)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, map(tuple, expected)))
    assert sum(row[5] is not None for row in expected) == 7


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "word " * 30)], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0
    row = resampling.resample(some, none).first()
    assert (row["n_features"], row["rank"]) == (59, None)


def test_a_long_text_is_read_in_parts(monkeypatch):
    text = "Ab, cd ef\x00gh " * 50
    whole = Counter(bucket(f) for f in features(text)[1])
    monkeypatch.setattr(resampling, "STEP", 7)
    parts = list(resampling.feature_buckets(text))
    assert len(parts) > 10 and sum(n for n, _ in parts) == features(text)[0]
    assert Counter(int(b) for _, found in parts for b in found) == whole


@pytest.mark.parametrize("k", [0, 1, 2, 150, 999, 1000, 1001])
def test_kth_key_equals_sorting(spark, k):
    rows = spark.createDataFrame([(n * 37 % 11, n) for n in range(500)] * 2, "a long, b long").repartition(3)
    keys = sorted([n * 37 % 11, n] for n in range(500) for _ in range(2))
    assert kth_key(rows, ["a", "b"], k) == (keys[k - 1] if 0 < k <= 1000 else None)
    assert kth_key(rows, ["a"], k) == (keys[k - 1][:1] if 0 < k <= 1000 else None)
