"""Repeats within a text and the quality rules on them."""

from collections import Counter

import numpy as np

from threatlens.llm import repetition


def longest(words, k):
    """The longest run from place k that also starts elsewhere, by trying all places."""
    best = 0
    for other in range(len(words)):
        length = 0
        while other != k and max(k, other) + length < len(words) and words[k + length] == words[other + length]:
            length += 1
        best = max(best, length)
    return best


def test_longest_repeats_equal_brute_force():
    rng = np.random.default_rng(8)
    for kinds in (1, 2, 3, 9) * 12:
        symbols = rng.integers(0, kinds, rng.integers(0, 50))
        if kinds == 9:
            symbols = np.tile(symbols, 4)
        assert repetition.longest_repeats(symbols).tolist() == [longest(symbols, k) for k in range(len(symbols))]
    one = np.zeros(5000, dtype=np.int64)
    assert repetition.longest_repeats(one).tolist() == [4999, *range(4999, 0, -1)]


def test_rules_equal_brute_force(spark):
    # Invented prose, with passages and lines that come again.
    rng = np.random.default_rng(9)
    prose = [f"w{k}" for k in rng.integers(0, 500, 400)]
    texts = [None, "", " \n\n ", "a b c", "a\nb #\na\n a\n\n\nb #", " ".join(prose), " ".join(prose + prose[:90]),
             " ".join(prose + prose), "a b c " * 40, " ".join(prose[:200]) + "\n $　x\n" + " ".join(prose[100:130]),
             " ".join(prose), "é" * 60]
    docs = spark.createDataFrame([(k, text, 1, "x") for k, text in enumerate(texts)],
                                 "doc_id long, text string, n_words int, found string")
    rows = {row["doc_id"]: row for row in repetition.judge_repetition(docs).collect()}
    for k, text in enumerate(texts):
        text, row = text or "", rows[k]
        for space in "\t\n\r\v\f":
            text = text.replace(space, space if space == "\n" else " ")
        words = [word for line in text.split("\n") for word in line.split(" ") if word]
        lines = [line for line in text.split("\n") if line.strip(" ")]
        lengths = [longest(words, n) for n in range(len(words))]
        runs = Counter(zip(words, words[1:], words[2:]))
        thrice = {n + m for n, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for m in range(3)}
        inside = {n + m for n, length in enumerate(lengths) if length >= 10 for m in range(length)}
        spans = {n for start, end in zip(row["starts"], row["ends"]) for n in range(start, end)}
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert (row["n_symbols"], row["n_dup_lines"]) == (sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)))
        assert (row["n_repeat_words"], row["longest_repeat"]) == (len(thrice), max(lengths, default=0))
        assert spans == inside and row["covered_words"] == len(inside)
        failed = len(words) < 50 or 2 * len(thrice) > len(words)
        assert row["base_failed"] == failed
        assert row["kept"] == (not failed and len(inside) <= 0.3 * len(words) and max(lengths) <= 100)
    assert [rows[k]["kept"] for k in (5, 6, 7, 9)] == [True, False, False, True]
    assert repetition.judge_repetition(docs.limit(0)).count() == 0


def test_texts_sorted_together_stay_apart(monkeypatch):
    texts = [b"a b c d " * 5, b"", b"a b c d", b"c d e"]
    words = [text.split() for text in texts]
    together = repetition._measure(texts, words, 2)
    for k in range(4):
        alone = repetition._measure(texts[k:k + 1], words[k:k + 1], 2).iloc[0]
        assert all(np.array_equal(alone[name], together.iloc[k][name]) for name in together.columns)
