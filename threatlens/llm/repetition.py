"""Quality rules on how much a text repeats itself, by a suffix array over its words.

The suffixes of a text are sorted by their words. The longest common prefixes of
neighbours bound the intervals of suffixes that start alike, and so give, for each
place, the longest run of words that occurs elsewhere in the text too. The spans of
these maximal repeats are united; the rules limit the share of words that they cover
and the longest of them. All texts of a batch are sorted at once, each with words of
its own, so no run reaches over two texts.

Words are parted by ASCII white space. A null or empty text has no words; very long
texts are sorted whole, at about 200 bytes of memory a word. Each row is judged on its
own, so repeated rows and empty tables need no care.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\r\v\f"
SYMBOLS = "#*$%&|<>"

#: Words in the shortest repeat that counts, most of a text's words in such repeats, and most in one of them.
SHORTEST, MOST_COVERED, LONGEST = 10, 0.3, 100

#: Words sorted at once, unless one text has more.
STEP = 1 << 19


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by doubling the length that they are compared on."""
    size = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.zeros(size + 1, dtype=np.int64)  # of a suffix: the first slot of those equal so far, from 1; 0 is the end
    slots, first, length = np.arange(size), np.ones(size, dtype=bool), 1
    first[1:] = symbols[order[1:]] != symbols[order[:-1]]
    while True:
        rank[order[slots]] = np.maximum.accumulate(np.where(first, slots, 0)) + 1
        alike = ~(first & np.append(first[1:], True))
        slots = slots[alike]
        if not len(slots):
            return order
        starts = order[slots]
        key = rank[starts] * (size + 2) + rank[np.minimum(starts + length, size)]
        by_key = np.argsort(key)
        order[slots], key = starts[by_key], key[by_key]
        first = np.append(True, key[1:] != key[:-1])
        length *= 2


def _shared(symbols: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at ``a`` and ``b`` share."""
    size, out, going = len(symbols), np.zeros(len(a), dtype=np.int64), np.arange(len(a))
    for length in range(32):
        x, y = a[going] + length, b[going] + length
        inside = np.maximum(x, y) < size
        going = going[inside][symbols[x[inside]] == symbols[y[inside]]]
        out[going] += 1
    for k in going:  # few are longer
        x, y, step = a[k] + 32, b[k] + 32, 64
        while True:
            left, right = symbols[x:x + step], symbols[y:y + step]
            same = min(len(left), len(right))
            differ = np.flatnonzero(left[:same] != right[:same])
            out[k] += differ[0] if len(differ) else same
            if len(differ) or same < step:
                break
            x, y, step = x + step, y + step, 2 * step
    return out


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For each place the length of the longest run from there that also starts elsewhere."""
    size = len(symbols)
    if size < 2:
        return np.zeros(size, dtype=np.int64)
    order = suffix_order(symbols)
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    # a place after one with the same symbol before both suffixes shares one symbol less than that one
    fresh = np.ones(size, dtype=bool)
    fresh[1:] = (before[1:] < 1) | (symbols[:-1] != symbols[before[1:] - 1])
    starts = np.flatnonzero(fresh & (before >= 0))
    ends = np.zeros(size, dtype=np.int64)
    ends[fresh] = np.flatnonzero(fresh)
    ends[starts] += _shared(symbols, starts, before[starts])
    common = (np.maximum.accumulate(ends) - np.arange(size))[order]
    out = np.empty(size, dtype=np.int64)
    out[order] = np.maximum(common, np.append(common[1:], 0))
    return out


def covered(lengths: np.ndarray) -> np.ndarray:
    """Whether each place lies in one of the runs of the given lengths."""
    places = np.arange(len(lengths))
    return np.maximum.accumulate(places + lengths) > places if len(lengths) else lengths > 0


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(SPACE.encode())]
    return len(lines) - len(set(lines))


def _measure(texts: list[bytes], words: list[list[bytes]], shortest: int) -> pd.DataFrame:
    sizes = np.array([len(own) for own in words])
    owner = np.repeat(np.arange(len(words)), sizes)
    codes = pd.factorize(np.array([word for own in words for word in own], dtype=object))[0]
    lengths = longest_repeats(owner * (len(codes) + 1) + codes)
    inside = covered(np.where(lengths >= shortest, lengths, 0))
    longest = np.zeros(len(words), dtype=np.int64)
    np.maximum.at(longest, owner, lengths)
    edges = np.diff(np.concatenate([[0], inside.astype(np.int8), [0]]))
    starts, ends = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
    # a span over the end of one text and the start of the next is cut there
    first = np.concatenate([[0], np.cumsum(sizes)])
    spans = []
    for k in range(len(words)):
        a, b = np.searchsorted(ends, first[k], "right"), np.searchsorted(starts, first[k + 1])
        spans.append((np.maximum(starts[a:b], first[k]) - first[k], np.minimum(ends[a:b], first[k + 1]) - first[k]))
    return pd.DataFrame({
        "n_words": sizes, "n_dup_lines": [_repeated_lines(text) for text in texts],
        "n_repeat_words": np.bincount(owner[covered(np.where(lengths >= 3, 3, 0))], minlength=len(words)),
        "longest_repeat": longest, "starts": [span[0] for span in spans], "ends": [span[1] for span in spans]})


def repetition(text: Column, shortest: int = SHORTEST) -> Column:
    """A struct of what repeats in a text.

    ``n_words``; ``n_dup_lines``, lines with a word that equal an earlier one; ``n_repeat_words``, words in
    runs of three that occur twice or more; ``longest_repeat`` in words; ``starts`` and ``ends``, the united
    spans, counted in words, of all repeats of at least ``shortest`` words.
    """

    @F.pandas_udf("n_words long, n_dup_lines long, n_repeat_words long, longest_repeat long, "
                  "starts array<long>, ends array<long>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, texts, words, size = [], [], [], 0
            for text in batch:
                texts.append(text.encode())
                words.append(texts[-1].split())
                size += len(words[-1])
                if size >= STEP:
                    found.append(_measure(texts, words, shortest))
                    texts, words, size = [], [], 0
            if texts:
                found.append(_measure(texts, words, shortest))
            yield pd.concat(found, ignore_index=True)

    return measure(F.coalesce(text, F.lit("")))


def judge_repetition(docs: DataFrame, shortest: int = SHORTEST, most_covered: float = MOST_COVERED,
                     longest: int = LONGEST) -> DataFrame:
    """What repeats in each document and whether the rules keep it.

    Columns: ``doc_id``, those of ``repetition``, ``word_chars``, ``n_symbols``, ``covered_words``,
    ``base_failed`` for a text of under 50 words or with over half of them in repeated runs of three,
    and ``kept``, which is false for those and for texts beyond the limits of the module's rules.
    """
    text = F.coalesce("text", F.lit(""))
    # Python functions run once: later columns refer to the stored struct
    found = docs.select("doc_id", F.char_length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
                        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long")
                        .alias("n_symbols"), repetition(F.col("text"), shortest).alias("found"))
    spans = F.zip_with("found.ends", "found.starts", lambda end, start: end - start)
    rows = found.select("doc_id", "word_chars", "n_symbols", "found.*",
                        F.aggregate(spans, F.lit(0).cast("long"), lambda total, n: total + n).alias("covered_words"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    within = (F.col("covered_words") <= most_covered * F.col("n_words")) & (F.col("longest_repeat") <= longest)
    return rows.withColumns({"base_failed": failed, "kept": ~failed & within})
