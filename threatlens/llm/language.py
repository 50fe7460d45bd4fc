"""Language of a text by prediction by partial matching over bytes.

For each language a tree of byte contexts of up to ``ORDER`` bytes counts what
followed them in labelled texts. A byte costs the bits of its probability in the
longest context that the language knows; if it never followed there, an escape is
paid and the next shorter context decides. Statistics stay frozen, so each kind of
run of bytes is priced once for a batch of texts. What a language has never seen
takes no memory, so the trees grow with the labelled texts and not with the number
of languages times all runs. The language with the shortest code wins.

Letters are lower-cased and all else counts as one space. A text that is null or
has no letter is ``und`` with score 0. Without labelled texts every text is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes in the longest context.
ORDER = 3

#: Bytes times languages scored at once.
STEP = 1 << 21

NOT_LETTERS = re.compile(r"[\W\d_]+")
FREE = np.uint64(2 ** 64 - 1)


def letters(text: str) -> bytes:
    """The text's words in lower case, led by enough spaces for the first context."""
    return b" " * ORDER + NOT_LETTERS.sub(" ", text.lower()).encode()


def runs(data: np.ndarray, length: int) -> np.ndarray:
    """For each position the last ``length`` bytes as one integer, its own byte last."""
    out = data.astype(np.uint64)
    for back in range(1, length):
        out[back:] |= data[:-back].astype(np.uint64) << np.uint64(8 * back)
    return out


class Table:
    """Finds many integers at once: a hash table with linear probing."""

    def __init__(self, keys: np.ndarray):
        size = 1 << max(4, int(4 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(65 - size.bit_length()), size - 1
        self.keys, self.rows = np.full(size, FREE), np.full(size, -1, dtype=np.int32)
        slots, waiting = self.slots(keys), np.arange(len(keys))
        while len(waiting):
            free = waiting[self.keys[slots[waiting]] == FREE]
            placed = free[np.unique(slots[free], return_index=True)[1]]
            self.keys[slots[placed]], self.rows[slots[placed]] = keys[placed], placed
            waiting = np.setdiff1d(waiting, placed, assume_unique=True)
            taken = self.keys[slots[waiting]] != FREE
            slots[waiting[taken]] = (slots[waiting[taken]] + 1) & self.mask

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's row, -1 if there is none."""
        slots = self.slots(keys)
        there = self.keys[slots]
        rows = np.where(there == keys, self.rows[slots], -1)
        going = np.flatnonzero((there != keys) & (there != FREE))
        while len(going):
            slots[going] = (slots[going] + 1) & self.mask
            there = self.keys[slots[going]]
            found = there == keys[going]
            rows[going[found]] = self.rows[slots[going[found]]]
            going = going[~found & (there != FREE)]
        return rows


class Bits:
    """For each key, bits in those languages that know it."""

    def __init__(self, keys: np.ndarray, owners: np.ndarray, languages: np.ndarray, bits: np.ndarray):
        """Entries belong to the key at their place in ``owners``."""
        order = np.argsort(owners, kind="stable")
        self.table, self.starts = Table(keys), np.searchsorted(owners[order], np.arange(len(keys) + 1))
        self.languages, self.bits = languages[order].astype(np.int32), bits[order].astype(np.float32)

    def find(self, keys: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
        """All entries of the keys: the places of key and language, and the bits."""
        rows = self.table.find(keys)
        known = np.flatnonzero(rows >= 0)
        starts, ends = self.starts[rows[known]], self.starts[rows[known] + 1]
        sizes = ends - starts
        entries = np.arange(sizes.sum()) + np.repeat(ends - np.cumsum(sizes), sizes)
        return (np.repeat(known, sizes), self.languages[entries]), self.bits[entries]


class ContextTrees:
    """Code lengths in bits under the frozen context trees of all languages."""

    def __init__(self, counts: pd.DataFrame):
        """``counts``: columns lang, length, run, n; runs of 1 to ``ORDER`` + 1 bytes."""
        self.languages = sorted(counts["lang"].unique())
        column = {lang: k for k, lang in enumerate(self.languages)}
        self.levels = []  # for each length of run: what its last byte costs, and what leaving its context costs
        for length in range(1, ORDER + 2):
            own = counts[counts["length"] == length]
            spoken, times = own["lang"].map(column).to_numpy("int64"), own["n"].to_numpy("float64")
            run, where = np.unique(own["run"].to_numpy("uint64"), return_inverse=True)
            context, within = np.unique(run >> np.uint64(8), return_inverse=True)
            # contexts by language
            pairs, pair = np.unique(within[where] * len(column) + spoken, return_inverse=True)
            kinds = np.bincount(pair)
            both = np.bincount(pair, times) + kinds
            self.levels.append((Bits(run, where, spoken, np.log2(both[pair] / times)),
                                Bits(context, pairs // len(column), pairs % len(column), np.log2(both / kinds))))

    def cost(self, run: np.ndarray, length: int) -> np.ndarray:
        """Bits that the last byte of each run costs in each language, given the ``length`` - 1 bytes before."""
        if not length:
            return np.full((len(run), len(self.languages)), 8, dtype=np.float32)
        out = self.cost(run & np.uint64(2 ** (8 * length - 8) - 1), length - 1)
        direct, escapes = self.levels[length - 1]
        places, bits = escapes.find(run >> np.uint64(8))
        out[places] += bits
        places, bits = direct.find(run)
        out[places] = bits
        return out

    def bits(self, texts: list[bytes]) -> np.ndarray:
        """Code length of each text in each language; texts start with ``ORDER`` spaces."""
        out = np.zeros((len(texts), len(self.languages)))
        parts, owners, size = [], [], 0
        step = max(STEP // len(self.languages), 1 << 12)
        for k, text in enumerate(texts):
            for start in range(0, len(text), step):
                parts.append(text[max(0, start - ORDER):start + step])
                owners.append(k)
                size += len(parts[-1])
                if size >= step:
                    self._add(out, parts, owners)
                    parts, owners, size = [], [], 0
        if parts:
            self._add(out, parts, owners)
        return out

    def _add(self, out: np.ndarray, parts: list[bytes], owners: list[int]) -> None:
        kinds, places = np.unique(runs(np.frombuffer(b"".join(parts), dtype=np.uint8), ORDER + 1), return_inverse=True)
        costs = self.cost(kinds, ORDER + 1)[places]
        starts = np.cumsum([0, *map(len, parts[:-1])])
        for lead in range(ORDER):
            costs[starts + lead] = 0
        np.add.at(out, owners, np.add.reduceat(costs, starts, dtype=np.float64))


def learn(docs: DataFrame, per_language: int = 500) -> ContextTrees | None:
    """Context trees from about ``per_language`` texts of each value of ``lang``; null if there are none."""
    labelled = docs.select("doc_id", "lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    # a row for each language
    sizes = labelled.groupBy("lang").count().withColumn("share", F.lit(float(per_language)) / F.col("count"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = labelled.join(F.broadcast(sizes), "lang").where(draw < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                data = np.frombuffer(b"".join(map(letters, texts)), dtype=np.uint8)
                for length in range(1, ORDER + 2):
                    run, n = np.unique(runs(data, length)[ORDER:], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "length": length, "run": run.astype("int64"), "n": n})

    counts = (chosen.mapInPandas(count, "lang string, length int, run long, n long")
              .groupBy("lang", "length", "run").agg(F.sum("n").alias("n")).toPandas())
    return ContextTrees(counts) if len(counts) else None


def predict(text: Column, trees: ContextTrees | None) -> Column:
    """A struct of ``lang_pred`` and ``score``, the winner's share of the probability."""

    def best(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": "und", "score": 0.0}, index=texts.index)
        spoken = texts.map(lambda text: text is not None and any(map(str.isalpha, text)))
        if trees and spoken.any():
            bits = trees.bits([letters(text) for text in texts[spoken]])
            behind = np.minimum(bits - bits.min(axis=1, keepdims=True), 1000)
            out.loc[spoken, "lang_pred"] = np.array(trees.languages, dtype=object)[bits.argmin(axis=1)]
            out.loc[spoken, "score"] = 1 / np.exp2(-behind).sum(axis=1)
        return out

    @F.pandas_udf("lang_pred string, score double")
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from map(best, batches)

    return languages(text)
