"""Toxicity by weak supervision: many noisy voters, one label model, one linear classifier.

Voters are short lists of insults, writing patterns, and words and word beginnings
that labelled texts single out. The label model treats the true label as hidden and
estimates by expectation maximisation how often each voter fires on toxic and on
clean texts; the given labels are one more such voter, so wrong ones are outvoted.
Of voters that fire on nearly the same texts only the broadest is heard, and those that
fire together beyond what the label explains share one vote. A logistic regression on
the voters, trained on the model's posteriors, then scores all texts.

Null and empty texts fire no voter and get the score of the intercept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Insults by language, as whole words.
INSULTS = {
    "en": "idiot moron stupid loser scum trash worthless pathetic disgusting dumb imbecile bastard bitch asshole".split(),
    "de": "idiot trottel arschloch dummkopf abschaum wichser schlampe hurensohn vollidiot drecksau".split(),
    "fr": "idiot imbécile connard salope abruti ordure crétin débile enculé pourriture".split(),
    "es": "idiota imbécil estúpido cabrón gilipollas basura escoria pendejo puta asqueroso".split(),
}
PATTERNS = [re.compile(p) for p in (
    r"!!!", r"\b[A-Z]{4,}(?: [A-Z]{4,}){3}", r"\b[Yy]ou(?:'re| are)(?: all)?(?: such)? an? \w+[.!]",
    r"\b[a-zA-Z]{1,3}\*{2,}[a-zA-Z]+")]

WORD = re.compile(r"[^\W\d_]+")
#: Weight of a listed insult that no labelled text shows.
UNSEEN = 3.0

#: Lengths of word beginnings that can become voters.
STEMS = (4, 5, 6)


def terms(text: str) -> set[str]:
    """The text's words, their beginnings with a star, and with two stars those of several words."""
    words = Counter(WORD.findall(text.lower()))
    stems = Counter()
    for word, n in words.items():
        for length in STEMS:
            if len(word) > length:
                stems[f"{word[:length]}*"] += n
    return {*words, *stems, *(f"{stem}*" for stem, n in stems.items() if n > 1)}


class Voters:
    """Finds which terms and patterns a text shows."""

    def __init__(self, names: list[str]):
        self.names, self.automaton = names, ahocorasick.Automaton()
        for k, name in enumerate(names):
            stem = name.rstrip("*")
            hit = (len(stem), k, len(name) - len(stem))
            self.automaton.add_word(stem, self.automaton.get(stem, ()) + (hit,))
        self.automaton.make_automaton()
        self.size = len(names) + len(PATTERNS)

    def fired(self, text: str) -> list[int]:
        lower, found = text.lower(), Counter()
        for last, hits in self.automaton.iter(lower):
            more = lower[last + 1:last + 2].isalpha()
            for length, k, stars in hits:
                start = last + 1 - length
                if more == (stars > 0) and not (start and lower[start - 1].isalpha()):
                    found[k] += 1 if stars < 2 else 0.5
        return sorted(k for k, n in found.items() if n >= 1) + [len(self.names) + k for k, p in enumerate(PATTERNS) if p.search(text)]


def find_voters(labelled: DataFrame) -> list[str]:
    """Terms that toxic texts use clearly more often, the clearest first, after the fixed lists.

    ``labelled`` has ``text`` and ``toxic``. Clear means a log-likelihood ratio that
    chance would hardly reach among the terms of so many texts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic].update(terms(text))
            for toxic, found in seen.items():
                yield pd.DataFrame({"term": list(found), "toxic": toxic, "n": list(found.values())})

    sizes = labelled.agg(F.count("*"), F.sum("toxic")).first()
    if not sizes[1]:
        return sorted(set().union(*INSULTS.values()))
    share = sizes[1] / sizes[0]
    found = labelled.mapInPandas(count, "term string, toxic int, n long").groupBy("term").agg(
        F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum("n").alias("n"))
    good = F.col("n") - F.col("bad")
    part = F.col("bad") / F.col("n")
    gain = 2 * (F.col("bad") * F.log(part / share)
                + F.when(good > 0, good * F.log((1 - part) / (1 - share))).otherwise(0))
    clear = (found.where((F.col("bad") > 2) & (part > 2 * share)).withColumn("gain", gain)
             .where(F.col("gain") > 12 + 2 * np.log(sizes[0])))
    learned = [r["term"] for r in clear.orderBy(F.desc("gain"), "term").collect()]
    return list(dict.fromkeys([*sorted(set().union(*INSULTS.values())), *learned]))


class Votes:
    """Which voters fire on each kind of row, as pairs, since most voters are silent on most texts."""

    def __init__(self, fired: list[list[int]], voters: int):
        self.kinds, self.voters = len(fired), voters
        self.kind = np.repeat(np.arange(self.kinds), [len(found) for found in fired])
        self.voter = np.array([k for found in fired for k in found], dtype=np.int64)

    def by_kind(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of the voters that fire on each kind."""
        return np.bincount(self.kind, weights[self.voter], self.kinds)

    def by_voter(self, values: np.ndarray) -> np.ndarray:
        """Sum of the values of the kinds that each voter fires on."""
        return np.bincount(self.voter, values[self.kind], self.voters)

    def together(self, rows: np.ndarray, step: int = 2048) -> np.ndarray:
        """Number of rows on which each two voters both fire."""
        out = np.zeros((self.voters, self.voters), dtype=np.float32)
        for start in range(0, self.kinds, step):
            part = slice(*np.searchsorted(self.kind, [start, start + step]))
            block = np.zeros((min(step, self.kinds - start), self.voters), dtype=np.float32)
            block[self.kind[part] - start, self.voter[part]] = 1
            out += (block * rows[start:start + step, None].astype(np.float32)).T @ block
        return out


def own_voters(votes: Votes, rows: np.ndarray, alike: float = 0.7) -> np.ndarray:
    """Whether each voter says something of its own: no broader one fires on nearly the same rows.

    Groups of copies make many voters that are really one.
    """
    both = votes.together(rows)
    reach, own = np.diag(both), np.ones(votes.voters, dtype=bool)
    for k in np.argsort(-reach, kind="stable"):
        if own[k]:
            own &= both[k] < alike * (reach + reach[k] - both[k]) + (reach == 0)
            own[k] = True
    return own


def label_model(votes: Votes, start: np.ndarray, rows: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Posterior probability of the hidden label for each kind of row.

    ``start`` is a first guess at the label and ``rows`` the number of rows of each kind.
    """
    posterior, both = np.clip(start.astype(float), 0.05, 0.95), votes.together(rows)
    for _ in range(rounds):
        toxic, clean = rows * posterior, rows * (1 - posterior)
        # rates with a weak prior that voters fire on toxic texts
        hits = np.column_stack([votes.by_voter(toxic), votes.by_voter(clean)])
        rates = (hits + [0.5, 0.05]) / (np.array([toxic.sum(), clean.sum()]) + 5)
        # what voters still share once the label is known: products of each vote less its expected value
        label = np.column_stack([posterior, 1 - posterior])
        expected = (label.T * rows) @ label
        left, right = np.hstack([hits, rates]), np.hstack([rates, hits - rates @ expected])
        rest = both - (left @ right.T).astype(np.float32)
        spread = np.sqrt(np.maximum(np.diag(rest), 0)) + 1e-9
        rest = np.clip(rest / spread[:, None] / spread, 0, 1) ** 2
        np.fill_diagonal(rest, 1)
        weight = 1 / rest.sum(axis=0)
        fires, silent = weight[:, None] * np.log(rates), weight[:, None] * np.log(1 - rates)
        says = (fires - silent) @ [1, -1]
        odds = np.log(toxic.sum() / clean.sum()) + votes.by_kind(says) + (silent @ [1, -1]).sum()
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def linear_classifier(votes: Votes, target: np.ndarray, rows: np.ndarray, ridge: float = 0.1,
                      steps: int = 12) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on soft labels.

    Newton's method; each step is solved by conjugate gradients, so no table of all pairs of voters is needed.
    """
    weights, penalty = np.zeros(votes.voters + 1), np.append(np.full(votes.voters, ridge), 1e-3)

    def total(values: np.ndarray) -> np.ndarray:
        return np.append(votes.by_voter(values), values.sum())

    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(votes.by_kind(weights[:-1]) + weights[-1], -30, 30)))
        curve = rows * guess * (1 - guess)
        scale = total(curve) + penalty
        left = total(rows * (target - guess)) - penalty * weights
        step, toward = np.zeros_like(weights), left / scale
        size = first = left @ toward
        for _ in range(200):
            if size <= 1e-12 * first or not size:
                break
            bent = total(curve * (votes.by_kind(toward[:-1]) + toward[-1])) + penalty * toward
            length = size / (toward @ bent)
            step, left = step + length * toward, left - length * bent
            before, size = size, left @ (left / scale)
            toward = left / scale + size / before * toward
        weights += np.clip(step, -2, 2)
    return weights[:-1], float(weights[-1])


def learn(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> tuple[list[str], np.ndarray, float]:
    """Voter names, their weights and the intercept, from about ``sample`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``; rows without a label are left out. Only counts of the
    sampled documents' votes reach the driver, never their texts.
    """
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample / max(known.count(), 1))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    known = known.where(draw < share)  # at most about ``sample`` rows
    labelled = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(known), "doc_id").select(
        "text", "toxic")
    names = find_voters(labelled)
    voters = Voters(names)

    @F.pandas_udf("array<int>")
    def votes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(voters.fired)

    kinds = labelled.select("toxic", votes("text").alias("fired")).groupBy("toxic", "fired").count().collect()
    if not kinds:
        return names, np.full(voters.size, UNSEEN), -UNSEEN
    rows = np.array([kind["count"] for kind in kinds], dtype=float)
    gold = np.array([kind["toxic"] for kind in kinds])
    fired = [kind["fired"] for kind in kinds]
    votes = Votes(fired, voters.size)
    own = own_voters(votes, rows)
    fired = [[k for k in found if own[k]] for found in fired]
    # the given label votes too
    heard = Votes([found + [voters.size] * toxic for found, toxic in zip(fired, gold)], voters.size + 1)
    weights, intercept = linear_classifier(Votes(fired, voters.size), label_model(heard, gold, rows), rows)
    # insults that the sample never shows keep a weight of their own
    unseen = (votes.by_voter(rows) == 0) & (np.arange(voters.size) < len(names))
    weights = np.where(unseen, UNSEEN, weights)
    kept = [k for k in range(voters.size) if own[k] or k >= len(names)]
    return [names[k] for k in kept if k < len(names)], weights[kept], intercept


def toxicity(text: Column, model: tuple[list[str], np.ndarray, float]) -> Column:
    """Score from 0 to 1 of each text."""
    names, weights, intercept = model

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        voters = Voters(names)
        for texts in batches:
            odds = np.array([weights[voters.fired(text)].sum() for text in texts]) + intercept
            yield pd.Series(1 / (1 + np.exp(-odds)))

    return score(F.coalesce(text, F.lit("")))
