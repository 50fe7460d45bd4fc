"""Pack documents into as few token sequences as possible with a grouping genetic algorithm.

Pieces of equal length are interchangeable, so a whole corpus is one table of
piece counts by length, never longer than the context. A genome says which
lengths share a sequence and how many sequences look like that. Crossover takes
whole well-filled sequences of one parent, then those of the other as far as
their pieces are not placed yet, and best-fits every displaced piece. Islands
evolve in parallel as Spark groups and pass their best genome on between epochs.
Afterwards each piece finds its place by its number among the pieces of its length.

A null text counts as empty; every document, empty ones too, ends with the end
token and gets at least one piece. Repeated rows are packed each time. An empty
table gives an empty result.
"""

from __future__ import annotations

import json
import random
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm.common import kept_once, number_rows
from threatlens.llm.tokens import text_encoder

#: How many sequences hold pieces of these lengths, longest first.
Genome = dict[tuple[int, ...], int]

PIECES = "array<struct<piece: int, start: long, length: long, ids_crc32: long>>"


def cut_documents(docs: DataFrame, vocabulary: bytes, capacity: int, end_id: int) -> DataFrame:
    """Encode each text and cut what exceeds a sequence; only the first piece may then be shorter."""
    end = end_id.to_bytes(4, "little")

    def cut(packed: bytes) -> list[tuple]:
        length = len(packed) // 4
        first = length if length <= capacity else length % capacity or capacity
        edges = [0, *range(first, length + 1, capacity)]
        return [(k, a, b - a, zlib.crc32(packed[4 * a:4 * b]))
                for k, (a, b) in enumerate(zip(edges, edges[1:]))]

    @F.pandas_udf(PIECES)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = text_encoder(vocabulary)
        for texts in batches:
            yield pd.Series([cut(encode(text).tobytes() + end) for text in texts], dtype=object)

    return docs.select("doc_id", pieces(F.coalesce("text", F.lit(""))).alias("p")).select("doc_id", F.inline("p"))


def best_fit(left: dict[int, int], capacity: int, rng: random.Random) -> Genome:
    """Fill sequences from the longest piece down, all equal ones at once.

    The gap is closed by one piece or by a pair if any fits exactly, else by the
    longest piece that fits.
    """
    left = {length: n for length, n in left.items() if n}
    lengths, genome = sorted(left), {}
    while lengths:
        used, room = Counter([lengths[-1]]), capacity - lengths[-1]
        while room >= lengths[0]:
            top = bisect_right(lengths, room)
            pick = room if left.get(room, 0) > used[room] else 0
            start = rng.randrange(top)
            for i in range(0 if pick else min(top, 24)):
                a = lengths[(start + i) % top]
                b = room - a
                if left[a] > used[a] and left.get(b, 0) > used[b] + (a == b):
                    pick = a
                    break
            pick = pick or next((x for x in reversed(lengths[:top]) if left[x] > used[x]), 0)
            if not pick:
                break
            used[pick] += 1
            room -= pick
        copies = min(left[length] // n for length, n in used.items())
        filling = tuple(sorted(used.elements(), reverse=True))
        genome[filling] = genome.get(filling, 0) + copies
        for length, n in used.items():
            left[length] -= n * copies
            if not left[length]:
                del lengths[bisect_left(lengths, length)]
    return genome


def cross(first: Genome, second: Genome, counts: dict[int, int], capacity: int, rng: random.Random) -> Genome:
    """A child with whole full sequences of both parents; displaced pieces are placed by best fit."""
    left, child = dict(counts), {}

    def inject(parent: Genome, chance: float) -> None:
        for filling, copies in parent.items():
            if sum(filling) == capacity and rng.random() < chance:
                used = Counter(filling)
                copies = min(copies, *(left[length] // n for length, n in used.items()))
                if copies:
                    child[filling] = child.get(filling, 0) + copies
                    for length, n in used.items():
                        left[length] -= n * copies

    inject(first, 0.5)
    inject(second, 0.9)
    for filling, copies in best_fit(left, capacity, rng).items():
        child[filling] = child.get(filling, 0) + copies
    return child


def cost(genome: Genome) -> tuple[int, int]:
    """Fewer sequences are better, then more uneven filling, which leaves room in one place."""
    return sum(genome.values()), -sum(copies * sum(filling) ** 2 for filling, copies in genome.items())


def evolve(spark: SparkSession, counts: dict[int, int], capacity: int, islands: int = 4, epochs: int = 3,
           population: int = 6, children: int = 12) -> Genome:
    """The best genome of several islands; after each epoch an island's best also joins the next island."""

    def epoch(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        rng = random.Random(hash((int(key[0]), len(frame), int(frame["epoch"].max()))))
        living = [{tuple(filling): n for filling, n in json.loads(text)} for text in frame["genome"] if text]
        while len(living) < population:
            living.append(best_fit(counts, capacity, rng))
        for _ in range(children):
            child = cross(*rng.sample(living, 2), counts, capacity, rng)
            living = sorted([*living, child], key=cost)[:population]
        return pd.DataFrame({"island": int(key[0]), "epoch": int(frame["epoch"].max()) + 1,
                             "place": range(len(living)), "sequences": [cost(g)[0] for g in living],
                             "genome": [json.dumps(list(g.items())) for g in living]})

    rows = spark.range(islands).select("id", F.lit(0).alias("epoch"), F.lit("").alias("genome"))
    rows = rows.withColumnRenamed("id", "island")
    for _ in range(epochs):
        grown = kept_once(rows.groupBy("island").applyInPandas(
            epoch, "island long, epoch int, place int, sequences long, genome string"))
        elite = grown.where("place = 0").withColumn("island", (F.col("island") + 1) % islands)
        rows = grown.unionByName(elite)
    best = grown.orderBy("sequences", "island", "place").first()
    return {tuple(filling): n for filling, n in json.loads(best["genome"])}


def places(genome: Genome) -> list[tuple]:
    """For each length in each filling: which pieces of that length go where.

    Rows: length, first and last piece number, sequences filled alike, first of
    these sequences, offset of the first such piece.
    """
    rows, taken, sequence = [], Counter(), 0
    for filling, copies in genome.items():
        offset = 0
        for length, n in Counter(filling).items():
            first = taken[length]
            taken[length] += n * copies
            rows.append((length, first, taken[length] - 1, copies, sequence, offset))
            offset += n * length
        sequence += copies
    return rows


def pack_documents(docs: DataFrame, vocabulary: bytes, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Each piece with its place: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset``."""
    spark = docs.sparkSession
    pieces = kept_once(cut_documents(docs, vocabulary, capacity, end_id))
    # at most one row for each length up to the capacity
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    genome = evolve(spark, counts, capacity) if counts else {}
    table = spark.createDataFrame(
        places(genome), "length long, first long, last long, copies long, sequence long, at long")
    numbered = number_rows(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "number")
    turn = F.col("number") - F.col("first")
    return (numbered.join(F.broadcast(table), "length")
            .where(F.col("number").between(F.col("first"), F.col("last")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + turn % F.col("copies")).alias("sequence_id"),
                    (F.col("at") + F.floor(turn / F.col("copies")) * F.col("length")).alias("offset")))
