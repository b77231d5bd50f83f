"""Exact top-k search by inner product over a pivot-distance index.

Inner products are turned into distances: one more coordinate gives all vectors the same length, after which the nearest
vector is that with the largest product. Every vector is keyed by its nearest pivot and its distance from it, which cuts
the space into rings (annuli). A query first meets one block of its own ring, which gives it a k-th best score to beat;
it then expands only to rings that, by the triangle inequality, may hold a vector at least as good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkscope.llm.common import staged

PIVOTS, RINGS = 32, 16
#: Vectors that the pivots are drawn from (a hashed sample); all vectors are indexed.
PIVOT_SAMPLE = 4_096
#: Vectors in a block, and queries handled together, on average.
BLOCK, QUERIES = 1_024, 256


def whole_numbers(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """`vec_id` and `v`: floor(scale * component). Rows without an id or with a null or non-finite component go."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(value, lambda x: F.floor(x * scale).cast("double"))
    return vectors.where(F.col("vec_id").isNotNull() & value.isNotNull()).where(finite).select("vec_id", scaled.alias("v"))


def choose_pivots(sample: np.ndarray, number: int) -> np.ndarray:
    """Vectors of the sample that lie far apart: each is the farthest one from those before it."""
    chosen = [0]
    nearest = ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < min(number, len(sample)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def lifted(v: np.ndarray, length2: float) -> np.ndarray:
    """Vectors with one more coordinate, which brings their squared length to `length2`."""
    return np.hstack([v, np.sqrt(np.maximum(length2 - (v * v).sum(axis=1), 0))[:, None]])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None] - 2 * a @ b.T, 0))


def best_of_blocks(pairs: DataFrame, k: int) -> DataFrame:
    """The k best candidates of each query in each pair of a query pack and a block, if they reach the query's `floor`."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for queries, block in zip(batch["queries"], batch["vectors"], strict=True):
                query_ids = np.array([x["vec_id"] for x in queries], np.int64)
                floors = np.array([x["floor"] for x in queries], float)
                ids = np.array([x["vec_id"] for x in block], np.int64)
                scores = np.stack([x["v"] for x in queries]) @ np.stack([x["v"] for x in block]).T
                scores[query_ids[:, None] == ids[None]] = -np.inf
                found = []
                for at, row in enumerate(scores):
                    bar = max(floors[at], -np.partition(-row, k - 1)[k - 1]) if len(row) > k else floors[at]
                    good = np.flatnonzero((row >= bar) & (row > -np.inf))
                    good = good[np.lexsort((ids[good], -row[good]))][:k]
                    found.append(pd.DataFrame({"query_id": query_ids[at], "vec_id": ids[good], "score": row[good].astype(np.int64)}))
                yield pd.concat(found)

    return pairs.select("queries", "vectors").mapInPandas(run, "query_id bigint, vec_id bigint, score bigint")


def top_products(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The `k` largest inner products of each query vector with all others.

    `vectors` needs `vec_id` and `embedding` (an array of numbers); other columns are ignored. Queries are the rows whose
    `vec_id` is divisible by `every`; rows with the query's own id are no candidates. Returns `query_id`, `rank` (from 1),
    `vec_id` and `score`; ties go to the smaller `vec_id`. Components are multiplied by 64 and rounded down, so that sums
    are exact as long as they stay below 2^53. Vectors that are null or hold null or non-finite components take no part,
    and vectors only meet others of as many dimensions. An empty table gives an empty one.
    """
    spark = vectors.sparkSession
    rows = staged(whole_numbers(vectors), "vectors")
    result = None
    for (dimensions,) in rows.select(F.size("v").alias("n")).distinct().where("n > 0").orderBy("n").collect():
        found = _search(rows.where(F.size("v") == dimensions), every, k)
        result = found if result is None else result.unionByName(found)
    return result if result is not None else spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")


def _search(rows: DataFrame, every: int, k: int) -> DataFrame:
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    total, longest = rows.agg(F.count(F.lit(1)), F.max(squares)).first()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).collect()
    pivots = choose_pivots(lifted(np.array([row["v"] for row in sample]), longest), PIVOTS)
    width = max(2 * float(np.sqrt(longest)) / RINGS / 2, 1e-9)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                away = distances(lifted(np.stack(batch["v"]), longest), pivots)
                nearest = away.argmin(axis=1)
                distance = away[np.arange(len(away)), nearest]
                yield batch.assign(pivot=nearest, distance=distance, ring=np.minimum(distance // width, 2 * RINGS).astype(int))

    placed = staged(rows.mapInPandas(place, "vec_id bigint, v array<double>, pivot int, distance double, ring int"), "placed")
    # At most PIVOTS * (2 * RINGS + 1) rings, so this table is small however many vectors there are.
    rings = placed.groupBy("pivot", "ring").agg(F.min("distance"), F.max("distance"), F.count(F.lit(1)).alias("size")).collect()
    rings = [(*row[:4], row[4], -(-row[4] // BLOCK)) for row in rings]
    known = rows.sparkSession.createDataFrame([(row[0], row[1], row[5]) for row in rings], "pivot int, ring int, blocks bigint")
    number = F.pmod(F.xxhash64("vec_id", F.lit(3)), F.col("blocks")).alias("block")
    vector = F.struct("vec_id", "v")
    blocks = staged(
        placed.join(F.broadcast(known), ["pivot", "ring"]).select("pivot", "ring", number, vector.alias("x"))
        .groupBy("pivot", "ring", "block").agg(F.collect_list("x").alias("vectors")),  # about BLOCK vectors each
        "blocks",
    )
    queries = placed.where(F.col("vec_id") % every == 0)
    packs = max(1, -(-total // (every * QUERIES)))
    query = lambda floor: F.struct("vec_id", "v", floor.cast("double").alias("floor"))

    first = queries.join(F.broadcast(known), ["pivot", "ring"]).select("pivot", "ring", number, query(F.lit(float("-inf"))).alias("x"), "vec_id")
    first = first.withColumn("pack", F.pmod(F.xxhash64("vec_id", F.lit(4)), F.lit(packs))).groupBy("pivot", "ring", "block", "pack")
    near = best_of_blocks(first.agg(F.collect_list("x").alias("queries")).join(blocks, ["pivot", "ring", "block"]), k)
    floors = near.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("floor"))
    # A query whose block held fewer than k others has no floor yet and expands to all rings.
    ready = queries.join(floors.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
    floor = F.coalesce(F.col("floor"), F.lit(float("-inf")))
    ready = ready.groupBy(F.pmod(F.xxhash64("vec_id", F.lit(4)), F.lit(packs)).alias("pack")).agg(F.collect_list(query(floor)).alias("queries"))

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pack, queries in zip(batch["pack"], batch["queries"], strict=True):
                v = np.stack([x["v"] for x in queries])
                flat = np.hstack([v, np.zeros((len(v), 1))])
                away, floors = distances(flat, pivots), np.array([x["floor"] for x in queries])
                # A score of s means a squared distance of |q|^2 + longest - 2 s; the margin covers rounding.
                reach = np.sqrt(np.maximum((v * v).sum(axis=1) + longest - 2 * floors, 0)) * (1 + 1e-9) + 1e-3
                for pivot, ring, low, high, _, count in rings:
                    least = np.maximum(np.maximum(low - away[:, pivot], away[:, pivot] - high), 0)
                    if len(inside := np.flatnonzero(least <= reach)):
                        some = [queries[k] for k in inside]
                        yield pd.DataFrame({"pivot": pivot, "ring": ring, "block": range(count), "queries": [some] * count})

    item = "array<struct<vec_id: bigint, v: array<double>, floor: double>>"
    pairs = ready.mapInPandas(expand, f"pivot int, ring int, block bigint, queries {item}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = best_of_blocks(pairs.join(blocks, ["pivot", "ring", "block"]), k)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
