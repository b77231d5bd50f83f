"""Clustering vectors around centroids in exact integer arithmetic.

Components are scaled to whole numbers, so distances and sums are exact and every run gives the same clusters, however
Spark splits the rows. Distances are computed by Spark's own array functions against centroids written into the plan;
only the sums of each cluster, a fixed number of values, come to the driver between two rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.llm.common import staged


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def is_complete(vector: Column, dimensions: int) -> Column:
    """Whether a vector has exactly `dimensions` components, none of them null, infinite or not a number."""
    infinite = F.lit(float("inf"))
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < infinite, F.lit(False))  # NaN sorts above infinity
    return F.coalesce((F.size(vector) == dimensions) & F.forall(vector, finite), F.lit(False))


def squared_distance(vector: Column, centroid: list[int]) -> Column:
    squares = F.zip_with(vector, F.lit(centroid).cast("array<bigint>"), lambda x, y: (x - y) * (x - y))
    return F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, square: total + square)


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """The `distance` and number (`cluster`) of the nearest centroid, of several the first."""
    return F.array_min(
        F.array(*[
            F.struct(squared_distance(vector, centroid).alias("distance"), F.lit(k).alias("cluster"))
            for k, centroid in enumerate(centroids)
        ])
    )


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids, salted with `seed`, have the smallest SHA-256 digests, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("_id").cast("string"), F.lit(""))), 256)
    return [list(row[0]) for row in vectors.orderBy(order, "_vector").limit(clusters).select("_vector").collect()]


def moved_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The mean of the vectors nearest to each centroid, rounded down; a centroid without vectors stays."""
    sums = [F.sum(F.get("_vector", F.lit(k))).alias(f"sum_{k}") for k in range(len(centroids[0]))]
    assigned = vectors.select("_vector", nearest(F.col("_vector"), centroids)["cluster"].alias("cluster"))
    moved = list(centroids)
    for cluster, count, *totals in assigned.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
        moved[cluster] = [total // count for total in totals]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    *,
    dimensions: int = 64,
    clusters: int = 16,
    rounds: int = 3,
    scale: int = 64,
    seed: int = 1,
) -> DataFrame:
    """Assign every vector to one of `clusters` centroids, after moving these `rounds` times.

    Returns a row for each vector: its id, `cluster`, `distance` (squared), `centroid` (its components) and
    `cluster_inertia` and `inertia` (distances summed over its cluster and over all). Other columns are ignored. Rows
    whose vector is null, has another number of components, or holds a null or non-finite one are left out. Repeated
    rows count each; equal distances go to the smaller cluster number; with fewer vectors than clusters each vector is a
    centroid; an empty table gives an empty one. Components must lie below 2^21 at the default scale, or the squares
    overflow, which stops the job.
    """
    complete = vectors.where(is_complete(F.col(vector_column), dimensions))
    whole = staged(
        complete.select(F.col(id_column).alias("_id"), whole_numbers(F.col(vector_column), scale).alias("_vector")), "vectors"
    )
    centroids = first_centroids(whole, clusters, seed) or [[0] * dimensions]
    for _ in range(rounds):
        centroids = moved_centroids(whole, centroids)
    found = whole.select(F.col("_id").alias(id_column), nearest(F.col("_vector"), centroids).alias("_nearest"))
    found = staged(found.select(id_column, "_nearest.cluster", "_nearest.distance"), "clusters")
    inertia = dict(map(tuple, found.groupBy("cluster").agg(F.sum("distance")).collect()))
    by_cluster = lambda values: F.get(F.array(*values), F.col("cluster"))
    return found.select(
        "*",
        by_cluster([F.lit(centroid).cast("array<bigint>") for centroid in centroids]).alias("centroid"),
        by_cluster([F.lit(inertia.get(k, 0)).cast("bigint") for k in range(len(centroids))]).alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
    )
