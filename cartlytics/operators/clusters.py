"""Clusters of weighted points for several numbers of clusters, and how well each separates them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STILL = 1e-9  # share of the data's spread by which centroids may still move
ROUNDS = 1000


def distance(columns: Sequence[str], point: Sequence[float]) -> Column:
    """Squared Euclidean distance to a fixed point."""
    return sum(((F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(columns, point)), F.lit(0.0))


def nearest(columns: Sequence[str], centroids: np.ndarray) -> Column:
    """Distance to and number (from 1) of the nearest centroid, the first of equally near ones."""
    return F.array_min(F.array(*[F.struct(distance(columns, c).alias("far"), F.lit(i).alias("cluster"))
                                 for i, c in enumerate(centroids, 1)]))


def refine(points: DataFrame, columns: Sequence[str], centroids: np.ndarray, spread: float) -> np.ndarray:
    """Move every centroid to the mean of its points until none moves; one small aggregate a round."""
    means = [(F.sum(F.col(c) * F.col("weight")) / F.sum("weight")).alias(c) for c in columns]
    for _ in range(ROUNDS):
        found = (points.withColumn("near", nearest(columns, centroids)).groupBy("near.cluster")
                       .agg(*means, F.max_by(F.struct(*columns), "near.far").alias("far"), F.max("near.far").alias("how_far")).collect())
        moved = centroids.copy()
        for row in found:
            moved[row.cluster - 1] = [row[c] for c in columns]
        for empty in set(range(len(centroids))) - {r.cluster - 1 for r in found}:  # takes the worst-placed point
            worst = max(found, key=lambda r: r.how_far)
            moved[empty] = list(worst.far)
        if np.abs(moved - centroids).max() <= STILL * spread:
            return moved
        centroids = moved
    return centroids


def cluster_choices(points: DataFrame, columns: Sequence[str], choices: Sequence[int]) -> dict[int, np.ndarray]:
    """Centroids for each number of clusters that the distinct points allow.

    ``points`` holds distinct points with their ``weight``. One more cluster
    starts from the previous centroids and the point farthest from them, so
    the distances never add up to more than with fewer clusters.
    """
    distinct = points.count()
    if not distinct:
        return {}
    middle = points.agg(*[F.sum(F.col(c) * F.col("weight")) / F.sum("weight") for c in columns],
                        *[F.max(c) - F.min(c) for c in columns]).first()
    centroids = np.array([middle[:len(columns)]], float)
    spread, found = max(middle[len(columns):]), {}
    for k in range(2, min(max(choices), distinct) + 1):
        farthest = points.agg(F.max_by(F.struct(*columns), F.struct(nearest(columns, centroids).getField("far"), *columns))).first()[0]
        centroids = refine(points, columns, np.vstack([centroids, list(farthest)]), spread)
        if k in choices:
            found[k] = centroids
    return found


def cluster_quality(points: DataFrame, columns: Sequence[str], centroids: np.ndarray) -> tuple[int, float, float]:
    """Rows, summed squared distance to the own centroid, and mean silhouette over squared distances.

    A point's mean distance to a cluster follows from the cluster's size, sum
    and sum of squares, so no two points are ever compared.
    """
    centre = centroids.mean(axis=0)
    moved = points.select("weight", nearest(columns, centroids).alias("near"), *[(F.col(c) - float(m)).alias(c) for c, m in zip(columns, centre)])
    square = sum((F.col(c) ** 2 for c in columns), F.lit(0.0))
    w = F.col("weight")
    sums = {r.cluster: r for r in moved.groupBy("near.cluster").agg(
        F.sum(w).alias("n"), F.sum(w * square).alias("squares"), *[F.sum(w * F.col(c)).alias(c) for c in columns]).collect()}

    def total(cluster) -> Column:
        """Summed squared distance to all points of a cluster; rounding must not make it negative."""
        product = sum((F.col(c) * F.lit(cluster[c]) for c in columns), F.lit(0.0))
        return F.greatest(F.lit(float(cluster.n)) * square + cluster.squares - 2 * product, F.lit(0.0))

    own, other = F.lit(None).cast("double"), []
    for number, cluster in sums.items():
        inside = F.col("near.cluster") == number
        own = F.when(inside, total(cluster) / max(cluster.n - 1, 1)).otherwise(own)
        other.append(F.when(~inside, total(cluster) / cluster.n))
    alone = F.col("near.cluster").isin([number for number, c in sums.items() if c.n == 1])
    b = F.array_min(F.array_compact(F.array(*other)))
    score = F.when(alone | (F.greatest("a", "b") == 0), 0.0).otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b"))
    row = (moved.withColumns({"a": own, "b": b})
                .agg(F.sum(w), F.sum(w * F.col("near.far")), F.sum(w * score) / F.sum(w)).first())
    return int(row[0]), float(row[1]), float(row[2])
