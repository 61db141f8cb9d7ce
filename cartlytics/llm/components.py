"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (a, b).

    Alternates two steps that hang every node's neighbours under the smallest
    of them (first the larger neighbours, then the smaller ones) until each
    component is a star around its smallest node. Both steps are aggregates
    and joins over stored edges, so a hub's edges are counted before they are
    shuffled and its join partition can be split. Returns (node, component);
    nodes without edges do not appear.
    """
    stars = store(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "component-edges")
    shape = _shape(stars)
    while shape[0]:
        stars = _hang_smaller(_hang_larger(stars))
        last, shape = shape, _shape(stars)
        if shape == last:
            break
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of it and its neighbours."""
    both = edges.select("a", "b").union(edges.select("b", "a")).toDF("u", "v")
    least = store(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")),
                  "component-least")
    return store(both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct(),
                 "component-edges")


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link each node, and its smaller neighbours, to the smallest neighbour."""
    least = store(edges.groupBy("a").agg(F.min("b").alias("m")), "component-least")
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return store(moved.union(least).distinct(), "component-edges")


def _shape(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]
