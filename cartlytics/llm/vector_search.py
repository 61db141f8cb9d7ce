"""Exact top-k inner products by Fagin's threshold algorithm."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import store

BLOCK_VECTORS, BLOCK_QUERIES = 1024, 1024


def threshold_top_k(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int,
                    lists: np.ndarray, depth_step: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best vectors for one query: ids and scores, best first, ties to smaller ids.

    ``lists`` holds, per dimension, the vectors' rows from smallest to largest
    component. Each list is read from the end that the query's sign favours.
    What has not been seen scores at most the sum over the current depth, so
    reading stops once that is below the kth score.
    """
    n = len(vectors)
    used = np.flatnonzero(query)
    ends = query[used] > 0
    seen = np.zeros(n, bool)
    best, depth = np.zeros(0, np.int64), 0
    scores = np.zeros(n, np.int64)
    while depth < n:
        stop = min(n, depth + depth_step) if len(used) else n
        if len(used):
            rows = np.where(ends[:, None], lists[used, n - stop:n - depth][:, ::-1], lists[used, depth:stop])
            fresh = np.unique(rows)
            fresh = fresh[~seen[fresh]]
        else:
            fresh = np.arange(n)
        seen[fresh] = True
        scores[fresh] = vectors[fresh] @ query
        best = np.concatenate([best, fresh[ids[fresh] != own]])
        best = best[np.lexsort((ids[best], -scores[best]))[:k]]
        depth = stop
        if len(used) and len(best) == k and (vectors[rows[:, -1], used] * query[used]).sum() < scores[best[-1]]:
            break
    return ids[best], scores[best]


def search_block(k: int):
    """Worker function: one block of queries against one block of vectors."""
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if len(queries) and len(vectors):
            def matrix(table: pa.Table) -> np.ndarray:
                return np.stack([np.asarray(x, np.int64) for x in table["vector"].to_numpy()])
            data, ids = matrix(vectors), vectors["id"].to_numpy()
            lists = np.argsort(data, axis=0, kind="stable").T.copy()
            for own, query in zip(queries["id"].to_numpy(), matrix(queries)):
                for other, score in zip(*threshold_top_k(data, ids, query, own, k, lists)):
                    found.append((own, other, score))
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})
    return run


def search_vectors(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
                   id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query vector's ``k`` most similar other vectors by inner product.

    Components become floor(``scale`` * x). Blocks of queries meet blocks of
    vectors, each pair in a task of bounded size; the block results are then
    ranked per query. Returns query_id, rank (from 1), vec_id and score. Null
    vectors, those with null or non-finite components and rows without an id
    take no part; all other vectors have the same length. Ids are whole
    numbers and unique.
    """
    x = F.col(vector_col)
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * F.lit(scale)).cast("long"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    rows = store(vectors.where(x.isNotNull() & finite & F.col(id_col).isNotNull())
                 .select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"), is_query.alias("is_query")),
                 "search-vectors")
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, groups = total // BLOCK_VECTORS + 1, asked // BLOCK_QUERIES + 1

    def spread(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    place = F.xxhash64("id")
    queries = rows.where("is_query").select("id", "vector", F.pmod(place, F.lit(groups)).cast("int").alias("g"),
                                            spread(blocks).alias("b"))
    data = rows.select("id", "vector", F.pmod(place, F.lit(blocks)).cast("int").alias("b"), spread(groups).alias("g"))
    found = (queries.groupBy("g", "b").cogroup(data.groupBy("g", "b"))
             .applyInArrow(search_block(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
