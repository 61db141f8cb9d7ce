"""Hard negatives for contrastive training: other labels' vectors that score nearly like a positive.

Scores are inner products of whole-number vectors. Each vector is summarised
by segments: a segment's mean and the length of its deviations from it. For
two vectors, the means' product plus or minus the deviations' product bounds
a segment's share of the score. Finer segments give closer bounds, and only
what those leave open is scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import store

BLOCK_VECTORS, BLOCK_ANCHORS = 8192, 8192
SEGMENTS = (4, 16)  # from coarse to fine
ROUNDING = 1e-9  # share of the vectors' lengths by which floating-point bounds may be off


class VectorBlock:
    """Vectors with their segment summaries."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        largest = float(np.abs(vectors).max(initial=0))
        # Products of this size are exact as floating-point numbers, which multiply much faster.
        self.exact = np.float64 if largest ** 2 * max(vectors.shape[1], 1) < 2 ** 53 else np.int64
        self.vectors = vectors.astype(self.exact)
        self.length = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        self.summaries = [self.summarise(vectors, n) for n in SEGMENTS]

    @staticmethod
    def summarise(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
        """Per segment, the mean times the root of the segment's size, and the deviations' length."""
        edges = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))
        sizes = np.diff(edges)
        sums = np.add.reduceat(vectors, edges[:-1], axis=1).astype(float) if len(sizes) else np.zeros((len(vectors), 0))
        spread = vectors - np.repeat(sums / sizes, sizes, axis=1)
        squares = np.add.reduceat(spread ** 2, edges[:-1], axis=1) if len(sizes) else sums
        return sums / np.sqrt(sizes), np.sqrt(squares)

    def best(self, other: VectorBlock, anchor: int, rows: np.ndarray, least: float, most: float,
             k: int) -> tuple[np.ndarray, np.ndarray]:
        """Of ``rows``, the ``k`` best for ``other``'s vector with scores from ``least`` to ``most``: rows and scores."""
        for (means, spreads), (own_means, own_spreads) in zip(self.summaries, other.summaries):
            middle = means[rows] @ own_means[anchor]
            reach = spreads[rows] @ own_spreads[anchor] + ROUNDING * self.length[rows] * other.length[anchor]
            low, high = middle - reach, middle + reach
            sure = low[(low >= least) & (high <= most)]
            if len(sure) >= k:  # so many score at least this
                least = max(least, np.partition(sure, len(sure) - k)[len(sure) - k])
            rows = rows[(high >= least) & (low <= most)]
        kind = self.exact if self.exact == other.exact else np.int64
        scores = (self.vectors[rows].astype(kind) @ other.vectors[anchor].astype(kind)).astype(np.int64)
        inside = (scores >= least) & (scores <= most)
        rows, scores = rows[inside], scores[inside]
        chosen = np.lexsort((self.ids[rows], -scores))[:k]
        return rows[chosen], scores[chosen]


def read_block(table: pa.Table) -> VectorBlock:
    flat = table["vector"].combine_chunks()
    vectors = flat.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)
    return VectorBlock(table["id"].to_numpy(), table["label"].to_numpy(), vectors)


def nearest_positives(k: int):
    """Worker function: anchors and vectors of the same labels to each anchor's best of its own label."""
    def run(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(vectors):
            asked, block = read_block(anchors), read_block(vectors)
            members = {label: np.flatnonzero(block.labels == label) for label in np.unique(asked.labels).tolist()}
            for i, (own, label) in enumerate(zip(asked.ids.tolist(), asked.labels.tolist())):
                rows = members[label]
                rows, scores = block.best(asked, i, rows[block.ids[rows] != own], -np.inf, np.inf, k)
                found += zip([own] * len(rows), block.ids[rows].tolist(), scores.tolist())
        return as_table(found, ("anchor_id", "positive_id", "positive_score"))
    return run


def near_misses(k: int, percent: int):
    """Worker function: anchors with their positives' scores, and vectors, to the best other-label vectors below each."""
    def run(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(vectors):
            asked, block = read_block(anchors), read_block(vectors)
            others = {label: np.flatnonzero(block.labels != label) for label in np.unique(asked.labels).tolist()}
            for i, limits in enumerate(anchors["limits"].to_pylist()):
                for limit in limits:
                    rows, scores = block.best(asked, i, others[int(asked.labels[i])], -(-percent * limit // 100), limit, k)
                    found += zip([int(asked.ids[i])] * len(rows), [limit] * len(rows), block.ids[rows].tolist(), scores.tolist())
        return as_table(found, ("anchor_id", "positive_score", "negative_id", "negative_score"))
    return run


def as_table(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})


def spread_over(n: Column) -> Column:
    """One row for each of ``n`` blocks, numbered by longs as ``pmod`` gives them: equal ints are dealt elsewhere."""
    return F.explode(F.sequence(F.lit(0).cast("long"), n.cast("long") - 1))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                        scale: int = 256, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding") -> DataFrame:
    """For each anchor's nearest vectors of its label, the nearest of other labels that don't outscore them.

    Components become floor(``scale`` * x), and a score is two vectors' inner
    product. An anchor's positives are its ``positives`` best other vectors of
    the same label. For each, the ``negatives`` best vectors of other labels
    are returned whose scores lie between ``percent`` per cent of the
    positive's score and all of it. Equal scores are ordered by id. Columns:
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; pairs without any such vector have no rows.

    Anchors meet all vectors in blocks, each pair of blocks in a task of
    bounded size; a label of any size is split. Rows without an id or label,
    null vectors and those with null or non-finite components take no part.
    Ids and labels are whole numbers, ids are unique, and all vectors have the
    same length.
    """
    x = F.col(vector_col)
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * F.lit(scale)).cast("long"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    given = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & x.isNotNull() & finite
    rows = store(vectors.where(given).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                                             whole.alias("vector"), is_anchor.alias("is_anchor")), "negative-vectors")
    total, asked = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    blocks, groups = total // BLOCK_VECTORS + 1, asked // BLOCK_ANCHORS + 1
    place = F.xxhash64("id")

    # Labels share buckets; a bucket that a frequent label fills is split into blocks of its own.
    bucketed = rows.withColumn("bucket", F.pmod(F.xxhash64("label"), F.lit(blocks)))
    sizes = store(bucketed.groupBy("bucket").agg((F.floor(F.count("*") / BLOCK_VECTORS) + 1).alias("blocks"),
                                                 (F.floor(F.count_if("is_anchor") / BLOCK_ANCHORS) + 1).alias("groups")),
                  "negative-buckets")
    sized = bucketed.join(sizes, "bucket")
    bucket = F.col("bucket").alias("k")
    own = [F.col(c).alias(c) for c in ("id", "label", "vector")]  # apart from the same columns of all vectors
    near = (sized.where("is_anchor").select(*own, bucket, F.pmod(place, "groups").alias("g"),
                                            spread_over(F.col("blocks")).alias("b")).groupBy("k", "g", "b")
            .cogroup(sized.select("id", "label", "vector", bucket, F.pmod(place, "blocks").alias("b"),
                                  spread_over(F.col("groups")).alias("g")).groupBy("k", "g", "b"))
            .applyInArrow(nearest_positives(positives), "anchor_id long, positive_id long, positive_score long"))
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = store(near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).drop("place"),
                  "negative-positives")

    limits = pairs.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("limits"))  # at most ``positives``
    anchors = rows.where("is_anchor").join(limits, F.col("id") == F.col("anchor_id"))
    found = (anchors.select(*own, "limits", F.pmod(place, F.lit(groups)).alias("g"),
                            spread_over(F.lit(blocks)).alias("b")).groupBy("g", "b")
             .cogroup(rows.select("id", "label", "vector", F.pmod(place, F.lit(blocks)).alias("b"),
                                  spread_over(F.lit(groups)).alias("g")).groupBy("g", "b"))
             .applyInArrow(near_misses(negatives, percent),
                           "anchor_id long, positive_score long, negative_id long, negative_score long"))
    order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return (pairs.join(ranked, ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
