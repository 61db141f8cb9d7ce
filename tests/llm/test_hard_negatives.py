"""Hard negatives against a search over all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlytics.llm import hard_negatives as module
from cartlytics.llm.hard_negatives import VectorBlock, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, bucket int, g int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", 1, 2) for i, v, label in rows], SCHEMA).repartition(3)


def by_all_pairs(rows, every, k=5):
    kept = [(i, [math.floor(256 * float(np.float32(c))) for c in v], label) for i, v, label in rows
            if i is not None and label is not None and v is not None
            and all(c is not None and math.isfinite(c) for c in v)]
    found = []
    for i, v, label in kept:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in kept if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:k]:
            fitting = [(n, m) for n, m, other in scored if other != label and -80 * p <= -100 * n <= -100 * p][:k]
            found += [(i, j, rank, m, -p, -n) for rank, (n, m) in enumerate(fitting, 1)]
    return sorted(found)


def clustered(seed, n, dims, labels):
    """Made-up vectors around one centre a label."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(labels, dims))
    rows = []
    for i in range(n):
        label = int(draw.integers(labels)) if i % 3 else 0  # a third of all rows share a label
        rows.append((i, (centres[label % 2] + 0.7 * draw.normal(size=dims)).tolist(), label))
    return rows


@pytest.mark.parametrize("blocks", [8192, 60])
def test_equal_to_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(module, "BLOCK_VECTORS", blocks)
    monkeypatch.setattr(module, "BLOCK_ANCHORS", blocks // 4)
    rows = clustered(1, 500, 10, 4)
    rows[3:5] = [(3, None, 1), (4, rows[4][1], None)]
    rows[6] = (6, [None] + rows[6][1][1:], 1)
    rows[7] = (7, [float("nan")] + rows[7][1][1:], 1)
    rows[8] = (8, [float("inf")] + rows[8][1][1:], 1)
    rows += [(500 + i, rows[0][1], i % 3) for i in range(12)]  # equal vectors tie
    rows += [(None, rows[0][1], 0), (600, [0.0] * 10, 0), (601, rows[1][1], 77)]  # a label of its own
    found = mine_hard_negatives(table(spark, rows), F.col("vec_id") % 4 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == by_all_pairs(rows, 4)


def test_blocks_meet_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_VECTORS", 60)
    monkeypatch.setattr(module, "BLOCK_ANCHORS", 15)
    rows = clustered(3, 300, 6, 4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small tables would share one partition
    try:
        found = mine_hard_negatives(table(spark, rows), F.col("vec_id") % 4 == 0).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(map(tuple, found)) == by_all_pairs(rows, 4)


def test_one_large_vector_keeps_scores_exact():
    small = VectorBlock(np.array([0]), np.array([0]), np.array([[3, 5]]))
    large = VectorBlock(np.array([1]), np.array([0]), np.array([[2 ** 55 + 1, 1]]))
    assert large.best(small, 0, np.array([0]), -np.inf, np.inf, 1)[1].tolist() == [3 * (2 ** 55 + 1) + 5]


def test_summaries_bound_every_score_and_spare_exact_ones():
    draw = np.random.default_rng(4)
    # Neighbouring components of these made-up vectors are alike, as in smoothed signals.
    shape = np.repeat(draw.normal(size=(400, 8)), 8, axis=1) + 0.05 * draw.normal(size=(400, 64))
    vectors = np.floor(256 * shape).astype(np.int64)
    block = VectorBlock(np.arange(400), np.zeros(400, int), vectors)
    scores = vectors @ vectors[0]
    for means, spreads in block.summaries:
        middle, reach = means @ means[0], spreads @ spreads[0] + module.ROUNDING * block.length * block.length[0]
        assert (abs(scores - middle) <= reach).all()
    means, spreads = block.summaries[-1]
    reach = spreads @ spreads[0]
    assert ((means @ means[0] + reach) < np.sort(scores)[-10]).mean() > 0.8


def test_large_components_stay_exact(spark):
    draw = random.Random(2)
    rows = [(i, [draw.uniform(-1e6, 1e6) for _ in range(3)], i % 2) for i in range(60)]
    assert sorted(map(tuple, mine_hard_negatives(table(spark, rows), F.col("vec_id") % 5 == 0).collect())) == by_all_pairs(rows, 5)


def test_no_rows_and_no_anchors(spark):
    rows = clustered(2, 20, 4, 2)
    assert mine_hard_negatives(table(spark, rows).where("vec_id < 0"), F.lit(True)).collect() == []
    assert mine_hard_negatives(table(spark, rows), F.col("vec_id") < 0).collect() == []
