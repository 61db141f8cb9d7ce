"""Customer reach, incidents, restated months and cluster choices."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlytics.operators import clusters, reach
from cartlytics.plans import monitoring as m
from cartlytics.session import new_run_dir
from tests.compare import assert_same

CASES = [
    (m.customer_reach_job, m.CUSTOMER_REACH_SQL),
    (m.demand_incidents_report, m.DEMAND_INCIDENTS_SQL),
    (m.month_close_restatement_job, m.MONTH_CLOSE_RESTATEMENT_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, tables, job, sql):
    data_dir = request.getfixturevalue(tables)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_sketches_answer_any_range_within_five_percent(spark):
    # Made-up orders: 30,000 customers of two products, half of whom come back a month later.
    day = dt.datetime(2024, 3, 1)
    orders = spark.range(30_000).select(F.col("id").alias("customer_id_x"), (F.col("id") % 2).alias("product_id"),
                                        (F.lit(day) + F.make_dt_interval((F.col("id") % 20).cast("int"))).cast("timestamp_ntz").alias("order_date"))
    later = orders.where("customer_id_x < 15000").withColumn("order_date", F.timestamp_add("DAY", F.lit(40), "order_date"))
    catalog = spark.createDataFrame([(0, "a"), (1, "b")], "product_id long, category string")
    days = reach.daily_customers(orders.unionByName(later), catalog)
    april, march = (dt.date(2024, 4, 1), dt.date(2024, 4, 30)), (dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    for categories, size in ((None, 1), (["a"], 2)):
        customers, returning = reach.reach_between(days, *march, *april, categories).first()
        assert customers == pytest.approx(30_000 / size, rel=0.05) and returning == pytest.approx(15_000 / size, abs=1_500 / size)
    assert tuple(reach.reach_between(days, *april, *march, ["none"]).first()) == (0, 0)


def test_cluster_figures_equal_plain_distances(spark):
    draw = np.random.default_rng(8)
    # Made-up customers around four centres, some of them repeated.
    x = np.round(np.concatenate([draw.normal(c, 1.5, (40, 2)) for c in ((0, 900), (30, 900), (0, 960), (30, 960))]), 1)
    x = np.concatenate([x, x[:25]])
    values, weights = np.unique(x, axis=0, return_counts=True)
    points = spark.createDataFrame([(*map(float, v), int(w)) for v, w in zip(values, weights)], "a double, b double, weight long").cache()
    found = clusters.cluster_choices(points, ["a", "b"], (2, 3, 4, 5))
    within = []
    for k, centroids in found.items():
        rows, ss, silhouette = clusters.cluster_quality(points, ["a", "b"], centroids)
        label = ((x[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
        assert rows == len(x) and set(label) == set(range(k))
        assert np.allclose(centroids, [x[label == i].mean(axis=0) for i in range(k)])
        square = ((x[:, None] - x[None]) ** 2).sum(axis=2)
        scores = []
        for i, own in enumerate(label):
            mates = label == own
            if mates.sum() == 1:
                scores.append(0.0)
                continue
            a = square[i, mates].sum() / (mates.sum() - 1)
            b = min(square[i, label == c].mean() for c in range(k) if c != own)
            scores.append((b - a) / max(a, b) if max(a, b) else 0.0)
        assert ss == pytest.approx(((x - centroids[label]) ** 2).sum()) and silhouette == pytest.approx(np.mean(scores))
        within.append(ss)
    assert within == sorted(within, reverse=True)


def test_cluster_choice_labels_every_row_and_skips_impossible_numbers(spark, odd, tmp_path):
    out = new_run_dir(spark, "cluster_test")
    scores = m.choose_cluster_count_job(spark, odd, out).collect()
    assert [s.k for s in scores] == [2, 3, 4, 5] and sum(s.chosen for s in scores) == 1
    counts = spark.read.parquet(f"{out}/labelled_rows").groupBy("k").agg(F.count("*").alias("n"), F.count_distinct("cluster").alias("c"))
    assert sorted(map(tuple, counts.collect())) == [(s.k, s.rows, s.k) for s in scores]
    feed = [(1, 1, dt.datetime(2024, 1, 1), float(i % 2), 5.0) for i in range(6)] + [(1, 1, dt.datetime(2024, 1, 1), None, 5.0)]
    (spark.createDataFrame(feed, "order_id long, product_id long, received_at timestamp_ntz, total_orders double, avg_order_value double")
          .write.parquet(str(tmp_path / "order_feed.parquet")))
    assert [tuple(r) for r in m.choose_cluster_count_job(spark, str(tmp_path)).collect()] == [(2, 6, 0.0, 1.0, True)]
