"""Preparation jobs against reference SQL, plus write and round-trip checks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cartlytics.operators import cleaning
from cartlytics.plans import preparation as p
from cartlytics.session import new_run_dir
from cartlytics.sources import csv_files
from cartlytics.sources.tables import read_order_feed
from tests.compare import assert_same

CASES = [
    (p.prepare_orders_job, p.PREPARE_ORDERS_SQL),
    (p.publish_report_orders_job, p.PUBLISH_REPORT_ORDERS_SQL),
    (p.outlier_fences_report, p.OUTLIER_FENCES_SQL),
    (p.customer_tenure_report, p.CUSTOMER_TENURE_SQL),
    (p.current_order_lines_job, p.CURRENT_ORDER_LINES_SQL),
    (p.dashboard_slice_report, p.DASHBOARD_SLICE_SQL),
    (p.export_category_files_job, p.EXPORT_CATEGORY_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_current_lines_rerun_gives_same_table(spark, odd):
    a = p.current_order_lines_job(spark, odd)
    b = p.current_order_lines_job(spark, odd)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_category_export_round_trip(spark, odd):
    raw = read_order_feed(spark, odd, nan_as_null=False)
    path = new_run_dir(spark, "export_test")
    counts = csv_files.export_by_value(raw, "category", path)
    folders = [d for d in os.listdir(path.replace("file:", "")) if d.startswith("category_folder=")]
    assert len(folders) == counts.count()
    back = csv_files.read_csv(spark, path, raw.schema.add("category_folder", "string"), multiline=True).drop("category_folder")
    expected = raw.where(F.col("category").isNotNull())
    assert back.exceptAll(expected).count() == 0
    assert expected.exceptAll(back).count() == 0


def test_prepared_orders_come_in_parts_of_bounded_size(spark, monkeypatch):
    """Made-up orders: one customer has half of them, and some lack a customer or a time."""
    monkeypatch.setattr(cleaning, "ROWS_PER_PART", 200, raising=False)
    start = dt.datetime(2024, 1, 31, 22)
    rows = [(i, None if i % 50 == 1 else 7 if i % 2 else i % 300, None if i % 40 == 3 else start + dt.timedelta(hours=i * 37 % 4001))
            for i in range(4000)]
    orders = spark.createDataFrame(rows + rows[:20], "order_id long, customer_id_x long, order_date timestamp_ntz")
    prepared = cleaning.prepare_orders(orders, outliers=False)
    sizes = [r["count"] for r in prepared.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 400
    columns = [*orders.columns, "first_order_date", "customer_tenure"]
    assert (sorted(map(str, prepared.select(columns).collect()))
            == sorted(map(str, cleaning.customer_tenure(orders).select(columns).collect())))


def test_whole_rows_are_shuffled_once(spark, odd):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more customers than can be broadcast
    try:
        plan = cleaning.prepare_orders(read_order_feed(spark, odd), outliers=False)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    carried = [line for line in plan.splitlines() if "Exchange" in line and "BroadcastExchange" not in line]
    assert len(carried) == 2 and "SortMergeJoin" not in plan  # customers' first orders, and the rows
