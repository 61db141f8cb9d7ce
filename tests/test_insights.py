"""Basket, customer, load and dashboard jobs against reference SQL and hand-made rows."""

import datetime as dt

import pytest

from cartlytics.operators import history, open_orders
from cartlytics.plans import dashboards as d
from cartlytics.plans import insights as i
from cartlytics.session import new_run_dir
from tests.compare import assert_same

CASES = [
    (i.bought_together_report, i.BOUGHT_TOGETHER_SQL),
    (i.customer_profiles_job, i.CUSTOMER_PROFILES_SQL),
    (i.peak_open_orders_report, i.PEAK_OPEN_ORDERS_SQL),
    (d.filtered_dashboard_job, d.FILTERED_DASHBOARD_SQL),
    (d.category_timeframe_job, d.CATEGORY_TIMEFRAME_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, tables, job, sql):
    data_dir = request.getfixturevalue(tables)
    assert_same(job(spark, data_dir), sql, data_dir)


def t(day, hour, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def test_an_order_ending_as_another_starts_does_not_overlap_it(spark):
    # Made-up orders: two touch at 10:00, one stays open past midnight, one ends at midnight.
    rows = [(1, "A", t(1, 9), t(1, 10)), (2, "A", t(1, 10), t(1, 11)), (3, "A", t(1, 23), t(2, 1)),
            (4, "A", t(1, 22), t(2, 0)), (5, "A", t(1, 9), t(1, 9)), (6, None, t(1, 9), t(1, 10))]
    lines = spark.createDataFrame(
        rows, "order_id long, area string, order_date timestamp_ntz, actual_delivery_time timestamp_ntz")
    got = {r.date.day: (r.orders_started, r.peak_open, r.peak_at) for r in open_orders.peak_open_orders(lines).collect()}
    assert got == {1: (4, 2, t(1, 23)), 2: (0, 1, t(2, 0))}


def test_merged_history_prefers_the_feed_and_then_the_last_export_line(spark):
    # Made-up lines: (1, 1) is in both sources, (2, 1) twice among the exports, one has no order.
    schema = "order_id long, product_id long, order_date timestamp_ntz, quantity double"
    current = spark.createDataFrame([(1, 1, t(1, 1), 2.0, 10.0, None)], schema + ", mrp double, margin_percentage double")
    exported = spark.createDataFrame(
        [(1, 1, t(1, 1), 9.0, "b1", 5), (2, 1, t(1, 1), 1.0, "b1", 9), (2, 1, t(1, 1), 3.0, "b2", 1),
         (None, 1, t(1, 1), 7.0, "b2", 2), (3, 8, None, None, "b2", 3)], schema + ", batch_id string, line_no long")
    catalog = spark.createDataFrame([(1, "Dairy", 20.0, 50.0)],
                                    "product_id long, category string, mrp double, margin_percentage double")
    merged = history.merge_order_lines(current, exported, catalog)
    got = {(r.order_month, r.category): tuple(r)[2:] for r in history.margin_by_month(merged).collect()}
    assert got == {("2024-01", "Dairy"): (2, 2, 5.0, 80.0, 40.0), (None, None): (1, 1, 0.0, 0.0, 0.0)}


def test_category_margin_history_counts_every_line_once(spark, odd):
    first, again = (i.category_margin_history_job(spark, odd) for _ in range(2))
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))


def test_every_report_of_the_filtered_page_is_stored(spark, sf001):
    out = new_run_dir(spark, "dashboard_test")
    d.filtered_dashboard_job(spark, sf001, out)
    chosen = spark.read.parquet(f"{out}/filtered_orders").count()
    daily = spark.read.parquet(f"{out}/daily_totals")
    assert daily.agg({"orders": "sum"}).first()[0] == chosen > 0
    assert all(spark.read.parquet(f"{out}/{name}").count() for name in d.PAGE_REPORTS)
