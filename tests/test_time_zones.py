"""Results must not depend on the session time zone: all order times are wall clocks."""

import datetime as dt

import pytest

from cartlytics.operators import cleaning
from cartlytics.plans import planning, preparation, reports, series
from cartlytics.session import new_run_dir
from cartlytics.sources.feed_exports import parse_export_lines
from cartlytics.streaming import feeds
from tests.compare import assert_same

ZONES = ["Asia/Kolkata", "America/New_York"]


@pytest.fixture
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("zone", ZONES, indirect=True)
@pytest.mark.parametrize("job,sql", [
    (reports.new_customers_report, reports.NEW_CUSTOMERS_SQL),
    (preparation.dashboard_slice_report, preparation.DASHBOARD_SLICE_SQL),
    (planning.seasonal_naive_forecast_report, planning.SEASONAL_NAIVE_FORECAST_SQL),
    (series.category_sales_trend_report, series.CATEGORY_SALES_TREND_SQL),
    (series.daily_totals_report, series.DAILY_TOTALS_SQL),
], ids=["new_customers", "slice", "naive", "trend", "daily"])
def test_jobs_ignore_session_zone(spark, odd, zone, job, sql):
    assert_same(job(spark, odd), sql, odd)


@pytest.mark.parametrize("zone", ZONES, indirect=True)
def test_parsers_ignore_session_zone(spark, zone):
    # Invented export lines with and without zone offsets, one across a daylight-saving gap.
    lines = spark.createDataFrame([
        ("x.csv", 1, "order_id,order_date"),
        ("x.csv", 2, "1,2024-03-10 02:30:00"),
        ("x.csv", 3, "2,2024-01-01T02:00:00+05:30"),
        ("x.csv", 4, "3,2024-01-01 10:00:00Z"),
    ], "batch_id string, line_no long, line string")
    typed, _ = parse_export_lines(lines)
    got = {r.order_id: r.order_date for r in typed.collect()}
    assert got == {1: dt.datetime(2024, 3, 10, 2, 30), 2: dt.datetime(2023, 12, 31, 20, 30),
                   3: dt.datetime(2024, 1, 1, 10, 0)}
    df = spark.createDataFrame([("2024-03-10 02:30:00",), ("2024-01-01 02:00:00+05:30",)], "t string")
    parsed = [r.t for r in cleaning.coerce_timestamps(df, ["t"]).collect()]
    assert parsed == [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2023, 12, 31, 20, 30)]


@pytest.mark.parametrize("zone", ZONES, indirect=True)
def test_streaming_windows_follow_wall_clock(spark, zone):
    run = new_run_dir(spark, "zone_test")
    schema = "order_id long, order_date timestamp_ntz, order_total double, received_at timestamp_ntz"
    # Invented orders just before and after local midnight.
    rows = [(1, dt.datetime(2024, 1, 1, 23, 50), 10.0, dt.datetime(2024, 1, 2, 0, 10)),
            (2, dt.datetime(2024, 1, 2, 0, 5), 20.0, dt.datetime(2024, 1, 2, 0, 15))]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{run}/landing/drop-00000")
    out = feeds.keep_daily_totals(spark, f"{run}/landing/*", spark.createDataFrame([], schema).schema,
                                  f"{run}/table", f"{run}/ckpt")
    assert {r.date: r.revenue for r in out.collect()} == {dt.date(2024, 1, 1): 10.0, dt.date(2024, 1, 2): 20.0}
