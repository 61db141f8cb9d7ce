"""Operators on small invented rows, including odd ones (nulls, NaN, bad text)."""

import datetime as dt
import math

from pyspark.sql import functions as F

from cartlytics.operators import cleaning, kpis, planning, scorecards
from cartlytics.operators import timeseries as ts
from cartlytics.session import new_run_dir
from cartlytics.sources import csv_files

# Eight invented orders with edge cases: nulls, a repeated order, an outlier and a slow delivery.
EDGE_ROWS = [
    (1, 10, "2024-01-01 23:00:00", 100.0, "Dairy", "On Time", 10.0, 5.0),
    (2, 10, "2024-01-02 01:00:00", 120.0, "Bakery", "Late", 14.0, 3.0),
    (2, 10, "2024-01-02 01:00:00", 120.0, "Dairy", "Late", 14.0, 3.0),
    (3, 11, "2024-01-07 23:00:00", 140.0, "Bakery", "On Time", 12.0, None),
    (4, 12, "2024-01-08 00:00:00", None, "Snacks", None, 16.0, 4.0),
    (5, None, "2024-01-11 12:00:00", 160.0, "Dairy", "On Time", 90.0, 2.0),
    (6, None, "2024-01-22 09:00:00", 5000.0, "Bakery", "On Time", 18.0, 4.0),
    (7, 13, "2024-02-10 12:00:00", 180.0, None, "On Time", None, 5.0),
]
EDGE_SCHEMA = ("order_id long, customer_id_x long, order_date string, order_total double, category string, "
               "delivery_status_x string, delivery_time_minutes double, rating double")


def edge(spark):
    df = spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)
    return df.withColumn("order_date", F.to_timestamp_ntz("order_date"))


def test_sequential_fences_keep_nulls(spark):
    out = cleaning.iqr_filter(edge(spark), ["order_total", "delivery_time_minutes"])
    assert sorted(r.order_id for r in out.collect()) == [1, 2, 2, 3, 4, 7]
    rep = {r.column_name: r for r in cleaning.outlier_fence_report(edge(spark), ["order_total", "delivery_time_minutes"]).collect()}
    assert (rep["order_total"].lower_fence, rep["order_total"].upper_fence) == (45.0, 245.0)
    assert (rep["delivery_time_minutes"].lower_fence, rep["delivery_time_minutes"].upper_fence) == (8.0, 20.0)


def test_tenure_counts_whole_days(spark):
    rows = {r.order_id: r for r in cleaning.customer_tenure(edge(spark)).collect()}
    assert rows[2].customer_tenure == 0 and rows[5].customer_tenure is None and rows[6].first_order_date is None


def test_split_recent_leaves_cutoff_row_out(spark):
    tagged = cleaning.split_recent(edge(spark)).groupBy("period").count().collect()
    got = {r.period: r["count"] for r in tagged}
    assert got == {"prior": 5, "recent": 2, None: 1}


def test_rates_and_growth(spark):
    df = edge(spark)
    assert kpis.on_time_rate(df).first().on_time_pct == 62.5
    assert kpis.satisfaction_rate(df).first().satisfaction_pct == 50.0
    assert kpis.repeat_row_rate(df).first().repeat_row_pct == 37.5
    g = kpis.kpi_growth(df).first()
    assert g.revenue == 5820.0 and math.isclose(g.revenue_growth_pct, 1112.5) and g.rows_growth_pct == 60.0
    assert kpis.most_common_category(df).first().category == "Bakery"
    r = kpis.customer_retention(df).first()
    assert (r.repeat_customers, r.single_order_customers) == (1, 3)


def test_scorecard_has_no_null_group(spark):
    card = {r.category: r.revenue for r in scorecards.group_scorecard(edge(spark), "category").collect()}
    assert card == {"Bakery": 5260.0, "Dairy": 380.0, "Snacks": 0.0}


def test_daily_and_weekly_series_fill_gaps(spark):
    daily = ts.daily_totals(edge(spark)).orderBy("date").collect()
    assert len(daily) == 41 and daily[7].date == dt.date(2024, 1, 8) and daily[7].revenue == 0.0
    weeks = ts.weekly_totals(edge(spark)).orderBy("week_end").collect()
    assert [w.orders for w in weeks] == [4, 2, 0, 1, 0, 1]
    assert weeks[0].week_end == dt.date(2024, 1, 7)
    sparse = ts.daily_demand(edge(spark).withColumn("quantity", F.lit(1.0)), drop_empty=True).where(F.col("avg_order_value").isNotNull())
    assert sparse.count() == 6


def test_decomposition_recovers_trend_and_season(spark):
    # An invented series: linear trend plus a fixed weekly pattern, for two keys.
    season = [-6, -4, -2, 0, 2, 4, 6]
    rows = [(k, dt.date(2024, 1, 1) + dt.timedelta(days=t), m * (100.0 + t + season[t % 7]))
            for k, m in (("a", 1), ("b", 2)) for t in range(140)]
    s = spark.createDataFrame(rows, "key string, date date, orders double")
    out = ts.seasonal_decompose(s, "orders", 7, keys=["key"]).where(F.col("key") == "a").orderBy("date").collect()
    assert out[0].trend is None and out[3].trend == 103.0
    assert all(abs(r.seasonal - season[i % 7]) < 1e-9 for i, r in enumerate(out))
    assert all(abs(r.resid) < 1e-9 for r in out if r.resid is not None)


def test_actual_vs_forecast_and_common_dates(spark):
    h = spark.createDataFrame([(dt.date(2024, 1, d), float(d)) for d in range(1, 11)], "date date, orders double")
    f = spark.createDataFrame([(dt.date(2024, 1, d), 2.0 * d) for d in range(8, 15)], "date date, forecast double")
    both = planning.actual_vs_forecast(h, f).orderBy("date").collect()
    assert [(r.actual, r.forecast) for r in both] == [(8.0, 16.0), (9.0, 18.0), (10.0, 20.0)]
    assert planning.common_dates(h, f).count() == 3


def test_dirty_csv_round_trip(spark):
    path = new_run_dir(spark, "csv_test")
    # An invented dirty export: spaced header, bad numbers, a quoted comma, zones and a bad date.
    text = ('order_id, Order Total ,category,order_date\n'
            '1,abc,"Dairy, Eggs",2024-01-01 02:00:00+05:30\n'
            '2,NaN,Bakery,not a date\n'
            '3,1d,Snacks,2024-01-02T10:00:00\n'
            '4,245.50,Snacks,2024-01-03 08:15:00\n')
    local = path.replace("file:", "")
    import os
    os.makedirs(local, exist_ok=True)
    with open(os.path.join(local, "orders.csv"), "w") as fh:
        fh.write(text)
    df = csv_files.read_orders_csv(spark, path, numeric=["order_total"], timestamps=["order_date"])
    rows = {r.order_id: r for r in df.collect()}
    assert df.columns == ["order_id", "order_total", "category", "order_date"]
    assert rows["1"].category == "Dairy, Eggs" and rows["1"].order_total is None
    assert rows["1"].order_date == dt.datetime(2023, 12, 31, 20, 30)
    assert rows["2"].order_total is None and rows["2"].order_date is None
    assert rows["3"].order_total is None and rows["3"].order_date == dt.datetime(2024, 1, 2, 10, 0)
    assert rows["4"].order_total == 245.5


def test_dedupe_and_fill_keeps_latest_trimmed_row(spark):
    # Invented customer rows: padded text, an older duplicate and a gap to fill.
    rows = [(1, " Gold ", None, 1), (1, "Silver", "Pune", 2), (2, "  ", None, 1)]
    df = spark.createDataFrame(rows, "id int, segment string, city string, seen int")
    out = {r.id: r for r in cleaning.dedupe_and_fill(df, ["id"], "seen", {"city": "unknown"}).collect()}
    assert (out[1].segment, out[1].city) == ("Silver", "Pune")
    assert out[2].segment is None and out[2].city == "unknown"
