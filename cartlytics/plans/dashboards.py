"""Dashboard pages from load to report: orders are prepared, filtered and summed up."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartlytics.operators import delivery, kpis, scorecards, timeframes, timeseries
from cartlytics.plans import preparation as prep
from cartlytics.session import new_run_dir
from cartlytics.sources.tables import read_order_feed

TIMEFRAMES_AS_OF = datetime(2026, 1, 1)

# The reports behind the page's cards and charts, each written as a table of that name.
PAGE_REPORTS = {
    "kpi_growth": kpis.kpi_growth,
    "recent_performance": kpis.recent_performance,
    "on_time_rate": kpis.on_time_rate,
    "satisfaction_rate": kpis.satisfaction_rate,
    "repeat_row_rate": kpis.repeat_row_rate,
    "daily_totals": timeseries.daily_totals,
    "weekly_totals": timeseries.weekly_totals,
    "delivery_summary": delivery.delivery_summary,
    "delivery_status_mix": delivery.delivery_status_mix,
    "hourly_operations": delivery.hourly_operations,
    "scorecard_leaders": scorecards.dimension_leaders,
    "scorecard_summary": scorecards.dimension_summaries,
}


def filtered_dashboard_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scorecards and headline reports of the prepared orders within a date range and chosen categories.

    Outlier fences cover the whole table; the filter comes after them and
    reads only its months of the published orders. The filtered orders are stored once, and every report of the page reads them.
    """
    out = out_dir or new_run_dir(spark, "filtered_dashboard")
    chosen = prep.write_table(
        prep.report_orders(spark, data_dir, prep.SLICE_START, prep.SLICE_END, list(prep.SLICE_CATEGORIES)),
        f"{out}/filtered_orders")
    for name, report in PAGE_REPORTS.items():
        report(chosen).write.parquet(f"{out}/{name}")
    return prep.write_table(scorecards.dimension_scorecards(chosen), f"{out}/scorecards")


def _card_sql(key: str) -> str:
    return f"""
SELECT '{key}' AS dimension, {key} AS value, count(*) AS orders, coalesce(sum(order_total), 0) AS revenue,
       round_even(100 * coalesce(sum(order_total), 0) / nullif(sum(coalesce(sum(order_total), 0)) OVER (), 0), 1) AS share_pct,
       avg(rating) AS mean_rating, avg(delivery_time_minutes) AS mean_minutes,
       row_number() OVER (ORDER BY coalesce(sum(order_total), 0) DESC, {key}) AS rank
FROM chosen WHERE {key} IS NOT NULL GROUP BY {key}"""


FILTERED_DASHBOARD_SQL = f"""
WITH prepared AS ({prep.PREPARE_ORDERS_SQL}),
chosen AS (SELECT * FROM prepared WHERE order_date >= TIMESTAMP '2025-01-01' AND order_date < TIMESTAMP '2025-04-01'
           AND category IN ('Dairy & Breakfast', 'Snacks & Munchies'))
{_card_sql("category")} UNION ALL {_card_sql("area")}
"""


def category_timeframe_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sales, rank and best product of every category over the last week, month, half-year, year and all time."""
    out = out_dir or new_run_dir(spark, "category_timeframes")
    sales = prep.write_table(timeframes.product_sales_by_day(read_order_feed(spark, data_dir), TIMEFRAMES_AS_OF),
                             f"{out}/product_sales")
    timeframes.timeframe_trend(sales).write.parquet(f"{out}/trend")
    products = prep.write_table(timeframes.timeframe_products(sales), f"{out}/top_products")
    return timeframes.timeframe_scorecard(sales, products)


CATEGORY_TIMEFRAME_SQL = """
WITH t AS (SELECT * FROM (VALUES ('1 Week', 7), ('1 Month', 30), ('6 Months', 180), ('1 Year', 365), ('All Time', NULL))
           AS v(timeframe, days)),
r AS (SELECT timeframe, category, product_name, CASE WHEN isnan(order_total) THEN NULL ELSE order_total END AS v
      FROM order_feed JOIN t ON days IS NULL OR promised_delivery_time >= TIMESTAMP '2026-01-01' - to_days(days)
      WHERE category IS NOT NULL),
p AS (SELECT timeframe, category, product_name, coalesce(sum(v), 0) AS revenue,
             row_number() OVER (PARTITION BY timeframe, category ORDER BY coalesce(sum(v), 0) DESC, product_name) AS r
      FROM r WHERE product_name IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT timeframe, category, count(*) AS rows, coalesce(sum(v), 0) AS revenue FROM r GROUP BY 1, 2)
SELECT c.timeframe, c.category, rows, c.revenue,
       row_number() OVER (PARTITION BY c.timeframe ORDER BY c.revenue DESC, c.category) AS rank,
       p.product_name AS top_product, p.revenue AS top_product_revenue
FROM c LEFT JOIN p ON p.timeframe = c.timeframe AND p.category = c.category AND p.r = 1
"""
