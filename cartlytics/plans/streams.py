"""Jobs that follow the landing table as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlytics.session import folder_of_source
from cartlytics.sources.tables import ORDER_FEED, read_table, stream_path
from cartlytics.streaming import feeds


def _follow(spark: SparkSession, data_dir: str, keep, name: str) -> DataFrame:
    """Bring one table of the source up to date; a later call goes on from its checkpoint."""
    run = folder_of_source(spark, name, data_dir)
    schema = read_table(spark, data_dir, ORDER_FEED).schema
    return keep(spark, stream_path(data_dir, ORDER_FEED), schema, f"{run}/table", f"{run}/checkpoint")


def current_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every order line."""
    return _follow(spark, data_dir, feeds.keep_current_lines, "stream_current_lines")


UPSERT_ORDER_LINES_STREAM_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY received_at DESC) AS rn FROM order_feed)
WHERE rn = 1
"""


def daily_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders and revenue of rows received within 48 hours."""
    return _follow(spark, data_dir, feeds.keep_daily_totals, "stream_daily_totals")


STREAMING_DAILY_TOTALS_SQL = """
SELECT order_date::DATE AS date, count(order_id)::BIGINT AS orders,
       coalesce(sum(CASE WHEN isnan(order_total) THEN NULL ELSE order_total END), 0)::DOUBLE AS revenue
FROM order_feed
WHERE order_date IS NOT NULL AND received_at <= order_date + INTERVAL 48 HOUR
GROUP BY 1
"""


def partner_minutes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows, mean minutes and on-time rows per partner and hour."""
    return _follow(spark, data_dir, feeds.keep_partner_minutes, "stream_partner_minutes")


STREAMING_PARTNER_MINUTES_SQL = """
SELECT delivery_partner_id, date_trunc('hour', order_date) AS window_start, count(*)::BIGINT AS rows,
       avg(CASE WHEN isnan(delivery_time_minutes) THEN NULL ELSE delivery_time_minutes END) AS mean_minutes,
       count(*) FILTER (WHERE delivery_status_x = 'On Time')::BIGINT AS on_time
FROM order_feed
WHERE order_date IS NOT NULL AND delivery_partner_id IS NOT NULL AND received_at <= order_date + INTERVAL 6 HOUR
GROUP BY 1, 2
"""
