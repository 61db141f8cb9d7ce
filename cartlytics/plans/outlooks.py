"""Jobs that say what to mend, whom to keep, which orders to hurry and what to stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlytics.operators import feedback, odds, stock
from cartlytics.operators.cleaning import latest_versions, trim_text
from cartlytics.plans.preparation import CURRENT_ORDER_LINES_SQL, write_table
from cartlytics.session import new_run_dir
from cartlytics.sources.tables import read_order_feed, read_product_catalog


def current_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Some columns of the current order lines; only these are read and shuffled."""
    feed = read_order_feed(spark, data_dir).select("order_id", "product_id", "received_at", *columns)
    return trim_text(latest_versions(feed))


def complaint_phrases_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and phrases that go with low ratings, per product category."""
    return feedback.complaint_phrases(current_columns(spark, data_dir, "feedback_text", "rating"), read_product_catalog(spark, data_dir))


COMPLAINT_PHRASES_SQL = rf"""
WITH lines AS ({CURRENT_ORDER_LINES_SQL}),
r AS (SELECT row_number() OVER () AS id, c.category, rating < 4 AS low, nfc_normalize(lower(feedback_text)) AS t
      FROM lines LEFT JOIN (SELECT product_id, category FROM product_catalog) AS c ON c.product_id = lines.product_id
      WHERE feedback_text IS NOT NULL AND rating IS NOT NULL),
p AS (SELECT id, category, low, regexp_extract_all(t, '[\p{{L}}\p{{M}}\p{{Nd}}]+|[^\p{{L}}\p{{M}}\p{{Nd}}\p{{Z}}\x09-\x0D\x{{85}}]+') AS parts FROM r),
n AS (SELECT id, category, low, parts, unnest(range(1, len(parts) + 1)) AS i FROM p),
w AS (SELECT id, category, low, parts[i] AS a, parts[i + 1] AS b FROM n WHERE regexp_matches(parts[i], '^[\p{{L}}\p{{M}}\p{{Nd}}]')),
f AS (SELECT id, category, low, a AS phrase FROM w UNION
      SELECT id, category, low, a || ' ' || b FROM w WHERE regexp_matches(b, '^[\p{{L}}\p{{M}}\p{{Nd}}]')),
s AS (SELECT category, avg(low::INTEGER) AS share FROM r GROUP BY 1)
SELECT f.category, phrase, count(*) AS feedbacks, count_if(low)::BIGINT AS low_rated, count_if(low) / count(*) / nullif(any_value(share), 0) AS lift
FROM f JOIN s ON s.category IS NOT DISTINCT FROM f.category GROUP BY 1, 2
"""


def late_order_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each order of the last 90 dates arrives late, as known when the rider sets off."""
    lines = current_columns(spark, data_dir, "order_date", "promised_delivery_time", "actual_delivery_time", "area", "delivery_partner_id")
    return odds.late_order_risk(write_table(odds.order_outcomes(lines), new_run_dir(spark, "order_outcomes")))


def customer_reorder_odds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each customer orders within the next 30 dates, for retention campaigns."""
    snapshots = odds.reorder_snapshots(current_columns(spark, data_dir, "customer_id_x", "order_date"))
    return odds.reorder_odds(write_table(snapshots, new_run_dir(spark, "reorder_snapshots")))


def product_stock_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each product that every area should stock until the next restock."""
    units = write_table(stock.product_units(current_columns(spark, data_dir, "area", "order_date", "quantity")),
                        new_run_dir(spark, "product_units"))
    return stock.product_stock_plan(units, read_product_catalog(spark, data_dir))
