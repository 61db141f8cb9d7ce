"""Jobs on baskets, customers, rider load and the merged order history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlytics.operators import baskets, customers, history, open_orders
from cartlytics.plans.ingest import ingest_feed_exports_job
from cartlytics.plans.preparation import CURRENT_ORDER_LINES_SQL, current_order_lines_job, write_table
from cartlytics.session import new_run_dir
from cartlytics.sources.tables import read_order_feed, read_product_catalog

PROFILES_AS_OF = date(2026, 1, 1)


def bought_together_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products found in one basket, for bundles and shelf placement."""
    found = baskets.order_baskets(read_order_feed(spark, data_dir, nan_as_null=False))
    stored = write_table(found, new_run_dir(spark, "order_baskets"))
    return baskets.bought_together(stored, read_product_catalog(spark, data_dir))


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_feed),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS both_n
      FROM b AS a JOIN b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, ca.product_name AS name_a, cb.product_name AS name_b, both_n AS orders_together,
       both_n / na.n AS confidence_ab, both_n / nb.n AS confidence_ba,
       both_n * (SELECT count(DISTINCT order_id) FROM b) / (na.n * nb.n) AS lift
FROM p JOIN n AS na ON na.product_id = product_a JOIN n AS nb ON nb.product_id = product_b
LEFT JOIN product_catalog AS ca ON ca.product_id = product_a
LEFT JOIN product_catalog AS cb ON cb.product_id = product_b
"""


def customer_profiles_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One row per customer, the base for segments and campaigns; written as a table."""
    lines = current_order_lines_job(spark, data_dir)
    profiles = customers.customer_profiles(lines, read_product_catalog(spark, data_dir), PROFILES_AS_OF)
    return write_table(profiles, path or new_run_dir(spark, "customer_profiles"))


CUSTOMER_PROFILES_SQL = f"""
WITH lines AS ({CURRENT_ORDER_LINES_SQL}),
o AS (SELECT customer_id_x, order_id, max(order_total) AS v FROM lines WHERE customer_id_x IS NOT NULL GROUP BY 1, 2),
s AS (SELECT customer_id_x, count(order_id) AS orders, coalesce(sum(v), 0) AS spend, avg(v) AS mean_order_value
      FROM o GROUP BY 1),
t AS (SELECT customer_id_x, min(order_date) AS first_order, max(order_date) AS last_order,
             count(*) FILTER (WHERE delivery_status_x = 'On Time') / nullif(count(delivery_status_x), 0) AS fraction
      FROM lines GROUP BY 1),
c AS (SELECT customer_id_x, p.category, row_number() OVER (PARTITION BY customer_id_x
             ORDER BY count(*) DESC, p.category) AS r
      FROM lines JOIN product_catalog AS p ON p.product_id = lines.product_id GROUP BY 1, 2)
SELECT s.customer_id_x, orders, spend, mean_order_value, first_order, last_order,
       floor((epoch_us(TIMESTAMP '2026-01-01') - epoch_us(last_order)) / 86400000000)::BIGINT AS days_since_last,
       c.category AS top_category, fraction AS on_time_fraction
FROM s JOIN t ON t.customer_id_x = s.customer_id_x LEFT JOIN c ON c.customer_id_x = s.customer_id_x AND r = 1
"""


def peak_open_orders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most orders under way at one moment, per area and day, to size rider shifts."""
    return open_orders.peak_open_orders(read_order_feed(spark, data_dir, nan_as_null=False))


PEAK_OPEN_ORDERS_SQL = """
WITH o AS (SELECT order_id, min(order_date) AS s, max(actual_delivery_time) AS e, min(area) AS area
           FROM order_feed GROUP BY 1 HAVING max(actual_delivery_time) > min(order_date) AND min(area) IS NOT NULL),
d AS (SELECT area, s, e, unnest(generate_series(s::DATE::TIMESTAMP, e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
      FROM o),
m AS (SELECT DISTINCT area, day, greatest(s, day) AS moment FROM d),
n AS (SELECT m.area, m.day, m.moment, count(*) AS n FROM m JOIN d ON d.area = m.area AND d.day = m.day
             AND d.s <= m.moment AND d.e > m.moment GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY area, day ORDER BY n DESC, moment) AS r FROM n)
SELECT area, day::DATE AS date,
       (SELECT count(*) FROM o WHERE o.area = r.area AND o.s::DATE = r.day::DATE) AS orders_started,
       n AS peak_open, moment AS peak_at
FROM r WHERE r = 1
"""


def category_margin_history_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Orders, units, list value and margin per month and category over landing feed and export files.

    The merged order lines are written as a table. Export files already loaded
    are skipped, and malformed lines stay in the loader's quarantine.
    """
    catalog = read_product_catalog(spark, data_dir)
    merged = history.merge_order_lines(current_order_lines_job(spark, data_dir),
                                       ingest_feed_exports_job(spark, data_dir), catalog)
    return history.margin_by_month(write_table(merged, path or new_run_dir(spark, "order_history")))
