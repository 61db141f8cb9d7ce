"""Jobs that clean and slice the landing table.

``prepare_orders_job`` publishes the dashboard's prepared rows as a table that
all reports share; ``current_order_lines_job`` writes the deduplicated
current version of every order line.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlytics.functions import sum_or_zero
from cartlytics.operators import cleaning
from cartlytics.plans.sqlparts import CLEAN_FEED
from cartlytics.session import folder_of_source, new_run_dir
from cartlytics.sources import csv_files
from cartlytics.sources.published import PublishedTable, source_state
from cartlytics.sources.tables import read_order_feed, read_product_catalog

FENCE_COLUMNS = ("order_total", "delivery_time_minutes")
SLICE_START = date(2025, 1, 1)
SLICE_END = date(2025, 3, 31)
SLICE_CATEGORIES = ("Dairy & Breakfast", "Snacks & Munchies")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write parquet and return the table read back, which also cuts lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def published_orders(spark: SparkSession, data_dir: str) -> PublishedTable:
    """The shared table of a folder's prepared orders."""
    return PublishedTable(spark, folder_of_source(spark, "prepared_orders", data_dir))


def prepare_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, drop outliers, add calendar parts and tenure; published as the newest version of the shared table."""
    feed = read_order_feed(spark, data_dir)
    prepared = cleaning.prepare_orders(feed, fence_columns=FENCE_COLUMNS)
    table = published_orders(spark, data_dir)
    state = source_state(read_order_feed(spark, data_dir, nan_as_null=False))
    return table.read(table.publish(prepared, state, by_month=True))


def report_orders(spark: SparkSession, data_dir: str, start=None, end=None, categories=None) -> DataFrame:
    """The prepared orders that reports read, of a date range and of some categories if given.

    They come from the newest complete version; only when the landing table has
    changed since is a new one published first.
    """
    table = published_orders(spark, data_dir)
    version = table.newest(source_state(read_order_feed(spark, data_dir, nan_as_null=False)))
    if version is None:
        prepare_orders_job(spark, data_dir)
        version = table.newest()
    return table.read(version, start, end, categories)


def publish_report_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the prepared orders and sum up, per month and category, what the newest version holds."""
    prepare_orders_job(spark, data_dir)
    return (published_orders(spark, data_dir).read()
            .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"), "category")
            .agg(F.count(F.lit(1)).alias("orders"), sum_or_zero("order_total").alias("revenue"),
                 F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order")))


def _fenced_sql(source: str, column: str, name: str) -> str:
    return f"""{name}_q AS (SELECT quantile_cont({column}, 0.25) AS q1, quantile_cont({column}, 0.75) AS q3 FROM {source}),
{name} AS (SELECT {source}.* FROM {source}, {name}_q
  WHERE {column} IS NULL OR ({column} >= q1 - 1.5 * (q3 - q1) AND {column} <= q3 + 1.5 * (q3 - q1)))"""


PREPARE_ORDERS_SQL = f"""
WITH {CLEAN_FEED},
{_fenced_sql("f", "order_total", "s1")},
{_fenced_sql("s1", "delivery_time_minutes", "s2")},
fo AS (SELECT customer_id_x, min(order_date) AS first_date FROM s2 WHERE customer_id_x IS NOT NULL GROUP BY 1)
SELECT s2.* REPLACE (year(s2.order_date)::INTEGER AS order_year),
       month(s2.order_date)::INTEGER AS order_month, weekofyear(s2.order_date)::INTEGER AS order_week,
       day(s2.order_date)::INTEGER AS order_day, (isodow(s2.order_date) - 1)::INTEGER AS order_dayofweek,
       hour(s2.order_date)::INTEGER AS order_hour,
       coalesce(CASE WHEN isodow(s2.order_date) >= 6 THEN 1 ELSE 0 END, 0)::INTEGER AS is_weekend,
       CASE WHEN s2.order_date IS NOT NULL THEN fo.first_date END AS first_order_date,
       ((epoch_us(s2.order_date) - epoch_us(fo.first_date)) // 86400000000)::BIGINT AS customer_tenure
FROM s2 LEFT JOIN fo ON s2.customer_id_x = fo.customer_id_x
"""

PUBLISH_REPORT_ORDERS_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS month, category, count(*)::BIGINT AS orders, coalesce(sum(order_total), 0) AS revenue,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM ({PREPARE_ORDERS_SQL}) GROUP BY 1, 2
"""


def outlier_fences_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two sequential interquartile fences and the rows each drops."""
    return cleaning.outlier_fence_report(read_order_feed(spark, data_dir), FENCE_COLUMNS)


OUTLIER_FENCES_SQL = f"""
WITH {CLEAN_FEED},
{_fenced_sql("f", "order_total", "s1")},
{_fenced_sql("s1", "delivery_time_minutes", "s2")}
SELECT 1 AS step, 'order_total' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence, (SELECT count(*) FROM f)::BIGINT AS rows_in,
       ((SELECT count(*) FROM f) - (SELECT count(*) FROM s1))::BIGINT AS rows_dropped
FROM s1_q
UNION ALL
SELECT 2, 'delivery_time_minutes', q1, q3, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1),
       (SELECT count(*) FROM s1)::BIGINT, ((SELECT count(*) FROM s1) - (SELECT count(*) FROM s2))::BIGINT
FROM s2_q
"""


def customer_tenure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw landing row with its customer's first order time and tenure."""
    raw = read_order_feed(spark, data_dir, nan_as_null=False).select(
        "order_id", "product_id", "customer_id_x", "order_date", "received_at")
    return cleaning.customer_tenure(raw)


CUSTOMER_TENURE_SQL = """
WITH fo AS (SELECT customer_id_x, min(order_date) AS first_date FROM order_feed
            WHERE customer_id_x IS NOT NULL GROUP BY 1)
SELECT o.order_id, o.product_id, o.customer_id_x, o.order_date, o.received_at,
       CASE WHEN o.order_date IS NOT NULL THEN fo.first_date END AS first_order_date,
       ((epoch_us(o.order_date) - epoch_us(fo.first_date)) // 86400000000)::BIGINT AS customer_tenure
FROM order_feed o LEFT JOIN fo ON o.customer_id_x = fo.customer_id_x
"""


def current_order_lines_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Latest version of each order line, trimmed, gaps filled from the catalog; written as a table."""
    lines = cleaning.current_order_lines(read_order_feed(spark, data_dir, nan_as_null=False),
                                         read_product_catalog(spark, data_dir))
    return write_table(lines, path or new_run_dir(spark, "current_order_lines"))


def _trimmed(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN {t} = '' THEN NULL ELSE {t} END AS {c}"


CURRENT_ORDER_LINES_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY received_at DESC) AS rn
           FROM order_feed),
l AS (SELECT * EXCLUDE (rn) FROM r WHERE rn = 1),
{CLEAN_FEED.replace("FROM order_feed", "FROM l")},
t AS (SELECT * REPLACE ({", ".join(_trimmed(c) for c in cleaning.TEXT_COLUMNS)}) FROM f)
SELECT t.* REPLACE (coalesce(t.category, p.category) AS category,
                    coalesce(t.product_name, p.product_name) AS product_name,
                    coalesce(t.mrp, p.mrp) AS mrp,
                    coalesce(t.margin_percentage, p.margin_percentage) AS margin_percentage)
FROM t LEFT JOIN product_catalog p ON t.product_id = p.product_id
"""


def dashboard_slice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the first quarter of 2025 in two chosen categories."""
    raw = read_order_feed(spark, data_dir, nan_as_null=False)
    sliced = cleaning.dashboard_slice(raw, SLICE_START, SLICE_END, list(SLICE_CATEGORIES))
    return sliced.select("order_id", "product_id", "order_date", "order_total", "category",
                         "customer_id_x", "area", "delivery_status_x", "delivery_time_minutes",
                         "rating", "received_at")


DASHBOARD_SLICE_SQL = """
SELECT order_id, product_id, order_date, order_total, category, customer_id_x, area, delivery_status_x,
       delivery_time_minutes, rating, received_at
FROM order_feed
WHERE order_date >= TIMESTAMP '2025-01-01' AND order_date < TIMESTAMP '2025-04-01'
  AND category IN ('Dairy & Breakfast', 'Snacks & Munchies')
"""


def export_category_files_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write one header CSV folder per exact category; return rows written per category."""
    raw = read_order_feed(spark, data_dir, nan_as_null=False)
    return csv_files.export_by_value(raw, "category", path or new_run_dir(spark, "category_exports"))


EXPORT_CATEGORY_FILES_SQL = """
SELECT category, count(*)::BIGINT AS rows_written FROM order_feed WHERE category IS NOT NULL GROUP BY 1
"""
