"""Parquet tables of a data folder.

``order_feed`` is the flat landing export (one row per order line as it
lands), ``product_catalog`` the product dimension and ``feed_lines`` the raw
text of CSV export files. Tables are read lazily, so column pruning and
filters reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlytics.functions import without_nans

ORDER_FEED = "order_feed"
PRODUCT_CATALOG = "product_catalog"
FEED_LINES = "feed_lines"

# Column order of the landing export.
ORDER_FEED_COLUMNS = [
    "order_id", "product_id", "order_date", "order_year", "order_total", "quantity",
    "category", "product_name", "mrp", "margin_percentage", "customer_id_x",
    "customer_segment", "area", "registration_date", "total_orders", "avg_order_value",
    "promised_delivery_time", "actual_delivery_time", "delivery_status_x",
    "delivery_partner_id", "delivery_time_minutes", "delivery_duration", "delivery_delay",
    "distance_km", "rating", "sentiment", "feedback_date", "feedback_text",
    "payment_method", "received_at",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stream_path(data_dir: str, name: str) -> str:
    """A pattern that only the table's own path matches: file streams take patterns, but not a single file."""
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_order_feed(spark: SparkSession, data_dir: str, nan_as_null: bool = True) -> DataFrame:
    """The landing table; NaN in floating columns becomes null unless asked otherwise."""
    df = read_table(spark, data_dir, ORDER_FEED)
    return without_nans(df) if nan_as_null else df


def read_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRODUCT_CATALOG)


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_LINES)
