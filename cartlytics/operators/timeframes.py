"""Category sales over several timeframes at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartlytics.functions import sum_or_zero

TIMEFRAMES = (("1 Week", 7), ("1 Month", 30), ("6 Months", 180), ("1 Year", 365), ("All Time", None))
BY_DATE = ("1 Week", "1 Month")  # timeframes whose trend is daily; the others' is monthly


def product_sales_by_day(df: DataFrame, as_of, ts: str = "promised_delivery_time",
                         timeframes=TIMEFRAMES) -> DataFrame:
    """Rows and revenue per category, product and date, with the timeframes that hold them.

    Timeframes start ``days`` before ``as_of`` and have no upper bound; one
    without days holds every row. Order rows are read and added up once, and
    only these sums are repeated for each timeframe.
    """
    since = [(name, F.col(ts) >= F.expr(f"timestampadd(DAY, {-days}, {_literal(as_of)})") if days else F.lit(True))
             for name, days in timeframes]
    holding = F.array_compact(F.array(*[F.when(inside, F.lit(name)) for name, inside in since]))
    return (df.where(F.col("category").isNotNull())
              .groupBy("category", "product_name", F.to_date(ts).alias("date"), holding.alias("timeframes"))
              .agg(F.count(F.lit(1)).alias("rows"), sum_or_zero("order_total").alias("revenue")))


def _literal(as_of) -> str:
    return f"TIMESTAMP_NTZ '{as_of:%Y-%m-%d %H:%M:%S}'"


def timeframe_trend(sales: DataFrame) -> DataFrame:
    """Revenue per timeframe, category and period: a date in short timeframes, a month in long ones."""
    period = F.when(F.col("timeframe").isin(*BY_DATE), F.date_format("date", "yyyy-MM-dd")).otherwise(
        F.date_format("date", "yyyy-MM"))
    return (sales.select("*", F.explode("timeframes").alias("timeframe"))
                 .groupBy("timeframe", "category", period.alias("period")).agg(F.sum("revenue").alias("revenue")))


def timeframe_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` named products with most revenue per timeframe and category, ties by name."""
    best = Window.partitionBy("timeframe", "category").orderBy(F.desc("revenue"), F.asc("product_name"))
    return (sales.where(F.col("product_name").isNotNull())
                 .select("*", F.explode("timeframes").alias("timeframe"))
                 .groupBy("timeframe", "category", "product_name").agg(F.sum("revenue").alias("revenue"))
                 .withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k))


def timeframe_scorecard(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per timeframe and category: rows, revenue, rank by revenue and the best product."""
    totals = (sales.select("*", F.explode("timeframes").alias("timeframe"))
                   .groupBy("timeframe", "category").agg(F.sum("rows").alias("rows"), F.sum("revenue").alias("revenue")))
    # One row per category: the window sees no order rows.
    rank = F.row_number().over(Window.partitionBy("timeframe").orderBy(F.desc("revenue"), F.asc("category")))
    top = products.where("rank = 1").select("timeframe", "category", F.col("product_name").alias("top_product"),
                                            F.col("revenue").alias("top_product_revenue"))
    return (totals.withColumn("rank", rank.cast("int")).join(top, ["timeframe", "category"], "left")
                  .select("timeframe", "category", "rows", "revenue", "rank", "top_product", "top_product_revenue"))
