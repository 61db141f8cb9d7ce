"""Delivery reports: status mix, partner and area statistics, hourly operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartlytics.functions import is_exactly
from cartlytics.operators.kpis import ON_TIME, latest_time


def delivery_status_mix(df: DataFrame, status: str = "delivery_status_x") -> DataFrame:
    """Rows per exact status value and their share of rows with a status.

    The denominator is a scalar subquery, so no single-partition window runs.
    """
    known = df.where(F.col(status).isNotNull())
    total = known.select(F.count(F.lit(1))).scalar()
    return (known.groupBy(status).agg(F.count(F.lit(1)).alias("rows"))
                 .select(status, "rows", (F.col("rows") * 100.0 / total).alias("share_pct")))


def group_delivery_stats(df: DataFrame, key: str) -> DataFrame:
    """Per non-null key: rows, mean minutes and on-time fraction (0 to 1)."""
    return (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.avg("delivery_time_minutes").alias("mean_minutes"),
                   (F.count_if(is_exactly("delivery_status_x", ON_TIME))
                    / F.count(F.lit(1))).alias("on_time_fraction")))


def partner_delivery_stats(df: DataFrame) -> DataFrame:
    return group_delivery_stats(df, "delivery_partner_id")


def area_delivery_stats(df: DataFrame) -> DataFrame:
    return group_delivery_stats(df, "area")


def _ranked_top(stats: DataFrame, order, k: int, columns: list[str]) -> DataFrame:
    """Top ``k`` rows by ``order`` with rank 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merge, so only k rows
    per partition travel; the rank window then sees at most k rows.
    """
    top = stats.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def fastest_delivery(stats: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Groups with the lowest mean minutes (null means excluded), ties by key."""
    return _ranked_top(stats.where(F.col("mean_minutes").isNotNull()),
                       [F.asc("mean_minutes"), F.asc(key)], k,
                       [key, "mean_minutes", "on_time_fraction", "rows"])


def most_reliable_delivery(stats: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Groups with the highest on-time fraction, ties by key."""
    return _ranked_top(stats, [F.desc("on_time_fraction"), F.asc(key)], k,
                       [key, "on_time_fraction", "mean_minutes", "rows"])


def partner_load_skew(df: DataFrame) -> DataFrame:
    """Rows per day and delivery partner, their share of the day and the busiest partner's share."""
    rows = (df.where(F.col("delivery_partner_id").isNotNull() & F.col("order_date").isNotNull())
              .groupBy(F.to_date("order_date").alias("date"), "delivery_partner_id")
              .agg(F.count(F.lit(1)).alias("rows")))
    day = Window.partitionBy("date")  # one row per partner
    return (rows.withColumn("share", F.col("rows") / F.sum("rows").over(day))
                .withColumn("busiest_share", F.max("rows").over(day) / F.sum("rows").over(day)))


def peak_order_hour(df: DataFrame, ts: str = "order_date") -> DataFrame:
    """Hour of day with the most rows; ties go to the smallest hour."""
    return (df.where(F.col(ts).isNotNull())
              .groupBy(F.hour(ts).cast("int").alias("hour"))
              .agg(F.count(F.lit(1)).alias("rows"))
              .orderBy(F.desc("rows"), F.asc("hour")).limit(1))


def delivery_summary(df: DataFrame, days: int = 30) -> DataFrame:
    """Mean, best and worst minutes, on-time percent, late rows and the 30-day change."""
    latest = latest_time(df)
    span = F.expr(f"INTERVAL {int(days)} DAYS")
    t = F.col("order_date")
    minutes = F.col("delivery_time_minutes")
    recent = (t > latest - span) & (t <= latest)
    previous = (t > latest - span - span) & (t <= latest - span)
    status = F.col("delivery_status_x")
    a = df.agg(
        F.avg(minutes).alias("mean_minutes"),
        F.min(minutes).alias("best_minutes"),
        F.max(minutes).alias("worst_minutes"),
        F.try_divide(F.count_if(is_exactly("delivery_status_x", ON_TIME)) * 100.0,
                     F.count(F.lit(1))).alias("on_time_pct"),
        F.count_if(status.isNotNull() & (status != ON_TIME)).alias("late_rows"),
        F.avg(F.when(recent, minutes)).alias("recent_mean_minutes"),
        F.avg(F.when(previous, minutes)).alias("previous_mean_minutes"),
    )
    return a.withColumn("change_minutes", F.col("recent_mean_minutes") - F.col("previous_mean_minutes"))


def hourly_operations(df: DataFrame, ts: str = "order_date") -> DataFrame:
    """Orders and mean minutes per hour of day, flagging busiest, quietest and fastest.

    The flag windows see at most 24 rows.
    """
    hourly = (df.where(F.col(ts).isNotNull())
                .groupBy(F.hour(ts).cast("int").alias("hour"))
                .agg(F.count(F.lit(1)).alias("orders"),
                     F.avg("delivery_time_minutes").alias("mean_minutes")))
    busiest = F.row_number().over(Window.orderBy(F.desc("orders"), F.asc("hour")))
    quietest = F.row_number().over(Window.orderBy(F.asc("orders"), F.asc("hour")))
    fastest = F.row_number().over(Window.orderBy(F.asc_nulls_last("mean_minutes"), F.asc("hour")))
    return hourly.select(
        "hour", "orders", "mean_minutes",
        (busiest == 1).alias("is_busiest"),
        (quietest == 1).alias("is_quietest"),
        ((fastest == 1) & F.col("mean_minutes").isNotNull()).alias("is_fastest"))
