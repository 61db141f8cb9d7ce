"""How many orders are under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def order_spans(lines: DataFrame) -> DataFrame:
    """Area, start and end of every order; orders lacking one of them, or ending by their start, are left out."""
    return (lines.where(F.col("order_id").isNotNull())
                 .groupBy("order_id")
                 .agg(F.min("area").alias("area"), F.min("order_date").alias("start"),
                      F.max("actual_delivery_time").alias("end"))
                 .where(F.col("area").isNotNull() & (F.col("end") > F.col("start"))))


def peak_open_orders(lines: DataFrame) -> DataFrame:
    """Per area and date: orders started, the most open at one moment, and the first such moment.

    An order is open from its start up to, but not including, its end. Starts
    and ends are added up per moment first, so the running total of one area
    and date passes over its distinct moments, however many orders it has.
    """
    midnight = F.col("date").cast("timestamp_ntz")
    last_open = F.to_date(F.expr("`end` - INTERVAL '0.000001' SECOND"))
    days = (order_spans(lines)
            .withColumn("date", F.explode(F.sequence(F.to_date("start"), last_open)))
            .withColumn("_started", (F.to_date("start") == F.col("date")).cast("int"))
            .withColumn("_events", F.array(
                F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("change"), F.col("_started").alias("started")),
                F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started")))))
    moments = (days.select("area", "date", F.inline("_events"))
                   .where(F.to_date("at") == F.col("date"))
                   .groupBy("area", "date", "at")
                   .agg(F.sum("change").alias("change"), F.sum("started").alias("started")))
    running = Window.partitionBy("area", "date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (moments.withColumn("open", F.sum("change").over(running))
                   .groupBy("area", "date")
                   .agg(F.sum("started").alias("orders_started"), F.max("open").alias("peak_open"),
                        F.min_by("at", F.struct(-F.col("open"), F.col("at"))).alias("peak_at")))
