"""Outages and spikes in daily series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WEEKS = 8


def sorted_quantile(values: Column, p: float, n: int) -> Column:
    """Quantile of a sorted array of ``n`` values, interpolated linearly."""
    low, share = int(p * (n - 1)), p * (n - 1) % 1
    return values[low] + share * (values[min(low + 1, n - 1)] - values[low])


def demand_incidents(daily: DataFrame, keys: Sequence[str], weeks: int = WEEKS, k: float = 1.5) -> DataFrame:
    """Runs of days with far more or fewer orders than on the same weekday of the ``weeks`` weeks before.

    ``daily`` has one row per series and date, without gaps. A day is 'high'
    above and 'low' below the k·IQR fences of its earlier values; a run holds
    days of one direction that follow each other. Returns the keys, direction,
    start_date, end_date, days, orders and expected_orders (the medians' sum).
    """
    by_date = Window.partitionBy(*keys).orderBy("date")
    earlier = F.sort_array(F.array(*[F.lag("orders", 7 * i).over(by_date).cast("double") for i in range(1, weeks + 1)]))
    known = daily.withColumn("_earlier", earlier).where(F.col("_earlier")[0].isNotNull())  # nulls sort first
    q1, middle, q3 = (sorted_quantile(F.col("_earlier"), p, weeks) for p in (0.25, 0.5, 0.75))
    direction = F.when(F.col("orders") > q3 + k * (q3 - q1), "high").when(F.col("orders") < q1 - k * (q3 - q1), "low")
    flagged = known.select(*keys, "date", "orders", middle.alias("_median"), direction.alias("direction")).where("direction IS NOT NULL")
    place = F.row_number().over(Window.partitionBy(*keys, "direction").orderBy("date"))
    return (flagged.withColumn("_run", F.date_sub("date", place))  # the same for days that follow each other
                   .groupBy(*keys, "direction", "_run")
                   .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").cast("int").alias("days"),
                        F.sum("orders").alias("orders"), F.sum("_median").alias("expected_orders")).drop("_run"))
