"""How many customers ordered in a date range, and how many came back, from stored sketches.

One theta sketch a day and category stands for the customers of that day. Its
size is bounded, whatever the number of orders, and sketches can be united and
intersected, so any range and choice of categories is answered without reading
an order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_LOG_SIZE = 12  # exact up to 4,096 customers, then 1.6 % standard error


def daily_customers(orders: DataFrame, catalog: DataFrame, customer: str = "customer_id_x", ts: str = "order_date") -> DataFrame:
    """Rows (date, category, customers): the sketch of who ordered products of the category that day."""
    named = orders.join(catalog.select("product_id", F.col("category").alias("listed")), "product_id")
    return (named.where(F.col(customer).isNotNull() & F.col(ts).isNotNull())
                 .groupBy(F.to_date(ts).alias("date"), F.col("listed").alias("category"))
                 .agg(F.theta_sketch_agg(customer, SKETCH_LOG_SIZE).alias("customers")))


def size_of(sketch: Column) -> Column:
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")


def reach_between(days: DataFrame, start, end, before_start, before_end, categories: Sequence[str] | None = None) -> DataFrame:
    """One row: customers between two dates, and how many of them had also ordered in the earlier range."""
    chosen = days.where(F.col("category").isin(list(categories))) if categories else days

    def within(first, last) -> Column:
        return F.theta_union_agg(F.when(F.col("date").between(F.lit(first), F.lit(last)), F.col("customers")), SKETCH_LOG_SIZE)

    both = chosen.agg(within(start, end).alias("now"), within(before_start, before_end).alias("before"))
    return both.select(size_of(F.col("now")).alias("customers"),
                       size_of(F.theta_intersection("now", "before")).alias("returning_customers"))


def rolling_reach(days: DataFrame, categories: DataFrame, span: int = 30) -> DataFrame:
    """Customers of the ``span`` dates up to every date, and those of them who also ordered in the ``span`` before.

    One row per date between the first and last one and category; a null
    category stands for all of them.
    """
    every = days.groupBy("date").agg(F.theta_union_agg("customers", SKETCH_LOG_SIZE).alias("customers"))
    groups = days.unionByName(every.withColumn("category", F.lit(None).cast("string")))
    first, last = (days.select(pick("date")).scalar() for pick in (F.min, F.max))
    # A day counts as recent for ``span`` dates from its own and as earlier for the next ``span``.
    spread = groups.select("category", "customers", F.explode(F.sequence(F.lit(0), F.lit(2 * span - 1))).alias("age"), "date")
    ends = spread.select("category", "customers", "age", F.date_add("date", F.col("age")).alias("date")).where(F.col("date") <= last)
    recent = F.col("age") < span
    united = ends.groupBy("date", "category").agg(
        F.theta_union_agg(F.when(recent, F.col("customers")), SKETCH_LOG_SIZE).alias("now"),
        F.theta_union_agg(F.when(~recent, F.col("customers")), SKETCH_LOG_SIZE).alias("before"))
    names = categories.select("category").distinct()
    all_names = names.unionByName(names.sparkSession.createDataFrame([(None,)], "category string"))
    grid = all_names.select("category", F.explode(F.sequence(first, last)).alias("date")).where(F.col("date").isNotNull())
    same = (grid["date"] == united["date"]) & grid["category"].eqNullSafe(united["category"])
    return grid.join(united, same, "left").select(
        grid["date"], grid["category"], size_of(F.col("now")).alias("customers"),
        size_of(F.theta_intersection("now", "before")).alias("returning_customers"))
