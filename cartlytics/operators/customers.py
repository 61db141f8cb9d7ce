"""Customer profiles, and cohorts: how each month's new customers keep ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlytics.functions import is_exactly, wall_clock


def cohort_retention(df: DataFrame, customer: str = "customer_id_x", ts: str = "order_date") -> DataFrame:
    """Per first-order month (cohort) and later month: active customers and their share.

    Customer-months are deduplicated with map-side partial aggregation, and
    each customer's first month is an aggregate joined back on the customer,
    so a customer with a huge share of rows is one row per month here.
    """
    active = (df.where(F.col(customer).isNotNull() & F.col(ts).isNotNull())
                .select(customer, F.trunc(ts, "month").alias("_month")).distinct())
    first = active.groupBy(customer).agg(F.min("_month").alias("_cohort"))
    joined = active.join(first, customer)
    counts = (joined.groupBy("_cohort", "_month").agg(F.count(F.lit(1)).alias("active_customers"))
                    .withColumn("months_since", F.expr("cast(months_between(_month, _cohort) as int)")))
    sizes = counts.where(F.col("months_since") == 0).select("_cohort", F.col("active_customers").alias("cohort_size"))
    return (counts.join(sizes, "_cohort")
                  .select(F.date_format("_cohort", "yyyy-MM").alias("cohort"),
                          F.date_format("_month", "yyyy-MM").alias("month"), "months_since",
                          "cohort_size", "active_customers",
                          (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def customer_profiles(lines: DataFrame, catalog: DataFrame, as_of, customer: str = "customer_id_x") -> DataFrame:
    """One row per customer: orders, spend, recency, favourite category and on-time share.

    ``lines`` holds one current row per order line and is read twice. An order
    counts once, with its greatest value. Lines are added up per order, then per
    customer, so a customer with many orders is a few partial sums by the last
    shuffle. The favourite is the catalog category on most lines, ties by name.
    """
    known = lines.where(F.col(customer).isNotNull())
    orders = (known.groupBy(customer, "order_id")
                   .agg(F.max("order_total").alias("_value"), F.min("order_date").alias("_first"),
                        F.max("order_date").alias("_last"),
                        F.count_if(is_exactly("delivery_status_x", "On Time")).alias("_on_time"),
                        F.count("delivery_status_x").alias("_with_status")))
    totals = (orders.groupBy(customer)
                    .agg(F.count("order_id").alias("orders"), F.coalesce(F.sum("_value"), F.lit(0.0)).alias("spend"),
                         F.avg("_value").alias("mean_order_value"), F.min("_first").alias("first_order"),
                         F.max("_last").alias("last_order"),
                         F.try_divide(F.sum("_on_time"), F.sum("_with_status")).alias("on_time_fraction")))
    favourite = (known.join(catalog.select("product_id", F.col("category").alias("_category")), "product_id")
                      .groupBy(customer, "_category").agg(F.count(F.lit(1)).alias("_lines"))
                      .groupBy(customer)
                      .agg(F.min_by("_category", F.struct(-F.col("_lines"), F.col("_category"))).alias("top_category")))
    micros = F.timestamp_diff("MICROSECOND", F.col("last_order"), wall_clock(as_of))
    return (totals.join(favourite, customer, "left")
                  .select(customer, "orders", "spend", "mean_order_value", "first_order", "last_order",
                          F.floor(micros / F.lit(86_400_000_000)).alias("days_since_last"),
                          "top_category", "on_time_fraction"))
