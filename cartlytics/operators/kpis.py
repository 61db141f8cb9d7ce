"""Headline KPIs of the executive pages.

Rates divide by all rows (nulls included), means skip nulls, and every
report is a single aggregate over the table, so each needs one scan with
map-side partial aggregation. Cut-offs that depend on the latest order time
are scalar subqueries evaluated once.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartlytics.functions import is_exactly, sum_or_zero, wall_clock

ON_TIME = "On Time"


def _pct(num: Column, den: Column) -> Column:
    return F.try_divide(num * F.lit(100.0), den)


def latest_time(df: DataFrame, ts: str = "order_date") -> Column:
    """The greatest ``ts`` as a scalar subquery."""
    return df.select(F.max(ts)).scalar()


def overview_kpis(df: DataFrame) -> DataFrame:
    """Rows, customers, latest promised delivery and the headline means."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("customer_id_x").alias("distinct_customers"),
        F.max("promised_delivery_time").alias("latest_promised"),
        F.avg("order_total").alias("mean_order_value"),
        F.avg("rating").alias("mean_rating"),
        F.avg("margin_percentage").alias("mean_margin_pct"),
        F.avg("distance_km").alias("mean_distance_km"),
        F.avg("delivery_time_minutes").alias("mean_delivery_minutes"),
    )


def kpi_growth(df: DataFrame, days: int = 30) -> DataFrame:
    """All-time figures against all-time-up-to-``days``-ago, with percent growth.

    This is a cumulative comparison (everything versus everything before the
    cut-off), the way the dashboard cards define "growth".
    """
    cutoff = latest_time(df) - F.expr(f"INTERVAL {int(days)} DAYS")
    prior = F.col("order_date") < cutoff
    ot = F.col("order_total")
    a = df.agg(
        sum_or_zero(ot).alias("rev_all"),
        F.coalesce(F.sum(F.when(prior, ot)), F.lit(0.0)).alias("rev_prior"),
        F.avg(ot).alias("aov_all"),
        F.avg(F.when(prior, ot)).alias("aov_prior"),
        F.count(F.lit(1)).alias("rows_all"),
        F.count_if(prior).alias("rows_prior"),
        F.avg("rating").alias("rating_all"),
        F.avg(F.when(prior, F.col("rating"))).alias("rating_prior"),
    )

    def growth(all_c: str, prior_c: str) -> Column:
        p = F.col(prior_c)
        return F.when(p > 0, (F.col(all_c) - p) * 100.0 / p).otherwise(F.lit(0.0))

    return a.select(
        F.col("rev_all").alias("revenue"),
        growth("rev_all", "rev_prior").alias("revenue_growth_pct"),
        F.col("aov_all").alias("mean_order_value"),
        growth("aov_all", "aov_prior").alias("aov_growth_pct"),
        F.col("rows_all").alias("rows"),
        growth("rows_all", "rows_prior").cast("double").alias("rows_growth_pct"),
        F.col("rating_all").alias("mean_rating"),
        (F.col("rating_all") - F.col("rating_prior")).alias("rating_change"),
    )


def recent_performance(df: DataFrame, days: int = 30) -> DataFrame:
    """Rows, revenue, mean order value and rating strictly after latest − ``days``."""
    cutoff = latest_time(df) - F.expr(f"INTERVAL {int(days)} DAYS")
    recent = df.where(F.col("order_date") > cutoff)
    return recent.agg(
        F.count(F.lit(1)).alias("rows"),
        sum_or_zero("order_total").alias("revenue"),
        F.avg("order_total").alias("mean_order_value"),
        F.avg("rating").alias("mean_rating"),
    )


def most_common_value(df: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    """The most frequent non-null value and its count; ties go to the smallest value."""
    return (df.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
              .orderBy(F.desc(count_name), F.asc(column)).limit(1))


def most_common_category(df: DataFrame) -> DataFrame:
    return most_common_value(df, "category")


def on_time_rate(df: DataFrame, status: str = "delivery_status_x") -> DataFrame:
    """Percent of all rows whose status is exactly ``On Time``."""
    a = df.agg(F.count_if(is_exactly(status, ON_TIME)).alias("on_time_rows"),
               F.count(F.lit(1)).alias("rows"))
    return a.select(_pct(F.col("on_time_rows"), F.col("rows")).alias("on_time_pct"), "on_time_rows", "rows")


def satisfaction_rate(df: DataFrame, min_rating: float = 4.0) -> DataFrame:
    """Percent of all rows rated ``min_rating`` or more (unrated rows count as not satisfied)."""
    a = df.agg(F.count_if(F.col("rating") >= min_rating).alias("satisfied_rows"),
               F.count(F.lit(1)).alias("rows"))
    return a.select(_pct(F.col("satisfied_rows"), F.col("rows")).alias("satisfaction_pct"),
                    "satisfied_rows", "rows")


def repeat_row_rate(df: DataFrame, customer: str = "customer_id_x") -> DataFrame:
    """Percent of rows beyond each customer's first row; all guests count as one customer."""
    a = df.agg(F.count(F.lit(1)).alias("rows"),
               (F.count_distinct(customer)
                + F.max(F.col(customer).isNull().cast("int"))).cast("long").alias("customers"))
    return a.select("rows", "customers",
                    _pct(F.col("rows") - F.col("customers"), F.col("rows")).alias("repeat_row_pct"))


def new_customers(df: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Distinct customers registered at or after ``as_of`` − ``days``; no upper bound."""
    start = as_of - timedelta(days=days)
    return (df.where(F.col("registration_date") >= wall_clock(start))
              .agg(F.count_distinct("customer_id_x").alias("new_customers")))


def customer_retention(df: DataFrame) -> DataFrame:
    """Customers with more than one distinct order, and with exactly one."""
    per_customer = (df.where(F.col("customer_id_x").isNotNull())
                      .groupBy("customer_id_x")
                      .agg(F.min("order_id").alias("first"), F.max("order_id").alias("last")))
    return per_customer.agg(
        F.count_if(F.col("first") < F.col("last")).alias("repeat_customers"),
        F.count_if(F.col("first") == F.col("last")).alias("single_order_customers"),
    )


def segment_stats(df: DataFrame) -> DataFrame:
    """Per customer segment: rows with an order value and their mean value."""
    return (df.where(F.col("customer_segment").isNotNull())
              .groupBy("customer_segment")
              .agg(F.count("order_total").alias("valued_rows"),
                   F.avg("order_total").alias("mean_order_value")))


def delivery_efficiency(df: DataFrame) -> DataFrame:
    """100 × mean of duration / (duration + |delay|), skipping null and 0/0 rows."""
    dur, delay = F.col("delivery_duration"), F.col("delivery_delay")
    ratio = F.try_divide(dur, dur + F.abs(delay))
    return df.agg((F.avg(ratio) * 100.0).alias("efficiency_pct"),
                  F.count(ratio).alias("rows_used"))


def yoy_revenue_growth(df: DataFrame, year: str = "order_year") -> DataFrame:
    """Revenue per year and percent change from the previous year present.

    The window runs over one row per year, never over order rows.
    """
    yearly = (df.where(F.col(year).isNotNull())
                .groupBy(year).agg(sum_or_zero("order_total").alias("revenue")))
    w = Window.orderBy(year)
    prev = F.lag("revenue").over(w)
    return yearly.select(
        F.col(year).cast("int").alias("order_year"), "revenue",
        F.when(prev != 0, (F.col("revenue") - prev) * 100.0 / prev).alias("growth_pct"))


def headline_figures(df: DataFrame, as_of: datetime, new_customer_days: int = 30,
                     min_rating: float = 4.0) -> DataFrame:
    """The table-wide headline figures in one aggregate pass.

    Rows, customers, means, on-time, satisfaction and repeat-row rates, new
    customers since ``as_of`` − ``new_customer_days`` and delivery efficiency,
    each defined as in its own operator above.
    """
    start = as_of - timedelta(days=new_customer_days)
    customer = F.col("customer_id_x")
    dur, delay = F.col("delivery_duration"), F.col("delivery_delay")
    ratio = F.try_divide(dur, dur + F.abs(delay))
    n = F.count(F.lit(1))
    customers = F.count_distinct(customer)
    a = df.agg(
        n.alias("total_rows"), customers.alias("distinct_customers"),
        F.avg("order_total").alias("mean_order_value"), F.avg("rating").alias("mean_rating"),
        F.avg("margin_percentage").alias("mean_margin_pct"), F.avg("distance_km").alias("mean_distance_km"),
        _pct(F.count_if(is_exactly("delivery_status_x", ON_TIME)), n).alias("on_time_pct"),
        _pct(F.count_if(F.col("rating") >= min_rating), n).alias("satisfaction_pct"),
        _pct(n - customers - F.max(customer.isNull().cast("int")), n).alias("repeat_row_pct"),
        F.count_distinct(F.when(F.col("registration_date") >= wall_clock(start), customer)).alias("new_customers"),
        (F.avg(ratio) * 100.0).alias("efficiency_pct"))
    return a
