"""Plans derived from a forecast table ``(date, forecast)``.

Every business constant (buffer, band width, hours, productivity, lakh unit)
is a parameter. A forecast table has one row per future day, so it is small;
the fact table is touched only for historical averages and shares, each a
single aggregate. With ``keys`` (say, an area), the forecast table holds one
forecast per key and every key gets a plan of its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartlytics.functions import month_name, round_half_even, wall_clock, week_ending_sunday, weekday_name


def seasonal_naive(spark: SparkSession, orders: DataFrame, start: date, horizon: int = 240,
                   season: int = 28, ts: str = "order_date") -> DataFrame:
    """Repeat the last ``season`` days before ``start`` over ``horizon`` days.

    Only order rows inside that window are read (the filter reaches the
    scan); days without rows count 0.
    """
    lo = start - timedelta(days=season)
    window_rows = orders.where((F.col(ts) >= wall_clock(lo)) & (F.col(ts) < wall_clock(start)))
    counts = (window_rows.groupBy(F.to_date(ts).alias("_src"))
                         .agg(F.count("order_id").alias("_orders")))
    grid = spark.range(horizon).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"),
        F.date_add(F.lit(lo), (F.col("id") % season).cast("int")).alias("_src"))
    # The history side holds at most ``season`` rows.
    return (grid.join(F.broadcast(counts), "_src", "left")
                .select("date", F.coalesce(F.col("_orders"), F.lit(0)).cast("double").alias("forecast")))


def weekday_means(daily: DataFrame, keys: Sequence[str], first: Column, last: Column, horizon: int = 90,
                  weeks: int = 26, value: str = "orders") -> DataFrame:
    """Each key's mean of the same weekday over the last ``weeks`` weeks, for ``horizon`` days after ``last``.

    ``daily`` may leave out days without orders, which count 0 from ``first``
    on. Only sums per key and weekday are joined to the future dates.
    """
    recent = (daily.withColumns({"_last": last, "_first": first})
                   .where(F.col("date") > F.date_add("_last", -7 * weeks))
                   .groupBy(*keys, F.weekday("date").alias("_weekday")).agg(F.sum(value).alias("_sum")))
    grid = (daily.select(*keys).distinct().withColumns({"_last": last, "_first": first})
                 .select("*", F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))).alias("date")))
    weekday = F.weekday("date")
    # Days from the weekday's latest date in the history back to the first date.
    back = F.pmod(F.date_diff("date", "_last"), F.lit(7))
    span = F.date_diff("_last", "_first") - F.pmod(7 - back, F.lit(7))
    days = F.least(F.lit(weeks), F.floor(span / 7) + 1)
    return (grid.withColumn("_weekday", weekday).join(recent, [*keys, "_weekday"], "left")
                .select(*keys, "date", F.coalesce(F.try_divide(F.col("_sum").cast("double"), days), F.lit(0.0))
                        .alias("forecast")))


def monthly_plan(fc: DataFrame, mean_values: DataFrame, keys: Sequence[str], buffer_pct: float = 20.0,
                 hours_per_order: float = 1.8, hours_per_person: float = 160.0) -> DataFrame:
    """Stock, staff and revenue per key and forecast month; ``mean_values`` holds each key's mean order value."""
    total = F.col("forecast_orders")
    monthly = fc.groupBy(*keys, F.last_day("date").alias("month_end")).agg(
        F.count(F.lit(1)).cast("int").alias("days"), F.sum("forecast").alias("forecast_orders"))
    return monthly.join(mean_values, list(keys), "left").select(
        *keys, "month_end", "days", "forecast_orders",
        (total * (1 + buffer_pct / 100.0) / F.col("days")).alias("daily_stock"),
        round_half_even(total * hours_per_order / hours_per_person).alias("required_staff"),
        (total * F.col("mean_value")).alias("revenue"))


def stock_bands(fc: DataFrame, buffer_pct: float = 20.0, band_pct: float = 5.0, digits: int = 1,
                value: str = "forecast", keys: Sequence[str] = ()) -> DataFrame:
    """Forecast with safety stock and fixed ± bands, each rounded after multiplying."""
    f = F.col(value)
    b, w = buffer_pct / 100.0, band_pct / 100.0
    return fc.select(*keys, "date", round_half_even(f, digits).alias("forecast"),
                     round_half_even(f * (1 + b), digits).alias("safety_stock"),
                     round_half_even(f * (1 - w), digits).alias("lower_bound"),
                     round_half_even(f * (1 + w), digits).alias("upper_bound"))


def forecast_bands(fc: DataFrame, band_pct: float = 10.0, value: str = "forecast") -> DataFrame:
    """Unrounded fixed percentage bands around the forecast."""
    w = band_pct / 100.0
    return fc.withColumns({"lower": F.col(value) * (1 - w), "upper": F.col(value) * (1 + w)})


def _with_mean_value(fc: DataFrame, orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The forecast with the mean order value of its key's order rows (of all rows without keys)."""
    if not keys:
        return fc.withColumn("_mean_value", orders.select(F.avg("order_total")).scalar())
    return fc.join(orders.groupBy(*keys).agg(F.avg("order_total").alias("_mean_value")), list(keys), "left")


def forecast_revenue(fc: DataFrame, orders: DataFrame, value: str = "forecast", keys: Sequence[str] = ()) -> DataFrame:
    """Revenue per forecast day at the historical mean order value."""
    return _with_mean_value(fc, orders, keys).select(
        *keys, "date", F.col(value).alias("forecast"), (F.col(value) * F.col("_mean_value")).alias("revenue"))


def forecast_summary(fc: DataFrame, orders: DataFrame, value: str = "forecast", keys: Sequence[str] = ()) -> DataFrame:
    """Mean, total and peak demand, the earliest peak date and expected revenue."""
    f, mean_value = F.col(value), F.col("_mean_value")
    a = _with_mean_value(fc.groupBy(*keys).agg(F.avg(f).alias("mean_forecast"), F.sum(f).alias("total_forecast"),
               F.max(f).alias("peak_forecast"),
               F.min_by("date", F.struct((-f).alias("nf"), F.col("date"))).alias("peak_date"),
               F.count(F.lit(1)).alias("_days")), orders, keys)
    return a.select(*keys, "mean_forecast", "total_forecast", "peak_forecast", "peak_date",
                    (F.col("total_forecast") * mean_value).alias("expected_revenue"),
                    F.try_divide(F.col("total_forecast") * mean_value, F.col("_days")).alias("revenue_per_day"))


def daily_staffing(fc: DataFrame, hours: float = 14.0, orders_per_person_hour: float = 5.0,
                   minimum: float = 2.0, value: str = "forecast", keys: Sequence[str] = ()) -> DataFrame:
    """Recommended staff (with a floor) and peak staff from forecast demand."""
    a = fc.groupBy(*keys).agg(F.avg(value).alias("m"), F.max(value).alias("p"))
    return a.select(*keys, (F.col("m") / hours).alias("orders_per_hour"),
                    F.greatest(F.lit(minimum), F.col("m") / hours / orders_per_person_hour).alias("staff_required"),
                    (F.col("p") / hours / orders_per_person_hour).alias("peak_staff"))


def category_allocation(fc: DataFrame, orders: DataFrame, k: int = 5, value: str = "forecast") -> DataFrame:
    """Split total forecast demand over the top ``k`` categories by share of rows."""
    total = fc.select(F.sum(value)).scalar()
    known = orders.where(F.col("category").isNotNull())
    n = known.select(F.count(F.lit(1))).scalar()
    shares = (known.groupBy("category").agg(F.count(F.lit(1)).alias("_rows"))
                   .select("category", (F.col("_rows") / n).alias("share")))
    order = [F.desc("share"), F.asc("category")]
    top = shares.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "category",
                      "share", round_half_even(total * F.col("share")).alias("allocated_units"))


def monthly_staffing(fc: DataFrame, buffer_pct: float = 20.0, hours_per_order: float = 1.8,
                     hours_per_person: float = 160.0, value: str = "forecast",
                     keys: Sequence[str] = ()) -> DataFrame:
    """Monthly demand with required and current staff; partial months count as whole."""
    f = F.col(value)
    monthly = fc.groupBy(*keys, F.last_day("date").alias("month_end")).agg(
        F.sum(f).alias("forecast_total"), F.avg(f * (1 + buffer_pct / 100.0)).alias("mean_safety_stock"),
        F.count(F.lit(1)).cast("int").alias("days_in_period"))
    # One row per key and forecast month: each window sees only a handful of rows.
    increase = 100.0 * (F.try_divide(F.col("forecast_total"), F.avg("forecast_total").over(Window.partitionBy(*keys))) - 1)
    required = round_half_even(F.col("forecast_total") * hours_per_order / hours_per_person)
    return (monthly.withColumn("staff_increase_pct", increase)
                   .withColumn("required_staff", required)
                   .withColumn("current_staff",
                               round_half_even(F.try_divide(F.col("required_staff"),
                                                            1 + F.col("staff_increase_pct") / 100.0)))
                   .select(*keys, "month_end", "forecast_total", "mean_safety_stock", "days_in_period",
                           "staff_increase_pct", "required_staff", "current_staff"))


def hiring_plan(monthly: DataFrame, day_share: float = 0.6, keys: Sequence[str] = ()) -> DataFrame:
    """Peak month, its increase, temporary hires, training month and shift split."""
    peak = F.min_by(F.struct("month_end", "staff_increase_pct", "required_staff"),
                    F.struct(-F.col("staff_increase_pct"), F.col("month_end")))
    a = monthly.groupBy(*keys).agg(peak.alias("pk"), F.max("required_staff").alias("_max"), F.min("required_staff").alias("_min"))
    return a.select(*keys, month_name("pk.month_end").alias("peak_month"),
                    F.col("pk.staff_increase_pct").cast("long").alias("peak_increase_pct"),
                    (F.col("_max") - F.col("_min")).cast("long").alias("new_hires"),
                    month_name(F.add_months("pk.month_end", -1)).alias("training_month"),
                    (F.col("pk.required_staff") * day_share).cast("long").alias("day_staff"),
                    (F.col("pk.required_staff") * (1 - day_share)).cast("long").alias("night_staff"))


def inventory_plan(fc: DataFrame, buffer: float = 0.2, hours_per_order: float = 1.8,
                   value: str = "forecast", keys: Sequence[str] = ()) -> DataFrame:
    """Extra units, peak week and its staff-hours, daily safety stock and restock interval."""
    f = F.col(value)
    weekly = fc.groupBy(*keys, week_ending_sunday("date").alias("week_end")).agg(
        F.sum(f).alias("weekly_orders"), F.avg(f * (1 + buffer)).alias("weekly_stock"))
    peak = F.min_by(F.struct("week_end", "weekly_orders"),
                    F.struct(-F.col("weekly_orders"), F.col("week_end")))
    a = weekly.groupBy(*keys).agg(peak.alias("pk"), F.avg("weekly_stock").alias("daily_safety_stock"),
                                  F.sum("weekly_orders").alias("_total"))
    return a.select(*keys, (F.col("_total") * buffer).cast("long").alias("extra_units"),
                    F.col("pk.week_end").alias("peak_week_end"),
                    F.col("pk.weekly_orders").alias("peak_week_orders"),
                    (F.col("pk.weekly_orders") * hours_per_order).cast("long").alias("peak_week_staff_hours"),
                    "daily_safety_stock",
                    F.lit(int(7 / (1 + buffer))).cast("int").alias("restock_every_days"))


def revenue_outlook(fc: DataFrame, daily: DataFrame, unit: float = 100_000.0, value: str = "forecast") -> DataFrame:
    """Forecast revenue in lakhs at the latest and at the average daily order value."""
    last_value = daily.select(F.max_by("avg_order_value", "date")).scalar()
    mean_value = daily.select(F.avg("avg_order_value")).scalar()
    monthly = fc.groupBy(F.last_day("date").alias("month_end")).agg(F.sum(value).alias("m"))
    total = fc.select(F.sum(value)).scalar()
    a = monthly.agg(F.min_by("month_end", F.struct(-F.col("m"), F.col("month_end"))).alias("pk"),
                    F.max("m").alias("mx"), F.min("m").alias("mn"))
    return a.select((total * last_value / unit).alias("total_lakhs"),
                    month_name("pk").alias("peak_month"),
                    (F.col("mx") * last_value / unit).alias("peak_month_lakhs"),
                    (F.col("mn") * mean_value / unit).alias("monthly_min_lakhs"),
                    (F.col("mx") * mean_value / unit).alias("monthly_max_lakhs"))


def promotion_days(fc: DataFrame, k: int = 2, value: str = "forecast", keys: Sequence[str] = ()) -> DataFrame:
    """Mean forecast per weekday; the ``k`` lowest are best for discounts, the ``k`` highest worst."""
    by_day = fc.groupBy(*keys, weekday_name("date").alias("weekday")).agg(F.avg(value).alias("mean_forecast"))
    # At most seven rows a key.
    best = F.row_number().over(Window.partitionBy(*keys).orderBy(F.asc("mean_forecast"), F.asc("weekday")))
    worst = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("mean_forecast"), F.asc("weekday")))
    return by_day.select(*keys, "weekday", "mean_forecast",
                         F.when(best <= k, best).cast("int").alias("best_rank"),
                         F.when(worst <= k, worst).cast("int").alias("worst_rank"))


def demand_volatility(fc: DataFrame, value: str = "forecast", keys: Sequence[str] = ()) -> DataFrame:
    """Peak uplift over the mean, the peak's weekday and the relative spread, truncated."""
    f = F.col(value)
    a = fc.groupBy(*keys).agg(F.max(f).alias("mx"), F.avg(f).alias("mean"), F.stddev_samp(f).alias("sd"),
               F.min_by("date", F.struct(-f, F.col("date"))).alias("peak_date"))
    return a.select(*keys, (100.0 * (F.try_divide(F.col("mx"), F.col("mean")) - 1)).cast("long").alias("peak_uplift_pct"),
                    weekday_name("peak_date").alias("peak_weekday"),
                    F.try_divide(100.0 * F.col("sd"), F.col("mean")).cast("long").alias("variance_pct"))


def recommended_stock(fc: DataFrame, band_pct: float = 10.0, value: str = "forecast",
                      keys: Sequence[str] = ()) -> DataFrame:
    """Weekly demand with ± bands and stock equal to the rounded upper band."""
    w = band_pct / 100.0
    weekly = fc.groupBy(*keys, week_ending_sunday("date").alias("ds")).agg(F.sum(value).alias("yhat"))
    return weekly.select(*keys, "ds", "yhat", (F.col("yhat") * (1 - w)).alias("yhat_lower"),
                         (F.col("yhat") * (1 + w)).alias("yhat_upper"),
                         round_half_even(F.col("yhat") * (1 + w)).alias("recommended_stock"))


def actual_forecast_timeline(history: DataFrame, fc: DataFrame, actual: str = "orders",
                             value: str = "forecast", keys: Sequence[str] = ()) -> DataFrame:
    """History and forecast stacked; each side leaves the other's value null."""
    h = history.select(*keys, "date", F.lit("history").alias("kind"), F.col(actual).cast("double").alias("actual"))
    f = fc.select(*keys, "date", F.lit("forecast").alias("kind"), F.col(value).cast("double").alias("forecast"))
    return h.unionByName(f, allowMissingColumns=True).select(*keys, "date", "kind", "actual", "forecast")


def safety_stock(fc: DataFrame, buffer_pct: float = 20.0, value: str = "forecast") -> DataFrame:
    """The whole stock level: forecast × (1 + buffer)."""
    return fc.withColumn("safety_stock", F.col(value) * (1 + buffer_pct / 100.0))


def actual_vs_forecast(history: DataFrame, fc: DataFrame, keys: tuple[str, ...] = (),
                       actual: str = "orders", value: str = "forecast") -> DataFrame:
    """Actual and forecast side by side on the dates both have."""
    return (history.select(*keys, "date", F.col(actual).cast("double").alias("actual"))
                   .join(fc.select(*keys, "date", F.col(value).alias("forecast")), [*keys, "date"], "inner"))


def common_dates(history: DataFrame, fc: DataFrame) -> DataFrame:
    """Dates present in both tables."""
    return history.select("date").intersect(fc.select("date"))
