"""Daily, weekly and monthly demand series and their window features.

A series has one row per key and calendar date. Aggregation to days happens
first (map-side partial aggregation, so busy days and hot customers cost
nothing extra); every window afterwards runs over one row per day, partitioned
by the series keys. With no keys the series is a single small partition of
daily rows, never of order rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from cartlytics.functions import sum_or_zero, wall_clock, week_ending_sunday


def series_window(keys: Sequence[str] = (), order: str = "date") -> WindowSpec:
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(order)


# ---------------------------------------------------------------- calendars

def dense_dates(df: DataFrame, keys: Sequence[str] = (), date_col: str = "date",
                step_days: int = 1, start: Column | None = None, end: Column | None = None) -> DataFrame:
    """Every date from the first to the last date of ``df`` (for each key).

    Bounds are scalar subqueries over the whole table, so every key's
    calendar spans the same range. Each key row expands its own calendar with
    ``sequence``; no join pairs keys with dates.
    """
    lo = start if start is not None else df.select(F.min(date_col)).scalar()
    hi = end if end is not None else df.select(F.max(date_col)).scalar()
    dates = F.explode(F.sequence(lo, hi, F.expr(f"INTERVAL {int(step_days)} DAYS"))).alias(date_col)
    if keys:
        return df.select(*keys).distinct().select(*keys, dates)
    return df.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0).select(dates)


def densify(series: DataFrame, keys: Sequence[str] = (), date_col: str = "date",
            fills: dict[str, object] | None = None, step_days: int = 1,
            start: Column | None = None, end: Column | None = None) -> DataFrame:
    """Add the missing dates of each key's range; ``fills`` gives values for empty rows."""
    grid = dense_dates(series, keys, date_col, step_days, start, end)
    out = grid.join(series, [*keys, date_col], "left")
    if fills:
        out = out.fillna(fills)
    return out.select(*series.columns)


# ---------------------------------------------------------------- series

def _dated(df: DataFrame, ts: str) -> DataFrame:
    return df.where(F.col(ts).isNotNull()).withColumn("date", F.to_date(ts))


def daily_totals(df: DataFrame, keys: Sequence[str] = (), ts: str = "order_date",
                 whole_range_of: DataFrame | None = None) -> DataFrame:
    """Orders (non-null ids) and revenue per day, every day of the range, empty days 0.

    With ``whole_range_of`` every key spans the first to the last date of that
    table instead of the keyed rows' own range.
    """
    rows = df.where(F.col(keys[0]).isNotNull()) if keys else df
    daily = (_dated(rows, ts).groupBy(*keys, "date")
             .agg(F.count("order_id").alias("orders"), sum_or_zero("order_total").alias("revenue")))
    start = end = None
    if whole_range_of is not None:
        start = whole_range_of.select(F.to_date(F.min(ts))).scalar()
        end = whole_range_of.select(F.to_date(F.max(ts))).scalar()
    return densify(daily, keys, fills={"orders": 0, "revenue": 0.0}, start=start, end=end)


def daily_demand(df: DataFrame, keys: Sequence[str] = (), ts: str = "order_date",
                 drop_empty: bool = False) -> DataFrame:
    """Orders, mean order value and items per day.

    Dense by default (empty days: 0 orders, null mean, 0 items); with
    ``drop_empty`` only days that have rows are kept.
    """
    daily = (_dated(df, ts).groupBy(*keys, "date")
             .agg(F.count("order_id").alias("orders"),
                  F.avg("order_total").alias("avg_order_value"),
                  sum_or_zero("quantity").alias("total_items")))
    if drop_empty:
        return daily
    return densify(daily, keys, fills={"orders": 0, "total_items": 0.0})


def weekly_totals(df: DataFrame, keys: Sequence[str] = (), ts: str = "order_date") -> DataFrame:
    """Orders, revenue and mean rating per Monday-Sunday week, labelled by the Sunday."""
    weekly = (df.where(F.col(ts).isNotNull())
                .groupBy(*keys, week_ending_sunday(ts).alias("week_end"))
                .agg(F.count("order_id").alias("orders"), sum_or_zero("order_total").alias("revenue"),
                     F.avg("rating").alias("mean_rating")))
    return densify(weekly, keys, "week_end", {"orders": 0, "revenue": 0.0}, step_days=7)


def period_rollup(series: DataFrame, period: str, sums: Sequence[str] = (), means: Sequence[str] = (),
                  keys: Sequence[str] = (), date_col: str = "date") -> DataFrame:
    """Weekly (Sunday label) or monthly (last-day label) sums and means of a daily series.

    Partial periods stay, with ``days_in_period`` counting the series days inside.
    """
    label = {"week": week_ending_sunday(date_col), "month": F.last_day(date_col)}[period]
    name = "week_end" if period == "week" else "month_end"
    aggs = [F.sum(c).alias(c) for c in sums] + [F.avg(c).alias(c) for c in means]
    return series.groupBy(*keys, label.alias(name)).agg(
        *aggs, F.count(F.lit(1)).cast("int").alias("days_in_period"))


def monthly_totals(df: DataFrame, keys: Sequence[str] = (), ts: str = "order_date") -> DataFrame:
    """Monthly orders and revenue from the dense daily series, with days covered."""
    out = period_rollup(daily_totals(df, keys, ts), "month", sums=["orders", "revenue"], keys=keys)
    return out.select(*keys, "month_end", F.col("orders").cast("long").alias("orders"),
                      "revenue", "days_in_period")


# ---------------------------------------------------------------- window features

def add_lags(series: DataFrame, column: str, lags: Sequence[int], keys: Sequence[str] = (),
             prefix: str = "lag_") -> DataFrame:
    """Value ``k`` rows earlier, as doubles."""
    w = series_window(keys)
    return series.withColumns({f"{prefix}{k}": F.lag(F.col(column).cast("double"), k).over(w) for k in lags})


def rolling_frame(keys: Sequence[str], n: int, include_current: bool = True) -> WindowSpec:
    w = series_window(keys)
    return w.rowsBetween(1 - n, 0) if include_current else w.rowsBetween(-n, -1)


def add_rolling(series: DataFrame, column: str, windows: Sequence[int], keys: Sequence[str] = (),
                stats: Sequence[str] = ("mean", "std"), include_current: bool = True) -> DataFrame:
    """Mean and sample std of ``n`` rows ending at (or just before) each row.

    Null until the frame holds ``n`` values.
    """
    cols: dict[str, Column] = {}
    v = F.col(column).cast("double")
    for n in windows:
        frame = rolling_frame(keys, n, include_current)
        full = F.count(v).over(frame) == n
        if "mean" in stats:
            cols[f"rolling_mean_{n}"] = F.when(full, F.avg(v).over(frame))
        if "std" in stats:
            cols[f"rolling_std_{n}"] = F.when(full, F.stddev_samp(v).over(frame))
    return series.withColumns(cols)


def fill_forward_backward(series: DataFrame, columns: Sequence[str], keys: Sequence[str] = (),
                          backward: bool = True) -> DataFrame:
    """Carry the last non-null value forward; leading nulls take the first non-null value."""
    w = series_window(keys)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = {}
    for c in columns:
        fwd = F.last(c, ignorenulls=True).over(running)
        cols[c] = F.coalesce(fwd, F.first(c, ignorenulls=True).over(whole)) if backward else fwd
    return series.withColumns(cols)


def median_ratio(series: DataFrame, columns: dict[str, str], keys: Sequence[str] = ()) -> DataFrame:
    """Each column divided by its whole-series median (mean of the two middle values)."""
    if not keys:
        return series.withColumns({
            name: F.try_divide(F.col(src), series.select(F.median(src)).scalar())
            for name, src in columns.items()})
    meds = series.groupBy(*keys).agg(*[F.median(src).alias(f"_med_{src}") for src in columns.values()])
    joined = series.join(meds, list(keys), "left")
    out = joined.withColumns({name: F.try_divide(F.col(src), F.col(f"_med_{src}"))
                              for name, src in columns.items()})
    return out.drop(*[f"_med_{src}" for src in columns.values()])


def calendar_columns(series: DataFrame, date_col: str = "date", parts: Sequence[str] = (
        "day_of_week", "is_weekend", "month")) -> DataFrame:
    d = F.col(date_col)
    exprs = {
        "day_of_week": F.weekday(d).cast("int"),
        "is_weekend": (F.weekday(d) >= 5).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
    }
    return series.withColumns({p: exprs[p] for p in parts})


# ---------------------------------------------------------------- decomposition

def seasonal_decompose(series: DataFrame, value: str = "orders", period: int = 7,
                       keys: Sequence[str] = ()) -> DataFrame:
    """Additive decomposition with a centred moving-average trend.

    The seasonal part is the mean detrended value per phase (row position mod
    period), centred on zero; the residual is what remains. Phase means are at
    most ``period`` rows per key and join back by broadcast.
    """
    if period % 2 == 0:
        raise ValueError("an odd period keeps the moving average centred")
    half = period // 2
    w = series_window(keys)
    v = F.col(value).cast("double")
    frame = w.rowsBetween(-half, half)
    base = series.select(
        *keys, "date", v.alias("orders"),
        F.when(F.count(v).over(frame) == period, F.avg(v).over(frame)).alias("trend"),
        ((F.row_number().over(w) - 1) % period).alias("_phase"))
    phases = (base.groupBy(*keys, "_phase")
                  .agg(F.avg(F.col("orders") - F.col("trend")).alias("_m")))
    centred = phases.withColumn("_seasonal", F.col("_m") - F.avg("_m").over(Window.partitionBy(*keys)))
    # Without keys the phase table has exactly ``period`` rows, a proven bound.
    small = centred.select(*keys, "_phase", "_seasonal")
    out = base.join(small if keys else F.broadcast(small), [*keys, "_phase"], "left")
    return out.select(*keys, "date", "orders", "trend", F.col("_seasonal").alias("seasonal"),
                      (F.col("orders") - F.col("trend") - F.col("_seasonal")).alias("resid"))


def category_sales_trend(df: DataFrame, category: str, since, daily: bool = False,
                         ts: str = "promised_delivery_time") -> DataFrame:
    """Revenue of one exact category by promised-delivery day or month since ``since``.

    Periods without rows are absent (no gap filling); there is no upper bound.
    """
    rows = df.where((F.col("category") == category) & (F.col(ts) >= wall_clock(since)))
    period = F.date_format(ts, "yyyy-MM-dd" if daily else "yyyy-MM")
    return rows.groupBy(period.alias("period")).agg(sum_or_zero("order_total").alias("revenue"))


def daily_promo_orders(df: DataFrame, ratio: float = 0.9, keys: Sequence[str] = (), ts: str = "order_date") -> DataFrame:
    """Per day: orders, mean order value and rows priced below ``ratio`` × the table's mean list price.

    The mean list price is one scalar over the whole table; empty days are
    kept with zero counts.
    """
    mean_mrp = df.select(F.avg("mrp")).scalar()
    daily = (_dated(df, ts).groupBy(*keys, "date")
             .agg(F.count("order_id").alias("orders"), F.avg("order_total").alias("avg_order_value"),
                  F.count_if(F.col("order_total") < ratio * mean_mrp).alias("promo_orders")))
    return densify(daily, keys, fills={"orders": 0, "promo_orders": 0})
