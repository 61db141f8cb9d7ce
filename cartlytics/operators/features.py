"""Forecast feature tables built from a daily demand series.

Presets describe the feature sets used by the dashboards and the batch
backtest. Same-day features let rolling windows and covariates see the day
being predicted (the backtest's definition, kept for comparability);
``causal`` features use only values from before that day.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlytics.operators import timeseries as ts
from cartlytics.operators.cleaning import drop_incomplete


@dataclass(frozen=True)
class FeaturePreset:
    calendar: tuple[str, ...]
    lags: tuple[int, ...]
    windows: tuple[int, ...]
    stats: tuple[str, ...] = ("mean", "std")
    covariates: tuple[str, ...] = ()
    dense: bool = True
    fill: bool = False
    ratios: dict[str, str] = field(default_factory=dict)

    def feature_names(self) -> list[str]:
        names = list(self.calendar) + [f"lag_{k}" for k in self.lags]
        for n in self.windows:
            names += [f"rolling_{s}_{n}" for s in self.stats]
        return names + list(self.covariates) + list(self.ratios)


# The dashboard's model comparison.
COMPARE = FeaturePreset(("day_of_week", "month", "is_weekend"), (1, 7, 14, 21, 28), (7, 14, 28))
# The first dashboard and the holdout evaluation: empty days dropped, means only.
BASIC = FeaturePreset(("day_of_week", "month"), (1, 7, 14, 28), (7, 14, 28), ("mean",), dense=False)
# The batch backtest: calendar, lags, rolling statistics and same-day covariates.
BACKTEST = FeaturePreset(("day_of_week", "is_weekend", "month"), (1, 7, 14, 28), (7, 14, 28),
                         covariates=("avg_order_value", "total_items"))
# The exploration notebook's wide table: gaps filled, median-scaled covariates.
WIDE = FeaturePreset(("day_of_week", "is_weekend", "month", "day"), (1, 2, 3, 7, 14, 21, 28),
                     (3, 7, 14, 28), fill=True,
                     ratios={"aov_ratio": "avg_order_value", "items_ratio": "total_items"})


def feature_frame(daily: DataFrame, preset: FeaturePreset, keys: Sequence[str] = (),
                  causal: bool = False, label: str = "orders") -> DataFrame:
    """Features per date (and key) with the day's orders as ``label``.

    Rows with a null feature are dropped unless the preset fills gaps. With
    ``causal`` the rolling windows end at the previous row and covariates are
    the previous row's values.
    """
    out = ts.calendar_columns(daily, parts=preset.calendar)
    out = ts.add_lags(out, label, preset.lags, keys)
    out = ts.add_rolling(out, label, preset.windows, keys, preset.stats, include_current=not causal)
    if preset.covariates:
        w = ts.series_window(keys)
        out = out.withColumns({
            c: (F.lag(F.col(c).cast("double"), 1).over(w) if causal else F.col(c).cast("double"))
            for c in preset.covariates})
    if preset.ratios:
        out = ts.median_ratio(out, preset.ratios, keys)
    names = preset.feature_names()
    out = out.withColumn("label", F.col(label).cast("double"))
    if preset.fill:
        fill_cols = [n for n in names if n not in preset.calendar]
        out = ts.fill_forward_backward(out, fill_cols, keys)
    else:
        out = drop_incomplete(out, names)
    return out.select(*keys, "date", *names, "label")


def series_tail_state(features: DataFrame, daily: DataFrame, lags: Sequence[int] = (1, 7, 14, 28),
                      windows: Sequence[int] = (7, 14, 28), keys: Sequence[str] = ()) -> DataFrame:
    """The frozen inputs for a forecast after the last feature date.

    From the label series y: the k-th last value, and the mean and sample std
    of the last n values; a history shorter than k or n falls back to all of
    y. Covariates come from the daily series' last date.
    """
    w = ts.series_window(keys).orderBy(F.desc("date"))
    y = features.select(*keys, "date", "label").withColumn("_back", F.row_number().over(w))
    n = F.count(F.lit(1))
    aggs = [F.max("date").alias("last_date")]
    for k in lags:
        aggs.append(F.when(n >= k, F.max(F.when(F.col("_back") == k, F.col("label"))))
                    .otherwise(F.avg("label")).alias(f"lag_{k}"))
    for m in windows:
        recent = F.when(F.col("_back") <= m, F.col("label"))
        aggs.append(F.when(n >= m, F.avg(recent)).otherwise(F.avg("label")).alias(f"rolling_mean_{m}"))
        aggs.append(F.when(n >= m, F.stddev_samp(recent)).otherwise(F.stddev_samp("label"))
                    .alias(f"rolling_std_{m}"))
    state = y.groupBy(*keys).agg(*aggs)
    last_day = (daily.withColumn("_back", F.row_number().over(w)).where(F.col("_back") == 1)
                     .select(*keys, F.col("avg_order_value").cast("double").alias("avg_order_value"),
                             F.col("total_items").cast("double").alias("total_items")))
    if keys:
        return state.join(last_day, list(keys), "left")
    return state.select(
        "*", last_day.select("avg_order_value").scalar().alias("avg_order_value"),
        last_day.select("total_items").scalar().alias("total_items"))
