"""Forecast pipelines: holdout and cross-validated backtests, frozen and
recursive forecasts, model comparison, and a pooled model over many series.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartlytics.operators import features as feat
from cartlytics.operators import modeling, models
from cartlytics.operators import timeseries as ts
from cartlytics.session import materialize

GBT_SETTINGS = {
    # trees, depth, learning rate
    "holdout": (200, 5, 0.1),
    "backtest": (200, 5, 0.05),
    "recursive": (200, 5, 0.1),
    "dashboard": (100, 3, 0.1),
}
CANDIDATE_PRIORITY = ("gbt", "random_forest", "linear")
METRIC_COLUMNS = ["r2", "adj_r2", "mae", "mse", "rmse", "mape", "explained_variance", "max_error"]


def _estimator(name: str):
    if name == "gbt":
        return models.gbt(*GBT_SETTINGS["dashboard"])
    if name == "random_forest":
        return models.random_forest(50)
    if name == "linear":
        return models.least_squares()
    raise ValueError(name)


# ---------------------------------------------------------------- holdout

@dataclass
class HoldoutResult:
    metrics: DataFrame
    predictions: DataFrame
    model: object
    scaler: models.Scaler


def holdout_evaluation(ff: DataFrame, names: Sequence[str], estimator, scale: bool = True,
                       train_fraction: float = 0.8) -> HoldoutResult:
    """Fit on the first dates, score the rest, and report eight metrics."""
    split = modeling.chronological_split(ff, train_fraction)
    train = F.col("split") == "train"
    scaler = models.fit_scaler(split, names, train) if scale else models.identity_scaler(names)
    scaled = scaler.apply(split, names)
    model = models.fit(estimator, scaled.where(train), names)
    pred = models.predict(model, scaled.where(~train), names, ["date", F.col("label").alias("actual")])
    n_train = split.where(train).select(F.count(F.lit(1))).scalar()
    metrics = modeling.regression_metrics(pred.withColumn("_g", F.lit(1)), ["_g"], len(names))
    metrics = metrics.select(n_train.cast("long").alias("n_train"), F.col("n").alias("n_test"), *METRIC_COLUMNS)
    return HoldoutResult(metrics, pred, model, scaler)


# ---------------------------------------------------------------- cross-validation

def cross_validate(ff: DataFrame, names: Sequence[str], trees: int, depth: int, rate: float,
                   n_splits: int = 5, parallelism: int = 5) -> DataFrame:
    """Out-of-fold predictions (fold, date, actual, predicted) of expanding-window folds.

    Each fold refits the scaler and the model on its own training rows; the
    fits run concurrently.
    """
    folds = modeling.expanding_folds(ff, n_splits)

    def run(j: int):
        def job():
            rows = ff.join(folds.where(F.col("fold") == j), "date")
            train = F.col("role") == "train"
            scaler = models.fit_scaler(rows, names, train)
            scaled = scaler.apply(rows, names)
            model = models.fit(models.gbt(trees, depth, rate), scaled.where(train), names)
            return models.predict(model, scaled.where(~train), names,
                                  [F.lit(j).cast("int").alias("fold"), "date", F.col("label").alias("actual")])
        return job

    preds = models.fit_many([run(j) for j in range(1, n_splits + 1)], parallelism)
    out = preds[0]
    for p in preds[1:]:
        out = out.unionByName(p)
    return out


def fold_metrics(oof: DataFrame) -> DataFrame:
    """Per fold n_test, R², MAE, MAPE and RMSE, plus fold 0 with their unweighted means."""
    m = modeling.regression_metrics(oof, ["fold"], 1).select(
        "fold", F.col("n").alias("n_test"), "r2", "mae", "mape", "rmse")
    # One row per fold: the mean row is an aggregate over a handful of rows.
    mean = m.agg(F.lit(0).cast("int").alias("fold"), F.avg("n_test").cast("long").alias("n_test"),
                 F.avg("r2").alias("r2"), F.avg("mae").alias("mae"), F.avg("mape").alias("mape"),
                 F.avg("rmse").alias("rmse"))
    return m.unionByName(mean)


# ---------------------------------------------------------------- frozen forecast

def frozen_forecast(ff: DataFrame, daily: DataFrame, names: Sequence[str], preset: feat.FeaturePreset,
                    trees: int, depth: int, rate: float, horizon: int = 240, keys: Sequence[str] = ()) -> DataFrame:
    """Refit on all feature rows, then predict ``horizon`` future dates at once.

    Only calendar features change; every other feature keeps its value from
    the series' tail state. A covariate that the last day lacks keeps its last
    known value. With ``keys``, features and orders are standardised per
    series and one model serves them all.
    """
    own = list(keys)
    if not own:  # a single series
        own, ff, daily = ["_series"], ff.withColumn("_series", F.lit(0)), daily.withColumn("_series", F.lit(0))
    spread = {c: F.stddev_pop(F.col(c).cast("double")) for c in [*names, "label"]}
    last = {c: F.max_by(c, "date").alias(f"_last_{c}") for c in preset.covariates}
    scales = materialize(ff.groupBy(*own).agg(
        *[F.avg(c).alias(f"_mean_{c}") for c in spread],
        *[F.when(s > 0, s).otherwise(1.0).alias(f"_std_{c}") for c, s in spread.items()], *last.values()))

    def scaled(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return df.join(scales, own).withColumns({c: (F.col(c) - F.col(f"_mean_{c}")) / F.col(f"_std_{c}") for c in columns})

    model = models.fit(models.gbt(trees, depth, rate), scaled(ff, [*names, "label"]), names)
    state = feat.series_tail_state(ff, daily, preset.lags, preset.windows, own).join(scales.select(*own, *[f"_last_{c}" for c in last]), own)
    state = state.withColumns({c: F.coalesce(c, f"_last_{c}") for c in last}).drop(*[f"_last_{c}" for c in last])
    future = state.select(
        F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon))).alias("date"),
        *[c for c in state.columns if c != "last_date"])
    future = scaled(ts.calendar_columns(future, parts=preset.calendar), names)
    scored = models.predict(model, future, names, [*own, "date", "_mean_label", "_std_label"])
    return scored.select(*keys, "date", (F.col("predicted") * F.col("_std_label") + F.col("_mean_label")).alias("forecast"))


# ---------------------------------------------------------------- recursive forecast

def fit_recursive_model(ff: DataFrame, names: Sequence[str], estimator, scale: bool):
    scaler = models.fit_scaler(ff, names) if scale else models.identity_scaler(names)
    model = models.fit(estimator, scaler.apply(ff, names), names)
    return model, scaler


def recursive_from_model(history: DataFrame, model, scaler: models.Scaler, names: Sequence[str],
                         horizon: int, floor: float | None = None, keys: Sequence[str] = (),
                         value: str = "orders", level_window: int | None = None,
                         level_floor: float = 1.0) -> DataFrame:
    spark = history.sparkSession
    scorer = models.export_scorer(spark, model)
    spec = models.recursive_spec(names, scaler, floor, level_window, level_floor)
    return models.recursive_forecast(history, scorer, spec, horizon, keys, value)


# ---------------------------------------------------------------- model comparison

def compare_candidates(ff: DataFrame, names: Sequence[str], train_fraction: float = 0.8,
                       candidates: Sequence[str] = CANDIDATE_PRIORITY):
    """Fit every candidate on the training dates (unscaled) and score the holdout.

    Returns (metrics per candidate, best candidate name, fitted models by name).
    """
    split = modeling.chronological_split(ff, train_fraction)
    train = F.col("split") == "train"

    def job(name):
        return lambda: models.fit(_estimator(name), split.where(train), names)

    fitted = dict(zip(candidates, models.fit_many([job(c) for c in candidates], len(candidates))))
    preds = None
    for name, model in fitted.items():
        p = models.predict(model, split.where(~train), names,
                           [F.lit(name).alias("model"), "date", F.col("label").alias("actual")])
        preds = p if preds is None else preds.unionByName(p)
    metrics = modeling.regression_metrics(preds, ["model"], len(names))
    rank = F.array_position(F.array(*[F.lit(c) for c in candidates]), F.col("model"))
    best = metrics.agg(F.min_by("model", F.struct("mape", rank)).alias("m")).first()["m"]
    return metrics, best, fitted


# ---------------------------------------------------------------- pooled series model

POOLED_PRESET = feat.FeaturePreset(("day_of_week", "is_weekend", "month"), (1, 7, 14, 21, 28), (7, 14, 28),
                                   ("mean",))


def pooled_series_forecast(daily: DataFrame, keys: Sequence[str], history_end: date, horizon: int = 28,
                           trees: int = 60, depth: int = 5, rate: float = 0.1, level_days: int = 28,
                           level_floor: float = 0.25, estimator=None) -> DataFrame:
    """One boosted model for many daily series, rolled forward per series.

    Every feature is causal: lags and rolling means end the day before the
    date predicted. Each row is expressed relative to its own level, the mean
    of the ``level_days`` days before it (at least ``level_floor``), so one
    model serves series of very different size and no row sees a later value.
    The recursion recomputes the level from history and predictions;
    forecasts are floored at zero.
    """
    known = daily.where(F.col("date") <= F.lit(history_end))
    hist = materialize(extend_with_zeros(known, keys, history_end))
    ff = feat.feature_frame(hist, POOLED_PRESET, keys, causal=True, label="orders")
    names = POOLED_PRESET.feature_names()
    level = F.greatest(F.col(f"rolling_mean_{level_days}"), F.lit(float(level_floor)))
    relative = [n for n in names if n.startswith(("lag_", "rolling_"))]
    ff = ff.withColumn("_level", level).withColumns(
        {**{n: F.col(n) / F.col("_level") for n in relative}, "label": F.col("label") / F.col("_level")})
    model = models.fit(estimator or models.gbt(trees, depth, rate), ff, names)
    return recursive_from_model(hist, model, models.identity_scaler(names), names, horizon, floor=0.0,
                                keys=keys, level_window=level_days, level_floor=level_floor)


def extend_with_zeros(daily: DataFrame, keys: Sequence[str], end: date) -> DataFrame:
    """Days without orders from the day after each series' last one up to ``end``."""
    missing = (daily.groupBy(*keys).agg(F.max("date").alias("_last")).where(F.col("_last") < F.lit(end))
                    .select(*keys, F.explode(F.sequence(F.date_add("_last", 1), F.lit(end))).alias("date"),
                            F.lit(0).cast(daily.schema["orders"].dataType).alias("orders")))
    return daily.unionByName(missing, allowMissingColumns=True)


def seasonal_repeat(daily: DataFrame, keys: Sequence[str], history_end: date, horizon: int = 28,
                    season: int = 28) -> DataFrame:
    """Each series' last ``season`` days repeated forward: the naive benchmark."""
    start = history_end + timedelta(days=1)
    src = F.date_add(F.lit(start - timedelta(days=season)), ((F.col("_i")) % season).cast("int"))
    grid = (daily.select(*keys).distinct()
                 .select(*keys, F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("_i"))
                 .select(*keys, F.date_add(F.lit(start), F.col("_i").cast("int")).alias("date"), src.alias("_src")))
    hist = daily.select(*keys, F.col("date").alias("_src"), F.col("orders").cast("double").alias("forecast"))
    return grid.join(hist, [*keys, "_src"], "left").select(*keys, "date", F.coalesce("forecast", F.lit(0.0)).alias("forecast"))


def rank_importances(spark, pairs: list[tuple[str, float]]) -> DataFrame:
    df = spark.createDataFrame(pairs, "feature string, importance double")
    # One row per model feature.
    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature"))).cast("int"))
