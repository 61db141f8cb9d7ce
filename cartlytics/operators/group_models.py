"""Backtests, selection and forecasts of demand models for many series at once.

Every series (an area, a category) has one row per date. Features use earlier
days only and are taken relative to the series' own level, the mean of the 28
days before, so tree models can be shared by series of any size. Linear models
are fitted per series: least squares needs only sums of products, which are
added up per series and test block once; the training sums of every fold are
running totals of these.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartlytics.operators import features as feat
from cartlytics.operators import models, recursion
from cartlytics.operators.recursion import RecursiveSpec, Scorer, roll_forward

FOLDS = 5
LEVEL_DAYS, LEVEL_FLOOR = 28, 0.25
PRESET = feat.FeaturePreset(("day_of_week", "is_weekend", "month"), (1, 7, 14, 21, 28), (7, 14, LEVEL_DAYS), ("mean",))
FEATURES = [n for n in PRESET.feature_names() if n != f"rolling_mean_{LEVEL_DAYS}"]  # that one is the level
MODELS = ("boosting", "forest", "linear")  # ties prefer earlier ones


def model_frame(series: DataFrame, keys: Sequence[str], first: date, last: date) -> DataFrame:
    """Relative features and label of every series and date from ``first`` to ``last``.

    ``series`` holds (keys, date, orders); missing dates have no orders.
    ``block`` is the fold that tests the date, 0 for dates that are only
    trained on, and ``warm`` marks dates whose lags lie within the history.
    """
    n = (last - first).days + 1
    size = n // (FOLDS + 1)
    start = first - timedelta(days=LEVEL_DAYS)
    grid = series.select(*keys).distinct().select(*keys, F.explode(F.sequence(F.lit(start), F.lit(last))).alias("date"))
    dense = grid.join(series.select(*keys, "date", "orders"), [*keys, "date"], "left").fillna(0, ["orders"])
    rows = feat.feature_frame(dense, PRESET, keys, causal=True)
    level = F.greatest(F.col(f"rolling_mean_{LEVEL_DAYS}"), F.lit(LEVEL_FLOOR))
    relative = [c for c in FEATURES if c.startswith(("lag_", "rolling_"))]
    place = F.datediff("date", F.lit(first))
    tested = place - (n - FOLDS * size)
    block = F.when(tested < 0, 0).otherwise(F.floor(tested / max(size, 1)) + 1).cast("int")
    return rows.select(*keys, "date", block.alias("block"), (place >= min(LEVEL_DAYS, n // 12)).alias("warm"),
                       level.alias("level"), F.col("label").alias("orders"), (F.col("label") / level).alias("label"),
                       *[(F.col(c) / level if c in relative else F.col(c).cast("double")).alias(c) for c in FEATURES])


def estimator(name: str):
    if name == "boosting":
        return models.gbt(100, 3, 0.1)
    return RandomForestRegressor(numTrees=50, maxDepth=8, minInstancesPerNode=20, featureSubsetStrategy="all", seed=models.SEED)


def fit_shared(frame: DataFrame, names: Sequence[str], folds: Sequence[int]) -> dict[tuple[str, int], object]:
    """Tree models over all series, by name and fold; fold ``j`` learns from the blocks before it."""
    wanted = [(name, j) for name in names for j in folds]

    def job(name: str, fold: int):
        return lambda: models.fit(estimator(name), frame.where(F.col("warm") & (F.col("block") < fold)), FEATURES)

    return dict(zip(wanted, models.fit_many([job(*w) for w in wanted])))


def fit_linear(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Least-squares coefficients (the intercept first) of every series and fold, the last fold being all dates."""
    x = [F.lit(1.0), *[F.col(c) for c in FEATURES]]
    products = [a * b for i, a in enumerate(x) for b in x[i:]] + [a * F.col("label") for a in x]
    blocks = (frame.where("warm").groupBy(*keys, "block").agg(*[F.sum(p).alias(f"s{i}") for i, p in enumerate(products)])
                   .select(*keys, F.struct("block", F.array(*[f"s{i}" for i in range(len(products))]).alias("sums")).alias("part")))
    per_series = blocks.groupBy(*keys).agg(F.sort_array(F.collect_list("part")).alias("parts"))  # one part a fold at most
    fields = ", ".join(f"{k} {frame.schema[k].dataType.simpleString()}" for k in keys)
    return per_series.mapInPandas(solver(list(keys), len(x)), f"{fields}, fold int, coefficients array<double>")


def solver(keys: list[str], width: int):
    """Worker function: each series' sums per block to its coefficients per fold."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        upper = np.triu_indices(width)
        for batch in batches:
            rows = []
            for series in batch.itertuples(index=False):
                for fold in range(1, FOLDS + 2):
                    total = sum((np.asarray(p["sums"]) for p in series.parts if p["block"] < fold), np.zeros(len(upper[0]) + width))
                    square = np.zeros((width, width))
                    square[upper] = total[:-width]
                    square = square + np.triu(square, 1).T
                    scale = 1 / np.sqrt(np.maximum(np.diag(square), 1e-12))  # features of very different size fit alike
                    found = np.linalg.lstsq(square * np.outer(scale, scale), total[-width:] * scale, rcond=1e-11)[0]
                    rows.append((*series[:len(keys)], fold, found * scale))
            yield pd.DataFrame(rows, columns=[*keys, "fold", "coefficients"])
    return run


def backtest(frame: DataFrame, keys: Sequence[str], linear: DataFrame) -> DataFrame:
    """Every model's prediction for every test date: keys, model, fold, date, actual, predicted."""
    shared = fit_shared(frame, MODELS[:2], range(1, FOLDS + 1))
    keep = [*keys, F.col("block").alias("fold"), "date", F.col("orders").alias("actual"), "level"]
    parts = [models.predict(model, frame.where(F.col("block") == fold), FEATURES, [F.lit(name).alias("model"), *keep])
             for (name, fold), model in shared.items()]
    fitted = frame.where("block > 0").join(linear.withColumnRenamed("fold", "block"), [*keys, "block"])
    value = F.col("coefficients")[0]
    for i, name in enumerate(FEATURES, 1):
        value = value + F.col("coefficients")[i] * F.col(name)
    parts.append(fitted.select(F.lit("linear").alias("model"), *keep, value.alias("predicted")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*keys, "model", "fold", "date", "actual", F.greatest(F.col("predicted") * F.col("level"), F.lit(0.0)).alias("predicted"))


def choose_models(predictions: DataFrame, keys: Sequence[str], priority: Sequence[str] = MODELS) -> DataFrame:
    """Per series and model the mean errors over all folds, and whether the model is the series' best.

    The percentage error covers dates with orders; folds without any are
    skipped. The lowest one wins, then the place in ``priority``.
    """
    miss = F.abs(F.col("actual") - F.col("predicted"))
    folds = predictions.groupBy(*keys, "model", "fold").agg(
        F.count(F.lit(1)).alias("n"), F.avg(miss).alias("mae"), F.sqrt(F.avg(miss * miss)).alias("rmse"),
        (100 * F.avg(F.when(F.col("actual") != 0, miss / F.abs("actual")))).alias("mape"))
    scores = folds.groupBy(*keys, "model").agg(F.sum("n").alias("n_test"), *[F.avg(c).alias(c) for c in ("mae", "rmse", "mape")])
    order = Window.partitionBy(*keys).orderBy(F.col("mape").asc_nulls_last(), place_in(priority))  # one row a model
    return scores.withColumn("best", F.row_number().over(order) == 1)


def place_in(priority: Sequence[str]) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in priority]), F.col("model"))


def forecast_by_best(frame: DataFrame, keys: Sequence[str], chosen: DataFrame, linear: DataFrame, horizon: int) -> DataFrame:
    """Roll every series forward by its chosen model: keys, date, model, forecast.

    ``chosen`` holds (keys, model). Models learn from all dates; each
    prediction feeds the next days' lags.
    """
    spark = frame.sparkSession
    shared = {name: models.export_scorer(spark, model) for (name, _), model in fit_shared(frame, MODELS[:2], [FOLDS + 1]).items()}
    spec = models.recursive_spec(FEATURES, floor=0.0, level_window=LEVEL_DAYS, level_floor=LEVEL_FLOOR)
    last = frame.select(F.max("date")).scalar()
    names = [f"key_{i}" for i in range(len(keys))]  # a key may be called like a column of the recursion
    named = [F.col(k).alias(n) for k, n in zip(keys, names)]
    tails = (frame.where(F.col("date") > F.date_add(last, -spec.memory)).select(*named, "date", F.col("orders").alias("value"))
                  .join(chosen.select(*named, "model"), names)
                  .join(linear.where(F.col("fold") == FOLDS + 1).select(*named, "coefficients"), names, "left"))
    buckets = chosen.count() // models.SERIES_PER_GROUP + 1
    fields = ", ".join(f"{n} {frame.schema[k].dataType.simpleString()}" for k, n in zip(keys, names))
    register_pickle_by_value(recursion)
    return (tails.withColumn("bucket", F.pmod(F.hash(*names), F.lit(buckets))).groupBy("bucket")
                 .applyInPandas(roller(names, shared, spec, horizon), f"{fields}, date date, model string, forecast double")
                 .select(*[F.col(n).alias(k) for k, n in zip(keys, names)], "date", "model", "forecast"))


def roller(keys: list[str], shared: dict[str, Scorer], spec: RecursiveSpec, horizon: int):
    """Worker function: the last values of some series to their forecasts."""
    def run(tails: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for model, rows in tails.groupby("model"):
            if model in shared:
                parts.append(roll_forward(rows[[*keys, "date", "value"]], keys, shared[model], spec, horizon).assign(model=model))
                continue
            for _, own in rows.groupby(keys):
                found = np.asarray(own["coefficients"].iloc[0], float)
                scorer = Scorer("linear", coef=found[1:], intercept=found[0])
                parts.append(roll_forward(own[[*keys, "date", "value"]], keys, scorer, spec, horizon).assign(model=model))
        return pd.concat(parts)[[*keys, "date", "model", "forecast"]]
    return run
