"""Splits, folds, scaling, metrics and model selection for demand backtests.

Everything here is a DataFrame transformation, so it works the same for one
series or for many keyed series. Positions are ranks of the distinct dates,
so a split never lets one series' future train another's past.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

EPSILON = 2.220446049250313e-16


def date_positions(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Zero-based position of every distinct date, and the number of dates.

    The window runs over one row per date, not per series row.
    """
    dates = df.select(date_col).distinct()
    return dates.select(date_col,
                        (F.row_number().over(Window.orderBy(date_col)) - 1).alias("_pos"),
                        F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"))


def chronological_split(features: DataFrame, train_fraction: float = 0.8,
                        date_col: str = "date") -> DataFrame:
    """Add ``split``: 'train' for the first floor(fraction·n) dates, else 'test'."""
    pos = date_positions(features, date_col)
    cut = F.floor(F.col("_n") * F.lit(train_fraction))
    tagged = pos.select(date_col, F.when(F.col("_pos") < cut, "train").otherwise("test").alias("split"))
    return features.join(tagged, date_col, "inner")


def expanding_folds(features: DataFrame, n_splits: int = 5, date_col: str = "date") -> DataFrame:
    """(fold, date, role) for expanding-window time-series folds.

    With t = floor(n / (n_splits + 1)), fold j tests positions
    [n − (n_splits + 1 − j)·t, n − (n_splits − j)·t) and trains on all earlier ones.
    """
    pos = date_positions(features, date_col)
    t = F.floor(F.col("_n") / (n_splits + 1))
    exploded = pos.select(date_col, "_pos", "_n", t.alias("_t"),
                          F.explode(F.sequence(F.lit(1), F.lit(n_splits))).alias("fold"))
    start = F.col("_n") - (n_splits + 1 - F.col("fold")) * F.col("_t")
    end = F.col("_n") - (n_splits - F.col("fold")) * F.col("_t")
    role = (F.when(F.col("_pos") < start, "train")
             .when((F.col("_pos") >= start) & (F.col("_pos") < end), "test"))
    return (exploded.withColumn("role", role).where(F.col("role").isNotNull())
                    .select(F.col("fold").cast("int").alias("fold"), date_col, "role"))


def long_features(features: DataFrame, feature_cols: Sequence[str], id_cols: Sequence[str]) -> DataFrame:
    """Unpivot feature columns into (ids..., feature, raw)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("raw"))
                      for c in feature_cols])
    return features.select(*id_cols, F.inline(pairs))


def scaling_stats(features: DataFrame, feature_cols: Sequence[str], train: Column) -> DataFrame:
    """Per feature: mean and population std over training rows; std 0 becomes 1."""
    long = long_features(features.where(train), feature_cols, [])
    return long.groupBy("feature").agg(
        F.avg("raw").alias("mean"),
        F.when(F.stddev_pop("raw") == 0, F.lit(1.0)).otherwise(F.stddev_pop("raw")).alias("std"))


def standardize_long(features: DataFrame, feature_cols: Sequence[str], train: Column,
                     id_cols: Sequence[str] = ("date", "split")) -> DataFrame:
    """Long form (ids..., feature, raw, scaled) with training-only mean and std.

    The statistics table has one row per feature, a bound fixed by the
    feature list, so it is broadcast.
    """
    stats = scaling_stats(features, feature_cols, train)
    long = long_features(features, feature_cols, id_cols)
    return (long.join(F.broadcast(stats), "feature", "left")
                .select(*id_cols, "feature", "raw",
                        ((F.col("raw") - F.col("mean")) / F.col("std")).alias("scaled")))


def regression_metrics(pred: DataFrame, group_cols: Sequence[str] = ("model",), n_features: int = 1,
                       actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """R², adjusted R², MAE, MSE, RMSE, MAPE (percent), explained variance, max error."""
    y, yhat = F.col(actual), F.col(predicted)
    e = y - yhat
    a = pred.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("_sse"),
        F.var_pop(y).alias("_vy"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        (F.avg(F.abs(e) / F.greatest(F.abs(y), F.lit(EPSILON))) * 100.0).alias("mape"),
        F.var_pop(e).alias("_ve"),
        F.max(F.abs(e)).alias("max_error"))
    r2 = 1 - F.try_divide(F.col("_sse"), F.col("_vy") * F.col("n"))
    adj = 1 - (1 - F.col("r2")) * (F.col("n") - 1) / (F.col("n") - n_features - 1)
    return (a.withColumn("r2", r2).withColumn("adj_r2", adj)
             .select(*group_cols, F.col("n").cast("long").alias("n"), "r2", "adj_r2", "mae", "mse",
                     F.sqrt("mse").alias("rmse"), "mape",
                     (1 - F.try_divide(F.col("_ve"), F.col("_vy"))).alias("explained_variance"),
                     "max_error"))


def mape_pct(actual: Column, predicted: Column) -> Column:
    """Aggregate: percent MAPE with a machine-epsilon floor on the denominator."""
    return F.avg(F.abs(actual - predicted) / F.greatest(F.abs(actual), F.lit(EPSILON))) * 100.0


def select_best_model(pred: DataFrame, priority: Sequence[str], train_fraction: float = 0.8,
                      date_col: str = "date") -> DataFrame:
    """Holdout predictions of the model with the lowest holdout MAPE.

    Only dates shared by every model count; ties go to the earlier model in
    ``priority``. The choice is a ``min_by`` over one row per model.
    """
    models = pred.select("model").distinct()
    n_models = models.select(F.count(F.lit(1))).scalar()
    shared = (pred.groupBy(date_col).agg(F.count_distinct("model").alias("_m"))
                  .where(F.col("_m") == n_models).select(date_col))
    split = chronological_split(shared, train_fraction, date_col)
    holdout = pred.join(split.where(F.col("split") == "test").select(date_col), date_col, "inner")
    rank = F.array_position(F.array(*[F.lit(m) for m in priority]), F.col("model"))
    scores = holdout.groupBy("model").agg(mape_pct(F.col("actual"), F.col("predicted")).alias("mape"))
    best = scores.agg(F.min_by(F.struct("model", "mape"),
                               F.struct("mape", rank.alias("_p"), "model")).alias("b"))
    best_model = best.select("b.model").scalar()
    best_mape = best.select("b.mape").scalar()
    return (holdout.where(F.col("model") == best_model)
                   .select(date_col, F.col("model").alias("best_model"), best_mape.alias("holdout_mape"),
                           "actual", "predicted"))
