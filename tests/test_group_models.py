"""Models per series: linear fits against single fits, choices per series, and forecasts by the chosen models."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlytics.operators import features as feat
from cartlytics.operators import forecasting, group_models
from cartlytics.session import new_run_dir

FIRST, LAST = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
DAYS = (LAST - FIRST).days + 1


@pytest.fixture(scope="module")
def frame(spark):
    """Made-up series: a weekly pattern, a level that moves daily, and one that sells rarely."""
    draw = np.random.default_rng(6)
    level = 40 + np.cumsum(draw.normal(0, 4, DAYS))
    series = {"weekly": [10 + 30 * (i % 7 == 5) for i in range(DAYS)], "drift": np.maximum(level, 0).astype(int).tolist(),
              "rare": draw.poisson(0.2, DAYS).tolist()}
    rows = [(g, FIRST + dt.timedelta(days=i), int(n)) for g, values in series.items() for i, n in enumerate(values) if n]
    df = group_models.model_frame(spark.createDataFrame(rows, "value string, date date, orders long"), ["value"], FIRST, LAST)
    path = new_run_dir(spark, "group_models_test")
    df.write.parquet(path)
    return spark.read.parquet(path)


def test_features_cover_every_date_and_only_look_back(frame):
    rows = frame.toPandas().sort_values(["value", "date"])
    assert len(rows) == 3 * DAYS and rows.groupby("value")["block"].value_counts().loc["rare"].loc[1:5].eq(DAYS // 6).all()
    one = rows[rows["value"] == "weekly"].reset_index()
    for i in (60, 200):
        assert one.loc[i, "level"] == pytest.approx(one["orders"][i - 28:i].mean())
        assert one.loc[i, "lag_7"] == pytest.approx(one["orders"][i - 7] / one.loc[i, "level"])


def test_running_sums_give_each_series_own_least_squares(frame):
    found = {(r["value"], r["fold"]): np.array(r["coefficients"]) for r in group_models.fit_linear(frame, ["value"]).collect()}
    rows = frame.toPandas()
    assert len(found) == 3 * 6
    for (value, fold), coefficients in found.items():
        own = rows[(rows["value"] == value) & rows["warm"] & (rows["block"] < fold)]
        x = np.column_stack([np.ones(len(own)), own[group_models.FEATURES].to_numpy(float)])
        alone = np.linalg.lstsq(x, own["label"].to_numpy(), rcond=None)[0]
        assert np.allclose(x @ coefficients, x @ alone, atol=1e-5), (value, fold)


def test_choice_skips_empty_folds_and_breaks_ties_by_priority(spark):
    day = dt.date(2024, 1, 1)
    rows = [("a", m, fold, day, actual, predicted) for m, miss in (("linear", 1.0), ("forest", 1.0), ("boosting", 2.0))
            for fold, actual, predicted in ((1, 4.0, 4.0 + miss), (2, 0.0, miss))]
    rows += [("none", m, 1, day, 0.0, 1.0) for m in group_models.MODELS]
    table = spark.createDataFrame(rows, "g string, model string, fold int, date date, actual double, predicted double")
    found = {(r.g, r.model): r for r in group_models.choose_models(table, ["g"]).collect()}
    assert found["a", "forest"].best and not found["a", "linear"].best and found["a", "forest"].mape == 25.0
    assert found["none", "boosting"].best and found["none", "boosting"].mape is None


def test_frozen_forecast_of_one_key_equals_the_plain_one(spark):
    rows = [(FIRST + dt.timedelta(days=i), 20 + 9 * (i % 7) + i // 30, 50.0 + i % 5, 3.0 * (i % 7)) for i in range(150)]
    daily = spark.createDataFrame(rows[:-1] + [(*rows[-1][:2], None, 4.0)], "date date, orders long, avg_order_value double, total_items double")
    names = feat.BACKTEST.feature_names()

    def forecast(daily, keys=()):
        ff = feat.feature_frame(daily, feat.BACKTEST, keys)
        return forecasting.frozen_forecast(ff, daily, names, feat.BACKTEST, 8, 3, 0.1, 20, keys).toPandas()

    alone = forecast(daily).sort_values("date")
    assert len(alone) == 20 and alone["forecast"].notna().all()  # though the last day has no order value
    large = daily.withColumn("area", F.lit("b")).withColumn("orders", F.col("orders") * 100)
    keyed = forecast(daily.withColumn("area", F.lit("a")), ["area"]).sort_values("date")
    assert np.allclose(keyed["forecast"], alone["forecast"])
    both = forecast(daily.withColumn("area", F.lit("a")).unionByName(large), ["area"]).sort_values("date")
    small, big = (both[both["area"] == g]["forecast"].to_numpy() for g in "ab")
    assert np.allclose(100 * small, big)  # each series keeps its own scale
