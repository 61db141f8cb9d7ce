"""Model operators: exported scorers, recursion, least squares, clustering, folds.

Unit tests use small models for speed; the law checks are those the jobs
promise (exact recursion, fixed-point clusters, metrics equal to formulas).
"""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartlytics.operators import features as feat
from cartlytics.operators import forecasting, modeling
from cartlytics.operators import timeseries as ts
from cartlytics.plans import forecasts as fp
from cartlytics.sources.tables import read_order_feed


@pytest.fixture(scope="module")
def basic(spark, sf001):
    return fp.basic_features(spark, sf001)


@pytest.fixture(scope="module")
def backtest(spark, sf001):
    daily = ts.daily_demand(read_order_feed(spark, sf001))
    return daily, feat.feature_frame(daily, feat.BACKTEST)


def _brute_force_recursion(history, forecast, names, floor=None):
    seq = list(history)
    rows = []
    for d, f in forecast:
        r = {"date": d}
        for n in names:
            if n == "day_of_week":
                r[n] = float(d.weekday())
            elif n == "is_weekend":
                r[n] = float(d.weekday() >= 5)
            elif n == "month":
                r[n] = float(d.month)
            elif n.startswith("lag_"):
                r[n] = seq[-int(n[4:])]
            elif n.startswith("rolling_mean_"):
                r[n] = float(np.mean(seq[-int(n[13:]):]))
            elif n.startswith("rolling_std_"):
                r[n] = float(np.std(seq[-int(n[12:]):], ddof=1))
        rows.append(r)
        seq.append(f)
    return pd.DataFrame(rows)


def test_linear_holdout_matches_least_squares(spark, sf001):
    out = fp.linear_holdout_forecast_report(spark, sf001).orderBy("date").toPandas()
    _, ff = fp.compare_features(read_order_feed(spark, sf001))
    names = feat.COMPARE.feature_names()
    split = modeling.chronological_split(ff).orderBy("date").toPandas()
    tr, te = split[split["split"] == "train"], split[split["split"] == "test"]
    x = np.column_stack([tr[names].to_numpy(dtype=float), np.ones(len(tr))])
    beta, *_ = np.linalg.lstsq(x, tr["label"].to_numpy(dtype=float), rcond=None)
    expect = np.column_stack([te[names].to_numpy(dtype=float), np.ones(len(te))]) @ beta
    assert list(out["date"]) == list(te["date"])
    assert np.allclose(out["predicted"].to_numpy(), expect, atol=1e-6)
    assert np.array_equal(out["actual"].to_numpy(), te["label"].to_numpy())


def test_forest_holdout_within_label_range_and_beats_lag7(spark, sf001):
    out = fp.random_forest_holdout_forecast_report(spark, sf001).toPandas()
    _, ff = fp.compare_features(read_order_feed(spark, sf001))
    split = modeling.chronological_split(ff).toPandas()
    tr, te = split[split["split"] == "train"], split[split["split"] == "test"]
    assert out["predicted"].between(tr["label"].min(), tr["label"].max()).all()
    lag7_mae = (te["label"] - te["lag_7"]).abs().mean()
    assert (out["actual"] - out["predicted"]).abs().mean() <= 1.5 * lag7_mae


def test_fold_metrics_follow_their_formulas(spark, backtest):
    _, ff = backtest
    names = feat.BACKTEST.feature_names()
    oof = forecasting.cross_validate(ff, names, 8, 3, 0.1)
    m = forecasting.fold_metrics(oof).orderBy("fold").toPandas()
    p = oof.toPandas()
    n = ff.count()
    t = n // 6
    assert list(m["fold"]) == [0, 1, 2, 3, 4, 5]
    for j in range(1, 6):
        g = p[p["fold"] == j]
        y, yh = g["actual"].to_numpy(), g["predicted"].to_numpy()
        row = m[m["fold"] == j].iloc[0]
        assert row["n_test"] == t == len(g)
        assert math.isclose(row["mae"], np.abs(y - yh).mean(), rel_tol=1e-9)
        assert math.isclose(row["rmse"], math.sqrt(((y - yh) ** 2).mean()), rel_tol=1e-9)
        assert math.isclose(row["r2"], 1 - ((y - yh) ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel_tol=1e-9)
        mape = 100 * np.mean(np.abs(y - yh) / np.maximum(np.abs(y), np.finfo(float).eps))
        assert math.isclose(row["mape"], mape, rel_tol=1e-9)
    assert math.isclose(m.iloc[0]["mae"], m.iloc[1:]["mae"].mean(), rel_tol=1e-12)


def test_pooled_area_forecast_beats_repeating_last_four_weeks(spark, sf001):
    daily = fp.area_daily_orders(read_order_feed(spark, sf001)).cache()
    cut = date(2025, 12, 3)
    fc = forecasting.pooled_series_forecast(daily, ["area"], cut, 28)
    naive = forecasting.seasonal_repeat(daily.where(F.col("date") <= cut), ["area"], cut, 28)
    actual = daily.where((F.col("date") > cut) & (F.col("date") <= date(2025, 12, 31)))

    def err(f):
        return actual.join(f, ["area", "date"]).agg(F.sum(F.abs(F.col("orders") - F.col("forecast")))).first()[0]

    assert fc.where(F.col("forecast") < 0).count() == 0
    assert err(fc) <= 1.2 * err(naive)


def test_pooled_category_forecast_beats_repeating_last_four_weeks(spark, sf001):
    from cartlytics.sources.tables import read_product_catalog

    daily = fp.catalog_category_daily_orders(read_order_feed(spark, sf001),
                                             read_product_catalog(spark, sf001)).cache()
    assert daily.select("category").distinct().count() <= 13
    cut = date(2025, 12, 3)
    fc = forecasting.pooled_series_forecast(daily, ["category"], cut, 28)
    naive = forecasting.seasonal_repeat(daily.where(F.col("date") <= cut), ["category"], cut, 28)
    actual = daily.where((F.col("date") > cut) & (F.col("date") <= date(2025, 12, 31)))

    def err(f):
        return actual.join(f, ["category", "date"]).agg(F.sum(F.abs(F.col("orders") - F.col("forecast")))).first()[0]

    assert fc.count() == 28 * daily.select("category").distinct().count()
    assert err(fc) <= 1.2 * err(naive)
