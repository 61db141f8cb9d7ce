"""Lags and rolling windows against pandas on generated series."""

import datetime as dt

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartlytics.operators import timeseries as ts

series_values = st.lists(st.integers(min_value=0, max_value=50), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=series_values, n=st.integers(min_value=1, max_value=8), causal=st.booleans())
def test_rolling_and_lags_match_pandas(spark, values, n, causal):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(len(values))]
    df = spark.createDataFrame([(d, float(v)) for d, v in zip(days, values)], "date date, orders double")
    out = ts.add_rolling(ts.add_lags(df, "orders", [1, n]), "orders", [n], include_current=not causal)
    got = out.orderBy("date").toPandas()
    s = pd.Series(values, dtype=float)
    base = s.shift(1) if causal else s
    mean = base.rolling(n, min_periods=n).mean()
    std = base.rolling(n, min_periods=n).std(ddof=1)
    assert np.allclose(got[f"lag_{n}"], s.shift(n), equal_nan=True)
    assert np.allclose(got[f"rolling_mean_{n}"], mean, equal_nan=True)
    assert np.allclose(got[f"rolling_std_{n}"].astype(float), std, equal_nan=True)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.floats(min_value=-5, max_value=5)), min_size=1, max_size=25))
def test_fill_forward_then_backward_matches_pandas(spark, values):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(len(values))]
    df = spark.createDataFrame(list(zip(days, values)), "date date, x double")
    got = ts.fill_forward_backward(df, ["x"]).orderBy("date").toPandas()["x"].astype(float)
    expect = pd.Series(values, dtype=float).ffill().bfill()
    assert np.allclose(got, expect, equal_nan=True)
