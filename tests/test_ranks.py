"""Exact quantiles against NumPy."""

import numpy as np
import pytest

from cartlytics.operators.cleaning import iqr_filter, outlier_fences
from cartlytics.operators.profiling import describe_columns
from cartlytics.operators.ranks import count_values, exact_quantiles

PROBABILITIES = (0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0)


@pytest.mark.parametrize("n", [1, 2, 5, 1000])
def test_quantiles_equal_numpy(spark, n):
    draw = np.random.default_rng(n)
    # Made-up columns: distinct values, a third of all rows alike, one value only, none.
    table = {"spread": draw.normal(size=n), "heavy": np.where(draw.random(n) < 0.34, 5.0, draw.integers(0, 40, n)),
             "same": np.full(n, 7.0)}
    df = spark.createDataFrame([(*map(float, r), None) for r in zip(*table.values())],
                               "spread double, heavy double, same double, none double").repartition(5)
    found = exact_quantiles(count_values(df, df.columns), PROBABILITIES)
    assert set(found) == set(table)
    for name, values in table.items():
        assert found[name] == pytest.approx(np.quantile(values, PROBABILITIES), rel=1e-12, abs=1e-12)


def test_fences_read_the_table_once_and_follow_each_other(spark):
    draw = np.random.default_rng(3)
    a, b = draw.normal(size=900), draw.normal(size=900)
    a[:9] *= 40  # made-up outliers
    b[5:30] *= 40
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(a, b)] + [(None, None), (None, 0.1)], "a double, b double")
    kept = np.ones(900, bool)
    for (_, name, q1, q3, lower, upper, before, dropped), values in zip(outlier_fences(df, ["a", "b"]), (a, b)):
        expected = np.quantile(values[kept], [0.25, 0.75]) if name == "a" else np.quantile(np.append(values[kept], 0.1), [0.25, 0.75])
        assert (q1, q3) == pytest.approx(tuple(expected))
        assert before == kept.sum() + 2
        out = kept & ((values < lower) | (values > upper))
        assert dropped == out.sum()
        kept &= ~out
    assert iqr_filter(df, ["a", "b"]).count() == kept.sum() + 2


def test_spread_of_large_values_is_kept(spark):
    rows = [(1e9 + i % 3,) for i in range(300)]
    out = describe_columns(spark.createDataFrame(rows, "x double"), ["x"]).first()
    assert out["std"] == pytest.approx(np.std([r[0] for r in rows], ddof=1))
    assert describe_columns(spark.createDataFrame([], "x double"), ["x"]).first()["count"] == 0


def test_columns_without_values_have_no_fences(spark):
    df = spark.createDataFrame([(None, 1.0)], "a double, b double")
    assert outlier_fences(df, ["a", "b"])[0] == (1, "a", None, None, None, None, 1, 0)
    assert iqr_filter(df.where("b > 1"), ["a", "b"]).collect() == []
