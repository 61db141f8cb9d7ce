"""Series jobs against reference SQL, on the standard and the odd tables."""

import pytest

from cartlytics.plans import series as s
from tests.compare import assert_same

CASES = [
    (s.daily_totals_report, s.DAILY_TOTALS_SQL),
    (s.daily_demand_report, s.DAILY_DEMAND_SQL),
    (s.weekly_totals_report, s.WEEKLY_TOTALS_SQL),
    (s.monthly_totals_report, s.MONTHLY_TOTALS_SQL),
    (s.ops_planner_features_report, s.OPS_PLANNER_FEATURES_SQL),
    (s.forecast_features_report, s.FORECAST_FEATURES_SQL),
    (s.causal_forecast_features_report, s.CAUSAL_FORECAST_FEATURES_SQL),
    (s.wide_forecast_features_report, s.WIDE_FORECAST_FEATURES_SQL),
    (s.seasonal_decompose_report, s.SEASONAL_DECOMPOSE_SQL),
    (s.series_tail_state_report, s.SERIES_TAIL_STATE_SQL),
    (s.chronological_split_report, s.CHRONOLOGICAL_SPLIT_SQL),
    (s.expanding_folds_report, s.EXPANDING_FOLDS_SQL),
    (s.standardize_features_report, s.STANDARDIZE_FEATURES_SQL),
    (s.backtest_predictions_report, s.BACKTEST_PREDICTIONS_SQL),
    (s.regression_metrics_report, s.REGRESSION_METRICS_SQL),
    (s.select_best_model_report, s.SELECT_BEST_MODEL_SQL),
    (s.category_sales_trend_report, s.CATEGORY_SALES_TREND_SQL),
    (s.category_daily_demand_report, s.CATEGORY_DAILY_DEMAND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_series_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)
