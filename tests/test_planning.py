"""Planning jobs against reference SQL, on the standard and the odd tables."""

import pytest

from cartlytics.plans import planning as p
from tests.compare import assert_same

CASES = [
    (p.seasonal_naive_forecast_report, p.SEASONAL_NAIVE_FORECAST_SQL),
    (p.forecast_stock_bands_job, p.FORECAST_STOCK_BANDS_SQL),
    (p.forecast_revenue_report, p.FORECAST_REVENUE_SQL),
    (p.forecast_summary_report, p.FORECAST_SUMMARY_SQL),
    (p.daily_staffing_report, p.DAILY_STAFFING_SQL),
    (p.category_allocation_report, p.CATEGORY_ALLOCATION_SQL),
    (p.monthly_staffing_report, p.MONTHLY_STAFFING_SQL),
    (p.hiring_plan_report, p.HIRING_PLAN_SQL),
    (p.inventory_plan_report, p.INVENTORY_PLAN_SQL),
    (p.revenue_outlook_report, p.REVENUE_OUTLOOK_SQL),
    (p.promotion_days_report, p.PROMOTION_DAYS_SQL),
    (p.demand_volatility_report, p.DEMAND_VOLATILITY_SQL),
    (p.recommended_stock_report, p.RECOMMENDED_STOCK_SQL),
    (p.actual_forecast_timeline_report, p.ACTUAL_FORECAST_TIMELINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_planning_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)
