"""Report jobs against their reference SQL, on the standard and the odd tables."""

import pytest
from pyspark.sql import functions as F

from cartlytics.operators import sketches
from cartlytics.plans import reports as r
from tests.compare import assert_same

CASES = [
    (r.overview_kpis_report, r.OVERVIEW_KPIS_SQL),
    (r.kpi_growth_report, r.KPI_GROWTH_SQL),
    (r.recent_performance_report, r.RECENT_PERFORMANCE_SQL),
    (r.most_common_category_report, r.MOST_COMMON_CATEGORY_SQL),
    (r.on_time_rate_report, r.ON_TIME_RATE_SQL),
    (r.satisfaction_rate_report, r.SATISFACTION_RATE_SQL),
    (r.repeat_row_rate_report, r.REPEAT_ROW_RATE_SQL),
    (r.new_customers_report, r.NEW_CUSTOMERS_SQL),
    (r.customer_retention_report, r.CUSTOMER_RETENTION_SQL),
    (r.segment_stats_report, r.SEGMENT_STATS_SQL),
    (r.delivery_efficiency_report, r.DELIVERY_EFFICIENCY_SQL),
    (r.yoy_revenue_growth_report, r.YOY_REVENUE_GROWTH_SQL),
    (r.executive_summary_report, r.EXECUTIVE_SUMMARY_SQL),
    (r.delivery_status_mix_report, r.DELIVERY_STATUS_MIX_SQL),
    (r.partner_delivery_stats_report, r.PARTNER_DELIVERY_STATS_SQL),
    (r.area_delivery_stats_report, r.AREA_DELIVERY_STATS_SQL),
    (r.fastest_partners_report, r.FASTEST_PARTNERS_SQL),
    (r.area_delivery_leaders_report, r.AREA_DELIVERY_LEADERS_SQL),
    (r.partner_load_skew_report, r.PARTNER_LOAD_SKEW_SQL),
    (r.most_reliable_partners_report, r.MOST_RELIABLE_PARTNERS_SQL),
    (r.peak_order_hour_report, r.PEAK_ORDER_HOUR_SQL),
    (r.delivery_summary_report, r.DELIVERY_SUMMARY_SQL),
    (r.hourly_operations_report, r.HOURLY_OPERATIONS_SQL),
    (r.category_scorecard_report, r.CATEGORY_SCORECARD_SQL),
    (r.area_scorecard_report, r.AREA_SCORECARD_SQL),
    (r.scorecard_summary_report, r.SCORECARD_SUMMARY_SQL),
    (r.scorecard_leaders_report, r.SCORECARD_LEADERS_SQL),
    (r.revenue_share_report, r.REVENUE_SHARE_SQL),
    (r.top_revenue_groups_report, r.TOP_REVENUE_GROUPS_SQL),
    (r.top_products_per_category_report, r.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (r.describe_columns_report, r.DESCRIBE_COLUMNS_SQL),
    (r.value_counts_report, r.VALUE_COUNTS_SQL),
    (r.value_histograms_report, r.VALUE_HISTOGRAMS_SQL),
    (r.filter_domain_report, r.FILTER_DOMAIN_SQL),
    (r.order_preview_report, r.ORDER_PREVIEW_SQL),
    (r.late_arrival_profile_report, r.LATE_ARRIVAL_PROFILE_SQL),
    (r.cohort_retention_report, r.COHORT_RETENTION_SQL),
    (r.feed_quality_report_job, r.FEED_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_approximate_quantiles_stay_within_rank_error(spark, request, which):
    import numpy as np

    odd = request.getfixturevalue(which)
    got = r.approx_order_value_quantiles_report(spark, odd).toPandas().set_index("area")
    raw = r._feed(spark, odd).select("area", "order_total").where("area IS NOT NULL AND order_total IS NOT NULL")
    pdf = raw.toPandas()
    for area, g in pdf.groupby("area"):
        v = np.sort(g["order_total"].to_numpy())
        row = got.loc[area]
        assert row["rows"] == len(v)
        shares = np.searchsorted(v, v, side="right") / len(v)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert row[col] in set(v)
            frac = np.searchsorted(v, row[col], side="right") / len(v)
            if (np.abs(shares - q) <= 0.01).any():
                assert abs(frac - q) <= 0.01 + 1e-12, (area, col)


def test_approximate_distinct_customers_error_bounds(spark, sf001):
    got = r.approx_distinct_customers_report(spark, sf001).toPandas()
    pdf = r._feed(spark, sf001).where("area IS NOT NULL AND order_date IS NOT NULL AND customer_id_x IS NOT NULL") \
        .selectExpr("area", "date_format(order_date, 'yyyy-MM') AS month", "customer_id_x").toPandas()
    exact = pdf.groupby(["area", "month"]).agg(rows=("customer_id_x", "size"), customers=("customer_id_x", "nunique"))
    merged = got.set_index(["area", "month"]).join(exact, rsuffix="_exact")
    assert len(merged) == len(exact) and (merged["rows"] == merged["rows_exact"]).all()
    rel = (merged["customers"] - merged["customers_exact"]).abs() / merged["customers_exact"]
    assert (rel <= 0.15).all() and (rel <= 0.05).mean() >= 0.95
    small = merged["customers_exact"] < 100
    assert (merged.loc[small, "customers"] == merged.loc[small, "customers_exact"]).all()


def test_distinct_sketch_is_exact_for_small_groups_and_close_for_large_ones(spark):
    rows = spark.range(200_000).selectExpr("if(id < 100000, 'large', concat('small', id % 50)) AS g", "id % 70000 AS v")
    truth = {r.g: r.n for r in rows.groupBy("g").agg(F.count_distinct("v").alias("n")).collect()}
    for r in sketches.approx_distinct(rows, ["g"], "v").collect():
        assert r.customers == truth[r.g] if r.g != "large" else abs(r.customers / truth[r.g] - 1) < 0.05
