"""Planning jobs built on the model-free seasonal-naive forecast.

The forecast repeats the last four weeks of daily orders before 2026-01-01
for 240 days; the plans turn it into stock, staffing, category, revenue and
promotion figures.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlytics.operators import planning as pl
from cartlytics.operators import timeseries as ts
from cartlytics.plans.series import DAILY_SQL
from cartlytics.session import new_run_dir
from cartlytics.sources import csv_files
from cartlytics.sources.tables import read_order_feed

FORECAST_START = date(2026, 1, 1)
HORIZON_DAYS = 240
SEASON_DAYS = 28
BUFFER_PCT = 20.0


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.seasonal_naive(spark, read_order_feed(spark, data_dir), FORECAST_START, HORIZON_DAYS, SEASON_DAYS)


# The same forecast in DuckDB, as CTE ``fc``; ``f`` and ``s`` come from the daily series.
FORECAST_SQL = f"""{DAILY_SQL},
hist AS (SELECT order_date::DATE AS date, count(order_id) AS n FROM order_feed
         WHERE order_date >= TIMESTAMP '2025-12-04' AND order_date < TIMESTAMP '2026-01-01' GROUP BY 1),
grid AS (SELECT DATE '2026-01-01' + i::INTEGER AS date, DATE '2025-12-04' + (i % 28)::INTEGER AS src
         FROM (SELECT range AS i FROM range(240))),
fc AS (SELECT grid.date, coalesce(hist.n, 0)::DOUBLE AS forecast FROM grid LEFT JOIN hist ON hist.date = grid.src)"""


def seasonal_naive_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """240 days repeating the daily orders of the four weeks before 2026-01-01."""
    return naive_forecast(spark, data_dir)


SEASONAL_NAIVE_FORECAST_SQL = f"WITH {FORECAST_SQL}\nSELECT date, forecast FROM fc"


def forecast_stock_bands_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Forecast with safety stock and ±5% bands, written as one header CSV and read back."""
    bands = pl.stock_bands(naive_forecast(spark, data_dir), BUFFER_PCT, 5.0, 1)
    out = path or new_run_dir(spark, "forecast_stock_bands")
    csv_files.write_csv(bands.orderBy("date"), out, single_file=True)
    return csv_files.read_csv(spark, out, bands.schema, multiline=False)


FORECAST_STOCK_BANDS_SQL = f"""WITH {FORECAST_SQL}
SELECT date, round_even(forecast * 10, 0) / 10 AS forecast, round_even(forecast * 1.2 * 10, 0) / 10 AS safety_stock,
       round_even(forecast * 0.95 * 10, 0) / 10 AS lower_bound, round_even(forecast * 1.05 * 10, 0) / 10 AS upper_bound
FROM fc"""


def forecast_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per forecast day at the historical mean order value."""
    return pl.forecast_revenue(naive_forecast(spark, data_dir), read_order_feed(spark, data_dir))


FORECAST_REVENUE_SQL = f"""WITH {FORECAST_SQL}
SELECT date, forecast, forecast * (SELECT avg(order_total) FROM f) AS revenue FROM fc"""


def forecast_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, total and peak demand with expected revenue."""
    return pl.forecast_summary(naive_forecast(spark, data_dir), read_order_feed(spark, data_dir))


FORECAST_SUMMARY_SQL = f"""WITH {FORECAST_SQL}
SELECT avg(forecast) AS mean_forecast, sum(forecast) AS total_forecast, max(forecast) AS peak_forecast,
       (SELECT date FROM fc ORDER BY forecast DESC, date LIMIT 1) AS peak_date,
       sum(forecast) * (SELECT avg(order_total) FROM f) AS expected_revenue,
       sum(forecast) * (SELECT avg(order_total) FROM f) / count(*) AS revenue_per_day
FROM fc"""


def daily_staffing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended and peak staff at 14 hours and 5 orders per person-hour."""
    return pl.daily_staffing(naive_forecast(spark, data_dir))


DAILY_STAFFING_SQL = f"""WITH {FORECAST_SQL}
SELECT avg(forecast) / 14 AS orders_per_hour, greatest(2, avg(forecast) / 14 / 5) AS staff_required,
       max(forecast) / 14 / 5 AS peak_staff FROM fc"""


def category_allocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total forecast demand split over the top five categories by share of rows."""
    return pl.category_allocation(naive_forecast(spark, data_dir), read_order_feed(spark, data_dir), 5)


CATEGORY_ALLOCATION_SQL = f"""WITH {FORECAST_SQL},
c AS (SELECT category, count(*) / (SELECT count(*) FROM order_feed WHERE category IS NOT NULL)::DOUBLE AS share
      FROM order_feed WHERE category IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY share DESC, category)::INTEGER AS rank, category, share,
       round_even((SELECT sum(forecast) FROM fc) * share, 0) AS allocated_units
FROM c ORDER BY share DESC, category LIMIT 5"""


def monthly_staffing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.monthly_staffing(naive_forecast(spark, data_dir), BUFFER_PCT)


def monthly_staffing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly demand with staffing at 1.8 staff-hours per order and 160 hours a month."""
    return monthly_staffing_table(spark, data_dir)


MONTHLY_STAFFING_CTE = f"""{FORECAST_SQL},
mo AS (SELECT last_day(date) AS month_end, sum(forecast) AS forecast_total, avg(forecast * 1.2) AS mean_safety_stock,
              count(*)::INTEGER AS days_in_period FROM fc GROUP BY 1),
mx AS (SELECT *, 100.0 * (forecast_total / avg(forecast_total) OVER () - 1) AS staff_increase_pct,
              round_even(forecast_total * 1.8 / 160, 0) AS required_staff FROM mo),
ms AS (SELECT *, round_even(required_staff / (1 + staff_increase_pct / 100.0), 0) AS current_staff FROM mx)"""

MONTHLY_STAFFING_SQL = f"WITH {MONTHLY_STAFFING_CTE}\nSELECT * FROM ms"


def hiring_plan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak hiring month, hires, training month and day/night split."""
    return pl.hiring_plan(monthly_staffing_table(spark, data_dir))


HIRING_PLAN_SQL = f"""WITH {MONTHLY_STAFFING_CTE},
pk AS (SELECT * FROM ms ORDER BY staff_increase_pct DESC, month_end LIMIT 1)
SELECT strftime(month_end, '%B') AS peak_month, trunc(staff_increase_pct)::BIGINT AS peak_increase_pct,
       trunc((SELECT max(required_staff) - min(required_staff) FROM ms))::BIGINT AS new_hires,
       strftime(month_end - INTERVAL 1 MONTH, '%B') AS training_month,
       trunc(required_staff * 0.6)::BIGINT AS day_staff, trunc(required_staff * 0.4)::BIGINT AS night_staff
FROM pk"""


def inventory_plan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra units, peak week, staff-hours, daily safety stock and restock interval at 20%."""
    return pl.inventory_plan(naive_forecast(spark, data_dir), BUFFER_PCT / 100.0)


INVENTORY_PLAN_SQL = f"""WITH {FORECAST_SQL},
wk AS (SELECT date + (7 - isodow(date))::INTEGER AS week_end, sum(forecast) AS weekly_orders,
              avg(forecast * 1.2) AS weekly_stock FROM fc GROUP BY 1),
pk AS (SELECT * FROM wk ORDER BY weekly_orders DESC, week_end LIMIT 1)
SELECT trunc((SELECT sum(forecast) FROM fc) * 0.2)::BIGINT AS extra_units, week_end AS peak_week_end,
       weekly_orders AS peak_week_orders, trunc(weekly_orders * 1.8)::BIGINT AS peak_week_staff_hours,
       (SELECT avg(weekly_stock) FROM wk) AS daily_safety_stock, 5::INTEGER AS restock_every_days
FROM pk"""


def revenue_outlook_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue in lakhs at the latest and the average daily order value."""
    feed = read_order_feed(spark, data_dir)
    return pl.revenue_outlook(naive_forecast(spark, data_dir), ts.daily_demand(feed))


REVENUE_OUTLOOK_SQL = f"""WITH {FORECAST_SQL},
mo AS (SELECT last_day(date) AS month_end, sum(forecast) AS m FROM fc GROUP BY 1),
v AS (SELECT (SELECT avg_order_value FROM s ORDER BY date DESC LIMIT 1) AS lv, (SELECT avg(avg_order_value) FROM s) AS mv)
SELECT (SELECT sum(forecast) FROM fc) * lv / 100000.0 AS total_lakhs,
       (SELECT strftime(month_end, '%B') FROM mo ORDER BY m DESC, month_end LIMIT 1) AS peak_month,
       (SELECT max(m) FROM mo) * lv / 100000.0 AS peak_month_lakhs,
       (SELECT min(m) FROM mo) * mv / 100000.0 AS monthly_min_lakhs,
       (SELECT max(m) FROM mo) * mv / 100000.0 AS monthly_max_lakhs
FROM v"""


def promotion_days_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two best and two worst weekdays for discounts by mean forecast demand."""
    return pl.promotion_days(naive_forecast(spark, data_dir), 2)


PROMOTION_DAYS_SQL = f"""WITH {FORECAST_SQL},
d AS (SELECT strftime(date, '%A') AS weekday, avg(forecast) AS mean_forecast FROM fc GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY mean_forecast, weekday) AS b,
             row_number() OVER (ORDER BY mean_forecast DESC, weekday) AS w FROM d)
SELECT weekday, mean_forecast, (CASE WHEN b <= 2 THEN b END)::INTEGER AS best_rank,
       (CASE WHEN w <= 2 THEN w END)::INTEGER AS worst_rank FROM r"""


def demand_volatility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak uplift, the peak's weekday and the relative spread of the forecast."""
    return pl.demand_volatility(naive_forecast(spark, data_dir))


DEMAND_VOLATILITY_SQL = f"""WITH {FORECAST_SQL}
SELECT trunc(100.0 * (max(forecast) / avg(forecast) - 1))::BIGINT AS peak_uplift_pct,
       (SELECT strftime(date, '%A') FROM fc ORDER BY forecast DESC, date LIMIT 1) AS peak_weekday,
       trunc(100.0 * stddev_samp(forecast) / avg(forecast))::BIGINT AS variance_pct
FROM fc"""


def recommended_stock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly forecast with ±10% bands and the rounded upper band as stock."""
    return pl.recommended_stock(naive_forecast(spark, data_dir), 10.0)


RECOMMENDED_STOCK_SQL = f"""WITH {FORECAST_SQL}
SELECT date + (7 - isodow(date))::INTEGER AS ds, sum(forecast) AS yhat, sum(forecast) * 0.9 AS yhat_lower,
       sum(forecast) * 1.1 AS yhat_upper, round_even(sum(forecast) * 1.1, 0) AS recommended_stock
FROM fc GROUP BY 1"""


def actual_forecast_timeline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily history and the forecast stacked into one timeline."""
    history = ts.daily_totals(read_order_feed(spark, data_dir))
    return pl.actual_forecast_timeline(history, naive_forecast(spark, data_dir))


ACTUAL_FORECAST_TIMELINE_SQL = f"""WITH {FORECAST_SQL}
SELECT date, 'history' AS kind, orders::DOUBLE AS actual, NULL::DOUBLE AS forecast FROM s
UNION ALL SELECT date, 'forecast', NULL::DOUBLE, forecast FROM fc"""
