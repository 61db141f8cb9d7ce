"""Demand-series jobs: daily, weekly and monthly totals, forecast feature
tables, decomposition, backtest splits and model-free backtests.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlytics.operators import features as feat
from cartlytics.operators import modeling
from cartlytics.operators import timeseries as ts
from cartlytics.plans.sqlparts import CLEAN_FEED
from cartlytics.sources.tables import read_order_feed

BASELINE_MODELS = ("lag_1", "lag_7", "mean_7")


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_order_feed(spark, data_dir)


def daily_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.daily_demand(_feed(spark, data_dir))


def backtest_features(spark: SparkSession, data_dir: str, causal: bool = False) -> DataFrame:
    return feat.feature_frame(daily_demand_series(spark, data_dir), feat.BACKTEST, causal=causal)


# Dense daily series in DuckDB: every date from the first to the last order date.
DAILY_SQL = f"""{CLEAN_FEED},
dd AS (SELECT order_date::DATE AS date, count(order_id) AS orders, avg(order_total) AS aov,
              coalesce(sum(quantity), 0) AS items, coalesce(sum(order_total), 0) AS revenue
       FROM f WHERE order_date IS NOT NULL GROUP BY 1),
g AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date
      FROM (SELECT min(date) AS lo, max(date) AS hi FROM dd) WHERE lo IS NOT NULL),
s AS (SELECT g.date, coalesce(dd.orders, 0)::BIGINT AS orders, dd.aov AS avg_order_value,
             coalesce(dd.items, 0)::DOUBLE AS total_items, coalesce(dd.revenue, 0)::DOUBLE AS revenue
      FROM g LEFT JOIN dd ON g.date = dd.date)"""


def daily_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue for every day from the first to the last order day."""
    return ts.daily_totals(_feed(spark, data_dir))


DAILY_TOTALS_SQL = f"WITH {DAILY_SQL}\nSELECT date, orders, revenue FROM s"


def daily_demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, mean order value and items for every day."""
    return daily_demand_series(spark, data_dir)


DAILY_DEMAND_SQL = f"WITH {DAILY_SQL}\nSELECT date, orders, avg_order_value, total_items FROM s"


def weekly_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and rating per Monday-Sunday week, empty weeks included."""
    return ts.weekly_totals(_feed(spark, data_dir))


WEEKLY_TOTALS_SQL = f"""
WITH {CLEAN_FEED},
w AS (SELECT order_date::DATE + (7 - isodow(order_date))::INTEGER AS week_end, count(order_id) AS orders,
             coalesce(sum(order_total), 0) AS revenue, avg(rating) AS mean_rating
      FROM f WHERE order_date IS NOT NULL GROUP BY 1),
g AS (SELECT unnest(generate_series(lo, hi, INTERVAL 7 DAY))::DATE AS week_end
      FROM (SELECT min(week_end) AS lo, max(week_end) AS hi FROM w))
SELECT g.week_end, coalesce(w.orders, 0)::BIGINT AS orders, coalesce(w.revenue, 0)::DOUBLE AS revenue,
       w.mean_rating
FROM g LEFT JOIN w ON g.week_end = w.week_end
"""


def monthly_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders and revenue labelled by month end, with days covered."""
    return ts.monthly_totals(_feed(spark, data_dir))


MONTHLY_TOTALS_SQL = f"""
WITH {DAILY_SQL}
SELECT last_day(date) AS month_end, sum(orders)::BIGINT AS orders, sum(revenue)::DOUBLE AS revenue,
       count(*)::INTEGER AS days_in_period
FROM s GROUP BY 1
"""


def ops_planner_features_report(spark: SparkSession, data_dir: str, promo_ratio: float = 0.9) -> DataFrame:
    """Daily orders, mean value, promotion-priced rows, calendar flags and a 7-day mean.

    A row is promotion-priced when its order value is below ``promo_ratio``
    times the table-wide mean list price, a scalar computed once.
    """
    dense = ts.daily_promo_orders(_feed(spark, data_dir), promo_ratio)
    out = ts.calendar_columns(dense, parts=("day_of_week", "is_weekend", "month"))
    out = ts.add_rolling(out, "orders", [7], stats=("mean",))
    return out.select("date", "orders", "avg_order_value", "promo_orders", "day_of_week",
                      "is_weekend", "month", F.col("rolling_mean_7").alias("rolling_7"))


OPS_PLANNER_FEATURES_SQL = f"""
WITH {CLEAN_FEED},
m AS (SELECT avg(mrp) AS mm FROM f),
dd AS (SELECT order_date::DATE AS date, count(order_id) AS orders, avg(order_total) AS aov,
              count(*) FILTER (WHERE order_total < 0.9 * mm) AS promo
       FROM f, m WHERE order_date IS NOT NULL GROUP BY 1),
g AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date
      FROM (SELECT min(date) AS lo, max(date) AS hi FROM dd)),
s AS (SELECT g.date, coalesce(dd.orders, 0)::BIGINT AS orders, dd.aov AS avg_order_value,
             coalesce(dd.promo, 0)::BIGINT AS promo_orders FROM g LEFT JOIN dd ON g.date = dd.date)
SELECT date, orders, avg_order_value, promo_orders, (isodow(date) - 1)::INTEGER AS day_of_week,
       (CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END)::INTEGER AS is_weekend, month(date)::INTEGER AS month,
       CASE WHEN count(*) OVER w = 7 THEN avg(orders) OVER w END AS rolling_7
FROM s WINDOW w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def _features_sql(lags, windows, stats, causal: bool, covariates: bool, calendar) -> str:
    cal = {
        "day_of_week": "(isodow(date) - 1)::INTEGER AS day_of_week",
        "is_weekend": "(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END)::INTEGER AS is_weekend",
        "month": "month(date)::INTEGER AS month",
        "day": "day(date)::INTEGER AS day",
    }
    cols = [cal[c] for c in calendar]
    cols += [f"lag(orders, {k}) OVER (ORDER BY date)::DOUBLE AS lag_{k}" for k in lags]
    frames = []
    for n in windows:
        frame = f"ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING" if causal else \
            f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW"
        frames.append(f"w{n} AS (ORDER BY date {frame})")
        if "mean" in stats:
            cols.append(f"CASE WHEN count(orders) OVER w{n} = {n} THEN avg(orders) OVER w{n} END AS rolling_mean_{n}")
        if "std" in stats:
            cols.append(f"CASE WHEN count(orders) OVER w{n} = {n} THEN stddev_samp(orders) OVER w{n} END AS rolling_std_{n}")
    if covariates:
        if causal:
            cols += ["lag(avg_order_value, 1) OVER (ORDER BY date) AS avg_order_value",
                     "lag(total_items, 1) OVER (ORDER BY date)::DOUBLE AS total_items"]
        else:
            cols += ["avg_order_value", "total_items::DOUBLE AS total_items"]
    cols.append("orders::DOUBLE AS label")
    return f"SELECT date, {', '.join(cols)} FROM s WINDOW {', '.join(frames)}"


def _dropna_sql(inner: str, names) -> str:
    return f"SELECT * FROM ({inner}) WHERE " + " AND ".join(f"{n} IS NOT NULL" for n in names)


BACKTEST_FEATURES_SQL = _dropna_sql(
    _features_sql(feat.BACKTEST.lags, feat.BACKTEST.windows, feat.BACKTEST.stats, False, True,
                  feat.BACKTEST.calendar), feat.BACKTEST.feature_names())


def forecast_features_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest's feature table with same-day windows and covariates, kept for parity."""
    return backtest_features(spark, data_dir, causal=False)


FORECAST_FEATURES_SQL = f"WITH {DAILY_SQL}\n{BACKTEST_FEATURES_SQL}"


def causal_forecast_features_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past-only backtest features: windows and covariates end the day before."""
    return backtest_features(spark, data_dir, causal=True)


CAUSAL_FORECAST_FEATURES_SQL = f"WITH {DAILY_SQL}\n" + _dropna_sql(
    _features_sql(feat.BACKTEST.lags, feat.BACKTEST.windows, feat.BACKTEST.stats, True, True,
                  feat.BACKTEST.calendar), feat.BACKTEST.feature_names())


def wide_forecast_features_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide notebook feature table, gaps filled forward then backward."""
    return feat.feature_frame(daily_demand_series(spark, data_dir), feat.WIDE)


def _wide_sql() -> str:
    p = feat.WIDE
    inner = _features_sql(p.lags, p.windows, p.stats, False, False, p.calendar)
    inner = inner.replace("orders::DOUBLE AS label",
                          "avg_order_value / nullif((SELECT median(avg_order_value) FROM s), 0) AS aov_ratio, "
                          "total_items / nullif((SELECT median(total_items) FROM s), 0) AS items_ratio, "
                          "orders::DOUBLE AS label")
    fill = [n for n in p.feature_names() if n not in p.calendar]
    filled = ", ".join(
        f"coalesce(last_value({n} IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
        f"first_value({n} IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS {n}"
        for n in fill)
    return f"SELECT date, {', '.join(p.calendar)}, {filled}, label FROM ({inner})"


WIDE_FORECAST_FEATURES_SQL = f"WITH {DAILY_SQL}\n{_wide_sql()}"


def seasonal_decompose_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive weekly decomposition of daily orders."""
    return ts.seasonal_decompose(ts.daily_totals(_feed(spark, data_dir)), "orders", 7)


SEASONAL_DECOMPOSE_SQL = f"""
WITH {DAILY_SQL},
b AS (SELECT date, orders::DOUBLE AS orders,
             CASE WHEN count(*) OVER c = 7 THEN avg(orders) OVER c END AS trend,
             (row_number() OVER (ORDER BY date) - 1) % 7 AS phase
      FROM s WINDOW c AS (ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
p AS (SELECT phase, avg(orders - trend) AS m FROM b GROUP BY phase),
q AS (SELECT phase, m - avg(m) OVER () AS seasonal FROM p)
SELECT date, orders, trend, seasonal, orders - trend - seasonal AS resid FROM b JOIN q ON b.phase = q.phase
"""


def series_tail_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frozen lag, window and covariate values after the last feature date."""
    daily = daily_demand_series(spark, data_dir)
    ff = feat.feature_frame(daily, feat.BACKTEST)
    return feat.series_tail_state(ff, daily).select(
        "last_date", "lag_1", "lag_7", "lag_14", "lag_28", "rolling_mean_7", "rolling_std_7",
        "rolling_mean_14", "rolling_std_14", "rolling_mean_28", "rolling_std_28",
        "avg_order_value", "total_items")


SERIES_TAIL_STATE_SQL = f"""
WITH {DAILY_SQL}, ff AS ({BACKTEST_FEATURES_SQL}),
y AS (SELECT date, label, row_number() OVER (ORDER BY date DESC) AS back FROM ff),
st AS (SELECT max(date) AS last_date, count(*) AS n, avg(label) AS ma, stddev_samp(label) AS sa,
              {", ".join(f"max(label) FILTER (WHERE back = {k}) AS l{k}" for k in (1, 7, 14, 28))},
              {", ".join(f"avg(label) FILTER (WHERE back <= {n}) AS m{n}, stddev_samp(label) FILTER (WHERE back <= {n}) AS s{n}" for n in (7, 14, 28))}
       FROM y)
SELECT last_date,
       {", ".join(f"CASE WHEN n >= {k} THEN l{k} ELSE ma END AS lag_{k}" for k in (1, 7, 14, 28))},
       {", ".join(f"CASE WHEN n >= {n} THEN m{n} ELSE ma END AS rolling_mean_{n}, CASE WHEN n >= {n} THEN s{n} ELSE sa END AS rolling_std_{n}" for n in (7, 14, 28))},
       (SELECT avg_order_value FROM s ORDER BY date DESC LIMIT 1) AS avg_order_value,
       (SELECT total_items FROM s ORDER BY date DESC LIMIT 1) AS total_items
FROM st
"""


def chronological_split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 80% of feature dates for training, the rest for testing."""
    return modeling.chronological_split(backtest_features(spark, data_dir)).select("date", "split", "label")


CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {DAILY_SQL}, ff AS ({BACKTEST_FEATURES_SQL})
SELECT date, CASE WHEN row_number() OVER (ORDER BY date) - 1 < floor(0.8 * count(*) OVER ()) THEN 'train' ELSE 'test' END AS split,
       label
FROM ff
"""


def expanding_folds_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five expanding-window folds over the feature dates."""
    return modeling.expanding_folds(backtest_features(spark, data_dir), 5)


EXPANDING_FOLDS_SQL = f"""
WITH {DAILY_SQL}, ff AS ({BACKTEST_FEATURES_SQL}),
p AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS pos, count(*) OVER () AS n FROM ff),
x AS (SELECT p.*, r.fold, n // 6 AS t FROM p, (SELECT unnest(range(1, 6)) AS fold) r)
SELECT fold::INTEGER AS fold, date, CASE WHEN pos < n - (6 - fold) * t THEN 'train' ELSE 'test' END AS role
FROM x WHERE pos < n - (5 - fold) * t
"""


def standardize_features_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature scaled by training-only mean and population std, in long form."""
    ff = modeling.chronological_split(backtest_features(spark, data_dir))
    names = feat.BACKTEST.feature_names()
    return modeling.standardize_long(ff, names, F.col("split") == "train", ("date", "split"))


STANDARDIZE_FEATURES_SQL = f"""
WITH {DAILY_SQL}, ff AS ({BACKTEST_FEATURES_SQL}),
sp AS (SELECT *, CASE WHEN row_number() OVER (ORDER BY date) - 1 < floor(0.8 * count(*) OVER ()) THEN 'train' ELSE 'test' END AS split FROM ff),
l AS ({" UNION ALL ".join(f"SELECT date, split, '{n}' AS feature, {n}::DOUBLE AS raw FROM sp" for n in feat.BACKTEST.feature_names())}),
st AS (SELECT feature, avg(raw) AS m, CASE WHEN stddev_pop(raw) = 0 THEN 1 ELSE stddev_pop(raw) END AS sd
       FROM l WHERE split = 'train' GROUP BY feature)
SELECT date, split, l.feature, raw, (raw - m) / sd AS scaled FROM l JOIN st ON l.feature = st.feature
"""


def baseline_backtest(daily: DataFrame, value: str = "orders") -> DataFrame:
    """Model-free predictions: previous day, same day last week, mean of the last 7 days.

    Dates from the 8th row on, where all three exist; long form by model.
    """
    w = ts.series_window()
    y = F.col(value).cast("double")
    b = daily.select(
        "date", y.alias("actual"),
        F.lag(y, 1).over(w).alias("lag_1"), F.lag(y, 7).over(w).alias("lag_7"),
        F.avg(y).over(w.rowsBetween(-7, -1)).alias("mean_7"),
        F.row_number().over(w).alias("_rn")).where(F.col("_rn") >= 8)
    stacked = b.select("date", "actual", F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), F.col(m).alias("predicted")) for m in BASELINE_MODELS])).alias("p"))
    return stacked.select("p.model", "date", "actual", "p.predicted",
                          (F.col("actual") - F.col("p.predicted")).alias("error"))


def backtest_predictions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual daily orders beside three model-free predictions."""
    return baseline_backtest(ts.daily_totals(_feed(spark, data_dir)))


BACKTEST_SQL = f"""{DAILY_SQL},
b AS (SELECT date, orders::DOUBLE AS y, lag(orders, 1) OVER w::DOUBLE AS l1, lag(orders, 7) OVER w::DOUBLE AS l7,
             avg(orders) OVER (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS m7,
             row_number() OVER w AS rn
      FROM s WINDOW w AS (ORDER BY date)),
bp AS (SELECT 'lag_1' AS model, date, y AS actual, l1 AS predicted, y - l1 AS error FROM b WHERE rn >= 8
       UNION ALL SELECT 'lag_7', date, y, l7, y - l7 FROM b WHERE rn >= 8
       UNION ALL SELECT 'mean_7', date, y, m7, y - m7 FROM b WHERE rn >= 8)"""

BACKTEST_PREDICTIONS_SQL = f"WITH {BACKTEST_SQL}\nSELECT * FROM bp"


def regression_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight regression metrics per model-free predictor."""
    return modeling.regression_metrics(backtest_predictions_report(spark, data_dir), ["model"], 1)


REGRESSION_METRICS_SQL = f"""
WITH {BACKTEST_SQL},
a AS (SELECT model, count(*) AS n, sum(error * error) AS sse, var_pop(actual) AS vy, avg(abs(error)) AS mae,
             avg(error * error) AS mse,
             100 * avg(abs(error) / greatest(abs(actual), 2.220446049250313e-16)) AS mape,
             var_pop(error) AS ve, max(abs(error)) AS max_error
      FROM bp GROUP BY model)
SELECT model, n::BIGINT AS n, 1 - sse / (vy * n) AS r2, 1 - (sse / (vy * n)) * (n - 1) / (n - 2) AS adj_r2,
       mae, mse, sqrt(mse) AS rmse, mape, 1 - ve / vy AS explained_variance, max_error
FROM a
"""


def select_best_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout predictions of the model-free predictor with the lowest MAPE."""
    return modeling.select_best_model(backtest_predictions_report(spark, data_dir), BASELINE_MODELS)


SELECT_BEST_MODEL_SQL = f"""
WITH {BACKTEST_SQL},
shared AS (SELECT date FROM bp GROUP BY date HAVING count(DISTINCT model) = (SELECT count(DISTINCT model) FROM bp)),
sp AS (SELECT date, row_number() OVER (ORDER BY date) - 1 < floor(0.8 * count(*) OVER ()) AS is_train FROM shared),
h AS (SELECT bp.* FROM bp JOIN sp ON bp.date = sp.date WHERE NOT is_train),
sc AS (SELECT model, 100 * avg(abs(actual - predicted) / greatest(abs(actual), 2.220446049250313e-16)) AS mape
       FROM h GROUP BY model),
best AS (SELECT model, mape FROM sc
         ORDER BY mape, CASE model WHEN 'lag_1' THEN 1 WHEN 'lag_7' THEN 2 ELSE 3 END LIMIT 1)
SELECT h.date, h.model AS best_model, best.mape AS holdout_mape, h.actual, h.predicted
FROM h JOIN best ON h.model = best.model
"""


TREND_CATEGORY = "Dairy & Breakfast"
TREND_AS_OF = datetime(2026, 1, 1)
TREND_DAYS = 365


def category_sales_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue of one category by promised delivery over the year before 2026-01-01."""
    since = TREND_AS_OF - timedelta(days=TREND_DAYS)
    return ts.category_sales_trend(_feed(spark, data_dir), TREND_CATEGORY, since,
                                   daily=TREND_DAYS <= 31)


CATEGORY_SALES_TREND_SQL = f"""
WITH {CLEAN_FEED}
SELECT strftime(promised_delivery_time, '%Y-%m') AS period, coalesce(sum(order_total), 0)::DOUBLE AS revenue
FROM f WHERE category = 'Dairy & Breakfast' AND promised_delivery_time >= TIMESTAMP '2025-01-01 00:00:00'
GROUP BY 1
"""


def category_daily_demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per exact category for every date of the table's range, empty days zero."""
    feed = _feed(spark, data_dir)
    return ts.daily_totals(feed, keys=["category"], whole_range_of=feed)


CATEGORY_DAILY_DEMAND_SQL = f"""
WITH {CLEAN_FEED},
r AS (SELECT min(order_date)::DATE AS lo, max(order_date)::DATE AS hi FROM f),
k AS (SELECT DISTINCT category FROM f WHERE category IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT k.category, unnest(generate_series(r.lo, r.hi, INTERVAL 1 DAY))::DATE AS date FROM k, r),
d AS (SELECT category, order_date::DATE AS date, count(order_id) AS orders, coalesce(sum(order_total), 0) AS revenue
      FROM f WHERE category IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT g.category, g.date, coalesce(d.orders, 0)::BIGINT AS orders, coalesce(d.revenue, 0)::DOUBLE AS revenue
FROM g LEFT JOIN d ON g.category = d.category AND g.date = d.date
"""
