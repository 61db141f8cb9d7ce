"""Report jobs over the landing table: KPIs, delivery, scorecards and profiles.

Each job reads ``order_feed`` from a data folder (NaN read as null unless the
report counts NaN itself) and returns the report as a DataFrame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlytics.operators import delivery, kpis, profiling, scorecards, sketches
from cartlytics.plans.sqlparts import CLEAN_FEED
from cartlytics.sources.tables import read_order_feed

NEW_CUSTOMERS_AS_OF = datetime(2026, 1, 1)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_order_feed(spark, data_dir)


# ------------------------------------------------------------------ KPIs

def overview_kpis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, customers, latest promised delivery and headline means."""
    return kpis.overview_kpis(_feed(spark, data_dir))


OVERVIEW_KPIS_SQL = f"""
WITH {CLEAN_FEED}
SELECT count(*)::BIGINT AS total_rows, count(DISTINCT customer_id_x)::BIGINT AS distinct_customers,
       max(promised_delivery_time) AS latest_promised, avg(order_total) AS mean_order_value,
       avg(rating) AS mean_rating, avg(margin_percentage) AS mean_margin_pct,
       avg(distance_km) AS mean_distance_km, avg(delivery_time_minutes) AS mean_delivery_minutes
FROM f
"""


def kpi_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, order value, rows and rating now versus 30 days before the latest order."""
    return kpis.kpi_growth(_feed(spark, data_dir))


KPI_GROWTH_SQL = f"""
WITH {CLEAN_FEED},
c AS (SELECT max(order_date) - INTERVAL 30 DAY AS cutoff FROM f),
a AS (
  SELECT coalesce(sum(order_total), 0) AS rev_all,
         coalesce(sum(order_total) FILTER (WHERE order_date < cutoff), 0) AS rev_prior,
         avg(order_total) AS aov_all, avg(order_total) FILTER (WHERE order_date < cutoff) AS aov_prior,
         count(*) AS rows_all, count(*) FILTER (WHERE order_date < cutoff) AS rows_prior,
         avg(rating) AS r_all, avg(rating) FILTER (WHERE order_date < cutoff) AS r_prior
  FROM f, c)
SELECT rev_all::DOUBLE AS revenue,
       (CASE WHEN rev_prior > 0 THEN 100.0 * (rev_all - rev_prior) / rev_prior ELSE 0 END)::DOUBLE AS revenue_growth_pct,
       aov_all AS mean_order_value,
       (CASE WHEN aov_prior > 0 THEN 100.0 * (aov_all - aov_prior) / aov_prior ELSE 0 END)::DOUBLE AS aov_growth_pct,
       rows_all::BIGINT AS rows,
       (CASE WHEN rows_prior > 0 THEN 100.0 * (rows_all - rows_prior) / rows_prior ELSE 0 END)::DOUBLE AS rows_growth_pct,
       r_all AS mean_rating, (r_all - r_prior) AS rating_change
FROM a
"""


def recent_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, revenue, mean value and rating of the last 30 days."""
    return kpis.recent_performance(_feed(spark, data_dir))


RECENT_PERFORMANCE_SQL = f"""
WITH {CLEAN_FEED},
c AS (SELECT max(order_date) - INTERVAL 30 DAY AS cutoff FROM f)
SELECT count(*)::BIGINT AS rows, coalesce(sum(order_total), 0)::DOUBLE AS revenue,
       avg(order_total) AS mean_order_value, avg(rating) AS mean_rating
FROM f, c WHERE order_date > cutoff
"""


def most_common_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category with most rows."""
    return kpis.most_common_category(_feed(spark, data_dir))


MOST_COMMON_CATEGORY_SQL = """
SELECT category, count(*)::BIGINT AS rows FROM order_feed WHERE category IS NOT NULL
GROUP BY category ORDER BY rows DESC, category LIMIT 1
"""


def on_time_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of rows delivered exactly ``On Time``."""
    return kpis.on_time_rate(_feed(spark, data_dir))


ON_TIME_RATE_SQL = """
SELECT 100.0 * count(*) FILTER (WHERE delivery_status_x = 'On Time') / count(*) AS on_time_pct,
       count(*) FILTER (WHERE delivery_status_x = 'On Time')::BIGINT AS on_time_rows,
       count(*)::BIGINT AS rows
FROM order_feed
"""


def satisfaction_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of rows rated 4 or more."""
    return kpis.satisfaction_rate(_feed(spark, data_dir))


SATISFACTION_RATE_SQL = f"""
WITH {CLEAN_FEED}
SELECT 100.0 * count(*) FILTER (WHERE rating >= 4) / count(*) AS satisfaction_pct,
       count(*) FILTER (WHERE rating >= 4)::BIGINT AS satisfied_rows, count(*)::BIGINT AS rows
FROM f
"""


def repeat_row_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows beyond each customer's first row."""
    return kpis.repeat_row_rate(_feed(spark, data_dir))


REPEAT_ROW_RATE_SQL = """
WITH a AS (SELECT count(*) AS n,
                  count(DISTINCT customer_id_x) + max(CASE WHEN customer_id_x IS NULL THEN 1 ELSE 0 END) AS d
           FROM order_feed)
SELECT n::BIGINT AS rows, d::BIGINT AS customers, 100.0 * (n - d) / n AS repeat_row_pct FROM a
"""


def new_customers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers registered in the 30 days before 2026-01-01."""
    return kpis.new_customers(_feed(spark, data_dir), NEW_CUSTOMERS_AS_OF)


NEW_CUSTOMERS_SQL = """
SELECT count(DISTINCT customer_id_x)::BIGINT AS new_customers FROM order_feed
WHERE registration_date >= TIMESTAMP '2025-12-02 00:00:00'
"""


def customer_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with several distinct orders versus exactly one."""
    return kpis.customer_retention(_feed(spark, data_dir))


CUSTOMER_RETENTION_SQL = """
WITH c AS (SELECT customer_id_x, count(DISTINCT order_id) AS n FROM order_feed
           WHERE customer_id_x IS NOT NULL GROUP BY customer_id_x)
SELECT count(*) FILTER (WHERE n > 1)::BIGINT AS repeat_customers,
       count(*) FILTER (WHERE n = 1)::BIGINT AS single_order_customers FROM c
"""


def segment_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valued rows and mean order value per customer segment."""
    return kpis.segment_stats(_feed(spark, data_dir))


SEGMENT_STATS_SQL = f"""
WITH {CLEAN_FEED}
SELECT customer_segment, count(order_total)::BIGINT AS valued_rows, avg(order_total) AS mean_order_value
FROM f WHERE customer_segment IS NOT NULL GROUP BY customer_segment
"""


def delivery_efficiency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean planned share of delivery time, in percent."""
    return kpis.delivery_efficiency(_feed(spark, data_dir))


DELIVERY_EFFICIENCY_SQL = f"""
WITH {CLEAN_FEED},
r AS (SELECT delivery_duration / nullif(delivery_duration + abs(delivery_delay), 0) AS ratio FROM f)
SELECT 100.0 * avg(ratio) AS efficiency_pct, count(ratio)::BIGINT AS rows_used FROM r
"""


def yoy_revenue_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per exported order year and growth from the previous year present."""
    return kpis.yoy_revenue_growth(_feed(spark, data_dir))


YOY_REVENUE_GROWTH_SQL = f"""
WITH {CLEAN_FEED},
y AS (SELECT order_year, coalesce(sum(order_total), 0) AS revenue FROM f
      WHERE order_year IS NOT NULL GROUP BY order_year),
l AS (SELECT order_year, revenue, lag(revenue) OVER (ORDER BY order_year) AS prev FROM y)
SELECT order_year::INTEGER AS order_year, revenue::DOUBLE AS revenue,
       CASE WHEN prev <> 0 THEN 100.0 * (revenue - prev) / prev END AS growth_pct
FROM l
"""


def executive_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with the executive page's headline figures.

    The table-wide figures share one aggregate pass; the most common category
    and the latest year's growth are grouped aggregates read as scalar
    subqueries.
    """
    df = _feed(spark, data_dir)
    top_category = kpis.most_common_category(df).select("category").scalar()
    yoy = kpis.yoy_revenue_growth(df)
    latest_growth = yoy.orderBy(F.desc("order_year")).limit(1).select("growth_pct").scalar()
    return kpis.headline_figures(df, NEW_CUSTOMERS_AS_OF).select(
        "total_rows", "distinct_customers", "mean_order_value", "mean_rating", "mean_margin_pct",
        "mean_distance_km", top_category.alias("top_category"), "on_time_pct", "satisfaction_pct",
        "repeat_row_pct", "new_customers", "efficiency_pct", latest_growth.alias("yoy_growth_pct"))


EXECUTIVE_SUMMARY_SQL = f"""
WITH {CLEAN_FEED},
ov AS (SELECT count(*)::BIGINT AS total_rows, count(DISTINCT customer_id_x)::BIGINT AS distinct_customers,
              avg(order_total) AS mean_order_value, avg(rating) AS mean_rating,
              avg(margin_percentage) AS mean_margin_pct, avg(distance_km) AS mean_distance_km,
              100.0 * count(*) FILTER (WHERE delivery_status_x = 'On Time') / count(*) AS on_time_pct,
              100.0 * count(*) FILTER (WHERE rating >= 4) / count(*) AS satisfaction_pct,
              100.0 * (count(*) - count(DISTINCT customer_id_x) - max(CASE WHEN customer_id_x IS NULL THEN 1 ELSE 0 END)) / count(*) AS repeat_row_pct,
              count(DISTINCT customer_id_x) FILTER (WHERE registration_date >= TIMESTAMP '2025-12-02 00:00:00')::BIGINT AS new_customers,
              100.0 * avg(delivery_duration / nullif(delivery_duration + abs(delivery_delay), 0)) AS efficiency_pct
       FROM f),
top AS (SELECT category FROM f WHERE category IS NOT NULL GROUP BY category ORDER BY count(*) DESC, category LIMIT 1),
y AS (SELECT order_year, coalesce(sum(order_total), 0) AS revenue FROM f WHERE order_year IS NOT NULL GROUP BY order_year),
l AS (SELECT order_year, revenue, lag(revenue) OVER (ORDER BY order_year) AS prev FROM y),
g AS (SELECT CASE WHEN prev <> 0 THEN 100.0 * (revenue - prev) / prev END AS yoy FROM l ORDER BY order_year DESC LIMIT 1)
SELECT total_rows, distinct_customers, mean_order_value, mean_rating, mean_margin_pct, mean_distance_km,
       (SELECT category FROM top) AS top_category, on_time_pct, satisfaction_pct, repeat_row_pct,
       new_customers, efficiency_pct, (SELECT yoy FROM g) AS yoy_growth_pct
FROM ov
"""


# ------------------------------------------------------------------ delivery

def delivery_status_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per exact delivery status."""
    return delivery.delivery_status_mix(_feed(spark, data_dir))


DELIVERY_STATUS_MIX_SQL = """
SELECT delivery_status_x, count(*)::BIGINT AS rows,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM order_feed WHERE delivery_status_x IS NOT NULL GROUP BY delivery_status_x
"""


def _group_stats_sql(key: str) -> str:
    return f"""
WITH {CLEAN_FEED}
SELECT {key}, count(*)::BIGINT AS rows, avg(delivery_time_minutes) AS mean_minutes,
       count(*) FILTER (WHERE delivery_status_x = 'On Time') / count(*)::DOUBLE AS on_time_fraction
FROM f WHERE {key} IS NOT NULL GROUP BY {key}
"""


def partner_delivery_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean minutes and on-time fraction per delivery partner."""
    return delivery.partner_delivery_stats(_feed(spark, data_dir))


PARTNER_DELIVERY_STATS_SQL = _group_stats_sql("delivery_partner_id")


def area_delivery_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean minutes and on-time fraction per delivery area."""
    return delivery.area_delivery_stats(_feed(spark, data_dir))


AREA_DELIVERY_STATS_SQL = _group_stats_sql("area")


def fastest_partners_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten partners with the lowest mean delivery minutes."""
    stats = delivery.partner_delivery_stats(_feed(spark, data_dir))
    return delivery.fastest_delivery(stats, "delivery_partner_id", 10)


FASTEST_PARTNERS_SQL = f"""
WITH s AS ({_group_stats_sql("delivery_partner_id")})
SELECT row_number() OVER (ORDER BY mean_minutes, delivery_partner_id)::INTEGER AS rank,
       delivery_partner_id, mean_minutes, on_time_fraction, rows
FROM s WHERE mean_minutes IS NOT NULL ORDER BY mean_minutes, delivery_partner_id LIMIT 10
"""


def most_reliable_partners_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten partners with the highest on-time fraction."""
    stats = delivery.partner_delivery_stats(_feed(spark, data_dir))
    return delivery.most_reliable_delivery(stats, "delivery_partner_id", 10)


MOST_RELIABLE_PARTNERS_SQL = f"""
WITH s AS ({_group_stats_sql("delivery_partner_id")})
SELECT row_number() OVER (ORDER BY on_time_fraction DESC, delivery_partner_id)::INTEGER AS rank,
       delivery_partner_id, on_time_fraction, mean_minutes, rows
FROM s ORDER BY on_time_fraction DESC, delivery_partner_id LIMIT 10
"""


def area_delivery_leaders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten areas with the fastest mean delivery and the ten most reliable ones."""
    stats = delivery.area_delivery_stats(_feed(spark, data_dir))
    columns = ["rank", "area", "mean_minutes", "on_time_fraction", "rows"]
    fastest = delivery.fastest_delivery(stats, "area").select(F.lit("fastest").alias("ranking"), *columns)
    reliable = delivery.most_reliable_delivery(stats, "area").select(F.lit("most_reliable").alias("ranking"), *columns)
    return fastest.unionByName(reliable)


AREA_DELIVERY_LEADERS_SQL = f"""
WITH s AS ({_group_stats_sql("area")}), r AS (
  SELECT 'fastest' AS ranking, row_number() OVER (ORDER BY mean_minutes, area)::INTEGER AS rank, *
  FROM s WHERE mean_minutes IS NOT NULL
  UNION ALL
  SELECT 'most_reliable', row_number() OVER (ORDER BY on_time_fraction DESC, area)::INTEGER, * FROM s)
SELECT ranking, rank, area, mean_minutes, on_time_fraction, rows FROM r WHERE rank <= 10
"""


def partner_load_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unevenly each day's order rows fall on delivery partners."""
    return delivery.partner_load_skew(_feed(spark, data_dir))


PARTNER_LOAD_SKEW_SQL = """
WITH r AS (SELECT order_date::DATE AS date, delivery_partner_id, count(*)::BIGINT AS rows FROM order_feed
           WHERE order_date IS NOT NULL AND delivery_partner_id IS NOT NULL GROUP BY ALL)
SELECT date, delivery_partner_id, rows, rows / sum(rows) OVER d AS share, max(rows) OVER d / sum(rows) OVER d AS busiest_share
FROM r WINDOW d AS (PARTITION BY date)
"""


def peak_order_hour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day with the most order rows."""
    return delivery.peak_order_hour(_feed(spark, data_dir))


PEAK_ORDER_HOUR_SQL = """
SELECT hour(order_date)::INTEGER AS hour, count(*)::BIGINT AS rows FROM order_feed
WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY rows DESC, hour LIMIT 1
"""


def delivery_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery headline and the change between the last two 30-day spans."""
    return delivery.delivery_summary(_feed(spark, data_dir))


DELIVERY_SUMMARY_SQL = f"""
WITH {CLEAN_FEED},
c AS (SELECT max(order_date) AS latest FROM f),
a AS (
  SELECT avg(delivery_time_minutes) AS mean_minutes, min(delivery_time_minutes) AS best_minutes,
         max(delivery_time_minutes) AS worst_minutes,
         100.0 * count(*) FILTER (WHERE delivery_status_x = 'On Time') / count(*) AS on_time_pct,
         count(*) FILTER (WHERE delivery_status_x IS NOT NULL AND delivery_status_x <> 'On Time')::BIGINT AS late_rows,
         avg(delivery_time_minutes) FILTER (WHERE order_date > latest - INTERVAL 30 DAY AND order_date <= latest) AS recent_mean_minutes,
         avg(delivery_time_minutes) FILTER (WHERE order_date > latest - INTERVAL 60 DAY AND order_date <= latest - INTERVAL 30 DAY) AS previous_mean_minutes
  FROM f, c)
SELECT *, recent_mean_minutes - previous_mean_minutes AS change_minutes FROM a
"""


def hourly_operations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and mean minutes per hour with busiest, quietest and fastest flags."""
    return delivery.hourly_operations(_feed(spark, data_dir))


HOURLY_OPERATIONS_SQL = f"""
WITH {CLEAN_FEED},
h AS (SELECT hour(order_date)::INTEGER AS hour, count(*)::BIGINT AS orders,
             avg(delivery_time_minutes) AS mean_minutes
      FROM f WHERE order_date IS NOT NULL GROUP BY 1)
SELECT hour, orders, mean_minutes,
       row_number() OVER (ORDER BY orders DESC, hour) = 1 AS is_busiest,
       row_number() OVER (ORDER BY orders, hour) = 1 AS is_quietest,
       (row_number() OVER (ORDER BY mean_minutes NULLS LAST, hour) = 1 AND mean_minutes IS NOT NULL) AS is_fastest
FROM h
"""


# ------------------------------------------------------------------ scorecards

def _scorecard_sql(key: str) -> str:
    return f"""
SELECT {key}, count(*)::BIGINT AS orders, coalesce(sum(order_total), 0)::DOUBLE AS revenue,
       avg(rating) AS mean_rating, avg(delivery_time_minutes) AS mean_minutes
FROM f WHERE {key} IS NOT NULL GROUP BY {key}
"""


def category_scorecard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: rows, revenue, mean rating and minutes, ranked by revenue."""
    return scorecards.ranked_scorecard(_feed(spark, data_dir), "category")


CATEGORY_SCORECARD_SQL = f"""
WITH {CLEAN_FEED}, c AS ({_scorecard_sql("category")})
SELECT *, row_number() OVER (ORDER BY revenue DESC, category)::INTEGER AS rank FROM c
"""


def area_scorecard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: rows, revenue, mean rating and minutes, ranked by revenue."""
    return scorecards.ranked_scorecard(_feed(spark, data_dir), "area")


AREA_SCORECARD_SQL = f"""
WITH {CLEAN_FEED}, c AS ({_scorecard_sql("area")})
SELECT *, row_number() OVER (ORDER BY revenue DESC, area)::INTEGER AS rank FROM c
"""


def scorecard_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary lines under the category and area scorecards."""
    return scorecards.dimension_summaries(_feed(spark, data_dir))


def _summary_sql(key: str) -> str:
    return f"""
SELECT '{key}' AS dimension, count(*)::BIGINT AS groups, sum(orders) / count(*)::DOUBLE AS mean_orders_per_group,
       sum(revenue)::DOUBLE AS total_revenue, sum(revenue) / sum(orders) AS revenue_per_order,
       avg(mean_minutes) AS mean_group_minutes, avg(mean_rating) AS mean_group_rating
FROM ({_scorecard_sql(key)})
"""


SCORECARD_SUMMARY_SQL = f"""
WITH {CLEAN_FEED}
{_summary_sql("category")} UNION ALL {_summary_sql("area")}
"""


def scorecard_leaders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-revenue, fastest and best-rated category and area."""
    return scorecards.dimension_leaders(_feed(spark, data_dir))


def _leaders_sql(key: str) -> str:
    return f"""
SELECT * FROM (
  SELECT '{key}' AS dimension, 'revenue' AS leader, {key} AS value, revenue AS metric FROM ({_scorecard_sql(key)})
  ORDER BY revenue DESC, {key} LIMIT 1)
UNION ALL SELECT * FROM (
  SELECT '{key}', 'fastest', {key}, mean_minutes FROM ({_scorecard_sql(key)}) WHERE mean_minutes IS NOT NULL
  ORDER BY mean_minutes, {key} LIMIT 1)
UNION ALL SELECT * FROM (
  SELECT '{key}', 'rating', {key}, mean_rating FROM ({_scorecard_sql(key)}) WHERE mean_rating IS NOT NULL
  ORDER BY mean_rating DESC, {key} LIMIT 1)
"""


SCORECARD_LEADERS_SQL = f"""
WITH {CLEAN_FEED}
{_leaders_sql("category")} UNION ALL {_leaders_sql("area")}
"""


def revenue_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of revenue, percent to one decimal."""
    return scorecards.revenue_share(_feed(spark, data_dir), "category", 1)


REVENUE_SHARE_SQL = f"""
WITH {CLEAN_FEED},
c AS (SELECT category, coalesce(sum(order_total), 0)::DOUBLE AS revenue FROM f
      WHERE category IS NOT NULL GROUP BY category)
SELECT category, revenue, round_even(100.0 * revenue / sum(revenue) OVER () * 10, 0) / 10 AS share_pct FROM c
"""


def top_revenue_groups_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 categories and top 10 areas by revenue."""
    return scorecards.top_revenue_groups(_feed(spark, data_dir))


def _top_sql(key: str) -> str:
    return f"""
SELECT '{key}' AS dimension, {key} AS value, revenue,
       row_number() OVER (ORDER BY revenue DESC, {key})::INTEGER AS rank
FROM (SELECT {key}, coalesce(sum(order_total), 0)::DOUBLE AS revenue FROM f WHERE {key} IS NOT NULL GROUP BY {key})
QUALIFY rank <= 10
"""


TOP_REVENUE_GROUPS_SQL = f"""
WITH {CLEAN_FEED}
{_top_sql("category")} UNION ALL {_top_sql("area")}
"""


def top_products_per_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with most revenue in each category."""
    return scorecards.top_products(_feed(spark, data_dir), 10)


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {CLEAN_FEED},
p AS (SELECT category, product_name, coalesce(sum(order_total), 0)::DOUBLE AS revenue, count(*)::BIGINT AS rows
      FROM f WHERE category IS NOT NULL AND product_name IS NOT NULL GROUP BY 1, 2)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_name)::INTEGER AS rank,
       product_name, revenue, rows
FROM p QUALIFY rank <= 10
"""


# ------------------------------------------------------------------ profiles

def describe_columns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each numeric column."""
    return profiling.describe_columns(_feed(spark, data_dir))


DESCRIBE_COLUMNS_SQL = f"WITH {CLEAN_FEED}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT {c}::DOUBLE AS v FROM f)"""
    for c in profiling.NUMERIC_PROFILE_COLUMNS)


def value_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency, share and rank of every value of the text columns."""
    return profiling.value_counts(_feed(spark, data_dir))


VALUE_COUNTS_SQL = "WITH u AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM order_feed WHERE {c} IS NOT NULL"
    for c in profiling.TEXT_PROFILE_COLUMNS) + """),
c AS (SELECT column_name, value, count(*)::BIGINT AS rows FROM u GROUP BY 1, 2)
SELECT column_name, value, rows, rows / sum(rows) OVER (PARTITION BY column_name) AS share,
       row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value)::INTEGER AS rank
FROM c
"""


def value_histograms_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of order value (30 bins) and delivery minutes (20 bins)."""
    return profiling.value_histograms(_feed(spark, data_dir))


def _histogram_sql(column: str, n: int) -> str:
    return f"""
SELECT '{column}' AS column_name, b.bin::INTEGER AS bin,
       CASE WHEN s.hi = s.lo THEN s.lo ELSE s.lo + (b.bin - 1) * (s.hi - s.lo) / {n}.0 END AS bin_start,
       CASE WHEN s.hi = s.lo THEN s.hi ELSE s.lo + b.bin * (s.hi - s.lo) / {n}.0 END AS bin_end,
       coalesce(c.rows, 0)::BIGINT AS rows
FROM (SELECT min({column}) AS lo, max({column}) AS hi FROM f) s
CROSS JOIN LATERAL (SELECT unnest(generate_series(1, CASE WHEN s.hi = s.lo THEN 1 ELSE {n} END)) AS bin) b
LEFT JOIN (
  SELECT CASE WHEN s2.hi = s2.lo THEN 1
              ELSE least(floor(({column} - s2.lo) / ((s2.hi - s2.lo) / {n}.0))::INTEGER + 1, {n}) END AS bin,
         count(*) AS rows
  FROM f, (SELECT min({column}) AS lo, max({column}) AS hi FROM f) s2
  WHERE {column} IS NOT NULL GROUP BY 1) c ON c.bin = b.bin
WHERE s.lo IS NOT NULL
"""


VALUE_HISTOGRAMS_SQL = f"""
WITH {CLEAN_FEED}
{_histogram_sql("order_total", 30)} UNION ALL {_histogram_sql("delivery_time_minutes", 20)}
"""


def filter_domain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories and the first and last order dates for the filters."""
    return profiling.filter_domain(_feed(spark, data_dir))


FILTER_DOMAIN_SQL = """
SELECT (SELECT list(category ORDER BY category) FROM (SELECT DISTINCT category FROM order_feed WHERE category IS NOT NULL)) AS categories,
       min(order_date)::DATE AS first_date, max(order_date)::DATE AS last_date
FROM order_feed
"""


def order_preview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five landing rows in arrival order (NaN shown as stored)."""
    raw = read_order_feed(spark, data_dir, nan_as_null=False)
    return profiling.preview(raw, ["received_at", "order_id", "product_id"], 5,
                             ["order_id", "product_id", "order_date", "order_total", "category",
                              "customer_id_x", "delivery_status_x", "received_at"])


ORDER_PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY received_at, order_id, product_id)::INTEGER AS rank,
       order_id, product_id, order_date, order_total, category, customer_id_x, delivery_status_x, received_at
FROM order_feed ORDER BY received_at, order_id, product_id LIMIT 5
"""


def feed_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column nulls, NaN and distinct values, plus copy and re-send counts."""
    return profiling.feed_quality_report(read_order_feed(spark, data_dir, nan_as_null=False))


def _quality_sql() -> str:
    from cartlytics.plans.sqlparts import FLOAT_COLUMNS
    from cartlytics.sources.tables import ORDER_FEED_COLUMNS

    parts = []
    for i, c in enumerate(ORDER_FEED_COLUMNS, start=1):
        nans = f"count(*) FILTER (WHERE isnan({c}))" if c in FLOAT_COLUMNS else "0"
        parts.append(f"SELECT {i} AS position, '{c}' AS column_name, count(*) AS rows, "
                     f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, {nans} AS nans, "
                     f"count(DISTINCT {c}) AS distinct_values FROM order_feed")
    return ("WITH per_column AS (" + " UNION ALL ".join(parts) + "),\n"
            "copies AS (SELECT (SELECT count(*) FROM order_feed) AS n, "
            "(SELECT count(*) FROM (SELECT DISTINCT * FROM order_feed)) AS d, "
            "(SELECT count(*) FROM (SELECT DISTINCT order_id, product_id FROM order_feed)) AS k)\n"
            "SELECT position::INTEGER AS position, column_name, rows::BIGINT AS rows, nulls::BIGINT AS nulls, "
            "nans::BIGINT AS nans, distinct_values::BIGINT AS distinct_values, (n - d)::BIGINT AS exact_copies, "
            "(d - k)::BIGINT AS resent_versions FROM per_column, copies")


FEED_QUALITY_REPORT_SQL = _quality_sql()


def late_arrival_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late rows reach the landing table, per order month."""
    return profiling.late_arrival_profile(read_order_feed(spark, data_dir, nan_as_null=False))


LATE_ARRIVAL_PROFILE_SQL = """
WITH k AS (SELECT order_id, product_id, min(received_at) AS first_seen FROM order_feed GROUP BY 1, 2),
r AS (SELECT o.*, epoch_us(o.received_at) - epoch_us(o.order_date) AS lag_us, k.first_seen
      FROM order_feed o JOIN k ON o.order_id = k.order_id AND o.product_id = k.product_id
      WHERE o.order_date IS NOT NULL)
SELECT strftime(order_date, '%Y-%m') AS order_month, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE lag_us <= 3600000000)::BIGINT AS within_1h,
       count(*) FILTER (WHERE lag_us <= 24 * 3600000000)::BIGINT AS within_1d,
       count(*) FILTER (WHERE lag_us <= 7 * 24 * 3600000000)::BIGINT AS within_7d,
       count(*) FILTER (WHERE lag_us > 30 * 24 * 3600000000)::BIGINT AS over_30d,
       max(lag_us) / 3600000000.0 AS max_lag_hours,
       count(*) FILTER (WHERE received_at > first_seen)::BIGINT AS resent_rows
FROM r GROUP BY 1
"""


# ------------------------------------------------------------------ sketches

def approx_order_value_quantiles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of order value per area."""
    return sketches.approx_quantiles(_feed(spark, data_dir), "area", "order_total")


def approx_distinct_customers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per area and month (small groups exact)."""
    df = _feed(spark, data_dir).where(
        F.col("area").isNotNull() & F.col("order_date").isNotNull() & F.col("customer_id_x").isNotNull())
    df = df.withColumn("month", F.date_format("order_date", "yyyy-MM"))
    return sketches.approx_distinct(df, ["area", "month"], "customer_id_x")


def cohort_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts of first orders and the share still ordering in each later month."""
    from cartlytics.operators.customers import cohort_retention
    return cohort_retention(_feed(spark, data_dir))


COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id_x, date_trunc('month', order_date)::DATE AS m FROM order_feed
           WHERE customer_id_x IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id_x, min(m) AS cohort FROM a GROUP BY 1),
n AS (SELECT c.cohort, a.m, count(*) AS active FROM a JOIN c ON a.customer_id_x = c.customer_id_x GROUP BY 1, 2),
s AS (SELECT cohort, active AS size FROM n WHERE m = cohort)
SELECT strftime(n.cohort, '%Y-%m') AS cohort, strftime(n.m, '%Y-%m') AS month,
       ((year(n.m) - year(n.cohort)) * 12 + month(n.m) - month(n.cohort))::INTEGER AS months_since,
       s.size::BIGINT AS cohort_size, n.active::BIGINT AS active_customers, n.active / s.size AS retention
FROM n JOIN s ON n.cohort = s.cohort
"""
