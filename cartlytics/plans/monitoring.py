"""Jobs that watch customers, demand and restated figures, and choose customer clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlytics.operators import clusters, incidents, reach, restatement
from cartlytics.operators import timeseries as ts
from cartlytics.plans.groups import GROUP, group_daily_sales
from cartlytics.plans.preparation import write_table
from cartlytics.plans.sqlparts import CLEAN_FEED
from cartlytics.session import new_run_dir
from cartlytics.sources.tables import read_order_feed, read_product_catalog

CLUSTER_COLUMNS = ("total_orders", "avg_order_value")
CLUSTER_CHOICES = (2, 3, 4, 5)


def customer_reach_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customers of the last 30 days and those of them who came back, for every date and category.

    The daily summaries are stored; ``operators.reach.reach_between`` answers
    any other range and choice of categories from them.
    """
    catalog = read_product_catalog(spark, data_dir)
    days = write_table(reach.daily_customers(read_order_feed(spark, data_dir), catalog),
                       f"{out_dir or new_run_dir(spark, 'customer_reach')}/daily_customers")
    return reach.rolling_reach(days, catalog)


CUSTOMER_REACH_SQL = """
WITH l AS (SELECT DISTINCT order_date::DATE AS date, c.category, customer_id_x AS customer
           FROM order_feed o JOIN product_catalog c ON o.product_id = c.product_id
           WHERE customer_id_x IS NOT NULL AND order_date IS NOT NULL),
x AS (SELECT * FROM l UNION SELECT date, NULL, customer FROM l),
e AS (SELECT (date + age::INTEGER)::DATE AS date, category, customer, bool_or(age < 30) AS now, bool_or(age >= 30) AS before
      FROM x, range(60) AS a(age) GROUP BY 1, 2, 3),
n AS (SELECT date, category, count_if(now) AS customers, count_if(now AND before) AS returning_customers FROM e GROUP BY 1, 2),
g AS (SELECT d::DATE AS date, category FROM (SELECT DISTINCT category FROM product_catalog UNION ALL SELECT NULL),
      (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS d FROM l))
SELECT g.date, g.category, coalesce(customers, 0)::BIGINT AS customers, coalesce(returning_customers, 0)::BIGINT AS returning_customers
FROM g LEFT JOIN n ON n.date = g.date AND n.category IS NOT DISTINCT FROM g.category
"""


def demand_incidents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages and spikes of every area and product category."""
    sales = group_daily_sales(read_order_feed(spark, data_dir), read_product_catalog(spark, data_dir))
    daily = ts.densify(sales.where(F.col("date").isNotNull()).select(*GROUP, "date", "orders"), GROUP, fills={"orders": 0})
    return incidents.demand_incidents(daily, GROUP)


DEMAND_INCIDENTS_SQL = """
WITH l AS (SELECT order_date::DATE AS date, area, c.category
           FROM order_feed o LEFT JOIN product_catalog c ON o.product_id = c.product_id WHERE order_date IS NOT NULL),
g AS (SELECT 'area' AS dimension, area AS value, date FROM l WHERE area IS NOT NULL
      UNION ALL SELECT 'category', category, date FROM l WHERE category IS NOT NULL),
d AS (SELECT dimension, value, d::DATE AS date FROM (SELECT DISTINCT dimension, value FROM g),
      (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS d FROM g)),
s AS (SELECT d.dimension, d.value, d.date, count(g.date) AS orders
      FROM d LEFT JOIN g ON g.dimension = d.dimension AND g.value = d.value AND g.date = d.date GROUP BY 1, 2, 3),
q AS (SELECT a.dimension, a.value, a.date, a.orders, quantile_cont(b.orders, 0.25) AS q1, quantile_cont(b.orders, 0.5) AS q2,
             quantile_cont(b.orders, 0.75) AS q3
      FROM s AS a JOIN s AS b ON b.dimension = a.dimension AND b.value = a.value AND a.date - b.date IN (7, 14, 21, 28, 35, 42, 49, 56)
      GROUP BY 1, 2, 3, 4 HAVING count(*) = 8),
f AS (SELECT *, CASE WHEN orders > q3 + 1.5 * (q3 - q1) THEN 'high' ELSE 'low' END AS direction FROM q
      WHERE orders > q3 + 1.5 * (q3 - q1) OR orders < q1 - 1.5 * (q3 - q1)),
r AS (SELECT *, date - row_number() OVER (PARTITION BY dimension, value, direction ORDER BY date)::INTEGER AS run FROM f)
SELECT dimension, value, direction, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS days,
       sum(orders)::BIGINT AS orders, sum(q2) AS expected_orders
FROM r GROUP BY dimension, value, direction, run
"""


def month_close_restatement_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every month's figures at its close and now; lines added or changed since the close are written."""
    out = out_dir or new_run_dir(spark, "month_close")
    versions = write_table(restatement.versions_by_close(read_order_feed(spark, data_dir)), f"{out}/versions")
    restatement.late_changes(versions).write.parquet(f"{out}/late_changes")
    return restatement.restated_months(versions)


def _month_view_sql(name: str, source: str) -> str:
    return f"""{name} AS (SELECT m, count(*) AS orders, coalesce(sum(total), 0) AS revenue, 100.0 * sum(on_time) / sum(lines) AS on_time_pct,
        sum(stars) / nullif(sum(rated), 0) AS mean_rating
  FROM (SELECT m, order_id, max(order_total) AS total, count(*) AS lines, count_if(coalesce(delivery_status_x = 'On Time', false)) AS on_time,
               sum(rating) AS stars, count(rating) AS rated FROM {source} GROUP BY 1, 2) GROUP BY 1)"""


MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH {CLEAN_FEED},
v AS (SELECT order_id, product_id, received_at, order_date, order_total, delivery_status_x, rating FROM f
      QUALIFY row_number() OVER (PARTITION BY order_id, product_id, received_at) = 1),
months AS (SELECT DISTINCT date_trunc('month', order_date) AS m FROM v WHERE order_date IS NOT NULL),
then_current AS (SELECT m, v.* FROM months JOIN v ON received_at < m + INTERVAL 1 MONTH
      QUALIFY row_number() OVER (PARTITION BY m, order_id, product_id ORDER BY received_at DESC) = 1),
closed_lines AS (SELECT * FROM then_current WHERE date_trunc('month', order_date) = m),
now_lines AS (SELECT date_trunc('month', order_date) AS m, * FROM
      (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY received_at DESC) = 1)
      WHERE order_date IS NOT NULL),
{_month_view_sql("c", "closed_lines")}, {_month_view_sql("n", "now_lines")}
SELECT strftime(coalesce(c.m, n.m), '%Y-%m') AS order_month,
       coalesce(c.orders, 0)::BIGINT AS orders_closed, coalesce(n.orders, 0)::BIGINT AS orders_now,
       coalesce(c.revenue, 0) AS revenue_closed, coalesce(n.revenue, 0) AS revenue_now,
       c.on_time_pct AS on_time_pct_closed, n.on_time_pct AS on_time_pct_now,
       c.mean_rating AS mean_rating_closed, n.mean_rating AS mean_rating_now
FROM c FULL JOIN n ON c.m = n.m
"""


def choose_cluster_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well two to five customer clusters separate the order rows; every row's cluster is written for each number."""
    out = out_dir or new_run_dir(spark, "cluster_choice")
    names = list(CLUSTER_COLUMNS)
    rows = read_order_feed(spark, data_dir).dropna(subset=names)
    points = write_table(rows.groupBy(*[F.col(c).cast("double").alias(c) for c in names]).agg(F.count(F.lit(1)).alias("weight")),
                         f"{out}/points")
    found = clusters.cluster_choices(points, names, CLUSTER_CHOICES)
    scores = [(k, *clusters.cluster_quality(points, names, centroids)) for k, centroids in found.items()]
    best = max(scores, key=lambda s: (s[3], -s[0]), default=(None,))[0]
    labels = [F.struct(F.lit(k).alias("k"), clusters.nearest(names, c).getField("cluster").alias("cluster")) for k, c in found.items()]
    if labels:
        (rows.select("order_id", "product_id", "received_at", *names, F.inline(F.array(*labels)))
             .write.parquet(f"{out}/labelled_rows"))
    return spark.createDataFrame([(*s, s[0] == best) for s in scores],
                                 "k int, rows long, within_ss double, silhouette double, chosen boolean")
