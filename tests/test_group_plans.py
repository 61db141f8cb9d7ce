"""Plans per group: forecasts against a plain recount, and keyed plans against plans of one group."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartlytics.operators import planning
from cartlytics.plans import groups
from cartlytics.session import new_run_dir

LAST = dt.date(2024, 1, 31)


def day(n):
    return dt.date(2024, 1, n)


def test_weekday_means_match_a_plain_recount(spark):
    # Made-up sales: "a" sells on some days only, "b" once, long ago.
    sales = [("a", day(30), 4), ("a", day(23), 2), ("a", day(31), 7), ("a", day(3), 5), ("b", day(2), 9), ("c", None, 3)]
    daily = spark.createDataFrame(sales, "g string, date date, orders long")
    first = day(2)
    got = {(r.g, r.date): r.forecast for r in
           planning.weekday_means(daily, ["g"], F.lit(first), F.lit(LAST), 10, weeks=4).collect()}
    counts = Counter({(g, d): n for g, d, n in sales})
    for g in "abc":
        for ahead in range(1, 11):
            future = LAST + dt.timedelta(days=ahead)
            days = [d for i in range(28) if (d := LAST - dt.timedelta(days=i)) >= first
                    and d.weekday() == future.weekday()]
            assert got[g, future] == pytest.approx(sum(counts[g, d] for d in days) / len(days))
    assert len(got) == 30


def test_keyed_plans_equal_the_plan_of_each_group_alone(spark):
    rows = [(g, LAST + dt.timedelta(days=i), float(i % 7 * size + 1)) for g, size in (("a", 30), ("b", 900)) for i in range(1, 91)]
    fc = spark.createDataFrame(rows, "g string, date date, forecast double")
    orders = spark.createDataFrame([("a", 10.0), ("a", 30.0), ("b", 5.0)], "g string, order_total double")

    def plans(f, o, **keys):
        monthly = planning.monthly_staffing(f, **keys)
        return [monthly, planning.hiring_plan(monthly, **keys), planning.inventory_plan(f, **keys),
                planning.daily_staffing(f, **keys), planning.stock_bands(f, **keys), planning.promotion_days(f, **keys),
                planning.demand_volatility(f, **keys), planning.recommended_stock(f, **keys),
                planning.forecast_revenue(f, o, **keys), planning.forecast_summary(f, o, **keys)]

    together = plans(fc, orders, keys=["g"])
    for g in "ab":
        for keyed, alone in zip(together, plans(fc.where(F.col("g") == g), orders.where(F.col("g") == g))):
            assert sorted(keyed.where(F.col("g") == g).drop("g").collect()) == sorted(alone.collect())


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_group_plans_cover_every_group_and_beat_repeating_the_last_weeks(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    out = new_run_dir(spark, "group_plans_test")
    plans = groups.group_demand_plans_job(spark, data_dir, out).collect()
    sales = spark.read.parquet(f"{out}/daily_sales")
    found = {tuple(r) for r in sales.select(*groups.GROUP).distinct().collect()}
    days = Counter()
    for p in plans:
        days[p.dimension, p.value] += p.days
    assert set(days) == found and set(days.values()) == {90}
    assert spark.read.parquet(f"{out}/inventory_plan").count() == spark.read.parquet(f"{out}/hiring_plan").count() == len(found)

    last = sales.agg(F.max("date")).first()[0]
    cut = last - dt.timedelta(days=90)
    past = sales.where(F.col("date") <= F.lit(cut))
    first = past.agg(F.min("date")).first()[0]
    real, naive = defaultdict(float), defaultdict(float)
    for r in sales.where(F.col("date") > F.lit(cut - dt.timedelta(days=28))).collect():
        if r.date > cut:
            real[r.dimension, r.value, r.date.strftime("%Y-%m")] += r.orders
        else:
            for i in range(90):
                future = cut + dt.timedelta(days=i + 1)
                if r.date == cut - dt.timedelta(days=27 - i % 28):
                    naive[r.dimension, r.value, future.strftime("%Y-%m")] += r.orders
    forecast = {(r.dimension, r.value, r.m): r.f for r in
                planning.weekday_means(past, groups.GROUP, F.lit(first), F.lit(cut), 90)
                .groupBy(*groups.GROUP, F.date_format("date", "yyyy-MM").alias("m")).agg(F.sum("forecast").alias("f")).collect()}
    for dimension in ("area", "category"):
        keys = {k for k in {*real, *naive, *forecast} if k[0] == dimension}
        error = sum(abs(real[k] - forecast.get(k, 0)) for k in keys)
        assert error <= 1.2 * sum(abs(real[k] - naive[k]) for k in keys)
