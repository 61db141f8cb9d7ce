"""Feedback phrases, lateness and reorder odds, and product stock: laws, hand-made rows and accuracy on held-out dates."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cartlytics.operators import feedback, odds, stock
from cartlytics.plans import outlooks
from cartlytics.sources.tables import read_order_feed, read_product_catalog
from tests.compare import assert_same
from tests.conftest import data_root

TABLES = [os.path.join(data_root(), name) for name in ("odd", "sf0.01")]


@pytest.mark.parametrize("data_dir", TABLES, ids=os.path.basename)
def test_complaint_phrases_match_sql(spark, data_dir):
    assert_same(outlooks.complaint_phrases_report(spark, data_dir), outlooks.COMPLAINT_PHRASES_SQL, data_dir)


def test_phrases_of_many_scripts(spark):
    # Made-up feedback: a decomposed accent, a no-break space, punctuation between words, repeats and no word at all.
    rows = [(1, "Café LATE, late  café", 2.0), (1, "late", 5.0), (1, "?!", 1.0), (2, "देर से", 4.0), (3, None, 1.0), (1, "late", None)]
    lines = spark.createDataFrame(rows, "product_id long, feedback_text string, rating double")
    catalog = spark.createDataFrame([(1, "Dairy")], "product_id long, category string")
    got = {(r.category, r.phrase): (r.feedbacks, r.low_rated, r.lift) for r in feedback.complaint_phrases(lines, catalog).collect()}
    assert got.pop(("Dairy", "late")) == (2, 1, pytest.approx(0.75))
    assert got == {("Dairy", "caf\u00e9"): (1, 1, 1.5), ("Dairy", "caf\u00e9 late"): (1, 1, 1.5), ("Dairy", "late caf\u00e9"): (1, 1, 1.5),
                   (None, "देर"): (1, 0, None), (None, "से"): (1, 0, None), (None, "देर से"): (1, 0, None)}


def test_long_feedback_is_counted_whole(spark):
    lines = spark.createDataFrame([(1, "slow " * 400_000 + "end", 1.0)], "product_id long, feedback_text string, rating double")
    catalog = spark.createDataFrame([], "product_id long, category string")
    assert {r.phrase for r in feedback.complaint_phrases(lines, catalog).collect()} == {"slow", "slow slow", "slow end", "end"}


def before_last(lines, days):
    """Dated lines without those of the last ``days`` dates, and those."""
    last = lines.select(F.max(F.to_date("order_date"))).first()[0]
    recent = F.to_date("order_date") > F.lit(last - dt.timedelta(days))
    return lines.where(~recent), lines.where(recent)


@pytest.mark.parametrize("data_dir", TABLES, ids=os.path.basename)
def test_late_risk_beats_the_earlier_share(spark, data_dir):
    columns = ("order_date", "promised_delivery_time", "actual_delivery_time", "area", "delivery_partner_id")
    orders = odds.order_outcomes(outlooks.current_columns(spark, data_dir, *columns)).persist()
    scored = outlooks.late_order_risk_job(spark, data_dir).persist()
    earlier = orders.join(scored, "order_id", "left_anti").select(F.avg(F.col("late").cast("double"))).first()[0]
    y, p = F.col("late").cast("double"), F.col("late_probability")
    ours, same = scored.select(F.avg((p - y) ** 2), F.avg((earlier - y) ** 2)).first()
    assert ours <= 0.9 * same
    assert scored.where(p.isNull() | ~p.between(0, 1)).isEmpty()
    # Outcomes within the scored dates must not matter.
    hidden = orders.join(scored.select("order_id", F.lit(True).alias("_new")), "order_id", "left").withColumn(
        "late", F.when(F.col("_new"), ~F.col("late")).otherwise(F.col("late")))
    again = odds.late_order_risk(hidden).select("order_id", F.col("late_probability").alias("q"))
    assert scored.join(again, "order_id").where(F.abs(p - F.col("q")) > 1e-12).isEmpty()


@pytest.mark.parametrize("data_dir", TABLES, ids=os.path.basename)
def test_reorder_odds_on_held_out_dates(spark, data_dir):
    lines = outlooks.current_columns(spark, data_dir, "customer_id_x", "order_date").where("customer_id_x IS NOT NULL").persist()
    known, later = before_last(lines, 30)
    found = odds.reorder_odds(odds.reorder_snapshots(known).persist()).persist()
    assert found.count() == known.select("customer_id_x").distinct().count()
    _, recent = before_last(known, 30)
    share = recent.select("customer_id_x").distinct().count() / found.count()
    did = later.select("customer_id_x", F.lit(1.0).alias("y")).distinct()
    y = F.coalesce("y", F.lit(0.0))
    ours, same = found.join(did, "customer_id_x", "left").select(F.avg((F.col("order_probability") - y) ** 2), F.avg((share - y) ** 2)).first()
    assert ours <= 1.02 * same


@pytest.mark.parametrize("data_dir", TABLES, ids=os.path.basename)
def test_stock_forecast_on_held_out_week(spark, data_dir):
    lines = outlooks.current_columns(spark, data_dir, "area", "order_date", "quantity").where("area IS NOT NULL").persist()
    known, later = before_last(lines, 7)
    units = stock.product_units(known).persist()
    plan = stock.product_stock_plan(units, read_product_catalog(spark, data_dir))
    sold = later.groupBy("area", "product_id").agg(F.sum("quantity").alias("y"))
    y = F.coalesce("y", F.lit(0.0))
    ours, same = (plan.join(units, ["area", "product_id"]).join(sold, ["area", "product_id"], "left")
                  .select(F.sum((F.col("forecast_units") - y) ** 2), F.sum((F.col("recent_units") / 4 - y) ** 2)).first())
    assert ours <= 0.95 * same


def test_stock_covers_shelf_life_and_unknown_products(spark):
    # Made-up lines: a product that spoils in three days, one without a quantity and one outside the catalog.
    day = dt.datetime(2024, 5, 1, 9)
    lines = spark.createDataFrame([("A", 1, day, 8.0), ("A", 2, day, None), ("B", 9, day, 4.0)],
                                  "area string, product_id long, order_date timestamp_ntz, quantity double")
    catalog = spark.createDataFrame([(1, 3, 10.0), (2, 40, 5.0)], "product_id long, shelf_life_days int, mrp double")
    got = {(r.area, r.product_id): r for r in stock.product_stock_plan(stock.product_units(lines), catalog).collect()}
    assert {k: r.cover_days for k, r in got.items()} == {("A", 1): 3, ("A", 2): 5, ("B", 9): 5}
    first = got["A", 1]
    assert first.stock_value == pytest.approx(first.stock_units * 10) == pytest.approx(1.2 * first.forecast_units * 3 / 7 * 10)
    # Three units a week, two thirds of them in area A, where product 1 has 8 of 8 units and 8 of 12 everywhere.
    assert first.forecast_units == pytest.approx(3 * 8 / 12 * (8 + 100 * 8 / 12) / (8 + 100))
    assert got["A", 2].forecast_units == 0 and got["B", 9].stock_value is None


def test_no_rows_give_no_rows(spark):
    feed = read_order_feed(spark, TABLES[0]).limit(0)
    catalog = read_product_catalog(spark, TABLES[0])
    assert odds.late_order_risk(odds.order_outcomes(feed)).isEmpty()
    assert odds.reorder_odds(odds.reorder_snapshots(feed)).isEmpty()
    assert stock.product_stock_plan(stock.product_units(feed), catalog).isEmpty()
    assert feedback.complaint_phrases(feed, catalog).isEmpty()
