"""Demand plans for every delivery area and product category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlytics.operators import group_models, planning
from cartlytics.plans.preparation import write_table
from cartlytics.session import new_run_dir
from cartlytics.sources.tables import read_order_feed, read_product_catalog

GROUP = ["dimension", "value"]
HORIZON_DAYS = 90
BUFFER_PCT = 20.0


def group_daily_sales(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Order rows and order values per area, per catalog category, and date; days without rows are left out.

    Rows are added up per area, product and date before the catalog joins in.
    """
    day = (orders.groupBy("area", "product_id", F.to_date("order_date").alias("date"))
                 .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("value_sum"),
                      F.count("order_total").alias("value_count")))
    named = day.join(catalog.select("product_id", "category"), "product_id", "left")
    groups = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in ("area", "category")])
    return (named.select("date", "orders", "value_sum", "value_count", F.inline(groups))
                 .where(F.col("value").isNotNull()).groupBy(*GROUP, "date")
                 .agg(*[F.sum(c).alias(c) for c in ("orders", "value_sum", "value_count")]))


def group_forecast(sales: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Daily orders of every group for the ``horizon`` days after the last date of any group."""
    first, last = (sales.select(pick("date")).scalar() for pick in (F.min, F.max))
    return planning.weekday_means(sales, GROUP, first, last, horizon)


def group_demand_plans_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast 90 days for every area and category; write daily, inventory and hiring plans, return the monthly ones."""
    out = out_dir or new_run_dir(spark, "group_demand_plans")
    sales = write_table(group_daily_sales(read_order_feed(spark, data_dir), read_product_catalog(spark, data_dir)),
                        f"{out}/daily_sales")
    fc = write_table(planning.safety_stock(group_forecast(sales), BUFFER_PCT), f"{out}/forecast")
    planning.inventory_plan(fc, BUFFER_PCT / 100, keys=GROUP).write.parquet(f"{out}/inventory_plan")
    monthly = planning.monthly_staffing(fc, BUFFER_PCT, keys=GROUP)
    planning.hiring_plan(monthly, keys=GROUP).write.parquet(f"{out}/hiring_plan")
    means = sales.groupBy(*GROUP).agg(F.try_divide(F.sum("value_sum"), F.sum("value_count")).alias("mean_value"))
    return planning.monthly_plan(fc, means, GROUP, BUFFER_PCT)


def group_model_selection_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backtest three models for every area and category, and forecast 90 days with each one's best.

    Writes every test prediction and the forecasts; returns the errors per
    group and model.
    """
    out = out_dir or new_run_dir(spark, "group_model_selection")
    sales = write_table(group_daily_sales(read_order_feed(spark, data_dir), read_product_catalog(spark, data_dir)),
                        f"{out}/daily_sales")
    first, last = sales.agg(F.min("date"), F.max("date")).first()
    frame = write_table(group_models.model_frame(sales, GROUP, first, last), f"{out}/features")
    linear = write_table(group_models.fit_linear(frame, GROUP), f"{out}/linear_models")
    predictions = write_table(group_models.backtest(frame, GROUP, linear), f"{out}/test_predictions")
    scores = write_table(group_models.choose_models(predictions, GROUP), f"{out}/scores")
    group_models.forecast_by_best(frame, GROUP, scores.where("best"), linear, HORIZON_DAYS).write.parquet(f"{out}/forecast")
    return scores.select(*GROUP, "model", "n_test", "mae", "rmse", "mape", "best")
