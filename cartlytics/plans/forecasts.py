"""Model jobs: backtests, model comparison, recursive and frozen forecasts,
clustering, and the end-to-end forecast pages and batch export.

Model settings follow the dashboards and the batch backtest (number of trees,
depth and learning rate, seed 42). Side outputs (fold predictions, metrics,
plans, exports) are written under a fresh run folder of the output root.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlytics.operators import forecasting, models, planning
from cartlytics.operators import features as feat
from cartlytics.operators import timeseries as ts
from cartlytics.plans.preparation import report_orders, write_table
from cartlytics.session import materialize, new_run_dir
from cartlytics.sources import csv_files
from cartlytics.sources.tables import read_order_feed

HORIZON_RECURSIVE = 90
HORIZON_FROZEN = 240
AREA_HISTORY_END = date(2025, 12, 31)
AREA_HORIZON = 28


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_order_feed(spark, data_dir)


def basic_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Sparse daily history (days with rows only) and its 'basic' features."""
    daily = materialize(ts.daily_demand(_feed(spark, data_dir), drop_empty=True))
    return daily, feat.feature_frame(daily, feat.BASIC)


def compare_features(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dense daily orders and the dashboard's comparison features."""
    daily = materialize(ts.daily_totals(orders))
    return daily, feat.feature_frame(daily, feat.COMPARE)


def holdout_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on an 80/20 chronological split with eight test metrics."""
    _, ff = basic_features(spark, data_dir)
    res = forecasting.holdout_evaluation(ff, feat.BASIC.feature_names(),
                                         models.gbt(*forecasting.GBT_SETTINGS["holdout"]), scale=True)
    return res.metrics


def cross_validate_forecast_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five expanding-window folds; out-of-fold predictions are written, metrics returned."""
    daily = materialize(ts.daily_demand(_feed(spark, data_dir)))
    ff = feat.feature_frame(daily, feat.BACKTEST)
    out = out_dir or new_run_dir(spark, "cross_validation")
    oof = forecasting.cross_validate(ff, feat.BACKTEST.feature_names(), *forecasting.GBT_SETTINGS["backtest"])
    written = write_table(oof, f"{out}/out_of_fold_predictions")
    return forecasting.fold_metrics(written)


def linear_holdout_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on the comparison features, test-date predictions."""
    _, ff = compare_features(_feed(spark, data_dir))
    res = forecasting.holdout_evaluation(ff, feat.COMPARE.feature_names(), models.least_squares(), scale=False)
    return res.predictions.select("date", "actual", "predicted")


def random_forest_holdout_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest on the comparison features, test-date predictions."""
    _, ff = compare_features(_feed(spark, data_dir))
    res = forecasting.holdout_evaluation(ff, feat.COMPARE.feature_names(), models.random_forest(50), scale=False)
    return res.predictions.select("date", "actual", "predicted")


def feature_importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised split-gain importance of each backtest feature."""
    ff = feat.feature_frame(materialize(ts.daily_demand(_feed(spark, data_dir))), feat.BACKTEST)
    names = feat.BACKTEST.feature_names()
    scaler = models.fit_scaler(ff, names)
    model = models.fit(models.gbt(*forecasting.GBT_SETTINGS["backtest"]), scaler.apply(ff, names), names)
    return forecasting.rank_importances(spark, models.feature_importance(model, names))


def cluster_customers_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Three k-means clusters of order rows by customer order count and average value."""
    rows = _feed(spark, data_dir).where(F.col("total_orders").isNotNull() & F.col("avg_order_value").isNotNull())
    labelled, summary = models.cluster_rows(
        rows.select("order_id", "product_id", "received_at", "total_orders", "avg_order_value"),
        ["total_orders", "avg_order_value"], k=3, order_by="avg_order_value")
    write_table(labelled, f"{out_dir or new_run_dir(spark, 'customer_clusters')}/labelled_rows")
    return summary.select("cluster", F.col("rows").cast("long").alias("rows"),
                          "centroid_total_orders", "centroid_avg_order_value")


def _recursive_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    daily, ff = basic_features(spark, data_dir)
    names = feat.BASIC.feature_names()
    model, scaler = forecasting.fit_recursive_model(
        ff, names, models.gbt(*forecasting.GBT_SETTINGS["recursive"]), scale=True)
    return forecasting.recursive_from_model(daily, model, scaler, names, HORIZON_RECURSIVE)


def recursive_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """90-day recursive boosted forecast on the sparse daily history."""
    return _recursive_v1(spark, data_dir)


def frozen_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """240-day forecast with frozen lag, window and covariate features."""
    daily = materialize(ts.daily_demand(_feed(spark, data_dir)))
    ff = feat.feature_frame(daily, feat.BACKTEST)
    return forecasting.frozen_forecast(ff, daily, feat.BACKTEST.feature_names(), feat.BACKTEST,
                                       *forecasting.GBT_SETTINGS["backtest"], horizon=HORIZON_FROZEN)


def backtest_and_export_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cross-validate, refit on all days, forecast 240 days with stock and bands; write both as CSV."""
    out = out_dir or new_run_dir(spark, "backtest_export")
    metrics = cross_validate_forecast_job(spark, data_dir, out)
    csv_files.write_csv(metrics.where(F.col("fold") > 0).select("fold", "r2", "mae", "mape", "rmse").orderBy("fold"),
                        f"{out}/fold_metrics_csv", single_file=True)
    raw = frozen_forecast_report(spark, data_dir)
    bands = planning.stock_bands(raw, 20.0, 5.0, 1)
    csv_files.write_csv(bands.orderBy("date"), f"{out}/forecast_csv", single_file=True)
    return csv_files.read_csv(spark, f"{out}/forecast_csv", bands.schema, multiline=False)


def forecast_dashboard_v2_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare three models, roll the best forward 90 days with bands and revenue."""
    out = out_dir or new_run_dir(spark, "forecast_dashboard")
    prepared = report_orders(spark, data_dir)
    daily, ff = compare_features(prepared)
    names = feat.COMPARE.feature_names()
    metrics, best, fitted = forecasting.compare_candidates(ff, names)
    write_table(metrics, f"{out}/candidate_metrics")
    write_table(ts.seasonal_decompose(daily, "orders", 7), f"{out}/decomposition")
    fc = forecasting.recursive_from_model(daily, fitted[best], models.identity_scaler(names), names,
                                          HORIZON_RECURSIVE, floor=0.0)
    mean_value = prepared.select(F.avg("order_total")).scalar()
    rows = planning.forecast_bands(fc, 10.0).select(
        "date", F.lit(best).alias("model"), "forecast", "lower", "upper",
        (F.col("forecast") * mean_value).alias("revenue"))
    result = write_table(rows, f"{out}/forecast")
    csv_files.write_csv(result.select("date", "forecast", "revenue").orderBy("date"), f"{out}/forecast_csv",
                        single_file=True)
    return result


def demand_forecast_v1_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recursive forecast with 20% safety stock; staffing, inventory and revenue plans written."""
    out = out_dir or new_run_dir(spark, "demand_forecast")
    fc = write_table(_recursive_v1(spark, data_dir), f"{out}/forecast")
    monthly = write_table(planning.monthly_staffing(fc, 20.0), f"{out}/monthly_staffing")
    daily = ts.daily_demand(_feed(spark, data_dir))
    write_table(planning.hiring_plan(monthly), f"{out}/hiring_plan")
    write_table(planning.inventory_plan(fc, 0.2), f"{out}/inventory_plan")
    write_table(planning.revenue_outlook(fc, daily), f"{out}/revenue_outlook")
    write_table(planning.promotion_days(fc, 2), f"{out}/promotion_days")
    write_table(planning.demand_volatility(fc), f"{out}/demand_volatility")
    return fc.select("date", "forecast", (F.col("forecast") * 1.2).alias("safety_stock"))


def area_daily_orders(orders: DataFrame) -> DataFrame:
    """Dense daily orders per area over the whole table's date range."""
    return ts.daily_totals(orders, keys=["area"], whole_range_of=orders).select("area", "date", "orders")


def per_area_demand_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next 28 days of orders for every area from one pooled boosted model."""
    daily = materialize(area_daily_orders(_feed(spark, data_dir)))
    return forecasting.pooled_series_forecast(daily, ["area"], AREA_HISTORY_END, AREA_HORIZON)


CATEGORY_HISTORY_END = date(2025, 12, 31)


def catalog_category_daily_orders(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Dense daily orders per catalog category over the whole table's date range.

    The category comes from the product catalog by product id, so case and
    spacing variants of the exported text fall into one series; lines whose
    product is not in the catalog keep their trimmed exported category.
    """

    cat = catalog.select("product_id", F.col("category").alias("_catalog_category"))
    named = (orders.join(cat, "product_id", "left")
                   .withColumn("category", F.coalesce("_catalog_category", F.trim("category")))
                   .drop("_catalog_category"))
    return ts.daily_totals(named, keys=["category"], whole_range_of=orders).select("category", "date", "orders")


def per_category_demand_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next 28 days of orders for every catalog category from one pooled boosted model."""
    from cartlytics.sources.tables import read_product_catalog

    daily = materialize(catalog_category_daily_orders(_feed(spark, data_dir), read_product_catalog(spark, data_dir)))
    return forecasting.pooled_series_forecast(daily, ["category"], CATEGORY_HISTORY_END, AREA_HORIZON)
