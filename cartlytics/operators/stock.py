"""Stock of single products in every delivery area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESTOCK_DAYS = 5
PRIOR_UNITS = 100.0  # units at the product's overall share that every area starts with


def product_units(lines: DataFrame, recent: int = 28, long: int = 364) -> DataFrame:
    """Units of every area and product over the last ``recent`` and ``long`` dates."""
    dated = lines.where("area IS NOT NULL AND order_date IS NOT NULL")
    age = F.date_diff(F.col("_end"), F.to_date("order_date"))
    units = F.greatest(F.coalesce("quantity", F.lit(0.0)), F.lit(0.0))
    return (dated.withColumn("_end", dated.select(F.to_date(F.max("order_date"))).scalar())
                 .groupBy("area", "product_id")
                 .agg(F.sum(F.when(age < recent, units).otherwise(0.0)).alias("recent_units"),
                      F.sum(F.when(age < long, units).otherwise(0.0)).alias("units")))


def product_stock_plan(units: DataFrame, catalog: DataFrame, recent: int = 28, buffer: float = 0.2) -> DataFrame:
    """Units to stock per area and product until the next restock, and their list value.

    ``units`` comes from :func:`product_units`, stored. A single product sells
    too rarely in one area to go by its own last weeks. The week's forecast is
    today's weekly sales of all areas, dealt by each area's share of the year
    and the product's share within the area; that share leans on the product's
    share everywhere. Goods that spoil before the restock are stocked for their
    shelf life only.
    """
    areas = units.groupBy("area").agg(F.sum("units").alias("_area"))
    products = units.groupBy("product_id").agg(F.sum("units").alias("_product"))
    everything = units.select(F.struct(F.sum("units").alias("year"), (F.sum("recent_units") * 7 / recent).alias("week"))).scalar()
    goods = catalog.select("product_id", "shelf_life_days", "mrp")
    share = (F.col("units") + PRIOR_UNITS * F.try_divide("_product", "_sum.year")) / (F.col("_area") + PRIOR_UNITS)
    forecast = F.coalesce(F.col("_sum.week") * F.try_divide("_area", "_sum.year") * share, F.lit(0.0))
    cover = F.least(F.lit(RESTOCK_DAYS), F.col("shelf_life_days")).cast("int")  # skips a null shelf life
    return (units.join(areas, "area").join(products, "product_id").join(goods, "product_id", "left").withColumn("_sum", everything)
                 .select("area", "product_id", forecast.alias("forecast_units"), cover.alias("cover_days"), "mrp")
                 .withColumn("stock_units", (1 + buffer) * F.col("forecast_units") * F.col("cover_days") / 7)
                 .select("area", "product_id", "forecast_units", "cover_days", "stock_units",
                         (F.col("stock_units") * F.col("mrp")).alias("stock_value")))
