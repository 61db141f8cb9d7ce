"""One order history from the landing feed and the raw export files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlytics.functions import sum_or_zero

LINE_KEYS = ("order_id", "product_id")
LINE_VALUES = ("order_date", "quantity", "mrp", "margin_percentage")


def merge_order_lines(current: DataFrame, exported: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per order line of either source, completed from the catalog.

    The landing feed's line wins; among export lines the last one of the last
    batch does. The category is the catalog's; list price and margin are the
    line's own where it has them.
    """
    # Export files carry no list price or margin.
    exported = exported.withColumns({c: F.lit(None).cast("double") for c in LINE_VALUES if c not in exported.columns})
    values = F.struct(*LINE_VALUES)
    landed = current.select(*LINE_KEYS, values.alias("line"),
                            F.struct(F.lit(1).alias("landed"), F.lit("").alias("batch_id"),
                                     F.lit(0).cast("long").alias("line_no")).alias("version"))
    files = (exported.dropna(subset=list(LINE_KEYS))
                     .select(*LINE_KEYS, values.alias("line"),
                             F.struct(F.lit(0).alias("landed"), "batch_id", "line_no").alias("version")))
    merged = (landed.unionByName(files).groupBy(*LINE_KEYS)
                    .agg(F.max_by("line", "version").alias("line")).select(*LINE_KEYS, "line.*"))
    listed = catalog.select("product_id", "category", F.col("mrp").alias("_mrp"),
                            F.col("margin_percentage").alias("_margin"))
    return (merged.join(listed, "product_id", "left")
                  .select(*LINE_KEYS, "order_date", "category", "quantity", F.coalesce("mrp", "_mrp").alias("mrp"),
                          F.coalesce("margin_percentage", "_margin").alias("margin_percentage")))


def margin_by_month(lines: DataFrame) -> DataFrame:
    """Orders, lines, units, list value and margin per order month and category, null groups included."""
    value = F.col("quantity") * F.col("mrp")
    return (lines.withColumns({"_value": value, "_margin": value * F.col("margin_percentage") / 100})
                 .groupBy(F.date_format("order_date", "yyyy-MM").alias("order_month"), "category")
                 .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
                      sum_or_zero("quantity").alias("units"), sum_or_zero("_value").alias("list_value"),
                      sum_or_zero("_margin").alias("margin_value")))
