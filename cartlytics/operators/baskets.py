"""Which products are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_baskets(lines: DataFrame) -> DataFrame:
    """The distinct products of every order; copies and re-sent lines collapse before the shuffle."""
    return lines.where(F.col("order_id").isNotNull()).select("order_id", "product_id").distinct()


def bought_together(baskets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per pair of products sharing a basket: orders with both, confidences and lift.

    ``baskets`` is read three times, so pass a stored table. A basket holds each
    product once; pairs are counted per product pair before they are shuffled.
    """
    total = baskets.select(F.count_distinct("order_id")).scalar()
    holding = baskets.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    left = baskets.select("order_id", F.col("product_id").alias("product_a"))
    right = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (left.join(right, "order_id").where(F.col("product_a") < F.col("product_b"))
                 .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    names = catalog.select("product_id", "product_name")
    products = holding.join(names, "product_id", "left")
    for side in ("a", "b"):
        pairs = pairs.join(products.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"_n_{side}"),
                                           F.col("product_name").alias(f"name_{side}")), f"product_{side}")
    both = F.col("orders_together")
    return pairs.select("product_a", "product_b", "name_a", "name_b", "orders_together",
                        (both / F.col("_n_a")).alias("confidence_ab"), (both / F.col("_n_b")).alias("confidence_ba"),
                        (both.cast("double") * total / (F.col("_n_a").cast("double") * F.col("_n_b"))).alias("lift"))
