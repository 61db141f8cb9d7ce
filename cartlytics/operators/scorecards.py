"""Category and area scorecards, revenue shares, top-k lists and leaders.

Revenue sums ``order_total`` per row as stored (it repeats on each line of an
order, as in the export). Ranks order by the metric, then by key in code point
order. Scorecard ranks run over one row per group of a dimension (categories,
areas), never over order rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartlytics.functions import round_half_even, sum_or_zero


def group_scorecard(df: DataFrame, key: str) -> DataFrame:
    """Per non-null key: orders (rows), revenue, mean rating and mean delivery minutes."""
    return (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.count(F.lit(1)).alias("orders"),
                   sum_or_zero("order_total").alias("revenue"),
                   F.avg("rating").alias("mean_rating"),
                   F.avg("delivery_time_minutes").alias("mean_minutes")))


def ranked_scorecard(df: DataFrame, key: str) -> DataFrame:
    """The scorecard with rank 1 for the highest revenue, ties by key."""
    card = group_scorecard(df, key)
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc(key))).cast("int")
    return card.select(key, "orders", "revenue", "mean_rating", "mean_minutes", rank.alias("rank"))


def scorecard_summary(card: DataFrame, dimension: str) -> DataFrame:
    """Groups, orders per group, revenue, revenue per order and unweighted group means."""
    return card.agg(
        F.lit(dimension).alias("dimension"),
        F.count(F.lit(1)).alias("groups"),
        F.try_divide(F.sum("orders").cast("double"), F.count(F.lit(1))).alias("mean_orders_per_group"),
        F.sum("revenue").alias("total_revenue"),
        F.try_divide(F.sum("revenue"), F.sum("orders")).alias("revenue_per_order"),
        F.avg("mean_minutes").alias("mean_group_minutes"),
        F.avg("mean_rating").alias("mean_group_rating"),
    )


def dimension_scorecards(df: DataFrame, dimensions: Sequence[str] = ("category", "area")) -> DataFrame:
    """The ranked scorecards of several dimensions in one table, with revenue shares."""
    cards = None
    for d in dimensions:
        shares = revenue_share(df, d).select(d, "share_pct")
        card = ranked_scorecard(df, d).join(shares, d).select(
            F.lit(d).alias("dimension"), F.col(d).alias("value"), "orders", "revenue", "share_pct",
            "mean_rating", "mean_minutes", "rank")
        cards = card if cards is None else cards.unionByName(card)
    return cards


def dimension_summaries(df: DataFrame) -> DataFrame:
    """Summary lines under the category and area scorecards."""
    return (scorecard_summary(group_scorecard(df, "category"), "category")
            .unionByName(scorecard_summary(group_scorecard(df, "area"), "area")))


def dimension_leaders(df: DataFrame) -> DataFrame:
    """Top-revenue, fastest and best-rated category and area."""
    return (scorecard_leaders(group_scorecard(df, "category"), "category", "category")
            .unionByName(scorecard_leaders(group_scorecard(df, "area"), "area", "area")))


def revenue_share(df: DataFrame, key: str = "category", digits: int = 1) -> DataFrame:
    """Each group's percent of the revenue of all non-null groups, halves to even."""
    card = (df.where(F.col(key).isNotNull())
              .groupBy(key).agg(sum_or_zero("order_total").alias("revenue")))
    total = card.select(F.sum("revenue")).scalar()
    return card.select(key, "revenue",
                       round_half_even(F.try_divide(F.col("revenue") * 100.0, total), digits).alias("share_pct"))


def top_by_revenue(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Top ``k`` groups by revenue, ties by key, with rank 1..k."""
    card = (df.where(F.col(key).isNotNull())
              .groupBy(key).agg(sum_or_zero("order_total").alias("revenue")))
    order = [F.desc("revenue"), F.asc(key)]
    top = card.orderBy(*order).limit(k)
    return top.select(F.col(key).alias("value"), "revenue",
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def top_revenue_groups(df: DataFrame, dimensions: Sequence[str] = ("category", "area"), k: int = 10) -> DataFrame:
    parts = [top_by_revenue(df, d, k).select(F.lit(d).alias("dimension"), "value", "revenue", "rank")
             for d in dimensions]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_products(df: DataFrame, k: int = 10, category: str | None = None) -> DataFrame:
    """The ``k`` products with most revenue in each category (or in one category).

    A window partitioned by category with a rank filter plans as a grouped
    top-k, which trims each partition before the final sort.
    """
    base = df.where(F.col("category").isNotNull() & F.col("product_name").isNotNull())
    if category is not None:
        base = base.where(F.col("category") == category)
    per_product = (base.groupBy("category", "product_name")
                       .agg(sum_or_zero("order_total").alias("revenue"),
                            F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("category").orderBy(F.desc("revenue"), F.asc("product_name"))
    return (per_product.withColumn("rank", F.row_number().over(w).cast("int"))
                       .where(F.col("rank") <= k)
                       .select("category", "rank", "product_name", "revenue", "rows"))


def scorecard_leaders(card: DataFrame, key: str, dimension: str) -> DataFrame:
    """Top-revenue, fastest and best-rated group; groups with a null metric are skipped."""
    def leader(metric: str, larger_is_better: bool):
        m = F.col(metric)
        order = F.struct((-m) if larger_is_better else m, F.col(key))
        return F.min_by(F.struct(F.col(key).cast("string").alias("value"), m.alias("metric")),
                        F.when(m.isNotNull(), order))

    a = card.agg(leader("revenue", True).alias("revenue"),
                 leader("mean_minutes", False).alias("fastest"),
                 leader("mean_rating", True).alias("rating"))
    stacked = a.select(F.explode(F.array(
        F.struct(F.lit("revenue").alias("leader"), F.col("revenue").alias("r")),
        F.struct(F.lit("fastest").alias("leader"), F.col("fastest").alias("r")),
        F.struct(F.lit("rating").alias("leader"), F.col("rating").alias("r")),
    )).alias("x"))
    return stacked.select(F.lit(dimension).alias("dimension"), F.col("x.leader").alias("leader"),
                          F.col("x.r.value").alias("value"), F.col("x.r.metric").alias("metric"))
