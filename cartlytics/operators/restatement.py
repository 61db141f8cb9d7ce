"""What a month's figures were when it closed, and what late and re-sent rows made of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartlytics.functions import is_exactly, sum_or_zero

LINE = ("order_id", "product_id")
VIEWS = ("closed", "now")


def versions_by_close(feed: DataFrame) -> DataFrame:
    """Every version of an order line that is its current one at its month's close or now.

    ``closed`` and ``now`` say in which of the two views it is; ``order_month``
    is the month of its order date. Copies collapse.
    """
    values = ("order_date", "order_total", "delivery_status_x", "rating")
    versions = feed.groupBy(*LINE, "received_at").agg(F.first(F.struct(*values)).alias("_row")).select(*LINE, "received_at", "_row.*")
    following = F.lead("received_at").over(Window.partitionBy(*LINE).orderBy("received_at"))  # a line has few versions
    closes = F.add_months(F.trunc("order_date", "month"), 1).cast("timestamp_ntz")
    dated = versions.withColumns({"_next": following, "_closes": closes}).where(F.col("order_date").isNotNull())
    return (dated.withColumns({
                "order_month": F.date_format("order_date", "yyyy-MM"),
                "closed": (F.col("received_at") < F.col("_closes")) & (F.col("_next").isNull() | (F.col("_next") >= F.col("_closes"))),
                "now": F.col("_next").isNull()})
            .where("closed OR now").drop("_next", "_closes"))


def late_changes(versions: DataFrame) -> DataFrame:
    """Today's lines that were added or changed after their month's close."""
    return versions.where("now AND NOT closed").drop("closed", "now")


def restated_months(versions: DataFrame) -> DataFrame:
    """Per order month and view: orders, revenue, share of lines on time and mean rating."""
    def each(name: str, column) -> list:
        return [column(F.col(view)).alias(f"{name}_{view}") for view in VIEWS]

    on_time = is_exactly("delivery_status_x", "On Time")
    orders = versions.groupBy("order_month", "order_id").agg(
        *each("held", lambda inside: F.max(inside)), *each("total", lambda inside: F.max(F.when(inside, F.col("order_total")))),
        *each("lines", lambda inside: F.count_if(inside)), *each("on_time", lambda inside: F.count_if(inside & on_time)),
        *each("stars", lambda inside: F.sum(F.when(inside, F.col("rating")))),
        *each("rated", lambda inside: F.count(F.when(inside, F.col("rating")))))
    figures = []
    for name, figure in (("orders", lambda v: F.count_if(f"held_{v}")), ("revenue", lambda v: sum_or_zero(f"total_{v}")),
                         ("on_time_pct", lambda v: F.try_divide(100 * F.sum(f"on_time_{v}"), F.sum(f"lines_{v}"))),
                         ("mean_rating", lambda v: F.try_divide(F.sum(f"stars_{v}"), F.sum(f"rated_{v}")))):
        figures += [figure(view).alias(f"{name}_{view}") for view in VIEWS]
    return orders.groupBy("order_month").agg(*figures)
