"""Odds that an order arrives late and that a customer orders again, learned from earlier outcomes."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIOR_ORDERS = 20.0  # orders at the overall share that every factor's value starts with
PRIOR_CUSTOMERS = 50.0


def log_odds(p: Column) -> Column:
    return F.ln(p / (1 - p))


def order_outcomes(lines: DataFrame) -> DataFrame:
    """One row per order: when it was placed, what is known as the rider sets off, and whether it came late."""
    orders = lines.groupBy("order_id").agg(
        F.min("order_date").alias("ordered"), F.min("promised_delivery_time").alias("_promised"),
        F.max("actual_delivery_time").alias("_arrived"), F.min("area").alias("area"),
        F.min("delivery_partner_id").alias("rider"))
    return orders.select("order_id", "ordered", "area", "rider",
                         F.timestamp_diff("MINUTE", F.col("ordered"), F.col("_promised")).alias("promised_minutes"),
                         (F.col("_arrived") > F.col("_promised")).alias("late")).where("ordered IS NOT NULL")


def late_order_risk(orders: DataFrame, days: int = 90,
                    factors: tuple[str, ...] = ("promised_minutes", "rider", "area")) -> DataFrame:
    """Probability of lateness for every order of the last ``days`` dates, from the outcomes of earlier orders only.

    ``orders`` comes from :func:`order_outcomes`, stored, since each factor
    reads it. Each factor's value shifts the log odds by how its earlier orders
    differ from all earlier orders; values seen rarely or never shift little or
    nothing. Without earlier orders, every probability is one half.
    """
    first = F.date_sub(orders.select(F.to_date(F.max("ordered"))).scalar(), days - 1)
    known = orders.where((F.to_date("ordered") < first) & F.col("late").isNotNull()).withColumn("_late", F.col("late").cast("double"))
    overall = known.select((F.sum("_late") + 1) / (F.count("*") + 2)).scalar()
    scored = orders.where(F.to_date("ordered") >= first).withColumn("_all", F.coalesce(overall, F.lit(0.5)))
    for name in factors:
        seen = known.where(F.col(name).isNotNull()).groupBy(name).agg(F.sum("_late").alias(f"_late_{name}"), F.count("*").alias(f"_n_{name}"))
        scored = scored.join(seen, name, "left")
    shifts = [F.coalesce(log_odds((F.col(f"_late_{n}") + PRIOR_ORDERS * F.col("_all")) / (F.col(f"_n_{n}") + PRIOR_ORDERS))
                         - log_odds(F.col("_all")), F.lit(0.0)) for n in factors]
    total = reduce(add, shifts, log_odds(F.col("_all")))
    return scored.select("order_id", "ordered", (1 / (1 + F.exp(-total))).alias("late_probability"), "late")


def reorder_snapshots(lines: DataFrame, days: int = 30, training: int = 3, customer: str = "customer_id_x") -> DataFrame:
    """Customers as they stood on the last date (``age`` 0) and ``training`` times ``days`` dates apart before it.

    Each has its last order until then, how long ago that was, the dates with
    orders in the 90 before, both in steps, and whether an order followed
    within ``days`` dates. One row per customer and date is all that any
    customer adds, however many orders it places.
    """
    dated = lines.where(F.col(customer).isNotNull() & F.col("order_date").isNotNull()).withColumn("_date", F.to_date("order_date"))
    per_day = dated.groupBy(customer, "_date").agg(F.max("order_date").alias("_last"))
    end = dated.select(F.max("_date")).scalar()
    back = F.date_diff("_end", "_date")
    ages = [days * i for i in range(training + 1)]
    sums = [x for a in ages for x in (
        F.max(F.when(back >= a, F.col("_last"))).alias(f"last_{a}"), F.min(F.when(back >= a, back - a)).alias(f"gap_{a}"),
        F.count_if((back >= a) & (back < a + 90)).alias(f"busy_{a}"), F.max((back < a) & (back >= a - days)).alias(f"again_{a}"))]
    wide = per_day.withColumn("_end", end).groupBy(customer).agg(*sums)
    states = [F.struct(F.lit(a).alias("age"), F.col(f"last_{a}").alias("last_order"),
                       F.floor(F.log2(F.col(f"gap_{a}") + 1.0)).alias("gap_step"),
                       F.least(F.col(f"busy_{a}"), F.lit(8)).alias("busy_step"), F.col(f"again_{a}").alias("again")) for a in ages]
    return wide.select(customer, F.inline(F.array(*states))).where("last_order IS NOT NULL")


def reorder_odds(snapshots: DataFrame, customer: str = "customer_id_x") -> DataFrame:
    """Probability that each customer orders again, from what customers in the same state did before.

    ``snapshots`` comes from :func:`reorder_snapshots`, stored. States seen
    rarely lean on the share of all customers; without any history that is one half.
    """
    before = snapshots.where("age > 0").withColumn("_again", F.col("again").cast("double"))
    overall = F.coalesce(before.select((F.sum("_again") + 1) / (F.count("*") + 2)).scalar(), F.lit(0.5))
    state = ["gap_step", "busy_step"]
    rates = before.groupBy(*state).agg(F.sum("_again").alias("_did"), F.count("*").alias("_n"))
    return (snapshots.where("age = 0").join(rates, state, "left").withColumn("_all", overall)
                     .select(customer, "last_order", ((F.coalesce("_did", F.lit(0.0)) + PRIOR_CUSTOMERS * F.col("_all"))
                                                      / (F.coalesce("_n", F.lit(0)) + PRIOR_CUSTOMERS)).alias("order_probability")))
