"""What web shop visits lead to: the channel that brought each order, and the daily path from visit to order.

Visits and orders meet per customer and day. Both are rolled up to that grain first, so a
customer with very many orders or visits adds one row a day, and no order is counted twice
however many visits it follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiwright.functions.columns import day_of, ratio

SUM = "decimal(22,2)"
#: How far a visitor got, in order.
STEPS = ("landing", "product", "basket", "checkout")


def credited_orders(orders: DataFrame, visits: DataFrame, days: int = 30) -> DataFrame:
    """Orders per customer and day with the channel of the customer's latest visit.

    A visit counts for ``days`` days, its own included; the latest one by time, then id,
    is credited. ``channel_name`` is NULL without such a visit or if it names none.
    ``first`` marks the day of the customer's first order.
    """
    bought = orders.groupBy("customer_id", day_of("order_ts").alias("day")).agg(F.count("*").alias("orders"), F.sum("net").alias("revenue"))
    seen = (
        visits.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", day_of("started_at").alias("day"))
        .agg(F.max(F.struct("started_at", "visit_id", "channel_name")).alias("visit"))
    )
    both = bought.unionByName(seen, allowMissingColumns=True).groupBy("customer_id", "day")
    daily = both.agg(F.max("orders").alias("orders"), F.max("revenue").alias("revenue"), F.max("visit").alias("visit"))
    customer = Window.partitionBy("customer_id")
    lately = customer.orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return (
        daily.withColumns(
            {
                "channel_name": F.max("visit").over(lately)["channel_name"],
                "first": F.col("day") == F.min(F.when(F.col("orders") > 0, F.col("day"))).over(customer),
            }
        )
        .where("orders > 0")
        .drop("visit")
    )


def channel_returns_monthly(orders: DataFrame, spend: DataFrame, visits: DataFrame) -> DataFrame:
    """What each marketing channel costs and brings in per month, crediting the customer's last visit.

    One row per month and channel with spend or orders; orders that no visit explains
    have a NULL channel. ``cac`` is spend per new customer and ``roi`` is (revenue - spend) /
    spend; both are NULL when the divisor is 0.
    """
    earned = credited_orders(orders, visits).select(
        F.trunc("day", "month").alias("month"), "channel_name", "orders", "revenue", F.when(F.col("first"), 1).alias("new_customers")
    )
    spent = spend.select(F.trunc("day", "month").alias("month"), "channel_name", "spend")
    total = {
        c: F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c)
        for c, kind in (("spend", SUM), ("orders", "bigint"), ("revenue", SUM), ("new_customers", "bigint"))
    }
    both = earned.unionByName(spent, allowMissingColumns=True).groupBy("month", "channel_name").agg(*total.values())
    return both.withColumns({"cac": ratio("spend", "new_customers"), "roi": ratio(F.col("revenue") - F.col("spend"), "spend")})


def shop_conversion_daily(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """Per day how far visits got, how many visitors bought, and the orders and revenue of customers who visited.

    Visits sent twice count once. A visit whose step is missing or unknown counts as one
    that only landed. A visitor bought if a customer logged in on one of the day's visits has an order
    that day.
    """
    step = F.coalesce(F.array_position(F.lit(list(STEPS)), F.col("last_step")), F.lit(0))
    reached = [F.count_if(F.col("step") > i).alias(f"{name}_visits") for i, name in enumerate(STEPS) if i]
    per_visitor = (
        visits.select("visit_id", "visitor_id", "customer_id", day_of("started_at").alias("day"), step.alias("step"))
        .dropDuplicates(["visit_id"])
        .groupBy("day", "visitor_id", "customer_id")
        .agg(F.count("*").alias("visits"), *reached)
    )
    bought = orders.groupBy("customer_id", day_of("order_ts").alias("day")).agg(F.count("*").alias("orders"), F.sum("net").alias("revenue"))
    joined = per_visitor.join(bought, ["day", "customer_id"], "left")
    funnel = ["visits", *(f"{name}_visits" for name in STEPS[1:])]
    people = joined.groupBy("day", "visitor_id").agg(*[F.sum(c).alias(c) for c in funnel], F.count("orders").alias("bought"))
    daily = people.groupBy("day").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in funnel], F.count("*").alias("visitors"), F.count_if(F.col("bought") > 0).alias("buyers")
    )
    once = joined.where("orders > 0").groupBy("day", "customer_id").agg(F.max("orders").alias("orders"), F.max("revenue").alias("revenue"))
    sales = once.groupBy("day").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    return daily.join(sales, "day", "left").select(
        "day",
        *funnel,
        "visitors",
        "buyers",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast(SUM).alias("revenue"),
        ratio("buyers", "visitors").alias("conversion_rate"),
    )
