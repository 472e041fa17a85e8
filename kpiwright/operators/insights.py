"""Marketing and freshness insights: conversion, channels, lateness, quantiles, alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiwright.functions.columns import day_of, month_of, ratio

SUM = "decimal(22,2)"


def conversion_daily(events: DataFrame, purchase_event: str = "purchase") -> DataFrame:
    """Share of each day's active users who made a purchase.

    Rows without user or time are ignored; event types are compared exactly.
    Events are first reduced to one row per day and user (with a purchased
    flag), which replaces two distinct counts by plain counts.
    """
    per_user = (
        events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy(day_of("ts").alias("day"), "user_id")
        .agg(F.bool_or(F.coalesce(F.col("event_type") == purchase_event, F.lit(False))).alias("purchased"))
    )
    return per_user.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_users"),
        F.count_if("purchased").cast("bigint").alias("purchasers"),
    ).withColumn("conversion_rate", ratio("purchasers", "active_users"))


def channel_comparison(spend: DataFrame) -> DataFrame:
    """Monthly spend per channel, its share of the month's spend and its rank.

    Equal spend shares a rank and the next rank is skipped (1, 1, 3); the
    share is NULL when the month's total is 0. Windows are partitioned by
    month over one row per channel.
    """
    monthly = spend.groupBy(F.trunc("day", "month").alias("month"), "channel_name").agg(
        F.sum("spend").cast(SUM).alias("spend")
    )
    month = Window.partitionBy("month")
    return monthly.select(
        "month",
        "channel_name",
        "spend",
        ratio(F.col("spend"), F.sum("spend").over(month)).alias("share"),
        F.rank().over(month.orderBy(F.col("spend").desc())).cast("int").alias("spend_rank"),
    )


def late_arrivals_daily(order_feed: DataFrame, late_after_days: int = 1) -> DataFrame:
    """How many raw order rows arrive late, per order day, and how late.

    ``lag_days`` is whole days from the order date to the arrival date (may be
    negative); a row is late when it lags more than ``late_after_days``.
    """
    rows = order_feed.where(F.col("order_ts").isNotNull()).select(
        day_of("order_ts").alias("day"),
        "order_id",
        F.datediff(day_of("received_at"), day_of("order_ts")).alias("lag_days"),
    )
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("lag_days") > late_after_days).cast("bigint").alias("late_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.countDistinct("order_id").cast("bigint").alias("distinct_orders"),
    )


def order_value_quantiles_monthly(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order net value per month.

    ``percentile_approx`` keeps a mergeable sketch per month, so no month's
    orders are ever collected in one place; its rank error is at most
    1/``accuracy`` of the month's orders.
    """
    q = F.percentile_approx(F.col("net").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        orders.groupBy(month_of("order_ts").alias("month"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("q"))
        .select(
            "month",
            "orders",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def kpi_alerts(kpis: DataFrame, forecast: DataFrame) -> DataFrame:
    """Days whose revenue falls outside the forecast band, with direction and size."""
    joined = kpis.select("day", F.col("revenue").cast("double").alias("revenue")).join(
        forecast.select(F.col("ds").alias("day"), "yhat", "yhat_lower", "yhat_upper"), "day"
    )
    below = F.col("revenue") < F.col("yhat_lower")
    above = F.col("revenue") > F.col("yhat_upper")
    return joined.where(below | above).select(
        "day",
        "revenue",
        "yhat",
        F.when(below, "below").otherwise("above").alias("direction"),
        F.when(below, F.col("yhat_lower") - F.col("revenue")).otherwise(F.col("revenue") - F.col("yhat_upper")).alias(
            "size"
        ),
    )
