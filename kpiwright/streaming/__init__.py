"""Structured Streaming jobs that keep the facts and daily tables current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiwright.operators.deliveries import FACT_FEEDS, ORDER_FEED
from kpiwright.session import run_dir
from kpiwright.streaming.deliveries import run_quality_stream, run_stream, violation_counts

ORDER_COLUMNS = ["order_id", "customer_id", "order_ts", "gross", "discount", "net"]


def stream_order_upserts(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Fold order deliveries into fact_orders as they arrive; return the current orders."""
    store = run_stream(spark, root, store_root or run_dir(spark, "stream_order_upserts"), [ORDER_FEED])
    return store.read("fact_orders").select(*ORDER_COLUMNS)


def stream_kpi_daily(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Keep kpi_daily current while order deliveries stream in; return it."""
    store = run_stream(spark, root, store_root or run_dir(spark, "stream_kpi_daily"), [ORDER_FEED], ["kpi_daily"])
    return store.read("kpi_daily")


def stream_daily_summary(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Keep daily_summary current as orders, lines and spend arrive; return it."""
    store = run_stream(spark, root, store_root or run_dir(spark, "stream_daily_summary"), FACT_FEEDS,
                       ["daily_summary"])
    return store.read("daily_summary")


def stream_quality_checks(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Count rule violations of arriving fact rows per feed and rule."""
    store = run_quality_stream(spark, root, store_root or run_dir(spark, "stream_quality_checks"))
    return violation_counts(spark, store.root)
