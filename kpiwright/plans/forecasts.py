"""Forecasting jobs: daily revenue and KPI forecasts, backtests, alerts and anomaly scores.

Each function takes (spark, feeds folder[, store folder]). The series are
built from the current facts by Spark; the fits run per series (or per
backtest fold) in ``applyInPandas``; scores are computed back in Spark.
Stored forecasts are written through the versioned table store, so a failed
fit leaves the previous forecast table in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwright.operators import forecasting as fc
from kpiwright.operators import insights, kpis, sales
from kpiwright.plans.model import Warehouse
from kpiwright.session import run_dir
from kpiwright.sources.store import TableStore

HOLDOUT_ROWS = 14
HORIZON = 30
BACKTEST_WINDOW = 60
BACKTEST_HORIZON = 14
SUMMARY_METRICS = ("orders", "customers", "revenue", "aov", "spend", "cac")


def _store(spark: SparkSession, store_root: str | None, job: str) -> TableStore:
    return TableStore(spark, store_root or run_dir(spark, job))


# ------------------------------------------------------------------ the series


def daily_revenue_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue as a forecasting series (ds, y); days without orders stay missing."""
    return fc.to_series(kpis.kpi_daily(Warehouse(spark, root).orders), "day", "revenue")


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return fc.holdout_split(daily_revenue_series(spark, root), rows=HOLDOUT_ROWS)


def future_dates(spark: SparkSession, root: str) -> DataFrame:
    return fc.future_dates(holdout_split(spark, root), horizon=HORIZON)


def forecast_seasonal(spark: SparkSession, root: str) -> DataFrame:
    return fc.forecast_seasonal(holdout_split(spark, root), horizon=HORIZON)


def forecast_arima(spark: SparkSession, root: str) -> DataFrame:
    return fc.forecast_arima(holdout_split(spark, root), horizon=HORIZON)


# --------------------------------------------------------------- stored jobs


def write_revenue_forecast(orders: DataFrame, store: TableStore) -> DataFrame:
    """Split, fit once on the training rows, predict, score the holdout, store forecast_daily."""
    split = fc.holdout_split(fc.to_series(kpis.kpi_daily(orders), "day", "revenue"), rows=HOLDOUT_ROWS)
    store.replace("forecast_daily", fc.forecast_with_scores(split, horizon=HORIZON), unique_key=["ds"])
    return store.read("forecast_daily")


def forecast_revenue(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The whole revenue forecasting job; returns the stored forecast table."""
    return write_revenue_forecast(Warehouse(spark, root).orders, _store(spark, store_root, "forecast_revenue"))


def forecast_accuracy(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Score the stored revenue forecast against the holdout rows (MAPE, SMAPE, pairs)."""
    store = _store(spark, store_root, "forecast_accuracy")
    if not store.exists("forecast_daily"):
        write_revenue_forecast(Warehouse(spark, root).orders, store)
    stored = store.read("forecast_daily").select("ds", "yhat")
    return fc.forecast_accuracy(stored, holdout_split(spark, root))


def kpi_alerts(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Days whose actual revenue lies outside the stored forecast band."""
    store = _store(spark, store_root, "kpi_alerts")
    if not store.exists("forecast_daily"):
        write_revenue_forecast(Warehouse(spark, root).orders, store)
    return insights.kpi_alerts(kpis.kpi_daily(Warehouse(spark, root).orders), store.read("forecast_daily"))


def backtest_folds(spark: SparkSession, root: str) -> DataFrame:
    return fc.backtest_folds(daily_revenue_series(spark, root), window=BACKTEST_WINDOW, horizon=BACKTEST_HORIZON)


def backtest_scores(spark: SparkSession, root: str) -> DataFrame:
    return fc.backtest_scores(backtest_folds(spark, root))


def backtest_revenue(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Store the per-fold scores, then summarise: folds, mean MAPE, latest fold's MAPE."""
    store = _store(spark, store_root, "backtest_revenue")
    store.replace("backtest_scores", backtest_scores(spark, root), unique_key=["fold"])
    scores = store.read("backtest_scores")
    return fc.backtest_summary(scores, daily_revenue_series(spark, root))


def forecast_kpis(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Forecast every daily KPI of the summary 30 days ahead; store forecast_kpis."""
    w = Warehouse(spark, root)
    summary = kpis.daily_summary(w.orders, w.spend)
    long = summary.select(
        "day",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                      for m in SUMMARY_METRICS])
        ).alias("kv"),
    ).select("kv.metric", F.col("day"), F.col("kv.value").alias("value"))
    series = fc.to_series(long, "day", "value", keys=["metric"])
    split = fc.holdout_split(series, ["metric"], rows=HOLDOUT_ROWS)
    store = _store(spark, store_root, "forecast_kpis")
    store.replace("forecast_kpis", fc.forecast_with_scores(split, ["metric"], HORIZON), unique_key=["metric", "ds"])
    return store.read("forecast_kpis")


def forecast_revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Revenue forecast for every customer country at once, with holdout scores per country."""
    w = Warehouse(spark, root)
    series = fc.to_series(kpis.kpi_daily_by(w.orders, w.customers, "country"), "day", "revenue", ["country"])
    return fc.forecast_with_scores(fc.holdout_split(series, ["country"], HOLDOUT_ROWS), ["country"], HORIZON)


def backtest_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Rolling backtest of the revenue model for every customer country."""
    w = Warehouse(spark, root)
    series = fc.to_series(kpis.kpi_daily_by(w.orders, w.customers, "country"), "day", "revenue", ["country"])
    folds = fc.backtest_folds(series, ["country"], BACKTEST_WINDOW, BACKTEST_HORIZON)
    return fc.backtest_summary(fc.backtest_scores(folds, ["country"]), series, ["country"])


def forecast_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily line-revenue forecast for every product category."""
    w = Warehouse(spark, root)
    daily = sales.category_revenue_daily(w.lines, w.orders, w.feeds.products)
    series = fc.to_series(daily, "day", "line_revenue", ["category"])
    return fc.forecast_with_scores(fc.holdout_split(series, ["category"], HOLDOUT_ROWS), ["category"], HORIZON)


def kpi_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly score of every day and KPI of the daily summary against a fitted seasonal model."""
    w = Warehouse(spark, root)
    summary = kpis.daily_summary(w.orders, w.spend)
    long = summary.select(
        "day",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                      for m in SUMMARY_METRICS])
        ).alias("kv"),
    ).select("kv.metric", "day", F.col("kv.value").alias("value"))
    series = fc.to_series(long, "day", "value", keys=["metric"])
    return fc.anomaly_scores(series, ["metric"]).withColumnRenamed("ds", "day")
