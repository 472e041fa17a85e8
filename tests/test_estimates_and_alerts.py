"""Approximate reports against exact ones, alerts and anomalies against their definitions, and a load with a failing table."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kpiwright.operators import forecasting
from kpiwright.plans import forecasts, jobs, reports
from kpiwright.plans import reference_sql as S
from kpiwright.sources.store import TableStore
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def test_approximate_counts_come_near_exact_ones(spark):
    root = data_dir("sf0.01")
    exact = {r.day: r for r in reports.kpi_daily(spark, root).collect()}
    for r in reports.approx_kpi_daily(spark, root).collect():
        e = exact.pop(r.day)
        assert (r.orders, r.revenue, r.gross, r.discounts) == (e.orders, e.revenue, e.gross, e.discounts)
        assert abs(r.customers - e.customers) <= max(1, 0.05 * e.customers)
    assert not exact
    cells = {tuple(r)[:2]: r.active_customers for r in reports.retention_matrix(spark, root).collect()}
    found = {tuple(r)[:2]: r.active_customers for r in reports.approx_retention_matrix(spark, root).collect()}
    assert found.keys() == cells.keys() and all(abs(found[c] - n) <= max(1, 0.05 * n) for c, n in cells.items())


def test_quantiles_lie_within_one_percent_of_the_ranks(spark):
    root = data_dir("sf0.01")
    nets = reports.current_orders(spark, root).select(F.trunc(F.to_date("order_ts"), "month").alias("month"), F.col("net").cast("double")).toPandas()
    by_month = {month: np.sort(group.to_numpy()) for month, group in nets.groupby("month")["net"]}
    found = reports.order_value_quantiles_monthly(spark, root).collect()
    assert len(found) == len(by_month)
    for r in found:
        v = by_month[r.month]
        assert r.orders == len(v)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = max(1, math.floor((q - 0.01) * len(v))), min(len(v), math.ceil((q + 0.01) * len(v)))
            assert v[low - 1] <= value <= v[high - 1]


def test_alerts_are_the_days_outside_the_stored_band(spark, root, scratch_dir):
    found = {r.day: r for r in forecasts.kpi_alerts(spark, root, scratch_dir).collect()}
    band = TableStore(spark, scratch_dir).read("forecast_daily").toPandas().set_index("ds")
    for r in reports.kpi_daily(spark, root).collect():
        if r.day in band.index:
            low, high, revenue = band.yhat_lower[r.day], band.yhat_upper[r.day], float(r.revenue)
            expected = ("below", low - revenue) if revenue < low else ("above", revenue - high) if revenue > high else None
            got = found.pop(r.day, None)
            assert (got and (got.direction, got["size"])) == expected
    assert not found


def test_anomaly_scores_single_out_a_strange_day(spark, root):
    days = pd.date_range("2023-01-01", periods=400)
    values = 100 + 10 * np.sin(2 * np.pi * np.arange(400) / 7) + np.random.default_rng(1).normal(0, 1, 400)
    values[250] += 60
    series = spark.createDataFrame(pd.DataFrame({"ds": days.date, "y": values}))
    scored = forecasting.anomaly_scores(series).toPandas()
    assert scored.loc[scored["score"].abs().idxmax(), "ds"] == days[250].date() and (scored["score"].abs() > 3.5).sum() < 20
    summary = reports.daily_summary(spark, root).count()
    per_metric = forecasts.kpi_anomaly_scores(spark, root).groupBy("metric").count().collect()
    assert {r["metric"]: r["count"] for r in per_metric} == dict.fromkeys(forecasts.SUMMARY_METRICS, summary)


def test_forecasts_of_every_kpi_and_category_cover_thirty_days(spark, root):
    last = reports.daily_summary(spark, root).agg(F.max("day")).first()[0]
    kpis = forecasts.forecast_kpis(spark, root).toPandas()
    categories = forecasts.forecast_category_revenue(spark, root).toPandas()
    assert set(kpis.metric) == set(forecasts.SUMMARY_METRICS)
    catalog = {r.category for r in reports.category_revenue_daily(spark, root).select("category").distinct().collect()}
    assert {None if pd.isna(c) else c for c in categories.category} == catalog
    for table, key in ((kpis, "metric"), (categories, "category")):
        assert (table.yhat_lower <= table.yhat).all() and (table.yhat <= table.yhat_upper).all()
        assert table.groupby(key, dropna=False)["ds"].apply(lambda ds: ds.is_unique).all()
    assert (kpis.groupby("metric")["ds"].max() > last - pd.Timedelta(days=15)).all()


def test_backtests_of_countries_cover_their_folds(spark, root):
    found = {r.country: r for r in forecasts.backtest_by_country(spark, root).collect()}
    days = {r.country: r["count"] for r in reports.kpi_daily_by_country(spark, root).groupBy("country").count().collect()}
    window = forecasts.BACKTEST_WINDOW + forecasts.BACKTEST_HORIZON
    assert found.keys() == days.keys()
    for country, r in found.items():
        assert (r.folds > 0) == (days[country] >= window)
        assert (r.mape_mean is None and r.mape_last is None) if not r.folds else (r.mape_mean >= 0 and r.mape_last >= 0)


def test_legacy_backtest_pairs_by_date_order(spark):
    """The legacy pairing goes by position, so the order in which rows arrive must not matter."""
    rows = [(0, "train" if i < 60 else "test", i, 100.0 + i % 7 * 5 + i) for i in range(74)]
    folds = spark.createDataFrame(rows, "fold int, role string, n int, y double").withColumn("ds", F.date_add(F.lit("2023-01-01").cast("date"), F.col("n"))).drop("n")
    scores = [forecasting.backtest_scores(f, as_written=True).first().mape for f in (folds.orderBy("ds"), folds.orderBy(F.desc("ds")))]
    assert scores[0] == pytest.approx(scores[1])


def test_a_failing_dimension_does_not_stop_the_facts(spark, root, scratch_dir, monkeypatch):
    place = os.path.join(scratch_dir, "w")

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "write_channel_dimension", fail)
        report = {r.table_name: r for r in jobs.load_warehouse(spark, root, place).collect()}
    assert report["dim_channel"].status == "failed" and report["dim_channel"].error == "OSError: made up for the test"
    assert {r.status for name, r in report.items() if name != "dim_channel"} == {"ok"}
    assert_same_rows(TableStore(spark, place).read("fact_orders").select(*jobs.ORDER_COLUMNS), S.CURRENT_ORDERS, root)
