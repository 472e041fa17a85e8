"""Forecasting: exact parts against reference SQL, fits against their laws."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiwright.operators import forecasting as fc
from kpiwright.operators.forecast_models import fit_forecast_arima, fit_seasonal
from kpiwright.plans import forecasts as FC
from kpiwright.plans import reference_sql as S
from tests.compare import assert_same_rows
from tests.conftest import data_dir

EXACT = {
    "daily_revenue_series": S.DAILY_REVENUE_SERIES,
    "holdout_split": S.HOLDOUT_SPLIT,
    "future_dates": S.FUTURE_DATES_30,
    "backtest_folds": S.BACKTEST_FOLDS_60_14,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(EXACT))
def test_series_building_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    assert_same_rows(getattr(FC, name)(spark, root), EXACT[name], root)


def _mape(y, yhat):
    y, yhat = np.asarray(y, float), np.asarray(yhat, float)
    return float(np.mean(np.abs(y - yhat) / np.maximum(np.abs(y), 2.0**-52)))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001", "odd"])
def test_seasonal_forecast_laws(spark, scale):
    root = data_dir(scale)
    split = FC.holdout_split(spark, root).toPandas().sort_values("ds").reset_index(drop=True)
    out = FC.forecast_seasonal(spark, root).toPandas()
    dates = FC.future_dates(spark, root).toPandas()
    assert set(out["ds"]) == set(dates["ds"]) and len(out) == len(dates)
    assert not out.isna().any().any()
    assert (out["yhat_lower"] <= out["yhat"]).all() and (out["yhat"] <= out["yhat_upper"]).all()
    merged = split.merge(out, on="ds")
    train = merged[merged["role"] == "train"]
    inside = ((train["y"] >= train["yhat_lower"]) & (train["y"] <= train["yhat_upper"])).mean()
    assert 0.75 <= inside <= 0.99
    test = split[split["role"] == "test"]
    naive = split["y"].shift(7)[test.index]
    model = merged[merged["role"] == "test"]
    assert _mape(model["y"], model["yhat"]) <= 1.2 * _mape(test["y"], naive)


def test_arima_forecast_laws(spark):
    root = data_dir("sf0.01")
    split = FC.holdout_split(spark, root).toPandas().sort_values("ds")
    out = FC.forecast_arima(spark, root).toPandas().sort_values("ds")
    assert len(out) == 30 and not out.isna().any().any()
    last_train = split[split["role"] == "train"]["ds"].max()
    assert out["ds"].iloc[0] == last_train + dt.timedelta(days=1)
    assert (out["yhat_lower"] <= out["yhat"]).all() and (out["yhat"] <= out["yhat_upper"]).all()
    width = (out["yhat_upper"] - out["yhat_lower"]).to_numpy()
    assert np.all(np.diff(width) >= -1e-9)
    pairs = split[split["role"] == "test"].merge(out, on="ds")
    last_y = split[split["role"] == "train"]["y"].iloc[-1]
    assert _mape(pairs["y"], pairs["yhat"]) <= 1.5 * _mape(pairs["y"], np.full(len(pairs), last_y))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001"])
def test_backtest_laws(spark, scale):
    root = data_dir(scale)
    folds = FC.backtest_folds(spark, root)
    scores = FC.backtest_scores(spark, root).toPandas()
    fold_ids = {r[0] for r in folds.select("fold").distinct().collect()}
    assert set(scores["fold"]) == fold_ids
    assert (scores["mape"] >= 0).all() and not scores["mape"].isna().any()
    series = FC.daily_revenue_series(spark, root).toPandas().sort_values("ds").reset_index(drop=True)
    y = series["y"].to_numpy()
    naive = [_mape(y[e:e + 14], y[e - 7:e + 7]) for e in sorted(fold_ids)]
    assert scores["mape"].mean() <= 1.5 * float(np.mean(naive))
    summary = FC.backtest_revenue(spark, root).collect()[0]
    assert summary["folds"] == len(y) - 74
    assert math.isclose(summary["mape_mean"], scores["mape"].mean(), rel_tol=1e-9)
    assert math.isclose(summary["mape_last"], scores.sort_values("fold")["mape"].iloc[-1], rel_tol=1e-9)


def test_accuracy_worked_example(spark):
    split = spark.createDataFrame(
        [(dt.date(2024, 1, d), float(v), "test") for d, v in ((1, 100), (2, 200), (3, 400))], "ds date, y double, role string"
    )
    forecast = spark.createDataFrame(
        [(dt.date(2024, 1, d), float(v)) for d, v in ((1, 110), (2, 180), (3, 400))], "ds date, yhat double"
    )
    row = fc.forecast_accuracy(forecast, split).collect()[0]
    assert math.isclose(row["mape"], 0.0666667, rel_tol=1e-5)
    assert math.isclose(row["smape"], 6.6833751, rel_tol=1e-6)
    assert row["pairs"] == 3
    none = fc.forecast_accuracy(forecast.withColumn("ds", F.date_add("ds", 30)), split).collect()[0]
    assert none["mape"] is None and none["smape"] is None and none["pairs"] == 0


def test_short_and_constant_series_do_not_fail(spark):
    rows = [("short", dt.date(2024, 1, 1) + dt.timedelta(days=i), 5.0) for i in range(10)]
    rows += [("flat", dt.date(2024, 1, 1) + dt.timedelta(days=i), 0.0) for i in range(40)]
    series = spark.createDataFrame(rows, "k string, ds date, y double")
    split = fc.holdout_split(series, ["k"])
    out = fc.forecast_with_scores(split, ["k"]).toPandas()
    short = out[out["k"] == "short"]
    assert short.empty or (short["yhat"] == 5.0).all()
    flat = out[out["k"] == "flat"]
    assert len(flat) == 26 + 30 and (flat["yhat"].abs() < 1e-9).all()


def test_seasonal_model_recovers_known_signal():
    t = np.arange(3 * 365, dtype=float)
    y = (1000 + 0.5 * t) * (1 + 0.2 * np.sin(2 * np.pi * t / 7))
    model = fit_seasonal(t[:-14] + 19000, y[:-14])
    yhat, lower, upper = model.predict(t + 19000)
    assert _mape(y[-14:], yhat[-14:]) < 0.02
    assert np.all(lower <= yhat) and np.all(yhat <= upper)


def test_arima_recovers_random_walk_level():
    rng = np.random.default_rng(7)
    y = 500 + np.cumsum(rng.normal(0, 1, 400))
    fcst = fit_forecast_arima(y, steps=10)
    assert abs(fcst.yhat[0] - y[-1]) < 5
    assert np.all(np.diff(fcst.upper - fcst.lower) >= -1e-9)


def _per_series_law_failures(split, out, key):
    failures = []
    for k, g in split.groupby(key, dropna=False):
        g = g.sort_values("ds").reset_index(drop=True)
        o = out[out[key].isna()] if k is None or k != k else out[out[key] == k]
        train, test = g[g["role"] == "train"], g[g["role"] == "test"]
        if len(train) < 15:
            continue
        m = train.merge(o, on="ds")
        inside = ((m["y"] >= m["yhat_lower"]) & (m["y"] <= m["yhat_upper"])).mean()
        mt = test.merge(o, on="ds")
        naive = g["y"].shift(7)[test.index]
        if not 0.75 <= inside <= 0.99 or _mape(mt["y"], mt["yhat"]) > 1.2 * _mape(test["y"], naive):
            failures.append(k)
    return failures


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_country_forecasts_hold_the_laws_per_series(spark, scale):
    from kpiwright.operators import kpis
    from kpiwright.plans.model import Warehouse

    w = Warehouse(spark, data_dir(scale))
    series = fc.to_series(kpis.kpi_daily_by(w.orders, w.customers, "country"), "day", "revenue", ["country"])
    split = fc.holdout_split(series, ["country"])
    out = fc.forecast_with_scores(split, ["country"]).toPandas()
    assert _per_series_law_failures(split.toPandas(), out, "country") == []
    assert out.groupby("country", dropna=False)["mape"].nunique(dropna=False).max() == 1
