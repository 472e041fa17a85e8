"""Forecasting and backtesting as table operators over many series at once.

A series is a long table ``(*keys, ds, y)``; ``keys=[]`` is the single daily
revenue series, ``keys=["country"]`` one series per country, and so on.
Spark derives the series from the facts, splits and folds them with window
functions, and hands one series (or one fold) at a time to a NumPy kernel via
``applyInPandas``; scoring is back in Spark. Rows leave the JVM only for the
fits, and only as Arrow batches.

Keys are matched NULL-safely: a NULL country is a series of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StructField, StructType

from kpiwright.operators.forecast_models import EPS, fit_forecast_arima, fit_seasonal, mape
from kpiwright.session import ship_package

EPOCH = pd.Timestamp("1970-01-01")
# Key column standing in for "the one series" when no keys are given.
SINGLE_SERIES = "_series"


def _keyed(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Give an unkeyed series a constant key, so every path groups and joins on keys."""
    ship_package(df.sparkSession)
    keys = list(keys)
    if keys:
        return df, keys
    if SINGLE_SERIES not in df.columns:
        df = df.withColumn(SINGLE_SERIES, F.lit(0))
    return df, [SINGLE_SERIES]


def _unkeyed(df: DataFrame) -> DataFrame:
    return df.drop(SINGLE_SERIES)


def _spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition the fit groups over the task slots before the Python fits.

    The groups are few rows but much CPU each; left to adaptive execution,
    their small shuffle would be coalesced into one task and the fits would
    run one after another. An explicit partition count is kept as given.
    """
    slots = max(df.sparkSession.sparkContext.defaultParallelism, 1)
    return df.repartition(slots * 2, *cols)


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[StructField]:
    return [df.schema[k] for k in keys]


def _join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], extra: Sequence[str] = (),
                  how: str = "inner") -> DataFrame:
    """Join on keys NULL-safely (plus plain equality on ``extra`` columns)."""
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    for e in extra:
        r = r.withColumnRenamed(e, f"_r_{e}")
        cond = cond & (left[e] == r[f"_r_{e}"])
    out = left.join(r, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys], *[f"_r_{e}" for e in extra])


def to_series(df: DataFrame, time_col: str, value_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Rename to ``(*keys, ds, y)`` with y as double; drop NULL values, fill no gaps."""
    return df.select(*keys, F.col(time_col).cast("date").alias("ds"), F.col(value_col).cast("double").alias("y")).where(
        F.col("y").isNotNull()
    )


def _series_window(keys: Sequence[str]) -> Window:
    # A daily series is an aggregate bounded by the calendar (a few thousand
    # rows per series), so ordering one series within a task is cheap; many
    # series spread over tasks by their keys.
    return Window.partitionBy(*keys)


def holdout_split(series: DataFrame, keys: Sequence[str] = (), rows: int = 14) -> DataFrame:
    """Mark each series' last ``rows`` rows (rows, not days) 'test', the rest 'train'."""
    series, k = _keyed(series, keys)
    from_end = F.row_number().over(_series_window(k).orderBy(F.col("ds").desc()))
    out = series.withColumn("role", F.when(from_end <= rows, "test").otherwise("train"))
    return out if keys else _unkeyed(out)


def future_dates(split: DataFrame, keys: Sequence[str] = (), horizon: int = 30) -> DataFrame:
    """Training dates, then the next ``horizon`` calendar days after the last one."""
    train = split.where(F.col("role") == "train")
    past = train.select(*keys, "ds", F.lit(False).alias("is_future"))
    last = train.groupBy(*keys).agg(F.max("ds").alias("last_ds"))
    ahead = last.select(
        *keys,
        F.explode(F.sequence(F.date_add("last_ds", 1), F.date_add("last_ds", horizon))).alias("ds"),
        F.lit(True).alias("is_future"),
    )
    return past.unionByName(ahead)


def backtest_folds(series: DataFrame, keys: Sequence[str] = (), window: int = 60, horizon: int = 14,
                   step: int = 1) -> DataFrame:
    """Rolling-origin folds: for origin e (0-based row) train rows [e-window, e), test [e, e+horizon).

    Origins run from ``window`` to ``n - horizon - 1`` in steps of ``step``,
    giving ``n - window - horizon`` folds at step 1 and none for short
    series. Each row is exploded into the folds it belongs to (at most
    ``window + horizon``), so no range join is needed.
    """
    original_keys = list(keys)
    series, keys = _keyed(series, keys)
    w = _series_window(keys)
    numbered = series.withColumn("i", F.row_number().over(w.orderBy("ds")) - 1).withColumn(
        "n", F.count(F.lit(1)).over(w)
    )
    lo = F.greatest(F.col("i") - (horizon - 1), F.lit(window))
    hi = F.least(F.col("i") + window, F.col("n") - horizon - 1)
    # Align the first origin to the step grid; sequence() would count down if lo > hi.
    lo = lo + F.pmod(F.lit(window) - lo, F.lit(step))
    folds = F.when(lo <= hi, F.sequence(lo, hi, F.lit(step))).otherwise(F.array().cast("array<int>"))
    out = numbered.select(*keys, F.explode(folds).alias("fold"), "i", "ds", "y").select(
        *keys,
        F.col("fold").cast("int").alias("fold"),
        F.when(F.col("i") < F.col("fold"), "train").otherwise("test").alias("role"),
        "ds",
        "y",
    )
    return out if original_keys else _unkeyed(out)


def _days(ds: pd.Series) -> np.ndarray:
    return ((pd.to_datetime(ds) - EPOCH) // pd.Timedelta(days=1)).to_numpy(dtype=float)


def _from_days(days: np.ndarray) -> pd.Series:
    return pd.Series(EPOCH + pd.to_timedelta(days, unit="D")).dt.date


def _forecast_schema(df: DataFrame, keys: Sequence[str]) -> StructType:
    return StructType(
        _key_fields(df, keys)
        + [
            StructField("ds", DateType()),
            StructField("yhat", DoubleType()),
            StructField("yhat_lower", DoubleType()),
            StructField("yhat_upper", DoubleType()),
        ]
    )


def _with_keys(pdf_in: pd.DataFrame, keys: Sequence[str], out: pd.DataFrame) -> pd.DataFrame:
    for k in keys:
        out.insert(list(keys).index(k), k, pdf_in[k].iloc[0] if len(pdf_in) else None)
    return out


def _seasonal_rows(train: pd.DataFrame, horizon: int, mode: str = "multiplicative", level: float = 0.9,
                   weighting: str | None = "relative") -> pd.DataFrame:
    days = _days(train["ds"])
    model = fit_seasonal(days, train["y"].to_numpy(dtype=float), mode=mode, level=level, weighting=weighting)
    target = np.concatenate([np.sort(days), days.max() + np.arange(1, horizon + 1)])
    yhat, lower, upper = model.predict(target)
    return pd.DataFrame({"ds": _from_days(target), "yhat": yhat, "yhat_lower": lower, "yhat_upper": upper})


def _arima_rows(train: pd.DataFrame, horizon: int, level: float = 0.95, p: int = 5, q: int = 1,
                first: float | None = None) -> pd.DataFrame:
    """``horizon`` days from ``first`` on, by default from the day after the last training date."""
    train = train.sort_values("ds")
    fc = fit_forecast_arima(train["y"].to_numpy(dtype=float), steps=horizon, p=p, q=q, level=level)
    first = _days(train["ds"]).max() + 1 if first is None else first
    target = _from_days(first + np.arange(0, horizon))
    return pd.DataFrame({"ds": target, "yhat": fc.yhat, "yhat_lower": fc.lower, "yhat_upper": fc.upper})


def _holdout_scores(test: pd.DataFrame, forecast: pd.DataFrame) -> tuple[float | None, float | None]:
    """MAPE and SMAPE over the dates that both have; pairs of two zeros do not count for SMAPE."""
    pairs = test[["ds", "y"]].merge(forecast[["ds", "yhat"]], on="ds")
    if pairs.empty:
        return None, None
    y, yhat = pairs["y"].to_numpy(dtype=float), pairs["yhat"].to_numpy(dtype=float)
    size = np.abs(y) + np.abs(yhat)
    smape = 200 * np.mean(np.abs(yhat - y)[size > 0] / size[size > 0]) if (size > 0).any() else None
    return mape(y, yhat), smape


def forecast_seasonal(split: DataFrame, keys: Sequence[str] = (), horizon: int = 30,
                      mode: str = "multiplicative", level: float = 0.9,
                      weighting: str | None = "relative") -> DataFrame:
    """Fit the seasonal model to each series' training rows; predict history plus ``horizon`` days.

    One row per training date and per each of the ``horizon`` days after the
    last training date, with a ``level`` predictive band. A series with fewer
    than 15 training rows gets a flat forecast at its mean. By default the fit
    minimises relative errors (``weighting="relative"``), matching the MAPE
    the forecasts are scored with; ``None`` gives plain least squares.
    """
    original_keys = list(keys)
    split, keys = _keyed(split, keys)
    train = split.where(F.col("role") == "train").select(*keys, "ds", "y")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        return _with_keys(pdf, keys, _seasonal_rows(pdf, horizon, mode, level, weighting))

    out = _spread(train, *keys).groupBy(*keys).applyInPandas(fit, _forecast_schema(split, keys))
    return out if original_keys else _unkeyed(out)


def forecast_arima(split: DataFrame, keys: Sequence[str] = (), horizon: int = 30, level: float = 0.95,
                   order: tuple[int, int, int] = (5, 1, 1), as_written: bool = False) -> DataFrame:
    """ARIMA forecast of each series from its training rows taken as evenly spaced.

    Step k is dated k days after the last training date; ``horizon`` rows per
    series, with a ``level`` band that never narrows as k grows.
    ``as_written`` reproduces the legacy dating, which started the steps on
    the last date of the whole series (test rows included), so without gaps
    the dates run 13 days late and only one holdout day is scored.
    """
    original_keys = list(keys)
    split, keys = _keyed(split, keys)
    p, _, q = order
    anchor = split.groupBy(*keys).agg(F.max("ds").alias("_last_ds"))
    train = _join_on_keys(split.where(F.col("role") == "train").select(*keys, "ds", "y"), anchor, keys)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        first = _days(pdf["_last_ds"]).max() if as_written else None
        return _with_keys(pdf, keys, _arima_rows(pdf, horizon, level, p, q, first))

    out = _spread(train, *keys).groupBy(*keys).applyInPandas(fit, _forecast_schema(split, keys))
    return out if original_keys else _unkeyed(out)


def forecast_accuracy(forecast: DataFrame, split: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """MAPE (fraction) and SMAPE (percentage) of a forecast on each series' test rows.

    Pairs test rows with forecast rows of the same date. SMAPE skips pairs
    where both values are 0. One row per series (NULL scores, 0 pairs, when
    no date pairs up).
    """
    original_keys = list(keys)
    split, keys = _keyed(split, keys)
    forecast, _ = _keyed(forecast, original_keys)
    test = split.where(F.col("role") == "test").select(*keys, "ds", "y")
    pairs = _join_on_keys(test, forecast.select(*keys, "ds", "yhat"), keys, extra=["ds"])
    ape = F.abs(F.col("y") - F.col("yhat")) / F.greatest(F.abs(F.col("y")), F.lit(EPS))
    sape = F.try_divide(2 * F.abs(F.col("yhat") - F.col("y")), F.abs(F.col("yhat")) + F.abs(F.col("y")))
    measures = [F.avg(ape).alias("mape"), (F.avg(sape) * 100).alias("smape"), F.count(F.lit(1)).alias("pairs")]
    if not original_keys:
        # A global aggregate always yields one row, even with no pairs at all.
        return pairs.agg(*measures).select("mape", "smape", F.col("pairs").cast("bigint"))
    scores = pairs.groupBy(*keys).agg(*measures)
    every = split.select(*keys).distinct()
    out = _join_on_keys(every, scores, keys, how="left").select(
        *keys, "mape", "smape", F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint").alias("pairs")
    )
    return out if original_keys else _unkeyed(out)


def forecast_with_scores(split: DataFrame, keys: Sequence[str] = (), horizon: int = 30,
                         model: str = "seasonal", refit: bool = False, as_written: bool = False) -> DataFrame:
    """Split-fit-predict-score: every forecast row with its series' MAPE and SMAPE.

    By default the model is fitted once on the training rows and not refitted,
    so when the series has no gaps only ``horizon - 14`` forecast days lie
    beyond the data. ``refit=True`` scores the holdout fit but then refits on
    all rows, so all ``horizon`` days lie in the future. ``model="arima"``
    uses the ARIMA fallback (``as_written`` keeps its legacy dating). The
    scores come from the same call as the forecast, so each model is fitted once.
    """
    original_keys = list(keys)
    split, keys = _keyed(split, keys)

    def rows(train: pd.DataFrame, last: float) -> pd.DataFrame:
        if model == "seasonal":
            return _seasonal_rows(train, horizon)
        return _arima_rows(train, horizon, first=last if as_written else None)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        train, last = pdf[pdf["role"] == "train"], _days(pdf["ds"]).max()
        if train.empty:
            return pd.DataFrame(columns=[f.name for f in schema.fields])
        out = rows(train, last)
        scores = _holdout_scores(pdf[pdf["role"] != "train"], out)
        if refit:
            out = rows(pdf, last)
        out["mape"], out["smape"] = (np.nan if x is None else x for x in scores)
        return _with_keys(pdf, keys, out)

    schema = _forecast_schema(split, keys)
    schema = StructType([*schema.fields, StructField("mape", DoubleType()), StructField("smape", DoubleType())])
    wanted = split.select(*keys, "ds", "y", "role")
    out = _spread(wanted, *keys).groupBy(*keys).applyInPandas(fit, schema)
    return out if original_keys else _unkeyed(out)


FOLDS_PER_GROUP = 16


def backtest_scores(folds: DataFrame, keys: Sequence[str] = (), mode: str = "additive",
                    as_written: bool = False, weighting: str | None = "relative") -> DataFrame:
    """Refit on every fold's training rows and score MAPE at its test dates.

    Folds travel to Python in groups of up to ``FOLDS_PER_GROUP`` consecutive
    folds of one series (at most 16 x 74 rows), which keeps the per-group
    overhead small while thousands of fits still spread over the cluster.
    ``as_written`` reproduces the legacy pairing: the model predicts the next
    calendar days after training and the predictions are matched to the test
    rows by position, which differ when days are missing.
    """
    original_keys = list(keys)
    folds, keys = _keyed(folds, keys)
    schema = StructType(_key_fields(folds, keys) + [StructField("fold", IntegerType()),
                                                     StructField("mape", DoubleType())])

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        days_all = _days(pdf["ds"])
        y_all = pdf["y"].to_numpy(dtype=float)
        is_train = (pdf["role"] == "train").to_numpy()
        fold_ids = pdf["fold"].to_numpy()
        out_folds, out_mape = [], []
        for fold in np.unique(fold_ids):
            here = fold_ids == fold
            tr, te = here & is_train, here & ~is_train
            model = fit_seasonal(days_all[tr], y_all[tr], mode=mode, weighting=weighting)
            at = days_all[tr].max() + np.arange(1, te.sum() + 1) if as_written else days_all[te]
            yhat, _, _ = model.predict(at)
            out_folds.append(int(fold))
            out_mape.append(mape(y_all[te], yhat))
        return _with_keys(pdf, keys, pd.DataFrame({"fold": out_folds, "mape": out_mape}))

    bucket = F.floor(F.col("fold") / FOLDS_PER_GROUP).alias("_bucket")
    grouped = _spread(folds.withColumn("_bucket", bucket), *keys, "_bucket").groupBy(*keys, "_bucket")
    out = grouped.applyInPandas(score, schema)
    return out if original_keys else _unkeyed(out)


def backtest_summary(scores: DataFrame, series: DataFrame, keys: Sequence[str] = (), window: int = 60,
                     horizon: int = 14) -> DataFrame:
    """Per series: number of folds, mean MAPE and the MAPE of the latest fold."""
    original_keys = list(keys)
    measures = [
        F.count(F.lit(1)).cast("bigint").alias("folds"),
        F.avg("mape").alias("mape_mean"),
        F.max_by("mape", "fold").alias("mape_last"),
    ]
    if not original_keys:
        # One series: a global aggregate gives exactly one row, 0 folds included.
        return scores.agg(*measures)
    scores, keys = _keyed(scores, keys)
    series, _ = _keyed(series, original_keys)
    summary = scores.groupBy(*keys).agg(*measures)
    every = series.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    out = _join_on_keys(every, summary, keys, how="left").select(
        *keys,
        F.coalesce(F.col("folds"), F.lit(0)).cast("bigint").alias("folds"),
        "mape_mean",
        "mape_last",
    )
    return out if original_keys else _unkeyed(out)


def naive_seasonal_mape(split: DataFrame, keys: Sequence[str] = (), lag_rows: int = 7) -> DataFrame:
    """MAPE of predicting each test value by the value ``lag_rows`` rows earlier (a baseline)."""
    original_keys = list(keys)
    split, keys = _keyed(split, keys)
    w = _series_window(keys).orderBy("ds")
    lagged = split.withColumn("y_lag", F.lag("y", lag_rows).over(w)).where(F.col("role") == "test")
    ape = F.abs(F.col("y") - F.col("y_lag")) / F.greatest(F.abs(F.col("y")), F.lit(EPS))
    out = lagged.groupBy(*keys).agg(F.avg(ape).alias("mape"))
    return out if original_keys else _unkeyed(out)



def anomaly_scores(series: DataFrame, keys: Sequence[str] = (), threshold: float = 3.5,
                   mode: str = "additive") -> DataFrame:
    """Score every point of each series against a seasonal model fitted to that series.

    ``expected`` is the in-sample fit (trend plus weekly and yearly terms);
    ``score`` is the residual divided by a robust residual scale (1.4826 times
    the median absolute deviation), so ordinary days score near 0 and a day
    is flagged when ``|score| > threshold``.
    """
    original_keys = list(keys)
    series, keys = _keyed(series, keys)
    schema = StructType(
        _key_fields(series, keys)
        + [
            StructField("ds", DateType()),
            StructField("value", DoubleType()),
            StructField("expected", DoubleType()),
            StructField("score", DoubleType()),
        ]
    )

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        days = _days(pdf["ds"])
        y = pdf["y"].to_numpy(dtype=float)
        model = fit_seasonal(days, y, mode=mode)
        expected, _, _ = model.predict(days)
        resid = y - expected
        scale = 1.4826 * float(np.median(np.abs(resid - np.median(resid)))) if len(resid) else 0.0
        if scale <= 0:
            scale = float(np.std(resid)) or 1.0
        out = pd.DataFrame({"ds": pdf["ds"].to_numpy(), "value": y, "expected": expected, "score": resid / scale})
        return _with_keys(pdf, keys, out)

    out = _spread(series, *keys).groupBy(*keys).applyInPandas(score, schema).withColumn(
        "is_anomaly", F.abs(F.col("score")) > threshold
    )
    return out if original_keys else _unkeyed(out)
