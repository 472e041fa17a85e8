"""Small NumPy forecasting kernels, applied per series (or per fold) by Spark.

These run inside ``applyInPandas`` on one series' rows at a time; Spark
builds the series, cuts folds, spreads the fits over the cluster and scores
them. Two model families:

* A decomposable seasonal model (Taylor and Letham, "Forecasting at Scale",
  2018): a piecewise-linear trend with changepoints, times (multiplicative) or
  plus (additive) Fourier terms for yearly and weekly seasonality, fitted by
  penalised least squares. Priors become ridge penalties (changepoint scale
  0.05, seasonality scale 10); in multiplicative mode trend and seasonality
  are fitted alternately. Optionally each day is weighted by its inverse
  size, so the fit minimises relative errors. Bands come from the empirical quantiles of the
  training residuals, widened with the distance past the last training day,
  so results repeat exactly run to run.
* ARIMA(p, 1, q) without drift, estimated in the manner of Hannan and
  Rissanen (1982): a long autoregression gives residual estimates, then one
  regression gives the AR and MA coefficients; forecasts are recursive and
  bands use the psi-weights of the integrated process (Box and Jenkins).

A series too short to fit falls back to a flat forecast at its mean.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

YEAR_DAYS = 365.25
WEEK_DAYS = 7.0
MIN_FIT_ROWS = 15
#: Expected size of a periodic coefficient relative to the trend, alike for every series: a short
#: history moves the terms little, a long one as far as it shows.
SEASONALITY_PRIOR = 0.1
EPS = 2.0**-52


def _normal_quantile(p: float) -> float:
    return NormalDist().inv_cdf(p)


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    if order <= 0:
        return np.zeros((len(days), 0))
    angle = 2.0 * np.pi * np.outer(days, np.arange(1, order + 1)) / period
    return np.hstack([np.sin(angle), np.cos(angle)])


def _ridge(design: np.ndarray, target: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    gram = design.T @ design + np.diag(penalty)
    return np.linalg.solve(gram + 1e-10 * np.eye(len(penalty)), design.T @ target)


@dataclass
class SeasonalModel:
    """A fitted seasonal model; days are integer day numbers (e.g. days since epoch)."""

    mode: str
    day0: float
    day_span: float
    y_scale: float
    changepoints: np.ndarray
    trend: np.ndarray
    season: np.ndarray
    yearly_order: int
    weekly_order: int
    resid_lo: float
    resid_hi: float
    last_day: float
    n_train: int
    flat: float | None = None

    def _trend_design(self, days: np.ndarray) -> np.ndarray:
        t = (days - self.day0) / self.day_span
        hinge = np.maximum(t[:, None] - self.changepoints[None, :], 0.0)
        return np.hstack([np.ones((len(t), 1)), t[:, None], hinge])

    def _season_design(self, days: np.ndarray) -> np.ndarray:
        return np.hstack([_fourier(days, YEAR_DAYS, self.yearly_order), _fourier(days, WEEK_DAYS, self.weekly_order)])

    def predict(self, days: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        days = np.asarray(days, dtype=float)
        if self.flat is not None:
            yhat = np.full(len(days), self.flat)
        else:
            g = self._trend_design(days) @ self.trend
            s = self._season_design(days) @ self.season
            yhat = (g * (1.0 + s) if self.mode == "multiplicative" else g + s) * self.y_scale
        ahead = np.maximum(days - self.last_day, 0.0)
        widen = np.sqrt(1.0 + ahead / max(self.n_train, 1))
        return yhat, yhat + self.resid_lo * widen, yhat + self.resid_hi * widen


def fit_seasonal(
    days: np.ndarray,
    y: np.ndarray,
    mode: str = "multiplicative",
    level: float = 0.9,
    yearly_order: int = 10,
    weekly_order: int = 3,
    n_changepoints: int = 25,
    changepoint_range: float = 0.8,
    changepoint_prior: float = 0.05,
    seasonality_prior: float = SEASONALITY_PRIOR,
    iterations: int = 15,
    weighting: str | None = None,
) -> SeasonalModel:
    """Fit the seasonal model to one series (days need not be consecutive).

    ``weighting="relative"`` weights each day by the inverse of its squared
    size, so the fit minimises relative rather than absolute errors; that
    suits scores such as MAPE on sparse, skewed series.
    """
    days = np.asarray(days, dtype=float)
    y = np.asarray(y, dtype=float)
    n = len(y)
    tail = (1.0 - level) / 2.0
    if n < MIN_FIT_ROWS:
        mean = float(np.mean(y)) if n else 0.0
        resid = y - mean
        lo, hi = (np.quantile(resid, [tail, 1.0 - tail]) if n else (0.0, 0.0))
        return SeasonalModel(mode, 0.0, 1.0, 1.0, np.zeros(0), np.zeros(0), np.zeros(0), 0, 0,
                             min(float(lo), 0.0), max(float(hi), 0.0), float(days.max()) if n else 0.0, n, flat=mean)
    order = np.argsort(days)
    days, y = days[order], y[order]
    day0, span = days[0], max(days[-1] - days[0], 1.0)
    y_scale = float(np.max(np.abs(y))) or 1.0
    ys = y / y_scale
    if weighting == "relative":
        floor = max(float(np.median(np.abs(ys))) * 0.1, 1e-6)
        root_w = 1.0 / np.maximum(np.abs(ys), floor)
        root_w = root_w / np.sqrt(np.mean(root_w**2))
    else:
        root_w = np.ones(n)
    hist = days[: max(int(np.ceil(changepoint_range * n)), 1)]
    k = min(n_changepoints, len(hist) - 1)
    cps = (np.unique(hist[np.linspace(0, len(hist) - 1, k + 1).round().astype(int)[1:]]) - day0) / span if k else np.zeros(0)
    model = SeasonalModel(mode, day0, span, y_scale, cps, np.zeros(2 + len(cps)), np.zeros(0),
                          yearly_order, weekly_order, 0.0, 0.0, float(days[-1]), n)
    a = model._trend_design(days)
    x = model._season_design(days)
    season_prior = np.full(2 * yearly_order + 2 * weekly_order, seasonality_prior)
    sigma2 = max(float(np.var(ys)) * 0.25, 1e-6)

    def penalties(s2: float) -> tuple[np.ndarray, np.ndarray]:
        trend_pen = np.concatenate([[1e-8, 1e-8], np.full(len(cps), s2 / changepoint_prior**2)])
        return trend_pen, s2 / season_prior**2

    rw = root_w[:, None]
    if mode == "additive":
        for _ in range(3):
            tp, sp = penalties(sigma2)
            coef = _ridge(rw * np.hstack([a, x]), root_w * ys, np.concatenate([tp, sp]))
            theta, beta = coef[: a.shape[1]], coef[a.shape[1]:]
            resid = root_w * (ys - a @ theta - x @ beta)
            sigma2 = max(float(np.mean(resid**2)), 1e-8)
    else:
        tp, sp = penalties(sigma2)
        theta = _ridge(rw * a, root_w * ys, tp)
        beta = np.zeros(x.shape[1])
        for _ in range(iterations):
            tp, sp = penalties(sigma2)
            g = a @ theta
            beta = _ridge(rw * (g[:, None] * x), root_w * (ys - g), sp)
            s = x @ beta
            theta = _ridge(rw * ((1.0 + s)[:, None] * a), root_w * ys, tp)
            resid = root_w * (ys - (a @ theta) * (1.0 + s))
            sigma2 = max(float(np.mean(resid**2)), 1e-8)
    model.trend, model.season = theta, beta
    fitted, _, _ = model.predict(days)
    lo, hi = np.quantile(y - fitted, [tail, 1.0 - tail])
    model.resid_lo, model.resid_hi = min(float(lo), 0.0), max(float(hi), 0.0)
    return model


@dataclass
class ArimaForecast:
    yhat: np.ndarray
    lower: np.ndarray
    upper: np.ndarray


def _lagged(z: np.ndarray, lags: int) -> np.ndarray:
    return np.column_stack([z[lags - i - 1: len(z) - i - 1] for i in range(lags)])


def _stationary(phi: np.ndarray) -> np.ndarray:
    """Shrink AR coefficients until every root of the AR polynomial lies outside the unit circle."""
    for _ in range(60):
        if len(phi) == 0 or np.all(np.abs(np.roots(np.r_[1.0, -phi][::-1])) > 1.0 + 1e-6):
            return phi
        phi = phi * 0.9
    return np.zeros_like(phi)


def fit_forecast_arima(y: np.ndarray, steps: int = 30, p: int = 5, q: int = 1, level: float = 0.95) -> ArimaForecast:
    """ARIMA(p, 1, q) without drift on evenly spaced values; forecast ``steps`` ahead."""
    y = np.asarray(y, dtype=float)
    z_score = _normal_quantile(0.5 + level / 2.0)
    if not len(y):
        return ArimaForecast(*np.zeros((3, steps)))
    z = np.diff(y)
    n = len(z)
    phi, theta = np.zeros(p), np.zeros(q)
    long_order = int(min(max(p + q + 5, round(np.log(max(n, 1)) ** 2)), n // 3))
    # Values before the series count as zero, so that short series are fitted like long ones.
    if np.any(z != z[:1]):
        before = np.zeros(max(p, q, long_order) + 1)
        lags = lambda x, k: _lagged(np.r_[before, x], k)[-n:]
        e = z - lags(z, long_order) @ np.linalg.lstsq(lags(z, long_order), z, rcond=None)[0] if long_order else z
        coef = np.linalg.lstsq(np.hstack([lags(z, p), lags(e, q)]), z, rcond=None)[0]
        phi, theta = _stationary(coef[:p]), np.clip(coef[p:], -0.98, 0.98)
    # Residuals of the fitted ARMA on the differences, by recursion.
    e = np.zeros(n)
    for t in range(n):
        ar = sum(phi[i] * z[t - i - 1] for i in range(p) if t - i - 1 >= 0)
        ma = sum(theta[j] * e[t - j - 1] for j in range(q) if t - j - 1 >= 0)
        e[t] = z[t] - ar - ma
    sigma = float(np.sqrt(np.mean(e[max(p, q):] ** 2))) if n > max(p, q) else float(np.std(z)) if n else 0.0
    z_hist, e_hist = [0.0] * p + list(z), [0.0] * q + list(e)
    for _ in range(steps):
        ar = sum(phi[i] * z_hist[-i - 1] for i in range(p))
        ma = sum(theta[j] * e_hist[-j - 1] for j in range(q))
        z_hist.append(ar + ma)
        e_hist.append(0.0)
    z_future = np.array(z_hist[p + n:])
    yhat = y[-1] + np.cumsum(z_future)
    psi = np.zeros(steps)
    psi[0] = 1.0
    for j in range(1, steps):
        psi[j] = (theta[j - 1] if j - 1 < q else 0.0) + sum(phi[i] * psi[j - i - 1] for i in range(p) if j - i - 1 >= 0)
    big_psi = np.cumsum(psi)
    half = z_score * sigma * np.sqrt(np.cumsum(big_psi**2))
    return ArimaForecast(yhat, yhat - half, yhat + half)


def mape(y: np.ndarray, yhat: np.ndarray) -> float:
    """Mean absolute percentage error as a fraction (denominator floored at 2**-52)."""
    y, yhat = np.asarray(y, dtype=float), np.asarray(yhat, dtype=float)
    if len(y) == 0:
        return float("nan")
    return float(np.mean(np.abs(y - yhat) / np.maximum(np.abs(y), EPS)))
