"""Recursive per-meter models: seasonal ARIMA, a two-stage ARIMA and
additive Holt-Winters.

Each meter's history is one group of a grouped-map function; the group is
the meter's hourly series, bounded by its time span.  The fits are closed
form or a small grid, in NumPy:

* Seasonal ARIMA (p,1,q)(P,1,Q,s) by Hannan-Rissanen regression: difference
  once at lag 1 and once at lag s, fit a long autoregression to estimate the
  innovations, then regress the differenced series on its own lags and the
  estimated innovations at the non-seasonal, seasonal and cross lags (each a
  free coefficient), and run the forecast recursion with future innovations
  at 0 before undoing the differences.
  In sample, a one-step filter runs the same equations over every hour, gaps
  included, and gives the value that the earlier hours led to expect.
* Two-stage: the daily seasonal model above, plus a lag-168 autoregression
  of its in-sample residuals; the two forecasts are summed.
* Holt-Winters with additive trend and season, smoothing constants chosen by
  the smallest one-step squared error over a grid.

A meter whose history is too short for the model gets a status row with the
reason instead of forecasts.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from loadcast.functions.parsing import nan_to_null
from loadcast.operators.panel import K

OUTPUT_SCHEMA = ("portfolio string, meter_id string, ts timestamp_ntz, yhat double, "
                 "status string, message string")


def local_hours(start: pd.Timestamp, end: pd.Timestamp) -> pd.DatetimeIndex:
    """Existing local wall-clock hours from start to end (no spring 02:00)."""
    idx = pd.date_range(start, end, freq="h")
    skipped = (idx.month == 3) & (idx.day >= 25) & (idx.dayofweek == 6) & (idx.hour == 2)
    return idx[~skipped]


def without_lone_spikes(y: np.ndarray, days: int = 7) -> np.ndarray:
    """The series with hours replaced that stand far out from the same hour of all neighbouring days.

    A peak that comes back at its hour within ``days`` days is load and stays, however rare it is.
    """
    around = np.full(len(y) + 48 * days, np.nan)
    around[24 * days:len(y) + 24 * days] = y
    beside = np.stack([around[24 * (days + k):24 * (days + k) + len(y)] for k in range(-days, days + 1) if k])
    known = ~np.isnan(beside).all(axis=0)
    low, high, usual = np.full((3, len(y)), np.nan)
    low[known], high[known] = np.nanmin(beside[:, known], axis=0), np.nanmax(beside[:, known], axis=0)
    usual[known] = np.nanmedian(beside[:, known], axis=0)
    room = (high - low) + 2 * np.mean(np.abs(y))
    return np.where((y > high + room) | (y < low - room), usual, y)


def _stable(coefficients: np.ndarray, lags: list[int], limit: float = 0.98) -> np.ndarray:
    """Autoregressive coefficients with all roots pulled inside ``limit``, so that a long recursion dies out."""
    companion = np.eye(max(lags), k=-1)
    companion[0, np.array(lags) - 1] = coefficients
    radius = np.abs(np.linalg.eigvals(companion)).max()
    return coefficients if radius <= limit else coefficients * (limit / radius) ** np.array(lags)


def _regress(target: np.ndarray, design: np.ndarray) -> np.ndarray:
    coef, *_ = np.linalg.lstsq(design, target, rcond=None)
    return coef


def _lagged(x: np.ndarray, lags, start: int) -> np.ndarray:
    return np.column_stack([x[start - lag:len(x) - lag] for lag in lags]) if lags else np.empty((len(x) - start, 0))


def _lag_sets(p, q, sp, sq, s):
    ar = sorted({i for i in range(1, p + 1)} | {s * j for j in range(1, sp + 1)}
                | {s * j + i for j in range(1, sp + 1) for i in range(1, p + 1)})
    ma = sorted({i for i in range(1, q + 1)} | {s * j for j in range(1, sq + 1)}
                | {s * j + i for j in range(1, sq + 1) for i in range(1, q + 1)})
    return ar, ma


def _differenced(y: np.ndarray, d: int, sd: int, s: int) -> np.ndarray:
    w = np.asarray(y, dtype=float)
    for _ in range(d):
        w = w[1:] - w[:-1]
    for _ in range(sd):
        w = w[s:] - w[:-s]
    return w


def sarima_coefficients(w: np.ndarray, ar_lags: list[int], ma_lags: list[int], s: int,
                        long_ar: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Coefficients on own lags and on lagged innovations, and the residuals, of a differenced series."""
    m = long_ar or (max(ar_lags + ma_lags) + s)
    if len(w) < 3 * m + 10:
        raise ValueError(f"series too short for the model: {len(w)} differenced hours")
    # Stage 1: long autoregression for the innovations.
    lags = np.column_stack([np.ones(len(w) - m), _lagged(w, list(range(1, m + 1)), m)])
    e = np.zeros_like(w)
    e[m:] = w[m:] - lags @ _regress(w[m:], lags)
    # Stage 2: regression on own lags and lagged innovations.
    start = m + max(ar_lags + ma_lags)
    design = np.column_stack([_lagged(w, ar_lags, start), _lagged(e, ma_lags, start)])
    coef = _regress(w[start:], design)
    residuals = np.full(len(w), np.nan)
    residuals[start:] = w[start:] - design @ coef
    return _stable(coef[:len(ar_lags)], ar_lags) if ar_lags else coef[:0], coef[len(ar_lags):], residuals


def one_step_fits(observed: np.ndarray, order=(2, 1, 2), seasonal=(1, 1, 1, 24), limit: float = 4.0) -> np.ndarray:
    """The seasonal model's forecast of every hour from the hours before it.

    ``observed`` starts with a value and may hold NaN.  In a gap the filter goes on with the day before.  A
    single hour further than ``limit`` usual errors from its forecast enters later forecasts only up to that
    distance; if the next hour is as far off, the load has changed and counts in full.  The first hours, which
    lack the lags, are NaN.
    """
    (p, d, q), (sp, sd, sq, s) = order, seasonal
    if (d, sd) != (1, 1):
        raise ValueError("the filter undoes one regular and one seasonal difference")
    ar_lags, ma_lags = _lag_sets(p, q, sp, sq, s)
    filled = pd.Series(observed).interpolate(method="linear", limit_direction="both").to_numpy()
    phi, theta, residuals = sarima_coefficients(_differenced(without_lone_spikes(filled), d, sd, s), ar_lags, ma_lags, s)
    # Innovations are worked out from each other, so their own recursion has to die out as well.
    theta = -_stable(-theta, ma_lags) if ma_lags else theta
    usual = np.nanmean(np.abs(residuals)) * limit
    own, shocks = list(zip(phi.tolist(), ar_lags)), list(zip(theta.tolist(), ma_lags))
    first = s + 1 + max(ar_lags + ma_lags)
    level = filled[:first].tolist()
    change = [0.0] * (s + 1) + _differenced(np.array(level), d, sd, s).tolist()
    shock, fits, jumped = [0.0] * first, [np.nan] * first, False
    for t, value in enumerate(observed[first:].tolist(), first):
        base = level[t - 1] + level[t - s] - level[t - s - 1]
        ahead = base + sum(c * change[t - lag] for c, lag in own) + sum(c * shock[t - lag] for c, lag in shocks)
        fits.append(ahead)
        if value != value:
            value, error, jumped = level[t - s], 0.0, False
        else:
            error = value - ahead
            far = abs(error) > usual
            if far and not jumped:
                error = usual if error > 0 else -usual
                value = ahead + error
            jumped = far and not jumped
        level.append(value)
        change.append(value - base)
        shock.append(error)
    return np.array(fits)


def sarima_fit_forecast(y: np.ndarray, steps: int, order=(2, 1, 2), seasonal=(1, 1, 1, 24),
                        long_ar: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Forecast ``steps`` values and the in-sample residuals of ``y``
    (residuals are NaN where no fitted value exists)."""
    p, d, q = order
    sp, sd, sq, s = seasonal
    w = _differenced(y, d, sd, s)
    ar_lags, ma_lags = _lag_sets(p, q, sp, sq, s)
    phi, theta, resid_w = sarima_coefficients(w, ar_lags, ma_lags, s, long_ar)
    # Forecast recursion on the differenced scale, future innovations at 0.
    wf = np.concatenate([w, np.zeros(steps)])
    ef = np.concatenate([np.nan_to_num(resid_w), np.zeros(steps)])
    n = len(w)
    for t in range(n, n + steps):
        wf[t] = sum(c * wf[t - lag] for c, lag in zip(phi, ar_lags)) + \
            sum(c * ef[t - lag] for c, lag in zip(theta, ma_lags))
    # Undo the differences.
    levels = np.asarray(y, dtype=float)
    hist = [levels]
    for _ in range(d):
        hist.append(hist[-1][1:] - hist[-1][:-1])
    for _ in range(sd):
        hist.append(hist[-1][s:] - hist[-1][:-s])
    future = wf[n:]
    # Integrate seasonal then regular differences back, innermost first.
    series = list(hist)
    cur = future
    for level in range(len(series) - 2, -1, -1):
        prev = series[level]
        lag = s if level >= d else 1
        ext = np.concatenate([prev, np.zeros(steps)])
        for t in range(len(prev), len(prev) + steps):
            ext[t] = cur[t - len(prev)] + ext[t - lag]
        cur = ext[len(prev):]
    if d and sd and steps > s:
        # Differencing twice carries the last season's change on for ever; keep the season without that drift.
        cur = cur - (cur[-1] - cur[-1 - s]) / s * np.arange(1, steps + 1)
    residuals = np.full(len(y), np.nan)
    residuals[len(y) - len(w):] = resid_w
    return cur, residuals


def two_stage_forecast(y: np.ndarray, steps: int, weekly: int = 168) -> np.ndarray:
    """Daily seasonal ARIMA plus a lag-``weekly`` autoregression of its residuals."""
    base, resid = sarima_fit_forecast(y, steps)
    r = np.nan_to_num(resid)
    if len(r) <= 2 * weekly:
        raise ValueError(f"series too short for the weekly stage: {len(y)} hours")
    x, t = r[:-weekly], r[weekly:]
    c = float(np.dot(x, t) / np.dot(x, x)) if np.dot(x, x) > 0 else 0.0
    ext = np.concatenate([r, np.zeros(steps)])
    for i in range(len(r), len(r) + steps):
        ext[i] = c * ext[i - weekly]
    return base + ext[len(r):]


HW_GRID = (0.01, 0.03, 0.1, 0.2, 0.3, 0.5, 0.7)


def holt_winters_forecast(y: np.ndarray, steps: int, period: int = 336, grid=HW_GRID,
                          damping: float = 0.98) -> np.ndarray:
    """Additive damped trend and season; constants by smallest one-step squared error.

    All combinations of constants run through the series side by side.
    """
    y = np.asarray(y, dtype=float)
    if len(y) < 2 * period:
        raise ValueError(f"series shorter than two seasons of {period} hours: {len(y)}")
    first, second = y[:period].mean(), y[period:2 * period].mean()
    level0, trend0 = first, (second - first) / period
    alpha, beta, gamma = np.array(list(itertools.product(grid, grid, grid))).T
    level, trend = np.full(len(alpha), level0), np.full(len(alpha), trend0)
    season = np.repeat((y[:period] - first)[:, None], len(alpha), axis=1)
    sse = np.zeros(len(alpha))
    for t in range(len(y)):
        si = t % period
        ahead = level + damping * trend
        sse += (y[t] - ahead - season[si]) ** 2
        new_level = alpha * (y[t] - season[si]) + (1 - alpha) * ahead
        trend = beta * (new_level - level) + (1 - beta) * damping * trend
        season[si] = gamma * (y[t] - new_level) + (1 - gamma) * season[si]
        level = new_level
    best = int(np.argmin(sse))
    h = np.arange(1, steps + 1)
    return (level[best] + trend[best] * np.cumsum(damping ** h)
            + season[(len(y) + h - 1) % period, best])


def recursive_forecast(history: DataFrame, horizon_end, method: str, **params) -> DataFrame:
    """Forecast rows (status null) and one status row per meter.

    ``history`` holds K, ts, y.  Each meter's series runs on the hourly grid
    from its first value to its last row; inner gaps are filled linearly.
    The forecast covers every hour after that up to ``horizon_end``.
    """
    end = pd.Timestamp(str(horizon_end))
    fns = {"sarima": lambda y, n: sarima_fit_forecast(y, n, **params)[0],
           "two_stage": lambda y, n: two_stage_forecast(y, n, **params),
           "holt_winters": lambda y, n: holt_winters_forecast(y, n, **params)}
    fit = fns[method]

    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        portfolio, meter = pdf["portfolio"].iloc[0], pdf["meter_id"].iloc[0]
        try:
            s = pdf.dropna(subset=["y"]).sort_values("ts")
            if s.empty:
                raise ValueError("no values")
            grid = local_hours(s["ts"].iloc[0], pdf["ts"].max())
            series = s.set_index("ts")["y"].reindex(grid)
            y = series.interpolate(method="linear", limit_direction="both").to_numpy()
            future = local_hours(grid[-1] + pd.Timedelta(hours=1), end)
            yhat = fit(without_lone_spikes(y), len(future)) if len(future) else np.array([])
            rows = pd.DataFrame({"portfolio": portfolio, "meter_id": meter, "ts": future,
                                 "yhat": yhat, "status": None, "message": None})
            status = pd.DataFrame({"portfolio": [portfolio], "meter_id": [meter], "ts": [pd.NaT],
                                   "yhat": [np.nan], "status": ["ok"], "message": [None]})
            return pd.concat([rows, status], ignore_index=True)
        except Exception as exc:
            return pd.DataFrame({"portfolio": [portfolio], "meter_id": [meter], "ts": [pd.NaT],
                                 "yhat": [np.nan], "status": ["failed"],
                                 "message": [f"{type(exc).__name__}: {exc}"]})

    out = history.select(*K, "ts", "y").groupBy(*K).applyInPandas(one, OUTPUT_SCHEMA)
    return out.withColumn("yhat", nan_to_null(F.col("yhat")))


RESIDUAL_SCHEMA = ("portfolio string, meter_id string, ts timestamp_ntz, y double, fitted double, "
                   "status string, message string")


def seasonal_arima_fits(history: DataFrame, order=(2, 1, 2), seasonal=(1, 1, 1, 24)) -> DataFrame:
    """Every row of ``history`` with the seasonal model's one-step forecast as ``fitted``, and one status row per meter.

    A meter without a fit keeps its rows with a null ``fitted``; its status row says why.
    """
    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = pdf[["portfolio", "meter_id", "ts", "y"]].sort_values("ts").assign(fitted=np.nan, status=None, message=None)
        status, message = "ok", None
        try:
            known = rows.dropna(subset=["y"])
            if known.empty:
                raise ValueError("no values")
            grid = local_hours(known["ts"].iloc[0], rows["ts"].iloc[-1])
            fits = one_step_fits(known.set_index("ts")["y"].reindex(grid).to_numpy(), order, seasonal)
            rows["fitted"] = pd.Series(fits, index=grid).reindex(rows["ts"]).to_numpy()
        except ValueError as exc:
            status, message = "failed", str(exc)
        return pd.concat([rows, rows.iloc[:1].assign(ts=pd.NaT, y=np.nan, status=status, message=message, fitted=np.nan)])

    out = history.select(*K, "ts", "y").groupBy(*K).applyInPandas(one, RESIDUAL_SCHEMA)
    return out.select(*K, "ts", nan_to_null(F.col("y")).alias("y"), nan_to_null(F.col("fitted")).alias("fitted"),
                      "status", "message")
