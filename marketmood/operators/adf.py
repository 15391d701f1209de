"""Augmented Dickey-Fuller unit-root test with a constant, one grouped task per series.

``dy(t)`` is regressed by least squares on a constant, ``y(t-1)`` and ``dy(t-1) .. dy(t-p)``.
Every ``p`` from 0 to ``pmax = min(ceil(12 (n/100)^(1/4)), n div 2 - 2)`` is fitted on the
rows usable at ``pmax``; the smallest AIC wins (smallest ``p`` on ties) and is refitted on all
its usable rows. The statistic is the t-ratio of ``y(t-1)``.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# MacKinnon (1994) approximate asymptotic distribution of the statistic, constant and no trend,
# one variable: the bounds beyond which the p-value is 0 or 1, the switch point between the
# small-p and large-p polynomials, and their coefficients (lowest power first).
TAU_MIN = -18.83
TAU_MAX = 2.74
TAU_STAR = -1.61
TAU_SMALL_P = (2.1659, 1.4412, 0.038269)
TAU_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)

# MacKinnon (2010) critical values, constant and no trend, one variable:
# crit = b0 + b1 / nobs + b2 / nobs^2 + b3 / nobs^3 for the 1%, 5% and 10% levels.
CRIT_1 = (-3.43035, -6.5393, -16.786, -79.433)
CRIT_5 = (-2.86154, -2.8903, -4.234, -40.040)
CRIT_10 = (-2.56677, -1.5384, -2.809, 0.0)

ADF_SCHEMA = (
    "series_id string, stat double, p_value double, lags int, nobs int, "
    "crit_1 double, crit_5 double, crit_10 double"
)


def mackinnon_p(stat: float) -> float:
    if stat > TAU_MAX:
        return 1.0
    if stat < TAU_MIN:
        return 0.0
    coef = TAU_SMALL_P if stat <= TAU_STAR else TAU_LARGE_P
    z = sum(c * stat**i for i, c in enumerate(coef))
    return NormalDist().cdf(z)


def mackinnon_crit(coef: tuple[float, ...], nobs: int) -> float:
    return sum(c / nobs**i for i, c in enumerate(coef))


def _ols(y: np.ndarray, x: np.ndarray):
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    ssr = float(resid @ resid)
    return beta, ssr


def _design(y: np.ndarray, p: int, start: int):
    """Rows t = start .. n-1 (indices into dy): dy(t) on 1, y(t), dy(t-1)..dy(t-p)."""
    dy = np.diff(y)
    rows = np.arange(start, len(dy))
    cols = [np.ones(len(rows)), y[rows]]
    cols += [dy[rows - j] for j in range(1, p + 1)]
    return dy[rows], np.column_stack(cols)


def adf(values: np.ndarray):
    """(stat, p_value, lags, nobs, crit_1, crit_5, crit_10) or None when too short."""
    y = np.asarray(values, dtype=float)
    n = len(y)
    if n < 4 or not np.all(np.isfinite(y)):
        return None
    pmax = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    if pmax < 0:
        return None
    best = None
    for p in range(pmax + 1):
        dep, x = _design(y, p, pmax)
        nobs = len(dep)
        if nobs <= x.shape[1]:
            continue
        _, ssr = _ols(dep, x)
        llf = -nobs / 2 * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1) if ssr > 0 else math.inf
        aic = -2 * llf + 2 * x.shape[1]
        if best is None or aic < best[0]:
            best = (aic, p)
    if best is None:
        return None
    p = best[1]
    dep, x = _design(y, p, p)
    nobs = len(dep)
    if nobs <= x.shape[1]:
        return None
    beta, ssr = _ols(dep, x)
    sigma2 = ssr / (nobs - x.shape[1])
    cov = sigma2 * np.linalg.pinv(x.T @ x)
    se = math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else float("nan")
    stat = float(beta[1] / se) if se and se == se else float("nan")
    return (stat, mackinnon_p(stat) if stat == stat else None, p, nobs,
            mackinnon_crit(CRIT_1, nobs), mackinnon_crit(CRIT_5, nobs), mackinnon_crit(CRIT_10, nobs))


def _adf_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("week_end")
    sid = pdf["series_id"].iloc[0]
    res = adf(pdf["value"].to_numpy(dtype=float))
    if res is None:
        return pd.DataFrame([{"series_id": sid, "stat": None, "p_value": None, "lags": None, "nobs": None,
                              "crit_1": None, "crit_5": None, "crit_10": None}])
    stat, pv, lags, nobs, c1, c5, c10 = res
    return pd.DataFrame([{"series_id": sid, "stat": stat, "p_value": pv, "lags": lags, "nobs": nobs,
                          "crit_1": c1, "crit_5": c5, "crit_10": c10}]).astype({"lags": "Int32", "nobs": "Int32"})


def adf_test(series: DataFrame) -> DataFrame:
    """One row per series: ADF statistic, MacKinnon p-value, chosen lags, observations used and
    the 1%, 5% and 10% critical values. Each weekly series is one small grouped task."""
    return series.select("series_id", "week_end", "value").groupBy("series_id").applyInPandas(_adf_group, ADF_SCHEMA)
