"""Seasonal ARIMA ``(p,d,q)(P,D,Q,s)`` fitted by conditional sum of squares, one Spark task row
per series and order.

The model is ``phi(B) Phi(B^s) (1-B)^d (1-B^s)^D y = theta(B) Theta(B^s) e`` with no constant.
Each fit minimises the squared one-step errors by damped Gauss-Newton steps in NumPy, until a
further step can't lower them noticeably; standard errors come from the approximation ``sigma^2 (J'J)^-1``. The order search fits the models of
a task together (``fit_many``) and scores every candidate on the same trailing observations, so their AICs are comparable (across different ``d`` or ``D`` only
as a heuristic). A fit that fails becomes a row with an ``error``.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEASON = 7
CHOSEN_ORDER = (0, 0, 2, 1, 1, 2)
Z975 = NormalDist().inv_cdf(0.975)
# A fit that hasn't converged by then is an error, never a result.
MAX_STEPS = 500
# A fit is finished when its last ten steps took less than this share off the squared errors.
TOLERANCE = 1e-7
# Values of the series that are fitted together, and of those that are evaluated at once, which bounds the memory.
GROUP_VALUES, BLOCK_VALUES = 1 << 20, 1 << 17


def full_grid(max_order: int = 2) -> list[tuple[int, int, int, int, int, int]]:
    """Every ``(p,d,q,P,D,Q)`` with each entry in ``0..max_order``, in search order."""
    return list(itertools.product(range(max_order + 1), repeat=6))


def _lag_poly(coefs: Sequence[float], step: int, sign: float) -> np.ndarray:
    poly = np.zeros(step * len(coefs) + 1)
    poly[0] = 1.0
    for i, c in enumerate(coefs, start=1):
        poly[i * step] = sign * c
    return poly


def difference(y: np.ndarray, d: int, big_d: int, s: int) -> np.ndarray:
    w = np.asarray(y, dtype=float)
    for _ in range(d):
        w = w[1:] - w[:-1]
    for _ in range(big_d):
        w = w[s:] - w[:-s]
    return w


class Order:
    def __init__(self, p, d, q, sp, sd, sq, s=SEASON):
        self.p, self.d, self.q, self.sp, self.sd, self.sq, self.s = p, d, q, sp, sd, sq, s

    @property
    def k(self) -> int:
        return self.p + self.q + self.sp + self.sq

    @property
    def lost(self) -> int:
        """Observations of ``y`` consumed by differencing and the AR lags."""
        return self.d + self.s * self.sd + self.p + self.s * self.sp

    def names(self) -> list[str]:
        return ([f"ar.L{i}" for i in range(1, self.p + 1)] + [f"ma.L{i}" for i in range(1, self.q + 1)]
                + [f"ar.S.L{i * self.s}" for i in range(1, self.sp + 1)]
                + [f"ma.S.L{i * self.s}" for i in range(1, self.sq + 1)])

    def errors(self, w: np.ndarray, theta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One-step errors of the differenced series ``w``, zero before the AR lags fill up, and their derivatives by ``theta``.

        The errors are the AR side divided by the MA polynomial. That division is a convolution with the polynomial's
        inverse series, which all derivatives share."""
        p, q, sp, s = self.p, self.q, self.sp, self.s
        ar, seasonal_ar = _lag_poly(theta[:p], 1, -1.0), _lag_poly(theta[p + q:p + q + sp], s, -1.0)
        ma, seasonal_ma = _lag_poly(theta[p:p + q], 1, 1.0), _lag_poly(theta[p + q + sp:], s, 1.0)
        n, start = len(w), p + s * sp
        inverse = _inverse(ma, 1, n)
        if self.sq:
            inverse = np.convolve(inverse, _inverse(seasonal_ma, s, n))[:n] if q else _inverse(seasonal_ma, s, n)
        divided = (lambda own: np.convolve(own, inverse)[:n]) if q or self.sq else (lambda own: own)

        def lagged(series: np.ndarray, poly: np.ndarray, step: int, count: int) -> list[np.ndarray]:
            """``series`` under ``poly``, 1 to ``count`` times ``step`` later, divided by the MA side and negated; nothing counts
            before ``start``. Each is the one before it, a step later, and what only now comes after ``start``."""
            if not count:
                return []
            own, found = -np.convolve(series, poly)[:n], []
            for lag in range(step, step * count + 1, step):
                part = np.zeros(n)
                part[lag:] = own[:n - lag]
                part[:start] = 0
                if found:
                    part[start + step:] = 0
                    part = divided(part) if part.any() else part
                    part[step:] += found[-1][:n - step]
                else:
                    part = divided(part)
                found.append(part)
            return found

        own = np.convolve(w, np.convolve(ar, seasonal_ar))[:n]
        own[:start] = 0
        e = divided(own)
        slopes = lagged(w, seasonal_ar, 1, p) + lagged(e, seasonal_ma, 1, q) + lagged(w, ar, s, sp) + lagged(e, ma, s, self.sq)
        return e, np.column_stack(slopes) if slopes else np.zeros((n, 0))


def invertible(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """MA coefficients for any numbers ``x``, and their derivatives: those under which errors fade instead of growing.

    Every other MA model has a twin among these with the same autocorrelations. Without the limit, growing errors
    would make the sum of squares small for no reason in the data. Further axes of ``x`` hold further models."""
    share, slope = x / np.sqrt(1 + x * x), (1 + x * x) ** -1.5
    coefs, slopes = x[:0], np.zeros((0, len(x), *x.shape[1:]))
    for k in range(len(x)):  # partial autocorrelations to coefficients, one lag more each time
        by = np.zeros((k + 1, *slopes.shape[1:]))
        by[:k] = slopes + share[k] * slopes[::-1]
        by[:k, k] += slope[k] * coefs[::-1]
        by[k, k] = slope[k]
        coefs, slopes = np.concatenate([coefs + share[k] * coefs[::-1], share[k:k + 1]]), by
    return coefs, slopes


def _inverse(poly: np.ndarray, step: int, n: int) -> np.ndarray:
    """First ``n`` terms of the series ``1 / poly``, whose lags are multiples of ``step``."""
    terms = poly[step::step].tolist()
    values = [1.0]
    if len(terms) in (1, 2):  # the usual orders, without a loop over the terms
        (first, second), last, before = (*terms, 0.0)[:2], 1.0, 0.0
        for _ in range(1, -(-n // step)):
            last, before = -(first * last + second * before), last
            values.append(last)
    else:
        for t in range(1, -(-n // step) if terms else 1):
            values.append(-sum(c * values[t - j] for j, c in enumerate(terms, 1) if t >= j))
    out = np.zeros(n)
    out[:len(values) * step:step] = values
    return out


def fit(y: np.ndarray, order: Order, skip: int | None = None, tolerance: float = TOLERANCE, max_steps: int = MAX_STEPS):
    """Conditional least-squares fit. ``skip``: observations of ``y`` left out of the sum of
    squares (default: those the order itself consumes). Returns a dict or raises."""
    w = difference(y, order.d, order.sd, order.s)
    offset = order.d + order.s * order.sd
    first = (skip if skip is not None else order.lost) - offset
    if first < 0 or len(w) - first < order.k + 2:
        raise ValueError("series too short for this order")
    ma = slice(order.p, order.p + order.q), slice(order.k - order.sq, order.k)

    def at(x: np.ndarray):
        """Coefficients, all errors, their derivatives by the coefficients and by ``x``, and the sum of squares."""
        theta, turn = x.copy(), np.eye(order.k)
        for part in ma:
            theta[part], turn[part, part] = invertible(x[part])
        errors, slopes = order.errors(w, theta)
        return theta, errors, slopes[first:], slopes[first:] @ turn, float(errors[first:] @ errors[first:])

    x, damping, raise_by = np.zeros(order.k), 1e-3, 2.0
    theta, full, jac, by_x, sse = at(x)
    course = [sse]
    for _ in range(max_steps if order.k else 0):
        a, g = by_x.T @ by_x, by_x.T @ full[first:]
        scale = np.diag(a) + 1e-12
        step = np.linalg.solve(a + np.diag(damping * scale), -g)
        tried = at(x + step)
        if tried[-1] < sse:
            gain = (sse - tried[-1]) / float(step @ (damping * scale * step - g))
            damping, raise_by = max(damping * max(1 / 3, 1 - (2 * gain - 1) ** 3), 1e-12), 2.0
            x, (theta, full, jac, by_x, sse) = x + step, tried
            course.append(sse)
        else:
            damping, raise_by = damping * raise_by, raise_by * 2
        if damping > 1e12 or len(course) > 10 and course[-11] - sse < tolerance * sse:
            break
    else:
        if order.k:
            raise ValueError(f"not converged after {max_steps} steps")
    e = full[first:]
    n = len(e)
    sigma2 = sse / n
    if not np.isfinite(sse) or sigma2 <= 0:
        raise ValueError("no finite, positive residual variance")
    llf = -n / 2 * (math.log(2 * math.pi * sigma2) + 1)
    aic = -2 * llf + 2 * (order.k + 1)
    se = np.sqrt(np.clip(np.diag(sigma2 * np.linalg.pinv(jac.T @ jac)), 0, None)) if order.k else np.zeros(0)
    return {"theta": theta, "se": se, "sigma2": sigma2, "aic": aic, "nobs": n,
            "resid": full, "offset": offset, "start": offset + first}


def _divide(series: np.ndarray, coefs: np.ndarray, step: int) -> None:
    """Divide ``series`` (weeks first, models last), in place, by each model's ``1 + coefs[0] B^step + ...``."""
    for t in range(step, len(series) if len(coefs) else 0, step):
        now = series[t:t + step]
        for lag, c in enumerate(coefs[:t // step], 1):
            now -= c * series[t - lag * step:t - lag * step + len(now)]


def _under(series: np.ndarray, coefs: np.ndarray, step: int) -> np.ndarray:
    """``series`` times each model's ``1 - coefs[0] B^step - ...``."""
    out = series.copy()
    for lag, c in enumerate(coefs, 1):
        out[lag * step:] -= c * series[:-lag * step]
    return out


def _products(w: np.ndarray, start: np.ndarray, first: np.ndarray, x: np.ndarray, sizes: np.ndarray, s: int) -> np.ndarray:
    """For each of many models, the products of its errors and their derivatives by ``x`` with each other, summed over the scored
    weeks: row and column 0 belong to the errors, so the first entry is the sum of squares.

    ``w`` has a column per model that ends with the series' last week. Errors count from week ``start``, scores from ``first``. ``x`` has
    a row per model and ``sizes`` its numbers of AR, seasonal AR, MA and seasonal MA terms; each kind has a quarter of the places in ``x``."""
    most, room = sizes.max(axis=0), x.shape[1] // 4
    ar, seasonal_ar, ma_x, seasonal_ma_x = (x.T[i * room:i * room + m] for i, m in enumerate(most))
    (ma, by_ma), (seasonal_ma, by_seasonal_ma) = invertible(ma_x), invertible(seasonal_ma_x)
    ends = 1 + np.cumsum(most)
    found = np.zeros((len(w), ends[-1], len(x)))  # the errors, then their derivatives by the coefficients, negated

    def put_later(series: np.ndarray, kind: int, step: int) -> None:
        for i in range(most[kind]):
            found[(i + 1) * step:, ends[kind] - most[kind] + i] = series[:-(i + 1) * step]

    by_ar = _under(w, seasonal_ar, s)
    found[:, 0] = _under(by_ar, ar, 1)
    put_later(by_ar, 0, 1)
    if most[1]:
        put_later(_under(w, ar, 1), 1, s)
    found[:start.max(), :ends[1]] *= (np.arange(start.max())[:, None] >= start)[:, None]
    _divide(found[:, :ends[1]], seasonal_ma, s)
    _divide(found[:, :ends[1]], ma, 1)
    for kind, coefs, step in ((2, ma, 1), (3, seasonal_ma, s)):
        if most[kind]:
            divided = found[:, 0].copy()
            _divide(divided, coefs, step)
            put_later(divided, kind, step)
    found[:first.max()] *= (np.arange(first.max())[:, None] >= first)[:, None]
    rows = np.ascontiguousarray(found[first.min():].transpose(2, 1, 0))

    turn = np.zeros((len(x), ends[-1], x.shape[1] + 1))  # from the coefficients to the places of x
    turn[:, 0, 0] = 1
    for kind, by in enumerate((np.eye(most[0])[..., None], np.eye(most[1])[..., None], by_ma, by_seasonal_ma)):
        used = np.arange(most[kind]) < sizes[:, kind, None]
        turn[:, ends[kind] - most[kind]:ends[kind], 1 + kind * room:1 + kind * room + most[kind]] = -by.transpose(2, 0, 1) * used[:, None]
    return turn.transpose(0, 2, 1) @ (rows @ rows.transpose(0, 2, 1)) @ turn


def _steps(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Solutions of many systems of equations; not a number where one has none."""
    try:
        return np.linalg.solve(a, b[..., None])[..., 0]
    except np.linalg.LinAlgError:
        return np.concatenate([_steps(a[i:i + 1], b[i:i + 1]) for i in range(len(a))]) if len(a) > 1 else np.full_like(b, np.nan)


def fit_many(series: Sequence[np.ndarray], orders: Sequence[Order], skip: int) -> list[tuple[float, int] | str]:
    """``fit`` of every order to the series at the same place, as ``(aic, nobs)`` or the reason why there is none.

    All fits take their steps together, so NumPy works on many models at once instead of on one short series."""
    found: list[tuple[float, int] | str] = ["ValueError: series too short for this order"] * len(series)
    long_enough = [i for i, (y, o) in enumerate(zip(series, orders))
                   if skip >= o.d + o.s * o.sd and len(y) - skip >= o.k + 2]
    # Alike ones beside each other: little is filled up to the longest series or the largest order of a group.
    kind = lambda i: (orders[i].s, len(series[i]).bit_length())
    for (s, _), alike in itertools.groupby(sorted(long_enough, key=kind), kind):
        alike = sorted(alike, key=lambda i: (orders[i].q, orders[i].sq, orders[i].p, orders[i].sp))
        group = max(1, GROUP_VALUES // max(len(series[i]) for i in alike))
        for some in (alike[at:at + group] for at in range(0, len(alike), group)):
            for i, result in zip(some, _fit_group([series[i] for i in some], [orders[i] for i in some], skip, s)):
                found[i] = result
    return found


def _fit_group(series: list[np.ndarray], orders: list[Order], skip: int, s: int) -> Iterator[tuple[float, int] | str]:
    length = max(map(len, series))
    w = np.zeros((length, len(series)))
    for i, (y, o) in enumerate(zip(series, orders)):
        part = difference(y, o.d, o.sd, s)
        w[length - len(part):, i] = part
    before = length - np.array([len(y) for y in series])
    start, first = before + [o.lost for o in orders], before + skip
    sizes = np.array([(o.p, o.sp, o.q, o.sq) for o in orders])
    terms = sizes.sum(axis=1)
    x = np.zeros((len(series), 4 * max(1, sizes.max())))
    block = max(1, BLOCK_VALUES // length)

    def at(some: np.ndarray, x: np.ndarray) -> np.ndarray:
        parts = [slice(i, i + block) for i in range(0, len(some), block)]
        return np.concatenate([_products(w[:, some[p]], start[some[p]], first[some[p]], x[p], sizes[some[p]], s) for p in parts])

    with np.errstate(all="ignore"):
        products = at(np.arange(len(series)), x)
        damping, raise_by = np.full(len(series), 1e-3), np.full(len(series), 2.0)
        course = np.full((len(series), 11), np.nan)  # the last sums of squares
        course[:, -1] = products[:, 0, 0]
        left = np.flatnonzero(terms)
        for _ in range(MAX_STEPS):
            if not len(left):
                break
            a, g, sse = products[left, 1:, 1:], products[left, 1:, 0], products[left, 0, 0]
            damped = damping[left, None] * (np.diagonal(a, axis1=1, axis2=2) + 1e-12)
            step = _steps(a + damped[:, :, None] * np.eye(x.shape[1]), -g)
            tried = at(left, x[left] + step)
            better = tried[:, 0, 0] < sse
            gain = (sse - tried[:, 0, 0]) / (step * (damped * step - g)).sum(axis=1)
            good, bad = left[better], left[~better]
            damping[good] = np.maximum(damping[good] * np.maximum(1 / 3, 1 - (2 * gain[better] - 1) ** 3), 1e-12)
            raise_by[good] = 2.0
            x[good] += step[better]
            products[good] = tried[better]
            course[good] = np.column_stack([course[good, 1:], tried[better, 0, 0]])
            damping[bad] *= raise_by[bad]
            raise_by[bad] *= 2
            sse = course[left, -1]
            left = left[~((damping[left] > 1e12) | (course[left, 0] - sse < TOLERANCE * sse))]
    unfinished = set(left.tolist())
    for i, sse in enumerate(course[:, -1].tolist()):
        n = len(series[i]) - skip
        if i in unfinished:
            yield f"ValueError: not converged after {MAX_STEPS} steps"
        elif not math.isfinite(sse) or sse <= 0:
            yield "ValueError: no finite, positive residual variance"
        else:
            yield n * (math.log(2 * math.pi * sse / n) + 1) + 2 * (int(terms[i]) + 1), n


SEARCH_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("grid_pos", T.IntegerType()),
    T.StructField("order", T.StringType()),
    T.StructField("p", T.IntegerType()), T.StructField("d", T.IntegerType()), T.StructField("q", T.IntegerType()),
    T.StructField("sp", T.IntegerType()), T.StructField("sd", T.IntegerType()), T.StructField("sq", T.IntegerType()),
    T.StructField("s", T.IntegerType()),
    T.StructField("aic", T.DoubleType()),
    T.StructField("nobs", T.IntegerType()),
    T.StructField("error", T.StringType()),
])


def order_label(p, d, q, sp, sd, sq, s=SEASON) -> str:
    return f"({p},{d},{q})({sp},{sd},{sq},{s})"


def _search_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        terms = ["p", "d", "q", "sp", "sd", "sq", "s"]
        orders = [Order(*o) for o in pdf[terms].itertuples(index=False)]
        fits = fit_many([np.asarray(v, dtype=float) for v in pdf["values"]], orders, int(pdf["skip"].iloc[0])) if len(pdf) else []
        failed = [isinstance(f, str) for f in fits]
        yield pdf[["series_id", "grid_pos", *terms]].assign(
            order=[order_label(*o) for o in pdf[terms].itertuples(index=False)],
            aic=[None if bad else f[0] for f, bad in zip(fits, failed)],
            nobs=pd.array([None if bad else f[1] for f, bad in zip(fits, failed)], dtype="Int32"),
            error=[f if bad else None for f, bad in zip(fits, failed)],
        )[SEARCH_SCHEMA.names]


def series_arrays(series: DataFrame) -> DataFrame:
    """One row per series with its values in week order (a weekly series is small)."""
    return series.groupBy("series_id").agg(
        F.sort_array(F.collect_list(F.struct("week_end", "value"))).alias("pts")
    ).select("series_id", F.col("pts.value").alias("values"), F.col("pts.week_end").alias("weeks"))


def order_search(series: DataFrame, grid: Sequence[tuple[int, ...]] | None = None, s: int = SEASON) -> DataFrame:
    """Fit every order of ``grid`` (default: all 729 with entries 0..2) to every series:
    ``(series_id, grid_pos, order, p, d, q, sp, sd, sq, s, aic, nobs, error)``.

    Series x order pairs are rows spread over tasks by an explicit repartition, so the many
    small, slow fits run in parallel; all orders of a series are scored on the same trailing
    observations."""
    spark = series.sparkSession
    grid = list(grid) if grid is not None else full_grid()
    skip = max(d + s * sd + p + s * sp for p, d, q, sp, sd, sq in grid)
    orders = spark.createDataFrame(
        [(i, *o, s) for i, o in enumerate(grid)], "grid_pos int, p int, d int, q int, sp int, sd int, sq int, s int"
    )
    pairs = series_arrays(series).crossJoin(F.broadcast(orders)).withColumn("skip", F.lit(skip))
    n_tasks = max(1, spark.sparkContext.defaultParallelism * 4)
    pairs = pairs.repartition(n_tasks, "series_id", "grid_pos")
    return pairs.mapInPandas(_search_rows, SEARCH_SCHEMA)


def best_order(search: DataFrame) -> DataFrame:
    """Per series, the successful fit with the lowest AIC, the first in grid order on ties."""
    ok = search.where(F.col("error").isNull() & F.col("aic").isNotNull() & ~F.isnan("aic"))
    best = ok.groupBy("series_id").agg(F.min_by(F.struct(*[c for c in search.columns if c != "series_id"]),
                                               F.struct("aic", "grid_pos")).alias("b"))
    return best.select("series_id", "b.*").drop("error")


COEF_SCHEMA = ("series_id string, term string, coef double, std_err double, z double, p_value double, "
               "ci_low double, ci_high double")
PRED_SCHEMA = "series_id string, week_end date, pred double, real double, error double"


def _fit_one(pdf: pd.DataFrame, order: tuple[int, ...], s: int):
    pdf = pdf.sort_values("week_end")
    y = pdf["value"].to_numpy(dtype=float)
    return pdf, y, fit(y, Order(*order, s=s))


def coefficients(series: DataFrame, order: tuple[int, ...] = CHOSEN_ORDER, s: int = SEASON) -> DataFrame:
    """Per series, the chosen order's terms: coefficient, standard error, z, two-sided normal
    p-value and 95% interval; ``sigma2`` is the residual variance."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        sid = pdf["series_id"].iloc[0]
        try:
            _, _, res = _fit_one(pdf, order, s)
        except Exception as exc:  # the series stays visible, with the reason in place of a term
            return pd.DataFrame([{"series_id": sid, "term": f"error: {exc}", **dict.fromkeys(
                ["coef", "std_err", "z", "p_value", "ci_low", "ci_high"], float("nan"))}])
        rows = []
        nd = NormalDist()
        for name, c, se in zip(Order(*order, s=s).names(), res["theta"], res["se"]):
            z = c / se if se and se > 0 else float("nan")
            p = 2 * (1 - nd.cdf(abs(z))) if z == z else float("nan")
            rows.append((sid, name, float(c), float(se), z, p, c - Z975 * se, c + Z975 * se))
        rows.append((sid, "sigma2", float(res["sigma2"]), None, None, None, None, None))
        return pd.DataFrame(rows, columns=["series_id", "term", "coef", "std_err", "z", "p_value", "ci_low", "ci_high"])

    return series.select("series_id", "week_end", "value").groupBy("series_id").applyInPandas(run, COEF_SCHEMA)


def insample_predictions(series: DataFrame, order: tuple[int, ...] = CHOSEN_ORDER, s: int = SEASON) -> DataFrame:
    """One-step in-sample predictions of every series, ``pred = real - error`` wherever the
    conditional errors are defined (the fit uses the whole series). A series that can't be fitted keeps all its weeks, with
    null predictions."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        sid = pdf["series_id"].iloc[0]
        try:
            pdf, y, res = _fit_one(pdf, order, s)
        except Exception:
            return pd.DataFrame({"series_id": sid, "week_end": pdf["week_end"], "pred": None, "real": pdf["value"], "error": None})
        resid = res["resid"]
        off, start = res["offset"], res["start"]
        idx = np.arange(start, len(y))
        err = resid[idx - off]
        return pd.DataFrame({"series_id": sid, "week_end": pdf["week_end"].to_numpy()[idx],
                             "pred": y[idx] - err, "real": y[idx], "error": err})

    return series.select("series_id", "week_end", "value").groupBy("series_id").applyInPandas(run, PRED_SCHEMA)
