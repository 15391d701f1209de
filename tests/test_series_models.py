"""Weekly series, decomposition, ADF, seasonal ARIMA and k-means on rows built by the tests."""

import datetime as dt
import math

import numpy as np
import pytest

from marketmood.operators import adf, diagnostics, kmeans, sarima, timeseries
from marketmood.plans import series


def weekly_rows(values, sid="s", start=dt.date(2015, 1, 4)):
    return [(sid, start + dt.timedelta(days=7 * i), float(v)) for i, v in enumerate(values)]


SERIES = "series_id string, week_end date, value double"


def test_decomposition_recovers_line_and_season(spark):
    season = [1.0, -1.0, 2.0, -2.0]
    values = [0.5 * i + season[i % 4] for i in range(24)]
    df = spark.createDataFrame(weekly_rows(values), SERIES)
    rows = timeseries.seasonal_decompose(df, period=4).orderBy("week_end").collect()
    assert [r.trend is None for r in rows[:2]] == [True, True]
    assert [r.trend is None for r in rows[-2:]] == [True, True]
    for i, r in enumerate(rows):
        assert r.seasonal == pytest.approx(season[i % 4], abs=1e-9)
        if r.trend is not None:
            assert r.trend == pytest.approx(0.5 * i, abs=1e-9)
            assert r.trend + r.seasonal + r.residual == pytest.approx(r.value, abs=1e-9)


def test_decomposition_needs_two_periods(spark):
    df = spark.createDataFrame(weekly_rows(range(7)), SERIES)
    assert timeseries.seasonal_decompose(df, period=4).count() == 0


def test_resample_weeks_end_on_sunday(spark):
    df = spark.createDataFrame(
        [("a", dt.date(2019, 3, 31), 1.0), ("a", dt.date(2019, 4, 1), 3.0), ("a", dt.date(2019, 4, 16), None)],
        "origin string, date date, change double",
    )
    rows = timeseries.resample_weekly(df).orderBy("week_end").collect()
    assert [(r.week_end, r.value) for r in rows] == [
        (dt.date(2019, 3, 31), 1.0), (dt.date(2019, 4, 7), 3.0), (dt.date(2019, 4, 14), None), (dt.date(2019, 4, 21), None)
    ]
    imputed = timeseries.impute_mean(timeseries.resample_weekly(df)).orderBy("week_end").collect()
    assert [r.value for r in imputed] == [1.0, 3.0, 2.0, 2.0]


def test_adf_separates_noise_from_random_walk(spark):
    rng = np.random.default_rng(7)
    noise = rng.normal(size=200)
    walk = np.cumsum(rng.normal(size=200))
    rows = weekly_rows(noise, "noise") + weekly_rows(walk, "walk")
    out = {r.series_id: r for r in adf.adf_test(spark.createDataFrame(rows, SERIES)).collect()}
    assert out["noise"].p_value < 0.01
    assert out["walk"].p_value > 0.05
    assert out["noise"].crit_1 < out["noise"].crit_5 < out["noise"].crit_10


def test_adf_without_lags_matches_closed_form():
    rng = np.random.default_rng(3)
    y = rng.normal(size=60)
    stat, p, lags, nobs, *_ = adf.adf(y)
    dy = np.diff(y)
    yl = y[:-1]
    if lags == 0:
        x = np.column_stack([np.ones_like(yl), yl])
        beta, *_ = np.linalg.lstsq(x, dy, rcond=None)
        resid = dy - x @ beta
        s2 = resid @ resid / (len(dy) - 2)
        se = math.sqrt(s2 * np.linalg.inv(x.T @ x)[1, 1])
        assert stat == pytest.approx(beta[1] / se)
        assert nobs == len(dy)


def test_mackinnon_bounds():
    assert adf.mackinnon_p(3.0) == 1.0
    assert adf.mackinnon_p(-30.0) == 0.0
    assert 0.0 < adf.mackinnon_p(-2.86) < 0.1


def test_sarima_recovers_planted_ar1():
    rng = np.random.default_rng(11)
    e = rng.normal(size=400)
    y = np.zeros(400)
    for t in range(1, 400):
        y[t] = 0.6 * y[t - 1] + e[t]
    res = sarima.fit(y, sarima.Order(1, 0, 0, 0, 0, 0))
    assert res["theta"][0] == pytest.approx(0.6, abs=0.08)
    # Closed form: least squares of y(t) on y(t-1) without constant.
    ols = float(y[1:] @ y[:-1] / (y[:-1] @ y[:-1]))
    assert res["theta"][0] == pytest.approx(ols, abs=1e-5)


def test_sarima_recovers_planted_ma1():
    rng = np.random.default_rng(5)
    e = rng.normal(size=600)
    y = e.copy()
    y[1:] += 0.5 * e[:-1]
    res = sarima.fit(y, sarima.Order(0, 0, 1, 0, 0, 0))
    assert res["theta"][0] == pytest.approx(0.5, abs=0.1)


def seasonal_series(n=300, seed=7):
    """Noise through the chosen order's MA side, summed up over its season of seven weeks."""
    e = np.random.default_rng(seed).normal(size=n)
    y = np.zeros(n)
    for t in range(n):
        past = lambda lag: e[t - lag] if t >= lag else 0.0
        y[t] = (y[t - 7] if t >= 7 else 0) + e[t] + 0.4 * past(1) - 0.2 * past(2) - 0.5 * past(7) - 0.2 * past(8) + 0.1 * past(9)
    return y


def test_errors_and_slopes_follow_the_recursion():
    """Against the model written out week by week, and differences of it."""
    w, order, theta = seasonal_series(60), sarima.Order(1, 0, 2, 1, 0, 1), np.array([0.5, 0.4, -0.2, 0.3, -0.6])

    def errors(th):
        ar = {1: th[0], 7: th[3], 8: -th[0] * th[3]}
        ma = {1: th[1], 2: th[2], 7: th[4], 8: th[1] * th[4], 9: th[2] * th[4]}
        e = np.zeros(60)
        for t in range(8, 60):
            e[t] = w[t] - sum(c * w[t - j] for j, c in ar.items()) - sum(c * e[t - j] for j, c in ma.items() if t >= j)
        return e

    got, slopes = order.errors(w, theta)
    assert got == pytest.approx(errors(theta))
    for i in range(5):
        h = np.eye(5)[i] * 1e-6
        assert slopes[:, i] == pytest.approx((errors(theta + h) - errors(theta - h)) / 2e-6, abs=1e-5)


def test_a_longer_search_changes_no_aic():
    rng = np.random.default_rng(2)
    for y in (rng.normal(size=210), np.cumsum(rng.normal(size=210)), seasonal_series(210)):
        for order in sarima.full_grid()[::41]:
            short, long = (sarima.fit(y, sarima.Order(*order), 32, **more)["aic"] for more in ({}, {"tolerance": 1e-11, "max_steps": 5000}))
            assert short == pytest.approx(long, abs=0.01), order


def test_models_fitted_together_equal_single_fits(monkeypatch):
    """Whatever the lengths and orders of the others are, and in far fewer evaluations than there are models."""
    rng = np.random.default_rng(4)
    series = [rng.normal(size=210), np.cumsum(rng.normal(size=150)), seasonal_series(212), np.zeros(60), np.full(90, np.nan), rng.normal(size=36)]
    pairs = [(y, sarima.Order(*order)) for y in series for order in [*sarima.full_grid()[::37], (3, 0, 0, 0, 0, 1)]]
    calls, products = [], sarima._products
    monkeypatch.setattr(sarima, "_products", lambda *a: calls.append(1) or products(*a))
    together = sarima.fit_many(*zip(*pairs), 32)
    assert len(calls) < 2 * sarima.MAX_STEPS
    for (y, order), got in zip(pairs, together, strict=True):
        try:
            alone = sarima.fit(y, order, 32)
        except ValueError as reason:
            assert got == f"ValueError: {reason}"
        else:
            assert got == (pytest.approx(alone["aic"], abs=1e-3), alone["nobs"]), vars(order)


def test_chosen_order_on_a_planted_series(spark):
    rows = weekly_rows(seasonal_series(), "planted") + weekly_rows([1.0] * 60, "flat") + weekly_rows([1.0, 2.0], "short")
    df = spark.createDataFrame([(s, d, float(v)) for s, d, v in rows], SERIES)
    terms = {(r.series_id, r.term): r for r in sarima.coefficients(df).collect()}
    for term, want in (("ma.L1", 0.4), ("ma.L2", -0.2), ("sigma2", 1.0)):
        r = terms["planted", term]
        assert r.coef == pytest.approx(want, abs=0.2)
        if term != "sigma2":
            assert (r.ci_low + r.ci_high) / 2 == pytest.approx(r.coef) and r.z == pytest.approx(r.coef / r.std_err)
            assert r.p_value == pytest.approx(math.erfc(abs(r.z) / math.sqrt(2)))
    assert {s for s, t in terms if t.startswith("error")} == {"flat", "short"}
    predicted = sarima.insample_predictions(df)
    by_series = {s: [r for r in predicted.orderBy("week_end").collect() if r.series_id == s] for s in ("planted", "flat", "short")}
    assert len(by_series["flat"]) == 60 and len(by_series["short"]) == 2 and all(r.pred is None for r in by_series["flat"] + by_series["short"])
    errors = np.array([r.error for r in by_series["planted"]])
    assert all(r.pred + r.error == pytest.approx(r.real) for r in by_series["planted"]) and errors.std() == pytest.approx(1, abs=0.15)
    summary = {r.series_id: (r.mse, r.rmse) for r in series.prediction_error(predicted).collect()}
    assert summary == {"planted": (round((errors**2).mean(), 2), round(math.sqrt((errors**2).mean()), 2)), "flat": (None, None), "short": (None, None)}

    shown = diagnostics.residual_diagnostics(predicted.select("series_id", "week_end", "error")).orderBy("x").collect()
    kind = lambda k: np.array([(r.x, r.y) for r in shown if r.kind == k])
    z = (errors - errors.mean()) / errors.std(ddof=1)
    assert {r.series_id for r in shown} == {"planted"} and kind("standardized")[:, 1] == pytest.approx(z)
    bins, density, qq, acf = (kind(k) for k in ("histogram", "density", "normal_qq", "acf"))
    assert (bins[:, 1] * np.diff(bins[:, 0]).min()).sum() == pytest.approx(1)
    assert np.trapezoid(density[:, 1], density[:, 0]) == pytest.approx(1, abs=0.05)
    assert qq[:, 1] == pytest.approx(np.sort(z)) and qq[:, 0] == pytest.approx(-qq[::-1, 0])
    assert acf[:, 1] == pytest.approx([(z[k:] * z[:-k]).sum() / (z * z).sum() for k in range(1, 11)])


def test_order_search_records_failures_and_picks_first_best(spark):
    rng = np.random.default_rng(1)
    df = spark.createDataFrame(weekly_rows(rng.normal(size=40)), SERIES)
    grid = [(0, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 0), (2, 2, 2, 2, 2, 2)]
    search = sarima.order_search(df, grid).collect()
    assert len(search) == 3
    assert any(r.error for r in search)
    best = sarima.best_order(sarima.order_search(df, grid)).collect()
    ok = [r for r in search if r.error is None]
    want = min(ok, key=lambda r: (r.aic, r.grid_pos))
    assert best[0].grid_pos == want.grid_pos


def test_kmeans_elbow_and_centres_on_planted_points(spark):
    pts = spark.createDataFrame(
        [(dt.date(2020, 1, i + 1), "o", w, c) for i, (w, c) in enumerate([(0.0, 0.0), (0.0, 2.0), (10.0, 0.0), (10.0, 2.0)])],
        "date date, origin string, weight double, change double",
    )
    elbow = {r.k: r.inertia for r in kmeans.elbow(pts, [1, 2]).collect()}
    assert elbow[1] == pytest.approx(104.0)
    assert elbow[2] == pytest.approx(4.0)
    cs = kmeans.centres(pts, [2]).orderBy("cluster").collect()
    assert [(r.weight, r.change, r.size) for r in cs] == [(0.0, 1.0, 2), (10.0, 1.0, 2)]


def test_kmeans_seeds_come_from_all_distinct_points(spark):
    rare = [(float(i), float(i * i)) for i in range(1, 12)]
    pts = spark.createDataFrame([(0.0, 0.0)] * 30_000 + rare, "weight double, change double")
    seeds = kmeans.plus_plus(pts, 20)
    assert sorted(seeds) == [(0.0, 0.0), *rare]
    assert kmeans.plus_plus(pts.repartition(7).orderBy("change"), 5) == seeds[:5]
    assert [(r.weight, r.change, r.size) for r in kmeans.centres(pts, [12]).orderBy("cluster").collect()] == [(0.0, 0.0, 30_000), *[(w, c, 1) for w, c in rare]]
    assert kmeans.centres(pts.limit(0), [2]).count() == 0


def test_kmeans_assign_ties_go_to_lower_cluster(spark):
    pts = spark.createDataFrame([(dt.date(2020, 1, 1), "o", 0.5, 0.0)], "date date, origin string, weight double, change double")
    got = kmeans.assign(pts, [(1, 1.0, 0.0), (0, 0.0, 0.0)]).first().cluster
    assert got == 0


def test_kmeans_passes_return_sums_of_tasks(spark):
    """However many points and clusters there are, a pass gives on a row per task and cluster."""
    pts = spark.range(0, 4000, 1, 4).selectExpr("double(id % 10) AS weight", "double(id % 7) AS change")
    found = kmeans._pass(pts, {2: [(0, 2.0, 3.0), (1, 7.0, 3.0)], 1: [(0, 0.0, 0.0)]})
    assert found[1][0] == (pytest.approx(4.5), pytest.approx(sum(i % 7 for i in range(4000)) / 4000), 4000)
    assert [found[2][i][0] for i in (0, 1)] == [pytest.approx(2.0), pytest.approx(7.0)]


def test_an_evaluation_divides_each_group_of_lags_once(monkeypatch):
    """Only the errors and the first lag of each of the four groups need a full division by the MA side."""
    full, convolve = [], np.convolve
    monkeypatch.setattr(np, "convolve", lambda a, b: full.append(min(np.count_nonzero(a), np.count_nonzero(b)) > 50) or convolve(a, b))
    sarima.Order(2, 0, 2, 2, 0, 2).errors(np.random.default_rng(3).normal(size=400), np.full(8, 0.1))
    assert sum(full) <= 6
