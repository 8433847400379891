"""Correlations, partial autocorrelation, smoother and trend fit against brute-force NumPy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from kairos.operators.correlation import acf_pacf, lagged_products
from kairos.operators.forecast import actual_and_forecast, trend_fit, trend_predict
from kairos.operators.index import future_frame
from kairos.operators.smooth import smooth_trend

D = dt.date


def series(spark, values, key="a", start=D(2024, 1, 1), step=1):
    rows = [(key, start + dt.timedelta(days=step * i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, d date, x double")


def np_ccf(x, y, max_lag):
    x, y = np.asarray(x, float) - np.mean(x), np.asarray(y, float) - np.mean(y)
    den = np.sqrt((x * x).sum() * (y * y).sum())
    return [float((x[k:] * y[: len(y) - k]).sum() / den) for k in range(min(max_lag, len(x) - 1) + 1)]


def np_pacf(r):
    out, phi = [1.0], []
    for k in range(1, len(r)):
        num = r[k] - sum(phi[j] * r[k - 1 - j] for j in range(k - 1))
        den = 1 - sum(phi[j] * r[j + 1] for j in range(k - 1))
        p = num / den
        phi = [phi[j] - p * phi[k - 2 - j] for j in range(k - 1)] + [p]
        out.append(p)
    return out


def test_acf_pacf_small(spark):
    got = acf_pacf(series(spark, [1, 2, 3, 4, 5]), "x", "d", ["k"]).orderBy("lag").collect()
    assert [round(r.acf, 6) for r in got] == [1.0, 0.4, -0.1, -0.4, -0.4]
    assert round(got[2].pacf, 6) == -0.309524 and got[0].pacf == 1.0
    assert got[0].band == pytest.approx(2 / np.sqrt(5))


def test_acf_pacf_random_series_match_numpy(spark):
    rng = np.random.default_rng(7)
    a, b = rng.normal(size=150).cumsum(), rng.normal(size=40)
    df = series(spark, a, "a").unionByName(series(spark, b, "b"))
    got = acf_pacf(df, "x", "d", ["k"], max_lag=20).collect()
    for key, values in (("a", a), ("b", b)):
        rows = sorted((r for r in got if r.k == key), key=lambda r: r.lag)
        want = np_ccf(values, values, 20)
        assert np.allclose([r.acf for r in rows], want, atol=1e-9)
        assert np.allclose([r.pacf for r in rows], np_pacf(want), atol=1e-7)


def test_ccf_lag_direction_and_constant(spark):
    rows = [("a", D(2024, 1, 1) + dt.timedelta(days=i), float(t), float(p)) for i, (t, p) in enumerate(zip([0, 0, 1, 0, 0], [0, 1, 0, 0, 0]))]
    df = spark.createDataFrame(rows, "k string, d date, target double, pred double")
    got = lagged_products(df, "target", ["pred"], "d", ["k"], max_lag=2).orderBy("lag").collect()
    assert [round(r.ccf_pred, 2) for r in got] == [-0.25, 0.95, -0.35]
    const = lagged_products(series(spark, [3, 3, 3]), "x", ["x"], "d", ["k"])
    assert all(r.ccf_x is None for r in const.collect())


def np_loess(t, y, span=91):
    n, q = len(y), min(span, len(y))
    out = []
    for i in range(n):
        start = min(max(i - (q - 1) // 2, 0), n - q)
        idx = np.arange(start, start + q)
        d = t[idx] - t[i]
        h = np.abs(d).max()
        if h == 0:
            out.append(y[i])
            continue
        w = (1 - np.abs(d / h) ** 3) ** 3
        if (w > 0).sum() < 3:
            out.append(y[i])
            continue
        X = np.vstack([np.ones_like(d), d, d * d]).T
        beta = np.linalg.lstsq(X * np.sqrt(w)[:, None], y[idx] * np.sqrt(w), rcond=None)[0]
        out.append(beta[0])
    return out


def test_smoother_matches_numpy_and_keeps_quadratics(spark):
    rng = np.random.default_rng(3)
    y = rng.normal(size=200).cumsum()
    gaps = rng.integers(1, 3, size=200).cumsum()
    rows = [("a", D(2020, 1, 1) + dt.timedelta(days=int(g)), float(v)) for g, v in zip(gaps, y)]
    df = spark.createDataFrame(rows, "k string, d date, x double")
    got = sorted(smooth_trend(df, "x", "d", ["k"], span=31).collect(), key=lambda r: r.d)
    t = np.array([(r.d - D(2020, 1, 1)).days for r in got], float)
    assert np.allclose([r.smoothed for r in got], np_loess(t, np.array([r.x for r in got]), 31), atol=1e-8)
    quad = [3 + 0.5 * i - 0.02 * i * i for i in range(120)]
    q = smooth_trend(series(spark, quad), "x", "d", ["k"]).collect()
    assert all(abs(r.smoothed - r.x) < 1e-6 for r in q)
    short = smooth_trend(series(spark, [1, 5]), "x", "d", ["k"]).collect()
    assert sorted(r.smoothed for r in short) == [1.0, 5.0]


def test_trend_fit_is_exact_on_trend_plus_weekday(spark):
    start = D(2019, 5, 8)
    rows = [("a", start + dt.timedelta(days=k), float(24 * k + (start + dt.timedelta(days=k)).isoweekday() % 7)) for k in range(120)]
    df = spark.createDataFrame(rows, "k string, d date, y double")
    model = trend_fit(df, "y", "d", ["k"])
    slopes = {r.slope for r in model.collect()}
    assert len(slopes) == 1 and abs(slopes.pop() * 86400 - 24) < 1e-9
    future = future_frame(df, "d", ["k"], "2 months", by="day")
    scored = trend_predict(future, model, "d", ["k"]).collect()
    assert len(scored) == 61
    for r in scored:
        k = (r.d - start).days
        assert r.prediction == pytest.approx(24 * k + r.d.isoweekday() % 7, abs=1e-6)
    both = actual_and_forecast(df, "y", trend_predict(future, model, "d", ["k"]), "prediction", "d", ["k"])
    assert both.count() == 181 and set(both.columns) == {"k", "d", "y", "type"}


def test_unseen_weekday_predicts_null(spark):
    rows = [("a", D(2024, 1, 7) + dt.timedelta(days=7 * i), float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, d date, y double")
    scored = trend_predict(future_frame(df, "d", ["k"], 3, by="day"), trend_fit(df, "y", "d", ["k"]), "d", ["k"]).collect()
    assert all(r.prediction is None for r in scored)


def test_forecast_reproduces_an_exact_trend_plus_weekday(spark):
    from kairos.operators.forecast import forecast

    start = D(2019, 5, 8)
    rows = [("a", start + dt.timedelta(days=k), float(24 * k + 5 * ((start + dt.timedelta(days=k)).isoweekday() % 7))) for k in range(120)]
    rows.append(("a", start + dt.timedelta(days=120), None))
    df = spark.createDataFrame(rows, "k string, d date, y double")
    out = forecast(df, "y", "d", ["k"], "2 months").collect()
    actual = [r for r in out if r.type == "actual"]
    pred = sorted((r for r in out if r.type == "prediction"), key=lambda r: r.d)
    assert len(actual) == 121 and pred[0].d == start + dt.timedelta(days=121) and pred[-1].d == D(2019, 11, 5)
    for r in pred:
        k = (r.d - start).days
        assert r.y == pytest.approx(24 * k + 5 * (r.d.isoweekday() % 7), abs=1e-6)
