import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.functions import trend_model as tm
from tillcast.operators import forecast as fc

EPOCH = dt.date(1970, 1, 1)


def planted(n=1095, seed=0, start=dt.date(2021, 1, 4)):
    """A made-up daily series: trend with a slope change, weekend lift, yearly wave, noise."""
    rng = np.random.default_rng(seed)
    days = np.array([(start - EPOCH).days + i for i in range(n)])
    i = np.arange(n)
    weekend = ((days + 3) % 7 >= 5).astype(float)
    y = (1000 + 0.5 * i + 0.8 * np.maximum(i - 500, 0) + 600 * weekend
         + 200 * np.sin(2 * np.pi * i / 365.25) + rng.normal(0, 30, n))
    return [start + dt.timedelta(days=int(k)) for k in i], y, weekend


def frame(spark, rows, schema="sid string, ds date, y double"):
    return spark.createDataFrame(rows, schema)


def test_planted_series_is_recovered(spark):
    dates, y, weekend = planted()
    s = frame(spark, [("a", d, float(v)) for d, v in zip(dates, y)])
    scored = fc.backtest(s, ["sid"], 30, 30).toPandas()
    mape = scored["pct_error"].mean()
    assert mape < 5.0
    out = fc.forecast_series(s, ["sid"], 90, components=True).toPandas().sort_values("ds")
    hist = out[out["y"].notna()]
    inside = ((hist["y"] >= hist["yhat_lower"]) & (hist["y"] <= hist["yhat_upper"])).mean()
    assert 0.75 <= inside <= 0.85
    weekly = hist["weekly"].to_numpy()
    wk = weekend[: len(weekly)] == 1
    lift = weekly[wk].mean() - weekly[~wk].mean()
    assert abs(lift - 600) < 60
    assert (out["yhat_lower"] <= out["yhat"]).all() and (out["yhat"] <= out["yhat_upper"]).all()
    np.testing.assert_allclose(out["trend"] + out["weekly"] + out["yearly"], out["yhat"], rtol=1e-9)
    assert len(out) == len(dates) + 90


def test_spark_prediction_matches_the_model(spark):
    dates, y, _ = planted(400, seed=3)
    days = np.array([(d - EPOCH).days for d in dates])
    params = tm.fit_series(days, y)
    s = frame(spark, [("a", d, float(v)) for d, v in zip(dates, y)])
    fitted = fc.forecast_fit(s, ["sid"])
    horizon = spark.createDataFrame([("a", dates[-1] + dt.timedelta(days=i)) for i in range(1, 91)],
                                    "sid string, ds date")
    all_dates = s.select("sid", "ds").unionByName(horizon)
    out = fc.forecast_predict(all_dates, fitted, ["sid"], components=True).toPandas().sort_values("ds")
    all_days = np.array([(d - EPOCH).days for d in out["ds"]])
    ref = tm.predict_numpy(params, all_days)
    np.testing.assert_allclose(out["yhat"], ref["yhat"], rtol=1e-7, atol=1e-6)
    np.testing.assert_allclose(out["yhat_lower"], ref["lower"], rtol=1e-7, atol=1e-6)
    np.testing.assert_allclose(out["yhat_upper"], ref["upper"], rtol=1e-7, atol=1e-6)
    np.testing.assert_allclose(out["weekly"], ref["weekly"], rtol=1e-7, atol=1e-6)


def test_fit_is_optimal():
    dates, y, _ = planted(300, seed=5)
    days = np.array([(d - EPOCH).days for d in dates])
    p = tm.fit_series(days, y)
    t = (days - days[0]) / (days[-1] - days[0])
    X = tm.design(t, days, np.array(p["changepoints"]))
    ys = y / p["y_scale"]
    S = len(p["changepoints"])
    b = np.r_[p["m"], p["k"], p["deltas"], p["yearly"], p["weekly"]]
    ridge = np.r_[1 / 25, 1 / 25, np.zeros(S), np.full(len(b) - 2 - S, 1 / 100)]

    def objective(beta, s2):
        r = ys - X @ beta
        return (len(ys) * 0.5 * np.log(s2) + r @ r / (2 * s2) + 0.5 * np.sum(ridge * beta * beta)
                + np.sum(np.abs(beta[2:2 + S])) / 0.05 + s2 / (2 * 0.25))

    s2 = p["sigma"] ** 2
    base = objective(b, s2)
    rng = np.random.default_rng(1)
    for _ in range(100):
        assert objective(b + rng.normal(0, 1e-5, len(b)), s2) >= base - 1e-9
    assert objective(b, s2 * 1.01) >= base and objective(b, s2 * 0.99) >= base


def test_short_and_constant_series(spark):
    rows = [("one", dt.date(2024, 1, 1), 5.0), ("none", dt.date(2024, 1, 1), None),
            ("flat", dt.date(2024, 1, 1), 7.0), ("flat", dt.date(2024, 1, 2), 7.0),
            ("flat", dt.date(2024, 1, 3), 7.0)]
    out = fc.forecast_series(frame(spark, rows), ["sid"], 3).toPandas()
    one = out[out["sid"] == "one"]
    assert set(one["status"]) == {"too_short"} and one["yhat"].isna().all() and len(one) == 4
    assert set(out[out["sid"] == "none"]["status"]) == {"too_short"}
    flat = out[out["sid"] == "flat"].sort_values("ds")
    assert set(flat["status"]) == {"ok"}
    np.testing.assert_allclose(flat["yhat"].iloc[:3], 7.0, atol=1e-3)


def test_series_do_not_affect_each_other(spark):
    d1, y1, _ = planted(200, seed=1)
    d2, y2, _ = planted(150, seed=2)
    both = frame(spark, [("a", d, float(v)) for d, v in zip(d1, y1)]
                 + [("b", d, float(v) * 3) for d, v in zip(d2, y2)])
    alone = frame(spark, [("a", d, float(v)) for d, v in zip(d1, y1)])
    a1 = fc.forecast_series(both, ["sid"], 10).where(F.col("sid") == "a").toPandas().sort_values("ds")
    a2 = fc.forecast_series(alone.repartition(3), ["sid"], 10).toPandas().sort_values("ds")
    np.testing.assert_allclose(a1["yhat"].to_numpy(), a2["yhat"].to_numpy(), rtol=1e-12)


def test_default_interval_is_80_percent():
    z = fc.z_value(0.8)
    assert round(100 - z * 10, 2) == 87.18 and round(100 + z * 10, 2) == 112.82


def test_holdout_is_rows_and_horizon_is_days(spark):
    base = dt.date(2024, 1, 1)
    rows = [("s", base + dt.timedelta(days=d - 1), float(v)) for d, v in [(1, 10), (2, 12), (3, 11), (4, 13), (9, 14)]]
    scored = fc.backtest(frame(spark, rows), ["sid"], n_test=2, horizon=2).toPandas().sort_values("ds")
    assert [d.day for d in scored["ds"]] == [4, 9]
    assert scored["yhat"].notna().tolist() == [True, False]
    acc = fc.accuracy(fc.backtest(frame(spark, rows), ["sid"], 2, 2), ["sid"]).first()
    assert acc["n_test"] == 2 and acc["n_scored"] == 1


def test_test_values_never_reach_the_fit(spark):
    d, y, _ = planted(120, seed=4)
    rows = [("s", a, float(b)) for a, b in zip(d, y)]
    changed = rows[:-5] + [(s, a, b * 10) for s, a, b in rows[-5:]]
    p1 = fc.backtest(frame(spark, rows), ["sid"], 30, 30).toPandas().sort_values("ds")
    p2 = fc.backtest(frame(spark, changed), ["sid"], 30, 30).toPandas().sort_values("ds")
    np.testing.assert_allclose(p1["yhat"], p2["yhat"], rtol=1e-12)


def test_accuracy_skips_missing_and_zero(spark):
    rows = [("s", dt.date(2024, 1, 1), 100, 90.0), ("s", dt.date(2024, 1, 2), 0, 5.0),
            ("s", dt.date(2024, 1, 3), 50, None)]
    df = spark.createDataFrame(rows, "sid string, ds date, y bigint, yhat double")
    yd = F.col("y").cast("double")
    err = yd - F.col("yhat")
    scored = df.withColumns({"error": err, "abs_error": F.abs(err),
                             "pct_error": F.try_divide(F.abs(err), F.when(yd != 0, yd)) * 100})
    r = fc.accuracy(scored, ["sid"]).first()
    assert r["mae"] == pytest.approx(7.5) and r["mape"] == pytest.approx(10.0)
    assert r["n_test"] == 3 and r["n_scored"] == 2


def test_l1_solver_matches_sign_enumeration():
    import itertools

    rng = np.random.default_rng(7)
    for _ in range(20):
        X = rng.normal(size=(40, 7))
        X[:, 3] = X[:, 2] + rng.normal(0, 0.1, 40)
        G, c = X.T @ X, X.T @ rng.normal(size=40)
        ridge = np.r_[0.1, 0.1, np.zeros(5)]
        l1 = np.arange(2, 7)
        lam = float(rng.uniform(0.5, 20.0))
        A = G + np.diag(ridge)

        def objective(b):
            return 0.5 * b @ A @ b - c @ b + lam * np.abs(b[l1]).sum()

        best = np.inf
        for signs in itertools.product((-1, 0, 1), repeat=5):
            s = np.r_[0, 0, signs]
            keep = np.r_[True, True, np.array(signs) != 0]
            b = np.zeros(7)
            b[keep] = np.linalg.solve(A[np.ix_(keep, keep)], (c - lam * s)[keep])
            if np.all(np.sign(b[l1]) == np.array(signs)):
                best = min(best, objective(b))
        got, solved = tm._solve_fixed_sigma(G, c, ridge, l1, lam, np.linalg.solve(A + np.eye(7), c))
        assert solved and objective(got) <= best + 1e-9 * max(1.0, abs(best))


def test_rolling_origin_per_series_matches_shortened_backtests(spark):
    # Two made-up series of different lengths, one with a NULL value and a gap.
    da, ya, _ = planted(60, seed=8)
    db, yb, _ = planted(45, seed=9, start=dt.date(2022, 3, 1))
    rows = [("a", d, float(v)) for d, v in zip(da, ya)]
    rows[20] = ("a", rows[20][1], None)
    del rows[30]
    rows += [("b", d, float(v)) for d, v in zip(db, yb)]
    folds = fc.rolling_origin(frame(spark, rows), ["sid"], n_folds=3, step=7, n_test=5, horizon=5)
    got = folds.toPandas().sort_values(["sid", "fold", "ds"])
    for sid in ("a", "b"):
        mine = sorted((r for r in rows if r[0] == sid), key=lambda r: r[1])
        for f in range(3):
            kept = mine[:len(mine) - 7 * f]
            plain = fc.backtest(frame(spark, kept), ["sid"], 5, 5).toPandas().sort_values("ds")
            part = got[(got["sid"] == sid) & (got["fold"] == f)]
            assert list(part["ds"]) == list(plain["ds"])
            np.testing.assert_allclose(part["yhat"].to_numpy(float), plain["yhat"].to_numpy(float),
                                       rtol=1e-9, equal_nan=True)
            assert (part["cutoff"] == kept[-6][1]).all()


def test_fit_says_whether_it_converged(spark, monkeypatch):
    dates, y, _ = planted(400, seed=4)
    panel = spark.createDataFrame([(d, float(v)) for d, v in zip(dates, y)], "ds date, y double")
    assert [r.converged for r in fc.forecast_fit(panel, []).collect()] == [True]
    # Both penalised terms belong in the solution, and each step brings in one.
    problem = np.eye(3), np.array([1.0, 5.0, 4.0]), np.zeros(3), np.array([1, 2]), 1.0, np.zeros(3)
    short, solved = tm._solve_fixed_sigma(*problem, max_steps=2)
    assert not solved and short.tolist() == [1, 4, 0]
    best, solved = tm._solve_fixed_sigma(*problem)
    assert solved and best.tolist() == [1, 4, 3]
    monkeypatch.setattr(tm, "_solve_fixed_sigma", lambda *args: (args[-1], False))
    assert not tm.fit_series(np.array([(d - EPOCH).days for d in dates]), y)["converged"]
