"""Coherent forecasts and the choice between methods, on planted series."""

import datetime as dt

import numpy as np
import pytest

from tillcast.functions.last_week import last_week
from tillcast.operators import forecast as fc
from tillcast.operators.reconcile import reconcile
from tillcast.plans import forecasting as fp

START = dt.date(2023, 1, 2)  # a Monday
CELLS = "store_id long, category string, ds date, y long"


def day(n):
    return START + dt.timedelta(days=n)


def test_reconcile_is_the_least_weighted_change(spark):
    rng = np.random.default_rng(3)
    sizes = {"total": 1, "store": 4, "category": 3}
    rows = [(level, str(i), day(d), float(rng.normal(100, 30)), float(rng.uniform(1, 50)))
            for d in range(3) for level, n in sizes.items() for i in range(n)]
    got = reconcile(spark.createDataFrame(rows, "level string, series string, ds date, yhat double, weight double"))
    got = {(r.level, r.series, r.ds): r.yhat_coherent for r in got.collect()}
    for d in range(3):
        here = [r for r in rows if r[2] == day(d)]
        y, w = (np.array([r[k] for r in here]) for k in (3, 4))
        # Stores minus total and categories minus total are zero: the usual projection onto both conditions.
        sums = np.array([[{"total": -1.0, level: 1.0}.get(r[0], 0.0) for r in here] for level in ("store", "category")])
        want = y - w * (sums.T @ np.linalg.solve(sums * w @ sums.T, sums @ y))
        assert [got[r[:3]] for r in here] == pytest.approx(want.tolist())


def test_reconcile_leaves_sums_that_agree(spark):
    rows = [("total", "total", START, 10.0, 3.0), ("store", "1", START, 4.0, 1.0), ("store", "2", START, 6.0, 9.0)]
    got = reconcile(spark.createDataFrame(rows, "level string, series string, ds date, yhat double, weight double"))
    assert all(r.yhat_coherent == pytest.approx(r.yhat) for r in got.collect())


def test_coherent_forecast_adds_up(spark):
    rng = np.random.default_rng(5)
    cells = [(s, c, day(d), int(20 * s + 5 * (d % 7) + rng.integers(0, 9))) for s in (1, 2, 3) for c in ("tea", "Öl") for d in range(120)
             if not (s == 3 and d > 80)]  # a store that closed
    cells += [(4, "tea", day(5), 3), (5, "tea", day(5), 0), (5, "tea", day(6), 0), (6, "new", day(7), None)]  # none takes part
    got = fp.coherent_forecast_frame(spark.createDataFrame(cells, CELLS)).toPandas()
    assert {(r.level, r.series) for r in got.itertuples()} == {
        ("total", "total"), ("store", "1"), ("store", "2"), ("store", "3"), ("category", "tea"), ("category", "Öl")}
    assert sorted(set(got["ds"])) == [day(d) for d in range(120, 210)] and len(got) == 6 * 90
    sums = got.groupby(["ds", "level"])["yhat_coherent"].sum().unstack()
    assert np.allclose(sums["store"], sums["total"]) and np.allclose(sums["category"], sums["total"])
    alone = fc.forecast_series(spark.createDataFrame([(r[2], r[3]) for r in cells if r[0] == 1 and r[1] == "tea"], "ds date, y long"), [])
    only = fp.coherent_forecast_frame(spark.createDataFrame([r for r in cells if r[0] == 1 and r[1] == "tea"], CELLS)).toPandas()
    want = {r.ds: r.yhat for r in alone.collect()}
    assert len(only) == 270 and all(r.yhat == pytest.approx(want[r.ds]) == pytest.approx(r.yhat_coherent) for r in only.itertuples())


def test_coherent_forecast_without_cells(spark):
    assert fp.coherent_forecast_frame(spark.createDataFrame([], CELLS)).count() == 0


def test_last_week_takes_the_latest_known_weekday():
    days, y = np.arange(10), np.array([1.0, 2, 3, 4, 5, np.nan, 7, 8, np.nan, 10])
    got = last_week(days, y, np.arange(10, 18))
    assert np.array_equal(got, [4, 5, np.nan, 7, 8, 2, 10, 4], equal_nan=True)


def planted():
    rng = np.random.default_rng(8)
    week = [90, 10, 50, 20, 70, 5, 30]
    rows = [(1, day(d), week[d % 7]) for d in range(300)]  # the rule is exact
    rows += [(2, day(d), int(1000 + d + rng.normal(0, 80))) for d in range(900)]  # the model averages noise out
    rows += [(3, day(d), 5) for d in range(20)]  # nothing to learn from before the held-out days
    rows += [(4, day(d), None if d % 7 == 6 else 3) for d in range(100)]  # closed on Sundays
    return rows


def test_best_method_per_series(spark):
    schema = "store_id long, ds date, y long"
    got = fc.best_method_forecast(spark.createDataFrame(planted(), schema), ["store_id"]).toPandas()
    assert got.groupby("store_id")["method"].first().to_dict() == {1: "last_week", 2: "model", 3: "last_week", 4: "last_week"}
    assert (got.groupby("store_id").size() == 90).all()
    one, two, three, four = (g.sort_values("ds").reset_index(drop=True) for _, g in got.groupby("store_id"))
    assert one["yhat"].tolist() == [[90, 10, 50, 20, 70, 5, 30][d % 7] for d in range(300, 390)] and one["mae_last_week"][0] == 0
    assert two["mae_model"][0] < two["mae_last_week"][0]
    assert three[["mae_model", "mae_last_week"]].isna().all().all() and (three["yhat"] == 5).all()
    assert four["yhat"].isna().tolist() == [d % 7 == 6 for d in range(100, 190)]
    # The errors are those of a plain backtest, and a series doesn't depend on others.
    alone = spark.createDataFrame([r for r in planted() if r[0] == 2], schema)
    assert two["mae_model"][0] == pytest.approx(fp.keyed_backtest_accuracy(alone, ["store_id"]).first()["mae"])
    again = fc.best_method_forecast(alone, ["store_id"]).toPandas().sort_values("ds")
    assert np.allclose(again["yhat"], two["yhat"])
