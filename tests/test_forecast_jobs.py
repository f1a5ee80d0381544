import datetime as dt

from pyspark.sql import functions as F

from tillcast.plans import forecasting as fp
from tillcast.plans import warehouse as wh

from .oracle import duck


def test_category_forecast_laws_on_odd_rows(spark, odd):
    out = fp.category_forecast(spark, odd).toPandas()
    con = duck(odd)
    panel = con.execute(wh.DAILY_CATEGORY_UNITS_SQL).fetchall()
    cats = {r[1] for r in panel if r[1] is not None}
    assert set(out["category"]) == cats
    for cat, g in out.groupby("category"):
        hist = {r[0]: r[2] for r in panel if r[1] == cat}
        assert len(g) == len(hist) + 90
        last = max(hist)
        fut = g[g["ds"] > last]
        assert sorted(fut["ds"]) == [last + dt.timedelta(days=i) for i in range(1, 91)]
        assert fut["y"].isna().all()
        for d, y in zip(g["ds"], g["y"]):
            if d <= last:
                assert (y == hist[d]) or (y != y and hist[d] is None)
        ok = g[g["status"] == "ok"]
        assert (ok["yhat_lower"] <= ok["yhat"]).all() and (ok["yhat"] <= ok["yhat_upper"]).all()


def test_overall_forecast_and_fit(spark, odd):
    out = fp.overall_forecast_frame(wh.daily_sales(spark, odd)).toPandas().sort_values("date")
    n_hist = duck(odd).execute(f"SELECT COUNT(*) FROM ({wh.DAILY_SALES_SQL})").fetchall()[0][0]
    assert len(out) == n_hist + 90
    for m in ("units", "revenue"):
        assert (out[f"{m}_lower"] <= out[f"{m}_forecast"]).all()
        assert (out[f"{m}_forecast"] <= out[f"{m}_upper"]).all()
    comp = fp.forecast_components(spark, odd).toPandas().set_index("ds")
    both = out.set_index("date").join(comp)
    assert ((both["trend"] + both["weekly"] + both["yearly"] - both["units_forecast"]).abs() < 1e-6).all()
    weekly = comp.sort_index()["weekly"].to_numpy()
    assert abs(weekly[-7:].sum()) < 1e-6


def test_backtest_jobs_on_odd_rows(spark, odd):
    bt = fp.backtest_frame(wh.star_of(spark, odd)).toPandas()
    assert len(bt) == 30
    scored = bt[bt["yhat"].notna()]
    assert ((scored["y"] - scored["yhat"] - scored["error"]).abs() < 1e-9).all()
    acc = fp.backtest_accuracy(spark, odd).first()
    assert acc["n_test"] == 30 and acc["n_scored"] == len(scored)
    cov = fp.interval_coverage(spark, odd).first()
    assert cov["n_scored"] == len(scored)
    stores = fp.store_backtest_accuracy(spark, odd)
    assert stores.where(F.col("n_scored") > F.col("n_test")).count() == 0
    assert stores.where((F.col("status") == "too_short") & (F.col("n_scored") > 0)).count() == 0


def test_rolling_origin_folds_are_backtests_of_shortened_series(spark, odd):
    from pyspark.sql import Window

    from tillcast.operators import forecast as fc

    units = wh.daily_units(spark, odd)
    folds = fp.rolling_origin_frame(units, [], n_folds=3, step=30).toPandas().set_index("fold")
    assert list(folds.index.sort_values()) == [0, 1, 2]
    rank = F.row_number().over(Window.orderBy(F.col("ds").desc()))
    for f in range(3):
        kept = units.withColumn("_r", rank).where(F.col("_r") > f * 30).drop("_r")
        plain = fc.backtest(kept, [], 30, 30).toPandas()
        row = folds.loc[f]
        assert row["n_test"] == len(plain) == 30
        assert row["n_scored"] == plain["yhat"].notna().sum()
        assert row["test_start"] == plain["ds"].min() and row["test_end"] == plain["ds"].max()
        assert row["cutoff"] < row["test_start"]
        assert abs(row["mae"] - plain["abs_error"].mean()) < 1e-9
        inside = ((plain["y"] >= plain["yhat_lower"]) & (plain["y"] <= plain["yhat_upper"])).sum()
        assert row["n_covered"] == inside
    assert folds.loc[0, "test_end"] > folds.loc[1, "test_end"] > folds.loc[2, "test_end"]


def test_store_category_backtest_accuracy_covers_every_pair(spark, odd):
    acc = fp.store_category_backtest_accuracy(spark, odd)
    pairs = wh.store_category_units(spark, odd).where(F.col("category").isNotNull())
    assert acc.count() == acc.select("store_id", "category").distinct().count()
    assert acc.where(F.col("n_scored") > F.col("n_test")).count() == 0
    assert acc.select("store_id", "category").subtract(
        pairs.select("store_id", "category")).count() == 0
