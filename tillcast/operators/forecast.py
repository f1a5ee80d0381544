"""Many-series forecasting as Spark jobs.

``forecast_fit`` shuffles a long panel ``(keys..., ds, y)`` by series key and
fits each series in a Python worker (``applyInPandas``), returning one
parameter row per series. A series holds at most one row per day, so a group
is bounded by the calendar, not by the data volume. ``forecast_predict``
applies the parameters with built-in column expressions (JVM-side, whole-stage
codegen): trend hinges, Fourier terms and the interval half-width are plain
arithmetic on the joined parameter row.

Prediction intervals use the variance of the model's predictive
distribution: observation noise plus future trend changes arriving at the
historical changepoint rate with Laplace sizes, i.e. for scaled time t > 1
``var = sigma^2 + 2 S b^2 (t - 1)^3 / 3``; the bounds are ``yhat -/+ z sd``
with z the normal quantile of the interval width.
"""

from __future__ import annotations

import datetime as _dt
import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import trend_model as tm
from ..functions.last_week import last_week
from ..session import ensure_checkpoint_dir
from .series import holdout_split

SERIES_KEY = "_series"

PARAM_FIELDS = [
    T.StructField("status", T.StringType()),
    T.StructField("n_obs", T.IntegerType()),
    T.StructField("first_ds", T.DateType()),
    T.StructField("last_ds", T.DateType()),
    T.StructField("span_days", T.DoubleType()),
    T.StructField("y_scale", T.DoubleType()),
    T.StructField("m", T.DoubleType()),
    T.StructField("k", T.DoubleType()),
    T.StructField("n_changepoints", T.IntegerType()),
    T.StructField("changepoints", T.ArrayType(T.DoubleType())),
    T.StructField("deltas", T.ArrayType(T.DoubleType())),
    T.StructField("yearly", T.ArrayType(T.DoubleType())),
    T.StructField("weekly", T.ArrayType(T.DoubleType())),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("delta_scale", T.DoubleType()),
    T.StructField("converged", T.BooleanType()),
]
PARAM_COLUMNS = [f.name for f in PARAM_FIELDS]
EPOCH = _dt.date(1970, 1, 1)


def z_value(interval_width: float) -> float:
    """Normal quantile for a central interval of the given width (1.2816 for 0.8)."""
    return NormalDist().inv_cdf(0.5 + interval_width / 2.0)


def epoch_days(dates: pd.Series) -> np.ndarray:
    """Days since 1970-01-01 of a column of dates, converted as one array."""
    return np.asarray(dates.tolist(), dtype="datetime64[D]").astype(np.int64)


def _with_key(panel: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return panel, keys
    return panel.withColumn(SERIES_KEY, F.lit(0)), [SERIES_KEY]


def _fit_group(key_names: list[str]):
    def fit(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        days = epoch_days(pdf["ds"])
        y = pdf["y"].to_numpy(dtype=float, na_value=np.nan)
        params = tm.fit_series(days, y)
        row = dict(zip(key_names, key))
        if params is None:
            row.update({c: None for c in PARAM_COLUMNS})
            row["status"] = "too_short"
            row["n_obs"] = int(np.sum(~np.isnan(y)))
        else:
            row.update({
                "status": "ok", "n_obs": params["n_obs"],
                "first_ds": EPOCH + _dt.timedelta(days=params["first_day"]),
                "last_ds": EPOCH + _dt.timedelta(days=params["last_day"]),
                "span_days": params["span_days"], "y_scale": params["y_scale"],
                "m": params["m"], "k": params["k"],
                "n_changepoints": len(params["changepoints"]),
                "changepoints": _padded(params["changepoints"]), "deltas": _padded(params["deltas"]),
                "yearly": params["yearly"], "weekly": params["weekly"],
                "sigma": params["sigma"], "delta_scale": params["delta_scale"],
                "converged": params["converged"],
            })
        return pd.DataFrame([row])
    return fit


def fit_partitions(spark) -> int:
    """Tasks for the grouped fit: at least the cluster's cores and the shuffle width."""
    return max(spark.sparkContext.defaultParallelism,
               int(spark.conf.get("spark.sql.shuffle.partitions")))


def _padded(values: list[float]) -> list[float]:
    """Changepoint arrays padded with zeros to a fixed length: a zero-size change adds nothing."""
    return list(values) + [0.0] * (tm.N_CHANGEPOINTS - len(values))


def forecast_fit(panel: DataFrame, keys: list[str], ds: str = "ds", y: str = "y") -> DataFrame:
    """Fit every series of a long panel; one parameter row per series key.

    NULL values are left out of the fit. A series with fewer than two values
    gets status 'too_short' and NULL parameters. ``converged`` is false where the fit ran out
    of steps; its parameters are usable but not the best ones. Only the key, date and value
    columns enter the Python workers.
    """
    panel, key_cols = _with_key(panel, keys)
    data = panel.select(*key_cols, F.col(ds).alias("ds"), F.col(y).cast("double").alias("y"))
    # The panel is small in bytes but each series costs a solve: spread the
    # series over every core with an explicit hash partitioning (which AQE
    # keeps, and which the grouping reuses) instead of a byte-sized one.
    data = data.repartition(fit_partitions(data.sparkSession), *key_cols)
    key_fields = [data.schema[k] for k in key_cols]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in key_fields] + PARAM_FIELDS)
    return data.groupBy(*key_cols).applyInPandas(_fit_group(key_cols), schema)


def _fourier(days: Column, params: str, period: float, order: int) -> Column:
    total = F.lit(0.0)
    for i in range(1, order + 1):
        angle = F.lit(2.0 * math.pi * i / period) * days
        total = (total + F.col(params)[2 * (i - 1)] * F.sin(angle)
                 + F.col(params)[2 * (i - 1) + 1] * F.cos(angle))
    return total


def _hinges(t: Column) -> Column:
    total = F.lit(0.0)
    for j in range(tm.N_CHANGEPOINTS):
        total = total + F.col("deltas")[j] * F.greatest(t - F.col("changepoints")[j], F.lit(0.0))
    return total


def model_columns(df: DataFrame, ds: str) -> DataFrame:
    """Add the model's terms at ``ds`` (``_trend``, ``_yearly``, ``_weekly``, ``_sd``).

    The terms are built in stages over named intermediate columns (scaled
    time, days since epoch), so each costly expression is computed once per
    row and the projection stays within whole-stage code generation.
    """
    staged = df.withColumns({
        "_t": F.datediff(F.col(ds), F.col("first_ds")).cast("double") / F.col("span_days"),
        "_d": F.datediff(F.col(ds), F.lit(EPOCH)).cast("double"),
    })
    scale = F.col("y_scale")
    ahead = F.greatest(F.col("_t") - F.lit(1.0), F.lit(0.0))
    var = (F.col("sigma") * F.col("sigma")
           + F.lit(2.0 / 3.0) * F.col("n_changepoints") * F.col("delta_scale") * F.col("delta_scale")
           * ahead * ahead * ahead)
    return staged.withColumns({
        "_trend": scale * (F.col("m") + F.col("k") * F.col("_t") + _hinges(F.col("_t"))),
        "_yearly": scale * _fourier(F.col("_d"), "yearly", tm.YEARLY_PERIOD, tm.YEARLY_ORDER),
        "_weekly": scale * _fourier(F.col("_d"), "weekly", tm.WEEKLY_PERIOD, tm.WEEKLY_ORDER),
        "_sd": scale * F.sqrt(var),
    })


def forecast_predict(dates: DataFrame, params: DataFrame, keys: list[str], ds: str = "ds",
                     interval_width: float = 0.8, components: bool = False) -> DataFrame:
    """Predictions and central interval bounds for every (key, date) row of ``dates``.

    The parameter table has one row per series; the join is on the series
    key, and Spark broadcasts it when its measured size is small. With no
    keys, both sides carry the constant series key that ``forecast_fit`` adds.
    """
    dates, key_cols = _with_key(dates, keys)
    if not keys and SERIES_KEY not in params.columns:
        params = params.withColumn(SERIES_KEY, F.lit(0))
    joined = model_columns(dates.join(params, key_cols, "left"), ds)
    z = F.lit(z_value(interval_width))
    ok = F.col("status") == F.lit("ok")
    out = joined.withColumn("_yhat", F.col("_trend") + F.col("_yearly") + F.col("_weekly")).withColumns({
        "yhat": F.when(ok, F.col("_yhat")),
        "yhat_lower": F.when(ok, F.col("_yhat") - z * F.col("_sd")),
        "yhat_upper": F.when(ok, F.col("_yhat") + z * F.col("_sd")),
        "status": F.coalesce(F.col("status"), F.lit("too_short")),
    })
    if components:
        out = out.withColumns({"trend": F.when(ok, F.col("_trend")),
                               "weekly_part": F.when(ok, F.col("_weekly")),
                               "yearly_part": F.when(ok, F.col("_yearly"))})
    internal = {"_t", "_d", "_trend", "_yearly", "_weekly", "_sd", "_yhat"}
    keep = [c for c in out.columns
            if (c not in PARAM_COLUMNS or c == "status") and c not in internal]
    if not keys:
        keep = [c for c in keep if c != SERIES_KEY]
    out = out.select(*keep)
    if components:
        out = out.withColumnsRenamed({"weekly_part": "weekly", "yearly_part": "yearly"})
    return out


_FORECAST_FIELDS = [
    T.StructField("ds", T.DateType()), T.StructField("y", T.DoubleType()),
    T.StructField("yhat", T.DoubleType()), T.StructField("yhat_lower", T.DoubleType()),
    T.StructField("yhat_upper", T.DoubleType()), T.StructField("status", T.StringType()),
    T.StructField("trend", T.DoubleType()), T.StructField("weekly", T.DoubleType()),
    T.StructField("yearly", T.DoubleType())]


def _forecast_group(key_names: list[str], horizon: int, z: float):
    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        days = epoch_days(pdf["ds"])
        y = pdf["y"].to_numpy(dtype=float, na_value=np.nan)
        order = np.argsort(days, kind="stable")
        days, y = days[order], y[order]
        ahead = days[-1] + np.arange(1, horizon + 1, dtype=np.int64)
        all_days = np.concatenate([days, ahead])
        out = pd.DataFrame({
            "ds": all_days.astype("datetime64[D]").astype(object),
            "y": np.concatenate([y, np.full(horizon, np.nan)]),
        })
        params = tm.fit_series(days, y)
        if params is None:
            for c in ("yhat", "yhat_lower", "yhat_upper", "trend", "weekly", "yearly"):
                out[c] = np.nan
            out["status"] = "too_short"
        else:
            pred = tm.predict_numpy(params, all_days, z)
            out["yhat"], out["yhat_lower"], out["yhat_upper"] = pred["yhat"], pred["lower"], pred["upper"]
            out["trend"], out["weekly"], out["yearly"] = pred["trend"], pred["weekly"], pred["yearly"]
            out["status"] = "ok"
        for name, value in zip(key_names, key):
            out[name] = value
        return out
    return run


def forecast_series(series: DataFrame, keys: list[str], horizon: int = 90, ds: str = "ds",
                    y: str = "y", interval_width: float = 0.8, components: bool = False) -> DataFrame:
    """Fit each series and predict its observed days plus ``horizon`` days after its last day.

    One shuffle by series key; each task fits its series and evaluates the
    model on the series' dates in one vectorised pass, so no parameter join
    or second pass over the panel is needed. Output: keys, ds, y (NULL in
    the horizon), yhat, yhat_lower, yhat_upper, status[, trend, weekly, yearly].
    """
    s, key_cols = _with_key(series.select(*keys, F.col(ds).alias("ds"), F.col(y).alias("y")), keys)
    y_type = s.schema["y"].dataType
    data = s.select(*key_cols, "ds", F.col("y").cast("double").alias("y"))
    data = data.repartition(fit_partitions(data.sparkSession), *key_cols)
    key_fields = [T.StructField(data.schema[k].name, data.schema[k].dataType) for k in key_cols]
    schema = T.StructType(key_fields + _FORECAST_FIELDS)
    out = data.groupBy(*key_cols).applyInPandas(
        _forecast_group(key_cols, horizon, z_value(interval_width)), schema)
    cols = [*keys, "ds", F.col("y").cast(y_type).alias("y"), "yhat", "yhat_lower", "yhat_upper", "status"]
    if components:
        cols += ["trend", "weekly", "yearly"]
    return out.select(*cols)


def _materialize(panel: DataFrame) -> DataFrame:
    """Checkpoint a series panel: the fit, the dates and the actuals all read it.

    The panel is an aggregate of the fact (one row per series and day), so
    writing it once to the shared checkpoint folder costs less than
    recomputing the fact pipeline for each of its three readers, and it cuts
    the lineage a lost executor would otherwise replay.
    """
    ensure_checkpoint_dir(panel.sparkSession)
    return panel.checkpoint(eager=True)


def backtest(series: DataFrame, keys: list[str], n_test: int = 30, horizon: int = 30,
             ds: str = "ds", y: str = "y", interval_width: float = 0.8) -> DataFrame:
    """Hold out each series' last ``n_test`` rows, fit on the rest, score the held-out rows.

    Predictions cover the ``horizon`` calendar days after each series' last
    training day (``cutoff``); held-out rows beyond them get NULL
    predictions. The test values never reach the fit.
    """
    s, key_cols = _with_key(series.select(*keys, F.col(ds).alias("ds"), F.col(y).alias("y")), keys)
    split = _materialize(holdout_split(s, key_cols, n_test))
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    params = forecast_fit(train.where(F.col("y").isNotNull()), key_cols)
    last_train = train.groupBy(*key_cols).agg(F.max("ds").alias("_last_train"))
    test = test.join(last_train, key_cols, "left")
    in_horizon = (F.col("ds") > F.col("_last_train")) & (
        F.col("ds") <= F.date_add(F.col("_last_train"), horizon))
    pred = forecast_predict(test, params, key_cols, interval_width=interval_width)
    ok = in_horizon & F.col("yhat").isNotNull()
    yd = F.col("y").cast("double")
    out = pred.select(
        *keys, "ds", "y", F.when(ok, F.col("yhat")).alias("yhat"),
        F.when(ok, F.col("yhat_lower")).alias("yhat_lower"),
        F.when(ok, F.col("yhat_upper")).alias("yhat_upper"), "status",
        F.col("_last_train").alias("cutoff"))
    err = yd - F.col("yhat")
    return out.withColumns({
        "error": err,
        "abs_error": F.abs(err),
        "pct_error": F.try_divide(F.abs(err), F.when(yd != 0, yd)) * F.lit(100.0),
    })


def accuracy(scored: DataFrame, keys: list[str]) -> DataFrame:
    """n_test, n_scored, MAE and MAPE per series key (one row with no keys)."""
    g = scored.groupBy(*keys)
    return g.agg(F.count(F.lit(1)).alias("n_test"),
                 F.count("yhat").alias("n_scored"),
                 F.avg("abs_error").alias("mae"),
                 F.avg("pct_error").alias("mape"))


def coverage(scored: DataFrame, keys: list[str]) -> DataFrame:
    """How many held-out actuals fall inside the band, and the band's mean width."""
    ok = F.col("yhat_lower").isNotNull() & F.col("yhat_upper").isNotNull() & F.col("y").isNotNull()
    inside = ok & (F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))
    agg = scored.groupBy(*keys).agg(
        F.count(F.when(ok, F.lit(1))).alias("n_scored"),
        F.count(F.when(inside, F.lit(1))).alias("n_covered"),
        F.avg(F.when(ok, F.col("yhat_upper") - F.col("yhat_lower"))).alias("mean_width"))
    return agg.select(*keys, "n_scored", "n_covered",
                      F.try_divide(F.col("n_covered").cast("double"),
                                   F.col("n_scored").cast("double")).alias("coverage"),
                      "mean_width")


def rolling_origin(series: DataFrame, keys: list[str], n_folds: int = 3, step: int = 30,
                   n_test: int = 30, horizon: int = 30, ds: str = "ds", y: str = "y",
                   interval_width: float = 0.8) -> DataFrame:
    """Backtests from ``n_folds`` cut-offs per series, all fitted in one grouped job.

    Fold f drops each series' last ``f * step`` rows and then runs the
    ordinary backtest on what is left, so fold 0 is the plain backtest and
    later folds move the origin back in time. Every row is copied into the
    folds that keep it and ``fold`` joins the series key: the folds are
    independent series to the grouped fit, which spreads them over the
    cluster instead of running one backtest job per fold. A fold copy of a
    series is never larger than the series itself.
    """
    s = series.select(*keys, F.col(ds).alias("ds"), F.col(y).alias("y"))
    w = Window.partitionBy(*keys).orderBy(F.col("ds").desc()) if keys else Window.orderBy(F.col("ds").desc())
    ranked = s.withColumn("_rank", F.row_number().over(w))
    folds = ranked.select(*keys, "ds", "y", F.explode(F.sequence(
        F.lit(0), F.least(F.lit(n_folds - 1), F.floor((F.col("_rank") - 1) / step).cast("int"))
    )).alias("fold"))
    return backtest(folds, [*keys, "fold"], n_test, horizon, interval_width=interval_width)


_BEST_FIELDS = [
    T.StructField("ds", T.DateType()), T.StructField("method", T.StringType()), T.StructField("yhat", T.DoubleType()),
    T.StructField("mae_model", T.DoubleType()), T.StructField("mae_last_week", T.DoubleType())]


def _best_method_group(key_names: list[str], n_test: int, horizon: int, horizon_test: int):
    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        days = epoch_days(pdf["ds"])
        y = pdf["y"].to_numpy(dtype=float, na_value=np.nan)
        order = np.argsort(days, kind="stable")
        days, y = days[order], y[order]
        train, test = slice(0, max(0, len(days) - n_test)), slice(max(0, len(days) - n_test), None)
        errors = [None, None]
        params = tm.fit_series(days[train], y[train])
        if params is not None:
            asked = days[test]
            by_model, by_week = tm.predict_numpy(params, asked)["yhat"], last_week(days[train], y[train], asked)
            fair = ~np.isnan(y[test]) & ~np.isnan(by_week) & (asked <= days[train][-1] + horizon_test)
            if fair.any():
                errors = [float(np.abs(y[test] - p)[fair].mean()) for p in (by_model, by_week)]
        ahead = days[-1] + np.arange(1, horizon + 1, dtype=np.int64)
        if errors[0] is not None and errors[0] < errors[1]:
            method, yhat = "model", tm.predict_numpy(tm.fit_series(days, y), ahead)["yhat"]
        else:
            method, yhat = "last_week", last_week(days, y, ahead)
        return pd.DataFrame({**dict(zip(key_names, key)), "ds": ahead.astype("datetime64[D]").astype(object), "method": method,
                             "yhat": yhat, "mae_model": errors[0], "mae_last_week": errors[1]})
    return run


def best_method_forecast(series: DataFrame, keys: list[str], horizon: int = 90, n_test: int = 30,
                         horizon_test: int = 30) -> DataFrame:
    """Forecast each series (keys, ds, y) by the trend model or the last-week rule, whichever erred less.

    Both learn without the last ``n_test`` rows and are compared on those of them that lie within
    ``horizon_test`` days, have a value and are predicted by both. The smaller mean absolute error wins; a tie,
    or no day to compare, leaves the simpler rule. The winner then learns from all rows and predicts the
    ``horizon`` days after the series' last one. Returns keys, ds, method, yhat, mae_model, mae_last_week.
    """
    data = series.select(*keys, "ds", F.col("y").cast("double").alias("y"))
    data = data.repartition(fit_partitions(data.sparkSession), *keys)
    schema = T.StructType([data.schema[k] for k in keys] + _BEST_FIELDS)
    out = data.groupBy(*keys).applyInPandas(_best_method_group(keys, n_test, horizon, horizon_test), schema)
    return out.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in ("yhat", "mae_model", "mae_last_week")})
