"""Forecasting jobs: overall, per category, per store, backtests and the run entry point.

The overall forecast fits units and revenue as two independent series of
one long panel keyed by ``measure``; every other job fits one series per key
(category, store, store and category, cluster) in the same single Spark job,
so adding series adds tasks, not jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forecast as fc
from ..operators import series as ser
from ..operators.lines import latest_inventory, lines_once
from ..operators.reconcile import reconcile
from ..operators.reporting import product_weights, replenishment
from ..session import ensure_checkpoint_dir, work_folder
from ..sources.sink import new_run_folder, write_csv
from ..sources.star import Star, load_star

HORIZON = 90
HOLDOUT = 30
INTERVAL_WIDTH = 0.8
MEASURES = ("units", "revenue")


def measure_panel(daily: DataFrame) -> DataFrame:
    """daily_sales in long form: (measure, ds, y) with units and revenue as doubles."""
    return daily.select(
        F.explode(F.array(
            F.struct(F.lit("units").alias("measure"), F.col("units_sold").cast("double").alias("y")),
            F.struct(F.lit("revenue").alias("measure"), F.col("revenue").cast("double").alias("y")),
        )).alias("_m"), "ds").select("_m.measure", "ds", "_m.y")


def measure_dates(daily: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Every history date of daily_sales and the horizon after its last date, per measure."""
    dates = ser.future_dates(daily.select("ds"), [], horizon).select("ds")
    return dates.select(F.explode(F.array(*[F.lit(m) for m in MEASURES])).alias("measure"), "ds")


def overall_fit(daily: DataFrame) -> DataFrame:
    panel = measure_panel(daily)
    return fc.forecast_fit(panel.where(F.col("y").isNotNull()), ["measure"])


def overall_predictions(daily: DataFrame, horizon: int = HORIZON, components: bool = False) -> DataFrame:
    """Long predictions (measure, ds, yhat, yhat_lower, yhat_upper[, components]).

    The daily series feeds both the fit and the forecast dates; it is one row
    per day, so it is written once to the checkpoint folder instead of
    running the fact pipeline for each reader.
    """
    ensure_checkpoint_dir(daily.sparkSession)
    daily = daily.checkpoint(eager=True)
    return fc.forecast_predict(measure_dates(daily, horizon), overall_fit(daily), ["measure"],
                               interval_width=INTERVAL_WIDTH, components=components)


def overall_forecast_frame(daily: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """The wide forecast table: one row per date with units and revenue bands."""
    pred = overall_predictions(daily, horizon)

    def pick(measure: str, col: str):
        return F.max(F.when(F.col("measure") == measure, F.col(col)))

    return pred.groupBy(F.col("ds").alias("date")).agg(
        pick("units", "yhat").alias("units_forecast"),
        pick("units", "yhat_lower").alias("units_lower"),
        pick("units", "yhat_upper").alias("units_upper"),
        pick("revenue", "yhat").alias("revenue_forecast"),
        pick("revenue", "yhat_lower").alias("revenue_lower"),
        pick("revenue", "yhat_upper").alias("revenue_upper"),
    )


def _checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise a result in the shared checkpoint folder, cutting its lineage."""
    ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def _run_folder(spark: SparkSession, out_root: str | None) -> str:
    return new_run_folder(spark, out_root or work_folder(spark, "forecast_runs"))


def overall_forecast(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Forecast daily units and revenue 90 days ahead; write forecast_results into a run folder."""
    result = _checkpointed(spark, overall_forecast_frame(ser.daily_sales(load_star(spark, root))))
    write_csv(result.orderBy("date"), _run_folder(spark, out_root), "forecast_results")
    return result


def forecast_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fitted parameters of the units and revenue models, one row per measure."""
    return overall_fit(ser.daily_sales(load_star(spark, root)))


def forecast_predict(spark: SparkSession, root: str) -> DataFrame:
    """Predictions and 80% bands per measure and date from the fitted parameters."""
    pred = overall_predictions(ser.daily_sales(load_star(spark, root)))
    return pred.select("measure", "ds", "yhat", "yhat_lower", "yhat_upper", "status")


def forecast_components(spark: SparkSession, root: str) -> DataFrame:
    """Trend, weekly and yearly terms of the units model on every forecast date."""
    pred = overall_predictions(ser.daily_sales(load_star(spark, root)), components=True)
    return pred.where(F.col("measure") == "units").select("ds", "trend", "weekly", "yearly")


def seasonal_profile_frame(daily: DataFrame) -> DataFrame:
    """Weekly effect by weekday and yearly effect by day of 2017 of the units model.

    (component, position, effect); ``daily`` is the series of ``daily_sales``.
    """
    year = daily.sparkSession.range(365).select(
        F.lit("units").alias("measure"), F.date_add(F.lit("2017-01-01").cast("date"), F.col("id").cast("int")).alias("ds"))
    fit = overall_fit(daily.select("ds", "units_sold", F.lit(None).cast("double").alias("revenue")))
    terms = fc.forecast_predict(year, fit, ["measure"], components=True)
    weekly = terms.where("ds between '2017-01-02' and '2017-01-08'").select(
        F.lit("weekly").alias("component"), (F.weekday("ds") + 1).alias("position"), F.col("weekly").alias("effect"))
    return weekly.unionAll(terms.select(F.lit("yearly"), F.dayofyear("ds"), "yearly"))


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    """The average week and the average year of total units."""
    return seasonal_profile_frame(ser.daily_sales(load_star(spark, root)))


def fitted_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """Actuals beside the fitted values and band, per measure and date."""
    daily = _checkpointed(spark, ser.daily_sales(load_star(spark, root)))
    pred = overall_predictions(daily)
    actual = measure_panel(daily)
    j = pred.join(actual, ["measure", "ds"], "left")
    in_band = F.when(F.col("y").isNotNull(),
                     (F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper")))
    return j.select("measure", "ds", "y", "yhat", "yhat_lower", "yhat_upper", in_band.alias("in_band"))


def category_forecast_frame(star: Star, horizon: int = HORIZON) -> DataFrame:
    return fc.forecast_series(ser.category_series(star), ["category"], horizon,
                              interval_width=INTERVAL_WIDTH)


def category_forecast(spark: SparkSession, root: str) -> DataFrame:
    """A 90-day units forecast per non-NULL category, each from its own last day."""
    return category_forecast_frame(load_star(spark, root))


def store_forecast(spark: SparkSession, root: str) -> DataFrame:
    """A 90-day units forecast for every store, each fitted alone."""
    return fc.forecast_series(ser.store_series(load_star(spark, root)), ["store_id"], HORIZON,
                              interval_width=INTERVAL_WIDTH)


def unusual_days(series: DataFrame, interval_width: float = 0.99) -> DataFrame:
    """Store days whose units lie outside what the store's own model expects.

    ``series``: (store_id, ds, y). Days without a row between a store's first and last count as 0;
    days with NULL units are neither fitted nor listed.
    """
    span = series.groupBy("store_id").agg(F.explode(F.sequence(F.min("ds"), F.max("ds"))).alias("ds"))
    there = series.withColumn("there", F.lit(True))
    every = span.join(there, ["store_id", "ds"], "left").withColumn(
        "y", F.when(F.col("there"), F.col("y")).otherwise(F.lit(0))).where("y is not null")
    fitted = fc.forecast_series(every.select("store_id", "ds", "y"), ["store_id"], 0, interval_width=interval_width)
    side = F.when(F.col("y") < F.col("yhat_lower"), "low").when(F.col("y") > F.col("yhat_upper"), "high")
    return fitted.select("store_id", "ds", F.col("y").cast("bigint").alias("y"), "yhat", "yhat_lower", "yhat_upper",
                         side.alias("side")).where("side is not null")


def sales_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Closures, missing loads and demand spikes: store days far outside the store's model."""
    return unusual_days(ser.store_series(load_star(spark, root)))


def replenishment_plan(spark: SparkSession, root: str) -> DataFrame:
    """An order per store and product for the next 90 days."""
    star = load_star(spark, root)
    series = _checkpointed(spark, ser.store_series(star))
    last = series.groupBy("store_id").agg(F.max("ds").alias("last"))
    ahead = fc.forecast_series(series, ["store_id"], HORIZON).join(last, "store_id").where("ds > last")
    demand = ahead.groupBy("store_id").agg(F.sum(F.greatest("yhat", F.when(F.col("yhat").isNotNull(), 0.0))).alias("demand"))
    stock = latest_inventory(star.fact_inventory).select("store_id", "product_id", "stock_on_hand").join(
        star.dim_store.select("store_id"), "store_id", "left_semi").join(
        star.dim_product.select("product_id"), "product_id", "left_semi")
    return replenishment(demand, product_weights(star), stock)


def store_category_forecast(spark: SparkSession, root: str) -> DataFrame:
    """A 90-day units forecast for every (store, category) series."""
    return fc.forecast_series(ser.store_category_series(load_star(spark, root)),
                              ["store_id", "category"], HORIZON, interval_width=INTERVAL_WIDTH)


def chain_series(cells: DataFrame) -> DataFrame:
    """Daily units of the chain, each store and each category: (level, series, ds, y).

    ``cells`` has (store_id, category, ds, y). Sums of sums keep a day without any known units NULL.
    """
    levels = F.array(*[F.struct(F.lit(level).alias("level"), series.alias("series")) for level, series in (
        ("total", F.lit("total")), ("store", F.col("store_id").cast("string")), ("category", F.col("category")))])
    return cells.select(F.explode(levels).alias("l"), "ds", "y").groupBy("l.level", "l.series", "ds").agg(F.sum("y").alias("y"))


def coherent_forecast_frame(cells: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecasts of the chain, every store and every category that add up on each date.

    Each series is fitted alone and predicted for the ``horizon`` days after the chain's last day; those with
    fewer than two known days, or only zeros, take no part. Series with larger sales move more when the sums
    are made equal.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    series = chain_series(cells).checkpoint()
    taking_part = series.groupBy("level", "series").agg(
        F.count("y").alias("n"), F.sum(F.abs("y")).cast("double").alias("weight")).where("n >= 2 and weight > 0").drop("n")
    params = fc.forecast_fit(series.where("y is not null").join(taking_part, ["level", "series"], "left_semi"), ["level", "series"])
    dates = ser.future_dates(series.where("level = 'total'"), [], horizon).where("not is_history").select("ds")
    forecasts = fc.forecast_predict(taking_part.crossJoin(dates), params, ["level", "series"]).checkpoint()
    return reconcile(forecasts).select("level", "series", "ds", "yhat", "yhat_coherent")


def coherent_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units ahead for the chain, every store and every category, where stores and categories give the same total."""
    return coherent_forecast_frame(ser.store_category_series(load_star(spark, root)))


def best_method_forecast(spark: SparkSession, root: str) -> DataFrame:
    """A 90-day units forecast per store by the model, or by the last-week rule where the model loses to it."""
    return fc.best_method_forecast(ser.store_series(load_star(spark, root)), ["store_id"], HORIZON, HOLDOUT, HOLDOUT)


BACKTEST_COLUMNS = ["ds", "y", "yhat", "yhat_lower", "yhat_upper", "error", "abs_error", "pct_error"]


def backtest_frame(star: Star) -> DataFrame:
    return fc.backtest(ser.daily_units(star), [], HOLDOUT, HOLDOUT,
                       interval_width=INTERVAL_WIDTH).select(*BACKTEST_COLUMNS)


def forecast_backtest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Score a forecast fitted without the last 30 days; write forecast_evaluation."""
    result = _checkpointed(spark, backtest_frame(load_star(spark, root)))
    write_csv(result.orderBy("ds"), _run_folder(spark, out_root), "forecast_evaluation")
    return result


def accuracy_frame(scored: DataFrame) -> DataFrame:
    return fc.accuracy(scored, []).select("n_test", "n_scored", "mae", "mape")


def backtest_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """MAE, MAPE and the number of held-out days scored by the backtest."""
    return accuracy_frame(backtest_frame(load_star(spark, root)))


def interval_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of held-out days whose actual units fall inside the 80% band."""
    return fc.coverage(backtest_frame(load_star(spark, root)), [])


def keyed_backtest_accuracy(series: DataFrame, keys: list[str]) -> DataFrame:
    scored = fc.backtest(series, keys, HOLDOUT, HOLDOUT, interval_width=INTERVAL_WIDTH)
    return (scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_test"), F.count("yhat").alias("n_scored"),
        F.avg("abs_error").alias("mae"), F.avg("pct_error").alias("mape"),
        F.first("status").alias("status")))


def store_backtest_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per store: the holdout errors of its own units forecast."""
    return keyed_backtest_accuracy(ser.store_series(load_star(spark, root)), ["store_id"])


def category_backtest_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per category: the holdout errors of its own units forecast."""
    return keyed_backtest_accuracy(ser.category_series(load_star(spark, root)), ["category"])


def store_category_backtest_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per (store, category) series: the holdout errors of its own units forecast."""
    return keyed_backtest_accuracy(ser.store_category_series(load_star(spark, root)),
                                   ["store_id", "category"])


ROLLING_FOLDS = 3
ROLLING_STEP = 30


def rolling_origin_frame(series: DataFrame, keys: list[str], n_folds: int = ROLLING_FOLDS,
                         step: int = ROLLING_STEP) -> DataFrame:
    """Accuracy and band coverage per series and fold of a rolling-origin backtest.

    ``cutoff`` is the fold's last training day; fold 0 is the plain backtest.
    """
    scored = fc.rolling_origin(series, keys, n_folds, step, HOLDOUT, HOLDOUT,
                               interval_width=INTERVAL_WIDTH)
    ok = F.col("yhat_lower").isNotNull() & F.col("y").isNotNull()
    inside = ok & (F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))
    return scored.groupBy(*keys, "fold").agg(
        F.max("cutoff").alias("cutoff"), F.min("ds").alias("test_start"), F.max("ds").alias("test_end"),
        F.count(F.lit(1)).alias("n_test"), F.count("yhat").alias("n_scored"),
        F.avg("abs_error").alias("mae"), F.avg("pct_error").alias("mape"),
        F.count(F.when(inside, F.lit(1))).alias("n_covered"),
        F.first("status").alias("status"))


def forecast_rolling_origin(spark: SparkSession, root: str) -> DataFrame:
    """Backtests of total daily units from three cut-offs 30 rows apart, one row per fold.

    One 30-day holdout rests on one month; moving the origin back shows
    whether the accuracy holds across months.
    """
    return rolling_origin_frame(ser.daily_units(load_star(spark, root)), [])


def forecast_run(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The forecasting job: overall, category and backtest outputs in one new run folder.

    The fact is deduplicated once for all outputs; each output is materialised
    once in the checkpoint folder and then written, so its CSV and its row
    count agree. A rerun always gets a new folder.
    """
    star = lines_once(load_star(spark, root))
    folder = _run_folder(spark, out_root)
    outputs = {
        "forecast_results": (overall_forecast_frame(ser.daily_sales(star)), "date"),
        "category_forecast": (category_forecast_frame(star), ["category", "ds"]),
        "forecast_evaluation": (backtest_frame(star), "ds"),
    }
    counts = []
    evaluation = None
    for name, (df, order) in outputs.items():
        done = _checkpointed(spark, df)
        write_csv(done.orderBy(order), folder, name)
        counts.append((name, done.count()))
        if name == "forecast_evaluation":
            evaluation = done
    acc = _checkpointed(spark, accuracy_frame(evaluation))
    write_csv(acc, folder, "backtest_accuracy")
    counts.append(("backtest_accuracy", acc.count()))
    return spark.createDataFrame(counts, "output string, n_rows bigint")
