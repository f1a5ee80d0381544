"""Daily sales series and the panels the forecasts run on.

Each series keeps the population its use needs: the revenue series needs a
known price, the backtest series takes every line with a known day, the
category panel every line with a known product and day. The populations are
never shared through one pre-filtered fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.star import Star
from .lines import dedupe_lines, known_days, priced_products

MONEY = "decimal(38,2)"


def daily_sales(star: Star) -> DataFrame:
    """Units and revenue per day over priced lines; days without lines are absent."""
    lines = dedupe_lines(star.fact_sales).select("line_id", "date_id", "product_id", "units_sold")
    products = priced_products(star.dim_product).select("product_id", "price")
    return (lines.join(products, "product_id", "inner")
            .join(known_days(star.dim_date), "date_id", "inner")
            .groupBy(F.col("full_date").alias("ds"))
            .agg(F.sum("units_sold").cast("bigint").alias("units_sold"),
                 F.sum(F.col("units_sold") * F.col("price")).cast(MONEY).alias("revenue")))


def daily_units(star: Star) -> DataFrame:
    """Units per day over every line with a known day (no product or store filter)."""
    lines = dedupe_lines(star.fact_sales).select("line_id", "date_id", "units_sold")
    return (lines.join(known_days(star.dim_date), "date_id", "inner")
            .groupBy(F.col("full_date").alias("ds"))
            .agg(F.sum("units_sold").cast("bigint").alias("y")))


def daily_category_units(star: Star) -> DataFrame:
    """Units per day and category, the NULL category kept as its own group."""
    lines = dedupe_lines(star.fact_sales).select("line_id", "date_id", "product_id", "units_sold")
    return (lines.join(star.dim_product.select("product_id", "category"), "product_id", "inner")
            .join(known_days(star.dim_date), "date_id", "inner")
            .groupBy(F.col("full_date").alias("ds"), "category")
            .agg(F.sum("units_sold").cast("bigint").alias("units_sold")))


def store_day_sales(star: Star) -> DataFrame:
    """Units, priced revenue, lines and distinct receipts per known store and day."""
    lines = dedupe_lines(star.fact_sales).select("line_id", "date_id", "store_id", "product_id",
                                                 "receipt", "units_sold")
    prices = priced_products(star.dim_product).select("product_id", "price")
    return (lines.join(star.dim_store.select("store_id"), "store_id", "inner")
            .join(known_days(star.dim_date), "date_id", "inner")
            .join(prices, "product_id", "left")
            .groupBy("store_id", F.col("full_date").alias("ds"))
            .agg(F.sum("units_sold").cast("bigint").alias("units_sold"),
                 F.sum(F.col("units_sold") * F.col("price")).cast(MONEY).alias("revenue"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("receipt").alias("n_receipts")))


def category_series(star: Star) -> DataFrame:
    """The non-NULL categories of the category panel, as (category, ds, y)."""
    return (daily_category_units(star).where(F.col("category").isNotNull())
            .select("category", "ds", F.col("units_sold").alias("y")))


def store_series(star: Star) -> DataFrame:
    """Each known store's daily units, as (store_id, ds, y)."""
    lines = dedupe_lines(star.fact_sales).select("line_id", "date_id", "store_id", "units_sold")
    return (lines.join(star.dim_store.select("store_id"), "store_id", "inner")
            .join(known_days(star.dim_date), "date_id", "inner")
            .groupBy("store_id", F.col("full_date").alias("ds"))
            .agg(F.sum("units_sold").cast("bigint").alias("y")))


def store_category_series(star: Star) -> DataFrame:
    """Daily units per (known store, non-NULL category), as (store_id, category, ds, y)."""
    lines = dedupe_lines(star.fact_sales).select("line_id", "date_id", "store_id", "product_id",
                                                 "units_sold")
    products = star.dim_product.where(F.col("category").isNotNull()).select("product_id", "category")
    return (lines.join(star.dim_store.select("store_id"), "store_id", "inner")
            .join(products, "product_id", "inner")
            .join(known_days(star.dim_date), "date_id", "inner")
            .groupBy("store_id", "category", F.col("full_date").alias("ds"))
            .agg(F.sum("units_sold").cast("bigint").alias("y")))


def series_extent(total: DataFrame, categories: DataFrame) -> DataFrame:
    """Days, first and last day of the total series and of each non-NULL category."""
    tot = total.groupBy().agg(F.count(F.lit(1)).alias("n_days"), F.min("ds").alias("first_ds"),
                              F.max("ds").alias("last_ds"))
    tot = tot.select(F.lit("total").alias("series"), F.lit(None).cast("string").alias("category"),
                     "n_days", "first_ds", "last_ds")
    cat = (categories.where(F.col("category").isNotNull()).groupBy("category")
           .agg(F.count(F.lit(1)).alias("n_days"), F.min("ds").alias("first_ds"),
                F.max("ds").alias("last_ds"))
           .select(F.lit("category").alias("series"), "category", "n_days", "first_ds", "last_ds"))
    return tot.unionByName(cat)


def distinct_categories(panel: DataFrame, column: str = "category") -> DataFrame:
    """Sorted distinct non-NULL categories with their 1-based code-point rank.

    The distinct values are few; the rank window runs over that small set.
    """
    cats = panel.where(F.col(column).isNotNull()).select(F.col(column).alias("category")).distinct()
    w = Window.orderBy("category")
    return cats.select("category", F.row_number().over(w).cast("int").alias("position"),
                       F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("n_categories"))


def holdout_split(series: DataFrame, keys: list[str], n_test: int = 30,
                  ds: str = "ds") -> DataFrame:
    """Tag the last ``n_test`` rows of each series by date as 'test', the rest 'train'.

    Rows, not calendar days: with gaps the test rows reach further back. Each
    window partition is one series, which holds one row per day.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(ds).desc()) if keys else Window.orderBy(F.col(ds).desc())
    return series.withColumn("split", F.when(F.row_number().over(w) <= n_test, F.lit("test"))
                             .otherwise(F.lit("train")))


def future_dates(series: DataFrame, keys: list[str], horizon: int = 90, ds: str = "ds") -> DataFrame:
    """Per series: its observed days plus the ``horizon`` calendar days after its last day."""
    hist = series.select(*keys, ds).distinct().withColumn("is_history", F.lit(True))
    last = series.groupBy(*keys).agg(F.max(ds).alias("_last"))
    fut = last.select(*keys, F.explode(F.sequence(F.date_add("_last", 1),
                                                  F.date_add("_last", horizon))).alias(ds),
                      F.lit(False).alias("is_history"))
    return hist.unionByName(fut)
