"""Derived tables kept current by the line stream, and nightly-load merges.

Each builder turns the stored lines of some days into that days' rows, the
same rows the batch jobs compute over all history, restricted to those days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeutil import utc_midnight_micros
from ..operators import lines as ln
from ..operators import series as ser
from ..session import path_exists
from ..sources.star import Star
from .lines import DerivedTable, LineStore, read_table

ON_TIME_DAYS = 7


def _star_with(star: Star, lines: DataFrame) -> Star:
    return Star(fact_sales=lines, fact_inventory=star.fact_inventory, dim_store=star.dim_store,
                dim_product=star.dim_product, dim_date=star.dim_date)


def _by_day(rows: DataFrame, star: Star) -> DataFrame:
    """Attach the date_id partition key to rows keyed by ``ds``."""
    days = star.dim_date.where(F.col("full_date").isNotNull()).select(
        "date_id", F.col("full_date").alias("ds"))
    return rows.join(days, "ds")


def daily_sales_table(star: Star) -> DerivedTable:
    return DerivedTable("daily_sales", lambda lines: _by_day(ser.daily_sales(_star_with(star, lines)), star))


def category_units_table(star: Star) -> DerivedTable:
    return DerivedTable("daily_category_units",
                        lambda lines: _by_day(ser.daily_category_units(_star_with(star, lines)), star))


def store_day_table(star: Star) -> DerivedTable:
    return DerivedTable("store_day_sales",
                        lambda lines: _by_day(ser.store_day_sales(_star_with(star, lines)), star))


def deadline(ds: str, allowance_days: int) -> Column:
    """When a day stops taking lines, in microseconds since the epoch."""
    return utc_midnight_micros(F.date_add(ds, 1 + allowance_days))


def on_time_units(lines: DataFrame, star: Star, allowance_days: int = ON_TIME_DAYS) -> DataFrame:
    """Per sale day: units and count of lines loaded within the allowance, and the count of later lines.

    A line is too late when ``loaded_at`` is more than ``allowance_days``
    after the end of its sale day; this depends on the line alone.
    """
    days = ln.known_days(star.dim_date)
    j = ln.dedupe_lines(lines).join(days, "date_id")
    late = F.unix_micros("loaded_at") > deadline("full_date", allowance_days)
    return j.groupBy("date_id", F.col("full_date").alias("ds")).agg(
        F.sum(F.when(~late, F.col("units_sold"))).cast("bigint").alias("y"),
        F.count(F.when(~late, F.lit(1))).alias("n_taken"),
        F.count(F.when(late, F.lit(1))).alias("n_dropped"))


def on_time_table(star: Star) -> DerivedTable:
    return DerivedTable("daily_units_on_time", lambda lines: on_time_units(lines, star))


CLOSED_DAYS = "daily_units_closed"


def close_days(spark: SparkSession, store: LineStore, batch: DataFrame, allowance_days: int = ON_TIME_DAYS) -> None:
    """After a batch: store the units of each day whose allowance has passed by now, once and for all.

    The latest ``loaded_at`` of the batch tells the time. Repeating a batch finds its days closed.
    """
    now = batch.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    path = store.table_path(CLOSED_DAYS)
    if now is None or not path_exists(spark, store.table_path("daily_units_on_time")):
        return
    open_days = read_table(spark, store, "daily_units_on_time").select("ds", "y", "n_taken")
    if path_exists(spark, path):
        open_days = open_days.join(spark.read.parquet(path), "ds", "left_anti")
    due = open_days.where(deadline("ds", allowance_days) < now)
    due.coalesce(1).write.mode("append").parquet(path)


def daily_units_on_time(spark: SparkSession, store: LineStore) -> DataFrame:
    """(ds, y, n_dropped): closed days keep their units, and lines that came after count as dropped."""
    days = read_table(spark, store, "daily_units_on_time")
    if not path_exists(spark, store.table_path(CLOSED_DAYS)):
        return days.select("ds", "y", "n_dropped")
    closed = read_table(spark, store, CLOSED_DAYS).select(
        "ds", F.col("y").alias("final_y"), F.col("n_taken").alias("final_taken"))
    is_closed = F.col("final_taken").isNotNull()
    return days.join(closed, "ds", "left").select(
        "ds", F.when(is_closed, F.col("final_y")).otherwise(F.col("y")).alias("y"),
        (F.col("n_dropped") + F.when(is_closed, F.col("n_taken") - F.col("final_taken")).otherwise(0)).alias("n_dropped"))


def final(spark: SparkSession, store: LineStore, name: str, columns: list[str]) -> DataFrame:
    return read_table(spark, store, name).select(*columns)
