"""Forecasts that add up: the same total from whichever side it is summed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(forecasts: DataFrame, level: str = "level", ds: str = "ds", yhat: str = "yhat",
              weight: str = "weight", name: str = "yhat_coherent") -> DataFrame:
    """Add ``name``: forecasts changed as little as possible so that all levels have one sum per date.

    A level splits the whole into series, such as the stores or the categories; the total is a level of one
    series. The sum over all series of (new - old)^2 / weight is least. With S the sum of a level's forecasts
    and W that of its weights, the common sum is the mean of all S weighted by 1 / W, and each series takes a
    part of its level's gap in proportion to its weight. So forecasts that add up already don't change.
    Weights must be positive. Only one row per date and level is joined back.
    """
    sums = forecasts.groupBy(ds, level).agg(F.sum(yhat).alias("_sum"), F.sum(weight).alias("_weight"))
    common = sums.groupBy(ds).agg((F.sum(F.col("_sum") / F.col("_weight")) / F.sum(1 / F.col("_weight"))).alias("_common"))
    gaps = sums.join(common, ds).select(ds, level, ((F.col("_common") - F.col("_sum")) / F.col("_weight")).alias("_gap"))
    return forecasts.join(gaps, [ds, level]).withColumn(name, F.col(yhat) + F.col(weight) * F.col("_gap")).drop("_gap")
