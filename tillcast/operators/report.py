"""Cluster reports: profiles, summaries, member lists, box-plot statistics, outliers.

Every report is a grouped aggregation over one row per store, so a report
costs one shuffle of store-sized data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_even
from ..functions.ordering import with_running_total

PROFILE_METRICS = ["revenue_per_day", "units_per_day", "avg_basket_size", "avg_basket_value",
                   "profit_margin", "total_stock", "n_products_sold"]

SUMMARY_METRICS = ["total_revenue", "total_units", "total_receipts", "revenue_per_day",
                   "units_per_day", "avg_basket_size", "avg_basket_value", "profit_margin",
                   "total_stock", "n_products_sold", "n_categories_sold"]

BOX_METRICS = ["revenue_per_day", "avg_basket_value", "profit_margin", "total_stock"]


def with_clusters(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Store features with the cluster of each labelled store (unlabelled stores drop)."""
    return features.join(labels.select("store_id", "cluster"), "store_id", "inner")


def cluster_profile(clustered: DataFrame) -> DataFrame:
    return clustered.groupBy("cluster").agg(
        *[F.avg(F.col(m).cast("double")).alias(m) for m in PROFILE_METRICS])


def cluster_summary(clustered: DataFrame) -> DataFrame:
    return clustered.groupBy("cluster").agg(
        F.count("store_id").alias("n_stores"),
        *[round_half_even(F.avg(F.col(m).cast("double")), 2).alias(m) for m in SUMMARY_METRICS])


def cluster_members(segments: DataFrame) -> DataFrame:
    """Store count and the ', '-joined store names per cluster, by name then store_id."""
    ordered = F.array_sort(F.collect_list(F.struct("store_name", "store_id")))
    return segments.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_stores"),
        F.array_join(F.transform(ordered, lambda s: s["store_name"]), ", ").alias("members"))


def unpivot(df: DataFrame, ids: list[str], metrics: list[str]) -> DataFrame:
    return df.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics]) \
        .unpivot(ids, metrics, "metric", "value")


def normalize_profile(profile: DataFrame) -> DataFrame:
    """Long profile with each metric min-max scaled across clusters."""
    long = unpivot(profile, ["cluster"], PROFILE_METRICS)
    w = Window.partitionBy("metric")
    lo, hi = F.min("value").over(w), F.max("value").over(w)
    return long.select("cluster", "metric", "value",
                       ((F.col("value") - lo) / (hi - lo + F.lit(1e-9))).alias("normalized"))


def cluster_category_mix(clustered: DataFrame) -> DataFrame:
    """Unweighted mean share of each category over the stores of each cluster."""
    shares = clustered.select("cluster", F.explode("cat_share").alias("category", "share"))
    return shares.groupBy("cluster", "category").agg(F.avg("share").alias("mean_share"))


#: Ranks that the estimated quartiles are read from: this many equal steps from 0 to 1.
RANK_STEPS = 1000


def _interpolated(value_at, n, p: float):
    """Quantile ``p`` of n sorted values between the two whose 0-based ranks enclose p * (n - 1)."""
    place = F.lit(p) * (n - 1)
    low = value_at(F.floor(place))
    return low + (place - F.floor(place)) * (value_at(F.ceil(place)) - low)


def _quartiles(values: DataFrame, approximate: bool) -> DataFrame:
    """q1, median and q3 per (cluster, metric), with the number of stores.

    Exact quartiles come from the global order of the distinct values, each with its number of stores:
    a value's ranks follow from the running total of those. So no task holds a whole cluster, nor all
    the stores that share one value. Estimated ones come from one quantile
    sketch per group, read at ``RANK_STEPS`` even ranks; up to that many stores each rank is exact.
    """
    keys = ["cluster", "metric"]
    stores = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_stores"), F.count("value").alias("n"))
    if approximate:
        ranks = F.array(*[F.lit(i / RANK_STEPS) for i in range(RANK_STEPS + 1)])
        sketch = values.groupBy(*keys).agg(F.percentile_approx("value", ranks, 20 * RANK_STEPS).alias("at"))

        def value_at(rank):
            step = F.round((rank + 0.5) / F.col("n") * RANK_STEPS).cast("int")
            return F.element_at("at", step + 1)

        return stores.join(sketch, keys).select(*keys, "n_stores", *[
            _interpolated(value_at, F.col("n"), p).alias(name)
            for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    counted = values.where("value is not null").groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("equal"))
    ranked = with_running_total(counted, [F.col(c) for c in (*keys, "value")], "equal", "upto")
    before = F.col("upto") - F.col("equal")
    firsts = ranked.groupBy(*keys).agg(F.min(before).alias("first"))
    placed = ranked.join(stores.join(firsts, keys), keys)

    def value_at(rank):
        place = rank + F.col("first")
        return F.max(F.when((place >= before) & (place < F.col("upto")), F.col("value")))

    return placed.groupBy(*keys, "n_stores", "n").agg(*[
        _interpolated(value_at, F.col("n"), p).alias(name)
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]).drop("n")


def cluster_box_stats(clustered: DataFrame, approximate: bool = False) -> DataFrame:
    """Quartiles (linear interpolation), whiskers and outlier counts per (cluster, metric)."""
    values = unpivot(clustered, ["store_id", "cluster"], BOX_METRICS)
    q = _quartiles(values, approximate)
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = values.join(q, ["cluster", "metric"])
    lo_fence = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi_fence = F.col("q3") + F.lit(1.5) * F.col("iqr")
    agg = j.groupBy("cluster", "metric").agg(
        F.first("n_stores").alias("n_stores"), F.first("q1").alias("q1"),
        F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(F.col("value") >= lo_fence, F.col("value"))).alias("_wl"),
        F.max(F.when(F.col("value") <= hi_fence, F.col("value"))).alias("_wh"),
        F.count(F.when((F.col("value") < lo_fence) | (F.col("value") > hi_fence), F.lit(1)))
        .alias("n_outliers"))
    return agg.select("cluster", "metric", "n_stores", "q1", "median", "q3",
                      F.least("_wl", "q1").alias("whisker_low"),
                      F.greatest("_wh", "q3").alias("whisker_high"), "n_outliers")


def cluster_outliers(clustered: DataFrame) -> DataFrame:
    """Stores beyond their cluster's 1.5-IQR fences, per metric and side."""
    values = unpivot(clustered, ["store_id", "cluster"], BOX_METRICS)
    q = _quartiles(values, approximate=False)
    j = values.join(q, ["cluster", "metric"])
    iqr = F.col("q3") - F.col("q1")
    side = (F.when(F.col("value") < F.col("q1") - F.lit(1.5) * iqr, F.lit("low"))
            .when(F.col("value") > F.col("q3") + F.lit(1.5) * iqr, F.lit("high")))
    return (j.select("store_id", "metric", "cluster", "value", side.alias("side"))
            .where(F.col("side").isNotNull()))


def formatted_summary(profile: DataFrame) -> DataFrame:
    """Display text: whole euros with grouping, units with one decimal, margin in percent.

    ``format_number`` rounds half-even on the exact double value; the margin
    is written without grouping.
    """
    return profile.select(
        "cluster",
        F.concat(F.lit("€"), F.format_number(F.col("revenue_per_day"), 0)).alias("revenue_text"),
        F.format_number(F.col("units_per_day"), 1).alias("units_text"),
        F.concat(F.regexp_replace(F.format_number(F.col("profit_margin"), 1), ",", ""), F.lit("%"))
        .alias("margin_text"))


def chart_data(clustered: DataFrame) -> DataFrame:
    """The numbers of the profile, category-mix and box charts in one labelled table.

    (chart, item, statistic, cluster, label, value, value_text).
    """
    profile = normalize_profile(cluster_profile(clustered)).select(
        F.lit("profile").alias("chart"), F.col("metric").alias("item"), F.lit("normalized").alias("statistic"),
        "cluster", F.col("metric").alias("label"), F.col("normalized").alias("value"),
        F.lit(None).cast("string").alias("value_text"))
    mix = cluster_category_mix(clustered).select(
        F.lit("category_mix"), "category", F.lit("mean_share"), "cluster", "category", "mean_share",
        F.format_string("%.1f%%", F.col("mean_share") * 100))
    box = cluster_box_stats(clustered).unpivot(
        ["cluster", "metric"], ["whisker_low", "q1", "median", "q3", "whisker_high"], "statistic", "value")
    box = box.select(F.lit("box"), "metric", "statistic", "cluster", F.initcap(F.translate("metric", "_", " ")),
                     "value", F.lit(None).cast("string"))
    return profile.unionAll(mix).unionAll(box)
