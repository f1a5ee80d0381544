"""Store segmentation jobs: features, scaling, the k sweep, labels, projection and reports.

``segment`` runs the whole segmentation once: the feature table and the
scaled vectors are checkpointed (every k-means pass reads them), all k-means
runs of the sweep advance together, and one blocked silhouette pass scores
every k. The individual jobs below take what they need from it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ordering import with_position
from ..functions.timeutil import utc_date
from ..operators import features as feat
from ..operators import kmeans as km
from ..operators import pca as pc
from ..operators import report as rp
from ..operators import series as ser
from ..operators import forecast as fc
from ..operators.scaling import standardize
from ..operators.silhouette import silhouette_estimate, silhouette_values
from ..session import ensure_checkpoint_dir, work_folder
from ..sources.sink import new_run_folder, write_csv
from ..operators.lines import known_days
from ..sources.star import Star, load_star

MAX_K = 10
N_INIT = 10
SEED = 42
IDENTITY = ["store_id", "store_name", "city", "country", "location"]


class TooFewStores(ValueError):
    """Segmentation needs at least three stores to compare two or more clusters."""


@dataclass
class Segmentation:
    features: DataFrame
    z: DataFrame
    n_stores: int
    sweep: DataFrame
    best_k: int
    silhouette: float
    labels: DataFrame
    all_labels: DataFrame

    @cached_property
    def pca(self):
        """Loadings, eigenvalues, variance ratios and means of the z vectors, fitted on first use.

        Only the projection needs them, so jobs that report the sweep or the
        clusters never run the fit.
        """
        return pc.fit_pca(self.z)

    def segments(self) -> DataFrame:
        loadings, _, _, means = self.pca
        proj = pc.project(self.z, loadings, means)
        return (self.features.select(*IDENTITY)
                .join(self.labels.select("store_id", "cluster"), "store_id")
                .join(proj, "store_id")
                .select(*IDENTITY, "cluster", "pca1", "pca2"))

    def clustered(self) -> DataFrame:
        return rp.with_clusters(self.features, self.labels)


def _ckpt(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scaled_features(star: Star) -> tuple[DataFrame, DataFrame]:
    """The store feature table and its z vectors, both checkpointed.

    The vectors are re-read by every k-means pass, so they get as many
    partitions as the session has cores.
    """
    features = _ckpt(feat.store_features(star))
    z = _ckpt(standardize(feat.feature_matrix(features)))
    return features, z.coalesce(z.sparkSession.sparkContext.defaultParallelism)


def candidate_ks(n: int, max_k: int = MAX_K) -> list[int]:
    if n < 3:
        raise TooFewStores(f"{n} stores: segmentation needs at least 3")
    return list(range(2, min(max_k, n - 1) + 1))


def labels_by_k(all_labels: DataFrame, ks: list[int]) -> DataFrame:
    """(store_id, labels ARRAY<INT>) with one label per k, in the order of ``ks``."""
    ordered = F.array_sort(F.collect_list(F.struct("k", "cluster")))
    return all_labels.where(F.col("k").isin(ks)).groupBy("store_id").agg(
        F.transform(ordered, lambda s: s["cluster"]).alias("labels"))


def sweep_scores(z: DataFrame, all_labels: DataFrame, ks: list[int], n: int,
                 approximate: bool = False) -> dict[int, float]:
    labelled = labels_by_k(all_labels, ks)
    values = silhouette_estimate(z, labelled) if approximate else silhouette_values(z, labelled, n)
    rows = values.groupBy("q").agg(F.avg("s").alias("s")).collect()
    return {ks[r["q"]]: float(r["s"]) for r in rows}


def segment(star: Star, max_k: int = MAX_K, n_init: int = N_INIT, seed: int = SEED,
            approximate: bool = False) -> Segmentation:
    """Features, scaling, the k sweep and the chosen labels; the projection is fitted on demand."""
    spark = star.fact_sales.sparkSession
    features, z = scaled_features(star)
    n = z.count()
    ks = candidate_ks(n, max_k)
    all_labels, inertia, _ = km.kmeans_sweep(z, ks, n_init, seed)
    all_labels = _ckpt(all_labels)
    sil = sweep_scores(z, all_labels, ks, n, approximate)
    rows = [(k, float(inertia[k]), sil.get(k)) for k in ks]
    sweep = spark.createDataFrame(rows, "k int, inertia double, silhouette double")
    best = sorted(rows, key=lambda r: (-(r[2] if r[2] is not None else -2.0), r[0]))[0]
    labels = all_labels.where(F.col("k") == best[0]).select("store_id", "cluster", "distance")
    return Segmentation(features, z, n, sweep, best[0], best[2], labels, all_labels)


def _segment(spark: SparkSession, root: str, **kw) -> Segmentation:
    return segment(load_star(spark, root), **kw)


def _clustered(spark: SparkSession, root: str, labels: DataFrame | None) -> DataFrame:
    """Store features with their clusters.

    Reports take the clusters from ``labels`` (store_id, cluster), such as the stored result of
    ``store_segmentation``; without them they run a segmentation of their own.
    """
    if labels is None:
        return _segment(spark, root).clustered()
    return rp.with_clusters(feat.store_features(load_star(spark, root)), labels)


def standardize_features(spark, root):
    """Z-scored feature vectors per store."""
    return scaled_features(load_star(spark, root))[1]


def kmeans_assign(spark, root, k: int = 3):
    """Best-of-10 k-means labels and distances for a given k."""
    _, z = scaled_features(load_star(spark, root))
    n = z.count()
    if not 2 <= k < n:
        raise ValueError(f"k is {k}; it must be from 2 to {n - 1}, one less than the number of stores")
    labels, _, _ = km.kmeans_sweep(z, [k], N_INIT, SEED)
    return labels.select("store_id", "cluster", "distance")


def kmeans_from_centroids(spark, root, k: int = 4):
    """Deterministic k-means from the first k stores by store_id."""
    _, z = scaled_features(load_star(spark, root))
    return km.kmeans_from_centroids(z, k)


def store_silhouette(spark, root):
    """Silhouette of every store under the chosen segmentation."""
    seg = _segment(spark, root)
    labelled = seg.labels.select("store_id", F.array("cluster").alias("labels"))
    return silhouette_values(seg.z, labelled, seg.n_stores).select("store_id", "cluster", "a", "b", "s")


def approx_silhouette(spark, root):
    """Mean silhouette estimated from a sample of stores; k is chosen by estimates too."""
    seg = _segment(spark, root, approximate=True)
    labelled = seg.labels.select("store_id", F.array("cluster").alias("labels"))
    est = silhouette_estimate(seg.z, labelled)
    return est.groupBy().agg(F.avg("s").alias("silhouette"), F.count(F.lit(1)).alias("n_scored"))


def k_sweep(spark, root):
    """Inertia and mean silhouette for each candidate k."""
    return _segment(spark, root).sweep


def approx_k_sweep(spark, root):
    """Inertia and estimated mean silhouette for each candidate k."""
    return _segment(spark, root, approximate=True).sweep


def best_k(spark, root):
    """The chosen number of clusters, its silhouette and the number of candidates."""
    seg = _segment(spark, root)
    return seg.sweep.groupBy().agg(F.count(F.lit(1)).cast("int").alias("n_candidates")).select(
        F.lit(seg.best_k).cast("int").alias("best_k"), F.lit(seg.silhouette).alias("silhouette"),
        "n_candidates")


def store_segmentation(spark, root, out_root: str | None = None):
    """Segments with identity columns, cluster and 2-D projection; writes the two CSVs."""
    seg = _segment(spark, root)
    segments = _ckpt(seg.segments())
    folder = new_run_folder(spark, out_root or _default_out(spark))
    write_csv(assignments_frame(segments).drop("position").orderBy("cluster", "store_name", "store_id"),
              folder, "store_assignments")
    write_csv(rp.cluster_summary(seg.clustered()).orderBy("cluster"), folder, "cluster_summary")
    return segments


def _default_out(spark) -> str:
    return work_folder(spark, "segmentation_runs")


def pca_project(spark, root):
    seg = _segment(spark, root)
    return seg.segments().select("store_id", "store_name", "cluster", "pca1", "pca2")


def pca_variance(spark, root):
    """Eigenvalue and explained-variance ratio of the first two components."""
    _, z = scaled_features(load_star(spark, root))
    _, eigen, ratios, _ = pc.fit_pca(z)
    rows = [(i + 1, float(eigen[i]), float(ratios[i])) for i in range(min(2, len(eigen)))]
    return spark.createDataFrame(rows, "component int, variance double, variance_ratio double")


def assignments_frame(segments: DataFrame) -> DataFrame:
    order = [F.col("cluster").asc(), F.col("store_name").asc_nulls_last(), F.col("store_id").asc()]
    ranked = with_position(segments.select(*IDENTITY, "cluster"), order)
    return ranked.select("position", *IDENTITY, "cluster")


def store_assignments(spark, root):
    return assignments_frame(_segment(spark, root).segments())


def cluster_members(spark, root):
    return rp.cluster_members(_segment(spark, root).segments())


def cluster_profile(spark, root, labels: DataFrame | None = None):
    return rp.cluster_profile(_clustered(spark, root, labels))


def normalize_profile(spark, root, labels: DataFrame | None = None):
    return rp.normalize_profile(rp.cluster_profile(_clustered(spark, root, labels)))


def cluster_summary(spark, root, labels: DataFrame | None = None):
    return rp.cluster_summary(_clustered(spark, root, labels))


def formatted_cluster_summary(spark, root, labels: DataFrame | None = None):
    return rp.formatted_summary(rp.cluster_profile(_clustered(spark, root, labels)))


def cluster_category_mix(spark, root, labels: DataFrame | None = None):
    return rp.cluster_category_mix(_clustered(spark, root, labels))


def cluster_box_stats(spark, root, labels: DataFrame | None = None):
    return rp.cluster_box_stats(_clustered(spark, root, labels))


def approx_cluster_box_stats(spark, root, labels: DataFrame | None = None):
    return rp.cluster_box_stats(_clustered(spark, root, labels), approximate=True)


def segmentation_chart_data(spark, root, labels: DataFrame | None = None):
    """What a dashboard needs to draw the segmentation's charts."""
    return rp.chart_data(_ckpt(_clustered(spark, root, labels)))


def cluster_outliers(spark, root, labels: DataFrame | None = None):
    return rp.cluster_outliers(_clustered(spark, root, labels))


def cluster_daily_units_frame(star: Star, labels: DataFrame) -> DataFrame:
    days = ser.store_day_sales(star)
    return (days.join(labels.select("store_id", "cluster"), "store_id", "inner")
            .groupBy("cluster", "ds")
            .agg(F.sum("units_sold").cast("bigint").alias("units_sold"),
                 F.count(F.lit(1)).alias("n_stores")))


def cluster_daily_units(spark, root, labels: DataFrame | None = None):
    """Units per day of each cluster."""
    star = load_star(spark, root)
    return cluster_daily_units_frame(star, segment(star).labels if labels is None else labels)


def cluster_forecast(spark, root, labels: DataFrame | None = None):
    """A 90-day units forecast per cluster, each cluster's series fitted alone."""
    daily = cluster_daily_units(spark, root, labels).select("cluster", "ds", "units_sold")
    out = fc.forecast_series(daily, ["cluster"], 90, y="units_sold")
    return out.select("cluster", "ds", "y", "yhat", "yhat_lower", "yhat_upper")


def segmentation_run(spark, root, out_root: str | None = None):
    """The segmentation job: features and scaling once, then both outputs in a new run folder."""
    seg = _segment(spark, root)
    segments = _ckpt(seg.segments())
    summary = _ckpt(rp.cluster_summary(seg.clustered()))
    folder = new_run_folder(spark, out_root or _default_out(spark))
    write_csv(assignments_frame(segments).drop("position").orderBy("cluster", "store_name", "store_id"),
              folder, "store_assignments")
    write_csv(summary.orderBy("cluster"), folder, "cluster_summary")
    rows = [("store_assignments", segments.count(), seg.best_k, seg.silhouette),
            ("cluster_summary", summary.count(), seg.best_k, seg.silhouette)]
    return spark.createDataFrame(rows, "output string, n_rows bigint, best_k int, silhouette double")


SNAPSHOT_LAG_DAYS = 365


def snapshot(star: Star, cutoff) -> Star:
    """The sales as they stood at the end of ``cutoff``: lines of days up to it that had been loaded.

    Lines whose day is unknown cannot be placed in time and are left out, as are lines
    loaded later; the dimensions are kept whole. Stock counts exist for recent days only,
    so they are left out of every snapshot: all of them have the same features.
    """
    days = star.dim_date.where(F.col("full_date") <= F.lit(cutoff)).select("date_id")
    known = star.fact_sales.where(utc_date(F.col("loaded_at")) <= F.lit(cutoff))
    return Star(
        fact_sales=known.join(days, "date_id", "left_semi"),
        fact_inventory=star.fact_inventory.where(F.lit(False)),
        dim_store=star.dim_store, dim_product=star.dim_product, dim_date=star.dim_date)


def last_sales_day(star: Star):
    """The latest calendar day with a sales line (one value)."""
    return (star.fact_sales.join(known_days(star.dim_date), "date_id", "inner")
            .agg(F.max("full_date").alias("d")).first()["d"])


def transitions_frame(earlier: Segmentation, later: Segmentation, cutoff) -> DataFrame:
    """Stores per (earlier cluster, later cluster), with the share of the earlier cluster.

    Cluster numbers of two runs are not aligned, so the result is the full
    cross-tabulation: how each earlier segment splits across the later ones.
    A store without sales by the cut-off has a NULL earlier cluster.
    """
    pairs = (earlier.labels.select("store_id", F.col("cluster").alias("earlier_cluster"))
             .join(later.labels.select("store_id", F.col("cluster").alias("later_cluster")),
                   "store_id", "full"))
    counts = pairs.groupBy("earlier_cluster", "later_cluster").agg(
        F.count(F.lit(1)).alias("n_stores"))
    w = Window.partitionBy("earlier_cluster")
    return counts.select(
        F.lit(cutoff).alias("snapshot_date"),
        F.lit(earlier.best_k).cast("int").alias("earlier_k"), "earlier_cluster",
        F.lit(later.best_k).cast("int").alias("later_k"), "later_cluster", "n_stores",
        (F.col("n_stores") / F.sum("n_stores").over(w)).alias("share_of_earlier"))


def cluster_transitions(spark, root, lag_days: int = SNAPSHOT_LAG_DAYS):
    """How stores move between segments from a snapshot ``lag_days`` before the last sale to now.

    Both segmentations run the full pipeline (features, sweep, chosen k) on
    their own data; only the label tables meet, in one join on store_id.
    """
    star = load_star(spark, root)
    cutoff = last_sales_day(star) - dt.timedelta(days=lag_days)
    earlier = segment(snapshot(star, cutoff))
    later = segment(snapshot(star, dt.date.max))
    return transitions_frame(earlier, later, cutoff)
