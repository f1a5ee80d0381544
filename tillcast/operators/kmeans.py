"""k-means over a DataFrame of points, many runs at once.

Points are ``(store_id, z ARRAY<DOUBLE>)``. A *run* is one (k, start) pair.
All runs advance together: each Lloyd pass is one Spark job in which every
partition assigns its points to the nearest centre of every run (NumPy on an
Arrow batch) and emits per-(run, cluster) partial sums; Spark adds them up.
Only the centres travel through the driver: at most runs x k x d numbers.

Seeding is k-means++: the first centre of a run is a uniformly random
point, each further one is drawn with probability proportional to the squared
distance from the nearest chosen centre. The draw is an exponential race
(key = -log(u) / D^2, least key wins) with ``u`` a hash of (seed, run, step,
store_id), so every partition finds its own candidate and one aggregation
picks the winner; the result does not depend on partitioning or row order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.hashing import uniform

#: Coordinate differences held at once, whatever the number of points: 4 MB.
DIFFERENCES = 1 << 19


def _matrix(pdf: pd.DataFrame, column: str = "z") -> np.ndarray:
    values = pdf[column].to_list()
    if not values:
        return np.empty((0, 0))
    return np.asarray(np.vstack(values), dtype=float)


def sq_distances(X: np.ndarray, C: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances (rows of X to rows of C), exact per coordinate."""
    out = np.empty((X.shape[0], C.shape[0]))
    step = max(1, DIFFERENCES // max(1, C.size))
    for s in range(0, X.shape[0], step):
        diff = X[s:s + step, None, :] - C[None, :, :]
        np.einsum("ijk,ijk->ij", diff, diff, out=out[s:s + step])
    return out


def nearest(X: np.ndarray, centers: list[np.ndarray]) -> list[np.ndarray]:
    """For each set of centres, the index of every row's nearest one, ties to the lower index.

    One matrix product ranks the centres of all sets; rows whose first two lie within its rounding
    error are settled by ``sq_distances``.
    """
    stacked = np.vstack(centers)
    half = np.einsum("ij,ij->i", stacked, stacked) / 2
    ends = np.cumsum([len(C) for C in centers])
    labels = [np.empty(len(X), np.int64) for _ in centers]
    reach = np.sqrt(2 * half.max())
    step = max(1, DIFFERENCES // len(stacked))
    for s in range(0, len(X), step):
        part = X[s:s + step]
        ranks = half - part @ stacked.T
        size = np.sqrt(np.einsum("ij,ij->i", part, part)) + reach
        error = 4 * (X.shape[1] + 2) * np.finfo(float).eps * size * size
        for C, end, out in zip(centers, ends, labels):
            own = ranks[:, end - len(C):end]
            lab = own.argmin(axis=1)
            least = own[np.arange(len(lab)), lab]
            close = np.flatnonzero((own <= (least + error)[:, None]).sum(axis=1) > 1)
            if len(close):
                lab[close] = sq_distances(part[close], C).argmin(axis=1)
            out[s:s + step] = lab
    return labels


@dataclass
class Run:
    run: int
    k: int
    start: int
    centers: np.ndarray | None = None
    prev: np.ndarray | None = None
    passes: int = 0
    converged: bool = False
    inertia: float | None = None
    empty: int = 0

    @property
    def assigning(self) -> np.ndarray:
        """The centres that produced the final assignment."""
        return self.centers if self.converged else self.prev


_SEED_SCHEMA = T.StructType([
    T.StructField("run", T.IntegerType()), T.StructField("key", T.DoubleType()),
    T.StructField("store_id", T.LongType()), T.StructField("z", T.ArrayType(T.DoubleType()))])

_PASS_SCHEMA = T.StructType([
    T.StructField("run", T.IntegerType()), T.StructField("cluster", T.IntegerType()),
    T.StructField("pos", T.IntegerType()), T.StructField("v", T.DoubleType())])

# Special positions of a pass row: the count and the sum of squared distances to
# the assigning centre; 0..d-1 are sums.
_N, _SQ = -2, -1


def _seed_step(points: DataFrame, runs: list[Run], step: int, seed: int) -> dict[int, np.ndarray]:
    """Draw centre number ``step`` for every run that needs one; returns run -> point."""
    need = [(r.run, r.k, r.centers) for r in runs if r.k > step]

    def draw(batches):
        best: dict[int, tuple] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            X = _matrix(pdf)
            ids = pdf["store_id"].to_numpy(dtype=np.int64)
            for run, _, centers in need:
                u = uniform(ids, seed, run, step)
                if step == 0:
                    key = -np.log(u)
                else:
                    d2 = sq_distances(X, centers).min(axis=1)
                    with np.errstate(divide="ignore"):
                        key = np.where(d2 > 0, -np.log(u) / d2, np.inf)
                i = int(np.lexsort((ids, key))[0])
                cand = (float(key[i]), int(ids[i]), X[i].tolist())
                if run not in best or (cand[0], cand[1]) < (best[run][0], best[run][1]):
                    best[run] = cand
        rows = [(run, k, i, z) for run, (k, i, z) in best.items()]
        yield pd.DataFrame(rows, columns=["run", "key", "store_id", "z"])

    won = (points.mapInPandas(draw, _SEED_SCHEMA)
           .groupBy("run").agg(F.min(F.struct("key", "store_id", "z")).alias("w"))
           .select("run", "w.z").collect())
    return {r["run"]: np.asarray(r["z"], dtype=float) for r in won}


def _lloyd_pass(points: DataFrame, runs: list[Run]) -> dict[int, dict]:
    """One assignment pass for the active runs: per-cluster counts and sums.

    Each partition emits one long row per (run, cluster, position); a single
    aggregation adds the partitions up, and its result (runs x k x (d + 2)
    numbers) is all that reaches the driver.
    """
    active = [(r.run, r.centers) for r in runs]

    def assign(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            X = _matrix(pdf)
            d = X.shape[1]
            frames = []
            for (run, centers), lab in zip(active, nearest(X, [C for _, C in active])):
                k = centers.shape[0]
                gap = X - centers[lab]
                near = np.einsum("ij,ij->i", gap, gap)
                cells = lab[:, None] * d + np.arange(d)
                sums = np.bincount(cells.ravel(), weights=X.ravel(), minlength=k * d).reshape(k, d)
                block = np.column_stack([np.bincount(lab, minlength=k).astype(float),
                                         np.bincount(lab, weights=near, minlength=k), sums])
                frames.append(pd.DataFrame({
                    "run": np.int32(run),
                    "cluster": np.repeat(np.arange(k, dtype=np.int32), d + 2),
                    "pos": np.tile(np.arange(-2, d, dtype=np.int32), k),
                    "v": block.reshape(-1)}))
            if frames:
                yield pd.concat(frames, ignore_index=True)

    rows = (points.mapInPandas(assign, _PASS_SCHEMA)
            .groupBy("run", "cluster", "pos").agg(F.sum("v").alias("v")).collect())
    result: dict[int, dict] = {}
    for r in rows:
        e = result.setdefault(r["run"], {"n": {}, "sq": 0.0, "s": {}})
        pos, v, c = r["pos"], r["v"], r["cluster"]
        if pos == _N:
            e["n"][c] = int(round(v))
        elif pos == _SQ:
            e["sq"] += v
        else:
            e["s"].setdefault(c, {})[pos] = v
    return result


def run_kmeans(points: DataFrame, runs: list[Run], seed: int | None, max_iter: int = 300) -> list[Run]:
    """Seed (unless centres are given) and iterate every run to convergence or ``max_iter``.

    A pass assigns each point to its nearest current centre (ties to the lower
    index) and moves each centre to the mean of its points; a centre without
    points stays put. A run stops after a pass that changes no assignment.
    """
    if any(r.centers is None for r in runs):
        chosen: dict[int, list[np.ndarray]] = {r.run: [] for r in runs}
        max_k = max(r.k for r in runs)
        for step in range(max_k):
            for r in runs:
                if chosen[r.run]:
                    r.centers = np.vstack(chosen[r.run])
            picks = _seed_step(points, runs, step, seed)
            for run, z in picks.items():
                chosen[run].append(z)
        for r in runs:
            r.centers = np.vstack(chosen[r.run])
    live = list(runs)
    while live:
        stats = _lloyd_pass(points, live)
        still = []
        for r in live:
            st = stats[r.run]
            r.passes += 1
            new = r.centers.copy()
            d = r.centers.shape[1]
            for c, n in st["n"].items():
                if n > 0:
                    vec = np.zeros(d)
                    for pos, v in st["s"][c].items():
                        vec[pos] = v
                    new[c] = vec / n
            r.empty = sum(st["n"].get(c, 0) == 0 for c in range(len(new)))
            # Unchanged assignments give the means that they came from, up to rounding.
            if r.prev is not None and np.allclose(new, r.centers, rtol=1e-10, atol=1e-12):
                r.converged = True
                r.inertia = st["sq"]
                continue
            if r.passes >= max_iter:
                r.inertia = _inertia_about_means(st, r.centers, new)
                r.prev, r.centers = r.centers, new
                continue
            r.prev, r.centers = r.centers, new
            still.append(r)
        live = still
    return runs


def _inertia_about_means(st: dict, assigned: np.ndarray, means: np.ndarray) -> float:
    """Sum of squares about the cluster means from sums about the assigning centres.

    For each cluster, sum ||x - a||^2 = sum ||x - mean||^2 + n ||mean - a||^2.
    """
    total = st["sq"]
    for c, n in st["n"].items():
        if n > 0:
            gap = means[c] - assigned[c]
            total -= n * float(gap @ gap)
    return max(total, 0.0)


_LABEL_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()), T.StructField("k", T.IntegerType()),
    T.StructField("raw_cluster", T.IntegerType()), T.StructField("distance", T.DoubleType())])


def assign_labels(points: DataFrame, centers_by_k: dict[int, np.ndarray],
                  means_by_k: dict[int, np.ndarray] | None = None) -> DataFrame:
    """Nearest-centre labels for each k, with the distance to the label's cluster mean.

    ``means_by_k`` defaults to the assigning centres, which are the cluster
    means once a run has converged.
    """
    means_by_k = means_by_k or centers_by_k
    items = [(k, C, means_by_k[k]) for k, C in sorted(centers_by_k.items())]

    def label(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            X = _matrix(pdf)
            ids = pdf["store_id"].to_numpy(dtype=np.int64)
            frames = []
            for k, C, M in items:
                lab = sq_distances(X, C).argmin(axis=1)
                gap = X - M[lab]
                frames.append(pd.DataFrame({"store_id": ids, "k": k, "raw_cluster": lab.astype(np.int32),
                                            "distance": np.sqrt(np.einsum("ij,ij->i", gap, gap))}))
            yield pd.concat(frames, ignore_index=True)

    return points.mapInPandas(label, _LABEL_SCHEMA)


def renumber(labels: DataFrame) -> DataFrame:
    """Number clusters 0..k-1 by size descending, ties by least member store_id.

    The ranking runs on one row per (k, cluster); the mapping is joined back
    as a broadcast of at most the sum of k rows.
    """
    sizes = labels.groupBy("k", "raw_cluster").agg(F.count(F.lit(1)).alias("_n"),
                                                    F.min("store_id").alias("_first"))
    w = Window.partitionBy("k").orderBy(F.col("_n").desc(), F.col("_first"))
    mapping = sizes.select("k", "raw_cluster", (F.row_number().over(w) - 1).cast("int").alias("cluster"))
    return labels.join(F.broadcast(mapping), ["k", "raw_cluster"]).drop("raw_cluster")


def kmeans_sweep(points: DataFrame, ks: list[int], n_init: int = 10, seed: int = 42,
                 max_iter: int = 300) -> tuple[DataFrame, dict[int, float], dict[int, np.ndarray]]:
    """Best-of-``n_init`` k-means for every k at once.

    Returns the labels (store_id, k, cluster, distance) of each k's run with
    the least within-cluster sum of squares, that inertia per k, and the
    final centres per k.
    """
    runs = [Run(run=i, k=k, start=s) for i, (k, s) in enumerate((k, s) for k in ks for s in range(n_init))]
    run_kmeans(points, runs, seed, max_iter)
    best: dict[int, Run] = {}
    for r in runs:
        # A run that lost a cluster counts only if every run did.
        b = best.get(r.k)
        if b is None or r.empty < b.empty or (
                r.empty == b.empty and r.inertia < b.inertia - 1e-12 * max(1.0, abs(b.inertia))):
            best[r.k] = r
    assigning = {k: r.assigning for k, r in best.items()}
    means = {k: r.centers for k, r in best.items()}
    labels = renumber(assign_labels(points, assigning, means))
    return labels, {k: r.inertia for k, r in best.items()}, means


def kmeans_from_centroids(points: DataFrame, k: int = 4, max_iter: int = 300) -> DataFrame:
    """k-means started from the points of the k smallest store_ids; (store_id, cluster, iterations)."""
    first = points.orderBy("store_id").limit(k).collect()
    start = np.vstack([np.asarray(r["z"], dtype=float) for r in first])
    run = Run(run=0, k=start.shape[0], start=0, centers=start)
    run_kmeans(points, [run], None, max_iter)
    labels = assign_labels(points, {run.k: run.assigning}, {run.k: run.centers})
    return labels.select("store_id", F.col("raw_cluster").alias("cluster"),
                         F.lit(run.passes).cast("int").alias("iterations"))
