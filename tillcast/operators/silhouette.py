"""Silhouette scores with Euclidean distance, exact or estimated.

Exact: the stores are hashed into B blocks of about ``block_size``; every
unordered pair of blocks meets in one ``cogroup`` task, which computes the
block-by-block distance matrix in NumPy and emits, per store of either block and
cluster of the other, the sum of distances and the count. No pair of stores is ever
a row, and no task sees more than two blocks. Several labellings (one per k of a
sweep) share each distance matrix.

Estimated: a sample of stores, as large as the wanted tolerance asks for, is
scored exactly against every store, and the mean of the sampled scores estimates the
mean silhouette.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .kmeans import _matrix, sq_distances

_SUM_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()), T.StructField("q", T.IntegerType()),
    T.StructField("cluster", T.IntegerType()), T.StructField("dsum", T.DoubleType()),
    T.StructField("cnt", T.LongType())])


def _distances(A: np.ndarray, B: np.ndarray) -> np.ndarray:
    squares = sq_distances(A, B)
    return np.sqrt(squares, out=squares)


def _cluster_sums(D: np.ndarray, left_ids: np.ndarray, right_labels: np.ndarray, n_q: int) -> pd.DataFrame:
    """Per left store, labelling q and cluster of the right stores: distance sum and count."""
    frames = []
    for q in range(n_q):
        lab = right_labels[:, q]
        clusters = np.unique(lab)
        onehot = (lab[:, None] == clusters[None, :]).astype(float)
        sums = D @ onehot
        counts = onehot.sum(axis=0).astype(np.int64)
        nl = len(left_ids)
        frames.append(pd.DataFrame({
            "store_id": np.repeat(left_ids, len(clusters)),
            "q": np.int32(q),
            "cluster": np.tile(clusters.astype(np.int32), nl),
            "dsum": sums.reshape(-1),
            "cnt": np.tile(counts, nl)}))
    return pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=_SUM_SCHEMA.names)


def _scores(sums: DataFrame, labelled: DataFrame) -> DataFrame:
    """a, b and s per (store, labelling) from the per-cluster distance sums."""
    own = labelled.select("store_id", F.posexplode("labels").alias("q", "own"))
    j = sums.join(own, ["store_id", "q"])
    per = j.groupBy("store_id", "q").agg(
        F.max(F.when(F.col("cluster") == F.col("own"), F.col("dsum"))).alias("_own_sum"),
        F.max(F.when(F.col("cluster") == F.col("own"), F.col("cnt"))).alias("_own_n"),
        F.min(F.when(F.col("cluster") != F.col("own"), F.col("dsum") / F.col("cnt"))).alias("b"),
        F.first("own").alias("cluster"))
    a = F.when(F.col("_own_n") > 1, F.col("_own_sum") / (F.col("_own_n") - 1))
    s = (F.when(F.col("a").isNull() | F.col("b").isNull(), F.lit(0.0))
         .when(F.greatest("a", "b") == 0, F.lit(0.0))
         .otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b")))
    return per.withColumn("a", a).withColumn("s", s).select("store_id", "q", "cluster", "a", "b", "s")


def silhouette_values(points: DataFrame, labelled: DataFrame, n_points: int,
                      block_size: int = 2048) -> DataFrame:
    """Exact silhouette per (store, labelling q).

    ``points``: (store_id, z). ``labelled``: (store_id, labels ARRAY<INT>),
    one label per labelling. Returns store_id, q, cluster, a, b, s.
    """
    blocks = max(1, math.ceil(n_points / block_size))
    data = points.join(labelled, "store_id").withColumn(
        "_blk", F.pmod(F.xxhash64("store_id"), F.lit(blocks)).cast("int"))
    # Each pair of blocks meets once, under the lower block's number first.
    later = F.explode(F.sequence("_blk", F.lit(blocks - 1)))
    earlier = F.explode(F.sequence(F.lit(0), "_blk"))
    own = [F.col(c).alias(f"{c}_") for c in ("store_id", "z", "labels")]
    left = data.select(F.col("_blk").alias("bl"), later.alias("br"), *own)
    right = data.select(earlier.alias("bl"), F.col("_blk").alias("br"), *own)
    n_q = labelled.select(F.max(F.size("labels"))).first()[0] or 0

    def pair(key: tuple, lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        if lpdf.empty or rpdf.empty:
            return pd.DataFrame(columns=_SUM_SCHEMA.names)
        D = _distances(_matrix(lpdf, "z_"), _matrix(rpdf, "z_"))
        (lids, llab), (rids, rlab) = [
            (p["store_id_"].to_numpy(dtype=np.int64), np.asarray(np.vstack(p["labels_"].to_list()), dtype=np.int64))
            for p in (lpdf, rpdf)]
        sums = _cluster_sums(D, lids, rlab, n_q)
        if key[0] == key[1]:
            return sums
        return pd.concat([sums, _cluster_sums(D.T, rids, llab, n_q)], ignore_index=True)

    sums = (left.groupBy("bl", "br").cogroup(right.groupBy("bl", "br"))
            .applyInPandas(pair, _SUM_SCHEMA)
            .groupBy("store_id", "q", "cluster").agg(F.sum("dsum").alias("dsum"), F.sum("cnt").alias("cnt")))
    return _scores(sums, labelled)


#: The estimated mean is meant to lie within so many standard errors of the exact one.
STANDARD_ERRORS = 4.0
PILOT = 400


def silhouette_estimate(points: DataFrame, labelled: DataFrame, tolerance: float = 0.02,
                        seed: int = 42) -> DataFrame:
    """Silhouette of a hash sample of stores, each scored against all stores.

    A pilot sample gives the spread s of the scores; the sample then has the
    (STANDARD_ERRORS * s / tolerance)^2 stores that keep the mean within ``tolerance``. Scores lie
    between -1 and 1, so 40,000 stores do for a tolerance of 0.02 however many there are.
    Returns store_id, q, cluster, a, b, s for the sampled stores only.
    """
    ranked = points.join(labelled, "store_id").withColumn(
        "_h", F.xxhash64(F.col("store_id"), F.lit(seed)))
    pilot = _score_sample(ranked, labelled, PILOT).groupBy("q").agg(F.stddev_samp("s").alias("sd"))
    spread = max([r["sd"] or 0.0 for r in pilot.collect()], default=0.0)
    needed = math.ceil((STANDARD_ERRORS * min(1.0, spread) / tolerance) ** 2)
    return _score_sample(ranked, labelled, max(PILOT, needed))


#: A task adds up the distances to so many stores, many more than there are clusters.
STORES_PER_TASK = 100_000


def _score_sample(ranked: DataFrame, labelled: DataFrame, sample_size: int) -> DataFrame:
    """Scores of the stores with the least hashes; each task adds up distances to its own stores.

    Every task gives one sum per sampled store and cluster, so their number follows that of the stores.
    """
    tasks = -(-ranked.count() // STORES_PER_TASK)
    sample = ranked.orderBy("_h", "store_id").limit(sample_size).select("store_id", "z").collect()
    ids = np.array([r["store_id"] for r in sample], dtype=np.int64)
    z = np.vstack([np.asarray(r["z"], dtype=float) for r in sample]) if sample else np.empty((0, 0))
    n_q, top = labelled.select(F.max(F.size("labels")), F.max(F.array_max("labels"))).first()

    def score(batches):
        sums = np.zeros((n_q or 0, len(ids), (top or 0) + 1))
        counts = np.zeros((n_q or 0, (top or 0) + 1), np.int64)
        step = max(1, 2_000_000 // max(1, len(ids)))
        for pdf in batches:
            for at in range(0, len(pdf) if len(ids) else 0, step):
                part = pdf.iloc[at:at + step]
                D = _distances(z, _matrix(part))
                labels = np.asarray(np.vstack(part["labels"].to_list()), dtype=np.int64)
                for q in range(n_q):
                    onehot = labels[:, q, None] == np.arange(top + 1)
                    sums[q] += D @ onehot.astype(float)
                    counts[q] += onehot.sum(axis=0)
        for q in range(n_q or 0):
            seen = np.flatnonzero(counts[q])
            if len(seen):
                yield pd.DataFrame({"store_id": np.repeat(ids, len(seen)), "q": np.int32(q),
                                    "cluster": np.tile(seen.astype(np.int32), len(ids)),
                                    "dsum": sums[q][:, seen].reshape(-1), "cnt": np.tile(counts[q][seen], len(ids))})

    sums = (ranked.select("store_id", "z", "labels").repartition(max(1, tasks)).mapInPandas(score, _SUM_SCHEMA)
            .groupBy("store_id", "q", "cluster").agg(F.sum("dsum").alias("dsum"), F.sum("cnt").alias("cnt")))
    return _scores(sums, labelled)
