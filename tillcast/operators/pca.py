"""Principal components of the standardised features with MLlib.

``pyspark.ml.feature.PCA`` forms the covariance (divisor n - 1) with a
distributed aggregation and decomposes the d x d matrix on the driver; only
the d x 2 loadings come back. Each axis is signed so that its element of
largest magnitude is positive, and the projection of the centred vectors is a
column expression.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def position_stats(points: DataFrame, column: str = "z") -> list[dict]:
    """Mean, sample variance, population deviation, min and max of each array position."""
    rows = (points.select(F.posexplode(column).alias("pos", "v")).groupBy("pos")
            .agg(F.avg("v").alias("mean"), F.var_samp("v").alias("var"),
                 F.stddev_pop("v").alias("sd"), F.min("v").alias("lo"), F.max("v").alias("hi"))
            .orderBy("pos").collect())
    return [r.asDict() for r in rows]


def fit_pca(points: DataFrame, n_components: int = 2, column: str = "z"):
    """Loadings (d x n_components, sign-fixed), eigenvalues and variance ratios."""
    stats = position_stats(points, column)
    d = len(stats)
    vec = points.select(array_to_vector(F.col(column)).alias("_v"))
    k = min(n_components, d)
    model = PCA(k=k, inputCol="_v", outputCol="_p").fit(vec)
    loadings = np.array(model.pc.toArray(), dtype=float)
    for j in range(loadings.shape[1]):
        col = loadings[:, j]
        if col[np.argmax(np.abs(col))] < 0:
            loadings[:, j] = -col
    trace = float(sum((s["var"] or 0.0) for s in stats))
    ratios = np.asarray(model.explainedVariance.toArray(), dtype=float)
    if trace == 0.0:
        ratios = np.zeros_like(ratios)
    eigen = ratios * trace
    means = np.array([s["mean"] for s in stats], dtype=float)
    return loadings, eigen, ratios, means


def project(points: DataFrame, loadings: np.ndarray, means: np.ndarray, column: str = "z",
            names: tuple[str, ...] = ("pca1", "pca2")) -> DataFrame:
    """Centred vectors projected on the loadings; a missing component gives 0."""
    cols = []
    for j, name in enumerate(names):
        if j < loadings.shape[1]:
            expr = F.lit(0.0)
            for i in range(loadings.shape[0]):
                expr = expr + (F.col(column)[i] - F.lit(float(means[i]))) * F.lit(float(loadings[i, j]))
            cols.append(expr.alias(name))
        else:
            cols.append(F.lit(0.0).alias(name))
    return points.select("store_id", *cols)
