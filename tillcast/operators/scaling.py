"""Z-scores of array features across stores (population standard deviation)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pca import position_stats


def standardize(matrix: DataFrame, column: str = "features", out: str = "z") -> DataFrame:
    """(x_j - mean_j) / sd_j per position, with 0 where a position is constant.

    The per-position statistics are one grouped aggregation over the exploded
    positions; the d means and deviations come back to the driver (d is the
    feature count) and are applied as literal arrays in a column expression.
    """
    stats = position_stats(matrix, column)
    if not stats:
        return matrix.select("store_id", F.col(column).alias(out))
    means = F.array(*[F.lit(float(s["mean"])) for s in stats])
    sds = F.array(*[F.lit(0.0 if s["lo"] == s["hi"] else float(s["sd"])) for s in stats])
    z = F.transform(column, lambda x, i: F.when(sds[i] == 0, F.lit(0.0))
                    .otherwise((x - means[i]) / sds[i]))
    return matrix.select("store_id", z.alias(out))
