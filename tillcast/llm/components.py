"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest node reachable from every linked node: (node, root).

    Links are undirected; nodes without a link to another node are left out. Large-star
    and small-star steps alternate: each replaces a node's links by links to its smallest
    neighbour, so that a component of any shape becomes a star after a number of rounds
    that grows with the logarithm of its size. Only a row count and a checksum
    reach the driver. Every round is checkpointed, so a lost executor repeats one round at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    # Each link runs from the larger node to the smaller.
    stars = links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
    stars = stars.where("node != root").distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return stars
        before = state
        both = stars.unionAll(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = both.join(least, "node").where("root > node").select(
            F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(
            F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"),
            F.col("least").alias("root"))
        stars = small.distinct().checkpoint()
