"""Consecutive 1-based positions in a global sort order, computed without one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

#: ``monotonically_increasing_id`` keeps a row's place in its partition in the low bits.
_PLACE_BITS = 33


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's 1-based place when ``df`` is sorted by ``order``.

    The rows are range-partitioned and sorted within partitions, and each row's
    partition number and place in it are written down with the row, so later
    plans may move or merge partitions freely. One row count per partition
    reaches the driver and returns as the partitions' offsets.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
              .withColumn(name, F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright(name, _PLACE_BITS)
    sizes = {r["part"]: r["count"] for r in placed.groupBy(part.alias("part")).count().collect()}
    offsets, running = [], 0
    for p in range(max(sizes, default=0) + 1):
        offsets.append(running)
        running += sizes.get(p, 0)
    place = F.col(name).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    offset = F.element_at(F.lit(offsets).cast("array<bigint>"), (part + 1).cast("int"))
    return placed.withColumn(name, (offset + place + 1).cast("int"))


def with_running_total(df: DataFrame, order: list[Column], amount: str, name: str = "total",
                       partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over this row and all before it when ``df`` is sorted by ``order``.

    Rows should be unique in the order, since equal ones lie in one partition. Each partition is summed
    alone; one sum per partition reaches the driver and returns as the others' offset.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(n_parts, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = {r["_range"]: r["s"] for r in placed.groupBy("_range").agg(F.sum(amount).alias("s")).collect()}
    offsets, running = [], 0
    for p in range(max(sums, default=0) + 1):
        offsets.append(running)
        running += sums.get(p, 0)
    offset = F.element_at(F.lit(offsets).cast("array<bigint>"), F.col("_range") + 1)
    so_far = F.sum(amount).over(Window.partitionBy("_range").orderBy(*order))
    return placed.withColumn(name, offset + so_far).drop("_range")
