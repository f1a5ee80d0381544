"""Small helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fresh_name(frame: DataFrame, base: str) -> str:
    """A column name that no column of the frame has, whatever its letter case."""
    taken = {c.lower() for c in frame.columns}
    name = base
    while name.lower() in taken:
        name = f"_{name}"
    return name


def column(frame: DataFrame, name: str) -> Column:
    """The frame's column of exactly this name, also when it holds dots."""
    return frame[f"`{name}`"]


def crc32_fold(key: Column, folds: int) -> Column:
    """A stable fold number from 0 to ``folds - 1``: the CRC-32 of the key as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


#: Ids are told apart by so many buckets before texts are moved.
ID_BUCKETS = 1 << 20


def split_by_ids(rows: DataFrame, found: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may be among those of ``found``, and those whose key surely isn't.

    Only the first need to be shuffled for a join with ``found``. The hash buckets of its keys
    decide, at most ``ID_BUCKETS`` numbers, which is what makes them safe to broadcast. With very
    many keys all buckets fill up and every row counts as possible.
    """
    def bucket() -> Column:
        return F.pmod(F.xxhash64(key), F.lit(ID_BUCKETS)).cast("int")

    buckets = F.broadcast(found.select(bucket().alias("bucket")).distinct())
    here = bucket() == F.col("bucket")
    return rows.join(buckets, here, "left_semi"), rows.join(buckets, here, "left_anti")


#: A key of at least one in so many rows counts as hot, so there are never more hot keys than this.
HOT_KEYS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Left join of rows with what is known of their keys, when a few keys may hold most of the rows.

    ``groups`` has one row per key and in ``size`` the number of rows that have it; ``total`` is the
    number of all rows. Hot keys are broadcast, at most ``HOT_KEYS`` of them. The others meet by
    shuffle, which only moves rows whose key may be among them. ``size`` isn't returned.
    """
    hot = F.col(size) * HOT_KEYS >= total
    few = F.broadcast(groups.where(hot).drop(size))
    many = groups.where(~hot).drop(size)
    some, none = split_by_ids(rows.join(few, key, "left_anti"), many, key)
    return rows.join(few, key).unionByName(some.join(many, key, "left")).unionByName(none, allowMissingColumns=True)
