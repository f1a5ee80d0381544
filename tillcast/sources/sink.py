"""Run folders and CSV outputs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ..session import path_exists


def new_run_folder(spark: SparkSession, root: str, started: datetime | None = None) -> str:
    """A run folder named by the start time that does not exist yet.

    The name carries microseconds; should the folder exist all the same, a
    counter is appended, so an earlier run is never overwritten.
    """
    started = started or datetime.now(timezone.utc)
    base = f"{root.rstrip('/')}/{started.strftime('%Y-%m-%d_%H-%M-%S.%f')}"
    folder, n = base, 1
    while path_exists(spark, folder):
        folder, n = f"{base}-{n}", n + 1
    return folder


def write_csv(df: DataFrame, folder: str, name: str, single_file: bool = True) -> str:
    """Write ``df`` as CSV with a header row into ``<folder>/<name>``.

    The mode is ``errorifexists``: an output is written once per run folder.
    Report-sized outputs are coalesced to one file so the folder reads like a
    report; pass ``single_file=False`` for large tables to keep the write
    parallel.
    """
    path = f"{folder}/{name}"
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("header", True).csv(path)
    return path
