"""Streaming maintenance of the line table and the tables derived from it.

New sales lines arrive as Parquet files in a landing folder (one or more
nightly loads per file). A Structured Streaming query reads the folder with
the declared schema and, per micro-batch (``foreachBatch``):

1. drops copies inside the batch (``dropDuplicates`` on ``line_id``);
2. drops lines already stored: an anti-join on ``(date_id, line_id)`` against
   only the ``date_id`` partitions the batch touches (copies of a line share
   its day, so the check never reads other days);
3. appends the new lines to the line table, partitioned by ``date_id``;
4. recomputes every derived table for the touched days from the line table
   and overwrites just those partitions (dynamic partition overwrite).

Every step is idempotent: replaying a batch after a failure finds its lines
stored and rewrites the same partitions with the same values, so the
stream's checkpoint plus these writes give exactly-once results across
restarts. Late lines land in their own day's partition however late they
arrive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists
from ..sources.star import FACT_SALES

LINE_COLUMNS = [f.name for f in FACT_SALES.fields]


@dataclass
class DerivedTable:
    """A table recomputed per touched day: ``build(lines_of_those_days)`` must
    return rows carrying a ``date_id`` column, the partition key."""

    name: str
    build: Callable[[DataFrame], DataFrame]


PART = "_part"


@dataclass
class LineStore:
    """Folder layout of a maintained line table and its derived tables.

    ``grain`` sets the partition of both: 'day' (one folder per sale day,
    right for large daily volumes) or 'month' (fewer, larger folders for
    small tables, where listing many folders costs more than the data).
    """

    root: str
    derived: list[DerivedTable] = field(default_factory=list)
    grain: str = "day"

    def part(self, date_id):
        return date_id if self.grain == "day" else F.floor(date_id / F.lit(100)).cast("int")

    @property
    def lines_path(self) -> str:
        return f"{self.root}/lines"

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read_lines(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, self.lines_path):
            return spark.createDataFrame([], FACT_SALES)
        return spark.read.parquet(self.lines_path).select(*LINE_COLUMNS)


def sales_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The landing folder (and any folders below it) as a stream of sales lines.

    Files are taken in arrival order, ``max_files_per_trigger`` per batch.
    """
    return (spark.readStream.schema(FACT_SALES)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(landing))


def apply_lines(spark: SparkSession, store: LineStore, batch: DataFrame) -> int:
    """Merge one batch of lines into the store; returns the number of touched partitions."""
    batch = (batch.select(*LINE_COLUMNS).dropDuplicates(["line_id"])
             .withColumn(PART, store.part(F.col("date_id")))).persist()
    try:
        return _merge(spark, store, batch)
    finally:
        batch.unpersist()


def _merge(spark: SparkSession, store: LineStore, batch: DataFrame) -> int:
    parts = [r[PART] for r in batch.select(PART).distinct().collect()]
    if not parts:
        return 0
    if path_exists(spark, store.lines_path):
        stored = (spark.read.parquet(store.lines_path).where(F.col(PART).isin(parts))
                  .select(PART, "date_id", "line_id"))
        new = batch.join(stored, [PART, "date_id", "line_id"], "left_anti")
    else:
        new = batch
    new.write.mode("append").partitionBy(PART).parquet(store.lines_path)
    touched = spark.read.parquet(store.lines_path).where(F.col(PART).isin(parts))
    for table in store.derived:
        out = table.build(touched.select(*LINE_COLUMNS)).withColumn(PART, store.part(F.col("date_id")))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PART).parquet(store.table_path(table.name)))
    return len(parts)


def run_stream(spark: SparkSession, store: LineStore, landing: str, checkpoint: str,
               max_files_per_trigger: int = 1,
               then: Callable[[SparkSession, LineStore, DataFrame], None] | None = None) -> None:
    """Process everything in the landing folder now, resuming from ``checkpoint``.

    ``then`` runs after each batch is stored; it must bear being repeated with the batch.
    """
    def take(batch: DataFrame, _batch_id: int) -> None:
        apply_lines(spark, store, batch)
        if then:
            then(spark, store, batch)

    query = (sales_line_stream(spark, landing, max_files_per_trigger).writeStream
             .foreachBatch(take)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_table(spark: SparkSession, store: LineStore, name: str) -> DataFrame:
    return spark.read.parquet(store.table_path(name))
