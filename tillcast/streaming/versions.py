"""Totals per key that have a version for every nightly load.

A load is the lines whose ``loaded_at`` falls on one UTC date. Taking it in appends its new lines and, for
each maintained table, what it changes: sums of the new lines, and one for each value that its key never had
before. First sightings of values are stored, so distinct counts grow by addition, too. The table after a
load is the sum of all changes up to it. Nothing stored is rewritten. Rows are sorted by month of sale or
group of stores, and a load only reads those that it touches.

One call may take in many loads; each is still a version of its own. A log entry, written last, makes them
count: loads that are in the log are skipped, and what an interrupted call left behind isn't read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeutil import utc_date
from ..operators import lines as ln
from ..operators.features import MONEY, SALES_FEATURE_COLUMNS, STORE_ATTRIBUTES, costed_store_lines
from ..session import path_exists
from ..sources.star import FACT_SALES, Star

LINE_COLUMNS = [f.name for f in FACT_SALES.fields]
_LOG = "load_date date, folder string, turn int"
#: Stores are stored in so many groups.
STORE_GROUPS = 16


@dataclass(frozen=True)
class Totals:
    """A maintained table: ``rows`` gives the lines that count, with the keys and the columns to add up.

    ``distinct`` names the values of which each key counts every one once. Rows with one ``part`` are stored
    together, which has to follow from the keys. ``finish`` turns the added-up columns into the table.
    """

    name: str
    keys: list[str]
    rows: Callable[[DataFrame], DataFrame]
    sums: dict[str, Column]
    distinct: dict[str, str]
    part: Column
    finish: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LoadHistory:
    """The folder that holds all lines taken in so far and the changes of each table."""

    root: str
    tables: list[Totals] = field(default_factory=list)

    def log(self, spark: SparkSession) -> dict[dt.date, str]:
        """The folder that has the rows of each load; one entry for each date on which lines arrived."""
        path = f"{self.root}/log"
        if not path_exists(spark, path):
            return {}
        latest = spark.read.schema(_LOG).parquet(path).groupBy("load_date").agg(F.max_by("folder", "turn").alias("folder"))
        return {r["load_date"]: r["folder"] for r in latest.collect()}

    def _record(self, spark: SparkSession, loads: list[dt.date], folder: str) -> None:
        path = f"{self.root}/log"
        turn = 1 + (spark.read.schema(_LOG).parquet(path).count() if path_exists(spark, path) else 0)
        entries = spark.createDataFrame([(day, folder, turn) for day in loads], _LOG)
        entries.coalesce(1).write.mode("append").parquet(path)

    def read(self, spark: SparkSession, name: str) -> DataFrame | None:
        """All stored rows of one kind with their ``load_date``; None before the first load."""
        folders = sorted(set(self.log(spark).values()))
        return spark.read.parquet(*[f"{folder}/{name}" for folder in folders]) if folders else None

    def _unseen(self, spark: SparkSession, found: DataFrame, name: str, keys: list[str]) -> DataFrame:
        """The rows, unique by keys, whose keys no earlier load had."""
        stored = self.read(spark, name)
        if stored is None:
            return found
        parts = [r["part"] for r in found.select("part").distinct().collect()]  # months, or groups of stores
        return found.join(stored.where(F.col("part").isin(parts)).select("part", *keys), ["part", *keys], "left_anti")

    def apply(self, spark: SparkSession, lines: DataFrame) -> list[dt.date]:
        """Take in all loads among the lines that aren't in the log yet, and return their dates.

        Loads should come in the order of their dates. One that comes late is right in the latest version,
        but versions of loads taken in before it then contain it, too.
        """
        lines = lines.select(*LINE_COLUMNS, utc_date(F.col("loaded_at")).alias("load_date"))
        known = self.log(spark)
        loads = sorted({r["load_date"] for r in lines.select("load_date").distinct().collect()} - set(known))
        if not loads:
            return []
        folder = f"{self.root}/loads/{uuid.uuid4().hex}"
        rest = [c for c in LINE_COLUMNS if c != "line_id"]
        first = lines.where(F.col("load_date").isin(loads)).groupBy("line_id").agg(
            F.min(F.struct("load_date", *rest)).alias("l")).select("line_id", "l.*")
        first = first.withColumn("part", F.floor(F.col("date_id") / 100).cast("int"))
        self._unseen(spark, first, "lines", ["line_id"]).sort("part").write.parquet(f"{folder}/lines")
        new = spark.read.parquet(f"{folder}/lines")
        for table in self.tables:
            self._change(spark, table, new, folder)
        self._record(spark, loads, folder)
        return loads

    def _change(self, spark: SparkSession, table: Totals, new: DataFrame, folder: str) -> None:
        rows = table.rows(new).withColumn("part", table.part.cast("int"))
        by_load = ["load_date", *table.keys]
        changes = rows.groupBy(*by_load).agg(*[F.sum(c).alias(name) for name, c in table.sums.items()])
        for name, value in table.distinct.items():
            kind, keys = f"{table.name}_{value}", [*table.keys, value]
            found = rows.where(F.col(value).isNotNull()).groupBy("part", *keys).agg(F.min("load_date").alias("load_date"))
            self._unseen(spark, found, kind, keys).sort("part").write.parquet(f"{folder}/{kind}")
            seen = spark.read.parquet(f"{folder}/{kind}")
            changes = changes.unionByName(seen.groupBy(*by_load).agg(F.count("*").alias(name)), allowMissingColumns=True)
        added = changes.groupBy(*by_load).agg(*[F.sum(c).alias(c) for c in [*table.sums, *table.distinct]])
        added.write.parquet(f"{folder}/{table.name}")

    def table(self, spark: SparkSession, name: str, until: dt.date | None = None) -> DataFrame:
        """A maintained table as it was after the load of ``until``, by default after the last one."""
        table = next(t for t in self.tables if t.name == name)
        changes = self.read(spark, name)
        if changes is None:
            raise ValueError("no load has been taken in yet")
        if until is not None:
            changes = changes.where(F.col("load_date") <= F.lit(until))
        sums = changes.groupBy(*table.keys).agg(
            *[F.sum(c).alias(c) for c in table.sums], *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in table.distinct])
        return table.finish(sums)

    def compact(self, spark: SparkSession) -> None:
        """Bring the rows of all loads together in one folder, for quicker reading. Versions stay.

        The former folders remain for readers that still use them.
        """
        known = self.log(spark)
        folder = f"{self.root}/loads/{uuid.uuid4().hex}"
        kinds = ["lines", *[f"{t.name}_{value}" for t in self.tables for value in t.distinct.values()]]
        for kind in kinds if known else []:
            self.read(spark, kind).sort("part").write.parquet(f"{folder}/{kind}")
        for table in self.tables if known else []:
            self.read(spark, table.name).repartition(*table.keys).write.parquet(f"{folder}/{table.name}")
        if known:
            self._record(spark, sorted(known), folder)


def store_day_totals(star: Star) -> Totals:
    """``store_day_sales``: units, revenue, lines and receipts per store and day."""
    def rows(lines: DataFrame) -> DataFrame:
        prices = ln.priced_products(star.dim_product).select("product_id", "price")
        return (lines.join(star.dim_store.select("store_id"), "store_id", "left_semi")
                .join(ln.known_days(star.dim_date), "date_id").withColumnRenamed("full_date", "ds")
                .join(prices, "product_id", "left"))

    return Totals("store_day_sales", ["store_id", "ds"], rows,
                  {"units_sold": F.col("units_sold"), "revenue": F.col("units_sold") * F.col("price"), "n_lines": F.lit(1)},
                  {"n_receipts": "receipt"}, F.date_format("ds", "yyyyMM"),
                  lambda sums: sums.withColumn("revenue", F.col("revenue").cast(MONEY)))


def store_feature_totals(star: Star) -> Totals:
    """``store_sales_features``: the sales measures of each store."""
    def finish(sums: DataFrame) -> DataFrame:
        money = {f"total_{c}": F.col(f"total_{c}").cast(MONEY) for c in ("revenue", "cost", "profit")}
        mean = F.try_divide(F.col("total_units").cast("double"), F.col("known_units").cast("double"))
        return sums.withColumns({**money, "avg_units_per_line": mean}).join(
            star.dim_store.select("store_id", *STORE_ATTRIBUTES), "store_id").select(*SALES_FEATURE_COLUMNS)

    return Totals("store_sales_features", ["store_id"], lambda lines: costed_store_lines(star, lines),
                  {"total_rows": F.lit(1), "total_units": F.col("units_sold"), "total_revenue": F.col("revenue"),
                   "total_cost": F.col("line_cost"), "total_profit": F.col("profit"),
                   "known_units": F.col("units_sold").isNotNull().cast("int")},
                  {"total_receipts": "receipt", "n_categories_sold": "category", "n_products_sold": "product_id",
                   "active_days": "full_date"}, F.pmod("store_id", F.lit(STORE_GROUPS)), finish)
