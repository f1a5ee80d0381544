"""Line-level operators on the sales fact: dedupe, populations, enrichment, checks.

A replayed nightly load repeats lines identically, so every operator that
counts or sums works on ``dedupe_lines`` (one row per ``line_id``). The
dedupe is a hash aggregation on ``line_id`` with map-side combine; replayed
copies that share a file collapse before the shuffle and unused columns are
pruned from it.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timeutil import utc_date
from ..session import work_folder
from ..sources.star import Star


def dedupe_lines(fact_sales: DataFrame) -> DataFrame:
    """One row per distinct ``line_id``; copies are identical, so any survives."""
    return fact_sales.dropDuplicates(["line_id"])


def lines_once(star: Star) -> Star:
    """The star with each line stored once, in buckets by ``line_id``.

    For runs that read the fact several times: the fact is shuffled by ``line_id`` here, and
    ``dedupe_lines`` then works within the buckets, without a shuffle. The table's files lie below the
    shared work folder, and its name belongs to this run alone.
    """
    spark = star.fact_sales.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"sales_lines_{uuid.uuid4().hex}"
    (star.fact_sales.repartition(buckets, "line_id").dropDuplicates(["line_id"])
     .write.format("parquet").bucketBy(buckets, "line_id").option("path", work_folder(spark, "sales_lines")).saveAsTable(name))
    return replace(star, fact_sales=spark.table(name))


def known_days(dim_date: DataFrame) -> DataFrame:
    """Calendar rows with a real date (drops the unknown-day member)."""
    return dim_date.where(F.col("full_date").isNotNull()).select("date_id", "full_date")


def priced_products(dim_product: DataFrame) -> DataFrame:
    """Products whose price flag is exactly false; a NULL flag does not qualify."""
    return dim_product.where(F.col("is_price_missing") == F.lit(False))


def costed_products(dim_product: DataFrame) -> DataFrame:
    """Products whose price and cost flags are both exactly false."""
    return dim_product.where((F.col("is_price_missing") == F.lit(False))
                             & (F.col("is_cost_missing") == F.lit(False)))


def priced_sales(star: Star) -> DataFrame:
    """Lines of products with a known price, with the price and line revenue."""
    lines = dedupe_lines(star.fact_sales)
    products = priced_products(star.dim_product).select("product_id", "price")
    return (lines.join(products, "product_id", "inner")
            .select("line_id", "date_id", "store_id", "product_id", "receipt", "units_sold", "price",
                    (F.col("units_sold") * F.col("price")).alias("revenue")))


def costed_sales(star: Star) -> DataFrame:
    """Lines of products with known price and cost: revenue, cost and profit per line."""
    lines = dedupe_lines(star.fact_sales)
    products = costed_products(star.dim_product).select("product_id", "price", "cost")
    return (lines.join(products, "product_id", "inner")
            .select("line_id", "date_id", "store_id", "product_id", "receipt", "units_sold",
                    "price", "cost",
                    (F.col("units_sold") * F.col("price")).alias("revenue"),
                    (F.col("units_sold") * F.col("cost")).alias("line_cost"),
                    (F.col("units_sold") * (F.col("price") - F.col("cost"))).alias("profit")))


def sales_star_lines(star: Star) -> DataFrame:
    """Each line joined to its day, store and product; any unmatched key drops it."""
    lines = dedupe_lines(star.fact_sales).select("line_id", "date_id", "store_id", "product_id",
                                                 "receipt", "units_sold")
    return (lines
            .join(star.dim_date.select("date_id", "full_date"), "date_id", "inner")
            .join(star.dim_store, "store_id", "inner")
            .join(star.dim_product.select("product_id", "category", "price", "cost",
                                          "is_price_missing", "is_cost_missing"), "product_id", "inner")
            .select("line_id", "full_date", "store_id", "store_name", "city", "country", "location",
                    "product_id", "category", "price", "cost", "is_price_missing", "is_cost_missing",
                    "receipt", "units_sold"))


def days_late(loaded_at, full_date):
    """Whole days between the sale day's next night and the UTC load date."""
    return (F.datediff(utc_date(loaded_at), full_date) - F.lit(1)).cast("int")


def late_sales_lines(star: Star) -> DataFrame:
    """Lines loaded after the night following their sale day, with the delay in days."""
    lines = dedupe_lines(star.fact_sales).select("line_id", "date_id", "loaded_at")
    return (lines.join(known_days(star.dim_date), "date_id", "inner")
            .withColumn("days_late", days_late(F.col("loaded_at"), F.col("full_date")))
            .where(F.col("days_late") >= 1)
            .select("line_id", "full_date", "loaded_at", "days_late"))


QUARANTINE_RULES = ("null_units", "unknown_store", "unknown_product", "unknown_date", "null_receipt")


def validate_lines(star: Star) -> DataFrame:
    """Every distinct line with its failed checks: ``reason`` (first failure) and ``n_failures``.

    Dimension membership is found with left joins against the key columns
    only, so each dimension contributes one small, de-duplicated key set.
    """
    lines = dedupe_lines(star.fact_sales)
    stores = star.dim_store.select("store_id", F.lit(True).alias("_store_ok"))
    products = star.dim_product.select("product_id", F.lit(True).alias("_product_ok"))
    days = known_days(star.dim_date).select("date_id", F.lit(True).alias("_date_ok"))
    joined = (lines.join(stores, "store_id", "left")
              .join(products, "product_id", "left")
              .join(days, "date_id", "left"))
    fails = [
        F.col("units_sold").isNull(),
        F.col("_store_ok").isNull(),
        F.col("_product_ok").isNull(),
        F.col("_date_ok").isNull(),
        F.col("receipt").isNull(),
    ]
    reason = F.lit(None).cast("string")
    for rule, cond in reversed(list(zip(QUARANTINE_RULES, fails))):
        reason = F.when(cond, F.lit(rule)).otherwise(reason)
    n_fail = sum((c.cast("int") for c in fails), F.lit(0))
    return joined.select("line_id", reason.alias("reason"), n_fail.cast("int").alias("n_failures"),
                         "date_id", "store_id", "product_id", "receipt", "units_sold", "loaded_at")


def product_flag_conflicts(dim_product: DataFrame) -> DataFrame:
    """Products whose missing-value flags are NULL or contradict the stored value."""
    def problems(field: str, flag: str) -> DataFrame:
        problem = (F.when(F.col(flag).isNull(), F.lit("flag_null"))
                   .when(~F.col(flag) & F.col(field).isNull(), F.lit("missing_but_flag_false"))
                   .when(F.col(flag) & F.col(field).isNotNull(), F.lit("present_but_flag_true")))
        return (dim_product.select("product_id", F.lit(field).alias("field"), problem.alias("problem"))
                .where(F.col("problem").isNotNull()))
    return problems("price", "is_price_missing").unionByName(problems("cost", "is_cost_missing"))


def _stack_counts(counts: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row frame of named counts into (check_name, n) rows."""
    stacked = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {stacked}) as (check_name, n)") \
        .select("check_name", F.coalesce(F.col("n").cast("bigint"), F.lit(0)).alias("n"))


def _difference(checks: DataFrame, name: str, plus: str, minus: str) -> DataFrame:
    """A derived check: the count of ``plus`` minus the count of ``minus``."""
    return (checks.where(F.col("check_name").isin(plus, minus))
            .groupBy().agg(F.sum(F.when(F.col("check_name") == plus, F.col("n"))
                                 .otherwise(-F.col("n"))).cast("bigint").alias("n"))
            .select(F.lit(name).alias("check_name"), F.coalesce("n", F.lit(0)).alias("n")))


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def sales_quality_report(star: Star) -> DataFrame:
    """Counts of every known fault in the sales lines, one row per check.

    The stored count is one aggregate over the raw rows; every other check
    is one pass over the deduplicated lines after left joins against the
    dimensions' key columns.
    """
    stored = star.fact_sales.groupBy().agg(F.count(F.lit(1)).alias("stored_rows"))
    lines = dedupe_lines(star.fact_sales).select("line_id", "date_id", "store_id", "product_id",
                                                 "receipt", "units_sold", "loaded_at")
    stores = star.dim_store.select("store_id", F.lit(True).alias("_store_ok"))
    products = star.dim_product.select("product_id", F.lit(True).alias("_product_ok"))
    days = known_days(star.dim_date).select("date_id", "full_date")
    j = (lines.join(stores, "store_id", "left").join(products, "product_id", "left")
         .join(days, "date_id", "left"))
    per_line = j.groupBy().agg(
        F.count(F.lit(1)).alias("distinct_lines"),
        _count_if(F.col("units_sold").isNull()).alias("null_units"),
        _count_if(F.col("units_sold") < 0).alias("negative_units"),
        _count_if(F.col("units_sold") == 0).alias("zero_units"),
        _count_if(F.col("store_id").isNull()).alias("null_store"),
        _count_if(F.col("store_id").isNotNull() & F.col("_store_ok").isNull()).alias("unknown_store"),
        _count_if(F.col("product_id").isNull()).alias("null_product"),
        _count_if(F.col("product_id").isNotNull() & F.col("_product_ok").isNull()).alias("unknown_product"),
        _count_if(F.col("receipt").isNull()).alias("null_receipt"),
        _count_if(F.col("full_date").isNull()).alias("unknown_date"),
        _count_if(days_late(F.col("loaded_at"), F.col("full_date")) >= 1).alias("late_lines"),
    )
    names = ["distinct_lines", "null_units", "negative_units", "zero_units", "null_store",
             "unknown_store", "null_product", "unknown_product", "null_receipt", "unknown_date",
             "late_lines"]
    checks = _stack_counts(stored, ["stored_rows"]).unionByName(_stack_counts(per_line, names))
    return checks.unionByName(_difference(checks, "replayed_copies", "stored_rows", "distinct_lines"))


def inventory_quality_report(star: Star) -> DataFrame:
    """Counts of the known faults in the stock counts, one row per check."""
    inv = star.fact_inventory
    stores = star.dim_store.select("store_id", F.lit(True).alias("_store_ok"))
    products = star.dim_product.select("product_id", F.lit(True).alias("_product_ok"))
    j = inv.join(stores, "store_id", "left").join(products, "product_id", "left")
    stored = j.groupBy().agg(
        F.count(F.lit(1)).alias("stored_rows"),
        _count_if(F.col("stock_on_hand").isNull()).alias("null_stock"),
        _count_if(F.col("stock_on_hand") < 0).alias("negative_stock"),
        _count_if(F.col("stock_on_hand") == 0).alias("zero_stock"),
        _count_if(F.col("_store_ok").isNull()).alias("unknown_store"),
        _count_if(F.col("_product_ok").isNull()).alias("unknown_product"),
    )
    distinct_rows = inv.distinct().groupBy().agg(F.count(F.lit(1)).alias("distinct_rows"))
    recounted = (inv.groupBy("store_id", "product_id")
                 .agg(F.count_distinct("counted_at").alias("n_counts"))
                 .groupBy().agg(_count_if(F.col("n_counts") > 1).alias("recounted_pairs")))
    no_counts = (star.dim_store.select("store_id")
                 .join(inv.select("store_id").distinct(), "store_id", "left_anti")
                 .groupBy().agg(F.count(F.lit(1)).alias("stores_without_counts")))
    checks = (_stack_counts(stored, ["stored_rows", "null_stock", "negative_stock", "zero_stock",
                                     "unknown_store", "unknown_product"])
              .unionByName(_stack_counts(distinct_rows, ["distinct_rows"]))
              .unionByName(_stack_counts(recounted, ["recounted_pairs"]))
              .unionByName(_stack_counts(no_counts, ["stores_without_counts"])))
    return (checks.where(F.col("check_name") != "distinct_rows")
            .unionByName(_difference(checks, "repeated_rows", "stored_rows", "distinct_rows")))


def latest_inventory(fact_inventory: DataFrame) -> DataFrame:
    """The latest count per (store, product) pair and how many distinct counts it had.

    ``max_by`` over a struct keeps one row per pair with partial aggregation,
    so a pair recounted many times never gathers its rows in one place.
    """
    return (fact_inventory.groupBy("store_id", "product_id")
            .agg(F.max_by(F.struct("stock_on_hand", "counted_at"), "counted_at").alias("_latest"),
                 F.count_distinct("counted_at").alias("n_counts"))
            .select("store_id", "product_id", F.col("_latest.stock_on_hand").alias("stock_on_hand"),
                    F.col("_latest.counted_at").alias("counted_at"), "n_counts"))
