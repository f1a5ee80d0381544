"""Reports over the enriched sales lines: the sales cube, like-for-like growth and product pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.star import Star
from .lines import dedupe_lines, sales_star_lines

MONEY = "decimal(38,2)"
GEOGRAPHY = ["country", "city", "store_id"]


def sales_cube(star: Star) -> DataFrame:
    """Monthly units, revenue and receipts for every level of geography, by category and overall.

    Lines are first added up per store, category and receipt, so the subtotals expand those rows
    and not the lines. A NULL country, city or category is a group of its own; ``geo_level``
    and ``all_categories`` tell it from a subtotal.
    """
    lines = sales_star_lines(star).where(F.col("full_date").isNotNull()).withColumn(
        "month", F.trunc("full_date", "month").cast("date"))
    priced = F.when(F.col("is_price_missing") == F.lit(False), F.col("units_sold") * F.col("price"))
    base = lines.groupBy("month", *GEOGRAPHY, "category", "receipt").agg(
        F.sum("units_sold").alias("units"), F.sum(priced).cast(MONEY).alias("money"))
    columns = ["month", *GEOGRAPHY, "category"]
    levels = [["month", *GEOGRAPHY[:n], *scope] for n in range(4) for scope in ([], ["category"])]
    cube = base.groupingSets([[F.col(c) for c in level] for level in levels], *columns).agg(
        *[F.grouping(c).alias(f"no_{c}") for c in [*GEOGRAPHY, "category"]],
        F.sum("units").cast("bigint").alias("units_sold"), F.sum("money").cast(MONEY).alias("revenue"),
        F.count_distinct("receipt").alias("n_receipts"))
    level = (F.when(F.col("no_country") == 1, "total").when(F.col("no_city") == 1, "country")
             .when(F.col("no_store_id") == 1, "city").otherwise("store"))
    return cube.select("month", level.alias("geo_level"), *GEOGRAPHY, (F.col("no_category") == 1).alias("all_categories"),
                       "category", "units_sold", "revenue", "n_receipts")


def like_for_like_growth(store_days: DataFrame) -> DataFrame:
    """Growth on the year before per month, over stores that traded then and earlier.

    ``store_days``: (store_id, ds, units_sold, revenue). Months without a comparable store are absent.
    """
    months = store_days.groupBy("store_id", F.trunc("ds", "month").cast("date").alias("month")).agg(
        F.sum("units_sold").alias("units"), F.sum("revenue").cast(MONEY).alias("money"))
    opened = months.groupBy("store_id").agg(F.min("month").alias("opened"))
    before = months.join(opened, "store_id").where("opened < month").select(
        "store_id", F.add_months("month", 12).alias("month"), F.lit(True).alias("comparable"),
        F.col("units").alias("units_before"), F.col("money").alias("money_before"))
    both = months.join(before, ["store_id", "month"], "left")

    def total(column: str):
        return F.sum(F.when(F.col("comparable"), F.col(column)))

    grown = both.groupBy("month").agg(
        F.count("comparable").alias("n_comparable"), F.count(F.lit(1)).alias("n_trading"),
        total("units").cast("bigint").alias("units_sold"), total("units_before").cast("bigint").alias("units_last_year"),
        total("money").cast(MONEY).alias("revenue"), total("money_before").cast(MONEY).alias("revenue_last_year"))
    now, then = F.col("revenue").cast("double"), F.col("revenue_last_year").cast("double")
    return grown.where("n_comparable > 0").withColumn("growth_pct", F.try_divide(now - then, then) * 100)


def basket_pairs(star: Star, min_support: float = 0.001) -> DataFrame:
    """Pairs of products that share at least ``min_support`` of all baskets, with their lift.

    A basket is a receipt with a sold, known product. Only products that reach the support
    alone can do so in a pair; there are at most the mean basket size over ``min_support`` of them,
    so pairs are formed among those only.
    """
    sold = dedupe_lines(star.fact_sales).where("receipt is not null and units_sold > 0")
    items = sold.join(star.dim_product.select("product_id"), "product_id", "left_semi").select(
        "receipt", "product_id").distinct()
    n = items.select(F.count_distinct("receipt").alias("n"))
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_own")).join(F.broadcast(n))
    frequent = counts.where(F.col("n_own") >= F.lit(min_support) * F.col("n"))
    kept = items.join(frequent.select("product_id"), "product_id", "left_semi")
    left = kept.select("receipt", F.col("product_id").alias("product_a"))
    right = kept.select("receipt", F.col("product_id").alias("product_b"))
    pairs = left.join(right, "receipt").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("n_together"))
    a = frequent.select(F.col("product_id").alias("product_a"), F.col("n_own").alias("n_a"), "n")
    b = frequent.select(F.col("product_id").alias("product_b"), F.col("n_own").alias("n_b"))
    joined = pairs.join(a, "product_a").join(b, "product_b").where(F.col("n_together") >= F.lit(min_support) * F.col("n"))
    lift = F.col("n_together") * F.col("n") / (F.col("n_a").cast("double") * F.col("n_b"))
    return joined.select("product_a", "product_b", "n_a", "n_b", "n_together", lift.alias("lift"))


def product_weights(star: Star) -> DataFrame:
    """Units sold per known store and product, returns subtracted and never below 0."""
    lines = dedupe_lines(star.fact_sales).select("line_id", "store_id", "product_id", "units_sold")
    known = lines.join(star.dim_store.select("store_id"), "store_id", "left_semi").join(
        star.dim_product.select("product_id"), "product_id", "left_semi")
    return known.groupBy("store_id", "product_id").agg(
        F.greatest(F.lit(0), F.coalesce(F.sum("units_sold"), F.lit(0))).alias("weight"))


def replenishment(demand: DataFrame, weights: DataFrame, stock: DataFrame) -> DataFrame:
    """Units to order per store and product: expected demand less the stock on hand.

    ``demand``: (store_id, demand) over the planning period. A store's demand is shared out by
    ``weights`` (store_id, product_id, weight). ``stock``: (store_id, product_id, stock_on_hand). Orders
    are whole units; they are NULL where the demand is unknown or the product was never counted.
    """
    totals = weights.groupBy("store_id").agg(F.sum("weight").alias("total"))
    pairs = weights.join(stock, ["store_id", "product_id"], "full")
    planned = pairs.join(totals, "store_id", "left").join(demand, "store_id", "left").withColumn(
        "expected_units", F.try_divide(F.col("demand") * F.coalesce("weight", F.lit(0)), F.col("total")))
    missing = F.col("expected_units") - F.greatest("stock_on_hand", F.lit(0))
    order = F.when(F.col("expected_units").isNotNull() & F.col("stock_on_hand").isNotNull(),
                   F.greatest(F.ceil(missing), F.lit(0)))
    return planned.select("store_id", "product_id", "expected_units", "stock_on_hand", order.alias("order_units"))
