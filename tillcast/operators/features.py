"""Per-store features: sales measures, inventory, category mix and the feature vector.

All aggregates group by ``store_id``. A flagship store can hold a large share
of the lines; partial (map-side) aggregation shrinks its rows to one partial
per task before the shuffle, and each distinct count first shuffles on
``(store_id, value)``, which spreads a large store across many tasks.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import ratio
from ..session import ensure_checkpoint_dir
from ..sources.star import Star
from .lines import costed_products, dedupe_lines

MONEY = "decimal(38,2)"

STORE_ATTRIBUTES = ["store_name", "city", "country", "location"]

SALES_FEATURE_COLUMNS = [
    "store_id", "store_name", "city", "country", "location", "total_rows", "total_units",
    "total_receipts", "total_revenue", "total_cost", "total_profit", "avg_units_per_line",
    "n_categories_sold", "n_products_sold", "active_days",
]

# The 15 fixed clustering features, in the order they enter the feature vector.
NUMERIC_FEATURES = [
    "total_units", "total_receipts", "total_revenue", "total_cost", "total_profit",
    "avg_basket_size", "avg_basket_value", "profit_margin", "revenue_per_day", "units_per_day",
    "n_categories_sold", "n_products_sold", "active_days", "total_stock", "n_products_stocked",
]


def costed_store_lines(star: Star, lines: DataFrame) -> DataFrame:
    """Of lines taken once each, the costed ones of known stores and calendar rows, with category and day.

    The population is that of ``costed_sales``; the product is joined once for
    price, cost and category together.
    """
    products = costed_products(star.dim_product).select("product_id", "category", "price", "cost")
    return (lines.join(products, "product_id", "inner")
            .join(star.dim_store.select("store_id"), "store_id", "left_semi")
            .join(star.dim_date.select("date_id", "full_date"), "date_id", "inner")
            .withColumns({
                "revenue": F.col("units_sold") * F.col("price"),
                "line_cost": F.col("units_sold") * F.col("cost"),
                "profit": F.col("units_sold") * (F.col("price") - F.col("cost"))}))


def _costed_store_lines(star: Star) -> DataFrame:
    return costed_store_lines(star, dedupe_lines(star.fact_sales).select(
        "line_id", "date_id", "store_id", "product_id", "receipt", "units_sold"))


#: Base-2 logarithm of a distinct-count sketch's slots. Up to a few thousand values the count is
#: all but exact; beyond, its standard error is under 1%.
SKETCH_SLOTS = 14


def store_sales_features(star: Star, approximate: bool = False) -> DataFrame:
    """Ten sales measures per store over lines with known price and cost.

    With ``approximate`` the receipt, product and day counts are HyperLogLog
    estimates, which removes three exact distinct aggregations; the category
    count stays exact.
    """
    lines = _costed_store_lines(star)
    # Exact distinct counts all go through Spark's distinct rewrite (one
    # Expand, then hash aggregates on (store_id, value) pairs). Mixing in a
    # collected set would move the whole aggregation onto the object-hash
    # path, which falls back to sorting once a task holds many stores.
    categories = F.count_distinct("category")
    if approximate:
        receipts, products, days = [
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_SLOTS)), F.lit(0))
            for c in (F.col("receipt"), F.col("product_id"), F.unix_date("full_date"))]
    else:
        receipts = F.count_distinct("receipt")
        products = F.count_distinct("product_id")
        days = F.count_distinct("full_date")
    agg = lines.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.sum("units_sold").cast("bigint").alias("total_units"),
        receipts.cast("bigint").alias("total_receipts"),
        F.sum("revenue").cast(MONEY).alias("total_revenue"),
        F.sum("line_cost").cast(MONEY).alias("total_cost"),
        F.sum("profit").cast(MONEY).alias("total_profit"),
        F.avg("units_sold").alias("avg_units_per_line"),
        categories.cast("bigint").alias("n_categories_sold"),
        products.cast("bigint").alias("n_products_sold"),
        days.cast("bigint").alias("active_days"),
    )
    return agg.join(star.dim_store.select("store_id", *STORE_ATTRIBUTES), "store_id", "inner") \
        .select(*SALES_FEATURE_COLUMNS)


def store_inventory_features(star: Star) -> DataFrame:
    """Stock on hand and distinct stocked products per known store, every row as stored."""
    inv = star.fact_inventory.join(star.dim_store.select("store_id"), "store_id", "left_semi")
    return inv.groupBy("store_id").agg(F.sum("stock_on_hand").cast("bigint").alias("total_stock"),
                                       F.count_distinct("product_id").alias("n_products_stocked"))


def store_category_units(star: Star) -> DataFrame:
    """Units per (store_id, category) over lines with a known product; NULLs are groups."""
    lines = dedupe_lines(star.fact_sales).select("line_id", "store_id", "product_id", "units_sold")
    return (lines.join(star.dim_product.select("product_id", "category"), "product_id", "inner")
            .groupBy("store_id", "category")
            .agg(F.sum("units_sold").cast("bigint").alias("cat_units")))


def category_share(store_categories: DataFrame) -> DataFrame:
    """Each category's share of its store's units, the NULL category counted in the total.

    The window partitions hold one store's categories, a handful of rows.
    """
    w = Window.partitionBy("store_id")
    total = F.sum("cat_units").over(w).cast("bigint")
    return (store_categories.withColumn("store_total", total)
            .withColumn("cat_share", ratio(F.col("cat_units"), F.col("store_total")))
            .select("store_id", "category", "cat_units", "store_total", "cat_share"))


def share_columns(categories: list[str]) -> list[str]:
    """A ``cat_share_<category>`` column name per category, all different in any letter case.

    Spark takes column names that differ in letter case only for the same. Of such categories the
    first keeps its plain name, and the others get the least number from 2 that makes theirs new.
    """
    plain = [f"cat_share_{c}" for c in categories]
    reserved, used, names = {name.lower() for name in plain}, set(), []
    for name in plain:
        if name.lower() in used:
            name = next(n for n in (f"{name}_{i}" for i in count(2)) if n.lower() not in reserved | used)
        used.add(name.lower())
        names.append(name)
    return names


def category_share_pivot(shares: DataFrame, categories: list[str]) -> DataFrame:
    """One ``cat_share_<category>`` column per category in sorted order, 0 where absent.

    The category list is passed in (it fixes the output schema), so the pivot
    needs no extra pass to discover its values; the NULL category gets no column.
    Categories that differ in letter case only get numbered names, see ``share_columns``.
    """
    wide = (shares.where(F.col("category").isNotNull())
            .groupBy("store_id").pivot("category", categories).agg(F.first("cat_share")))
    places = [f"share{i}" for i in range(len(categories))]
    filled = [F.coalesce(F.col(p), F.lit(0.0)).alias(name) for p, name in zip(places, share_columns(categories))]
    return wide.toDF("store_id", *places).select("store_id", *filled)


def share_categories(shares: DataFrame) -> list[str]:
    """The sorted non-NULL categories of a share table (a short list, gathered once)."""
    rows = (shares.where(F.col("category").isNotNull()).select("category").distinct()
            .orderBy("category").collect())
    return [r["category"] for r in rows]


def share_map(shares: DataFrame, categories: list[str]) -> DataFrame:
    """Per store, a map from every listed category to its share, 0 where it sold none.

    Each store's map holds at most one entry per category, so the per-store
    collection is bounded by the category list.
    """
    per_store = (shares.where(F.col("category").isNotNull()).groupBy("store_id")
                 .agg(F.map_from_entries(F.collect_list(F.struct("category", "cat_share"))).alias("_m")))
    return per_store.select("store_id", filled_share_map(F.col("_m"), categories).alias("cat_share"))


def filled_share_map(m, categories: list[str]):
    """A map over exactly ``categories``: the value in ``m`` or 0 (also for a NULL map or share)."""
    keys = F.array(*[F.lit(c) for c in categories]) if categories else F.array().cast("array<string>")
    values = F.transform(keys, lambda k: F.coalesce(F.element_at(m, k), F.lit(0.0)))
    return F.map_from_arrays(keys, values)


def store_features(star: Star, categories: list[str] | None = None) -> DataFrame:
    """One row per store with sales: measures, ratios, inventory and the category-share map.

    NULL numbers become 0 afterwards (a ratio with a NULL or zero divisor, a
    store without counts, a missing share); text stays NULL. ``categories``
    fixes the map's keys; by default they are the sorted non-NULL categories
    of ``store_category_units``.
    """
    sales = store_sales_features(star)
    inv = store_inventory_features(star)
    shares = category_share(store_category_units(star))
    if categories is None:
        # The share table (stores x categories) is read twice, for its
        # category list and for the maps: materialise it once.
        ensure_checkpoint_dir(shares.sparkSession)
        shares = shares.checkpoint(eager=True)
        categories = share_categories(shares)
    share_maps = share_map(shares, categories)
    revenue = F.col("total_revenue").cast("double")
    base = sales.withColumns({
        "avg_basket_size": ratio(F.col("total_units"), F.col("total_receipts")),
        "avg_basket_value": ratio(revenue, F.col("total_receipts")),
        "profit_margin": ratio(F.col("total_profit").cast("double"), revenue) * F.lit(100.0),
        "revenue_per_day": ratio(revenue, F.col("active_days")),
        "units_per_day": ratio(F.col("total_units"), F.col("active_days")),
    })
    joined = base.join(inv, "store_id", "left").join(share_maps, "store_id", "left")
    zero_fill = {c: F.coalesce(F.col(c), F.lit(0).cast(t)) for c, t in [
        ("total_rows", "bigint"), ("total_units", "bigint"), ("total_receipts", "bigint"),
        ("total_revenue", MONEY), ("total_cost", MONEY), ("total_profit", MONEY),
        ("avg_units_per_line", "double"), ("n_categories_sold", "bigint"),
        ("n_products_sold", "bigint"), ("active_days", "bigint"), ("avg_basket_size", "double"),
        ("avg_basket_value", "double"), ("profit_margin", "double"), ("revenue_per_day", "double"),
        ("units_per_day", "double"), ("total_stock", "bigint"), ("n_products_stocked", "bigint")]}
    zero_fill["cat_share"] = filled_share_map(F.col("cat_share"), categories)
    return joined.withColumns(zero_fill).select(
        *SALES_FEATURE_COLUMNS, "avg_basket_size", "avg_basket_value", "profit_margin",
        "revenue_per_day", "units_per_day", "total_stock", "n_products_stocked", "cat_share")


def feature_matrix(features: DataFrame) -> DataFrame:
    """The 15 fixed features then the category shares (by category), as one double array."""
    fixed = F.array(*[F.col(c).cast("double") for c in NUMERIC_FEATURES])
    shares = F.transform(F.array_sort(F.map_keys("cat_share")),
                         lambda k: F.element_at(F.col("cat_share"), k))
    return features.select("store_id", F.concat(fixed, F.coalesce(shares, F.array().cast("array<double>")))
                           .alias("features"))
