"""Warehouse jobs: loading, line populations, data-quality checks and daily series.

Each job takes a session and the folder holding the five tables and returns
a DataFrame. The SQL constants state the same results for DuckDB over views
named like the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feat
from ..operators import lines as ln
from ..operators import reporting as rep
from ..operators import series as ser
from ..session import work_folder
from ..sources.star import Star, load_star, load_summary
from ..sources.warehouse import read_warehouse_sql as run_sql


def star_of(spark: SparkSession, root: str) -> Star:
    return load_star(spark, root)


def load_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Read the five tables with their declared types; one row per table with its size."""
    return load_summary(load_star(spark, root))


#: Monthly units by country. Replayed lines are equal in every column, so DISTINCT leaves one of each.
UNITS_BY_COUNTRY_SQL = """
WITH sale AS (SELECT DISTINCT line_id, date_id, store_id, units_sold FROM fact_sales)
SELECT coalesce(country, 'unknown') AS country, year(full_date) AS year, month(full_date) AS month,
       count(*) AS n_lines, sum(units_sold) AS units_sold
FROM sale INNER JOIN dim_store USING (store_id) INNER JOIN dim_date USING (date_id)
WHERE full_date IS NOT NULL
GROUP BY 1, 2, 3
"""


def read_warehouse_sql(spark: SparkSession, root: str, query: str = UNITS_BY_COUNTRY_SQL) -> DataFrame:
    """Run a SQL query over the warehouse tables and return its rows."""
    return run_sql(spark, query, star=load_star(spark, root))


def dedupe_sales_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one row per distinct line_id as a Parquet table and return that table."""
    star = load_star(spark, root)
    path = out or f"{work_folder(spark, 'dedupe_sales_lines')}/sales_lines"
    ln.dedupe_lines(star.fact_sales).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def quarantine_sales_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split the distinct lines into a clean table and a quarantine table; return the quarantine.

    The validated lines are written once, partitioned by outcome, so every
    line lands in exactly one of the two folders and the check runs once.
    """
    star = load_star(spark, root)
    folder = out or work_folder(spark, "quarantine_sales_lines")
    checked = ln.validate_lines(star).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")))
    checked.write.mode("errorifexists").partitionBy("outcome").parquet(f"{folder}/validated")
    validated = spark.read.parquet(f"{folder}/validated")
    return (validated.where(F.col("outcome") == "quarantine")
            .select("line_id", "reason", "n_failures", "date_id", "store_id", "product_id",
                    "receipt", "units_sold", "loaded_at"))


def priced_sales(spark, root):
    return ln.priced_sales(load_star(spark, root))


def costed_sales(spark, root):
    return ln.costed_sales(load_star(spark, root))


def sales_star_lines(spark, root):
    return ln.sales_star_lines(load_star(spark, root))


def late_sales_lines(spark, root):
    return ln.late_sales_lines(load_star(spark, root))


def product_flag_conflicts(spark, root):
    return ln.product_flag_conflicts(load_star(spark, root).dim_product)


def sales_quality_report(spark, root):
    return ln.sales_quality_report(load_star(spark, root))


def inventory_quality_report(spark, root):
    return ln.inventory_quality_report(load_star(spark, root))


def latest_inventory(spark, root):
    return ln.latest_inventory(load_star(spark, root).fact_inventory)


def sales_cube(spark, root):
    """Monthly sales with every subtotal of geography and category."""
    return rep.sales_cube(load_star(spark, root))


def like_for_like_growth(spark, root):
    """Year-on-year growth per month over stores that traded in both years."""
    return rep.like_for_like_growth(ser.store_day_sales(load_star(spark, root)))


def basket_pairs(spark, root):
    """Products bought together, with how much more often than by chance."""
    return rep.basket_pairs(load_star(spark, root))


def daily_sales(spark, root):
    return ser.daily_sales(load_star(spark, root))


def daily_units(spark, root):
    return ser.daily_units(load_star(spark, root))


def daily_category_units(spark, root):
    return ser.daily_category_units(load_star(spark, root))


def store_day_sales(spark, root):
    return ser.store_day_sales(load_star(spark, root))


def series_extent(spark, root):
    star = load_star(spark, root)
    return ser.series_extent(ser.daily_units(star), ser.daily_category_units(star))


def distinct_categories(spark, root):
    return ser.distinct_categories(ser.daily_category_units(load_star(spark, root)))


def holdout_split(spark, root, n_test: int = 30):
    units = ser.daily_units(load_star(spark, root))
    return ser.holdout_split(units, [], n_test).select("ds", "y", "split")


def future_dates(spark, root, horizon: int = 90):
    return ser.future_dates(ser.category_series(load_star(spark, root)), ["category"], horizon)


def store_sales_features(spark, root):
    return feat.store_sales_features(load_star(spark, root))


def approx_store_sales_features(spark, root):
    return feat.store_sales_features(load_star(spark, root), approximate=True)


def store_inventory_features(spark, root):
    return feat.store_inventory_features(load_star(spark, root))


def store_category_units(spark, root):
    return feat.store_category_units(load_star(spark, root))


def category_share(spark, root):
    return feat.category_share(feat.store_category_units(load_star(spark, root)))


def category_share_pivot(spark, root):
    shares = feat.category_share(feat.store_category_units(load_star(spark, root)))
    return feat.category_share_pivot(shares, feat.share_categories(shares))


def store_features(spark, root):
    return feat.store_features(load_star(spark, root))


def feature_matrix(spark, root):
    return feat.feature_matrix(feat.store_features(load_star(spark, root)))


# ---------------------------------------------------------------------------
# SQL statements (DuckDB) of the jobs above. The tables are views under their
# own names; ``lines`` is the fact taken once per line_id.

_LINES = "(SELECT DISTINCT * FROM fact_sales)"

DAILY_SALES_SQL = f"""
SELECT d.full_date AS ds, CAST(SUM(l.units_sold) AS BIGINT) AS units_sold,
       CAST(SUM(l.units_sold * p.price) AS DECIMAL(38,2)) AS revenue
FROM {_LINES} l
JOIN dim_product p ON p.product_id = l.product_id AND p.is_price_missing = FALSE
JOIN dim_date d ON d.date_id = l.date_id AND d.full_date IS NOT NULL
GROUP BY d.full_date
"""

DAILY_UNITS_SQL = f"""
SELECT d.full_date AS ds, CAST(SUM(l.units_sold) AS BIGINT) AS y
FROM {_LINES} l
JOIN dim_date d ON d.date_id = l.date_id AND d.full_date IS NOT NULL
GROUP BY d.full_date
"""

DAILY_CATEGORY_UNITS_SQL = f"""
SELECT d.full_date AS ds, p.category, CAST(SUM(l.units_sold) AS BIGINT) AS units_sold
FROM {_LINES} l
JOIN dim_product p ON p.product_id = l.product_id
JOIN dim_date d ON d.date_id = l.date_id AND d.full_date IS NOT NULL
GROUP BY d.full_date, p.category
"""

STORE_DAY_SALES_SQL = f"""
SELECT l.store_id, d.full_date AS ds, CAST(SUM(l.units_sold) AS BIGINT) AS units_sold,
       CAST(SUM(CASE WHEN p.is_price_missing = FALSE THEN l.units_sold * p.price END)
            AS DECIMAL(38,2)) AS revenue,
       COUNT(*) AS n_lines, COUNT(DISTINCT l.receipt) AS n_receipts
FROM {_LINES} l
JOIN dim_store s ON s.store_id = l.store_id
JOIN dim_date d ON d.date_id = l.date_id AND d.full_date IS NOT NULL
LEFT JOIN dim_product p ON p.product_id = l.product_id
GROUP BY l.store_id, d.full_date
"""

DEDUPE_SALES_LINES_SQL = "SELECT DISTINCT * FROM fact_sales"

PRICED_SALES_SQL = f"""
SELECT l.line_id, l.date_id, l.store_id, l.product_id, l.receipt, l.units_sold, p.price,
       CAST(l.units_sold * p.price AS DECIMAL(23,2)) AS revenue
FROM {_LINES} l JOIN dim_product p ON p.product_id = l.product_id AND p.is_price_missing = FALSE
"""

COSTED_SALES_SQL = f"""
SELECT l.line_id, l.date_id, l.store_id, l.product_id, l.receipt, l.units_sold, p.price, p.cost,
       CAST(l.units_sold * p.price AS DECIMAL(23,2)) AS revenue,
       CAST(l.units_sold * p.cost AS DECIMAL(23,2)) AS line_cost,
       CAST(l.units_sold * (p.price - p.cost) AS DECIMAL(24,2)) AS profit
FROM {_LINES} l JOIN dim_product p ON p.product_id = l.product_id
  AND p.is_price_missing = FALSE AND p.is_cost_missing = FALSE
"""

SALES_STAR_LINES_SQL = f"""
SELECT l.line_id, d.full_date, l.store_id, s.store_name, s.city, s.country, s.location,
       l.product_id, p.category, p.price, p.cost, p.is_price_missing, p.is_cost_missing,
       l.receipt, l.units_sold
FROM {_LINES} l
JOIN dim_date d ON d.date_id = l.date_id
JOIN dim_store s ON s.store_id = l.store_id
JOIN dim_product p ON p.product_id = l.product_id
"""

LATE_SALES_LINES_SQL = f"""
SELECT * FROM (
  SELECT l.line_id, d.full_date, l.loaded_at,
         CAST(date_diff('day', d.full_date, CAST(timezone('UTC', l.loaded_at) AS DATE)) - 1 AS INTEGER)
           AS days_late
  FROM {_LINES} l JOIN dim_date d ON d.date_id = l.date_id AND d.full_date IS NOT NULL
) WHERE days_late >= 1
"""

PRODUCT_FLAG_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT product_id, 'price' AS field,
         CASE WHEN is_price_missing IS NULL THEN 'flag_null'
              WHEN NOT is_price_missing AND price IS NULL THEN 'missing_but_flag_false'
              WHEN is_price_missing AND price IS NOT NULL THEN 'present_but_flag_true' END AS problem
  FROM dim_product
  UNION ALL
  SELECT product_id, 'cost' AS field,
         CASE WHEN is_cost_missing IS NULL THEN 'flag_null'
              WHEN NOT is_cost_missing AND cost IS NULL THEN 'missing_but_flag_false'
              WHEN is_cost_missing AND cost IS NOT NULL THEN 'present_but_flag_true' END AS problem
  FROM dim_product
) WHERE problem IS NOT NULL
"""

QUARANTINE_SALES_LINES_SQL = f"""
WITH v AS (
  SELECT l.*,
         l.units_sold IS NULL AS f1,
         s.store_id IS NULL AS f2,
         p.product_id IS NULL AS f3,
         d.date_id IS NULL AS f4,
         l.receipt IS NULL AS f5
  FROM {_LINES} l
  LEFT JOIN dim_store s ON s.store_id = l.store_id
  LEFT JOIN dim_product p ON p.product_id = l.product_id
  LEFT JOIN (SELECT date_id FROM dim_date WHERE full_date IS NOT NULL) d ON d.date_id = l.date_id
)
SELECT line_id,
       CASE WHEN f1 THEN 'null_units' WHEN f2 THEN 'unknown_store' WHEN f3 THEN 'unknown_product'
            WHEN f4 THEN 'unknown_date' ELSE 'null_receipt' END AS reason,
       CAST(CAST(f1 AS INT) + CAST(f2 AS INT) + CAST(f3 AS INT) + CAST(f4 AS INT) + CAST(f5 AS INT)
            AS INTEGER) AS n_failures,
       date_id, store_id, product_id, receipt, units_sold, loaded_at
FROM v WHERE f1 OR f2 OR f3 OR f4 OR f5
"""

SALES_QUALITY_REPORT_SQL = f"""
WITH j AS (
  SELECT l.*, s.store_id AS s_id, p.product_id AS p_id, d.full_date
  FROM {_LINES} l
  LEFT JOIN dim_store s ON s.store_id = l.store_id
  LEFT JOIN dim_product p ON p.product_id = l.product_id
  LEFT JOIN (SELECT * FROM dim_date WHERE full_date IS NOT NULL) d ON d.date_id = l.date_id
), c AS (
  SELECT (SELECT COUNT(*) FROM fact_sales) AS stored_rows,
         COUNT(*) AS distinct_lines,
         COUNT(*) FILTER (WHERE units_sold IS NULL) AS null_units,
         COUNT(*) FILTER (WHERE units_sold < 0) AS negative_units,
         COUNT(*) FILTER (WHERE units_sold = 0) AS zero_units,
         COUNT(*) FILTER (WHERE store_id IS NULL) AS null_store,
         COUNT(*) FILTER (WHERE store_id IS NOT NULL AND s_id IS NULL) AS unknown_store,
         COUNT(*) FILTER (WHERE product_id IS NULL) AS null_product,
         COUNT(*) FILTER (WHERE product_id IS NOT NULL AND p_id IS NULL) AS unknown_product,
         COUNT(*) FILTER (WHERE receipt IS NULL) AS null_receipt,
         COUNT(*) FILTER (WHERE full_date IS NULL) AS unknown_date,
         COUNT(*) FILTER (WHERE date_diff('day', full_date, CAST(timezone('UTC', loaded_at) AS DATE)) - 1 >= 1)
           AS late_lines
  FROM j
)
SELECT check_name, CAST(n AS BIGINT) AS n FROM (
  SELECT 'stored_rows' AS check_name, stored_rows AS n FROM c
  UNION ALL SELECT 'distinct_lines', distinct_lines FROM c
  UNION ALL SELECT 'replayed_copies', stored_rows - distinct_lines FROM c
  UNION ALL SELECT 'null_units', null_units FROM c
  UNION ALL SELECT 'negative_units', negative_units FROM c
  UNION ALL SELECT 'zero_units', zero_units FROM c
  UNION ALL SELECT 'null_store', null_store FROM c
  UNION ALL SELECT 'unknown_store', unknown_store FROM c
  UNION ALL SELECT 'null_product', null_product FROM c
  UNION ALL SELECT 'unknown_product', unknown_product FROM c
  UNION ALL SELECT 'null_receipt', null_receipt FROM c
  UNION ALL SELECT 'unknown_date', unknown_date FROM c
  UNION ALL SELECT 'late_lines', late_lines FROM c
)
"""

INVENTORY_QUALITY_REPORT_SQL = """
WITH j AS (
  SELECT i.*, s.store_id AS s_id, p.product_id AS p_id
  FROM fact_inventory i
  LEFT JOIN dim_store s ON s.store_id = i.store_id
  LEFT JOIN dim_product p ON p.product_id = i.product_id
), c AS (
  SELECT COUNT(*) AS stored_rows,
         COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM fact_inventory)) AS repeated_rows,
         (SELECT COUNT(*) FROM (SELECT store_id, product_id FROM fact_inventory
                                GROUP BY store_id, product_id
                                HAVING COUNT(DISTINCT counted_at) > 1)) AS recounted_pairs,
         COUNT(*) FILTER (WHERE stock_on_hand IS NULL) AS null_stock,
         COUNT(*) FILTER (WHERE stock_on_hand < 0) AS negative_stock,
         COUNT(*) FILTER (WHERE stock_on_hand = 0) AS zero_stock,
         COUNT(*) FILTER (WHERE s_id IS NULL) AS unknown_store,
         COUNT(*) FILTER (WHERE p_id IS NULL) AS unknown_product,
         (SELECT COUNT(*) FROM dim_store WHERE store_id NOT IN
            (SELECT store_id FROM fact_inventory WHERE store_id IS NOT NULL)) AS stores_without_counts
  FROM j
)
SELECT check_name, CAST(n AS BIGINT) AS n FROM (
  SELECT 'stored_rows' AS check_name, stored_rows AS n FROM c
  UNION ALL SELECT 'repeated_rows', repeated_rows FROM c
  UNION ALL SELECT 'recounted_pairs', recounted_pairs FROM c
  UNION ALL SELECT 'null_stock', null_stock FROM c
  UNION ALL SELECT 'negative_stock', negative_stock FROM c
  UNION ALL SELECT 'zero_stock', zero_stock FROM c
  UNION ALL SELECT 'unknown_store', unknown_store FROM c
  UNION ALL SELECT 'unknown_product', unknown_product FROM c
  UNION ALL SELECT 'stores_without_counts', stores_without_counts FROM c
)
"""

LATEST_INVENTORY_SQL = """
SELECT store_id, product_id,
       arg_max(stock_on_hand, counted_at) AS stock_on_hand,
       MAX(counted_at) AS counted_at,
       COUNT(DISTINCT counted_at) AS n_counts
FROM fact_inventory GROUP BY store_id, product_id
"""

LOAD_STAR_SCHEMA_SQL = """
SELECT 'fact_sales' AS table_name, COUNT(*) AS n_rows, 7 AS n_columns FROM fact_sales
UNION ALL SELECT 'fact_inventory', COUNT(*), 4 FROM fact_inventory
UNION ALL SELECT 'dim_store', COUNT(*), 5 FROM dim_store
UNION ALL SELECT 'dim_product', COUNT(*), 7 FROM dim_product
UNION ALL SELECT 'dim_date', COUNT(*), 2 FROM dim_date
"""

SERIES_EXTENT_SQL = f"""
SELECT 'total' AS series, CAST(NULL AS VARCHAR) AS category, COUNT(*) AS n_days,
       MIN(ds) AS first_ds, MAX(ds) AS last_ds
FROM ({DAILY_UNITS_SQL})
UNION ALL
SELECT 'category', category, COUNT(*), MIN(ds), MAX(ds)
FROM ({DAILY_CATEGORY_UNITS_SQL}) WHERE category IS NOT NULL GROUP BY category
"""

DISTINCT_CATEGORIES_SQL = f"""
SELECT category, CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS position,
       CAST(COUNT(*) OVER () AS INTEGER) AS n_categories
FROM (SELECT DISTINCT category FROM ({DAILY_CATEGORY_UNITS_SQL}) WHERE category IS NOT NULL)
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT ds, y, CASE WHEN row_number() OVER (ORDER BY ds DESC) <= 30 THEN 'test' ELSE 'train' END AS split
FROM ({DAILY_UNITS_SQL})
"""

FUTURE_DATES_SQL = f"""
WITH c AS (SELECT * FROM ({DAILY_CATEGORY_UNITS_SQL}) WHERE category IS NOT NULL)
SELECT category, ds, TRUE AS is_history FROM c
UNION ALL
SELECT category, CAST(last_ds + INTERVAL (i) DAY AS DATE) AS ds, FALSE AS is_history
FROM (SELECT category, MAX(ds) AS last_ds FROM c GROUP BY category), range(1, 91) t(i)
"""

_COSTED_STORE_LINES = f"""
SELECT l.*, p.category, p.price, p.cost, d.full_date
FROM {_LINES} l
JOIN dim_product p ON p.product_id = l.product_id
  AND p.is_price_missing = FALSE AND p.is_cost_missing = FALSE
JOIN dim_store s ON s.store_id = l.store_id
JOIN dim_date d ON d.date_id = l.date_id
"""

STORE_SALES_FEATURES_SQL = f"""
SELECT s.store_id, s.store_name, s.city, s.country, s.location, a.total_rows, a.total_units,
       a.total_receipts, a.total_revenue, a.total_cost, a.total_profit, a.avg_units_per_line,
       a.n_categories_sold, a.n_products_sold, a.active_days
FROM (
  SELECT store_id, COUNT(*) AS total_rows, CAST(SUM(units_sold) AS BIGINT) AS total_units,
         COUNT(DISTINCT receipt) AS total_receipts,
         CAST(SUM(units_sold * price) AS DECIMAL(38,2)) AS total_revenue,
         CAST(SUM(units_sold * cost) AS DECIMAL(38,2)) AS total_cost,
         CAST(SUM(units_sold * (price - cost)) AS DECIMAL(38,2)) AS total_profit,
         AVG(units_sold) AS avg_units_per_line,
         COUNT(DISTINCT category) AS n_categories_sold,
         COUNT(DISTINCT product_id) AS n_products_sold,
         COUNT(DISTINCT full_date) AS active_days
  FROM ({_COSTED_STORE_LINES}) GROUP BY store_id
) a JOIN dim_store s ON s.store_id = a.store_id
"""

STORE_INVENTORY_FEATURES_SQL = """
SELECT i.store_id, CAST(SUM(i.stock_on_hand) AS BIGINT) AS total_stock,
       COUNT(DISTINCT i.product_id) AS n_products_stocked
FROM fact_inventory i WHERE i.store_id IN (SELECT store_id FROM dim_store)
GROUP BY i.store_id
"""

STORE_CATEGORY_UNITS_SQL = f"""
SELECT l.store_id, p.category, CAST(SUM(l.units_sold) AS BIGINT) AS cat_units
FROM {_LINES} l JOIN dim_product p ON p.product_id = l.product_id
GROUP BY l.store_id, p.category
"""

CATEGORY_SHARE_SQL = f"""
SELECT store_id, category, cat_units, store_total,
       CAST(cat_units AS DOUBLE) / NULLIF(CAST(store_total AS DOUBLE), 0) AS cat_share
FROM (SELECT *, CAST(SUM(cat_units) OVER (PARTITION BY store_id) AS BIGINT) AS store_total
      FROM ({STORE_CATEGORY_UNITS_SQL}))
"""
