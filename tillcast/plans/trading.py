"""Jobs for buyers, store teams and finance, each with the SQL (DuckDB) that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import trading as tr
from ..operators.series import store_day_sales
from ..session import ensure_checkpoint_dir, work_folder
from ..sources.star import load_star
from .forecasting import replenishment_plan
from .warehouse import LATEST_INVENTORY_SQL, PRICED_SALES_SQL, STORE_DAY_SALES_SQL


def daily_sales_revisions(spark: SparkSession, root: str) -> DataFrame:
    """When late loads changed a day's reported sales, and by how much."""
    return tr.daily_sales_revisions(load_star(spark, root))


def product_classes(spark: SparkSession, root: str) -> DataFrame:
    """Products by part in revenue and steadiness of demand."""
    return tr.product_classes(load_star(spark, root))


def shelf_checks(spark: SparkSession, root: str) -> DataFrame:
    """Products in stock on paper that have stopped selling, with the chance of such a silence."""
    return tr.shelf_checks(load_star(spark, root))


def opening_impact(spark: SparkSession, root: str) -> DataFrame:
    """What each new store did to the sales of its town's established stores."""
    star = load_star(spark, root)
    return tr.opening_impact(store_day_sales(star), star.dim_store)


def new_store_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Ninety days of units for stores too young to show the seasons themselves."""
    return tr.new_store_forecast(store_day_sales(load_star(spark, root)))


def stock_transfers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Transfers that cover shortages from other stores' surplus; the orders still needed are written to ``out``."""
    ensure_checkpoint_dir(spark)
    plan = replenishment_plan(spark, root).checkpoint()
    moves = tr.transfers(plan).checkpoint()
    tr.remaining_orders(plan, moves).write.mode("errorifexists").parquet(
        out or f"{work_folder(spark, 'stock_transfers')}/orders")
    return moves


#: Each version is added up anew from all lines loaded by then.
DAILY_SALES_REVISIONS_SQL = """
WITH sale AS (
  SELECT d.full_date AS ds, CAST(timezone('UTC', l.loaded_at) AS DATE) AS load_date, l.units_sold, l.units_sold * p.price AS money
  FROM (SELECT DISTINCT * FROM fact_sales) l
  JOIN dim_product p ON p.product_id = l.product_id AND p.is_price_missing = FALSE
  JOIN dim_date d ON d.date_id = l.date_id AND d.full_date IS NOT NULL
), version AS (
  SELECT v.ds, v.load_date, CAST(SUM(s.units_sold) AS BIGINT) AS units_sold, CAST(SUM(s.money) AS DECIMAL(38,2)) AS revenue
  FROM (SELECT DISTINCT ds, load_date FROM sale) v JOIN sale s ON s.ds = v.ds AND s.load_date <= v.load_date
  GROUP BY v.ds, v.load_date
)
SELECT ds, load_date, CAST(row_number() OVER w AS INTEGER) AS version, units_sold, revenue,
       coalesce(units_sold, 0) - coalesce(lag(units_sold) OVER w, 0) AS units_change,
       coalesce(revenue, 0) - coalesce(lag(revenue) OVER w, 0) AS revenue_change
FROM version WINDOW w AS (PARTITION BY ds ORDER BY load_date)
"""

PRODUCT_CLASSES_SQL = f"""
WITH sale AS (
  SELECT s.*, date_trunc('month', full_date) AS month FROM ({PRICED_SALES_SQL}) s
  JOIN dim_date d ON d.date_id = s.date_id AND d.full_date IS NOT NULL
), product AS (
  SELECT product_id, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue, MIN(month) AS first_month FROM sale GROUP BY product_id
), calendar AS (
  SELECT product_id, unnest(generate_series(first_month, (SELECT MAX(month) FROM sale), INTERVAL 1 MONTH)) AS month FROM product
), monthly AS (
  SELECT c.product_id, c.month, coalesce(SUM(s.units_sold), 0) AS units
  FROM calendar c LEFT JOIN sale s ON s.product_id = c.product_id AND s.month = c.month GROUP BY c.product_id, c.month
), steadiness AS (
  SELECT product_id, CASE WHEN AVG(units) > 0 THEN stddev_pop(units) / AVG(units) END AS variation FROM monthly GROUP BY product_id
), ranked AS (
  SELECT product_id, SUM(revenue) OVER (ORDER BY revenue DESC, product_id) - revenue AS before, SUM(revenue) OVER () AS total
  FROM product WHERE revenue > 0
)
SELECT p.product_id, p.revenue,
       CASE WHEN 100 * r.before < 80 * r.total THEN 'A' WHEN 100 * r.before < 95 * r.total THEN 'B' ELSE 'C' END AS revenue_class,
       s.variation, CASE WHEN s.variation <= 0.5 THEN 'X' WHEN s.variation <= 1 THEN 'Y' ELSE 'Z' END AS demand_class
FROM product p JOIN steadiness s ON s.product_id = p.product_id LEFT JOIN ranked r ON r.product_id = p.product_id
"""

SHELF_CHECKS_SQL = f"""
WITH trading AS (SELECT store_id, ds FROM ({STORE_DAY_SALES_SQL})),
sold AS (
  SELECT l.store_id, l.product_id, MIN(t.ds) AS first_sold, MAX(t.ds) AS last_sold, COUNT(DISTINCT t.ds) AS n_sold
  FROM fact_sales l JOIN dim_date d ON d.date_id = l.date_id JOIN trading t ON t.store_id = l.store_id AND t.ds = d.full_date
  WHERE l.units_sold > 0 GROUP BY l.store_id, l.product_id
), counted AS (
  SELECT s.*, i.stock_on_hand,
         (SELECT COUNT(*) FROM trading t WHERE t.store_id = s.store_id AND t.ds >= s.first_sold) AS n_days,
         (SELECT COUNT(*) FROM trading t WHERE t.store_id = s.store_id AND t.ds > s.last_sold) AS n_silent
  FROM sold s JOIN ({LATEST_INVENTORY_SQL}) i ON i.store_id = s.store_id AND i.product_id = s.product_id AND i.stock_on_hand > 0
)
SELECT store_id, product_id, stock_on_hand, last_sold, n_sold, n_days, n_silent,
       power(1 - CAST(n_sold AS DOUBLE) / n_days, n_silent) AS chance
FROM counted
"""

OPENING_IMPACT_SQL = f"""
WITH day AS (
  SELECT v.store_id, v.ds, v.units_sold, s.country, s.city FROM ({STORE_DAY_SALES_SQL}) v
  JOIN dim_store s ON s.store_id = v.store_id AND s.country IS NOT NULL AND s.city IS NOT NULL
), store AS (SELECT store_id, country, city, MIN(ds) AS opened_on FROM day GROUP BY ALL),
sums AS (
  SELECT o.store_id, o.opened_on, COUNT(DISTINCT e.store_id) FILTER (WHERE near) AS n_neighbours,
         CAST(SUM(units_sold) FILTER (WHERE near AND ds < o.opened_on) AS BIGINT) AS units_before,
         CAST(SUM(units_sold) FILTER (WHERE near AND ds >= o.opened_on) AS BIGINT) AS units_after,
         CAST(SUM(units_sold) FILTER (WHERE NOT near AND ds < o.opened_on) AS BIGINT) AS others_before,
         CAST(SUM(units_sold) FILTER (WHERE NOT near AND ds >= o.opened_on) AS BIGINT) AS others_after
  FROM store o
  JOIN (SELECT store_id, country, city, opened_on AS e_opened FROM store) e ON e.e_opened <= o.opened_on - 90
  CROSS JOIN LATERAL (SELECT e.country = o.country AND e.city = o.city AS near)
  LEFT JOIN (SELECT store_id, ds, units_sold FROM day) d ON d.store_id = e.store_id AND d.ds BETWEEN o.opened_on - 90 AND o.opened_on + 89
  WHERE o.opened_on - 90 >= (SELECT MIN(ds) FROM day) AND o.opened_on + 89 <= (SELECT MAX(ds) FROM day)
  GROUP BY o.store_id, o.opened_on
)
SELECT *, ((units_after / nullif(units_before, 0)) / nullif(others_after / nullif(others_before, 0), 0) - 1) * 100 AS impact_pct
FROM sums WHERE n_neighbours > 0
"""
