import pytest

from tillcast.plans import warehouse as wh

from .oracle import assert_same

CASES = [
    ("daily_sales", wh.daily_sales, wh.DAILY_SALES_SQL),
    ("daily_units", wh.daily_units, wh.DAILY_UNITS_SQL),
    ("daily_category_units", wh.daily_category_units, wh.DAILY_CATEGORY_UNITS_SQL),
    ("store_day_sales", wh.store_day_sales, wh.STORE_DAY_SALES_SQL),
    ("dedupe_sales_lines", wh.dedupe_sales_lines, wh.DEDUPE_SALES_LINES_SQL),
    ("priced_sales", wh.priced_sales, wh.PRICED_SALES_SQL),
    ("costed_sales", wh.costed_sales, wh.COSTED_SALES_SQL),
    ("sales_star_lines", wh.sales_star_lines, wh.SALES_STAR_LINES_SQL),
    ("late_sales_lines", wh.late_sales_lines, wh.LATE_SALES_LINES_SQL),
    ("product_flag_conflicts", wh.product_flag_conflicts, wh.PRODUCT_FLAG_CONFLICTS_SQL),
    ("quarantine_sales_lines", wh.quarantine_sales_lines, wh.QUARANTINE_SALES_LINES_SQL),
    ("sales_quality_report", wh.sales_quality_report, wh.SALES_QUALITY_REPORT_SQL),
    ("inventory_quality_report", wh.inventory_quality_report, wh.INVENTORY_QUALITY_REPORT_SQL),
    ("latest_inventory", wh.latest_inventory, wh.LATEST_INVENTORY_SQL),
    ("load_star_schema", wh.load_star_schema, wh.LOAD_STAR_SCHEMA_SQL),
    ("series_extent", wh.series_extent, wh.SERIES_EXTENT_SQL),
    ("distinct_categories", wh.distinct_categories, wh.DISTINCT_CATEGORIES_SQL),
    ("holdout_split", wh.holdout_split, wh.HOLDOUT_SPLIT_SQL),
    ("future_dates", wh.future_dates, wh.FUTURE_DATES_SQL),
    ("store_sales_features", wh.store_sales_features, wh.STORE_SALES_FEATURES_SQL),
    ("store_inventory_features", wh.store_inventory_features, wh.STORE_INVENTORY_FEATURES_SQL),
    ("store_category_units", wh.store_category_units, wh.STORE_CATEGORY_UNITS_SQL),
    ("category_share", wh.category_share, wh.CATEGORY_SHARE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql_statement(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
