import math

import pytest

from tillcast.operators import features as feat
from tillcast.plans import warehouse as wh
from tillcast.sources.star import load_star

from .oracle import duck


def _div(a, b):
    return None if a is None or b is None or b == 0 else float(a) / float(b)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_store_features_follow_their_parts(spark, request, which):
    root = request.getfixturevalue(which)
    con = duck(root)
    cols = ["store_id", "store_name", "city", "country", "location", "total_rows", "total_units",
            "total_receipts", "total_revenue", "total_cost", "total_profit", "avg_units_per_line",
            "n_categories_sold", "n_products_sold", "active_days"]
    sales = {r[0]: dict(zip(cols, r)) for r in con.execute(wh.STORE_SALES_FEATURES_SQL).fetchall()}
    inv = {r[0]: r for r in con.execute(wh.STORE_INVENTORY_FEATURES_SQL).fetchall()}
    shares = con.execute(wh.CATEGORY_SHARE_SQL).fetchall()
    cats = sorted({r[1] for r in shares if r[1] is not None})
    got = {r["store_id"]: r for r in feat.store_features(load_star(spark, root)).collect()}
    assert set(got) == set(sales)
    for sid, e in sales.items():
        g = got[sid]
        for c in cols[:5]:
            assert g[c] == e[c]
        for c in ["total_rows", "total_units", "total_receipts", "n_categories_sold", "n_products_sold", "active_days"]:
            assert g[c] == (e[c] or 0)
        rev = float(e["total_revenue"]) if e["total_revenue"] is not None else None
        expect = {
            "avg_basket_size": _div(e["total_units"], e["total_receipts"]),
            "avg_basket_value": _div(rev, e["total_receipts"]),
            "profit_margin": None if _div(e["total_profit"], rev) is None else _div(e["total_profit"], rev) * 100,
            "revenue_per_day": _div(rev, e["active_days"]),
            "units_per_day": _div(e["total_units"], e["active_days"]),
        }
        for c, v in expect.items():
            assert math.isclose(g[c], v or 0.0, rel_tol=1e-12, abs_tol=1e-12), (c, g[c], v)
        stock = inv.get(sid)
        assert g["total_stock"] == ((stock[1] or 0) if stock else 0)
        assert g["n_products_stocked"] == (stock[2] if stock else 0)
        assert list(g["cat_share"].keys()) == cats or sorted(g["cat_share"]) == cats
        mine = {r[1]: r[4] for r in shares if r[0] == sid and r[1] is not None}
        for c in cats:
            assert math.isclose(g["cat_share"][c], mine.get(c) or 0.0, abs_tol=1e-12)


def test_feature_vector_order(spark, sf001):
    star = load_star(spark, sf001)
    f = feat.store_features(star)
    row = f.orderBy("store_id").first()
    vec = feat.feature_matrix(f).orderBy("store_id").first()["features"]
    fixed = [float(row[c]) for c in feat.NUMERIC_FEATURES]
    cats = sorted(row["cat_share"])
    assert vec == fixed + [row["cat_share"][c] for c in cats]


def test_pivot_columns_sorted_and_filled(spark, odd):
    shares = feat.category_share(feat.store_category_units(load_star(spark, odd)))
    cats = feat.share_categories(shares)
    wide = feat.category_share_pivot(shares, cats)
    assert wide.columns == ["store_id"] + [f"cat_share_{c}" for c in cats]
    assert cats == sorted(cats)
    for r in wide.collect():
        assert all(r[f"cat_share_{c}"] is not None for c in cats)


def test_pivot_keeps_categories_apart_that_differ_in_letter_case(spark):
    rows = [(1, "BAKERY", 0.25), (1, "Bakery", 0.75), (2, "bakery", 1.0), (2, "Bakery_2", None), (3, "Tea `x`.y", 1.0)]
    shares = spark.createDataFrame(rows, "store_id long, category string, cat_share double")
    wide = feat.category_share_pivot(shares, feat.share_categories(shares))
    assert wide.columns == ["store_id", "cat_share_BAKERY", "cat_share_Bakery_3", "cat_share_Bakery_2",
                            "cat_share_Tea `x`.y", "cat_share_bakery_4"]
    assert sorted(map(tuple, wide.collect())) == [
        (1, 0.25, 0.75, 0.0, 0.0, 0.0), (2, 0.0, 0.0, 0.0, 0.0, 1.0), (3, 0.0, 0.0, 0.0, 1.0, 0.0)]
