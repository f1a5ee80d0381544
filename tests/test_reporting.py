"""Reports on a handful of lines with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.operators import reporting as rep
from tillcast.plans import forecasting as fp
from tillcast.sources.star import Star


def star(spark, lines, products=((1, "a", 2.0, False), (2, None, 3.0, True), (3, "b", 1.0, False))):
    when = dt.datetime(2023, 5, 2)
    fact = spark.createDataFrame([(i, *row, when) for i, row in enumerate(lines)] * 2,
                                 "line_id long, date_id int, store_id long, product_id long, receipt long, units_sold int, loaded_at timestamp")
    stores = spark.createDataFrame([(1, "x", "c1", "l1", "High Street"), (2, "y", None, "l1", None), (3, "z", "c1", None, None)],
                                   "store_id long, store_name string, city string, country string, location string")
    goods = spark.createDataFrame([(i, f"p{i}", c, Decimal(p), Decimal(1), m, False) for i, c, p, m in products],
                                  "product_id long, product_name string, category string, price decimal(12,2), cost decimal(12,2),"
                                  " is_price_missing boolean, is_cost_missing boolean")
    days = spark.createDataFrame([(20230501, dt.date(2023, 5, 1)), (20230602, dt.date(2023, 6, 2)), (-1, None)], "date_id int, full_date date")
    return Star(fact, None, stores, goods, days)


def test_cube_tells_nulls_from_subtotals(spark):
    lines = [(20230501, 1, 1, 7, 2), (20230501, 1, 2, 7, 1), (20230501, 2, 1, 8, 1), (20230501, 3, 2, None, 5), (-1, 1, 1, 9, 9)]
    cube = rep.sales_cube(star(spark, lines))
    got = {(r.geo_level, r.country, r.city, r.store_id, r.all_categories, r.category): (r.units_sold, r.revenue, r.n_receipts)
           for r in cube.collect()}
    assert got["total", None, None, None, True, None] == (9, Decimal(6), 2)
    assert got["total", None, None, None, False, None] == (6, None, 1)
    assert got["country", "l1", None, None, True, None] == (4, Decimal(6), 2)
    assert got["country", None, None, None, True, None] == (5, None, 0)
    assert got["city", "l1", None, None, False, "a"] == (1, Decimal(2), 1)
    assert got["store", "l1", "c1", 1, False, "a"] == (2, Decimal(4), 1)
    assert len(got) == cube.count() == 22


def test_growth_counts_comparable_stores_only(spark):
    day = dt.date
    rows = [(1, day(2022, 1, 5), 1, Decimal(1)), (1, day(2022, 3, 5), 10, Decimal(100)), (1, day(2023, 3, 6), 12, Decimal(150)),
            (2, day(2022, 3, 1), 5, Decimal(50)), (2, day(2023, 3, 1), 50, Decimal(500)), (3, day(2023, 3, 1), 7, None)]
    got = rep.like_for_like_growth(spark.createDataFrame(rows, "store_id long, ds date, units_sold long, revenue decimal(38,2)")).collect()
    assert [tuple(r) for r in got] == [(day(2023, 3, 1), 1, 3, 12, 10, Decimal(150), Decimal(100), 50.0)]


def test_pairs_of_products(spark):
    baskets = {1: [1, 2], 2: [1, 2], 3: [1], 4: [3], 5: [2, 3], 6: [9]}
    lines = [(20230501, 1, p, r, 1) for r, ps in baskets.items() for p in ps] + [(20230501, 1, 3, 1, -1), (20230501, 1, 1, None, 1)]
    got = rep.basket_pairs(star(spark, lines), min_support=0.4).collect()
    assert [tuple(r) for r in got] == [(1, 2, 3, 3, 2, pytest.approx(2 * 5 / 9))]
    assert rep.basket_pairs(star(spark, lines), min_support=0.2).count() == 2


def test_seasonal_profile_follows_a_planted_week(spark):
    start = dt.date(2021, 1, 1)
    rows = [(start + dt.timedelta(days=i), 100 + 30 * ((start + dt.timedelta(days=i)).weekday() == 5)) for i in range(500)]
    daily = spark.createDataFrame(rows, "ds date, units_sold long").withColumn("revenue", F.lit(1.0))
    got = {(r.component, r.position): r.effect for r in fp.seasonal_profile_frame(daily).collect()}
    assert len(got) == 372 and sum(got["weekly", i] for i in range(1, 8)) == pytest.approx(0, abs=1e-6)
    assert got["weekly", 6] == pytest.approx(30 * 6 / 7, abs=2)


def test_unusual_days_are_a_spike_and_a_closure(spark):
    rng = np.random.default_rng(1)
    start = dt.date(2021, 1, 1)
    rows = []
    for i in range(3 * 365):
        day = start + dt.timedelta(days=i)
        units = (100 + 40 * (day.weekday() == 5)) * rng.normal(1, 0.05)
        if i != 700:
            rows.append((1, day, int(units * (3 if i == 400 else 1))))
    rows += [(2, start, 5), (3, start, None)]
    got = {r.ds: r.side for r in fp.unusual_days(spark.createDataFrame(rows, "store_id long, ds date, y long")).collect()}
    assert got.pop(start + dt.timedelta(days=400)) == "high" and got.pop(start + dt.timedelta(days=700)) == "low"
    assert len(got) <= 0.03 * len(rows)


def test_orders_share_demand_by_units_sold(spark):
    s = star(spark, [(20230501, 1, 1, 7, 30), (20230501, 1, 2, 7, 10), (20230501, 1, 3, 8, -4), (20230501, 2, 1, 9, None), (-1, 9, 1, 9, 5)])
    demand = spark.createDataFrame([(1, 81.0), (2, 10.0)], "store_id long, demand double")
    stock = spark.createDataFrame([(1, 1, 20), (1, 2, -3), (3, 1, 4)], "store_id long, product_id long, stock_on_hand long")
    got = {(r.store_id, r.product_id): (r.expected_units, r.stock_on_hand, r.order_units)
           for r in rep.replenishment(demand, rep.product_weights(s), stock).collect()}
    assert got == {(1, 1): (60.75, 20, 41), (1, 2): (20.25, -3, 21), (1, 3): (0.0, None, None), (2, 1): (None, None, None), (3, 1): (None, 4, None)}
