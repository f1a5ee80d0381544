"""Trading reports against their SQL statements, and the rules of transfers and openings on small rows."""

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from tillcast.operators import trading as tr
from tillcast.plans import trading as jobs

from .oracle import assert_same

CASES = [
    (jobs.daily_sales_revisions, jobs.DAILY_SALES_REVISIONS_SQL),
    (jobs.product_classes, jobs.PRODUCT_CLASSES_SQL),
    (jobs.shelf_checks, jobs.SHELF_CHECKS_SQL),
    (jobs.opening_impact, jobs.OPENING_IMPACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_matches_sql_statement(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_opening_takes_sales_from_its_town(spark):
    start = dt.date(2023, 1, 1)
    units = {1: lambda i: 10 if i < 100 else 6, 2: lambda i: 10 if i < 100 else 12, 3: lambda i: 500 if i >= 100 else None,
             4: lambda i: 1 if i >= 50 else None, 5: lambda i: 999}
    rows = [(s, start + dt.timedelta(days=i), f(i)) for s, f in units.items() for i in range(200) if f(i) is not None]
    stores = spark.createDataFrame([(1, "l", "a"), (2, "l", "b"), (3, "l", "a"), (4, "l", "a"), (5, None, "a")],
                                   "store_id long, country string, city string")
    got = tr.opening_impact(spark.createDataFrame(rows, "store_id long, ds date, units_sold long"), stores).collect()
    assert [tuple(r) for r in got] == [
        (3, start + dt.timedelta(days=100), 1, 900, 540, 900, 1080, pytest.approx(-50))]


def test_transfers_move_all_they_can_in_few_moves(spark):
    rng = np.random.default_rng(3)
    rows = [(s, p, float(rng.integers(0, 40)) + 0.5, int(rng.integers(-3, 45))) for p in range(40) for s in range(int(rng.integers(1, 12)))]
    rows = [(s, p, e, h, max(0, int(np.ceil(e - max(h, 0))))) for s, p, e, h in rows]
    rows += [(90, 1, None, 50, None), (91, 1, 5.0, None, None), (1, 77, 0.0, 5, 0), (2, 77, 5.0, 0, 5)]
    plan = spark.createDataFrame(rows, "store_id long, product_id long, expected_units double, stock_on_hand long, order_units long")
    moves = tr.transfers(plan)
    surplus = {(s, p): int(np.floor(h - e)) for s, p, e, h, _ in rows if e is not None and h is not None and h - e >= 1}
    short = {(s, p): o for s, p, _, _, o in rows if o}
    given, taken, n = Counter(), Counter(), Counter()
    for m in moves.collect():
        assert m.units >= 1
        given[m.from_store_id, m.product_id] += m.units
        taken[m.to_store_id, m.product_id] += m.units
        n[m.product_id] += 1
    assert all(v <= surplus[k] for k, v in given.items()) and all(v <= short[k] for k, v in taken.items())
    for p in {r[1] for r in rows}:
        have, need = ([v for (_, q), v in side.items() if q == p] for side in (surplus, short))
        assert sum(v for (_, q), v in taken.items() if q == p) == min(sum(have), sum(need))
        assert n[p] == 0 or n[p] < len(have) + len(need)
    left = {(r.store_id, r.product_id): r.order_units for r in tr.remaining_orders(plan, moves).collect()}
    assert left == {k: v - taken[k] for k, v in short.items() if v > taken[k]}


def test_young_stores_follow_the_established_ones(spark):
    # Made-up sales: store 2 sells a quarter of store 1 and opened late, store 3 has no known units.
    start = dt.date(2021, 1, 1)
    old = [1000 + 400 * ((start + dt.timedelta(days=i)).weekday() == 5) for i in range(900)]

    def forecast(times: int, stores=(1, 2, 3)):
        rows = [(1, start + dt.timedelta(days=i), v) for i, v in enumerate(old)]
        rows += [(2, start + dt.timedelta(days=i), times * v // 4) for i, v in enumerate(old) if i >= 600]
        rows += [(3, start + dt.timedelta(days=800), None)]
        days = spark.createDataFrame([r for r in rows if r[0] in stores], "store_id long, ds date, units_sold long")
        return {(r.store_id, r.ds): (r.share, r.yhat) for r in tr.new_store_forecast(days).collect()}

    once, twice = forecast(1), forecast(2)
    ahead = [start + dt.timedelta(days=900 + i) for i in range(90)]
    assert set(once) == {(s, d) for s in (2, 3) for d in ahead}
    for d in ahead:
        assert once[2, d] == (pytest.approx(0.25), pytest.approx(350 if d.weekday() == 5 else 250, rel=0.05))
        assert twice[2, d] == pytest.approx([2 * v for v in once[2, d]]) and once[3, d] == twice[3, d] == (None, None)
    assert set(forecast(1, stores=(2,)).values()) == {(None, None)} and forecast(1, stores=()) == {}
