"""Load-by-load maintenance against a full rebuild, after every load."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillcast.functions.timeutil import utc_date
from tillcast.operators.features import store_sales_features
from tillcast.operators.series import store_day_sales
from tillcast.sources.star import Star, load_star
from tillcast.streaming import tables as st
from tillcast.streaming.lines import LineStore, apply_lines
from tillcast.streaming.versions import LoadHistory, store_day_totals, store_feature_totals

REBUILDS = {"store_day_sales": store_day_sales, "store_sales_features": store_sales_features}


def load_day():
    return utc_date(F.col("loaded_at"))


def rows(frame, columns):
    return sorted(map(str, frame.select(*columns).collect()))


def same_as_rebuild(spark, history, star, until):
    so_far = Star(star.fact_sales.where(load_day() <= F.lit(until)), star.fact_inventory, star.dim_store, star.dim_product, star.dim_date)
    for name, rebuild in REBUILDS.items():
        want = rebuild(so_far)
        assert rows(history.table(spark, name, until), want.columns) == rows(want, want.columns)


@pytest.fixture()
def star(spark, odd):
    """The tables with the lines of a few busy loads, far apart, and one line that comes again in a later load."""
    star = load_star(spark, odd)
    busy = [r[0] for r in star.fact_sales.groupBy(load_day().alias("d")).count().orderBy(F.desc("count"), "d").limit(5).collect()]
    lines = star.fact_sales.where(load_day().isin(busy))
    again = lines.where(load_day() == F.lit(min(busy))).limit(3).withColumn("loaded_at", F.lit(dt.datetime.combine(max(busy), dt.time(3))))
    return Star(lines.unionByName(again).checkpoint(), star.fact_inventory, star.dim_store, star.dim_product, star.dim_date)


def test_every_load_is_a_version(spark, star, tmp_path):
    history = LoadHistory(str(tmp_path), [store_day_totals(star), store_feature_totals(star)])
    days = [r[0] for r in star.fact_sales.select(load_day()).distinct().orderBy(load_day()).collect()]
    load = {d: star.fact_sales.where(load_day() == F.lit(d)) for d in days}
    with pytest.raises(ValueError):
        history.table(spark, "store_day_sales")
    assert history.apply(spark, load[days[0]]) == days[:1]
    same_as_rebuild(spark, history, star, days[0])
    assert history.apply(spark, star.fact_sales.where(load_day() <= F.lit(days[3]))) == days[1:4]  # the first is a replay
    assert history.apply(spark, load[days[2]]) == []
    assert history.apply(spark, load[days[4]]) == days[4:]
    for day in days:
        same_as_rebuild(spark, history, star, day)
    history.compact(spark)
    history.compact(spark)
    assert history.apply(spark, star.fact_sales) == []
    same_as_rebuild(spark, history, star, days[1])
    same_as_rebuild(spark, history, star, days[-1])


def test_an_interrupted_load_leaves_no_trace(spark, star, tmp_path, monkeypatch):
    history = LoadHistory(str(tmp_path), [store_day_totals(star)])
    with monkeypatch.context() as stopped:
        stopped.setattr(LoadHistory, "_record", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            history.apply(spark, star.fact_sales)
    history.apply(spark, star.fact_sales)
    want = store_day_sales(star)
    assert rows(history.table(spark, "store_day_sales"), want.columns) == rows(want, want.columns)


def test_closed_days_are_final(spark, tmp_path):
    day = dt.date(2024, 3, 1)
    star = load_star(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    store = LineStore(str(tmp_path), [st.on_time_table(star)])

    def take(*lines):
        """Made-up lines of 1 March: (line, units, day and hour of March when it arrives)."""
        batch = spark.createDataFrame([(i, 20240301, 1, 1, 1, units, dt.datetime(2024, 3, d, h)) for i, units, d, h in lines],
                                      star.fact_sales.schema)
        for _ in range(2):  # a batch may be repeated after a failure
            apply_lines(spark, store, batch)
            st.close_days(spark, store, batch)
        found = {r.ds: (r.y, r.n_dropped) for r in st.daily_units_on_time(spark, store).collect()}
        closed = tmp_path / st.CLOSED_DAYS
        return found[day], spark.read.parquet(str(closed)).count() if closed.exists() else 0

    assert take((1, 5, 2, 3), (2, 7, 8, 1)) == ((12, 0), 0)
    assert take((3, 1, 8, 23)) == ((13, 0), 0)
    assert take((4, 100, 9, 1)) == ((13, 1), 1)  # the allowance ended at midnight
    assert take((5, 100, 30, 1)) == ((13, 2), 1)
    assert take((6, 100, 8, 5)) == ((13, 3), 1)  # in time by its stamp, but the day is closed
