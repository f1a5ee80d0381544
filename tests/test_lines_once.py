"""The deduplicated line table that several readers share."""

import contextlib
import io

from tillcast.operators import lines as ln
from tillcast.operators.features import store_features
from tillcast.plans import forecasting as fp
from tillcast.sources.star import load_star


def test_lines_are_shuffled_once(spark, odd):
    star = load_star(spark, odd)
    once = ln.lines_once(star)
    assert once.fact_sales.count() == star.fact_sales.select("line_id").distinct().count() < star.fact_sales.count()
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        ln.dedupe_lines(once.fact_sales).select("line_id", "units_sold").explain()
    assert "Bucketed: true" in plan.getvalue() and "Exchange" not in plan.getvalue()
    assert sorted(map(str, store_features(once).collect())) == sorted(map(str, store_features(star).collect()))


def test_forecast_run_writes_all_outputs(spark, odd, tmp_path):
    counts = {r["output"]: r["n_rows"] for r in fp.forecast_run(spark, odd, str(tmp_path)).collect()}
    (run,) = tmp_path.iterdir()
    assert {p.name.split(".")[0] for p in run.iterdir() if not p.name.startswith(("_", "."))} == set(counts)
    assert counts["forecast_evaluation"] == 30 and counts["backtest_accuracy"] == 1
    assert counts["forecast_results"] == fp.ser.daily_sales(load_star(spark, odd)).count() + 90
