"""Reports for buyers, store teams and finance, built on the sales lines and stock counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import with_running_total
from ..functions.timeutil import utc_date
from ..session import ensure_checkpoint_dir
from ..sources.star import Star
from .forecast import forecast_fit, forecast_predict
from .lines import dedupe_lines, known_days, latest_inventory, priced_products

MONEY = "decimal(38,2)"


def daily_sales_revisions(star: Star) -> DataFrame:
    """Every version that a day's sales went through as loads brought more of its lines.

    One row per day and load date. The last version of a day is its row in the daily sales.
    """
    lines = dedupe_lines(star.fact_sales).select("line_id", "date_id", "product_id", "units_sold", "loaded_at")
    loads = (lines.join(priced_products(star.dim_product).select("product_id", "price"), "product_id")
             .join(known_days(star.dim_date), "date_id")
             .groupBy(F.col("full_date").alias("ds"), utc_date(F.col("loaded_at")).alias("load_date"))
             .agg(F.sum("units_sold").alias("units"), F.sum(F.col("units_sold") * F.col("price")).cast(MONEY).alias("money")))
    so_far = Window.partitionBy("ds").orderBy("load_date")
    return loads.select(
        "ds", "load_date", F.row_number().over(so_far).alias("version"),
        F.sum("units").over(so_far).alias("units_sold"), F.sum("money").over(so_far).cast(MONEY).alias("revenue"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units_change"),
        F.coalesce("money", F.lit(0)).cast(MONEY).alias("revenue_change"))


def product_classes(star: Star) -> DataFrame:
    """Products by their part in revenue (A, B, C) and how steady their monthly units are (X, Y, Z).

    A products bring the first 80% of revenue and B products the next 15%. Months without sales count
    as zero from a product's first line on.
    """
    ensure_checkpoint_dir(star.fact_sales.sparkSession)
    lines = dedupe_lines(star.fact_sales).select("line_id", "date_id", "product_id", "units_sold")
    months = (lines.join(priced_products(star.dim_product).select("product_id", "price"), "product_id")
              .join(known_days(star.dim_date), "date_id")
              .groupBy("product_id", (F.year("full_date") * 12 + F.month("full_date")).alias("month"))
              .agg(F.coalesce(F.sum("units_sold"), F.lit(0)).alias("units"),
                   F.sum(F.col("units_sold") * F.col("price")).cast(MONEY).alias("money"))).checkpoint()
    last = months.agg(F.max("month")).first()[0]
    units = F.col("units").cast("decimal(18,0)")
    products = months.groupBy("product_id").agg(
        F.sum("money").cast(MONEY).alias("revenue"), F.sum(units).alias("sum"), F.sum(units * units).alias("squares"),
        (F.lit(last) - F.min("month") + 1).alias("n"))
    # The deviation over the mean is sqrt(n * squares - sum^2) / sum, exact up to the root.
    spread = (F.col("n") * F.col("squares") - F.col("sum") * F.col("sum")).cast("double")
    products = products.select("product_id", "revenue", F.when(
        F.col("sum") > 0, F.sqrt(spread) / F.col("sum").cast("double")).alias("variation"))
    earning = products.where("revenue > 0").withColumn("cents", (F.col("revenue") * 100).cast("bigint"))
    ranked = with_running_total(earning, [F.desc("revenue"), F.col("product_id")], "cents", "up_to")
    total = ranked.agg(F.sum("cents")).first()[0] or 0
    before = (F.col("up_to") - F.col("cents")) * 100
    ranked = ranked.withColumn("revenue_class", F.when(before < 80 * total, "A").when(before < 95 * total, "B").otherwise("C"))
    rest = products.where("revenue is null or revenue <= 0").withColumn("revenue_class", F.lit("C"))
    steady = F.when(F.col("variation") <= 0.5, "X").when(F.col("variation") <= 1, "Y").otherwise("Z")
    return ranked.drop("cents", "up_to").unionByName(rest).select(
        "product_id", "revenue", "revenue_class", "variation", steady.alias("demand_class"))


def shelf_checks(star: Star) -> DataFrame:
    """How likely the silence of a product in stock is if it sold at random on its usual share of days.

    Only days on which the store sold anything count, so closures raise no suspicion. Days are
    counted and not lines, so replayed lines need no removal.
    """
    sold = (star.fact_sales.join(star.dim_store.select("store_id"), "store_id", "left_semi")
            .join(known_days(star.dim_date), "date_id")
            .groupBy("store_id", "product_id", F.col("full_date").alias("ds"))
            .agg(F.max(F.coalesce(F.col("units_sold") > 0, F.lit(False))).alias("sold")))
    trading = sold.groupBy("store_id").agg(F.collect_set("ds").alias("days"))  # as long as the calendar at most
    pairs = sold.where("sold").groupBy("store_id", "product_id").agg(
        F.min("ds").alias("first_sold"), F.max("ds").alias("last_sold"), F.count(F.lit(1)).alias("n_sold"))
    stock = latest_inventory(star.fact_inventory).where("stock_on_hand > 0").select("store_id", "product_id", "stock_on_hand")
    counted = pairs.join(stock, ["store_id", "product_id"]).join(trading, "store_id").withColumns({
        "n_days": F.size(F.filter("days", lambda d: d >= F.col("first_sold"))).cast("bigint"),
        "n_silent": F.size(F.filter("days", lambda d: d > F.col("last_sold"))).cast("bigint")})
    return counted.select("store_id", "product_id", "stock_on_hand", "last_sold", "n_sold", "n_days", "n_silent",
                          F.pow(1 - F.col("n_sold") / F.col("n_days"), "n_silent").alias("chance"))


def opening_impact(store_days: DataFrame, stores: DataFrame, span: int = 90) -> DataFrame:
    """Change in sales of a town's established stores after an opening there, against all other towns.

    ``store_days``: (store_id, ds, units_sold); ``stores``: (store_id, country, city). Stores that open in one
    town on one day share their comparison, and units are first added up by the day their store opened. So the
    work follows the calendar and the number of towns, not pairs of stores.
    """
    town = ["country", "city"]
    placed = stores.where("country is not null and city is not null").select("store_id", *town)
    ensure_checkpoint_dir(store_days.sparkSession)
    days = store_days.join(placed, "store_id").select("store_id", *town, "ds", "units_sold").checkpoint()
    opened = days.groupBy("store_id", *town).agg(F.min("ds").alias("opened")).checkpoint()
    first, last = days.agg(F.min("ds"), F.max("ds")).first()
    openings = opened.withColumnRenamed("opened", "opened_on").where(
        (F.date_sub("opened_on", span) >= F.lit(first)) & (F.date_add("opened_on", span - 1) <= F.lit(last)))
    established = F.col("opened") <= F.date_sub("opened_on", span)
    daily = days.join(opened.select("store_id", "opened"), "store_id").groupBy(*town, "opened", "ds").agg(
        F.sum("units_sold").alias("units"), F.count("units_sold").alias("n"))

    def around(keys: list[str], name: str) -> DataFrame:
        """Units and known values before and after each opening date, within ``keys``."""
        dates = openings.select(*keys, "opened_on").distinct().withColumn(
            "ds", F.explode(F.sequence(F.date_sub("opened_on", span), F.date_add("opened_on", span - 1))))
        units = daily.groupBy(*keys, "opened", "ds").agg(F.sum("units").alias("units"), F.sum("n").alias("n"))
        early = F.col("ds") < F.col("opened_on")
        return units.join(dates, [*keys, "ds"]).where(established).groupBy(*keys, "opened_on").agg(*[
            F.coalesce(F.sum(F.when(side, F.col(c))), F.lit(0)).alias(f"{name}_{c}_{when}")
            for when, side in (("before", early), ("after", ~early)) for c in ("units", "n")])

    neighbours = opened.groupBy(*town, "opened").agg(F.count(F.lit(1)).alias("stores")).join(
        openings.select(*town, "opened_on").distinct(), town).where(established).groupBy(*town, "opened_on").agg(
        F.sum("stores").alias("n_neighbours"))
    found = openings.join(neighbours, [*town, "opened_on"]).join(around(town, "near"), [*town, "opened_on"], "left").join(
        around([], "all"), "opened_on", "left")

    def near(c: str, when: str):
        return F.coalesce(f"near_{c}_{when}", F.lit(0))

    sums = {}
    for when in ("before", "after"):
        sums[f"units_{when}"] = F.when(near("n", when) > 0, near("units", when))
        sums[f"others_{when}"] = F.when(F.col(f"all_n_{when}") > near("n", when), F.col(f"all_units_{when}") - near("units", when))
    change = F.try_divide(F.try_divide("units_after", "units_before"), F.try_divide("others_after", "others_before"))
    return found.withColumns(sums).select("store_id", "opened_on", "n_neighbours", "units_before", "units_after",
                                          "others_before", "others_after", ((change - 1) * 100).alias("impact_pct"))


def new_store_forecast(store_days: DataFrame, horizon: int = 90, established_days: int = 730) -> DataFrame:
    """Forecasts of young stores as their share of what the established stores are forecast to sell.

    ``store_days``: (store_id, ds, units_sold). A store is young if it opened fewer than ``established_days`` before
    the last day of all; its own history can't show the seasons yet. Returns (store_id, ds, share, yhat) for
    the ``horizon`` days after that last day.
    """
    ensure_checkpoint_dir(store_days.sparkSession)
    days = store_days.select("store_id", "ds", "units_sold").checkpoint()
    last = F.lit(days.agg(F.max("ds")).first()[0]).cast("date")
    stores = days.groupBy("store_id").agg(F.min("ds").alias("first"), F.sum("units_sold").alias("units"))
    is_young = F.datediff(last, "first") < established_days
    young = stores.where(is_young)
    total = days.join(stores.where(~is_young), "store_id", "left_semi").groupBy("ds").agg(
        F.sum("units_sold").alias("total")).checkpoint()
    # Stores that opened on one day share the sum since then.
    since = young.select("first").distinct().withColumn("ds", F.explode(F.sequence("first", last))).join(
        total, "ds").groupBy("first").agg(F.sum("total").alias("total"))
    asked = young.select("store_id", "first", "units", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon))).alias("ds"))
    predicted = forecast_predict(asked.select("ds").distinct(), forecast_fit(total, [], y="total"), []).select(
        "ds", F.col("yhat").alias("predicted"))
    share = F.try_divide(F.col("units").cast("double"), F.col("total"))
    return asked.join(since, "first", "left").join(predicted, "ds").select(
        "store_id", "ds", share.alias("share"), (share * F.col("predicted")).alias("yhat"))


def transfers(plan: DataFrame) -> DataFrame:
    """Units to move between stores so that surplus covers shortage: (product_id, from_store_id, to_store_id, units).

    ``plan``: (store_id, product_id, expected_units, stock_on_hand, order_units). Per product, all surplus units are
    lined up store by store, and so are all missing ones; units at equal places are paired. So a product
    needs fewer moves than it has stores with a surplus or a shortage.
    """
    surplus = F.floor(F.col("stock_on_hand") - F.col("expected_units"))
    sides = plan.select("product_id", "store_id", (F.coalesce("order_units", F.lit(0)) == 0).alias("gives"), F.when(
        F.col("order_units") > 0, F.col("order_units")).otherwise(surplus).cast("bigint").alias("amount")).where("amount > 0")
    lined_up = sides.withColumn("end", F.sum("amount").over(Window.partitionBy("product_id", "gives").orderBy("store_id")))
    cuts = lined_up.groupBy("product_id", "end").agg(
        F.max(F.when(F.col("gives"), F.col("store_id"))).alias("giver"), F.max(F.when(~F.col("gives"), F.col("store_id"))).alias("taker"))
    # From the end backwards, the store seen last is the one whose units reach over this place.
    back = Window.partitionBy("product_id").orderBy(F.desc("end"))
    seen = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cuts.select(
        "product_id", F.last("giver", True).over(seen).alias("from_store_id"), F.last("taker", True).over(seen).alias("to_store_id"),
        (F.col("end") - F.lead("end", 1, 0).over(back)).alias("units")).where("from_store_id is not null and to_store_id is not null")


def remaining_orders(plan: DataFrame, moves: DataFrame) -> DataFrame:
    """What stores still have to order once the transfers have arrived: (store_id, product_id, order_units)."""
    received = moves.groupBy(F.col("to_store_id").alias("store_id"), "product_id").agg(F.sum("units").alias("received"))
    left = F.col("order_units") - F.coalesce("received", F.lit(0))
    return plan.where("order_units > 0").join(received, ["store_id", "product_id"], "left").select(
        "store_id", "product_id", left.alias("order_units")).where("order_units > 0")
