import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.sources.sink import new_run_folder, write_csv
from tillcast.sources.star import SchemaMismatch, check_schema, load_star, FACT_SALES
from tillcast.sources.warehouse import read_warehouse_sql
from tillcast.plans import warehouse as wh


def test_csv_round_trip_and_fresh_folders(spark, sf001):
    root = tempfile.mkdtemp(prefix="tillcast-io-")
    a = new_run_folder(spark, root)
    df = wh.daily_sales(spark, sf001)
    write_csv(df, a, "daily_sales")
    back = spark.read.option("header", True).schema(df.schema).csv(f"{a}/daily_sales")
    assert sorted(back.collect()) == sorted(df.collect())
    os.makedirs(a.replace("file:", "") + "-x", exist_ok=True)
    b = new_run_folder(spark, root)
    assert b != a


def test_schema_check_fails_loudly(spark):
    wider = T.StructType(FACT_SALES.fields + [T.StructField("extra", T.StringType())])
    check_schema("fact_sales", wider, FACT_SALES)
    stored = spark.createDataFrame([], "line_id bigint, date_id string").schema
    try:
        check_schema("fact_sales", stored, FACT_SALES)
        raise AssertionError("expected a mismatch")
    except SchemaMismatch as e:
        assert "date_id" in str(e) or "store_id" in str(e)


def test_sql_over_views_counts_each_line_once(spark, sf001):
    star = load_star(spark, sf001)
    got = read_warehouse_sql(spark, wh.UNITS_BY_COUNTRY_SQL, star=star)
    lines = star.fact_sales.dropDuplicates(["line_id"]).join(star.dim_store, "store_id").join(
        star.dim_date.where("full_date is not null"), "date_id")
    assert got.agg(F.sum("n_lines")).first()[0] == lines.count()
    assert got.agg(F.sum("units_sold")).first()[0] == lines.agg(F.sum("units_sold")).first()[0]
