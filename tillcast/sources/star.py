"""The retail star schema: declared table schemas and a validating loader."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FACT_SALES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("receipt", T.LongType()),
    T.StructField("units_sold", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

FACT_INVENTORY = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("stock_on_hand", T.LongType()),
    T.StructField("counted_at", T.TimestampType()),
])

DIM_STORE = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("location", T.StringType()),
])

DIM_PRODUCT = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("cost", T.DecimalType(12, 2)),
    T.StructField("is_price_missing", T.BooleanType()),
    T.StructField("is_cost_missing", T.BooleanType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_id", T.IntegerType()),
    T.StructField("full_date", T.DateType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "fact_sales": FACT_SALES,
    "fact_inventory": FACT_INVENTORY,
    "dim_store": DIM_STORE,
    "dim_product": DIM_PRODUCT,
    "dim_date": DIM_DATE,
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Fail unless every declared column is stored with the declared type."""
    found = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in found:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if found[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def read_table(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Read one warehouse table with its declared schema.

    The stored footer is checked first (metadata only, no data is read), so a
    missing column or a changed type fails loudly instead of reading as NULL.
    """
    path = table_path(root, name)
    declared = SCHEMAS[name]
    if validate:
        check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


@dataclass(frozen=True)
class Star:
    """The five warehouse tables, each a lazily read DataFrame."""

    fact_sales: DataFrame
    fact_inventory: DataFrame
    dim_store: DataFrame
    dim_product: DataFrame
    dim_date: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "fact_sales": self.fact_sales,
            "fact_inventory": self.fact_inventory,
            "dim_store": self.dim_store,
            "dim_product": self.dim_product,
            "dim_date": self.dim_date,
        }

    def register_views(self) -> None:
        """Expose the tables to ``spark.sql`` under their own names."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)


def load_star(spark: SparkSession, root: str, validate: bool = True) -> Star:
    """Load the star schema stored as ``<root>/<table>.parquet``."""
    return Star(**{name: read_table(spark, root, name, validate) for name in SCHEMAS})


def load_summary(star: Star) -> DataFrame:
    """One row per table: its name, stored row count and column count."""
    parts = []
    for name, df in star.tables().items():
        parts.append(df.groupBy().agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(name).alias("table_name"), "n_rows",
                             F.lit(len(df.columns)).cast("int").alias("n_columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
