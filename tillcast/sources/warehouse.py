"""Reading the warehouse with SQL: over the star's views or a JDBC database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .star import Star


def read_warehouse_sql(spark: SparkSession, query: str, star: Star | None = None,
                       jdbc_url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Run one SQL query against the warehouse and return its rows as a DataFrame.

    With a ``star`` the tables are registered as views and Spark runs the
    query itself, so its filters and projections reach the Parquet scans. With
    a ``jdbc_url`` the whole query is pushed to the database through the JDBC
    ``query`` option (a trailing semicolon is removed, as JDBC subqueries
    cannot carry one).
    """
    text = query.strip().rstrip(";").strip()
    if jdbc_url is not None:
        reader = spark.read.format("jdbc").option("url", jdbc_url).option("query", text)
        for key, value in (properties or {}).items():
            reader = reader.option(key, value)
        return reader.load()
    if star is None:
        raise ValueError("pass either a star or a jdbc_url")
    star.register_views()
    return spark.sql(text)


def read_jdbc_table(spark: SparkSession, jdbc_url: str, table: str, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None, properties: dict | None = None) -> DataFrame:
    """Read a whole table over JDBC, split into parallel range reads for large facts."""
    reader = spark.read.format("jdbc").option("url", jdbc_url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
