"""Parallel extraction of a source-database table over JDBC.

A plain JDBC read is one task on one connection. Given a numeric partition
column (normally the primary key), Spark splits the key range into
``num_partitions`` strides and reads them on as many executors at once;
each stride becomes one ``WHERE key >= a AND key < b`` query. The bounds
only shape the strides: rows outside them still land in the first or last
partition, so nothing is lost if they are estimates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict[str, str] | None = None) -> tuple[int, int] | None:
    """Min and max of ``column``, computed by the database (one row comes back)."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def extract(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
            num_partitions: int = 8, properties: dict[str, str] | None = None,
            fetch_size: int = 10000, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read every row and column of ``table``, in parallel when a partition column is given."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = bounds or key_bounds(spark, url, table, partition_column, props)
    if bounds is None:      # empty table: one partition is enough
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = bounds
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, num_partitions), properties=props)


def jdbc_source(spark: SparkSession, url: str, table_names: dict[str, str],
                key_columns: dict[str, str], num_partitions: int = 8,
                properties: dict[str, str] | None = None):
    """A replication source reading each warehouse table from its database table."""
    def read(name: str) -> DataFrame:
        return extract(spark, url, table_names[name], key_columns.get(name), num_partitions, properties)
    return read
