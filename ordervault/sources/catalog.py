"""Logical source names and the landed tables behind them.

A job never hard-codes where a table lives: it asks a :class:`LandedTables` for
a table by name (``orders``) or by logical source name (``oms.orders``). The
folder holding the landed Parquet files is passed in by the caller.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Logical source names of the order-management system and the landed table each names.
SOURCE_TABLES = {
    "oms.customers": "shop_customers",
    "oms.products": "shop_products",
    "oms.orders": "shop_orders",
    "oms.order_items": "shop_order_items",
}

# Short warehouse names of the four order tables, in load order, and their landed tables.
ORDER_TABLES = {
    "customers": "shop_customers",
    "products": "shop_products",
    "orders": "shop_orders",
    "order_items": "shop_order_items",
}

# Every table of the warehouse project: the order tables, the change requests
# applied to them, and the model graph of the project.
PROJECT_TABLES = (
    "shop_customers", "shop_products", "shop_orders", "shop_order_items",
    "status_changes", "recalc_requests",
    "model_nodes", "model_edges", "node_columns", "column_edges", "column_docs",
)


class UnknownSourceError(KeyError):
    """Raised for a logical source name that names no table."""


class LandedTables:
    """Lazy readers for the Parquet tables in one folder (``<root>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def source(self, logical_name: str) -> DataFrame:
        """Full scan of the table a logical source name (``oms.orders``) points at."""
        try:
            table = SOURCE_TABLES[logical_name]
        except KeyError:
            raise UnknownSourceError(f"unknown source {logical_name!r}; known: "
                                     f"{sorted(SOURCE_TABLES)}") from None
        return self.read(table)

    @cached_property
    def customers(self) -> DataFrame:
        return self.read("shop_customers")

    @cached_property
    def products(self) -> DataFrame:
        return self.read("shop_products")

    @cached_property
    def orders(self) -> DataFrame:
        return self.read("shop_orders")

    @cached_property
    def order_items(self) -> DataFrame:
        return self.read("shop_order_items")

    @cached_property
    def status_changes(self) -> DataFrame:
        return self.read("status_changes")

    @cached_property
    def recalc_requests(self) -> DataFrame:
        return self.read("recalc_requests")

    @cached_property
    def model_nodes(self) -> DataFrame:
        return self.read("model_nodes")

    @cached_property
    def model_edges(self) -> DataFrame:
        return self.read("model_edges")

    @cached_property
    def node_columns(self) -> DataFrame:
        return self.read("node_columns")

    @cached_property
    def column_edges(self) -> DataFrame:
        return self.read("column_edges")

    @cached_property
    def column_docs(self) -> DataFrame:
        return self.read("column_docs")

    def order_tables(self) -> dict[str, DataFrame]:
        """The four order tables under their warehouse names."""
        return {name: self.read(table) for name, table in ORDER_TABLES.items()}


def source_scan(spark: SparkSession, root: str, logical_name: str = "oms.order_items") -> DataFrame:
    """Read a source table in full by its logical name; nothing is filtered or cast."""
    return LandedTables(spark, root).source(logical_name)
