"""The equi-joins of the order model.

All joins are single-column equi-joins. Spark's adaptive planner chooses
broadcast or sort-merge from runtime sizes and splits the partition of an
account that holds a large share of all orders. No broadcast is forced, because
none of these tables has a size bound, and planning a join starts no job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount", "updated_at"]


def with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Many orders to one customer, inner: orders without a customer are dropped.

    Repeated rows on either side multiply. Returns the six order columns and
    the customer's first_name, last_name, email and phone.
    """
    o, c = orders.alias("o"), customers.alias("c")
    return (o.join(c, F.col("o.customer_id") == F.col("c.customer_id"), "inner")
            .select(*[f"o.{name}" for name in ORDER_COLUMNS], "c.first_name", "c.last_name", "c.email", "c.phone"))


def with_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One order to many lines, inner: each order paired with each of its lines."""
    o = orders.alias("o")
    i = items.alias("i")
    return (o.join(i, F.col("o.order_id") == F.col("i.order_id"), "inner")
            .select("o.order_id", "o.customer_id", "o.status", "i.order_item_id",
                    "i.product_id", "i.quantity", "i.unit_price"))


def with_item_totals(orders: DataFrame, item_agg: DataFrame) -> DataFrame:
    """Attach per-order line totals; orders without lines keep NULL measures."""
    o = orders.alias("o")
    a = item_agg.alias("a")
    return (o.join(a, F.col("o.order_id") == F.col("a.order_id"), "left")
            .select("o.order_id", "o.total_amount", "a.item_count", "a.total_quantity",
                    "a.items_total_amount"))


def existing_keys(table: DataFrame, key: str) -> DataFrame:
    """Distinct non-null values of ``key``: the parent side of an existence test."""
    return table.select(key).where(F.col(key).isNotNull()).distinct()


def split_known(requests: DataFrame, orders: DataFrame, key: str = "order_id") -> tuple[DataFrame, DataFrame]:
    """Split requests into those naming an existing order and the rest.

    Semi and anti joins: repeated order rows never repeat a request.
    """
    return (requests.join(orders.select(key), key, "left_semi"),
            requests.join(orders.select(key), key, "left_anti"))


def flag_known(requests: DataFrame, orders: DataFrame, key: str = "order_id",
               flag: str = "found") -> DataFrame:
    """Every request once, with a boolean telling whether its order exists."""
    keys = existing_keys(orders, key).withColumn(flag, F.lit(True))
    return (requests.join(keys, key, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))
