"""Grouped aggregates over order lines and tables.

Every aggregate here is decomposable (count, sum, min, max, max_by), so Spark
runs it as a partial aggregate on each input partition before the shuffle and
a final aggregate after it. A hot key (one product on a tenth of all lines,
one marketplace account on a third of all orders) therefore costs one partial
row per map task, not one task holding all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordervault.functions.scalar import line_total


def order_item_agg(items: DataFrame) -> DataFrame:
    """Per order id on the lines: line count, total quantity, total line value.

    ``item_count`` is a plain count of non-null line ids (not distinct);
    every line row counts, repeated rows included, whether or not the order
    exists. Line value is exact decimal arithmetic.
    """
    return (items.groupBy("order_id")
            .agg(F.count("order_item_id").alias("item_count"),
                 F.sum("quantity").alias("total_quantity"),
                 F.sum(line_total()).alias("items_total_amount")))


def line_totals_by_order(items: DataFrame) -> DataFrame:
    """Per order id: the exact sum of quantity x unit price over all its lines."""
    return items.groupBy("order_id").agg(F.sum(line_total()).alias("items_total"))


def order_totals(order_ids: DataFrame, items: DataFrame) -> DataFrame:
    """Sum of quantity x unit price for each distinct order id, 0 when it has no lines.

    ``order_ids`` needs only an ``order_id`` column. The lines are aggregated
    first, so the join is one row per order on both sides.
    """
    ids = order_ids.select("order_id").distinct()
    totals = line_totals_by_order(items)
    return (ids.join(totals, "order_id", "left")
            .select("order_id",
                    F.coalesce(F.col("items_total"), F.lit(0).cast("decimal(38,2)"))
                    .cast("decimal(38,2)").alias("total")))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``COUNT(*)`` of each named table, all in one Spark job.

    Each table contributes a one-row global aggregate; the union of those is
    evaluated together, so the tables are scanned in parallel and only their
    row-count footers are read where the format allows it.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), F.col("row_count"))
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
