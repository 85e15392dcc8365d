"""Jobs running the continuous versions over a landed folder.

Each job streams one landed table from the folder (as files appear),
processes everything available, and returns the table the stream keeps
current. Logs and the streaming checkpoint go to a fresh folder under the
session's shared root, so a rerun of the same job starts clean, while a
restart of one run's query (same checkpoint) resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordervault.plans.changes import BATCH_TIME, UPDATE_ORDER_STATUS_SQL
from ordervault.plans.models import ORDER_ITEM_AGG_SQL
from ordervault.plans.reports import DAILY_ORDER_STATUS_COUNTS_SQL
from ordervault.session import new_run_dir
from ordervault.sources.catalog import LandedTables
from ordervault.sources.store import TableStore
from ordervault.streaming import continuous as c


def _stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    t = LandedTables(spark, root)
    # The wildcard matches the table whether it is one file or a folder of part files.
    return c.file_stream(spark, f"{t.path(table)}*", t.read(table).schema)


def stream_order_item_agg_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream-order-lines")
    log = c.order_line_totals(spark, _stream(spark, root, "shop_order_items"), f"{run}/log",
                              f"{run}/checkpoint")
    return c.current_order_line_totals(log)


def stream_status_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored orders table after the whole stream of status change requests."""
    run = new_run_dir(spark, "stream-status")
    orders = LandedTables(spark, root).orders.select(*c.ORDER_COLUMNS)
    table = c.StoredOrders(TableStore(spark, f"{run}/warehouse"))
    table.create(orders)
    c.status_changes(spark, orders, _stream(spark, root, "status_changes"), f"{run}/log",
                     f"{run}/checkpoint", now=BATCH_TIME, table=table)
    return table.read()


def stream_daily_order_counts_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream-daily")
    log = c.daily_order_counts(spark, _stream(spark, root, "shop_orders"), f"{run}/log",
                               f"{run}/checkpoint")
    return c.current_daily_order_counts(log)


def stream_orders_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream-upsert")
    stream = _stream(spark, root, "shop_orders").select(*c.ORDER_COLUMNS)
    log = c.orders_upsert(spark, stream, f"{run}/log", f"{run}/checkpoint", stream.schema)
    return c.current_orders(log)


def stream_recalc_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored orders table after the whole stream of recalculation requests."""
    t = LandedTables(spark, root)
    run = new_run_dir(spark, "stream-recalc")
    orders = t.orders.select(*c.ORDER_COLUMNS)
    table = c.StoredOrders(TableStore(spark, f"{run}/warehouse"))
    table.create(orders)
    c.recalc_requests(spark, orders, t.order_items, _stream(spark, root, "recalc_requests"),
                      f"{run}/log", f"{run}/checkpoint", table=table)
    return table.read()


# ---------------------------------------------------------------- reference SQL
# After the whole stream, each job equals its batch counterpart over the whole table.

STREAM_ORDER_ITEM_AGG_SQL = ORDER_ITEM_AGG_SQL
STREAM_STATUS_CHANGES_SQL = UPDATE_ORDER_STATUS_SQL
STREAM_DAILY_ORDER_COUNTS_SQL = DAILY_ORDER_STATUS_COUNTS_SQL

STREAM_ORDERS_UPSERT_SQL = """
SELECT DISTINCT order_id, customer_id, order_date, status, total_amount, updated_at FROM shop_orders
"""

STREAM_RECALC_REQUESTS_SQL = """
WITH tot AS (SELECT order_id, sum(quantity * unit_price) AS s FROM shop_order_items GROUP BY order_id),
req AS (SELECT DISTINCT order_id FROM recalc_requests)
SELECT o.order_id, o.customer_id, o.order_date, o.status,
       CASE WHEN o.order_id IN (SELECT order_id FROM req)
            THEN CAST(coalesce(tot.s, 0) AS DECIMAL(12,2)) ELSE o.total_amount END AS total_amount,
       o.updated_at
FROM shop_orders o LEFT JOIN tot ON o.order_id = tot.order_id
"""
