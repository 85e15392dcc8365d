"""Continuous versions of the order jobs, on Structured Streaming.

Each job reads its input as a file stream, handles every micro-batch with
the same set-based operators as the batch jobs, and appends the batch's
result to a :class:`BatchLog` (exactly once per batch id). The current table
is the log merged on read. Progress lives in the query's checkpoint folder,
so a stopped job resumes from its last committed batch. Every log is told
how it merges, and folds itself into a base every ``compact_every`` batches
(:data:`COMPACT_EVERY` by default).

- ``order_line_totals``: per-batch partial aggregates per order; the
  current totals are their sum. No streaming state is needed.
- ``status_changes``: per-batch winning request per order; the current
  winner is the one with the highest seq across all batches, whatever the
  arrival order. Requests for unknown orders go to a rejected log.
- ``daily_order_counts``: orders are de-duplicated by id in the streaming
  state store (RocksDB), so a repeated row is counted once however late it
  arrives; per-batch counts of new orders per day and status are summed.
  Without a promised bound on lateness there is no watermark, so the state
  keeps every seen order id.
- ``orders_upsert``: each batch's rows, one per order id, merged on read.
- ``recalc_requests``: per batch, the totals of the requested existing
  orders, computed from the order lines as they stand.

The two jobs that change orders can keep a stored orders table (``table``) that
any other session reads. :func:`publish_changes` brings it up to the log every
:data:`PUBLISH_EVERY` batches and when a run ends; only the buckets of changed
orders are written again. The table itself notes the last batch it holds, so a
job that stopped between a batch and its publication catches up when it runs
again.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordervault.functions.scalar import timestamp_ntz
from ordervault.operators import updates as u
from ordervault.operators.aggregates import order_item_agg
from ordervault.operators.joins import existing_keys
from ordervault.sources.store import TableStore
from ordervault.streaming.log import BATCH_COLUMN, BatchLog, appended, newest, newest_rows, summing

ORDER_COLUMNS = u.ORDER_COLUMNS

# Batches a log may hold above its base before it folds them into a new base.
COMPACT_EVERY = 100

# Batches after which a stored table is brought up to its log.
PUBLISH_EVERY = 20


class StoredOrders(NamedTuple):
    """An orders table in buckets by order_id that a continuous job keeps current."""

    store: TableStore
    name: str = "orders"

    def create(self, orders: DataFrame) -> None:
        self.store.replace(self.name, orders, bucket_by="order_id")

    def read(self) -> DataFrame:
        return self.store.read(self.name)


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` matching ``pattern``, as they appear."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_available(stream: DataFrame, handler, checkpoint: str, publish: Callable[[], None] | None = None) -> None:
    """Process everything available now in micro-batches, then stop (resumable).

    ``publish`` is called every few batches and at the end.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        handler(batch, batch_id)
        if publish and batch_id % PUBLISH_EVERY == PUBLISH_EVERY - 1:
            publish()

    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if publish:
        publish()


def publish_changes(table: StoredOrders, log: BatchLog, purpose: str, order: str,
                    apply: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Bring a stored orders table up to the last committed batch of a log.

    ``apply`` takes orders and the newest logged row per order. It changes the
    same orders the same way if a batch is applied again, so a run that stopped
    before it noted the batch does no harm. ``purpose`` names the log in the
    table's notes.
    """
    last = log.last_committed()
    done = table.store.manifest(table.name, table.store.current_version(table.name)).notes.get(purpose, -1)
    if last > done:
        rows = log.rows(upto=last)
        changes = newest_rows(rows, ["order_id"], order)
        table.store.change(table.name, rows.where(F.col(BATCH_COLUMN) > done).select("order_id"),
                           lambda orders: apply(orders, changes), notes={purpose: last})


# ---------------------------------------------------------------- order line totals

ORDER_TOTALS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("item_count", T.LongType()),
    T.StructField("total_quantity", T.LongType()),
    T.StructField("items_total_amount", T.DecimalType(38, 2)),
])


ORDER_TOTALS_MEASURES = ["item_count", "total_quantity", "items_total_amount"]


def order_line_totals(spark: SparkSession, lines: DataFrame, log_root: str, checkpoint: str,
                      compact_every: int = COMPACT_EVERY) -> BatchLog:
    log = BatchLog(spark, log_root, ORDER_TOTALS_SCHEMA,
                   summing(["order_id"], ORDER_TOTALS_MEASURES, ORDER_TOTALS_SCHEMA), compact_every)
    run_available(lines, log.sink(lambda batch, _: order_item_agg(batch)), checkpoint)
    return log


def current_order_line_totals(log: BatchLog) -> DataFrame:
    return log.summed(["order_id"], ORDER_TOTALS_MEASURES)


# ---------------------------------------------------------------- status changes

WINNER_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("new_status", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("applied_at", T.TimestampNTZType()),
])

REJECTED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("error_code", T.IntegerType()),
    T.StructField("message", T.StringType()),
])


def status_changes(spark: SparkSession, orders: DataFrame, changes: DataFrame, log_root: str,
                   checkpoint: str, now=None, compact_every: int = COMPACT_EVERY,
                   table: StoredOrders | None = None) -> tuple[BatchLog, BatchLog]:
    """Apply change requests as they arrive; ``now`` stamps changes (default: each batch's time)."""
    winners = BatchLog(spark, f"{log_root}/winners", WINNER_SCHEMA, newest(["order_id"], "seq"), compact_every)
    rejected = BatchLog(spark, f"{log_root}/rejected", REJECTED_SCHEMA, appended, compact_every)
    known_ids = existing_keys(orders, "order_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        stamp = timestamp_ntz(now) if now is not None else F.current_timestamp().cast("timestamp_ntz")
        if not winners.is_committed(batch_id):
            known = batch.join(known_ids, "order_id", "left_semi")
            winners.write(u.winning_changes(known).withColumn("applied_at", stamp), batch_id)
        if not rejected.is_committed(batch_id):
            rejected.write(u.rejected_changes(batch, orders), batch_id)

    publish = (lambda: publish_changes(table, winners, "status changes", "seq", with_changes)) if table else None
    run_available(changes, handle, checkpoint, publish)
    return winners, rejected


def current_orders_after_changes(orders: DataFrame, winners: BatchLog) -> DataFrame:
    """The orders table with, per order, the highest-seq request applied."""
    return with_changes(orders, winners.latest(["order_id"], order="seq"))


def with_changes(orders: DataFrame, winners: DataFrame) -> DataFrame:
    w = winners.select("order_id", "new_status", "applied_at", F.lit(True).alias("_hit"))
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return (orders.join(w, "order_id", "left")
            .select("order_id", "customer_id", "order_date",
                    F.when(hit, F.col("new_status")).otherwise(F.col("status")).alias("status"),
                    "total_amount",
                    F.when(hit, F.col("applied_at")).otherwise(F.col("updated_at")).alias("updated_at")))


# ---------------------------------------------------------------- daily order counts

DAILY_SCHEMA = T.StructType([
    T.StructField("order_day", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_orders", T.LongType()),
])


def daily_order_counts(spark: SparkSession, orders: DataFrame, log_root: str, checkpoint: str,
                       compact_every: int = COMPACT_EVERY) -> BatchLog:
    log = BatchLog(spark, log_root, DAILY_SCHEMA, summing(["order_day", "status"], ["n_orders"], DAILY_SCHEMA),
                   compact_every)
    first_seen = orders.dropDuplicates(["order_id"])

    def counts(batch: DataFrame, _: int) -> DataFrame:
        return (batch.groupBy(F.to_date("order_date").alias("order_day"), "status")
                .agg(F.count(F.lit(1)).alias("n_orders")))
    run_available(first_seen, log.sink(counts), checkpoint)
    return log


def current_daily_order_counts(log: BatchLog) -> DataFrame:
    return log.summed(["order_day", "status"], ["n_orders"])


# ---------------------------------------------------------------- orders upsert

def orders_upsert(spark: SparkSession, orders: DataFrame, log_root: str, checkpoint: str,
                  schema: T.StructType, compact_every: int = COMPACT_EVERY) -> BatchLog:
    log = BatchLog(spark, log_root, schema, newest(["order_id"]), compact_every)
    run_available(orders, log.sink(lambda batch, _: batch.dropDuplicates(["order_id"])), checkpoint)
    return log


def current_orders(log: BatchLog) -> DataFrame:
    return log.latest(["order_id"]).select(*ORDER_COLUMNS)


# ---------------------------------------------------------------- recalculation requests

RECALC_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("total", T.DecimalType(12, 2)),
])


def recalc_requests(spark: SparkSession, orders: DataFrame, items: DataFrame, requests: DataFrame,
                    log_root: str, checkpoint: str, compact_every: int = COMPACT_EVERY,
                    table: StoredOrders | None = None) -> BatchLog:
    log = BatchLog(spark, log_root, RECALC_SCHEMA, newest(["order_id"]), compact_every)
    known_ids = existing_keys(orders, "order_id")

    def totals(batch: DataFrame, _: int) -> DataFrame:
        ids = batch.select("order_id").distinct().join(known_ids, "order_id", "left_semi")
        return u.requested_totals(ids, items)
    publish = (lambda: publish_changes(table, log, "recalculations", BATCH_COLUMN, with_totals)) if table else None
    run_available(requests, log.sink(totals), checkpoint, publish)
    return log


def current_orders_after_recalc(orders: DataFrame, log: BatchLog) -> DataFrame:
    return with_totals(orders, log.latest(["order_id"]))


def with_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    t = totals.select("order_id", "total", F.lit(True).alias("_hit"))
    return (orders.join(t, "order_id", "left")
            .select("order_id", "customer_id", "order_date", "status",
                    F.when(F.col("_hit"), F.col("total")).otherwise(F.col("total_amount"))
                    .cast("decimal(12,2)").alias("total_amount"), "updated_at"))
