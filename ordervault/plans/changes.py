"""Jobs that change orders: status batches, total recalculation, validated publishing.

Each job takes the landed folder and returns a DataFrame. Jobs that must
leave a table behind write it through a :class:`TableStore` in a fresh folder
under the session's shared root, publish it atomically, and return what they
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervault.contracts import ORDERS
from ordervault.functions.scalar import exceeds_width, fits_decimal, timestamp_ntz
from ordervault.operators import quality as q
from ordervault.operators import updates as u
from ordervault.operators.aggregates import line_totals_by_order, order_totals
from ordervault.operators.joins import existing_keys, flag_known
from ordervault.operators.ordering import rank_and_next
from ordervault.plans.models import mart_order_summary, stg_customers, stg_order_items, stg_orders
from ordervault.session import new_run_dir
from ordervault.sources.catalog import LandedTables
from ordervault.sources.store import TableStore

# The time stamped on the change batch these jobs apply.
BATCH_TIME = "2024-07-01 00:00:00"

ORDER_COLUMNS = u.ORDER_COLUMNS
MART = "mart_order_summary"


def order_exists_job(spark: SparkSession, root: str) -> DataFrame:
    """Every status change request once, flagged with whether its order exists."""
    t = LandedTables(spark, root)
    return flag_known(t.status_changes.select("seq", "order_id"), t.orders).select("seq", "order_id", "found")


def order_total_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    return order_totals(t.orders, t.order_items)


def update_order_status_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    return u.update_order_status(t.orders.select(*ORDER_COLUMNS), t.status_changes, BATCH_TIME)


def calculate_order_total_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    return u.recalculate_totals(t.orders.select(*ORDER_COLUMNS), t.order_items)


def process_status_changes(store: TableStore, orders: DataFrame, changes: DataFrame, now,
                           strict: bool = False) -> DataFrame:
    """Apply a change batch, store the new orders table and the rejected requests.

    Each request behaves as if committed alone in seq order: the last one per
    order wins and a request for an unknown order fails only itself. In
    strict mode the first unknown order raises before anything is written.
    Returns the stored rejected requests.
    """
    rejected = u.rejected_changes(changes, orders)
    if strict:
        u.raise_on_rejected(rejected)
    store.create_namespace()
    store.replace("orders", u.update_order_status(orders, changes, now))
    store.replace("rejected_status_changes", rejected)
    return store.read("rejected_status_changes")


def process_status_changes_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    store = TableStore(spark, new_run_dir(spark, "status-changes"))
    return process_status_changes(store, t.orders.select(*ORDER_COLUMNS), t.status_changes, BATCH_TIME)


def recalculate_requested_totals(store: TableStore, orders: DataFrame, items: DataFrame,
                                 requests: DataFrame) -> DataFrame:
    """Recompute the totals of requested orders and store the updated orders table.

    Returns one row per distinct requested order id with its total (0.00 for
    an order without lines or an unknown order, which changes nothing).
    """
    store.create_namespace()
    store.replace("orders", u.recalculate_totals(orders, items, order_ids=requests))
    return u.requested_totals(requests, items)


def recalculate_requested_totals_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    store = TableStore(spark, new_run_dir(spark, "recalc"))
    return recalculate_requested_totals(store, t.orders.select(*ORDER_COLUMNS), t.order_items,
                                        t.recalc_requests)


def order_total_drift(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose stored total is NULL or differs from the exact sum of their lines."""
    stored = orders.select("order_id", "total_amount").dropDuplicates(["order_id"])
    totals = line_totals_by_order(items)
    items_total = F.coalesce(F.col("items_total"), F.lit(0)).cast("decimal(38,2)")
    return (stored.join(totals, "order_id", "left")
            .select("order_id", F.col("total_amount").alias("stored_total"),
                    items_total.alias("items_total"))
            .where(F.col("stored_total").isNull() | (F.col("stored_total") != F.col("items_total")))
            .withColumn("difference",
                        (F.col("items_total") - F.col("stored_total")).cast("decimal(38,2)")))


def order_total_drift_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    return order_total_drift(t.orders, t.order_items)


def status_change_history(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order named in requests: count, first and last seq, final status, existence."""
    per_order = (changes.groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("n_changes"),
                      F.min("seq").alias("first_seq"),
                      F.max("seq").alias("last_seq"),
                      F.max_by(F.struct("new_status", "requested_at"), "seq").alias("w")))
    hist = per_order.select("order_id", "n_changes", "first_seq", "last_seq",
                            F.col("w.new_status").alias("final_status"),
                            F.col("w.requested_at").alias("last_requested_at"))
    return flag_known(hist, orders, flag="known")


def status_change_history_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    return status_change_history(t.status_changes, t.orders)


def order_status_versions(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Version history of each known order's status, in seq (commit) order.

    version is the 1-based rank by seq within the order, next_seq the seq of
    the order's next request, and the last version is current. Ranking is
    range-partitioned (``rank_and_next``), so an order with a large share of
    all requests is spread over many tasks.
    """
    known = changes.join(existing_keys(orders, "order_id"), "order_id", "left_semi")
    ranked = rank_and_next(known.select("seq", "order_id", "new_status", "requested_at"),
                           "order_id", "seq", rank_col="version", next_col="next_seq")
    return ranked.select("seq", "order_id", "version", F.col("new_status").alias("status"),
                         "requested_at", "next_seq", F.col("next_seq").isNull().alias("current"))


def order_status_versions_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    return order_status_versions(t.status_changes, t.orders)


def patch_mart(mart: DataFrame, winners: DataFrame, now) -> DataFrame:
    """Mart rows after status changes, of which ``winners`` has the last one per order.

    A status change alters only an order's status and updated_at, which the
    mart copies from the order; line totals and the customer are untouched, so
    nothing is aggregated again.
    """
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return (mart.join(winners.select("order_id", "new_status", F.lit(True).alias("_hit")), "order_id", "left")
            .select("order_id", "order_date",
                    F.when(hit, F.col("new_status")).otherwise(F.col("status")).alias("status"),
                    "total_amount", "customer_id", "customer_email", "item_count",
                    "total_quantity", "items_total_amount",
                    F.when(hit, timestamp_ntz(now) if isinstance(now, str) else now)
                    .otherwise(F.col("updated_at")).alias("updated_at")))


def refresh_mart_after_changes(store: TableStore, changes: DataFrame, now) -> DataFrame:
    """Bring the stored mart, in buckets by order, up to date after a batch of status changes.

    Only buckets that hold a changed order are read and written again; readers
    see the mart before or after the whole batch. Returns the mart.
    """
    winners = u.winning_changes(changes)
    store.change(MART, winners, lambda rows: patch_mart(rows, winners, now))
    return store.read(MART)


def refresh_mart_after_changes_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    store = TableStore(spark, new_run_dir(spark, "mart-refresh"))
    mart = mart_order_summary(stg_orders(t.orders), stg_customers(t.customers),
                              stg_order_items(t.order_items))
    store.replace(MART, mart, bucket_by="order_id")
    return refresh_mart_after_changes(store, t.status_changes, BATCH_TIME)


# ---------------------------------------------------------------- validated publish

def order_checks(candidate: DataFrame, customers: DataFrame) -> DataFrame:
    """The five declared order constraints as (check_name, column_name, violations)."""
    status_width = ORDERS.column("status").max_length
    row_counts = candidate.agg(
        F.count_if(F.col("customer_id").isNull()).alias("nn"),
        F.count_if(exceeds_width("status", status_width)).alias("ml"),
        F.count_if(~fits_decimal("total_amount", 12, 2)).alias("nf"))
    rows = row_counts.select(F.explode(F.array(
        F.struct(F.lit("not_null").alias("check_name"), F.lit("customer_id").alias("column_name"),
                 F.col("nn").alias("violations")),
        F.struct(F.lit("max_length").alias("check_name"), F.lit("status").alias("column_name"),
                 F.col("ml").alias("violations")),
        F.struct(F.lit("numeric_fit").alias("check_name"), F.lit("total_amount").alias("column_name"),
                 F.col("nf").alias("violations")))).alias("r")).select("r.*")
    pk = (q.primary_key(candidate.select("order_id"), "order_id")
          .agg(F.count(F.lit(1)).alias("violations"))
          .select(F.lit("primary_key").alias("check_name"), F.lit("order_id").alias("column_name"),
                  "violations"))
    fk = (q.foreign_key(candidate.select("customer_id"), "customer_id", customers, "customer_id")
          .agg(F.count(F.lit(1)).alias("violations"))
          .select(F.lit("foreign_key").alias("check_name"), F.lit("customer_id").alias("column_name"),
                  "violations"))
    return pk.unionByName(rows).unionByName(fk).select(
        "check_name", "column_name", F.col("violations").cast("bigint"))


def publish_validated(store: TableStore, name: str, candidate: DataFrame, checks) -> DataFrame:
    """Write a candidate beside the current table and publish it only if every check passes.

    ``checks`` maps the written candidate to (check_name, column_name,
    violations). The checks run on what was written, not on a recomputation.
    On any violation the candidate stays unpublished and readers keep the
    previous version. Returns the check results with a ``published`` flag.
    """
    store.create_namespace()
    version = store.write(name, candidate)
    results = checks(store.read(name, version)).collect()   # one row per check: bounded
    ok = all(r["violations"] == 0 for r in results)
    if ok:
        store.publish(name, version)
    spark = candidate.sparkSession
    return spark.createDataFrame(
        [(r["check_name"], r["column_name"], r["violations"], ok) for r in results],
        "check_name string, column_name string, violations bigint, published boolean")


def publish_validated_orders_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    store = TableStore(spark, new_run_dir(spark, "publish-orders"))
    customers = t.customers
    return publish_validated(store, "orders", t.orders.select(*ORDER_COLUMNS),
                             lambda written: order_checks(written, customers))


# ---------------------------------------------------------------- reference SQL

ORDER_EXISTS_SQL = """
SELECT s.seq, s.order_id, s.order_id IN (SELECT order_id FROM shop_orders) AS found
FROM status_changes s
"""

ORDER_TOTAL_SQL = """
WITH tot AS (SELECT order_id, sum(quantity * unit_price) AS s FROM shop_order_items GROUP BY order_id)
SELECT ids.order_id, CAST(coalesce(tot.s, 0) AS DECIMAL(38,2)) AS total
FROM (SELECT DISTINCT order_id FROM shop_orders) ids LEFT JOIN tot USING (order_id)
"""

_WINNERS = """
SELECT order_id, arg_max({'s': new_status}, seq).s AS new_status FROM status_changes GROUP BY order_id
"""

UPDATE_ORDER_STATUS_SQL = f"""
WITH w AS ({_WINNERS})
SELECT o.order_id, o.customer_id, o.order_date,
       CASE WHEN w.order_id IS NOT NULL THEN w.new_status ELSE o.status END AS status,
       o.total_amount,
       CASE WHEN w.order_id IS NOT NULL THEN TIMESTAMP '{BATCH_TIME}' ELSE o.updated_at END AS updated_at
FROM shop_orders o LEFT JOIN w ON o.order_id = w.order_id
"""

CALCULATE_ORDER_TOTAL_SQL = """
WITH tot AS (SELECT order_id, sum(quantity * unit_price) AS s FROM shop_order_items GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_date, o.status,
       CAST(coalesce(tot.s, 0) AS DECIMAL(12,2)) AS total_amount, o.updated_at
FROM shop_orders o LEFT JOIN tot ON o.order_id = tot.order_id
"""

PROCESS_STATUS_CHANGES_SQL = """
SELECT seq, order_id, -20001 AS error_code,
       'Order ID ' || CAST(order_id AS VARCHAR) || ' not found' AS message
FROM status_changes WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
"""

RECALCULATE_REQUESTED_TOTALS_SQL = """
WITH tot AS (SELECT order_id, sum(quantity * unit_price) AS s FROM shop_order_items GROUP BY order_id)
SELECT ids.order_id, CAST(coalesce(tot.s, 0) AS DECIMAL(12,2)) AS total
FROM (SELECT DISTINCT order_id FROM recalc_requests) ids LEFT JOIN tot USING (order_id)
"""

ORDER_TOTAL_DRIFT_SQL = """
WITH tot AS (SELECT order_id, sum(quantity * unit_price) AS s FROM shop_order_items GROUP BY order_id),
o AS (SELECT DISTINCT order_id, total_amount FROM shop_orders)
SELECT o.order_id, o.total_amount AS stored_total,
       CAST(coalesce(tot.s, 0) AS DECIMAL(38,2)) AS items_total,
       CAST(coalesce(tot.s, 0) - o.total_amount AS DECIMAL(38,2)) AS difference
FROM o LEFT JOIN tot USING (order_id)
WHERE o.total_amount IS NULL OR o.total_amount <> coalesce(tot.s, 0)
"""

STATUS_CHANGE_HISTORY_SQL = """
SELECT order_id, count(*) AS n_changes, min(seq) AS first_seq, max(seq) AS last_seq,
       arg_max({'s': new_status}, seq).s AS final_status, arg_max(requested_at, seq) AS last_requested_at,
       order_id IN (SELECT order_id FROM shop_orders) AS known
FROM status_changes GROUP BY order_id
"""

ORDER_STATUS_VERSIONS_SQL = """
SELECT seq, order_id,
       CAST(row_number() OVER (PARTITION BY order_id ORDER BY seq) AS INTEGER) AS version,
       new_status AS status, requested_at,
       lead(seq) OVER (PARTITION BY order_id ORDER BY seq) AS next_seq,
       lead(seq) OVER (PARTITION BY order_id ORDER BY seq) IS NULL AS current
FROM status_changes WHERE order_id IN (SELECT order_id FROM shop_orders)
"""

REFRESH_MART_AFTER_CHANGES_SQL = f"""
WITH w AS ({_WINNERS}),
o AS (
  SELECT o.order_id, o.customer_id, o.order_date,
         CASE WHEN w.order_id IS NOT NULL THEN w.new_status ELSE o.status END AS status,
         o.total_amount,
         CASE WHEN w.order_id IS NOT NULL THEN TIMESTAMP '{BATCH_TIME}' ELSE o.updated_at END AS updated_at
  FROM shop_orders o LEFT JOIN w ON o.order_id = w.order_id
),
agg AS (
  SELECT order_id, count(order_item_id) AS item_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         sum(quantity * unit_price) AS items_total_amount
  FROM shop_order_items GROUP BY order_id
)
SELECT o.order_id, o.order_date, o.status, o.total_amount, c.customer_id,
       c.email AS customer_email, a.item_count, a.total_quantity, a.items_total_amount, o.updated_at
FROM o JOIN shop_customers c ON o.customer_id = c.customer_id
LEFT JOIN agg a ON o.order_id = a.order_id
"""

PUBLISH_VALIDATED_ORDERS_SQL = """
WITH checks AS (
  SELECT 'primary_key' AS check_name, 'order_id' AS column_name,
         (SELECT count(*) FROM (SELECT order_id FROM shop_orders GROUP BY order_id
                                HAVING count(*) > 1 OR order_id IS NULL)) AS violations
  UNION ALL SELECT 'not_null', 'customer_id', (SELECT count_if(customer_id IS NULL) FROM shop_orders)
  UNION ALL SELECT 'foreign_key', 'customer_id',
         (SELECT count(*) FROM shop_orders WHERE customer_id IS NOT NULL
            AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL))
  UNION ALL SELECT 'max_length', 'status',
         (SELECT count_if(octet_length(encode(status)) > 50) FROM shop_orders)
  UNION ALL SELECT 'numeric_fit', 'total_amount',
         (SELECT count_if(abs(total_amount) >= 10000000000) FROM shop_orders)
)
SELECT check_name, column_name, CAST(violations AS BIGINT) AS violations,
       (SELECT max(violations) FROM checks) = 0 AS published
FROM checks
"""


# ---------------------------------------------------------------- inserts and merges into a stored table

def insert_checks(batch: DataFrame, existing: DataFrame, customers: DataFrame) -> DataFrame:
    """The order constraints an inserted batch must pass, as (check_name, column_name, violations).

    The primary key also counts batch keys already present in the table.
    """
    clashes = (batch.select("order_id").where(F.col("order_id").isNotNull()).distinct()
               .join(existing.select("order_id"), "order_id", "left_semi")
               .agg(F.count(F.lit(1)).alias("violations"))
               .select(F.lit("primary_key").alias("check_name"), F.lit("order_id").alias("column_name"),
                       "violations"))
    return order_checks(batch, customers).unionByName(clashes)


def append_rows(store: TableStore, name: str, batch: DataFrame, customers: DataFrame) -> DataFrame:
    """Insert a batch into a stored orders table, all or nothing.

    The batch is written once, beside the table, and validated there. It becomes
    part of the table if no check finds a violation, else it is discarded and the
    stored table stays as it was. Rows of the table are not written again.
    Returns the table readers now see.
    """
    existing = store.read(name)
    version = store.write_insert(name, batch)
    results = insert_checks(store.added(name, version), existing, customers).collect()     # a handful of rows
    if all(r["violations"] == 0 for r in results):
        store.publish(name, version)
    else:
        store.discard(name, version)
    return store.read(name)


def upsert_orders(store: TableStore, name: str, delta: DataFrame) -> DataFrame:
    """Merge new and changed orders into a stored table in buckets by order_id; idempotent.

    Only the buckets that an order of the delta belongs to are written again.
    """
    store.change(name, delta, lambda rows: u.merge_by_key(rows, delta, "order_id"))
    return store.read(name)
