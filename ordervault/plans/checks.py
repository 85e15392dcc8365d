"""Data-quality jobs over the landed order tables.

Each job reads the landed tables, applies the declared constraints of
``ordervault.contracts`` and returns its findings as a DataFrame. The
``*_SQL`` constants state the same results in SQL over the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervault.contracts import CONTRACTS, CUSTOMERS, ORDERS, PRODUCTS
from ordervault.functions.scalar import exceeds_width, utf8_bytes
from ordervault.operators import quality as q
from ordervault.operators.aggregates import order_totals
from ordervault.plans.models import (mart_order_summary, stg_customers, stg_order_items,
                                     stg_orders)
from ordervault.session import new_run_dir
from ordervault.sources.catalog import LandedTables
from ordervault.sources.store import TableStore

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount", "updated_at"]


def check_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose status is NULL, all six columns."""
    return q.not_null(LandedTables(spark, root).orders.select(*ORDER_COLUMNS), "status")


def check_unique_job(spark: SparkSession, root: str) -> DataFrame:
    """Customer e-mails found on two or more rows (exact comparison)."""
    return q.unique(LandedTables(spark, root).customers, "email")


def check_primary_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Order-line ids that are NULL or repeated."""
    return q.primary_key(LandedTables(spark, root).order_items, "order_item_id")


def _landed_by_contract(t: LandedTables) -> dict[str, DataFrame]:
    return {"customers": t.customers, "products": t.products, "orders": t.orders,
            "order_items": t.order_items}


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphans of every declared foreign key: relation, child row key, missing id."""
    parts = []
    for contract in CONTRACTS.values():
        for fk in contract.foreign_keys:
            child = tables[contract.name]
            orphans = q.foreign_key(child, fk.column, tables[fk.parent], fk.parent_column)
            parts.append(orphans.select(
                F.lit(f"{contract.name}.{fk.column}").alias("relation"),
                F.col(contract.primary_key).alias("child_key"),
                F.col(fk.column).alias("missing_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_key_job(spark: SparkSession, root: str) -> DataFrame:
    return foreign_key_violations(_landed_by_contract(LandedTables(spark, root)))


def width_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per text value longer than its declared width, per row.

    Each table is scanned once: the offending (column, length) pairs of a
    row are built as an array and exploded, so a row with two long values
    yields two rows.
    """
    parts = []
    for name, df in tables.items():
        contract = CONTRACTS[name]
        widths = contract.text_widths
        if not widths:
            continue
        hits = F.filter(F.array(*[
            F.when(exceeds_width(col, width),
                   F.struct(F.lit(col).alias("column_name"),
                            utf8_bytes(col).cast("int").alias("byte_length")))
            for col, width in widths]), lambda x: x.isNotNull())
        parts.append(df.select(F.lit(name).alias("table_name"),
                               F.col(contract.primary_key).alias("row_key"),
                               F.explode(hits).alias("h"))
                     .select("table_name", "h.column_name", "row_key", "h.byte_length"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_max_length_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    return width_violations({"customers": t.customers, "products": t.products, "orders": t.orders})


def check_numeric_fit_job(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed order totals that would not fit decimal(12,2)."""
    t = LandedTables(spark, root)
    totals = order_totals(t.orders, t.order_items)
    return q.numeric_fit(totals, "total", 12, 2)


def declared_models(t: LandedTables) -> dict[str, DataFrame]:
    so, sc, si = stg_orders(t.orders), stg_customers(t.customers), stg_order_items(t.order_items)
    return {"stg_orders": so, "stg_customers": sc, "stg_order_items": si,
            "mart_order_summary": mart_order_summary(so, sc, si)}


def run_data_tests_job(spark: SparkSession, root: str) -> DataFrame:
    return q.run_data_tests(declared_models(LandedTables(spark, root)))


def scorecard(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts of every declared constraint, one row per (table, column, rule).

    Per table, all not-null and width counts come from one aggregate pass;
    key, uniqueness and foreign-key counts are one grouped count or anti join
    each. Every rule appears, with 0 when it passes.
    """
    parts = []

    def lit_row(df, table, column, rule):
        return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                         F.lit(rule).alias("rule"), F.col("violations").cast("bigint"))

    for name, contract in CONTRACTS.items():
        df = tables[name]
        # primary key: key values that are null or repeated
        pk = q.primary_key(df, contract.primary_key).agg(F.count(F.lit(1)).alias("violations"))
        parts.append(lit_row(pk, name, contract.primary_key, "primary_key"))
        # not null and widths in one pass
        terms = [(c, "not_null", F.count_if(F.col(c).isNull())) for c in contract.required]
        terms += [(c, "max_length", F.count_if(exceeds_width(c, w))) for c, w in contract.text_widths]
        counts = df.agg(*[expr.alias(f"v{i}") for i, (_, _, expr) in enumerate(terms)])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit(rule).alias("rule"), F.col(f"v{i}").cast("bigint").alias("violations"))
            for i, (c, rule, _) in enumerate(terms)])).alias("r")).select("r.*"))
        for col in contract.unique:
            u = q.unique(df, col).agg(F.count(F.lit(1)).alias("violations"))
            parts.append(lit_row(u, name, col, "unique"))
        for fk in contract.foreign_keys:
            orphans = q.foreign_key(df.select(fk.column), fk.column, tables[fk.parent], fk.parent_column)
            parts.append(lit_row(orphans.agg(F.count(F.lit(1)).alias("violations")),
                                 name, fk.column, "foreign_key"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_quality_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return scorecard(_landed_by_contract(LandedTables(spark, root)))


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows extracted more than once, verbatim: table, the row's first column, copies."""
    parts = []
    for name, df in tables.items():
        d = q.duplicate_rows(df)
        parts.append(d.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).alias("row_key"),
                              F.col("copies")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_row_report_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_row_report(_landed_by_contract(LandedTables(spark, root)))


# ---------------------------------------------------------------- quarantine

def quarantine_reasons(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (order_id, reason) for orders breaking a declared rule.

    Reasons: orphan_customer, status_null, status_too_long (over 50 bytes),
    duplicate_order_id (order id on two or more rows). Status spelling or
    case is not a reason.
    """
    width = ORDERS.column("status").max_length
    row_reasons = orders.select("order_id", F.explode(F.filter(F.array(
        F.when(F.col("status").isNull(), F.lit("status_null")),
        F.when(exceeds_width("status", width), F.lit("status_too_long"))),
        lambda x: x.isNotNull())).alias("reason"))
    orphans = (q.foreign_key(orders.select("order_id", "customer_id"), "customer_id",
                             customers, "customer_id")
               .select("order_id", F.lit("orphan_customer").alias("reason")))
    dupes = (q.primary_key(orders.select("order_id"), "order_id")
             .select("order_id", F.lit("duplicate_order_id").alias("reason")))
    return row_reasons.unionByName(orphans).unionByName(dupes).distinct()


def clean_orders(orders: DataFrame, reasons: DataFrame) -> DataFrame:
    """Orders with no reason, once per order id (rows sharing an id are copies)."""
    return orders.join(reasons.select("order_id"), "order_id", "left_anti").dropDuplicates(["order_id"])


def quarantine(store: TableStore, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Store the clean orders (once per id) and the quarantined rows with their reasons.

    Returns the distinct (order_id, reason) pairs of the stored quarantine.
    """
    reasons = quarantine_reasons(orders, customers)
    store.create_namespace()
    store.replace("orders_quarantined", orders.join(reasons, "order_id"))
    stored = store.read("orders_quarantined")
    store.replace("orders_clean", clean_orders(orders, stored.select("order_id", "reason")))
    return stored.select("order_id", "reason").distinct()


def quarantine_bad_orders_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    store = TableStore(spark, new_run_dir(spark, "quarantine"))
    return quarantine(store, t.orders.select(*ORDER_COLUMNS), t.customers)


# ---------------------------------------------------------------- reference SQL

CHECK_NOT_NULL_SQL = """
SELECT order_id, customer_id, order_date, status, total_amount, updated_at
FROM shop_orders WHERE status IS NULL
"""

CHECK_UNIQUE_SQL = """
SELECT email, count(*) AS n_records FROM shop_customers
WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""

CHECK_PRIMARY_KEY_SQL = """
SELECT order_item_id, count(*) AS n_records FROM shop_order_items
GROUP BY order_item_id HAVING count(*) > 1 OR order_item_id IS NULL
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT 'orders.customer_id' AS relation, o.order_id AS child_key, o.customer_id AS missing_id
FROM shop_orders o
WHERE o.customer_id IS NOT NULL
  AND o.customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'order_items.order_id', i.order_item_id, i.order_id FROM shop_order_items i
WHERE i.order_id IS NOT NULL
  AND i.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_items.product_id', i.order_item_id, i.product_id FROM shop_order_items i
WHERE i.product_id IS NOT NULL
  AND i.product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
"""

_WIDTH_RULES = [("customers", "shop_customers", "customer_id", c, w)
                for c, w in CUSTOMERS.text_widths] + \
               [("products", "shop_products", "product_id", c, w) for c, w in PRODUCTS.text_widths] + \
               [("orders", "shop_orders", "order_id", c, w) for c, w in ORDERS.text_widths]

CHECK_MAX_LENGTH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {k} AS row_key, "
    f"CAST(octet_length(encode({c})) AS INTEGER) AS byte_length FROM {src} "
    f"WHERE octet_length(encode({c})) > {w}"
    for t, src, k, c, w in _WIDTH_RULES)

CHECK_NUMERIC_FIT_SQL = """
WITH ids AS (SELECT DISTINCT order_id FROM shop_orders),
tot AS (SELECT order_id, sum(quantity * unit_price) AS s FROM shop_order_items GROUP BY order_id)
SELECT ids.order_id, CAST(coalesce(tot.s, 0) AS DECIMAL(38,2)) AS total
FROM ids LEFT JOIN tot USING (order_id)
WHERE abs(coalesce(tot.s, 0)) >= 10000000000
"""

RUN_DATA_TESTS_SQL = """
WITH mart AS (
  SELECT o.order_id, o.status, c.customer_id, c.email AS customer_email
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
),
t(model, column_name, test, failures) AS (
  SELECT 'stg_orders', 'order_id', 'unique',
         (SELECT count(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL
                                GROUP BY order_id HAVING count(*) > 1))
  UNION ALL SELECT 'stg_orders', 'order_id', 'not_null', count_if(order_id IS NULL) FROM shop_orders
  UNION ALL SELECT 'stg_orders', 'customer_id', 'not_null', count_if(customer_id IS NULL) FROM shop_orders
  UNION ALL SELECT 'stg_orders', 'status', 'not_null', count_if(status IS NULL) FROM shop_orders
  UNION ALL SELECT 'stg_customers', 'customer_id', 'unique',
         (SELECT count(*) FROM (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL
                                GROUP BY customer_id HAVING count(*) > 1))
  UNION ALL SELECT 'stg_customers', 'customer_id', 'not_null', count_if(customer_id IS NULL) FROM shop_customers
  UNION ALL SELECT 'stg_customers', 'email', 'unique',
         (SELECT count(*) FROM (SELECT email FROM shop_customers WHERE email IS NOT NULL
                                GROUP BY email HAVING count(*) > 1))
  UNION ALL SELECT 'stg_customers', 'email', 'not_null', count_if(email IS NULL) FROM shop_customers
  UNION ALL SELECT 'stg_order_items', 'order_item_id', 'unique',
         (SELECT count(*) FROM (SELECT order_item_id FROM shop_order_items WHERE order_item_id IS NOT NULL
                                GROUP BY order_item_id HAVING count(*) > 1))
  UNION ALL SELECT 'stg_order_items', 'order_item_id', 'not_null', count_if(order_item_id IS NULL) FROM shop_order_items
  UNION ALL SELECT 'stg_order_items', 'order_id', 'not_null', count_if(order_id IS NULL) FROM shop_order_items
  UNION ALL SELECT 'mart_order_summary', 'order_id', 'unique',
         (SELECT count(*) FROM (SELECT order_id FROM mart WHERE order_id IS NOT NULL
                                GROUP BY order_id HAVING count(*) > 1))
  UNION ALL SELECT 'mart_order_summary', 'order_id', 'not_null', count_if(order_id IS NULL) FROM mart
  UNION ALL SELECT 'mart_order_summary', 'customer_id', 'not_null', count_if(customer_id IS NULL) FROM mart
  UNION ALL SELECT 'mart_order_summary', 'customer_email', 'not_null', count_if(customer_email IS NULL) FROM mart
  UNION ALL SELECT 'mart_order_summary', 'status', 'not_null', count_if(status IS NULL) FROM mart
)
SELECT model, column_name, test, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status,
       CAST(failures AS BIGINT) AS failures FROM t
UNION ALL
SELECT 'stg_customers', 'customer_name', 'not_null', 'error', CAST(NULL AS BIGINT)
"""


def _scorecard_sql() -> str:
    src = {"customers": "shop_customers", "products": "shop_products", "orders": "shop_orders",
           "order_items": "shop_order_items"}
    rows = []
    for name, c in CONTRACTS.items():
        s = src[name]
        k = c.primary_key
        rows.append(f"SELECT '{name}', '{k}', 'primary_key', (SELECT count(*) FROM (SELECT {k} FROM {s} "
                    f"GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL))")
        for col in c.required:
            rows.append(f"SELECT '{name}', '{col}', 'not_null', (SELECT count_if({col} IS NULL) FROM {s})")
        for col, w in c.text_widths:
            rows.append(f"SELECT '{name}', '{col}', 'max_length', "
                        f"(SELECT count_if(octet_length(encode({col})) > {w}) FROM {s})")
        for col in c.unique:
            rows.append(f"SELECT '{name}', '{col}', 'unique', (SELECT count(*) FROM (SELECT {col} FROM {s} "
                        f"WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1))")
        for fk in c.foreign_keys:
            p = src[fk.parent]
            rows.append(f"SELECT '{name}', '{fk.column}', 'foreign_key', (SELECT count(*) FROM {s} "
                        f"WHERE {fk.column} IS NOT NULL AND {fk.column} NOT IN "
                        f"(SELECT {fk.parent_column} FROM {p} WHERE {fk.parent_column} IS NOT NULL))")
    body = "\nUNION ALL ".join(rows)
    return ("SELECT col0 AS table_name, col1 AS column_name, col2 AS rule, "
            "CAST(col3 AS BIGINT) AS violations FROM (SELECT " + body[len("SELECT "):]
            + ") AS t(col0, col1, col2, col3)")


DATA_QUALITY_SCORECARD_SQL = _scorecard_sql()

DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, {c.column_names[0]} AS row_key, count(*) AS copies "
    f"FROM shop_{name} GROUP BY {', '.join(c.column_names)} HAVING count(*) > 1"
    for name, c in CONTRACTS.items())

QUARANTINE_BAD_ORDERS_SQL = """
SELECT DISTINCT order_id, reason FROM (
  SELECT order_id, 'status_null' AS reason FROM shop_orders WHERE status IS NULL
  UNION ALL
  SELECT order_id, 'status_too_long' FROM shop_orders WHERE octet_length(encode(status)) > 50
  UNION ALL
  SELECT order_id, 'orphan_customer' FROM shop_orders
  WHERE customer_id IS NOT NULL
    AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
  UNION ALL
  SELECT order_id, 'duplicate_order_id' FROM shop_orders GROUP BY order_id HAVING count(*) > 1
)
"""
