"""Reports over the order tables.

Every report aggregates the order lines per order first (partial aggregation,
one shuffle by order id), joins that to the de-duplicated orders on the same
key, and only then rolls up to customers, products, days or months. Raw lines
are joined to the product catalogue only, and every roll-up to a possibly hot
key (the marketplace account, the best-selling product) is a decomposable
aggregate that is pre-combined in the map tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordervault.contracts import KNOWN_STATUSES
from ordervault.functions.scalar import line_total, month_start, normalized_email
from ordervault.plans.models import (mart_order_summary, stg_customers, stg_order_items,
                                     stg_orders, v_order_summary)
from ordervault.sources.catalog import LandedTables


def _zero_money():
    return F.lit(0).cast("decimal(38,2)")


def distinct_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """One row per order id (rows sharing an id are copies of one order)."""
    return orders.select("order_id", *columns).dropDuplicates(["order_id"])


def per_order_lines(items: DataFrame) -> DataFrame:
    """Per order id: number of line rows and their exact value."""
    return items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_lines"),
                                         F.sum(line_total()).alias("lines_value"))


def customer_order_summary(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer: order count, first and last order date, value of all their lines."""
    orders_v = (distinct_orders(orders, "customer_id", "order_date")
                .join(per_order_lines(items), "order_id", "left"))
    per_customer = (orders_v.groupBy("customer_id")
                    .agg(F.count("order_id").alias("order_count"),
                         F.min("order_date").alias("first_order_date"),
                         F.max("order_date").alias("last_order_date"),
                         F.sum("lines_value").alias("lines_value")))
    ids = customers.select("customer_id").distinct()
    return (ids.join(per_customer, "customer_id", "left")
            .select("customer_id",
                    F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
                    "first_order_date", "last_order_date",
                    F.coalesce(F.col("lines_value"), _zero_money()).cast("decimal(38,2)").alias("lines_value")))


def product_sales_summary(products: DataFrame, items: DataFrame) -> DataFrame:
    """Per catalogue product: line count, units and line value (0 when it has no lines)."""
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"),
                                                  F.sum("quantity").alias("units"),
                                                  F.sum(line_total()).alias("revenue"))
    return (products.select("product_id", "product_name", "category")
            .join(per_product, "product_id", "left")
            .select("product_id", "product_name", "category",
                    F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
                    F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
                    F.coalesce(F.col("revenue"), _zero_money()).cast("decimal(38,2)").alias("revenue")))


def daily_order_status_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders per calendar day of order_date and stored status (NULL is a group)."""
    return (orders.select(F.to_date("order_date").alias("order_day"), "status", "order_id")
            .groupBy("order_day", "status")
            .agg(F.count_distinct("order_id").alias("n_orders")))


def monthly_order_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per month of order date: distinct orders, their line rows and line value."""
    orders_v = (distinct_orders(orders, "order_date")
                .join(per_order_lines(items), "order_id", "left"))
    return (orders_v.groupBy(month_start("order_date").alias("month"))
            .agg(F.count("order_id").alias("n_orders"),
                 F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
                 F.coalesce(F.sum("lines_value"), _zero_money()).cast("decimal(38,2)").alias("revenue")))


def customer_email_conflicts(customers: DataFrame) -> DataFrame:
    """Normalised e-mails (trimmed, lower-cased) held by two or more distinct customers."""
    pairs = (customers.where(F.col("email").isNotNull())
             .select(normalized_email("email").alias("email_norm"), "customer_id")
             .distinct())
    return (pairs.groupBy("email_norm")
            .agg(F.count("customer_id").alias("n_customers"),
                 F.min("customer_id").alias("min_customer_id"))
            .where(F.col("n_customers") >= 2))


def status_value_profile(orders: DataFrame) -> DataFrame:
    """Distinct stored status values with row counts, flagging those outside the known set."""
    return (orders.groupBy("status").agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("known", F.coalesce(F.col("status").isin(*KNOWN_STATUSES), F.lit(False))))


def mart_vs_legacy_diff(mart: DataFrame, legacy: DataFrame) -> DataFrame:
    """Orders where the mart and the legacy view disagree on presence or line count."""
    m = mart.groupBy("order_id").agg(F.max("item_count").alias("item_count")).withColumn("in_mart", F.lit(True))
    g = (legacy.groupBy("order_id").agg(F.sum("line_count").cast("bigint").alias("line_count"))
         .withColumn("in_legacy", F.lit(True)))
    both = m.join(g, "order_id", "full")
    in_mart = F.coalesce(F.col("in_mart"), F.lit(False))
    in_legacy = F.coalesce(F.col("in_legacy"), F.lit(False))
    return (both.select("order_id", in_mart.alias("in_mart"), in_legacy.alias("in_legacy"),
                        "item_count", "line_count")
            .where((F.col("in_mart") != F.col("in_legacy"))
                   | ~F.col("item_count").eqNullSafe(F.col("line_count"))))


# ---------------------------------------------------------------- approximate

def approx_distinct_customers_per_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per month.

    The sketch is merged across partitions, so memory per group is fixed by
    ``rsd`` (relative standard deviation), not by the number of customers.
    """
    return (orders.groupBy(month_start("order_date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers")))


QUANTILES = (0.5, 0.9, 0.99)


def approx_line_value_quantiles(items: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Quantiles of line value from a mergeable quantile sketch (rank error about n/accuracy)."""
    est = items.agg(F.percentile_approx(line_total(), list(quantiles), accuracy).alias("v"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (est.select(F.arrays_zip(qs.alias("q"), F.col("v").alias("value")).alias("z"))
            .select(F.explode("z").alias("r"))
            .select(F.col("r.q").alias("q"), F.col("r.value").cast("double").alias("value")))


def approx_top_products(items: DataFrame, k: int = 10) -> DataFrame:
    """The k products on the most order lines, with their line counts.

    Counts are exact: a grouped count pre-aggregates per map task, so the
    shuffle carries at most one row per product per task, and the top k is
    taken from the per-product counts. This is cheaper than a sketch plus a
    second pass to confirm candidates, and trivially within any error bound.
    """
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    return (counts.orderBy(F.col("lines").desc(), F.col("product_id").asc()).limit(k)
            .select("product_id", F.col("lines").cast("double").alias("lines")))


# ---------------------------------------------------------------- jobs

def customer_order_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    return customer_order_summary(t.customers, t.orders, t.order_items)


def product_sales_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    return product_sales_summary(t.products, t.order_items)


def daily_order_status_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_order_status_counts(LandedTables(spark, root).orders)


def monthly_order_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    return monthly_order_revenue(t.orders, t.order_items)


def customer_email_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_email_conflicts(LandedTables(spark, root).customers)


def status_value_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return status_value_profile(LandedTables(spark, root).orders)


def mart_vs_legacy_diff_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    mart = mart_order_summary(stg_orders(t.orders), stg_customers(t.customers),
                              stg_order_items(t.order_items))
    return mart_vs_legacy_diff(mart, v_order_summary(t.orders, t.customers, t.order_items))


def approx_distinct_customers_per_month_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_customers_per_month(LandedTables(spark, root).orders)


def approx_line_value_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_line_value_quantiles(LandedTables(spark, root).order_items)


def approx_top_products_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_products(LandedTables(spark, root).order_items)


# ---------------------------------------------------------------- reference SQL

CUSTOMER_ORDER_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders),
l AS (SELECT order_id, sum(quantity * unit_price) AS v FROM shop_order_items GROUP BY order_id),
pc AS (SELECT o.customer_id, count(*) AS n, min(o.order_date) AS f, max(o.order_date) AS la,
              sum(l.v) AS v
       FROM o LEFT JOIN l USING (order_id) GROUP BY o.customer_id)
SELECT c.customer_id, coalesce(pc.n, 0) AS order_count, pc.f AS first_order_date,
       pc.la AS last_order_date, CAST(coalesce(pc.v, 0) AS DECIMAL(38,2)) AS lines_value
FROM (SELECT DISTINCT customer_id FROM shop_customers) c LEFT JOIN pc USING (customer_id)
"""

PRODUCT_SALES_SUMMARY_SQL = """
WITH a AS (SELECT product_id, count(*) AS n, sum(quantity) AS u, sum(quantity * unit_price) AS r
           FROM shop_order_items GROUP BY product_id)
SELECT p.product_id, p.product_name, p.category, coalesce(a.n, 0) AS line_count,
       CAST(coalesce(a.u, 0) AS BIGINT) AS units, CAST(coalesce(a.r, 0) AS DECIMAL(38,2)) AS revenue
FROM shop_products p LEFT JOIN a USING (product_id)
"""

DAILY_ORDER_STATUS_COUNTS_SQL = """
SELECT CAST(order_date AS DATE) AS order_day, status, count(DISTINCT order_id) AS n_orders
FROM shop_orders GROUP BY 1, 2
"""

MONTHLY_ORDER_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders),
l AS (SELECT order_id, count(*) AS n, sum(quantity * unit_price) AS v FROM shop_order_items GROUP BY order_id)
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, count(*) AS n_orders,
       CAST(coalesce(sum(l.n), 0) AS BIGINT) AS n_lines,
       CAST(coalesce(sum(l.v), 0) AS DECIMAL(38,2)) AS revenue
FROM o LEFT JOIN l USING (order_id) GROUP BY 1
"""

CUSTOMER_EMAIL_CONFLICTS_SQL = r"""
WITH p AS (SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_norm, customer_id
           FROM shop_customers WHERE email IS NOT NULL)
SELECT email_norm, count(*) AS n_customers, min(customer_id) AS min_customer_id
FROM p GROUP BY email_norm HAVING count(*) >= 2
"""

STATUS_VALUE_PROFILE_SQL = f"""
SELECT status, count(*) AS n_rows,
       coalesce(status IN ({", ".join(f"'{s}'" for s in KNOWN_STATUSES)}), false) AS known
FROM shop_orders GROUP BY status
"""

MART_VS_LEGACY_DIFF_SQL = """
WITH agg AS (SELECT order_id, count(order_item_id) AS item_count FROM shop_order_items GROUP BY order_id),
mart AS (SELECT o.order_id, max(a.item_count) AS item_count
         FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
         LEFT JOIN agg a ON o.order_id = a.order_id GROUP BY o.order_id),
legacy AS (SELECT o.order_id, count(oi.order_item_id) AS line_count
           FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id
           JOIN shop_order_items oi ON oi.order_id = o.order_id GROUP BY o.order_id)
SELECT coalesce(m.order_id, l.order_id) AS order_id, m.order_id IS NOT NULL AS in_mart,
       l.order_id IS NOT NULL AS in_legacy, m.item_count, l.line_count
FROM mart m FULL JOIN legacy l ON m.order_id = l.order_id
WHERE (m.order_id IS NULL) <> (l.order_id IS NULL) OR m.item_count IS DISTINCT FROM l.line_count
"""


# ---------------------------------------------------------------- pricing and freshness

def price_discount_summary(products: DataFrame, items: DataFrame) -> DataFrame:
    """Per catalogue product: lines sold at, below and above list price, and the discount given.

    Lines are first reduced per (product, unit price), so a product on a
    large share of all lines becomes a handful of rows before it meets the
    catalogue. discount_value = sum of (list price - unit price) x quantity
    over lines sold below list price. Lines of unknown products are left out;
    products without lines report zeros.
    """
    per_price = (items.groupBy("product_id", "unit_price")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q")))
    p = products.select("product_id", "product_name", F.col("price").alias("list_price"))
    joined = p.join(per_price, "product_id", "left")
    below = F.col("unit_price") < F.col("list_price")
    zero = F.lit(0).cast("bigint")
    return (joined.groupBy("product_id", "product_name", "list_price")
            .agg(F.coalesce(F.sum(F.when(F.col("unit_price") == F.col("list_price"), F.col("n"))), zero)
                 .alias("lines_at_list"),
                 F.coalesce(F.sum(F.when(below, F.col("n"))), zero).alias("lines_below_list"),
                 F.coalesce(F.sum(F.when(F.col("unit_price") > F.col("list_price"), F.col("n"))), zero)
                 .alias("lines_above_list"),
                 F.coalesce(F.sum(F.when(below, (F.col("list_price") - F.col("unit_price")) * F.col("q"))),
                            _zero_money()).cast("decimal(38,2)").alias("discount_value")))


def stale_order_status(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders whose newest change request (highest seq) was requested after the stored updated_at.

    Such an order's stored status predates a change that was asked for; a
    NULL updated_at counts as stale. One row per order id.
    """
    latest = (changes.groupBy("order_id")
              .agg(F.max_by(F.struct("new_status", "requested_at"), "seq").alias("w"))
              .select("order_id", F.col("w.new_status").alias("requested_status"),
                      F.col("w.requested_at").alias("requested_at")))
    stored = distinct_orders(orders, "status", "updated_at")
    return (stored.join(latest, "order_id")
            .where(F.col("updated_at").isNull() | (F.col("requested_at") > F.col("updated_at")))
            .select("order_id", F.col("status").alias("stored_status"), "updated_at",
                    "requested_status", "requested_at"))


def price_discount_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    return price_discount_summary(t.products, t.order_items)


def stale_order_status_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    return stale_order_status(t.orders, t.status_changes)


PRICE_DISCOUNT_SUMMARY_SQL = """
SELECT p.product_id, p.product_name, p.price AS list_price,
       count(*) FILTER (WHERE i.unit_price = p.price) AS lines_at_list,
       count(*) FILTER (WHERE i.unit_price < p.price) AS lines_below_list,
       count(*) FILTER (WHERE i.unit_price > p.price) AS lines_above_list,
       CAST(coalesce(sum((p.price - i.unit_price) * i.quantity) FILTER (WHERE i.unit_price < p.price), 0)
            AS DECIMAL(38,2)) AS discount_value
FROM shop_products p LEFT JOIN shop_order_items i ON i.product_id = p.product_id
GROUP BY p.product_id, p.product_name, p.price
"""

STALE_ORDER_STATUS_SQL = """
WITH latest AS (SELECT order_id, arg_max({'s': new_status}, seq).s AS requested_status,
                       arg_max(requested_at, seq) AS requested_at
                FROM status_changes GROUP BY order_id),
o AS (SELECT DISTINCT order_id, status, updated_at FROM shop_orders)
SELECT o.order_id, o.status AS stored_status, o.updated_at, l.requested_status, l.requested_at
FROM o JOIN latest l USING (order_id)
WHERE o.updated_at IS NULL OR l.requested_at > o.updated_at
"""


def sales_star_rollup(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sales per month and category (in lower case), with subtotals and a grand total.

    Lines of unknown orders or products count under a NULL month or category.
    Lines take their category from the catalogue as they are and are first
    summed per order and category, as an order seldom names a product twice.
    One row of each order stands for it where categories are added up, so no
    level needs a distinct count.
    """
    sums = F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    categories = products.select("product_id", F.lower("category").alias("category"))
    per_category = (items.join(categories, "product_id", "left").groupBy("order_id", "category")
                    .agg(F.sum("quantity").alias("units"), F.sum(line_total()).alias("revenue")))
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    months = distinct_orders(orders, "order_date").select("order_id", month_start("order_date").alias("month"))
    cells = (per_category.withColumn("first", first.cast("int")).join(months, "order_id", "left")
             .groupBy("month", "category").agg(F.count(F.lit(1)).alias("with_category"), F.sum("first").alias("first"), *sums))
    level = (F.when(F.grouping("month") + F.grouping("category") == 2, "all").when(F.grouping("month") == 1, "category")
             .when(F.grouping("category") == 1, "month").otherwise("month_category"))
    return (cells.cube("month", "category")
            .agg(level.alias("level"), F.when(F.grouping("category") == 1, F.sum("first")).otherwise(F.sum("with_category")).alias("n_orders"), *sums)
            .select("level", "month", "category", "n_orders", "units", F.col("revenue").cast("decimal(38,2)").alias("revenue")))


def customer_cohort_retention(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many ordered again how many months later, and for how much.

    Orders are summed per customer and month before they are compared with
    the customer's first month, so an account with many orders is a few rows.
    """
    per_month = (distinct_orders(orders, "customer_id", "order_date").join(per_order_lines(items), "order_id", "left")
                 .groupBy("customer_id", month_start("order_date").alias("month")).agg(F.sum("lines_value").alias("lines_value"))
                 .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id"))))
    month_no = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    cells = per_month.groupBy("cohort", month_no.cast("int").alias("month_no")).agg(
        F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("lines_value"), _zero_money()).cast("decimal(38,2)").alias("lines_value"))
    size = F.max(F.when(F.col("month_no") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return cells.select("cohort", "month_no", size.alias("cohort_size"), "customers", "lines_value")


def sales_star_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    return sales_star_rollup(t.products, t.orders, t.order_items)


def customer_cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    return customer_cohort_retention(t.orders, t.order_items)


SALES_STAR_ROLLUP_SQL = """
WITH o AS (SELECT DISTINCT order_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM shop_orders),
f AS (SELECT i.order_id, o.month, lower(p.category) AS category, i.quantity, i.quantity * i.unit_price AS value
      FROM shop_order_items i LEFT JOIN o USING (order_id) LEFT JOIN shop_products p USING (product_id))
SELECT CASE grouping(month, category) WHEN 0 THEN 'month_category' WHEN 1 THEN 'month' WHEN 2 THEN 'category' ELSE 'all' END AS level,
       month, category, count(DISTINCT order_id) AS n_orders, sum(quantity) AS units, CAST(sum(value) AS DECIMAL(38,2)) AS revenue
FROM f GROUP BY CUBE (month, category) HAVING count(*) > 0
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM shop_orders),
v AS (SELECT order_id, sum(quantity * unit_price) AS value FROM shop_order_items GROUP BY order_id),
c AS (SELECT customer_id, min(month) AS cohort FROM o GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS month_no, cohort_size, count(DISTINCT customer_id) AS customers,
       CAST(coalesce(sum(value), 0) AS DECIMAL(38,2)) AS lines_value
FROM o JOIN c USING (customer_id) JOIN s USING (cohort) LEFT JOIN v USING (order_id)
GROUP BY 1, 2, 3
"""
