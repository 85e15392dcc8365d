"""Approximate summaries stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from ordervault.functions.scalar import line_total, month_start
from ordervault.plans import reports
from ordervault.sources.catalog import LandedTables


def test_distinct_customers_within_five_percent(spark, odd):
    orders = LandedTables(spark, odd).orders
    est = {r["month"]: r["customers"] for r in reports.approx_distinct_customers_per_month(orders).collect()}
    exact = {r["month"]: r["n"] for r in orders.groupBy(month_start("order_date").alias("month"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_within_rank_error(spark, odd):
    items = LandedTables(spark, odd).order_items
    values = sorted(float(r[0]) for r in items.select(line_total()).collect())
    n = len(values)
    for r in reports.approx_line_value_quantiles(items).collect():
        below = sum(1 for v in values if v < r["value"])
        upto = sum(1 for v in values if v <= r["value"])
        assert below - 0.01 * n <= r["q"] * n <= upto + 0.01 * n


def test_top_products(spark, odd):
    items = LandedTables(spark, odd).order_items
    counts = sorted(((r["n"], r["product_id"]) for r in items.groupBy("product_id")
                     .agg(F.count(F.lit(1)).alias("n")).collect()), reverse=True)
    n = items.count()
    got = {r["product_id"]: r["lines"] for r in reports.approx_top_products(items).collect()}
    exact = {p: c for c, p in counts}
    assert len(got) == 10
    assert all(abs(got[p] - exact[p]) <= 0.01 * n for p in got)
    tenth = counts[9][0]
    assert all(p in got for c, p in counts if c > tenth + 0.02 * n)
