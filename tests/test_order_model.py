"""The order model on small tables, each made up for what its test shows."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from ordervault.contracts import CONTRACTS
from ordervault.operators import quality as q
from ordervault.operators.aggregates import row_counts
from ordervault.plans import  reports
from ordervault.sources.replication import ColumnCollisionError, lowercase_columns

DAY = dt.datetime(2023, 2, 14)
LATER = dt.datetime(2023, 9, 9)


def customer(i, email=None):
    return i, f"First{i}", f"Last{i}", email or f"c{i}@mail.test", None, DAY, DAY


def order(i, customer_id, status="pending", total="0.00"):
    return i, customer_id, DAY, status, Decimal(total), DAY


def line(i, order_id, quantity, price):
    return i, order_id, 70 + i % 2, quantity, Decimal(price)


def table(spark, name, *rows):
    return spark.createDataFrame(list(rows), CONTRACTS[name].schema)


def nullable(spark, name, *rows):
    return spark.createDataFrame(list(rows), ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CONTRACTS[name].schema))


@pytest.fixture
def shop(spark):
    """Two customers; order 30 has no lines, and a line of order 20 was extracted twice."""
    return {
        "customers": table(spark, "customers", customer(1), customer(2)),
        "products": table(spark, "products", (70, "Rope, 10 m", None, Decimal("4.50"), 3, DAY), (71, "Hook", "Hardware", Decimal("1.25"), None, DAY)),
        "orders": table(spark, "orders", order(10, 2, "shipped", "31.50"), order(20, 2, None, "99.00"), order(30, 1)),
        "order_items": table(spark, "order_items", line(1, 10, 3, "10.50"), line(2, 20, 12, "1.25"), line(2, 20, 12, "1.25"), line(3, 20, 2, "4.50")),
    }


def by_order(df):
    return {r["order_id"]: r for r in df.collect()}


def test_star_rollup_counts_lines_without_an_order_or_product(spark, shop):
    odd = nullable(spark, "order_items", (4, None, 70, 1, Decimal("4.50")), (5, None, None, 1, Decimal("1.00")), (6, 99, 71, 1, Decimal("2.00")))
    found = reports.sales_star_rollup(shop["products"], shop["orders"].union(shop["orders"]), shop["order_items"].union(odd)).collect()
    month = DAY.date().replace(day=1)
    assert Counter((*r[:5], str(r["revenue"])) for r in found) == Counter([
        ("month_category", month, None, 1, 24, "30.00"), ("month_category", month, "hardware", 2, 5, "40.50"),
        ("month_category", None, None, 1, 2, "5.50"), ("month_category", None, "hardware", 1, 1, "2.00"),
        ("month", month, None, 2, 29, "70.50"), ("month", None, None, 2, 3, "7.50"),
        ("category", None, None, 2, 26, "35.50"), ("category", None, "hardware", 3, 6, "42.50"), ("all", None, None, 4, 32, "78.00")])


def test_row_counts(shop):
    assert {r["table_name"]: r["row_count"] for r in row_counts(shop).collect()} == {"customers": 2, "products": 2, "orders": 3, "order_items": 4}


def test_widths_count_bytes_and_totals_must_fit(spark):
    orders = table(spark, "orders", order(1, 1, "é" * 25), order(2, 1, "é" * 25 + "!"))
    assert [r["order_id"] for r in q.max_length(orders, "status", 50).collect()] == [2]
    totals = spark.createDataFrame([(1, Decimal("9999999999.99")), (2, Decimal("-10000000000.00"))], "order_id bigint, total decimal(38,2)")
    assert [r["order_id"] for r in q.numeric_fit(totals, "total", 12, 2).collect()] == [2]


def test_column_names_that_collide_in_lower_case(spark):
    with pytest.raises(ColumnCollisionError):
        lowercase_columns(spark.createDataFrame([(1, 2)], "Price int, price int"))
