"""Column expressions used across the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them is a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def customer_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First name, one space, last name, verbatim; a null part counts as empty text."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def line_total(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """Exact quantity times unit price (bigint x decimal(10,2) gives decimal(31,2))."""
    quantity = F.col(quantity) if isinstance(quantity, str) else quantity
    unit_price = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return quantity * unit_price


def utf8_bytes(column: Column | str) -> Column:
    """Length of a text value in UTF-8 bytes (accented and CJK letters count more than once)."""
    column = F.col(column) if isinstance(column, str) else column
    return F.octet_length(column)


def exceeds_width(column: Column | str, width: int) -> Column:
    """True where a non-null text value is longer than ``width`` UTF-8 bytes."""
    return F.coalesce(utf8_bytes(column) > F.lit(width), F.lit(False))


def decimal_limit(precision: int, scale: int) -> Decimal:
    """The smallest absolute value that no longer fits decimal(precision, scale)."""
    return Decimal(10) ** (precision - scale)


def fits_decimal(column: Column | str, precision: int, scale: int) -> Column:
    """True where a value fits decimal(precision, scale) exactly; nulls fit.

    A value fits if casting it to the declared type leaves it as it was, so
    nothing is rounded away and 19.99 fits two places as a double too.
    """
    column = F.col(column) if isinstance(column, str) else column
    return column.isNull() | F.coalesce(column.try_cast(T.DecimalType(precision, scale)) == column, F.lit(False))


def not_found_message(order_id: Column | str = "order_id") -> Column:
    """The status procedure's message for an unknown order: 'Order ID <id> not found'."""
    order_id = F.col(order_id) if isinstance(order_id, str) else order_id
    return F.concat(F.lit("Order ID "), order_id.cast("string"), F.lit(" not found"))


def normalized_email(column: Column | str = "email") -> Column:
    """E-mail with surrounding white space (any Unicode space) removed, then lower-cased."""
    column = F.col(column) if isinstance(column, str) else column
    return F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+$", ""))


def month_start(column: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    column = F.col(column) if isinstance(column, str) else column
    return F.trunc(F.to_date(column), "month")


def timestamp_ntz(value) -> Column:
    """A fixed TIMESTAMP_NTZ literal from a ``datetime`` or ISO text.

    Operations that stamp rows capture their ``now`` once as such a literal,
    so every row and every re-execution sees the same time.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast(T.TimestampNTZType())
