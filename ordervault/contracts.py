"""Declared contracts of the four order-management tables.

A contract is what the source database declared for a table: column names and
types, text widths in bytes, nullability, defaults, the primary key and the
foreign keys. Spark's Parquet tables enforce none of this, so the contract is
data that the quality checks, the loaders and the publishing step read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

NOW_DEFAULT = "current time"


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: T.DataType
    nullable: bool = True
    max_length: int | None = None       # declared text width in UTF-8 bytes
    default: object | None = None       # literal, or NOW_DEFAULT for the operation's time
    whole_number: bool = False          # declared NUMBER without scale: must hold a whole value

    @property
    def type_name(self) -> str:
        return self.dtype.simpleString()

    @property
    def default_text(self) -> str | None:
        if self.default is None:
            return None
        return str(self.default)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: str
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)
    unique: tuple[str, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, c.nullable) for c in self.columns])

    @property
    def required(self) -> list[str]:
        """Declared NOT NULL columns other than the key (the key has its own rule)."""
        return [c.name for c in self.columns if not c.nullable and c.name != self.primary_key]

    @property
    def text_widths(self) -> list[tuple[str, int]]:
        return [(c.name, c.max_length) for c in self.columns if c.max_length]


LONG = T.LongType()
TS = T.TimestampNTZType()
TEXT = T.StringType()
PRICE = T.DecimalType(10, 2)
TOTAL = T.DecimalType(12, 2)

CUSTOMERS = TableContract(
    name="customers",
    columns=(
        ColumnSpec("customer_id", LONG, nullable=False, whole_number=True),
        ColumnSpec("first_name", TEXT, nullable=False, max_length=100),
        ColumnSpec("last_name", TEXT, nullable=False, max_length=100),
        ColumnSpec("email", TEXT, nullable=False, max_length=255),
        ColumnSpec("phone", TEXT, max_length=20),
        ColumnSpec("created_at", TS, default=NOW_DEFAULT),
        ColumnSpec("updated_at", TS, default=NOW_DEFAULT),
    ),
    primary_key="customer_id",
    unique=("email",),
)

PRODUCTS = TableContract(
    name="products",
    columns=(
        ColumnSpec("product_id", LONG, nullable=False, whole_number=True),
        ColumnSpec("product_name", TEXT, nullable=False, max_length=200),
        ColumnSpec("category", TEXT, max_length=100),
        ColumnSpec("price", PRICE, nullable=False),
        ColumnSpec("stock_qty", LONG, default=0, whole_number=True),
        ColumnSpec("created_at", TS, default=NOW_DEFAULT),
    ),
    primary_key="product_id",
)

ORDERS = TableContract(
    name="orders",
    columns=(
        ColumnSpec("order_id", LONG, nullable=False, whole_number=True),
        ColumnSpec("customer_id", LONG, nullable=False, whole_number=True),
        ColumnSpec("order_date", TS, default=NOW_DEFAULT),
        ColumnSpec("status", TEXT, max_length=50, default="pending"),
        ColumnSpec("total_amount", TOTAL),
        ColumnSpec("updated_at", TS, default=NOW_DEFAULT),
    ),
    primary_key="order_id",
    foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),),
)

ORDER_ITEMS = TableContract(
    name="order_items",
    columns=(
        ColumnSpec("order_item_id", LONG, nullable=False, whole_number=True),
        ColumnSpec("order_id", LONG, nullable=False, whole_number=True),
        ColumnSpec("product_id", LONG, nullable=False, whole_number=True),
        ColumnSpec("quantity", LONG, nullable=False, whole_number=True),
        ColumnSpec("unit_price", PRICE, nullable=False),
    ),
    primary_key="order_item_id",
    foreign_keys=(
        ForeignKey("order_id", "orders", "order_id"),
        ForeignKey("product_id", "products", "product_id"),
    ),
)

# Declaration order of the source database, which is also load order.
CONTRACTS: dict[str, TableContract] = {
    c.name: c for c in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
}

# Status values the order workflow knows.
KNOWN_STATUSES = ("pending", "processing", "shipped", "completed", "cancelled")

# Error raised by the status procedure for an unknown order.
ORDER_NOT_FOUND_CODE = -20001
