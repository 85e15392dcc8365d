"""Constraint checks and data tests.

Spark's Parquet tables enforce no key, uniqueness, not-null or width rule, so
every declared constraint is a query that returns its violations: an empty
result is a pass. Checks are written as aggregations and anti joins, so they
scale with the table and never bring rows to the driver:

- not-null and width checks are filters, or ``count_if`` terms of a single
  aggregate pass when only counts are needed;
- key and uniqueness checks are one ``groupBy(key).count()`` (partial
  aggregation first, so a key held by a third of the rows is pre-counted in
  every map task);
- foreign keys are ``left_anti`` joins against the distinct parent keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordervault.contracts import TableContract
from ordervault.functions.scalar import exceeds_width, fits_decimal, utf8_bytes


# ---------------------------------------------------------------- row-level checks

def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose required column is NULL (empty text is not NULL)."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, columns: list[str] | str) -> DataFrame:
    """Values occurring on two or more rows; NULLs ignored; comparison is exact."""
    columns = [columns] if isinstance(columns, str) else list(columns)
    present = F.lit(True)
    for c in columns:
        present = present & F.col(c).isNotNull()
    return (df.where(present).groupBy(*columns)
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def primary_key(df: DataFrame, columns: list[str] | str) -> DataFrame:
    """Key values that are NULL or repeated, with their row counts.

    A NULL key appears once, counting every NULL row.
    """
    columns = [columns] if isinstance(columns, str) else list(columns)
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records"))
            .where(any_null | (F.col("n_records") > 1)))


def foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key (repeated rows repeat)."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def max_length(df: DataFrame, column: str, width: int) -> DataFrame:
    """Rows whose text is longer than ``width`` bytes of UTF-8; NULLs pass."""
    return df.where(exceeds_width(column, width))


def numeric_fit(df: DataFrame, column: str, precision: int, scale: int) -> DataFrame:
    """Rows whose non-NULL number does not fit decimal(precision, scale) exactly."""
    return df.where(~fits_decimal(column, precision, scale))


# ---------------------------------------------------------------- contracts

def misfit_condition(df: DataFrame, contract: TableContract) -> Column:
    """True where some declared column holds a value its declared type cannot hold exactly."""
    types = dict(df.dtypes)
    cond = F.lit(False)
    for spec in contract.columns:
        if spec.name not in types:
            continue
        col = F.col(spec.name)
        src = types[spec.name]
        bad: Column | None = None
        if spec.max_length:
            bad = exceeds_width(col.cast("string"), spec.max_length)
        elif isinstance(spec.dtype, T.DecimalType):
            bad = ~fits_decimal(col, spec.dtype.precision, spec.dtype.scale) if src != spec.type_name else None
        elif isinstance(spec.dtype, T.LongType) and src != "bigint":
            as_long = col.try_cast("bigint")
            whole = as_long.isNotNull() & (as_long.cast("decimal(38,10)") == col.cast("decimal(38,10)"))
            bad = col.isNotNull() & ~F.coalesce(whole, F.lit(False))
        elif isinstance(spec.dtype, T.TimestampNTZType) and src not in ("timestamp_ntz",):
            bad = col.isNotNull() & col.try_cast("timestamp_ntz").isNull()
        if bad is not None:
            cond = cond | F.coalesce(bad, F.lit(False))
    return cond


def conform(df: DataFrame, contract: TableContract) -> DataFrame:
    """Cast to the declared types; values that cannot be held become NULL (use on fitting rows)."""
    types = dict(df.dtypes)
    cols = []
    for spec in contract.columns:
        if spec.name in types:
            cols.append(F.col(spec.name).try_cast(spec.dtype).alias(spec.name))
        else:
            cols.append(F.lit(None).cast(spec.dtype).alias(spec.name))
    return df.select(*cols)


# ---------------------------------------------------------------- declared data tests

@dataclass(frozen=True)
class DataTest:
    model: str
    column: str
    test: str    # 'unique' or 'not_null'


# The declared tests of the four models, in declaration order.
DECLARED_TESTS = (
    DataTest("stg_orders", "order_id", "unique"),
    DataTest("stg_orders", "order_id", "not_null"),
    DataTest("stg_orders", "customer_id", "not_null"),
    DataTest("stg_orders", "status", "not_null"),
    DataTest("stg_customers", "customer_id", "unique"),
    DataTest("stg_customers", "customer_id", "not_null"),
    DataTest("stg_customers", "email", "unique"),
    DataTest("stg_customers", "email", "not_null"),
    DataTest("stg_customers", "customer_name", "not_null"),
    DataTest("stg_order_items", "order_item_id", "unique"),
    DataTest("stg_order_items", "order_item_id", "not_null"),
    DataTest("stg_order_items", "order_id", "not_null"),
    DataTest("mart_order_summary", "order_id", "unique"),
    DataTest("mart_order_summary", "order_id", "not_null"),
    DataTest("mart_order_summary", "customer_id", "not_null"),
    DataTest("mart_order_summary", "customer_email", "not_null"),
    DataTest("mart_order_summary", "status", "not_null"),
)

TEST_RESULT_SCHEMA = "model string, column_name string, test string, status string, failures bigint"


def run_data_tests(models: dict[str, DataFrame], tests=DECLARED_TESTS) -> DataFrame:
    """Run unique and not-null tests; each is 'pass', 'fail' or 'error'.

    Each model is read once for all its tests (see :func:`_failures`). A test
    naming a column the model lacks, or a model that was not built, is 'error'
    with NULL failures and does not stop the others. The results are one
    DataFrame, evaluated as one job.
    """
    spark = next(iter(models.values())).sparkSession
    parts: list[DataFrame] = []
    errors: list[tuple] = []
    for model in dict.fromkeys(t.model for t in tests):
        columns = {c.lower(): c for c in models[model].columns} if model in models else {}
        own = [t for t in tests if t.model == model]
        able = [t for t in own if t.column.lower() in columns and t.test in ("unique", "not_null")]
        errors.extend((t.model, t.column, t.test, "error", None) for t in own if t not in able)
        if able:
            parts.append(_failures(models[model], able, columns))
    results = [p.select("model", "column_name", "test", F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"), "failures")
               for p in parts]
    if errors:
        results.append(spark.createDataFrame(errors, TEST_RESULT_SCHEMA))
    return reduce(DataFrame.unionByName, results)


def _failures(df: DataFrame, tests: list[DataTest], columns: dict[str, str]) -> DataFrame:
    """Failures of each test from one pass over a model.

    Every row gives one value for each column that must be unique, and with the
    first of them the row's nulls in the other columns. Values are counted in
    groups, which the map tasks combine first, and the nulls are summed along.
    """
    value = lambda t: F.col(columns[t.column.lower()])
    unique_tests = [t for t in tests if t.test == "unique"]
    null_tests = [t for t in tests if t.test == "not_null"]
    nulls = [value(t).isNull().cast("long").alias(f"null_{i}") for i, t in enumerate(null_tests)]
    none = [F.lit(0).cast("long").alias(f"null_{i}") for i in range(len(null_tests))]
    given = [value(t).cast("string") for t in unique_tests] or [F.lit(None).cast("string")]
    rows = df.select(F.explode(F.array(*[F.struct(F.lit(i).alias("test"), v.alias("value"), *(none if i else nulls))
                                         for i, v in enumerate(given)])).alias("r")).select("r.*")
    groups = rows.groupBy("test", "value").agg(F.count(F.lit(1)).alias("n"), *[F.sum(f"null_{i}").alias(f"null_{i}") for i in range(len(null_tests))])
    repeated = F.col("value").isNotNull() & (F.col("n") > 1)
    counts = groups.agg(*[F.count_if(repeated & (F.col("test") == i)).alias(f"unique_{i}") for i in range(len(unique_tests))],
                        *[F.coalesce(F.sum(f"null_{i}"), F.lit(0)).alias(f"null_{i}") for i in range(len(null_tests))])
    found = [(t, f"unique_{i}") for i, t in enumerate(unique_tests)] + [(t, f"null_{i}") for i, t in enumerate(null_tests)]
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(t.model).alias("model"), F.lit(t.column).alias("column_name"), F.lit(t.test).alias("test"), F.col(c).alias("failures"))
        for t, c in found])).alias("r")).select("r.*")


# ---------------------------------------------------------------- duplicates

def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows occurring two or more times with every column equal (NULLs equal)."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def byte_length(column: str) -> Column:
    return utf8_bytes(column).cast("int")
