"""Warehouse jobs: replication, the nightly refresh, table creation and conformance.

Tables these jobs write go to a :class:`TableStore` in a fresh folder under
the session's shared root (``spark.checkpoint.dir``), one per run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordervault.contracts import CONTRACTS, NOW_DEFAULT, TableContract
from ordervault.operators import quality as q
from ordervault.operators.aggregates import row_counts
from ordervault.plans.checks import RUN_DATA_TESTS_SQL
from ordervault.plans.models import build_models
from ordervault.session import new_run_dir
from ordervault.sources.catalog import ORDER_TABLES, LandedTables
from ordervault.sources.replication import replicate_tables
from ordervault.sources.store import TableStore


def landed_source(spark: SparkSession, root: str):
    """A replication source over the landed extracts: warehouse name -> DataFrame."""
    t = LandedTables(spark, root)

    def read(name: str) -> DataFrame:
        return t.read(ORDER_TABLES[name])
    return read


def replicate_source_tables_job(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "warehouse"))
    return replicate_tables(landed_source(spark, root), store)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return row_counts(tables)


def table_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return row_counts(LandedTables(spark, root).order_tables())


# ---------------------------------------------------------------- nightly refresh

def nightly_refresh(spark: SparkSession, source, store: TableStore) -> DataFrame:
    """Load the order tables, rebuild the models, test them, publish the mart if all pass.

    The mart candidate is written beside the published mart first, and the
    tests run on what was written, so the mart's joins are computed once and
    the published table is exactly the tested one. It is published only when
    no declared test fails; otherwise readers keep the previous mart.
    Returns the test results (17 rows), as evaluated once.
    """
    report = replicate_tables(source, store).collect()
    failed = [r["table_name"] for r in report if r["status"] != "ok"]
    if failed:
        raise RuntimeError(f"load failed for {failed}; models not rebuilt")
    landed = {name: store.read(name) for name in ("customers", "orders", "order_items")}
    models = build_models(spark, landed)
    candidate = store.write("mart_order_summary", models["mart_order_summary"])
    models["mart_order_summary"] = store.read("mart_order_summary", candidate)
    results = q.run_data_tests(models).collect()      # one row per declared test
    if not any(r["status"] == "fail" for r in results):
        store.publish("mart_order_summary", candidate)
    return spark.createDataFrame([tuple(r) for r in results], q.TEST_RESULT_SCHEMA)


def nightly_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "nightly"))
    return nightly_refresh(spark, landed_source(spark, root), store)


# ---------------------------------------------------------------- create table

NOT_NULL_PROPERTY = "ordervault.not_null"


def column_ddl(spec) -> str:
    if spec.max_length:
        type_sql = f"VARCHAR({spec.max_length})"
    else:
        type_sql = spec.dtype.simpleString().upper()
    sql = f"{spec.name} {type_sql}"
    if spec.default == NOW_DEFAULT:
        sql += " DEFAULT current_timestamp()"
    elif isinstance(spec.default, str):
        sql += f" DEFAULT '{spec.default}'"
    elif spec.default is not None:
        sql += f" DEFAULT {spec.default}"
    return sql


def create_table_ddl(database: str, contract: TableContract) -> str:
    """CREATE TABLE with declared types, widths and defaults.

    Parquet tables keep VARCHAR widths and DEFAULT values in the catalog but
    do not keep NOT NULL, so the declared NOT NULL columns are stored as a
    table property; the quality checks enforce them.
    """
    cols = ",\n  ".join(column_ddl(s) for s in contract.columns)
    not_null = ",".join(s.name for s in contract.columns if not s.nullable)
    return (f"CREATE TABLE IF NOT EXISTS {database}.{contract.name} (\n  {cols}\n) USING parquet "
            f"TBLPROPERTIES ('{NOT_NULL_PROPERTY}' = '{not_null}', "
            f"'ordervault.primary_key' = '{contract.primary_key}')")


def create_tables(spark: SparkSession, database: str, location: str,
                  contracts: list[TableContract] | None = None) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for contract in contracts or list(CONTRACTS.values()):
        spark.sql(create_table_ddl(database, contract))


def seed_table(spark: SparkSession, database: str, contract: TableContract, rows: DataFrame) -> DataFrame:
    """Insert seed rows that fit the declared schema; return the rows that do not.

    A row fits when its text is within the declared byte widths, its values
    fit the declared types and its NOT NULL columns are filled, as the source
    database would require.
    """
    flagged = rows.withColumn("_misfit", q.misfit_condition(rows, contract) | F.lit(False))
    for spec in contract.columns:
        if not spec.nullable and spec.name in rows.columns:
            flagged = flagged.withColumn("_misfit", F.col("_misfit") | F.col(spec.name).isNull())
    fit = q.conform(flagged.where(~F.col("_misfit")), contract)
    fit.write.insertInto(f"{database}.{contract.name}")
    return flagged.where(F.col("_misfit")).drop("_misfit")


def describe_columns(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """One row per column as the created tables report it: type, width, nullability, default."""
    rows = []
    for name in tables:
        props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {database}.{name}").collect()}
        not_null = set(filter(None, props.get(NOT_NULL_PROPERTY, "").split(",")))
        for pos, field in enumerate(spark.table(f"{database}.{name}").schema.fields, start=1):
            meta = field.metadata or {}
            varchar = meta.get("__CHAR_VARCHAR_TYPE_STRING")
            width = int(varchar[varchar.index("(") + 1:-1]) if varchar else None
            default = meta.get("CURRENT_DEFAULT")
            if default is not None:
                if "current_timestamp" in default.lower():
                    default = NOW_DEFAULT
                else:
                    default = default.strip("'")
            rows.append((name, field.name, pos, field.dataType.simpleString(), width,
                         field.name not in not_null, default))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, "
                                       "data_type string, max_length int, nullable boolean, "
                                       "default_value string")


def create_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Create the four order tables in a fresh database and seed them from the landed rows.

    Rows that a table refuses are stored in ``refused/<table>`` beside it.
    """
    location = new_run_dir(spark, "created-tables")
    database = "ordervault_" + location.rsplit("-", 1)[-1]
    create_tables(spark, database, location)
    source = landed_source(spark, root)
    for name, contract in CONTRACTS.items():
        rows = source(name)
        refused = f"{location}/refused/{name}"
        seed_table(spark, database, contract, rows).write.parquet(refused)
        seeded, given = spark.table(f"{database}.{name}").count(), rows.count()
        if seeded + spark.read.parquet(refused).count() != given:
            raise RuntimeError(f"{name}: {given} rows were given, but {seeded} seeded and the rest not all refused")
    return describe_columns(spark, database, list(CONTRACTS))


# ---------------------------------------------------------------- history by quarter

def load_by_quarter(store: TableStore, name: str, orders: DataFrame) -> None:
    """Load orders into a new table quarter by quarter of order_date, each as a version of its own.

    An insert writes the quarter's rows only. The store retires all but its
    newest versions on the way.
    """
    quarter = F.date_trunc("quarter", "order_date").cast("date")
    store.replace(name, orders.limit(0))
    starts = [r[0] for r in orders.select(quarter.alias("q")).where("q IS NOT NULL").distinct().orderBy("q").collect()]   # four a year
    for number, start in enumerate(starts, start=1):
        after = F.add_months(F.lit(start), 3).cast("timestamp_ntz")
        rows = orders.where((F.col("order_date") >= F.lit(start).cast("timestamp_ntz")) & (F.col("order_date") < after))
        store.insert(name, rows, notes={"number": number, "quarter_start": start.isoformat()})


def readable_quarters(store: TableStore, name: str) -> DataFrame:
    """What a reader of each version loaded by :func:`load_by_quarter` gets: rows, rows added last and their stored total."""
    parts = []
    for version in store.published_versions(name):
        notes = store.manifest(name, version).notes
        if notes:       # the first version, without rows, belongs to no quarter
            for rows, is_added in ((store.read(name, version), False), (store.added(name, version), True)):
                parts.append(rows.select(F.lit(notes["number"]).alias("version"), F.lit(notes["quarter_start"]).cast("date").alias("quarter_start"),
                                         F.lit(is_added).alias("is_added"), "total_amount"))
    if not parts:
        return store.spark.createDataFrame([], "version int, quarter_start date, rows_added bigint, row_count bigint, stored_total decimal(38,2)")
    return reduce(DataFrame.unionByName, parts).groupBy("version", "quarter_start").agg(
        F.count_if("is_added").alias("rows_added"), F.count_if(~F.col("is_added")).alias("row_count"),
        F.coalesce(F.sum(F.when(~F.col("is_added"), F.col("total_amount"))), F.lit(0)).cast("decimal(38,2)").alias("stored_total"))


def retain_table_versions_job(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "quarters"), keep=3)
    load_by_quarter(store, "orders", LandedTables(spark, root).orders)
    return readable_quarters(store, "orders")


# ---------------------------------------------------------------- conform

def conform_to_contract(store: TableStore, tables: dict[str, DataFrame]) -> DataFrame:
    """Write each table with its declared types, and its misfitting rows apart.

    Rows whose values cannot be held exactly by the declared types go to
    ``<table>_misfits`` verbatim; the rest are cast and stored as ``<table>``.
    Counts are observed during the two writes. Returns table_name, rows_in
    and rows_misfit.
    """
    store.create_namespace()
    out = []
    for name, df in tables.items():
        contract = CONTRACTS[name]
        flagged = df.withColumn("_misfit", q.misfit_condition(df, contract))
        fit_obs, bad_obs = Observation(f"fit_{name}"), Observation(f"misfit_{name}")
        fit = flagged.where(~F.col("_misfit")).observe(fit_obs, F.count(F.lit(1)).alias("n"))
        bad = flagged.where(F.col("_misfit")).drop("_misfit").observe(bad_obs, F.count(F.lit(1)).alias("n"))
        store.replace(name, q.conform(fit, contract))
        store.replace(f"{name}_misfits", bad)
        n_fit, n_bad = int(fit_obs.get["n"]), int(bad_obs.get["n"])
        out.append((name, n_fit + n_bad, n_bad))
    return store.spark.createDataFrame(out, "table_name string, rows_in bigint, rows_misfit bigint")


def conform_to_contract_job(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "conformed"))
    return conform_to_contract(store, LandedTables(spark, root).order_tables())


# ---------------------------------------------------------------- reference SQL

TABLE_ROW_COUNTS_SQL = """
SELECT 'customers' AS table_name, count(*) AS row_count FROM shop_customers
UNION ALL SELECT 'products', count(*) FROM shop_products
UNION ALL SELECT 'orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM shop_order_items
"""

REPLICATE_SOURCE_TABLES_SQL = """
SELECT table_name, 'ok' AS status, row_count, CAST(NULL AS VARCHAR) AS error FROM (
  SELECT 'customers' AS table_name, count(*) AS row_count FROM shop_customers
  UNION ALL SELECT 'products', count(*) FROM shop_products
  UNION ALL SELECT 'orders', count(*) FROM shop_orders
  UNION ALL SELECT 'order_items', count(*) FROM shop_order_items)
"""


def _misfit_sql(contract: TableContract, table: str) -> str:
    terms = [f"coalesce(octet_length(encode({c})) > {w}, false)" for c, w in contract.text_widths]
    return (f"SELECT '{contract.name}' AS table_name, count(*) AS rows_in, "
            f"count_if({' OR '.join(terms) if terms else 'false'}) AS rows_misfit FROM {table}")


CONFORM_TO_CONTRACT_SQL = "\nUNION ALL\n".join(
    _misfit_sql(c, f"shop_{name}") for name, c in CONTRACTS.items())

# The refreshed tables are full copies, so the tests give what they give on the sources.
NIGHTLY_REFRESH_SQL = RUN_DATA_TESTS_SQL

CREATE_TABLE_SQL = """
SELECT * FROM (VALUES
  ('customers', 'customer_id', 1, 'bigint', NULL, false, NULL),
  ('customers', 'first_name', 2, 'string', 100, false, NULL),
  ('customers', 'last_name', 3, 'string', 100, false, NULL),
  ('customers', 'email', 4, 'string', 255, false, NULL),
  ('customers', 'phone', 5, 'string', 20, true, NULL),
  ('customers', 'created_at', 6, 'timestamp_ntz', NULL, true, 'current time'),
  ('customers', 'updated_at', 7, 'timestamp_ntz', NULL, true, 'current time'),
  ('products', 'product_id', 1, 'bigint', NULL, false, NULL),
  ('products', 'product_name', 2, 'string', 200, false, NULL),
  ('products', 'category', 3, 'string', 100, true, NULL),
  ('products', 'price', 4, 'decimal(10,2)', NULL, false, NULL),
  ('products', 'stock_qty', 5, 'bigint', NULL, true, '0'),
  ('products', 'created_at', 6, 'timestamp_ntz', NULL, true, 'current time'),
  ('orders', 'order_id', 1, 'bigint', NULL, false, NULL),
  ('orders', 'customer_id', 2, 'bigint', NULL, false, NULL),
  ('orders', 'order_date', 3, 'timestamp_ntz', NULL, true, 'current time'),
  ('orders', 'status', 4, 'string', 50, true, 'pending'),
  ('orders', 'total_amount', 5, 'decimal(12,2)', NULL, true, NULL),
  ('orders', 'updated_at', 6, 'timestamp_ntz', NULL, true, 'current time'),
  ('order_items', 'order_item_id', 1, 'bigint', NULL, false, NULL),
  ('order_items', 'order_id', 2, 'bigint', NULL, false, NULL),
  ('order_items', 'product_id', 3, 'bigint', NULL, false, NULL),
  ('order_items', 'quantity', 4, 'bigint', NULL, false, NULL),
  ('order_items', 'unit_price', 5, 'decimal(10,2)', NULL, false, NULL)
) AS t(table_name, column_name, position, data_type, max_length, nullable, default_value)
"""

RETAIN_TABLE_VERSIONS_SQL = """
WITH q AS (SELECT CAST(date_trunc('quarter', order_date) AS DATE) AS quarter_start, count(*) AS rows_added, sum(total_amount) AS added
           FROM shop_orders GROUP BY 1),
v AS (SELECT CAST(row_number() OVER w AS INTEGER) AS version, quarter_start, rows_added,
             CAST(sum(rows_added) OVER w AS BIGINT) AS row_count, CAST(coalesce(sum(added) OVER w, 0) AS DECIMAL(38,2)) AS stored_total
      FROM q WINDOW w AS (ORDER BY quarter_start))
SELECT * FROM v QUALIFY row_number() OVER (ORDER BY version DESC) <= 3
"""
