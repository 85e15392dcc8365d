"""Copy source tables into the warehouse: full refresh, per-table isolation.

A source is any callable that returns a DataFrame for a table name: a
partitioned JDBC read of the source database (``ordervault.sources.jdbc``),
or the landed Parquet extracts. Rows go from the source to the executors to
Parquet and never pass through the driver. Each table is

1. read in full (no filter, trim or de-duplication),
2. given lower-case column names (two names that collide fail the table),
3. cast to its declared contract types,
4. written as a new version of the warehouse table and published atomically.

A table that fails leaves its previous version in place and does not stop
the others; an empty source yields an empty typed table. Row counts are
collected while writing (``DataFrame.observe``), not by a second scan.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ordervault.contracts import CONTRACTS, TableContract
from ordervault.sources.store import TableStore

REPORT_SCHEMA = "table_name string, status string, row_count bigint, error string"


class ColumnCollisionError(ValueError):
    """Two source columns map to the same lower-case name."""


class MissingColumnError(ValueError):
    """The source lacks a column that must not be null."""


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; raise if two names collide."""
    lowered = [c.lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, low in zip(df.columns, lowered):
        if low in seen:
            raise ColumnCollisionError(f"columns {seen[low]!r} and {original!r} both become {low!r}")
        seen[low] = original
    return df.toDF(*lowered)


def conform_types(df: DataFrame, contract: TableContract) -> DataFrame:
    """Cast declared columns to their declared types, in declared order.

    Casts are strict (ANSI): a value that does not fit fails the write
    instead of turning into NULL. A declared column missing from the source
    becomes NULL of its type if it may be null, and an error otherwise; extra
    source columns follow the declared ones.
    """
    present = set(df.columns)
    missing = [s.name for s in contract.columns if not s.nullable and s.name not in present]
    if missing:
        raise MissingColumnError(f"required columns missing from {contract.name}: {', '.join(missing)}")
    cols = [F.col(s.name).cast(s.dtype).alias(s.name) if s.name in present
            else F.lit(None).cast(s.dtype).alias(s.name) for s in contract.columns]
    extra = [c for c in df.columns if c not in {s.name for s in contract.columns}]
    return df.select(*cols, *extra)


def copy_table(source: Callable[[str], DataFrame], name: str, store: TableStore,
               contract: TableContract | None = None) -> tuple:
    """Copy one table; return its report row (table_name, status, row_count, error)."""
    try:
        df = lowercase_columns(source(name))
        if contract is not None:
            df = conform_types(df, contract)
        obs = Observation(f"copy_{name}")
        version = store.write(name, df.observe(obs, F.count(F.lit(1)).alias("rows")))
        store.publish(name, version)
        return (name, "ok", int(obs.get["rows"]), None)
    except Exception as exc:    # isolate the table, keep its previous version
        return (name, "failed", None, str(exc).strip() or type(exc).__name__)


def replicate_tables(source: Callable[[str], DataFrame], store: TableStore,
                     tables: list[str] | None = None, parallelism: int = 4) -> DataFrame:
    """Copy each table in full into ``store``; report each table's outcome.

    Tables are copied concurrently (each copy is itself a distributed job),
    so small tables do not wait for the largest one.
    """
    store.create_namespace()
    tables = list(tables or CONTRACTS)
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
        rows = list(pool.map(lambda t: copy_table(source, t, store, CONTRACTS.get(t)), tables))
    return store.spark.createDataFrame(rows, REPORT_SCHEMA)


def discard_partial_copies(store: TableStore, tables: list[str]) -> dict[str, list[str]]:
    """Discard what stopped copies left of each table; return the discarded versions.

    Such versions were never published, so no reader has seen them. Once
    discarded they can't be published any more, even by a run that only seemed
    to have stopped.
    """
    found = {t: store.unpublished_versions(t) for t in tables}
    for table, versions in found.items():
        for version in versions:
            store.discard(table, version)
    return found


def rerun_replication(source: Callable[[str], DataFrame], store: TableStore,
                      tables: list[str] | None = None) -> DataFrame:
    """Finish an interrupted copy: replace every table in full again.

    Idempotent: partial output of stopped runs is discarded, and each run
    publishes complete new versions and adds no rows. Returns the row count of
    each table's current version.
    """
    tables = list(tables or CONTRACTS)
    discard_partial_copies(store, tables)
    report = replicate_tables(source, store, tables).collect()
    failed = [r for r in report if r["status"] != "ok"]
    if failed:
        raise RuntimeError(f"tables failed to copy: {[(r['table_name'], r['error']) for r in failed]}")
    parts = [store.read(t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
