"""Catalog jobs: what tables and columns exist, and what is documented.

``table_census`` registers the project's tables in a catalog namespace and
lists them with real row counts. ``column_catalog`` and
``project_docs_catalog`` put the actual columns of each project node beside
the documented ones, matching names without regard to letter case.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervault.operators.aggregates import row_counts
from ordervault.plans.lineage import graph_edges
from ordervault.session import new_run_dir
from ordervault.sources.catalog import PROJECT_TABLES, LandedTables


@contextmanager
def namespace(spark: SparkSession, database: str, location: str, tables: dict[str, str]) -> Iterator[str]:
    """A catalog database whose tables point at existing Parquet data (no copy), until the block ends."""
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    try:
        for name, path in tables.items():
            spark.sql(f"CREATE TABLE {database}.{name.lower()} USING parquet LOCATION '{path}'")
        yield database
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")     # the tables are external: their data stays


def census(spark: SparkSession, database: str) -> DataFrame:
    """The namespace's tables in name order with their real row counts (one job)."""
    names = sorted(t.name.lower() for t in spark.catalog.listTables(database) if not t.isTemporary)
    counts = row_counts({n: spark.table(f"{database}.{n}") for n in names})
    return counts.orderBy("table_name")


def table_census_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    with namespace(spark, f"landed_{uuid.uuid4().hex[:10]}", new_run_dir(spark, "census"),
                   {name: t.path(name) for name in PROJECT_TABLES}) as database:
        counts = census(spark, database)
        return spark.createDataFrame(counts.collect(), counts.schema)     # one row per table


def column_catalog(node_columns: DataFrame, column_docs: DataFrame) -> DataFrame:
    """Actual columns beside documented ones; unmatched columns on either side show."""
    a = node_columns.select("node_id", F.col("column_name").alias("actual_name"), "position", "data_type",
                            F.lower("column_name").alias("lname"))
    d = column_docs.select(F.col("node_id").alias("doc_node"), F.col("column_name").alias("doc_name"),
                           "description", F.lower("column_name").alias("doc_lname"))
    joined = a.join(d, (a["node_id"] == d["doc_node"]) & (a["lname"] == d["doc_lname"]), "full")
    return joined.select(F.coalesce("node_id", "doc_node").alias("node_id"),
                         F.coalesce("actual_name", "doc_name").alias("column_name"),
                         "position", "data_type", "description",
                         F.col("actual_name").isNotNull().alias("present"),
                         F.col("doc_name").isNotNull().alias("documented"))


def column_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    return column_catalog(t.node_columns, t.column_docs)


def project_docs_catalog(nodes: DataFrame, edges: DataFrame, node_columns: DataFrame,
                         column_docs: DataFrame) -> DataFrame:
    """Per node: columns, documented columns, stale docs, direct parents and children."""
    lower_docs = column_docs.select("node_id", F.lower("column_name").alias("l"))
    lower_cols = node_columns.select("node_id", F.lower("column_name").alias("l"))
    actual = node_columns.groupBy("node_id").agg(F.count(F.lit(1)).alias("n_actual"))
    matched = (lower_cols.join(lower_docs.distinct(), ["node_id", "l"], "left_semi")
               .groupBy("node_id").agg(F.count(F.lit(1)).alias("n_matched")))
    stale = (lower_docs.join(lower_cols.distinct(), ["node_id", "l"], "left_anti")
             .groupBy("node_id").agg(F.count(F.lit(1)).alias("n_stale_docs")))
    e = graph_edges(nodes, edges)
    parents = e.groupBy(F.col("dst_node_id").alias("node_id")).agg(F.count_distinct("src_node_id").alias("n_parents"))
    children = e.groupBy(F.col("src_node_id").alias("node_id")).agg(F.count_distinct("dst_node_id").alias("n_children"))
    out = (nodes.select("node_id", "name", "resource_type", "path")
           .join(actual, "node_id", "left").join(matched, "node_id", "left")
           .join(stale, "node_id", "left")
           .join(parents, "node_id", "left").join(children, "node_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select("node_id", "name", "resource_type", "path",
                      F.coalesce("n_actual", zero).cast("bigint").alias("n_columns"),
                      F.coalesce("n_matched", zero).cast("bigint").alias("n_documented"),
                      F.coalesce("n_stale_docs", zero).cast("bigint").alias("n_stale_docs"),
                      F.coalesce("n_parents", zero).cast("bigint").alias("n_parents"),
                      F.coalesce("n_children", zero).cast("bigint").alias("n_children"))


def project_docs_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    return project_docs_catalog(t.model_nodes, t.model_edges, t.node_columns, t.column_docs)


# ---------------------------------------------------------------- reference SQL

TABLE_CENSUS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in sorted(PROJECT_TABLES)
) + "\nORDER BY table_name"

COLUMN_CATALOG_SQL = """
SELECT coalesce(a.node_id, d.node_id) AS node_id, coalesce(a.column_name, d.column_name) AS column_name,
       a.position, a.data_type, d.description,
       a.column_name IS NOT NULL AS present, d.column_name IS NOT NULL AS documented
FROM node_columns a FULL JOIN column_docs d
  ON a.node_id = d.node_id AND lower(a.column_name) = lower(d.column_name)
"""

PROJECT_DOCS_CATALOG_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM model_edges
           WHERE src IN (SELECT node_id FROM model_nodes) AND dst IN (SELECT node_id FROM model_nodes)
             AND src <> dst)
SELECT n.node_id, n.name, n.resource_type, n.path,
  (SELECT count(*) FROM node_columns c WHERE c.node_id = n.node_id) AS n_columns,
  (SELECT count(*) FROM node_columns c WHERE c.node_id = n.node_id AND EXISTS
     (SELECT 1 FROM column_docs d WHERE d.node_id = c.node_id
        AND lower(d.column_name) = lower(c.column_name))) AS n_documented,
  (SELECT count(*) FROM column_docs d WHERE d.node_id = n.node_id AND NOT EXISTS
     (SELECT 1 FROM node_columns c WHERE c.node_id = d.node_id
        AND lower(d.column_name) = lower(c.column_name))) AS n_stale_docs,
  (SELECT count(DISTINCT src) FROM e WHERE e.dst = n.node_id) AS n_parents,
  (SELECT count(DISTINCT dst) FROM e WHERE e.src = n.node_id) AS n_children
FROM model_nodes n
"""
