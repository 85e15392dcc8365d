"""Lineage of the warehouse project: node selectors, traversals and graph facts.

The project graph is two tables: ``model_nodes(node_id, name, resource_type,
path, tags)`` and ``model_edges(src, dst)`` where src feeds dst. Selectors
return a DataFrame of distinct ``node_id``, so selections compose with
joins and set operations. The graph is cleaned first: repeated edges count
once, and edges naming an unknown node are set aside.

Column-level lineage uses ``column_edges(dst_node, dst_column, src_node,
src_column)``: the destination column reads the source column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervault.operators import graph as g
from ordervault.plans.models import MODEL_INPUTS
from ordervault.session import new_run_dir
from ordervault.sources.catalog import LandedTables
from ordervault.sources.store import TableStore

ORDERS_SOURCE = "oms.orders"
CUSTOMERS_SOURCE = "oms.customers"
MART_TAG = "mart"
STAGING_ORDERS_PATH = "models/staging/orders"


# ---------------------------------------------------------------- edges

def edge_report(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct edges into those between known nodes and those naming an unknown node."""
    ids = nodes.select("node_id").distinct()
    e = edges.select("src", "dst").distinct()
    known = (e.join(ids.withColumnRenamed("node_id", "src"), "src", "left_semi")
             .join(ids.withColumnRenamed("node_id", "dst"), "dst", "left_semi"))
    unknown = e.join(known, ["src", "dst"], "left_anti")
    return known.select("src", "dst"), unknown.select("src", "dst")


def graph_edges(nodes: DataFrame, edges: DataFrame, self_loops: bool = False) -> DataFrame:
    """Distinct edges between known nodes as ``src_node_id, dst_node_id``."""
    known, _ = edge_report(nodes, edges)
    if not self_loops:
        known = known.where(F.col("src") != F.col("dst"))
    return known.select(F.col("src").alias("src_node_id"), F.col("dst").alias("dst_node_id"))


def lineage_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Clean edge table: distinct (src, dst) between known nodes, no self loops."""
    e = graph_edges(nodes, edges)
    return e.select(F.col("src_node_id").alias("src"), F.col("dst_node_id").alias("dst"))


def edges_from_inputs(models: DataFrame) -> DataFrame:
    """Edges from each node's declared inputs: ``node_id, depends_on array<bigint>`` -> (src, dst)."""
    return (models.select(F.explode("depends_on").alias("src"), F.col("node_id").alias("dst"))
            .distinct())


# Landed tables the models read, by the warehouse name the models use.
PROJECT_SOURCES = {"customers": "oms.customers", "products": "oms.products",
                   "orders": "oms.orders", "order_items": "oms.order_items"}
PROJECT_TAGS = {"mart_order_summary": ["orders", "mart"]}


def project_graph(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """The lineage graph of this package's own models, as ``model_nodes`` and ``model_edges``.

    Nodes are the four landed sources and the four models of
    ``ordervault.plans.models``; edges come from each model's declared inputs.
    """
    names = list(PROJECT_SOURCES.values()) + list(MODEL_INPUTS)
    ids = {name: i + 1 for i, name in enumerate(names)}
    rows = [(ids[n], n, "source", "models/staging/sources.yml", []) for n in PROJECT_SOURCES.values()]
    rows += [(ids[m], m, "model",
              f"models/{'marts' if m.startswith('mart') else 'staging'}/{m}.sql", PROJECT_TAGS.get(m, []))
             for m in MODEL_INPUTS]
    nodes = spark.createDataFrame(rows, "node_id bigint, name string, resource_type string, path string, "
                                        "tags array<string>")
    inputs = [(ids[m], [ids[PROJECT_SOURCES.get(d, d)] for d in deps]) for m, deps in MODEL_INPUTS.items()]
    declared = spark.createDataFrame(inputs, "node_id bigint, depends_on array<bigint>")
    return nodes, edges_from_inputs(declared)


# ---------------------------------------------------------------- selectors

def named(nodes: DataFrame, *names: str) -> DataFrame:
    return nodes.where(F.col("name").isin(*names)).select("node_id").distinct()


def of_type(nodes: DataFrame, kind: str, within: DataFrame | None = None) -> DataFrame:
    sel = nodes.where(F.col("resource_type") == kind).select("node_id").distinct()
    return sel if within is None else sel.join(within, "node_id", "left_semi")


def tagged(nodes: DataFrame, tag: str) -> DataFrame:
    return nodes.where(F.coalesce(F.array_contains("tags", tag), F.lit(False))).select("node_id").distinct()


def under(nodes: DataFrame, path: str) -> DataFrame:
    p = path.rstrip("/")
    return (nodes.where((F.col("path") == p) | F.col("path").startswith(p + "/"))
            .select("node_id").distinct())


def either(*selections: DataFrame) -> DataFrame:
    out = selections[0]
    for s in selections[1:]:
        out = out.unionByName(s)
    return out.distinct()


def both(*selections: DataFrame) -> DataFrame:
    out = selections[0]
    for s in selections[1:]:
        out = out.intersect(s)
    return out


def downstream(edges: DataFrame, selection: DataFrame, depth: int | None = None) -> DataFrame:
    """``m+`` / ``m+N``: the selection and its descendants, with shortest distance."""
    return g.bfs(edges, selection, "node_id", max_depth=depth)


def upstream(edges: DataFrame, selection: DataFrame, depth: int | None = None) -> DataFrame:
    """``+m`` / ``N+m``: the selection and its ancestors, with shortest distance."""
    return g.bfs(g.reverse(edges, "node_id"), selection, "node_id", max_depth=depth)


def downstream_of_all(edges: DataFrame, starts: DataFrame, selections: int) -> DataFrame:
    """Nodes in ``m+`` of every one of ``selections`` selections.

    ``starts`` holds ``node_id, selection``: each start node with the
    selection it belongs to. One search runs for all selections at once,
    each start carrying its selection.
    """
    reached = g.bfs(edges, starts, "node_id", origin=["selection"])
    return (reached.groupBy("node_id").agg(F.countDistinct("selection").alias("_hits"))
            .where(F.col("_hits") == selections).select("node_id"))


def around(edges: DataFrame, selection: DataFrame, up: int | None = None,
           down: int | None = None) -> DataFrame:
    """``+m+``: ancestors and descendants (not siblings), the selection included."""
    return either(upstream(edges, selection, up).select("node_id"),
                  downstream(edges, selection, down).select("node_id"))


def neighbours(edges: DataFrame, selection: DataFrame) -> DataFrame:
    """``@m`` as documented: the node, its direct parents and direct children."""
    return around(edges, selection, 1, 1)


# ---------------------------------------------------------------- graph facts

def unused_sources(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Source nodes that feed no other existing node."""
    readers = graph_edges(nodes, edges).select(F.col("src_node_id").alias("node_id")).distinct()
    return (nodes.where(F.col("resource_type") == "source")
            .join(readers, "node_id", "left_anti").select("node_id", "name"))


def levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Fewest edges from any source node; NULL when no source reaches the node."""
    reached = downstream(graph_edges(nodes, edges), of_type(nodes, "source"))
    return (nodes.select("node_id").distinct().join(reached, "node_id", "left")
            .select("node_id", F.col("distance").cast("int").alias("level")))


def cycles(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes on a dependency cycle, with the smallest node id of their cycle group."""
    e = graph_edges(nodes, edges, self_loops=True)
    scc = g.strong_components(nodes.select("node_id"), e, "node_id")
    return scc.select("node_id", F.col("component").alias("cycle_id"))


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Weakly connected groups: each node with the smallest node id connected to it."""
    wcc = g.weak_components(nodes.select("node_id"), graph_edges(nodes, edges), "node_id")
    return wcc.select("node_id", F.col("component").alias("component_id"))


def impact_of_source_change(nodes: DataFrame, edges: DataFrame, source_name: str = ORDERS_SOURCE) -> DataFrame:
    """Models downstream of a source, with shortest distance."""
    reached = downstream(graph_edges(nodes, edges), named(nodes, source_name))
    return (nodes.where(F.col("resource_type") == "model")
            .join(reached, "node_id").select("node_id", "name", "path",
                                             F.col("distance").cast("int").alias("distance")))


# ---------------------------------------------------------------- column lineage

COLUMN_KEYS = ["node_id", "column_name"]


def column_graph(column_edges: DataFrame) -> DataFrame:
    """Column feeds as edges from the read column to the reading column, repeats once."""
    return column_edges.select(F.col("src_node").alias("src_node_id"),
                               F.col("src_column").alias("src_column_name"),
                               F.col("dst_node").alias("dst_node_id"),
                               F.col("dst_column").alias("dst_column_name")).distinct()


def column_roots(column_edges: DataFrame) -> DataFrame:
    """Each fed column with every root column (fed by nothing) that its values come from.

    One search downward per root, all run together: the frontier carries the
    root it started from, so the search holds little more than the answer. A
    column whose ancestors all lie on cycles has no root and no row.
    """
    edges = column_graph(column_edges)
    fed = edges.select(F.col("dst_node_id").alias("node_id"),
                       F.col("dst_column_name").alias("column_name")).distinct()
    roots = edges.select(F.col("src_node_id").alias("node_id"),
                         F.col("src_column_name").alias("column_name")).distinct().join(fed, COLUMN_KEYS, "left_anti")
    starts = roots.select(F.col("node_id").alias("root_node_id"), F.col("column_name").alias("root_column"), *COLUMN_KEYS)
    reached = g.bfs(edges, starts, COLUMN_KEYS, origin=["root_node_id", "root_column"])
    return reached.where("distance > 0").select(*COLUMN_KEYS, "root_node_id", "root_column")


def column_impact(nodes: DataFrame, column_edges: DataFrame, source_name: str = ORDERS_SOURCE,
                  column: str = "status") -> DataFrame:
    """Every column depending, directly or not, on one column of a named source."""
    starts = named(nodes, source_name).withColumn("column_name", F.lit(column))
    reached = g.bfs(column_graph(column_edges), starts, COLUMN_KEYS)
    return (reached.join(starts, COLUMN_KEYS, "left_anti")
            .select("node_id", "column_name", F.col("distance").cast("int").alias("distance")))


def type_mismatches(column_edges: DataFrame, node_columns: DataFrame) -> DataFrame:
    """Pass-through column edges whose two ends carry different data types (names ignore case)."""
    cols = node_columns.select("node_id", F.lower("column_name").alias("lname"), "data_type")
    passthrough = (column_edges.where(F.lower("dst_column") == F.lower("src_column"))
                   .select("dst_node", F.lower("dst_column").alias("column_name"), "src_node").distinct())
    d = cols.select(F.col("node_id").alias("dst_node"), F.col("lname").alias("column_name"),
                    F.col("data_type").alias("dst_type"))
    s = cols.select(F.col("node_id").alias("src_node"), F.col("lname").alias("column_name"),
                    F.col("data_type").alias("src_type"))
    return (passthrough.join(d, ["dst_node", "column_name"]).join(s, ["src_node", "column_name"])
            .where(F.col("dst_type") != F.col("src_type"))
            .select("dst_node", "column_name", "src_node", "dst_type", "src_type").distinct())


# ---------------------------------------------------------------- jobs

def _graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    t = LandedTables(spark, root)
    return t.model_nodes, t.model_edges


def select_by_name_job(spark: SparkSession, root: str) -> DataFrame:
    nodes, _ = _graph(spark, root)
    return named(nodes, ORDERS_SOURCE, CUSTOMERS_SOURCE)


def select_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    nodes, _ = _graph(spark, root)
    return of_type(nodes, "model")


def select_by_tag_job(spark: SparkSession, root: str) -> DataFrame:
    nodes, _ = _graph(spark, root)
    return tagged(nodes, MART_TAG)


def select_by_path_job(spark: SparkSession, root: str) -> DataFrame:
    nodes, _ = _graph(spark, root)
    return under(nodes, STAGING_ORDERS_PATH)


def select_upstream_job(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = _graph(spark, root)
    out = upstream(graph_edges(nodes, edges), tagged(nodes, MART_TAG))
    return out.select("node_id", F.col("distance").cast("int").alias("distance"))


def select_downstream_job(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = _graph(spark, root)
    out = downstream(graph_edges(nodes, edges), named(nodes, ORDERS_SOURCE), depth=2)
    return out.select("node_id", F.col("distance").cast("int").alias("distance"))


def select_both_ways_job(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = _graph(spark, root)
    return around(graph_edges(nodes, edges), named(nodes, CUSTOMERS_SOURCE), 2, 2)


def select_neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = _graph(spark, root)
    return neighbours(graph_edges(nodes, edges), named(nodes, CUSTOMERS_SOURCE))


def select_union_job(spark: SparkSession, root: str) -> DataFrame:
    nodes, _ = _graph(spark, root)
    return either(tagged(nodes, MART_TAG), under(nodes, STAGING_ORDERS_PATH))


def select_intersection_job(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = _graph(spark, root)
    names = [ORDERS_SOURCE, CUSTOMERS_SOURCE]
    starts = nodes.where(F.col("name").isin(*names)).select("node_id", F.col("name").alias("selection"))
    return downstream_of_all(graph_edges(nodes, edges), starts, len(names))


def impact_of_source_change_job(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = _graph(spark, root)
    return impact_of_source_change(nodes, edges)


def unused_sources_job(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = _graph(spark, root)
    return unused_sources(nodes, edges)


def lineage_levels_job(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = _graph(spark, root)
    return levels(nodes, edges)


def lineage_cycles_job(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = _graph(spark, root)
    return cycles(nodes, edges)


def lineage_components_job(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = _graph(spark, root)
    return components(nodes, edges)


def lineage_edges_job(spark: SparkSession, root: str) -> DataFrame:
    """The clean edge table; edges naming an unknown node are stored as a report beside it."""
    nodes, edges = _graph(spark, root)
    _, unknown = edge_report(nodes, edges)
    store = TableStore(spark, new_run_dir(spark, "lineage-edges"))
    store.create_namespace()
    store.replace("unknown_node_edges", unknown)
    return lineage_edges(nodes, edges)


def column_lineage_job(spark: SparkSession, root: str) -> DataFrame:
    return column_roots(LandedTables(spark, root).column_edges)


def column_impact_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    return column_impact(t.model_nodes, t.column_edges)


def lineage_type_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    t = LandedTables(spark, root)
    return type_mismatches(t.column_edges, t.node_columns)


# ---------------------------------------------------------------- reference SQL

_EDGES = """
e AS (SELECT DISTINCT src, dst FROM model_edges
      WHERE src IN (SELECT node_id FROM model_nodes) AND dst IN (SELECT node_id FROM model_nodes)
        AND src <> dst)
"""


def _reach_sql(start: str, step_from: str, step_to: str, limit: str) -> str:
    """Shortest distances by a depth-bounded recursive search (set semantics end cycles)."""
    return f"""
WITH RECURSIVE {_EDGES},
r(node_id, distance) AS (
  SELECT node_id, 0 FROM model_nodes WHERE {start}
  UNION
  SELECT e.{step_to}, r.distance + 1 FROM r JOIN e ON e.{step_from} = r.node_id
  WHERE r.distance < {limit}
)
SELECT node_id, CAST(min(distance) AS INTEGER) AS distance FROM r GROUP BY node_id
"""


_NODE_COUNT = "(SELECT count(*) FROM model_nodes)"

SELECT_BY_NAME_SQL = f"""
SELECT DISTINCT node_id FROM model_nodes WHERE name IN ('{ORDERS_SOURCE}', '{CUSTOMERS_SOURCE}')
"""

SELECT_BY_TYPE_SQL = "SELECT DISTINCT node_id FROM model_nodes WHERE resource_type = 'model'"

SELECT_BY_TAG_SQL = f"SELECT DISTINCT node_id FROM model_nodes WHERE list_contains(tags, '{MART_TAG}')"

SELECT_BY_PATH_SQL = f"""
SELECT DISTINCT node_id FROM model_nodes
WHERE path = '{STAGING_ORDERS_PATH}' OR starts_with(path, '{STAGING_ORDERS_PATH}/')
"""

SELECT_UPSTREAM_SQL = _reach_sql(f"list_contains(tags, '{MART_TAG}')", "dst", "src", _NODE_COUNT)

SELECT_DOWNSTREAM_SQL = _reach_sql(f"name = '{ORDERS_SOURCE}'", "src", "dst", "2")

SELECT_BOTH_WAYS_SQL = f"""
SELECT node_id FROM ({_reach_sql(f"name = '{CUSTOMERS_SOURCE}'", "src", "dst", "2")})
UNION
SELECT node_id FROM ({_reach_sql(f"name = '{CUSTOMERS_SOURCE}'", "dst", "src", "2")})
"""

SELECT_NEIGHBOURS_SQL = f"""
SELECT node_id FROM ({_reach_sql(f"name = '{CUSTOMERS_SOURCE}'", "src", "dst", "1")})
UNION
SELECT node_id FROM ({_reach_sql(f"name = '{CUSTOMERS_SOURCE}'", "dst", "src", "1")})
"""

SELECT_UNION_SQL = f"""
SELECT DISTINCT node_id FROM model_nodes
WHERE list_contains(tags, '{MART_TAG}') OR path = '{STAGING_ORDERS_PATH}'
   OR starts_with(path, '{STAGING_ORDERS_PATH}/')
"""

SELECT_INTERSECTION_SQL = f"""
SELECT node_id FROM ({_reach_sql(f"name = '{ORDERS_SOURCE}'", "src", "dst", _NODE_COUNT)})
INTERSECT
SELECT node_id FROM ({_reach_sql(f"name = '{CUSTOMERS_SOURCE}'", "src", "dst", _NODE_COUNT)})
"""

IMPACT_OF_SOURCE_CHANGE_SQL = f"""
SELECT n.node_id, n.name, n.path, r.distance
FROM ({_reach_sql(f"name = '{ORDERS_SOURCE}'", "src", "dst", _NODE_COUNT)}) r
JOIN model_nodes n USING (node_id) WHERE n.resource_type = 'model'
"""

UNUSED_SOURCES_SQL = f"""
WITH {_EDGES}
SELECT node_id, name FROM model_nodes
WHERE resource_type = 'source' AND node_id NOT IN (SELECT src FROM e)
"""

LINEAGE_LEVELS_SQL = f"""
SELECT n.node_id, r.distance AS level
FROM (SELECT DISTINCT node_id FROM model_nodes) n
LEFT JOIN ({_reach_sql("resource_type = 'source'", "src", "dst", _NODE_COUNT)}) r USING (node_id)
"""

_CLOSURE = """
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM model_edges
      WHERE src IN (SELECT node_id FROM model_nodes) AND dst IN (SELECT node_id FROM model_nodes)),
c(a, b) AS (SELECT src, dst FROM e UNION SELECT c.a, e.dst FROM c JOIN e ON e.src = c.b)
"""

LINEAGE_CYCLES_SQL = f"""
{_CLOSURE}
SELECT c1.a AS node_id, min(c1.b) AS cycle_id
FROM c c1 JOIN c c2 ON c1.a = c2.b AND c1.b = c2.a
WHERE c1.a IN (SELECT a FROM c WHERE a = b)
GROUP BY c1.a
"""

LINEAGE_COMPONENTS_SQL = f"""
WITH RECURSIVE {_EDGES},
u AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
c(a, b) AS (SELECT node_id, node_id FROM model_nodes
            UNION SELECT c.a, u.dst FROM c JOIN u ON u.src = c.b)
SELECT a AS node_id, min(b) AS component_id FROM c GROUP BY a
"""

LINEAGE_EDGES_SQL = f"WITH {_EDGES} SELECT src, dst FROM e"

COLUMN_LINEAGE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT dst_node, dst_column, src_node, src_column FROM column_edges),
r(o_node, o_col, node, col) AS (
  SELECT DISTINCT dst_node, dst_column, dst_node, dst_column FROM e
  UNION
  SELECT r.o_node, r.o_col, e.src_node, e.src_column FROM r
  JOIN e ON e.dst_node = r.node AND e.dst_column = r.col
)
SELECT o_node AS node_id, o_col AS column_name, node AS root_node_id, col AS root_column FROM r
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.dst_node = r.node AND e.dst_column = r.col)
"""

COLUMN_IMPACT_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT dst_node, dst_column, src_node, src_column FROM column_edges),
s AS (SELECT node_id, 'status' AS col FROM model_nodes WHERE name = '{ORDERS_SOURCE}'),
r(node, col, distance) AS (
  SELECT node_id, col, 0 FROM s
  UNION
  SELECT e.dst_node, e.dst_column, r.distance + 1 FROM r
  JOIN e ON e.src_node = r.node AND e.src_column = r.col
  WHERE r.distance < (SELECT count(*) FROM e)
)
SELECT node AS node_id, col AS column_name, CAST(min(distance) AS INTEGER) AS distance FROM r
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.node_id = r.node AND s.col = r.col)
GROUP BY node, col
"""

LINEAGE_TYPE_MISMATCH_SQL = """
WITH p AS (SELECT DISTINCT dst_node, lower(dst_column) AS column_name, src_node FROM column_edges
           WHERE lower(dst_column) = lower(src_column)),
c AS (SELECT node_id, lower(column_name) AS lname, data_type FROM node_columns)
SELECT DISTINCT p.dst_node, p.column_name, p.src_node, d.data_type AS dst_type, s.data_type AS src_type
FROM p JOIN c d ON d.node_id = p.dst_node AND d.lname = p.column_name
JOIN c s ON s.node_id = p.src_node AND s.lname = p.column_name
WHERE d.data_type <> s.data_type
"""
