"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordervault.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """The smallest id reachable from each node: columns ``node`` and ``component``.

    Each round points every node's neighbours at the smallest one (first those
    above the node, then those below it), so paths shrink by a constant factor
    and long chains need a logarithmic number of rounds. Minima are combined in
    the map tasks and the joins can be split by adaptive execution, so a node
    with very many edges does not fill one task. Rounds are checkpointed.
    Edges with a null end are ignored; a self loop gives a component of one.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    named = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    named = named.checkpoint()
    stars = _downward(named).checkpoint()
    seen = None
    while (state := _fingerprint(stars)) != seen:
        seen = state
        stars = _small_star(_large_star(stars)).checkpoint()
    nodes = named.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    roots = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _downward(edges: DataFrame) -> DataFrame:
    """Edges from the larger id to the smaller, once each, without self loops."""
    return edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    # From a larger neighbour, the edge stored downward starts there: v of `edges` is the centre.
    centred = edges.select(F.col("v").alias("centre"), F.col("u").alias("far"))
    return (centred.join(least.withColumnRenamed("u", "centre"), "centre")
            .select(F.col("far").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    pairs = edges.join(least, "u").select(F.explode(F.array(
        F.struct(F.col("u").alias("u"), F.col("m").alias("v")),
        F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
    return pairs.select("e.u", "e.v").where("u > v").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))"),
                    F.expr("bit_xor(xxhash64(v, u, 1))")).first()
    return tuple(row)
