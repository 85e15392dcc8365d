"""Graph traversals against plain-Python brute force on small made-up graphs."""

import random
from collections import deque

import pytest
from pyspark.sql import functions as F
from ordervault.plans import lineage


def py_bfs(edges, starts, depth=None):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    dist = {s: 0 for s in starts}
    todo = deque(starts)
    while todo:
        v = todo.popleft()
        if depth is not None and dist[v] >= depth:
            continue
        for w in adj.get(v, ()):
            if w not in dist:
                dist[w] = dist[v] + 1
                todo.append(w)
    return dist


def py_reach(edges, v):
    return set(py_bfs(edges, [v]))


def frame(spark, edges):
    return spark.createDataFrame(sorted(edges) or [(0, 0)], "src_node_id bigint, dst_node_id bigint") \
        .where(F.lit(bool(edges)))


def random_graph(seed, n=14, m=22):
    rnd = random.Random(seed)
    return {(rnd.randrange(n), rnd.randrange(n)) for _ in range(m)}


def test_downstream_ends_on_a_cycle(spark):
    # a=1 -> b=2, a -> c=3, b -> d=4, c -> d, d -> a
    edges = {(1, 2), (1, 3), (2, 4), (3, 4), (4, 1)}
    got = {r["node_id"]: r["distance"] for r in lineage.downstream(
        frame(spark, edges), spark.createDataFrame([(1,)], "node_id bigint")).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 2}


def test_rank_and_next_spreads_a_hot_key(spark):
    from ordervault.operators.ordering import rank_and_next
    # made-up requests: key 7 holds most rows, so it spans several range partitions
    rows = [(7, s) for s in range(0, 300, 3)] + [(k, s) for k in range(20) for s in (k * 1000, k * 1000 + 5)]
    df = spark.createDataFrame(rows, "k bigint, s bigint")
    got = {(r["k"], r["s"]): (r["rank"], r["next"]) for r in rank_and_next(df, "k", "s", 6).collect()}
    want = {}
    for k in {k for k, _ in rows}:
        seqs = sorted(s for kk, s in rows if kk == k)
        for i, s in enumerate(seqs):
            want[(k, s)] = (i + 1, seqs[i + 1] if i + 1 < len(seqs) else None)
    assert got == want
