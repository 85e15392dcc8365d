"""Prefix trie of conversations: who shares which first turns, and what sharing saves.

A node stands for a sequence of first turns; its key is a digest that is carried
along each conversation, so a conversation of any length streams through a task.
Sums over subtrees are rolled up in bands of BAND depths. First every node's
numbers go to its ancestors within its own band only. The nodes at the top of the
bands then form a trie that is BAND times less deep, which is summed the same
way, and its finished totals are handed down to the band above each of them. So
no row is multiplied by more than BAND, and the number of rounds grows with the
logarithm of the depth.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordervault.llm.row_streams import in_batches, rows_of
from ordervault.llm.staging import staged

#: Depths in a band.
BAND = 16
#: Ids of one node that travel as one row to be digested.
RUN = 10_000

_ROOT = bytes(16)
_SUMS = ["saved_tokens", "n_leaves", "n_children"]
_MEMBER = pa.schema([("conv_id", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("words", pa.int64()),
                     ("over", pa.list_(pa.list_(pa.binary()))), ("ends", pa.bool_())])


class Trie(NamedTuple):
    nodes: DataFrame  #: one row per node, see :func:`prefix_trie`
    ends: DataFrame  #: ``node`` and ``conv_id`` of every conversation's last node


def _walk(conv_id: int, turns: Iterable[tuple], band: int) -> Iterator[tuple]:
    """The node of every prefix of one conversation, the root first.

    ``over[k]`` holds ancestors in steps of band**k depths, up to the next depth
    that is a multiple of band**(k + 1). There is one such list for every k for
    which the node's own depth is a multiple of band**k.
    """
    chains: dict[int, deque] = defaultdict(lambda: deque([_ROOT], maxlen=band))
    node, found = _ROOT, (conv_id, _ROOT, None, 0, 0, [])
    depth = 0
    for role, text in turns:
        yield *found, False
        depth += 1
        role, text = (role or "").encode(), (text or "").encode()
        parent, node = node, hashlib.blake2b(node + len(role).to_bytes(4, "little") + role + text, digest_size=16).digest()
        over, step = [], 1
        while depth % step == 0:
            chain = chains[len(over)]
            over.append(list(chain)[-(depth // step % band or band):])
            chain.append(node)
            step *= band
        found = conv_id, node, parent, depth, len(text.split()), over
    yield *found, True


def _members(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and prefix."""
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text", F.lit(True).alias("is_turn"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(ids.withColumn("is_turn", F.lit(False)), allowMissingColumns=True)
    rows = rows.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (member for conv_id, group in groupby(rows_of(batches), key=lambda r: r[0])
                 for member in _walk(conv_id, (r[1:3] for r in group if r[3]), BAND))
        return in_batches(found, _MEMBER, lambda row: 100)

    return rows.select("conv_id", "role", "text", "is_turn").mapInArrow(
        walk, "conv_id long, node binary, parent binary, depth long, words long, over array<array<binary>>, ends boolean")


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("node").agg(*[F.sum(c).alias(c) for c in _SUMS])


def _given_to(nodes: Column, rows: DataFrame) -> DataFrame:
    """Each row's numbers for every one of ``nodes``; children are only counted at the parent."""
    return rows.select(F.explode(nodes).alias("node"), "saved_tokens", "n_leaves", F.lit(0).cast("long").alias("n_children"))


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """Sums over each node's subtree, itself included, of ``saved`` and ``leaf``, and its number of children."""
    levels, deepest = 1, nodes.agg(F.max("depth")).first()[0] or 0
    while BAND**levels <= deepest:
        levels += 1
    tops = lambda level: nodes.where((F.size("over") > level) | (F.col("depth") == 0)).select("node", "over")

    children = nodes.where("parent IS NOT NULL").select(F.col("parent").alias("node"), *[F.lit(int(c == "n_children")).cast("long").alias(c) for c in _SUMS])
    rows = nodes.select("node", "over", F.col("saved").alias("saved_tokens"), F.col("leaf").alias("n_leaves"))
    within = []
    for level in range(levels):
        in_band = F.when(F.size("over") == level + 1, F.concat(F.array("node"), F.get("over", F.lit(level)))).otherwise(F.array("node"))
        given = _given_to(in_band, rows)
        within.append(_summed(given if level else given.unionByName(children)))
        if level + 1 < levels:
            within[level] = staged(within[level], "subtrees-in-bands")
            rows = tops(level + 1).join(within[level], "node")
    totals = within.pop()
    while within:
        level = len(within)
        finished = tops(level).where("depth > 0").join(totals, "node")
        totals = _summed(within.pop().unionByName(_given_to(F.get("over", F.lit(level - 1)), finished)))
    return totals


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations' first turns.

    ``turns`` has ``conv_id``, ``turn`` (the order; nulls come first, ties by role
    and text), ``role`` and ``text``; null roles and texts count as empty, rows
    without a conv_id are left out. ``conversations`` may name further ids, of
    conversations without turns.

    Each distinct sequence of first turns is a node; the root has none. ``nodes``
    has ``node`` and ``parent`` (keys; the root has no parent), ``depth``,
    ``conv_id`` (the smallest of a conversation that begins so), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in the subtree) and
    ``saved_tokens``: the words of the subtree's last turns that need not be
    stored or computed again, as each is shared by all its conversations. An
    empty table gives no nodes.
    """
    members = staged(_members(turns, conversations), "conversation-prefixes")
    # A node's key decides its parent, depth, words and ancestors.
    nodes = members.groupBy("node", "parent", "depth", "words", "over").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if("ends").alias("n_ends"))
    nodes = staged(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("words"))
                   .withColumn("leaf", (F.col("n_ends") == F.col("n_convs")).cast("long")), "trie-nodes")
    totals = _subtree_sums(nodes)
    return Trie(nodes.select("node", "parent", "depth", "conv_id", "n_convs").join(totals, "node"), members.where("ends").select("node", "conv_id"))


def ending_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, ascending and joined by commas.

    Ids are put in order by range, so many tasks share the work of a node where
    very many conversations end; they reach its digest in runs.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for node, group in groupby(rows_of(batches), key=lambda r: r[0]):
                held: list[int] = []
                for _, conv_id in group:
                    held.append(conv_id)
                    if len(held) == RUN:
                        yield node, held[0], ",".join(map(str, held))
                        held = []
                if held:
                    yield node, held[0], ",".join(map(str, held))
        return in_batches(found(), pa.schema([("node", pa.binary()), ("first", pa.int64()), ("ids", pa.string())]), lambda row: len(row[2]))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for node, group in groupby(rows_of(batches), key=lambda r: r[0]):
                sha = hashlib.sha256()
                for place, (_, _, ids) in enumerate(group):
                    sha.update(f"{',' * (place > 0)}{ids}".encode())
                yield node, sha.hexdigest()
        return in_batches(found(), pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))

    ordered = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    joined = ordered.select("node", "conv_id").mapInArrow(runs, "node binary, first long, ids string")
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")
