"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A well-formed conversation is one system turn at most, then pairs of a user's
and an assistant's turn. The cheapest way to make one of the turns at hand is a
shortest path over the edit lattice: a node is a number of turns dealt with and
what the repaired conversation ends in, an edge is one edit. Two searches meet,
one from the start and one from the allowed ends; they go on until every path of
the least cost has been crossed, and the path whose letters sort first is taken.

Turns are shuffled twice, first without their texts to find the edits, then with
them to apply these. Both times they stream through a task in order. Of the
conversation at hand a task keeps a byte and a digest a turn, no texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from heapq import heappop, heappush
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordervault.llm.row_streams import in_batches, rows_of

#: Costs of the edits, whose initials are the letters of an audit. A truncated turn that stays costs TRUNCATED more.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: Turns searched at a time; longer conversations are joined from blocks of as many.
BLOCK = 512

# What a repaired conversation ends in. It may end after NOTHING or ASSISTANT.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_INITIALS = "_sua"
_FOLLOWS = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_WHITE = " \t\n\x0b\x0c\r"

# A turn is a byte: its role's initial by place in _INITIALS (0: another), plus its fault.
_CUT_OFF, _USELESS = 4, 8
_END = 16


@cache
def _moves(turn: int) -> tuple[tuple[tuple[str, int, int, int], ...], ...]:
    """From each state before a turn, the edits by letter: letter, cost, turns dealt with and next state."""
    out = []
    for state in range(4):
        edits = [("I", INSERT, 0, _FOLLOWS[state])]
        if turn != _END:
            edits.append(("D", DELETE, 1, state))
        if turn < _USELESS:
            role, more = turn % 4, TRUNCATED * (turn >= _CUT_OFF)
            if role == _FOLLOWS[state] or role == SYSTEM and state == NOTHING:
                edits.append(("K", KEEP + more, 1, role))
            edits.append(("R", REROLE + more, 1, _FOLLOWS[state]))
        out.append(tuple(sorted(edits)))
    return tuple(out)


@cache
def _moves_back(turn: int) -> tuple[tuple[tuple[int, int, int], ...], ...]:
    """Into each state, the edits of :func:`_moves`: cost, turns dealt with and state before."""
    into = [[], [], [], []]
    for state, edits in enumerate(_moves(turn)):
        for _, cost, done, follows in edits:
            into[follows].append((cost, done, state))
    return tuple(map(tuple, into))


def search(turns: bytes, start: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """The least cost from a state before ``turns`` to one of ``ends`` after them, and its first audit by letters.

    None if no edits lead there. A node's number is four times the turns dealt with, plus the state.
    """
    last = len(turns)
    ahead, behind = [(0, start)], [(0, -(4 * last + end)) for end in ends]
    reached, reached_back = {start: 0}, {4 * last + end: 0 for end in ends}
    settled, settled_back = {}, {}
    best = inf
    # Nodes of equal cost are settled in the order of the turns, as edits may be free.
    while ahead and behind and ahead[0][0] + behind[0][0] <= best:
        if ahead[0][0] <= behind[0][0]:
            cost, node = heappop(ahead)
            if node in settled:
                continue
            settled[node] = cost
            at, state = divmod(node, 4)
            steps = [(more, 4 * (at + done) + follows) for _, more, done, follows in _moves(turns[at] if at < last else _END)[state]]
            heap, sign, own, other = ahead, 1, reached, reached_back
        else:
            cost, node = heappop(behind)
            node = -node
            if node in settled_back:
                continue
            settled_back[node] = cost
            at, state = divmod(node, 4)
            steps = [(more, 4 * at + before) for more, done, before in _moves_back(_END)[state]]
            if at:
                steps += [(more, 4 * (at - 1) + before) for more, done, before in _moves_back(turns[at - 1])[state] if done]
            heap, sign, own, other = behind, -1, reached_back, reached
        best = min(best, cost + other.get(node, inf))
        for more, to in steps:
            if cost + more < own.get(to, inf):
                own[to] = cost + more
                heappush(heap, (cost + more, sign * to))
                best = min(best, cost + more + other.get(to, inf))
    if best == inf:
        return None
    settled_back |= {4 * last + end: 0 for end in ends}

    def onward(node: int, cost: int) -> Iterator[tuple[str, int, int]]:
        """The edits that stay on a cheapest path."""
        at, state = divmod(node, 4)
        for letter, more, done, follows in _moves(turns[at] if at < last else _END)[state]:
            to = 4 * (at + done) + follows
            if cost + more + settled_back.get(to, inf) == best or to in crossed and settled[to] == cost + more:
                yield letter, cost + more, to

    crossed: set[int] = set()
    for node in reversed(settled):
        if settled[node] + settled_back.get(node, inf) == best or any(onward(node, settled[node])):
            crossed.add(node)
    node, cost, audit = start, 0, []
    while node // 4 < last or cost < best:
        letter, cost, node = next(onward(node, cost))
        audit.append(letter)
    return best, "".join(audit)


def cheapest_repair(turns: bytes) -> tuple[int, str]:
    """Cost and audit of the best repair of a whole conversation."""
    so_far = {NOTHING: (0, "")}
    for at in range(0, max(len(turns), 1), BLOCK):
        block = turns[at : at + BLOCK]
        final = at + BLOCK >= len(turns)
        found = [(end, cost + more, audit + letters) for start, (cost, audit) in so_far.items()
                 for end in ([(NOTHING, ASSISTANT)] if final else [(s,) for s in range(4)])
                 if (step := search(block, start, end)) for more, letters in [step]]
        so_far = {end[0]: min((cost, audit) for e, cost, audit in found if e == end) for end in {e for e, _, _ in found}}
    return so_far[NOTHING]


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_PLAN = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string())])
_TURN = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])


def _plan(rows: Iterable[tuple]) -> tuple:
    """Faults and edits of one conversation from its turns in order: turn, role's initial, last visible character, digest."""
    codes, seen = bytearray(), set()
    least = before = None
    distinct = blank = duplicate = truncated = illegal = 0
    for _, turn, initial, last, digest in rows:
        if digest is None:  # stands for the conversation, not for a turn
            continue
        if turn is not None and turn != before:
            least = turn if least is None else least
            distinct, before = distinct + 1, turn
        role = max(_INITIALS.find(initial), 0) if initial else 0
        if codes:
            illegal += (codes[-1] % 4, role) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))
        fault = 0
        if not last:
            blank, fault = blank + 1, _USELESS
        elif digest in seen:
            duplicate, fault = duplicate + 1, _USELESS
        elif last not in ".!?":
            truncated, fault = truncated + 1, _CUT_OFF
        seen.add(digest)
        codes.append(role + fault)
    gaps = before - least + 1 - distinct if distinct else 0
    return gaps, blank, duplicate, truncated, illegal, *cheapest_repair(bytes(codes))


def _apply(audit: str, turns: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """Role, text and edit of every turn that a repaired conversation has."""
    state = NOTHING
    for edit in audit:
        role, text = next(turns) if edit != "I" else ("", "")
        if edit != "D":
            state = _INITIALS.find(role[0]) if edit == "K" else _FOLLOWS[state]
            yield role if edit == "K" else _ROLES[state], text, edit


def _prepared(turns: DataFrame) -> DataFrame:
    """Turns without nulls in role and text, and the digest that equal ones share."""
    named = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return named.withColumn("digest", F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text").cast("binary"))))


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    ``turns`` has ``conv_id``, ``turn`` (the order; nulls come first, ties by role
    and a digest), ``role`` and ``text``; null roles and texts count as empty.
    ``conversations`` may name further ids, whose turns may all be missing.

    Returns one row per conversation: ``gaps`` (numbers missing between its first
    and last turn), turns whose first fault is to be ``blank``, a ``duplicate`` of
    an earlier one or ``truncated`` (no full stop, question or exclamation mark at
    the end), ``illegal`` (neighbours in the wrong order), ``cost`` and ``audit``,
    the initials of the edits: Keep, Rerole, Delete (blank and repeated turns
    always) and Insert. A null conv_id is a conversation of its own. An empty
    table gives an empty result.
    """
    last = F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))
    rows = _prepared(turns).select("conv_id", "turn", "role", last.alias("last"), "digest")
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conv_id, *_plan(group)) for conv_id, group in groupby(rows_of(batches), key=lambda r: r[0]))
        return in_batches(found, _PLAN, lambda row: len(row[-1]))

    return rows.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "last", "digest").mapInArrow(
        plan, f"conv_id long, {', '.join(f'{c} long' for c in _COUNTS)}, audit string")


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations, from the same ``turns`` that were planned for.

    Conversations without a plan are left out. Returns ``conv_id``, ``place`` (from 0), ``role``, ``text`` and ``edit``. Turns
    of a conversation are in one partition, one after another in order, so a
    further step can stream through them. Inserted turns have an empty text.
    """
    edits = plans.select("conv_id", "audit").where("audit <> ''")
    rows = _prepared(turns).unionByName(edits, allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").asc_nulls_last(), "turn", "role", "digest")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            for conv_id, group in groupby(rows_of(batches), key=lambda r: r[0]):
                audit = next(group)[3] or ""
                for place, turn in enumerate(_apply(audit, (r[1:3] for r in group))):
                    yield conv_id, place, *turn
        return in_batches(repaired(), _TURN, lambda row: len(row[3]))

    return rows.select("conv_id", "role", "text", "audit").mapInArrow(repair, "conv_id long, place long, role string, text string, edit string")


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, straight from :func:`apply_repairs`, whose order it relies on."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for conv_id, turns in groupby(rows_of(batches), key=lambda r: r[0]):
                sha = hashlib.sha256()
                for _, place, role, text in turns:
                    sha.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
                yield conv_id, sha.hexdigest()
        return in_batches(found(), pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, "conv_id long, repaired_sha256 string")
