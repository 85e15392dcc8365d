"""The conversation trie against one built in plain Python, for several band heights."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from ordervault.llm import conversation_trie


def plain_trie(conversations):
    """Depth and smallest conversation of each node, with all its numbers."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    children = defaultdict(int)
    for prefix in members:
        if prefix:
            children[prefix[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for prefix, ids in members.items():
        words = len(prefix[-1][1].encode().split()) if prefix else 0
        for d in range(len(prefix) + 1):
            leaves[prefix[:d]] += prefix not in children
            saved[prefix[:d]] += (len(ids) - 1) * words
    ends = lambda prefix, ids: sha256(",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(prefix)).encode()).hexdigest()
    return {(len(p), min(ids)): (min(members[p[:-1]]) if p else None, len(ids), children[p], leaves[p], saved[p], ends(p, ids)) for p, ids in members.items()}


def found_trie(turns, ids):
    nodes, ends = conversation_trie.prefix_trie(turns, ids)
    digests = {bytes(r["node"]): r["ends_sha256"] for r in conversation_trie.ending_digests(ends).collect()}
    rows = nodes.collect()
    names = {bytes(r["node"]): r["conv_id"] for r in rows}
    assert len(names) == len(rows)
    return {(r["depth"], r["conv_id"]): (names[bytes(r["parent"])] if r["parent"] else None, r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"],
                                         digests.get(bytes(r["node"]), sha256(b"").hexdigest())) for r in rows}


@pytest.mark.parametrize("band", [2, 3, 16])
def test_trie_of_made_up_conversations(spark, monkeypatch, band):
    monkeypatch.setattr(conversation_trie, "BAND", band)
    monkeypatch.setattr(conversation_trie, "RUN", 2)
    draw = random.Random(band)
    turn = lambda: (draw.choice(["user", "assistant"]), draw.choice(["a b", "c", "", "é  d\x1ce f"]))
    conversations = {-4: [], 30: []}
    for i in range(40):
        start = draw.choice(list(conversations.values()))
        conversations[i] = start[: draw.randint(0, len(start))] + [turn() for _ in range(draw.randint(0, 6))]
    rows = [(i, n if n else None, role or None, text or None, "x") for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", "x")], "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(i,) for i in [*conversations, *conversations, None]], "conv_id int")
    assert max(map(len, conversations.values())) >= 9
    assert found_trie(turns, ids) == plain_trie(conversations)


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert found_trie(turns, None) == {}
