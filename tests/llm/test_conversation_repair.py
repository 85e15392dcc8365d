"""Conversation repair against an exhaustive search over all edits."""

import random
import re
from itertools import product

import pytest

from ordervault.llm import conversation_repair as repair
from ordervault.llm.conversation_repair import ASSISTANT, NOTHING, cheapest_repair, search

FORM = re.compile("(s?(ua)+)?")


def all_repairs(turns):
    """Cost and audit of every repair with at most two insertions in a row, by trying all."""
    options = []
    for role, fault in turns:
        edits = [("D", 3, "")]
        if fault != "useless":
            more = fault == "cut off"
            edits += [("K", more, role), *(("R", 2 + more, r) for r in "ua")]
        options.append(edits)
    gaps = [[("I" * len(r), 2 * len(r), r) for r in ("", "u", "a", "ua", "au")]] * (len(turns) + 1)
    for edits in product(*[x for pair in zip(gaps, options, strict=False) for x in pair], gaps[-1]):
        if FORM.fullmatch("".join(r for _, _, r in edits)):
            yield sum(c for _, c, _ in edits), "".join(a for a, _, _ in edits)


def coded(turns):
    return bytes(max("_sua".find(role), 0) + {"": 0, "cut off": 4, "useless": 8}[fault] for role, fault in turns)


def test_least_cost_and_first_audit():
    draw = random.Random(5)
    for n in [0, 1, 1, 1, 2, 2, 2, 2, *[3] * 40]:
        turns = [(draw.choice("suuaax"), draw.choice(["", "", "cut off", "useless"])) for _ in range(n)]
        assert cheapest_repair(coded(turns)) == min(all_repairs(turns)), turns


def test_blocks_give_the_same_repair(monkeypatch):
    draw = random.Random(6)
    made_up = [coded([(draw.choice("suuaaax"), draw.choice(["", "", "", "cut off", "useless"])) for _ in range(n)]) for n in range(1, 60)]
    whole = [search(turns, NOTHING, (NOTHING, ASSISTANT)) for turns in made_up]
    for size in (1, 2, 7):
        monkeypatch.setattr(repair, "BLOCK", size)
        assert [cheapest_repair(turns) for turns in made_up] == whole


def test_very_long_conversation():
    turns = coded([("u", ""), ("a", "")] * 50_000 + [("a", "")] + [("u", ""), ("a", "")] * 5000)
    cost, audit = cheapest_repair(turns)
    assert (cost, len(audit)) == (2, 110_002) and audit.replace("K", "") == "I"


# Chat turns made up for the test, with the faults that each conversation is to show.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello there."), (1, 2, "assistant", "Good day!"), (1, 3, "assistant", "Good day!"),
    (2, 0, "user", "What now?"), (2, 4, "assistant", "Nothing yet"), (2, 5, "user", " \n"),
    (3, None, "user", "First."), (3, 2, "tool", None), (3, 2, "tool", None),
    (4, 7, None, "Who says so?"), (None, 1, "user", "No id."),
]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, audit string")


def test_plans_and_repaired_turns(spark, turns):
    ids = spark.createDataFrame([(4,), (9,), (9,)], "conv_id int")
    plans = repair.plan_repairs(turns, ids)
    found = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    assert found == {
        # gaps, blank, duplicate, truncated, illegal, cost, audit
        1: (0, 0, 1, 0, 1, 3, "KKKD"),
        2: (3, 1, 0, 1, 0, 4, "KKD"),
        3: (0, 2, 0, 0, 2, 8, "KDDI"),
        4: (0, 0, 0, 0, 0, 3, "D"),
        9: (0, 0, 0, 0, 0, 0, ""),
        None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    mended = {}
    for r in repair.apply_repairs(turns, plans).orderBy("conv_id", "place").collect():
        mended.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert mended == {
        None: [("user", "No id."), ("assistant", "")],
        1: [("system", "Be kind."), ("user", "Hello there."), ("assistant", "Good day!")],
        2: [("user", "What now?"), ("assistant", "Nothing yet")],
        3: [("user", "First."), ("assistant", "")],
    }


def test_empty_table(turns):
    none = turns.limit(0)
    plans = repair.plan_repairs(none)
    assert plans.count() == 0 and repair.apply_repairs(none, plans).count() == 0
