"""Large groups of copies whose similarity is about the threshold, against a comparison of all pairs."""

import random

import numpy as np
import pytest

from ordervault.llm import near_duplicates


def brute_force(docs, percent):
    """The smallest id that each document is linked to, directly or not."""
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in docs.items()}
    root = {i: i for i in docs}

    def find(i):
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i in docs:
        for j in docs:
            if i < j and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in docs}


def copies(seed, n, words, edits):
    """An original and copies with some words replaced; a few copies are copied again."""
    draw = random.Random(seed)
    base = [f"b{seed}_{i}" for i in range(words)]
    out = [base]
    for k in range(n):
        text = list(draw.choice(out[-10:]) if k % 9 == 0 else base)
        for _ in range(draw.choice(edits)):
            text[draw.randrange(words)] = draw.choice([f"new{draw.random()}", "changed"])
        out.append(text)
    return out


@pytest.mark.parametrize("percent", [85, 80])
def test_groups_just_below_and_above_the_threshold(spark, percent):
    draw = random.Random(percent)
    texts = copies(1, 160, 120, [1, 2, 2, 3, 3]) + copies(2, 60, 60, [1, 1, 2]) + copies(3, 30, 200, [2, 4, 5])
    variant = copies(1, 0, 120, [0])[0][:95] + [f"end{i}" for i in range(25)]      # many copies share this change
    texts += [[*variant[:k], f"own{k}", *variant[k + 1 :]] for k in range(0, 90, 3)]
    ids = draw.sample(range(10_000), len(texts))
    docs = dict(zip(ids, texts, strict=True))
    wanted = brute_force(docs, percent)
    assert 20 < len(set(wanted.values())) < len(docs) - 50
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(rows, percent).collect()} == wanted


def test_linked_members_share_as_many_differences_as_is_claimed():
    draw = np.random.default_rng(4)
    for _ in range(4000):
        size, percent = int(draw.integers(1, 40)), int(draw.choice([80, 85]))
        leader = set(range(size))
        sets = []
        for _ in range(2):
            lacking = draw.choice(size, int(draw.integers(0, size // 3 + 1)), replace=False)
            sets.append((leader - set(lacking.tolist())) | set((100 + draw.integers(0, 12, int(draw.integers(0, size // 3 + 1)))).tolist()))
        x, y = sets
        if 100 * len(x & y) < percent * len(x | y) or not (x and y):
            continue
        shared = len((x ^ leader) & (y ^ leader))
        needs = [near_duplicates.shared_differences(len(leader - s), len(s - leader), size, percent) for s in sets]
        for s, (unlinked_only, with_linked) in zip(sets, needs, strict=True):
            assert (with_linked is None) == (100 * len(s & leader) >= percent * len(s | leader))
        linked = [n[1] is None for n in needs]
        if not any(linked):
            assert shared >= max(n[0] for n in needs)
        elif not all(linked):
            assert shared >= needs[linked.index(True)][0] and shared >= needs[linked.index(False)][1] >= 1
