"""Benchmark passages against a search of every document for every item, and in texts full of them."""

import random

import numpy as np
import pytest

from ordervault.llm import decontamination


def least_edits(item, words):
    """Edits between an item and the closest run of words, by the plain recurrence."""
    row = [0] * (len(words) + 1)
    for i, word in enumerate(item, start=1):
        diagonal, row[0] = row[0], i
        for j in range(1, len(words) + 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (word != words[j - 1]))
    return min(row)


@pytest.fixture(scope="module")
def made_up():
    draw = random.Random(11)
    words = [f"v{i}" for i in range(60)]
    items = {i: [draw.choice(words) for _ in range(draw.choice([3, 8, 14, 25, 40]))] for i in range(24)}
    docs = {}
    for i in range(90):
        text = [draw.choice(words) for _ in range(draw.randint(0, 60))]
        for item in draw.sample(sorted(items), draw.randint(0, 2)):
            part = list(items[item])
            for _ in range(draw.randint(0, len(part) // 10 + 1)):
                at = draw.randrange(len(part))
                part[at : at + draw.randint(0, 1)] = draw.choice([[], ["new"]])
            at = draw.randint(0, len(text))
            text[at:at] = part
        docs[i] = text
    return docs, items


@pytest.mark.parametrize("at_once", [decontamination.ITEMS, 5])
def test_every_item_is_searched_for(spark, monkeypatch, made_up, at_once):
    monkeypatch.setattr(decontamination, "ITEMS", at_once)
    docs, items = made_up
    wanted = {(d, i): edits for d, text in docs.items() for i, item in items.items() if (edits := least_edits(item, text)) <= len(item) // 10}
    frame = lambda rows, key: spark.createDataFrame([(i, " ".join(w)) for i, w in rows.items()], f"{key} long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.benchmark_passages(frame(docs, "doc_id"), frame(items, "item_id")).collect()}
    assert len(wanted) > 50 and found.items() <= wanted.items()
    assert all(pair in found for pair, edits in wanted.items() if not edits)
    assert len(found) >= 0.97 * len(wanted)     # edited passages share a key by chance


def test_text_made_of_benchmark_items_stays_small(made_up):
    """Windows are embedded and passed on a few at a time, however many of them match."""
    import pyarrow as pa

    _, items = made_up
    table = pa.record_batch({"item_id": pa.array(list(items)), "text": pa.array([" ".join(w) for w in items.values()])})
    parts = list(decontamination._items(iter([table])))
    values = lambda name: np.unique(np.concatenate([np.array(p.column(name)[0].as_py(), np.int64) for p in parts])).view(np.uint64)
    search = decontamination._candidates(values("grams"), values("keys"), sorted({p.column("size")[0].as_py() for p in parts}))
    text = " ".join(" ".join(w) for _ in range(120) for w in items.values())
    found = list(search(iter([pa.record_batch({"doc_id": pa.array([1]), "text": pa.array([text])})])))
    assert max(b.num_rows for b in found) <= decontamination.CHUNK
    assert sum(b.num_rows for b in found) >= 120 * len(items)


def test_texts_stay_in_place_when_few_documents_are_dropped(spark, made_up):
    docs, items = made_up
    frame = lambda rows, key: spark.createDataFrame([(i, " ".join(w)) for i, w in rows.items()], f"{key} long, text string")
    kept = decontamination.drop_contaminated(frame(docs, "doc_id"), frame(items, "item_id"))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    clean = {d for d, text in docs.items() if all(least_edits(item, text) > len(item) // 10 for item in items.values())}
    assert 0 < len(clean) < len(docs) and {r.doc_id for r in kept.collect()} == clean
