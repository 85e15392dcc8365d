"""Made-up documents with the odd rows that every corpus operator must take."""

import random

import pytest


@pytest.fixture(scope="session")
def made_up(spark):
    """Texts from a small vocabulary with copies, edits, shared passages, nulls, repeated ids and clashing column names."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    shared, base = prose(70), prose(120)
    rows = [(i, prose(draw.randint(1, 150))) for i in range(30)]
    rows += [(40 + i, f"{prose(15)} {shared}\n{prose(15)}") for i in range(5)]
    rows += [(50, base), (51, base), (52, base.replace(base.split()[60], "edited", 1)), (49, base.upper())]
    rows += [(60, None), (61, ""), (62, " \n\t "), (None, base), (None, None), (63, "one two"), (64, "one two"), (-5, shared)]
    rows += [(70, prose(80)), (70, prose(80)), (71, shared), (71, shared), (72, " ".join(["again and again"] * 900)), (73, "é　ß\x1c " * 60)]
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], "doc_id long, text string, row string, bucket int, n_words int")


@pytest.fixture(scope="session")
def rows(made_up):
    return [(r.doc_id, r.text or "") for r in made_up.collect()]
