"""Credentials that stand alone: made tokens are found by their format, harmless values are left.

All tokens are random and made up for the test.
"""

import random

import pytest

from ordervault.llm import personal_data
from ordervault.llm.personal_data import HARMLESS_SHAPES, TOKEN_SHAPES, shaped


@pytest.fixture(scope="module")
def detector(spark):
    texts = [f'so token = "{t}" it is' for t in shaped(("{h40}", "{w20}"), 20, seed=5)] + [f"on {v} we met" for v in shaped(HARMLESS_SHAPES, 3, seed=6)]
    return personal_data.fit_detector(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def secrets(text, detector):
    return [text[a:b] for kind, a, b in personal_data.all_spans(text, detector) if kind == "secret"]


def test_tokens_without_a_name_are_found_by_the_trees_alone(detector):
    unseen = ("glpat-{w20}", "hf_{w34}", "npm_{w36}")
    tokens = shaped(TOKEN_SHAPES[:5] + unseen, 40, seed=99)
    found = [secrets(f"It said {t} and then", detector) == [t] for t in tokens]
    assert sum(found) >= 0.9 * len(found)
    without = [secrets(f"It said {t} and then", None) for t in tokens]
    assert not any(without)


def test_harmless_values_are_left(detector):
    unseen = ("{a5}-{d4}", "{d3}-{d2}-{d4}", "{a6}{d1}.{a3}", "{A1}{a7}{d4}", "{a12}-{a9}-{d4}")
    values = shaped(HARMLESS_SHAPES + unseen, 40, seed=98)
    taken = [v for v in values if secrets(f"It said {v} and then", detector)]
    assert len(taken) <= 0.02 * len(values), taken


def test_every_candidate_of_every_document_is_learned_from(spark):
    # Made-up paths that look like tokens but for a slash, far down in a long text.
    paths = shaped(("{w16}/{w7}",), 3000, seed=7)
    texts = [f"on {v} we met" for v in shaped(("{d4}-{d2}-{d2}",), 20, seed=8)] + [" ".join([*shaped(("{d4}-{d2}-{d2}",), 30, seed=9), *paths])]
    detector = personal_data.fit_detector(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    alike = shaped(("{w16}~{w7}",), 100, seed=10)
    assert sum(bool(secrets(f"It said {v} and then", detector)) for v in alike) <= 5


def test_assignments_are_those_that_one_pattern_finds():
    parts = ["password", "PWD", "token", "api", "_key", "Auth", "paſs", "credential" + "x" * 40, "=", " = ", ":", ":=", "=>", "==", " : ", " " * 60, "\n",
             '"', "'", "\\", ")", "&", ",", "value12345678", "é", "none", ""]
    draw, found = random.Random(11), 0
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 20)))
        expected = [m.span() for m in personal_data._ASSIGNED.finditer(text)]
        assert [m.span() for m in personal_data._assignments(text)] == expected, text
        found += len(expected)
    assert found > 5000


def test_names_far_from_a_sign_are_not_tried(monkeypatch):
    tried = []

    class Pattern:
        def match(self, text, at):
            tried.append(at)

    monkeypatch.setattr(personal_data, "_ASSIGNED", Pattern())
    text = "the key to it " * 100 + "is a token: look"
    assert not list(personal_data._assigned_values(text))
    assert 0 < len(tried) < 10 and min(tried) > len(text) - 100
