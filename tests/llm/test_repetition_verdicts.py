"""Quality rules: every measure and verdict against plain counting, and what each limit rejects."""

import random
import re
from collections import defaultdict

import pytest

from ordervault.llm import repetition


def measures(text):
    """All columns but doc_id, from the definitions."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]

    def in_repeats(n):
        places = defaultdict(list)
        for i in range(len(words) - n + 1):
            places[tuple(words[i : i + n])].append(i)
        return {i + k for starts in places.values() if len(starts) > 1 for i in starts for k in range(n)}

    longest = max((n for n in range(1, len(words) + 1) if in_repeats(n)), default=0)
    n, repeated, covered = len(words), len(in_repeats(3)), len(in_repeats(5))
    failed = n < 50 or 100 * repeated > 50 * n
    varied = covered <= 0.3 * n and not (longest >= 20 and longest > 0.1 * n)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, covered, longest, failed, not failed and varied)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    prose = lambda n: " ".join(draw.choice([f"p{draw.randrange(900)}"] * 9 + ["of", "*", "é|"]) for _ in range(n))
    line = prose(9)
    many = "\n".join(x for _ in range(4) for x in (line, prose(16)))     # a line four times, no long repeat
    long = prose(25)
    return {"prose": prose(90), "short": prose(49), "covered": many, "long repeat": f"{long} {prose(60)} {long} {prose(90)}",
            "all the same": "so it is " * 40, "null": None, "empty": "", "lines": "a b\n\na b\n \n" * 3}


def test_measures_and_verdicts(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    found = {r[0]: tuple(r)[1:] for r in repetition.repetition_measures(rows).collect()}
    assert found == {i: measures(t) for i, t in enumerate(texts.values())}


def test_each_limit_rejects_what_the_plain_rules_keep(texts):
    covered, long = measures(texts["covered"]), measures(texts["long repeat"])
    assert not covered[7] and covered[5] > 0.3 * covered[0] and covered[6] < 20 and not covered[8]
    assert not long[7] and long[5] <= 0.3 * long[0] and long[6] >= 20 and not long[8]
