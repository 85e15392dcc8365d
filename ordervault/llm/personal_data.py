"""Personal data and credentials in texts, and their redaction.

E-mail and IP addresses, card and phone numbers follow fixed formats and are
found by rules. Credentials have no common format: a generous generator
proposes overlapping spans. Those of an unmistakable form are taken; boosted
trees judge the others by format and context, and those above a calibrated
threshold are taken too, the likeliest first.

The trees learn from the candidates of all documents: from unmistakable credentials,
with their context hidden in part of the examples, and from those of a harmless form.
Made examples of well-known tokens, dates, part numbers and the like are added. What is
neither is not learned from. Features are rounded to a few values, so candidates of the
same format are counted together, and the table of formats stays small however many
documents there are. Judging each third of the formats by trees learned from the others
sets the threshold. All texts are then searched in one pass without a shuffle.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervault.llm.boosting import Trees, fit
from ordervault.llm.row_streams import few_rows
from ordervault.llm.staging import documents

#: Lengths that are told apart: a value counts as the longest of them that it reaches.
LENGTHS = (0, 4, 8, 10, 12, 16, 20, 24, 28, 32, 33, 36, 37, 40, 41, 48, 64, 65, 96, 128)
#: Shares of a value's characters are rounded up to one of so many steps.
STEPS = 8
#: Part of the accepted candidates of all documents that must be right.
PRECISION = 0.98
KINDS = ("email", "ip", "card", "phone", "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# The look-behind only saves trying the later digits of a number that failed.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_NAMES = re.compile(r"(?i)pass(word|wd|phrase)?|pwd|token|secret|api|key|auth|bearer|credential")
_EDGE = "\"'`.,;:!?()[]{}<>"
#: Forms that leave no doubt, used as labels: a cloud access key, a long value assigned to a credential's name,
#: and any value that is quoted or joined to the name of a password, secret, token or key.
_CERTAIN = re.compile(r"A[KS]IA[0-9A-Z]{16}")
_ASSIGNED = re.compile(
    r"""(?i)(?P<name>pass(?:word|wd|phrase)?|pwd|token|secret|api|key|auth|bearer|credential)(?P<rest>[\w.-]{0,40})[\\"'`\])]{0,4}"""
    r"""(?P<sign>\s*(?:=>|:=|==?|:)\s*)(?:(?:bearer|basic)\s+)?"""
    r"""(?:(?P<quote>\\?["'`])(?P<quoted>(?:(?!(?P=quote))(?:\\.|[^\\\n]))+)(?P=quote)"""
    r"""|\\?["'`]?(?P<plain>(?:[^\s"'`<>&,;\\]|[&,;](?![\w.%-]*[=:]|["'`\s]))+))""")
#: The most characters from the start of a credential's name to the spaces before the sign: the name, its rest and quotes.
NAME_REACH = len("credential") + 40 + 4
#: Signs of assignment, with those that follow within reach.
_SIGNS = re.compile(f"[=:](?:[^=:]{{0,{NAME_REACH}}}[=:])*+")
_SURE_NAME = re.compile(r"(?i)(pass(word|wd|phrase)|pwd|(client|api|app|auth|access|shared)?[_-]?(secret|token)|(api|access|secret|private|auth)[_-]?key)([_-]?(key|value))?")
_NO_VALUE = re.compile(r"(?i)none|null|nil|true|false|undefined|[$%{(\[].*")
#: Candidates that are no credentials: numbers, dates and versions, short names with a number, addresses and paths.
_HARMLESS = re.compile(r"[\W\d_]+|v?\d+(\.\d+)+\w{0,8}|[^\W\d]{0,12}[-_.]?\d{1,6}[^\W\d]{0,3}|.*[@/].*")
#: Shapes of examples: {d3} stands for three digits, a for small and A for capital letters, h for hexadecimal digits, w for any letters and digits.
TOKEN_SHAPES = ("ghp_{w36}", "xoxb-{d12}-{d12}-{w24}", "eyJ{w17}.eyJ{w60}.{w43}", "sk_live_{w24}", "AIza{w35}", "AKIA{A8}{d2}{A6}", "{w24}", "{w40}")
HARMLESS_SHAPES = (
    "{d4}-{d2}-{d2}", "{d4}-{d2}-{d2}T{d2}:{d2}:{d2}", "{d2}.{d2}.{d4}", "v{d1}.{d2}.{d1}", "{a4}-{d1}.{d1}.{d2}-{a5}-x{d2}", "{A2}-{d4}-{A1}{d1}", "{A3}{d7}",
    "{h8}-{h4}-{h4}-{h4}-{h12}", "{h32}", "{h40}", "{h64}", "{a7}{d3}", "{a5}_{d4}_{a3}.csv", "{d16}", "{a6}{d2}@{a5}.com", "www.{a6}{d1}.org/{a5}/{d5}", "{a9}-{a7}{d1}",
    "{a9}[{d2}]", "{A1}{a6}{A1}{a5}{d2}", "{a8}{d2}{a8}", "{d2}x{d2}x{d2}mm", "{A4}_{A6}_{d2}")
#: Words that may follow a credential's name in prose, as in "forgot your password: ask us".
PROSE_SHAPES = ("{a3}", "{a5}", "{a8}", "{A1}{a6}", "{a11}")
#: Examples of each shape.
SHAPED = 40
#: What ends a value within a word.
_PART = re.compile(r"""[^=:&"'`,;?]+""")


class Detector(NamedTuple):
    trees: Trees
    threshold: float


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Runs of the address's first part before an @ with a domain after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four fixed formats, by start and then kind."""
    found = [("email", *span) for span in _emails(text)]
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _assignments(text: str) -> Iterator[re.Match]:
    """Every assignment to a credential's name, in order.

    Signs of assignment are far rarer than letters in most texts, so they are
    found first, and names are looked for only within reach before them.
    """
    done = 0
    for signs in _SIGNS.finditer(text):
        start = signs.start()
        while start > done and text[start - 1].isspace():
            start -= 1
        start = max(done, start - NAME_REACH)
        while name := _NAMES.search(text, start, signs.end()):
            found = _ASSIGNED.match(text, name.start())
            if found:
                yield found
            start = found.end() if found else name.start() + 1
        done = max(start, signs.end())


def _assigned_values(text: str) -> Iterator[tuple[int, int, list[float], bool]]:
    """What is assigned to a credential's name, whatever its characters."""
    for m in _assignments(text):
        quoted = m["quoted"] is not None
        value = m["quoted"] if quoted else m["plain"].rstrip(".,;:)]}")
        if value and not _NO_VALUE.fullmatch(value):
            start = m.start("quoted" if quoted else "plain")
            close = quoted or not m["sign"][-1:].isspace()
            begin = m.start()
            while begin > max(0, m.start() - 20) and (text[begin - 1].isalnum() or text[begin - 1] in "_-"):
                begin -= 1
            sure = close and _SURE_NAME.search(text[begin : m.end("rest")])
            long = len(value) >= 12 and "=" not in value and _DIGIT.search(value)
            yield start, start + len(value), _features(value, True, True, close), bool(sure or long or _CERTAIN.fullmatch(value))


def candidates(text: str) -> list[tuple[int, int, list[float], bool]]:
    """Proposed spans: values assigned to a credential's name, words with a digit, and the parts of these words.

    Parts are what stands between equals signs, colons, ampersands, quotes and
    the like. Each span has its start and end, its features and whether its form
    is certain.
    """
    found = {(c[0], c[1]): c for c in _assigned_values(text)}
    if not _DIGIT.search(text):
        return list(found.values())
    before = ["", ""]
    for m in _WORD.finditer(text):
        word = m[0]
        if len(word) >= 8 and _DIGIT.search(word):
            lead = before[1].rstrip("=:") or before[0] if before[1][-1:] in ("=", ":") else before[1]
            spans = [(0, len(word), lead, before[1][-1:] in ("=", ":"))]
            last = None
            for part in _PART.finditer(word):
                if last:
                    spans.append((part.start(), part.end(), last[0], word[last.end() : part.start()].strip("\"'`")[:1] in ("=", ":")))
                elif part.end() < len(word):
                    spans.append((part.start(), part.end(), *spans[0][2:]))
                last = part
            if "=" in word:  # a value may hold any of the signs
                cut = word.rfind("=") + 1
                spans.append((cut, len(word), word[max(0, cut - 41) : cut - 1], True))
            for a, b, name, assigned in spans:
                value = word[a:b].strip(_EDGE)
                if len(value) >= 8 and _DIGIT.search(value):
                    start = m.start() + word.index(value, a)
                    named = bool(_NAMES.search(name[-40:]))
                    found.setdefault((start, start + len(value)), (
                        start, start + len(value), _features(value, named, assigned, assigned and a > 0),
                        bool(_CERTAIN.fullmatch(value)) or named and assigned and len(value) >= 12 and "=" not in value))
        before = [before[1], word]
    return list(found.values())


def _features(value: str, named: bool, assigned: bool, close: bool) -> list[float]:
    """Format: length, kinds of characters, their variety and changes. Context: a credential's name, an assignment, one without a space or with quotes."""
    head = value[:200]
    n = len(head)
    digit, upper = sum(c.isdigit() for c in head), sum(c.isupper() for c in head)
    letter = sum(c.isalpha() for c in head)
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(head, head[1:]))
    shares = (-(-STEPS * count // n) / STEPS for count in (digit, upper, n - digit - letter, len(set(head)), changes))
    return [float(LENGTHS[bisect_right(LENGTHS, len(value)) - 1]), *shares,
            float(all(c in "0123456789abcdef" for c in head)), float(named), float(assigned), float(close), float("=" in head)]


_CHARACTERS = {"d": "0123456789", "a": "abcdefghijklmnopqrstuvwxyz", "h": "0123456789abcdef"}
_CHARACTERS |= {"A": _CHARACTERS["a"].upper(), "w": _CHARACTERS["a"] + _CHARACTERS["a"].upper() + _CHARACTERS["d"]}


def shaped(shapes: tuple[str, ...], each: int, seed: int = 0) -> list[str]:
    """Made values of the given shapes, the same ones for a seed."""
    draw = random.Random(seed)
    return [re.sub(r"\{(\w)(\d+)\}", lambda m: "".join(draw.choices(_CHARACTERS[m[1]], k=int(m[2]))), shape) for shape in shapes for _ in range(each)]


def _without_context(features: list[float]) -> list[float]:
    return [*features[:7], 0.0, 0.0, 0.0, features[10]]


def _formats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each format occurs among the candidates whose form is certain, and among harmless ones."""
    count: Counter[tuple] = Counter()
    for batch in few_rows(batches):
        for text in batch.column("text").to_pylist():
            count.update((certain, *features) for start, end, features, certain in candidates(text) if certain or _HARMLESS.fullmatch(text[start:end]))
    columns = [pa.array([f[0] for f in count], pa.bool_()), pa.array([f[1:] for f in count], pa.list_(pa.float64())), pa.array(count.values(), pa.int64())]
    yield pa.RecordBatch.from_arrays(columns, ["certain", "features", "n"])


def fit_detector(docs: DataFrame) -> Detector | None:
    """Learn to tell credentials from other candidates, from all documents; None without documents."""
    texts = docs.where("text IS NOT NULL").select("text")
    if texts.isEmpty():
        return None
    found = texts.mapInArrow(_formats, "certain boolean, features array<double>, n long").groupBy("certain", "features").agg(F.sum("n").alias("n")).toPandas()
    count: Counter[tuple] = Counter()
    for certain, f, n in zip(found["certain"], found["features"], found["n"], strict=True):
        count[(*f, float(certain))] += int(n)
        # Format alone must do for long values of mixed characters; digests in hexadecimal are mostly harmless.
        if certain and f[0] >= 16 and f[1] > 0 and not f[6]:
            count[(*_without_context(f), 1.0)] += (int(n) + 1) // 2
    for shapes, label in ((TOKEN_SHAPES, 1.0), (HARMLESS_SHAPES, 0.0)):
        count.update((*_features(v, False, False, False), label) for v in shaped(shapes, SHAPED))
    count.update((*_features(v, True, True, False), 0.0) for v in shaped(PROSE_SHAPES, SHAPED))
    rows = np.array(sorted(count))
    n = np.array([count[tuple(row)] for row in rows.tolist()], float)
    x, y = rows[:, :-1], rows[:, -1]
    # Frequent formats count for more, but don't drown rare ones in large tables.
    weight = np.log1p(n)
    # Every format is judged by trees that have not seen it; rows are in order, so each third has both labels.
    fold = np.empty(len(x), int)
    fold[np.argsort(y, kind="stable")] = np.arange(len(x)) % 3
    chance = np.empty(len(x))
    for k in range(3):
        chance[fold == k] = fit(x[fold != k], y[fold != k], weight[fold != k]).probability(x[fold == k])
    order = np.argsort(-chance, kind="stable")
    right = np.cumsum((n * y)[order])
    enough = np.flatnonzero(right >= PRECISION * np.cumsum(n[order]))
    return Detector(fit(x, y, weight), max(0.5, float(chance[order][enough[-1]]) if len(enough) else 1.0))


def all_spans(text: str, detector: Detector | None) -> list[tuple[str, int, int]]:
    """Spans of every kind by start; those of the fixed formats stay as they are."""
    spans = rule_spans(text)
    proposed = candidates(text)
    if proposed:
        chance = detector.trees.probability(np.array([c[2] for c in proposed])) if detector else np.zeros(len(proposed))
        certain = np.array([c[3] for c in proposed])
        chance[certain] = 2  # before all that is only likely
        taken = [s[1:] for s in spans]
        for i in sorted(np.flatnonzero(certain | (chance >= (detector.threshold if detector else 1))), key=lambda i: (-chance[i], proposed[i][0], proposed[i][1])):
            start, end = proposed[i][:2]
            if all(end <= a or start >= b for a, b in taken):
                taken.append((start, end))
                spans.append(("secret", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every document's spans of personal data and credentials.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id`` and ``spans``, an array of kind,
    start and end in characters (end exclusive), in order. Null and empty texts
    have none. An empty table gives an empty result.
    """
    detector = fit_detector(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in few_rows(batches):
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in all_spans(text.as_py() or "", detector)] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        find, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in brackets; all columns are kept, null texts too."""
    detector = fit_detector(docs)
    place = docs.columns.index("text")

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            texts = []
            for text in batch.column(place).to_pylist():
                parts, done = [], 0
                for kind, start, end in all_spans(text or "", detector):
                    if end > done:  # fixed formats may overlap; what one span hid stays hidden
                        parts += [text[done:start], f"[{kind.upper()}]"] if start >= done else []
                        done = end
                texts.append(text if not done else "".join(parts) + text[done:])
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(redact, docs.schema)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, a digest of the fixed formats and all spans for the whole document table."""
    found = find_personal_data(documents(spark, sf_dir))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "secret")).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
