"""Language of each text: its family first, then the closest relatives against each other.

Texts are seen as frequencies of strings of one to three bytes, hashed to a
fixed number of features. Linear support vector machines tell each language
family from all others; within the family of a text, one machine for every
pair of its languages votes. Margins become probabilities through a logistic
curve fitted to the sample.

The machines learn from a bounded sample (about SAMPLE documents a language),
drawn by hash. All texts are then scored whole, each in its own task: a feature's
weight is looked up for every string of the text, so neither the features of a
text nor more than a block of a long one is held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervault.llm.staging import documents
from ordervault.llm.words import text_bytes, text_slices

#: Documents that the machines learn from: as many times the number of languages at most, and about as many of each.
SAMPLE = 600
#: Prediction for a text without letters.
UNKNOWN = "und"
#: ISO 639-1 codes by family; a language in none of them is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "as bn gu hi mr ne or pa si ur",
    "iranian": "fa ku ps tg",
    "turkic": "az kk ky tk tr tt ug uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "malayic": "id jv ms su",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

#: Features are numbered by this many bits.
BITS = 12
#: Bytes of a text looked at together.
BLOCK = 1_000_000
_LONGEST = 3
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)

_SPACE = 32
#: A-Z become a-z; other ASCII characters than letters become spaces.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[c for c in range(128) if not chr(c).isalpha()]] = _SPACE


class Texts(NamedTuple):
    data: np.ndarray  #: folded bytes, with single spaces
    offsets: np.ndarray  #: where each text begins, and the last ends


def fold(texts: pa.Array) -> Texts:
    data, offsets = text_bytes(texts)
    data = _FOLD[data]
    kept = data != _SPACE
    kept[1:] |= data[:-1] != _SPACE
    places = np.zeros(len(kept) + 1, np.uint32)
    np.cumsum(kept, dtype=np.uint32, out=places[1:])
    return Texts(data[kept], places[offsets].astype(np.int64))


def features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The feature of every string of one to three bytes within a text, and the number of its text."""
    for at in range(0, len(texts.data), BLOCK):
        part = texts.data[at : at + BLOCK + _LONGEST - 1].astype(np.uint32)
        text = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(np.clip(texts.offsets, at, at + len(part))))
        begun = min(BLOCK, len(part))
        mixed = np.zeros(begun, np.uint32)
        for n in range(_LONGEST):
            mixed = mixed[: len(part) - n] + (part[n : n + begun] + np.uint32(1)) * _FACTORS[n]
            whole = text[n : n + len(mixed)] == text[: len(mixed)]
            code = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            yield (code >> np.uint32(32 - BITS))[whole], text[: len(mixed)][whole]


def support_vector_machine(x: np.ndarray, positive: np.ndarray, passes: int = 40, cost: float = 10.0) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by dual coordinate descent; the last feature should be constant.

    Both classes weigh the same in all, however many examples each has.
    """
    sign = np.where(positive, 1.0, -1.0)
    slack = np.where(positive, positive.sum(), (~positive).sum()) / (len(x) * cost)
    curve = (x**2).sum(1) + slack
    share, weights = np.zeros(len(x)), np.zeros(x.shape[1])
    draw = np.random.default_rng(0)
    for _ in range(passes):
        for i in draw.permutation(len(x)):
            step = max(share[i] - (sign[i] * (x[i] @ weights) - 1 + slack[i] * share[i]) / curve[i], 0) - share[i]
            if step:
                share[i] += step
                weights += step * sign[i] * x[i]
    return weights


def logistic_curve(margin: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into log-odds, fitted by Newton's method to softened labels."""
    n, m = positive.sum(), (~positive).sum()
    wanted = np.where(positive, (n + 1) / (n + 2), 1 / (m + 2))
    x, at = np.stack([margin, np.ones(len(margin))], 1), np.array([1.0, 0.0])
    for _ in range(20):
        chance = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        bend = x.T @ (x * (chance * (1 - chance))[:, None]) + 1e-6 * np.eye(2)
        at = at + np.linalg.solve(bend, x.T @ (wanted - chance))
    return max(float(at[0]), 1e-3), float(at[1])


class Machines(NamedTuple):
    """One column of weights for each family, then one for each pair of languages within a family."""

    languages: list[str]
    families: list[list[int]]  #: the languages of each family, by number
    pairs: list[tuple[int, int]]
    weights: np.ndarray  #: (machines, features)
    shift: np.ndarray

    def predict(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The language's number and the probability of it for each text; texts must not be empty."""
        n = len(texts.offsets) - 1
        sums, strings = np.zeros((len(self.weights), n)), np.zeros(n)
        for feature, text in features(texts):
            strings += np.bincount(text, minlength=n)
            for k, weights in enumerate(self.weights):
                sums[k] += np.bincount(text, weights[feature], n)
        odds = sums / np.maximum(strings, 1) + self.shift[:, None]
        chance = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        family = chance[: len(self.families)] if len(self.families) > 1 else np.ones((1, n))
        family /= family.sum(0)
        votes = np.zeros((len(self.languages), n))
        for (a, b), p in zip(self.pairs, chance[len(self.weights) - len(self.pairs) :], strict=True):
            votes[a] += p
            votes[b] += 1 - p
        best, score = family.argmax(0), np.zeros(n)
        language = np.zeros(n, int)
        for k, members in enumerate(self.families):
            own = best == k
            language[own] = np.array(members)[votes[members][:, own].argmax(0)]
            score[own] = family[k, own] * (votes[members][:, own].max(0) / (len(members) - 1) if len(members) > 1 else 1)
        return language, score


def train(language: list[str], frequencies: np.ndarray) -> Machines | None:
    """Machines from the feature frequencies of labelled texts; None without any."""
    names = sorted(set(language))
    if not names:
        return None
    label = np.array([names.index(x) for x in language])
    by_family: dict[str, list[int]] = {}
    for i, name in enumerate(names):
        code = name.lower().replace("_", "-").split("-")[0]
        by_family.setdefault(_FAMILY_OF.get(code, name), []).append(i)
    families = list(by_family.values())
    pairs = [pair for members in families for pair in combinations(members, 2)]
    scale = np.sqrt(frequencies.mean(0) + 1e-5)
    x = np.hstack([frequencies / scale, np.ones((len(label), 1))])
    weights, shift = [], []
    tasks = [(np.ones(len(label), bool), np.isin(label, members)) for members in families if len(families) > 1]
    tasks += [((label == a) | (label == b), label == a) for a, b in pairs]
    for rows, positive in tasks:
        machine = support_vector_machine(x[rows], positive[rows])
        slope, at = logistic_curve(x[rows] @ machine, positive[rows])
        weights.append(slope * machine[:-1] / scale)
        shift.append(slope * machine[-1] + at)
    return Machines(names, families, pairs, np.array(weights).reshape(-1, 1 << BITS), np.array(shift))


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            counts = np.zeros(1 << BITS)
            for feature, _ in features(fold(next(text_slices(batch.column("text").slice(row, 1)))[1])):
                counts += np.bincount(feature, minlength=1 << BITS)
            vector = (counts / max(counts.sum(), 1)).astype(np.float32).tobytes()
            yield pa.RecordBatch.from_arrays([batch.column("lang").slice(row, 1), batch.column("draw").slice(row, 1), pa.array([vector])], ["lang", "draw", "vector"])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fit_languages(labelled: DataFrame, sample: int = SAMPLE) -> Machines | None:
    """Learn from rows with ``doc_id``, ``text`` and ``lang``; about ``sample`` documents of each language are used.

    Rows are drawn by a hash, so the same table gives the same machines. Rows
    without a language, and texts without a letter, are passed over.
    """
    labelled = labelled.where("lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    draw = F.pmod(F.xxhash64("doc_id", F.length("text"), F.lit("draw")), F.lit(1 << 30))
    most = F.create_map(*[F.lit(x) for lang, n in sorted(sizes.items()) for x in (lang, int(min(1.0, sample / n) * (1 << 30)))])[F.col("lang")]
    drawn = labelled.withColumn("draw", draw).where(F.col("draw") < most).where(has_letter(F.col("text"))).select("lang", "draw", "text")
    rows = drawn.mapInArrow(_frequencies, "lang string, draw long, vector binary").orderBy("draw", "lang", "vector").limit(sample * len(sizes)).collect()
    return train([r["lang"] for r in rows], np.array([np.frombuffer(r["vector"], np.float32) for r in rows], float).reshape(-1, 1 << BITS))


def identify_languages(docs: DataFrame, machines: Machines | None) -> DataFrame:
    """The predicted language of every text.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``lang_pred`` and ``score``, the
    estimated probability. A null text and one without a letter get ``und`` and
    0, as does every text if ``machines`` is None, for want of labelled ones.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                known = batch.column("lettered").slice(row, len(texts)).to_numpy(zero_copy_only=False).astype(bool)
                names, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
                if machines:
                    language, chance = machines.predict(fold(texts))
                    names[known], score[known] = np.array(machines.languages, object)[language][known], chance[known]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(texts)), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", has_letter(F.col("text")).alias("lettered"))
    return columns.mapInArrow(identify, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by the checksum of their id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages of the whole document table, learned from three quarters of its labels."""
    docs = documents(spark, sf_dir)
    machines = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs, machines)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
