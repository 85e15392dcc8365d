"""Language prediction: features against plain counting, odd rows and held-out accuracy."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ordervault.llm import language_id


def test_features_of_blocks_and_batches_are_those_of_single_texts(monkeypatch):
    texts = ["Ab, c!", "", "  x  ", "é1é", "long " * 40]
    alone = [Counter(int(f) for feature, _ in language_id.features(language_id.fold(pa.array([t], pa.large_string()))) for f in feature) for t in texts]
    assert [sum(c.values()) for c in alone[:4]] == [5 + 4 + 3, 0, 2 + 1, 5 + 4 + 3]
    monkeypatch.setattr(language_id, "BLOCK", 7)
    together = [Counter() for _ in texts]
    for feature, text in language_id.features(language_id.fold(pa.array(texts, pa.large_string()))):
        for f, t in zip(feature, text, strict=True):
            together[t][int(f)] += 1
    assert together == alone


def test_machine_separates_and_weighs_small_classes():
    draw = np.random.default_rng(1)
    x = np.hstack([np.vstack([draw.normal(0, 0.3, (300, 2)), draw.normal(2, 0.3, (6, 2))]), np.ones((306, 1))])
    positive = np.arange(306) >= 300
    margin = x @ language_id.support_vector_machine(x, positive)
    assert ((margin > 0) == positive).all()
    slope, shift = language_id.logistic_curve(margin, positive)
    assert slope > 0 and slope * margin[positive].min() + shift > slope * margin[~positive].max() + shift


# Words made up for the test; each language has its own, and relatives share some.
VOCABULARY = {"de": "und nicht gross hier", "nl": "en niet groot hier", "fr": "est grand pas ici", "es": "es grande no aqui", "xx": "qo zuq wox qi"}


def rows_of(n, seed):
    draw = np.random.default_rng(seed)
    return [(lang, " ".join(draw.choice(words.split(), 12))) for lang, words in VOCABULARY.items() for _ in range(n)]


def test_odd_rows_and_unseen_texts(spark):
    labelled = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(rows_of(40, 1))] + [(900, None, "de"), (901, "12 !", "fr"), (902, "und", None)],
                                     "doc_id long, text string, lang string")
    machines = language_id.fit_languages(labelled)
    assert machines.languages == sorted(VOCABULARY) and len(machines.pairs) == 2
    new = rows_of(20, 2)
    odd = [(None, "und nicht"), (500, None), (501, ""), (502, "42 +-*"), (503, "und nicht gross"), (503, "und nicht gross"), (504, "est grand pas " * 100_000)]
    docs = spark.createDataFrame([(i, t, 1) for i, (_, t) in enumerate(new)] + [(*r, 1) for r in odd], "doc_id long, text string, score int")
    found = language_id.identify_languages(docs, machines).collect()
    assert len(found) == len(new) + len(odd)
    by_id = {r["doc_id"]: r for r in found}
    assert np.mean([by_id[i]["lang_pred"] == lang for i, (lang, _) in enumerate(new)]) >= 0.97
    assert [by_id[i]["lang_pred"] for i in (None, 500, 501, 502, 503, 504)] == ["de", "und", "und", "und", "de", "fr"]
    assert all(0 <= r["score"] <= 1 for r in found)


def test_empty_and_unlabelled_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language_id.fit_languages(empty) is None
    assert language_id.identify_languages(empty, None).count() == 0
    one = spark.createDataFrame([(1, "some words", "en")], empty.schema)
    assert language_id.identify_languages(one, None).first()["lang_pred"] == "und"
    only = language_id.identify_languages(one, language_id.fit_languages(one)).first()
    assert (only["lang_pred"], only["score"]) == ("en", 1.0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_accuracy(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    labels = spark.read.parquet(f"{path}/documents.parquet").where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
    rows = language_id.document_languages(spark, path).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 100 and np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.99
