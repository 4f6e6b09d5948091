"""The learned quality model: held-out accuracy on made-up texts and on the labelled documents."""

import numpy as np
import pytest

from segmint.llm import quality_model
from test_corpus_jobs import made_up_documents

SCHEMA = "doc_id long, text string, label int, Score string"


@pytest.fixture(scope="module")
def labelled():
    good = [row[1] for row in made_up_documents()[:300]]
    # made-up junk: a mark after every word, or one word over and over
    junk = [" ".join(f"{w}#$" for w in text.split()) if i % 2 else " ".join([text.split()[0]] * 50) for i, text in enumerate(good)]
    return [(i, text, label, "x") for i, (text, label) in enumerate(
        pair for texts in zip(good, junk) for pair in zip(texts, (1, 0)))]


def test_texts_that_were_not_learned_are_told_apart(spark, labelled):
    odd = [(-1, None, None, None), (-2, "", None, "x"), (-3, "the house " * 20_000, 1, "x"), labelled[0]]
    weights = quality_model.learn_quality(spark.createDataFrame([*labelled[:300], *odd[:2]], SCHEMA))
    assert np.count_nonzero(weights) < len(weights) / 10
    scored = quality_model.score_quality(spark.createDataFrame([*labelled[300:], *odd], SCHEMA), weights)
    assert scored.columns == ["doc_id", "text", "label", "score"]
    scores = [(r.doc_id, r.label, r.score) for r in scored.collect()]
    assert len(scores) == 304 and all(0 <= score <= 1 for *_, score in scores)
    assert all((score > 0.5) == bool(label) for number, label, score in scores if number >= 300)
    empty = {score for number, _, score in scores if number in (-1, -2)}
    assert len(empty) == 1


def test_nothing_learned_and_nothing_to_score(spark, labelled):
    none = spark.createDataFrame([], SCHEMA)
    weights = quality_model.learn_quality(none)
    assert {r.score for r in quality_model.score_quality(spark.createDataFrame(labelled[:3], SCHEMA), weights).collect()} == {0.5}
    assert quality_model.score_quality(none, weights).count() == 0


def test_vectors_are_counted_n_grams():
    places, values = quality_model.NgramHasher().vector(b"one two one two, one")
    assert places[-1] == quality_model.PLACES - 1 and values[-1] == 1
    assert np.isclose((values[:-1] ** 2).sum(), 1)
    assert (np.diff(places) > 0).all()


def test_held_out_documents(spark, sf001):
    found = quality_model.document_quality(spark, sf001)
    assert found.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    assert found.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    judged = found.join(labels, "doc_id").where("held_out").collect()
    right = [r.predicted == r.quality for r in judged]
    assert len(right) > 50 and np.mean(right) > 0.95
    assert all((r.score >= 0.7) == bool(r.predicted) for r in judged)
