"""Toxicity scores: exact neighbours, held-out accuracy and odd rows."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplake.llm.queries import document_toxicity
from shoplake.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity


def test_blocks_left_unread_hold_no_nearer_example():
    rng = np.random.default_rng(5)
    terms = np.arange(40, dtype=np.uint64)
    table = (rng.random((500, 40)) < 0.08) * rng.integers(1, 5, (500, 40))
    example, term = np.nonzero(table)
    model = ToxicityModel(terms, rng.uniform(1, 6, 40), [str(i) for i in range(500)], rng.integers(0, 2, 500), np.ones(500), example, term, table[example, term])
    dense = np.where(table > 0, 1 + np.log(np.maximum(table, 1)), 0) * model.idf
    dense /= np.maximum(np.sqrt((dense**2).sum(1)), 1e-9)[:, None]
    for _ in range(100):
        asked = np.unique(rng.integers(0, 40, 4))
        value = rng.uniform(0.1, 1, len(asked))
        found, cosines = model.nearest(asked, value)
        want = np.sort(dense[:, asked] @ value)[::-1][: model.neighbours]
        assert np.allclose(cosines, want[want > 0])
        assert np.allclose(dense[[int(model.keys[i]) for i in found]][:, asked] @ value, cosines)


def made_up(n):
    """Invented texts; every eighth has invented insults in varying forms."""
    rng = np.random.default_rng(n)
    words = ["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(300)]
    for i in range(n):
        text = list(rng.choice(words, 40))
        if i % 8 == 0:
            text[3:30:9] = ["Blorfik" + e for e in rng.choice(["", "en", "ast", "ou"], 3)]
        yield i, " ".join(text), int(i % 8 == 0)


def test_held_out_texts_and_odd_rows(spark):
    rows = list(made_up(900))
    labels = spark.createDataFrame([(i, t, "x") for i, _, t in rows if i % 3] + [(1, 0, "x"), (None, 1, "x"), (5, None, "x")], "doc_id long, toxic int, text string")
    docs = spark.createDataFrame([(i, t, "mine") for i, t, _ in rows] + [(None, None, "a"), (-1, "", "b"), (-2, "blorfik " * 30_000, "c")], "doc_id long, text string, evidence string")
    found = score_toxicity(docs, learn_toxicity(docs, labels)).collect()
    score = {r.doc_id: r.score for r in found}
    assert len(found) == 903
    assert all((score[i] >= 0.3) == bool(toxic) for i, _, toxic in rows)
    assert score[-2] > 0.3 > score[None] == score[-1]
    nearest = next(r for r in found if r.doc_id == 0).evidence
    assert len(nearest) == 3 and all(n.toxic and 0 < n.similarity <= 1.000001 for n in nearest)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert learn_toxicity(docs, labels) is None
    assert score_toxicity(docs, None).first().score == 0.0
    one = learn_toxicity(docs, spark.createDataFrame([(1, 1)], "doc_id long, toxic int"))
    assert 0 <= score_toxicity(docs, one).first().score <= 1
    assert score_toxicity(docs.limit(0), one).count() == 0


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_held_out_documents(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    found = document_toxicity(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    print(counts)
    assert counts[1, 1] > 0.8 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) < 0.02 * counts[0, 0]
