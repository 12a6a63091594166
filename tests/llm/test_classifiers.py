"""Classifiers on made-up documents and by held-out accuracy on the labelled tables."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorpanel.llm import jobs, line_quality, toxicity


def accuracy(scores, labels, column):
    rows = scores.where("held_out").join(labels.where(F.col(column).isNotNull()), "doc_id")
    return rows.agg(F.avg((F.col("predicted") == F.col(column)).cast("double"))).first()[0]


@pytest.mark.parametrize("job,column,least", [(jobs.document_quality, "quality", 0.97),
                                              (jobs.document_toxicity, "toxic", 0.93)])
def test_held_out_accuracy(spark, sf_mid, job, column, least):
    folder = f"{sf_mid.rsplit('/', 1)[0]}/sf0.1"
    scores = job(spark, folder).cache()
    assert scores.where("score between 0 and 1").count() == scores.count() == 10000
    assert accuracy(scores, spark.read.parquet(f"{folder}/labels.parquet"), column) >= least


def test_marginals_match_enumeration():
    rng = np.random.default_rng(2)
    rows = np.array([0, 0, 0, 0, 1, 2, 2])
    x = rng.standard_normal((7, 3))
    field = line_quality.LineField(np.zeros(3), np.ones(3), rng.standard_normal(3),
                                   rng.standard_normal((2, 2)))
    good, pairs = field.marginals(x, rows)
    lean = x @ field.weights / 2
    for doc in range(3):
        at = np.flatnonzero(rows == doc)
        total, ones, both = 0.0, np.zeros(len(at)), np.zeros((len(at), 2, 2))
        for labels in itertools.product((0, 1), repeat=len(at)):
            weight = np.exp(sum((2 * l - 1) * lean[i] for l, i in zip(labels, at))
                            + sum(field.moves[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            ones += weight * np.array(labels)
            for i in range(1, len(at)):
                both[i, labels[i - 1], labels[i]] += weight
        assert good[at] == pytest.approx(ones / total)
        assert pairs[at] == pytest.approx(both / total)


def test_odd_rows(spark, documents):
    texts = [None, "", "\n\n", "x", "!" * 5000, "plain words in a line\n" * 300, "plain", "plain"]
    docs = documents(texts).withColumn("score", F.lit("own"))
    labels = spark.createDataFrame(
        [(3, 1, 0), (4, 0, 1), (5, 1, 0), (6, None, None), (None, 1, 1), (5, 1, 0)],
        "doc_id long, quality int, toxic int")
    for with_score, model in (
            (line_quality.with_quality, line_quality.train(docs, labels)),
            (line_quality.with_quality, line_quality.train(docs, labels.where("false"))),
            (toxicity.with_toxicity, toxicity.train(docs, labels)),
            (toxicity.with_toxicity, toxicity.train(docs, labels.where("false")))):
        scores = [r["score"] for r in with_score(docs, model).collect()]
        assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)
        assert with_score(docs.where("false"), model).collect() == []


def test_toxic_stems_count_more_than_copies(spark, documents):
    """Made-up words: 'zog' forms appear only in toxic texts, one copied text has no such word."""
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(list("abcdeilmnorst"), 4))
    plain = [" ".join(word() for _ in range(40)) for _ in range(300)]
    toxic = [" ".join("zog" + word()[:2] if rng.random() < 0.1 else word() for _ in range(40))
             for _ in range(100)]
    copied = [" ".join(word() for _ in range(40))] * 60
    texts = plain + toxic + copied
    labels = spark.createDataFrame(
        [(i, int(i >= 300)) for i in range(460)], "doc_id long, toxic int")
    model = toxicity.train(documents(texts), labels)
    new = documents(["abed zogxy " + plain[0], "zogab zogcd tree", plain[1][:90], "mild words"])
    scores = [r["score"] for r in toxicity.with_toxicity(new, model).orderBy("doc_id").collect()]
    assert min(scores[:2]) > max(scores[2:])
