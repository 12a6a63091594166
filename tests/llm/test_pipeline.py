"""The whole pipeline on a small corpus, stage by stage."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf_small), "stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] == counts[4] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_odd_documents(spark, documents, odd_dir):
    docs = documents([None, "", "some words in a row", (None, "x"), (None, "x")])
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, odd_dir), "stage")
    assert docs.where("length < 1").count() == 0


def test_passages_of_fifty_words_leave_unlike_documents(spark, documents, odd_dir):
    """Invented documents that are unlike but for a passage of 50 words which pairs of them share."""
    rng = random.Random(7)

    def words(n):
        return ["".join(rng.choices("abcdeilmnorst", k=rng.randint(3, 8))) for _ in range(n)]

    passages = [words(50) for _ in range(20)]
    texts = [" ".join(words(rng.randint(80, 150)) + passages[i % 20] + words(90)) for i in range(40)]
    drop_repeats = dict(corpus_pipeline.STAGES)["repeated passages"]
    kept = drop_repeats(spark, documents(texts), odd_dir).collect()
    assert len(kept) == 40
    for row in kept:
        own = passages[row["doc_id"] % 20]
        assert " ".join(own[2:-2]) not in row["text"]
        # Nothing but the passage goes.
        assert len(row["text"]) >= len(texts[row["doc_id"]]) - len(" ".join(own)) - 4
