"""The jobs over whole tables: one result per row, and figures recomputed in Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from factorpanel.llm import jobs


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    return {r["doc_id"]: r["text"] for r in
            spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}


def test_packed_digest(spark, odd_dir, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        tokenizer = Tokenizer.from_str(file.read())
    rows = jobs.packed_documents(spark, odd_dir).where("doc_id < 100").collect()
    for r in rows:
        ids = np.array(tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
                       + [2], "<u4")
        assert r["doc_tokens"] == len(ids)
        assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes())


def test_one_row_per_document(spark, odd_dir):
    n = spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    for job in (jobs.document_repeats, jobs.document_licences, jobs.document_classes,
                jobs.piece_ids):
        assert job(spark, odd_dir).count() == n
    pieces = jobs.piece_ids(spark, odd_dir)
    assert pieces.where("not round_trip").count() == 0
    licences = jobs.document_licences(spark, odd_dir)
    assert licences.where("size(licences) > 0").count() > 0


def test_neighbour_recall(spark, sf_small):
    folder = f"{sf_small.rsplit('/', 1)[0]}/sf0.1"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").collect()
    x = np.array([r["embedding"] for r in rows], float)
    ids = np.array([r["vec_id"] for r in rows])
    found: dict = {}
    for r in jobs.nearest_vectors(spark, folder).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    hits = 0
    for q in found:
        scores = x @ x[ids == q][0]
        scores[ids == q] = -9
        hits += len(found[q] & set(ids[np.argsort(-scores)[:20]].tolist()))
    assert len(found) == (ids % 20 == 0).sum() and hits >= 0.9 * 20 * len(found)
