"""Piece ids against the sentencepiece library itself, and round trips."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from factorpanel.llm.pieces import PieceTokenizer, decode, encode

TEXTS = ["", " ", "a", "Hello  world", " leading and trailing  ", "line\nbreak\n\n tab\t!",
         "ünïcödé 你好 🙂 ▁ mark", "aaaaaaaaaaaaaaaaaaaa", "</s> <s> <0x41>", "x" * 3000]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def unigram_model() -> bytes:
    """A small unigram model written by hand for this test."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type = 1
    proto.trainer_spec.byte_fallback = True
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.remove_extra_whitespaces = False
    pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3)]
    pieces += [(f"<0x{b:02X}>", 0, 6) for b in range(256)]
    pieces += [("▁", -3.1, 1), ("▁the", -2.3, 1), ("th", -3.7, 1), ("e", -3.3, 1),
               ("he", -4.1, 1), ("t", -5.2, 1), ("h", -5.9, 1), ("▁t", -4.9, 1)]
    for piece, score, kind in pieces:
        proto.pieces.add(piece=piece, score=score, type=kind)
    return proto.SerializeToString()


def test_same_ids_and_text_as_the_library(spark, documents, model, sf_small):
    own, library = PieceTokenizer(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choice("ab  \n'é.T") for _ in range(60)) for _ in range(200)]
    texts += [r["text"] for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    for text, ids in zip(texts, own.encode(texts)):
        assert ids.tolist() == library.encode(text), text
        assert own.decode(ids) == library.decode(ids.tolist())


def test_unigram_model():
    model = unigram_model()
    own, library = PieceTokenizer(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in ["the", "the the hethe", "t h e", "tea the", "thethe  th", "é the"]:
        (ids,) = own.encode([text])
        assert ids.tolist() == library.encode(text), text


def test_round_trip_of_a_table(documents, model):
    docs = documents([None, *TEXTS[:6], *TEXTS[7:], "twice", "twice"]).withColumnRenamed("lang", "ids")
    encoded = encode(docs, model)
    assert encoded.columns == ["doc_id", "source", "n_chars", "ids"]
    back = {r["doc_id"]: r["text"] for r in decode(encoded, model).collect()}
    assert back == {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert encode(docs.where("false"), model).collect() == []
