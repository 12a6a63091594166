"""Power-of-two sequences rebuild every document's token ids exactly."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from factorpanel.llm.packing import binary_lengths, pack


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        return file.read()


def test_lengths_are_powers_of_two():
    assert binary_lengths(1, 8) == [1]
    assert binary_lengths(8, 8) == [8]
    assert binary_lengths(23, 8) == [8, 8, 4, 2, 1]


def test_pieces_rebuild_documents(spark, documents, tokenizer_json):
    texts = [None, "", " \n\t ", "One two  THREE's 42!!\n\nÉcole \x01 a\x01b", "<|endoftext|> x",
             "a\x1cb é ́x", "word " * 5000, "word " * 5000, "x" * 30000]
    rows = pack(documents(texts), tokenizer_json, 2, max_length=1024).collect()
    plain = Tokenizer.from_str(tokenizer_json)
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = [x for r in own for x in np.frombuffer(r["ids"], "<u4").tolist()]
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r["length"] for r in own] == binary_lengths(len(ids), 1024)
        assert {r["doc_tokens"] for r in own} == {len(ids)} and {r["offset"] for r in own} == {0}


def test_clashing_columns_and_empty_table(spark, tokenizer_json):
    docs = spark.createDataFrame([(None, "a b", 5, "k")], "doc_id long, text string, start int, k string")
    (row,) = [r for r in pack(docs, tokenizer_json, 2).collect() if r["length"] == 1]
    assert (row["doc_id"], row["k"], row["start"]) == (None, "k", 2)
    assert pack(docs.where("false"), tokenizer_json, 2).collect() == []


def test_a_tokenizer_that_keeps_spaces_is_refused(spark, documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        spaced = file.read()
    with pytest.raises(Exception, match="white space around a word"):
        pack(documents(["a b"]), spaced, 2).collect()
