"""Cut tokenized documents into pieces of power-of-two length, each a training sequence of its own.

A document of n tokens becomes sequences of ``max_length`` tokens and then one for every set bit
of what is left, longest first. No sequence holds tokens of two documents and none needs padding.
Batches are made from sequences of equal length, which the ``length`` column groups.

Documents are tokenized where they are read: the job has no shuffle, and a lost task repeats only
its own files.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.llm.text import Slice, slices, spaced_words

CACHED_WORDS = 1_000_000
MARK = "\x01"
SPACE = np.zeros(256, bool)
SPACE[[10, 32]] = True


class WordTokenizer:
    """Token ids of texts, for tokenizers that drop white space and never join across it.

    Each distinct word is encoded once and remembered, up to ``CACHED_WORDS`` of them. The ids of all
    known words lie in one array, from which those of a text are gathered.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        parts = ["Two", "words,", "l'été", "42"]
        apart = [self._encode(word) for word in parts]
        for text in (" ".join(parts), "\n".join(parts), f" {'  '.join(parts)}\n"):
            if not np.array_equal(self._encode(text), np.concatenate(apart)):
                raise ValueError("this tokenizer's ids depend on the white space around a word")
        self.mark = self._encode(MARK)
        self.end_id = end_id
        self._forget()

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _forget(self) -> None:
        # Place 0 is the end of a document.
        self.places: dict[bytes, int] = {}
        self.ids, self.lengths = np.array([self.end_id], "<u4"), np.ones(1, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        ids, lengths = [self.ids], [self.lengths]
        # Many words in one call, told apart by a mark that none of them holds.
        texts = [word.decode() for word in words]
        plain = [text for text in texts if MARK not in text]
        marked = [text for text in texts if MARK in text]
        for i in range(0, len(plain), 1000):
            some = plain[i:i + 1000]
            found = self._encode(f" {MARK} ".join(some))
            cuts = np.flatnonzero(found == self.mark[0])
            if len(self.mark) == 1 and len(cuts) == len(some) - 1:
                ids.append(np.delete(found, cuts))
                lengths.append(np.diff(np.concatenate([[-1], cuts, [len(found)]])) - 1)
            else:
                each = [self._encode(text) for text in some]
                ids += each
                lengths.append(np.array([len(one) for one in each]))
        each = [self._encode(text) for text in marked]
        self.ids = np.concatenate(ids + each)
        self.lengths = np.concatenate([*lengths, np.array([len(one) for one in each], np.int64)])
        first = len(self.places) + 1
        self.places.update(zip((text.encode() for text in plain + marked),
                               range(first, first + len(words))))

    def encode(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a slice, an end after each, and the number of ids of each text."""
        words, rows = spaced_words(part, SPACE)
        distinct = words.dictionary.to_pylist()
        new = [word for word in distinct if word not in self.places]
        if len(self.places) + len(new) > CACHED_WORDS and self.places:
            self._forget()
            new = distinct
        if new:
            self._learn(new)
        known = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))
        texts = np.arange(len(part.starts))
        place = np.zeros(len(rows) + len(texts), np.int64)
        place[np.arange(len(rows)) + rows] = known[words.indices.to_numpy()]
        lengths = self.lengths[place]
        upto = np.cumsum(lengths)
        starts = (np.cumsum(self.lengths) - self.lengths)[place]
        ids = self.ids[np.repeat(starts - upto + lengths, lengths) + np.arange(upto[-1])]
        last = np.searchsorted(rows, texts, "right") + texts
        return ids, np.diff(upto[last], prepend=0)


_tokenizers: dict[tuple[str, int], WordTokenizer] = {}


def _tokenizer(tokenizer_json: str, end_id: int) -> WordTokenizer:
    """One tokenizer per Python worker, kept between tasks."""
    key = tokenizer_json, end_id
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(*key)
    return _tokenizers[key]


def binary_pieces(tokens: np.ndarray,
                  max_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and length of the pieces of documents of so many tokens, in their order."""
    whole, rest = np.divmod(tokens, max_length)
    document = np.repeat(np.arange(len(tokens)), whole)
    number = np.arange(len(document)) - np.repeat(np.cumsum(whole) - whole, whole)
    found = [(document, number * max_length, np.full(len(document), max_length))]
    for bit in range(max_length.bit_length() - 1):
        has = np.flatnonzero(rest >> bit & 1)
        start = whole[has] * max_length + (rest[has] >> bit + 1 << bit + 1)
        found.append((has, start, np.full(len(has), 1 << bit)))
    document, start, length = map(np.concatenate, zip(*found))
    order = np.lexsort((start, document))
    return document[order], start[order], length[order]


def binary_lengths(tokens: int, max_length: int) -> list[int]:
    """Lengths of the pieces of a document, longest first."""
    return binary_pieces(np.array([tokens]), max_length)[2].tolist()


def _piece_rows(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int,
                max_length: int) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
    tokenizer = _tokenizer(tokenizer_json, end_id)
    for batch in batches:
        for part in slices(batch.column("_text")):
            ids, tokens = tokenizer.encode(part)
            document, start, length = binary_pieces(tokens, max_length)
            # The pieces follow one another, so together they are the ids as they lie.
            ends = np.append(0, 4 * np.cumsum(length)).astype(np.int32)
            yield pa.record_batch({
                "_row": batch.column("_row").take(pa.array(part.first + document)),
                "start": start, "length": length, "doc_tokens": tokens[document],
                "ids": pa.BinaryArray.from_buffers(
                    pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(ids)])})


def pack(docs: DataFrame, tokenizer_json: str, end_id: int, text_column: str = "text",
         max_length: int = 4096) -> DataFrame:
    """Training sequences of all documents, one row each.

    ``max_length`` is a power of two. Returns the other columns of ``docs`` with ``start`` (tokens
    of the document before the piece), ``length``, ``doc_tokens``, ``ids`` (little-endian 32-bit
    integers), ``sequence_id`` (unique) and ``offset`` (always 0: a sequence is one piece). Input
    columns of these names are replaced. Every document ends with ``end_id``, so a null or empty
    text gives one sequence of one token. Repeated rows are packed each time they occur. The
    tokenizer must give a word the same ids whatever space stands around it; others fail.
    """
    if max_length & (max_length - 1) or max_length < 1:
        raise ValueError("max_length must be a power of two")
    new = ("start", "length", "doc_tokens", "ids", "sequence_id", "offset")
    row = F.struct(*[c for c in docs.columns if c not in (*new, text_column)])
    rows = docs.select(F.col(text_column).alias("_text"), row.alias("_row"))
    kind = rows.schema["_row"].dataType.simpleString()
    return (rows.mapInArrow(
        lambda batches: _piece_rows(batches, tokenizer_json, end_id, max_length),
        f"_row {kind}, start long, length long, doc_tokens long, ids binary")
        .select("_row.*", "start", "length", "doc_tokens", "ids",
                F.monotonically_increasing_id().alias("sequence_id"),
                F.lit(0).cast("long").alias("offset")))
