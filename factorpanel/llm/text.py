"""Texts as byte arrays: bounded slices of a column, words, and hashes of any byte range.

Everything works on whole texts. A slice holds whole texts of about ``SLICE_BYTES`` together (a
longer text makes a slice of its own), so the memory a task needs follows the longest text and
never the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.session import new_output_dir

SLICE_BYTES = 1 << 20
NO_ID = -(1 << 63)


def row_key(id_column: str, text_column: str) -> list[Column]:
    """Two columns that name a row: its id and a hash of its text.

    Rows that repeat both are copies of one another and get the same results, so joins on this
    key stay right when ids repeat or are null.
    """
    return [F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("_id"),
            F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).alias("_fp")]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    Later steps then start from files that any executor can read, however often they use them.
    """
    spark: SparkSession = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@dataclass
class Slice:
    """Rows ``first`` to ``last`` (exclusive) of a batch; row i spans ``starts[i]:ends[i]``."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices of whole texts; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    n = len(texts)
    if n == 0:
        return
    binary = texts.cast(pa.large_binary())
    if binary.null_count:
        binary = binary.fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary.offset:binary.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(n, max(last, first + 1))
        low, high = offsets[first], offsets[last]
        edges = offsets[first:last + 1] - low
        yield Slice(first, last, data[low:high], edges[:-1], edges[1:])
        first = last


class RangeHash:
    """Hashes of byte ranges, equal for equal bytes wherever they stand.

    A polynomial in an odd base over random 64-bit values of the bytes, modulo 2**64: one running
    sum gives the hash of every range.
    """

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self.values = rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.base = int(rng.integers(1 << 40, 1 << 62)) * 8 + 3
        self.powers = self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            size = max(n, 2 * len(self.powers), 1 << 16)
            for name, base in (("powers", self.base), ("inverse", pow(self.base, -1, 1 << 64))):
                table = np.full(size, base % (1 << 64), np.uint64)
                table[0] = 1
                setattr(self, name, np.cumprod(table, dtype=np.uint64))

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums for ``ranges``; one entry more than there are bytes."""
        self._grow(len(data) + 1)
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=out[1:])
        return out

    def ranges(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((sums[ends] - sums[starts]) * self.inverse[starts])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _word_bytes() -> np.ndarray:
    table = np.zeros(256, bool)
    for c in b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_":
        table[c] = True
    table[128:] = True
    return table


WORD_BYTE = _word_bytes()
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WORD_HASH = RangeHash(11)


def words(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word of a slice, the row it stands in and its first byte, in text order.

    Words are runs of letters, digits, underscores and non-ASCII characters; ASCII letters count
    in lower case. Words never cross texts.
    """
    inside = np.zeros(len(part.data) + 2, bool)
    inside[1:-1] = WORD_BYTE[part.data]
    edge = inside[1:] != inside[:-1]
    starts = edge & inside[1:]
    ends = edge & inside[:-1]
    # A text that begins or ends inside a run of word bytes cuts the run.
    cut = part.starts[(part.starts > 0) & (part.starts < len(part.data))]
    cut = np.unique(cut[inside[cut] & inside[cut + 1]])
    starts[cut] = True
    ends[cut] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    hashes = WORD_HASH.ranges(WORD_HASH.sums(LOWER[part.data]), starts, ends)
    rows = np.searchsorted(part.ends, starts, "right")
    return hashes, rows, starts


def spaced_words(part: Slice, space: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words between the bytes that ``space`` marks, and the row each stands in, in text order.

    Words come as a dictionary of distinct ones (bytes as written) with a number for each place.
    """
    inside = ~space[part.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = part.starts[part.starts < len(part.data)]
    begins[edges] = inside[edges]
    rows = np.searchsorted(part.ends, np.flatnonzero(begins), "right")
    letters = part.data[inside]
    offsets = np.append(np.flatnonzero(begins[inside]), len(letters))
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words.dictionary_encode(), rows


def labelled_sample(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str,
                    label_column: str, most: int) -> DataFrame:
    """Text and label of at most ``most`` documents, chosen by a hash of their ids.

    The chosen labels are few by construction, so they travel to the documents.
    """
    chosen = (labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
              .select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("label"))
              .dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(most))
    return stored(
        docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text"))
        .join(F.broadcast(chosen), "_id"), "labelled-sample")


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve for label y (0 or 1) over x, by Newton's method.

    A little pull towards zero keeps the slope finite for labels that x tells apart fully. With
    no examples of one label the curve is flat.
    """
    slope, offset = 0.0, 0.0
    if len(y) == 0:
        return slope, offset
    inputs = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        gradient = inputs.T @ (p - y) + 1e-2 * weights
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        move = np.linalg.solve(curve, gradient)
        weights = weights - move * min(1, 5 / max(np.abs(move).max(), 1e-12))
    return float(weights[0]), float(weights[1])


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
