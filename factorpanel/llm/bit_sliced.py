"""Exact top rows by integer inner product from a bit-sliced index.

Components become integers, and the index keeps one bitmap over the rows for every bit of every
component. The score of all rows for a query is a sum of shifted bitmaps, made with and, or and
exclusive or alone. The best rows are then chosen from the highest bit of the score downwards, and
rows that tie at the boundary are settled by their ids.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.llm.blocks import nearest_in_blocks, usable_vectors

ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 16_384, 16_384
LARGEST = 2.0 ** 62


class BitSlicedIndex:
    """Bitmaps of the bits of an integer matrix; bit i of a bitmap belongs to row i."""

    def __init__(self, values: np.ndarray):
        self.values = values
        lifted = (values - values.min(initial=0)).T
        self.bits = max(1, int(lifted.max(initial=0)).bit_length())
        self.words = -(-len(values) // 64)
        planes = [self._bitmap(lifted >> bit & 1) for bit in range(self.bits)]
        self.slices = np.stack(planes, axis=1)  # component, bit, word
        self.rows = self._bitmap(np.ones((1, len(values)), np.int64))[0]

    def _bitmap(self, bits: np.ndarray) -> np.ndarray:
        packed = np.packbits(bits.astype(bool), axis=-1, bitorder="little")
        out = np.zeros((len(bits), self.words * 8), np.uint8)
        out[:, :packed.shape[1]] = packed
        return out.view(np.uint64)

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of the score's bits, lowest first, less a constant for all rows.

        A negative weight counts its size times the complement of the component.
        """
        columns: dict[int, list[np.ndarray]] = {}
        size = np.abs(query)
        flip = np.where(query < 0, ~np.uint64(0), np.uint64(0))[:, None, None]
        for shift in range(int(size.max(initial=0)).bit_length()):
            used = np.flatnonzero(size >> shift & 1)
            planes = self.slices[used] ^ flip[used]
            for bit in range(self.bits):
                columns.setdefault(shift + bit, []).append(planes[:, bit])
        out = []
        while columns:
            level = len(out)
            left = np.concatenate(columns.pop(level, [np.zeros((1, self.words), np.uint64)]))
            while len(left) > 1:
                # Three bitmaps of one weight make one of it and one of twice the weight.
                n = max(1, len(left) // 3)
                a, b = left[:n], left[n:2 * n]
                c = left[2 * n:3 * n] if len(left) > 2 else np.zeros_like(a)
                half = a ^ b
                columns.setdefault(level + 1, []).append((a & b) | (half & c))
                left = np.concatenate([half ^ c, left[3 * n:]])
            out.append(left[0] if len(left) else np.zeros(self.words, np.uint64))
        return out

    def top(self, query: np.ndarray, k: int, allowed: np.ndarray) -> np.ndarray:
        """The k allowed rows with the largest scores, the first of equal ones."""
        chosen, open_rows = np.zeros(self.words, np.uint64), allowed
        for plane in reversed(self.scores(query)):
            more = chosen | (open_rows & plane)
            n = int(np.bitwise_count(more).sum())
            if n > k:
                open_rows = open_rows & plane
            else:
                chosen, open_rows = more, open_rows & ~plane
                if n == k:
                    break
        unpack = lambda bitmap: np.flatnonzero(
            np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
        sure = unpack(chosen)
        return np.concatenate([sure, unpack(open_rows)[:k - len(sure)]])


def exact_scores(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of the rows with a query; an ``OverflowError`` if one does not fit a long."""
    most = np.abs(rows).max(initial=0) * np.abs(query).astype(float).sum()
    if most < LARGEST:
        return rows @ query
    return (rows.astype(object) @ query.astype(object)).astype(np.int64)


def top_rows(vectors: DataFrame, is_query: str, k: int = 10, scale: int = 1024,
             id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k rows with the largest integer inner product for each query, other than itself.

    Components count as ``floor(scale * x)``. ``is_query`` is a SQL condition on ``id``. Returns
    ``query_id, rank, vec_id, score``. Rows with a null id, or a null or empty vector, or one with
    null or non-finite components, take no part. A component of 2**62 and more after scaling is an
    error, and so is a score that does not fit a long.
    """
    too_large = F.raise_error(F.lit("A scaled vector component is 2**62 or more")).cast("long")
    whole = usable_vectors(vectors, id_column, vector_column).withColumn(
        "vector", F.transform("vector", lambda v: F.when(
            F.abs(v * scale) < LARGEST, F.floor(v * scale)).otherwise(too_large)))

    def search(ids, rows, query_ids, queries):
        out = [(np.empty(0, np.int64),) * 3]
        if len(ids) and len(queries):
            index = BitSlicedIndex(rows)
            for query_id, query in zip(query_ids, queries):
                allowed = index.rows.copy()
                for own in range(*np.searchsorted(ids, [query_id, query_id + 1])):
                    allowed[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
                best = index.top(query, k, allowed)
                out.append((np.full(len(best), query_id), ids[best],
                            exact_scores(rows[best], query)))
        return tuple(map(np.concatenate, zip(*out)))

    return nearest_in_blocks(whole, is_query, search, k, "long", ROWS_PER_BLOCK,
                             QUERIES_PER_BLOCK)
