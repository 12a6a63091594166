"""Approximate nearest neighbours by inner product with multi-index hashing.

Vectors become binary codes: the signs of their coordinates after a rotation learned from a
bounded sample. A code is cut into substrings and each substring has its own table. If two codes
differ in at most r of their bits, then some substring differs in at most its share of r, so
probing every table within its share finds every code within r. What is found is ranked by the
exact inner product. The radius is the one that holds ``RECALL`` of the true neighbours in the
sample; a full table is denser than its sample, so its neighbours lie closer still.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.llm.blocks import nearest_in_blocks, usable_vectors

SAMPLE_ROWS = 4096
BITS, SUBSTRING_BITS = 64, 16
RECALL = 0.98
ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 16_384, 16_384


def _lengthened(x: np.ndarray, longest: float) -> np.ndarray:
    """Give all vectors the length ``longest`` in one more dimension, so that angles order them as
    inner products with any query do."""
    rest = np.sqrt(np.maximum(longest ** 2 - (x ** 2).sum(1), 0))
    return np.column_stack([x, rest])


@dataclass
class Codes:
    """A learned rotation, the search radius in bits, and the greatest length of a vector."""

    rotation: np.ndarray
    radius: int
    longest: float

    def of_rows(self, x: np.ndarray) -> np.ndarray:
        return self._signs(_lengthened(x, self.longest))

    def of_queries(self, x: np.ndarray) -> np.ndarray:
        return self._signs(np.column_stack([x, np.zeros(len(x))]))

    def _signs(self, x: np.ndarray) -> np.ndarray:
        return np.packbits(x @ self.rotation > 0, axis=1).view(np.uint64).ravel()


def learn_codes(sample: np.ndarray, longest: float, k: int, rounds: int = 30) -> Codes:
    """Turn axes until the signs of the sample lie close to its coordinates."""
    rng = np.random.default_rng(0)
    x = _lengthened(sample, longest)
    width = x.shape[1]
    blocks = []
    for _ in range(-(-BITS // width)):
        turn = np.linalg.qr(rng.standard_normal((width, width)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(x.T @ np.where(x @ turn > 0, 1.0, -1.0))
            turn = left @ right
        blocks.append(turn)
    codes = Codes(np.column_stack(blocks)[:, :BITS], BITS, longest)
    asked = sample[:min(len(sample), 512)]
    scores = asked @ sample.T
    scores[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :max(1, min(k, len(sample) - 1))]
    apart = np.bitwise_count(codes.of_queries(asked)[:, None] ^ codes.of_rows(sample)[best])
    codes.radius = int(np.ceil(np.quantile(apart, RECALL)))
    return codes


class SubstringTables:
    """One table per substring of the codes: its distinct values and the rows that hold each."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.tables = []
        for shift in range(0, BITS, SUBSTRING_BITS):
            part = self._part(codes, shift)
            order = np.argsort(part, kind="stable")
            values, starts = np.unique(part[order], return_index=True)
            self.tables.append((shift, values, order, np.append(starts, len(order))))

    @staticmethod
    def _part(codes, shift: int):
        return (codes >> np.uint64(shift)) & np.uint64((1 << SUBSTRING_BITS) - 1)

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Rows whose codes differ from ``code`` in at most ``radius`` bits."""
        hit = np.zeros(len(self.codes), bool)
        for i, (shift, values, order, starts) in enumerate(self.tables):
            share = (radius - i) // len(self.tables)
            near = np.bitwise_count(values ^ self._part(code, shift)) <= share
            hit[order[np.repeat(near, np.diff(starts))]] = True
        rows = np.flatnonzero(hit)
        return rows[np.bitwise_count(self.codes[rows] ^ code) <= radius]


def nearest(vectors: DataFrame, is_query: str, k: int = 20, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The k rows with the largest inner product found for each query, other than itself.

    ``is_query`` is a SQL condition on ``id``. Returns ``query_id, rank, vec_id, score``. Rows with a
    null id, or a null, empty or zero vector, or one with null or non-finite components, take no
    part. Where fewer than k rows of a block lie within the radius, the whole block is ranked.
    """
    usable = usable_vectors(vectors, id_column, vector_column).where(
        F.exists("vector", lambda v: v != 0))
    square = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)
    sizes = {r["size"]: r["longest"] ** 0.5 for r in usable.groupBy(
        F.size("vector").alias("size")).agg(F.max(square).alias("longest")).collect()}
    learned = {}
    for size, longest in sizes.items():
        sample = usable.where(F.size("vector") == size).orderBy(
            F.xxhash64("id", "vector")).limit(SAMPLE_ROWS).select("vector").collect()
        learned[size] = learn_codes(np.array([r["vector"] for r in sample]), longest, k)

    def search(ids, rows, query_ids, queries):
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(ids) and len(queries):
            codes = learned[rows.shape[1]]
            tables = SubstringTables(codes.of_rows(rows))
            for query_id, query, code in zip(query_ids, queries, codes.of_queries(queries)):
                near = tables.within(code, codes.radius)
                near = near[ids[near] != query_id]
                if len(near) < k:
                    near = np.flatnonzero(ids != query_id)
                scores = (rows[near] * query).sum(1)
                best = np.lexsort((ids[near], -scores))[:k]
                out.append((np.full(len(best), query_id), ids[near][best], scores[best]))
        return tuple(map(np.concatenate, zip(*out)))

    return nearest_in_blocks(usable, is_query, search, k, "double", ROWS_PER_BLOCK,
                             QUERIES_PER_BLOCK)
