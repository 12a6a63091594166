"""Search a vector table in bounded blocks of rows and queries.

Rows are dealt evenly over blocks by a hash, so equal vectors, however many there are, spread over
all of them. Every pair of a row block and a query block is one group that a task can hold.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` of the rows whose id and vector are given and all finite."""
    x = F.col(vector_column)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v)
                      & (F.abs(v.cast("double")) < F.lit(float("inf"))))
    return vectors.where(F.col(id_column).isNotNull() & (F.size(x) > 0) & finite).select(
        F.col(id_column).cast("long").alias("id"), x.cast("array<double>").alias("vector"))


def as_matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray],
                  tuple[np.ndarray, np.ndarray, np.ndarray]]


def nearest_in_blocks(vectors: DataFrame, is_query: str, search: Search, k: int,
                      score_type: str, rows_per_block: int, queries_per_block: int) -> DataFrame:
    """The k best rows of each query: ``query_id, rank, vec_id, score``.

    ``vectors`` comes from ``usable_vectors``. ``search`` gets ids and vectors of the rows of a
    block, sorted by id, then of the queries, and returns query ids, row ids and scores with at
    least the k best of the block. Only vectors of one length are compared. Equal scores rank by
    the smaller id. A row that occurs twice is found twice; a repeated query is answered once.
    """
    counts = vectors.agg(F.count("*").alias("n"), F.count(F.when(F.expr(is_query), 1)).alias("q")).first()
    row_blocks = -(-max(counts["n"], 1) // rows_per_block)
    query_blocks = -(-max(counts["q"], 1) // queries_per_block)
    dealt = F.xxhash64("id", "vector")
    size = F.size("vector").alias("size")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = vectors.select(
        size, F.pmod(dealt, F.lit(row_blocks)).cast("int").alias("row_block"),
        every(query_blocks).alias("query_block"), F.lit(False).alias("query"), "id", "vector")
    queries = vectors.where(is_query).dropDuplicates(["id"]).select(
        size, every(row_blocks).alias("row_block"),
        F.pmod(dealt, F.lit(query_blocks)).cast("int").alias("query_block"),
        F.lit(True).alias("query"), "id", "vector")

    def block(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        asked = table.column("query").to_numpy()
        ids, matrix = table.column("id").to_numpy(), as_matrix(table.column("vector"))
        found = search(ids[~asked], matrix[~asked], ids[asked], matrix[asked])
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    found = rows.unionByName(queries).groupBy("size", "row_block", "query_block").applyInArrow(
        block, f"query_id long, vec_id long, score {score_type}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
