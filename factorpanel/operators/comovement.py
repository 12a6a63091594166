"""Which instruments move alike: correlations of daily returns over the days that two share.

Each pair has its own common days, so no summary of one series alone can give its correlation.
Instead the instruments are dealt to blocks, and each pair of blocks is one task: matrix products
give the sums of all its pairs, tile by tile. A task holds two blocks' histories, whatever the number
of instruments, and hands on only the best peers it found. Every history goes to as many tasks as
there are blocks, so there are no more of them than give all workers something to do, until a block
reaches the size that a task can hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 128  # instruments of a tile, and of the smallest blocks
MOST_IN_BLOCK = 4096  # instruments; a task holds two blocks and the correlations between them
ENOUGH_BLOCKS = 12  # 78 pairs of blocks
FOUND = "ticker string, peer string, correlation double, common_days long"


def correlations(first: tuple[np.ndarray, np.ndarray], second: tuple[np.ndarray, np.ndarray],
                 least_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of each row of ``first`` with each of ``second``, and their common days.

    Both are a matrix of values (0 where there is none) and one of ones where there is a value.
    Pairs with too few common days, or with no variation on one side, get NaN.
    """
    (x, in_x), (y, in_y) = first, second
    days = in_x @ in_y.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_x, sum_y = x @ in_y.T, in_x @ y.T
        squares_x, squares_y = (x * x) @ in_y.T, in_x @ (y * y).T
        spread_x = squares_x - sum_x ** 2 / days
        spread_y = squares_y - sum_y ** 2 / days
        # Equal values leave nothing but rounding errors.
        varied = (spread_x > 1e-12 * squares_x) & (spread_y > 1e-12 * squares_y)
        value = (x @ y.T - sum_x * sum_y / days) / np.sqrt(spread_x * spread_y)
    return np.where(varied & (days >= least_days), np.clip(value, -1, 1), np.nan), days


def _tile(days: list[np.ndarray], values: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Series as a matrix of values around their mean, and one of ones where there is a value."""
    tile, known = np.zeros((2, len(days), width))
    for row, (day, value) in enumerate(zip(days, values)):
        tile[row, day] = value - value.mean()  # smaller numbers round less
        known[row, day] = 1
    return tile, known


def _best_of_blocks(rows: pa.Table, least_days: int, peers: int) -> pa.Table:
    """The best peers of each instrument of two blocks within the other block."""
    rows = rows.combine_chunks()
    names = np.array(rows.column("ticker").to_pylist(), object)
    in_order = np.argsort(np.argsort(names.astype(str)))
    lists = rows.column("days").combine_chunks()
    ends = np.cumsum(lists.value_lengths().to_numpy())[:-1]
    all_days, day = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    days = np.split(day, ends)
    values = np.split(rows.column("values").combine_chunks().flatten().to_numpy(), ends)

    block = rows.column("block").to_numpy()
    one = np.flatnonzero(block == block.min())
    other = np.flatnonzero(block == block.max())
    value = np.empty((len(one), len(other)))
    common = np.empty(value.shape, np.int32)
    for i in range(0, len(one), BLOCK):
        first = _tile(*([s[k] for k in one[i:i + BLOCK]] for s in (days, values)), len(all_days))
        for j in range(0, len(other), BLOCK):
            second = _tile(*([s[k] for k in other[j:j + BLOCK]] for s in (days, values)),
                           len(all_days))
            tile = np.s_[i:i + BLOCK, j:j + BLOCK]
            value[tile], common[tile] = correlations(first, second, least_days)
    value[np.isnan(value) | (one[:, None] == other)] = -np.inf

    found = []
    sides = [(one, other, value, common)]
    if block.min() < block.max():
        sides.append((other, one, value.T, common.T))
    for own, theirs, value, common in sides:
        for i, name in enumerate(names[own]):
            least = np.partition(value[i], -peers)[-peers] if len(theirs) > peers else -np.inf
            able = np.flatnonzero((value[i] >= least) & (value[i] > -np.inf))
            best = able[np.lexsort((in_order[theirs[able]], -value[i, able]))[:peers]]
            found += [(name, names[theirs[j]], value[i, j], int(common[i, j])) for j in best]
    columns = list(zip(*found)) or [[], [], [], []]
    return pa.table([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()),
                     pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.int64())],
                    ["ticker", "peer", "correlation", "common_days"])


def count_blocks(tickers: int, block: int = BLOCK) -> int:
    """Blocks to deal so many tickers to: ``block`` in each, more rather than many blocks."""
    return max(1, min(-(-tickers // block), ENOUGH_BLOCKS), -(-tickers // MOST_IN_BLOCK))


def nearest_peers(returns: DataFrame, peers: int = 5, least_days: int = 60,
                  block: int = BLOCK) -> DataFrame:
    """Each ticker's ``peers`` most correlated others: ``peer_rank``, ``correlation``, ``common_days``.

    ``returns`` has ``ticker``, ``date`` and ``value``, at most one row a day; nulls don't count. Two
    tickers compare if they share ``least_days`` days and neither's values are all equal on them.
    Ties go to the first peer by name; fewer rows come where fewer tickers compare.
    """
    series = returns.dropna().groupBy("ticker").agg(F.collect_list(F.struct(
        F.unix_date("date").alias("day"), "value")).alias("series")).select(
            "ticker", F.col("series.day").alias("days"), F.col("series.value").alias("values"))
    blocks = count_blocks(returns.select("ticker").distinct().count(), block)
    own = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    pairs = (series.withColumn("block", own)
             .withColumn("_with", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .withColumns({"_a": F.least("block", "_with"), "_b": F.greatest("block", "_with")}))
    found = pairs.groupBy("_a", "_b").applyInArrow(
        lambda rows: _best_of_blocks(rows, least_days, peers), FOUND)
    rank = F.row_number().over(
        Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer"))
    return found.withColumn("peer_rank", rank).where(F.col("peer_rank") <= peers).select(
        "ticker", "peer_rank", "peer", "correlation", "common_days")
