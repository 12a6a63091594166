"""Approximate cross-section statistics for monitoring and quick bucketing.

Exact per-date quantiles sort every row of a date in one task. The approximate forms aggregate a
small sketch per date instead (partial sketches are merged after the shuffle, so only sketches
cross the network) and then attach the few cut points of each date back to its rows. The
checkpoint folder must be set (``factorpanel.session.work_dir`` sets one in local mode).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorpanel.functions.panel import DEFAULT_PANEL, Panel, col

# Accuracy of percentile sketches: rank error at most about 1/accuracy of a date's rows.
DEFAULT_ACCURACY = 10_000


def approx_cut_points(df: DataFrame, x: str, q: int = 5, accuracy: int = DEFAULT_ACCURACY,
                      panel: Panel = DEFAULT_PANEL) -> DataFrame:
    """Per date, the ``q - 1`` approximate quantiles ``1/q .. (q-1)/q`` of ``x`` (nulls skipped)."""
    if q < 2:
        raise ValueError(f"need at least two buckets, got {q}")
    probs = [j / q for j in range(1, q)]
    return df.groupBy(panel.date).agg(
        F.percentile_approx(col(x), probs, accuracy).alias("_cuts"))


def refine_cut_points(df: DataFrame, cuts: DataFrame, x: str, q: int = 5,
                      panel: Panel = DEFAULT_PANEL) -> DataFrame:
    """Move each sketch cut to the side of a run of tied values that best splits the date.

    A sketch returns data values, so when several rows share the value at a cut, the number of
    rows strictly below it can fall short of ``j * n / q`` by the size of the tie. One grouped
    pass (combined map-side) counts, per date and cut, the rows below the cut, the rows at or
    below it and the next larger value; the cut is kept, or replaced by that next value, so the
    count below lands closer to ``j * n / q``.
    """
    v, c = col(x), F.col("_cuts")
    aggs = [F.count(v).alias("_n"), F.first(c).alias("_sketch")]
    for j in range(q - 1):
        aggs += [F.count_if(v < c[j]).alias(f"_lt{j}"), F.count_if(v <= c[j]).alias(f"_le{j}"),
                 F.min(F.when(v > c[j], v)).alias(f"_nx{j}")]
    stats = df.join(cuts, panel.date).groupBy(panel.date).agg(*aggs)

    def pick(j: int) -> Column:
        target = F.col("_n") * (j + 1) / q
        keep = (F.abs(F.col(f"_lt{j}") - target) <= F.abs(F.col(f"_le{j}") - target)) \
            | F.col(f"_nx{j}").isNull()
        return F.when(keep, F.col("_sketch")[j]).otherwise(F.col(f"_nx{j}"))
    return stats.select(panel.date, F.array(*[pick(j) for j in range(q - 1)]).alias("_cuts"))


def bucket_from_cuts(x: str | Column, cuts: str | Column) -> Column:
    """1 + the number of cut points strictly below the value; null for a null value."""
    v = col(x)
    return F.when(v.isNotNull(),
                  (F.size(F.filter(col(cuts), lambda c: c < v)) + 1).cast("int"))


def approx_cross_section_quantile(df: DataFrame, x: str = "close", q: int = 5,
                                  accuracy: int = DEFAULT_ACCURACY, name: str | None = None,
                                  panel: Panel = DEFAULT_PANEL) -> DataFrame:
    """Append the approximate bucket 1..q of ``x`` among the rows of its date.

    The input is checkpointed once and read three times: a percentile sketch per date, one
    grouped pass that settles cuts falling on tied values, and the bucket assignment. The
    cut-point tables have one row per date; Spark picks the joins from their measured sizes.
    """
    rows = df.checkpoint()
    sketch = approx_cut_points(rows, x, q, accuracy, panel)
    cuts = refine_cut_points(rows, sketch, x, q, panel)
    out = rows.join(cuts, panel.date, "left")
    return out.withColumn(name or f"{x}_quintile", bucket_from_cuts(x, "_cuts")).drop("_cuts")


def approx_distinct_per_date(df: DataFrame, x: str = "ticker", rsd: float = 0.01,
                             name: str = "approx_tickers", panel: Panel = DEFAULT_PANEL) -> DataFrame:
    """Per date, the estimated number of distinct non-null values (HyperLogLog++)."""
    return df.groupBy(panel.date).agg(
        F.approx_count_distinct(col(x), rsd).cast("bigint").alias(name))
