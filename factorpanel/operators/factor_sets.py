"""Applying sets of factors to a panel.

Factors are ``Column`` expressions (see ``factorpanel.functions``). A factor of another factor is
expressed as ordered stages: each stage may refer to columns added by earlier stages, to any
depth. Within one stage all factors go into a single projection, so factors sharing a window
share one shuffle and one sort. Place per-instrument (time-series) stages before per-date
(cross-section) stages where the formula allows it: Spark then shuffles once by instrument and
once by date.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from factorpanel.functions.panel import DEFAULT_PANEL, Panel

# A user-written factor: given the panel's key names, return the factor's expression.
FactorFn = Callable[[Panel], Column]
Stage = Mapping[str, Column | FactorFn]


def _resolve(stage: Stage, panel: Panel) -> dict[str, Column]:
    return {name: (f(panel) if callable(f) and not isinstance(f, Column) else f)
            for name, f in stage.items()}


def add_factors(df: DataFrame, factors: Stage, panel: Panel = DEFAULT_PANEL) -> DataFrame:
    """Append named factors, keeping every row and column; the caller's name is the column."""
    return df.withColumns(_resolve(factors, panel))


def apply_stages(df: DataFrame, stages: Sequence[Stage], panel: Panel = DEFAULT_PANEL) -> DataFrame:
    """Append the factors of each stage in order; later stages may use earlier factors."""
    for stage in stages:
        df = add_factors(df, stage, panel)
    return df


def factor_table(df: DataFrame, inputs: Sequence[str], stages: Sequence[Stage],
                 panel: Panel = DEFAULT_PANEL) -> DataFrame:
    """Evaluate staged factors and keep only the panel keys, declared inputs and factors.

    Each column appears once, even if an input is also named as a factor.
    """
    out = apply_stages(df, stages, panel)
    names: list[str] = []
    for c in [panel.ticker, panel.date, *inputs, *[n for s in stages for n in s]]:
        if c not in names:
            names.append(c)
    return out.select(*names)


def screen(df: DataFrame, factors: Stage, condition: Column,
           panel: Panel = DEFAULT_PANEL) -> DataFrame:
    """Keep rows where a condition on factors holds.

    The factors are computed over the whole history first, so filtering never shifts a lead,
    lag or frame.
    """
    return add_factors(df, factors, panel).where(condition)
