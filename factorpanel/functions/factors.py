"""Factor expressions over a (ticker, date) panel.

Every function returns a Spark ``Column``; nothing runs until the column is placed in a
``select`` or ``withColumns``. Several factors over the same window share one shuffle and one
sort, so put all factors of a panel into one projection (see ``operators.factor_sets``).

Conventions, shared by all factors:

* Offsets and row frames count rows of the instrument's history, not calendar days, except in
  :func:`calendar_rolling_sum`.
* A lead or lag past either end of a history is null, and so is any difference with a null side.
* Means and sums skip nulls, use the shorter frame at the start of a history and are null when
  every value of the frame is null.
* Logarithms of zero, negative or null prices are null; no factor raises on bad values.
* Forward-looking factors (leads, forward changes and returns, forward paths) are labels; keep
  them out of the features of a model.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorpanel.functions.panel import DEFAULT_PANEL, Panel, col


def _frame_size(n: int) -> int:
    if n < 1:
        raise ValueError(f"frame size must be at least 1, got {n}")
    return n


def _offset(k: int) -> int:
    if k < 1:
        raise ValueError(f"offset must be at least 1, got {k}")
    return k


def positive_ln(x: str | Column) -> Column:
    """Natural log of a positive value; null for zero, negative or null input."""
    c = col(x)
    return F.when(c > 0, F.ln(c))


# ---------------------------------------------------------------- time-series factors


def lag_value(x: str | Column, k: int = 1, panel: Panel = DEFAULT_PANEL) -> Column:
    """The value k rows earlier in the instrument's history."""
    return F.lag(col(x), _offset(k)).over(panel.series())


def lead_value(x: str | Column, k: int = 1, panel: Panel = DEFAULT_PANEL) -> Column:
    """The value k rows later in the instrument's history (a label)."""
    return F.lead(col(x), _offset(k)).over(panel.series())


def change(x: str | Column, panel: Panel = DEFAULT_PANEL) -> Column:
    """``x[t] - x[t-1]``: day-over-day change as a difference, not a ratio."""
    return col(x) - lag_value(x, 1, panel)


def forward_change(x: str | Column, k: int = 1, panel: Panel = DEFAULT_PANEL) -> Column:
    """``x[t+k] - x[t]``: change to the row k rows later (a label)."""
    return lead_value(x, k, panel) - col(x)


def log_return(x: str | Column, panel: Panel = DEFAULT_PANEL) -> Column:
    """``100 * (ln x[t] - ln x[t-1])``: backward log return in percent."""
    return (positive_ln(x) - positive_ln(lag_value(x, 1, panel))) * 100.0


def forward_log_return(x: str | Column, k: int = 1, panel: Panel = DEFAULT_PANEL) -> Column:
    """``100 * (ln x[t+k] - ln x[t])``: forward log return in percent (a label)."""
    return (positive_ln(lead_value(x, k, panel)) - positive_ln(x)) * 100.0


def moving_average(x: str | Column, n: int, panel: Panel = DEFAULT_PANEL) -> Column:
    """Mean of the last ``n`` rows, this one included."""
    return F.avg(col(x)).over(panel.series().rowsBetween(1 - _frame_size(n), 0))


def trailing_mean(x: str | Column, n: int, panel: Panel = DEFAULT_PANEL) -> Column:
    """Mean of this row and the ``n`` rows before it: ``n + 1`` rows in all."""
    if n < 0:
        raise ValueError(f"look-back must not be negative, got {n}")
    return moving_average(x, n + 1, panel)


def rolling_sum(x: str | Column, n: int, panel: Panel = DEFAULT_PANEL) -> Column:
    """Sum of the last ``n`` rows, this one included."""
    return F.sum(col(x)).over(panel.series().rowsBetween(1 - _frame_size(n), 0))


def calendar_rolling_sum(x: str | Column, days: int, panel: Panel = DEFAULT_PANEL) -> Column:
    """Sum over the rows dated from ``days`` calendar days before this row through this row."""
    if days < 0:
        raise ValueError(f"days must not be negative, got {days}")
    return F.sum(col(x)).over(panel.calendar().rangeBetween(-days, 0))


def observation_number(panel: Panel = DEFAULT_PANEL) -> Column:
    """Position of the row in its instrument's history, from 1."""
    return F.row_number().over(panel.series())


def forward_path(x: str | Column, horizon: int, panel: Panel = DEFAULT_PANEL) -> Column:
    """Array of the values 1..horizon rows later; element k-1 is the value k rows ahead.

    All leads share one window, so Spark evaluates them in a single sorted pass.
    """
    return F.array(*[lead_value(x, k, panel) for k in range(1, _offset(horizon) + 1)])


def compare(left: str | Column, right: str | Column, op: str = ">") -> Column:
    """Boolean comparison of two columns or factors; null when either side is null."""
    ops = {
        ">": lambda a, b: a > b, ">=": lambda a, b: a >= b, "<": lambda a, b: a < b,
        "<=": lambda a, b: a <= b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b,
    }
    return ops[op](col(left), col(right))


# ---------------------------------------------------------------- cross-section factors


def cross_section_rank(x: str | Column, panel: Panel = DEFAULT_PANEL,
                       ascending: bool = True) -> Column:
    """Rank among the instruments of the same date; ties share a rank and leave a gap.

    Nulls come first and equal one another, so they all get rank 1 in ascending order.
    """
    order = col(x).asc_nulls_first() if ascending else col(x).desc_nulls_last()
    return F.rank().over(panel.section().orderBy(order))


def cross_section_dense_rank(x: str | Column, panel: Panel = DEFAULT_PANEL) -> Column:
    """Rank among the instruments of the same date without gaps; nulls rank 1."""
    return F.dense_rank().over(panel.section().orderBy(col(x).asc_nulls_first()))


def cross_section_quantile(x: str | Column, q: int = 5, panel: Panel = DEFAULT_PANEL) -> Column:
    """Equal-count bucket 1..q per date, ascending, nulls first, ties broken by instrument.

    The first ``n mod q`` buckets hold one row more than the others.
    """
    if q < 1:
        raise ValueError(f"bucket count must be at least 1, got {q}")
    order = [col(x).asc_nulls_first(), F.col(panel.ticker).asc_nulls_first()]
    return F.ntile(q).over(panel.section().orderBy(*order))


def cross_section_demean(x: str | Column, panel: Panel = DEFAULT_PANEL) -> Column:
    """Value minus the mean of the same date's non-null values."""
    return col(x) - F.avg(col(x)).over(panel.section())


def cross_section_zscore(x: str | Column, panel: Panel = DEFAULT_PANEL) -> Column:
    """Distance from the date's mean in population standard deviations; null if that is 0."""
    w = panel.section()
    return F.try_divide(col(x) - F.avg(col(x)).over(w), F.stddev_pop(col(x)).over(w))
