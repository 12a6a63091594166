"""Window specifications of a (ticker, date) panel.

A panel is a long table with one row per instrument and date. Two windows matter:

* the **time series** of one instrument, ordered by date (``Panel.series()``), and
* the **cross section** of one date over all instruments (``Panel.section()``).

Offsets and row frames count rows, so a factor assumes one row per (ticker, date); reduce a feed
to its current bars first. Per-ticker partitions are then bounded by the number of trading days,
and per-date partitions by the number of listed instruments, whatever the size of the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Panel:
    """Names of the instrument and date columns, plus optional extra ordering columns."""

    ticker: str = "ticker"
    date: str = "date"
    order_extra: tuple[str, ...] = ()

    def series(self) -> WindowSpec:
        """One instrument's rows, oldest first."""
        return Window.partitionBy(self.ticker).orderBy(self.date, *self.order_extra)

    def section(self) -> WindowSpec:
        """All instruments of one date, unordered."""
        return Window.partitionBy(self.date)

    def calendar(self) -> WindowSpec:
        """One instrument's rows ordered by the day number of the date, for day-count frames."""
        return Window.partitionBy(self.ticker).orderBy(F.unix_date(F.col(self.date)))


DEFAULT_PANEL = Panel()


def col(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x
