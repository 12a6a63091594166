"""Exponentially weighted averages over whole histories.

Each value is a share of the new one and the rest of the value before it, so it depends on every
earlier bar. Written as a sum, the weights of a long history run out of the range of a double;
carried forward bar by bar they don't. A history has at most one current bar a day, so one
instrument's bars fit one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

VOLATILITY_DECAY = 0.94


def faded(values: pd.Series, weight: float) -> pd.Series:
    """``weight`` times each value plus the rest of the average so far; nulls leave it as it is."""
    return values.ewm(alpha=weight, adjust=False, ignore_na=True).mean()


def exponential_factors(bars: DataFrame, spans: tuple[int, ...] = (12, 26)) -> DataFrame:
    """``close_ewma_<n>`` for each span and ``volatility`` beside every current bar's close.

    The weight of a new close is 2 / (n + 1). Volatility is the root of the faded squares of the log
    returns, in percent; a return needs two neighbouring closes above zero. Both are null before
    their first value, and a null close or return leaves them unchanged. Null tickers form one
    history.
    """
    def of_history(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("date", ignore_index=True)
        close = history["close"].astype(float)
        for n in spans:
            history[f"close_ewma_{n}"] = faded(close, 2 / (n + 1))
        moves = 100 * np.log(close.where(close > 0) / close.where(close > 0).shift())
        history["volatility"] = np.sqrt(faded(moves ** 2, 1 - VOLATILITY_DECAY))
        return history

    averages = "".join(f"close_ewma_{n} double, " for n in spans)
    return bars.select("ticker", "date", "close").groupBy("ticker").applyInPandas(
        of_history, f"ticker string, date date, close double, {averages}volatility double")
