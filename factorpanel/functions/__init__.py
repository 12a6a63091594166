"""Factor and scalar expressions returning Spark Columns."""

from factorpanel.functions.factors import (
    calendar_rolling_sum,
    change,
    compare,
    cross_section_demean,
    cross_section_dense_rank,
    cross_section_quantile,
    cross_section_rank,
    cross_section_zscore,
    forward_change,
    forward_log_return,
    forward_path,
    lag_value,
    lead_value,
    log_return,
    moving_average,
    observation_number,
    positive_ln,
    rolling_sum,
    trailing_mean,
)
from factorpanel.functions.panel import DEFAULT_PANEL, Panel
from factorpanel.functions.text import is_blank, key_text, parse_iso_date, unit_hash

__all__ = [
    "DEFAULT_PANEL", "Panel", "calendar_rolling_sum", "change", "compare",
    "cross_section_demean", "cross_section_dense_rank", "cross_section_quantile",
    "cross_section_rank", "cross_section_zscore", "forward_change", "forward_log_return",
    "forward_path", "is_blank", "key_text", "lag_value", "lead_value", "log_return",
    "moving_average", "observation_number", "parse_iso_date", "positive_ln", "rolling_sum",
    "trailing_mean", "unit_hash",
]
