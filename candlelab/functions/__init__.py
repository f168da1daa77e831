"""Column expressions shared by batch and streaming operators."""

from candlelab.functions.columns import (
    bands,
    guarded_correlation,
    millis_to_timestamp,
    pattern_label,
    rsi_from_means,
    simple_return,
    trend_label,
    utc_date,
)

__all__ = [
    "bands",
    "guarded_correlation",
    "millis_to_timestamp",
    "pattern_label",
    "rsi_from_means",
    "simple_return",
    "trend_label",
    "utc_date",
]
