"""Column-level helpers shared by the operators."""

from shoplens.functions.timecols import (
    duration_seconds,
    epoch_day,
    floor_to,
    to_timestamp_col,
    unit_factor,
)

__all__ = [
    "duration_seconds",
    "epoch_day",
    "floor_to",
    "to_timestamp_col",
    "unit_factor",
]
