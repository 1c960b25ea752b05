"""Column expressions used across the jobs; all run inside the JVM."""

from swingtake.functions.expressions import (
    COUNT_DISPLAY_ORDER,
    SWING_LABELS,
    base_out_state,
    count_label,
    count_slot,
    full_name,
    grid_cell,
    is_missing,
    nan_to_null,
    per100,
    round_hundredths,
    swing_flag,
)

__all__ = [
    "COUNT_DISPLAY_ORDER",
    "SWING_LABELS",
    "base_out_state",
    "count_label",
    "count_slot",
    "full_name",
    "grid_cell",
    "is_missing",
    "nan_to_null",
    "per100",
    "round_hundredths",
    "swing_flag",
]
