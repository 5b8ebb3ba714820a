"""Column functions: name cleaning, time parts, flags and exact rounding."""

from lotwise.functions.columns import (
    day_name,
    hour_of_day,
    hour_start,
    is_valid_status,
    normalize_name,
    occupied_flag,
    pct_half_up,
    peak_flag,
    period_label,
    rate_pct_half_even,
    round_half_even,
    text_too_long,
    try_parse_timestamp,
    with_event_time,
)

__all__ = [
    "day_name",
    "hour_of_day",
    "hour_start",
    "is_valid_status",
    "normalize_name",
    "occupied_flag",
    "pct_half_up",
    "peak_flag",
    "period_label",
    "rate_pct_half_even",
    "round_half_even",
    "text_too_long",
    "try_parse_timestamp",
    "with_event_time",
]
