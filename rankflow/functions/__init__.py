"""Column expressions and distributed helpers shared by every operator."""

from rankflow.functions.columns import (
    bround_long,
    hours_between,
    integral_long,
    is_categorized,
    last_non_null,
    first_non_null,
    parse_iso_timestamp,
    pearson,
    safe_ratio,
    share,
    utc_date,
    week_monday,
    window_start,
)
from rankflow.functions.quantiles import exact_medians, exact_quantiles
from rankflow.functions.frames import dense_position, fill_calendar, top_k_per

__all__ = [
    "bround_long",
    "dense_position",
    "exact_medians",
    "exact_quantiles",
    "fill_calendar",
    "first_non_null",
    "hours_between",
    "integral_long",
    "is_categorized",
    "last_non_null",
    "parse_iso_timestamp",
    "pearson",
    "safe_ratio",
    "share",
    "top_k_per",
    "utc_date",
    "week_monday",
    "window_start",
]
