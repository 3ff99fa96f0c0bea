"""Column expressions used across the operators."""

from parley.functions.calendar import (
    MONTH_NAMES,
    WEEKDAY_NAMES,
    utc_date,
    utc_day_index,
    utc_day_number,
    utc_day_start,
    utc_hour,
    utc_hour_text,
    utc_instant,
    utc_month_name,
    utc_month_start,
    utc_weekday_name,
    utc_year_text,
    weekday_name_of_index,
)
from parley.functions.columns import (
    EXTENSION_PATTERN,
    SETTLED_TYPES,
    code_points,
    contains_any,
    display_name,
    file_extension,
    is_settled,
    percent_half_even,
    percent_half_up,
    storage_key,
)

__all__ = [
    "EXTENSION_PATTERN", "MONTH_NAMES", "SETTLED_TYPES", "WEEKDAY_NAMES", "code_points",
    "contains_any", "display_name", "file_extension", "is_settled", "percent_half_even",
    "percent_half_up", "storage_key", "utc_date", "utc_day_index", "utc_day_number",
    "utc_day_start", "utc_hour", "utc_hour_text", "utc_instant", "utc_month_name",
    "utc_month_start", "utc_weekday_name", "utc_year_text", "weekday_name_of_index",
]
