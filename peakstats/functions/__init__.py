"""Column expressions shared by the queries; all are built-in Spark expressions (no Python UDFs)."""

from peakstats.functions.times import (
    utc_day, utc_hour_start, mdy_date, compact_date, post_time, year_month_text,
    month_end, week_start, quarter_label,
)
from peakstats.functions.values import (
    integer_literal, hospitalized_status, truncated_long, guarded_ratio, last_field_value,
    normalized_location, normalized_tags, float_text, percent_value, tag_list,
)

__all__ = [
    "utc_day", "utc_hour_start", "mdy_date", "compact_date", "post_time", "year_month_text",
    "month_end", "week_start", "quarter_label", "integer_literal", "hospitalized_status",
    "truncated_long", "guarded_ratio", "last_field_value", "normalized_location",
    "normalized_tags", "float_text", "percent_value", "tag_list",
]
