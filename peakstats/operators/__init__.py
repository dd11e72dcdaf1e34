"""Reusable DataFrame operators; each takes and returns DataFrames and never collects."""

from peakstats.operators.ranking import top_per_group, top_with_default
from peakstats.operators.latest import latest_per_key, distinct_rows
from peakstats.operators.series import (
    previous_delta, adjacent_period_change, period_readings, trailing_calendar_mean,
    global_order_delta,
)
from peakstats.operators.calendar import missing_days
from peakstats.operators.completion import complete_daily_totals
from peakstats.operators.nearness import near_pairs

__all__ = [
    "top_per_group", "top_with_default", "latest_per_key", "distinct_rows", "previous_delta",
    "adjacent_period_change", "period_readings", "trailing_calendar_mean", "global_order_delta",
    "missing_days", "complete_daily_totals", "near_pairs",
]
