"""Column expressions shared by the operators."""

from cartlytics.functions.columns import (
    instant_to_wall_clock, wall_clock, wall_clock_to_instant, col_of, double_columns, is_exactly, month_end, month_name,
    nan_to_null, round_half_even, sum_or_zero, week_ending_sunday,
    weekday0, weekday_name, weekend_flag, without_nans,
)

__all__ = [
    "instant_to_wall_clock", "wall_clock", "wall_clock_to_instant", "col_of", "double_columns", "is_exactly", "month_end", "month_name",
    "nan_to_null", "round_half_even", "sum_or_zero", "week_ending_sunday",
    "weekday0", "weekday_name", "weekend_flag", "without_nans",
]
