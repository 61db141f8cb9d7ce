"""Scalar column expressions used throughout the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

__all__ = [
    "wall_clock", "wall_clock_to_instant", "instant_to_wall_clock", "col_of", "nan_to_null", "without_nans", "round_half_even",
    "weekday0", "weekend_flag", "week_ending_sunday", "month_end", "month_name",
    "weekday_name", "is_exactly", "sum_or_zero", "double_columns",
]


_EPOCH = "1970-01-01 00:00:00"


def wall_clock(value) -> Column:
    """A wall-clock timestamp literal (``timestamp_ntz``), independent of the session zone."""
    if hasattr(value, "strftime"):
        text = value.strftime("%Y-%m-%d %H:%M:%S") if hasattr(value, "hour") else value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def wall_clock_to_instant(c: str | Column) -> Column:
    """The instant whose UTC wall clock equals the given wall clock (exact, zone-free)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), col_of(c)))


def instant_to_wall_clock(c: str | Column) -> Column:
    """The UTC wall clock of an instant, as ``timestamp_ntz`` (exact, zone-free)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_of(c)), F.lit(_EPOCH).cast("timestamp_ntz"))


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL, so that means and sums skip it."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def without_nans(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace NaN with NULL in the given (default: every floating) column."""
    targets = double_columns(df) if cols is None else cols
    if not targets:
        return df
    return df.withColumns({c: nan_to_null(c) for c in targets})


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Round to ``digits`` decimals, halves to even, on the binary value (as NumPy does)."""
    scale = float(10 ** digits)
    return F.rint(col_of(c) * scale) / scale


def weekday0(c: str | Column) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(col_of(c))


def weekend_flag(c: str | Column) -> Column:
    """1 on Saturday and Sunday, else 0; also 0 when the date is null."""
    return F.coalesce((F.weekday(col_of(c)) >= 5).cast("int"), F.lit(0))


def week_ending_sunday(c: str | Column) -> Column:
    """The Sunday that ends the Monday-to-Sunday week holding the date."""
    d = F.to_date(col_of(c))
    return F.date_add(d, F.lit(6) - F.weekday(d))


def month_end(c: str | Column) -> Column:
    return F.last_day(F.to_date(col_of(c)))


def month_name(c: str | Column) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(col_of(c), "MMMM")


def weekday_name(c: str | Column) -> Column:
    """Full English weekday name, e.g. ``Monday``."""
    return F.date_format(col_of(c), "EEEE")


def is_exactly(c: str | Column, value: str) -> Column:
    """True only for an exact, case- and space-sensitive match; null is false."""
    return F.coalesce(col_of(c) == F.lit(value), F.lit(False))


def sum_or_zero(c: str | Column) -> Column:
    """Sum of non-null values, 0 (not null) when there are none."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0.0))
