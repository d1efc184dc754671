"""Calendar period helpers and lag functions for monthly series that may have gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    add_months,
    col,
    expr,
    first,
    lag,
    lit,
    month,
    sequence,
    trunc,
    when,
    year,
)

from basketline.config import DateWindow

GRANULARITIES = ("day", "week", "month", "quarter", "year")


def period_start(date_col: str, granularity: str) -> Column:
    """Truncate `date_col` to the first day of its calendar period. Weeks start on Monday."""
    if granularity not in GRANULARITIES:
        raise ValueError(
            f"unknown granularity {granularity!r}; choose from {GRANULARITIES}"
        )
    return col(date_col) if granularity == "day" else trunc(date_col, granularity)


def month_of(time_col: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(col(time_col).cast("date"), "month")


def month_number(date_col: Column | str) -> Column:
    """Return a month ordinal such that consecutive calendar months differ by one."""
    return year(date_col) * 12 + month(date_col)


def days_in(window: DateWindow) -> Column:
    """Return an array of all dates in the window."""
    return sequence(lit(window.start), lit(window.end))


def months_in(window: DateWindow) -> Column:
    """Return an array with the first day of each month that overlaps the window."""
    return sequence(lit(window.first_month), lit(window.end), expr("INTERVAL 1 MONTH"))


def month_range_window(
    keys: Sequence[str], start: int, end: int, month_col: str = "month"
) -> WindowSpec:
    """Build a range frame between calendar month offsets `start` and `end`, regardless of gaps."""
    return (
        Window.partitionBy(*keys)
        .orderBy(month_number(month_col))
        .rangeBetween(start, end)
    )


def previous_month_value(
    column: str, keys: Sequence[str], month_col: str = "month"
) -> Column:
    """Return the column's value in the previous calendar month, or null if that month has no row."""
    month_window = Window.partitionBy(*keys).orderBy(month_col)
    is_consecutive = lag(month_col).over(month_window) == add_months(month_col, -1)
    return when(is_consecutive, lag(column).over(month_window))


def previous_year_value(
    column: str, keys: Sequence[str], month_col: str = "month"
) -> Column:
    """Return the column's value 12 calendar months earlier, or null if that month has no row."""
    return first(column).over(month_range_window(keys, -12, -12, month_col))
