"""Index configuration: date windows and basket level."""

from dataclasses import dataclass
from datetime import date

from dateutil.relativedelta import relativedelta
from pyspark.sql import Column
from pyspark.sql.functions import col


@dataclass(frozen=True)
class DateWindow:
    """An inclusive range of calendar dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"window starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def spanning(cls, *windows: "DateWindow") -> "DateWindow":
        """Return the smallest window that covers all the given windows."""
        return cls(
            min(window.start for window in windows),
            max(window.end for window in windows),
        )

    def contains(self, column: str) -> Column:
        return col(column).between(self.start, self.end)

    def shifted(self, *, years: int = 0, months: int = 0) -> "DateWindow":
        offset = relativedelta(years=years, months=months)
        return DateWindow(self.start + offset, self.end + offset)

    @property
    def first_month(self) -> date:
        return self.start.replace(day=1)

    @property
    def month_count(self) -> int:
        """Number of calendar months that overlap the window."""
        return (
            12 * (self.end.year - self.start.year)
            + self.end.month
            - self.start.month
            + 1
        )


BASE_WINDOW = DateWindow(date(2025, 5, 17), date(2026, 5, 17))
REPORT_WINDOW = DateWindow(date(2025, 5, 17), date(2028, 5, 15))
BASKET_LEVEL = "3"
DIVISION_LEVEL = "1"


@dataclass(frozen=True)
class IndexConfig:
    """The base window, reporting window and basket level of an index.

    Attributes:
        base: the date range over which prices are averaged to get each category's base price.
        report: the date range for which the index is published.
        level: the level of the category tree whose weights make up the basket.
    """

    base: DateWindow = BASE_WINDOW
    report: DateWindow = REPORT_WINDOW
    level: str = BASKET_LEVEL

    @property
    def windows_label(self) -> str:
        """Both windows as a string, used to tag stored aggregates that are valid only for them."""
        return (
            f"{self.base.start}_{self.base.end}_{self.report.start}_{self.report.end}"
        )

    @property
    def span(self) -> DateWindow:
        """The smallest window that covers both the base and reporting windows."""
        return DateWindow.spanning(self.base, self.report)


DEFAULT_CONFIG = IndexConfig()
