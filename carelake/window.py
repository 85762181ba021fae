"""The date range that determines which encounters are included in the study."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class StudyWindow:
    """The half-open date range ``[start, end)``, with both bounds at midnight."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(f"The window {self.start} to {self.end} is empty.")

    @classmethod
    def of_years(cls, first_year: int, last_year: int) -> Self:
        """Create a window spanning the calendar years ``first_year`` to ``last_year``, inclusive."""
        return cls(date(first_year, 1, 1), date(last_year + 1, 1, 1))

    @classmethod
    def parse(cls, text: str) -> Self:
        """Read an ISO interval such as ``2017-01-01/2019-01-01``."""
        start, _, end = text.partition("/")
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    def __str__(self) -> str:
        return f"{self.start}/{self.end}"

    @property
    def years(self) -> range:
        """The calendar years that overlap the window."""
        return range(self.start.year, (self.end - timedelta(days=1)).year + 1)

    @property
    def days(self) -> list[date]:
        """All dates in the window."""
        return [
            self.start + timedelta(days=n) for n in range((self.end - self.start).days)
        ]

    @property
    def days_by_weekday(self) -> list[int]:
        """The number of days in the window for each weekday, starting with Monday."""
        weekdays = [day.weekday() for day in self.days]
        return [weekdays.count(weekday) for weekday in range(7)]

    @property
    def label(self) -> str:
        """The first and last year, such as ``2017-2018``."""
        return f"{self.years[0]}-{self.years[-1]}"

    def covers(self, time_column: str) -> Column:
        """Return a predicate that is true when ``time_column`` falls within the window."""
        return expr(
            f"{time_column} >= TIMESTAMP_NTZ '{self.start}' AND {time_column} < TIMESTAMP_NTZ '{self.end}'"
        )


STUDY_WINDOW = StudyWindow.of_years(2017, 2018)
PREVIOUS_WINDOW = StudyWindow.of_years(2016, 2017)

# The date the extracts were taken, used as the reference date for calculating ages.
AS_OF = date(2019, 2, 28)
