"""Reporting periods and date/time parsing. The parsers return null on invalid input instead of raising."""

import calendar
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations from January to December, as they appear in report banners and calendar pages.
ENGLISH_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
THAI_MONTHS = (
    "ม.ค.",
    "ก.พ.",
    "มี.ค.",
    "เม.ย.",
    "พ.ค.",
    "มิ.ย.",
    "ก.ค.",
    "ส.ค.",
    "ก.ย.",
    "ต.ค.",
    "พ.ย.",
    "ธ.ค.",
)


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` to ``end``, both inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"The period starts on {self.start}, after its end on {self.end}."
            )

    @classmethod
    def month_up_to(cls, as_of: date) -> "Period":
        """Return the trailing month ending on ``as_of``. The start is clamped to the previous month's last day."""
        year, month = (
            (as_of.year, as_of.month - 1) if as_of.month > 1 else (as_of.year - 1, 12)
        )
        return cls(
            date(year, month, min(as_of.day, calendar.monthrange(year, month)[1])),
            as_of,
        )

    @property
    def tag(self) -> str:
        """The period formatted for export names: ``yyyyMMdd_yyyyMMdd``."""
        return f"{self.start:%Y%m%d}_{self.end:%Y%m%d}"

    def covers(self, timestamp: Column) -> Column:
        """Check whether a date or timestamp falls in the period. Spark pushes this predicate down to the source."""
        return timestamp.cast("date").between(self.start, self.end)


def _month_number(name: Column, month_names: tuple[str, ...]) -> Column:
    return F.nullif(F.array_position(F.lit(list(month_names)), name), F.lit(0)).cast(
        "int"
    )


def thai_month(name: Column) -> Column:
    """Convert a Thai month abbreviation to its month number (1-12)."""
    return _month_number(name, THAI_MONTHS)


def make_date_or_null(year: Column, month: Column, day: Column) -> Column:
    """Build a date, or return null if ``day`` is out of range for the month. ``month`` must be 1-12."""
    month_start = F.make_date(year, month, F.lit(1))
    return F.when(
        day.between(1, F.dayofmonth(F.last_day(month_start))),
        F.date_add(month_start, day - 1),
    )


def report_date(banner: Column) -> Column:
    """Parse the end date from a report banner such as ``Period: Jan-1-2024 - Jan-7-2024``."""
    date_str = F.replace(F.substring_index(banner, "-", -3), F.lit(" "))
    month, day, year = (
        F.regexp_extract(
            date_str, r"\A([A-Za-z]{3})-([0-9]{1,2})-(?!0000)([0-9]{4})\z", group
        )
        for group in (1, 2, 3)
    )
    return make_date_or_null(
        year.try_cast("int"),
        _month_number(F.initcap(month), ENGLISH_MONTHS),
        day.try_cast("int"),
    )


def minute_of_day(time: Column) -> Column:
    """Convert ``HH:MM`` (00:00 to 23:59, optionally padded with spaces) to minutes since midnight."""
    hh_mm = F.regexp_extract(time, r"\A *((?:[01][0-9]|2[0-3]):[0-5][0-9]) *\z", 1)
    return F.substring(hh_mm, 1, 2).try_cast("int") * 60 + F.substring(
        hh_mm, 4, 2
    ).try_cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two local timestamps, regardless of the session time zone."""
    return (end - start).cast("decimal(20,6)")
