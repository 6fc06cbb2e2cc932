"""Date and calendar expressions. Timestamps are timezone-naive, and no result depends on the session time zone."""

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    date_format,
    dayofmonth,
    dayofyear,
    extract,
    hour,
    lit,
    make_date,
    quarter,
    timestamp_add,
    timestamp_seconds,
    to_date,
    weekday,
    weekofyear,
)

from tallymart.schemas import TIMESTAMP_NTZ

WEEK_MODES = ("monday", "four_day", "iso")


@dataclass(frozen=True)
class Period:
    """An inclusive date range. A bound of ``None`` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def year(cls, year: int) -> "Period":
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def month(cls, year: int, month: int) -> "Period":
        return cls(date(year, month, 1), date(year, month, monthrange(year, month)[1]))

    @classmethod
    def trailing(cls, as_of: date, days: int) -> "Period":
        """Return the period covering ``as_of`` and the preceding ``days`` days."""
        return cls(as_of - timedelta(days), as_of)

    @classmethod
    def older_than(cls, as_of: date, days: int) -> "Period":
        """Return the period covering all dates more than ``days`` days before ``as_of``."""
        return cls(last=as_of - timedelta(days + 1))

    def contains(self, moment: Column) -> Column:
        """Check whether a timestamp is in the period, using plain comparisons to allow Parquet predicate pushdown."""
        predicate = moment.isNotNull()
        if self.first:
            predicate &= moment >= timestamp_ntz_literal(self.first)
        if self.last:
            predicate &= moment < timestamp_ntz_literal(self.last + timedelta(1))
        return predicate


ALL_TIME = Period()


def timestamp_ntz_literal(moment: date | datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. Using ``lit`` directly would apply the system time zone."""
    return lit(moment.isoformat()).cast(TIMESTAMP_NTZ)


def to_utc_instant(moment: Column | str) -> Column:
    """Interpret a timezone-naive timestamp as UTC, for Spark features that require an instant."""
    # ``timestamp_diff`` would shift timestamps that fall in a daylight saving gap of the session time zone.
    since_epoch = (
        col(moment) if isinstance(moment, str) else moment
    ) - timestamp_ntz_literal(date(1970, 1, 1))
    return timestamp_seconds(since_epoch.cast("decimal(18,6)"))


def hour_start(moment: Column | str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return timestamp_add("HOUR", hour(moment), to_date(moment).cast(TIMESTAMP_NTZ))


def month_key(day: Column | str) -> Column:
    """Return the month as a yyyymm integer key."""
    return F.year(day) * 100 + F.month(day)


def date_key(day: Column | str) -> Column:
    """Return the date as a yyyymmdd integer key, or null for a null date."""
    return month_key(day) * 100 + dayofmonth(day)


def date_from_key(key: Column) -> Column:
    """Convert a yyyymmdd key from :func:`date_key` back to a date."""
    return make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def year_month(day: Column | str) -> Column:
    """Format the year and month as a string, e.g. '201708'."""
    return date_format(day, "yyyyMM")


def quarter_label(day: Column | str) -> Column:
    """Return the quarter label, 'Q1' to 'Q4'."""
    return concat(lit("Q"), quarter(day).cast("string"))


def year_and_quarter(day: Column | str) -> list[Column]:
    """Return the ``year`` and ``quarter`` columns that identify a quarter in reports."""
    return [F.year(day).alias("year"), quarter_label(day).alias("quarter")]


def month_name(day: Column | str) -> Column:
    """Return the full English month name."""
    return date_format(day, "MMMM")


def weekday_name(day: Column | str) -> Column:
    """Return the full English weekday name."""
    return date_format(day, "EEEE")


def is_weekend(day: Column | str) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return weekday(day) >= 5


def week_year(day: Column | str, mode: str) -> Column:
    """Return the year for :func:`week_number`: the week-based year in 'iso' mode, otherwise the calendar year."""
    return extract(lit("YEAROFWEEK"), day) if mode == "iso" else F.year(day)


def week_number(day: Column | str, mode: str = "monday") -> Column:
    """Return the week of the year. Weeks start on Monday in all modes.

    - 'monday': week 1 starts on the year's first Monday; earlier days are week 0.
    - 'four_day': week 1 is the first with at least four days in the year; earlier days are week 0.
    - 'iso': ISO 8601, where days around New Year may belong to a week of the adjacent year.
    """
    if mode not in WEEK_MODES:
        raise ValueError(f"Unknown week mode {mode!r}; choose from {WEEK_MODES}.")
    if mode == "iso":
        return weekofyear(day)
    # The week number is the count of Mondays (or Thursdays) from the start of the year to the end of that week.
    anchor_weekday = 0 if mode == "monday" else 3
    return ceil((dayofyear(day) - weekday(day) + anchor_weekday) / 7).cast("int")
