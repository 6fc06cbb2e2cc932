"""Display formatting for values on KPI cards, charts and lists. Null inputs produce null labels."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, concat, format_number, lit


def format_whole_number(value: Column | str) -> Column:
    """Format a value as an integer with thousands separators, e.g. '12,346', using HALF_EVEN rounding."""
    return format_number(bround(value, 0), 0)


def dollar_label(amount: Column | str) -> Column:
    """Format an amount as whole dollars, e.g. '$1,235', using HALF_EVEN rounding."""
    return concat(lit("$"), format_whole_number(amount))


def format_percent(percent: Column | str, scale: int) -> Column:
    """Format a percentage with exactly ``scale`` decimals (HALF_EVEN) and no thousands separators, e.g. '-3.5%'."""
    return concat(
        bround(percent, scale).cast(f"decimal(38,{scale})").cast("string"), lit("%")
    )


def format_period(year: Column, quarter: Column) -> Column:
    """Format a year and quarter label, e.g. '2017-Q3'."""
    return concat(year.cast("string"), lit("-"), quarter)


def days_label(days: Column) -> Column:
    """Format a day count, e.g. '12 days'."""
    return concat(days.cast("string"), lit(" days"))
