"""Monetary arithmetic and aggregates shared by reports. Monetary amounts are always exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    format_string,
    lit,
    raise_error,
    try_divide,
    when,
)

from tallymart.schemas import AMOUNT_DECIMAL, TOTAL_DECIMAL


def line_revenue() -> Column:
    """Return an item's price plus freight, or null if either is null."""
    return col("price") + col("freight_value")


def checked_amount(amount: Column) -> Column:
    """Cast an amount to its storage type, raising an error on overflow regardless of ANSI mode."""
    cast_amount = amount.try_cast(AMOUNT_DECIMAL)
    message = format_string(
        f"The amount %s does not fit {AMOUNT_DECIMAL.simpleString()}",
        amount.cast("string"),
    )
    return when(
        amount.isNotNull() & cast_amount.isNull(), raise_error(message)
    ).otherwise(cast_amount)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0. The literal is a tinyint to avoid widening the input type."""
    return coalesce(value, lit(0).cast("tinyint"))


def money_sum(amount: Column | str = "revenue") -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_DECIMAL)


def count_distinct_orders() -> Column:
    """Return the exact count of distinct orders."""
    return count_distinct("order_id")


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two decimals and round to two places using HALF_UP. Return null if the denominator is zero."""
    return F.round(try_divide(numerator, denominator), 2).cast(TOTAL_DECIMAL)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded as in :func:`rounded_ratio`."""
    return rounded_ratio(part.cast(TOTAL_DECIMAL) * 100, total)


def growth_percent(current: Column, previous: Column) -> Column:
    """Return the percentage change to two decimal places, or null if ``previous`` is null or zero."""
    return rounded_percent(current - previous, previous)


def growth_percent_or_zero(current: Column, previous: Column) -> Column:
    """Return the unrounded percentage change, or 0 if it is undefined, for KPI cards that must show a number."""
    return zero_if_null(
        try_divide(((current - previous) * 100).cast("double"), previous.cast("double"))
    )
