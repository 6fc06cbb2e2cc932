"""Sales over time: quarters, year-over-year growth, drill-downs and weekdays."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dayofmonth,
    desc_nulls_last,
    trunc,
    weekday,
)

from tallymart.defaults import DRILL_DAY, DRILL_MONTH, DRILL_YEAR
from tallymart.functions import calendar
from tallymart.functions.calendar import ALL_TIME, Period
from tallymart.functions.labels import (
    format_percent,
    format_period,
    format_whole_number,
)
from tallymart.functions.measures import (
    checked_amount,
    count_distinct_orders,
    growth_percent,
    money_sum,
    rounded_ratio,
)
from tallymart.operators.joins import lookup_join, selective_lookup_join
from tallymart.schemas import DIM_CUSTOMER_SCHEMA, DIM_DATE_SCHEMA, DIM_PRODUCT_SCHEMA
from tallymart.warehouse.star import Star


def quarterly_sales(star: Star) -> DataFrame:
    """Return sales amount (prices only), revenue (including freight) and distinct orders per quarter."""
    return (
        star.order_sales()
        .groupBy(*calendar.year_and_quarter("full_date"))
        .agg(
            money_sum("sales_amount").alias("total_sales_amount"),
            money_sum().alias("total_revenue"),
            count_distinct_orders().alias("total_orders"),
        )
        .orderBy("year", "quarter")
    )


def rollup_quarter(star: Star) -> DataFrame:
    """Return revenue and distinct orders per quarter, without subtotal rows."""
    return quarterly_sales(star).drop("total_sales_amount")


def quarterly_series(star: Star) -> DataFrame:
    """Return quarterly totals with axis and bar labels for charting."""
    return rollup_quarter(star).withColumns(
        {
            "period": format_period(col("year"), col("quarter")),
            "revenue_label": format_whole_number("total_revenue"),
        }
    )


def monthly_sales(star: Star, period: Period = ALL_TIME) -> DataFrame:
    """Return revenue and units for each month with sales."""
    monthly_totals = (
        star.order_sales(period)
        .groupBy(trunc("full_date", "month").alias("first_day"))
        .agg(money_sum().alias("revenue"), F.sum("quantity").alias("units"))
    )
    return monthly_totals.select(
        *calendar.year_and_quarter("first_day"),
        F.month("first_day").alias("month"),
        calendar.month_name("first_day").alias("month_name"),
        "revenue",
        "units",
    )


def yoy_growth(star: Star) -> DataFrame:
    """Compare monthly revenue with the same month of the prior year, with no fallback if that month is missing."""
    prior_year_window = Window.partitionBy("month").orderBy("year").rangeBetween(-1, -1)
    monthly_revenue = monthly_sales(star).select(
        "year",
        "month",
        "quarter",
        col("revenue").alias("revenue_this_year"),
        F.max("revenue").over(prior_year_window).alias("revenue_last_year"),
    )
    growth = growth_percent(col("revenue_this_year"), col("revenue_last_year"))
    return monthly_revenue.withColumn(
        "yoy_growth_percent", format_percent(growth, 2)
    ).orderBy("year", "month")


def drilldown_month(star: Star, year: int = DRILL_YEAR) -> DataFrame:
    """Return monthly totals for one year. ``total_orders`` counts items here, as this report's consumers expect."""
    return (
        monthly_sales(star, Period.year(year))
        .select(
            "month",
            "month_name",
            col("revenue").alias("monthly_revenue"),
            col("units").alias("total_orders"),
        )
        .orderBy("month")
    )


def drilldown_day(
    star: Star, year: int = DRILL_YEAR, month: int = DRILL_MONTH
) -> DataFrame:
    """Return revenue for each day with sales in the given month."""
    return (
        star.order_sales(Period.month(year, month))
        .groupBy("full_date")
        .agg(dayofmonth("full_date").alias("day"), money_sum().alias("daily_revenue"))
        .orderBy("full_date")
    )


def drilldown_items(star: Star, day: date = DRILL_DAY) -> DataFrame:
    """Return one day's line items with the customer's city. Rows with no matching customer are kept."""
    return selective_lookup_join(
        star.sales(Period(day, day)), star.dim_customer(), "customer_key"
    ).select(
        "order_id",
        "product_key",
        checked_amount(col("revenue")).alias("revenue"),
        "quantity",
        "customer_city",
    )


def weekday_performance(star: Star) -> DataFrame:
    """Return orders, revenue and average value per order (not per item) by day of week, highest revenue first."""
    weekday_totals = (
        star.order_sales()
        .groupBy(weekday("full_date"))
        .agg(
            F.min("full_date").alias("any_day"),
            count_distinct_orders().alias("total_orders"),
            money_sum().alias("total_revenue"),
        )
    )
    return weekday_totals.select(
        calendar.weekday_name("any_day").alias("day_of_week"),
        calendar.is_weekend("any_day").alias("is_weekend"),
        "total_orders",
        "total_revenue",
        rounded_ratio(col("total_revenue"), col("total_orders")).alias(
            "avg_order_value"
        ),
    ).orderBy(desc_nulls_last("total_revenue"), "day_of_week")


def slice_sales(
    star: Star,
    by: Sequence[str],
    where: Mapping[str, object] | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Aggregate units, orders, revenue and average order value by any columns of the star schema.

    ``where`` maps each filter column to a value or a list of allowed values. A dimension is joined only if one of
    its attributes is referenced, and unmatched sales are kept with null attributes.
    """
    where = where or {}
    sales = star.sales(period).withColumn("date_key", calendar.date_key("full_date"))
    dimension_cols = {*by, *where} - set(sales.columns)
    if dimension_cols.intersection(DIM_DATE_SCHEMA.names):
        # The date dimension is small enough to broadcast: at most 3,653 rows per decade.
        sales = sales.join(broadcast(star.dim_date().drop("full_date")), "date_key")
    if dimension_cols.intersection(DIM_CUSTOMER_SCHEMA.names):
        sales = lookup_join(sales, star.dim_customer(), "customer_key")
    if dimension_cols.intersection(DIM_PRODUCT_SCHEMA.names):
        sales = lookup_join(sales, star.dim_product(), "product_key")
    for name, value in where.items():
        sales = sales.where(
            col(name).isin(value)
            if isinstance(value, list)
            else col(name).eqNullSafe(value)
        )
    return sales.groupBy(*by).agg(
        count("*").alias("units"),
        count_distinct_orders().alias("total_orders"),
        money_sum().alias("total_revenue"),
        rounded_ratio(money_sum(), count_distinct_orders()).alias("avg_order_value"),
    )
