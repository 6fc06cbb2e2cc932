"""Subtotal reports in which each sale contributes to several rows, each with an exact distinct order count.

``cube`` and ``rollup`` with a distinct count would shuffle every order id once per grouping set. Instead, each
order's rows are sorted so that rows in the same group are adjacent, and the order is counted on its first row in
each group. These counts are additive, so all subtotals derive from one small aggregate. Rows are pre-aggregated per
order at the finest grain, which bounds the sort even when items are heavily skewed towards one order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    dayofmonth,
    inline,
    isnull,
    lag,
    lit,
    month,
    struct,
    when,
    year,
)

from tallymart.functions import calendar
from tallymart.functions.measures import money_sum
from tallymart.operators.joins import lookup_join
from tallymart.warehouse.star import Star

# Maps each cube dimension to the grouping flag that marks a total over it.
CUBE_GROUPING_FLAGS = {
    "year": "all_years",
    "customer_state": "all_states",
    "category_name": "all_categories",
}


def _named_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def _aggregate_by_period(
    star: Star, get_periods: Callable[[str], list[Column]]
) -> DataFrame:
    """Aggregate units, revenue and distinct orders by period. ``get_periods`` maps a date to its contiguous periods."""
    daily_df = (
        star.order_sales()
        .groupBy("order_id", "full_date")
        .agg(F.sum("quantity").alias("units"), money_sum().alias("revenue"))
        .withColumn(
            "date_before",
            lag("full_date").over(Window.partitionBy("order_id").orderBy("full_date")),
        )
        .groupBy("full_date", "date_before")
        .agg(
            F.sum("units").alias("units"),
            money_sum().alias("revenue"),
            count("*").alias("orders"),
        )
    )
    period_pairs = zip(get_periods("full_date"), get_periods("date_before"))
    period_structs = [
        _named_struct(
            period=current, enters=isnull("date_before") | (current != previous)
        )
        for current, previous in period_pairs
    ]
    return (
        daily_df.select("*", inline(array(*period_structs)))
        .groupBy("period")
        .agg(
            F.sum("units").alias("units"),
            money_sum().alias("total_revenue"),
            F.sum(when(col("enters"), col("orders"))).alias("total_orders"),
        )
        .select("period.*", "units", "total_revenue", "total_orders")
    )


def time_rollup(star: Star) -> DataFrame:
    """Roll up sales by day, month, quarter and year, with a grand total. Periods without sales are omitted."""

    def get_periods(date_col: str) -> list[Column]:
        hierarchy = dict(
            year=year(date_col),
            quarter=calendar.quarter_label(date_col),
            month=month(date_col),
            day=dayofmonth(date_col),
        )
        fields = dict.fromkeys(hierarchy, lit(None))
        periods = [_named_struct(level=lit("all"), **fields)]
        for level, value in hierarchy.items():
            fields[level] = value
            periods.append(_named_struct(level=lit(level), **fields))
        return periods

    return _aggregate_by_period(star, get_periods)


def weekly_sales(
    star: Star, week_modes: Sequence[str] = calendar.WEEK_MODES
) -> DataFrame:
    """Aggregate revenue and distinct orders by week for each week numbering mode."""

    def get_periods(date_col: str) -> list[Column]:
        return [
            _named_struct(
                week_mode=lit(mode),
                year=calendar.week_year(date_col, mode),
                week_no=calendar.week_number(date_col, mode),
            )
            for mode in week_modes
        ]

    return _aggregate_by_period(star, get_periods).drop("units")


def sales_cube(star: Star) -> DataFrame:
    """Aggregate sales by year, customer state and category, with all subtotals.

    Null is a valid dimension value (e.g. an unknown customer), so a grouping flag per dimension marks the totals.
    """
    dimensions = list(CUBE_GROUPING_FLAGS)
    sales_df = star.sales().withColumn("year", year("full_date"))
    sales_df = lookup_join(
        lookup_join(sales_df, star.dim_customer(), "customer_key"),
        star.product_categories(),
        "product_key",
    )
    order_totals_df = sales_df.groupBy("order_id", *dimensions).agg(
        count("*").alias("units"), money_sum().alias("revenue")
    )

    # Every subset of three dimensions is a prefix of one of their rotations, so three sorts cover all eight grouping sets.
    first_row_flags = {}
    for offset in range(len(dimensions)):
        rotation = dimensions[offset:] + dimensions[:offset]
        prev_col = f"before_{offset}"
        order_window = Window.partitionBy("order_id").orderBy(*rotation)
        order_totals_df = order_totals_df.withColumn(
            prev_col, lag(struct(*dimensions)).over(order_window)
        )
        is_new_group = first_row_flags[frozenset()] = isnull(prev_col)
        for prefix_len, name in enumerate(rotation, start=1):
            is_new_group = first_row_flags[frozenset(rotation[:prefix_len])] = (
                is_new_group | ~col(prev_col)[name].eqNullSafe(col(name))
            )

    cells = [
        _named_struct(
            **{
                flag: lit(name not in grouping_set)
                for name, flag in CUBE_GROUPING_FLAGS.items()
            },
            **{
                name: col(name) if name in grouping_set else lit(None)
                for name in dimensions
            },
            orders=count_if(is_first_row),
        )
        for grouping_set, is_first_row in first_row_flags.items()
    ]
    return (
        order_totals_df.groupBy(*dimensions)
        .agg(
            F.sum("units").alias("units"),
            money_sum().alias("revenue"),
            array(*cells).alias("cells"),
        )
        .select("units", "revenue", inline("cells"))
        .groupBy(*CUBE_GROUPING_FLAGS.values(), *dimensions)
        .agg(
            F.sum("units").alias("units"),
            F.sum("orders").alias("total_orders"),
            money_sum().alias("total_revenue"),
        )
    )
