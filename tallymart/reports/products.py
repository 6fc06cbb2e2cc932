"""Product and category sales reports by period, rank, revenue share and weight.

Sales are pre-aggregated by product before joining the product dimension to avoid skew from best sellers.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    count,
    count_if,
    desc,
    lit,
    trunc,
    when,
)

from tallymart.defaults import AS_OF, WINDOW_DAYS
from tallymart.functions.calendar import Period, year_and_quarter
from tallymart.functions.measures import money_sum, zero_if_null, rounded_percent
from tallymart.operators.joins import lookup_join, selective_lookup_join
from tallymart.operators.keys import top_n_per_key
from tallymart.operators.ordered import OrderedGroups
from tallymart.schemas import TOTAL_DECIMAL
from tallymart.warehouse.star import Star


def period_to_date_revenue(star: Star) -> DataFrame:
    """Return daily and month-, quarter- and year-to-date revenue per category and sales day."""
    daily = (
        lookup_join(star.sales(), star.product_categories(), "product_key", "inner")
        .groupBy("category_name", "full_date")
        .agg(zero_if_null(money_sum()).alias("daily_revenue"))
    )
    running_totals = {}
    for name, unit in {
        "mtd_revenue": "month",
        "qtd_revenue": "quarter",
        "ytd_revenue": "year",
    }.items():
        period_window = Window.partitionBy(
            "category_name", trunc("full_date", unit)
        ).orderBy("full_date")
        running_totals[name] = (
            F.sum("daily_revenue").over(period_window).cast(TOTAL_DECIMAL)
        )
    # Each category has only one row per day, and partitioning by category lets all three windows share a shuffle.
    return daily.repartition("category_name").withColumns(running_totals)


def trending_products(
    star: Star, as_of: date = AS_OF, days: int = WINDOW_DAYS, n: int = 10
) -> DataFrame:
    """Return the top ``n`` products by increase in units sold over the previous window of equal length."""
    in_current_window = col("full_date") >= lit(as_of - timedelta(days))
    sort_order = [desc("units_gained"), asc("product_key")]
    trending = (
        star.sales(Period.trailing(as_of, 2 * days + 1))
        .where(col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(
            count_if(in_current_window).alias("units_this_week"),
            count_if(~in_current_window).alias("units_last_week"),
        )
        .withColumn("units_gained", col("units_this_week") - col("units_last_week"))
        .where(col("units_gained") > 0)
        .orderBy(*sort_order)
        .limit(n)
    )
    return (
        selective_lookup_join(trending, star.product_categories(), "product_key")
        .select(
            "product_key",
            "category_name",
            "units_this_week",
            "units_last_week",
            "units_gained",
        )
        .orderBy(*sort_order)
    )


def top_products_per_category(star: Star, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by units sold per category and quarter."""
    product_totals = (
        star.sales()
        .groupBy("product_key", *year_and_quarter("full_date"))
        .agg(count("*").alias("units"), money_sum().alias("total_revenue"))
        .join(star.product_categories(), "product_key")
    )
    group_cols = ["year", "quarter", "category_name"]
    top_products = top_n_per_key(
        product_totals, group_cols, [desc("units"), "product_key"], n
    )
    return top_products.select(
        *group_cols, "position", "product_key", "units", "total_revenue"
    )


def abc_classes(star: Star, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the cumulative share of those ranked higher."""
    product_revenue = (
        star.sales()
        .where(col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(money_sum().alias("total_revenue"))
        .where(col("total_revenue") > 0)
        .withColumn("highest_first", -col("total_revenue"))
    )
    ordered_products = OrderedGroups.of(
        product_revenue, [], ["highest_first", "product_key"]
    )
    grand_total = ordered_products.rows().agg(F.sum("total_revenue")).scalar()
    ranked = ordered_products.with_running_total("position", lit(1)).with_running_total(
        "so_far", col("total_revenue")
    )
    scaled_preceding_revenue = (col("so_far") - col("total_revenue")) * 100
    abc_class = (
        when(scaled_preceding_revenue < col("grand_total") * a_percent, "A")
        .when(scaled_preceding_revenue < col("grand_total") * b_percent, "B")
        .otherwise("C")
    )
    return (
        ranked.rows()
        .withColumn("grand_total", grand_total)
        .select(
            "product_key",
            "total_revenue",
            "position",
            (col("so_far").cast("double") / col("grand_total").cast("double")).alias(
                "cumulative_share"
            ),
            abc_class.alias("abc_class"),
        )
    )


def freight_by_weight(star: Star) -> DataFrame:
    """Return freight's revenue share by English category and weight (kg, rounded up), excluding null revenue."""
    product_totals = (
        star.sales()
        .where(col("revenue").isNotNull())
        .groupBy("product_key")
        .agg(
            count("*").alias("units"),
            money_sum("unit_price").alias("prices"),
            money_sum().alias("revenue"),
        )
    )
    weight_kg = when(col("weight_g") > 0, ceil(col("weight_g") / 1000).cast("int"))
    return (
        product_totals.join(star.dim_product(), "product_key")
        .groupBy("category_name_english", weight_kg.alias("weight_kg"))
        .agg(
            F.sum("units").alias("units"),
            money_sum(col("revenue") - col("prices")).alias("total_freight"),
            money_sum().alias("total_revenue"),
        )
        .withColumn(
            "freight_percent",
            rounded_percent(col("total_freight"), col("total_revenue")),
        )
    )
