"""Logistics reports: delivery times, order backlog and seller performance."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    create_map,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from tallymart.defaults import AS_OF, DELAY_DAYS, OPEN_STATUSES
from tallymart.functions.calendar import year_and_quarter
from tallymart.functions.measures import count_distinct_orders, money_sum, zero_if_null
from tallymart.operators.joins import lookup_join
from tallymart.sources.staging import Staging
from tallymart.warehouse import dimensions, facts
from tallymart.warehouse.star import Star


def delivery_days() -> Column:
    """Return the calendar days from purchase to delivery, or null if either date is missing."""
    return datediff("order_delivered_customer_date", "order_purchase_timestamp")


def ordered_vs_delivered(star: Star) -> DataFrame:
    """Compare daily orders and revenue by purchase date and by delivery date.

    ``in_dim_date`` is false for delivery dates that an inner join to the date dimension would drop.
    """
    date_roles = create_map(
        lit("ordered"), "full_date", lit("delivered"), "delivered_date"
    )
    role_totals = (
        star.order_sales()
        .select("order_id", "revenue", explode(date_roles).alias("role", "full_date"))
        .where(col("full_date").isNotNull())
        .groupBy("full_date", "role")
        .agg(count_distinct_orders().alias("orders"), money_sum().alias("revenue"))
    )
    pivoted = role_totals.groupBy("full_date").agg(
        *[
            zero_if_null(F.max(when(col("role") == role, col(measure)))).alias(
                f"{role}_{measure}"
            )
            for role in ("ordered", "delivered")
            for measure in ("orders", "revenue")
        ]
    )
    purchase_dates = star.dim_date().select("full_date", lit(True).alias("in_dim_date"))
    return pivoted.join(purchase_dates, "full_date", "left").fillna(
        {"in_dim_date": False}
    )


def open_backlog_history(orders: DataFrame, delay_days: int = DELAY_DAYS) -> DataFrame:
    """Return daily counts of open orders and of those open for more than ``delay_days`` days.

    An undelivered order counts only if it has an open status. Each order emits deltas on the dates its state
    changes, and running sums give the daily counts, so the cost does not depend on how long it stays open.
    """
    open_intervals = (
        orders.where(
            col("order_id").isNotNull() & col("order_purchase_timestamp").isNotNull()
        )
        .groupBy("order_id")
        .agg(
            to_date(F.min("order_purchase_timestamp")).alias("start"),
            to_date(F.min("order_delivered_customer_date")).alias("end"),
            bool_or(col("order_status").isin(*OPEN_STATUSES)).alias("is_open"),
        )
        .where(col("end").isNotNull() | col("is_open"))
        .groupBy("start", "end")
        .count()
    )
    start = col("start")
    end = col("end")
    count = col("count")
    events = []
    for metric, metric_start in {
        "open": start,
        "overdue": date_add(start, delay_days + 1),
    }.items():
        order_count = when(end.isNull() | (end > metric_start), count).otherwise(0)
        for day, delta in ((metric_start, order_count), (end, -order_count)):
            events.append(
                struct(
                    lit(metric).alias("level"), day.alias("day"), delta.alias("change")
                )
            )
    daily_deltas = (
        open_intervals.select("start", inline(array(*events)))
        .where(col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.sum(when(col("level") == "open", col("change"))).alias("open"),
            F.sum(when(col("level") == "overdue", col("change"))).alias("overdue"),
            F.min("start").alias("first_start"),
            F.max("start").alias("last_start"),
        )
    )
    date_window = Window.orderBy("day")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    backlog = daily_deltas.select(
        greatest("day", F.min("first_start").over(unbounded_window)).alias("since"),
        least(
            date_sub(lead("day").over(date_window), 1),
            F.max("last_start").over(unbounded_window),
        ).alias("until"),
        zero_if_null(F.sum("open").over(date_window)).alias("open_orders"),
        zero_if_null(F.sum("overdue").over(date_window)).alias("overdue_orders"),
    )
    return backlog.where(col("since") <= col("until")).select(
        explode(sequence("since", "until")).alias("full_date"),
        "open_orders",
        "overdue_orders",
    )


def delivery_time_by_state(staging: Staging, delay_days: int = DELAY_DAYS) -> DataFrame:
    """Return the mean, median and 90th percentile of delivery days per customer state and purchase quarter.

    Durations are whole days, so a histogram gives exact percentiles without sorting a state's orders.
    """
    deliveries = staging.orders.select(
        col("customer_id").alias("customer_key"),
        *year_and_quarter("order_purchase_timestamp"),
        delivery_days().alias("days"),
    ).where(col("days") >= 0)
    group_cols = ["customer_state", "year", "quarter"]
    histogram = (
        lookup_join(
            deliveries, dimensions.dim_customer(staging.customers), "customer_key"
        )
        .groupBy(*group_cols, "days")
        .count()
        .withColumn(
            "so_far",
            F.sum("count").over(Window.partitionBy(*group_cols).orderBy("days")),
        )
        .withColumn("in_all", F.sum("count").over(Window.partitionBy(*group_cols)))
    )
    days, count = col("days"), col("count")

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("in_all") * percent, days))

    return histogram.groupBy(*group_cols).agg(
        F.sum(count).alias("deliveries"),
        (F.sum(days * count) / F.sum(count)).alias("avg_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        zero_if_null(F.sum(when(days > delay_days, count))).alias("slow_deliveries"),
    )


def seller_scorecard(
    staging: Staging, as_of: date = AS_OF, delay_days: int = DELAY_DAYS
) -> DataFrame:
    """Return location, sales volume and delayed orders per seller. Multi-seller orders count for each seller."""
    sales = facts.sales(staging.orders, staging.items, item_columns=["seller_id"])
    is_delayed = col("order_status").isin(*OPEN_STATUSES) & (
        datediff(lit(as_of), "full_date") > delay_days
    )
    seller_metrics = (
        sales.where(col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("units"),
            money_sum().alias("total_revenue"),
            count_distinct_orders().alias("total_orders"),
            count_distinct("product_key").alias("products_sold"),
            count_distinct(when(is_delayed, col("order_id"))).alias("delayed_orders"),
        )
    )
    return seller_metrics.join(
        dimensions.build_seller_rows(staging.sellers), "seller_id", "left"
    ).select("seller_id", "seller_city", "seller_state", *seller_metrics.columns[1:])
