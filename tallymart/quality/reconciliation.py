"""Revenue reconciliation between staged items and the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tallymart.functions.measures import line_revenue, money_sum, zero_if_null


def reconcile_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Summarize item counts and revenue by fact load outcome: dropped, loaded once or duplicated.

    Both sides are first aggregated to one row per order, so join fan-out is counted without being materialized.
    """
    item_totals = items.groupBy("order_id").agg(
        count("*").alias("item_rows"),
        count_if(line_revenue().isNull()).alias("null_revenue_rows"),
        money_sum(zero_if_null(line_revenue())).alias("revenue"),
    )
    order_counts = orders.groupBy("order_id").agg(
        count("order_purchase_timestamp").alias("matches")
    )
    match_count = col("matches")
    outcome = (
        when(col("order_id").isNull(), "no_order_id")
        .when(match_count.isNull(), "unknown_order")
        .when(match_count == 0, "undated_order")
        .when(match_count == 1, "loaded_once")
        .otherwise("multiplied")
    )
    return (
        item_totals.join(order_counts, "order_id", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.sum("item_rows").alias("item_rows"),
            F.sum("null_revenue_rows").alias("null_revenue_rows"),
            money_sum().alias("item_revenue"),
            F.sum(col("item_rows") * zero_if_null(match_count)).alias("fact_rows"),
            money_sum(col("revenue") * zero_if_null(match_count)).alias("fact_revenue"),
        )
    )
