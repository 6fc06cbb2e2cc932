"""Build sales records and the rows of the sales fact table.

A sale is one unit sold: an order row with a purchase timestamp joined to an item row on order id.
Duplicate rows and all statuses are counted, including cancelled orders. Revenue includes freight.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, to_date

from tallymart.functions.calendar import (
    ALL_TIME,
    Period,
    date_from_key,
    date_key,
    month_key,
)
from tallymart.functions.measures import checked_amount, line_revenue, money_sum
from tallymart.operators.joins import lookup_join
from tallymart.operators.numbering import add_sequential_ids

# Partition column of the fact table: the purchase month as a yyyymm integer.
PURCHASE_MONTH = "purchase_month"


def _prepare_dated_orders(orders: DataFrame, *extra_columns: str) -> DataFrame:
    return orders.where(col("order_purchase_timestamp").isNotNull()).select(
        "order_id",
        "order_status",
        col("customer_id").alias("customer_key"),
        to_date("order_purchase_timestamp").alias("full_date"),
        to_date("order_delivered_customer_date").alias("delivered_date"),
        *extra_columns,
    )


def sales(
    orders: DataFrame,
    items: DataFrame,
    order_columns: Sequence[str] = (),
    item_columns: Sequence[str] = (),
) -> DataFrame:
    """Join orders to items to return one row per sale, including any extra columns requested from either side."""
    line_items = items.select(
        "order_id",
        col("product_id").alias("product_key"),
        lit(1).alias("quantity"),
        col("price").alias("unit_price"),
        line_revenue().alias("revenue"),
        *item_columns,
    )
    return _prepare_dated_orders(orders, *order_columns).join(line_items, "order_id")


def order_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return sales totals for each order row.

    Items are pre-aggregated before the shuffle and join. This reduces a hot order key to one row and avoids a
    many-to-many join if the order row is also duplicated.
    """
    totals = items.groupBy("order_id").agg(
        count("*").alias("quantity"),
        money_sum("price").alias("sales_amount"),
        money_sum(line_revenue()).alias("revenue"),
    )
    return lookup_join(_prepare_dated_orders(orders), totals, "order_id", "inner")


def fact_rows(sales_df: DataFrame) -> DataFrame:
    """Project sales to the fact table schema, without ``fact_id``."""
    return sales_df.select(
        date_key("full_date").alias("date_key"),
        date_key("delivered_date").alias("delivered_date_key"),
        "order_id",
        "order_status",
        "product_key",
        "quantity",
        "unit_price",
        checked_amount(col("revenue")).alias("revenue"),
        "customer_key",
        month_key("full_date").alias(PURCHASE_MONTH),
    )


def numbered_fact_rows(sales_df: DataFrame, first_id: int = 1) -> DataFrame:
    """Return fact rows with sequential ids, ready to be written.

    Rebalancing produces a few evenly sized files per month and splits any month too large for one task.
    """
    return add_sequential_ids(
        fact_rows(sales_df).hint("rebalance", PURCHASE_MONTH), "fact_id", first_id
    )


def collect_purchase_months(df: DataFrame) -> list[int]:
    """Return the distinct purchase months in ``df``, ascending. Collects only one row per month."""
    return sorted(month for (month,) in df.select(PURCHASE_MONTH).distinct().collect())


def read_stored_sales(fact_df: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Return the fact rows in ``period`` with the columns of :func:`sales`, pruning other month partitions."""
    if period.first:
        start_date = lit(period.first)
        fact_df = fact_df.where(
            (col(PURCHASE_MONTH) >= month_key(start_date))
            & (col("date_key") >= date_key(start_date))
        )
    if period.last:
        end_date = lit(period.last)
        fact_df = fact_df.where(
            (col(PURCHASE_MONTH) <= month_key(end_date))
            & (col("date_key") <= date_key(end_date))
        )
    return fact_df.select(
        "order_id",
        "order_status",
        "customer_key",
        date_from_key(col("date_key")).alias("full_date"),
        date_from_key(col("delivered_date_key")).alias("delivered_date"),
        "product_key",
        "quantity",
        "unit_price",
        "revenue",
    )
