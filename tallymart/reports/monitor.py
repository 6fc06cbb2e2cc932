"""Reports for the daily operations dashboard.

"The window" covers ``as_of`` and the preceding ``days`` days. "The previous day" is the previous day with sales
inside the window, so gaps are skipped and the window's first day has no previous day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    desc_nulls_last,
    explode,
    get,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    unix_date,
    when,
)

from tallymart.defaults import (
    AS_OF,
    DELAY_DAYS,
    DELAYED_ORDERS_LIMIT,
    OPEN_STATUSES,
    WINDOW_DAYS,
)
from tallymart.functions.calendar import Period
from tallymart.functions.labels import dollar_label, format_percent, format_whole_number
from tallymart.functions.measures import (
    count_distinct_orders,
    growth_percent_or_zero,
    growth_percent,
    money_sum,
    zero_if_null,
)
from tallymart.operators.joins import lookup_join, selective_lookup_join
from tallymart.schemas import TOTAL_DECIMAL
from tallymart.session import materialize
from tallymart.warehouse.star import Star


def _daily_totals_in_window(star: Star, as_of: date, days: int) -> DataFrame:
    return (
        star.order_sales(Period.trailing(as_of, days))
        .groupBy("full_date")
        .agg(
            money_sum().alias("daily_revenue"),
            count_distinct_orders().alias("total_orders"),
        )
        .withColumn(
            "previous_day_revenue",
            lag("daily_revenue").over(Window.orderBy("full_date")),
        )
    )


def daily_revenue_trend(
    star: Star, as_of: date = AS_OF, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return revenue, orders and the previous day's revenue for each day in the window, earliest first."""
    return _daily_totals_in_window(star, as_of, days).orderBy("full_date")


def daily_growth(star: Star, as_of: date = AS_OF, days: int = WINDOW_DAYS) -> DataFrame:
    """Return daily totals in the window with revenue growth over the previous day, latest first."""
    growth = growth_percent(col("daily_revenue"), col("previous_day_revenue"))
    return (
        _daily_totals_in_window(star, as_of, days)
        .withColumn("daily_growth_percent", growth)
        .orderBy(desc("full_date"))
    )


def headline_kpis(
    star: Star, as_of: date = AS_OF, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return one row of KPIs for the window's latest sales day, which may be ``as_of``. Missing values are 0."""
    latest_day = _daily_totals_in_window(star, as_of, days).agg(
        max_by(struct("*"), "full_date").alias("day")
    )
    return latest_day.select(
        zero_if_null("day.daily_revenue").alias("revenue_yesterday"),
        zero_if_null("day.total_orders").alias("orders_yesterday"),
        growth_percent_or_zero(
            col("day.daily_revenue"), col("day.previous_day_revenue")
        ).alias("growth_pct"),
    )


def overdue_sales(
    star: Star,
    as_of: date = AS_OF,
    delay_days: int = DELAY_DAYS,
    statuses: Sequence[str] = OPEN_STATUSES,
) -> DataFrame:
    """Return sales from the full history that are still open more than ``delay_days`` days after purchase."""
    return (
        star.sales(Period.older_than(as_of, delay_days), statuses)
        .withColumnRenamed("full_date", "order_date")
        .withColumn("days_pending", datediff(lit(as_of), "order_date"))
    )


def bottleneck_orders(overdue: DataFrame, n: int = DELAYED_ORDERS_LIMIT) -> DataFrame:
    """Return the ``n`` oldest rows of :func:`overdue_sales`. Multi-item orders have one row per item."""
    return (
        overdue.select("order_id", "order_date", "order_status", "days_pending")
        .orderBy(desc("days_pending"), "order_id", "order_status")
        .limit(n)
    )


def delayed_order_counts(
    overdue: DataFrame, n: int = DELAYED_ORDERS_LIMIT
) -> DataFrame:
    """Return one row with the :func:`bottleneck_orders` row count and the uncapped count of delayed orders."""
    return overdue.agg(
        least(count("*"), lit(n)).alias("action_required_count"),
        count_distinct_orders().alias("delayed_orders"),
    )


def headline_cards(star: Star, as_of: date = AS_OF) -> DataFrame:
    """Return one row of values and formatted labels for the dashboard's KPI cards."""
    alert_count = delayed_order_counts(overdue_sales(star, as_of)).select(
        "action_required_count"
    )
    return headline_kpis(star, as_of).withColumns(
        {
            "action_required_count": alert_count.scalar(),
            "revenue_label": dollar_label("revenue_yesterday"),
            "orders_label": format_whole_number("orders_yesterday"),
            "growth_label": format_percent("growth_pct", 1),
        }
    )


def status_distribution(
    star: Star, as_of: date = AS_OF, days: int = WINDOW_DAYS
) -> DataFrame:
    """Count distinct orders per status for sales in the window."""
    return (
        star.order_sales(Period.trailing(as_of, days))
        .groupBy("order_status")
        .agg(count_distinct_orders().alias("count"))
    )


def _top_categories(
    star: Star, as_of: date, days: int, n: int, measure: str
) -> DataFrame:
    # Pre-aggregate by product to shrink the join and avoid skew from best sellers.
    product_totals = (
        star.sales(Period.trailing(as_of, days))
        .groupBy("product_key")
        .agg(F.sum("quantity").alias("units"), money_sum().alias("revenue"))
    )
    return (
        selective_lookup_join(
            product_totals, star.product_categories(), "product_key", "inner"
        )
        .groupBy("category_name")
        .agg(
            F.sum("units").alias("units_sold_this_week"),
            money_sum().alias("revenue_this_week"),
        )
        .orderBy(desc_nulls_last(measure), asc_nulls_last("category_name"))
        .limit(n)
    )


def top_categories_by_units(
    star: Star, as_of: date = AS_OF, days: int = WINDOW_DAYS, n: int = 10
) -> DataFrame:
    """Return the window's top categories by units. Unmatched products are dropped; null categories form one group."""
    return _top_categories(star, as_of, days, n, "units_sold_this_week")


def top_categories_by_revenue(
    star: Star, as_of: date = AS_OF, days: int = WINDOW_DAYS, n: int = 10
) -> DataFrame:
    """Return the window's top categories by revenue."""
    return _top_categories(star, as_of, days, n, "revenue_this_week").drop(
        "units_sold_this_week"
    )


def delayed_orders(star: Star, as_of: date = AS_OF) -> DataFrame:
    """Return all delayed orders with revenue and customer details for follow-up."""
    order_totals = (
        overdue_sales(star, as_of)
        .groupBy(
            "order_id", "order_date", "order_status", "customer_key", "days_pending"
        )
        .agg(count("*").alias("item_rows"), money_sum().alias("order_revenue"))
    )
    return selective_lookup_join(
        order_totals, star.dim_customer(), "customer_key"
    ).select(
        *order_totals.columns, "customer_unique_id", "customer_city", "customer_state"
    )


def kpi_backfill(
    star: Star, days: int = WINDOW_DAYS, delay_days: int = DELAY_DAYS
) -> DataFrame:
    """Backfill the dashboard KPIs with each sales day as ``as_of``, in a single pass over the sales."""
    open_items = when(col("order_status").isin(*OPEN_STATUSES), col("quantity"))
    order_date_totals = (
        star.order_sales()
        .groupBy("order_id", "full_date")
        .agg(money_sum().alias("revenue"), F.sum(open_items).alias("open_items"))
    )
    # Distinct order counts are not additive across days, because duplicate rows can give an order several dates.
    # To avoid double counting, each date counts for only ``reach`` more days, ending before the order's next date.
    next_date = lead("full_date").over(
        Window.partitionBy("order_id").orderBy("full_date")
    )
    daily = (
        order_date_totals.withColumn(
            "reach", least(datediff(next_date, "full_date") - 1, lit(days))
        )
        .groupBy(col("full_date").alias("as_of"))
        .agg(
            money_sum().alias("day_revenue"),
            F.sum("open_items").alias("open_items"),
            array(*[count_if(col("reach") >= age) for age in range(days + 1)]).alias(
                "orders_by_age"
            ),
        )
    )
    date_window = Window.orderBy(unix_date("as_of"))
    trailing_window = date_window.rangeBetween(-days, 0)
    prior_window = date_window.rangeBetween(-days, -1)
    overdue_window = date_window.rangeBetween(
        Window.unboundedPreceding, -delay_days - 1
    )
    window_orders = aggregate(
        "window_days",
        lit(0).cast("bigint"),
        lambda acc, day: acc
        + get(day["orders_by_age"], datediff("as_of", day["as_of"])),
    )
    return daily.withColumn(
        "window_days",
        collect_list(struct("as_of", "orders_by_age")).over(trailing_window),
    ).select(
        "as_of",
        "day_revenue",
        col("orders_by_age")[0].alias("day_orders"),
        F.sum("day_revenue")
        .over(trailing_window)
        .cast(TOTAL_DECIMAL)
        .alias("window_revenue"),
        window_orders.alias("window_orders"),
        growth_percent_or_zero(
            col("day_revenue"), last("day_revenue").over(prior_window)
        ).alias("growth_pct"),
        zero_if_null(F.sum("open_items").over(overdue_window)).alias("overdue_items"),
    )


def revenue_drop_alerts(
    star: Star, days: int = WINDOW_DAYS, drop_factor: int = 2
) -> DataFrame:
    """Return dates when a state's revenue fell below ``1 / drop_factor`` of its average over the prior ``days`` days.

    Days without sales have no rows but must still trigger an alert, so each day's revenue is exploded forward to
    the dates whose baseline it contributes to, instead of using a lookback window.
    """
    sales = lookup_join(star.order_sales(), star.dim_customer(), "customer_key")
    daily = materialize(
        sales.groupBy("customer_state", "full_date").agg(money_sum().alias("revenue"))
    )
    start_date = daily.agg(date_add(F.min("full_date"), days)).scalar()
    end_date = daily.agg(F.max("full_date")).scalar()
    age = col("age")
    return (
        daily.withColumn("age", explode(sequence(lit(0), lit(days))))
        .groupBy("customer_state", date_add("full_date", age).alias("full_date"))
        .agg(
            zero_if_null(money_sum(when(age == 0, col("revenue")))).alias(
                "daily_revenue"
            ),
            money_sum(when(age > 0, col("revenue"))).alias("prior_week_revenue"),
        )
        .where(col("full_date").between(start_date, end_date))
        .where(
            col("prior_week_revenue")
            > greatest(col("daily_revenue") * (days * drop_factor), lit(0))
        )
    )
