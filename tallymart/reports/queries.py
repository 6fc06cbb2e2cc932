"""Entry points that run each report on the staging tables in ``data_dir`` with default dates and limits.

Queries that write output use a new directory in the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymart.defaults import DRILL_YEAR
from tallymart.functions.calendar import Period
from tallymart.operators.frames import preview
from tallymart.reports import (
    buyers,
    estimates,
    logistics,
    monitor,
    places,
    products,
    sales,
    subtotals,
)
from tallymart.session import materialize, create_scratch_dir
from tallymart.sources.staging import Staging
from tallymart.sources.tables import export_csv, store
from tallymart.warehouse.star import StagedStar


def quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales amount, revenue and distinct orders per quarter."""
    return sales.quarterly_sales(StagedStar.from_parquet(spark, data_dir))


def rollup_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and distinct orders per quarter."""
    return sales.rollup_quarter(StagedStar.from_parquet(spark, data_dir))


def quarterly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled series for the quarterly chart."""
    return sales.quarterly_series(StagedStar.from_parquet(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and units per month."""
    return sales.monthly_sales(StagedStar.from_parquet(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year revenue growth per month."""
    return sales.yoy_growth(StagedStar.from_parquet(spark, data_dir))


def drilldown_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down from one year to monthly totals."""
    return sales.drilldown_month(StagedStar.from_parquet(spark, data_dir))


def drilldown_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down from one month to daily totals."""
    return sales.drilldown_day(StagedStar.from_parquet(spark, data_dir))


def drilldown_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down from one day to line items."""
    return sales.drilldown_items(StagedStar.from_parquet(spark, data_dir))


def weekday_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue and average order value per day of the week."""
    return sales.weekday_performance(StagedStar.from_parquet(spark, data_dir))


def weekend_category_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one year's shipped and delivered weekend sales by quarter and English category."""
    return sales.slice_sales(
        StagedStar.from_parquet(spark, data_dir),
        by=["quarter", "category_name_english"],
        where={"is_weekend": True, "order_status": ["shipped", "delivered"]},
        period=Period.year(DRILL_YEAR),
    )


def weekly_sales_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly revenue and orders for all three week numbering schemes."""
    return subtotals.weekly_sales(StagedStar.from_parquet(spark, data_dir))


def time_rollup_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subtotals per day, month, quarter and year, plus the grand total."""
    return subtotals.time_rollup(StagedStar.from_parquet(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the sales cube by year, customer state and category."""
    cube = subtotals.sales_cube(StagedStar.from_parquet(spark, data_dir))
    return store(cube, create_scratch_dir(spark, "reports"), "sales_cube")


def top_customer_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states by customer row count."""
    return places.top_customer_states(Staging.from_parquet(spark, data_dir).customers)


def top_seller_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cities by seller row count."""
    return places.top_seller_cities(Staging.from_parquet(spark, data_dir).sellers)


def category_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five category translations."""
    return preview(Staging.from_parquet(spark, data_dir).translation, n=5)


def daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this week's daily revenue growth."""
    return monitor.daily_growth(StagedStar.from_parquet(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this week's revenue and orders per day."""
    return monitor.daily_revenue_trend(StagedStar.from_parquet(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders and growth for the latest sales day."""
    return monitor.headline_kpis(StagedStar.from_parquet(spark, data_dir))


def headline_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs, their formatted labels and the alert count."""
    return monitor.headline_cards(StagedStar.from_parquet(spark, data_dir))


def bottleneck_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty oldest overdue sales."""
    return monitor.bottleneck_orders(
        monitor.overdue_sales(StagedStar.from_parquet(spark, data_dir))
    )


def action_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`bottleneck_orders` row count and the uncapped count of delayed orders."""
    return monitor.delayed_order_counts(
        monitor.overdue_sales(StagedStar.from_parquet(spark, data_dir))
    )


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count this week's orders per status."""
    return monitor.status_distribution(StagedStar.from_parquet(spark, data_dir))


def top_categories_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this week's top ten categories by units sold."""
    return monitor.top_categories_by_units(StagedStar.from_parquet(spark, data_dir))


def top_categories_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this week's top ten categories by revenue."""
    return monitor.top_categories_by_revenue(StagedStar.from_parquet(spark, data_dir))


def delayed_order_drill_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all delayed orders with customer details to CSV and return them."""
    delayed = materialize(
        monitor.delayed_orders(StagedStar.from_parquet(spark, data_dir))
    )
    export_csv(delayed, create_scratch_dir(spark, "exports"), "delayed_orders")
    return delayed


def monitor_kpi_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the dashboard KPIs for every historical sales day."""
    return monitor.kpi_backfill(StagedStar.from_parquet(spark, data_dir))


def revenue_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates when a state's revenue fell below half its trailing average."""
    return monitor.revenue_drop_alerts(StagedStar.from_parquet(spark, data_dir))


def period_to_date_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-, quarter- and year-to-date revenue per category and day."""
    return products.period_to_date_revenue(StagedStar.from_parquet(spark, data_dir))


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by week-over-week increase in units sold."""
    return products.trending_products(StagedStar.from_parquet(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per category and quarter."""
    return products.top_products_per_category(StagedStar.from_parquet(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes."""
    return products.abc_classes(StagedStar.from_parquet(spark, data_dir))


def freight_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight's share of revenue by category and weight."""
    return products.freight_by_weight(StagedStar.from_parquet(spark, data_dir))


def ordered_vs_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily sales by purchase date and by delivery date."""
    return logistics.ordered_vs_delivered(StagedStar.from_parquet(spark, data_dir))


def open_backlog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of open and overdue orders."""
    return logistics.open_backlog_history(Staging.from_parquet(spark, data_dir).orders)


def delivery_time_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery time statistics per customer state and quarter."""
    return logistics.delivery_time_by_state(Staging.from_parquet(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales volume and delayed orders per seller."""
    return logistics.seller_scorecard(Staging.from_parquet(spark, data_dir))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer retention per monthly cohort."""
    return buyers.cohort_retention(StagedStar.from_parquet(spark, data_dir))


def buyer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores per buyer."""
    return buyers.rfm_scores(StagedStar.from_parquet(spark, data_dir))


def approx_quarterly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, customers and products per quarter."""
    return estimates.quarterly_counts(StagedStar.from_parquet(spark, data_dir))


def approx_trailing_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers over trailing windows from stored daily sketches."""
    sketches = estimates.daily_buyer_sketches(StagedStar.from_parquet(spark, data_dir))
    return estimates.estimate_trailing_buyers(
        store(sketches, create_scratch_dir(spark, "reports"), "daily_buyer_sketches")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per quarter."""
    return estimates.order_value_quantiles(StagedStar.from_parquet(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products whose share of all items meets the default support threshold."""
    return estimates.find_frequent_products(Staging.from_parquet(spark, data_dir).items)


def sampled_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly orders and revenue from a stored 10% sample of whole orders."""
    star = StagedStar.from_parquet(spark, data_dir)
    sample = store(
        estimates.sample_orders(star),
        create_scratch_dir(spark, "reports"),
        "sampled_sales",
    )
    return estimates.estimate_yearly_totals(star, sample)
