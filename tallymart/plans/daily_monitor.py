"""Daily operations monitor: load source files and build the dashboard tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymart.defaults import AS_OF
from tallymart.functions.labels import days_label
from tallymart.reports import monitor
from tallymart.session import run_concurrently
from tallymart.sources.deliveries import STAR_FILES, build_staging_from_raw
from tallymart.sources.tables import store
from tallymart.sources.text_tables import RawTables, load_required_files
from tallymart.warehouse.refresh import refresh
from tallymart.warehouse.star import Star, Warehouse


def build_monitor_panels(star: Star, as_of: date = AS_OF) -> dict[str, DataFrame]:
    """Build the dashboard panels, keyed by output table name."""
    delayed_orders = monitor.bottleneck_orders(monitor.overdue_sales(star, as_of))
    return {
        "headline_cards": monitor.headline_cards(star, as_of),
        "daily_revenue_trend": monitor.daily_revenue_trend(star, as_of),
        "status_distribution": monitor.status_distribution(star, as_of),
        "delayed_orders": delayed_orders.withColumn(
            "days_label", days_label(col("days_pending"))
        ),
        "top_categories_by_revenue": monitor.top_categories_by_revenue(star, as_of),
    }


def run_daily_monitor(
    spark: SparkSession, folders: Sequence[str], location: str, as_of: date = AS_OF
) -> dict[str, DataFrame]:
    """Load new files, rebuild the star schema, then overwrite and return the panel tables.

    Output goes to the ``staging``, ``warehouse`` and ``panels`` subfolders of ``location``. A missing file does not
    fail the run: it is logged and listed in the additional ``source_files`` panel.
    """
    source_files = load_required_files(
        spark, folders, f"{location}/staging", STAR_FILES, "skip", "report"
    )
    warehouse = Warehouse(spark, f"{location}/warehouse")
    refresh(
        warehouse, build_staging_from_raw(RawTables(spark, f"{location}/staging").scan)
    )
    panels = {**build_monitor_panels(warehouse, as_of), "source_files": source_files}
    stored_panels = run_concurrently(
        spark, lambda name: store(panels[name], f"{location}/panels", name), panels
    )
    return dict(zip(panels, stored_panels))
