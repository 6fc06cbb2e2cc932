"""Build the time series for the quarterly revenue and orders chart from source order and item files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymart.reports.sales import quarterly_series
from tallymart.session import run_concurrently
from tallymart.sources.deliveries import (
    STAGING_FILES,
    read_required_files,
    build_staging_from_raw,
)
from tallymart.sources.staging import Staging
from tallymart.sources.tables import store
from tallymart.warehouse.refresh import refresh
from tallymart.warehouse.star import Warehouse

log = logging.getLogger(__name__)

CHART_SOURCES = ("stg_orders", "stg_items")


def run_quarterly_chart(
    spark: SparkSession, folders: Sequence[str], location: str
) -> DataFrame:
    """Overwrite both staging tables, the date dimension, the fact table and the series; return the sorted series."""
    source_tables = build_staging_from_raw(
        read_required_files(
            spark, folders, [STAGING_FILES[name] for name in CHART_SOURCES]
        ).scan
    )

    def write_staging_table(name: str) -> tuple[str, DataFrame]:
        return name, store(
            source_tables.table(name).drop("row_no"), f"{location}/staging", name
        )

    staging = Staging.of(
        **dict(run_concurrently(spark, write_staging_table, CHART_SOURCES))
    )
    warehouse = Warehouse(spark, f"{location}/warehouse")
    refresh(warehouse, staging, dimensions=["dim_date"])
    series = store(quarterly_series(warehouse), location, "quarterly_series")
    if series.isEmpty():
        log.warning("The deliveries hold no sales, so the quarterly series is empty.")
    return series.orderBy("year", "quarter")
