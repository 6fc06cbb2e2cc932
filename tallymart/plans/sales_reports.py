"""Main batch job: rebuild the star schema, then write the ten standard sales and operations reports."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymart import defaults
from tallymart.operators.frames import create_local_dataframe
from tallymart.plans.statements import SPARK_ERRORS, error_summary
from tallymart.reports import monitor, sales
from tallymart.schemas import BIGINT, STRING, columns
from tallymart.session import run_concurrently
from tallymart.sources.staging import Staging
from tallymart.sources.tables import store
from tallymart.warehouse.refresh import refresh
from tallymart.warehouse.star import Star, Warehouse

log = logging.getLogger(__name__)

Report = Callable[[Star], DataFrame]

REPORT_STATUS_SCHEMA = columns(report=STRING, row_count=BIGINT, error_message=STRING)


@dataclass(frozen=True)
class ReportDates:
    """The as-of date for the operations reports, and the year, month and day for the drill-down reports."""

    as_of: date = defaults.AS_OF
    year: int = defaults.DRILL_YEAR
    month: int = defaults.DRILL_MONTH
    day: date = defaults.DRILL_DAY


def get_standard_reports(dates: ReportDates) -> dict[str, Report]:
    """Return the report builders for the main batch job, keyed by output table name."""
    return {
        "quarterly_sales": sales.quarterly_sales,
        "yoy_growth": sales.yoy_growth,
        "drilldown_month": partial(sales.drilldown_month, year=dates.year),
        "drilldown_day": partial(
            sales.drilldown_day, year=dates.year, month=dates.month
        ),
        "drilldown_items": partial(sales.drilldown_items, day=dates.day),
        "rollup_quarter": sales.rollup_quarter,
        "weekday_performance": sales.weekday_performance,
        "daily_growth": partial(monitor.daily_growth, as_of=dates.as_of),
        "bottleneck_orders": lambda star: monitor.bottleneck_orders(
            monitor.overdue_sales(star, dates.as_of)
        ),
        "top_categories_by_units": partial(
            monitor.top_categories_by_units, as_of=dates.as_of
        ),
    }


def write_reports(
    warehouse: Warehouse, reports: Mapping[str, Report], location: str
) -> DataFrame:
    """Write each report to its own table. A failed report is recorded with its error and does not stop the others."""

    def write_report(name: str) -> tuple[str, int | None, str | None]:
        try:
            return name, store(reports[name](warehouse), location, name).count(), None
        except SPARK_ERRORS as error:
            log.error("Report %s failed. %s", name, error_summary(error))
            return name, None, error_summary(error)

    return create_local_dataframe(
        warehouse.spark,
        run_concurrently(warehouse.spark, write_report, reports),
        REPORT_STATUS_SCHEMA,
    )


def run_sales_reports(
    spark: SparkSession,
    staging: Staging,
    location: str,
    dates: ReportDates = ReportDates(),
) -> DataFrame:
    """Overwrite ``<location>/warehouse`` and ``<location>/reports``; return each report's row count or error."""
    warehouse = Warehouse(spark, f"{location}/warehouse")
    refresh(warehouse, staging)
    return write_reports(warehouse, get_standard_reports(dates), f"{location}/reports")
