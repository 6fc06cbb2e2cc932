"""Full refresh of the warehouse from staging."""

import logging
from collections.abc import Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from tallymart.operators.frames import union_by_name
from tallymart.quality.keys import orphan_report
from tallymart.schemas import TOTAL_DECIMAL
from tallymart.session import run_concurrently
from tallymart.sources.staging import Staging
from tallymart.sources.tables import store
from tallymart.warehouse.facts import numbered_fact_rows
from tallymart.warehouse.star import DIMENSIONS, StagedStar, Warehouse

log = logging.getLogger(__name__)


class PrimaryKeyViolationError(RuntimeError):
    """Raised when a stored table has a null or duplicate primary key."""


def refresh(
    warehouse: Warehouse,
    staging: Staging,
    week_mode: str = "monday",
    dimensions: Sequence[str] = DIMENSIONS,
) -> None:
    """Overwrite the dimensions, then the fact table. Only staging is read, so an interrupted run is safe to retry."""
    star = StagedStar(staging, week_mode)
    steps = [partial(numbered_fact_rows, star.sales())]
    steps += [
        partial(warehouse.tables[name].replace, star.table(name)) for name in dimensions
    ]
    fact_df, *_ = run_concurrently(warehouse.spark, call, steps)
    warehouse.fact_table.replace(fact_df)


def control_figures(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct primary key count and a control total for each stored table."""
    control_totals = {
        "dim_date": count_if("is_weekend"),
        "dim_customer": count_distinct("customer_unique_id"),
        "dim_product": count("category_name_english"),
        "fact_sales": F.sum("revenue"),
    }
    return union_by_name(
        table.read().agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(table.schema.names[0]).alias("distinct_keys"),
            control_totals[table.name].cast(TOTAL_DECIMAL).alias("control_total"),
        )
        for table in warehouse.tables.values()
    )


def validate_warehouse(warehouse: Warehouse) -> DataFrame:
    """Validate the stored tables' keys, write the results to the warehouse and return the control totals.

    Parquet enforces no constraints. A primary key violation raises an error; orphan foreign keys are only reported,
    because a sale with an unknown product or customer still counts.
    """
    checks = [
        partial(
            store, control_figures(warehouse), warehouse.location, "control_figures"
        ),
        partial(store, orphan_report(warehouse), warehouse.location, "orphan_report"),
    ]
    totals_df, orphans_df = run_concurrently(warehouse.spark, call, checks)
    invalid_tables = [
        row.table_name
        for row in totals_df.collect()
        if row.row_count != row.distinct_keys
    ]
    if invalid_tables:
        raise PrimaryKeyViolationError(
            f"Null or repeated primary keys in {', '.join(sorted(invalid_tables))}."
        )
    for row in orphans_df.where(col("orphan_rows") > 0).collect():
        log.warning(
            "%d fact rows have a %s that its dimension lacks.",
            row.orphan_rows,
            row.relationship,
        )
    return totals_df
