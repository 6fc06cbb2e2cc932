"""Rebuild the warehouse with column size and foreign key constraints enforced. Invalid rows are quarantined intact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnotnull, isnull, length, lit, when

from tallymart.operators.joins import lookup_join
from tallymart.schemas import AMOUNT_DECIMAL, MAX_STRING_LENGTHS
from tallymart.session import materialize
from tallymart.sources.staging import Staging
from tallymart.sources.tables import store
from tallymart.warehouse.facts import numbered_fact_rows
from tallymart.warehouse.star import StagedStar, Warehouse


def refresh_with_quarantine(
    warehouse: Warehouse, staging: Staging, week_mode: str = "monday"
) -> dict[str, DataFrame]:
    """Overwrite the star schema and its quarantine tables; return the quarantined rows keyed by target table.

    A row's ``reason`` is 'too_large' if a value does not fit its column, or for a sale 'no_product' or 'no_customer'
    if a key is not in its stored dimension. Nulls always pass. Staging is the only input, so a failed run can be rerun.
    """
    star = StagedStar(staging, week_mode)
    quarantine = {}

    def quarantine_and_filter(name: str, df: DataFrame) -> DataFrame:
        flagged_df = materialize(df)
        quarantine[name] = store(
            flagged_df.where(isnotnull("reason")),
            f"{warehouse.location}/quarantine",
            name,
        )
        return flagged_df.where(isnull("reason"))

    warehouse.date_table.replace(star.dim_date())
    for name in ("dim_customer", "dim_product"):
        dim_df = star.table(name)
        warehouse.tables[name].replace(
            quarantine_and_filter(
                name,
                dim_df.withColumn(
                    "reason", when(_exceeds_max_length(dim_df), "too_large")
                ),
            )
        )
    warehouse.fact_table.replace(
        numbered_fact_rows(
            quarantine_and_filter(
                "fact_sales", _with_quarantine_reason(star.sales(), warehouse)
            )
        )
    )
    return quarantine


def _exceeds_max_length(df: DataFrame) -> Column:
    return greatest(
        *[
            length(name) > max_length
            for name, max_length in MAX_STRING_LENGTHS.items()
            if name in df.columns
        ]
    )


def _with_quarantine_reason(sales_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    revenue = col("revenue")
    reason = when(
        _exceeds_max_length(sales_df)
        | (revenue.isNotNull() & revenue.try_cast(AMOUNT_DECIMAL).isNull()),
        "too_large",
    )
    joined_df = sales_df
    for dimension in ("product", "customer"):
        join_key = f"{dimension}_key"
        match_col = f"{dimension}_known"
        joined_df = lookup_join(
            joined_df,
            warehouse.table(f"dim_{dimension}").select(
                join_key, lit(True).alias(match_col)
            ),
            join_key,
        )
        reason = reason.when(isnotnull(join_key) & isnull(match_col), f"no_{dimension}")
    return joined_df.select(*sales_df.columns, reason.alias("reason"))
