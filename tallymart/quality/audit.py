"""Column profiling with a single pass over each table."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
)

from tallymart.operators.frames import quote_identifier, union_by_name
from tallymart.sources.staging import Staging

# Maximum lengths, in characters, of the corresponding target columns in a relational copy of the warehouse.
DECLARED_LENGTHS = {
    "stg_orders": {"order_id": 50, "customer_id": 50, "order_status": 20},
    "stg_items": {"product_id": 50},
    "stg_customers": {
        "customer_id": 50,
        "customer_unique_id": 50,
        "customer_zip_code_prefix": 10,
        "customer_city": 100,
        "customer_state": 2,
    },
    "stg_products": {"product_id": 50, "product_category_name": 100},
    "stg_translation": {"product_category_name_english": 100},
}


def _profile_columns(
    table_name: str, df: DataFrame, column_stats: Iterable[Column]
) -> DataFrame:
    """Evaluate one struct of aggregates per column and return one row per column."""
    stats_df = df.agg(array(*column_stats).alias("figures"))
    return stats_df.select(lit(table_name).alias("table_name"), inline("figures"))


def audit_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, data type, row count and null count of every column in the given tables."""

    def build_column_stats(df: DataFrame) -> Iterable[Column]:
        for position, field in enumerate(df.schema):
            yield struct(
                lit(field.name).alias("column_name"),
                lit(position).alias("position"),
                lit(field.dataType.simpleString()).alias("data_type"),
                count("*").alias("row_count"),
                count_if(isnull(quote_identifier(field.name))).alias("null_count"),
            )

    return union_by_name(
        _profile_columns(name, df, build_column_stats(df))
        for name, df in tables.items()
    )


def find_length_violations(
    staging: Staging,
    declared_lengths: Mapping[str, Mapping[str, int]] = DECLARED_LENGTHS,
) -> DataFrame:
    """For each column with a declared length, count the values that exceed it and report the maximum length found."""

    def build_length_stats(lengths: Mapping[str, int]) -> Iterable[Column]:
        for name, max_length in lengths.items():
            yield struct(
                lit(name).alias("column_name"),
                lit(max_length).alias("declared_length"),
                count_if(length(name) > max_length).alias("too_long_rows"),
                F.max(length(name)).alias("longest"),
            )

    return union_by_name(
        _profile_columns(name, staging.table(name), build_length_stats(lengths))
        for name, lengths in declared_lengths.items()
    )
