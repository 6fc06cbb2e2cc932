"""An SCD Type 1 customer dimension, the counterpart of the star schema's insert-only dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, min_by, struct, when

from tallymart.functions.calendar import month_key
from tallymart.operators.joins import lookup_join, prefilter
from tallymart.operators.keys import first_per_key
from tallymart.schemas import (
    BIGINT,
    DIM_CUSTOMER_SCHEMA,
    INT,
    STRING,
    TIMESTAMP_NTZ,
    columns,
)
from tallymart.sources.tables import StoredTable

ATTRIBUTE_COLUMNS = DIM_CUSTOMER_SCHEMA.names[1:]

# ``loaded_until`` is a customer's latest ``received_at`` in the initial load, and ``applied_row_no`` is the last row
# upserted since. A customer stays in the month partition it was first written to.
CURRENT_CUSTOMERS_SCHEMA = columns(
    DIM_CUSTOMER_SCHEMA,
    action=STRING,
    loaded_until=TIMESTAMP_NTZ,
    applied_row_no=BIGINT,
    arrival_month=INT,
)


def current_customers_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the table with one row per account; ``action`` is 'kept', 'updated' or 'inserted' since initial load."""
    return StoredTable(
        spark, location, "current_customers", CURRENT_CUSTOMERS_SCHEMA, "arrival_month"
    )


def load_initial_customers(table: StoredTable, customers: DataFrame) -> None:
    """Overwrite the table with the first row (lowest ``row_no``) for each customer."""
    initial_customers = (
        _with_customer_key(customers)
        .groupBy("customer_key")
        .agg(
            *[min_by(name, "row_no").alias(name) for name in ATTRIBUTE_COLUMNS],
            F.max("received_at").alias("loaded_until"),
            month_key(F.min("received_at")).alias("arrival_month"),
        )
        .withColumns({"action": lit("kept"), "applied_row_no": lit(None)})
    )
    table.replace(initial_customers.hint("rebalance", "arrival_month"))


def upsert_customers(table: StoredTable, customers: DataFrame) -> None:
    """Upsert the latest row (highest ``row_no``) for each customer. Nulls overwrite existing values.

    Rows covered by the initial load, or no newer than the last applied row, are ignored. The upsert is therefore
    idempotent, and rows can be batched arbitrarily and loaded in any order.
    """
    target = table.read_for_rewrite()
    incoming = _with_customer_key(customers)
    existing = (
        prefilter(target, incoming, "customer_key")
        .withColumn("before", struct(*ATTRIBUTE_COLUMNS))
        .drop(*ATTRIBUTE_COLUMNS)
    )
    is_stale = (col("received_at") <= col("loaded_until")) | (
        col("row_no") <= col("applied_row_no")
    )
    new_records = lookup_join(incoming, existing, "customer_key").where(
        ~is_stale.eqNullSafe(True)
    )
    action = (
        when(col("action").isNull(), "inserted")
        .when(
            (col("action") == "kept") & (struct(*ATTRIBUTE_COLUMNS) != col("before")),
            "updated",
        )
        .otherwise(col("action"))
    )
    month = coalesce("arrival_month", month_key("received_at"))
    latest = first_per_key(new_records, "customer_key", [desc("row_no")])
    changes = latest.withColumns(
        {"action": action, "applied_row_no": col("row_no"), "arrival_month": month}
    )
    table.upsert(changes)


def _with_customer_key(customers: DataFrame) -> DataFrame:
    return customers.withColumnRenamed("customer_id", "customer_key").where(
        col("customer_key").isNotNull()
    )
