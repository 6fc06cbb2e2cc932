"""Standalone entry points for running each warehouse load end to end.

Each function reads the staging tables in ``data_dir``, loads a new warehouse in the shared scratch directory and
returns the stored result. Incremental loads replay history: rows received before the cutoff are loaded first.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from tallymart.defaults import LOAD_CUTOFF
from tallymart.functions.measures import money_sum, zero_if_null
from tallymart.operators.frames import conform_to_schema, union_by_name
from tallymart.operators.joins import broadcast_if_small
from tallymart.schemas import (
    DIM_CUSTOMER_SCHEMA,
    ORDER_UPDATES_SCHEMA,
    ORDERS_SCHEMA,
    STRING,
    TOTAL_DECIMAL,
    columns,
)
from tallymart.session import materialize, create_scratch_dir
from tallymart.sources.staging import Staging, read_table
from tallymart.sources.tables import LOAD_NO, store
from tallymart.warehouse import customers, dimensions, incremental, merges
from tallymart.warehouse.facts import PURCHASE_MONTH, numbered_fact_rows
from tallymart.warehouse.history import (
    build_address_history,
    sales_with_product_version,
)
from tallymart.warehouse.quarantine import refresh_with_quarantine
from tallymart.warehouse.refresh import refresh, validate_warehouse
from tallymart.warehouse.star import StagedStar, Warehouse


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"))


def _create_warehouse_with_fact(spark: SparkSession, staging: Staging) -> Warehouse:
    warehouse = _create_scratch_warehouse(spark)
    warehouse.fact_table.replace(numbered_fact_rows(StagedStar(staging).sales()))
    return warehouse


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the date dimension, with one row per purchase date."""
    warehouse = _create_scratch_warehouse(spark)
    warehouse.date_table.replace(StagedStar.from_parquet(spark, data_dir).dim_date())
    return warehouse.dim_date()


def dim_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the customer dimension, deduplicated to the first row per customer ID."""
    warehouse = _create_scratch_warehouse(spark)
    warehouse.customer_table.replace(
        StagedStar.from_parquet(spark, data_dir).dim_customer()
    )
    return warehouse.dim_customer()


def dim_product_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the product dimension, with measurements and English category names."""
    warehouse = _create_scratch_warehouse(spark)
    warehouse.product_table.replace(
        StagedStar.from_parquet(spark, data_dir).dim_product()
    )
    return warehouse.dim_product()


def fact_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the fact table, with one row per sale and surrogate keys starting at 1."""
    return _create_warehouse_with_fact(
        spark, Staging.from_parquet(spark, data_dir)
    ).fact_sales()


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all four tables, validate their keys and return their control totals."""
    warehouse = _create_scratch_warehouse(spark)
    refresh(warehouse, Staging.from_parquet(spark, data_dir))
    return validate_warehouse(warehouse)


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three batches (before, on and after the cutoff day) and return each table's load history."""
    staging = Staging.from_parquet(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    batches = incremental.batches_from_cutoffs(
        LOAD_CUTOFF, LOAD_CUTOFF + timedelta(days=1)
    )
    for batch in batches:
        incremental.load_batch(warehouse, staging, batch)
    return incremental.get_load_history(warehouse, [batch.number for batch in batches])


def dim_customer_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after a second batch, with each row's ``origin``: 'stored' or 'inserted'."""
    staging = Staging.from_parquet(spark, data_dir)
    table = _create_scratch_warehouse(spark).customer_table
    for batch in incremental.batches_from_cutoffs(LOAD_CUTOFF):
        batch_staging = staging.arrivals(batch.since, batch.before)
        table.insert_absent(
            batch.number, dimensions.dim_customer(batch_staging.customers)
        )
    origin = when(col(LOAD_NO) == 1, "stored").otherwise("inserted")
    return table.read_with_load_no().select(
        *DIM_CUSTOMER_SCHEMA.names, origin.alias("origin")
    )


def fact_sales_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the sales in two loads and return the stored ``fact_id`` range and totals per load."""
    staging = Staging.from_parquet(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    history, increment = (
        incremental.get_incremental_sales(staging, b)
        for b in incremental.batches_from_cutoffs(LOAD_CUTOFF)
    )
    incremental.append_sales(warehouse, history, load_no=1)
    incremental.append_sales(
        warehouse, increment.select(*sorted(increment.columns)), load_no=2
    )
    return (
        warehouse.fact_table.read_with_load_no()
        .groupBy(LOAD_NO)
        .agg(
            count("*").alias("row_count"),
            F.min("fact_id").alias("first_fact_id"),
            F.max("fact_id").alias("last_fact_id"),
            count_distinct("fact_id").alias("distinct_fact_ids"),
            count("delivered_date_key").alias("delivered_rows"),
            money_sum("unit_price").alias("total_sales_amount"),
            money_sum().alias("total_revenue"),
        )
    )


def fact_month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the partitions affected by the increment and return each month's row count and revenue before and after."""
    staging = Staging.from_parquet(spark, data_dir)
    warehouse = _create_warehouse_with_fact(spark, staging.arrivals(before=LOAD_CUTOFF))

    def get_monthly_totals(suffix: str) -> DataFrame:
        totals = count("*").alias(f"rows_{suffix}"), money_sum().alias(
            f"revenue_{suffix}"
        )
        return warehouse.fact_table.read().groupBy(PURCHASE_MONTH).agg(*totals)

    before_df = materialize(get_monthly_totals("before"))
    reloaded_months = incremental.reload_months(
        warehouse, staging, incremental.Batch(2, since=LOAD_CUTOFF)
    )
    return (
        get_monthly_totals("after")
        .join(before_df, PURCHASE_MONTH, "left")
        .select(
            col(PURCHASE_MONTH).cast("string").alias("yyyymm"),
            zero_if_null("rows_before").alias("rows_before"),
            "revenue_before",
            "rows_after",
            "revenue_after",
            col(PURCHASE_MONTH).isin(reloaded_months).alias("reloaded"),
        )
    )


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the sales in two loads, compact the fact table and return load count, row count and revenue per month."""
    staging = Staging.from_parquet(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    for batch in incremental.batches_from_cutoffs(LOAD_CUTOFF):
        incremental.append_sales(
            warehouse, incremental.get_incremental_sales(staging, batch), batch.number
        )
    warehouse.fact_table.compact()
    return (
        warehouse.fact_table.read_with_load_no()
        .groupBy(PURCHASE_MONTH)
        .agg(
            count_distinct(LOAD_NO).alias("loads"),
            count("*").alias("row_count"),
            money_sum().alias("revenue"),
        )
    )


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update feed and return the current orders, each marked 'kept', 'updated' or 'inserted'."""
    table = merges.current_orders_table(spark, create_scratch_dir(spark, "warehouse"))
    merges.load_initial_orders(table, Staging.from_parquet(spark, data_dir).orders)
    merges.upsert_orders(
        table, read_table(spark, data_dir, "order_updates", ORDER_UPDATES_SCHEMA)
    )
    return table.read().select(*ORDERS_SCHEMA.names, "action")


def fact_status_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update feed into the fact table and return its rows with a ``changed`` flag."""
    warehouse = _create_warehouse_with_fact(
        spark, Staging.from_parquet(spark, data_dir)
    )
    changed_df = merges.merge_fact_status(
        warehouse, read_table(spark, data_dir, "order_updates", ORDER_UPDATES_SCHEMA)
    )
    return (
        warehouse.fact_sales()
        .join(
            broadcast_if_small(changed_df).withColumn("changed", lit(True)),
            "fact_id",
            "left",
        )
        .fillna({"changed": False})
        .select(
            "order_id",
            "date_key",
            "product_key",
            "revenue",
            "order_status",
            "delivered_date_key",
            "changed",
        )
    )


def buyer_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the address history of each buyer."""
    history = build_address_history(Staging.from_parquet(spark, data_dir).customers)
    return store(
        history, create_scratch_dir(spark, "warehouse"), "buyer_location_history"
    )


def sales_product_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its product's category and weight as of the purchase time."""
    return sales_with_product_version(Staging.from_parquet(spark, data_dir))


def dim_customer_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch (SCD Type 1) and return the customers, each marked 'kept', 'updated' or 'inserted'."""
    staging = Staging.from_parquet(spark, data_dir)
    table = customers.current_customers_table(
        spark, create_scratch_dir(spark, "warehouse")
    )
    customers.load_initial_customers(
        table, staging.arrivals(before=LOAD_CUTOFF).customers
    )
    customers.upsert_customers(table, staging.arrivals(since=LOAD_CUTOFF).customers)
    return table.read().select(*DIM_CUSTOMER_SCHEMA.names, "action")


def warehouse_quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer, product and sale with its load ``outcome``: 'stored' or the quarantine reason."""
    warehouse = _create_scratch_warehouse(spark)
    quarantine = refresh_with_quarantine(
        warehouse, Staging.from_parquet(spark, data_dir)
    )
    detail_schema = columns(
        order_id=STRING, product_key=STRING, customer_key=STRING, revenue=TOTAL_DECIMAL
    )

    def label_rows(name: str, df: DataFrame, outcome: Column) -> DataFrame:
        missing_columns = {
            column: lit(None)
            for column in detail_schema.names
            if column not in df.columns
        }
        labelled_df = df.withColumns(
            {"table_name": lit(name), "outcome": outcome, **missing_columns}
        )
        return conform_to_schema(
            labelled_df,
            columns(columns(table_name=STRING), detail_schema, outcome=STRING),
        )

    return union_by_name(
        label_rows(name, warehouse.table(name), lit("stored")).union(
            label_rows(name, rejected_df, col("reason"))
        )
        for name, rejected_df in quarantine.items()
    )
