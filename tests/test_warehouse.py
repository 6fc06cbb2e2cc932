"""Test full and incremental warehouse loads, including idempotency and failure recovery."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tallymart import StagedStar, Warehouse
from tallymart.schemas import FACT_SALES_SCHEMA, ORDER_UPDATES_SCHEMA
from tallymart.sources.tables import StoredTable
from tallymart.warehouse import customers, incremental, merges, queries
from tallymart.warehouse.incremental import Batch, batches_from_cutoffs
from tallymart.warehouse.quarantine import refresh_with_quarantine
from tallymart.warehouse.refresh import (
    PrimaryKeyViolationError,
    refresh,
    validate_warehouse,
)
from tests.shop import shop_staging
from tests.support import (
    Stopped,
    query_duckdb,
    assert_same_rows,
    list_data_files,
    frame,
    lines,
    sorted_lines,
    make_staging,
    stop_at,
    unreadable,
)

CUTOFF = datetime(2018, 4, 1)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def staging(spark):
    """Return staging data spanning CUTOFF: o1 is complete before it, o2 has a late item, and o3 arrives after its item."""
    return make_staging(
        spark,
        orders="""
            o1,c1,shipped,2018-01-05,,2018-01-05
            o2,c1,shipped,2018-02-05,,2018-02-05
            o3,c2,shipped,2018-03-05,,2018-04-01
        """,
        items="""
            o1,1,p1,s1,1,0,2018-01-05
            o2,1,p1,s1,2,0,2018-02-05
            o2,2,p1,s1,3,0,2018-04-02
            o3,1,p1,s1,4,0,2018-03-05
        """,
        customers="""
            9,c1,u1,01001,first to arrive,AA,2018-01-05
            1,c1,u1,01001,later,AA,2018-04-02
            2,c2,u2,01002,new,BB,2018-04-02
        """,
    )


def collect_fact_ids(warehouse):
    return sorted(row.fact_id for row in warehouse.fact_sales().collect())


def test_fact_table_contains_each_sale_once_with_contiguous_ids(spark, tables):
    fact_df = queries.fact_sales_load(spark, tables)
    columns = "date_key, delivered_date_key, order_id, order_status, product_key, 1, unit_price, revenue, customer_key"
    rows = fact_df.collect()
    assert fact_df.schema == FACT_SALES_SCHEMA
    assert sorted(row.fact_id for row in rows) == list(range(1, len(rows) + 1))
    assert_same_rows(
        [row[1:] for row in rows], query_duckdb(tables, f"SELECT {columns} FROM sales")
    )


def test_refresh_overwrites_partial_output_of_interrupted_run(
    spark, warehouse, staging
):
    refresh(warehouse, staging)
    with stop_at(StoredTable, "replace", call=4), pytest.raises(Stopped):
        refresh(warehouse, shop_staging(spark))
    refresh(warehouse, shop_staging(spark))
    assert sorted_lines(validate_warehouse(warehouse)) == [
        "dim_customer,2,2,2.00",
        "dim_date,8,8,2.00",
        "dim_product,3,3,1.00",
        "fact_sales,9,9,395.00",
    ]

    warehouse.product_table.append(1, warehouse.dim_product)
    with pytest.raises(PrimaryKeyViolationError, match="dim_product"):
        validate_warehouse(warehouse)


def test_revenue_overflow_fails_load_and_preserves_fact_table(
    spark, warehouse, staging
):
    refresh(warehouse, staging, dimensions=[])
    overflow_staging = make_staging(
        spark,
        orders="o1,c1,shipped,2018-01-05,,2018-01-05",
        items="o1,1,p,s,99999999,1,2018-01-05",
    )
    with pytest.raises(PySparkException, match="does not fit"):
        refresh(warehouse, overflow_staging, dimensions=[])
    assert collect_fact_ids(warehouse) == [1, 2, 3, 4]


def test_incremental_load_defers_unmatched_rows_and_retries_idempotently(
    warehouse, staging
):
    first_batch, second_batch = batches_from_cutoffs(CUTOFF)
    incremental.load_batch(warehouse, staging, first_batch)
    first_batch_rows = set(lines(warehouse.fact_sales()))
    assert len(first_batch_rows) == 2

    with stop_at(incremental, "append_sales"), pytest.raises(Stopped):
        incremental.load_batch(warehouse, staging, second_batch)
    for batch in (second_batch, second_batch, first_batch):
        incremental.load_batch(warehouse, staging, batch)

    for conflicting_batch in (
        Batch(2, since=datetime(2018, 4, 2)),
        Batch(3, since=CUTOFF),
    ):
        with pytest.raises(ValueError, match="conflicts"):
            incremental.load_batch(warehouse, staging, conflicting_batch)

    assert collect_fact_ids(warehouse) == [1, 2, 3, 4]
    assert first_batch_rows < set(lines(warehouse.fact_sales()))
    assert sorted_lines(warehouse.sales()) == sorted_lines(StagedStar(staging).sales())
    assert sorted_lines(warehouse.dim_customer().select("customer_city")) == [
        "first to arrive",
        "new",
    ]


def test_incremental_load_continues_after_refresh_but_rejects_overlapping_batch(
    warehouse, staging
):
    refresh(warehouse, staging.arrivals(before=CUTOFF))
    with pytest.raises(ValueError, match="earlier refresh"):
        incremental.load_batch(warehouse, staging, Batch(1))
    incremental.load_batch(warehouse, staging, Batch(1, since=CUTOFF))
    assert collect_fact_ids(warehouse) == [1, 2, 3, 4]


def test_append_determines_next_id_without_reading_fact_table(warehouse, staging):
    refresh(warehouse, staging, dimensions=[])
    sales_df = StagedStar(staging).sales()
    for load_no, batch_df in enumerate([sales_df, sales_df.where("false"), sales_df]):
        with unreadable(Path(warehouse.fact_table.path).rglob("*.parquet")):
            incremental.append_sales(warehouse, batch_df, load_no)
    assert collect_fact_ids(warehouse) == list(range(1, 13))


def test_refresh_quarantines_size_and_key_violations_and_overwrites_previous_run(
    spark, warehouse, staging
):
    invalid_staging = make_staging(
        spark,
        orders="o1,c1,shipped,2018-01-05,,2018-01-05\no2,,shipped,2018-01-05,,2018-01-05",
        items="""
            o1,1,,s1,1,0,2018-01-05
            o2,1,,s1,2,0,2018-01-05
            o2,2,p9,s1,3,0,2018-01-05
            o2,3,p9,s1,99999999,1,2018-01-05
        """,
        customers="1,c1,u1,01001,alpha,LONG,2018-01-05\n2,c1,u1,01001,alpha,AA,2018-01-05",
    )
    refresh_with_quarantine(warehouse, staging)
    quarantine = refresh_with_quarantine(warehouse, invalid_staging)
    assert lines(quarantine["dim_customer"]) == ["c1,u1,01001,alpha,LONG,too_large"]
    quarantined_sales = sorted_lines(
        quarantine["fact_sales"].select("revenue", "reason")
    )
    assert quarantined_sales == [
        "1.00,no_customer",
        "100000000.00,too_large",
        "3.00,no_product",
    ]
    assert lines(warehouse.fact_sales().select("fact_id", "revenue")) == ["1,2.00"]


def test_replayed_customer_record_does_not_overwrite_newer_version(spark, tmp_path):
    table = customers.current_customers_table(spark, str(tmp_path))
    initial_df, older_df, newer_df = (
        make_staging(spark, customers=rows).customers
        for rows in (
            "8,c1,u1,1,initial,AA,2018-01-01\n2,c2,u2,2,same,,2018-01-01",
            "3,c1,u1,1,older,AA,2018-06-02\n4,c3,u3,3,older,CC,2018-06-02",
            "5,c1,u1,1,,AA,2018-06-01\n6,c2,u2,2,same,,2018-06-01\n7,c3,u3,3,newer,CC,2018-07-01",
        )
    )
    customers.load_initial_customers(table, initial_df)
    for batch_df in (older_df, newer_df, older_df, initial_df):
        customers.upsert_customers(table, batch_df)
    current_df = table.read().select("customer_key", "customer_city", "action")
    assert sorted_lines(current_df) == [
        "c1,,updated",
        "c2,same,kept",
        "c3,newer,inserted",
    ]


def test_month_reload_rewrites_only_affected_partitions(warehouse, staging):
    refresh(warehouse, staging.arrivals(before=CUTOFF), dimensions=[])
    files_before = list_data_files(warehouse.fact_table.path)
    for _ in range(2):
        assert incremental.reload_months(
            warehouse, staging, Batch(2, since=CUTOFF)
        ) == [201802, 201803]

    assert files_before & list_data_files(warehouse.fact_table.path) == {
        path for path in files_before if "=201801/" in path
    }
    assert len(set(collect_fact_ids(warehouse))) == 4
    assert sorted_lines(warehouse.sales()) == sorted_lines(StagedStar(staging).sales())


def test_status_merge_preserves_ids_and_rewrites_only_changed_partitions(
    spark, warehouse, staging
):
    refresh(warehouse, staging, dimensions=[])
    immutable_values = sorted_lines(
        warehouse.fact_sales().drop("order_status", "delivered_date_key")
    )
    files_before = list_data_files(warehouse.fact_table.path)
    updates_df = frame(
        spark,
        ORDER_UPDATES_SCHEMA,
        """
        2,o2,c9,delivered,2019-01-01,2018-02-09,2018-02-09,2018-02-09
        3,o2,c1,invoiced,2018-02-05,,2018-02-06,2018-03-01
        4,o1,c1,shipped,2018-01-05,,2018-02-06,2018-03-01
        5,unsold,c1,shipped,2018-01-05,,2018-02-06,2018-03-01
        """,
    )
    batches = updates_df, updates_df, updates_df.where("update_no = 3")
    assert [
        merges.merge_fact_status(warehouse, batch_df).count() for batch_df in batches
    ] == [2, 0, 0]

    fact_df = warehouse.fact_sales()
    assert (
        sorted_lines(fact_df.drop("order_status", "delivered_date_key"))
        == immutable_values
    )
    statuses = sorted_lines(
        fact_df.select("order_id", "order_status", "delivered_date_key").distinct()
    )
    assert statuses == ["o1,shipped,", "o2,delivered,20180209", "o3,shipped,"]
    assert files_before - list_data_files(warehouse.fact_table.path) == {
        path for path in files_before if "=201802/" in path
    }


def test_upsert_orders_result_is_independent_of_batching(spark, tmp_path, staging):
    table = merges.current_orders_table(spark, str(tmp_path))
    merges.load_initial_orders(table, staging.orders)
    older_batch = "1,o1,c1,invoiced,2018-01-05,,2018-01-06,2018-03-01\n2,o9,c1,processing,,,2018-01-06,2018-03-01"
    newer_batch = "3,o1,,delivered,2017-06-01,,2018-01-09,2018-01-09\n4,o9,c1,shipped,2018-01-01,,2018-01-06,2018-01-09"
    for batch in (older_batch, newer_batch, older_batch):
        merges.upsert_orders(table, frame(spark, ORDER_UPDATES_SCHEMA, batch))
    assert sorted_lines(
        table.read().select("order_id", "customer_id", "order_status", "action")
    ) == [
        "o1,,delivered,updated",
        "o2,c1,shipped,kept",
        "o3,c2,shipped,kept",
        "o9,c1,shipped,inserted",
    ]
