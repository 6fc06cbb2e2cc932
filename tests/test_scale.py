"""Test scalability: predicate pushdown, skew handling and avoiding quadratic work."""

import re
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from tallymart import StagedStar, Staging, Warehouse
from tallymart.definitions import get_sql_definition
from tallymart.mining import baskets
from tallymart.mining import queries as mining_queries
from tallymart.operators import joins
from tallymart.operators.frames import union_by_name
from tallymart.reports import buyers, estimates, monitor, products, sales
from tallymart.session import (
    CHECKPOINT_DIR_KEY,
    materialize,
    create_scratch_dir,
    session_settings,
    get_shared_dir,
)
from tallymart.warehouse.refresh import refresh
from tests.shop import shop_staging
from tests.support import (
    assert_matches_sql,
    data_dir,
    get_final_plan,
    frame,
    lines,
    sorted_lines,
    make_staging,
)

# Simulate a large input with a few megabytes: disable auto-broadcast joins and lower the AQE skew thresholds.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        yield


def find_file_scan(table, plan):
    return next(
        line for line in plan.splitlines() if "FileScan" in line and table in line
    )


def test_staging_scans_push_down_date_filters_and_prune_columns(
    spark, sample_tables, as_if_large
):
    plan = get_final_plan(
        monitor.status_distribution(StagedStar.from_parquet(spark, sample_tables))
    )
    assert (
        "GreaterThanOrEqual(order_purchase_timestamp,2018-04-24T00:00)"
        in find_file_scan("stg_orders", plan)
    )
    assert "LessThan(order_purchase_timestamp,2018-05-02T00:00)" in find_file_scan(
        "stg_orders", plan
    )
    assert "ReadSchema: struct<order_id:string>" in find_file_scan("stg_items", plan)


def test_date_filter_prunes_fact_partitions_without_join(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    refresh(warehouse, shop_staging(spark), dimensions=[])
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        plan = get_final_plan(monitor.daily_growth(warehouse))
    assert re.search(
        r"PartitionFilters: .*purchase_month#\d+ >= 201804.*purchase_month#\d+ <= 201805",
        plan,
    )
    assert "GreaterThanOrEqual(date_key,20180424)" in plan
    assert "Join" not in plan


def test_small_order_set_prefilters_items_and_customers_before_shuffle(
    spark, sample_tables, as_if_large, monkeypatch
):
    star = StagedStar.from_parquet(spark, sample_tables)
    expected = sorted_lines(sales.drilldown_items(star))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 20_000)
    assert sorted_lines(sales.drilldown_items(star)) == expected
    for report, table in [
        (monitor.status_distribution, "stg_items"),
        (sales.drilldown_items, "stg_customers"),
    ]:
        plan_above_scan = get_final_plan(report(star)).partition(table)[0]
        assert "LeftSemi" in plan_above_scan.rpartition("Exchange hashpartitioning")[2]


@pytest.mark.parametrize(
    "table, column, report, join_key",
    [
        ("stg_items", "order_id", estimates.quarterly_counts, "order_id"),
        ("stg_orders", "order_id", sales.quarterly_sales, "order_id"),
        ("stg_items", "product_id", products.period_to_date_revenue, "product_key"),
        ("stg_orders", "customer_id", buyers.buyer_activity, "customer_key"),
    ],
)
def test_hot_join_key_triggers_aqe_skew_join(
    spark, as_if_large, table, column, report, join_key
):
    staging = Staging.from_parquet(spark, data_dir("sf0.1"))
    df = staging.table(table)
    skewed_key = when(
        pmod(F.hash(*df.columns), lit(3)) == 0, df.first()[column]
    ).otherwise(col(column))
    skewed = Staging(
        lambda name: (
            df.withColumn(column, skewed_key).repartition(8)
            if name == table
            else staging.table(name)
        )
    )
    assert f"SortMergeJoin(skew=true) [{join_key}#" in get_final_plan(
        report(StagedStar(skewed))
    )


@pytest.mark.parametrize(
    "report, expected",
    [
        (sales.quarterly_sales, "2018,Q2,2000000000000.00,3000000000000.00,1"),
        (
            partial(sales.drilldown_month, year=2018),
            "5,May,3000000000000.00,1000000000000",
        ),
        (
            partial(sales.drilldown_day, year=2018, month=5),
            "2018-05-01,1,3000000000000.00",
        ),
        (monitor.daily_growth, "2018-05-01,3000000000000.00,1,,"),
        (monitor.status_distribution, "shipped,1"),
        (estimates.order_value_quantiles, "2018,Q2,1" + ",3000000000000.00" * 3),
    ],
)
def test_hot_key_on_both_sides_is_aggregated_without_join_explosion(
    spark, as_if_large, report, expected
):
    base_staging = make_staging(
        spark,
        orders="o1,c1,shipped,2018-05-01,,2018-05-01",
        items="o1,1,p1,s1,2,1,2018-05-01",
    )
    copy_index = explode(sequence(lit(1), lit(10**6)))
    star = StagedStar(
        Staging(lambda name: base_staging.table(name).withColumn("copy", copy_index))
    )
    assert lines(report(star)) == [expected]


def test_lookup_join_does_not_shuffle_hot_key_rows(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    df = spark.range(30_000, numPartitions=6).select(
        expr("if(id % 3 = 0, 0, id) AS key")
    )
    joined_df = joins.lookup_join_with_hot_keys(
        df, spark.range(30_000).selectExpr("id AS key", "-id AS value"), "key"
    )
    assert joined_df.where("key = -value").count() == 30_000
    hot_key_counts = (
        joined_df.groupBy(spark_partition_id()).agg(count_if(col("key") == 0)).collect()
    )
    assert max(count for _, count in hot_key_counts) == 1667


def test_bulk_order_of_100k_products_avoids_pairwise_expansion(spark):
    bulk_df = spark.range(100_000).select(
        lit("bulk"), concat(lit("p"), col("id").cast("string"))
    )
    items_df = frame(
        spark, "order_id string, product_id string", "o1,p1\no1,p2\no1,other\no2,p1"
    ).union(bulk_df)
    assert lines(baskets.find_frequent_pairs(items_df)) == ["p1,p2,2,3,2,1.0"]

    ranks_df = baskets.compute_copurchase_pagerank(items_df, iterations=2)
    assert sorted_lines(ranks_df.groupBy("neighbours").count()) == [
        "100000,2",
        "2,1",
        "99999,99998",
    ]
    assert ranks_df.agg(F.sum("score")).first()[0] == pytest.approx(1)


def test_counts_neighbours_in_overlapping_bulk_orders_without_pairwise_expansion(spark):
    id_ranges = {"a": (0, 60_000), "b": (30_000, 100_000)}
    items_df = union_by_name(
        spark.range(*bounds).withColumn("order_id", lit(name))
        for name, bounds in id_ranges.items()
    )
    counts_df = baskets.count_neighbours(
        baskets.get_basket_members(items_df.withColumnRenamed("id", "product_id"))
    )
    assert sorted_lines(counts_df.groupBy("neighbours").count()) == [
        "59999,30000",
        "69999,40000",
        "99999,30000",
    ]


def test_count_neighbours_scales_linearly_when_bulk_order_overlaps_many_smaller_orders(
    spark, monkeypatch
):
    def get_max_intermediate_row_count(size):
        """Return the peak materialized row count with each product in the bulk order and three staggered orders of 120."""
        materialized = []
        monkeypatch.setattr(
            baskets,
            "materialize",
            lambda df: materialized.append(materialize(df)) or materialized[-1],
        )
        small_order_ids = [
            expr(f"'{offset}/' || (id + {offset}) % {size} div 120")
            for offset in (0, 7, 50)
        ]
        order_ids = explode(array(lit("bulk"), *small_order_ids))
        items_df = spark.range(size).select(
            col("id").alias("product_id"), order_ids.alias("order_id")
        )
        counts_df = baskets.count_neighbours(baskets.get_basket_members(items_df))
        assert lines(counts_df.groupBy("neighbours").count()) == [f"{size - 1},{size}"]
        return max(df.count() for df in materialized)

    assert get_max_intermediate_row_count(
        100_800
    ) == 7 * get_max_intermediate_row_count(14_400)


@pytest.mark.parametrize(
    "query", [mining_queries.basket_pairs, mining_queries.copurchase_rank]
)
def test_bulk_size_threshold_does_not_affect_results(
    spark, awkward_tables, monkeypatch, query
):
    monkeypatch.setattr(baskets, "BULK_SIZE", 2)
    assert_matches_sql(
        query(spark, awkward_tables), get_sql_definition(query), awkward_tables
    )


def test_scratch_dir_uses_configured_checkpoint_dir(spark, tmp_path):
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, settings), session_settings(
        spark, {CHECKPOINT_DIR_KEY: str(tmp_path)}
    ):
        assert create_scratch_dir(spark, "test").startswith(f"{tmp_path}/")


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
