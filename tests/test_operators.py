"""Tests for the generic operators against plain Python, configured so that even tiny inputs span many tasks."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, zeroifnull

from tallymart.operators import joins
from tallymart.operators.components import connected_components
from tallymart.operators.frames import preview
from tallymart.operators.keys import first_per_key
from tallymart.operators.numbering import add_sequential_ids
from tallymart.operators.ordered import OrderedGroups
from tallymart.session import session_settings
from tests.support import get_final_plan, frame, lines, sorted_lines


@pytest.fixture(autouse=True)
def many_tasks(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


def test_first_per_key_keeps_entire_row_and_deduplicates_before_shuffle(spark):
    df = frame(
        spark,
        "key string, turn int, value string",
        "a,2,late\na,1,\nb,5,only\n,0,keyless",
    ).repartition(3)
    deduplicated_df = first_per_key(df, "key", ["turn"])
    assert sorted_lines(deduplicated_df) == ["a,1,", "b,5,only"]
    assert "row_number(), 1, Partial" in get_final_plan(deduplicated_df)


def test_sequential_ids_have_no_gaps_across_skewed_and_empty_partitions(spark):
    df = (
        spark.range(1000).select((col("id") % 3).alias("value")).repartition(7, "value")
    )
    numbered_df = add_sequential_ids(df, "number", start=11)
    assert sorted(row.number for row in numbered_df.collect()) == list(range(11, 1011))
    assert set(numbered_df.where("value = 1").collect()) == {
        row for row in numbered_df.collect() if row.value == 1
    }


def test_sequential_ids_are_stable_under_downstream_filters(spark):
    numbered_df = add_sequential_ids(spark.range(0, 100, numPartitions=4), "number")
    assert lines(numbered_df.where("id IN (7, 60)").orderBy("id")) == ["8,7", "61,60"]


def test_ordered_groups_split_hot_key_across_partitions_with_exact_results(spark):
    rng = random.Random(0)
    groups = {
        key: [rng.choice([None, -1, 4]) for _ in range(size)]
        for key, size in zip("abcde", (1, 30, 600, 2, 90))
    }
    rows = [
        (key, position, value)
        for key, values in groups.items()
        for position, value in enumerate(values)
    ]
    rng.shuffle(rows)
    ordered_groups = OrderedGroups.of(
        frame(spark, "key string, turn int, value int", rows), ["key"], ["turn"]
    )
    assert (
        ordered_groups.sliced.where("key = 'c'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 4
    )

    value = col("value")
    result = ordered_groups.with_running_total(
        "total", zeroifnull(value)
    ).with_previous("before", value)
    expected = [
        (key, position, *row_values)
        for key, values in groups.items()
        for position, row_values in enumerate(
            zip(
                values,
                accumulate(v or 0 for v in values),
                [None, *values],
                [*values[1:], None],
            )
        )
    ]
    assert sorted(result.with_next("after", value).rows().collect()) == expected


def test_with_next_skips_slices_emptied_by_filter(spark):
    filtered_groups = OrderedGroups.of(spark.range(800), [], ["id"]).where(
        col("id").isin(3, 799)
    )
    assert sorted_lines(filtered_groups.with_next("after", col("id")).rows()) == [
        "3,799",
        "799,",
    ]


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = [f"n{index:03}" for index in range(120)]
    random.Random(0).shuffle(chain)
    star_edges = [("zhub", f"s{index:02}") for index in range(50)]
    edges = [
        *zip(chain, chain[1:]),
        *star_edges,
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        ("b", "a"),
        ("x", "x"),
        ("y", None),
    ]
    actual = connected_components(
        frame(spark, "one string, other string", edges)
    ).collect()
    components = [
        sorted(chain),
        [leaf for _, leaf in star_edges] + ["zhub"],
        ["a", "b", "c"],
    ]
    assert sorted(actual) == sorted(
        (node, min_node)
        for min_node, *other_nodes in components
        for node in other_nodes
    )


@pytest.mark.parametrize("incoming_rows, broadcasts", [(10, True), (500, False)])
def test_join_keys_are_broadcast_only_below_size_threshold(
    spark, monkeypatch, incoming_rows, broadcasts
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    join_key = col("id").cast("string").alias("key")
    existing_df = spark.range(2, 5000).select(join_key)
    incoming_df = spark.range(incoming_rows).select(join_key)

    new_df = joins.filter_new_rows(incoming_df, existing_df, "key")
    assert sorted_lines(new_df) == ["0", "1"]
    joined_df = joins.selective_lookup_join(
        incoming_df, existing_df.withColumn("found", lit(1)), "key"
    )
    assert (joined_df.count(), joined_df.dropna().count()) == (
        incoming_rows,
        incoming_rows - 2,
    )
    for result_df in (
        new_df,
        joined_df,
        existing_df.join(joins.broadcast_if_small(incoming_df), "key"),
    ):
        assert ("BroadcastHashJoin" in get_final_plan(result_df)) == broadcasts


def test_preview_is_deterministic(spark):
    df = frame(spark, "name string, size int", "b,1\n,0\na,3\na,2").repartition(3)
    assert lines(preview(df, 3)) == ["a,2", "a,3", "b,1"]
    assert lines(preview(df, 1, order_by=["size"])) == [",0"]
