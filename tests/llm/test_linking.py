"""Test partitioning tiles across tasks and clustering the matched pairs into connected components."""

import math
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tallymart.llm.linking import _find_spanning_edges, cluster_within_groups, map_tiles
from tallymart.session import session_settings
from tests.support import frame


def test_tiles_stay_complete_and_sorted_across_batches_and_sort_key_collisions(spark):
    rows = [
        (group, tile, node % 2, node)
        for node in (5, 2, 4, 1, 3)
        for group in range(-2, 4)
        for tile in range(4)
    ]

    def collect_nodes_by_tile(batch, bounds):
        return pa.record_batch(
            {
                "nodes": [
                    batch["node"][start:stop].to_pylist()
                    for start, stop in pairwise(bounds)
                ]
            }
        )

    tiles_df = frame(spark, "group long, tile long, side int, node long", rows)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = map_tiles(
            tiles_df, collect_nodes_by_tile, "nodes array<long>"
        ).collect()
    assert [row.nodes for row in actual] == [[2, 4, 1, 3, 5]] * 24


@pytest.mark.parametrize("rows_per_task", [150, 1000])
def test_clusters_chains_and_skips_distributed_iterations_for_single_task(
    spark, monkeypatch, rows_per_task
):
    for module in ("llm.linking", "operators.frames"):
        monkeypatch.setattr(
            f"tallymart.{module}.ROWS_PER_TASK", rows_per_task, raising=False
        )
    nodes = random.Random(0).sample(range(-500, 500), 400)
    if rows_per_task > len(nodes):
        monkeypatch.setattr("tallymart.operators.components._large_star", None)
    chains = [nodes[:300], nodes[300:]]
    pairs = [pair for chain in chains for pair in pairwise(chain)]
    rows = [(group, node, 0) for group, pair in enumerate(pairs) for node in pair]
    members_df = frame(spark, "group long, node long, sketch long", rows)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = cluster_within_groups(
            members_df, lambda left, right: left[:, None] == right, slice_rows=64
        ).collect()
    assert sorted(actual) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_verification_is_batched_across_tiles_and_linear_in_duplicate_count():
    bounds = np.array([*range(0, 301, 3), 2300])
    nodes = np.arange(2300)
    batch_sizes = []
    contents = [b"odd" if node < 300 and node % 3 == 0 else b"same" for node in nodes]
    batch = pa.record_batch(
        {
            "node": nodes,
            "label": nodes,
            "side": nodes * 0,
            "sketch": nodes * 0,
            "content": contents,
        }
    )

    def verify_pairs(texts, left, right):
        batch_sizes.append(len(left))
        return np.array(texts)[left] == np.array(texts)[right]

    edges = _find_spanning_edges(
        batch,
        bounds,
        lambda left, right: left[:, None] == right,
        bytes.__eq__,
        verify_pairs,
    )
    expected = [(node, node - 1) for node in range(2, 300, 3)] + [
        (node, 300) for node in range(301, 2300)
    ]
    assert sorted(zip(*edges.to_pydict().values())) == expected
    assert 0 < len(batch_sizes) <= 2 and sum(batch_sizes) < len(nodes)


def test_large_group_does_not_reverify_pairs_rejected_within_slices(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def verify_pair(left, right):
        comparison_count.add(1)
        return left == right

    rows = [(0, node, 0, b"%d" % (node % 100)) for node in range(120)]
    members_df = frame(
        spark, "group long, node long, sketch long, content binary", rows
    )
    result_df = cluster_within_groups(
        members_df,
        lambda left, right: left[:, None] == right,
        verify_pair,
        slice_rows=64,
    )
    assert sorted(result_df.collect()) == [
        (node, node - 100) for node in range(100, 120)
    ]
    assert comparison_count.value < 1.25 * math.comb(len(rows), 2)


def test_batches_sketch_comparisons_for_small_tiles_without_cross_tile_edges():
    nodes, calls = np.arange(700), []
    sides = np.tile([0, 0, 0, 1, 1, 2, 2], 100)
    sketches = np.tile([5, 6, 5, 7, 7, 5, 6], 100)
    sketches[-1] = 7
    batch = pa.record_batch(
        {"node": nodes, "label": nodes, "side": sides, "sketch": sketches}
    )
    bounds = np.flatnonzero(np.isin(np.arange(701) % 7, [0, 3]))
    edges = _find_spanning_edges(
        batch,
        bounds,
        lambda left, right: calls.append(1) or left[:, None] == right,
        None,
        None,
    )
    expected = [(node + 2, node) for node in range(0, 700, 7)] + [
        (697, 696),
        (699, 696),
    ]
    assert sorted(zip(*edges.to_pydict().values())) == expected
    assert len(calls) < 20
