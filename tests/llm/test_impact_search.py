"""Test score-at-a-time search against brute-force scoring."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallymart.definitions import get_sql_definition
from tallymart.llm import impact_search, queries
from tallymart.llm.impact_search import build_index, quantise, search
from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, frame

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_vectors, k):
    for query_id, query in query_vectors.items():
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        )


def build_shard(vectors):
    table = pa.table(
        {
            "vec_id": np.arange(len(vectors)),
            "vector": vectors.tolist(),
            "shard": [0] * len(vectors),
        }
    )
    return impact_search._IndexShard(
        *impact_search._build_shard_index(table).to_pylist()
    )


def test_search_is_exact_across_shards_and_query_blocks_with_ties_and_edge_cases(spark):
    rng = np.random.default_rng(0)
    vectors = dict(enumerate(rng.integers(-2, 3, (400, 6)).tolist()))
    vectors |= {
        400: [0] * 6,
        401: [],
        402: [9],
        403: [1] * 9,
        404: [10**9, -(10**9), 1],
        -5: [2] * 6,
    }
    edge_case_rows = [
        (None, [9] * 6),
        (500, None),
        (501, [9, None]),
        (402, [9]),
        (402, [99]),
    ]
    vectors_df = with_conflicting_columns(
        frame(spark, VECTORS_SCHEMA, [*vectors.items(), *edge_case_rows])
    )
    result_df = search(
        build_index(vectors_df, shard_rows=40),
        vectors_df,
        k=4,
        skip_own=True,
        block_rows=150,
    )
    assert sorted(result_df.collect()) == sorted(brute_force_top_k(vectors, vectors, 4))


def test_search_handles_fewer_than_k_vectors_and_empty_inputs(spark):
    vectors_df = frame(spark, VECTORS_SCHEMA, [(1, [1, 0]), (2, [-3, 1])])
    empty_df = frame(spark, VECTORS_SCHEMA)
    index = build_index(vectors_df)
    assert sorted(search(index, vectors_df.where("vec_id = 1"), k=5).collect()) == [
        (1, 1, 1, 1),
        (1, 2, 2, -3),
    ]
    assert (
        search(index, empty_df, k=5).collect()
        == search(build_index(empty_df), vectors_df, k=5).collect()
        == []
    )


@pytest.mark.parametrize(
    "draw", ["standard_normal", "standard_cauchy", "standard_exponential"]
)
def test_pruning_preserves_top_k_results(draw):
    vectors = np.floor(32 * getattr(np.random.default_rng(0), draw)((2000, 24))).astype(
        np.int64
    )
    shard = build_shard(vectors)
    for query in [*vectors[:100], *-vectors[:20]]:
        assert (
            shard.top(query.tolist(), 5)[0].tolist()
            == np.argsort(-vectors @ query, kind="stable")[:5].tolist()
        )


def test_pruning_leaves_few_candidates_to_rescore():
    vectors = np.floor(
        32 * np.random.default_rng(0).standard_normal((4000, 64))
    ).astype(np.int64)
    shard = build_shard(vectors)
    assert (
        max(len(shard.possible_members(query, 5)) for query in vectors[:50])
        <= len(vectors) / 16
    )


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.999, -0.001],),
        ([],),
        (None,),
        ([None],),
        ([float("nan")],),
        ([float("inf")],),
        ([1e30],),
    ]
    quantised_df = frame(spark, "embedding array<float>", rows).select(
        quantise(col("embedding"), 256)
    )
    assert [vector for (vector,) in quantised_df.collect()] == [
        [255, -1],
        [],
        *[None] * 5,
    ]


def test_sample_neighbours_match_sql_definition(spark, sample_tables):
    query = queries.top_inner_products
    assert_matches_sql(
        query(spark, sample_tables), get_sql_definition(query), sample_tables
    )
