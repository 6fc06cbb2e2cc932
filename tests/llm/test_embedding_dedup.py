"""Test LSH near-duplicate detection for vectors against an all-pairs comparison."""

from collections import Counter

import numpy as np
import pytest

from tallymart.definitions import get_sql_definition
from tallymart.llm import queries
from tallymart.llm.embedding_dedup import StableHashing, find_near_duplicate_vectors
from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, frame

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def clustered(spark, tmp_path_factory):
    """Write clusters straddling the cosine similarity threshold, a long chain, exact duplicates and singletons."""
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((4, 32))
    angles = np.arange(40) * 0.15
    vectors = np.concatenate(
        [
            centroids[rng.integers(4, size=300)]
            + rng.standard_normal((300, 32)) * rng.uniform(0, 0.22, (300, 1)),
            np.pad(
                np.stack([np.cos(angles), np.sin(angles)], axis=1), [(0, 0), (0, 30)]
            ),
            centroids.repeat(5, axis=0),
            rng.standard_normal((100, 32)),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (ids[index], vector, int(index < 60))
        for index, vector in enumerate(vectors.tolist())
    ]
    data_dir = tmp_path_factory.mktemp("clustered")
    frame(spark, EMBEDDINGS_SCHEMA, rows).write.parquet(
        str(data_dir / "embeddings.parquet")
    )
    return str(data_dir)


def test_edges_and_clusters_match_sql_definition(spark, clustered):
    query = queries.embedding_near_duplicates
    assert_matches_sql(query(spark, clustered), get_sql_definition(query), clustered)


def test_splitting_large_buckets_preserves_results(spark, clustered):
    vectors_df = spark.read.parquet(f"{clustered}/embeddings.parquet")
    result_df = find_near_duplicate_vectors(
        vectors_df, "label", StableHashing(slice_rows=7)
    )
    assert_matches_sql(
        result_df, get_sql_definition(queries.embedding_near_duplicates), clustered
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    singletons = [
        (10 + index, vector, 1) for index, vector in enumerate(invalid_vectors * 2)
    ]
    singletons += [
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (32, [1.0, 2.0], 2),
        (33, [1.0, 2.0, 0.0], 1),
    ]
    singletons += [(34, [-1.0, -2.0], 1), (None, [1.0, 2.0], 1)]
    duplicates = [
        (1, [1.0, 2.0], 1),
        (2, [1.0, 2.0], 1),
        (2, [1.0, 2.0], 1),
        (3, [1e300, 2e300], 1),
        (3, None, 1),
    ]
    vectors_df = frame(
        spark,
        "vec_id long, embedding array<double>, label int",
        singletons + duplicates,
    )
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(vectors_df), "label"
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in singletons] + [
        (row[0], 2, 1, row[0] == 1) for row in duplicates
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(frame(spark, EMBEDDINGS_SCHEMA)).collect() == []


def test_projections_and_hash_tables_scale_with_vector_count():
    small, large = (StableHashing().sized_for(count) for count in (0, 10**10))
    assert small == StableHashing()
    assert (
        large.projections > small.projections
        and large.tables > small.tables
        and large.recall == small.recall
    )
