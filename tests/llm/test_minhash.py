"""Tests for MinHash near-duplicate detection against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import pytest

from tallymart.definitions import get_sql_definition
from tallymart.llm import queries
from tallymart.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    documents,
    replace_random_words,
    tokenize_lowercase,
    reference_connected_components,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql


def shingles(text, size):
    words = tokenize_lowercase(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_duplicate_groups(rows, shingle_size, threshold_pct):
    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    candidates = [
        (doc_id, doc_shingles)
        for doc_id, doc_shingles in shingle_sets
        if doc_shingles and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(candidates, 2)
        if 100 * len(x & y) >= threshold_pct * len(x | y)
    ]
    group_ids = reference_connected_components({doc_id for doc_id, _ in rows}, edges)
    return Counter(
        (doc_id, len(doc_shingles), group_ids[doc_id], doc_id == group_ids[doc_id])
        for doc_id, doc_shingles in shingle_sets
    )


@pytest.mark.parametrize("slice_rows", [2048, 6])
def test_groups_match_brute_force_for_any_slice_size(spark, slice_rows):
    base = generate_words(1, 200)
    chain = generate_words(2, 400)
    passage = generate_words(3, 70)
    long_doc = generate_words(4, 60_000)
    # A large cluster of variants above and below the threshold. The lowest id is the least similar to the rest.
    texts = [replace_random_words(base, seed, 8 - seed % 8) for seed in range(60)]
    texts += [chain[start : start + 100] for start in range(0, 200, 8)]
    texts += [passage + generate_words(100 + seed, 25) for seed in range(30)]
    # A long text with two variants: one differs by a single word, the other only in its second half.
    texts += [
        long_doc,
        replace_random_words(long_doc, 0, 1),
        long_doc[:30_000] + generate_words(5, 30_000),
    ]
    # A Jaccard similarity of 8/10 is exactly at the threshold; 7/9 is below it.
    texts += [
        generate_words(6, 14),
        generate_words(6, 12),
        generate_words(7, 13),
        generate_words(7, 11),
    ]
    rows = list(enumerate(map(" ".join, texts)))
    rows += [
        (-1, "Two Words"),
        (-2, " two\twords\n"),
        (-3, "words two"),
        (-4, "É"),
        (-5, "é"),
        (-6, "a " * 50),
    ]
    rows += [
        (500, None),
        (501, None),
        (502, ""),
        (503, " \n"),
        (None, "two words"),
        (None, None),
    ]
    rows += [
        (600, "repeated row"),
        (600, "repeated row"),
        (601, "repeated row"),
        (601, "words two"),
    ]
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows)),
        MinHashConfig(slice_rows=slice_rows),
    )
    assert Counter(map(tuple, groups_df.collect())) == brute_force_duplicate_groups(
        rows, 5, 80
    )


def test_keeps_one_unmodified_row_per_group(spark):
    text = " ".join(generate_words(1, 200))
    near_duplicate = " ".join(replace_random_words(generate_words(1, 200), 0, 1))
    rows = [
        (3, text),
        (2, near_duplicate),
        (2, near_duplicate),
        (4, text),
        (5, None),
        (6, None),
        (None, text),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter([2, 5, 6, None])
    assert set(deduplicated_rows) <= set(docs_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="threshold"):
        MinHashConfig(threshold=85)


def test_sample_groups_match_sql_definition(spark, sample_tables):
    query = queries.minhash_near_duplicates
    assert_matches_sql(
        query(spark, sample_tables), get_sql_definition(query), sample_tables
    )
