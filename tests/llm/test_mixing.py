"""Tests that source mixing meets its word-count targets exactly and that its output matches the reported usage."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sequence, transform

from tallymart.llm import queries
from tallymart.llm.mixing import compute_capped_targets, mix_sources, permute
from tests.llm.support import documents, with_conflicting_columns, words_of
from tests.support import get_final_plan

WEIGHTS = {"large": 1, "middle": 2, "tiny": 5, None: 1, "wordless": 3}


def generate_numbered_text(doc_id, n_words):
    """Return a text in which each word encodes its document id and position."""
    return " " + "".join(
        f"{doc_id}:{position}" + " \n\t"[position % 3] for position in range(n_words)
    )


@pytest.fixture(scope="module")
def rows():
    sources = ["large"] * 6 + ["middle"] * 2 + [None, "unweighted"]
    records = [
        (doc_id, generate_numbered_text(doc_id, 1 + doc_id % 47), sources[doc_id % 10])
        for doc_id in range(400)
    ]
    records += [
        (400, generate_numbered_text(400, 5_000), "large"),
        (401, generate_numbered_text(401, 7), "tiny"),
    ]
    records += [(402, None, "large"), (403, " ", "wordless"), (None, "no id", "tiny")]
    return records + [(404, "repeated row", "tiny")] * 2


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(
        with_conflicting_columns(documents(spark, rows)),
        WEIGHTS,
        block_words=8,
        shard_blocks=50,
    )


def test_excess_over_cap_is_redistributed_by_weight():
    sizes = {"a": 1, "b": 10, "c": 50, "d": 39, "e": 0}
    weights = {"a": 5, "b": 2, "c": 1, "d": 1, "e": 1}
    assert compute_capped_targets(sizes, weights, 100, 3) == pytest.approx(
        {"a": 3, "b": 30, "c": 33.5, "d": 33.5, "e": 0}
    )
    assert compute_capped_targets(sizes, {"a": 1}, 100, 3) == {
        "a": 3,
        "b": 0,
        "c": 0,
        "d": 0,
        "e": 0,
    }


def test_permute_returns_permutation_for_any_key_and_size(spark):
    cases_df = spark.createDataFrame(
        [(size, key) for size in (1, 2, 7, 1000) for key in (1, 2)],
        "size long, key long",
    )
    positions = transform(
        sequence(lit(0), cases_df.size - 1),
        lambda index: permute(index, cases_df.size, cases_df.key),
    )
    permutations = [
        permutation for (permutation,) in cases_df.select(positions).collect()
    ]
    assert all(
        sorted(permutation) == list(range(len(permutation)))
        for permutation in permutations
    )
    assert (
        np.abs(np.corrcoef([range(1000), *permutations[-2:]]) - np.eye(3)).max() < 0.15
    )


def test_each_source_meets_target_and_completes_epoch_before_repeating(mix, rows):
    usage = mix.usage().collect()
    assert Counter((row.doc_id, row["size"]) for row in usage) == Counter(
        (r[0], len(words_of(r[1]))) for r in rows
    )
    targets = {row.source: row.target for row in usage}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in usage))
    assert (targets["tiny"], targets["wordless"], targets["unweighted"]) == (39, 0, 0)
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == round(target)
    for row in usage:
        epochs = row.target // max(row.source_size, 1)
        assert epochs * row["size"] <= row.taken <= min(epochs + 1, 3) * row["size"]


def test_documents_and_blocks_contain_exactly_the_sampled_words(mix, rows):
    sampled_counts = Counter()
    for row in mix.usage().collect():
        sampled_counts[row.doc_id] += row.taken
    docs = mix.documents().collect()
    blocks = mix.blocks().collect()
    doc_word_counts = Counter(
        (doc.doc_id, word) for doc in docs for word in words_of(doc.text)
    )
    passages = [passage for block in blocks for passage in block.passages]
    assert doc_word_counts == Counter(
        (doc_id, word) for doc_id, text in passages for word in words_of(text)
    )
    assert Counter(doc_id for doc_id, _ in doc_word_counts.elements()) == sampled_counts
    assert [doc.text for doc in docs if doc.doc_id == 401] == [
        generate_numbered_text(401, 7)
    ] * 3
    assert all(doc.n_chars == len(doc.text) and doc.offset == "offset" for doc in docs)

    assert sorted(50 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert all(
        sum(len(words_of(text)) for _, text in block.passages) == block.n_words <= 8
        for block in blocks
    )
    assert (
        max(Counter(block.source for block in blocks if block.n_words < 8).values())
        <= 3
    )


def test_source_counts_per_shard_are_approximately_multinomial(mix):
    sources_by_shard = defaultdict(list)
    for shard, _, source in (
        mix.spans.select("shard", "slot", "source").distinct().collect()
    ):
        sources_by_shard[shard].append(source)
    counts = [
        sources.count("middle")
        for sources in sources_by_shard.values()
        if len(sources) == 50
    ]
    targets = dict(mix.usage().select("source", "target").collect())
    share = targets["middle"] / sum(targets.values())
    assert np.mean(counts) == pytest.approx(50 * share, abs=1)
    assert 0.5 < np.var(counts) / (50 * share * (1 - share)) < 2


def test_mix_depends_on_seed_but_not_row_order(spark, mix, rows):
    def collect_usage(seed):
        reversed_mix = mix_sources(
            documents(spark, rows[::-1]),
            WEIGHTS,
            block_words=8,
            shard_blocks=50,
            seed=seed,
        )
        return Counter(reversed_mix.usage().collect())

    assert collect_usage(0) == Counter(mix.usage().collect()) != collect_usage(1)


def test_empty_input_returns_empty_mix(spark):
    empty_mix = mix_sources(documents(spark, []), queries.source_weights)
    assert (
        empty_mix.usage().collect()
        == empty_mix.documents().collect()
        == empty_mix.blocks().collect()
        == []
    )


def test_sample_mix_uses_default_weights_without_python_udfs(spark, sample_tables):
    usage_df = queries.source_mix(spark, sample_tables)
    sources = (
        usage_df.groupBy("source", "target")
        .agg(F.sum("taken").alias("taken"))
        .orderBy("source")
        .collect()
    )
    assert [row.target / sources[2].target for row in sources[:6]] == pytest.approx(
        [5, 2, 1, 5, 2, 1]
    )
    assert all(row.taken == round(row.target) for row in sources)
    assert not any(
        operator in get_final_plan(usage_df)
        for operator in ("Python", "Arrow", "Pandas", "NestedLoop")
    )
