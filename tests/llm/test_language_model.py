"""Test the distributed n-gram model against an in-memory reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallymart.llm import queries
from tallymart.llm.corpus import read_table
from tallymart.llm.language_model import score_documents
from tests.llm.support import (
    documents,
    tokenize_lowercase,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

START, END = " start", " end"


def extract_ngrams(text, order):
    tokens = [START] * (order - 1) + tokenize_lowercase(text) + [END]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


class ReferenceNgramCounts:
    def __init__(self, texts, order):
        self.grams = Counter(
            ngram[start:]
            for text in texts
            for ngram in extract_ngrams(text, order)
            for start in range(order)
        )
        self.contexts = Counter()
        for ngram, count in self.grams.items():
            self.contexts[ngram[:-1]] += count
        self.types = sum(len(ngram) == 1 for ngram in self.grams)

    def estimates(self, ngram, vocab_size):
        suffixes = [
            ngram[start:]
            for start in reversed(range(len(ngram)))
            if self.contexts[ngram[start:-1]]
        ]
        bucket = len(suffixes), self.contexts[suffixes[-1][:-1]].bit_length()
        return bucket, np.array(
            [
                1 / (vocab_size + 1),
                *[
                    self.grams[suffix] / self.contexts[suffix[:-1]]
                    for suffix in suffixes
                ],
            ]
        )

    def base_columns(self, text):
        counts = [self.grams[ngram] for ngram in extract_ngrams(text, 1)]
        total = self.contexts[()]
        base_score = sum(
            math.log10((count + 1) / (total + self.types + 1)) for count in counts
        )
        return len(counts), sum(map(bool, counts)), total, base_score


def build_reference_scorer(retained, deleted, order, em_rounds):
    all_counts = ReferenceNgramCounts(retained + deleted, order)
    retained_counts = ReferenceNgramCounts(retained, order)
    events = [
        retained_counts.estimates(ngram, all_counts.types)
        for text in deleted
        for ngram in extract_ngrams(text, order)
    ]
    weights = {}

    def apply_weights(bucket, estimates):
        return weights.get(bucket, 1 / len(estimates)) * estimates

    for _ in range(em_rounds):
        expected_counts = defaultdict(float)
        for bucket, estimates in events:
            expected_counts[bucket] += (
                apply_weights(bucket, estimates)
                / apply_weights(bucket, estimates).sum()
            )
        weights = {
            bucket: (counts + 1 / len(counts)) / (counts.sum() + 1)
            for bucket, counts in expected_counts.items()
        }

    def score_text(text):
        probs = [
            apply_weights(*all_counts.estimates(ngram, all_counts.types)).sum()
            for ngram in extract_ngrams(text, order)
        ]
        return *all_counts.base_columns(text), sum(map(math.log10, probs))

    return score_text


def generate_markov_text(seed, n_words):
    """Generate text from a Markov chain in which each word has two likely successors."""
    rng = random.Random(seed)
    vocabulary = generate_words(0, 60)
    state = 0
    words = []
    for _ in range(n_words):
        state = (
            (7 * state + rng.choice([1, 2])) % 60
            if rng.random() < 0.9
            else rng.randrange(60)
        )
        words.append(vocabulary[state])
    return " ".join(words)


@pytest.mark.parametrize("order, block_bytes", [(3, 3_000), (2, 1 << 20)])
def test_scores_match_reference_and_exceed_unigram_baseline(spark, order, block_bytes):
    splits = ["retained"] * 4 + ["deleted", "held out"]
    rows = [
        (seed, generate_markov_text(seed, 60), splits[seed % 6]) for seed in range(120)
    ]
    rows += [
        (200, None, "retained"),
        (201, "", "deleted"),
        (202, " \t\n", "held out"),
        (203, "Unseen É é", None),
    ]
    rows += [(204, "A\va\x1cb", "retained")] * 2 + [(None, "no id", "deleted")]
    rows += [(205, generate_markov_text(205, 30_000), "retained")]
    docs = with_conflicting_columns(documents(spark, rows))
    split_col = col("source")
    actual = score_documents(
        docs, split_col != "held out", order, split_col == "deleted", 4, block_bytes
    ).collect()

    scorer = build_reference_scorer(
        *[
            [row[1] for row in rows if row[2] == split]
            for split in ("retained", "deleted")
        ],
        order,
        4,
    )
    assert_same_rows(
        actual,
        [
            (doc_id, split in ("held out", None), *scorer(text))
            for doc_id, text, split in rows
        ],
    )
    held_out = [row for row in actual if row.held_out]
    assert sum(row.score for row in held_out) > 0.5 * sum(
        row.base_score for row in held_out
    )


def test_scores_are_zero_without_training_rows(spark):
    scores = score_documents(documents(spark, [(1, "a b")]), lit(False), em_rounds=1)
    assert scores.collect() == [(1, True, 3, 0, 0, 0.0, 0.0)]


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, []), lit(True), em_rounds=1).collect() == []


def test_sample_scores_use_model_trained_on_six_of_seven_folds(spark, sample_tables):
    texts = dict(
        read_table(spark, sample_tables, "documents").select("doc_id", "text").collect()
    )
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    counts = ReferenceNgramCounts(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], 1
    )
    actual = queries.language_model_scores(spark, sample_tables).collect()
    expected = [
        (doc_id, held_out[doc_id], *counts.base_columns(text))
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:-1] for row in actual], expected)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
