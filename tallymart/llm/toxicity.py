"""Score toxicity with a weighted lexicon, and train the lexicon from labelled documents."""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tallymart.llm import arrays
from tallymart.llm.corpus import text_or_empty, select_texts
from tallymart.llm.lexicon import (
    EXCEPTION_PHRASES,
    Lexicon,
    LexiconMatcher,
    length_norm,
    get_normalised_variants,
)
from tallymart.operators.keys import first_per_key
from tallymart.session import stash

MAX_TRAINING_DOCS = 20_000
MAX_TERMS = 2_000

_BLOCK_BYTES = 4 << 20
_STEM_LENGTHS = range(3, 11)
# Candidate term thresholds: the minimum number and fraction of documents containing the term that are toxic.
_MIN_TOXIC_DOCS = 2
_MIN_PRECISION = 0.5
# L1 drops terms that merely co-occur with toxic ones. L2 spreads weight across the truly toxic terms.
_L1_PENALTY = 0.15
_L2_PENALTY = 0.01
_FIT_STEPS = 1500

_TERM_COUNTS_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "docs": pa.int64(),
        "toxic": pa.int64(),
        "lowest_next": pa.string(),
        "highest_next": pa.string(),
    }
)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_words`` and ``matches`` (term to count) for each row of ``docs``.

    The score depends only on the text, which is not truncated. Null or empty texts score the same as texts with no
    matches. Null ids and duplicate rows are preserved, and empty input produces an empty result.
    """
    schema = "doc_id long, score double, n_words long, matches map<string, long>"
    return select_texts(docs).mapInArrow(
        partial(_score_batches, lexicon=lexicon), schema
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """Keep rows that :func:`score_toxicity` scores below ``threshold``. Preserves all columns and needs no shuffle."""

    @arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for batch in batches:
            yield pa.array(
                [lexicon.score(*matcher.match(text.as_py())) for text in batch],
                pa.float64(),
            )

    return docs.where(score_texts(text_or_empty()) < threshold)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
    max_training_docs: int = MAX_TRAINING_DOCS,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Learn terms and weights from ``labels``, which has the columns ``doc_id`` and ``toxic`` (0 or 1).

    Up to ``max_training_docs`` labelled documents are sampled by id hash. Words and stems that occur mostly in toxic
    documents are candidates, and the top ``max_terms`` are weighted by a logistic regression constrained to
    non-negative weights.

    Null labels and ids are ignored. Conflicting labels for an id resolve to toxic, and texts are deduplicated. If
    there are no toxic examples, the lexicon is empty and every score is below 0.5.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_training_docs
    )
    labelled_docs = first_per_key(
        select_texts(docs).join(broadcast(sampled_labels), "doc_id"), "doc_id", ["text"]
    )
    distinct_texts = labelled_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))
    sample = stash(
        distinct_texts.repartition(docs.sparkSession.sparkContext.defaultParallelism),
        "labelled-sample",
    )

    terms = _select_candidate_terms(sample, max_terms)
    candidates = Lexicon(dict.fromkeys(terms, 0.0), exceptions=exceptions)
    schema = "toxic int, terms array<int>, values array<double>"
    features = sample.mapInArrow(partial(_extract_features, lexicon=candidates), schema)
    examples = (
        features.groupBy(*features.columns).count().orderBy(*features.columns).toArrow()
    )
    *weights, bias = _fit_logistic_regression(examples, len(terms)).tolist()
    return Lexicon(
        {term: weight for term, weight in zip(terms, weights) if weight > 0},
        bias,
        exceptions,
    )


def _select_candidate_terms(sample: DataFrame, limit: int) -> list[str]:
    grouped_counts = sample.mapInArrow(
        _count_terms, from_arrow_schema(_TERM_COUNTS_SCHEMA)
    ).groupBy("term")
    next_char_varies = (F.min("lowest_next") < F.max("highest_next")).alias("branches")
    term_stats = grouped_counts.agg(
        F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"), next_char_varies
    )
    candidates = term_stats.where(
        (col("toxic") >= _MIN_TOXIC_DOCS)
        & (col("toxic") >= _MIN_PRECISION * col("docs"))
    )
    # A stem always followed by the same character adds no signal over the longer one and would cause false positives.
    candidates = candidates.where(col("branches") | ~col("term").endswith("+"))
    return [
        row.term
        for row in candidates.orderBy(desc("toxic"), "docs", "term").take(limit)
    ]


def _count_terms(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    """Yield the total and toxic document frequency of each word and stem, per block.

    For stems, also report the minimum and maximum next character seen in toxic documents.
    """
    for block in arrays.rebatch_by_text_bytes(batches, _BLOCK_BYTES):
        doc_freq, toxic_doc_freq, next_chars = Counter(), Counter(), defaultdict(set)
        for text, label in zip(block["text"].to_pylist(), block["toxic"].to_pylist()):
            words = set(get_normalised_variants(text)[0])
            stems = [
                (word[:size] + "+", word[size])
                for word in words
                for size in _STEM_LENGTHS
                if size < len(word)
            ]
            terms = words.union(stem for stem, _ in stems)
            doc_freq.update(terms)
            if label:
                toxic_doc_freq.update(terms)
                for stem, next_char in stems:
                    next_chars[stem].add(next_char)
        next_char_bounds = [
            [
                agg_fn(next_chars[term]) if term in next_chars else None
                for term in doc_freq
            ]
            for agg_fn in (min, max)
        ]
        counts = list(doc_freq.values()), [
            toxic_doc_freq.get(term, 0) for term in doc_freq
        ]
        yield pa.record_batch(
            [list(doc_freq), *counts, *next_char_bounds], schema=_TERM_COUNTS_SCHEMA
        )


def _extract_features(
    batches: arrays.Batches, lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    matcher = LexiconMatcher(lexicon)
    term_to_index = {term: index for index, term in enumerate(lexicon.weights)}
    for block in arrays.rebatch_by_text_bytes(batches, _BLOCK_BYTES):
        match_results = [matcher.match(text) for text in block["text"].to_pylist()]
        term_indices = [
            [term_to_index[term] for term in matches] for matches, _ in match_results
        ]
        values = [
            [count / length_norm(n_words) for count in matches.values()]
            for matches, n_words in match_results
        ]
        columns = [
            block["toxic"],
            pa.array(term_indices, pa.list_(pa.int32())),
            pa.array(values, pa.list_(pa.float64())),
        ]
        yield pa.record_batch(columns, ["toxic", "terms", "values"])


def _fit_logistic_regression(examples: pa.Table, n_terms: int) -> np.ndarray:
    """Fit a regularised logistic regression with accelerated projected gradient descent.

    Returns the term weights followed by the bias.
    """
    terms = examples["terms"].combine_chunks()
    values = examples["values"].combine_chunks()
    # Add one synthetic non-toxic example with no matches to keep the bias negative when the training set is empty.
    labels = np.append(examples["toxic"].to_numpy(), 0)
    sample_weights = np.append(examples["count"].to_numpy(), 1)
    # Model the bias as the weight of a constant feature appended to every example.
    rows = np.append(terms.value_parent_indices().to_numpy(), np.arange(len(labels)))
    columns = np.append(terms.flatten().to_numpy(), np.full(len(labels), n_terms))
    values = np.append(values.flatten().to_numpy(), np.ones(len(labels)))

    is_term = np.arange(n_terms + 1) < n_terms
    curvature = (
        np.bincount(
            columns, values * (sample_weights * np.bincount(rows, values))[rows]
        )
        / 4
        + _L2_PENALTY
    )
    weights = lookahead = np.zeros(n_terms + 1)
    for step in range(_FIT_STEPS):
        errors = (
            1 + np.tanh(np.bincount(rows, values * lookahead[columns]) / 2)
        ) / 2 - labels
        gradient = (
            np.bincount(columns, values * (sample_weights * errors)[rows])
            + _L1_PENALTY * is_term
            + _L2_PENALTY * lookahead
        )
        new_weights = np.maximum(
            lookahead - gradient / curvature, np.where(is_term, 0, -np.inf)
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights


def _score_batches(
    batches: arrays.Batches, lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    matcher = LexiconMatcher(lexicon)
    for block in arrays.rebatch_by_text_bytes(batches, _BLOCK_BYTES):
        matches, n_words = zip(*map(matcher.match, block["text"].to_pylist()))
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "score": list(map(lexicon.score, matches, n_words)),
                "n_words": n_words,
                "matches": pa.array(
                    [list(term_counts.items()) for term_counts in matches],
                    pa.map_(pa.string(), pa.int64()),
                ),
            }
        )
