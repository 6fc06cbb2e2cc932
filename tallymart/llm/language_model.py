"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of all orders.
The weights depend on the token's *bucket*: the length of the longest context seen in training, and the log2 bin of
that context's count. They are fitted by expectation-maximisation (EM) on a *deleted* (validation) split of the training
documents, using counts from the retained split. Scoring then uses the counts of all training documents.

Counts are never pruned or collected on one machine. Documents are packed into blocks, each block's distinct n-grams
and counts are shuffled to shards by hash, and each shard aggregates them and returns corpus totals to the blocks.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallymart.llm import arrays
from tallymart.llm.corpus import compute_shard_count, select_texts
from tallymart.operators.frames import create_local_dataframe, union_by_name
from tallymart.session import stash

BLOCK_BYTES = 4 << 20
_SHARD_TOKENS = 1 << 20
_END_OF_TEXT_HASH = np.uint64(0xD1B54A32D192ED03)
_COUNT_CLASSES = 64
# Counts are serialised as one byte each; this sentinel means the actual count is stored in an overflow column.
_LARGE_COUNT_THRESHOLD = 255

_BLOCK_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "trains": pa.list_(pa.bool_()),
        "deleted": pa.list_(pa.bool_()),
        "sizes": pa.list_(pa.int64()),
        "vocabulary": pa.binary(),
        "codes": pa.binary(),
    }
)
_WEIGHTS_SCHEMA = "bucket long, weights array<double>"
_SCORES_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double
"""


class _ContextTotals(NamedTuple):
    """Counts of the empty context (``tokens``) and the start-of-text context (``documents``)."""

    tokens: int
    documents: int


def score_documents(
    docs: DataFrame,
    trains: Column,
    order: int = 3,
    is_deleted: Column | None = None,
    em_rounds: int = 12,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``trains`` is true, and score every row.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended. N-grams are
    identified by a 64-bit hash. ``is_deleted`` selects the training rows used to tune the weights, by default 10% by
    id hash.

    The result has ``doc_id``, ``held_out`` (not trained on), ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under an add-one unigram model) and ``score`` (log10
    probability under the interpolated model).

    A null or empty text has only the end-of-text token, and long texts are not truncated. Duplicate rows count each
    time and null ids pass through. Rows where ``trains`` is null are held out. With no training rows, the vocabulary
    is just the unknown token, so all scores are 0. Empty input gives an empty result.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    trains = coalesce(trains, lit(False))
    is_deleted = (
        pmod(xxhash64("doc_id"), lit(10)) == 0
        if is_deleted is None
        else coalesce(is_deleted, lit(False))
    )
    texts = select_texts(
        docs, trains.alias("trains"), (trains & is_deleted).alias("deleted")
    )
    packed = texts.mapInArrow(
        partial(_pack_blocks, block_bytes=block_bytes), from_arrow_schema(_BLOCK_SCHEMA)
    )
    blocks = stash(
        packed.withColumn("block", monotonically_increasing_id()), "token-blocks"
    )

    corpus_totals, train_totals, retained_totals = _totals(blocks)
    shards = compute_shard_count(docs.sparkSession, corpus_totals.tokens, _SHARD_TOKENS)
    # Materialise one order at a time, so shuffle files hold only one order's n-grams.
    counts = [
        stash(_count_corpus_ngrams(blocks, n, shards), "ngram-counts")
        for n in range(1, order + 1)
    ]
    vocab_size = (
        counts[0].select("shard", "types").distinct().agg(F.sum("types")).first()[0]
        or 0
    )
    cogrouped = blocks.groupBy("block").cogroup(
        union_by_name(counts).drop("types").groupBy("block")
    )

    estimate_columns = [f"estimate_{n}" for n in range(1, order + 1)]
    events = cogrouped.applyInArrow(
        lambda block, shard_counts: _build_deleted_interpolation_events(
            block, shard_counts, retained_totals, estimate_columns
        ),
        ", ".join(["bucket long", *[f"{name} double" for name in estimate_columns]]),
    )
    events = stash(
        events.groupBy("bucket", *estimate_columns).count(), "deleted-events"
    )
    weights = _fit_weights(
        events, [lit(1 / (vocab_size + 1)), *map(col, estimate_columns)], em_rounds
    )
    return cogrouped.applyInArrow(
        lambda block, shard_counts: _score_block(
            block, shard_counts, train_totals, vocab_size, weights
        ),
        _SCORES_SCHEMA,
    )


def _totals(blocks: DataFrame) -> list[_ContextTotals]:
    """Return totals for the full corpus, the training set, and the retained (non-deleted) training split."""
    docs = blocks.select(inline(arrays_zip("trains", "deleted", "sizes")))
    predicates = [lit(True), col("trains"), col("trains") & ~col("deleted")]
    totals_row = docs.agg(
        *[
            array(F.sum(when(predicate, col("sizes"))), count_if(predicate))
            for predicate in predicates
        ]
    ).first()
    return [_ContextTotals(tokens or 0, documents) for tokens, documents in totals_row]


def _count_corpus_ngrams(blocks: DataFrame, n: int, shards: int) -> DataFrame:
    """Return, per block and shard, the counts of the block's n-grams in the training set and its deleted split."""
    counts_schema = "shard long, block long, small binary, large binary"
    block_counts = blocks.mapInArrow(
        partial(_count_block_ngrams, n=n, shards=shards),
        f"{counts_schema}, grams binary",
    )
    return (
        block_counts.groupBy("shard")
        .applyInArrow(_sum_shard_counts, f"{counts_schema}, types long")
        .withColumn("n", lit(n))
    )


def _fit_weights(events: DataFrame, estimates: list[Column], rounds: int) -> np.ndarray:
    """Fit mixture weights by bucket and order. Each EM round is one aggregation that returns a row per bucket."""
    depths = np.arange(len(estimates)).repeat(_COUNT_CLASSES)
    is_usable = np.arange(len(estimates)) <= depths[:, None]
    weights = uniform_weights = is_usable / is_usable.sum(axis=1, keepdims=True)
    weighted_probs = [
        col("weights")[n] * estimate for n, estimate in enumerate(estimates)
    ]
    responsibilities = [
        F.sum(col("count") * prob / sum(weighted_probs)) for prob in weighted_probs
    ]
    for _ in range(rounds):
        weights_lookup = create_local_dataframe(
            events.sparkSession,
            enumerate(weights.tolist()),
            StructType.fromDDL(_WEIGHTS_SCHEMA),
        )
        bucket_responsibilities = (
            events.join(broadcast(weights_lookup), "bucket")
            .groupBy("bucket")
            .agg(*responsibilities)
        )
        # A pseudocount of one per bucket keeps every usable weight above zero.
        expected_counts = uniform_weights.copy()
        for bucket, *soft_counts in bucket_responsibilities.collect():
            expected_counts[bucket] += soft_counts
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
    return weights


def _pack_blocks(batches: arrays.Batches, block_bytes: int) -> Iterator[pa.RecordBatch]:
    for block in arrays.rebatch_by_text_bytes(batches, block_bytes):
        words, sizes = arrays.split_words(block["text"])
        row = {
            "doc_ids": block["doc_id"].to_pylist(),
            "sizes": sizes + 1,
        } | arrays.compress_words(words)
        yield pa.RecordBatch.from_pylist(
            [row | block.select(["trains", "deleted"]).to_pydict()], _BLOCK_SCHEMA
        )


def _unpack_tokens(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's vocabulary hashes, the vocabulary index at each position, and document start offsets."""
    hashes = np.append(
        arrays.hash_strings(arrays.decompress_strings(block["vocabulary"])),
        _END_OF_TEXT_HASH,
    )
    sizes = np.array(block["sizes"])
    codes = np.insert(
        arrays.decompress_word_codes(block["codes"]),
        np.cumsum(sizes - 1),
        len(hashes) - 1,
    )
    return hashes, codes, arrays.offsets(sizes)[:-1]


def _get_distinct_ngrams(
    hashes: np.ndarray, codes: np.ndarray, starts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted distinct n-gram hashes and the index of the n-gram ending at each position."""
    if n == 1:
        ngrams, inverse = np.unique(hashes, return_inverse=True)
        return ngrams, inverse[codes]
    return np.unique(arrays.ngram_hashes(hashes[codes], starts, n), return_inverse=True)


def _pack_counts(counts: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    overflow_indices = np.flatnonzero(counts >= _LARGE_COUNT_THRESHOLD)
    return {
        "small": arrays.pack_binary_cells(
            np.minimum(counts, _LARGE_COUNT_THRESHOLD).astype(np.uint8), bounds
        ),
        "large": arrays.pack_binary_cells(
            counts.ravel()[overflow_indices].astype(np.int64),
            overflow_indices.searchsorted(2 * bounds),
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    """Decode packed counts into one row per n-gram: its training count and its deleted-split count."""
    counts = arrays.unpack_binary_cells(rows["small"], np.uint8)[0].astype(np.float64)
    counts[counts == _LARGE_COUNT_THRESHOLD] = arrays.unpack_binary_cells(
        rows["large"], np.int64
    )[0]
    return counts.reshape(-1, 2)


def _count_block_ngrams(
    batches: arrays.Batches, n: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for block in arrays.iter_rows(batches):
        ngrams, ngram_indices = _get_distinct_ngrams(*_unpack_tokens(block), n)
        split_indices = [
            ngram_indices[np.repeat(block[split], block["sizes"])]
            for split in ("trains", "deleted")
        ]
        counts = np.stack(
            [np.bincount(indices, minlength=len(ngrams)) for indices in split_indices],
            axis=1,
        )
        # Range-partition by hash, so results sorted by shard align with the block's sorted n-grams.
        shard_ids = ((ngrams >> 32) * shards >> 32).astype(np.int64)
        bounds = arrays.run_offsets(shard_ids)
        keys = {
            "shard": shard_ids[bounds[:-1]],
            "block": np.full(len(bounds) - 1, block["block"]),
        }
        yield pa.record_batch(
            keys
            | _pack_counts(counts, bounds)
            | {"grams": arrays.pack_binary_cells(ngrams, bounds)}
        )


def _sum_shard_counts(block_counts: pa.Table) -> pa.Table:
    ngrams, bounds = arrays.unpack_binary_cells(block_counts["grams"], np.uint64)
    _, inverse = np.unique(ngrams, return_inverse=True)
    totals = np.stack(
        [
            np.bincount(inverse, split_counts)
            for split_counts in _unpack_counts(block_counts).T
        ],
        axis=1,
    )
    distinct_counts = np.full(len(block_counts), np.count_nonzero(totals[:, 0]))
    keys = {"shard": block_counts["shard"], "block": block_counts["block"]}
    return pa.table(
        keys
        | _pack_counts(totals.take(inverse, axis=0), bounds)
        | {"types": distinct_counts}
    )


def _iter_counts_by_position(
    block: dict, shard_counts: pa.Table
) -> Iterator[np.ndarray]:
    """Yield, per order, the training and deleted-split counts of the n-gram ending at each position of a block."""
    tokens = _unpack_tokens(block)
    shard_counts = shard_counts.sort_by("shard")
    orders = shard_counts["n"].to_numpy()
    for n in range(1, orders.max() + 1):
        yield _unpack_counts(shard_counts.filter(orders == n)).take(
            _get_distinct_ngrams(*tokens, n)[1], axis=0
        )


def _estimate_probabilities(
    counts: list[np.ndarray], starts: np.ndarray, totals: _ContextTotals
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each position's bucket and its maximum-likelihood estimate for each order."""
    depth = np.zeros(len(counts[0]), np.int64)
    longest_context_counts = np.zeros(len(counts[0]))
    context_counts = np.full(len(counts[0]), float(totals.tokens))
    estimates = []
    for ngram_counts in counts:
        is_seen = context_counts > 0
        depth += is_seen
        np.copyto(longest_context_counts, context_counts, where=is_seen)
        estimates.append(ngram_counts / np.maximum(context_counts, 1))
        # An n-gram is the context of the next position's (n + 1)-gram.
        context_counts = arrays.lag_values(ngram_counts, starts, totals.documents)
    return depth * _COUNT_CLASSES + np.frexp(longest_context_counts)[1], estimates


def _build_deleted_interpolation_events(
    blocks: pa.Table,
    shard_counts: pa.Table,
    retained_totals: _ContextTotals,
    estimate_columns: list[str],
) -> pa.Table:
    (block,) = blocks.to_pylist()
    sizes = np.array(block["sizes"])
    is_deleted = np.array(block["deleted"])
    deleted_positions = np.flatnonzero(np.repeat(is_deleted, sizes))
    retained_counts = [
        counts[deleted_positions, 0] - counts[deleted_positions, 1]
        for counts in _iter_counts_by_position(block, shard_counts)
    ]
    buckets, estimates = _estimate_probabilities(
        retained_counts, arrays.offsets(sizes[is_deleted])[:-1], retained_totals
    )
    return pa.table([buckets, *estimates], ["bucket", *estimate_columns])


def _score_block(
    blocks: pa.Table,
    shard_counts: pa.Table,
    train_totals: _ContextTotals,
    vocab_size: int,
    weights: np.ndarray,
) -> pa.Table:
    (block,) = blocks.to_pylist()
    starts = arrays.offsets(block["sizes"])[:-1]
    train_counts = [
        counts[:, 0].copy() for counts in _iter_counts_by_position(block, shard_counts)
    ]
    buckets, estimates = _estimate_probabilities(train_counts, starts, train_totals)
    interpolated_probs = sum(
        weights[:, n].take(buckets) * estimate
        for n, estimate in enumerate([1 / (vocab_size + 1), *estimates])
    )
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "held_out": ~np.array(block["trains"]),
            "n_tokens": block["sizes"],
            "n_known": np.add.reduceat(train_counts[0] > 0, starts, dtype=np.int64),
            "train_tokens": np.full(len(starts), train_totals.tokens),
            "base_score": np.add.reduceat(
                np.log10(
                    (train_counts[0] + 1) / (train_totals.tokens + vocab_size + 1)
                ),
                starts,
            ),
            "score": np.add.reduceat(np.log10(interpolated_probs), starts),
        }
    )
