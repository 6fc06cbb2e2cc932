"""Near-duplicate document detection with MinHash (Broder, 1997).

1. Compute a signature for each document: its minimum shingle hash under each of many universal hash functions.
2. Link documents with identical shingle sets directly, and keep one representative of each set.
3. Form candidate clusters from documents that share an LSH band and have sufficiently similar signatures.
4. Verify the links within each cluster against the full shingle sets, so that no link relies on an estimate.

Candidate clusters and final groups are connected components, found by alternating large-star and small-star steps.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, coalesce, col, count, explode

from tallymart.llm import arrays
from tallymart.llm.corpus import with_document_key, select_texts
from tallymart.llm.linking import cluster_within_groups, with_roots
from tallymart.operators.joins import broadcast_if_small, lookup_join, prefilter
from tallymart.operators.keys import first_per_key
from tallymart.session import stash

# Small enough for a block's shingles to stay in the CPU cache across all hash functions.
_BLOCK_BYTES = 256 << 10
# Signatures match unless their similarity is more than this many standard deviations below the threshold.
_SIGNATURE_TOLERANCE_STDDEVS = 4.5


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability (1 - s ** band_rows) ** bands. By default that is
    6e-5 at 0.8, and 3e-7 at 0.85. ``slice_rows`` limits the documents compared per task without affecting the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 6
    seed: int = 0
    slice_rows: int = 2048

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows, self.slice_rows) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and all sizes must be positive."
            )


def find_near_duplicate_groups(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    Documents are linked if the Jaccard similarity of their word shingle sets is at least the threshold. Text is
    tokenized on ASCII whitespace, with A to Z lowercased, and shingles are compared by a 64-bit hash.
    ``component_id`` is the lowest ID in the connected component, and that document is marked as ``kept``.

    A text shorter than a shingle counts as one shingle; long texts are not truncated. Null texts and texts without
    words are never linked. Neither are rows with a null ID, which are kept and have a null component. Rows that
    share an ID are treated as one document with the links of all its texts. Empty input gives an empty result.
    """
    schema = (
        "doc_id long, n_shingles long, digest binary, sketch binary, bands array<long>"
    )
    signatures = stash(
        select_texts(docs).mapInArrow(
            partial(_compute_signatures, settings=settings), schema
        ),
        "signatures",
    )
    linkable = signatures.where("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = stash(
        first_per_key(linkable, "digest", ["doc_id"]).withColumnRenamed(
            "doc_id", "node"
        ),
        "originals",
    )
    exact_matches = lookup_join(
        linkable.select("doc_id", "digest"),
        representatives.select("digest", "node"),
        "digest",
        "inner",
    )

    candidate_filter = partial(
        _signatures_match, least=_min_signature_matches(settings)
    )
    candidate_clusters = cluster_within_groups(
        _find_shared_buckets(representatives),
        candidate_filter,
        slice_rows=settings.slice_rows,
    )
    components = cluster_within_groups(
        _with_shingles(docs, representatives, with_roots(candidate_clusters), settings),
        candidate_filter,
        partial(_meets_jaccard_threshold, threshold=Fraction(str(settings.threshold))),
        slice_rows=settings.slice_rows,
        known=exact_matches.select("doc_id", "node"),
    )

    labelled = lookup_join(
        signatures.select("doc_id", "n_shingles"),
        components.withColumnRenamed("node", "doc_id"),
        "doc_id",
    )
    component_id = coalesce("component", "doc_id").alias("component_id")
    return labelled.select(
        "doc_id", "n_shingles", component_id, col("component").isNull().alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, with all columns, deduplicated by non-null ID."""
    groups = (
        find_near_duplicate_groups(docs, settings)
        .where("doc_id IS NOT NULL")
        .groupBy(col("doc_id").alias("id"))
    )
    doc_stats = groups.agg(bool_and("kept").alias("kept"), count("*").alias("rows"))
    duplicates = stash(doc_stats.where("NOT kept OR rows > 1"), "near-duplicates")
    keyed_docs = with_document_key(docs)
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicates.select("id")), "id", "left_anti"
    )
    repeated_ids = duplicates.where("kept").select("id")
    if not repeated_ids.isEmpty():
        deduplicated = deduplicated.union(
            first_per_key(
                keyed_docs.join(broadcast_if_small(repeated_ids), "id", "left_semi"),
                "id",
                ["version"],
            )
        )
    return deduplicated.select("row.*")


def _find_shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of non-singleton LSH buckets. Most buckets are singletons, so sketches are joined last."""
    entries = representatives.select("node", explode("bands").alias("group"))
    shared_buckets = entries.groupBy("group").count().where("count > 1").select("group")
    members = lookup_join(entries, shared_buckets, "group", "left_semi").join(
        representatives.select("node", "sketch"), "node"
    )
    return stash(members, "band-buckets")


def _with_shingles(
    docs: DataFrame,
    representatives: DataFrame,
    candidate_clusters: DataFrame,
    settings: MinHashConfig,
) -> DataFrame:
    """Return candidate cluster members with their full shingle sets. Other documents do not need theirs stored."""
    members = representatives.select("node", "sketch").join(
        candidate_clusters.withColumnRenamed("component", "group"), "node"
    )
    candidate_texts = prefilter(
        select_texts(docs).withColumnRenamed("doc_id", "node"),
        candidate_clusters,
        "node",
    )
    rows = (
        members.join(candidate_texts, "node")
        .select("group", "node", "sketch", "text")
        .distinct()
    )
    schema = "group long, node long, sketch binary, content binary"
    return stash(
        rows.mapInArrow(
            partial(_attach_shingles, words=settings.shingle_words), schema
        ),
        "shingle-sets",
    )


def _compute_shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    tokens, token_counts = arrays.split_words(texts)
    bounds = arrays.offsets(token_counts)
    token_hashes = arrays.hash_strings(arrays.distinct_words(tokens))[
        tokens.indices.to_numpy()
    ]
    shingle_hashes = arrays.ngram_hashes(
        token_hashes, bounds[:-1][token_counts > 0], words
    )
    shingle_sets = []
    for start, stop in pairwise(bounds.tolist()):
        sorted_hashes = np.sort(
            shingle_hashes[max(start, min(start + words, stop) - 1) : stop]
        )
        shingle_sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return shingle_sets


def _attach_shingles(batches: arrays.Batches, words: int) -> Iterator[pa.RecordBatch]:
    for block in arrays.rebatch_by_text_bytes(batches, _BLOCK_BYTES):
        shingle_sets = pa.array(
            [
                shingles.tobytes()
                for shingles in _compute_shingle_sets(block["text"], words)
            ],
            pa.binary(),
        )
        yield block.drop_columns("text").append_column("content", shingle_sets)


def _compute_signatures(
    batches: arrays.Batches, settings: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    num_hashes = settings.bands * settings.band_rows
    multipliers, addends = np.random.default_rng(settings.seed).integers(
        1 << 64, size=(2, num_hashes), dtype=np.uint64
    )
    for block in arrays.rebatch_by_text_bytes(batches, _BLOCK_BYTES):
        shingle_sets = _compute_shingle_sets(block["text"], settings.shingle_words)
        minhashes = _compute_minhashes(shingle_sets, multipliers, addends)
        band_hashes = (
            arrays.mix64(minhashes + addends)
            .reshape(-1, settings.band_rows)
            .sum(axis=1)
        )
        bounds = np.arange(len(block) + 1)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                # One byte of each MinHash estimates similarity almost as well as all four (Li and König, 2010).
                "sketch": arrays.pack_binary_cells(minhashes.astype(np.uint8), bounds),
                "bands": pa.ListArray.from_arrays(
                    bounds * settings.bands, band_hashes.view(np.int64)
                ),
            }
        )


def _compute_minhashes(
    shingle_sets: list[np.ndarray], multipliers: np.ndarray, addends: np.ndarray
) -> np.ndarray:
    """Compute each set's MinHashes with multiply-add-shift hashing (Dietzfelbinger, 1996). Empty sets get zeros."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    non_empty = np.flatnonzero(sizes)
    starts = arrays.offsets(sizes)[non_empty]
    keys = np.concatenate(shingle_sets) & 0xFFFFFFFF
    minhashes = np.zeros((len(shingle_sets), len(multipliers)), np.uint64)
    hashed = np.empty_like(keys)
    for hash_index, (multiplier, addend) in enumerate(zip(multipliers, addends)):
        np.multiply(keys, multiplier, out=hashed)
        hashed += addend
        minhashes[non_empty, hash_index] = np.minimum.reduceat(hashed, starts)
    return minhashes >> 32


def _min_signature_matches(settings: MinHashConfig) -> int:
    expected = settings.bands * settings.band_rows * settings.threshold
    return max(
        0,
        math.floor(
            expected
            - _SIGNATURE_TOLERANCE_STDDEVS
            * math.sqrt(expected * (1 - settings.threshold))
        ),
    )


def _signatures_match(left: np.ndarray, right: np.ndarray, least: int) -> np.ndarray:
    return (left[:, None] == right).sum(axis=2, dtype=np.uint16) >= least


def _meets_jaccard_threshold(one: bytes, other: bytes, threshold: Fraction) -> bool:
    # A stable sort merges the two ascending runs in linear time.
    merged = np.sort(np.frombuffer(one + other, np.uint64), kind="stable")
    intersection_size = int(np.count_nonzero(merged[1:] == merged[:-1]))
    return (
        intersection_size * threshold.denominator
        >= (len(merged) - intersection_size) * threshold.numerator
    )
