"""Exact top-k inner-product search on an impact-ordered index, evaluated score-at-a-time (Anh and Moffat, 2006).

The index is partitioned into shards of bounded size. Within a shard, a *segment* is the posting list of vectors with
a given quantised impact in a given dimension. A query processes segments in descending order of absolute contribution,
adding each to its vectors' accumulators. The remaining contributions and the quantisation error are bounded, so the
scan terminates early once nearly all vectors are provably outside the top k. The remaining candidates are rescored
exactly, and the per-shard results are merged with a window function.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tallymart.llm import arrays
from tallymart.llm.corpus import is_finite_vector, compute_shard_count
from tallymart.operators.keys import top_n_per_key
from tallymart.session import stash

SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 4096

_IMPACT_LEVELS = 64
# Fractions of a shard's postings after which to check for early termination.
_EARLY_STOP_CHECKPOINTS = (0.25, 0.5, 0.625, 0.75, 0.875, 1.0)
# Switch to exact scoring once at most this fraction of a shard's vectors are still top-k candidates.
_RESCORE_FRACTION = 1 / 16

_SHARD_SCHEMA = """
    shard long, ids binary, vectors binary, step long, dimensions binary, impacts binary, bounds binary, postings binary
"""


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component x to the integer floor(scale * x).

    Return null if the vector is null, contains a null or non-finite value, or has a norm so large that its inner
    products could overflow 64 bits.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    return when(
        is_finite_vector(vector) & (squared_norm_bound < 2.0**63),
        transform(scaled, lambda x: floor(x)),
    )


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Index every row of ``vectors``, which has an integer ``vec_id`` and an integer array ``vector``.

    The index is a materialised table with one row per shard; write it out to reuse it later. Rows with a null id,
    vector or component are dropped. Rows with the same id are deduplicated to their minimum vector.
    """
    valid_vectors = stash(_select_valid_vectors(vectors), "index-input")
    num_shards = compute_shard_count(
        vectors.sparkSession, valid_vectors.count(), shard_rows
    )
    sharded_vectors = valid_vectors.withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(num_shards))
    )
    return stash(
        sharded_vectors.groupBy("shard").applyInArrow(
            _build_shard_index, _SHARD_SCHEMA
        ),
        "impact-index",
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own: bool = False,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    ``queries`` follows the same input rules as :func:`build_index`. Ties are broken by lowest id, and all vectors are
    returned if there are fewer than ``k``. Shorter vectors are zero-padded. ``skip_own`` excludes the vector with the
    query's own id. The result is empty if there are no queries or no indexed vectors.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    valid_queries = stash(_select_valid_vectors(queries), "search-queries")
    num_blocks = max(1, math.ceil(valid_queries.count() / block_rows))
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    # Replicate both sides so each (shard, query block) pair is searched independently; neither side is broadcast.
    query_blocks = valid_queries.groupBy(
        pmod(xxhash64("vec_id"), lit(num_blocks)).alias("block")
    )
    query_blocks = query_blocks.agg(
        collect_list(struct("vec_id", "vector")).alias("queries")
    )
    join_sides = [
        side.withColumn(name, explode(sequence(lit(0).cast("long"), lit(count - 1))))
        for side, name, count in (
            (index, "block", num_blocks),
            (query_blocks, "shard", num_shards),
        )
    ]
    index_side, query_side = (
        side.repartition(max(num_shards, num_blocks), "shard", "block")
        for side in join_sides
    )
    shard_hits = index_side.join(
        query_side.hint("merge"), ["shard", "block"]
    ).mapInArrow(
        partial(_search_shards, k=k, skip_own=skip_own),
        "query_id long, vec_id long, score long",
    )
    top_hits = top_n_per_key(
        shard_hits, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid_vectors = rows.where(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _build_shard_index(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vector_column = rows["vector"].combine_chunks()
    lengths = vector_column.value_lengths().to_numpy()
    vectors = np.zeros((len(rows), max(1, lengths.max())), np.int64)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = (
        vector_column.flatten().to_numpy()
    )

    step = max(1, math.ceil(np.abs(vectors).max() / _IMPACT_LEVELS))
    quantised = (vectors + step // 2) // step * step
    postings, dimensions = np.nonzero(quantised)
    impacts = quantised[postings, dimensions]
    order = np.lexsort((impacts, -np.abs(impacts), dimensions))
    bounds = arrays.run_offsets(dimensions[order], impacts[order])
    segment_starts = order[bounds[:-1]]
    shard = {
        "shard": rows["shard"][0].as_py(),
        "ids": rows["vec_id"].to_numpy().tobytes(),
        "vectors": vectors.tobytes(),
        "step": step,
        "dimensions": dimensions[segment_starts].tobytes(),
        "impacts": impacts[segment_starts].tobytes(),
        "bounds": bounds.tobytes(),
        "postings": postings[order].astype(np.int32).tobytes(),
    }
    return pa.Table.from_pylist([shard])


class _IndexShard:
    """A searchable shard deserialised from one index row. Its vectors are sorted by ascending id."""

    def __init__(self, row: dict):
        self.ids, vectors, self.dimensions, self.impacts, bounds = (
            np.frombuffer(row[name], np.int64)
            for name in ("ids", "vectors", "dimensions", "impacts", "bounds")
        )
        self.vectors = vectors.reshape(len(self.ids), -1)
        self.rounding = row["step"] // 2
        self.sizes = np.diff(bounds)
        self.segments = arrays.pack_binary_cells(
            np.frombuffer(row["postings"], np.int32), bounds
        )

    def top(self, components: list[int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors in descending score order."""
        query = np.zeros(self.vectors.shape[1], np.int64)
        query[: len(components)] = components[: len(query)]
        candidates = self.possible_members(query, min(k, len(self.ids)))
        scores = self.vectors[candidates] @ query
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return self.ids[candidates[top_indices]], scores[top_indices]

    def possible_members(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return the sorted indices of top-k candidates. All other vectors provably score below the ``k``-th best."""
        contributions = query[self.dimensions] * self.impacts.astype(np.float64)
        order = np.argsort(-np.abs(contributions))
        posting_offsets = arrays.offsets(self.sizes[order])
        # The second term covers the floating-point error of the accumulators.
        error_bound = (
            self.rounding * float(np.abs(query).sum())
            + 1e-12 * np.abs(contributions).sum()
        )
        accumulators, start = np.zeros(len(self.ids)), 0
        for stop in posting_offsets.searchsorted(
            posting_offsets[-1] * np.array(_EARLY_STOP_CHECKPOINTS)
        ):
            current_segments = order[start:stop]
            remaining_segments = order[stop:]
            start = stop
            postings, _ = arrays.unpack_binary_cells(
                self.segments.take(current_segments), np.int32
            )
            np.add.at(
                accumulators,
                postings,
                contributions[current_segments].repeat(self.sizes[current_segments]),
            )

            # A vector is in at most one segment per dimension, so the largest remaining contribution bounds its gain.
            max_remaining = np.zeros(len(query))
            np.maximum.at(
                max_remaining,
                self.dimensions[remaining_segments],
                contributions[remaining_segments],
            )
            top_indices = np.argpartition(accumulators, -k)[-k:]
            threshold = (self.vectors[top_indices] @ query).min()
            candidates = np.flatnonzero(
                accumulators >= threshold - max_remaining.sum() - error_bound
            )
            if len(candidates) <= max(k, _RESCORE_FRACTION * len(self.ids)):
                break
        return candidates


def _search_shards(
    batches: arrays.Batches, k: int, skip_own: bool
) -> Iterator[pa.RecordBatch]:
    for row in arrays.iter_rows(batches):
        shard, results = _IndexShard(row), []
        for query in row["queries"]:
            ids, scores = shard.top(query["vector"], k + skip_own)
            hits = np.stack([np.full(len(ids), query["vec_id"]), ids, scores])
            results.append(hits[:, ids != query["vec_id"]] if skip_own else hits)
        yield pa.record_batch(
            list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
        )
