"""Near-duplicate vector detection with Euclidean locality-sensitive hashing (LSH; Datar et al., 2004).

For unit vectors, high cosine similarity means small Euclidean distance. Gaussian projections are 2-stable, so nearby
vectors project to nearby values and usually fall in the same bin. Each hash table combines the bins of several
projections into a bucket key, and enough tables are used that nearby vectors are likely to collide in at least one.
Within each bucket, cosine similarity is computed exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from tallymart.llm import arrays
from tallymart.llm.corpus import is_finite_vector
from tallymart.llm.linking import replicate_to_tiles, map_tiles, iter_candidate_pairs
from tallymart.operators.components import connected_components
from tallymart.operators.joins import lookup_join
from tallymart.session import stash

_MATMUL_BLOCK_ROWS = 2048
# Target for the expected number of orthogonal vectors that share a given vector's bucket by chance.
_EXPECTED_RANDOM_COLLISIONS = 100


@dataclass(frozen=True)
class StableHashing:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    ``recall`` is the probability of finding a pair exactly at ``min_cosine``; it is much higher for closer pairs.
    ``width`` is the bin width, in units of the distance at ``min_cosine``. ``projections`` is the minimum number per
    hash table. ``slice_rows`` limits how many vectors one task compares and does not affect the result.
    """

    min_cosine: float = 0.98
    recall: float = 0.9999
    projections: int = 8
    width: float = 4.0
    seed: int = 0
    slice_rows: int = 1024

    def __post_init__(self):
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError(
                "The cosine and the recall must lie strictly between 0 and 1."
            )

    @property
    def tables(self) -> int:
        """Number of hash tables needed to reach the target recall."""
        return math.ceil(
            math.log1p(-self.recall)
            / math.log1p(-(_collision_probability(self.width) ** self.projections))
        )

    def sized_for(self, num_vectors: int) -> "StableHashing":
        """Return settings with the same recall and enough projections to limit random collisions at this data size."""
        random_collision_prob = _collision_probability(
            self.width * math.sqrt(1 - self.min_cosine)
        )
        required_projections = math.ceil(
            math.log(
                _EXPECTED_RANDOM_COLLISIONS / max(num_vectors, 1), random_collision_prob
            )
        )
        return replace(self, projections=max(self.projections, required_projections))


def _collision_probability(width: float) -> float:
    """Return the probability that two vectors collide in one projection, for bins ``width`` times their distance."""
    return math.erf(width / math.sqrt(2)) - math.sqrt(2 / math.pi) / width * (
        1 - math.exp(-(width**2) / 2)
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    within: str | None = None,
    settings: StableHashing = StableHashing(),
) -> DataFrame:
    """Cluster near duplicates in ``vectors``, which has an integer ``vec_id`` and an ``embedding``.

    An LSH candidate pair is linked if its double-precision cosine similarity is at least ``min_cosine``. Both vectors
    must have the same dimension and, if ``within`` is given, the same non-null value in that column. The result has
    one row per input row, with ``vec_id``, ``n_links`` (number of other vectors linked directly), ``component_id``
    (the lowest id in the connected component) and ``kept``.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked. Rows with a null id
    are also unlinked; they are kept and have a null component. Rows with the same id are deduplicated to their
    minimum valid vector and all receive its result. Empty input gives an empty result.
    """
    scope = col(within) if within else lit(0)
    scoped_vector = struct(
        scope.alias("scope"), col("embedding").cast("array<double>").alias("vector")
    )
    rows = vectors.select(col("vec_id").cast("long"), scoped_vector.alias("value"))
    vector = col("value.vector")
    valid_vectors = rows.where("vec_id IS NOT NULL AND value.scope IS NOT NULL")
    valid_vectors = valid_vectors.where(
        is_finite_vector(vector) & exists(vector, lambda x: x != 0)
    )
    valid_vectors = valid_vectors.groupBy("vec_id").agg(F.min("value").alias("value"))

    # Collapse exact duplicates into one node, identified by their lowest id, so they are compared only once.
    distinct_vectors = valid_vectors.groupBy("value").agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )
    distinct_vectors = stash(distinct_vectors, "distinct-vectors")
    exact_duplicates = valid_vectors.join(
        distinct_vectors.where("copies > 1"), "value"
    ).select("vec_id", "node", "copies")
    edges = stash(
        _find_edges_by_tile(
            distinct_vectors, settings.sized_for(distinct_vectors.count())
        ),
        "vector-links",
    )
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    node_results = degrees.join(
        connected_components(edges.select("node", "root")), "node", "left"
    )

    node_assignments = lookup_join(
        rows.select("vec_id"), exact_duplicates, "vec_id"
    ).withColumn("node", coalesce("node", "vec_id"))
    component_id = coalesce("component", "node")
    return lookup_join(node_assignments, node_results, "node").select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _find_edges_by_tile(
    distinct_vectors: DataFrame, settings: StableHashing
) -> DataFrame:
    """Return, per tile and linked node, the number of links first found there and the local component root."""
    rows = distinct_vectors.select(
        "node", "copies", xxhash64("value.scope").alias("scope"), "value.vector"
    )
    schema = "node long, copies long, unit binary, buckets array<long>"
    hashed = stash(
        rows.mapInArrow(partial(_hash_vectors, settings=settings), schema),
        "hashed-vectors",
    )

    # Most buckets are singletons, so filter those out before joining the vectors back in.
    bucket_entries = hashed.select(
        "node", posexplode("buckets").alias("table", "group")
    )
    candidate_buckets = bucket_entries.groupBy("group").count().where("count > 1")
    candidate_buckets = candidate_buckets.select(
        "group", ceil(col("count") / settings.slice_rows).alias("slices")
    )
    candidates = lookup_join(bucket_entries, candidate_buckets, "group", "inner").join(
        hashed, "node"
    )
    tiles = replicate_to_tiles(
        candidates, pmod(xxhash64("node"), "slices"), col("slices")
    ).drop("slices")
    return map_tiles(
        tiles,
        partial(_compare_tiles, min_cosine=settings.min_cosine),
        "node long, links long, root long",
    )


def _hash_vectors(
    batches: arrays.Batches, settings: StableHashing
) -> Iterator[pa.RecordBatch]:
    num_hashes = settings.tables * settings.projections
    bin_width = settings.width * math.sqrt(2 - 2 * settings.min_cosine)
    for rows, vectors in _group_by_vector_length(batches):
        rng = np.random.default_rng([settings.seed, vectors.shape[1]])
        directions = rng.standard_normal((vectors.shape[1], num_hashes))
        shifts = rng.random(num_hashes)
        salts = rng.integers(1 << 64, size=num_hashes, dtype=np.uint64)

        # Scaling by a power of two is exact, and keeps the squares from overflowing.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        bins = (
            np.floor(unit_vectors @ directions / bin_width + shifts)
            .astype(np.int64)
            .view(np.uint64)
        )
        buckets = (
            arrays.mix64(bins + salts)
            .reshape(len(rows), settings.tables, -1)
            .sum(axis=2)
            .view(np.int64)
        )
        buckets ^= rows["scope"].to_numpy()[:, None]
        row_offsets = np.arange(len(rows) + 1)
        hashed = rows.select(["node", "copies"]).append_column(
            "unit", arrays.pack_binary_cells(unit_vectors, row_offsets)
        )
        yield hashed.append_column(
            "buckets",
            pa.ListArray.from_arrays(row_offsets * settings.tables, buckets.ravel()),
        )


def _group_by_vector_length(
    batches: arrays.Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of rows with the same vector dimension, each with its vectors as a matrix."""
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            same_length_rows = batch.filter(lengths == length)
            for start in range(0, len(same_length_rows), _MATMUL_BLOCK_ROWS):
                rows = same_length_rows.slice(start, _MATMUL_BLOCK_ROWS)
                yield rows, rows["vector"].flatten().to_numpy().reshape(-1, length)


def _compare_tiles(
    rows: pa.RecordBatch, bounds: np.ndarray, min_cosine: float
) -> pa.RecordBatch:
    nodes, copy_counts, sides, table_ids = (
        rows[name].to_numpy() for name in ("node", "copies", "side", "table")
    )
    unit_vectors, vector_bounds = arrays.unpack_binary_cells(rows["unit"], np.float64)
    buckets = rows["buckets"].flatten().to_numpy().reshape(len(rows), -1).T.copy()
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))

    for start, stop in pairwise(bounds.tolist()):
        tile = unit_vectors[vector_bounds[start] : vector_bounds[stop]].reshape(
            stop - start, -1
        )
        for left, right in iter_candidate_pairs(
            sides[start:stop], tile, lambda a, b: a @ b.T >= min_cosine
        ):
            if len(left):
                _union_roots(roots[start:stop], start, left, right)
                left, right = _filter_first_collisions(
                    left + start, right + start, buckets[: table_ids[start]]
                )
                np.add.at(link_counts, left, copy_counts[right])
                np.add.at(link_counts, right, copy_counts[left])
    is_linked = (link_counts > 0) | (nodes[roots] != nodes)
    return pa.record_batch(
        {
            "node": nodes[is_linked],
            "links": link_counts[is_linked],
            "root": nodes[roots[is_linked]],
        }
    )


def _filter_first_collisions(
    left: np.ndarray, right: np.ndarray, earlier_tables: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that already collided in an earlier hash table, so each link is counted once."""
    for buckets in earlier_tables:
        if not len(left):
            break
        buckets_differ = buckets[left] != buckets[right]
        left = left[buckets_differ]
        right = right[buckets_differ]
    return left, right


def _union_roots(
    roots: np.ndarray, start: int, left: np.ndarray, right: np.ndarray
) -> None:
    """Union each pair's components in place. ``roots`` covers the rows from ``start`` and holds batch row indices."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = left[roots_differ]
        right = right[roots_differ]
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots) - start, np.minimum(*pair_roots))
        while ((grandparents := roots[roots - start]) != roots).any():
            roots[:] = grandparents
