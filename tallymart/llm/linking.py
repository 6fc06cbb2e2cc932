"""Pairwise comparison within groups of any size, without materializing all pairs.

A large group is split into slices, and a task processes one *tile* at a time: a slice compared with itself, or with
one other slice. Tasks emit only the results of each tile.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import compress, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from tallymart.llm.arrays import (
    Batches,
    unpack_binary_cells,
    rebatch_by_rows,
    run_offsets,
    mix64,
)
from tallymart.operators.components import connected_components
from tallymart.operators.frames import ROWS_PER_TASK, coalesce_by_row_count
from tallymart.operators.joins import broadcast_if_small, lookup_join
from tallymart.session import stash

# Compares two arrays of sketches and returns a boolean matrix of candidate pairs.
CandidateFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Returns whether the contents of two rows match.
PairVerifier = Callable[[bytes, bytes], bool]
# Vectorized PairVerifier, with pairs given as indices into the contents.
BatchPairVerifier = Callable[[list[bytes], np.ndarray, np.ndarray], np.ndarray]
# Processes a batch of complete tiles, given their offsets.
TileProcessor = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]

SLICE_BYTES = 32 << 20
_STRIP_ROWS = 64
# Tiles with at most this many rows are batched together for candidate filtering.
_SMALL_TILE_ROWS = 16
# Candidate pairs are buffered across strips and tiles, because verification is much faster in large batches.
_MAX_PENDING_PAIRS = 1 << 17
_GATHERED_BYTES = 16 << 20
_ATTEMPT_GROWTH_FACTOR = 16
# A row's side in its tile. _ALONE marks a slice that is compared with itself.
_ALONE, _LEFT, _RIGHT = range(3)
# Salt columns identifying the two overlapping slices that a row of an oversized group is assigned to.
_SALT_COLUMNS = ["first_draw", "second_draw"]


class UnionFind:
    """Disjoint-set forest over the rows of a batch. Connected rows have equal ``labels``.

    Rows with the same node start out connected. Pairs are given as a (2, n) array of row indices into the batch.
    """

    def __init__(self, nodes: np.ndarray):
        self._nodes, self.labels = np.unique(nodes, return_inverse=True)
        self._lowest = np.arange(len(self._nodes))

    def apart(self, pairs: np.ndarray) -> np.ndarray:
        """Return the pairs that are not yet connected."""
        return pairs[:, self.labels[pairs[0]] != self.labels[pairs[1]]]

    def join(self, pairs: np.ndarray) -> None:
        endpoints = self.labels[pairs]
        roots = self._lowest
        rounds = []
        while (
            endpoints := endpoints.compress(endpoints[0] != endpoints[1], axis=1)
        ).size:
            rounds.append(active := endpoints.max(axis=0))
            np.minimum.at(roots, active, endpoints.min(axis=0))
            while len(active):
                parents = roots[active]
                roots[active] = grandparents = roots[parents]
                active = active[grandparents != parents]
            endpoints = roots[endpoints]
        if rounds:
            for merged in reversed(rounds[:-1]):
                roots[merged] = roots[roots[merged]]
            self.labels, self._lowest = roots[self.labels], roots[roots]

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, the lowest node in its component."""
        non_roots = np.flatnonzero(self._lowest != np.arange(len(self._nodes)))
        return pa.record_batch(
            {
                "node": self._nodes[non_roots],
                "other": self._nodes[self._lowest[non_roots]],
            }
        )


def replicate_to_tiles(
    members: DataFrame, slice_id: Column, num_slices: Column
) -> DataFrame:
    """Replicate each row to the tiles that pair its slice, ``slice_id``, with the first ``num_slices`` slices."""
    replicated = members.withColumn("own", slice_id).withColumn(
        "other", explode(sequence(lit(0), num_slices - 1))
    )
    slice_id = col("own").cast("long")
    other_slice_id = col("other")
    tile = shiftleft(least(slice_id, other_slice_id), 32) + greatest(
        slice_id, other_slice_id
    )
    side = (
        when(slice_id == other_slice_id, _ALONE)
        .when(slice_id < other_slice_id, _LEFT)
        .otherwise(_RIGHT)
    )
    return replicated.withColumns({"tile": tile, "side": side}).drop("own", "other")


def map_tiles(
    tiles: DataFrame, process_tiles: TileProcessor, schema: str, least_bytes: int = 0
) -> DataFrame:
    """Call ``process_tiles`` with batches of complete tiles, each sorted by ``side`` and ``node``, and their offsets.

    A task buffers ``least_bytes`` of input before each call.
    """
    rebatch = partial(_rebatch_by_tile, least_bytes=least_bytes)
    # Spark only uses radix sort for a single sort key, so ordering within that key is left to NumPy.
    sorted_tiles = tiles.repartition("group", "tile").sortWithinPartitions(
        col("group").bitwiseXOR(col("tile"))
    )
    return sorted_tiles.mapInArrow(
        lambda batches: (
            process_tiles(*_sort_tile_rows(rows)) for rows in rebatch(batches)
        ),
        schema,
    )


def _rebatch_by_tile(batches: Batches, least_bytes: int) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) < least_bytes:
            continue
        rows = pa.concat_batches(buffer)
        last_start = run_offsets(rows["group"].to_numpy() ^ rows["tile"].to_numpy())[-2]
        buffer = [rows.slice(last_start)]
        buffered_bytes = 0
        if last_start:
            yield rows.slice(0, last_start)
    if buffer:
        yield pa.concat_batches(buffer)


def _sort_tile_rows(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    rows = rows.take(
        np.lexsort(
            [rows[name].to_numpy() for name in ("node", "side", "tile", "group")]
        )
    )
    return rows, run_offsets(rows["group"].to_numpy(), rows["tile"].to_numpy())


def iter_candidate_pairs(
    sides: np.ndarray, sketches: np.ndarray, screen: CandidateFilter
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of a tile's unique pairs that pass ``screen``, one strip of rows at a time."""
    num_left = int(sides.searchsorted(_RIGHT))
    for start in range(0, num_left, _STRIP_ROWS):
        right_start = start + 1 if sides[0] == _ALONE else num_left
        if right_start < len(sides):
            is_candidate = screen(
                sketches[start : min(start + _STRIP_ROWS, num_left)],
                sketches[right_start:],
            )
            left, right = np.divmod(
                np.flatnonzero(is_candidate), len(sides) - right_start
            )
            left, right = left + start, right + right_start
            ascending = left < right
            yield left[ascending], right[ascending]


def _iter_similar_size_pairs(
    sides: np.ndarray,
    sketches: np.ndarray,
    screen: CandidateFilter,
    sizes: np.ndarray,
    size_ratio: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like :func:`iter_candidate_pairs`, but sort by size and compare a strip only with rows within ``size_ratio``."""
    order = np.lexsort([sizes, sides])
    num_left = int(sides.searchsorted(_RIGHT))
    sizes, sketches = sizes[order], sketches[order]
    max_match_sizes = np.ceil(sizes / size_ratio)
    starts = np.arange(0, num_left, _STRIP_ROWS, dtype=np.uint64)
    # Visit strips in pseudorandom order, so that the first few connect a large near-duplicate cluster across all sizes.
    for start in starts[mix64(starts).argsort()].tolist():
        stop = min(start + _STRIP_ROWS, num_left)
        right_start = start + 1 if sides[0] == _ALONE else num_left
        right_stop = right_start + np.count_nonzero(
            sizes[right_start:] <= max_match_sizes[stop - 1]
        )
        right_start += np.count_nonzero(max_match_sizes[right_start:] < sizes[start])
        if right_start < right_stop:
            left, right = np.divmod(
                np.flatnonzero(
                    screen(sketches[start:stop], sketches[right_start:right_stop])
                ),
                right_stop - right_start,
            )
            ascending = left + start < right + right_start
            yield order[start:][left[ascending]], order[right_start:][right[ascending]]


def cluster_within_groups(
    members: DataFrame,
    screen: CandidateFilter,
    confirm: PairVerifier | None = None,
    *,
    slice_rows: int,
    known: DataFrame | None = None,
    confirm_many: BatchPairVerifier | None = None,
    size_ratio: float = 0,
) -> DataFrame:
    """Link matching nodes within each group and return the connected components.

    ``members`` has long ``group`` and ``node`` columns, a ``sketch`` (long or fixed-length binary) for ``screen``
    and, if ``confirm`` is given, a binary ``content``. Two nodes in a group are linked if they pass both checks.
    ``known`` supplies additional edges. The result maps each non-root ``node`` to its ``component``, which is
    identified by its root (lowest) node.

    ``confirm_many`` is only an optimization and must agree with ``confirm``. The optional ``label`` column is also
    only an optimization: for each member, it holds a node that ``known`` connects it to. If ``size_ratio`` is set,
    members need a ``size`` column, and a pair may be skipped if the ratio of its smaller to its larger size is below
    ``size_ratio``; ``confirm`` must reject all such pairs.

    The result is identical to an all-pairs comparison, but pairs that are already connected are skipped. Each slice
    is first processed independently. The slices of a group overlap at random, which connects a large cluster of near
    duplicates at linear cost. Rows outside a group's largest component are then compared with the whole group, and
    pairs already rejected within a slice are not verified again.
    """
    min_row_bytes = lit(SLICE_BYTES // slice_rows)
    row_bytes = greatest(length("content"), min_row_bytes) if confirm else min_row_bytes
    process_tiles = partial(
        _find_spanning_edges,
        screen=screen,
        confirm=confirm,
        confirm_many=confirm_many,
        size_ratio=size_ratio,
    )
    columns = members.drop("label").columns
    if "label" not in members.columns:
        members = members.withColumn("label", col("node"))

    def find_edges(tiles: DataFrame, *extra_columns: str) -> DataFrame:
        projected = tiles.select(*columns, "tile", "side", "label", *extra_columns)
        min_batch_bytes = _GATHERED_BYTES if confirm_many else 0
        return stash(
            map_tiles(
                projected, process_tiles, "node long, other long", min_batch_bytes
            ).distinct(),
            "links",
        )

    group_sizes = members.groupBy("group").agg(
        _compute_slice_count(F.sum(row_bytes)).alias("slices"),
        F.min(_row_hash()).alias("leader"),
    )
    oversized_groups = stash(group_sizes.where("slices > 1"), "crowded-groups")
    sized_members = members.join(broadcast_if_small(oversized_groups), "group", "left")
    edges = find_edges(_assign_overlapping_tiles(sized_members))
    components = _compute_components(edges if known is None else edges.union(known))
    if oversized_groups.isEmpty():
        return components

    labelled = lookup_join(sized_members.where("slices > 1"), components, "node")
    labelled = labelled.select(
        *columns,
        *_build_salt_columns(),
        coalesce("component", "node").alias("label"),
        row_bytes.alias("load"),
    )
    remaining_edges = find_edges(
        _build_remaining_pair_tiles(stash(labelled, "crowded-members")), *_SALT_COLUMNS
    )
    return (
        components
        if remaining_edges.isEmpty()
        else merge_components(components, _compute_components(remaining_edges))
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    """Run :func:`connected_components` after per-task path compression, which avoids most of its iterations."""
    schema = "node long, other long"
    edges = edges.toDF("node", "other").dropna()
    edge_count = math.inf
    while True:
        star_edges = stash(
            edges.mapInArrow(_compress_paths, schema).repartition("node").distinct(),
            "stars",
        )
        previous_count = edge_count
        edge_count = star_edges.count()
        edges = coalesce_by_row_count(star_edges, edge_count)
        if edge_count < ROWS_PER_TASK or edge_count > previous_count * 3 / 4:
            return connected_components(edges.mapInArrow(_compress_paths, schema))


def _compress_paths(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield edges that connect the same nodes by shorter paths, holding a bounded number of edges in memory."""
    for edges in rebatch_by_rows(batches, ROWS_PER_TASK):
        union_find = UnionFind(
            np.concatenate([column.to_numpy() for column in edges.columns])
        )
        union_find.join(np.arange(2 * len(edges)).reshape(2, -1))
        yield union_find.links()


def _compute_slice_count(total_bytes: Column) -> Column:
    return ceil(total_bytes / SLICE_BYTES)


def _row_hash() -> Column:
    """Return a hash that distributes a group's rows evenly, even if most of its sketches belong to one node."""
    return xxhash64("group", "node", "sketch")


def _build_salt_columns() -> list[Column]:
    num_tiles = 2 * col("slices")
    return [
        pmod(xxhash64(_row_hash(), lit(seed)), num_tiles).alias(name)
        for seed, name in enumerate(_SALT_COLUMNS)
    ]


def _assign_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Assign a small group to one tile. In an oversized group, assign each row to two tiles and the leader to all."""
    num_tiles = 2 * col("slices")
    salts = array_distinct(array(*_build_salt_columns()))
    tile_ids = (
        when(num_tiles.isNull(), array(lit(0)))
        .when(_row_hash() == col("leader"), sequence(lit(0), num_tiles - 1))
        .otherwise(salts)
    )
    return members.withColumn("tile", explode(tile_ids)).withColumn("side", lit(_ALONE))


def _build_remaining_pair_tiles(labelled: DataFrame) -> DataFrame:
    """Build tiles that cover every pair in a group, except pairs within its largest component."""
    component_sizes = labelled.groupBy("group", "label").agg(
        F.sum("load").alias("load")
    )
    group_stats = component_sizes.groupBy("group").agg(
        F.max(struct("load", "label"))["label"].alias("main"),
        _compute_slice_count(F.max("load")).alias("main_slices"),
        _compute_slice_count(F.sum("load") - F.max("load")).alias("stray_slices"),
    )
    rows = lookup_join(
        labelled, group_stats.where("stray_slices > 0"), "group", "inner"
    )
    num_main_slices = col("main_slices")
    num_other_slices = col("stray_slices")
    row_hash = _row_hash()
    in_main_component = col("label") == col("main")
    slice_id = when(
        in_main_component, num_other_slices + pmod(row_hash, num_main_slices)
    ).otherwise(pmod(row_hash, num_other_slices))
    return replicate_to_tiles(
        rows,
        slice_id,
        when(in_main_component, num_other_slices).otherwise(
            num_other_slices + num_main_slices
        ),
    )


def _find_spanning_edges(
    rows: pa.RecordBatch,
    bounds: np.ndarray,
    screen: CandidateFilter,
    confirm: PairVerifier | None,
    confirm_many: BatchPairVerifier | None,
    size_ratio: float = 0,
) -> pa.RecordBatch:
    """Return a spanning forest of the labels that match within each tile. A tile yields fewer edges than rows."""
    sides = rows["side"].to_numpy()
    union_find = UnionFind(rows["label"].to_numpy())
    if pa.types.is_integer(rows["sketch"].type):
        sketches = rows["sketch"].to_numpy().view(np.uint64)
    else:
        sketches = unpack_binary_cells(rows["sketch"], np.uint8)[0].reshape(
            len(rows), -1
        )
    contents = (
        rows["content"].to_numpy(zero_copy_only=False).tolist() if confirm else None
    )

    def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if confirm_many:
            return confirm_many(contents, left, right)
        return np.array(
            [confirm(contents[i], contents[j]) for i, j in zip(left, right)], bool
        )

    def iter_tile_pairs(
        start: int, stop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        tile_args = sides[start:stop], sketches[start:stop], screen
        if size_ratio and stop - start > _STRIP_ROWS:
            return _iter_similar_size_pairs(
                *tile_args, rows["size"][start:stop].to_numpy(), size_ratio
            )
        return iter_candidate_pairs(*tile_args)

    is_disconnected = np.minimum.reduceat(
        union_find.labels, bounds[:-1]
    ) < np.maximum.reduceat(union_find.labels, bounds[:-1])
    is_small = np.diff(bounds) <= _SMALL_TILE_ROWS
    small_tile_pairs = _find_small_tile_pairs(
        sides, sketches, screen, bounds, is_disconnected & is_small
    )
    large_tiles = compress(
        pairwise(bounds.tolist()), (is_disconnected & ~is_small).tolist()
    )
    salts = [
        rows[name].to_numpy() for name in _SALT_COLUMNS if name in rows.schema.names
    ]
    for pairs in _batch_pending_pairs(
        union_find, small_tile_pairs, large_tiles, iter_tile_pairs
    ):
        for left_salts, right_salts in product(salts, repeat=2):
            pairs = pairs.compress(
                left_salts[pairs[0]] != right_salts[pairs[1]], axis=1
            )
        if confirm:
            _union_linked_pairs(union_find, pairs, verify_pairs)
        else:
            union_find.join(pairs)
    return union_find.links()


def _find_small_tile_pairs(
    sides: np.ndarray,
    sketches: np.ndarray,
    screen: CandidateFilter,
    bounds: np.ndarray,
    tile_mask: np.ndarray,
) -> np.ndarray:
    """Like :func:`iter_candidate_pairs` for the tiles in ``tile_mask``, filtering as many at once as fill a strip."""
    tile_starts = bounds[:-1].repeat(np.diff(bounds))
    row_indices = np.flatnonzero(tile_mask.repeat(np.diff(bounds)))
    pair_chunks = [np.empty((2, 0), np.int64)]
    strip_ids = (
        np.arange(len(row_indices)) - row_indices + tile_starts[row_indices]
    ) // _STRIP_ROWS
    for start, stop in pairwise(run_offsets(strip_ids).tolist()):
        strip_rows = row_indices[start:stop]
        pair_chunks.append(
            strip_rows[
                np.array(screen(sketches[strip_rows], sketches[strip_rows]).nonzero())
            ]
        )
    left, right = pairs = np.hstack(pair_chunks)
    sides_compatible = (sides[left] == _ALONE) | (sides[left] != sides[right])
    return pairs[
        :, (left < right) & (tile_starts[left] == tile_starts[right]) & sides_compatible
    ]


def _batch_pending_pairs(
    union_find: UnionFind,
    initial_pairs: np.ndarray,
    tiles: Iterator[tuple[int, int]],
    iter_tile_pairs: Callable[[int, int], Iterator],
) -> Iterator[np.ndarray]:
    """Yield ``initial_pairs`` and each tile's candidate pairs in batches. Stop a tile once it is fully connected."""
    pending = [initial_pairs]
    num_pending = initial_pairs.shape[1]
    for start, stop in tiles:
        for left, right in iter_tile_pairs(start, stop):
            pending.append(np.array([left, right]) + start)
            num_pending += len(left)
            # Flush early if most of a strip's pairs are candidates, since they are likely to connect the whole tile.
            if num_pending >= _MAX_PENDING_PAIRS or 2 * len(left) > _STRIP_ROWS * (
                stop - start
            ):
                yield np.hstack(pending)
                pending, num_pending = [], 0
                if (union_find.labels[start:stop] == union_find.labels[start]).all():
                    break
    if num_pending:
        yield np.hstack(pending)


def _union_linked_pairs(
    union_find: UnionFind,
    pairs: np.ndarray,
    verify_pairs: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> None:
    """Union the pairs that pass ``verify_pairs``.

    Each component tries one pair first, then exponentially more of the pairs that are still disconnected.
    """
    max_attempts = 1
    while (pairs := union_find.apart(pairs)).size:
        pairs = pairs[:, union_find.labels[pairs[1]].argsort(kind="stable")]
        component_bounds = run_offsets(union_find.labels[pairs[1]])
        in_batch = (
            np.arange(component_bounds[-1])
            - component_bounds[:-1].repeat(np.diff(component_bounds))
            < max_attempts
        )
        batch = pairs[:, in_batch]
        pairs = pairs[:, ~in_batch]
        max_attempts = max_attempts * _ATTEMPT_GROWTH_FACTOR
        union_find.join(batch[:, verify_pairs(*batch)])


def merge_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Merge two :func:`cluster_within_groups` results. ``merges`` must refer to ``components`` only by root node."""
    remapped = lookup_join(components, merges.toDF("component", "lowest"), "component")
    return stash(
        remapped.select(
            "node", coalesce("lowest", "component").alias("component")
        ).union(merges),
        "components",
    )


def with_roots(components: DataFrame) -> DataFrame:
    """Add a row for each component's root (lowest) node to a :func:`cluster_within_groups` result."""
    return components.union(
        components.select(col("component").alias("node"), "component").distinct()
    )
