"""Find near-duplicate lines by character n-gram overlap, regardless of how the edits are distributed.

Replacing every fifth word leaves two lines with about half of their n-grams in common, which puts their SimHashes
about 16 bits apart. This module instead computes 64 MinHashes per line (Broder, 1997). Two lines are a candidate pair
if all MinHashes in an LSH band are equal, and they match if enough of the remaining MinHashes are equal too.

In most bands a line is the only member of its bucket. The first shuffle therefore carries only four bytes per line
and band to identify shared buckets, and lines are then sent only to those. Similar lines share most of their buckets,
so lines connected by the first bands get a common component label and are not linked again by the remaining bands.
"""

import math
import random
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, flatten, length, lit, struct

from tallymart.llm import arrays
from tallymart.llm.buckets import MEETINGS, connect_meetings, meet
from tallymart.llm.corpus import compute_shard_count
from tallymart.llm.linking import merge_components, with_roots
from tallymart.operators.frames import ROWS_PER_TASK, union_by_name
from tallymart.session import passing_stash, session_settings, stash

# A line with several consecutive kinds may store the MinHashes for all of them in one row, under the first kind.
SIGNATURE_SCHEMA = "node long, kind int, minima binary"

# The numbered bands that are shuffled in one pass, and the shard count for that pass.
_BandPass = tuple[list[tuple[int, list[int]]], int]
# A block packs thousands of lines, with MinHashes in column-major order. A line's ID is its ``block`` plus its offset
# in the block, so per-line results can be routed back to their block without a join over all lines.
_BLOCK_SCHEMA = "block long, nodes binary, kinds binary, minima binary"
_BLOCK_ROWS = 1 << 14

_NUM_MINHASHES = 64
_HASH_MULTIPLIERS = (
    arrays.mix64(np.arange(1, _NUM_MINHASHES + 1, dtype=np.uint64)).astype(np.uint32)
    | 1
)
# Ratios of consecutive multipliers modulo 2**32, so that all hash functions can be computed in place in one array.
_MULTIPLIER_STEPS = _HASH_MULTIPLIERS * np.array(
    [
        pow(multiplier, -1, 1 << 32)
        for multiplier in [1, *_HASH_MULTIPLIERS[:-1].tolist()]
    ],
    np.uint32,
)
# Bits of each MinHash retained in a sketch, stored as one 64-bit word per bit plane.
_NUM_BIT_PLANES = 4
# Unrelated lines match in about 5 positions; lines that share half of their n-grams match in about 34.
_MIN_MATCHING_HASHES = 20
# The target n-gram overlap, and the LSH false negative rate for pairs with that overlap.
_OVERLAP, _MISSED = 0.45, 0.002
# A single MinHash of two unrelated lines in the same language collides about once in this many pairs.
_RANDOM_COLLISION_ODDS = 80
_BUCKET_ROWS = 256
# Comparisons per batch, sized to fit in the CPU cache.
_PAIR_BATCH_SIZE = 1 << 14
# Two 32-bit hashes identify a bucket: one selects the shard, and the other is the key within that shard.
_ROUTE, _NAME = range(2)
_KEY_DTYPE = np.dtype("<u4")
# The ID of a shared bucket, with its low bits replaced by the member line's offset in its block.
_MEMBERSHIP_DTYPE = np.dtype("<u8")
_ENTRY_DTYPE = np.dtype(
    [("bucket", "<u8"), ("node", "<i8"), ("sketch", "<u8", _NUM_BIT_PLANES)]
)
_SHARD_BYTES = 8 << 20
# Bands are shuffled in a bounded number of passes, so that their entries are never all on disk at once.
_MOST_PASSES, _LEAST_PASS_BYTES = 16, 192 << 20
# Read one block at a time: each is 1-2 MB, and a scan would otherwise load a whole file into one growing buffer.
_SINGLE_BLOCK_READ_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "1"}


def compute_minhashes(lines: list[bytes], width: int) -> np.ndarray:
    """Return the 16-bit n-gram MinHashes of each non-empty line. Lines are padded at both ends."""
    return arrays.apply_in_cache_chunks(
        lines, partial(_compute_chunk_minhashes, width=width)
    )


def _compute_chunk_minhashes(lines: list[bytes], width: int) -> np.ndarray:
    padding = b"\n" * (width - 1)
    bounds = arrays.offsets([len(line) + width - 1 for line in lines])
    windows = np.ndarray(
        bounds[-1], "<u8", padding + padding.join(lines) + b"\n" * 8, strides=(1,)
    ).copy()
    windows &= np.uint64((1 << 8 * width) - 1)
    ngram_hashes = arrays.mix64(windows).astype(np.uint32)
    starts = bounds[:-1]
    minhashes = np.empty((_NUM_MINHASHES, len(lines)), np.uint32)
    for step, minhash_row in zip(_MULTIPLIER_STEPS, minhashes):
        np.minimum.reduceat(
            np.multiply(ngram_hashes, step, out=ngram_hashes), starts, out=minhash_row
        )
    return arrays.mix64(minhashes.T.astype(np.uint64, order="C")).astype(np.uint16)


def sketches(minhashes: np.ndarray) -> np.ndarray:
    """Pack the low bits of each line's MinHashes into the bytes that :func:`many_minima_agree` compares."""
    return np.hstack(
        [
            np.packbits(minhashes & 1 << bit > 0).reshape(-1, _NUM_MINHASHES // 8)
            for bit in range(_NUM_BIT_PLANES)
        ]
    )


def signatures(lines: list[bytes], kind: int, width: int) -> pa.RecordBatch:
    """Build one ``SIGNATURE_SCHEMA`` row per line. Only lines of the same ``kind`` are compared."""
    minhashes = compute_minhashes(lines, width)
    bounds = np.arange(len(lines) + 1)
    key_columns = {
        "node": arrays.hash_strings(lines).view(np.int64),
        "kind": np.full(len(lines), kind, np.int32),
    }
    return pa.record_batch(
        key_columns | {"minima": arrays.pack_binary_cells(minhashes, bounds)}
    )


def many_minima_agree(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a boolean matrix marking which ``left`` sketches match which ``right`` sketches."""
    left = left.view(np.uint64)[:, None]
    right = np.asfortranarray(right.view(np.uint64))
    matches = np.empty((len(left), len(right)), bool)
    step = 1 + _PAIR_BATCH_SIZE // (len(right) + 1)
    for start in range(0, len(left), step):
        matches[start : start + step] = _sketches_match(
            left[start : start + step], right
        )
    return matches


def _sketches_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mismatch_bits = left[..., 0] ^ right[..., 0]
    for plane in range(1, _NUM_BIT_PLANES):
        mismatch_bits |= left[..., plane] ^ right[..., plane]
    return np.bitwise_count(mismatch_bits) <= _NUM_MINHASHES - _MIN_MATCHING_HASHES


def choose_band_indices(lines: int) -> list[list[int]]:
    """Choose the MinHash indices of each band. Larger inputs get longer bands, for small buckets, and more bands."""
    band_size = max(
        3, math.ceil(math.log(max(lines, 1) / _BUCKET_ROWS, _RANDOM_COLLISION_ODDS))
    )
    num_bands = math.ceil(math.log(_MISSED, 1 - _OVERLAP**band_size))
    bands, rng = [], random.Random(0)
    while len(bands) < num_bands:
        hash_indices = rng.sample(range(_NUM_MINHASHES), _NUM_MINHASHES)
        bands += [
            hash_indices[start : start + band_size]
            for start in range(0, _NUM_MINHASHES - band_size + 1, band_size)
        ]
    return bands[:num_bands]


def find_overlap_clusters(line_signatures: DataFrame, slice_rows: int) -> DataFrame:
    """Return the ``node``, ``sketch`` and cluster ID (``group``) of each line that matches another line.

    ``line_signatures`` must contain distinct ``SIGNATURE_SCHEMA`` rows.
    """
    with ExitStack() as stack:
        with passing_stash(
            line_signatures.mapInArrow(_pack_lines, _BLOCK_SCHEMA),
            "line-minima",
            compress=False,
        ) as blocks:
            num_lines = int(blocks.agg(F.sum(length("nodes") / 8)).first()[0] or 0)
            num_tasks = compute_shard_count(
                line_signatures.sparkSession, num_lines, ROWS_PER_TASK
            )
            bucketed_blocks, passes = _assign_shared_buckets(
                blocks.coalesce(num_tasks), num_lines
            )
            with session_settings(
                line_signatures.sparkSession, _SINGLE_BLOCK_READ_CONF
            ):
                bucketed_blocks = stack.enter_context(
                    passing_stash(bucketed_blocks, "seated-minima", compress=False)
                )
        clusters = _group_components_by_block(
            with_roots(
                _find_band_components(bucketed_blocks, passes, num_tasks, slice_rows)
            )
        )
        blocks = (
            bucketed_blocks.select("block", "nodes", "sketches")
            .coalesce(num_tasks)
            .join(clusters, "block")
        )
        lines = blocks.mapInArrow(
            _extract_clustered_lines, "node long, sketch binary, group long"
        )
        return stash(lines, "overlapping-lines", compress=False)


def _assign_shared_buckets(
    blocks: DataFrame, num_lines: int
) -> tuple[DataFrame, dict[str, _BandPass]]:
    """Return the blocks with shared bucket memberships in place of MinHashes, and each membership column's pass."""
    bands = list(enumerate(choose_band_indices(num_lines)))
    probes = _plan_passes(bands, num_lines * len(bands) * _KEY_DTYPE.itemsize)
    schema = "block long, shard long, sharing long, flags binary"
    probe_results = union_by_name(
        _shuffle_to_shards(
            blocks,
            partial(_scatter_bucket_keys, dealt=band_pass),
            _flag_duplicate_keys,
            schema,
        ).withColumn("probe", lit(index))
        for index, band_pass in enumerate(probes)
    )
    entry_bytes = (
        probe_results.agg(F.sum("sharing")).first()[0] or 0
    ) * _ENTRY_DTYPE.itemsize
    passes = {
        f"seats_{index}": band_pass
        for index, band_pass in enumerate(_plan_passes(bands, entry_bytes))
    }
    probe_results = probe_results.groupBy("block").agg(
        collect_list(struct("probe", "shard", "flags")).alias("answers")
    )
    schema = ", ".join(
        ["block long", *[f"{name} binary" for name in ("nodes", "sketches", *passes)]]
    )
    return (
        blocks.join(probe_results, "block").mapInArrow(
            partial(_build_memberships, probes=probes, passes=passes), schema
        ),
        passes,
    )


def _find_band_components(
    bucketed_blocks: DataFrame,
    passes: dict[str, _BandPass],
    num_tasks: int,
    slice_rows: int,
) -> DataFrame:
    """Return the connected components of the pairs that share a bucket and have matching sketches."""

    def match_buckets(blocks: DataFrame, membership_col: str) -> DataFrame:
        pass_blocks = (
            blocks.withColumnRenamed(membership_col, "seats")
            .drop("nodes", *passes)
            .coalesce(num_tasks)
        )
        return _shuffle_to_shards(
            pass_blocks,
            partial(_scatter_bucket_entries, shards=passes[membership_col][1]),
            _match_bucket_entries,
            MEETINGS,
        )

    first_col, *remaining_cols = passes
    components = connect_meetings(
        match_buckets(bucketed_blocks, first_col), many_minima_agree, slice_rows
    )
    if not remaining_cols:
        return components

    labelled_blocks = (
        bucketed_blocks.drop("nodes", first_col)
        .coalesce(num_tasks)
        .join(_group_components_by_block(components), "block", "left")
    )
    with passing_stash(
        labelled_blocks, "marked-minima", compress=False
    ) as labelled_blocks:
        matches = union_by_name(
            match_buckets(labelled_blocks, membership_col)
            for membership_col in remaining_cols
        ).coalesce(num_tasks)
    return merge_components(
        components, connect_meetings(matches, many_minima_agree, slice_rows)
    )


def _group_components_by_block(components: DataFrame) -> DataFrame:
    """Collect each block's (line ID, component) pairs into a flattened ``known`` array."""
    blocks = components.groupBy(col("node").bitwiseAND(-_BLOCK_ROWS).alias("block"))
    return blocks.agg(flatten(collect_list(array("node", "component"))).alias("known"))


def _plan_passes(
    bands: list[tuple[int, list[int]]], total_bytes: int
) -> list[_BandPass]:
    num_passes = min(_MOST_PASSES, total_bytes // _LEAST_PASS_BYTES + 1)
    return [
        (bands[index::num_passes], total_bytes // num_passes // _SHARD_BYTES + 1)
        for index in range(num_passes)
    ]


def _shuffle_to_shards(
    blocks: DataFrame, map_fn: Callable, reduce_fn: Callable, schema: str
) -> DataFrame:
    """Repartition the cells emitted by ``map_fn`` by shard, apply ``reduce_fn`` and materialize the result."""
    cells = blocks.mapInArrow(map_fn, "block long, shard long, entries binary")
    results = (
        cells.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(reduce_fn, schema)
    )
    with session_settings(blocks.sparkSession, _SINGLE_BLOCK_READ_CONF):
        return stash(results, "band-answers", compress=False)


def _pack_lines(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    for block_index, (nodes, kinds, minhashes) in enumerate(
        chain.from_iterable(map(_iter_signature_blocks, batches))
    ):
        packed = {
            "nodes": [nodes.tobytes()],
            "kinds": [kinds.tobytes()],
            "minima": [minhashes.T.tobytes()],
        }
        yield pa.record_batch(
            {
                "block": [
                    (TaskContext.get().partitionId() << 40) + block_index * _BLOCK_ROWS
                ]
            }
            | packed
        )


def _iter_signature_blocks(lines: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """Explode ``SIGNATURE_SCHEMA`` rows to one row per line and kind. Yield blocks of nodes, kinds and MinHashes."""
    minhashes, bounds = arrays.unpack_binary_cells(lines["minima"], np.uint16)
    minhashes, bounds = minhashes.reshape(-1, _NUM_MINHASHES), bounds // _NUM_MINHASHES
    nodes = lines["node"].to_numpy().repeat(np.diff(bounds))
    kinds = (
        (lines["kind"].to_numpy() - bounds[:-1]).repeat(np.diff(bounds))
        + np.arange(len(nodes))
    ).astype(np.int32)
    for start in range(0, len(nodes), _BLOCK_ROWS):
        yield [
            column[start : start + _BLOCK_ROWS] for column in (nodes, kinds, minhashes)
        ]


def _unpack_block(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    minhashes = np.frombuffer(block["minima"], np.uint16).reshape(_NUM_MINHASHES, -1)
    return (
        np.frombuffer(block["nodes"], np.int64),
        np.frombuffer(block["kinds"], np.int32),
        minhashes,
    )


def _known(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and component IDs of a block's ``known`` lines."""
    line_ids, components = np.array(block.get("known") or [], np.int64).reshape(-1, 2).T
    return line_ids - block["block"], components


def _unpack_bit_planes(block: dict) -> np.ndarray:
    return np.frombuffer(block["sketches"], np.uint64).reshape(-1, _NUM_BIT_PLANES)


def _extract_clustered_lines(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    for block in arrays.iter_rows(batches):
        row_indices, groups = _known(block)
        nodes = np.frombuffer(block["nodes"], np.int64)
        planes = _unpack_bit_planes(block)[row_indices]
        cells = arrays.pack_binary_cells(planes, np.arange(len(row_indices) + 1))
        yield pa.record_batch(
            {"node": nodes[row_indices], "sketch": cells, "group": groups}
        )


def _compute_bucket_hashes(
    block: dict, bands: list[tuple[int, list[int]]], half: int
) -> np.ndarray:
    """Compute one 32-bit half of the bucket ID for each line in a block, concatenated in band order."""
    _, kinds, minhashes = _unpack_block(block)
    bucket_hashes = np.empty((len(bands), len(kinds)), _KEY_DTYPE)
    kinds = kinds.astype(_KEY_DTYPE) + 1
    seeds = (
        np.array([2 * band + half + 1 for band, _ in bands], np.uint64)[:, None] << 32
    )
    multipliers = (
        arrays.mix64(seeds + np.arange(_NUM_MINHASHES + 1, dtype=np.uint64)).astype(
            _KEY_DTYPE
        )
        | 1
    )
    for band_hashes, band_multipliers, (_, hash_indices) in zip(
        bucket_hashes, multipliers, bands
    ):
        np.multiply(kinds, band_multipliers[_NUM_MINHASHES], out=band_hashes)
        for hash_index in hash_indices:
            band_hashes += minhashes[hash_index] * band_multipliers[hash_index]
    return bucket_hashes.ravel()


def _partition_by_shard(
    routing_hashes: np.ndarray, shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Partition 32-bit hashes by shard, like :func:`tallymart.llm.arrays.partition_by_shard`."""
    shard_ids = ((routing_hashes >> 1) // math.ceil((1 << 31) / shards)).astype(
        np.min_scalar_type(shards)
    )
    order = shard_ids.argsort(kind="stable")
    bounds = arrays.run_offsets(shard_ids.take(order))
    return order, shard_ids[order[bounds[:-1]]].astype(np.int64), bounds


def _build_shard_batch(
    block: dict, shards: np.ndarray, entries: np.ndarray, bounds: np.ndarray
) -> pa.RecordBatch:
    block_ids = np.full(len(shards), block["block"], np.int64)
    return pa.record_batch(
        {
            "block": block_ids,
            "shard": shards,
            "entries": arrays.pack_binary_cells(entries, bounds),
        }
    )


def _scatter_bucket_keys(
    batches: arrays.Batches, dealt: _BandPass
) -> Iterator[pa.RecordBatch]:
    """Emit a 32-bit bucket key for each line and band, packed into one cell per block and shard."""
    bands, num_shards = dealt
    for block in arrays.iter_rows(batches):
        order, shard_ids, bounds = _partition_by_shard(
            _compute_bucket_hashes(block, bands, _ROUTE), num_shards
        )
        yield _build_shard_batch(
            block,
            shard_ids,
            _compute_bucket_hashes(block, bands, _NAME).take(order),
            bounds,
        )


def _flag_duplicate_keys(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    """Emit a bitmap per cell marking the keys duplicated within its shard. A collision only costs an extra entry."""
    for shard, cells in groupby(arrays.iter_rows(batches), lambda cell: cell["shard"]):
        block_ids, keys = zip(
            *[
                (cell["block"], np.frombuffer(cell["entries"], _KEY_DTYPE))
                for cell in cells
            ]
        )
        flags = np.split(
            _approx_duplicate_mask(np.concatenate(keys)),
            arrays.offsets(list(map(len, keys)))[1:-1],
        )
        bitmaps = [np.packbits(bits).tobytes() for bits in flags]
        columns = [
            list(block_ids),
            [shard] * len(block_ids),
            list(map(np.count_nonzero, flags)),
            bitmaps,
        ]
        yield pa.record_batch(columns, names=["block", "shard", "sharing", "flags"])


def _approx_duplicate_mask(keys: np.ndarray) -> np.ndarray:
    """Return a mask of all duplicate keys, with a false positive rate below 0.1%.

    Sorting only the keys and looking them up in a Bloom filter is faster than sorting them with their indices.
    """
    sorted_keys = np.sort(keys)
    duplicates = sorted_keys[1:].compress(sorted_keys[1:] == sorted_keys[:-1])
    duplicates = duplicates.take(arrays.run_offsets(duplicates)[:-1])
    shift = max(0, 28 - len(duplicates).bit_length())

    def might_contain(lookup_keys: np.ndarray, multiplier: np.uint32) -> np.ndarray:
        table = np.zeros(1 << 32 - shift, bool)
        table[duplicates * multiplier >> shift] = True
        return table.take(lookup_keys * multiplier >> shift)

    flags = might_contain(keys, _HASH_MULTIPLIERS[0])
    candidate_indices = np.flatnonzero(flags)
    keys = keys.take(candidate_indices)
    flags[candidate_indices] = might_contain(
        keys, _HASH_MULTIPLIERS[1]
    ) & might_contain(keys, _HASH_MULTIPLIERS[2])
    return flags


def _build_memberships(
    batches: arrays.Batches, probes: list[_BandPass], passes: dict[str, _BandPass]
) -> Iterator[pa.RecordBatch]:
    """Convert each block's duplicate flags into bucket memberships per pass, and include its nodes and sketches."""
    for block in arrays.iter_rows(batches):
        nodes, _, minhashes = _unpack_block(block)
        bitmaps = {
            (cell["probe"], cell["shard"]): cell["flags"] for cell in block["answers"]
        }
        memberships_by_band = {}
        for probe_index, (bands, num_shards) in enumerate(probes):
            routing_hashes = _compute_bucket_hashes(block, bands, _ROUTE)
            keys = _compute_bucket_hashes(block, bands, _NAME)
            order, shard_ids, bounds = _partition_by_shard(routing_hashes, num_shards)
            flags = [
                _unpack_bits(bitmaps[probe_index, shard], size)
                for shard, size in zip(shard_ids.tolist(), np.diff(bounds))
            ]
            shared_indices = np.sort(
                order.compress(np.concatenate(flags)).astype(np.uint32)
            )
            buckets = (
                routing_hashes.take(shared_indices).astype(_MEMBERSHIP_DTYPE) << 32
                | keys.take(shared_indices) // _BLOCK_ROWS * _BLOCK_ROWS
            )
            memberships = buckets | shared_indices % len(nodes)
            band_ends = shared_indices.searchsorted(
                np.arange(1, len(bands), dtype=np.uint32) * len(nodes)
            )
            memberships_by_band.update(
                zip(dict(bands), np.split(memberships, band_ends))
            )
        cells = {
            "nodes": block["nodes"],
            "sketches": sketches(minhashes.T.copy()).tobytes(),
        }
        cells |= {
            name: b"".join(memberships_by_band[band].tobytes() for band, _ in bands)
            for name, (bands, _) in passes.items()
        }
        yield pa.RecordBatch.from_pylist([{"block": block["block"]} | cells])


def _unpack_bits(packed: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).view(bool)


def _scatter_bucket_entries(
    batches: arrays.Batches, shards: int
) -> Iterator[pa.RecordBatch]:
    """Emit an entry for each bucket membership in the ``seats`` column, packed into one cell per block and shard."""
    for block in arrays.iter_rows(batches):
        if len(memberships := np.frombuffer(block["seats"], _MEMBERSHIP_DTYPE)):
            order, shard_ids, bounds = arrays.partition_by_shard(memberships, shards)
            memberships = memberships.take(order)
            entries = np.empty(len(order), _ENTRY_DTYPE)
            row_indices = (memberships & _BLOCK_ROWS - 1).view(np.int64)
            planes, (known_indices, components) = _unpack_bit_planes(block), _known(
                block
            )
            labels = np.arange(len(planes)) + block["block"]
            labels[known_indices] = components
            entries["bucket"], entries["node"] = (
                memberships // _BLOCK_ROWS,
                labels.take(row_indices),
            )
            entries["sketch"] = planes.take(row_indices, axis=0)
            yield _build_shard_batch(block, shard_ids, entries, bounds)


def _match_bucket_entries(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    """Match each shard's entries by bucket, yielding batches with the ``MEETINGS`` schema."""
    for _, cells in groupby(arrays.iter_rows(batches), lambda cell: cell["shard"]):
        entries = np.frombuffer(
            b"".join(cell["entries"] for cell in cells), _ENTRY_DTYPE
        )
        buckets, nodes, planes = (
            np.ascontiguousarray(entries[name]) for name in _ENTRY_DTYPE.names
        )
        yield from meet(nodes, planes, [buckets], _sketches_match)
