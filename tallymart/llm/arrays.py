"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from numpy.typing import DTypeLike

Batches = Iterable[pa.RecordBatch]

# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
_ROW_BYTES = 64
_CPU_CACHE_CHUNK_BYTES = 48 << 10
# Padding hash for positions before the first token of a text.
_TEXT_START_HASH = np.uint64(0x9E3779B97F4A7C15)


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the :func:`offsets` of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def rebatch_by_text_bytes(
    batches: Batches, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, flushing once ``text`` size plus row overhead reaches ``block_bytes``. Texts are never split."""
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        bounds = offsets(pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES)
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(bounds, bounds[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= bounds[stop] - bounds[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], block_bytes
    if pending:
        yield pa.concat_batches(pending)


def rebatch_by_rows(batches: Batches, min_rows: int) -> Iterator[pa.RecordBatch]:
    """Concatenate whole batches until each has at least ``min_rows`` rows. The last batch may be smaller."""
    pending = []
    for batch in filter(len, batches):
        pending.append(batch)
        if sum(map(len, pending)) >= min_rows:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def apply_in_cache_chunks(
    strings: list[bytes], func: Callable[[list[bytes]], np.ndarray]
) -> np.ndarray:
    """Apply ``func`` to ``strings`` in chunks small enough that one number per input byte fits in the CPU cache."""
    bounds = run_offsets(
        offsets(list(map(len, strings)))[:-1] // _CPU_CACHE_CHUNK_BYTES
    )
    return np.concatenate(
        [func(strings[start:stop]) for start, stop in pairwise(bounds.tolist())]
    )


def partition_by_shard(
    hashes: np.ndarray, shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort hashes by shard, the non-empty shard ids, and their :func:`offsets` once sorted."""
    shard_ids = ((hashes >> 32) * shards >> 32).astype(np.min_scalar_type(shards))
    sort_indices = shard_ids.argsort(kind="stable")
    bounds = run_offsets(shard_ids.take(sort_indices))
    return sort_indices, shard_ids[sort_indices[bounds[:-1]]].astype(np.int64), bounds


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on whitespace, returning the flattened, ASCII-lowercased words and the word count per text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    word_counts = np.diff(offsets(is_non_empty)[tokens.offsets.to_numpy()])
    return (
        tokens.values.filter(is_non_empty).cast(pa.binary()).dictionary_encode(),
        word_counts,
    )


def distinct_words(words: pa.DictionaryArray) -> list[bytes]:
    return words.dictionary.to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: Sequence[bytes]) -> np.ndarray:
    """Compute a 64-bit hash of each string, deterministic across machines."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lag_values(
    values: np.ndarray, text_starts: np.ndarray, fill_value: float
) -> np.ndarray:
    """Lag ``values`` by one position, using ``fill_value`` at the start of each text."""
    shifted = np.roll(values, 1)
    shifted[text_starts] = fill_value
    return shifted


def ngram_hashes(tokens: np.ndarray, text_starts: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram ending at each position, left-padding n-grams that extend before the start of a text."""
    hashes = tokens
    for _ in range(n - 1):
        hashes = mix64(lag_values(hashes, text_starts, _TEXT_START_HASH)) + tokens
    return hashes


def pack_binary_cells(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack each run of rows into one binary cell, which Spark transfers in a single copy, unlike a numeric array."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    offsets_buffer = pa.array(bounds * row_bytes, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, offsets_buffer, pa.py_buffer(values.ravel())],
    )


def unpack_binary_cells(
    cells: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary cells into a flat array of values and the cells' :func:`offsets` within it."""
    cells = (
        cells.combine_chunks() if isinstance(cells, pa.ChunkedArray) else cells
    ).cast(pa.binary())
    _, offsets_buffer, data_buffer = cells.buffers()
    bounds = np.frombuffer(
        offsets_buffer, np.int32, len(cells) + 1, 4 * cells.offset
    ).astype(np.int64)
    values = np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]].view(
        dtype
    )
    return values, (bounds - bounds[0]) // values.itemsize


def compress_strings(strings: Iterable[bytes]) -> bytes:
    """Compress non-empty UTF-8 strings into a single binary value."""
    return zstandard.compress(_SEPARATOR.join(strings))


def decompress_strings(compressed: bytes) -> list[bytes]:
    """Decompress the output of :func:`compress_strings`."""
    joined = zstandard.decompress(compressed)
    return joined.split(_SEPARATOR) if joined else []


def compress_words(words: pa.DictionaryArray) -> dict[str, bytes]:
    """Compress a word sequence into a vocabulary and dictionary codes, well under half the size of the text."""
    codes = words.indices.to_numpy() + 1
    # Codes are assigned in order of first occurrence, so first occurrences can be stored as 0 and inferred later.
    codes[np.diff(np.maximum.accumulate(codes), prepend=np.int32(0)) > 0] = 0
    # Byte-shuffle the codes (group bytes by position) so that the mostly zero high bytes compress well.
    byte_planes = codes.view(np.uint8).reshape(-1, 4).T.tobytes()
    return {
        "vocabulary": compress_strings(distinct_words(words)),
        "codes": zstandard.compress(byte_planes, 1),
    }


def decompress_word_codes(compressed: bytes) -> np.ndarray:
    """Decompress the codes from :func:`compress_words` into one vocabulary index per word position."""
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    codes = np.stack(byte_planes, axis=1).view(np.int32).ravel() - 1
    first_occurrences = np.flatnonzero(codes < 0)
    codes[first_occurrences] = np.arange(len(first_occurrences))
    return codes


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows one at a time to avoid copying a whole batch of very large rows."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield batch.slice(row_index, 1).to_pylist()[0]
