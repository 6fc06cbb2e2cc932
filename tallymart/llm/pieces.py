"""SentencePiece encoding via a sharded lookup table of distinct chunks, and decoding.

No piece crosses from a word into the following whitespace marker, so a text's token ids are the concatenated ids of
its *chunks* (a run of markers plus the next word). Each distinct chunk in the corpus is tokenized exactly once:

1. Pack documents into dictionary-encoded blocks: the block's distinct chunks, plus a code for each position.
2. Hash-partition each block's distinct chunks across the lookup table's shards. A frequent word is therefore
   shuffled once per block rather than once per occurrence.
3. Tokenize each shard's distinct chunks, then cogroup the ids with their blocks and reassemble them by position.
"""

import re
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from tallymart.llm import arrays
from tallymart.llm.corpus import compute_shard_count, select_texts

WHITESPACE_MARKER = "▁"
BLOCK_BYTES = 8 << 20
# Bytes of input text per shard of the chunk lookup table.
_SHARD_BYTES = 16 << 20
_CHUNKS_PER_BATCH = 1 << 17
# Chunks are already normalised and marked. Appending these protobuf fields to a model overrides its
# normaliser, disabling the character map, the dummy prefix and whitespace removal.
_NO_NORMALISATION_PROTO = bytes.fromhex("1a06 1200 1800 2000")

_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_bounds": pa.list_(pa.int64()),
        "vocabulary": pa.binary(),
        "codes": pa.binary(),
    }
)


def encode(
    docs: DataFrame,
    model_path: str,
    block_bytes: int = BLOCK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the SentencePiece token ``ids`` of the full text for each row of ``docs``.

    If ``round_trip`` is set, also return the decoded ids in a ``text`` column.

    No subword sampling is applied and no BOS/EOS ids are added. Null or empty texts produce no ids, and texts larger
    than a block are not truncated. Null document ids and duplicate rows are preserved, and empty input produces an
    empty result. Raises ``ValueError`` if the model has pieces that cross word boundaries. ``block_bytes`` bounds
    per-task memory.
    """
    model = Path(model_path).read_bytes()
    _validate_piece_boundaries(SentencePieceProcessor(model_proto=model))
    texts = select_texts(docs)
    corpus_bytes = texts.agg(F.sum(octet_length("text"))).first()[0]
    shards = compute_shard_count(docs.sparkSession, corpus_bytes, _SHARD_BYTES)

    def encode_requests(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_shard(requests, model)

    def assemble_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _assemble_token_ids(
                *block.to_pylist(), responses, shards, model, round_trip
            )
        )

    # Sort the input so that a task retried after executor loss produces identical blocks.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    blocks = sorted_texts.mapInArrow(
        partial(_pack_blocks, model=model, block_bytes=block_bytes),
        from_arrow_schema(_BLOCK_SCHEMA),
    )
    blocks = blocks.repartition("block")
    requests_df = blocks.mapInArrow(
        partial(_build_shard_requests, shards=shards),
        "shard long, block long, chunks binary",
    )
    responses_df = requests_df.groupBy("shard").applyInArrow(
        encode_requests, "shard long, block long, ids binary"
    )
    cogrouped = blocks.groupBy("block").cogroup(responses_df.groupBy("block"))
    return cogrouped.applyInArrow(
        assemble_block,
        "doc_id long, ids array<int>" + (", text string" if round_trip else ""),
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, overwriting any existing ``text`` column.

    A null ``ids`` array decodes to null, and null elements are skipped.
    """
    model = Path(model_path).read_bytes()
    df = encoded.drop("text")
    schema = StructType([*df.drop("ids").schema, StructField("text", StringType())])
    return df.mapInArrow(partial(_decode_batches, model=model), schema)


def _validate_piece_boundaries(processor: SentencePieceProcessor) -> None:
    cross_word_pattern = re.compile(f"[^{WHITESPACE_MARKER}]{WHITESPACE_MARKER}")
    for piece in filter(
        cross_word_pattern.search, processor.id_to_piece(list(range(len(processor))))
    ):
        raise ValueError(
            f"The piece {piece!r} runs into a white-space marker, so words cannot be encoded apart."
        )


def _pack_blocks(
    batches: arrays.Batches, model: bytes, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=model)
    partition_id = TaskContext.get().partitionId()
    for block_no, block in enumerate(
        arrays.rebatch_by_text_bytes(batches, block_bytes)
    ):
        normalised = [
            processor.normalize(text.as_py()).replace(WHITESPACE_MARKER, " ").encode()
            for text in block["text"]
        ]
        data, doc_bounds = arrays.unpack_binary_cells(
            pa.array(normalised, pa.binary()), np.uint8
        )
        is_marker = data == ord(" ")
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = is_marker[1:] & ~is_marker[:-1]
        is_start[doc_bounds] = True
        chunk_bounds = np.flatnonzero(is_start)
        row = arrays.compress_words(
            arrays.pack_binary_cells(data, chunk_bounds).dictionary_encode()
        )
        row["block"] = (
            xxhash.xxh3_64_intdigest(
                row["vocabulary"], seed=partition_id << 32 | block_no
            )
            >> 1
        )
        row |= {
            "doc_ids": block["doc_id"].to_pylist(),
            "doc_bounds": chunk_bounds.searchsorted(doc_bounds),
        }
        yield pa.RecordBatch.from_pylist([row], _BLOCK_SCHEMA)


def _partition_by_shard(
    chunks: list[bytes], shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``chunks`` by shard, and the shard ids in that order."""
    shard_ids = (arrays.hash_strings(chunks) % shards).astype(np.int64)
    order = np.argsort(shard_ids, kind="stable")
    return order, shard_ids[order]


def _build_shard_requests(
    batches: arrays.Batches, shards: int
) -> Iterator[pa.RecordBatch]:
    for block in arrays.iter_rows(batches):
        chunks = arrays.decompress_strings(block["vocabulary"])
        order, shard_ids = _partition_by_shard(chunks, shards)
        bounds, sorted_chunks = arrays.run_offsets(shard_ids), [
            chunks[index] for index in order.tolist()
        ]
        payloads = pa.array(
            [
                arrays.compress_strings(sorted_chunks[start:stop])
                for start, stop in pairwise(bounds)
            ],
            pa.binary(),
        )
        routing_keys = {
            "shard": shard_ids[bounds[:-1]],
            "block": np.full(len(payloads), block["block"]),
        }
        yield pa.record_batch(routing_keys | {"chunks": payloads})


def _get_id_dtype(processor: SentencePieceProcessor) -> np.dtype:
    """Return the smallest dtype that fits all token ids and the end-of-chunk sentinel (the vocabulary size)."""
    return np.min_scalar_type(len(processor))


def _encode_shard(requests: arrays.Batches, model: bytes) -> Iterator[pa.RecordBatch]:
    """Encode a stream of requests. Only the shard's distinct chunks are cached, regardless of the block count."""
    processor = SentencePieceProcessor(model_proto=model + _NO_NORMALISATION_PROTO)
    type_code = _get_id_dtype(processor).char
    sentinel = [len(processor)]
    cache: dict[bytes, bytes] = {}
    for batch in requests:
        responses = []
        for payload in batch["chunks"]:
            chunks = arrays.decompress_strings(payload.as_py())
            if cache_misses := [chunk for chunk in chunks if chunk not in cache]:
                encoded = processor.encode(
                    [chunk.decode() for chunk in cache_misses], num_threads=1
                )
                cache.update(
                    zip(
                        cache_misses,
                        [array(type_code, ids + sentinel).tobytes() for ids in encoded],
                    )
                )
            responses.append(
                zstandard.compress(b"".join([cache[chunk] for chunk in chunks]))
            )
        yield batch.drop_columns("chunks").append_column(
            "ids", pa.array(responses, pa.binary())
        )


def _assemble_token_ids(
    block: dict, responses: pa.Table, shards: int, model: bytes, round_trip: bool
) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=model)
    order, _ = _partition_by_shard(
        arrays.decompress_strings(block["vocabulary"]), shards
    )
    flat_ids = b"".join(
        map(zstandard.decompress, responses.sort_by("shard")["ids"].to_pylist())
    )
    flat_ids = np.frombuffer(flat_ids, _get_id_dtype(processor)).astype(np.int32)
    is_sentinel = flat_ids == len(processor)
    tokens_per_chunk = np.diff(np.flatnonzero(is_sentinel), prepend=-1) - 1
    ids_by_code = arrays.pack_binary_cells(
        flat_ids[~is_sentinel], arrays.offsets(tokens_per_chunk)
    ).take(np.argsort(order))

    codes = arrays.decompress_word_codes(block["codes"])
    doc_bounds = np.array(block["doc_bounds"])
    for start, stop in pairwise(
        arrays.run_offsets(doc_bounds[:-1] // _CHUNKS_PER_BATCH)
    ):
        positions = doc_bounds[start : stop + 1]
        ids, bounds = arrays.unpack_binary_cells(
            ids_by_code.take(codes[positions[0] : positions[-1]]), np.int32
        )
        id_lists = pa.ListArray.from_arrays(bounds[positions - positions[0]], ids)
        batch = pa.record_batch(
            {
                "doc_id": pa.array(block["doc_ids"][start:stop], pa.int64()),
                "ids": id_lists,
            }
        )
        yield _with_decoded_text(batch, processor) if round_trip else batch


def _with_decoded_text(
    batch: pa.RecordBatch, processor: SentencePieceProcessor
) -> pa.RecordBatch:
    id_lists = (
        ids.values.drop_null().to_numpy().tolist() if ids.is_valid else None
        for ids in batch["ids"]
    )
    decoded = [
        None if ids is None else processor.decode(ids) if ids else ""
        for ids in id_lists
    ]
    return batch.append_column("text", pa.array(decoded, pa.string()))


def _decode_batches(batches: arrays.Batches, model: bytes) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=model)
    return (
        _with_decoded_text(batch, processor).drop_columns("ids") for batch in batches
    )
