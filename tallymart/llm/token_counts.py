"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Totals are additive, so each batch of deltas is aggregated and added to the previous totals. Cost scales with the batch
size; neither the corpus nor earlier batches are rescanned.
"""

import base64
import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, octet_length
from pyspark.sql.types import StructType

from tallymart.llm import arrays
from tallymart.llm.corpus import select_texts
from tallymart.operators.frames import create_local_dataframe
from tallymart.sources.files import Files, literal_path

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURE_COLUMNS = ("n_docs", "n_tokens", "n_bytes")

_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long, n_bytes long"
_BLOCK_BYTES = 4 << 20
# Pre-tokenization regex for byte-level BPE vocabularies loaded from rank files.
_BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TokenizeFn = Callable[[str], Sequence]


@dataclass(frozen=True)
class Tokenizer:
    """A version label and a loader that each task calls to get the tokenize function."""

    version: str
    load: Callable[[], TokenizeFn]

    @classmethod
    def words(cls) -> "Tokenizer":
        """Create a tokenizer that splits on ASCII whitespace."""
        return cls("words@1", lambda: lambda text: text.encode().split())

    @classmethod
    def from_file(cls, path: str) -> "Tokenizer":
        """Create a tokenizer from a .tiktoken, .model or .json file, versioned by its name and content hash."""
        file = Path(path)
        loaders = {
            ".tiktoken": _load_tiktoken,
            ".model": _load_sentencepiece,
            ".json": _load_huggingface,
        }
        if file.suffix not in loaders:
            raise ValueError(f"{file.name} is none of {', '.join(loaders)}.")
        content = file.read_bytes()
        return cls(
            f"{file.stem}@{hashlib.sha256(content).hexdigest()[:12]}",
            partial(loaders[file.suffix], content),
        )


def _load_tiktoken(content: bytes) -> TokenizeFn:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def _load_sentencepiece(content: bytes) -> TokenizeFn:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=content).encode


def _load_huggingface(content: bytes) -> TokenizeFn:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.encode_special_tokens = True
    return partial(tokenizer.encode, add_special_tokens=False)


def count_tokens(docs: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Count tokens for each input row and tokenizer.

    Returns ``doc_id``, ``source``, ``lang``, ``n_bytes``, ``tokenizer`` and ``n_tokens``.

    Texts are not truncated, and special tokens are treated as plain text. Null or empty texts have zero tokens. Null
    ids, sources and languages are preserved, as are duplicate rows. Empty input produces an empty result.
    """
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    texts = select_texts(
        docs, col("source").cast("string"), col("lang").cast("string"), n_bytes
    )
    schema = "doc_id long, source string, lang string, n_bytes long, tokenizer string, n_tokens long"
    return texts.mapInArrow(partial(_count, tokenizers=tokenizers), schema)


def _count(
    batches: arrays.Batches, tokenizers: Sequence[Tokenizer]
) -> Iterator[pa.RecordBatch]:
    tokenize_fns = {tokenizer.version: tokenizer.load() for tokenizer in tokenizers}
    for block in arrays.rebatch_by_text_bytes(batches, _BLOCK_BYTES):
        block_texts = block["text"].to_pylist()
        for version, tokenize in tokenize_fns.items():
            metadata = block.drop_columns("text").append_column(
                "tokenizer", pa.repeat(version, len(block))
            )
            yield metadata.append_column(
                "n_tokens",
                pa.array([len(tokenize(text)) for text in block_texts], pa.int64()),
            )


def inserted(counts: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents, given their rows from :func:`count_tokens`."""
    return _to_signed_counts(counts, 1)


def deleted(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given the counts they were inserted with."""
    return _to_signed_counts(counts, -1)


def compute_count_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas that replace ``before`` with ``after``. A document's source or language may also change."""
    return deleted(before).union(inserted(after))


def _to_signed_counts(counts: DataFrame, sign: int) -> DataFrame:
    measures = lit(1), coalesce("n_tokens", lit(0)), coalesce("n_bytes", lit(0))
    return counts.select(
        *GROUP_COLUMNS, *[sign * measure.cast("long") for measure in measures]
    ).toDF(*GROUP_COLUMNS, *MEASURE_COLUMNS)


class TokenCountStore:
    """Token totals stored under ``location``, with one snapshot per batch. Assumes a single writer at a time.

    Batches are numbered from 0, as in Structured Streaming, so ``commit`` can be passed to ``foreachBatch``.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")
        self._files = Files(spark)

    def commit(self, deltas: DataFrame, batch_no: int) -> bool:
        """Apply a batch of signed deltas exactly once. If already committed, return ``False`` without reading it.

        New totals are written to a staging directory and published with a single rename, so the commit is atomic.
        Null is treated as a regular source or language, deltas are not deduplicated, and an empty batch leaves the
        totals unchanged. Groups whose totals reach zero are dropped. Raises ``ValueError`` if the batch is out of
        sequence or removes more than was added.
        """
        if self._files.exists(self._snapshot(batch_no)):
            return False
        if batch_no != 0 and not self._files.exists(self._snapshot(batch_no - 1)):
            raise ValueError(
                f"Batch {batch_no} cannot be committed before batch {batch_no - 1}."
            )
        combined = self.totals(batch_no - 1).union(
            deltas.select(*GROUP_COLUMNS, *MEASURE_COLUMNS)
        )
        totals = combined.groupBy(*GROUP_COLUMNS).agg(
            *[F.sum(name).alias(name) for name in MEASURE_COLUMNS]
        )
        staging_path = f"{self._location}/_staged/{uuid.uuid4().hex}"
        totals.where(
            " OR ".join(f"{name} != 0" for name in MEASURE_COLUMNS)
        ).write.parquet(staging_path)
        if (
            invalid_row := self._read(staging_path)
            .where((least(*MEASURE_COLUMNS) < 0) | (col("n_docs") == 0))
            .first()
        ):
            raise ValueError(
                f"Batch {batch_no} removes what was never added: it would leave {invalid_row.asDict()}."
            )
        self._files.move(staging_path, self._snapshot(batch_no))
        return True

    def last_batch(self) -> int:
        """Return the latest committed batch number, or -1 if there is none."""
        names = (
            entry.name for entry in self._files.matching(self._location, "batch-*")
        )
        return max((int(name.removeprefix("batch-")) for name in names), default=-1)

    def totals(self, batch_no: int | None = None) -> DataFrame:
        """Return the totals as of ``batch_no``, defaulting to the latest batch."""
        batch_no = self.last_batch() if batch_no is None else batch_no
        if batch_no < 0:
            return create_local_dataframe(
                self._spark, [], StructType.fromDDL(_TOTALS_SCHEMA)
            )
        return self._read(self._snapshot(batch_no))

    def _snapshot(self, batch_no: int) -> str:
        return f"{self._location}/batch-{batch_no}"

    def _read(self, path: str) -> DataFrame:
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(literal_path(path))
