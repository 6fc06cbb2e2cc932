"""DataFrame helpers and column expressions shared by the corpus operators."""

import math
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    forall,
    length,
    lit,
    struct,
    transform,
    xxhash64,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite document key added by :func:`with_document_key`.
KEY_COLUMNS = ["id", "version"]
_MAX_ID = (1 << 63) - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    return coalesce("text", lit("")).alias("text")


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty(), *extra_cols)


def with_document_key(docs: DataFrame, *extra_key_cols: str) -> DataFrame:
    """Add non-null :data:`KEY_COLUMNS` and nest the original columns in a ``row`` struct to avoid name collisions.

    A null ``doc_id`` maps to the maximum id. Rows with the same id are distinguished by a hash of their text and
    ``extra_key_cols``.
    """
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("id"),
        xxhash64(text_or_empty(), *extra_key_cols).alias("version"),
        struct("*").alias("row"),
    )


def unpack_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    """Flatten rows from :func:`with_document_key`, replacing ``text`` and recomputing ``n_chars`` if present."""
    docs = packed_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
    if "n_chars" in docs.columns:
        return docs.withColumn("n_chars", length("text").cast("long"))
    return docs


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is referenced for every array element."""
    return transform(array(value), lambda x: func(x))[0]


def assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold using the CRC-32 of its id as a string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string")) % num_folds


def is_finite_vector(vector: Column) -> Column:
    """Check whether a vector is non-null and contains only finite numbers."""
    all_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(all_finite, lit(False))


def compute_shard_count(
    spark: SparkSession, total_size: int | None, shard_size: int
) -> int:
    """Return the shard count needed to stay within ``shard_size``, at least the default parallelism to use all cores."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil((total_size or 0) / shard_size)
    )
