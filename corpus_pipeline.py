"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except
the last preserves the schema of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tallymart.llm.corpus import WORD_PATTERN, read_table, unpack_with_text
from tallymart.llm.line_dedup import dedup_lines
from tallymart.llm.minhash import drop_near_duplicates
from tallymart.llm.mixing import mix_sources
from tallymart.llm.queries import round_trip_digests, source_weights, trained_lexicon
from tallymart.llm.toxicity import drop_toxic
from tallymart.session import stash


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the ``labels`` table. Null and empty texts never match."""
    return drop_toxic(docs, trained_lexicon(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence of each.

    Documents that lose lines and have no words left are dropped. Documents that were already empty are kept.
    """
    packed_df = docs.select("doc_id", "text", struct("*").alias("row"))
    deduped_df = dedup_lines(packed_df).where(
        (col("lines_removed") == 0) | col("text").rlike(WORD_PATTERN)
    )
    return unpack_with_text(deduped_df, col("text"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% overlap of five-word shingles), keeping the lowest id in each cluster.

    Documents with no words or a null id are kept.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Texts with no words are never sampled."""
    return mix_sources(docs, source_weights).documents()


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode every row, including duplicates. Null text is treated as empty."""
    return round_trip_digests(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir), name)
    return docs
