"""Query entry points. Each applies an operator to a full table in a directory of Parquet tables."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, lit, sha2, size
from pyspark.sql.types import StructType

from tallymart.llm import impact_search, pieces
from tallymart.llm.corpus import assign_fold, read_table, get_tokenizer_path
from tallymart.llm.embedding_dedup import find_near_duplicate_vectors
from tallymart.llm.language_model import score_documents
from tallymart.llm.lexicon import Lexicon
from tallymart.llm.minhash import MinHashConfig, find_near_duplicate_groups
from tallymart.llm.mixing import Source, Weights, mix_sources
from tallymart.llm.toxicity import learn_lexicon, score_toxicity
from tallymart.llm.url_filter import ALLOW, BLOCK, PropagationConfig, classify_urls
from tallymart.operators.frames import create_local_dataframe

PIECE_MODEL = "piece_bpe_32k.model"

# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def source_weights(sources: Sequence[Source]) -> Weights:
    """Return the default mixing weights, cycling through 5, 2, 1 in source order."""
    return dict(zip(sources, cycle([5, 2, 1])))


def trained_lexicon(docs: DataFrame, data_dir: str) -> Lexicon:
    """Train a lexicon on ``docs`` and four of five folds of the ``labels`` table, holding out one for evaluation."""
    return learn_lexicon(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").where(assign_fold(5) != 0),
    )


def round_trip_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode each text, returning the token count and SHA-256 digests of the ids and decoded text."""
    return pieces.encode(docs, get_tokenizer_path(PIECE_MODEL), round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and decoded text."""
    return round_trip_digests(read_table(spark, data_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of vectors with the same label and a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), within="label"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on six of seven folds."""
    return score_documents(
        read_table(spark, data_dir, "documents"), trains=assign_fold(7) != 2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document in a corpus-sized mix with the default weights."""
    return mix_sources(read_table(spark, data_dir, "documents"), source_weights).usage()


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for every 50th vector, quantised in steps of 1/256."""
    vector = impact_search.quantise(col("embedding"), 256).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.where(col("vec_id") % 50 == 0)
    return impact_search.search(
        impact_search.build_index(vectors), queries, k=5, skip_own=True
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = coalesce(assign_fold(5) == 0, lit(True)).alias("held_out")
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, trained_lexicon(docs, data_dir)).select(
        "doc_id", held_out, "score", predicted
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, falling back to host reputation."""
    rules = create_local_dataframe(
        spark, URL_RULES, StructType.fromDDL("host string, path string, verdict string")
    )
    return classify_urls(
        read_table(spark, data_dir, "pages"),
        rules,
        PropagationConfig(domain_links=True),
    )


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of documents that share at least 85% of their three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        MinHashConfig(shingle_words=3, threshold=0.85),
    )
