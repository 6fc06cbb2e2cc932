"""Query entry points that run the mining jobs on the staging tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.mining import baskets, category_sets, identity
from tallymart.sources.staging import Staging


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs bought together at least twice, with their lift."""
    return baskets.find_frequent_pairs(Staging.from_parquet(spark, data_dir).items)


def copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph."""
    return baskets.compute_copurchase_pagerank(
        Staging.from_parquet(spark, data_dir).items
    )


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of two or more categories that are frequently bought in the same order."""
    staging = Staging.from_parquet(spark, data_dir)
    return category_sets.frequent_category_sets(staging.items, staging.products)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer id to its identity group, based on shared buyer ids."""
    return identity.resolve_customer_identities(
        Staging.from_parquet(spark, data_dir).customers
    )
