"""Shipping features shared by the freight and delay models."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, when

from tallymart.operators.joins import lookup_join
from tallymart.sources.staging import Staging
from tallymart.warehouse import dimensions

# Volumetric weight divisor: carriers bill a bulky parcel as one kilogram per this many cubic centimetres.
CM3_PER_BILLED_KG = 6000

# Categorical features are hashed into this many buckets, so dirty or unseen values never change a model's size.
NUM_HASH_FEATURES = 512


def with_destination(orders: DataFrame, staging: Staging) -> DataFrame:
    """Add the ``customer_state`` of each row's ``customer_id``; null if unknown."""
    customers = dimensions.dim_customer(staging.customers).withColumnRenamed(
        "customer_key", "customer_id"
    )
    return lookup_join(
        orders, customers.select("customer_id", "customer_state"), "customer_id"
    )


def with_origin_and_weight(items: DataFrame, staging: Staging) -> DataFrame:
    """Add each item's ``seller_state`` and ``billed_kg``; null if unknown."""
    volume = col("length_cm").cast("double") * col("height_cm") * col("width_cm")
    billed_kg = greatest(col("weight_g") / 1000, volume / CM3_PER_BILLED_KG)
    weights = dimensions.build_product_rows(staging.products).select(
        col("product_key").alias("product_id"),
        when(billed_kg > 0, billed_kg).alias("billed_kg"),
    )
    sellers = dimensions.build_seller_rows(staging.sellers).select(
        "seller_id", "seller_state"
    )
    return lookup_join(lookup_join(items, weights, "product_id"), sellers, "seller_id")


def is_local() -> Column:
    """Return whether the seller and customer are in the same state."""
    return col("customer_state") == col("seller_state")


def build_feature_stages(
    categorical: Sequence[str], numeric: Sequence[str]
) -> list[Transformer]:
    """Return the pipeline stages that build ``features``. Categorical inputs may be null; numeric ones must not be."""
    return [
        FeatureHasher(
            inputCols=list(categorical),
            outputCol="hashed",
            numFeatures=NUM_HASH_FEATURES,
        ),
        VectorAssembler(inputCols=["hashed", *numeric], outputCol="features"),
    ]
