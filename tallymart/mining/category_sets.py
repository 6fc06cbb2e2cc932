"""Frequent itemset mining over the product categories in each order."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, size, sort_array

from tallymart.operators.joins import lookup_join
from tallymart.session import materialize
from tallymart.warehouse.dimensions import build_product_rows


def frequent_category_sets(
    items: DataFrame,
    products: DataFrame,
    min_support: float = 0.001,
    min_baskets: int = 5,
) -> DataFrame:
    """Return every set of two or more categories that meets both ``min_support`` and ``min_baskets``.

    Categories are deduplicated within each basket. FP-growth counts the sets without enumerating a basket's subsets.
    """
    order_items = items.where(col("order_id").isNotNull()).select(
        "order_id", col("product_id").alias("product_key")
    )
    categories = build_product_rows(products).where(col("category_name").isNotNull())
    baskets = materialize(
        lookup_join(order_items, categories, "product_key", "inner")
        .groupBy("order_id")
        .agg(collect_set("category_name").alias("items"))
        .select("items")
    )
    basket_count = baskets.count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * basket_count))
    # minSupport is a fraction. Subtract half a basket so that rounding does not drop sets at the threshold.
    model = FPGrowth(minSupport=(min_count - 0.5) / max(basket_count, min_count)).fit(
        baskets
    )
    return model.freqItemsets.where(
        (size("items") > 1) & (col("freq") >= min_count)
    ).select(
        sort_array("items").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("basket_count"),
        (col("freq") / basket_count).alias("support"),
    )
