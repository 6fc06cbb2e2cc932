"""Primary and foreign key checks that report violations without removing rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tallymart.operators.frames import create_local_dataframe, union_by_name
from tallymart.schemas import LOAD_METADATA_COLUMNS, STRING, columns
from tallymart.sources.staging import Staging
from tallymart.warehouse.star import Star

NATURAL_KEYS = {
    "stg_orders": "order_id",
    "stg_customers": "customer_id",
    "stg_products": "product_id",
    "stg_sellers": "seller_id",
}


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Find null and duplicate values of ``key``.

    A ``variant_count`` of 1 means the rows are identical; a higher count means they conflict.
    """
    variants = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    key_counts = variants.groupBy(key).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("variant_count")
    )
    return key_counts.where(col(key).isNull() | (col("row_count") > 1)).select(
        col(key).cast("string").alias("key_value"),
        when(col(key).isNull(), "null_key").otherwise("repeated_key").alias("problem"),
        "row_count",
        "variant_count",
    )


def find_staging_key_violations(staging: Staging) -> DataFrame:
    """Find natural keys that would violate a dimension's primary key or cause join fan-out in the fact table."""
    return union_by_name(
        find_key_violations(
            staging.table(name).drop(*LOAD_METADATA_COLUMNS), key
        ).select(lit(name).alias("table_name"), "*")
        for name, key in NATURAL_KEYS.items()
    )


def orphan_report(star: Star) -> DataFrame:
    """For each foreign key, count the fact rows with no matching dimension row. Null keys are not orphans.

    The delivery date is not a foreign key because the date dimension contains only purchase dates.
    """
    dimensions = {
        "date_key": star.dim_date(),
        "product_key": star.product_categories(),
        "customer_key": star.dim_customer(),
    }
    fact = star.fact_sales().select(*[col(key).cast("string") for key in dimensions])
    fact_key_counts = (
        fact.unpivot([], list(dimensions), "relationship", "key")
        .groupBy("relationship", "key")
        .count()
    )
    dimension_keys = union_by_name(
        dim_df.select(
            lit(key).alias("relationship"), col(key).cast("string").alias("key")
        )
        for key, dim_df in dimensions.items()
    )
    is_orphan = col("key").isNotNull() & col("known").isNull()
    orphan_stats = (
        fact_key_counts.join(
            dimension_keys.withColumn("known", lit(True)),
            ["relationship", "key"],
            "left",
        )
        .groupBy("relationship")
        .agg(
            F.sum("count").alias("fact_rows"),
            F.sum(when(col("key").isNull(), col("count"))).alias("null_rows"),
            F.sum(when(is_orphan, col("count"))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )
    relationships = create_local_dataframe(
        fact.sparkSession, [(key,) for key in dimensions], columns(relationship=STRING)
    )
    return relationships.join(orphan_stats, "relationship", "left").fillna(0)
