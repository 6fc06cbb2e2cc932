"""Build and persist a star schema from source CSV files in a single run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators.joins import lookup_join
from tallymart.sources.deliveries import (
    STAR_FILES,
    read_required_files,
    build_staging_from_raw,
)
from tallymart.warehouse.refresh import refresh
from tallymart.warehouse.star import Star, Warehouse


def build_warehouse_from_csv(
    spark: SparkSession, folders: Sequence[str], location: str
) -> Warehouse:
    """Rebuild the warehouse at ``location``. Raises before writing if a required file is missing from every folder."""
    staging = build_staging_from_raw(
        read_required_files(spark, folders, STAR_FILES).scan
    )
    warehouse = Warehouse(spark, location)
    refresh(warehouse, staging)
    return warehouse


def sales_detail(star: Star) -> DataFrame:
    """Return all sales enriched with the English category name and customer state, which are null if unknown."""
    enriched_sales = lookup_join(
        lookup_join(star.sales(), star.dim_product(), "product_key"),
        star.dim_customer(),
        "customer_key",
    )
    return enriched_sales.select(
        "order_id",
        "order_status",
        "full_date",
        "product_key",
        "customer_key",
        "revenue",
        "category_name_english",
        "customer_state",
    )
