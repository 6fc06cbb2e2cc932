"""History not retained in the dimensions: buyer addresses (SCD Type 2) and product versions at the time of sale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from tallymart.operators.keys import min_by_key
from tallymart.operators.ordered import OrderedGroups
from tallymart.schemas import TOTAL_DECIMAL
from tallymart.sources.staging import Staging
from tallymart.warehouse import facts

ADDRESS_COLUMNS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def build_address_history(customers: DataFrame) -> DataFrame:
    """Return one row per buyer and address version, valid from its ``received_at`` until that of the next version.

    All accounts of a buyer share one history, and returning to an earlier address starts a new version.
    A reseller can hold a large share of all accounts, so to avoid skew no step sends all of a buyer's rows to one task.
    """
    address_records = customers.where(col("customer_unique_id").isNotNull()).select(
        "customer_unique_id",
        "received_at",
        "row_no",
        struct(*ADDRESS_COLUMNS).alias("address"),
    )
    versions = (
        OrderedGroups.of(
            address_records, ["customer_unique_id"], ["received_at", "row_no"]
        )
        .with_previous("address_before", col("address"))
        .where(~col("address").eqNullSafe(col("address_before")))
        .with_running_total("version_no", lit(1))
        .with_next("valid_to", col("received_at"))
    )
    return versions.rows().select(
        "customer_unique_id",
        col("version_no").cast("int"),
        "address.*",
        col("received_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def sales_with_product_version(staging: Staging) -> DataFrame:
    """As-of join each sale to the latest product version received by its purchase time ('in_force').

    A late-arriving product uses its first version ('arrived_later'), and a missing one is 'unknown'. Sales and
    versions are sorted into one timeline per product, which avoids join fan-out and lets a hot key span many tasks.
    """

    def build_versions(
        products: DataFrame, match_kind: str, valid_from: Column
    ) -> DataFrame:
        version = struct(
            lit(match_kind).alias("match_kind"),
            col("row_no").alias("version_row_no"),
            col("product_category_name").alias("category_name"),
            col("product_weight_g").alias("weight_g"),
        )
        product_key = col("product_id").alias("product_key")
        return products.select(
            product_key, valid_from.alias("moment"), "row_no", version.alias("version")
        )

    products = staging.products.where(col("product_id").isNotNull())
    # Nulls sort first, so the fallback version comes first and a sale sorts after versions with the same timestamp.
    fallback_versions = build_versions(
        min_by_key(products, "product_id", "row_no"), "arrived_later", lit(None)
    )
    sales_df = facts.sales(
        staging.orders, staging.items, order_columns=["order_purchase_timestamp"]
    ).select(
        "order_id",
        "product_key",
        "revenue",
        col("order_purchase_timestamp").alias("moment"),
        lit(1).alias("sale"),
    )
    timeline = build_versions(products, "in_force", col("received_at")).union(
        fallback_versions
    )
    timeline = timeline.unionByName(sales_df, allowMissingColumns=True)
    ordered = OrderedGroups.of(timeline, ["product_key"], ["moment", "sale", "row_no"])
    matched = (
        ordered.with_last_known("found", col("version"))
        .rows()
        .where(col("sale").isNotNull())
    )
    return matched.select(
        "order_id",
        col("moment").alias("purchased_at"),
        "product_key",
        col("revenue").cast(TOTAL_DECIMAL),
        "found.*",
    ).fillna({"match_kind": "unknown"})
