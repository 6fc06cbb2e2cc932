"""Build dimensions from staging data, deduplicating by id and keeping the first row (lowest ``row_no``)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofmonth, lit, month, to_date, year

from tallymart.functions import calendar
from tallymart.operators.joins import lookup_join
from tallymart.operators.keys import min_by_key
from tallymart.schemas import DIM_CUSTOMER_SCHEMA, DIM_PRODUCT_SCHEMA


def calendar_columns(day: Column, week_mode: str = "monday") -> dict[str, Column]:
    """Return the date dimension's columns as expressions derived from ``day``."""
    return {
        "date_key": calendar.date_key(day),
        "full_date": day,
        "year": year(day),
        "quarter": calendar.quarter_label(day),
        "month": month(day),
        "month_name": calendar.month_name(day),
        "day": dayofmonth(day),
        "week_no": calendar.week_number(day, week_mode),
        "yyyymm": calendar.year_month(day),
        "mtd_flag": lit(True),
        "day_of_week": calendar.weekday_name(day),
        "is_weekend": calendar.is_weekend(day),
    }


def dim_date(orders: DataFrame, week_mode: str = "monday") -> DataFrame:
    """Return one row per purchase date. Dates without orders are not included."""
    purchased_at = col("order_purchase_timestamp")
    dates = (
        orders.where(purchased_at.isNotNull())
        .select(to_date(purchased_at).alias("full_date"))
        .distinct()
    )
    attributes = calendar_columns(col("full_date"), week_mode)
    return dates.select(*[column.alias(name) for name, column in attributes.items()])


def dim_customer(customers: DataFrame) -> DataFrame:
    """Return one row per customer account. ``customer_unique_id`` identifies the buyer, who may have several."""
    deduplicated = min_by_key(customers, "customer_id", "row_no")
    return deduplicated.withColumnRenamed("customer_id", "customer_key").select(
        *DIM_CUSTOMER_SCHEMA.names
    )


def build_product_rows(products: DataFrame) -> DataFrame:
    """Deduplicate products and apply the dimension's column names, without translating categories."""
    return min_by_key(products, "product_id", "row_no").withColumnsRenamed(
        {
            "product_id": "product_key",
            "product_category_name": "category_name",
            "product_weight_g": "weight_g",
            "product_length_cm": "length_cm",
            "product_height_cm": "height_cm",
            "product_width_cm": "width_cm",
        }
    )


def with_english_category(df: DataFrame, translation: DataFrame) -> DataFrame:
    """Add ``category_name_english``, null if unmatched. ``translation`` must have one row per category."""
    category_lookup = translation.select(
        col("product_category_name").alias("category_name"),
        col("product_category_name_english").alias("category_name_english"),
    )
    return lookup_join(df, category_lookup, "category_name")


def dim_product(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Return one row per product, with its size, weight and English category name."""
    return with_english_category(build_product_rows(products), translation).select(
        *DIM_PRODUCT_SCHEMA.names
    )


def build_seller_rows(sellers: DataFrame) -> DataFrame:
    """Return one row per seller. Sellers are not persisted in the star schema."""
    return min_by_key(sellers, "seller_id", "row_no").select(
        "seller_id", "seller_city", "seller_state"
    )
