"""Schemas of the source files, the staging tables and the star schema tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
AMOUNT_DECIMAL = DecimalType(10, 2)
TOTAL_DECIMAL = DecimalType(20, 2)


def columns(*base_schemas: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by one nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in types.items()]
    )


# Source files delivered by the storefront.
ORDERS_SCHEMA = columns(
    order_id=STRING,
    customer_id=STRING,
    order_status=STRING,
    order_purchase_timestamp=TIMESTAMP_NTZ,
    order_delivered_customer_date=TIMESTAMP_NTZ,
)
ITEMS_SCHEMA = columns(
    order_id=STRING,
    item_no=INT,
    product_id=STRING,
    seller_id=STRING,
    price=AMOUNT_DECIMAL,
    freight_value=AMOUNT_DECIMAL,
)
CUSTOMERS_SCHEMA = columns(
    customer_id=STRING,
    customer_unique_id=STRING,
    customer_zip_code_prefix=STRING,
    customer_city=STRING,
    customer_state=STRING,
)
PRODUCTS_SCHEMA = columns(
    product_id=STRING,
    product_category_name=STRING,
    product_weight_g=INT,
    product_length_cm=INT,
    product_height_cm=INT,
    product_width_cm=INT,
)
SELLERS_SCHEMA = columns(seller_id=STRING, seller_city=STRING, seller_state=STRING)
TRANSLATION_SCHEMA = columns(
    product_category_name=STRING, product_category_name_english=STRING
)
SOURCE_FILE_SCHEMAS = {
    "orders.csv": ORDERS_SCHEMA,
    "order_items.csv": ITEMS_SCHEMA,
    "customers.csv": CUSTOMERS_SCHEMA,
    "products.csv": PRODUCTS_SCHEMA,
    "sellers.csv": SELLERS_SCHEMA,
    "translation.csv": TRANSLATION_SCHEMA,
}

# Load metadata added in staging: each row's ingestion order and arrival time.
LOAD_METADATA_COLUMNS = ("row_no", "received_at")
STAGING_SCHEMAS = {
    "stg_orders": columns(ORDERS_SCHEMA, received_at=TIMESTAMP_NTZ),
    "stg_items": columns(ITEMS_SCHEMA, received_at=TIMESTAMP_NTZ),
    "stg_customers": columns(
        columns(row_no=BIGINT), CUSTOMERS_SCHEMA, received_at=TIMESTAMP_NTZ
    ),
    "stg_products": columns(
        columns(row_no=BIGINT), PRODUCTS_SCHEMA, received_at=TIMESTAMP_NTZ
    ),
    "stg_sellers": columns(columns(row_no=BIGINT), SELLERS_SCHEMA),
    "stg_translation": TRANSLATION_SCHEMA,
}

# Change data capture (CDC) feed: a full snapshot of the order after each change.
ORDER_UPDATES_SCHEMA = columns(
    columns(update_no=BIGINT),
    ORDERS_SCHEMA,
    changed_at=TIMESTAMP_NTZ,
    received_at=TIMESTAMP_NTZ,
)

# Raw CSV data, one row per record. record_no increases within a file, and the lowest value marks the header.
CSV_RECORDS_SCHEMA = columns(
    folder=STRING, file_name=STRING, record_no=BIGINT, raw_text=STRING
)

# The star schema. The first column of each table is its primary key.
DIM_DATE_SCHEMA = columns(
    date_key=INT,
    full_date=DATE,
    year=INT,
    quarter=STRING,
    month=INT,
    month_name=STRING,
    day=INT,
    week_no=INT,
    yyyymm=STRING,
    mtd_flag=BOOLEAN,
    day_of_week=STRING,
    is_weekend=BOOLEAN,
)
DIM_CUSTOMER_SCHEMA = columns(
    customer_key=STRING,
    customer_unique_id=STRING,
    customer_zip_code_prefix=STRING,
    customer_city=STRING,
    customer_state=STRING,
)
DIM_PRODUCT_SCHEMA = columns(
    product_key=STRING,
    category_name=STRING,
    category_name_english=STRING,
    weight_g=INT,
    length_cm=INT,
    height_cm=INT,
    width_cm=INT,
)
FACT_SALES_SCHEMA = columns(
    fact_id=BIGINT,
    date_key=INT,
    delivered_date_key=INT,
    order_id=STRING,
    order_status=STRING,
    product_key=STRING,
    quantity=INT,
    unit_price=AMOUNT_DECIMAL,
    revenue=AMOUNT_DECIMAL,
    customer_key=STRING,
)

# Maximum lengths, in characters, of the string columns in a relational copy of the star schema.
MAX_STRING_LENGTHS = {
    "order_id": 50,
    "order_status": 20,
    "customer_key": 50,
    "customer_unique_id": 50,
    "customer_zip_code_prefix": 10,
    "customer_city": 100,
    "customer_state": 2,
    "product_key": 50,
    "category_name": 100,
    "category_name_english": 100,
}
