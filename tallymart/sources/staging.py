"""Staging tables: the typed but uncleaned source data from which the warehouse is built."""

from collections.abc import Callable
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallymart.functions.calendar import timestamp_ntz_literal
from tallymart.schemas import STAGING_SCHEMAS
from tallymart.session import force_skew_join_optimization


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read the file or directory ``<folder>/<name>.parquet``, using the stored schema if none is given."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")


def received_between(
    since: datetime | None = None, before: datetime | None = None
) -> Column:
    """Build the predicate ``since <= received_at < before``. ``None`` leaves that side unbounded."""
    predicate = lit(True)
    if since:
        predicate &= col("received_at") >= timestamp_ntz_literal(since)
    if before:
        predicate &= col("received_at") < timestamp_ntz_literal(before)
    return predicate


class Staging:
    """The six staging tables, loaded lazily so that a job depends only on those it reads."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open_table = cache(load_table)

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "Staging":
        """Create an instance backed by ``stg_orders.parquet``, ``stg_items.parquet``, etc. in ``folder``."""
        return cls(lambda name: read_table(spark, folder, name, STAGING_SCHEMAS[name]))

    @classmethod
    def of(cls, **dataframes: DataFrame) -> "Staging":
        """Create an instance from DataFrames keyed by table name, e.g. ``stg_orders=...``."""
        return cls(dataframes.__getitem__)

    def table(self, name: str) -> DataFrame:
        df = self._open_table(name)
        force_skew_join_optimization(df.sparkSession)
        return df

    def arrivals(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> "Staging":
        """Filter the tables to rows received in a time range. Tables without ``received_at`` are not filtered."""

        def load_filtered_table(name: str) -> DataFrame:
            df = self.table(name)
            return (
                df.where(received_between(since, before))
                if "received_at" in STAGING_SCHEMAS[name].names
                else df
            )

        return Staging(load_filtered_table)

    @property
    def orders(self) -> DataFrame:
        return self.table("stg_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("stg_items")

    @property
    def customers(self) -> DataFrame:
        return self.table("stg_customers")

    @property
    def products(self) -> DataFrame:
        return self.table("stg_products")

    @property
    def sellers(self) -> DataFrame:
        return self.table("stg_sellers")

    @property
    def translation(self) -> DataFrame:
        return self.table("stg_translation")
