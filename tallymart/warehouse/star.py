"""Star schema interface for reports, backed by either lazy staging views or a stored warehouse."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymart.functions.calendar import ALL_TIME, Period
from tallymart.operators.joins import (
    prefilter,
    prefilter_for_aggregate,
    prepare_for_skew_join,
)
from tallymart.schemas import (
    DIM_CUSTOMER_SCHEMA,
    DIM_DATE_SCHEMA,
    DIM_PRODUCT_SCHEMA,
    FACT_SALES_SCHEMA,
    INT,
    columns,
)
from tallymart.sources.staging import Staging
from tallymart.sources.tables import StoredTable
from tallymart.warehouse import dimensions, facts

DIMENSIONS = ("dim_date", "dim_customer", "dim_product")
STAR_TABLES = (*DIMENSIONS, "fact_sales")
STAR_SOURCES = (
    "stg_orders",
    "stg_items",
    "stg_customers",
    "stg_products",
    "stg_translation",
)


class Star(ABC):
    """A sales fact table with three dimensions. Reports return the same rows with either implementation."""

    @abstractmethod
    def dim_date(self) -> DataFrame:
        """Return one row per purchase date."""

    @abstractmethod
    def dim_customer(self) -> DataFrame:
        """Return one row per customer account."""

    @abstractmethod
    def dim_product(self) -> DataFrame:
        """Return one row per product."""

    @abstractmethod
    def partitioned_fact(self) -> DataFrame:
        """Return :meth:`fact_sales` with ``purchase_month``. Filtering on that column prunes the other months."""

    def fact_sales(self) -> DataFrame:
        """Return one row per sale. ``fact_id`` is assigned on write, so only a stored fact table has it."""
        return self.partitioned_fact().drop(facts.PURCHASE_MONTH)

    @abstractmethod
    def sales(
        self, period: Period = ALL_TIME, statuses: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the sales purchased in ``period``, optionally filtered by order ``statuses``.

        ``full_date`` and ``delivered_date`` replace the date keys, and both filters are pushed down to the scan.
        Calendar attributes depend only on the date, and every sale's date is in the date dimension, so reports derive
        them instead of joining the dimension.
        """

    def order_sales(self, period: Period = ALL_TIME) -> DataFrame:
        """Return :meth:`sales` for reports that do not need product columns.

        A row may aggregate several sales of one order, so sum ``quantity``, ``sales_amount`` (item prices) and
        ``revenue`` rather than counting rows.
        """
        return (
            self.sales(period)
            .drop("product_key")
            .withColumnRenamed("unit_price", "sales_amount")
        )

    def table(self, name: str) -> DataFrame:
        """Return the named table, which must be one of ``STAR_TABLES``."""
        if name not in STAR_TABLES:
            raise ValueError(
                f"The star has no table {name!r}; choose from {STAR_TABLES}."
            )
        return getattr(self, name)()

    def product_categories(self) -> DataFrame:
        """Return ``product_key`` and the untranslated ``category_name`` for each product."""
        return self.dim_product().select("product_key", "category_name")


class StagedStar(Star):
    """A non-materialized star schema in which each table is a lazy view of staging."""

    def __init__(self, staging: Staging, week_mode: str = "monday"):
        self.staging = staging
        self.week_mode = week_mode

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "StagedStar":
        return cls(Staging.from_parquet(spark, data_dir))

    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.staging.orders, self.week_mode)

    def dim_customer(self) -> DataFrame:
        return prepare_for_skew_join(
            dimensions.dim_customer(self.staging.customers), "customer_key"
        )

    def dim_product(self) -> DataFrame:
        return prepare_for_skew_join(
            dimensions.dim_product(self.staging.products, self.staging.translation),
            "product_key",
        )

    def partitioned_fact(self) -> DataFrame:
        return facts.fact_rows(self.sales())

    def sales(
        self, period: Period = ALL_TIME, statuses: Sequence[str] | None = None
    ) -> DataFrame:
        orders = _filter_by_status(self._orders(period), statuses)
        items = self.staging.items
        # Items have no purchase date or status, so they can only be prefiltered by the selected order IDs.
        return facts.sales(
            orders,
            prefilter(items, orders, "order_id") if period.first or statuses else items,
        )

    def order_sales(self, period: Period = ALL_TIME) -> DataFrame:
        orders = self._orders(period)
        items = self.staging.items
        return facts.order_sales(
            orders,
            (
                prefilter_for_aggregate(items, orders, "order_id")
                if period.first
                else items
            ),
        )

    def product_categories(self) -> DataFrame:
        return dimensions.build_product_rows(self.staging.products).select(
            "product_key", "category_name"
        )

    def _orders(self, period: Period) -> DataFrame:
        return self.staging.orders.where(
            period.contains(col("order_purchase_timestamp"))
        )


class Warehouse(Star):
    """A star schema stored as four Parquet tables under ``location``, with facts partitioned by purchase month."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.date_table = StoredTable(spark, location, "dim_date", DIM_DATE_SCHEMA)
        self.customer_table = StoredTable(
            spark, location, "dim_customer", DIM_CUSTOMER_SCHEMA
        )
        self.product_table = StoredTable(
            spark, location, "dim_product", DIM_PRODUCT_SCHEMA
        )
        self.fact_table = StoredTable(
            spark,
            location,
            "fact_sales",
            columns(FACT_SALES_SCHEMA, purchase_month=INT),
            facts.PURCHASE_MONTH,
            "fact_id",
        )
        self.tables = {
            table.name: table
            for table in (
                self.date_table,
                self.customer_table,
                self.product_table,
                self.fact_table,
            )
        }

    def dim_date(self) -> DataFrame:
        return self.date_table.read()

    def dim_customer(self) -> DataFrame:
        return self.customer_table.read()

    def dim_product(self) -> DataFrame:
        return self.product_table.read()

    def partitioned_fact(self) -> DataFrame:
        return self.fact_table.read()

    def sales(
        self, period: Period = ALL_TIME, statuses: Sequence[str] | None = None
    ) -> DataFrame:
        return facts.read_stored_sales(
            _filter_by_status(self.fact_table.read(), statuses), period
        )


def _filter_by_status(df: DataFrame, statuses: Sequence[str] | None) -> DataFrame:
    return (
        df if statuses is None else df.where(col("order_status").isin(list(statuses)))
    )
