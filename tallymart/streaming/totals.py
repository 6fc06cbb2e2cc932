"""Streaming sales aggregates. Late rows are never dropped: they update the day or hour they belong to."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from tallymart.defaults import WINDOW_DAYS
from tallymart.functions.calendar import hour_start
from tallymart.functions.measures import money_sum
from tallymart.operators.joins import selective_lookup_join, prefilter
from tallymart.operators.keys import top_n_per_key
from tallymart.schemas import (
    BIGINT,
    DATE,
    STAGING_SCHEMAS,
    STRING,
    TIMESTAMP_NTZ,
    TOTAL_DECIMAL,
    columns,
)
from tallymart.streaming.job import (
    MicroBatchJob,
    StatefulMicroBatchJob,
    RunningAggregates,
    StreamJob,
)
from tallymart.warehouse import dimensions, facts


class DailyRevenueJob(StatefulMicroBatchJob):
    """Aggregate units, revenue and exact distinct orders per purchase date from streaming items and static orders."""

    name = "daily_revenue"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        orders: DataFrame,
        interval: str | None = None,
    ):
        super().__init__(spark, location, interval)
        self.orders = orders
        schema = columns(
            full_date=DATE,
            units=BIGINT,
            daily_revenue=TOTAL_DECIMAL,
            total_orders=BIGINT,
        )
        self.days = RunningAggregates(spark, location, self.name, schema, ["full_date"])

    def summarise(self, df: DataFrame) -> DataFrame:
        return df.groupBy("order_id").count()

    def process(self, batch_df: DataFrame, state_df: DataFrame, batch_id: int) -> None:
        daily_order_totals = (
            facts.order_sales(prefilter(self.orders, state_df, "order_id"), batch_df)
            .groupBy("order_id", "full_date")
            .agg(F.sum("quantity").alias("units"), money_sum().alias("daily_revenue"))
        )
        # Count an order only in the batch that contains its first item.
        new_orders = self._first_seen(batch_df, state_df).withColumn(
            "total_orders", lit(1)
        )
        self.days.add(
            batch_id,
            daily_order_totals.join(new_orders, "order_id", "left").fillna(
                {"total_orders": 0}
            ),
        )

    def result(self) -> DataFrame:
        return self.days.read()


class TrailingTopCategoriesJob(MicroBatchJob):
    """Rank categories by units sold in the trailing window ending on each date, from a stream of items."""

    name = "trailing_category_units"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        orders: DataFrame,
        products: DataFrame,
        interval: str | None = None,
        days: int = WINDOW_DAYS,
    ):
        super().__init__(spark, location, interval)
        self.orders = orders
        self.categories = dimensions.build_product_rows(products).select(
            "product_key", "category_name"
        )
        self.days = days
        schema = columns(as_of=DATE, category_name=STRING, units_sold_this_week=BIGINT)
        self.units = RunningAggregates(
            spark, location, self.name, schema, ["as_of", "category_name"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        sales_df = facts.sales(prefilter(self.orders, batch_df, "order_id"), batch_df)
        daily_units = (
            selective_lookup_join(
                sales_df.select("full_date", "product_key"),
                self.categories,
                "product_key",
                "inner",
            )
            .groupBy("full_date", "category_name")
            .agg(count("*").alias("units_sold_this_week"))
        )
        window_end_dates = sequence("full_date", date_add("full_date", self.days))
        self.units.add(
            batch_id, daily_units.withColumn("as_of", explode(window_end_dates))
        )

    def result(self, n: int = 10) -> DataFrame:
        order_by = [desc("units_sold_this_week"), asc_nulls_last("category_name")]
        top_categories = top_n_per_key(self.units.read(), ["as_of"], order_by, n)
        return top_categories.select(
            "as_of", "position", "category_name", "units_sold_this_week"
        )


class HourlyOrdersJob(StreamJob):
    """Count order rows per purchase hour. Rows delayed beyond ``allowed_delay`` are counted and stored separately.

    State grows by only one row per hour, so no watermark is needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        interval: str | None = None,
        allowed_delay: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, location, interval)
        self.allowed_delay = allowed_delay
        self.hours = self._table(
            "hourly_orders",
            columns(hour_start=TIMESTAMP_NTZ, new_orders=BIGINT, late_orders=BIGINT),
        )
        self.late_orders = self._table("late_orders", STAGING_SCHEMAS["stg_orders"])

    def start(self, orders: DataFrame) -> list[StreamingQuery]:
        purchased_at = col("order_purchase_timestamp")
        is_late = col("received_at") > purchased_at + lit(self.allowed_delay)
        hourly_counts = (
            orders.where(purchased_at.isNotNull())
            .groupBy(hour_start(purchased_at).alias("hour_start"))
            .agg(
                count_if(~is_late).alias("new_orders"),
                count_if(is_late).alias("late_orders"),
            )
        )
        writer = hourly_counts.writeStream.outputMode("complete").foreachBatch(
            lambda batch_df, _: self.hours.replace(batch_df)
        )
        return [
            self._launch(self.hours.name, writer),
            self._launch_append(orders.where(is_late), self.late_orders),
        ]

    def result(self) -> DataFrame:
        return self.hours.read()
