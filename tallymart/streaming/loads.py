"""Streaming jobs that load the staging tables, the product dimension and the sales fact table."""

import logging
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tallymart.functions.calendar import to_utc_instant, timestamp_ntz_literal
from tallymart.schemas import (
    SOURCE_FILE_SCHEMAS,
    DIM_PRODUCT_SCHEMA,
    FACT_SALES_SCHEMA,
    INT,
    ITEMS_SCHEMA,
    STAGING_SCHEMAS,
    STRING,
    TIMESTAMP_NTZ,
    columns,
)
from tallymart.sources.csv_records import (
    REJECTED_FILES_SCHEMA,
    SOURCE_FOLDER,
    table_name,
    cast_to_schema,
)
from tallymart.sources.deliveries import read_csv_folders
from tallymart.sources.files import Files, literal_path
from tallymart.sources.tables import StoredTable
from tallymart.streaming.job import (
    MicroBatchJob,
    StatefulMicroBatchJob,
    RunningAggregates,
    StreamJob,
    file_stream_reader,
)
from tallymart.warehouse import dimensions, facts

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_MICROSECOND = timedelta(microseconds=1)
# Number of salt buckets assumed for an existing checkpoint with join state when the job does not set ``salts``.
_STATE_SALT_BUCKETS = 4


class CsvIngestJob(MicroBatchJob):
    """Appends the typed rows of each delivered file named ``file_name`` to a staging table, exactly once.

    Rejected files are recorded in the ``refused`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        file_name: str = "orders.csv",
        interval: str | None = None,
    ):
        super().__init__(spark, location, interval)
        self.name = table_name(file_name)
        self.file_name = file_name
        self.schema = SOURCE_FILE_SCHEMAS[file_name]
        self.table = self._table(
            self.name, columns(columns(folder=STRING), self.schema)
        )
        self.refused = self._table(f"refused_{self.name}", REJECTED_FILES_SCHEMA)

    def watch(self, landing_folder: str) -> DataFrame:
        """Stream the paths of the job's input files as deliveries arrive in ``landing_folder``."""
        reader = (
            file_stream_reader(self.spark)
            .format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
        )
        return reader.load(f"{literal_path(landing_folder)}/*/{self.file_name}").select(
            "path"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def load_typed_rows() -> DataFrame:
            folders = [path.rpartition("/")[0] for (path,) in batch_df.collect()]
            csv = read_csv_folders(self.spark, folders, [self.file_name])
            if not csv.refused.isEmpty():
                self.refused.append(batch_id, lambda: csv.refused)
            raw_df = csv.scan(self.file_name, self.schema.names).withColumnRenamed(
                SOURCE_FOLDER, "folder"
            )
            return cast_to_schema(raw_df, self.schema)

        self.table.append(batch_id, load_typed_rows)

    def result(self) -> DataFrame:
        return self.table.read()


class ProductDimensionJob(StatefulMicroBatchJob):
    """Inserts new products into the dimension from a stream ordered by ``row_no``, ignoring later versions."""

    name = "dim_product"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        translation: DataFrame,
        interval: str | None = None,
    ):
        super().__init__(spark, location, interval)
        self.translation = translation
        self.table = self._table(self.name, DIM_PRODUCT_SCHEMA)

    def summarise(self, df: DataFrame) -> DataFrame:
        return df.groupBy(col("product_id").alias("product_key")).count()

    def process(self, batch_df: DataFrame, state_df: DataFrame, batch_id: int) -> None:
        def get_new_products() -> DataFrame:
            if batch_id == 0 and not self.table.read().isEmpty():
                raise ValueError(
                    f"{self.table.path} holds products that this stream would add a second time."
                )
            products = dimensions.dim_product(batch_df, self.translation)
            return products.join(
                self._first_seen(batch_df, state_df), "product_key", "left_semi"
            )

        self.table.append(batch_id, get_new_products)

    def result(self) -> DataFrame:
        return self.table.read()


class ItemDedupJob(StatefulMicroBatchJob):
    """Deduplicates items, keeping the earliest arrival time. Additional units differ in ``item_no`` and are retained.

    Duplicates can arrive arbitrarily late, so state is never evicted; a batch accesses only its own keys.
    """

    name = "items"

    def __init__(self, spark: SparkSession, location: str, interval: str | None = None):
        super().__init__(spark, location, interval)
        self.table = self._table(self.name, STAGING_SCHEMAS["stg_items"])

    def summarise(self, df: DataFrame) -> DataFrame:
        # dropDuplicates would keep an arbitrary row within a batch and shuffle all its duplicates to one task.
        return df.groupBy(*ITEMS_SCHEMA.names).agg(
            F.min("received_at").alias("received_at"), count("*").alias("copies")
        )

    def process(self, batch_df: DataFrame, state_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_id, lambda: self._first_seen(batch_df, state_df))

    def result(self) -> DataFrame:
        return self.table.read()


class SalesFactJob(StreamJob):
    """Joins the order and item streams into fact rows. Either side may arrive first.

    Rows match if they arrived at most ``max_gap`` apart, and are evicted once no further match is possible.
    Both streams should be ordered by ``received_at``, within the watermark delay ``disorder``. A row behind the
    watermark may miss matches, so it is written to ``late_orders`` or ``late_items`` and a warning is logged.

    By default, recent rows are buffered in Parquet tables and batch-joined with each micro-batch, so adaptive query
    execution (AQE) can split skewed orders. Setting ``salts`` buffers them in Spark's state store instead, which costs
    far more per row but avoids rewriting the buffer for every small batch. AQE does not apply to that stream-stream
    join, so it is salted: an order's items are spread over ``salts`` buckets and the order is replicated to each.
    The join strategy cannot be changed after the first start.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        interval: str | None = None,
        max_gap: timedelta = timedelta(days=7),
        disorder: timedelta = timedelta(days=1),
        salts: int | None = None,
    ):
        super().__init__(spark, location, interval)
        self.max_gap = max_gap
        self.disorder = disorder
        self.salts = salts
        self.table = self._table(
            "fact_sales",
            columns(FACT_SALES_SCHEMA[1:], purchase_month=INT),
            facts.PURCHASE_MONTH,
        )
        self.late_orders = self._table("late_orders", STAGING_SCHEMAS["stg_orders"])
        self.late_items = self._table("late_items", STAGING_SCHEMAS["stg_items"])
        self._arrivals = RunningAggregates(
            spark,
            location,
            "latest_arrivals",
            columns(orders=TIMESTAMP_NTZ, items=TIMESTAMP_NTZ),
            [],
            F.max,
        )
        if salts is None and Files(spark).exists(
            f"{self._checkpoint(self.table.name)}/state"
        ):
            self.salts = _STATE_SALT_BUCKETS

    def start(self, orders: DataFrame, items: DataFrame) -> list[StreamingQuery]:
        if self.salts is None:
            return [
                self._launch_together(
                    self.table.name,
                    [orders, items],
                    self._match,
                    "append",
                    stateful=False,
                )
            ]
        order_salt = explode(sequence(lit(0), lit(self.salts - 1)))
        item_salt = pmod(F.hash(*items.columns), lit(self.salts))
        salted_orders = orders.withColumns(
            {"order_time": to_utc_instant("received_at"), "order_salt": order_salt}
        )
        salted_items = items.withColumns(
            {"item_time": to_utc_instant("received_at"), "item_salt": item_salt}
        )
        watermark_delay = f"{self.disorder // _MICROSECOND} microseconds"
        sales_df = facts.sales(
            salted_orders.withWatermark("order_time", watermark_delay),
            salted_items.withWatermark("item_time", watermark_delay),
            order_columns=["order_time", "order_salt"],
            item_columns=["item_time", "item_salt"],
        ).where((col("order_salt") == col("item_salt")) & self._close_enough())
        return [
            self._launch_together(
                self.table.name,
                [facts.fact_rows(sales_df), orders, items],
                self._store,
                "append",
            )
        ]

    def _match(self, orders: DataFrame, items: DataFrame, batch_id: int) -> None:
        """Join orders to items and write the matches that have at least one side in this batch."""
        watermark = self._watermark(batch_id)
        received_at = col("received_at")
        is_retained = (
            received_at >= timestamp_ntz_literal(watermark - self.max_gap)
            if watermark
            else lit(True)
        )
        orders, expired_orders = self._remember(
            "stg_orders", orders, is_retained, batch_id
        )
        items, expired_items = self._remember("stg_items", items, is_retained, batch_id)
        new_orders, new_items = (
            df.where(col("batch_no") == batch_id) for df in (orders, items)
        )

        # Late rows can still match the rows evicted in this batch.
        earliest_arrival = (
            new_orders.select(received_at)
            .union(new_items.select(received_at))
            .agg(F.min(received_at))
            .first()[0]
        )
        if watermark and earliest_arrival and earliest_arrival < watermark:
            in_join_window = received_at + lit(self.max_gap) >= timestamp_ntz_literal(
                earliest_arrival
            )
            orders, items = orders.union(
                expired_orders.where(in_join_window)
            ), items.union(expired_items.where(in_join_window))
        sales_df = facts.sales(
            orders.withColumns(
                {
                    "order_time": to_utc_instant(received_at),
                    "order_batch": col("batch_no"),
                }
            ),
            items.withColumns(
                {
                    "item_time": to_utc_instant(received_at),
                    "item_batch": col("batch_no"),
                }
            ),
            order_columns=["order_time", "order_batch"],
            item_columns=["item_time", "item_batch"],
        ).where(
            (greatest("order_batch", "item_batch") == batch_id) & self._close_enough()
        )
        self._store(facts.fact_rows(sales_df), new_orders, new_items, batch_id)

    def _remember(
        self, name: str, batch_df: DataFrame, is_retained: Column, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Add a batch to the join buffer and evict expired rows. Return the updated buffer and the evicted rows.

        Writes alternate between two tables, so a replayed batch sees the same input.
        """
        schema = columns(STAGING_SCHEMAS[name], batch_no=INT)
        previous_table, target_table = (
            StoredTable(
                self.spark, f"{self.location}/_recent", f"{name}_{version % 2}", schema
            ).create()
            for version in (batch_id - 1, batch_id)
        )
        previous_df = previous_table.read()
        target_table.replace(
            previous_df.where(is_retained).union(
                batch_df.select(*STAGING_SCHEMAS[name].names, lit(batch_id))
            )
        )
        return target_table.read(), previous_df.where(~is_retained)

    def _watermark(self, batch_id: int) -> datetime | None:
        """Return the slower stream's latest arrival time minus ``disorder``, or ``None`` until both have had data."""
        latest_arrivals = self._arrivals.before(batch_id).first()
        return (
            min(latest_arrivals) - self.disorder
            if latest_arrivals and all(latest_arrivals)
            else None
        )

    def _store(
        self, fact_df: DataFrame, orders: DataFrame, items: DataFrame, batch_id: int
    ) -> None:
        self.table.append(
            batch_id, lambda: fact_df.hint("rebalance", facts.PURCHASE_MONTH)
        )
        if watermark := self._watermark(batch_id):
            is_late = col("received_at") <= timestamp_ntz_literal(watermark)
            for df, table in [(orders, self.late_orders), (items, self.late_items)]:
                if late_count := df.where(is_late).count():
                    log.warning(
                        "%d rows of batch %d are behind the watermark; see %s.",
                        late_count,
                        batch_id,
                        table.path,
                    )
                    table.append(batch_id, partial(df.where, is_late))
        order_times = orders.select(col("received_at").alias("orders"))
        item_times = items.select(col("received_at").alias("items"))
        self._arrivals.add(
            batch_id, order_times.unionByName(item_times, allowMissingColumns=True)
        )

    def _close_enough(self) -> Column:
        # Spark evicts state using an interval range condition, but adds days in the session time zone, where DST
        # can shorten a day by an hour. Pad the range and enforce the exact bound in elapsed microseconds.
        order_time = col("order_time")
        item_time = col("item_time")
        padded_gap = lit(self.max_gap + timedelta(hours=2))
        gap_micros = F.abs(unix_micros(item_time) - unix_micros(order_time))
        return item_time.between(order_time - padded_gap, order_time + padded_gap) & (
            gap_micros <= self.max_gap // _MICROSECOND
        )

    def result(self) -> DataFrame:
        return self.table.read().drop(facts.PURCHASE_MONTH)
