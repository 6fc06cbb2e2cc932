"""Streaming jobs over order updates, which may be late, duplicated or out of order."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lit,
    struct,
    when,
)

from tallymart.defaults import DELAY_DAYS, OPEN_STATUSES
from tallymart.functions.calendar import month_key, timestamp_ntz_literal
from tallymart.functions.measures import rounded_percent
from tallymart.operators.joins import broadcast_if_small, lookup_join
from tallymart.operators.keys import first_per_key
from tallymart.operators.ordered import OrderedGroups
from tallymart.schemas import BIGINT, INT, STRING, TIMESTAMP_NTZ, columns
from tallymart.session import materialize
from tallymart.sources.tables import LOAD_NO, StoredTable
from tallymart.streaming.job import StatefulMicroBatchJob, RunningAggregates
from tallymart.warehouse.merges import get_latest_updates

STATUS_CHANGE_SCHEMA = columns(
    update_no=BIGINT, order_id=STRING, order_status=STRING, changed_at=TIMESTAMP_NTZ
)
ALERT_SCHEMA = columns(
    update_no=BIGINT,
    order_id=STRING,
    order_status=STRING,
    stalled_since=TIMESTAMP_NTZ,
    resolved_at=TIMESTAMP_NTZ,
)

# Partition column of the history tables: the month of the change as a yyyymm integer.
CHANGE_MONTH = "change_month"
COMPACT_EVERY_BATCHES = 100


class OrderHistoryJob(StatefulMicroBatchJob):
    """Base job that persists all order updates, partitioned by month.

    Keyed state tracks the months in which each order changed, so a batch reads only the partitions for its orders.
    """

    def __init__(self, spark: SparkSession, location: str, interval: str | None = None):
        super().__init__(spark, location, interval)
        self.updates = self._table(
            f"{self.name}_changes",
            columns(STATUS_CHANGE_SCHEMA, change_month=INT),
            CHANGE_MONTH,
        )

    def summarise(self, df: DataFrame) -> DataFrame:
        valid_updates = df.where(col("order_id").isNotNull())
        return valid_updates.groupBy("order_id").agg(
            collect_set(month_key("changed_at")).alias("months")
        )

    def _record(
        self, batch_df: DataFrame, state_df: DataFrame, batch_id: int
    ) -> set[int]:
        """Append a batch and return the months in which its orders changed. Collects only one row per month."""
        _append_by_month(
            self.updates,
            batch_id,
            lambda: batch_df.where(col("order_id").isNotNull()),
            "changed_at",
        )
        return {
            month
            for (month,) in state_df.select(explode("months")).distinct().collect()
        }


def _append_by_month(
    table: StoredTable,
    batch_id: int,
    build_df: Callable[[], DataFrame],
    timestamp_col: str,
) -> None:
    table.append(
        batch_id,
        lambda: build_df()
        .withColumn(CHANGE_MONTH, month_key(timestamp_col))
        .hint("rebalance", CHANGE_MONTH),
    )
    if (batch_id + 1) % COMPACT_EVERY_BATCHES == 0:
        table.compact()


class OrderStatusCountsJob(OrderHistoryJob):
    """Count orders by current status. A batch decrements each order's old status and increments its new one."""

    name = "status_board"

    def __init__(self, spark: SparkSession, location: str, interval: str | None = None):
        super().__init__(spark, location, interval)
        schema = columns(order_status=STRING, current_orders=BIGINT)
        self.board = RunningAggregates(
            spark, location, self.name, schema, ["order_status"]
        )

    def process(self, batch_df: DataFrame, state_df: DataFrame, batch_id: int) -> None:
        months = self._record(batch_df, state_df, batch_id)
        stored_updates = self.updates.read_partitions(lambda month: month in months)
        order_history = stored_updates.join(
            broadcast_if_small(state_df.select("order_id")), "order_id", "left_semi"
        )
        increments = get_latest_updates(order_history).select(
            "order_status", lit(1).alias("current_orders")
        )
        decrements = get_latest_updates(
            order_history.where(col(LOAD_NO) < batch_id)
        ).select("order_status", lit(-1))
        self.board.add(batch_id, increments.union(decrements))

    def result(self) -> DataFrame:
        status_counts = self.board.read().where(col("current_orders") > 0)
        total_orders = status_counts.agg(F.sum("current_orders")).scalar()
        return status_counts.withColumn(
            "share_percent", rounded_percent(col("current_orders"), total_orders)
        )


def find_stalled_updates(
    updates: DataFrame, as_of: Column, timeout: timedelta
) -> DataFrame:
    """Return updates that left an order in an open status with no further update for longer than ``timeout``."""
    deduplicated = updates.select(*STATUS_CHANGE_SCHEMA.names).distinct()
    return (
        OrderedGroups.of(deduplicated, ["order_id"], ["changed_at", "update_no"])
        .with_next("resolved_at", col("changed_at"))
        .rows()
        .where(col("order_status").isin(*OPEN_STATUSES))
        .where(coalesce("resolved_at", as_of) > col("changed_at") + lit(timeout))
        .withColumnRenamed("changed_at", "stalled_since")
        .select(*ALERT_SCHEMA.names)
    )


class StalledOrderAlertsJob(OrderHistoryJob):
    """Alert on orders that stay in an open status without updates, as of the feed's maximum event time.

    The ``alert_events`` table records when an alert was 'raised', 'resolved' by a later update, or 'withdrawn'
    because a late-arriving update showed that the order had not stalled. A batch re-evaluates only its own
    orders and those that timed out as it advanced the event time.
    """

    name = "stall_alerts"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        interval: str | None = None,
        timeout: timedelta = timedelta(days=DELAY_DAYS),
    ):
        super().__init__(spark, location, interval)
        self.patience = timeout
        self.events = self._table(
            "alert_events",
            columns(ALERT_SCHEMA, event=STRING, change_month=INT),
            CHANGE_MONTH,
        )
        self._clock = RunningAggregates(
            spark, location, "alert_clock", columns(changed_at=TIMESTAMP_NTZ), [], F.max
        )

    def process(self, batch_df: DataFrame, state_df: DataFrame, batch_id: int) -> None:
        months = self._record(batch_df, state_df, batch_id)
        self._clock.add(batch_id, batch_df)
        if not batch_df.isEmpty():
            _append_by_month(
                self.events,
                batch_id,
                lambda: self._events_of(state_df, months, batch_id),
                "stalled_since",
            )

    def _events_of(
        self, batch_orders: DataFrame, months: set[int], batch_id: int
    ) -> DataFrame:
        (max_event_time,) = self._clock.read().first()
        (prev_max_event_time,) = self._clock.before(batch_id).first() or [None]
        # Older updates passed their timeout before this batch, so only a new update to the same order affects them.
        cutoff = (prev_max_event_time or max_event_time) - self.patience
        updates, events = (
            table.read_partitions(
                lambda month: month in months
                or month >= cutoff.year * 100 + cutoff.month
            )
            for table in (self.updates, self.events)
        )
        timed_out = updates.where(
            col("changed_at").between(
                timestamp_ntz_literal(cutoff),
                timestamp_ntz_literal(max_event_time - self.patience),
            )
        )
        updated_orders = batch_orders.select("order_id", lit(True).alias("has_news"))
        orders = updated_orders.union(timed_out.select("order_id", lit(False)))
        orders = broadcast_if_small(
            materialize(
                orders.groupBy("order_id").agg(F.max("has_news").alias("has_news"))
            )
        )

        def filter_affected(df: DataFrame, timestamp_col: str) -> DataFrame:
            is_recent = col(timestamp_col) >= timestamp_ntz_literal(cutoff)
            return lookup_join(df, orders, "order_id", "inner").where(
                col("has_news") | is_recent
            )

        expected_alerts = find_stalled_updates(
            filter_affected(updates, "changed_at"),
            timestamp_ntz_literal(max_event_time),
            self.patience,
        )
        existing_alerts = self._standing(filter_affected(events, "stalled_since"))
        alert = struct(*ALERT_SCHEMA.names)
        new, old = col("new"), col("old")
        event = (
            when(old.isNull(), "raised")
            .when(new.isNull(), "withdrawn")
            .when(new != old, "resolved")
        )
        return (
            expected_alerts.select("update_no", alert.alias("new"))
            .join(
                existing_alerts.select("update_no", alert.alias("old")),
                "update_no",
                "full",
            )
            .select(coalesce(new, old).alias("alert"), event.alias("event"))
            .where(col("event").isNotNull())
            .select("alert.*", "event")
        )

    @staticmethod
    def _standing(events: DataFrame) -> DataFrame:
        latest = first_per_key(events, "update_no", [desc(LOAD_NO)])
        return latest.where(col("event") != "withdrawn").select(*ALERT_SCHEMA.names)

    def result(self) -> DataFrame:
        return self._standing(self.events.read_with_load_no())
