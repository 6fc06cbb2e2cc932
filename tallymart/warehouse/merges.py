"""Merge order updates into stored tables, rewriting only the affected month partitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col, desc, lit, struct, when

from tallymart.functions.calendar import date_key, month_key
from tallymart.functions.measures import zero_if_null
from tallymart.operators.frames import conform_to_schema
from tallymart.operators.joins import (
    broadcast_if_small,
    lookup_join_with_hot_keys,
    prefilter,
)
from tallymart.operators.keys import first_per_key
from tallymart.schemas import BIGINT, INT, ORDERS_SCHEMA, STRING, TIMESTAMP_NTZ, columns
from tallymart.session import materialize
from tallymart.sources.tables import StoredTable
from tallymart.warehouse.facts import PURCHASE_MONTH, collect_purchase_months
from tallymart.warehouse.star import Warehouse

# ``action`` records how a row was written; ``changed_at`` and ``update_no`` identify the last update applied to it.
CURRENT_ORDERS_SCHEMA = columns(
    ORDERS_SCHEMA,
    action=STRING,
    changed_at=TIMESTAMP_NTZ,
    update_no=BIGINT,
    purchase_month=INT,
)
MERGED_UPDATES_SCHEMA = columns(
    order_id=STRING,
    changed_at=TIMESTAMP_NTZ,
    update_no=BIGINT,
    order_status=STRING,
    delivered_date_key=INT,
)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each order's latest update by ``changed_at`` then ``update_no``, ignoring arrival order and duplicates."""
    return first_per_key(updates, "order_id", [desc("changed_at"), desc("update_no")])


def current_orders_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the table with one row per order, partitioned by the purchase month at first write (0 if null).

    Updates mostly affect recent orders, so a merge touches few partitions. An order stays in its partition even
    if an update corrects its purchase time, so a merge never has to empty a partition.
    """
    return StoredTable(
        spark, location, "current_orders", CURRENT_ORDERS_SCHEMA, PURCHASE_MONTH
    )


def _purchase_month_partition() -> Column:
    return zero_if_null(month_key("order_purchase_timestamp"))


def load_initial_orders(table: StoredTable, orders: DataFrame) -> None:
    """Overwrite the current orders table with the most recently received row for each order."""
    tie_breakers = [asc_nulls_last(name) for name in ORDERS_SCHEMA.names[1:]]
    latest = first_per_key(orders, "order_id", [desc("received_at"), *tie_breakers])
    initial_orders = latest.withColumns(
        {
            "action": lit("kept"),
            "changed_at": lit(None),
            "update_no": lit(None),
            PURCHASE_MONTH: _purchase_month_partition(),
        }
    )
    table.replace(initial_orders.hint("rebalance", PURCHASE_MONTH))


def upsert_orders(table: StoredTable, updates: DataFrame) -> None:
    """Update existing orders and insert new ones.

    An update no newer than the one already applied is ignored. The upsert is therefore idempotent, and updates
    can be batched arbitrarily and merged in any order.
    """
    target = table.read_for_rewrite()
    version = struct("changed_at", "update_no")
    existing = prefilter(target, updates, "order_id").select(
        "order_id", "action", PURCHASE_MONTH, version.alias("applied")
    )
    table.upsert(
        get_latest_updates(updates)
        .join(existing, "order_id", "left")
        .where(col("applied.update_no").isNull() | (version > col("applied")))
        .withColumn(
            "action",
            when(col("action").isin("kept", "updated"), "updated").otherwise(
                "inserted"
            ),
        )
        .withColumn(
            PURCHASE_MONTH, coalesce(PURCHASE_MONTH, _purchase_month_partition())
        )
    )


def _record_updates(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Append newer updates to the merge log, and return the latest known update for each order in ``updates``."""
    # The log is stored under the fact table's directory, so it is dropped whenever the table is rebuilt.
    merge_log = StoredTable(
        warehouse.spark,
        f"{warehouse.fact_table.path}/_merged",
        "updates",
        MERGED_UPDATES_SCHEMA,
    ).create()
    incoming = updates.withColumn(
        "delivered_date_key", date_key("order_delivered_customer_date")
    )
    order_ids = updates.select("order_id").distinct()
    existing = prefilter(merge_log.read(), updates, "order_id").join(
        order_ids, "order_id", "left_semi"
    )
    combined = existing.withColumn("news", lit(False)).union(
        incoming.select(*MERGED_UPDATES_SCHEMA.names, lit(True))
    )
    latest = materialize(
        first_per_key(
            combined, "order_id", [desc("changed_at"), desc("update_no"), "news"]
        )
    )
    # A plain append is safe: any update missed by an interrupted write is treated as new on the next run.
    conform_to_schema(latest.where("news"), MERGED_UPDATES_SCHEMA).write.parquet(
        merge_log.path, mode="append"
    )
    return latest


def merge_fact_status(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Set each fact row's status and delivery date from its order's latest update; return the changed fact ids.

    All other columns are preserved, including ``fact_id``. Merged updates are logged with the fact table, so
    replaying an older one is a no-op, and updates can be batched arbitrarily and merged in any order.
    """
    fact_df = warehouse.fact_table.read_for_rewrite()
    state = struct("order_status", "delivered_date_key")
    latest_states = _record_updates(warehouse, updates).select(
        "order_id", state.alias("new_state")
    )
    changes = materialize(
        lookup_join_with_hot_keys(fact_df, latest_states, "order_id")
        .where(state != col("new_state"))
        .select("fact_id", PURCHASE_MONTH, "new_state")
    )
    if months := collect_purchase_months(changes):
        new_states = broadcast_if_small(changes.drop(PURCHASE_MONTH))
        rows_to_rewrite = fact_df.where(col(PURCHASE_MONTH).isin(months)).join(
            new_states, "fact_id", "left"
        )
        merged_state = coalesce("new_state", state)
        warehouse.fact_table.rewrite_partitions(
            rows_to_rewrite.withColumns(
                {
                    name: merged_state[name]
                    for name in ("order_status", "delivered_date_key")
                }
            )
        )
    return changes.select("fact_id")
