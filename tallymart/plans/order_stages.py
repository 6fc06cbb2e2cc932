"""Order bottleneck analysis: status intervals, transitions and time spent in each status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, unix_micros, when

from tallymart.functions.calendar import to_utc_instant
from tallymart.operators.joins import broadcast_if_small
from tallymart.operators.ordered import OrderedGroups
from tallymart.session import materialize
from tallymart.sources.tables import store

_MICROSECONDS_PER_HOUR = 3_600_000_000


def order_stays(updates: DataFrame) -> DataFrame:
    """Return one row per order and contiguous status interval, unaffected by duplicate or out-of-order updates."""
    changes = updates.where(col("order_id").isNotNull())
    # Wrap the status in a struct to distinguish a null status from a missing previous row.
    changes = changes.select(
        "order_id", "changed_at", "update_no", struct("order_status").alias("state")
    ).distinct()
    status_intervals = (
        OrderedGroups.of(changes, ["order_id"], ["changed_at", "update_no"])
        .with_previous("state_before", col("state"))
        .where(~col("state").eqNullSafe(col("state_before")))
        .with_next("next", struct("state.order_status", "changed_at"))
    )
    return status_intervals.rows().select(
        "order_id",
        "state.order_status",
        col("changed_at").alias("started_at"),
        col("next.changed_at").alias("ended_at"),
        col("next.order_status").alias("next_status"),
    )


def stage_report(status_intervals: DataFrame) -> DataFrame:
    """Return the interval count and the mean, median and 90th percentile duration in hours per status transition.

    Percentiles are exact. Most intervals share the same transition, so durations are ranked across many tasks.
    """
    transition = struct(
        "order_status", "next_status", isnull("ended_at").alias("is_last")
    ).alias("step")
    elapsed_micros = unix_micros(to_utc_instant("ended_at")) - unix_micros(
        to_utc_instant("started_at")
    )
    duration_counts = status_intervals.groupBy(
        transition, (elapsed_micros / _MICROSECONDS_PER_HOUR).alias("hours")
    ).count()
    ordered = OrderedGroups.of(duration_counts, ["step"], ["hours"])
    totals = materialize(
        ordered.rows().groupBy("step").agg(F.sum("count").alias("stays"))
    )
    cumulative_counts = (
        ordered.with_running_total("so_far", col("count"))
        .rows()
        .join(broadcast_if_small(totals), "step")
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("stays") * percent, col("hours")))

    report = cumulative_counts.groupBy("step", "stays").agg(
        (F.sum(col("hours") * col("count")) / col("stays")).alias("avg_hours"),
        percentile(50).alias("median_hours"),
        percentile(90).alias("p90_hours"),
    )
    return report.select("step.*", *report.columns[1:])


def run_order_stages(updates: DataFrame, location: str) -> DataFrame:
    """Overwrite the ``order_stays`` and ``stage_report`` tables in ``location`` and return the report."""
    status_intervals = store(order_stays(updates), location, "order_stays")
    return store(stage_report(status_intervals), location, "stage_report")
