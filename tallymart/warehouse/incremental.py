"""Incrementally load the warehouse with the rows received in staging since the last load."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import pairwise
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count_if, inline, lit, struct

from tallymart.functions.calendar import Period, month_key
from tallymart.functions.measures import zero_if_null
from tallymart.operators.frames import union_by_name
from tallymart.operators.joins import prefilter
from tallymart.session import run_concurrently
from tallymart.sources.files import Files
from tallymart.sources.staging import Staging
from tallymart.sources.tables import LOAD_NO
from tallymart.warehouse import facts
from tallymart.warehouse.star import DIMENSIONS, StagedStar, Warehouse


@dataclass(frozen=True)
class Batch:
    """A load of the rows received from ``since`` (inclusive) to ``before`` (exclusive), identified by ``number``."""

    number: int
    since: datetime | None = None
    before: datetime | None = None

    def conflicts_with(self, other: "Batch") -> bool:
        """Return whether two different batches have the same number or overlapping time ranges."""
        latest_start = max(self.since or datetime.min, other.since or datetime.min)
        earliest_end = min(self.before or datetime.max, other.before or datetime.max)
        return self != other and (
            self.number == other.number or latest_start < earliest_end
        )


def batches_from_cutoffs(*cutoffs: datetime) -> list[Batch]:
    """Return consecutive batches split at ``cutoffs`` and numbered from 1. The first and last are open-ended."""
    return [
        Batch(number, *bounds)
        for number, bounds in enumerate(pairwise([None, *cutoffs, None]), start=1)
    ]


def get_incremental_sales(staging: Staging, batch: Batch) -> DataFrame:
    """Return the sales whose order or item row, whichever arrived later, falls in ``batch``.

    Unmatched orders and items remain in staging and are picked up by a later batch.
    """
    snapshot = staging.arrivals(before=batch.before)
    if batch.since is None:
        return facts.sales(snapshot.orders, snapshot.items)
    new = snapshot.arrivals(since=batch.since)
    old = snapshot.arrivals(before=batch.since)
    new_order_sales = facts.sales(
        new.orders, prefilter(snapshot.items, new.orders, "order_id")
    )
    late_item_sales = facts.sales(
        prefilter(old.orders, new.items, "order_id"), new.items
    )
    return new_order_sales.unionByName(late_item_sales)


def next_fact_id(warehouse: Warehouse) -> int:
    """Return the highest stored fact id plus one."""
    return warehouse.fact_table.last_serial() + 1


def append_sales(warehouse: Warehouse, sales_df: DataFrame, load_no: int) -> None:
    """Idempotently append sales to the fact table, matching columns by name and continuing its ids without gaps."""
    warehouse.fact_table.append(
        load_no, lambda: facts.numbered_fact_rows(sales_df, next_fact_id(warehouse))
    )


def _register_batch(warehouse: Warehouse, batch: Batch) -> None:
    """Record the batch in the name of a marker file under the fact table; raise if it conflicts with an earlier load.

    Reusing a batch number would skip its rows, and an overlapping time range would load them twice.
    """
    files = Files(warehouse.spark)
    marker_dir = f"{warehouse.fact_table.path}/_batches"
    files.make_folder(marker_dir)
    markers = files.entries(marker_dir)
    if not markers and batch.since is None and not warehouse.fact_sales().isEmpty():
        raise ValueError(
            f"{batch} conflicts with the sales of an earlier refresh; give it a start."
        )
    for marker in markers:
        number, *bounds = marker.name.split("_")
        registered_batch = Batch(
            int(number),
            *[datetime.fromisoformat(bound) if bound else None for bound in bounds],
        )
        if batch.conflicts_with(registered_batch):
            raise ValueError(f"{batch} conflicts with the earlier {registered_batch}.")
    since, before = (
        f"{bound:%Y%m%dT%H%M%S.%f}" if bound else ""
        for bound in (batch.since, batch.before)
    )
    files.touch(f"{marker_dir}/{batch.number}_{since}_{before}")


def load_batch(
    warehouse: Warehouse, staging: Staging, batch: Batch, week_mode: str = "monday"
) -> None:
    """Insert the batch's new dimension keys, then append its sales. Existing rows are never modified.

    Writes are idempotent per table and batch number, so a batch can be rerun or resumed after an interruption.
    """
    _register_batch(warehouse, batch)
    batch_star = StagedStar(staging.arrivals(batch.since, batch.before), week_mode)
    dimension_loads = [
        partial(
            warehouse.tables[name].insert_absent, batch.number, batch_star.table(name)
        )
        for name in DIMENSIONS
    ]
    run_concurrently(warehouse.spark, call, dimension_loads)
    append_sales(warehouse, get_incremental_sales(staging, batch), batch.number)


def reload_months(warehouse: Warehouse, staging: Staging, batch: Batch) -> list[int]:
    """Overwrite the purchase month partitions to which ``batch`` adds sales, and return the months as yyyymm.

    Compared with appending, this writes more data but keeps the file count per month low. The months and their
    rows are derived only from staging, so a rerun creates no duplicates. Restated rows get new fact ids and the
    status from staging, so merge the order updates again afterwards.
    """
    months = facts.collect_purchase_months(
        facts.fact_rows(get_incremental_sales(staging, batch))
    )
    if months:
        period = Period(
            Period.month(*divmod(months[0], 100)).first,
            Period.month(*divmod(months[-1], 100)).last,
        )
        sales_df = StagedStar(staging.arrivals(before=batch.before)).sales(period)
        restated = sales_df.where(month_key("full_date").isin(months))
        table = warehouse.fact_table.create()
        table.replace_partitions(
            facts.numbered_fact_rows(restated, next_fact_id(warehouse))
        )
    return months


def get_load_history(warehouse: Warehouse, batch_numbers: Sequence[int]) -> DataFrame:
    """Return the added and cumulative row counts of each warehouse table for each of the given batches."""
    load_no = zero_if_null(LOAD_NO)
    batch_counts = array(
        *[
            struct(
                lit(number).alias("batch_no"),
                count_if(load_no == number).alias("rows_added"),
                count_if(load_no <= number).alias("rows_total"),
            )
            for number in batch_numbers
        ]
    )
    history = union_by_name(
        table.read_with_load_no().agg(
            lit(table.name).alias("table_name"), batch_counts.alias("batches")
        )
        for table in warehouse.tables.values()
    )
    return history.select("table_name", inline("batches")).select(
        "batch_no", "table_name", "rows_added", "rows_total"
    )
