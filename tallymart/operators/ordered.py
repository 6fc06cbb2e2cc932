"""Running totals, lag and lead for groups that are too large for one task.

A standard window processes each group in a single task. Here, rows are range-partitioned by group keys and sort
order into evenly sized buckets, so a skewed group spans many buckets. The window runs within each bucket, and
values that cross a bucket boundary are joined back from a carry-in table. A boundary splits at most one group, so
that table has at most one row per bucket and is safe to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    last,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tallymart.functions.measures import zero_if_null
from tallymart.session import materialize

_RANGE_BUCKET = "_slice"
_CARRY_IN = "_carry"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted ascending by ``order``, which must be unique within a group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition ``df`` into buckets. With no keys, all rows form one group.

        The result is checkpointed because range bounds are sampled and could change on recomputation.
        """
        bucketed_df = df.repartitionByRange(*keys, *order).withColumn(
            _RANGE_BUCKET, spark_partition_id()
        )
        return cls(materialize(bucketed_df), keys, order)

    def rows(self) -> DataFrame:
        """Return the DataFrame with the columns added so far, without the internal bucket column."""
        return self.sliced.drop(_RANGE_BUCKET)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows by ``condition``, preserving their bucket assignments."""
        return replace(self, sliced=materialize(self.sliced.where(condition)))

    def with_running_total(self, name: str, value: Column) -> "OrderedGroups":
        """Add the per-group cumulative sum of the non-null ``value``, including the current row."""
        preceding_buckets = (
            Window.partitionBy(*self.keys)
            .orderBy(_RANGE_BUCKET)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_in_df = (
            self.sliced.groupBy(_RANGE_BUCKET, *self.keys)
            .agg(F.sum(value).alias(_CARRY_IN))
            .withColumn(_CARRY_IN, F.sum(_CARRY_IN).over(preceding_buckets))
            .where(col(_CARRY_IN).isNotNull())
        )
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._with_column(
            name,
            F.sum(value).over(running_window) + zero_if_null(_CARRY_IN),
            carry_in_df,
        )

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add ``value`` from the previous row (lag), or null for the first row of a group."""
        return self._with_neighbour(name, value, rows_back=1)

    def with_next(self, name: str, value: Column) -> "OrderedGroups":
        """Add ``value`` from the next row (lead), or null for the last row of a group."""
        return self._with_neighbour(name, value, rows_back=-1)

    def with_last_known(self, name: str, value: Column) -> "OrderedGroups":
        """Add ``value`` forward-filled within each group. Rows with a null value may tie in the sort order."""
        preceding_buckets = (
            Window.partitionBy(*self.keys)
            .orderBy(_RANGE_BUCKET)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_in_df = (
            self.sliced.groupBy(_RANGE_BUCKET, *self.keys)
            .agg(
                max_by(value, when(value.isNotNull(), struct(*self.order))).alias(
                    _CARRY_IN
                )
            )
            .withColumn(
                _CARRY_IN, last(_CARRY_IN, ignorenulls=True).over(preceding_buckets)
            )
            .where(col(_CARRY_IN).isNotNull())
        )
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._with_column(
            name,
            coalesce(last(value, ignorenulls=True).over(running_window), _CARRY_IN),
            carry_in_df,
        )

    def _with_neighbour(
        self, name: str, value: Column, rows_back: int
    ) -> "OrderedGroups":
        # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
        wrapped_value = struct(value.alias("value"))
        boundary_agg = max_by if rows_back > 0 else min_by
        boundary_row = boundary_agg(
            struct(*self.keys, wrapped_value.alias(_CARRY_IN)),
            struct(*self.keys, *self.order),
        )
        carry_in_df = (
            self.sliced.groupBy(_RANGE_BUCKET)
            .agg(boundary_row.alias("edge"))
            .withColumn(
                "edge", lag("edge", rows_back).over(Window.orderBy(_RANGE_BUCKET))
            )
            .select(_RANGE_BUCKET, "edge.*")
        )
        neighbour = coalesce(
            lag(wrapped_value, rows_back).over(self._within_slice()), _CARRY_IN
        )
        return self._with_column(name, neighbour["value"], carry_in_df)

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(_RANGE_BUCKET, *self.keys).orderBy(*self.order)

    def _with_column(
        self, name: str, column: Column, carry_in_df: DataFrame
    ) -> "OrderedGroups":
        joined_df = self.sliced.join(
            broadcast(carry_in_df), [_RANGE_BUCKET, *self.keys], "left"
        )
        return replace(self, sliced=joined_df.withColumn(name, column).drop(_CARRY_IN))
