"""Join helpers that handle key skew and avoid shuffling a large table when only a few keys are needed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    greatest,
    octet_length,
)

from tallymart.session import materialize

# Package-wide broadcast size limit for data that grows with the input.
MAX_BROADCAST_BYTES = 32 << 20

# A key is considered hot if it accounts for at least this fraction of all rows.
HOT_KEY_FRACTION = 0.001

# Per-row overhead: the null bitmap plus the offset and padding of a string.
_ROW_OVERHEAD_BYTES = 24


def fits_broadcast(df: DataFrame) -> bool:
    """Measure whether ``df`` is small enough to broadcast, scanning its rows once without shuffling them."""
    row_text = concat_ws("", *[col(name).cast("string") for name in df.columns])
    size_bytes = df.agg(F.sum(octet_length(row_text) + _ROW_OVERHEAD_BYTES)).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of ``df`` is within the limit; otherwise leave it to a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


def _is_estimated_large(df: DataFrame) -> bool:
    """Return whether the planner's size estimate exceeds the broadcast limit.

    The estimate is free but ignores filters, so it only decides whether measuring is worth the cost.
    """
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        > MAX_BROADCAST_BYTES
    )


def prefilter(df: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Prefilter a large ``df`` before a join with ``filter_df`` that discards the unmatched rows of ``df``.

    If the keys of ``filter_df`` can be broadcast, a semi-join drops unmatched rows at the scan, before any shuffle.
    Otherwise ``df`` is returned unchanged and the join shuffles it. The join result is the same either way.
    """
    keys = filter_df.select(key)
    return (
        df.join(broadcast(keys), key, "left_semi")
        if _is_estimated_large(df) and fits_broadcast(keys)
        else df
    )


def prefilter_for_aggregate(df: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Like :func:`prefilter`, but also filter small tables, which pays off when aggregating before the join."""
    return (
        prefilter(df, filter_df, key)
        if _is_estimated_large(df)
        else df.join(filter_df.select(key), key, "left_semi")
    )


def prepare_for_skew_join(dim_df: DataFrame, key: str) -> DataFrame:
    """Return the same rows in a form that lets adaptive query execution (AQE) split a skewed join on ``key``.

    AQE splits a join only if both sides come directly from a shuffle. A dimension that was just aggregated by ``key``
    is already partitioned by it and would skip that shuffle, leaving the hot key in one task. Wrapping the key in
    a no-op expression hides the partitioning from the planner. Small dimensions are still broadcast.
    """
    return dim_df.withColumn(key, greatest(key, key))


def lookup_join(
    df: DataFrame, dim_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, to a dimension with one row per key."""
    return df.join(prepare_for_skew_join(dim_df, key), key, how)


def lookup_join_with_hot_keys(df: DataFrame, dim_df: DataFrame, key: str) -> DataFrame:
    """Like an inner :func:`lookup_join`, but handle hot keys explicitly, at the cost of two extra scans.

    AQE cannot split the output of a single map task. Here, rows with hot keys are not shuffled at all:
    the dimension rows for those keys, at most ``1 / HOT_KEY_FRACTION`` of them, are broadcast.
    """
    if fits_broadcast(dim_df):
        return df.join(broadcast(dim_df), key)
    hot_keys = broadcast(
        materialize(
            df.freqItems([key], HOT_KEY_FRACTION).select(
                explode(f"{key}_freqItems").alias(key)
            )
        )
    )
    hot_joined_df = df.join(broadcast(dim_df.join(hot_keys, key, "left_semi")), key)
    return hot_joined_df.union(df.join(hot_keys, key, "left_anti").join(dim_df, key))


def selective_lookup_join(
    df: DataFrame, dim_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Prefilter a large dimension before :func:`lookup_join`. Use when ``df`` is likely to match few of its rows."""
    if _is_estimated_large(dim_df):
        df = materialize(df)
        dim_df = prefilter(dim_df, df, key)
    return lookup_join(df, dim_df, key, how)


def filter_new_rows(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return incoming rows whose key is not in ``stored``. For a small batch, stored keys are scanned, not shuffled."""
    existing_keys = stored.select(key)
    if _is_estimated_large(existing_keys):
        incoming = materialize(incoming)
        existing_keys = prefilter(existing_keys, incoming, key)
    return incoming.join(existing_keys, key, "left_anti")
