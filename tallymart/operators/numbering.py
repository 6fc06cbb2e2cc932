"""Surrogate keys without gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallymart.session import materialize

# Number of low bits in which monotonically_increasing_id stores a row's position within its partition.
_POSITION_BITS = 33


def add_sequential_ids(df: DataFrame, id_col: str, start: int = 1) -> DataFrame:
    """Prepend ``id_col``, a column of unique, consecutive IDs beginning at ``start``.

    Rows are neither sorted nor shuffled: each partition is offset by the row count of the preceding partitions.
    The input is checkpointed first, so a task retried after executor loss assigns the same IDs.
    """
    indexed_df = materialize(df).select(
        "*",
        spark_partition_id().alias("_partition"),
        monotonically_increasing_id()
        .bitwiseAND((1 << _POSITION_BITS) - 1)
        .alias("_position"),
    )
    # One row per partition, which keeps both the unpartitioned window and the broadcast small.
    partition_counts = indexed_df.groupBy("_partition").count()
    preceding_count = F.sum("count").over(Window.orderBy("_partition")) - col("count")
    offsets = partition_counts.select(
        "_partition", (preceding_count + start).alias("_offset")
    )
    joined_df = indexed_df.join(broadcast(offsets), "_partition")
    return joined_df.select(
        (col("_offset") + col("_position")).alias(id_col), *df.columns
    )
