"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, min_by, row_number


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit in each map task before the shuffle (a partial window group limit, for ``n`` up to
    1000), so the reducer for a hot key receives only ``n`` rows per task rather than all rows for that key.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).where(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row by ``order_by`` for each non-null key. Unlike ``dropDuplicates``, this is deterministic."""
    return top_n_per_key(
        df.where(col(key).isNotNull()), [key], order_by, 1, "_rank"
    ).drop("_rank")


def min_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Like :func:`first_per_key`, but order by a single column that must be non-null and unique within each key.

    Unlike a window, an aggregate lets Spark push a semi-join on the key down to the scan.
    """
    agg_exprs = [
        min_by(name, order_col).alias(name) for name in df.columns if name != key
    ]
    return df.where(col(key).isNotNull()).groupBy(key).agg(*agg_exprs)
