"""Small helpers for building and shaping DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Enough narrow rows per task to amortize the task startup overhead.
ROWS_PER_TASK = 250_000


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of job metadata, such as a file listing or step results.

    Converting through Arrow produces a local relation, so the planner knows its size and no Python worker is needed.
    """
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def quote_identifier(name: str) -> str:
    """Quote a column or table name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def coalesce_by_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce ``df`` to the partitions needed for up to ``row_count`` rows, for use in iterative jobs."""
    return df.coalesce(1 + row_count // ROWS_PER_TASK)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name, in schema order, and cast them to the declared types."""
    return df.select(
        *[col(quote_identifier(field.name)).cast(field.dataType) for field in schema]
    )


def preview(
    df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return the first ``n`` rows, sorted by ``order_by`` (default: all columns) for a deterministic preview."""
    return df.orderBy(
        *[asc_nulls_last(quote_identifier(name)) for name in order_by or df.columns]
    ).limit(n)
