"""Customer and seller counts by location, computed from the raw staging rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, count, desc


def top_n_by_count(
    df: DataFrame, keys: Sequence[str], count_col: str, n: int
) -> DataFrame:
    """Return the top ``n`` groups by row count, breaking ties by ``keys`` for a deterministic result."""
    counts = df.groupBy(*keys).agg(count("*").alias(count_col))
    return counts.orderBy(desc(count_col), *map(asc_nulls_last, keys)).limit(n)


def top_customer_states(customers: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` states by customer row count."""
    return top_n_by_count(customers, ["customer_state"], "customer_count", n)


def top_seller_cities(sellers: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` cities by seller row count. Same-named cities in different states count separately."""
    return top_n_by_count(sellers, ["seller_city", "seller_state"], "seller_count", n)
