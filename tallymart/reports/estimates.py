"""Approximate reports on large fact tables, using fixed-size sketches and sampling."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    unix_date,
    when,
    xxhash64,
)

from tallymart.functions.calendar import Period, year_and_quarter
from tallymart.functions.measures import count_distinct_orders, money_sum, zero_if_null
from tallymart.operators.frames import create_local_dataframe
from tallymart.reports.buyers import BUYER_KEY, with_buyer_id
from tallymart.schemas import TOTAL_DECIMAL
from tallymart.warehouse.star import Star

# 2^14 buckets: a sketch takes at most 16 KiB and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _hll_sketch(col_name: str) -> Column:
    # Hash the values first: hll_sketch_agg skips empty strings, which are valid IDs here.
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), HLL_LG_CONFIG_K
    )


def quarterly_counts(star: Star) -> DataFrame:
    """Return exact units and approximate distinct counts of orders, customers and products per quarter."""
    id_cols = {
        "approx_orders": "order_id",
        "approx_customers": "customer_key",
        "approx_products": "product_key",
    }
    estimates = [
        hll_sketch_estimate(_hll_sketch(column)).alias(name)
        for name, column in id_cols.items()
    ]
    return (
        star.sales()
        .groupBy(*year_and_quarter("full_date"))
        .agg(count("*").alias("units"), *estimates)
    )


def daily_buyer_sketches(star: Star) -> DataFrame:
    """Build one mergeable HyperLogLog sketch of buyers per day."""
    return (
        with_buyer_id(star.order_sales(), star)
        .groupBy("full_date")
        .agg(_hll_sketch(BUYER_KEY).alias("buyers"))
    )


def estimate_trailing_buyers(
    sketches: DataFrame, days_back: Sequence[int] = (0, 7, 30, 90)
) -> DataFrame:
    """Estimate distinct buyers over each day and the prior ``days_back`` days from :func:`daily_buyer_sketches`."""
    # Merging sketches is expensive, so parallelize it by partitioning dates into blocks longer than any lookback.
    # Each day is replicated into the next block so that windows crossing a block boundary are complete.
    epoch_day = unix_date("full_date")
    block_id = floor(epoch_day / (max(days_back) + 1))
    block_window = Window.partitionBy("block").orderBy(epoch_day)
    estimates = [
        hll_sketch_estimate(
            hll_union_agg("buyers").over(block_window.rangeBetween(-days, 0))
        )
        for days in days_back
    ]
    return (
        sketches.withColumn("block", explode(array(block_id, block_id + 1)))
        .withColumn("periods", map_from_arrays(lit(list(days_back)), array(*estimates)))
        .where(col("block") == block_id)
        .select(
            col("full_date").alias("as_of"),
            explode("periods").alias("days_back", "approx_buyers"),
        )
    )


def order_value_quantiles(
    star: Star, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per quarter. Results are actual order values, not interpolated."""
    order_values = (
        star.order_sales()
        .where(col("revenue").isNotNull())
        .groupBy("order_id", *year_and_quarter("full_date"))
        .agg(money_sum().alias("value"))
    )
    quantiles = percentile_approx(
        "value", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    return order_values.groupBy("year", "quarter").agg(
        count("*").alias("valued_orders"),
        *[
            quantiles[index].alias(f"p{percent}")
            for index, percent in enumerate(percentiles)
        ],
    )


def find_frequent_products(items: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return the products whose share of all item rows is at least ``min_support``.

    A fixed-size frequent-items sketch finds candidates, with no false negatives above half that threshold. A second
    pass counts only the candidates, so the long tail of the catalogue is never shuffled.
    """
    units = items.select(col("product_id").alias("product_key")).where(
        col("product_key").isNotNull()
    )
    candidates = units.freqItems(["product_key"], min_support / 2).select(
        explode("product_key_freqItems").alias("candidate")
    )
    # At most 2 / min_support candidates are broadcast and ranked; all other products fall into the null group.
    counts = (
        units.join(
            broadcast(candidates), col("product_key") == col("candidate"), "left"
        )
        .groupBy(col("candidate").alias("product_key"))
        .agg(count("*").alias("approx_units"))
        .withColumn("total_units", F.sum("approx_units").over(Window.partitionBy()))
    )
    return counts.where(
        col("product_key").isNotNull()
        & (col("approx_units") / col("total_units") >= min_support)
    )


def sample_orders(star: Star, sampling_factor: int = 10) -> DataFrame:
    """Return all sales for one in ``sampling_factor`` orders, sampled deterministically by order ID hash."""
    return star.sales().where(pmod(xxhash64("order_id"), lit(sampling_factor)) == 0)


def estimate_yearly_totals(
    star: Star, sample: DataFrame, sampling_factor: int = 10
) -> DataFrame:
    """Extrapolate yearly orders and revenue from :func:`sample_orders`. Years missing from the sample report 0."""
    estimated = sample.groupBy(F.year("full_date").alias("year")).agg(
        (count_distinct_orders() * sampling_factor).alias("estimated_orders"),
        (zero_if_null(money_sum()) * sampling_factor)
        .cast(TOTAL_DECIMAL)
        .alias("estimated_revenue"),
    )
    # The full sales table is queried only for years with orders but no sampled sales, and those have few orders.
    unsampled_years = (
        star.dim_date()
        .select("year")
        .subtract(sample.select(F.year("full_date")))
        .collect()
    )
    zero_rows = [
        (year, 0, Decimal(0))
        for (year,) in unsampled_years
        if not star.sales(Period.year(year)).isEmpty()
    ]
    return estimated.union(
        create_local_dataframe(sample.sparkSession, zero_rows, estimated.schema)
    )
