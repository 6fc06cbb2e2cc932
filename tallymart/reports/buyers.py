"""Buyer reports. A buyer is a person or company with one or more customer accounts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    datediff,
    floor,
    lit,
    months_between,
    struct,
    trunc,
)

from tallymart.defaults import AS_OF
from tallymart.functions.calendar import Period, year_month
from tallymart.functions.measures import count_distinct_orders, money_sum, zero_if_null
from tallymart.operators.joins import lookup_join
from tallymart.operators.ordered import OrderedGroups
from tallymart.schemas import TOTAL_DECIMAL
from tallymart.session import materialize
from tallymart.warehouse.star import Star

BUYER_KEY = "customer_unique_id"


def with_buyer_id(sales_df: DataFrame, star: Star) -> DataFrame:
    """Add ``customer_unique_id`` to the given sales, dropping rows with no known buyer."""
    accounts = (
        star.dim_customer()
        .where(col(BUYER_KEY).isNotNull())
        .select("customer_key", BUYER_KEY)
    )
    return lookup_join(sales_df, accounts, "customer_key", "inner")


def cohort_retention(star: Star) -> DataFrame:
    """Return monthly active buyers, revenue and retention for each cohort, defined by first purchase month."""
    buyer_months = (
        with_buyer_id(star.order_sales(), star)
        .groupBy(BUYER_KEY, trunc("full_date", "month").alias("month"))
        .agg(money_sum().alias("revenue"))
        .withColumn("first_month", F.min("month").over(Window.partitionBy(BUYER_KEY)))
    )
    cohort_months = buyer_months.groupBy("first_month", "month").agg(
        count("*").alias("active_buyers"), money_sum().alias("total_revenue")
    )
    # Every buyer is active in the cohort's first month, so the cohort size is its maximum active buyer count.
    cohort_size = F.max("active_buyers").over(Window.partitionBy("first_month"))
    return cohort_months.select(
        year_month("first_month").alias("cohort"),
        months_between("month", "first_month").cast("int").alias("months_since"),
        cohort_size.alias("cohort_buyers"),
        "active_buyers",
        "total_revenue",
        (col("active_buyers") / cohort_size).alias("retention"),
    )


def buyer_activity(star: Star, as_of: date = AS_OF) -> DataFrame:
    """Return each buyer's recency in days, order count and revenue up to and including ``as_of``."""
    return (
        with_buyer_id(star.order_sales(Period(last=as_of)), star)
        .groupBy(BUYER_KEY)
        .agg(
            datediff(lit(as_of), F.max("full_date")).alias("recency_days"),
            count_distinct_orders().alias("total_orders"),
            zero_if_null(money_sum()).alias("total_revenue"),
        )
    )


def rfm_scores(star: Star, as_of: date = AS_OF, num_quantiles: int = 5) -> DataFrame:
    """Score buyers from 1 to ``num_quantiles`` on recency, frequency and monetary value (RFM).

    Scores are based on the fraction of buyers ranked lower, so ties get equal scores. To avoid sorting buyers,
    a few score thresholds are derived from each metric's cumulative histogram and every buyer is compared with them.
    """
    activity = materialize(buyer_activity(star, as_of))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("total_orders"),
        "m_score": col("total_revenue"),
    }
    histogram = (
        activity.select(
            *[
                metric.cast(TOTAL_DECIMAL).alias(name)
                for name, metric in metrics.items()
            ]
        )
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    cumulative = OrderedGroups.of(histogram, ["measure"], ["merit"]).with_running_total(
        "so_far", col("count")
    )
    lower_ranked_count = col("so_far") - col("count")
    thresholds = (
        cumulative.rows()
        .withColumn(
            "score",
            (
                floor(
                    lower_ranked_count
                    * num_quantiles
                    / activity.agg(count("*")).scalar()
                )
                + 1
            ).cast("int"),
        )
        .groupBy("measure", "score")
        .agg(F.min("merit").alias("lowest"))
        .agg(collect_list(struct("measure", "score", "lowest")))
    )

    def compute_score(name: str) -> Column:
        thresholds_met = F.filter(
            "steps",
            lambda threshold: (threshold["measure"] == name)
            & (threshold["lowest"] <= metrics[name]),
        )
        return array_max(thresholds_met["score"]).alias(name)

    return activity.withColumn("steps", thresholds.scalar()).select(
        *activity.columns, *map(compute_score, metrics)
    )
