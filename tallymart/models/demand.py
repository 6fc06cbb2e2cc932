"""Daily demand forecasts per category, for restocking plans."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    get,
    lit,
    sequence,
    weekday,
)

from tallymart.defaults import AS_OF
from tallymart.functions.calendar import Period
from tallymart.functions.measures import zero_if_null
from tallymart.operators.joins import lookup_join
from tallymart.session import materialize
from tallymart.warehouse.star import Star


def forecast_demand(
    star: Star, as_of: date = AS_OF, horizon_days: int = 28, half_life_days: int = 28
) -> DataFrame:
    """Forecast each category's daily units after ``as_of``, alongside the actual units where known.

    A forecast is the category's exponentially weighted daily average, including days without sales, times a weekday
    factor. Small categories are too noisy to estimate their own weekly seasonality, so all share the same factors.
    """
    sales = lookup_join(
        star.sales(Period(last=as_of + timedelta(horizon_days))),
        star.product_categories(),
        "product_key",
    )
    daily_units = materialize(
        sales.where(col("category_name").isNotNull())
        .groupBy("category_name", "full_date")
        .agg(count("*").alias("units"))
    )
    as_of_date, units = lit(as_of), col("units")
    history = daily_units.where(col("full_date") <= as_of_date).withColumn(
        "age", datediff(as_of_date, "full_date")
    )

    decay = 0.5 ** (1 / half_life_days)
    total_weight = history.agg((1 - F.pow(decay, F.max("age") + 1)) / (1 - decay))
    weekday_factors = history.agg(
        array(
            *[
                7
                * F.sum(units * (weekday("full_date") == day).cast("int"))
                / F.sum(units)
                for day in range(7)
            ]
        )
    )
    return (
        history.groupBy("category_name")
        .agg(F.sum(units * F.pow(decay, "age")).alias("weighted_units"))
        .withColumn("level", col("weighted_units") / total_weight.scalar())
        .withColumn(
            "full_date",
            explode(
                sequence(date_add(as_of_date, 1), date_add(as_of_date, horizon_days))
            ),
        )
        .join(daily_units, ["category_name", "full_date"], "left")
        .select(
            "category_name",
            "full_date",
            zero_if_null(units).alias("actual_units"),
            (col("level") * get(weekday_factors.scalar(), weekday("full_date"))).alias(
                "forecast_units"
            ),
        )
    )
