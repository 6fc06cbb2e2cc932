"""Imputation of item freight values and product categories that are missing from staging."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expm1,
    greatest,
    least,
    lit,
    ln,
    log1p,
    sort_array,
    struct,
    transform,
    var_pop,
)

from tallymart.defaults import LOAD_CUTOFF
from tallymart.functions.measures import zero_if_null
from tallymart.models.shipping import (
    build_feature_stages,
    is_local,
    with_destination,
    with_origin_and_weight,
)
from tallymart.operators.joins import lookup_join
from tallymart.session import materialize
from tallymart.sources.staging import Staging, received_between
from tallymart.warehouse import dimensions

MEASURE_COLUMNS = ("weight_g", "length_cm", "height_cm", "width_cm")

# Variance floor for log-transformed measures, to avoid division by zero when training products are identical.
MIN_VARIANCE = 1e-4


def impute_freight(staging: Staging, cutoff: datetime = LOAD_CUTOFF) -> DataFrame:
    """Predict freight for items where it is missing and, for validation, for all items received since ``cutoff``.

    Tariffs multiply a price per weight by a factor for the route, so the model is linear in log freight.
    """
    customers = staging.orders.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id")
    )
    destinations = with_destination(customers, staging).select(
        "order_id", "customer_state"
    )
    log_kg = zero_if_null(log1p("billed_kg"))
    features = {
        "log_kg": log_kg,
        "log_kg_squared": log_kg * log_kg,
        "weight_unknown": col("billed_kg").isNull().cast("double"),
    }
    output_columns = ["order_id", "item_no", "product_id", "freight_value"]
    items = materialize(
        with_origin_and_weight(
            lookup_join(staging.items, destinations, "order_id"), staging
        )
        .withColumns({**features, "is_local": is_local()})
        .withColumn(
            "trains", received_between(before=cutoff) & col("freight_value").isNotNull()
        )
        .select(*output_columns, "customer_state", "is_local", *features, "trains")
    )
    train_df = items.where("trains").withColumn(
        "label", log1p(greatest("freight_value", lit(0)))
    )
    inference_df = items.where(~col("trains"))

    max_label = train_df.agg(F.max("label")).first()[0]
    if max_label is None:
        return inference_df.select(*output_columns, lit(0.0).alias("predicted_freight"))
    stages = [
        *build_feature_stages(["customer_state", "is_local"], list(features)),
        LinearRegression(regParam=1e-4),
    ]
    # Clip predictions to the training range so that an outlier weight cannot produce an extreme price.
    log_freight = least(greatest("prediction", lit(0.0)), lit(max_label))
    predictions = Pipeline(stages=stages).fit(train_df).transform(inference_df)
    return predictions.select(
        *output_columns, expm1(log_freight).alias("predicted_freight")
    )


def impute_category(staging: Staging, cutoff: datetime = LOAD_CUTOFF) -> DataFrame:
    """Predict a category for products without a translated one and, for validation, for all since ``cutoff``.

    Uses Gaussian naive Bayes on the log-transformed measures. Each measure's variance is pooled across categories to
    avoid overfitting small ones. Missing measures are omitted from a product's likelihood.
    """
    products = materialize(
        dimensions.with_english_category(
            dimensions.build_product_rows(staging.products), staging.translation
        ).select(
            "product_key",
            "category_name",
            (
                col("category_name_english").isNotNull()
                & received_between(before=cutoff)
            ).alias("trains"),
            *[ln(name).alias(name) for name in MEASURE_COLUMNS],
        )
    )
    category_stats = (
        products.where("trains")
        .groupBy("category_name")
        .agg(
            count("*").alias("products"),
            struct(*[avg(name).alias(name) for name in MEASURE_COLUMNS]).alias("mean"),
            struct(*[var_pop(name).alias(name) for name in MEASURE_COLUMNS]).alias(
                "variance"
            ),
        )
    )

    def pool_statistic(stat: str) -> Column:
        weight = col("products")
        return struct(
            *[
                (F.sum(col(stat)[name] * weight) / F.sum(weight)).alias(name)
                for name in MEASURE_COLUMNS
            ]
        )

    # The model is one row with an entry per translated category.
    model = category_stats.agg(
        struct(
            sort_array(collect_list(struct("category_name", "products", "mean"))).alias(
                "categories"
            ),
            pool_statistic("mean").alias("mean"),
            pool_statistic("variance").alias("variance"),
        )
    ).scalar()

    def negative_log_posterior(category: Column) -> Column:
        total = -ln(category["products"])
        for name in MEASURE_COLUMNS:
            distance = col(name) - coalesce(
                category["mean"][name], f"model.mean.{name}"
            )
            total += zero_if_null(
                distance**2
                / (2 * greatest(f"model.variance.{name}", lit(MIN_VARIANCE)))
            )
        return struct(total.alias("misfit"), category["category_name"].alias("name"))

    prediction = array_min(transform("model.categories", negative_log_posterior))[
        "name"
    ].alias("predicted_category")
    return (
        products.where(~col("trains"))
        .withColumn("model", model)
        .select("product_key", "category_name", prediction)
    )
