"""Predict the delivery delay risk of new orders, so that the monitor can warn before they are late."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, log1p

from tallymart.defaults import AS_OF, DELAY_DAYS
from tallymart.functions.calendar import timestamp_ntz_literal, weekday_name
from tallymart.models.shipping import (
    build_feature_stages,
    is_local,
    with_destination,
    with_origin_and_weight,
)
from tallymart.operators.frames import create_local_dataframe
from tallymart.reports.logistics import delivery_days
from tallymart.schemas import INT, columns
from tallymart.session import materialize
from tallymart.sources.staging import Staging

CATEGORICAL_FEATURES = ("customer_state", "weekday")
NUMERIC_FEATURES = ("local_share", "remote_share", "all_local", "log_kg")


def build_order_features(staging: Staging, delay_days: int = DELAY_DAYS) -> DataFrame:
    """Build purchase-time features and the ``is_delayed`` label per order, excluding undated and duplicated orders."""
    order_columns = [
        "customer_id",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
    ]
    valid_orders = (
        staging.orders.groupBy("order_id")
        .agg(
            count("*").alias("copies"),
            *[F.max(name).alias(name) for name in order_columns]
        )
        .where(col("copies") == 1)
        .dropna(subset=["order_id", "order_purchase_timestamp"])
    )
    shipments = (
        with_origin_and_weight(
            staging.items.select("order_id", "product_id", "seller_id"), staging
        )
        .groupBy("order_id", "seller_state")
        .agg(F.sum("billed_kg").alias("billed_kg"))
    )
    return (
        with_destination(valid_orders, staging)
        .join(shipments, "order_id", "left")
        .groupBy(
            "order_id",
            "customer_state",
            "order_purchase_timestamp",
            "order_delivered_customer_date",
        )
        .agg(
            avg(is_local().cast("double")).alias("local_share"),
            avg((~is_local()).cast("double")).alias("remote_share"),
            F.min(is_local().cast("double")).alias("all_local"),
            log1p(F.sum("billed_kg")).alias("log_kg"),
        )
        .withColumns(
            {
                "weekday": weekday_name("order_purchase_timestamp"),
                "is_delayed": delivery_days() > delay_days,
            }
        )
    )


def train(features: DataFrame, model_path: str, as_of: date = AS_OF) -> None:
    """Fit a logistic regression on the orders both purchased and delivered before ``as_of``, and save it."""
    completed_at = greatest("order_purchase_timestamp", "order_delivered_customer_date")
    labelled = features.where(
        col("is_delayed").isNotNull() & (completed_at < timestamp_ntz_literal(as_of))
    )
    # One featureless example per class acts as a prior, so the model predicts 0.5 when there is no history.
    prior = create_local_dataframe(
        features.sparkSession, [(0,), (1,)], columns(label=INT)
    )
    train_df = labelled.withColumn("label", col("is_delayed").cast(INT)).unionByName(
        prior, allowMissingColumns=True
    )
    pipeline = Pipeline(
        stages=[
            *build_feature_stages(CATEGORICAL_FEATURES, NUMERIC_FEATURES),
            LogisticRegression(regParam=0.001, maxIter=20),
        ]
    )
    pipeline.fit(train_df.fillna(0, list(NUMERIC_FEATURES))).save(model_path)


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Predict each order's delay ``risk`` with the saved model, alongside the actual outcome where known."""
    scored = PipelineModel.load(model_path).transform(
        features.fillna(0, list(NUMERIC_FEATURES))
    )
    return scored.select(
        "order_id", "is_delayed", vector_to_array(col("probability"))[1].alias("risk")
    )


def train_and_score(
    staging: Staging, model_path: str, as_of: date = AS_OF
) -> DataFrame:
    """Train on data before ``as_of``, save to ``model_path`` (which must not exist), and score all orders since."""
    features = materialize(build_order_features(staging))
    train(features, model_path, as_of)
    return score(
        features.where(col("order_purchase_timestamp") >= timestamp_ntz_literal(as_of)),
        model_path,
    )
