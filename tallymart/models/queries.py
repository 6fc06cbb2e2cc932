"""Query entry points that run the models on the staging tables in ``data_dir``, trained to the default as-of date."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.models.delay_risk import train_and_score
from tallymart.models.demand import forecast_demand
from tallymart.models.imputation import impute_category, impute_freight
from tallymart.models.recommendations import recommend_products
from tallymart.models.segments import segment_buyers
from tallymart.session import create_scratch_dir
from tallymart.sources.staging import Staging
from tallymart.warehouse.star import StagedStar


def delay_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new order's risk of taking more than ten days, saving the model to a scratch directory."""
    return train_and_score(
        Staging.from_parquet(spark, data_dir),
        f"{create_scratch_dir(spark, 'models')}/delay_risk",
    )


def freight_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict freight for items that are new or have no freight value."""
    return impute_freight(Staging.from_parquet(spark, data_dir))


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for products that are new or have no translated category."""
    return impute_category(Staging.from_parquet(spark, data_dir))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's forecast and actual daily units over the next four weeks."""
    return forecast_demand(StagedStar.from_parquet(spark, data_dir))


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to one of five segments."""
    return segment_buyers(StagedStar.from_parquet(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products to each buyer, excluding those already purchased."""
    return recommend_products(StagedStar.from_parquet(spark, data_dir))
