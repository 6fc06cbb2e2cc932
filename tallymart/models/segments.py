"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    greatest,
    lit,
    ln,
    log1p,
    stddev_pop,
)

from tallymart.defaults import AS_OF
from tallymart.reports.buyers import buyer_activity
from tallymart.session import materialize, run_concurrently
from tallymart.warehouse.star import Star


def segment_buyers(
    star: Star, as_of: date = AS_OF, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Run k-means on recency, log orders and log revenue, scaled to unit variance. Segment 0 has the lowest spend.

    Outliers such as resellers can end up in a cluster of their own, so the lowest-cost of several runs is kept.
    """
    activity = materialize(buyer_activity(star, as_of))
    features = [
        col("recency_days"),
        ln("total_orders"),
        log1p(greatest("total_revenue", lit(0))),
    ]
    buyer_count, *stddevs = activity.agg(count("*"), *map(stddev_pop, features)).first()
    if not buyer_count:
        return activity.withColumn("segment", lit(0))
    scaled = array(
        *[feature / (stddev or 1.0) for feature, stddev in zip(features, stddevs)]
    )
    points = activity.withColumn("features", array_to_vector(scaled))

    estimators = [
        KMeans(k=num_segments, seed=seed, tol=0.01) for seed in range(num_runs)
    ]
    models = run_concurrently(
        points.sparkSession, lambda estimator: estimator.fit(points), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = best_model.clusterCenters()
    clusters_by_revenue = sorted(
        range(len(centroids)), key=lambda index: centroids[index][-1]
    )
    segment = array_position(lit(clusters_by_revenue), col("prediction")) - 1
    return best_model.transform(points).select(
        *activity.columns, segment.cast("int").alias("segment")
    )
