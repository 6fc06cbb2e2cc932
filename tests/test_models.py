"""Tests for model accuracy on a time-based holdout and prediction coverage of all rows, including edge cases."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import islice

import numpy as np
import pytest

from tallymart import StagedStar, Staging
from tallymart.defaults import AS_OF
from tallymart.models import queries
from tallymart.models.demand import forecast_demand
from tallymart.session import session_settings
from tests.awkward_tables import write_tables
from tests.support import (
    query_duckdb,
    assert_same_rows,
    data_dir,
    get_final_plan,
    lines,
)


@pytest.fixture
def large_tables():
    return data_dir("sf0.1")


def purchases(folder, condition):
    products_by_buyer = defaultdict(set)
    statement = f"SELECT customer_unique_id, product_key FROM buyer_sales WHERE product_key IS NOT NULL AND {condition}"
    for buyer, product in query_duckdb(folder, statement):
        products_by_buyer[buyer].add(product)
    return products_by_buyer


def recommendations(spark, folder):
    recs_by_buyer = defaultdict(list)
    for buyer, rank, product in sorted(
        queries.product_recommendations(spark, folder).collect()
    ):
        recs_by_buyer[buyer].append(product)
        assert rank == len(recs_by_buyer[buyer])
    return recs_by_buyer


def test_delay_risk_scores_all_new_orders_and_ranks_delayed_orders_higher(
    spark, tables, sample_tables
):
    predictions = queries.delay_risk_model(spark, tables).collect()
    expected_sql = """
        SELECT order_id, order_delivered_customer_date::DATE - order_purchase_timestamp::DATE > 10 FROM stg_orders
        QUALIFY count(order_id) OVER (PARTITION BY order_id) = 1 AND order_purchase_timestamp >= DATE '2018-05-01'
    """
    assert_same_rows(
        [row[:2] for row in predictions], query_duckdb(tables, expected_sql)
    )
    assert all(0 <= row.risk <= 1 for row in predictions)
    if tables == sample_tables:
        delayed, on_time = (
            np.array([row.risk for row in predictions if row.is_delayed is label])
            for label in (True, False)
        )
        assert np.greater.outer(delayed, on_time).mean() >= 0.75


def test_freight_imputation_covers_non_training_items_and_beats_median_baseline(
    spark, tables, sample_tables
):
    predictions = queries.freight_imputation(spark, tables).collect()
    train_filter = "received_at < DATE '2018-05-01' AND freight_value IS NOT NULL"
    expected = query_duckdb(
        tables,
        f"SELECT order_id, item_no, product_id, freight_value FROM stg_items WHERE NOT ({train_filter})",
    )
    assert_same_rows([row[:4] for row in predictions], expected)
    assert all(0 <= row.predicted_freight < 1e8 for row in predictions)
    if tables == sample_tables:
        [(median,)] = query_duckdb(
            tables,
            f"SELECT median(freight_value)::DOUBLE FROM stg_items WHERE {train_filter}",
        )
        actual, predicted = np.array(
            [row[3:] for row in predictions if row.freight_value is not None], float
        ).T
        assert np.abs(predicted - actual).mean() <= 0.7 * np.abs(median - actual).mean()


def test_category_imputation_assigns_known_labels_and_meets_accuracy_threshold(
    spark, tables, sample_tables
):
    predictions = queries.category_imputation(spark, tables).collect()
    products = query_duckdb(
        tables,
        """
        SELECT product_key, category_name, category_name_english IS NOT NULL, min_by(received_at, row_no)::DATE
        FROM products JOIN stg_products ON product_id = product_key GROUP BY ALL
        """,
    )
    labelled_keys = {key for key, _, is_labelled, _ in products if is_labelled}
    train_labels = {
        key: category
        for key, category, _, day in products
        if key in labelled_keys and day < AS_OF
    }
    assert_same_rows(
        [row[:2] for row in predictions],
        [row[:2] for row in products if row[0] not in train_labels],
    )
    assert {row.predicted_category for row in predictions} <= set(train_labels.values())
    if tables == sample_tables:
        assert (
            np.mean(
                [
                    predicted == actual
                    for key, actual, predicted in predictions
                    if key in labelled_keys
                ]
            )
            >= 0.4
        )


def test_forecast_beats_zero_and_seasonal_naive_baselines_without_data_leakage(
    spark, large_tables
):
    forecast = queries.category_demand_forecast(spark, large_tables).collect()
    units = Counter(
        query_duckdb(
            large_tables,
            "SELECT category_name, full_date FROM sales JOIN products USING (product_key)",
        )
    )
    categories = {
        category for category, day in units if category is not None and day <= AS_OF
    }
    forecast_keys = [
        (category, AS_OF + timedelta(horizon))
        for category in categories
        for horizon in range(1, 29)
    ]
    assert_same_rows(
        [row[:3] for row in forecast], [(*key, units[key]) for key in forecast_keys]
    )

    def sum_squared_errors(predict):
        return sum((predict(row) - row.actual_units) ** 2 for row in forecast)

    def predict_seasonal_naive(row):
        return units[
            row.category_name, AS_OF - timedelta((AS_OF - row.full_date).days % 7)
        ]

    assert sum_squared_errors(lambda row: row.forecast_units) < min(
        sum_squared_errors(predict_seasonal_naive), sum_squared_errors(lambda row: 0)
    )

    staging = Staging.from_parquet(spark, large_tables)
    past_orders_df = staging.orders.where(
        "order_purchase_timestamp < TIMESTAMP_NTZ '2018-05-02'"
    )
    past_star = StagedStar(
        Staging.of(
            stg_orders=past_orders_df,
            stg_items=staging.items,
            stg_products=staging.products,
        )
    )
    assert_same_rows(
        forecast_demand(past_star).collect(),
        [(*row[:2], 0, row.forecast_units) for row in forecast],
    )


def test_segments_have_low_variance_and_group_buyers_with_identical_features(
    spark, tables
):
    assignments = queries.buyer_segments(spark, tables).collect()
    expected_sql = """
        SELECT customer_unique_id, DATE '2018-05-01' - max(full_date), count(DISTINCT order_id), sum(ifnull(revenue, 0))
        FROM buyer_sales WHERE full_date <= DATE '2018-05-01' GROUP BY ALL
    """
    assert_same_rows(
        [row[:4] for row in assignments], query_duckdb(tables, expected_sql)
    )
    assert len({row[1:] for row in assignments}) == len(
        {row[1:4] for row in assignments}
    )

    recency, frequency, revenue, segments = np.array(
        [row[1:] for row in assignments], float
    ).T
    features = np.column_stack([recency, np.log(frequency), np.log1p(revenue.clip(0))])
    features /= features.std(axis=0)
    assert set(segments) == set(range(5))
    within_cluster_variance = sum(
        features[segments == i].var(axis=0).sum() * (segments == i).mean()
        for i in range(5)
    )
    assert within_cluster_variance <= 0.4 * features.var(axis=0).sum()


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_tables):
    train, holdout = (
        purchases(large_tables, f"full_date {operator} DATE '2018-05-01'")
        for operator in ("<", ">=")
    )
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recs_by_buyer = recommendations(spark, large_tables)

    def count_hits(recommend):
        return sum(not holdout[buyer].isdisjoint(recommend(buyer)) for buyer in train)

    assert count_hits(recs_by_buyer.get) > count_hits(
        lambda buyer: islice((p for p in popular_products if p not in train[buyer]), 10)
    )


def test_recommends_ten_unpurchased_products_per_buyer_or_all_available(
    spark, awkward_tables
):
    train = purchases(awkward_tables, "full_date < DATE '2018-05-01'")
    catalogue = set().union(*train.values())
    recs_by_buyer = recommendations(spark, awkward_tables)
    assert set(recs_by_buyer) <= set(train)
    for buyer, purchased in train.items():
        assert set(recs_by_buyer[buyer]) <= catalogue - purchased
        assert (
            len(recs_by_buyer[buyer])
            == len(set(recs_by_buyer[buyer]))
            == min(10, len(catalogue - purchased))
        )


def test_vote_ranking_avoids_shuffle_and_is_independent_of_partitioning(
    spark, awkward_tables, monkeypatch
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        recs_df = queries.product_recommendations(spark, awkward_tables)
        ranking_plan, generate_node, _ = (
            get_final_plan(recs_df)
            .partition("Window [")[2]
            .partition("Generate inline")
        )
        expected = sorted(recs_df.collect())
    assert generate_node and "Exchange" not in ranking_plan
    monkeypatch.setattr("tallymart.models.recommendations._VOTES_PER_TASK", 100)
    assert (
        sorted(queries.product_recommendations(spark, awkward_tables).collect())
        == expected
    )


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.delay_risk_model, ["o1,,0.5"]),
        (queries.freight_imputation, ["o1,,p1,,0.0"]),
        (queries.category_imputation, ["p1,,"]),
        (queries.category_demand_forecast, []),
        (queries.buyer_segments, []),
        (queries.product_recommendations, []),
    ],
)
def test_models_handle_empty_training_data(spark, tmp_path, query, expected):
    after_cutoff = datetime(2019, 1, 1)
    row = {
        "row_no": 1,
        "order_id": "o1",
        "product_id": "p1",
        "order_purchase_timestamp": after_cutoff,
        "received_at": after_cutoff,
    }
    folder = write_tables(
        tmp_path, {"stg_orders": [row], "stg_items": [row], "stg_products": [row]}
    )
    assert lines(query(spark, folder)) == expected
