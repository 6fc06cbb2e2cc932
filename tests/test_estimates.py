"""Tests that estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from math import sqrt

import pytest

from tallymart import StagedStar, Staging
from tallymart.reports import estimates, queries
from tests.support import query_duckdb, data_dir, sorted_lines, make_staging


@pytest.fixture(params=["large", "awkward"])
def tables(request, awkward_tables):
    """Return the path to the largest sample, where sketches are no longer exact, or to the edge-case tables."""
    return data_dir("sf0.1") if request.param == "large" else awkward_tables


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_quarterly_distinct_counts_are_within_tolerance(spark, tables):
    exact = query_duckdb(
        tables,
        """
        SELECT year, quarter, count(*), count(DISTINCT COLUMNS(['order_id', 'customer_key', 'product_key']))
        FROM sales GROUP BY ALL
        """,
    )
    estimated = sorted(
        map(tuple, queries.approx_quarterly_counts(spark, tables).collect())
    )
    assert estimated == [(*row[:3], *map(about, row[3:])) for row in sorted(exact)]


def test_trailing_buyer_counts_are_within_tolerance(spark, tables):
    exact = query_duckdb(
        tables,
        """
        WITH days AS (SELECT DISTINCT full_date, customer_unique_id FROM buyer_sales)
        SELECT as_of, days_back, count(DISTINCT customer_unique_id)
        FROM (SELECT DISTINCT full_date AS as_of, unnest([0, 7, 30, 90]) AS days_back FROM days)
        JOIN days ON full_date BETWEEN as_of - days_back AND as_of
        GROUP BY ALL
        """,
    )
    estimated = sorted(
        map(tuple, queries.approx_trailing_buyers(spark, tables).collect())
    )
    assert estimated == [
        (as_of, days_back, about(buyer_count))
        for as_of, days_back, buyer_count in sorted(exact)
    ]
    assert min(buyer_count for _, _, buyer_count in estimated) >= 1


def test_quantiles_are_observed_values_within_rank_error(spark, tables):
    exact = query_duckdb(
        tables,
        """
        SELECT year, quarter, list(value ORDER BY value)
        FROM (SELECT year, quarter, order_id, sum(revenue) AS value FROM sales GROUP BY ALL)
        WHERE value IS NOT NULL GROUP BY ALL
        """,
    )
    estimated = sorted(queries.approx_order_value_quantiles(spark, tables).collect())
    for row, (year, quarter, values) in zip(estimated, sorted(exact), strict=True):
        assert row[:3] == (year, quarter, len(values))
        for probability, quantile in zip((0.5, 0.9, 0.99), row[3:]):
            assert quantile in values
            assert bisect_left(values, quantile) <= (probability + 0.005) * len(values)
            assert bisect_right(values, quantile) >= (probability - 0.005) * len(values)


def test_merging_summaries_retains_all_frequent_products(spark, tables):
    exact = query_duckdb(
        tables,
        """
        SELECT product_id, count(*) AS units, sum(units) OVER () AS total
        FROM stg_items WHERE product_id IS NOT NULL GROUP BY 1 QUALIFY units >= 0.002 * total
        """,
    )
    items_df = Staging.from_parquet(spark, tables).items.repartition(7)
    assert sorted(estimates.find_frequent_products(items_df).collect()) == sorted(exact)


def test_yearly_estimates_are_within_five_standard_errors(spark, tables):
    exact = query_duckdb(
        tables,
        """
        SELECT year, count(*), sum(value), sum(value * value)
        FROM (SELECT year, order_id, coalesce(sum(revenue), 0)::DOUBLE AS value FROM sales GROUP BY ALL) GROUP BY ALL
        """,
    )
    estimated = sorted(queries.sampled_revenue_estimate(spark, tables).collect())
    for row, (year, order_count, revenue, sum_of_squares) in zip(
        estimated, sorted(exact), strict=True
    ):
        assert row.year == year
        assert abs(row.estimated_orders - order_count) <= 15 * sqrt(order_count)
        assert abs(float(row.estimated_revenue) - revenue) <= 15 * sqrt(sum_of_squares)


def test_sample_contains_complete_orders_regardless_of_row_order(spark, sample_tables):
    staging = Staging.from_parquet(spark, sample_tables)
    shuffled = Staging.of(
        stg_orders=staging.orders.repartition(5), stg_items=staging.items.repartition(3)
    )
    sample_df = estimates.sample_orders(StagedStar(shuffled))
    assert sorted_lines(sample_df) == sorted_lines(
        estimates.sample_orders(StagedStar(staging))
    )
    assert sorted_lines(sample_df) == sorted_lines(
        StagedStar(staging).sales().join(sample_df, "order_id", "left_semi")
    )


def test_unsampled_year_reports_zero_only_if_it_has_sales(spark):
    orders = "\n".join(
        f"o{year},c1,shipped,{year}-06-01,,2018-06-01" for year in (2016, 2017, 2018)
    )
    items = "\n".join(f"o{year},1,p1,s1,2,1,2018-06-01" for year in (2017, 2018))
    star = StagedStar(make_staging(spark, orders=orders, items=items))
    sample_df = star.sales().where("order_id = 'o2018'")
    assert sorted_lines(estimates.estimate_yearly_totals(star, sample_df)) == [
        "2017,0,0.00",
        "2018,10,30.00",
    ]
