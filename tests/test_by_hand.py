"""Tests for named queries against hand-computed results, using the synthetic shop dataset and other small tables."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallymart.catalog import get_named_queries
from tallymart.schemas import STAGING_SCHEMAS
from tests.awkward_tables import write_tables
from tests.shop import shop_staging
from tests.support import sorted_lines

EXPECTED_FULL_RESULTS = {
    "buyer_rfm_scores": ["u1,7,3,202.50,1,1,3", "u2,0,3,152.50,3,1,1"],
    "buyer_cohort_retention": [
        "201704,0,1,1,100.00,1.0",
        "201704,12,1,1,102.50,1.0",
        "201804,0,1,1,102.50,1.0",
        "201804,1,1,1,50.00,1.0",
    ],
    "monitor_kpi_backfill": [
        "2017-04-25,100.00,1,100.00,1,0.0,0",
        "2018-04-20,90.00,1,90.00,1,0.0,0",
        "2018-04-21,22.50,1,112.50,2,-75.0,0",
        "2018-04-23,12.50,1,125.00,3,-44.444,0",
        "2018-04-24,80.00,1,205.00,4,540.0,0",
        "2018-04-28,40.00,1,155.00,4,-50.0,0",
        "2018-05-01,50.00,1,170.00,3,25.0,2",
    ],
    "delivery_time_by_state": [
        "AA,2017,Q2,1,7.0,7,7,0",
        "AA,2018,Q2,1,6.0,6,6,0",
        "BB,2018,Q2,1,4.0,4,4,0",
    ],
    "product_abc_classes": [
        "p1,270.00,1,0.684,A",
        "p2,85.00,2,0.899,A",
        "p3,40.00,3,1.0,B",
    ],
    "buyer_location_history": [
        "u1,1,01001,alpha,AA,2018-05-02 00:00:00,2018-05-02 00:00:00,False",
        "u1,2,01001,moved,AA,2018-05-02 00:00:00,,True",
        "u2,1,20002,beta,BB,2018-05-02 00:00:00,,True",
    ],
    "seller_scorecard": [
        "s1,alpha,AA,4,270.00,3,1,1",
        "s2,alpha,AA,3,85.00,3,1,0",
        "s3,alpha,BB,2,40.00,1,1,0",
    ],
    "trending_products": ["p3,,2,0,2"],
    "revenue_reconciliation": [
        "loaded_once,9,0,395.00,9,395.00",
        "undated_order,1,0,2.00,0,0.00",
    ],
    "primary_key_check": ["stg_customers,c1,repeated_key,2,2"],
}


@pytest.fixture(scope="module")
def ask_shop(spark, tmp_path_factory):
    staging = shop_staging(spark)
    rows_by_table = {
        name: staging.table(name).toArrow().to_pylist() for name in STAGING_SCHEMAS
    }
    tables_dir = write_tables(tmp_path_factory.mktemp("shop"), rows_by_table)
    return lambda query_name: get_named_queries()[query_name](spark, tables_dir)


@pytest.fixture
def ask_tables(spark, tmp_path):
    return lambda query_name, **tables: get_named_queries()[query_name](
        spark, write_tables(tmp_path, tables)
    )


def day(offset):
    return datetime(2018, 1, 1) + timedelta(offset)


@pytest.mark.parametrize("name", EXPECTED_FULL_RESULTS)
def test_query_returns_expected_rows(ask_shop, name):
    result_df = ask_shop(name)
    rounded_df = result_df.withColumns(
        {
            column: F.round(column, 3)
            for column, dtype in result_df.dtypes
            if dtype == "double"
        }
    )
    assert sorted_lines(rounded_df) == EXPECTED_FULL_RESULTS[name]


def test_cube_distinguishes_null_state_from_grand_total(ask_shop):
    cube_df = ask_shop("sales_cube")
    state_totals_df = cube_df.where("all_years AND all_categories").drop(
        "all_years", "all_categories", "year", "category_name"
    )
    assert sorted_lines(state_totals_df) == [
        "False,,2,1,40.00",
        "False,AA,3,3,202.50",
        "False,BB,4,3,152.50",
        "True,,9,7,395.00",
    ]
    assert cube_df.count() == 28


def test_days_without_sales_trigger_revenue_drop_alerts_for_a_week(ask_shop):
    grouped_alerts = ask_shop("revenue_drop_alerts").groupBy(
        "customer_state", "prior_week_revenue"
    )
    assert sorted_lines(grouped_alerts.agg(F.min("full_date"), count("*"))) == [
        ",40.00,2018-04-29,3",
        "AA,100.00,2017-05-02,1",
        "AA,102.50,2018-04-25,4",
        "AA,22.50,2018-04-22,2",
        "AA,80.00,2018-04-29,3",
        "BB,102.50,2018-04-24,4",
        "BB,12.50,2018-04-28,3",
        "BB,90.00,2018-04-21,2",
    ]


def test_orders_leave_backlog_on_delivery_and_are_overdue_after_ten_days(ask_shop):
    daily_backlog = sorted_lines(ask_shop("open_backlog_history"))
    assert len(daily_backlog) == 369
    assert {
        "2017-05-01,1,0",
        "2017-05-02,0,0",
        "2018-01-11,1,0",
        "2018-01-12,1,1",
    } <= set(daily_backlog)
    assert daily_backlog[-3:] == ["2018-04-26,5,1", "2018-04-27,4,1", "2018-04-28,5,1"]


def test_frequent_category_sets_require_min_support_of_five_baskets(ask_tables):
    baskets = ["abc"] * 4 + ["abb", "bc", "c", "a"]
    result_df = ask_tables(
        "frequent_category_sets",
        stg_items=[
            {"order_id": str(order_id), "product_id": name}
            for order_id, basket in enumerate(baskets)
            for name in basket
        ],
        stg_products=[
            {"row_no": ord(name), "product_id": name, "product_category_name": name}
            for name in "abc"
        ],
    )
    assert sorted(result_df.collect()) == [
        (["a", "b"], 2, 5, 0.625),
        (["b", "c"], 2, 5, 0.625),
    ]


def test_as_of_join_uses_effective_product_version_or_falls_back_to_first(ask_tables):
    sales = [
        ("before", 0, "p"),
        ("between", 3, "p"),
        ("at the tie", 5, "p"),
        ("other", 5, "q"),
    ]
    result_df = ask_tables(
        "sales_product_as_of",
        stg_orders=[
            {"order_id": order_id, "order_purchase_timestamp": day(offset)}
            for order_id, offset, _ in sales
        ],
        stg_items=[
            {"order_id": order_id, "product_id": product_id}
            for order_id, _, product_id in sales
        ],
        stg_products=[
            {"row_no": row_no, "product_id": "p", "received_at": day(offset)}
            for row_no, offset in enumerate([9, 5, 5, 2])
        ],
    )
    assert sorted_lines(
        result_df.select("order_id", "match_kind", "version_row_no")
    ) == [
        "at the tie,in_force,2",
        "before,arrived_later,0",
        "between,in_force,3",
        "other,unknown,",
    ]


def test_consecutive_identical_statuses_merge_into_one_interval(ask_tables):
    changes = [("o1", "paid", 0), ("o1", "paid", 1), ("o1", None, 3)]
    changes += [("o2", "paid", 0), ("o2", None, 1), ("o3", "paid", 0)]
    updates = [
        {
            "update_no": update_no,
            "order_id": order_id,
            "order_status": status,
            "changed_at": day(offset),
        }
        for update_no, (order_id, status, offset) in enumerate(changes)
    ]
    report_df = ask_tables("order_stage_run", order_updates=updates * 2)
    assert sorted_lines(report_df) == [
        ",,True,2,,,",
        "paid,,False,2,48.0,24.0,72.0",
        "paid,,True,1,,,",
    ]
