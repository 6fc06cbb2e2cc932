"""Test the standard reports against hand-computed results, on both staging data and a persisted warehouse."""

import csv
from datetime import date

import pyarrow.parquet as pq
import pytest

from tallymart import StagedStar, Warehouse
from tallymart.quality.audit import audit_tables
from tallymart.quality.keys import orphan_report
from tallymart.quality.queries import staging_audit
from tallymart.reports import (
    buyers,
    logistics,
    monitor,
    places,
    products,
    sales,
    subtotals,
)
from tallymart.schemas import STAGING_SCHEMAS
from tallymart.sources.tables import export_csv
from tallymart.warehouse.refresh import refresh
from tests.shop import shop_staging
from tests.support import assert_same_rows, frame, lines, sorted_lines, make_staging


@pytest.fixture(scope="module", params=["staged", "stored"])
def shop(request, spark, tmp_path_factory):
    if request.param == "staged":
        return StagedStar(shop_staging(spark))
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    refresh(warehouse, shop_staging(spark))
    return warehouse


def test_quarterly_sales_include_freight_and_cancelled_orders(shop):
    assert lines(sales.quarterly_sales(shop)) == [
        "2017,Q2,90.00,100.00,1",
        "2018,Q2,255.00,295.00,6",
    ]
    assert lines(sales.quarterly_series(shop)) == [
        "2017,Q2,100.00,1,2017-Q2,100",
        "2018,Q2,295.00,6,2018-Q2,295",
    ]


def test_yoy_growth_requires_same_month_in_prior_year(shop):
    assert lines(sales.yoy_growth(shop)) == [
        "2017,4,Q2,100.00,,",
        "2018,4,Q2,245.00,100.00,145.00%",
        "2018,5,Q2,50.00,,",
    ]


def test_drilldown_by_month_day_and_item(shop):
    assert lines(sales.drilldown_month(shop, 2018)) == [
        "4,April,245.00,7",
        "5,May,50.00,1",
    ]
    assert lines(sales.drilldown_day(shop, 2018, 5)) == ["2018-05-01,1,50.00"]
    assert (
        lines(sales.drilldown_items(shop, date(2018, 4, 28))) == ["o6,p3,20.00,1,"] * 2
    )
    assert lines(sales.drilldown_items(shop, date(2018, 4, 24))) == [
        "o5,p1,80.00,1,alpha"
    ]


def test_weekday_average_is_per_order(shop):
    assert lines(sales.weekday_performance(shop)) == [
        "Tuesday,False,3,230.00,76.67",
        "Friday,False,1,90.00,90.00",
        "Saturday,True,2,62.50,31.25",
        "Monday,False,1,12.50,12.50",
    ]


def test_slice_sales_supports_attributes_from_all_dimensions(shop):
    by_state = sales.slice_sales(
        shop, ["customer_state"], {"year": 2018, "category_name": ["cat_a", "cat_b"]}
    )
    assert sorted_lines(by_state) == ["AA,2,2,102.50,51.25", "BB,4,3,152.50,50.83"]
    assert lines(sales.slice_sales(shop, ["order_id"], {"customer_state": None})) == [
        "o6,2,1,40.00,40.00"
    ]


def test_weekly_window_spans_eight_dates_and_skips_days_without_sales(shop):
    assert lines(monitor.daily_growth(shop)) == [
        "2018-05-01,50.00,1,40.00,25.00",
        "2018-04-28,40.00,1,80.00,-50.00",
        "2018-04-24,80.00,1,,",
    ]
    assert lines(monitor.daily_revenue_trend(shop, days=3)) == [
        "2018-04-28,40.00,1,",
        "2018-05-01,50.00,1,40.00",
    ]
    assert sorted_lines(monitor.status_distribution(shop)) == [
        "canceled,1",
        "delivered,1",
        "processing,1",
    ]


def test_top_categories_rank_differently_by_units_and_revenue(shop):
    assert lines(monitor.top_categories_by_units(shop)) == [
        ",2,40.00",
        "cat_a,1,80.00",
        "cat_b,1,50.00",
    ]
    assert lines(monitor.top_categories_by_revenue(shop, n=2)) == [
        "cat_a,80.00",
        "cat_b,50.00",
    ]


def test_order_is_delayed_only_after_more_than_ten_days(shop):
    overdue_df = monitor.overdue_sales(shop)
    assert (
        lines(monitor.bottleneck_orders(overdue_df)) == ["o2,2018-04-20,shipped,11"] * 2
    )
    assert lines(monitor.delayed_order_counts(overdue_df)) == ["2,1"]
    assert lines(monitor.delayed_orders(shop)) == [
        "o2,2018-04-20,shipped,c2,11,2,90.00,u2,beta,BB"
    ]


def test_headline_cards(shop):
    assert lines(monitor.headline_cards(shop)) == ["50.00,1,25.0,2,$50,1,25.0%"]
    assert lines(monitor.headline_cards(shop, date(2016, 1, 1))) == [
        "0.00,0,0.0,0,$0,0,0.0%"
    ]


def test_orphan_report_counts_orphaned_foreign_keys(shop):
    assert sorted_lines(orphan_report(shop)) == [
        "customer_key,9,0,2,1",
        "date_key,9,0,0,0",
        "product_key,9,0,0,0",
    ]


def test_location_reports_count_raw_staging_rows(spark):
    staging = shop_staging(spark)
    assert lines(places.top_customer_states(staging.customers)) == ["AA,2", "BB,1"]
    assert lines(places.top_seller_cities(staging.sellers)) == [
        "alpha,AA,2",
        "alpha,BB,1",
    ]


def test_alert_count_is_capped_but_delayed_order_count_is_not(spark):
    orders = "\n".join(f"o{n},c1,shipped,2018-01-01,,2018-01-01" for n in range(25))
    items = "\n".join(f"o{n},1,p1,s1,1,1,2018-01-01" for n in range(25))
    overdue_df = monitor.overdue_sales(
        StagedStar(make_staging(spark, orders=orders, items=items))
    )
    assert monitor.bottleneck_orders(overdue_df).count() == 20
    assert lines(monitor.delayed_order_counts(overdue_df)) == ["20,25"]


def test_null_freight_propagates_to_revenue_but_not_price(spark):
    staging = make_staging(
        spark,
        orders="o1,c1,shipped,2018-05-01,,2018-05-01",
        items="o1,1,unknown,s1,7,,2018-05-01",
    )
    assert lines(sales.quarterly_sales(StagedStar(staging))) == ["2018,Q2,7.00,,1"]
    assert lines(monitor.top_categories_by_units(StagedStar(staging))) == []


def test_audit_lists_all_columns_even_for_empty_tables(spark):
    populated_df = frame(spark, "`a.b` string, n int", [("", 1), (None, 2)])
    audit_df = audit_tables(
        {"full": populated_df, "bare": frame(spark, "x decimal(10,2)")}
    )
    assert lines(audit_df) == [
        "full,a.b,0,string,2,1",
        "full,n,1,int,2,0",
        "bare,x,0,decimal(10,2),0,0",
    ]


def test_staging_audit_matches_parquet_files(spark, tables):
    arrow_tables = {
        name: pq.read_table(f"{tables}/{name}.parquet") for name in STAGING_SCHEMAS
    }
    expected = [
        (
            name,
            field.name,
            position,
            field.dataType.simpleString(),
            len(table),
            table[position].null_count,
        )
        for name, table in arrow_tables.items()
        for position, field in enumerate(STAGING_SCHEMAS[name])
    ]
    assert_same_rows(staging_audit(spark, tables).collect(), expected)


def test_csv_export_round_trips(spark, tmp_path):
    cities = [" padded ", 'a, "b"', "two\nlines", "back\\slash\\"]
    export_csv(
        frame(spark, "id int, city string", enumerate(cities)), str(tmp_path), "cities"
    )
    actual = []
    for path in sorted((tmp_path / "cities").glob("*.csv")):
        with path.open(newline="") as file:
            actual += [row["city"] for row in csv.DictReader(file)]
    assert actual == cities


@pytest.fixture(scope="module")
def both_stars(spark, awkward_tables, tmp_path_factory):
    staged = StagedStar.from_parquet(spark, awkward_tables)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    refresh(warehouse, staged.staging)
    return staged, warehouse


@pytest.mark.parametrize(
    "report",
    [
        buyers.cohort_retention,
        logistics.ordered_vs_delivered,
        monitor.kpi_backfill,
        products.freight_by_weight,
        sales.monthly_sales,
        subtotals.time_rollup,
    ],
)
def test_warehouse_reports_match_staging_reports(both_stars, report):
    staged_df, warehouse_df = map(report, both_stars)
    assert warehouse_df.dtypes == staged_df.dtypes
    assert_same_rows(warehouse_df.collect(), staged_df.collect())
