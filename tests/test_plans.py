"""End-to-end tests for the jobs and the CLI that runs them."""

from datetime import date

import pytest
from pyspark.sql.functions import col, isnull

from tallymart import StagedStar, Warehouse
from tallymart.cli import main
from tallymart.plans import sales_reports
from tallymart.plans.csv_analysis import sample_analysis
from tallymart.plans.csv_warehouse import build_warehouse_from_csv, sales_detail
from tallymart.plans.daily_monitor import run_daily_monitor
from tallymart.plans.quarterly_chart import run_quarterly_chart
from tallymart.session import create_isolated_session
from tallymart.warehouse.star import DIMENSIONS
from tests.shop import shop_files, shop_staging
from tests.support import list_data_files, lines, sorted_lines, write_source_files


@pytest.fixture
def delivery(tmp_path):
    return write_source_files(tmp_path / "drop_1", shop_files())


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_csv_warehouse_matches_staged_star_and_prefers_earliest_delivery(
    spark, tmp_path, delivery, output
):
    redelivered_files = {
        "customers.csv": "customer state,customer-id\nZZ,c1",
        "translation.csv": "product_category_name,product_category_name_english\ncat_a,renamed",
    }
    warehouse = build_warehouse_from_csv(
        spark,
        [write_source_files(tmp_path / "drop_2", redelivered_files), delivery],
        output,
    )
    staged_star = StagedStar(shop_staging(spark))
    for name in DIMENSIONS:
        assert sorted_lines(warehouse.table(name)) == sorted_lines(
            staged_star.table(name)
        )
    assert sorted_lines(warehouse.fact_sales().drop("fact_id")) == sorted_lines(
        staged_star.fact_sales()
    )
    assert (
        sorted_lines(sales_detail(warehouse))[0]
        == "o1,delivered,2017-04-25,p1,c1,100.00,category_a,AA"
    )


def test_nothing_is_written_if_required_file_is_missing(spark, tmp_path, output):
    with pytest.raises(FileNotFoundError, match="products.csv"):
        build_warehouse_from_csv(
            spark,
            [write_source_files(tmp_path / "d", shop_files("products.csv"))],
            output,
        )
    assert not list_data_files(output)


def test_monitor_reports_missing_file_and_loads_only_that_file_on_rerun(
    spark, tmp_path, output
):
    folder = write_source_files(tmp_path / "d", shop_files("products.csv"))
    panels = run_daily_monitor(spark, [folder], output)
    assert lines(panels["headline_cards"]) == ["50.00,1,25.0,2,$50,1,25.0%"]
    assert lines(panels["delayed_orders"]) == ["o2,2018-04-20,shipped,11,11 days"] * 2
    assert lines(panels["top_categories_by_revenue"]) == []
    assert lines(panels["source_files"].where("action != 'loaded'")) == [
        "d,products.csv,missing,"
    ]

    write_source_files(tmp_path / "d", shop_files())
    panels = run_daily_monitor(spark, [folder], output, as_of=date(2017, 4, 30))
    assert lines(panels["top_categories_by_revenue"]) == ["cat_a,100.00"]
    assert lines(panels["source_files"].where("action != 'skipped'")) == [
        "d,products.csv,loaded,3"
    ]


def test_chart_overwrites_series_and_logs_when_empty(
    spark, tmp_path, delivery, output, caplog
):
    assert lines(run_quarterly_chart(spark, [delivery], output).select("period")) == [
        "2017-Q2",
        "2018-Q2",
    ]
    no_sales_folder = write_source_files(
        tmp_path / "d", {"orders.csv": "order_id", "order_items.csv": "order_id\no1"}
    )
    assert lines(run_quarterly_chart(spark, [no_sales_folder], output)) == []
    assert "series is empty" in caplog.text


def test_sample_analysis_treats_missing_file_as_empty_table(spark, tmp_path):
    folder = write_source_files(tmp_path / "d", shop_files("sellers.csv"))
    assert sorted_lines(sample_analysis(create_isolated_session(spark), [folder])) == [
        "categories,1,cat_a,category_a,",
        "customer_states,1,AA,,2",
        "customer_states,2,BB,,1",
    ]


def test_reports_are_written_and_failures_are_isolated(spark, output):
    dates = sales_reports.ReportDates(year=2018, month=4, day=date(2018, 4, 28))
    status_df = sales_reports.run_sales_reports(
        spark, shop_staging(spark), output, dates
    )
    assert [row.row_count for row in status_df.collect()] == [
        2,
        3,
        2,
        5,
        2,
        2,
        4,
        3,
        2,
        3,
    ]
    rollup_df = spark.read.parquet(f"{output}/reports/rollup_quarter")
    assert sorted_lines(rollup_df) == ["2017,Q2,100.00,1", "2018,Q2,295.00,6"]

    reports = {
        "rejected": lambda star: star.sales().select("no_such_column"),
        "crashes": lambda star: star.sales().select(col("order_id").cast("int")),
        "rollup_quarter": lambda star: star.sales(),
    }
    status_df = sales_reports.write_reports(
        Warehouse(spark, f"{output}/warehouse"), reports, f"{output}/reports"
    )
    assert lines(status_df.select("row_count", isnull("error_message"))) == [
        ",False",
        ",False",
        "9,True",
    ]


def test_cli_loads_updates_and_queries_warehouse(spark, awkward_tables, output, capsys):
    path_args = ["--staging", awkward_tables, "--warehouse", output]
    assert (
        main(
            [
                "load-batch",
                *path_args,
                "--number",
                "1",
                "--before",
                "2018-05-01",
                "--week-mode",
                "iso",
            ]
        )
        == 0
    )
    assert main(["merge-updates", *path_args]) == 0
    statement = "SELECT concat('week ', week_no) FROM dim_date WHERE full_date = :day"
    assert (
        main(
            [
                "sql",
                "--warehouse",
                output,
                "--sql",
                statement,
                "--param",
                "day",
                "2017-01-01",
            ]
        )
        == 0
    )
    assert "week 52" in capsys.readouterr().out
    assert (
        main(["sql", "--warehouse", output, "--sql", "SELECT nothing FROM dim_date"])
        == 1
    )


def test_cli_writes_named_query_result(spark, awkward_tables, output):
    assert (
        main(
            [
                "query",
                "category_preview",
                "--staging",
                awkward_tables,
                "--output",
                output,
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{output}/category_preview").count() == 5


def test_cli_runs_streaming_job(spark, tmp_path, awkward_tables, output):
    shop_staging(spark).products.write.parquet(str(tmp_path / "inbox" / "stg_products"))
    path_args = [
        "--inbox",
        str(tmp_path / "inbox"),
        "--staging",
        awkward_tables,
        "--output",
        output,
    ]
    assert main(["stream", "dim-product", *path_args]) == 0
    assert Warehouse(spark, output).dim_product().count() == 3
