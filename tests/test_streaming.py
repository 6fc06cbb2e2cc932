"""Test the streaming jobs, including idempotent replay after a failure between a micro-batch's write and commit."""

import os
from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tallymart.schemas import ORDER_UPDATES_SCHEMA, STAGING_SCHEMAS
from tallymart.session import session_settings
from tallymart.streaming.job import read_parquet_stream
from tallymart.streaming.loads import (
    CsvIngestJob,
    ItemDedupJob,
    ProductDimensionJob,
    SalesFactJob,
)
from tallymart.streaming.order_status import StalledOrderAlertsJob, OrderStatusCountsJob
from tallymart.streaming.totals import (
    DailyRevenueJob,
    HourlyOrdersJob,
    TrailingTopCategoriesJob,
)
from tests.shop import shop_staging
from tests.support import (
    Stopped,
    frame,
    lines,
    sorted_lines,
    unreadable,
    write_source_files,
)


class LandingZone:
    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.stream = read_parquet_stream(spark, str(folder), schema)
        self.numbers = count()

    def land(self, rows):
        frame(self.spark, self.schema, rows).write.parquet(
            str(self.folder / str(next(self.numbers)))
        )


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "job")


def run_with_failure_and_restart(job, *streams):
    """Fail the job after it writes its next micro-batch but before Spark commits it, then restart the job."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_failure(writer, process_batch):
        def process_batch_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise Stopped

        return original_foreach_batch(writer, process_batch_and_fail)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failure)
        job.run(*streams)
    job.run(*streams)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that runs a job normally on the first batch, then with a failure and restart on each later one."""

    def run(job, schema, first_batch, *later_batches):
        landing_zone = LandingZone(spark, tmp_path / "inbox", schema)
        landing_zone.land(first_batch)
        job.run(landing_zone.stream)
        for rows in later_batches:
            landing_zone.land(rows)
            run_with_failure_and_restart(job, landing_zone.stream)
        return job.result()

    return run


def test_csv_ingest_loads_each_file_once_regardless_of_directory_and_mtime(
    spark, tmp_path, location
):
    job = CsvIngestJob(spark, location)
    landing = tmp_path / "landing"
    write_source_files(
        landing / "d 1",
        {"orders.csv": 'order_id,order_status\no1,"two\nlines"\nragged'},
    )
    write_source_files(
        landing / "d[2]",
        {"orders.csv": "order.status,order id\nshipped,o2", "old/orders.csv": "a\nb"},
    )
    job.run(job.watch(str(landing)))
    write_source_files(
        landing / "d3",
        {
            "orders.csv": "order_id,order_purchase_timestamp\no3,2018-01-01 10:00:00\no4,soon"
        },
    )
    os.utime(landing / "d3" / "orders.csv", (10**9, 10**9))
    run_with_failure_and_restart(job, job.watch(str(landing)))
    assert sorted_lines(job.result()) == [
        "d 1,o1,,two\nlines,,",
        "d3,o3,,,2018-01-01 10:00:00,",
        "d3,o4,,,,",
        "d[2],o2,,shipped,,",
    ]


def test_product_dimension_keeps_first_version(spark, location, feed):
    job = ProductDimensionJob(spark, location, shop_staging(spark).translation)
    first_batch = "2,p1,cat_b,2,,,,2018-01-01\n1,p1,cat_a,,,,,2018-01-02"
    second_batch = "3,p1,cat_b,3,,,,2018-01-03\n4,p2,cat_b,4,,,,2018-01-03\n5,,cat_a,5,,,,2018-01-03"
    dimension_df = feed(job, STAGING_SCHEMAS["stg_products"], first_batch, second_batch)
    assert sorted_lines(dimension_df) == ["p1,cat_a,category_a,,,,", "p2,cat_b,,4,,,"]


def test_deduplicates_items_regardless_of_lateness(spark, location, feed):
    first_batch = (
        "o1,1,p1,s1,5,1,2018-01-02\no1,1,p1,s1,5,1,2018-01-01\n,,,,,,2018-01-01"
    )
    second_batch = (
        "o1,1,p1,s1,5,1,2028-01-01\no1,2,p1,s1,5,1,2028-01-01\n,,,,,,2028-01-01"
    )
    assert sorted_lines(
        feed(
            ItemDedupJob(spark, location),
            STAGING_SCHEMAS["stg_items"],
            first_batch,
            second_batch,
            second_batch,
        )
    ) == [
        ",,,,,,2018-01-01 00:00:00",
        "o1,1,p1,s1,5.00,1.00,2018-01-01 00:00:00",
        "o1,2,p1,s1,5.00,1.00,2028-01-01 00:00:00",
    ]


def test_orders_and_items_join_within_seven_days_inclusive(spark, tmp_path, location):
    job = SalesFactJob(spark, location)
    orders, items = (
        LandingZone(spark, tmp_path / name, STAGING_SCHEMAS[name])
        for name in ("stg_orders", "stg_items")
    )
    orders.land("o1,c1,shipped,2017-10-10,,2017-10-10\no3,c1,undated,,,2017-10-10")
    items.land("o2,1,early,s1,1,1,2017-10-10\no3,1,undated,s1,1,1,2017-10-10")
    job.run(orders.stream, items.stream)
    orders.land("o2,c2,delivered,2017-10-01,2017-10-05,2017-10-17")
    items.land(
        "o1,1,in time,s1,2,,2017-10-17\no1,2,too late,s1,1,1,2017-10-17 00:00:00.000001"
    )
    for _ in range(2):
        job.run(orders.stream, items.stream)
    assert sorted_lines(job.result()) == [
        "20171001,20171005,o2,delivered,early,1,1.00,2.00,c2",
        "20171010,,o1,shipped,in time,1,2.00,,c1",
    ]


def test_expired_rows_are_evicted_from_join_state(spark, tmp_path, location):
    job = SalesFactJob(spark, location, salts=2)
    orders, items = (
        LandingZone(spark, tmp_path / name, STAGING_SCHEMAS[name])
        for name in ("stg_orders", "stg_items")
    )
    for month in (1, 2, 3):
        orders.land(f"o{month},c1,shipped,2018-01-01,,2018-0{month}-01")
        items.land(f"o{month},1,p1,s1,1,1,2018-0{month}-01")
        [query] = job.start(orders.stream, items.stream)
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsRemoved == 3


def test_join_without_state_store_emits_sales_once_and_evicts_expired_rows(
    spark, tmp_path, location
):
    job = SalesFactJob(spark, location)
    orders, items = (
        LandingZone(spark, tmp_path / name, STAGING_SCHEMAS[name])
        for name in ("stg_orders", "stg_items")
    )
    for month, arrivals in enumerate(
        [["o1,01-01"], ["o1,01-08", "o2,02-01"], ["o1,01-02", "o3,03-01"]], start=1
    ):
        orders.land(f"o{month},c1,shipped,2018-01-01,,2018-0{month}-01")
        items.land(
            "\n".join(
                arrival.replace(",", ",1,p1,s1,1,1,2018-") for arrival in arrivals
            )
        )
        run_with_failure_and_restart(job, orders.stream, items.stream)
    assert not list(Path(location).glob("_checkpoints/*/state"))
    assert sorted_lines(job.result().select("order_id")) == [
        "o1",
        "o1",
        "o1",
        "o2",
        "o3",
    ]
    assert lines(job.late_items.read().select("order_id")) == ["o1"]
    assert sorted_lines(
        spark.read.parquet(f"{location}/_recent/stg_orders_0").select("order_id")
    ) == ["o2", "o3"]


def test_restarted_job_keeps_using_existing_state_store(spark, tmp_path, location):
    orders, items = (
        LandingZone(spark, tmp_path / name, STAGING_SCHEMAS[name])
        for name in ("stg_orders", "stg_items")
    )
    orders.land("o1,c1,shipped,2018-01-01,,2018-01-01")
    SalesFactJob(spark, location, salts=4).run(orders.stream, items.stream)
    items.land("o1,1,p1,s1,1,1,2018-01-02")
    job = SalesFactJob(spark, location)
    job.run(orders.stream, items.stream)
    assert lines(job.result().select("order_id")) == ["o1"]


def test_rows_behind_watermark_are_stored_and_logged(spark, tmp_path, location, caplog):
    job = SalesFactJob(spark, location, disorder=timedelta(days=2), salts=1)
    orders, items = (
        LandingZone(spark, tmp_path / name, STAGING_SCHEMAS[name])
        for name in ("stg_orders", "stg_items")
    )
    orders.land(
        "o1,c1,shipped,2018-01-01,,2018-01-01\no2,c1,shipped,2018-03-10,,2018-03-10"
    )
    for arrivals in (["o2,03-10"], ["o2,03-11"], ["o1,01-02", "o2,03-09"]):
        items.land(
            "\n".join(
                arrival.replace(",", ",1,p1,s1,1,1,2018-") for arrival in arrivals
            )
        )
        job.run(orders.stream, items.stream)
    assert lines(job.result().select("order_id")) == ["o2"] * 3
    assert lines(job.late_items.read().select("order_id")) == ["o1"]
    assert "behind the watermark" in caplog.text


@pytest.mark.parametrize(
    "make_job, feed_name, row",
    [
        (ItemDedupJob, "stg_items", "o{0},1,p1,s1,5,1,2018-01-01"),
        (
            lambda *args: ProductDimensionJob(*args, shop_staging(args[0]).translation),
            "stg_products",
            "{0},p{0},,,,,,",
        ),
    ],
)
def test_batch_deduplicates_without_reading_target_table(
    spark, tmp_path, location, make_job, feed_name, row
):
    job = make_job(spark, location)
    landing_zone = LandingZone(spark, tmp_path / "inbox", STAGING_SCHEMAS[feed_name])
    landing_zone.land(row.format(1))
    job.run(landing_zone.stream)
    landing_zone.land("\n".join(map(row.format, [1, 2, 2])))
    with unreadable(Path(job.table.path).rglob("*.parquet")):
        job.run(landing_zone.stream)
    assert job.result().count() == 2


def test_late_item_updates_daily_revenue_without_double_counting_order(
    spark, location, feed
):
    job = DailyRevenueJob(spark, location, shop_staging(spark).orders)
    first_batch = "o1,1,p1,s1,9,1,2018-01-01\no8,1,p1,s1,9,1,2018-01-01"
    second_batch = "o1,2,p1,s1,4,1,2019-01-01\no2,1,p1,s1,4,,2019-01-01"
    assert sorted_lines(
        feed(job, STAGING_SCHEMAS["stg_items"], first_batch, second_batch)
    ) == ["2017-04-25,2,15.00,1", "2018-04-20,1,,1"]


def test_sale_is_included_in_trailing_windows_of_later_dates(spark, location, feed):
    staging = shop_staging(spark)
    job = TrailingTopCategoriesJob(
        spark, location, staging.orders, staging.products, days=1
    )
    first_batch = "o2,1,p3,s1,1,1,2018-05-01\no2,2,unknown,s1,1,1,2018-05-01"
    second_batch = "o2,3,p1,s1,1,1,2018-05-02\no3,1,p3,s1,1,1,2018-05-02"
    assert sorted_lines(
        feed(job, STAGING_SCHEMAS["stg_items"], first_batch, second_batch)
    ) == [
        "2018-04-20,1,cat_a,1",
        "2018-04-20,2,,1",
        "2018-04-21,1,,2",
        "2018-04-21,2,cat_a,1",
        "2018-04-22,1,,1",
    ]


def test_orders_over_one_day_late_are_routed_to_late_orders_table(
    spark, location, feed
):
    job = HourlyOrdersJob(spark, location)
    first_batch = "o1,,,2017-10-15 00:59:59,,2017-10-14\no2,,,,,2017-10-14"
    second_batch = "o3,,,2017-10-15,,2017-10-16\no4,,,2017-10-15,,2017-10-16 00:00:01"
    assert lines(
        feed(job, STAGING_SCHEMAS["stg_orders"], first_batch, second_batch)
    ) == ["2017-10-15 00:00:00,2,1"]
    assert lines(job.late_orders.read().select("order_id")) == ["o4"]


def updates(*changes):
    """Build order update CSV rows from (update number, order ID, status, day of change in January 2018) tuples."""
    return "\n".join(
        f"{update_no},{order_id},,{status},,,2018-01-{day:02},2018-03-01"
        for update_no, order_id, status, day in changes
    )


def test_stale_update_does_not_overwrite_current_status(spark, location, feed):
    first_batch = updates(
        (5, "o1", "shipped", 5), (6, "o2", "invoiced", 5), (7, "", "shipped", 5)
    )
    second_batch = updates(
        (9, "o1", "processing", 4),
        (5, "o1", "shipped", 5),
        (8, "o2", "", 5),
        (1, "o3", "shipped", 1),
    )
    status_counts_df = feed(
        OrderStatusCountsJob(spark, location),
        ORDER_UPDATES_SCHEMA,
        first_batch,
        second_batch,
    )
    assert sorted_lines(status_counts_df) == [",1,33.33", "shipped,2,66.67"]


def test_alerts_are_raised_resolved_and_withdrawn(spark, location, feed):
    job = StalledOrderAlertsJob(spark, location)
    first_batch = updates(
        (1, "o1", "shipped", 1),
        (2, "o2", "shipped", 1),
        (3, "o3", "invoiced", 2),
        (4, "", "", 12),
    )
    second_batch = updates(
        (5, "o1", "delivered", 20), (6, "o2", "delivered", 11), (1, "o1", "shipped", 1)
    )
    assert sorted_lines(feed(job, ORDER_UPDATES_SCHEMA, first_batch, second_batch)) == [
        "1,o1,shipped,2018-01-01 00:00:00,2018-01-20 00:00:00",
        "3,o3,invoiced,2018-01-02 00:00:00,",
    ]
    events = sorted_lines(
        job.events.read_with_load_no().select("load_no", "order_id", "event")
    )
    assert events == [
        "0,o1,raised",
        "0,o2,raised",
        "1,o1,resolved",
        "1,o2,withdrawn",
        "1,o3,raised",
    ]


@pytest.mark.parametrize(
    "make_job, expected",
    [
        (OrderStatusCountsJob, ["delivered,1,33.33", "shipped,2,66.67"]),
        (
            StalledOrderAlertsJob,
            [
                "1,old,shipped,2018-02-01 00:00:00,",
                "2,o2,shipped,2018-01-01 00:00:00,2018-06-21 00:00:00",
            ],
        ),
    ],
)
def test_batch_reads_only_affected_month_partitions(
    spark, tmp_path, location, make_job, expected
):
    job = make_job(spark, location)
    landing_zone = LandingZone(spark, tmp_path / "inbox", ORDER_UPDATES_SCHEMA)
    landing_zone.land(
        "1,old,,shipped,,,2018-02-01,\n2,o2,,shipped,,,2018-01-01,\n3,o3,,shipped,,,2018-06-20,"
    )
    job.run(landing_zone.stream)
    landing_zone.land("4,o2,,delivered,,,2018-06-21,")
    with unreadable(Path(location).glob("*/change_month=201802/*.parquet")):
        job.run(landing_zone.stream)
    assert sorted_lines(job.result()) == expected
