"""Command-line interface with one subcommand per job. Exits with status 1 if a statement or report fails."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallymart import defaults
from tallymart.catalog import get_named_queries
from tallymart.functions.calendar import WEEK_MODES
from tallymart.plans import statements
from tallymart.plans.csv_analysis import SAMPLE_QUERIES, run_csv_analysis
from tallymart.plans.csv_warehouse import build_warehouse_from_csv
from tallymart.plans.daily_monitor import run_daily_monitor
from tallymart.plans.order_stages import run_order_stages
from tallymart.plans.quarterly_chart import run_quarterly_chart
from tallymart.plans.sales_reports import ReportDates, run_sales_reports
from tallymart.schemas import SOURCE_FILE_SCHEMAS, ORDER_UPDATES_SCHEMA, STAGING_SCHEMAS
from tallymart.session import build_session
from tallymart.sources.staging import Staging, read_table
from tallymart.sources.tables import store
from tallymart.sources.text_tables import load_folders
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
from tallymart.warehouse import incremental
from tallymart.warehouse.merges import merge_fact_status
from tallymart.warehouse.quarantine import refresh_with_quarantine
from tallymart.warehouse.refresh import refresh, validate_warehouse
from tallymart.warehouse.star import StagedStar, Warehouse

# Job name -> (job class, static staging tables, streaming sources).
_STREAMING_JOBS = {
    "dim-product": (ProductDimensionJob, ["stg_translation"], ["stg_products"]),
    "fact-sales": (SalesFactJob, [], ["stg_orders", "stg_items"]),
    "item-dedup": (ItemDedupJob, [], ["stg_items"]),
    "daily-revenue": (DailyRevenueJob, ["stg_orders"], ["stg_items"]),
    "trailing-categories": (
        TrailingTopCategoriesJob,
        ["stg_orders", "stg_products"],
        ["stg_items"],
    ),
    "hourly-orders": (HourlyOrdersJob, [], ["stg_orders"]),
    "status-board": (OrderStatusCountsJob, [], ["order_updates"]),
    "stall-alerts": (StalledOrderAlertsJob, [], ["order_updates"]),
}
_FEEDS = {**STAGING_SCHEMAS, "order_updates": ORDER_UPDATES_SCHEMA}


def _show_dataframe(df: DataFrame, args: Namespace) -> None:
    df.show(args.show, truncate=False)


def _show_steps(steps: Sequence[statements.Step], args: Namespace) -> bool:
    for step in steps:
        print(f"Step {step.step_no}: {step.error_message or step.status}")
        if step.rows is not None:
            _show_dataframe(step.rows, args)
    return any(step.status == "failed" for step in steps)


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Store every CSV file of the deliveries as an all-text table."""
    _show_dataframe(load_folders(spark, args.folders, args.output), args)


def _analyse_csv(spark: SparkSession, args: Namespace) -> bool:
    """Run SQL over the delivered files, by default the three sample queries."""
    sql_statements = args.sql or list(SAMPLE_QUERIES.values())
    return _show_steps(
        run_csv_analysis(spark, args.folders, sql_statements, args.on_error), args
    )


def _build_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the warehouse from delivered files and check its keys."""
    _show_dataframe(
        validate_warehouse(
            build_warehouse_from_csv(spark, args.folders, args.warehouse)
        ),
        args,
    )


def _run_monitor(spark: SparkSession, args: Namespace) -> None:
    """Run the daily operations monitor on delivered files."""
    _show_dataframe(
        run_daily_monitor(spark, args.folders, args.output, args.as_of)[
            "headline_cards"
        ],
        args,
    )


def _export_chart_data(spark: SparkSession, args: Namespace) -> None:
    """Write the series behind the quarterly chart from delivered files."""
    _show_dataframe(run_quarterly_chart(spark, args.folders, args.output), args)


def _refresh_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the warehouse from staging and check its keys."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh_fn = refresh_with_quarantine if args.quarantine else refresh
    refresh_fn(warehouse, Staging.from_parquet(spark, args.staging), args.week_mode)
    _show_dataframe(validate_warehouse(warehouse), args)


def _load_batch(spark: SparkSession, args: Namespace) -> None:
    """Add the rows that staging received in a span of time to the warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    batch = incremental.Batch(args.number, args.since, args.before)
    incremental.load_batch(
        warehouse, Staging.from_parquet(spark, args.staging), batch, args.week_mode
    )
    _show_dataframe(incremental.get_load_history(warehouse, [batch.number]), args)


def _merge_updates(spark: SparkSession, args: Namespace) -> None:
    """Apply the staged feed of order updates to the stored fact."""
    updates_df = read_table(spark, args.staging, "order_updates", ORDER_UPDATES_SCHEMA)
    print(
        f"{merge_fact_status(Warehouse(spark, args.warehouse), updates_df).count()} fact rows changed."
    )


def _compact_fact_table(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the months of the stored fact that batches have left in small files."""
    print(
        f"Compacted months: {', '.join(Warehouse(spark, args.warehouse).fact_table.compact()) or 'none'}."
    )


def _write_reports(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild the star from staging and write the ten standing reports."""
    dates = ReportDates(args.as_of, args.year, args.month, args.day)
    status_df = run_sales_reports(
        spark, Staging.from_parquet(spark, args.staging), args.output, dates
    )
    _show_dataframe(status_df, args)
    return not status_df.where(status_df.error_message.isNotNull()).isEmpty()


def _report_order_stages(spark: SparkSession, args: Namespace) -> None:
    """Store the orders' stays in each status, and report where they wait."""
    _show_dataframe(
        run_order_stages(
            read_table(spark, args.staging, "order_updates", ORDER_UPDATES_SCHEMA),
            args.output,
        ),
        args,
    )


def _run_sql(spark: SparkSession, args: Namespace) -> bool:
    """Run SQL over staging, a stored warehouse, or both."""
    if args.staging:
        staging = Staging.from_parquet(spark, args.staging)
        statements.register_staging(staging)
        statements.register_star(StagedStar(staging))
    if args.warehouse:
        statements.register_star(Warehouse(spark, args.warehouse))
    return _show_steps(
        statements.run_statements(spark, args.sql, args.on_error, dict(args.param)),
        args,
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run one named query on staging, and optionally store its result."""
    result_df = get_named_queries()[args.name](spark, args.staging)
    _show_dataframe(
        store(result_df, args.output, args.name) if args.output else result_df, args
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that have landed, or with --interval keep it running."""
    job_class, static_tables, feeds = _STREAMING_JOBS[args.job]
    if static_tables and not args.staging:
        raise SystemExit(f"{args.job} needs --staging for {', '.join(static_tables)}.")
    staging = Staging.from_parquet(spark, args.staging)
    options = {
        name: getattr(args, name)
        for name in ("disorder", "salts")
        if getattr(args, name) is not None
    }
    if options and job_class is not SalesFactJob:
        raise SystemExit("--disorder and --salts apply only to fact-sales.")
    job = job_class(
        spark,
        args.output,
        *map(staging.table, static_tables),
        interval=args.interval,
        **options,
    )
    job.run(
        *[
            read_parquet_stream(spark, f"{args.inbox}/{name}", _FEEDS[name])
            for name in feeds
        ]
    )
    _show_dataframe(job.result(), args)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append newly delivered files of one kind to a typed table, or with --interval keep doing so."""
    job = CsvIngestJob(spark, args.output, args.file, args.interval)
    job.run(job.watch(args.inbox))


def _read_sql_statement(text: str) -> str:
    return Path(text).read_text("utf-8") if text.endswith(".sql") else text


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


_ARGUMENTS = {
    "folders": dict(
        nargs="+", metavar="FOLDER", help="a delivery: a folder of CSV files"
    ),
    "--staging": dict(help="folder of the staging tables"),
    "--warehouse": dict(help="location of the stored star schema"),
    "--output": dict(help="location to write to"),
    "--sql": dict(
        action="append",
        default=[],
        type=_read_sql_statement,
        help="one statement, or a .sql file that holds one",
    ),
    "--param": dict(
        action="append",
        default=[],
        nargs=2,
        metavar=("NAME", "VALUE"),
        help="value of a :NAME marker",
    ),
    "--on-error": dict(choices=["continue", "stop"], default="continue"),
    "--week-mode": dict(choices=WEEK_MODES, default="monday"),
    "--as-of": dict(type=date.fromisoformat, default=defaults.AS_OF),
    "--year": dict(type=int, default=defaults.DRILL_YEAR, help="year to drill into"),
    "--month": dict(
        type=int, default=defaults.DRILL_MONTH, help="month of that year to drill into"
    ),
    "--day": dict(
        type=date.fromisoformat, default=defaults.DRILL_DAY, help="date to drill into"
    ),
    "--number": dict(type=int, help="the batch's number; each is loaded only once"),
    "--since": dict(type=datetime.fromisoformat, help="start of the batch, included"),
    "--before": dict(
        type=datetime.fromisoformat, help="end of the batch, not included"
    ),
    "--inbox": dict(
        help="folder in which deliveries land, or which has one subfolder of Parquet files per feed"
    ),
    "--file": dict(choices=list(SOURCE_FILE_SCHEMAS), default="orders.csv"),
    "--interval": dict(help="time between micro-batches, like '1 minute'"),
    "--disorder": dict(
        type=_parse_hours,
        metavar="HOURS",
        help="how far out of order rows may land and still be matched",
    ),
    "--salts": dict(
        type=int,
        help="match in keyed state, with so many tasks per order; fixed at the first start",
    ),
    "--quarantine": dict(
        action="store_true", help="set aside rows that break a declared size or key"
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallymart", description="A sales warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable,
        required: Sequence[str],
        optional: Sequence[str] = (),
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in [*required, *optional]:
            subparser.add_argument(argument, **_ARGUMENTS[argument]).required = (
                argument in required
            )
        subparser.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="N",
            help="rows to print of each result",
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("load-csv", _load_csv, ["folders", "--output"])
    add_command("analyse-csv", _analyse_csv, ["folders"], ["--sql", "--on-error"])
    add_command("build", _build_warehouse, ["folders", "--warehouse"])
    add_command("monitor", _run_monitor, ["folders", "--output"], ["--as-of"])
    add_command("chart", _export_chart_data, ["folders", "--output"])
    add_command(
        "refresh",
        _refresh_warehouse,
        ["--staging", "--warehouse"],
        ["--week-mode", "--quarantine"],
    )
    add_command(
        "load-batch",
        _load_batch,
        ["--staging", "--warehouse", "--number"],
        ["--since", "--before", "--week-mode"],
    )
    add_command("merge-updates", _merge_updates, ["--staging", "--warehouse"])
    add_command("compact", _compact_fact_table, ["--warehouse"])
    add_command(
        "reports",
        _write_reports,
        ["--staging", "--output"],
        ["--as-of", "--year", "--month", "--day"],
    )
    add_command("stages", _report_order_stages, ["--staging", "--output"])
    add_command(
        "sql",
        _run_sql,
        ["--sql"],
        ["--staging", "--warehouse", "--param", "--on-error"],
    )
    add_command("ingest", _ingest, ["--inbox", "--output"], ["--file", "--interval"])
    stream_parser = add_command(
        "stream",
        _run_stream,
        ["--inbox", "--output"],
        ["--staging", "--interval", "--disorder", "--salts"],
    )
    stream_parser.add_argument("job", choices=list(_STREAMING_JOBS))
    query_parser = add_command("query", _run_query, ["--staging"], ["--output"])
    query_parser.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    failed = args.run(SparkSession.getActiveSession() or build_session(), args)
    return int(bool(failed))
