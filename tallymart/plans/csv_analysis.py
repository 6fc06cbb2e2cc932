"""Ad hoc SQL analysis directly on source CSV files, without building a warehouse."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import chain, count
from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, desc, lit, row_number

from tallymart.operators.frames import union_by_name
from tallymart.plans.statements import Step, register_views, run_statements
from tallymart.schemas import SOURCE_FILE_SCHEMAS
from tallymart.sources.csv_records import (
    SOURCE_FOLDER,
    SOURCE_HEADER,
    SOURCE_RECORD,
    CsvRecords,
    table_name,
)
from tallymart.sources.deliveries import read_csv_folders

log = logging.getLogger(__name__)

SAMPLE_QUERIES = {
    "customer_states": """
        SELECT customer_state AS label, CAST(NULL AS STRING) AS detail, count(*) AS row_count
        FROM customers
        GROUP BY ALL
        ORDER BY row_count DESC, label NULLS LAST
        LIMIT 10
    """,
    "seller_cities": """
        SELECT seller_city AS label, seller_state AS detail, count(*) AS row_count
        FROM sellers
        GROUP BY ALL
        ORDER BY row_count DESC, label NULLS LAST, detail NULLS LAST
        LIMIT 5
    """,
    "categories": """
        SELECT DISTINCT
            product_category_name AS label, product_category_name_english AS detail, CAST(NULL AS BIGINT) AS row_count
        FROM translation
        ORDER BY label NULLS LAST, detail NULLS LAST
        LIMIT 5
    """,
}


def deduplicate_sql_names(names: Iterable[str]) -> dict[str, str]:
    """Map each distinct name to a SQL identifier that is unique under case-insensitive comparison.

    On a collision, the first name is kept and later ones get a numeric suffix, such as ``Customers-2``.
    """
    sql_names, used_names = {}, set()
    for name in dict.fromkeys(names):
        suffixed_names = (f"{name}-{suffix}" for suffix in count(2))
        sql_names[name] = next(
            candidate
            for candidate in chain([name or "no-name"], suffixed_names)
            if candidate.lower() not in used_names
        )
        used_names.add(sql_names[name].lower())
        if sql_names[name] != name:
            log.warning("%r is called %r in SQL.", name, sql_names[name])
    return sql_names


def build_raw_views(csv: CsvRecords) -> dict[str, DataFrame]:
    """Build one all-string view per file name. Expected tables and columns exist even if missing from the input."""
    columns_by_file = defaultdict(
        list,
        {
            file_name: list(schema.names)
            for file_name, schema in SOURCE_FILE_SCHEMAS.items()
        },
    )
    for file_name, column_names in sorted(
        csv.headers.where("usable").select("file_name", "names").distinct().collect()
    ):
        columns_by_file[file_name] += column_names
    views = {}
    view_names = deduplicate_sql_names(map(table_name, columns_by_file))
    for file_name, column_names in columns_by_file.items():
        column_aliases = {
            column: [name]
            for name, column in deduplicate_sql_names(column_names).items()
        }
        df = csv.select_columns(file_name, csv.headers.where("usable"), column_aliases)
        views[view_names[table_name(file_name)]] = df.drop(
            SOURCE_FOLDER, SOURCE_RECORD, SOURCE_HEADER
        )
    return views


def run_csv_analysis(
    spark: SparkSession,
    folders: Sequence[str],
    statements: Sequence[str],
    on_error: Literal["continue", "stop"] = "continue",
) -> list[Step]:
    """Register the CSV files in ``folders`` as views (``orders`` for orders.csv), then run the statements in order."""
    register_views(build_raw_views(read_csv_folders(spark, folders)))
    return run_statements(spark, statements, on_error)


def sample_analysis(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Run the three sample queries and union their results, numbering rows within each ``report``."""
    steps = run_csv_analysis(
        spark, folders, list(SAMPLE_QUERIES.values()), on_error="stop"
    )
    for step in steps:
        if step.status == "failed":
            raise RuntimeError(step.error_message)
    results_df = union_by_name(
        step.rows.withColumn("report", lit(name))
        for name, step in zip(SAMPLE_QUERIES, steps)
    )
    window = Window.partitionBy("report").orderBy(
        desc("row_count"), *map(asc_nulls_last, ["label", "detail"])
    )
    return results_df.select(
        "report",
        row_number().over(window).alias("position"),
        "label",
        "detail",
        "row_count",
    )
