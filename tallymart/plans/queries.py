"""Entry points for trial runs of the staging-based jobs on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.defaults import DRILL_YEAR
from tallymart.operators.frames import union_by_name
from tallymart.plans.order_stages import run_order_stages
from tallymart.plans.sales_reports import run_sales_reports
from tallymart.schemas import ORDER_UPDATES_SCHEMA
from tallymart.session import create_isolated_session, create_scratch_dir
from tallymart.sources.staging import Staging, read_table
from tallymart.warehouse.star import STAR_SOURCES, StagedStar

WEEKEND_SLICE_SQL = """
    SELECT
        customer_state,
        category_name_english,
        count(*) AS units,
        count(DISTINCT order_id) AS total_orders,
        sum(revenue) AS total_revenue
    FROM dated_sales
    LEFT JOIN dim_customer USING (customer_key)
    LEFT JOIN dim_product USING (product_key)
    WHERE year = :year AND quarter = :quarter AND is_weekend = :weekend
    GROUP BY ALL
"""

# The third statement fails intentionally, to show how each error policy handles the fourth.
SQL_SCRIPT_WITH_ERROR = (
    "CREATE TEMPORARY VIEW dated_orders AS SELECT * FROM stg_orders WHERE order_purchase_timestamp IS NOT NULL",
    """
    CREATE TEMPORARY VIEW order_lines AS
    SELECT order_id, order_status, product_id, price FROM dated_orders JOIN stg_items USING (order_id)
    """,
    "SELECT discount FROM order_lines",
    "SELECT DISTINCT order_status FROM order_lines",
)


def sales_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema, write the ten standard reports and return their row counts."""
    report_statuses = run_sales_reports(
        spark,
        Staging.from_parquet(spark, data_dir),
        create_scratch_dir(spark, "reports"),
    )
    return report_statuses.select("report", "row_count")


def order_stage_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each order's status intervals and return duration statistics per status transition."""
    updates = read_table(spark, data_dir, "order_updates", ORDER_UPDATES_SCHEMA)
    return run_order_stages(updates, create_scratch_dir(spark, "order-stages"))
