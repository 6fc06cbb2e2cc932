"""Entry points for running data quality checks on the staging tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.quality.audit import audit_tables, find_length_violations
from tallymart.quality.keys import orphan_report, find_staging_key_violations
from tallymart.quality.reconciliation import reconcile_revenue
from tallymart.schemas import STAGING_SCHEMAS
from tallymart.sources.staging import Staging, read_table
from tallymart.warehouse.star import StagedStar


def staging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staging column as stored: position, data type, row count and null count."""
    return audit_tables(
        {name: read_table(spark, data_dir, name) for name in STAGING_SCHEMAS}
    )


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate order, customer, product and seller IDs."""
    return find_staging_key_violations(Staging.from_parquet(spark, data_dir))


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows whose date, product or customer key is missing from its dimension."""
    return orphan_report(StagedStar.from_parquet(spark, data_dir))


def declared_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staging values that exceed their declared column lengths."""
    return find_length_violations(Staging.from_parquet(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staged item revenue with fact table revenue, grouped by the cause of any difference."""
    staging = Staging.from_parquet(spark, data_dir)
    return reconcile_revenue(staging.orders, staging.items)
