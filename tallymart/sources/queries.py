"""Convenience queries over the archived CSV records in the ``landing_records`` table under ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators.frames import union_by_name
from tallymart.schemas import CSV_RECORDS_SCHEMA, SOURCE_FILE_SCHEMAS
from tallymart.sources.csv_records import SOURCE_FOLDER, SOURCE_RECORD, CsvRecords
from tallymart.sources.staging import read_table


def _read_archived_records(spark: SparkSession, data_dir: str) -> CsvRecords:
    """Read the archived records of files eligible for loading: top-level files ending in '.csv'."""
    records = read_table(spark, data_dir, "landing_records", CSV_RECORDS_SCHEMA)
    return CsvRecords(
        records.where(
            records.file_name.endswith(".csv") & ~records.file_name.contains("/")
        )
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized column names, name collisions and inferred types of every delivered CSV file."""
    return _read_archived_records(spark, data_dir).infer_schemas()


def csv_ragged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records dropped during loading because their field count differs from the header's."""
    return _read_archived_records(spark, data_dir).ragged_records()


def csv_rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source timestamps, amounts and measures that cannot be cast to their declared types."""
    archive = _read_archived_records(spark, data_dir)
    typed_file_names = ("orders.csv", "order_items.csv", "products.csv")
    return union_by_name(
        archive.rejected_values(name, SOURCE_FILE_SCHEMAS[name])
        for name in typed_file_names
    )


def csv_inferred_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered products with an inferred schema instead of the declared one."""
    products = _read_archived_records(spark, data_dir).scan_inferred("products.csv")
    return products.withColumnsRenamed(
        {SOURCE_FOLDER: "folder", SOURCE_RECORD: "record_no"}
    )
