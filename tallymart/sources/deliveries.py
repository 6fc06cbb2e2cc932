"""Discover and read deliveries: folders of CSV files, named so that they sort in delivery order.

A large file may be delivered in parts split on line boundaries: ``orders.csv``, ``orders.csv.part-1`` and so on.
"""

import logging
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
)

from tallymart.operators.frames import create_local_dataframe
from tallymart.operators.joins import broadcast_if_small
from tallymart.operators.keys import min_by_key
from tallymart.schemas import BIGINT, SOURCE_FILE_SCHEMAS, INT, STRING, columns
from tallymart.session import session_settings
from tallymart.sources.csv_files import FILE_ERROR_MESSAGES, assemble_records
from tallymart.sources.csv_records import (
    SOURCE_FOLDER,
    SOURCE_RECORD,
    CsvRecords,
    cast_to_schema,
)
from tallymart.sources.files import FileEntry, Files, literal_path
from tallymart.sources.listed_lines import read_listed_lines
from tallymart.sources.staging import Staging

log = logging.getLogger(__name__)

# The source file of each staging table, and the files required to build the star schema.
STAGING_FILES = {
    "stg_orders": "orders.csv",
    "stg_items": "order_items.csv",
    "stg_customers": "customers.csv",
    "stg_products": "products.csv",
    "stg_sellers": "sellers.csv",
    "stg_translation": "translation.csv",
}
STAR_FILES = (
    "orders.csv",
    "order_items.csv",
    "products.csv",
    "customers.csv",
    "translation.csv",
)

_PART_NAME = re.compile(r"(.*?)(?:\.part-(\d+))?", re.DOTALL)
# File names that Spark treats as hidden or cannot open.
_HADOOP_UNSAFE_NAME = re.compile(r"^[._]|:")
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_FILE_KEY_SCHEMA = columns(folder=STRING, file_name=STRING)
_LINES_SCHEMA = columns(place=STRING, start=BIGINT, line_id=BIGINT, value=STRING)


class RejectedFileError(RuntimeError):
    """Raised when a required file is unreadable, is not valid UTF-8 or has an unclosed quote."""


class CsvFile(NamedTuple):
    """A delivered CSV file. ``folder`` is the delivery name: the last segment of the folder's path."""

    folder: str
    file_name: str
    parts: Sequence[FileEntry]

    @property
    def size(self) -> int:
        return sum(part.size for part in self.parts)


def delivery_name(folder: str) -> str:
    """Return the folder's base name, which identifies its rows in source metadata and storage."""
    return folder.rstrip("/").rpartition("/")[2]


def find_csv_files(
    spark: SparkSession,
    folders: Sequence[str],
    file_names: Collection[str] | None = None,
) -> list[CsvFile]:
    """List the files directly in ``folders`` that end in '.csv' (case-sensitive), or only those in ``file_names``."""
    invalid_names = [
        name
        for name, count in Counter(map(delivery_name, folders)).items()
        if count > 1 or name in ("", ".", "..")
    ]
    if invalid_names:
        raise ValueError(
            f"Every delivery folder needs a name of its own; got {invalid_names}."
        )
    fs, csv_files = Files(spark), []
    for folder in folders:
        parts_by_name = defaultdict(list)
        for entry in fs.entries(folder):
            if not entry.is_folder:
                name, part_no = _PART_NAME.fullmatch(entry.name).groups(default="-1")
                parts_by_name[name].append((int(part_no), entry))
        for name, numbered_parts in parts_by_name.items():
            sorted_parts = [entry for _, entry in sorted(numbered_parts)]
            if sorted_parts[0].name == name and (
                name.endswith(".csv") if file_names is None else name in file_names
            ):
                csv_files.append(CsvFile(delivery_name(folder), name, sorted_parts))
    return csv_files


def get_file_sizes(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    """Return the ``folder``, ``file_name`` and ``size`` of each file."""
    rows = [(file.folder, file.file_name, file.size) for file in files]
    return create_local_dataframe(spark, rows, columns(_FILE_KEY_SCHEMA, size=BIGINT))


def read_csv_files(spark: SparkSession, files: Sequence[CsvFile]) -> CsvRecords:
    """Read UTF-8 CSV files. Invalid files yield no records and are listed in the result's ``refused``."""
    parts = [
        (file.folder, file.file_name, part_no, part)
        for file in files
        for part_no, part in enumerate(file.parts)
    ]
    part_rows = [(*part_key, _path_key(part)) for *part_key, part in parts]
    part_lookup_df = broadcast_if_small(
        create_local_dataframe(
            spark, part_rows, columns(_FILE_KEY_SCHEMA, part=INT, place=STRING)
        )
    )
    lines_df = _read_lines(
        spark,
        [part.path for *_, part in parts if not _HADOOP_UNSAFE_NAME.search(part.name)],
    )
    if unsafe_name_parts := {
        _path_key(part): part
        for *_, part in parts
        if _HADOOP_UNSAFE_NAME.search(part.name)
    }:
        lines_df = lines_df.union(read_listed_lines(spark, unsafe_name_parts))
    lines_df = lines_df.join(part_lookup_df, "place").drop("place")
    records_df, rejected_files_df = assemble_records(
        lines_df, get_file_sizes(spark, files)
    )
    return CsvRecords(
        records_df, records_df.where(col("record_no") == 1), rejected_files_df
    )


def _path_key(part: FileEntry) -> str:
    """Return a file part's join key: the last two segments of its path."""
    return "/".join(part.path.split("/")[-2:])


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files as lines. A read error truncates only its own split and is detected later as missing bytes."""
    if not paths:
        return create_local_dataframe(spark, [], _LINES_SCHEMA)
    reader = spark.read.options(
        lineSep="\n", ignoreCorruptFiles=True, ignoreMissingFiles=True
    )
    # By default, Spark would launch one file listing task per path.
    listing_parallelism = spark.conf.get(_LISTING_PARALLELISM_KEY, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with session_settings(spark, {_LISTING_PARALLELISM_KEY: listing_parallelism}):
        text_df = reader.text([literal_path(path) for path in paths])
    # The path is a URI, in which a plus sign is a literal rather than an encoded space.
    path_suffix = substring_index("_metadata.file_path", "/", -2)
    path_key = when(
        path_suffix.contains("%"),
        url_decode(replace(path_suffix, lit("+"), lit("%2B"))),
    ).otherwise(path_suffix)
    lines_df = text_df.select(
        path_key, "_metadata.file_block_start", monotonically_increasing_id(), "value"
    )
    return lines_df.toDF(*_LINES_SCHEMA.names)


def read_csv_folders(
    spark: SparkSession,
    folders: Sequence[str],
    file_names: Collection[str] | None = None,
) -> CsvRecords:
    """Read all CSV files in ``folders``, or only those in ``file_names``. Rejected files are skipped with a warning."""
    csv_records = read_csv_files(spark, find_csv_files(spark, folders, file_names))
    if rejection_message := _describe_rejected_files(csv_records):
        log.warning(rejection_message)
    return csv_records


def read_required_files(
    spark: SparkSession, folders: Sequence[str], file_names: Collection[str]
) -> CsvRecords:
    """Read the named files, raising an error if any is rejected or is not found in at least one folder."""
    files = find_csv_files(spark, folders, file_names)
    if missing := sorted(set(file_names) - {file.file_name for file in files}):
        raise FileNotFoundError(f"No delivery folder holds {', '.join(missing)}.")
    csv_records = read_csv_files(spark, files)
    if rejection_message := _describe_rejected_files(csv_records):
        raise RejectedFileError(rejection_message)
    return csv_records


def _describe_rejected_files(csv_records: CsvRecords) -> str | None:
    count, first = csv_records.refused.agg(F.count("*"), F.min(struct("*"))).first()
    return (
        first
        and f"Files refused: {count}. The first is {first.folder}/{first.file_name}. {FILE_ERROR_MESSAGES[first.fault]}"
    )


def build_staging_from_raw(scan: Callable[[str, Sequence[str]], DataFrame]) -> Staging:
    """Build typed staging tables from raw strings. ``scan`` reads the given columns from all files with a given name.

    Rows are ordered by folder and then record number, which sets precedence when deduplicating ids and translations.
    """

    def load_table(name: str) -> DataFrame:
        schema = SOURCE_FILE_SCHEMAS[STAGING_FILES[name]]
        typed_df = cast_to_schema(
            scan(STAGING_FILES[name], schema.names), schema
        ).select(struct(SOURCE_FOLDER, SOURCE_RECORD).alias("row_no"), *schema.names)
        return (
            min_by_key(typed_df, "product_category_name", "row_no")
            if name == "stg_translation"
            else typed_df
        )

    return Staging(load_table)
