"""Raw Parquet tables that store delivered files as strings: one table per file name, one partition per delivery."""

import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import chain
from operator import call
from typing import Literal
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymart.functions.measures import zero_if_null
from tallymart.operators.frames import create_local_dataframe, union_by_name
from tallymart.schemas import BIGINT, STRING, columns
from tallymart.session import materialize, run_concurrently
from tallymart.sources.csv_files import FILE_ERROR_MESSAGES
from tallymart.sources.csv_records import (
    FILE_KEY,
    SOURCE_FOLDER,
    SOURCE_HEADER,
    SOURCE_RECORD,
    CsvRecords,
    spelled_exactly,
    table_name,
)
from tallymart.sources.deliveries import (
    CsvFile,
    delivery_name,
    get_file_sizes,
    find_csv_files,
    read_csv_files,
)
from tallymart.sources.files import Files, literal_path

log = logging.getLogger(__name__)

_INVALID_HEADER_MESSAGE = (
    "The header is blank, or two of its names differ only in case."
)

# Characters that Spark percent-encodes (%XX) in partition directory names.
_ESCAPED_IN_PARTITIONS = r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]"""
# Also escape a leading dot or underscore so that a table directory is not treated as hidden.
_ESCAPED_IN_TABLES = rf"^[._]|{_ESCAPED_IN_PARTITIONS}"


def _escape(name: str, pattern: str) -> str:
    return re.sub(pattern, lambda match: f"%{ord(match[0]):02X}", name)


def group_column_name_variants(
    headers: Iterable[Sequence[str]],
) -> dict[str, list[str]]:
    """Group column names across headers case-insensitively, mapping each first spelling to all its variants."""
    variants = defaultdict(dict)
    for names in headers:
        for name in names:
            variants[name.lower()][name] = None
    return {
        next(iter(spellings)) or "no-name": list(spellings)
        for spellings in variants.values()
    }


class RawTables:
    """Reads and writes the raw, string-typed tables under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._files = Files(spark)

    def deliveries(self, file_name: str) -> set[str]:
        """Return the deliveries for which ``file_name`` has been loaded, including those with no rows."""
        partitions = self._files.matching(
            self._table_path(file_name), f"{SOURCE_FOLDER}=*"
        )
        return {unquote(partition.name.partition("=")[2]) for partition in partitions}

    def read(self, file_name: str) -> DataFrame:
        """Read the table for ``file_name``, merging the schemas of all deliveries."""
        raw_df = self.spark.read.parquet(
            literal_path(self._table_path(file_name)), mergeSchema=True
        )
        return raw_df.where(isnotnull(SOURCE_RECORD)).drop(
            SOURCE_FOLDER, SOURCE_RECORD, SOURCE_HEADER
        )

    def scan(self, file_name: str, column_names: Sequence[str]) -> DataFrame:
        """Read columns by exact name, plus row lineage. Missing columns are null; a missing table yields no rows."""
        lineage_columns = {
            SOURCE_RECORD: BIGINT,
            SOURCE_HEADER: STRING,
            SOURCE_FOLDER: STRING,
        }
        schema = columns(**dict.fromkeys(column_names, STRING), **lineage_columns)
        path = self._table_path(file_name)
        if self._files.exists(path):
            raw_df = (
                self.spark.read.schema(schema)
                .parquet(literal_path(path))
                .where(isnotnull(SOURCE_RECORD))
            )
        else:
            raw_df = create_local_dataframe(self.spark, [], schema)
        return raw_df.select(
            *map(spelled_exactly, column_names), SOURCE_RECORD, SOURCE_FOLDER
        )

    def store(self, files: Sequence[CsvFile], keep_unusable: bool = False) -> DataFrame:
        """Overwrite each file's partition with its valid rows, and return the load result per file.

        The result has each file's ``size``, ``fault``, column ``names``, ``rows_loaded`` and ``rows_dropped``, and
        whether it was ``stored``. A file with a ``fault`` is rejected, and its previously loaded data is retained.
        Files with an invalid header are also skipped, unless ``keep_unusable`` loads them with the positional
        column names ``_c0``, ``_c1``, etc. Each table is written once, regardless of the number of deliveries.
        """
        csv = read_csv_files(self.spark, files)
        positional_names = transform(
            "names", lambda _, index: concat(lit("_c"), index.cast(STRING))
        )
        column_names = when(col("usable"), col("names")).otherwise(positional_names)
        is_accepted = col("usable").eqNullSafe(True) | lit(keep_unusable)
        file_stats_df = (
            get_file_sizes(self.spark, files)
            .join(csv.refused, FILE_KEY, "left")
            .join(csv.record_counts(), FILE_KEY, "left")
        )
        results_df = materialize(
            file_stats_df.withColumns(
                {"names": column_names, "stored": is_accepted & isnull("fault")}
            )
        )

        layouts = defaultdict(list)
        empty_deliveries = defaultdict(list)
        empty_deliveries_agg = collect_list(
            when(zero_if_null("rows_loaded") == 0, col("folder"))
        )
        layout_groups = (
            results_df.where("stored")
            .groupBy("file_name", "names")
            .agg(F.min("folder"), empty_deliveries_agg)
            .collect()
        )
        for file_name, layout, _, folders in sorted(
            layout_groups, key=lambda row: row[2]
        ):
            layouts[file_name].append(layout or [])
            empty_deliveries[file_name] += folders
        headers = csv.headers.where(is_accepted).withColumn("names", column_names)
        write_tasks = [
            partial(
                self._write, csv, headers, name, layouts[name], empty_deliveries[name]
            )
            for name in layouts
        ]
        run_concurrently(self.spark, call, write_tasks)
        return results_df

    def _write(
        self,
        csv: CsvRecords,
        headers: DataFrame,
        file_name: str,
        layouts: list[list[str]],
        empty_deliveries: list[str],
    ) -> None:
        # Dynamic partition overwrite replaces only partitions that receive rows, so a file without rows gets a
        # placeholder row whose Parquet file is then emptied. If the job stops in between, reads filter it out.
        df = csv.select_columns(file_name, headers, group_column_name_variants(layouts))
        placeholders_df = create_local_dataframe(
            self.spark, zip(empty_deliveries), columns(**{SOURCE_FOLDER: STRING})
        )
        padded_df = placeholders_df.select(
            *[name if name == SOURCE_FOLDER else lit(None) for name in df.columns]
        )
        writer = (
            df.union(padded_df)
            .write.option("partitionOverwriteMode", "dynamic")
            .partitionBy(SOURCE_FOLDER)
        )
        writer.parquet(self._table_path(file_name), mode="overwrite")
        empty_parquet = _empty_parquet_file(df.drop(SOURCE_FOLDER).schema)
        for folder in empty_deliveries:
            partition_path = f"{self._table_path(file_name)}/{SOURCE_FOLDER}={_escape(folder, _ESCAPED_IN_PARTITIONS)}"
            for placeholder in self._files.entries(partition_path):
                self._files.write(placeholder.path, empty_parquet)

    def _table_path(self, file_name: str) -> str:
        return f"{self.location}/{_escape(table_name(file_name), _ESCAPED_IN_TABLES) or '%'}"


def _empty_parquet_file(schema: StructType) -> bytes:
    buffer = pa.BufferOutputStream()
    pq.ParquetWriter(buffer, to_arrow_schema(schema)).close()
    return buffer.getvalue().to_pybytes()


def load_folders(
    spark: SparkSession, folders: Sequence[str], location: str
) -> DataFrame:
    """Load each CSV file in ``folders`` into a raw table and report its ``status``: 'loaded', 'empty' or 'failed'.

    A file fails if its header is blank or has name collisions, or if it has a ``fault``: 'unreadable', 'not_utf8' or
    'open_quote'. None of its rows are loaded, and ``error_message`` gives the reason. Other files are unaffected.
    Reloading a folder overwrites its rows.
    """
    results_df = RawTables(spark, location).store(find_csv_files(spark, folders))
    is_stored = col("stored")
    status = (
        when(is_stored, "loaded").when(col("size") == 0, "empty").otherwise("failed")
    )
    error_message = coalesce(
        create_map(*map(lit, chain(*FILE_ERROR_MESSAGES.items())))[col("fault")],
        lit(_INVALID_HEADER_MESSAGE),
    )
    return results_df.select(
        *FILE_KEY,
        left("file_name", length("file_name") - len(".csv")).alias("table_name"),
        status.alias("status"),
        when(is_stored, size("names")).alias("column_count"),
        *[
            when(is_stored, col(name)).alias(name)
            for name in ("rows_loaded", "rows_dropped")
        ],
        "fault",
        when(status == "failed", error_message).alias("error_message"),
    ).orderBy(*FILE_KEY)


def load_required_files(
    spark: SparkSession,
    folders: Sequence[str],
    location: str,
    file_names: Sequence[str],
    if_loaded: Literal["skip", "replace"] = "skip",
    on_missing: Literal["report", "stop"] = "report",
) -> DataFrame:
    """Load ``file_names`` from each folder into raw tables; return the ``action`` and ``stored_rows`` per file.

    The action is 'loaded', 'skipped', 'replaced' or 'missing', or the error code of a rejected file. With
    ``on_missing='stop'``, a folder's load stops at the first missing file, and its remaining files are 'not_reached'.
    """
    if if_loaded not in ("skip", "replace") or on_missing not in ("report", "stop"):
        raise ValueError(
            f"Unknown policy in if_loaded={if_loaded!r}, on_missing={on_missing!r}."
        )
    tables = RawTables(spark, location)
    files_by_key = {
        (file.folder, file.file_name): file
        for file in find_csv_files(spark, folders, file_names)
    }
    loaded_deliveries = {name: tables.deliveries(name) for name in file_names}
    actions = {}
    for folder in map(delivery_name, folders):
        stopped = False
        for name in file_names:
            if stopped:
                action = "not_reached"
            elif (folder, name) not in files_by_key:
                log.warning("Delivery %s lacks %s.", folder, name)
                action, stopped = "missing", on_missing == "stop"
            elif folder in loaded_deliveries[name]:
                action = "skipped" if if_loaded == "skip" else "replaced"
            else:
                action = "loaded"
            actions[folder, name] = action

    results_df = create_local_dataframe(
        spark,
        [
            (*key, action, 0 if key in files_by_key else None)
            for key, action in actions.items()
        ],
        columns(folder=STRING, file_name=STRING, action=STRING, stored_rows=BIGINT),
    )
    if files_to_load := [
        files_by_key[key]
        for key, action in actions.items()
        if action in ("loaded", "replaced")
    ]:
        errors_df = tables.store(files_to_load, keep_unusable=True).select(
            *FILE_KEY, "fault"
        )
        results_df = (
            results_df.join(errors_df, FILE_KEY, "left")
            .withColumn("action", coalesce("fault", "action"))
            .drop("fault")
        )
    loaded_df = union_by_name(
        tables.scan(name, []).select(SOURCE_FOLDER, lit(name)).toDF(*FILE_KEY)
        for name in file_names
    )
    report_df = results_df.join(loaded_df.groupBy(*FILE_KEY).count(), FILE_KEY, "left")
    return materialize(
        report_df.withColumn(
            "stored_rows", col("stored_rows") + zero_if_null("count")
        ).drop("count")
    )
