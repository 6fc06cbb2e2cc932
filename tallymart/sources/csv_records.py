"""Parse CSV records into tables. Each file is parsed using its own header, so columns may differ between files.

A record whose field count differs from its header's is malformed (ragged) and is dropped. Empty fields are null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    bool_and,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    count_if,
    exists,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from tallymart.functions import csv
from tallymart.functions.conversion import INTEGER_PATTERN, DECIMAL_PATTERN, cast_string
from tallymart.operators.frames import create_local_dataframe, quote_identifier
from tallymart.operators.joins import fits_broadcast
from tallymart.operators.keys import top_n_per_key
from tallymart.schemas import STRING, columns
from tallymart.session import materialize

FILE_KEY = ["folder", "file_name"]
REJECTED_FILES_SCHEMA = columns(folder=STRING, file_name=STRING, fault=STRING)

# Source metadata columns. Name cleaning removes hyphens, so these cannot collide with a delivered column.
SOURCE_FOLDER = "source-folder"
SOURCE_RECORD = "source-record"
SOURCE_HEADER = "source-header"


def table_name(file_name: str) -> str:
    """Return the name of the table that a file is loaded into."""
    return file_name.removesuffix(".csv")


def spelled_exactly(name: str) -> Column:
    """Return column ``name`` of :meth:`CsvRecords.select_columns` output, or null if the header lacks that exact name."""
    return when(
        col(SOURCE_HEADER).contains(f"-{name}-"), col(quote_identifier(name))
    ).alias(name)


def cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the types in ``schema``; ``bad_fields`` counts the values that became null."""
    cast_columns = {
        field.name: cast_string(col(quote_identifier(field.name)), field.dataType)
        for field in schema
    }
    failure_flags = [
        (isnotnull(quote_identifier(name)) & value.isNull()).cast("int")
        for name, value in cast_columns.items()
    ]
    return raw_df.withColumns(
        {**cast_columns, "bad_fields": sum(failure_flags, lit(0))}
    )


class CsvRecords:
    """A collection of CSV files, stored as rows of ``folder``, ``file_name``, ``record_no`` and ``raw_text``."""

    def __init__(
        self,
        records_df: DataFrame,
        header_records_df: DataFrame | None = None,
        rejected_files_df: DataFrame | None = None,
    ):
        """Parse each file's first record as its header. Pass ``header_records_df`` to skip looking those records up.

        ``rejected_files_df`` lists the files whose records were excluded, with the error code in ``fault``.
        """
        if header_records_df is None:
            header_records_df = top_n_per_key(records_df, FILE_KEY, ["record_no"], 1)
        names = col("names")
        self.records = records_df
        self.refused = (
            create_local_dataframe(records_df.sparkSession, [], REJECTED_FILES_SCHEMA)
            if rejected_files_df is None
            else rejected_files_df
        )
        self.headers = materialize(
            header_records_df.withColumn(
                "raw_names", csv.parse_header_names(col("raw_text"))
            )
            .withColumn("names", transform("raw_names", csv.clean_name))
            .withColumn(
                "usable",
                (size(names) > 0)
                & ~exists(names, lambda name: csv.is_duplicate_name(name, names)),
            )
            .select(
                *FILE_KEY,
                col("record_no").alias("header_no"),
                "raw_names",
                "names",
                "usable",
            )
        )
        self._headers_are_small = fits_broadcast(self.headers)

    def scan(self, file_name: str, column_names: Sequence[str]) -> DataFrame:
        """Read the given columns as raw strings from all files named ``file_name``, with source metadata.

        Missing columns are null. A file whose header is blank or has duplicate names yields no rows.
        """
        headers_df = self.headers.where("usable")
        return self.select_columns(
            file_name, headers_df, {name: [name] for name in column_names}
        ).drop(SOURCE_HEADER)

    def select_columns(
        self,
        file_name: str,
        headers_df: DataFrame,
        column_aliases: Mapping[str, Sequence[str]],
    ) -> DataFrame:
        """Like :meth:`scan`, but read only the files in ``headers_df`` and match each column by any of its aliases.

        Each row also includes its source file's header; see :func:`spelled_exactly`.
        """

        def find_position(aliases: Sequence[str]) -> Column:
            return (
                array_max(
                    array(*[array_position("names", name) for name in aliases])
                ).cast("int")
                - 1
            )

        header = concat(lit("-"), array_join("names", "-"), lit("-"))
        positions_df = headers_df.where(col("file_name") == file_name).withColumns(
            {
                "positions": array(*map(find_position, column_aliases.values())),
                "header": header,
            }
        )
        valid_df = self._fitting(positions_df)
        values = [
            csv.unquote_field(get("fields", col("positions")[index]))
            for index in range(len(column_aliases))
        ]
        selected_df = valid_df.select(*values, "folder", "record_no", "header")
        return selected_df.toDF(
            *column_aliases, SOURCE_FOLDER, SOURCE_RECORD, SOURCE_HEADER
        )

    def record_counts(self) -> DataFrame:
        """Return each file's header and its counts of loaded and dropped data records."""
        is_valid = col("fields_found") == col("fields_expected")
        counts_df = (
            self._measured()
            .groupBy(*FILE_KEY)
            .agg(
                count_if(is_valid).alias("rows_loaded"),
                count_if(~is_valid).alias("rows_dropped"),
            )
        )
        return (
            self.headers.select(*FILE_KEY, "names", "usable")
            .join(counts_df, FILE_KEY, "left")
            .fillna(0)
        )

    def ragged_records(self) -> DataFrame:
        """Return the raw records that are dropped because their field count differs from the header's."""
        malformed_df = self._measured().where(
            col("fields_found") != col("fields_expected")
        )
        return malformed_df.select(
            *FILE_KEY, "record_no", "fields_expected", "fields_found", "raw_text"
        )

    def rejected_values(self, file_name: str, schema: StructType) -> DataFrame:
        """Return the values that :func:`cast_to_schema` turns into null, with their locations, for reporting upstream."""
        non_string_fields = [
            field for field in schema if not isinstance(field.dataType, StringType)
        ]
        raw_df = self.scan(file_name, [field.name for field in non_string_fields])
        invalid_values = [
            when(
                isnull(cast_string(raw_df[field.name], field.dataType)),
                raw_df[field.name],
            ).alias(field.name)
            for field in non_string_fields
        ]
        location_columns = {
            "folder": raw_df[SOURCE_FOLDER],
            "file_name": lit(file_name),
            "record_no": raw_df[SOURCE_RECORD],
        }
        return (
            raw_df.withColumns(location_columns)
            .unpivot(list(location_columns), invalid_values, "column_name", "value")
            .dropna()
        )

    def infer_schemas(self) -> DataFrame:
        """Return the raw name, cleaned name and narrowest compatible type of each column in each file."""
        value = col("value")
        column_stats_df = (
            self._fitting(self.headers)
            .select(*FILE_KEY, posexplode("fields").alias("position", "value"))
            .withColumn("value", csv.unquote_field(value))
            .groupBy(*FILE_KEY, "position")
            .agg(
                count(value).alias("filled_values"),
                when(bool_and(value.rlike(INTEGER_PATTERN)), "integer")
                .when(bool_and(value.rlike(DECIMAL_PATTERN)), "real")
                .alias("inferred_type"),
            )
        )
        header_columns_df = (
            self.headers.select(
                *FILE_KEY,
                "names",
                posexplode("raw_names").alias("position", "raw_name"),
            )
            .withColumn("column_name", get("names", "position"))
            .withColumn(
                "name_clash", csv.is_duplicate_name(col("column_name"), col("names"))
            )
            .drop("names")
        )
        schemas_df = header_columns_df.join(
            column_stats_df, [*FILE_KEY, "position"], "left"
        )
        return schemas_df.fillna({"filled_values": 0, "inferred_type": "text"})

    def scan_inferred(self, file_name: str) -> DataFrame:
        """Read all columns of the files named ``file_name`` using an inferred schema, with source metadata.

        A column is inferred as bigint or double if all its values across those files match that type. Leading zeros
        are then lost, and ``bad_fields`` counts integers that overflow a bigint.
        """
        column_types_df = (
            self.infer_schemas()
            .where(col("file_name") == file_name)
            .join(self.headers.where("usable"), FILE_KEY, "left_semi")
            .groupBy("column_name")
            .agg(
                F.min(struct("folder", "position")).alias("first_seen"),
                collect_set(when(col("filled_values") > 0, col("inferred_type"))).alias(
                    "types"
                ),
            )
        )
        schema = StructType()
        for name, _, types in sorted(
            column_types_df.collect(), key=lambda row: row.first_seen
        ):
            schema.add(
                name,
                (
                    "string"
                    if not types or "text" in types
                    else "double" if "real" in types else "long"
                ),
            )
        return cast_to_schema(self.scan(file_name, schema.names), schema)

    def _fitting(self, headers_df: DataFrame) -> DataFrame:
        """Return the records of the files in ``headers_df`` that have as many ``fields`` as their header."""
        parsed_df = self.records.withColumn(
            "fields", csv.split_raw_fields(col("raw_text"))
        )
        return self._after_headers(parsed_df, headers_df).where(
            size("fields") == size("names")
        )

    def _measured(self) -> DataFrame:
        """Return all data records with their ``fields_found`` and ``fields_expected`` counts."""
        field_counts_df = self.records.withColumn(
            "fields_found", csv.count_fields(col("raw_text"))
        )
        return self._after_headers(field_counts_df, self.headers).withColumn(
            "fields_expected", size("names")
        )

    def _after_headers(self, records_df: DataFrame, headers_df: DataFrame) -> DataFrame:
        joined_df = records_df.join(
            broadcast(headers_df) if self._headers_are_small else headers_df, FILE_KEY
        )
        return joined_df.where(col("record_no") > col("header_no"))
