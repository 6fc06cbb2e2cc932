"""Parquet tables with idempotent loads that can be retried after an interruption at any point.

A table is a plain Parquet directory that any tool can read. In-progress writes are staged in subdirectories prefixed
with an underscore, which readers ignore. Each table supports a single writer at a time.
"""

from collections import defaultdict
from collections.abc import Callable
from statistics import median
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallymart.operators.frames import conform_to_schema
from tallymart.operators.joins import filter_new_rows, broadcast_if_small
from tallymart.schemas import INT, columns
from tallymart.session import materialize, force_skew_join_optimization
from tallymart.sources.files import Files, literal_path

LOAD_NO = "load_no"
SMALL_FILE_BYTES = 8 << 20

# Subdirectory with one empty marker file per write, named after the highest serial number written.
_SERIALS = "_serials"


def table_path(location: str, name: str) -> str:
    """Return the table's path. It is always a subdirectory of ``location``, so an overwrite affects nothing else."""
    if not name.isidentifier() or name.startswith("_"):
        raise ValueError(f"{name!r} is not a table name.")
    return f"{location.rstrip('/')}/{name}"


class StoredTable:
    """A Parquet table ``name`` under ``location``, with a declared schema and at most one partition column.

    If ``serial`` names a column, every write records its high-water mark so that numbering can resume from it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str,
        schema: StructType,
        partition_by: str | None = None,
        serial: str | None = None,
    ):
        force_skew_join_optimization(spark)
        self.spark = spark
        self.name = name
        self.path = table_path(location, name)
        self.schema = schema
        self.partition_by = partition_by
        self.serial = serial
        self._files = Files(spark)
        self._data_files = "*=*/part-*" if partition_by else "part-*"
        self._rewrite_folder = f"{self.path}/_rewrite/rows"

    def create(self) -> "StoredTable":
        """Create an empty, readable table if it does not exist."""
        self._files.make_folder(self.path)
        return self

    def read(self) -> DataFrame:
        """Read the table with its declared schema."""
        return self._scan(self.path, self.schema)

    def read_with_load_no(self) -> DataFrame:
        """Read the table with ``load_no``: the load that appended each row, or null if it was not appended."""
        return self._scan(self.path, self._traced_schema)

    def read_partitions(self, predicate: Callable[[int], bool]) -> DataFrame:
        """Read the partitions matching ``predicate``, with ``load_no``. Files in pruned partitions are not listed."""
        partitions = self._files.matching(self.path, f"{self.partition_by}=*")
        paths = [
            partition.path
            for partition in partitions
            if predicate(int(partition.name.partition("=")[2]))
        ]
        reader = self.spark.read.schema(self._traced_schema).option(
            "basePath", self.path
        )
        return reader.parquet(*map(literal_path, paths)).select(
            *self._traced_schema.names
        )

    def last_serial(self) -> int:
        """Return the highest assigned serial number, or 0. The table is scanned only if no marker file exists."""
        if markers := self._files.matching(f"{self.path}/{_SERIALS}", "*"):
            return max(int(marker.name) for marker in markers)
        return self.read().agg(F.max(self.serial)).first()[0] or 0

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._write_new(conform_to_schema(rows, self.schema), self.path)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        ``rows`` must not derive from this table: an interruption can lose a partition, which the retry must rebuild.
        """
        self._finish_rewrite()
        self._write_new(conform_to_schema(rows, self.schema), self.path, "dynamic")

    def read_for_rewrite(self) -> DataFrame:
        """Complete any interrupted rewrite, then read the table with its load numbers."""
        self._finish_rewrite()
        return self.read_with_load_no()

    def rewrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, a DataFrame derived from :meth:`read_for_rewrite`.

        The rows are staged before the table is modified, so the next write can complete an interrupted rewrite. The
        staged copy is retained until the next rewrite.
        """
        rebalanced_df = conform_to_schema(rows, self._traced_schema).hint(
            "rebalance", self.partition_by
        )
        self._writer(rebalanced_df).parquet(self._rewrite_folder)
        self._files.touch(f"{self._rewrite_folder}/_PENDING")
        self._finish_rewrite()

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows``, keyed on the table's first column. A key must not move between partitions."""
        key = self.schema.names[0]
        updates_df = materialize(conform_to_schema(rows, self.schema))
        if affected_partitions := [
            value
            for (value,) in updates_df.select(self.partition_by).distinct().collect()
        ]:
            existing_df = self.read_for_rewrite().where(
                col(self.partition_by).isin(affected_partitions)
            )
            unchanged_df = existing_df.join(
                broadcast_if_small(updates_df.select(key)), key, "left_anti"
            )
            self.rewrite_partitions(
                unchanged_df.unionByName(updates_df, allowMissingColumns=True)
            )

    def append(self, load_no: int, build_rows: Callable[[], DataFrame]) -> None:
        """Append the rows of load ``load_no`` exactly once, matching columns by name.

        The rows are staged, marked complete and then moved into the table. ``build_rows`` is only called before
        any of them is in the table, so it may read the table. Retrying a load moves its remaining staged files.
        """
        self.create()._finish_rewrite()
        staging_path = f"{self.path}/_loads/{load_no}"
        if not self._files.exists(f"{staging_path}/_COMPLETE"):
            self._write_new(
                conform_to_schema(
                    build_rows().withColumn(LOAD_NO, lit(load_no)), self._traced_schema
                ),
                staging_path,
            )
            self._files.touch(f"{staging_path}/_COMPLETE")
        for file in self._files.matching(
            staging_path, f"{_SERIALS}/*"
        ) + self._files.matching(staging_path, self._data_files):
            self._files.move(file.path, f"{self.path}/{file.name}")

    def insert_absent(self, load_no: int, rows: DataFrame) -> None:
        """Append the ``rows`` whose key (the table's first column) is new. Existing rows are never updated."""
        self.append(
            load_no, lambda: filter_new_rows(rows, self.read(), self.schema.names[0])
        )

    def compact(self, small_file_bytes: int = SMALL_FILE_BYTES) -> list[str]:
        """Compact the partitions that appends have fragmented into small files, and return their partition values."""
        if not self.partition_by:
            raise ValueError(f"{self.name} has no partitions to compact.")
        existing_df = self.read_for_rewrite()
        file_sizes = defaultdict(list)
        for file in self._files.matching(self.path, self._data_files):
            file_sizes[unquote(file.name.partition("/")[0].partition("=")[2])].append(
                file.size
            )
        fragmented = [
            value
            for value, sizes in file_sizes.items()
            if len(sizes) > 1 and median(sizes) < small_file_bytes
        ]
        if fragmented:
            self.rewrite_partitions(
                existing_df.where(
                    col(self.partition_by).cast("string").isin(fragmented)
                )
            )
        return fragmented

    @property
    def _traced_schema(self) -> StructType:
        return columns(self.schema, **{LOAD_NO: INT})

    def _scan(self, path: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(literal_path(path))
            .select(*schema.names)
        )

    def _writer(
        self, rows: DataFrame, overwrite_mode: str = "static"
    ) -> DataFrameWriter:
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        return writer.partitionBy(self.partition_by) if self.partition_by else writer

    def _write_new(
        self, rows: DataFrame, path: str, overwrite_mode: str = "static"
    ) -> None:
        observation = Observation()
        if self.serial:
            rows = rows.observe(observation, F.max(self.serial).alias("highest"))
        self._writer(rows, overwrite_mode).parquet(path)
        if self.serial and (max_serial := observation.get.get("highest")):
            self._files.touch(f"{path}/{_SERIALS}/{max_serial}")

    def _finish_rewrite(self) -> None:
        pending_marker = f"{self._rewrite_folder}/_PENDING"
        if self._files.exists(pending_marker):
            self._writer(
                self._scan(self._rewrite_folder, self._traced_schema), "dynamic"
            ).parquet(self.path)
            self._files.move(pending_marker, f"{self._rewrite_folder}/_APPLIED")


def store(rows: DataFrame, location: str, name: str) -> DataFrame:
    """Create or overwrite the table ``name`` with ``rows``, and return a DataFrame that reads it back."""
    table = StoredTable(rows.sparkSession, location, name, rows.schema)
    table.replace(rows)
    return table.read()


def export_csv(rows: DataFrame, location: str, name: str) -> None:
    """Write ``rows`` to the directory ``name`` as CSV with a header, in the same dialect as the source files."""
    rows.write.csv(
        table_path(location, name),
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
