"""Helpers for building small tables and comparing results."""

import csv
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymart import Staging
from tallymart.definitions import with_shared_relations
from tallymart.operators.frames import create_local_dataframe
from tallymart.schemas import STAGING_SCHEMAS

_PARSERS = {
    "string": str,
    "integer": int,
    "long": int,
    "decimal": Decimal,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}


class Stopped(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stop_at(target: object, attr_name: str, call: int = 1) -> Iterator[None]:
    """Patch a function or method to raise :class:`Stopped` instead of running on call number ``call``."""
    original = getattr(target, attr_name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) == call:
            raise Stopped
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, attr_name, inject_failure)
        yield


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite files with null bytes so that any job that reads them fails."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def data_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def frame(
    spark: SparkSession, schema: StructType | str, rows: str | Iterable[Sequence] = ()
) -> DataFrame:
    """Create a DataFrame from tuples or CSV text. Empty CSV fields are parsed as null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if isinstance(rows, str):
        parsers = [_PARSERS[field.dataType.typeName()] for field in schema]
        records = csv.reader(line.strip() for line in rows.strip().splitlines())
        rows = [
            [
                parse(text) if text else None
                for parse, text in zip(parsers, row, strict=True)
            ]
            for row in records
        ]
    return create_local_dataframe(spark, rows, schema)


def make_staging(spark: SparkSession, **tables: str | Iterable[Sequence]) -> Staging:
    """Build staging tables from keyword arguments such as ``orders=...``. Omitted tables are empty."""
    return Staging(
        lambda name: frame(
            spark, STAGING_SCHEMAS[name], tables.get(name.removeprefix("stg_"), ())
        )
    )


def lines(rows: DataFrame) -> list[str]:
    """Collect a DataFrame as comma-separated lines, preserving row order and rendering nulls as empty fields."""
    return [
        ",".join("" if value is None else str(value) for value in row)
        for row in rows.collect()
    ]


def sorted_lines(rows: DataFrame) -> list[str]:
    return sorted(lines(rows))


def write_source_files(directory: Path, files: Mapping[str, str]) -> str:
    """Write text files without newline translation and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (directory / name).parent.mkdir(exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def list_data_files(table_path: str) -> set[str]:
    """Return the Parquet files visible to readers of a table, as paths relative to the table root."""
    relative_paths = (
        path.relative_to(table_path) for path in Path(table_path).rglob("*.parquet")
    )
    return {str(path) for path in relative_paths if not path.parts[0].startswith("_")}


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``tables_dir``."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def query_duckdb(tables_dir: str, statement: str) -> list[tuple]:
    """Run a statement in DuckDB against the tables in ``tables_dir`` and the shared relations, and return the rows."""
    return connect_duckdb(tables_dir).sql(with_shared_relations(statement)).fetchall()


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that rows match as multisets, or in order if ``ordered``. Only floats get a rounding tolerance."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not ordered:
        for rows in (actual, expected):
            rows.sort(
                key=lambda row: [
                    repr(value) for value in row if not isinstance(value, float)
                ]
            )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )


def assert_matches_sql(result_df: DataFrame, statement: str, tables_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's, including row order if there is a final ORDER BY."""
    expected = connect_duckdb(tables_dir).sql(statement).to_arrow_table()
    actual = result_df.toArrow()
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    rows = (zip(*table.to_pydict().values()) for table in (actual, expected))
    assert_same_rows(*rows, ordered="\nORDER BY" in statement)


def get_final_plan(rows: DataFrame) -> str:
    """Run a query and return the final physical plan chosen by adaptive query execution (AQE)."""
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()
