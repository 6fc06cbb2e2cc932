"""Test that retrying a StoredTable write interrupted at any step neither loses nor duplicates rows."""

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tallymart.schemas import BIGINT, INT, STRING, columns
from tallymart.sources.files import Files
from tallymart.sources.tables import StoredTable
from tests.support import Stopped, list_data_files, frame, sorted_lines, stop_at

SCHEMA = columns(id=BIGINT, note=STRING, part=INT)


@pytest.fixture
def table(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path / "odd [place]"), "things", SCHEMA, partition_by="part"
    )
    table.replace(frame(spark, SCHEMA, "1,a,1\n2,b,2"))
    return table


def test_rejects_table_names_that_allow_path_traversal(spark, tmp_path):
    for name in ("", "..", "a/b"):
        with pytest.raises(ValueError):
            StoredTable(spark, str(tmp_path), name, SCHEMA)


def test_append_resolves_columns_by_name_casts_types_and_is_idempotent(spark, table):
    for _ in range(2):
        table.append(
            7,
            lambda: frame(
                spark, "part string, extra int, note string, id int", "2,0,c,3"
            ),
        )
    assert table.read().schema == SCHEMA
    assert sorted_lines(table.read_with_load_no()) == ["1,a,1,", "2,b,2,", "3,c,2,7"]


@pytest.mark.parametrize("step, call", [("touch", 1), ("move", 2)])
def test_interrupted_insert_resumes_on_retry(spark, table, step, call):
    incoming_df = frame(spark, SCHEMA, "1,ignored,1\n3,c,1\n4,d,2\n5,e,3")
    with stop_at(Files, step, call), pytest.raises(Stopped):
        table.insert_absent(1, incoming_df)
    table.insert_absent(1, incoming_df)
    assert sorted_lines(table.read()) == ["1,a,1", "2,b,2", "3,c,1", "4,d,2", "5,e,3"]


def test_replace_clears_existing_partitions_and_load_history(spark, table):
    table.append(1, lambda: frame(spark, SCHEMA, "3,c,3"))
    table.replace(frame(spark, SCHEMA, "9,z,1"))
    table.append(1, lambda: frame(spark, SCHEMA, "4,d,1"))
    assert sorted_lines(table.read()) == ["4,d,1", "9,z,1"]


def test_compaction_merges_small_files_and_preserves_rows(spark, table):
    for load_no in (1, 2):
        table.append(load_no, partial(frame, spark, SCHEMA, f"{load_no + 2},late,1"))
    rows = sorted_lines(table.read_with_load_no())
    files = list_data_files(table.path)
    assert [table.compact(small_file_bytes=1), table.compact(), table.compact()] == [
        [],
        ["1"],
        [],
    ]
    assert sorted_lines(table.read_with_load_no()) == rows
    assert (
        len(files),
        len(list_data_files(table.path)),
        len(files & list_data_files(table.path)),
    ) == (4, 2, 1)


def test_next_write_recovers_interrupted_rewrite_after_partition_loss(spark, table):
    files_before = list_data_files(table.path)
    updated_df = (
        table.read_for_rewrite().where("part = 1").withColumn("note", lit("new"))
    )
    with stop_at(StoredTable, "_finish_rewrite"), pytest.raises(Stopped):
        table.rewrite_partitions(updated_df)
    stale_files = {path for path in files_before if path.startswith("part=1")}
    for path in stale_files:
        os.truncate(Path(table.path) / path, 0)

    table.append(1, lambda: frame(spark, SCHEMA, "3,c,1"))
    assert sorted_lines(table.read_for_rewrite().drop("load_no")) == [
        "1,new,1",
        "2,b,2",
        "3,c,1",
    ]
    assert files_before & list_data_files(table.path) == files_before - stale_files
