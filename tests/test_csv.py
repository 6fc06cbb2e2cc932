"""Tests for reading and storing CSV deliveries. All file contents are synthetic, and many are deliberately malformed."""

import csv
import io
import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import isnull

from tallymart.plans.csv_analysis import build_raw_views
from tallymart.schemas import ITEMS_SCHEMA
from tallymart.session import session_settings, get_shared_dir
from tallymart.sources.csv_records import SOURCE_RECORD, cast_to_schema
from tallymart.sources.deliveries import (
    RejectedFileError,
    find_csv_files,
    read_csv_folders,
    read_required_files,
)
from tallymart.sources.queries import csv_inferred_scan
from tallymart.sources.text_tables import RawTables, load_folders, load_required_files
from tests.support import (
    query_duckdb,
    list_data_files,
    lines,
    sorted_lines,
    write_source_files,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(params=["128m", "64"])
def read(request, spark, tmp_path):
    """Return a function that writes files and reads them back, either whole or in 64-byte splits."""

    def read_files(files):
        with session_settings(spark, {MAX_PARTITION_BYTES_KEY: request.param}):
            return read_csv_folders(
                spark, [write_source_files(tmp_path / "drop [1]+%20", files)]
            )

    return read_files


def collect_ordered_rows(records, file_name, columns):
    return [
        list(row)
        for row in records.scan(file_name, columns)
        .orderBy(SOURCE_RECORD)
        .select(*columns)
        .collect()
    ]


def test_arbitrary_text_round_trips(read):
    rng = random.Random(0)
    tokens = [
        "a",
        "é",
        "\U0001f600",
        " ",
        ",",
        '"',
        '"',
        "\n",
        "\n",
        "\r\n",
        "\\",
        "$1",
        "\u2028",
    ]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(6))) or None for _ in range(3)]
        for _ in range(70)
    ]
    rows.append(["many\n" * 60, "x" * 200, None])
    files = {}
    for name, quoting, line_terminator in [
        ("minimal.csv", csv.QUOTE_MINIMAL, "\r\n"),
        ("all.csv", csv.QUOTE_ALL, "\n"),
    ]:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerows(
            [["a\n", "b", "c"], *rows]
        )
        files[name] = "\ufeff" + buffer.getvalue()
    records = read(files)
    for name in files:
        assert collect_ordered_rows(records, name, ["a", "b", "c"]) == rows
    assert records.ragged_records().isEmpty()


def test_quote_in_unquoted_field_is_literal(read):
    text = "a,b\n" + 'disk 5",1\n12" pizza,2\n"two\nlines",3\nend,4"\n' * 9
    records = read({"t.csv": text})
    assert (
        collect_ordered_rows(records, "t.csv", ["a", "b"])
        == list(csv.reader(io.StringIO(text)))[1:]
    )
    assert records.ragged_records().isEmpty()


def test_ragged_records_are_dropped_regardless_of_selected_columns(read):
    records = read(
        {"t.csv": 'a,b,c\r\n1,2,3\r\nshort\r\n\r\n4,,\r\n5,6,7,\r\n\n007,"",x'}
    )
    assert collect_ordered_rows(records, "t.csv", ["a"]) == [["1"], ["4"], ["007"]]
    assert collect_ordered_rows(records, "t.csv", ["c", "absent", "b"]) == [
        ["3", None, "2"],
        [None] * 3,
        ["x", None, None],
    ]
    assert sorted_lines(
        records.ragged_records().select("record_no", "fields_found")
    ) == ["3,1", "4,0", "6,4", "7,0"]


def test_malformed_quoting_yields_same_records_at_any_split_size(read):
    text = (
        'a,b\n5" disk,"two\nlines"\n'
        + "".join(random.Random(0).choices('x"",\n', k=1500))
        + '\nx"x\n'
    )
    reader = csv.reader(io.StringIO(text))
    physical_lines = text.split("\n")
    expected = []
    lines_read = 0
    for _ in reader:
        expected.append(
            (lines_read + 1, "\n".join(physical_lines[lines_read : reader.line_num]))
        )
        lines_read = reader.line_num
    assert (
        sorted(read({"t.csv": text}).records.select("record_no", "raw_text").collect())
        == expected
    )


@pytest.mark.parametrize("padding_rows, split_bytes", [(0, "100k"), (17_000, "128m")])
def test_large_multiline_field_is_read_intact_at_any_file_size(
    spark, tmp_path, padding_rows, split_bytes
):
    multiline_value = '"hi",\n' * 100_010
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [
            ["a", "b"],
            [multiline_value, "end"],
            *[["x" * 1000, "padding"]] * padding_rows,
        ]
    )
    with session_settings(spark, {MAX_PARTITION_BYTES_KEY: split_bytes}):
        records = read_csv_folders(
            spark, [write_source_files(tmp_path / "d", {"t.csv": buffer.getvalue()})]
        )
    assert records.scan("t.csv", ["a", "b"]).where("b != 'padding'").select(
        "a", "b"
    ).collect() == [(multiline_value, "end")]
    assert lines(records.record_counts().select("rows_loaded", "rows_dropped")) == [
        f"{1 + padding_rows},0"
    ]


def test_file_parts_are_read_in_order_when_field_spans_parts(spark, tmp_path):
    parts = {
        "t.csv": 'a\n"one\n',
        "t.csv.part-2": "two\n",
        "t.csv.part-10": 'three"\nlast',
        "stray.csv.part-1": "a\n1",
    }
    records = read_csv_folders(spark, [write_source_files(tmp_path / "d", parts)])
    assert collect_ordered_rows(records, "t.csv", ["a"]) == [
        ["one\ntwo\nthree"],
        ["last"],
    ]
    assert lines(records.headers.select("file_name")) == ["t.csv"]


def test_invalid_files_are_rejected_entirely_and_valid_files_load(spark, tmp_path):
    valid_files = {"export 10:30.csv": "a\n\ufffd", "...csv": "a\n1"}
    folder = write_source_files(
        tmp_path / "d",
        {"open.csv": 'a\n1\n"never\n2', "damaged.csv": "a\n1\n2", **valid_files},
    )
    (tmp_path / "d" / "latin.csv").write_bytes("city\nRio\nSão Paulo".encode("latin-1"))
    # Force a read failure with a checksum mismatch.
    (tmp_path / "d" / ".damaged.csv.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4) + bytes(4)
    )

    report_df = load_folders(spark, [folder], str(tmp_path / "text"))
    assert lines(
        report_df.select("file_name", "status", "fault", isnull("error_message"))
    ) == [
        "...csv,loaded,,True",
        "damaged.csv,failed,unreadable,False",
        "export 10:30.csv,loaded,,True",
        "latin.csv,failed,not_utf8,False",
        "open.csv,failed,open_quote,False",
    ]
    assert len(list((tmp_path / "text").iterdir())) == len(valid_files)
    assert [
        lines(RawTables(spark, str(tmp_path / "text")).read(name))
        for name in valid_files
    ] == [["\ufffd"], ["1"]]
    assert lines(
        load_required_files(spark, [folder], str(tmp_path / "text"), ["latin.csv"])
    ) == ["d,latin.csv,not_utf8,0"]
    with pytest.raises(RejectedFileError, match="d/latin.csv"):
        read_required_files(spark, [folder], ["latin.csv"])


def test_files_with_special_names_are_read_in_splits_without_copying(spark, tmp_path):
    file_names = ["plain.csv", "export 10:30.csv", "_first.csv", ".second.csv"]
    text = "\ufeffid,note\n" + "".join(f'{i},"two\nlines é"\n' for i in range(12))
    folder = write_source_files(
        tmp_path / "d [1]+%20",
        dict.fromkeys([*file_names, "_damaged.csv"], text) | {"_empty.csv": ""},
    )
    (tmp_path / "d [1]+%20" / "._damaged.csv.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4) + bytes(4)
    )
    with session_settings(spark, {MAX_PARTITION_BYTES_KEY: "64"}):
        records = read_csv_folders(spark, [folder])
    for name in file_names:
        assert collect_ordered_rows(records, name, ["id", "note"]) == [
            [str(i), "two\nlines é"] for i in range(12)
        ]
    assert lines(records.refused.select("file_name", "fault")) == [
        "_damaged.csv,unreadable"
    ]
    shared_files = [
        path
        for path in Path(urlparse(get_shared_dir(spark)).path).rglob("*")
        if path.is_file()
    ]
    assert shared_files and not [
        path
        for path in shared_files
        if "part-" not in path.name and path.read_bytes() == text.encode()
    ]


def test_file_and_column_names_are_case_sensitive_in_every_job(spark, tmp_path):
    folders = [
        write_source_files(
            tmp_path / "d1",
            {"orders.csv": "Order_ID\nshouted", "Orders.csv": "order_id\nstray"},
        ),
        write_source_files(tmp_path / "d2", {"orders.csv": "order_id\no1"}),
    ]
    records = read_csv_folders(spark, folders)
    raw_tables = RawTables(spark, str(tmp_path / "text"))
    raw_tables.store(find_csv_files(spark, folders))
    views = build_raw_views(records)
    for df in (
        records.scan("orders.csv", ["order_id"]),
        raw_tables.scan("orders.csv", ["order_id"]),
        views["orders"],
    ):
        assert sorted_lines(df.select("order_id")) == ["", "o1"]
    assert sorted_lines(views["orders"].select("Order_ID-2")) == ["", "shouted"]
    assert lines(views["Orders-2"]) == ["stray"]


def test_spark_job_count_does_not_grow_with_delivery_count(spark, tmp_path):
    def count_load_jobs(num_deliveries):
        files = {"filled.csv": "a\n1", "bare.csv": "a"}
        folders = [
            write_source_files(tmp_path / f"{num_deliveries}-{i}", files)
            for i in range(num_deliveries)
        ]
        spark.sparkContext.setJobGroup(folders[0], "Counted jobs")
        load_folders(spark, folders, str(tmp_path / f"text-{num_deliveries}"))
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(folders[0]))

    # Adaptive query execution may choose a different join strategy, so allow up to two extra jobs.
    assert 0 < count_load_jobs(15) <= count_load_jobs(2) + 2


def test_columns_are_resolved_by_normalized_name_per_file(spark, tmp_path):
    folders = [
        write_source_files(
            tmp_path / "d1", {"order_items.csv": "order_id,item_no,price\no1,4.0,1.005"}
        ),
        write_source_files(
            tmp_path / "d2",
            {"order_items.csv": " freight value ,note,item-no,order.id\n$2,hi,x,o2"},
        ),
    ]
    items_df = cast_to_schema(
        read_csv_folders(spark, folders).scan("order_items.csv", ITEMS_SCHEMA.names),
        ITEMS_SCHEMA,
    )
    assert sorted_lines(items_df.drop(SOURCE_RECORD)) == [
        "o1,4,,,1.01,,d1,0",
        "o2,,,,,,d2,2",
    ]


def test_schema_inference_uses_values_from_all_files(spark, tmp_path):
    folders = [
        write_source_files(
            tmp_path / "d1", {"t.csv": "zip,size,code,late,never\n01046,1,7,,\n,2,8,,"}
        ),
        write_source_files(
            tmp_path / "d2", {"t.csv": "late,code,size,new (cm)\n-3,x,2.5,4"}
        ),
        write_source_files(tmp_path / "d3", {"t.csv": "zip,ZIP\nunusable,file"}),
    ]
    df = read_csv_folders(spark, folders).scan_inferred("t.csv")
    assert df.columns[:6] == ["zip", "size", "code", "late", "never", "new_(cm)"]
    assert [dtype for _, dtype in df.dtypes[:6]] == [
        "bigint",
        "double",
        "string",
        "bigint",
        "string",
        "bigint",
    ]
    assert sorted_lines(df) == [
        ",2.0,8,,,,d1,3,0",
        ",2.5,x,-3,,4,d2,2,0",
        "1046,1.0,7,,,,d1,2,0",
    ]


def test_inferred_scan_of_archive_preserves_all_values(spark, tables):
    scanned_df = csv_inferred_scan(spark, tables)
    parsers = {
        name: {"bigint": int, "double": float}.get(dtype, str)
        for name, dtype in scanned_df.dtypes[:-3]
    }
    source_rows = query_duckdb(
        tables,
        "SELECT texts, folder, record_no FROM csv_rows WHERE file_name = 'products.csv'",
    )
    expected = [
        (
            *[
                raw_values.get(name) and parse(raw_values[name])
                for name, parse in parsers.items()
            ],
            *lineage,
            0,
        )
        for raw_values, *lineage in source_rows
    ]
    assert Counter(map(tuple, scanned_df.collect())) == Counter(expected)


def test_duplicate_delivery_names_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="drop"):
        find_csv_files(
            spark, [str(tmp_path / "a" / "drop"), str(tmp_path / "b" / "drop")]
        )


def test_required_file_missing_from_all_folders_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="b.csv"):
        read_required_files(
            spark,
            [write_source_files(tmp_path / "d", {"a.csv": "x", "B.CSV": "x"})],
            ["a.csv", "b.csv"],
        )


def test_load_folders_reports_each_file_and_overwrites_on_rerun(spark, tmp_path):
    ignored_files = {"LOUD.CSV": "a\n1", "notes.txt": "hi", "old/t.csv": "a\n1"}
    invalid_files = {"clash.csv": "a-b,A.B\n1,2", "zero.csv": "", "blank.csv": "\n1"}
    valid_files = {
        "t.csv": "id,zip code\n1,01001\n\n2",
        "bare.csv": "x,y",
        "_extra.csv": "a\n1",
    }
    folders = [
        write_source_files(
            tmp_path / "007", valid_files | ignored_files | invalid_files
        ),
        write_source_files(tmp_path / "a=b", {"t.csv": "extra,ID\nmore,2\nmore,2"}),
    ]
    location = str(tmp_path / "text")
    raw_tables = RawTables(spark, location)
    assert lines(
        load_folders(spark, folders, location).drop("fault", "error_message")
    ) == [
        "007,_extra.csv,_extra,loaded,1,1,0",
        "007,bare.csv,bare,loaded,2,0,0",
        "007,blank.csv,blank,failed,,,",
        "007,clash.csv,clash,failed,,,",
        "007,t.csv,t,loaded,2,1,2",
        "007,zero.csv,zero,empty,,,",
        "a=b,t.csv,t,loaded,2,2,0",
    ]
    assert raw_tables.read("bare.csv").dtypes == [("x", "string"), ("y", "string")]
    assert spark.read.parquet(f"{location}/bare").isEmpty()
    assert lines(raw_tables.read("_extra.csv")) == ["1"]
    assert raw_tables.read("t.csv").columns == ["id", "zip_code", "extra"]
    assert sorted_lines(raw_tables.read("t.csv")) == ["1,01001,", "2,,more", "2,,more"]

    for redelivered_text, expected in [("id\n3", ["1", "3"]), ("id", ["1"])]:
        load_folders(
            spark,
            [write_source_files(tmp_path / "a=b", {"t.csv": redelivered_text})],
            location,
        )
        assert sorted_lines(raw_tables.read("t.csv").select("id")) == expected


@pytest.mark.parametrize("rowless", ["x", ""])
def test_load_required_files_applies_reload_and_missing_file_policies(
    spark, tmp_path, rowless
):
    folder = tmp_path / "d"
    location = str(tmp_path / "text")

    def load(*policies):
        report_df = load_required_files(
            spark, [str(folder)], location, ["a.csv", "b.csv", "c.csv"], *policies
        )
        return sorted_lines(report_df.drop("folder"))

    write_source_files(folder, {"a.csv": "x\n1", "c.csv": rowless})
    assert load("skip", "report") == [
        "a.csv,loaded,1",
        "b.csv,missing,",
        "c.csv,loaded,0",
    ]

    initial_files = list_data_files(location)
    write_source_files(folder, {"a.csv": "x\n1\n2", "c.csv": "x\n1"})
    assert load("skip", "report") == [
        "a.csv,skipped,1",
        "b.csv,missing,",
        "c.csv,skipped,0",
    ]
    assert list_data_files(location) == initial_files

    assert load("replace", "stop") == [
        "a.csv,replaced,2",
        "b.csv,missing,",
        "c.csv,not_reached,0",
    ]
    assert load("replace", "report") == [
        "a.csv,replaced,2",
        "b.csv,missing,",
        "c.csv,replaced,1",
    ]
