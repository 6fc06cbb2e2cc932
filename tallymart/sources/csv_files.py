"""Assemble CSV lines into records, parallelizing each file across as many tasks as its size requires.

A quoted field may contain line breaks, which Spark's CSV reader only supports by reading the whole file in one
task. This module reads files as plain lines, in splits. Two flags record whether a line ends inside quotes when it
starts outside them (``from_outside``) and when it starts inside them (``from_inside``). The same flags summarize a
whole split, so one row per split is enough to find splits that start inside a field and files with an unclosed quote.
The output does not depend on split boundaries, and records are never truncated.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    is_valid_utf8,
    last,
    lit,
    max_by,
    octet_length,
    sort_array,
    struct,
    when,
)

from tallymart.functions.csv import ends_inside_quotes
from tallymart.operators.joins import broadcast_if_small
from tallymart.schemas import CSV_RECORDS_SCHEMA
from tallymart.session import materialize, stash
from tallymart.sources.csv_records import FILE_KEY

# Error codes that cause an entire file to be rejected, and their messages.
FILE_ERROR_MESSAGES = {
    "unreadable": "The file could not be read to its end.",
    "not_utf8": "The file holds bytes that are not UTF-8.",
    "open_quote": "A quoted field is still open at the end of the file.",
}

_SPLIT_KEY = [*FILE_KEY, "part", "start"]
# A file's lines and line terminators add up to its size, minus any byte order mark, which the reader strips.
_BOM_BYTES = 3


def assemble_records(
    lines_df: DataFrame, file_sizes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the records of valid files, numbered by starting line, and the ``fault`` of each rejected file.

    ``lines_df`` has one row per readable line: its file, the ``part`` and ``start`` of its split, a ``line_id``
    that increments within the split, and its ``value``. ``file_sizes_df`` has the ``size`` of every file in bytes.
    """
    value = col("value")
    has_quote = value.contains('"')
    line_metadata = {
        "bytes": octet_length(value) + 1,
        "valid": is_valid_utf8(value),
        "from_outside": has_quote & ends_inside_quotes(value),
        "from_inside": ~has_quote | ends_inside_quotes(concat(lit('"'), value)),
    }
    # Read the files only once, so that validation and loading see the same data.
    lines_df = stash(lines_df.withColumns(line_metadata), "csv-lines")
    splits_df = materialize(_summarise_splits(lines_df))
    errors_df = materialize(_find_file_errors(splits_df, file_sizes_df))
    valid_splits_df = splits_df.join(errors_df, FILE_KEY, "left_anti").select(
        *_SPLIT_KEY, "shift", "starts_inside", "tangled"
    )
    valid_lines_df = lines_df.join(
        broadcast_if_small(materialize(valid_splits_df)), _SPLIT_KEY
    )
    valid_lines_df = valid_lines_df.withColumn("line_no", col("line_id") + col("shift"))
    # Only splits that contain part of a multiline record are shuffled.
    single_line_df = valid_lines_df.where(~col("tangled")).select(
        *FILE_KEY, "line_no", "value"
    )
    return (
        single_line_df.union(
            stash(
                _merge_multiline_records(valid_lines_df.where("tangled")), "csv-records"
            )
        ).toDF(*CSV_RECORDS_SCHEMA.names),
        errors_df,
    )


def _summarise_splits(lines_df: DataFrame) -> DataFrame:
    """Compute each split's size, start and end quote states, and offset (``shift``) from line id to line number."""
    line_id = col("line_id")
    last_reset = col("last_settling")
    splits_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        count("*").alias("lines"),
        F.min(line_id).alias("first_id"),
        F.sum("bytes").alias("bytes"),
        bool_and("valid").alias("valid"),
        bool_or("from_outside").alias("opens_quotes"),
        F.max(when(_resets_quote_state(), struct(line_id, "from_outside"))).alias(
            "last_settling"
        ),
        collect_list(when(_toggles_quote_state(), line_id)).alias("toggle_ids"),
    )
    is_toggled = (
        F.size(
            F.filter(
                "toggle_ids",
                lambda toggle_id: toggle_id > coalesce(last_reset["line_id"], lit(-1)),
            )
        )
        % 2
        == 1
    )
    quote_flags = {
        name: coalesce(last_reset["from_outside"], lit(initial_state)) != is_toggled
        for name, initial_state in [("from_outside", False), ("from_inside", True)]
    }
    file_window = Window.partitionBy(*FILE_KEY).orderBy("part", "start")
    line_offset = F.sum("lines").over(file_window) - col("lines") + 1 - col("first_id")
    return _with_quote_states(
        splits_df.withColumns(quote_flags), file_window, lit(False)
    ).select(
        *_SPLIT_KEY,
        "bytes",
        "valid",
        "starts_inside",
        "ends_inside",
        line_offset.alias("shift"),
        (col("starts_inside") | col("opens_quotes")).alias("tangled"),
    )


def _find_file_errors(splits_df: DataFrame, file_sizes_df: DataFrame) -> DataFrame:
    file_stats_df = splits_df.groupBy(*FILE_KEY).agg(
        F.sum("bytes").alias("bytes"),
        bool_and("valid").alias("valid"),
        max_by("ends_inside", struct("part", "start")).alias("left_open"),
    )
    size = col("size")
    error_code = (
        when(
            coalesce(col("bytes") + _BOM_BYTES < size, ~size.isin(0, _BOM_BYTES)),
            "unreadable",
        )
        .when(~col("valid"), "not_utf8")
        .when(col("left_open"), "open_quote")
    )
    return (
        file_sizes_df.join(file_stats_df, FILE_KEY, "left")
        .select(*FILE_KEY, error_code.alias("fault"))
        .where(col("fault").isNotNull())
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate each record's lines within a split, then merge the fragments of the few records that span splits."""
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line_no")
    lines_df = _with_quote_states(
        lines_df.withColumnRenamed("starts_inside", "at_start"),
        split_window,
        col("at_start"),
    )
    record_no = F.max(when(~col("starts_inside"), col("line_no")))
    merged_text = array_join(
        sort_array(collect_list(struct("line_no", "value")))["value"], "\n"
    ).alias("value")
    fragments_df = (
        lines_df.withColumn("record_no", record_no.over(split_window))
        .groupBy(*_SPLIT_KEY, "record_no")
        .agg(
            F.min("line_no").alias("line_no"),
            max_by("ends_inside", "line_no").alias("goes_on"),
            merged_text,
        )
    )
    is_complete = col("record_no").isNotNull() & ~col("goes_on")
    file_window = Window.partitionBy(*FILE_KEY).orderBy("line_no")
    partial_df = fragments_df.where(~is_complete).withColumn(
        "record_no", F.max("record_no").over(file_window)
    )
    complete_df = fragments_df.where(is_complete).select(
        *FILE_KEY, "record_no", "value"
    )
    return complete_df.union(
        partial_df.groupBy(*FILE_KEY, "record_no").agg(merged_text)
    )


def _resets_quote_state() -> Column:
    """Return whether a line or split ends in the same quote state regardless of its initial state."""
    return col("from_outside") == col("from_inside")


def _toggles_quote_state() -> Column:
    """Return whether a line or split inverts the quote state."""
    return col("from_outside") & ~col("from_inside")


def _with_quote_states(
    df: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add the ``starts_inside`` and ``ends_inside`` quote states to each line or split.

    The state is the one set by the most recent reset, inverted once for each subsequent toggle.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    toggle_parity = col("flipped")
    base_state = last(
        when(_resets_quote_state(), col("from_outside") != toggle_parity),
        ignorenulls=True,
    ).over(preceding_window)
    return (
        df.withColumn(
            "flipped",
            count(when(_toggles_quote_state(), 1)).over(preceding_window) % 2 == 1,
        )
        .withColumn(
            "starts_inside", coalesce(base_state, initial_state) != toggle_parity
        )
        .withColumn("ends_inside", expr("if(starts_inside, from_inside, from_outside)"))
    )
