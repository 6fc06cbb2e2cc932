"""Column expressions for parsing CSV text.

Fields are comma-delimited and may be double-quoted, with embedded quotes escaped by doubling. Backslash is not an
escape character. ``from_csv`` is unsuitable because it needs the field count in advance and cannot distinguish empty
fields from missing ones, while each source file has its own header and ragged records must be detected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    translate,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?)?+[^,\n]*+'
_BOM_PATTERN = r"\A\x{FEFF}"


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. A trailing CR is stripped, and a blank record has no fields."""
    text = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    return (
        when(record.isin("", "\r"), array().cast("array<string>"))
        .when(
            record.contains('"'),
            regexp_extract_all(concat(lit(","), text), lit(f",({_FIELD_PATTERN})")),
        )
        .otherwise(split(text, ","))
    )


def count_fields(record: Column) -> Column:
    """Count the fields that :func:`split_raw_fields` would return, without building the array."""
    quoted_field_pattern = rf'(?<![^,])"{_QUOTED_TEXT_PATTERN}"?'
    outside_quotes = when(
        record.contains('"'), regexp_replace(record, quoted_field_pattern, "")
    ).otherwise(record)
    return when(record.isin("", "\r"), 0).otherwise(
        _count_occurrences(outside_quotes, ",") + 1
    )


def _count_occurrences(text: Column, character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character)))


def unquote_field(raw_field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape embedded ones. Empty fields become null."""
    content = raw_field.substr(
        lit(2), length(raw_field) - 1 - raw_field.endswith('"').cast("int")
    )
    unquoted = replace(content, lit('""'), lit('"'))
    return (
        when(raw_field.isin("", '""'), None)
        .when(raw_field.startswith('"'), unquoted)
        .otherwise(raw_field)
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the line, parsed as the start of a record, ends in an unterminated quoted field."""
    return line.rlike(rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z')


def parse_header_names(record: Column) -> Column:
    """Parse the raw column names from a header record, stripping any leading byte order mark."""
    fields = split_raw_fields(regexp_replace(record, _BOM_PATTERN, ""))
    return transform(fields, lambda field: coalesce(unquote_field(field), lit("")))


def clean_name(name: Column) -> Column:
    """Trim a header name and replace spaces, hyphens and dots with underscores. Case is preserved."""
    return translate(regexp_replace(name, r"(?U)\A\s+|\s+\z", ""), " -.", "___")


def is_duplicate_name(name: Column, names: Column) -> Column:
    """Check whether ``name`` occurs more than once in ``names``, ignoring case as SQL does."""
    return size(F.filter(names, lambda other: lower(other) == lower(name))) > 1
