"""Strict casting of source strings. Invalid values become null instead of raising an error.

Spark's built-in casts are too permissive: they accept padding, exponents and partial dates.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, when
from pyspark.sql.types import DataType, FractionalType, IntegralType, TimestampNTZType

# Accepted input formats. A whole number may have a zero fractional part, e.g. '4.0'.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
WHOLE_NUMBER_PATTERN = r"\A([+-]?[0-9]+)(?:\.0+)?\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def cast_string(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null if invalid. Decimals are rounded to scale using HALF_UP."""
    if isinstance(data_type, IntegralType):
        text = regexp_extract(text, WHOLE_NUMBER_PATTERN, 1)
    elif isinstance(data_type, FractionalType):
        text = when(text.rlike(DECIMAL_PATTERN), text)
    elif isinstance(data_type, TimestampNTZType):
        text = when(text.rlike(TIMESTAMP_PATTERN), text)
    return text.try_cast(data_type)
