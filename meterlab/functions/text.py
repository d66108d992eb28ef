"""Strict parsing of raw text into typed values.

Spark's casts are lenient: they accept ``2016-3`` as a timestamp and ``1d`` or ``inf`` as a number.
Such values indicate malformed input, so text is validated against a regex before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from meterlab.functions.numeric import finite_or_null

NULL_MARKERS = ("", "NA", "NaN", "null")

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# Matches a field and its trailing comma. The field is either quoted (inner quotes doubled) or has no leading quote.
_CSV_FIELD_PATTERN = r'\G( *+(?:"[^"]*+")++ *+|(?! *+")[^,]*+),'


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into any number of fields and unquote them. Return null if the quoting is malformed.

    ``from_csv`` requires the number of fields in advance and silently accepts unterminated quotes.
    """
    terminated = F.concat(line, F.lit(","))
    has_valid_quoting = F.regexp_replace(terminated, _CSV_FIELD_PATTERN, "") == ""
    fields = F.transform(
        F.regexp_extract_all(terminated, F.lit(_CSV_FIELD_PATTERN)), _unquote
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, fields
    )


def normalize_field(field: Column, data_type: DataType) -> Column:
    """Trim a field and replace null markers with null.

    Non-empty string-typed fields are preserved as is, since a valid label may be padded or equal ``NA``.
    """
    if isinstance(data_type, StringType):
        return F.when(field != "", field)
    return F.when(
        ~F.array_contains(F.lit(list(NULL_MARKERS)), F.trim(field)), F.trim(field)
    )


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), text).try_cast(data_type)
    if isinstance(data_type, DoubleType):
        return finite_or_null(
            F.when(text.rlike(_DECIMAL_PATTERN), text).try_cast(data_type)
        )
    if isinstance(data_type, TimestampNTZType):
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text).try_cast(data_type)
    raise TypeError(f"no text format is defined for {data_type.simpleString()}")


def _unquote(field: Column) -> Column:
    trimmed = F.trim(field)
    unquoted = F.replace(
        trimmed.substr(F.lit(2), F.length(trimmed) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(trimmed.startswith('"'), unquoted).otherwise(field)
