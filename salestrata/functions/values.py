"""Strict parsing of raw strings into typed values.

Spark's built-in casts are too permissive (``5d`` as a price, ``2026`` as a timestamp) and raise on
input they reject. These parsers accept only the documented formats, ignoring surrounding spaces.
Malformed, overflowing or otherwise invalid values become null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_dt_interval,
    right,
    rtrim,
    substring_index,
    trim,
    typeof,
    when,
)

from salestrata.functions.clock import to_utc

_INTEGER_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:nan)"
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIME_PATTERN = rf"[ T]{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:\.[0-9]{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?"
_TIMESTAMP_PATTERN = rf"(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:{_TIME_PATTERN})?"


def _match_or_null(text: Column, pattern: str) -> Column:
    """Return the trimmed text if it fully matches the pattern, otherwise null.

    Each failed ``try_cast`` incurs a Java exception, so malformed input is nulled before casting.
    """
    trimmed = trim(text)
    return when(trimmed.rlike(rf"\A(?:{pattern})\z"), trimmed)


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, truncating any fraction. Stays exact beyond 2**53."""
    return substring_index(_match_or_null(text, _INTEGER_PATTERN), ".", 1).try_cast(
        data_type
    )


def parse_double(text: Column) -> Column:
    """Parse decimal or scientific notation, or ``NaN`` (case-insensitive), as a double."""
    value = _match_or_null(text, _NUMBER_PATTERN).try_cast("double")
    return when(F.abs(value) != float("inf"), value)


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with optional time, fractional seconds and offset, converting to UTC."""
    local_ts = _match_or_null(text, _TIMESTAMP_PATTERN).try_cast("timestamp_ntz")
    suffix = right(rtrim(text), lit(len("+00:00")))
    offset = _match_or_null(suffix, rf"[+-]{_HOUR_MINUTE_PATTERN}").try_cast(
        "interval hour to minute"
    )
    return local_ts - coalesce(offset, make_dt_interval())


def parse_date(text: Column) -> Column:
    """Parse the date part of a date or timestamp string, ignoring any time zone offset."""
    return _match_or_null(text, _TIMESTAMP_PATTERN).try_cast("date")


def normalise_timestamp(value: Column) -> Column:
    """Convert a string, a date or either timestamp type to ``timestamp_ntz`` in UTC."""
    return (
        when(typeof(value) == "string", parse_timestamp(value.cast("string")))
        .when(typeof(value) == "timestamp", to_utc(value.try_cast("timestamp")))
        .otherwise(value.try_cast("timestamp_ntz"))
    )


def parse_as_type(text: Column, data_type: str) -> Column:
    """Parse text as one of the types used in dataset schemas. Strings are returned unchanged."""
    match data_type:
        case "string":
            return text
        case "int" | "bigint":
            return parse_integer(text, data_type)
        case "double":
            return parse_double(text)
        case "timestamp_ntz":
            return parse_timestamp(text)
        case "date":
            return parse_date(text)
    raise ValueError(f"cannot read text as {data_type}")


def cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Convert the given columns to their target types, parsing strings and casting other types."""
    source_types = dict(df.dtypes)

    def cast_column(column: str) -> Column:
        if source_types[column] == "string":
            return parse_as_type(col(column), target_types[column])
        value = (
            to_utc(col(column)) if source_types[column] == "timestamp" else col(column)
        )
        return value.try_cast(target_types[column])

    return df.withColumns(
        {c: cast_column(c) for c in target_types if source_types[c] != target_types[c]}
    )
