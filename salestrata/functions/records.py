"""Column expressions for parsing CSV and JSON Lines records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

_CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_QUOTED_FIELD = r'(?s)\A".*"\z'
_JSON_NUMBER_AFTER_KEY = r'(\w"\s*+:\s*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}])'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def has_content(line: Column) -> Column:
    """Return whether a line contains any character other than a space."""
    return trim(line) != ""


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into any number of unquoted fields. Empty fields become empty strings."""

    def unquote(field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        unescaped = replace(inner, lit('""'), lit('"'))
        return when(field.rlike(_QUOTED_FIELD), unescaped).otherwise(field)

    raw = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD))
    return when(line.contains('"'), transform(raw, unquote)).otherwise(split(line, ","))


def get_field(fields: Column, index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or missing."""
    return nullif(get(fields, index), lit(""))


def parse_json_object(line: Column, text_schema: str) -> Column:
    """Parse top-level JSON values as strings. Return null unless the line is exactly one object.

    Spark parses numbers as doubles, which loses precision on large ids, so numbers are quoted
    first. It also ignores trailing content after the first value, so the line is wrapped in an
    array ending in a sentinel. The sentinel is the second element only if exactly one value
    precedes it, and the input cannot forge it because it contains the hash of the line itself.
    """
    quoted = regexp_replace(line, _JSON_NUMBER_AFTER_KEY, '$1"$2"')
    sentinel = xxhash64(line).cast("string")
    envelope = from_json(
        concat(lit('{"items":['), quoted, lit(',{"_seal":"'), sentinel, lit('"}]}')),
        f"items array<struct<{text_schema}, _seal string>>, fault string",
        _STRICT_JSON | {"columnNameOfCorruptRecord": "fault"},
    )

    def extract_record(parsed: Column) -> Column:
        is_valid = parsed["fault"].isNull() & (
            get(parsed["items"], 1)["_seal"] == sentinel
        )
        return when(is_valid, parsed["items"][0].dropFields("_seal"))

    # Passing the envelope through a lambda keeps the optimiser from parsing once per field.
    return transform(array(envelope), extract_record)[0]
