"""Audits of source CSV files, run on their line archive before loading.

All audits use ordinary aggregations over lines, so even a single large file is distributed across
the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    bit_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    length,
    lit,
    map_from_arrays,
    min_by,
    nullif,
    posexplode,
    sort_array,
    when,
)

from salestrata.datasets import Dataset
from salestrata.functions.records import parse_csv_fields, has_content
from salestrata.functions.values import parse_as_type, parse_double, parse_timestamp
from salestrata.sources.archive import extract_headers, is_header, is_record

# Bit flags for the types that can be inferred from a string column, narrowest first.
_TYPE_BITS = {
    "int": 1,
    "bigint": 2,
    "double": 4,
    "date": 8,
    "timestamp": 16,
    "string": 32,
}


def _type_mask(*dtypes: str) -> int:
    return sum(_TYPE_BITS[dtype.removesuffix("_ntz")] for dtype in dtypes)


def _compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of the types that can represent the value without loss.

    Integers and dates must have no padding or other extra characters.
    """
    int_value = when(value.rlike(r"\A[+-]?[0-9]++\z"), value).try_cast("bigint")
    double_mask = _type_mask("double", "string")
    timestamp_mask = _type_mask("timestamp", "string")
    is_date_only = length(value) == len("yyyy-MM-dd")
    return (
        when(
            int_value.between(-(2**31), 2**31 - 1),
            _type_mask("int", "bigint") + double_mask,
        )
        .when(int_value.isNotNull(), _type_mask("bigint") + double_mask)
        .when(parse_double(value).isNotNull(), double_mask)
        .when(parse_timestamp(value).isNull(), _type_mask("string"))
        .when(is_date_only, _type_mask("date") + timestamp_mask)
        .otherwise(timestamp_mask)
    )


def _header_names(lines: DataFrame) -> DataFrame:
    """Return each file's header columns as ``names``, which is empty if it has no header."""
    names = coalesce(parse_csv_fields(col("header")), array())
    return extract_headers(lines).select("file_name", names.alias("names"))


def _concat_sorted(names: Column) -> Column:
    return concat_ws(",", sort_array(names))


def _header_fields(lines: DataFrame) -> DataFrame:
    header_lines = lines.filter(is_header() & has_content(col("line_text")))
    fields = posexplode(parse_csv_fields(col("line_text"))).alias(
        "position", "column_name"
    )
    return header_lines.select("file_name", fields)


def _profile_columns(lines: DataFrame) -> DataFrame:
    """Return the non-empty value count and compatible type mask per file and header field."""
    values = posexplode(parse_csv_fields(col("line_text"))).alias("position", "value")
    profiles = (
        lines.filter(is_record())
        .select("file_name", values)
        .filter(col("value") != "")
        .groupBy("file_name", "position")
        .agg(
            bit_and(_compatible_type_mask(col("value"))).alias("fits"),
            count("*").alias("filled"),
        )
    )
    return _header_fields(lines).join(profiles, ["file_name", "position"], "left")


def record_counts(lines: DataFrame) -> DataFrame:
    """Count the records in each file. A file passes if it has at least one."""
    counts = lines.groupBy("file_name").agg(count_if(is_record()).alias("row_count"))
    return counts.withColumn("passed", col("row_count") > 0)


def missing_headers(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """List the dataset columns missing from each file's header. A file passes if there are none."""
    missing = _concat_sorted(array_except(lit(dataset.columns), "names"))
    report = _header_names(lines).select("file_name", missing.alias("missing_columns"))
    return report.withColumn("passed", col("missing_columns") == "")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type compatible with all values, per file and header field."""
    candidates = (
        when(col("fits").bitwiseAND(bit) != 0, dtype)
        for dtype, bit in _TYPE_BITS.items()
    )
    return _profile_columns(lines).select(
        "file_name",
        (col("position") + 1).alias("field_no"),
        nullif("column_name", lit("")).alias("column_name"),
        coalesce(*candidates, lit("string")).alias("inferred_type"),
        coalesce("filled", lit(0)).alias("filled_values"),
    )


def validate_file_schemas(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Report missing columns, extra columns and type mismatches per file, matching by header name.

    A file with none of these is ``accepted``. ``positions`` holds the zero-based index of each
    dataset column in the file; a duplicate header name resolves to its first occurrence.
    """
    expected_columns = lit(dataset.columns)
    expected_masks = map_from_arrays(
        expected_columns, lit([_type_mask(dtype) for dtype in dataset.types.values()])
    )
    type_mismatches = (
        _profile_columns(lines)
        .groupBy("file_name", "column_name")
        .agg(min_by("fits", "position").alias("fits"))
        .filter(col("fits").bitwiseAND(expected_masks[col("column_name")]) == 0)
        .groupBy("file_name")
        .agg(collect_list("column_name").alias("retyped"))
    )
    schema_errors = {
        "missing_columns": _concat_sorted(array_except(expected_columns, "names")),
        "extra_columns": _concat_sorted(
            array_except("names", lit([*dataset.columns, ""]))
        ),
        "retyped_columns": _concat_sorted(col("retyped")),
    }
    positions = array(
        *(array_position("names", column) - 1 for column in dataset.columns)
    )
    return (
        _header_names(lines)
        .join(type_mismatches, "file_name", "left")
        .withColumns(schema_errors)
        .withColumn("accepted", concat(*schema_errors) == "")
        .select(
            "file_name",
            *schema_errors,
            "accepted",
            positions.cast("array<int>").alias("positions"),
        )
    )


def unreadable_values(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Return every non-empty source value that parses to null, with its file and line number.

    ``row_dropped`` is true if the record also has no valid key, so Silver drops the whole row.
    """
    position = col("position")
    value = col("raw_value")
    dtypes = list(dataset.types.values())
    expected_type = get(lit(dtypes), position)
    parse_failures = (
        when(expected_type == t, parse_as_type(value, t).isNull())
        for t in dict.fromkeys(dtypes)
    )
    return (
        lines.filter(is_record())
        .withColumn("fields", parse_csv_fields(col("line_text")))
        .withColumn("key", get("fields", 0))
        .select("*", posexplode("fields").alias("position", "raw_value"))
        .filter((value != "") & coalesce(*parse_failures))
        .select(
            "file_name",
            "line_no",
            get(lit(dataset.columns), position).alias("column_name"),
            value,
            parse_as_type(col("key"), dtypes[0]).isNull().alias("row_dropped"),
        )
    )
