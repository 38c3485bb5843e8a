"""Readers for the files that shops, POS terminals and apps deliver to a landing folder.

A landing folder contains either unpartitioned files, whose arrival time is their modification
time, or Hive-style partitioned deliveries, which may have multiple parts and use LF line endings::

    <folder>/delivered_at=<time>/file_name=<name>/[part=<n>/]<any file>

Every reader adds the audit columns. The ingestion time defaults to the arrival time. Pass
``loaded_at`` to override it with a fixed timestamp or any expression over ``delivered_at``.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    replace,
    substring_index,
    transform,
    translate,
    trim,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from salestrata.datasets import AUDIT_COLUMNS, INGESTED_AT, SOURCE_FILE, Dataset
from salestrata.functions.clock import to_utc
from salestrata.functions.records import (
    parse_csv_fields,
    get_field,
    has_content,
    parse_json_object,
)
from salestrata.functions.values import cast_columns
from salestrata.operators.frames import broadcast_if_small
from salestrata.sources.folders import Folder, materialize

DELIVERY_PARTITION_COLUMNS = ("delivered_at", "file_name")
CORRUPT_LINE = "corrupt_line"

# Quotes are escaped by doubling them.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}
# Spark's CSV parser fails the entire load if a line exceeds maxColumns. With a delimiter that never
# occurs, it only skips headers, and lines are split afterwards with no column limit.
_WHOLE_LINE_OPTIONS = CSV_OPTIONS | {"sep": "\ufdd0" * 8, "quote": "\ufdd1"}
_ASCII_CASES = (string.ascii_uppercase, string.ascii_lowercase)
# Names of the derived columns that the library adds alongside source columns.
_RESERVED_NAMES = (
    "order_date revenue cents lifetime_value total_orders last_order_date".split()
)
# By default a file stream silently skips a file that is a week older than the newest one seen.
STREAM_OPTIONS = {"maxFileAge": "36500d"}


def csv_feed_folder(landing: Folder, dataset: Dataset) -> Folder:
    """Return a dataset's CSV landing path: a folder such as ``orders``, or one ``orders.csv``."""
    single_file = f"{dataset.name}.csv"
    if landing.contains(single_file) and landing.contains(dataset.name):
        raise ValueError(
            f"{landing.path} has both {single_file} and a folder {dataset.name}"
        )
    return landing / (single_file if landing.contains(single_file) else dataset.name)


def json_feed_folder(landing: Folder, dataset: Dataset) -> Folder:
    """Return a dataset's JSON Lines landing folder, such as ``orders_json``."""
    return landing / dataset.json_name


def _read_with_audit_columns(
    reader: DataFrameReader | DataStreamReader,
    landing: Folder,
    schema: str,
    loaded_at: Column | None,
    *metadata_fields: str,
) -> DataFrame:
    if landing.last_name("delivered_at=*"):
        partitioned_schema = f"{schema}, delivered_at timestamp_ntz, file_name string"
        df = (
            reader.schema(partitioned_schema).option("lineSep", "\n").load(landing.path)
        )
    else:
        delivery_cols = {
            "delivered_at": to_utc(col("_metadata.file_modification_time")),
            "file_name": url_decode(
                replace("_metadata.file_name", lit("+"), lit("%2B"))
            ),
        }
        df = reader.schema(schema).load(landing.path).withColumns(delivery_cols)
    ingested_at = col("delivered_at") if loaded_at is None else loaded_at
    audit_cols = {INGESTED_AT: ingested_at, SOURCE_FILE: col("file_name")}
    metadata_cols = {name: col(f"_metadata.{name}") for name in metadata_fields}
    return df.withColumns(audit_cols | metadata_cols).drop(
        *DELIVERY_PARTITION_COLUMNS, "part"
    )


def _parse_records(
    lines_df: DataFrame, dataset: Dataset, *added_cols: Column
) -> DataFrame:
    declared_cols = (
        get_field(col("fields"), i).alias(c) for i, c in enumerate(dataset.columns)
    )
    parsed_df = lines_df.withColumn("fields", parse_csv_fields(col("line")))
    return parsed_df.select(*declared_cols, *added_cols, *AUDIT_COLUMNS)


def encode_column_name(header_name: str) -> str:
    """Percent-encode a header name as a safe column name. Decode with ``urllib.parse.unquote``."""

    def percent_encode(match: re.Match) -> str:
        return "".join(f"%{byte:02x}" for byte in match[0].encode())

    unsafe_pattern = (
        "^." if header_name in (*_RESERVED_NAMES, CORRUPT_LINE) else "^_|[^a-z0-9_]"
    )
    return re.sub(unsafe_pattern, percent_encode, header_name)


def _read_added_header_names(landing: Folder, dataset: Dataset) -> DataFrame:
    """Return each ``file_path`` whose header has extra trailing columns, with their ``names``."""
    reader = landing.spark.read.format("text")
    lines_df = _read_with_audit_columns(
        reader, landing, "value string", None, "file_path", "file_block_start"
    )
    line = col("value")
    num_declared = len(dataset.columns)
    may_have_added_fields = substring_index(line, ",", num_declared) != line
    added_fields = F.filter(
        parse_csv_fields(col("header")), lambda _, i: i >= num_declared
    )
    names = transform(added_fields, lambda name: translate(trim(name), *_ASCII_CASES))
    return (
        lines_df.filter((col("file_block_start") == 0) & has_content(line))
        .withColumn("place", monotonically_increasing_id())
        .groupBy("file_path")
        .agg(min_by(when(may_have_added_fields, line), "place").alias("header"))
        .dropna()
        .select("file_path", names.alias("names"))
    )


def _added_columns(names: Sequence[str], dataset: Dataset) -> list[Column]:
    def get_added_field(name: str) -> Column:
        position = array_position("names", name).cast("int")
        return when(
            position > 0, get_field(col("fields"), len(dataset.columns) + position - 1)
        )

    added_names = sorted({*names} - {"", *dataset.columns, *AUDIT_COLUMNS})
    return [
        get_added_field(name).alias(encode_column_name(name)) for name in added_names
    ]


def read_csv(
    landing: Folder,
    dataset: Dataset,
    loaded_at: Column | None = None,
    keep_added: bool = False,
) -> DataFrame:
    """Read one row per CSV record, with fields as raw strings. Empty or missing fields are null.

    Declared columns are matched by position, regardless of the header. With ``keep_added``, each
    extra header name, trimmed and lowercased, becomes a column that is null for files without it.
    """
    reader = landing.spark.read.format("csv").options(**_WHOLE_LINE_OPTIONS)
    lines_df = _read_with_audit_columns(
        reader, landing, "line string", loaded_at, "file_path"
    )
    if not keep_added:
        return _parse_records(lines_df, dataset)
    headers_df = materialize(_read_added_header_names(landing, dataset))
    names = [
        name for (name,) in headers_df.select(explode("names")).distinct().collect()
    ]
    if added_cols := _added_columns(names, dataset):
        lines_df = lines_df.join(broadcast_if_small(headers_df), "file_path", "left")
    return _parse_records(lines_df, dataset, *added_cols)


def read_csv_inferred(landing: Folder, loaded_at: Column | None = None) -> DataFrame:
    """Read all columns in the CSV header, inferring the schema in extra passes over the full data.

    Use this for feeds without a declared schema. All files must have the same header.
    """
    max_commas = (
        read_lines(landing).agg(F.max(regexp_count("value", lit(",")))).first()[0] or 0
    )
    options = CSV_OPTIONS | {
        "enforceSchema": "false",
        "timeZone": "UTC",
        "maxColumns": max_commas + 2,
    }
    schema_reader = landing.spark.read.options(
        **options, inferSchema=True, recursiveFileLookup=True
    )
    reader = landing.spark.read.format("csv").options(**options)
    return _read_with_audit_columns(
        reader, landing, schema_reader.csv(landing.path).schema.toDDL(), loaded_at
    )


def read_lines(landing: Folder, loaded_at: Column | None = None) -> DataFrame:
    """Read every line of every file into the ``value`` column, including blank lines."""
    return _read_with_audit_columns(
        landing.spark.read.format("text"), landing, "value string", loaded_at
    )


def stream_csv(landing: Folder, dataset: Dataset, **source_options: str) -> DataFrame:
    """Return the rows of ``read_csv`` as a stream that processes each new file once."""
    options = _WHOLE_LINE_OPTIONS | STREAM_OPTIONS | source_options
    reader = landing.spark.readStream.format("csv").options(**options)
    return _parse_records(
        _read_with_audit_columns(reader, landing, "line string", None), dataset
    )


def read_json_lines(
    landing: Folder, dataset: Dataset, loaded_at: Column | None = None
) -> DataFrame:
    """Read JSON Lines files into one typed row per non-blank line.

    A type mismatch nulls only the affected field. A line that is not a single JSON object yields
    all-null fields, and its raw text is preserved in ``corrupt_line``.
    """
    line = col("value")
    lines_df = read_lines(landing, loaded_at).filter(has_content(line))
    parsed_df = lines_df.withColumn(
        "record", parse_json_object(line, dataset.text_schema)
    )
    corrupt_line = when(col("record").isNull(), line).alias(CORRUPT_LINE)
    return cast_columns(
        parsed_df.select("record.*", corrupt_line, *AUDIT_COLUMNS), dataset.types
    )
