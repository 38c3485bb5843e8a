"""Line archives: delivered files stored as a table with one row per line.

Archives preserve headers, blank lines and line numbers, and are used to audit and replay
deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    right,
    rtrim,
    struct,
    when,
    zeroifnull,
)

from salestrata.datasets import INGESTED_AT, SOURCE_FILE, Dataset
from salestrata.functions.records import has_content
from salestrata.operators.frames import broadcast_if_small, get_shuffle_partitions
from salestrata.sources.deliveries import DELIVERY_PARTITION_COLUMNS, read_lines
from salestrata.sources.folders import Folder, materialize

ARCHIVE_SCHEMA = (
    "file_name string, line_no bigint, delivered_at timestamp_ntz, line_text string"
)
# The upper bound corresponds to about 128 MB of order lines per part.
_MIN_PART_LINES = 20_000
_MAX_PART_LINES = 2_500_000


def is_header() -> Column:
    return col("line_no") == 1


def is_record() -> Column:
    """Return a predicate that matches CSV records, excluding the header and blank lines."""
    return (col("line_no") > 1) & has_content(col("line_text"))


def extract_headers(lines_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return one row per file and ``group_cols`` group, with the file's ``header`` or null."""
    header = when(is_header(), col("line_text")).alias("header")
    # Deduplicate first: taking the max of a string directly would make Spark sort all lines.
    distinct_df = lines_df.select("file_name", *group_cols, header).distinct()
    file_window = Window.partitionBy("file_name")
    return distinct_df.withColumn(
        "header", F.max("header").over(file_window)
    ).distinct()


def archive_files(landing: Folder) -> DataFrame:
    """Build a line archive from a landing folder's unpartitioned files.

    Lines are numbered within each input split, then offset by the line counts of the preceding
    splits. This lets multiple tasks number a large file in parallel.
    """
    lines_df = read_lines(landing)
    meta = lines_df.metadataColumn("_metadata")
    split = struct(
        meta["file_path"].alias("path"), meta["file_block_start"].alias("start")
    )
    # IDs are consecutive within a split but nondeterministic, so they must be materialized.
    indexed_df = materialize(
        lines_df.withColumns({"piece": split, "id": monotonically_increasing_id()})
    )
    file_window = Window.partitionBy("piece.path").orderBy("piece.start")
    preceding_lines = F.sum("lines").over(file_window) - col("lines")
    offsets_df = (
        indexed_df.groupBy("piece")
        .agg(count("*").alias("lines"), F.min("id").alias("first_id"))
        .select("piece", (preceding_lines + 1 - col("first_id")).alias("shift"))
    )
    return indexed_df.join(offsets_df, "piece").select(
        col(SOURCE_FILE).alias("file_name"),
        (col("id") + col("shift")).alias("line_no"),
        col(INGESTED_AT).alias("delivered_at"),
        col("value").alias("line_text"),
    )


def _split_into_parts(df: DataFrame, lines_per_part: int | None) -> DataFrame:
    """Split large files into line ranges. The default size is half the average lines per task."""
    total = df.count()
    default_size = min(
        max(total // (2 * get_shuffle_partitions(df)), _MIN_PART_LINES), _MAX_PART_LINES
    )
    lines_per_part = lines_per_part or default_size
    if total <= lines_per_part:
        return df.withColumn("part", lit(0))

    # Line numbers may have gaps, so scale each part's span by the file's average spacing.
    avg_spacing = (F.max("line_no") - F.min("line_no") + 1) / count("*")
    large_files_df = (
        df.groupBy("file_name")
        .agg(
            when(count("*") > lines_per_part, avg_spacing * lines_per_part).alias(
                "span"
            )
        )
        .dropna()
    )
    large_files_df = broadcast_if_small(large_files_df, at_most=total / lines_per_part)
    part = zeroifnull(floor(col("line_no") / col("span")))
    return (
        df.join(large_files_df, "file_name", "left")
        .withColumn("part", part)
        .drop("span")
    )


def _write_parts(df: DataFrame, landing: Folder) -> None:
    keys = [*DELIVERY_PARTITION_COLUMNS, "part"]
    # An explicit partition count keeps many small files from being coalesced into one task.
    sorted_df = df.repartition(get_shuffle_partitions(df), *keys).sortWithinPartitions(
        *keys, "line_no"
    )
    sorted_df.select(*keys, "line_text").write.mode("append").partitionBy(*keys).text(
        landing.path
    )


def unpack_lines(
    lines_df: DataFrame, landing: Folder, lines_per_part: int | None = None
) -> None:
    """Replay archived headerless files into a landing folder.

    Large files are split into parts so that they can be written in parallel.
    """
    _write_parts(_split_into_parts(lines_df, lines_per_part), landing)


def unpack_csv(
    lines_df: DataFrame,
    dataset: Dataset,
    landing: Folder,
    lines_per_part: int | None = None,
    due: Column | None = None,
) -> None:
    """Replay archived CSV files into a landing folder, repeating the header in each part.

    A missing or blank header is replaced with the default one; a reader would otherwise treat the
    first record as the header. ``due`` is a predicate on ``delivered_at`` that selects one batch.
    """
    parts_df = _split_into_parts(lines_df, lines_per_part)
    file_header = col("header")
    default_header = ",".join(dataset.columns)
    headers_df = extract_headers(parts_df, "delivered_at", "part").select(
        *DELIVERY_PARTITION_COLUMNS,
        "part",
        lit(1).alias("line_no"),
        when(has_content(file_header), file_header)
        .otherwise(default_header)
        .alias("line_text"),
    )
    output_df = headers_df.unionByName(parts_df.filter(col("line_no") > 1))
    if due is not None:
        output_df = output_df.filter(due)

    # Spark's reader skips a line of only control characters, such as a tab. A trailing comma
    # prevents that without changing the record, since empty and missing fields are both null.
    text = col("line_text")
    ends_with_control_char = has_content(text) & (right(rtrim(text), lit(1)) < " ")
    padded_text = when(ends_with_control_char, concat(text, lit(","))).otherwise(text)
    _write_parts(output_df.withColumn("line_text", padded_text), landing)
