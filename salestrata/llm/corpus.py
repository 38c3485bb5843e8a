"""Column expressions and helpers shared by corpus operators. None runs Python on executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    row_number,
    struct,
    xxhash64,
)

from salestrata.sources.folders import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def read_labels(spark: SparkSession, input_dir: str, label_column: str) -> DataFrame:
    """Read one label column from ``labels.parquet``, returning ``doc_id`` and ``label``."""
    labels_df = spark.read.parquet(f"{input_dir}/labels.parquet")
    return labels_df.select("doc_id", col(label_column).alias("label"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the id string's CRC-32 modulo ``n_folds`` is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def words(text: Column) -> Column:
    """Extract ``WORD_PATTERN`` matches. Java's ``\\s`` equals ``WHITESPACE_PATTERN`` but is faster."""
    return regexp_extract_all(text, lit(r"\S++"), 0)


def split_words_with_whitespace(text: Column) -> Column:
    """Split text into words with trailing whitespace, so rejoining them preserves line breaks."""
    return regexp_extract_all(text, lit(r"\S++\s*+"), 0)


def row_key(*extra_columns: str) -> Column:
    """Build a join key that distinguishes documents even when ids are null or duplicated."""
    # Cast to the type of a stored key; otherwise joining the two would add another shuffle.
    key = struct("doc_id", xxhash64(text_or_empty(), *extra_columns))
    return key.cast("struct<doc_id long, digest long>")


def join_documents(
    docs_df: DataFrame, decisions_df: DataFrame, join_key: Column
) -> DataFrame:
    """Join each decision to its document on ``row_key``, adding a struct column named ``doc``.

    Documents are deduplicated by key before their text is shuffled, which happens only once.
    """
    keyed_df = docs_df.select(join_key.alias("row_key"), struct("*").alias("doc"))
    row_num = row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return (
        keyed_df.withColumn("copy", row_num)
        .filter("copy = 1")
        .drop("copy")
        .join(decisions_df, "row_key")
    )


@contextmanager
def overridden(spark: SparkSession, setting: str, value: int | bool) -> Iterator[None]:
    original_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)


def materialise(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared scratch directory and clean up its shuffle files.

    Spark would otherwise keep those files, which can be several times the size of the corpus,
    until its next garbage collection.
    """
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF, True):
        return materialize(df)
