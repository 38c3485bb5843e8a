"""Helpers for combining, caching and creating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, inline, lit, struct

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_RESIZE_CACHED_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SETTINGS_LOCK = Lock()
_MAX_BROADCAST_ROWS = 1_000_000


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get(_SHUFFLE_PARTITIONS))


def broadcast_if_small(rows: DataFrame, at_most: float | None = None) -> DataFrame:
    """Broadcast a narrow DataFrame if its row count is within the broadcast limit.

    Pass a known upper bound as ``at_most`` to avoid counting the rows.
    """
    row_count = rows.count() if at_most is None else at_most
    return broadcast(rows) if row_count <= _MAX_BROADCAST_ROWS else rows


def avoid_broadcast_if_large(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for large inputs, which Spark may broadcast if they compress well."""
    return rows.hint("merge") if rows.count() > _MAX_BROADCAST_ROWS else rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def labelled_union(label_column: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a column with the label of each row's source."""
    return union_all(
        df.select(lit(label).alias(label_column), "*") for label, df in dfs.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals in the JVM, without starting a Python worker."""
    structs = (struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows)
    return spark.range(0, 1, 1, 1).select(inline(array(*structs)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context, preserving lineage for recovery from executor loss.

    By default Spark caches every shuffle partition, however small, and writing the result would
    produce many small files. Adaptive execution is allowed here to size the cached partitions.
    """
    conf = rows.sparkSession.conf
    with _SETTINGS_LOCK:
        original_value = conf.get(_RESIZE_CACHED_PARTITIONS)
        conf.set(_RESIZE_CACHED_PARTITIONS, True)
        try:
            rows.persist()
        finally:
            conf.set(_RESIZE_CACHED_PARTITIONS, original_value)
    try:
        yield rows
    finally:
        rows.unpersist()
