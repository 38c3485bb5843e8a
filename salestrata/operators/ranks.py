"""Exact order statistics that never sort a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    floor,
    lit,
    log1p,
    pmod,
    row_number,
    signum,
)

from salestrata.sources.folders import materialize

_BUCKETS_PER_LOG_UNIT = (2**10, 2**25, 2**40)
_TIE_BUCKETS = 64


def _rows_before(window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("rows").over(cumulative_window) - col("rows")


def _select_median_rows(counts: DataFrame, key: str, value_column: str) -> DataFrame:
    """Return the histogram row that contains position ``ceil(n / 2)`` for each key."""
    offset = _rows_before(Window.partitionBy(key).orderBy(value_column))
    return (
        counts.withColumn("n", F.sum("rows").over(Window.partitionBy(key)))
        .withColumn("wanted", ceil(col("n") / 2) - offset)
        .filter(col("wanted").between(1, col("rows")))
    )


def _bucket_around_median(
    counts: DataFrame, key: str, value_column: str, resolution: int
) -> DataFrame:
    """Collapse values into log-scale buckets, except in the median's bucket so it stays exact."""
    bucket = floor(signum(value_column) * log1p(F.abs(value_column)) * resolution)
    bucketed = counts.withColumn("band", bucket)
    bucket_counts = bucketed.groupBy(key, "band").agg(
        F.min(value_column).alias(value_column), F.sum("rows").alias("rows")
    )
    median_buckets = _select_median_rows(bucket_counts, key, value_column)
    candidates = bucketed.join(median_buckets, [key, "band"], "left_semi")
    return candidates.unionByName(
        bucket_counts.join(median_buckets, [key, "band"], "left_anti")
    ).drop("band")


def lower_medians(
    df: DataFrame, key: str, value_column: str, max_sorted: int = 100_000
) -> DataFrame:
    """Return the lower ``median`` of the ``n`` finite values for each non-null key.

    This is the value at position ``ceil(n / 2)``. Counting by value first usually reduces the data
    enough. While any key has more than ``max_sorted`` distinct values, values are grouped into
    progressively finer buckets around the median.
    """
    finite_df = df.filter(col(key).isNotNull() & (F.abs(value_column) < float("inf")))
    counts = materialize(
        finite_df.groupBy(key, value_column).agg(count("*").alias("rows"))
    )
    for resolution in _BUCKETS_PER_LOG_UNIT:
        if counts.groupBy(key).count().filter(col("count") > max_sorted).isEmpty():
            break
        counts = materialize(
            _bucket_around_median(counts, key, value_column, resolution)
        )
    return _select_median_rows(counts, key, value_column).select(
        key, col(value_column).alias("median"), "n"
    )


def rank_by_count(
    df: DataFrame, key: str, count_column: str, rank_column: str
) -> DataFrame:
    """Rank unique keys from 1 by descending count; tie order is arbitrary but deterministic.

    Counts that sum to N have fewer than sqrt(2N) distinct values. Only that small histogram
    is sorted globally; the keys are numbered within buckets of equal count.
    """
    bucketed = df.withColumn("bucket", pmod(F.hash(key), lit(_TIE_BUCKETS)))
    offsets = (
        bucketed.groupBy(count_column, "bucket")
        .agg(count("*").alias("rows"))
        .withColumn(
            "before", _rows_before(Window.orderBy(desc(count_column), "bucket"))
        )
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(count_column, "bucket").orderBy(key)
    )
    return bucketed.join(offsets, [count_column, "bucket"]).select(
        *df.columns, (col("before") + rank_in_bucket).alias(rank_column)
    )
