"""Mergeable sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, when, xxhash64

# 2**14 buckets: at most 16 KB per sketch, with a standard error of 0.8%.
_LOG2_BUCKETS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch."""
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _LOG2_BUCKETS
    )
