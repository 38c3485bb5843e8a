"""Deduplication and versioning of keyed records in an append-only load history."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    spark_partition_id,
    struct,
)

from salestrata.datasets import INGESTED_AT
from salestrata.functions.clock import timestamp_literal
from salestrata.operators.frames import union_all
from salestrata.operators.skew import detect_hot_keys
from salestrata.sources.folders import materialize

_RANGE_PARTITION_ID = "_span"


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    top_n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies the limit within each input partition before the shuffle, so a group of any
    size shuffles at most ``top_n`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= top_n)


def get_latest_records(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently ingested row per key. Rows with a null key are dropped.

    Ties are broken by the remaining columns in schema order, descending (NaN first, nulls last),
    so the result is deterministic regardless of partitioning or task retries.
    """
    tiebreakers = [
        column for column in history.columns if column not in (*keys, INGESTED_AT)
    ]
    order_by = [desc(column) for column in (INGESTED_AT, *tiebreakers)]
    for key in keys:
        history = history.filter(col(key).isNotNull())
    return top_per_group(history, keys, order_by, 1, "_position").drop("_position")


def history_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows ingested at or before ``as_of``."""
    return history.filter(col(INGESTED_AT) <= timestamp_literal(as_of))


def deduplicate_per_load(history: DataFrame, key: str) -> DataFrame:
    """Deduplicate to one row per key within each load."""
    return get_latest_records(history, [key, INGESTED_AT])


def _with_sequence_columns(
    df: DataFrame, key: str, order_by: Sequence[str], lag_columns: Sequence[str] = ()
) -> DataFrame:
    """Add the row ``number``, ``previous`` row's values and ``following`` row's first sort value.

    Rows with a range partition ID are windowed within that partition. Offsets and boundary values
    come from a summary with one row per key and partition, so no task sees all rows of a key.
    """
    group_by = (
        [key, _RANGE_PARTITION_ID] if _RANGE_PARTITION_ID in df.columns else [key]
    )
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    values = struct(*order_by, *lag_columns)
    windowed = df.select(
        "*",
        F.row_number().over(window).cast("long").alias("number"),
        lag(values).over(window).alias("previous"),
        lead(order_by[0]).over(window).alias("following"),
    )
    if _RANGE_PARTITION_ID not in df.columns:
        return windowed
    boundary_window = Window.partitionBy(key).orderBy(_RANGE_PARTITION_ID)
    boundaries = df.groupBy(*group_by).agg(
        (F.sum(count("*")).over(boundary_window) - count("*")).alias("_rows_before"),
        lag(F.max(values)).over(boundary_window).alias("_values_before"),
        lead(F.min(order_by[0])).over(boundary_window).alias("_start_after"),
    )
    return windowed.join(boundaries, group_by).select(
        *df.columns,
        (col("number") + col("_rows_before")).alias("number"),
        coalesce("previous", "_values_before").alias("previous"),
        coalesce("following", "_start_after").alias("following"),
    )


def _range_partition(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    # Range boundaries vary between evaluations, so materialize the partition IDs.
    partitioned = df.repartitionByRange(key, *order_by)
    return materialize(
        partitioned.withColumn(_RANGE_PARTITION_ID, spark_partition_id())
    )


def with_row_numbers(
    stored_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Add each row's ``number`` within its key and the ``previous`` row's sort columns.

    Both are null if the key or any sort column is null. Hot keys are split across multiple tasks.
    """
    has_nulls = reduce(or_, (col(column).isNull() for column in (key, *order_by)))
    non_null_df = stored_df.filter(~has_nulls)
    hot_keys = list(detect_hot_keys(non_null_df, [key])[key])
    subsets = [non_null_df.filter(~col(key).isin(hot_keys))]
    if hot_keys:
        subsets.append(
            _range_partition(non_null_df.filter(col(key).isin(hot_keys)), key, order_by)
        )
    numbered = (
        _with_sequence_columns(subset, key, order_by).drop(
            _RANGE_PARTITION_ID, "following"
        )
        for subset in subsets
    )
    return union_all([*numbered, stored_df.filter(has_nulls)])


def _with_adjacent_loads(
    df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    sequenced = _with_sequence_columns(df, key, [INGESTED_AT], attributes)
    version_columns = {
        "version_no": col("number").cast("int"),
        "valid_to": col("following"),
    }
    return sequenced.withColumns(version_columns).drop("number", "following")


def _transform_deduplicated_loads(
    history: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate per key and load, then apply a transform that uses ``_with_adjacent_loads``.

    Non-skewed keys are shuffled once. Hot keys are first reduced to one row per load, then
    range-partitioned by load time to distribute them across tasks.
    """
    non_null_df = history.filter(col(key).isNotNull())
    hot_keys = list(detect_hot_keys(non_null_df, [key])[key])
    is_hot = col(key).isin(hot_keys)
    non_skewed_df = transform(
        deduplicate_per_load(non_null_df.filter(~is_hot).repartition(key), key)
    )
    if not hot_keys:
        return non_skewed_df
    skewed_df = _range_partition(
        deduplicate_per_load(non_null_df.filter(is_hot), key), key, [INGESTED_AT]
    )
    return non_skewed_df.unionByName(transform(skewed_df).drop(_RANGE_PARTITION_ID))


def build_load_periods(history: DataFrame, key: str) -> DataFrame:
    """Deduplicate per load and add ``valid_to``: the key's next load time, or null for its last."""
    sequenced = _transform_deduplicated_loads(
        history, key, lambda df: _with_adjacent_loads(df, key, [])
    )
    return sequenced.select(*history.columns, "valid_to")


def detect_versions(
    history: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return each key's first row and every row whose attributes differ from the previous row.

    Adds ``version_no``, ``previous`` (the previous version's attributes and load time) and
    ``valid_to`` (the next version's load time).
    """
    previous = col("previous")
    differences = (~col(column).eqNullSafe(previous[column]) for column in attributes)
    is_changed = reduce(or_, differences, previous.isNull())

    def detect_changes(df: DataFrame) -> DataFrame:
        changed_df = (
            _with_adjacent_loads(df, key, attributes)
            .filter(is_changed)
            .select(*df.columns)
        )
        return _with_adjacent_loads(changed_df, key, attributes)

    return _transform_deduplicated_loads(history, key, detect_changes)


def drop_unchanged_rows(
    history: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Drop rows whose attributes are unchanged since the key's previous load."""
    return detect_versions(history, key, attributes).select(*history.columns)


def build_scd2(history: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 dimension: one row per version, valid from its load until the next."""
    return detect_versions(history, key, attributes).select(
        key,
        "version_no",
        *attributes,
        col(INGESTED_AT).alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
