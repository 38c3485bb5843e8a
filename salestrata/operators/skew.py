"""Salted joins for skewed data, where a few keys hold a large share of the rows.

The guest checkout, a best seller or a null key can each hold a third of all orders. Aggregating
before the join solves that where it is possible. These joins are for when every row is needed.
Adaptive execution cannot be relied on for them, because it does not split a skewed partition
when the other side of the join has just been aggregated or deduplicated.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    last,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from salestrata.operators.frames import get_shuffle_partitions, union_all

_SALT = "_salt"
_SALTS_PER_TASK = 4
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 8
_KEYS_PER_TASK = 500_000


def detect_hot_keys(
    rows: DataFrame, keys: Sequence[str], partition_share: float = 1.0
) -> dict[str, dict[object, float]]:
    """Find the values of each key that exceed ``partition_share`` of an average shuffle partition.

    Each value maps to its estimated share of the rows. The number of hot values per key is at most
    the partition count divided by ``partition_share``. Detection runs one job on a sample of the
    key columns, with a minimum count to filter out sampling noise. It only guides partitioning.
    """
    sample_df = rows.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
    share = try_divide("count", sample_df.agg(F.count("*")).scalar())
    counts = union_all(sample_df.groupBy(key).count() for key in keys).withColumn(
        "share", share
    )
    is_hot = col("share") > partition_share / get_shuffle_partitions(rows)
    hot_rows = counts.filter(is_hot & (col("count") >= _MIN_SAMPLE_COUNT)).collect()
    return {
        key: {row[key]: row["share"] for row in hot_rows if row[key] is not None}
        for key in keys
    }


def group_sizes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count of each distinct key, including nulls, as a single ``rows`` column.

    Partial aggregation of nearly unique keys does not reduce the shuffle and makes each task hold
    all its input. Only hot keys are pre-aggregated; the rest are first repartitioned by key, with
    the partition count scaled to the input size.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    keys_df = rows.select(*keys).toDF(*key_aliases)
    key_hash = xxhash64(*key_aliases)
    is_hot = key_hash.isin(
        *detect_hot_keys(keys_df.select(key_hash.alias("digest")), ["digest"])["digest"]
    )
    num_partitions = max(
        get_shuffle_partitions(rows), math.ceil(rows.count() / _KEYS_PER_TASK)
    )
    subsets = keys_df.filter(is_hot), keys_df.filter(~is_hot).repartition(
        num_partitions, *key_aliases
    )
    sizes = (
        subset.groupBy(*key_aliases).agg(F.count("*").alias("rows"))
        for subset in subsets
    )
    return union_all(sizes).select("rows")


@dataclass(frozen=True)
class SkewProfile:
    """The hot values of a fact table's join keys, each with its share of the rows.

    Rows with a hot or null key are salted with a hash of ``spread_by``, and the matching rows of
    the other side are replicated for each salt. A value gets salts in proportion to its share, so
    the replicas of all values total at most eight per shuffle partition. Inaccurate shares can
    unbalance partitions but never affect correctness.
    """

    shares: Mapping[str, Mapping[object, float]]
    spread_by: str

    @classmethod
    def measure(
        cls, facts: DataFrame, keys: Sequence[str], spread_by: str
    ) -> SkewProfile:
        return cls(detect_hot_keys(facts, keys, 1 / _SALTS_PER_TASK), spread_by)

    def _salt_count(self, key: str, tasks: int) -> Column:
        """Return the number of salts for each row's key.

        Counts for hot values are rounded up to powers of two, so each row is tested against a few
        sets rather than every hot value.
        """
        salt_budget = _SALTS_PER_TASK * tasks
        values_by_count = defaultdict(list)
        for value, share in self.shares[key].items():
            if share * salt_budget > 1:
                values_by_count[2 ** math.ceil(math.log2(share * salt_budget))].append(
                    value
                )
        hot_key_cases = (
            when(col(key).isin(values), count)
            for count, values in values_by_count.items()
        )
        return coalesce(when(col(key).isNull(), salt_budget), *hot_key_cases, lit(1))

    def _salted(
        self, facts: DataFrame, dimension: DataFrame, key: str
    ) -> tuple[DataFrame, DataFrame]:
        num_salts = self._salt_count(key, get_shuffle_partitions(facts))
        exploded_salts = explode(sequence(lit(0), num_salts - 1))
        return (
            facts.withColumn(_SALT, pmod(F.hash(self.spread_by), num_salts)),
            dimension.filter(col(key).isNotNull()).withColumn(_SALT, exploded_salts),
        )

    def join(
        self, facts: DataFrame, dimension: DataFrame, key: str, how: str = "left"
    ) -> DataFrame:
        """Join facts to a dimension with few rows per key, salting the hot keys.

        Supports inner, left, left_semi and left_anti joins. Spark still broadcasts the dimension
        if its estimated size is small enough.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a salted join cannot be {how}")
        salted_facts, salted_dimension = self._salted(facts, dimension, key)
        return salted_facts.join(salted_dimension, [key, _SALT], how).drop(_SALT)

    def join_as_of(
        self, facts: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str
    ) -> DataFrame:
        """Join each fact to the latest version of its key where ``valid_from <= at``.

        Facts and versions are unioned and sorted by time, and the latest version is forward-filled.
        The cost scales with the sum of their sizes rather than the product, as in a range join.
        """
        version_columns = [
            column for column in versions.columns if column not in (key, valid_from)
        ]
        salted_facts, salted_versions = self._salted(facts, versions, key)
        version_events = salted_versions.select(
            key,
            _SALT,
            col(valid_from).alias(at),
            struct(*version_columns).alias("_version"),
            lit(False).alias("_is_fact"),
        )
        fact_events = salted_facts.withColumn("_is_fact", lit(True))
        cumulative_window = (
            Window.partitionBy(key, _SALT)
            .orderBy(at, "_is_fact")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return (
            union_all([fact_events, version_events])
            .withColumn(
                "_version", last("_version", ignorenulls=True).over(cumulative_window)
            )
            .filter("_is_fact")
            .select(*facts.columns, "_version.*")
        )
