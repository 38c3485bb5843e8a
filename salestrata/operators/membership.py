"""Bloom filters that prune non-matching rows before a shuffle."""

from __future__ import annotations

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    flatten,
    floor,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from salestrata.sources.folders import materialized

_BITS_PER_KEY = 5
# 32 MB, which stays selective up to some tens of millions of keys.
_MAX_WORDS = 1 << 22
_CHUNK_WORDS = 1 << 15


def _collect_sorted_bits(sort_column: str) -> Column:
    return sort_array(collect_list(struct(sort_column, "bits")))["bits"]


def build_bloom_predicate(
    stored_keys: DataFrame, key: str, exit_stack: ExitStack | None = None
) -> Column:
    """Build a predicate that matches every non-null ``key`` in ``stored_keys``; false for null.

    It combines a min/max range check with a bounded-size Bloom filter that keeps all bits of a key
    in one word. The false positive rate grows with the key count, so an exact join must follow.

    Every job that uses the predicate rebuilds the filter. With ``exit_stack``, a large filter is
    materialized once and retained until that stack is closed.
    """
    value = col(key)
    key_count, min_key, max_key = stored_keys.agg(
        count(key), F.min(key), F.max(key)
    ).first()
    if not key_count:
        return lit(False)
    num_words = min(key_count, _MAX_WORDS)
    word_index = pmod(F.hash(key), lit(num_words))
    key_hash = xxhash64(key)
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    one = lit(1).cast("long")
    bitmask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )

    key_masks = stored_keys.select(
        word_index.cast("long").alias("word"), bitmask.alias("bits")
    )
    zero_words = stored_keys.sparkSession.range(num_words).select("id", lit(0))
    filter_words = (
        key_masks.union(zero_words).groupBy("word").agg(bit_or("bits").alias("bits"))
    )
    if exit_stack is not None and num_words > _CHUNK_WORDS:
        chunks = filter_words.groupBy(floor(col("word") / _CHUNK_WORDS).alias("chunk"))
        materialized_chunks = materialized(
            chunks.agg(_collect_sorted_bits("word").alias("bits"))
        )
        bloom_filter = (
            exit_stack.enter_context(materialized_chunks)
            .agg(flatten(_collect_sorted_bits("chunk")))
            .scalar()
        )
    else:
        bloom_filter = filter_words.agg(_collect_sorted_bits("word")).scalar()
    in_range = value.isNotNull() & value.between(min_key, max_key)
    return in_range & (get(bloom_filter, word_index).bitwiseAND(bitmask) == bitmask)
