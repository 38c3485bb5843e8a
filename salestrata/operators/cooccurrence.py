"""Exact co-occurrence counts without shuffling a row per pair.

A self-join shuffles a number of rows quadratic in basket size, and one basket may hold the whole
catalogue. The counts are instead computed as a tiled sparse matrix product. Items are hashed
into blocks and owners into shards; a task multiplies one shard of one pair of blocks and emits
one array of partial counts per item, which Spark sums. Group size is therefore bounded by the
block and shard sizes, without dropping any owner or item pair.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrays_zip,
    asc,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    pmod,
    xxhash64,
)

from salestrata.operators.versions import top_per_group

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ITEMS_PER_BLOCK = 4_096
ROWS_PER_SHARD = 5_000_000


def _count_tile_cooccurrences(baskets: pa.Table) -> pa.Table:
    """Count the baskets in one tile that contain each pair from ``items`` and ``partners``."""
    left = baskets["items"].combine_chunks()
    right = baskets["partners"].combine_chunks()
    partner_ids, partner_indices = np.unique(
        right.flatten().to_numpy(), return_inverse=True
    )
    sizes = right.value_lengths().to_numpy().astype(np.int64)
    end_offsets = np.cumsum(sizes)

    items = left.flatten().to_numpy()
    sort_order = np.argsort(items)
    item_ids, item_offsets = np.unique(items[sort_order], return_index=True)
    partners, counts = [], []
    for basket_indices in np.split(
        left.value_parent_indices().to_numpy()[sort_order], item_offsets[1:]
    ):
        cumulative_sizes = np.cumsum(sizes[basket_indices])
        flat_indices = np.repeat(
            end_offsets[basket_indices] - cumulative_sizes, sizes[basket_indices]
        ) + np.arange(cumulative_sizes[-1])
        pair_counts = np.bincount(
            partner_indices[flat_indices], minlength=len(partner_ids)
        )
        partners.append(partner_ids[pair_counts > 0])
        counts.append(pair_counts[pair_counts > 0])
    block = pa.repeat(baskets["partner_block"][0], len(item_ids))
    return pa.table(
        {
            "item": item_ids,
            "partner_block": block,
            "partners": partners,
            "shared": counts,
        }
    )


def top_cooccurring_items(
    owner_items: DataFrame,
    top_n: int,
    items_per_block: int = ITEMS_PER_BLOCK,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Return, for each item, the ``top_n`` other items that share the most owners with it.

    ``owner_items`` must have two bigint columns, owner and item, with no nulls or duplicate rows.
    It is read more than once. The result has ``item``, ``partner``, ``shared`` and ``rank``
    columns; ties are broken by ascending partner ID.
    """
    owner_items = owner_items.toDF("owner", "item")
    num_rows, num_items = owner_items.agg(
        count("*"), approx_count_distinct("item")
    ).first()
    num_blocks = max(1, math.ceil(num_items / items_per_block))
    num_shards = max(1, math.ceil(num_rows / num_blocks / rows_per_shard))

    block = pmod(xxhash64("item"), lit(num_blocks)).alias("block")
    basket_blocks = owner_items.groupBy("owner", block).agg(
        collect_list("item").alias("items")
    )
    if num_blocks == 1:
        block_pairs = basket_blocks.withColumns(
            {"partner_block": col("block"), "partners": col("items")}
        )
    else:
        block_pairs = basket_blocks.join(
            basket_blocks.toDF("owner", "partner_block", "partners"), "owner"
        )
    tile_keys = ["block", "partner_block", "shard"]
    partial_counts = (
        block_pairs.withColumn("shard", pmod(xxhash64("owner"), lit(num_shards)))
        .drop("owner")
        .groupBy(*tile_keys)
        .applyInArrow(
            _count_tile_cooccurrences,
            "item long, partner_block long, partners array<long>, shared array<long>",
        )
    )
    pairs = arrays_zip(col("partners").alias("partner"), "shared")
    # Shuffle the counts as arrays and explode them only in the task that aggregates them.
    total_counts = (
        partial_counts.repartition("item", "partner_block")
        .select("item", "partner_block", inline(pairs))
        .filter(col("partner") != col("item"))
        .groupBy("item", "partner_block", "partner")
        .agg(F.sum("shared").alias("shared"))
        .drop("partner_block")
    )
    return top_per_group(
        total_counts, ["item"], [desc("shared"), asc("partner")], top_n, "rank"
    )
