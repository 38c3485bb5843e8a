"""Remove passages repeated across documents, using Rabin-Karp hashes of word windows.

Every window is hashed twice. One hash selects the shuffle partition, and the other, 64 bits wide,
is compared within that partition. Two different windows therefore collide with probability
1 / (2^64 * number of partitions), a margin that grows with the corpus without adding shuffle bytes.

The windows are several times the size of the corpus, so they are counted in multiple passes. Each
pass handles its own share of the hashes and frees its shuffle files before the next one starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from salestrata.llm import batches
from salestrata.llm.corpus import row_key, split_words_with_whitespace, materialise
from salestrata.operators.frames import get_shuffle_partitions, union_all
from salestrata.operators.membership import build_bloom_predicate

NUM_PASSES = 3

_COMPARISON_HASH_BASE = 0x9E3779B97F4A7C15
_PARTITION_HASH_BASE = 0xD1342543DE82EF95
# Columns that vary between consecutive windows come last, so the shuffle compresses the rest.
_WINDOW_SCHEMA = "task int, copies int, doc_id long, digest long, hash long, start int"


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def compute_rolling_hashes(
    tokens: np.ndarray, starts: np.ndarray, width: int, base: int
) -> np.ndarray:
    """Compute each window's Rabin-Karp hash modulo 2^64 from prefix sums. ``base`` must be odd."""
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(
        tokens * _compute_powers(pow(base, -1, 2**64), len(tokens)), out=prefix_sums[1:]
    )
    ends = starts + width
    return (prefix_sums[ends] - prefix_sums[starts]) * _compute_powers(
        base, len(tokens)
    )[ends - 1]


def _hash_windows(
    rows: Iterator[pa.RecordBatch],
    width: int,
    min_count: int,
    tasks: int,
    share: int,
    passes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the hashed windows for one pass, resolving duplicates within each batch slice map-side.

    Confirmed duplicates are emitted with a null hash and pruned to a subset that covers the same
    words. This limits skew: even a passage found in a third of all documents reaches its partition
    only once per slice.
    """
    for batch in batches.slice_batches(rows):
        tokens, offsets = batches.hash_words(batch["text"])
        starts = np.flatnonzero(batches.valid_window_mask(offsets, width))
        partition_hashes = batches.splitmix64(
            compute_rolling_hashes(tokens, starts, width, _PARTITION_HASH_BASE)
        )
        pass_indices = np.flatnonzero(partition_hashes % passes == share)
        starts = starts[pass_indices]
        partition_hashes = partition_hashes[pass_indices]
        text_indices = batches.get_segment_ids(offsets)[starts]
        doc_ids = batch["doc_id"].to_numpy()[text_indices]
        hashes = compute_rolling_hashes(
            tokens, starts, width, _COMPARISON_HASH_BASE
        ).view(np.int64)

        group_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
        min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, group_ids, doc_ids)
        is_frequent = np.bincount(group_ids)[group_ids] >= min_count
        is_duplicate = is_frequent & (doc_ids > min_doc_ids[group_ids])
        block_ids = starts[is_duplicate] // width
        is_redundant = np.zeros(len(starts), bool)
        is_redundant[np.flatnonzero(is_duplicate)[1:-1]] = (
            block_ids[:-2] == block_ids[2:]
        )

        partition_hashes = batches.splitmix64(
            partition_hashes + (is_duplicate * starts).view(np.uint64)
        )
        windows = {
            "task": (partition_hashes % tasks).astype(np.int32),
            "copies": np.where(is_frequent, min_count, 1).astype(np.int32),
            "doc_id": doc_ids,
            "digest": batch["digest"].to_numpy()[text_indices],
            "hash": pa.array(hashes, mask=is_duplicate),
            "start": (starts - offsets[text_indices]).astype(np.int32),
        }
        yield pa.record_batch(windows).filter(~is_redundant)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id", "digest").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("apart", col("start") > prev_max_end)
        .withColumn("span", count_if("apart").over(doc_window))
        .groupBy("doc_id", "digest", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def find_repeated_spans(
    docs: DataFrame, width: int = 50, min_count: int = 2, passes: int = NUM_PASSES
) -> DataFrame:
    """Return the maximal word spans to remove, as ``row_key``, ``start`` and ``end``.

    Positions are zero-based and ``end`` is exclusive. A word is removed if it lies in a window of
    ``width`` words that occurs at least ``min_count`` times in the corpus, including in a document
    with a smaller id. The document with the smallest id therefore keeps all its copies of a passage.
    Rows with the same id do not affect each other, and rows with a null id are ignored.
    """
    num_partitions = get_shuffle_partitions(docs)
    texts = docs.select(row_key().alias("key"), batches.to_valid_utf8()).select(
        "key.*", "text"
    )
    texts = texts.filter(col("doc_id").isNotNull())
    hash_windows = partial(
        _hash_windows,
        width=width,
        min_count=min_count,
        tasks=num_partitions,
        passes=passes,
    )
    by_hash = Window.partitionBy("hash", "task")
    hash_stats = {
        "count": F.sum("copies").over(by_hash),
        "first_id": F.min("doc_id").over(by_hash),
    }

    def find_spans_for_pass(share: int) -> DataFrame:
        repeated = (
            texts.mapInArrow(partial(hash_windows, share=share), _WINDOW_SCHEMA)
            .repartitionById(num_partitions, "task")
            .withColumns(hash_stats)
            .filter(f"hash IS NULL OR count >= {min_count} AND doc_id > first_id")
            .select("doc_id", "digest", "start", (col("start") + width).alias("end"))
        )
        return materialise(_merge_spans(repeated))

    spans = _merge_spans(union_all(map(find_spans_for_pass, range(passes))))
    return spans.select(struct("doc_id", "digest").alias("row_key"), "start", "end")


def _remove_spans(tokens: Column, spans: Column) -> Column:
    retained_starts = array_prepend(spans["end"], 0)
    retained_ends = array_append(spans["start"], size(tokens))
    retained_slices = zip_with(
        retained_starts,
        retained_ends,
        lambda start, end: F.slice(tokens, start + 1, end - start),
    )
    return array_join(flatten(retained_slices), "")


def remove_repeated_passages(
    docs: DataFrame, width: int = 50, min_count: int = 2, passes: int = NUM_PASSES
) -> DataFrame:
    """Remove repeated spans from each ``text``, and add ``removed_spans`` and ``n_removed``.

    Spans come from running ``find_repeated_spans`` on the input; the result is not rescanned. Every
    row is kept, even if its text becomes empty. Retained words keep their trailing whitespace, and
    a text with nothing to remove, such as a null or short one, is unchanged. Existing columns with
    the output names are replaced, and an empty input gives an empty result. Only texts that may
    contain a span are shuffled.
    """
    spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    spans_by_doc = materialise(
        find_repeated_spans(docs, width, min_count, passes)
        .groupBy("row_key")
        .agg(spans)
    )
    keyed_docs = docs.select(row_key().alias("row_key"), struct("*").alias("doc"))
    may_have_spans = build_bloom_predicate(spans_by_doc, "row_key.doc_id")
    text = col("doc.text")
    has_spans = col("spans").isNotNull()
    removed_spans = coalesce("spans", array())
    n_removed = aggregate(
        removed_spans, lit(0), lambda total, span: total + span.end - span.start
    )
    deduplicated_text = when(
        has_spans, _remove_spans(col("tokens"), col("spans"))
    ).otherwise(text)
    doc = (
        col("doc")
        .withField("text", col("text"))
        .withField("removed_spans", removed_spans)
        .withField("n_removed", n_removed.cast("long"))
    )
    return (
        union_all(
            [
                keyed_docs.filter(may_have_spans).join(spans_by_doc, "row_key", "left"),
                keyed_docs.filter(~may_have_spans),
            ]
        )
        .withColumn("tokens", when(has_spans, split_words_with_whitespace(text)))
        .withColumn("text", deduplicated_text)
        .select(doc.alias("doc"))
        .select("doc.*")
    )
