"""Mix sources to target weights in fixed-length blocks, using only DataFrame operations.

1. Pack each source's words into blocks, with its documents in a seeded random order.
2. Sample the number of slots that each source fills in each output shard.
3. Map each source's slots to block indexes with a new pseudorandom permutation per epoch, so
   blocks are sampled without replacement within an epoch.
4. Join slots to blocks on the block index.

These steps carry only counts and offsets. Document text is joined in at the end, if needed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from salestrata.llm.corpus import (
    join_documents,
    row_key,
    materialise,
    text_or_empty,
    words,
)
from salestrata.operators.frames import get_shuffle_partitions

# Maps a source name column to a weight. Evaluated on a DataFrame with one row per source.
WeightFunction = Callable[[Column], Column]

_SHUFFLE_ROUNDS = 48
_TICKETS_PER_ROW = 4096


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    def get_weight(source: Column) -> Column:
        cases = (
            when(source.eqNullSafe(name), value) for name, value in weights.items()
        )
        return coalesce(*cases, lit(default))

    return get_weight


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""

    def get_weight(source: Column) -> Column:
        rank = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return lit(list(weights))[rank % len(weights)]

    return get_weight


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size - 1``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which handles any domain size
    without a lookup table, a sort or retries.
    """

    def swap_or_not(position, round_number):
        partner = pmod(pmod(xxhash64(key, round_number), size) - position, size)
        should_swap = xxhash64(key, round_number, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor).cast("long"))


def _exclusive_cumsum(column: str, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_rows), lit(0))


def _explode_range(count: Column) -> Column:
    """Generate one row per value from 0 to ``count - 1``. ``count`` must be positive."""
    return explode(sequence(lit(0).cast("long"), count - 1))


def _allocate_budget(
    sources: DataFrame, weight_fn: WeightFunction, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's cap (water-filling).

    Sources saturate in order of ``ceiling / weight``. Assuming any prefix of them is saturated
    gives a lower bound on the words per unit of weight, and the correct prefix gives the maximum.
    """
    weight = greatest(weight_fn(col("source.name")).cast("double"), lit(0.0))
    saturation_window = Window.orderBy(
        try_divide("ceiling", "weight").asc_nulls_last(), "source"
    )
    global_window = Window.partitionBy()
    remaining_words = F.sum("source_size").over(
        global_window
    ) * budget - _exclusive_cumsum("ceiling", saturation_window)
    remaining_weight = F.sum("weight").over(global_window) - _exclusive_cumsum(
        "weight", saturation_window
    )
    level = when(col("weight") > 0, try_divide(remaining_words, remaining_weight))
    return (
        sources.withColumns(
            {"weight": weight, "ceiling": col("source_size") * float(max_epochs)}
        )
        .withColumn("level", level)
        .withColumn("level", coalesce(F.max("level").over(global_window), lit(0.0)))
        .withColumn("target", least("ceiling", col("level") * col("weight")))
        .select("source", "source_size", "weight", "target")
    )


def _compute_block_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Assign each source a range of global indexes (``tickets``), one per block it must supply."""
    source_size = col("source_size")
    target_words = col("wanted")

    def count_blocks(n_words):
        return _integer_divide(n_words + block_words - 1, block_words)

    quota = _integer_divide(target_words, source_size) * count_blocks(
        source_size
    ) + count_blocks(target_words % source_size)
    return (
        targets.withColumn("wanted", floor("target"))
        .filter(target_words > 0)
        .withColumns({"blocks": count_blocks(source_size), "tickets": quota})
        .withColumn(
            "first_ticket", _exclusive_cumsum("tickets", Window.orderBy("source"))
        )
        .withColumn("all_tickets", F.sum("tickets").over(Window.partitionBy()))
    )


def _sample_shard_counts(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Sample the number of slots that each source fills in each shard.

    The global indexes are permuted and split into shards. This is a multinomial draw per shard,
    conditioned on the source totals: independent draws would miss the targets and exceed the caps.
    """
    n_rows = _integer_divide(col("tickets") + _TICKETS_PER_ROW - 1, _TICKETS_PER_ROW)
    row_offset = col("row") * _TICKETS_PER_ROW
    global_index = col("first_ticket") + row_offset + col("step")
    shard = _integer_divide(
        permute_index(global_index, col("all_tickets"), lit(seed)), shard_blocks
    )
    return (
        quotas.withColumn("row", _explode_range(n_rows))
        .repartition(get_shuffle_partitions(quotas), "source", "row")
        .withColumn(
            "step",
            _explode_range(least(col("tickets") - row_offset, lit(_TICKETS_PER_ROW))),
        )
        .groupBy("source", "source_size", "wanted", "blocks", shard.alias("shard"))
        .agg(F.count("*").alias("slots"))
    )


def _sample_blocks(shard_counts: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign a block to each slot. Only the block's first ``allowed`` words may be used.

    A source's partial block comes last in every epoch, so the number of words before each draw is
    known and the final block can be truncated at the target.
    """
    shard_window = Window.partitionBy("shard")
    shard_counts = shard_counts.withColumns(
        {
            "first_draw": _exclusive_cumsum(
                "slots", Window.partitionBy("source").orderBy("shard")
            ),
            "first_slot": _exclusive_cumsum("slots", shard_window.orderBy("source")),
            "shard_slots": F.sum("slots").over(shard_window),
        }
    )
    draw_index = col("first_draw") + col("step")
    position = col("place")
    epoch = col("epoch")
    n_full_blocks = _integer_divide(col("source_size"), block_words)
    block = permute_index(position, n_full_blocks, xxhash64(lit(seed), "source", epoch))
    slot = col("first_slot") + col("step")
    return (
        shard_counts.repartition(
            get_shuffle_partitions(shard_counts), "source", "shard"
        )
        .withColumn("step", _explode_range(col("slots")))
        .withColumns(
            {
                "epoch": _integer_divide(draw_index, col("blocks")),
                "place": draw_index % col("blocks"),
            }
        )
        .select(
            "shard",
            permute_index(slot, col("shard_slots"), xxhash64(lit(seed), "shard")).alias(
                "slot"
            ),
            "source",
            "epoch",
            when(position < n_full_blocks, block).otherwise(position).alias("block"),
            (col("wanted") - epoch * col("source_size") - position * block_words).alias(
                "allowed"
            ),
        )
    )


def _build_segments(
    packed: DataFrame, sampled_blocks: DataFrame, block_words: int
) -> DataFrame:
    doc_start = col("start")
    doc_end = col("start") + col("size")
    spanned_blocks = sequence(
        _integer_divide(doc_start, block_words),
        _integer_divide(doc_end - 1, block_words),
    )
    block_start = col("block") * block_words
    segment_start = greatest(doc_start, block_start)
    segment_end = least(doc_end, block_start + least("allowed", lit(block_words)))
    # Force a sort-merge join: Spark would size the slots from the few pre-explode rows and broadcast them.
    return (
        packed.filter("size > 0")
        .withColumn("block", explode(spanned_blocks))
        .join(sampled_blocks.hint("merge"), ["source", "block"])
        .withColumns(
            {
                "first_word": segment_start - doc_start,
                "n_words": segment_end - segment_start,
            }
        )
        .filter("n_words > 0")
        .drop("allowed", "source_size", "target")
    )


@dataclass(frozen=True)
class Mixture:
    """An assignment of document word ranges to shard slots.

    ``packed`` holds each document's offset in its source's word stream. ``segments`` has one row
    per document segment per slot.
    """

    docs: DataFrame
    packed: DataFrame
    segments: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, ``source_size``, ``target`` and words sampled (``taken``)."""
        sampled_word_counts = self.segments.groupBy("row").agg(
            F.sum("n_words").alias("taken")
        )
        return self.packed.join(sampled_word_counts, "row", "left").select(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            col("source.name").alias("source"),
        )

    def blocks(self) -> DataFrame:
        """Return one row per sampled block, with ``shard``, ``slot``, ``source`` and ``tokens``."""
        segment = struct("shard", "slot", "source", "start", "first_word", "n_words")
        segments_by_doc = self.segments.groupBy("row_key", "row").agg(
            collect_list(segment).alias("parts")
        )
        tokens = F.slice("words", col("first_word") + 1, col("n_words")).alias("tokens")
        sorted_segments = sort_array(collect_list(struct("start", "tokens")))
        return (
            join_documents(self.docs, segments_by_doc, row_key("source"))
            .select(words(text_or_empty("doc.text")).alias("words"), "parts")
            .select("words", inline("parts"))
            .select(
                "shard", "slot", col("source.name").alias("source"), "start", tokens
            )
            .groupBy("shard", "slot", "source")
            .agg(flatten(sorted_segments["tokens"]).alias("tokens"))
        )

    def documents(self) -> DataFrame:
        """Return the mixture with the input schema, one row for each time a document is sampled.

        A document is emitted in full whenever the block containing its first word is sampled. A
        source's final partial epoch can therefore yield more or fewer words than in ``usage`` and
        ``blocks``, which truncate documents to meet the target exactly.
        """
        sampled_keys = self.segments.filter("first_word = 0").select("row_key")
        return join_documents(self.docs, sampled_keys, row_key("source")).select(
            "doc.*"
        )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    block_words: int = 1024,
    shard_blocks: int = 8192,
    seed: int = 0,
) -> Mixture:
    """Sample ``budget`` times the corpus word count, weighted by ``source``.

    Each source is capped at ``max_epochs`` epochs, and the excess is redistributed to the others.
    Targets are rounded down to whole words. The result depends on the rows and the seed, not on
    partitioning. A null source is a regular source, and null or negative weights count as 0. Texts
    without words are never sampled. Duplicate rows and rows with a null id are separate documents.
    Empty input produces an empty mixture, and extra columns may have any name.

    Large sources are packed in parallel, in as many hash ranges (stripes) as there are shuffle
    partitions. Unpartitioned windows process only one row per source.
    """
    sort_key = shiftrightunsigned(xxhash64(lit(seed), "row_key"), 2)
    doc_sizes = docs.select(
        row_key("source").alias("row_key"),
        struct(col("source").cast("string").alias("name")).alias("source"),
        F.size(words(text_or_empty())).cast("long").alias("size"),
    )
    doc_sizes = materialise(doc_sizes).withColumn(
        "stripe", _integer_divide(sort_key, 2**62 // get_shuffle_partitions(docs))
    )
    stripes = doc_sizes.groupBy("source", "stripe").agg(F.sum("size").alias("size"))
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialise(_allocate_budget(sources, weight_fn, budget, max_epochs))

    stripe_start = _exclusive_cumsum(
        "size", Window.partitionBy("source").orderBy("stripe")
    )
    stripes = (
        stripes.withColumn("start", stripe_start).drop("size").join(targets, "source")
    )
    stripe_window = Window.partitionBy("source", "stripe").orderBy(sort_key, "row_key")
    packed = materialise(
        doc_sizes.join(stripes, ["source", "stripe"])
        .withColumn("start", col("start") + _exclusive_cumsum("size", stripe_window))
        .withColumn("row", monotonically_increasing_id())
        .drop("stripe", "weight")
    )
    shard_counts = _sample_shard_counts(
        _compute_block_quotas(targets, block_words), shard_blocks, seed
    )
    sampled_blocks = _sample_blocks(shard_counts, block_words, seed)
    return Mixture(docs, packed, _build_segments(packed, sampled_blocks, block_words))
