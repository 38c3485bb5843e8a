"""Document scoring with a recurrent language model trained on the corpus.

Each text is tokenised into ASCII-lowercased words followed by an end token. The network predicts
one symbol per token: the most frequent words have dedicated symbols, and the rest are hashed by
prefix into shared symbols. A symbol's probability is divided among its words using exact corpus
counts with add-one smoothing, reserving one count for unseen words. The model therefore covers the
whole vocabulary.

Both the word counts and the network use every training token. Tasks receive the network and the
counts of a bounded number of frequent words; counts for rarer words are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from salestrata.llm import batches
from salestrata.llm.batches import to_list_array, sizes_to_offsets, sum_segments
from salestrata.llm.corpus import materialise
from salestrata.llm.gru import END, Network, NetworkConfig, Trainer
from salestrata.operators.skew import SkewProfile

# Words are never empty, so this key cannot collide with a word in the counts table.
END_TOKEN = ""

_SLICE_BYTES = 8 << 20
_MAX_VOCAB_WORD_BYTES = 64
_VECTOR_CHUNK_SIZE = 256
_LOG_FIXED_POINT_SCALE = 2.0**27
_VECTOR_SCHEMA = "first long, values array<double>"
# Training stage boundaries, in 32nds of the documents. Early stages are short because replicas
# diverge quickly at the start of training and would no longer average well.
_STAGE_ENDS = (1, 4, 12, 32)


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return batches.split_words(pc.ascii_lower(texts))


def _count_tokens(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches.slice_batches(rows, _SLICE_BYTES):
        words, counts = _tokenise(batch["text"])[0].value_counts().flatten()
        yield pa.record_batch({"token": words.cast(pa.string()), "count": counts})
        yield pa.record_batch({"token": [END_TOKEN], "count": [len(batch)]})


def _split_vector(vector: np.ndarray) -> pa.RecordBatch:
    starts = np.arange(0, len(vector), _VECTOR_CHUNK_SIZE)
    values = to_list_array(vector, np.append(starts, len(vector)))
    return pa.record_batch({"first": starts, "values": values})


def _sum_chunks(chunk_batches, size: int) -> np.ndarray:
    total = np.zeros(size)
    for batch in chunk_batches:
        offsets = batches.get_list_offsets(batch["values"])
        shifts = np.repeat(batch["first"].to_numpy() - offsets[:-1], np.diff(offsets))
        values = batch["values"].flatten().to_numpy()
        total += np.bincount(shifts + np.arange(len(values)), values, size)
    return total


def _aggregate_vectors(chunks_df: DataFrame, size: int) -> np.ndarray:
    """Sum per-task vectors, partitioning by chunk so that the driver collects only the total."""

    def sum_partition(rows):
        total = _sum_chunks(rows, size)
        is_nonzero_chunk = np.logical_or.reduceat(
            total != 0, range(0, size, _VECTOR_CHUNK_SIZE)
        )
        yield _split_vector(total).filter(is_nonzero_chunk)

    sums_df = chunks_df.repartition("first").mapInArrow(sum_partition, _VECTOR_SCHEMA)
    return _sum_chunks(sums_df.toArrow().to_batches(), size)


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words, by descending count, and the mapping from any word to a symbol."""

    words: pa.Array
    counts: np.ndarray
    n_symbols: int

    @classmethod
    def most_frequent(
        cls, counts_df: DataFrame, max_words: int, n_symbols: int
    ) -> Vocabulary:
        """Build a vocabulary of up to ``max_words`` of the most frequent words.

        The count threshold comes from a histogram, so no task has to sort all the words.
        """
        eligible_df = counts_df.filter(
            octet_length("token").between(1, _MAX_VOCAB_WORD_BYTES)
        )
        hist = eligible_df.groupBy("count").agg(count("*").alias("words")).toArrow()
        hist = hist.sort_by([("count", "descending")])
        dropped_counts = hist["count"].to_numpy()[
            np.cumsum(hist["words"].to_numpy()) > max_words
        ]
        top_words = eligible_df.filter(
            col("count") > int(dropped_counts.max(initial=0))
        ).toArrow()
        top_words = top_words.sort_by([("count", "descending"), ("token", "ascending")])
        return cls(
            top_words["token"].combine_chunks(),
            top_words["count"].to_numpy(),
            n_symbols,
        )

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's vocabulary index (-1 if absent) and its symbol."""
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        data, offsets = batches.to_bytes(words)
        first = offsets[:-1]
        second = np.minimum(offsets[:-1] + 1, offsets[1:] - 1)
        prefixes = data[first].astype(np.uint32) << 8 | data[second]
        n_shared = self.n_symbols // 4
        n_dedicated = self.n_symbols - n_shared
        shared_symbols = (
            n_dedicated + (prefixes * np.uint32(0x9E3779B1) >> 16) % n_shared
        )
        is_dedicated = (indices >= 0) & (indices + 1 < n_dedicated)
        return indices, np.where(
            is_dedicated, indices + 1, shared_symbols.astype(np.int32)
        )

    def symbols(self, words: pa.Array) -> np.ndarray:
        """Return each word's symbol.

        Only the top vocabulary entries affect the result, so the rest are left out of the lookup.
        """
        return replace(self, words=self.words[: self.n_symbols]).look_up(words)[1]

    def masses(self, counts_df: DataFrame) -> np.ndarray:
        """Sum add-one smoothed counts per symbol. Shared symbols get one extra for unseen words."""

        def sum_by_symbol(rows):
            total = np.zeros(self.n_symbols)
            for batch in rows:
                is_word = batches.to_numpy_mask(pc.not_equal(batch["token"], END_TOKEN))
                symbols = np.full(len(batch), END)
                symbols[is_word] = self.symbols(batch["token"].filter(is_word))
                total += np.bincount(
                    symbols, batch["count"].to_numpy() + 1, self.n_symbols
                )
            yield _split_vector(total)

        masses = _aggregate_vectors(
            counts_df.mapInArrow(sum_by_symbol, _VECTOR_SCHEMA), self.n_symbols
        )
        masses[-(self.n_symbols // 4) :] += 1
        masses[END] = max(masses[END], 1)
        return masses


def _train_and_average(
    texts_df: DataFrame,
    vocabulary: Vocabulary,
    config: NetworkConfig,
    weights: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Train one model replica per partition and average their weights by token count."""

    def train_partition(rows):
        trainer = Trainer(Network(config, weights.copy()), learning_rate)
        n_tokens = 0
        for batch in batches.slice_batches(rows, _SLICE_BYTES):
            words, offsets = _tokenise(batch["text"])
            trainer.learn(np.insert(vocabulary.symbols(words), offsets[1:], END))
            n_tokens += len(words) + len(batch)
        if n_tokens:
            yield _split_vector(
                n_tokens * np.append(trainer.network.weights.astype(np.float64), 1)
            )

    total = _aggregate_vectors(
        texts_df.mapInArrow(train_partition, _VECTOR_SCHEMA), len(weights) + 1
    )
    return (total[:-1] / total[-1]).astype(np.float32) if total[-1] else weights


@dataclass(frozen=True)
class LanguageModel:
    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    vocabulary: Vocabulary
    masses: np.ndarray
    shape: NetworkConfig
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    config: NetworkConfig = NetworkConfig(),
    max_vocab_size: int = 1 << 18,
    learning_rate: float = 0.03,
) -> LanguageModel:
    """Train for one epoch over all tokens. If ``docs`` is empty, every word is unseen."""
    texts_df = docs.select(batches.to_valid_utf8())
    counts_df = texts_df.mapInArrow(_count_tokens, "token string, count long")
    counts_df = materialise(
        counts_df.groupBy("token").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = counts_df.agg(F.sum("count"), count("*")).first()
    vocabulary = Vocabulary.most_frequent(counts_df, max_vocab_size, config.symbols)
    masses = vocabulary.masses(counts_df)
    weights = Network.initial(config, masses).weights
    bucket = pmod(xxhash64("doc_id", "text"), lit(_STAGE_ENDS[-1]))
    for start, stop in pairwise((0, *_STAGE_ENDS)):
        stage_df = docs.filter(bucket.between(start, stop - 1)).select(
            batches.to_valid_utf8()
        )
        weights = _train_and_average(
            stage_df, vocabulary, config, weights, learning_rate
        )
    return LanguageModel(
        counts_df, n_tokens or 0, n_distinct, vocabulary, masses, config, weights
    )


def _read(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's partial scores and its ``unlisted`` words, whose counts require a join."""
    vocabulary = model.vocabulary
    config = model.shape
    weights = model.weights
    log_masses = np.log10(np.maximum(model.masses, 1))
    end_count = model.masses[END] - 1

    def compute_metrics(texts):
        words, offsets = _tokenise(texts)
        indices, symbols = vocabulary.look_up(words)
        symbols = np.insert(symbols, offsets[1:], END)
        bounds = offsets + np.arange(len(offsets))
        log_probs = Network(config, weights).log_likelihoods(
            symbols, bounds
        ) / math.log(10)
        log_counts = np.log10(np.append(vocabulary.counts, 0) + 1)[indices]
        return {
            "n_tokens": np.diff(bounds),
            "n_known": sum_segments(indices >= 0, offsets) + (end_count > 0),
            "log_counts": sum_segments(log_counts, offsets) + log_masses[END],
            "in_context": log_probs - sum_segments(log_masses[symbols], bounds),
            "unlisted": to_list_array(
                words.filter(indices < 0), sizes_to_offsets(indices < 0)[offsets]
            ),
        }

    totals_schema = "n_tokens long, n_known long, log_counts double, in_context double"
    return batches.add_text_metrics(
        docs, compute_metrics, f"{totals_schema}, unlisted array<string>", _SLICE_BYTES
    )


def _sum_log10(counts: Column) -> Column:
    """Sum log10 values as two fixed-point integers, so the result is independent of row order."""
    scaled = log10(counts) * _LOG_FIXED_POINT_SCALE
    high = floor(scaled)
    return (
        F.sum(high)
        + F.sum(floor((scaled - high) * _LOG_FIXED_POINT_SCALE))
        / _LOG_FIXED_POINT_SCALE
    ) / _LOG_FIXED_POINT_SCALE


def score_likelihood(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` is a unigram
    baseline from the same counts. A null or empty text is scored as just the end token. IDs may be
    null or duplicated, other columns are ignored, and empty input returns no rows.
    """
    metrics_df = _read(docs.select("doc_id", "text"), model).drop("text")
    metrics_df = materialise(
        metrics_df.withColumn("row", monotonically_increasing_id())
    )
    unlisted_df = metrics_df.select("row", explode("unlisted").alias("token"))
    # An unlisted word can still be a hot join key if it is very long or was rare only in training.
    rare_df = (
        SkewProfile.measure(unlisted_df, ["token"], spread_by="row")
        .join(unlisted_df, model.counts, "token", "inner")
        .groupBy("row")
        .agg(count("*").alias("n_rare"), _sum_log10(col("count") + 1).alias("log_rare"))
    )
    log_counts = col("log_counts") + zeroifnull("log_rare")
    log_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
    return metrics_df.join(rare_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("n_rare")).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("in_context")).alias("score"),
    )
