"""Document quality filtering with fixed thresholds on text statistics and a classifier probability.

The classifier is a logistic regression on hashed word and character n-grams, calibrated with
Platt scaling on held-out labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salestrata.llm import batches
from salestrata.llm.batches import (
    EncodedTerms,
    to_list_array,
    sum_segments,
    valid_window_mask,
)
from salestrata.llm.fitting import (
    SampleLimit,
    sample_labelled_docs,
    log_loss,
    minimise,
    fit_platt_scaling,
    sigmoid,
)

SAMPLE_LIMIT = SampleLimit(documents=5_000, text_bytes=12 << 20)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_BUCKET_BITS = 18
_CHAR_NGRAM_SIZES = (1, 3)
_HASH_FACTOR = np.uint32(0x9E3779B1)
# Relative n-gram frequencies are small, so scale them up to suit the L2 penalty.
_FEATURE_SCALE = 30.0
_L2_PENALTY = 0.1
_CALIBRATION_FOLDS = 5
_SLICE_BYTES = 1 << 20


def _mark_repeated_windows(words: EncodedTerms, width: int) -> np.ndarray:
    """Return a mask of words covered by a window that occurs more than once in the same text.

    Windows are compared exactly, one word at a time, and pruned as soon as they are unique.
    """
    starts = np.flatnonzero(valid_window_mask(words.offsets, width))
    group_ids = batches.get_segment_ids(words.offsets)[starts]
    for step in range(width):
        prefix_keys = pa.array(
            group_ids * len(words.distinct) + words.codes[starts + step]
        )
        group_ids = prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[starts[:, None] + np.arange(width)] = True
    return is_covered


def compute_text_statistics(
    texts: pa.Array, words: EncodedTerms
) -> dict[str, np.ndarray]:
    lines = EncodedTerms.of(*batches.split_lines(texts))
    data, offsets = batches.to_bytes(words.distinct)
    return {
        "n_words": words.counts,
        "word_chars": words.totals(pc.utf8_length(words.distinct).to_numpy()),
        "n_symbols": words.totals(sum_segments(np.isin(data, list(SYMBOLS)), offsets)),
        "n_dup_lines": sum_segments(lines.seen_before(), lines.offsets),
        "n_repeat_words": sum_segments(
            _mark_repeated_windows(words, REPEAT_WINDOW), words.offsets
        ),
    }


def _hash_ngrams(
    texts: pa.Array, words: EncodedTerms
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash buckets and per-text offsets for each n-gram type. N-grams never span texts."""

    def to_buckets(hashes, offsets, ngram_size):
        buckets = (hashes.astype(np.uint32) * _HASH_FACTOR) >> (32 - _BUCKET_BITS)
        ngram_counts = np.maximum(np.diff(offsets) - ngram_size + 1, 0)
        return buckets[
            valid_window_mask(offsets, ngram_size)
        ], batches.sizes_to_offsets(ngram_counts)

    hashes = batches.hash_strings(words.distinct)[words.codes]
    yield to_buckets(hashes, words.offsets, 1)
    # Subtracting hashes maps all repeated-word bigrams to one bucket, so the feature generalises to any word.
    yield to_buckets(hashes - np.roll(hashes, -1), words.offsets, 2)
    code_points, offsets = batches.to_code_points(texts)
    hashes = np.ones(len(code_points), np.uint32)
    for ngram_size in range(1, max(_CHAR_NGRAM_SIZES) + 1):
        hashes = hashes * _HASH_FACTOR + np.roll(code_points, 1 - ngram_size)
        if ngram_size in _CHAR_NGRAM_SIZES:
            yield to_buckets(hashes, offsets, ngram_size)


def _compute_ngram_scales(offsets: np.ndarray) -> np.ndarray:
    """Return each text's length normalisation factor, smoothed because short texts are weak evidence."""
    return _FEATURE_SCALE / (np.diff(offsets) + 10)


def _extract_sparse_features(
    rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches.slice_batches(rows, _SLICE_BYTES):
        flat_indices, values = [], []
        words = EncodedTerms.of(*batches.split_words(batch["text"]))
        for buckets, offsets in _hash_ngrams(batch["text"], words):
            flat_indices.append(
                batches.get_segment_ids(offsets) << _BUCKET_BITS | buckets
            )
            values.append(np.repeat(_compute_ngram_scales(offsets), np.diff(offsets)))
        flat_indices, inverse = np.unique(
            np.concatenate(flat_indices), return_inverse=True
        )
        values = np.bincount(inverse, np.concatenate(values)).astype(np.float32)
        row_indices, buckets = np.divmod(flat_indices, 1 << _BUCKET_BITS)
        offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
        features = to_list_array(buckets.astype(np.int32), offsets), to_list_array(
            values, offsets
        )
        column_names = ["draw", "label", "buckets", "values"]
        yield pa.record_batch([batch["draw"], batch["label"], *features], column_names)


@dataclass(frozen=True)
class _SparseExamples:
    """A batch of labelled examples in compressed sparse row (CSR) format."""

    labels: np.ndarray
    buckets: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def collect(cls, sample: DataFrame) -> list[_SparseExamples]:
        schema = "draw long, label int, buckets array<int>, values array<float>"
        return [
            cls(
                batch["label"].to_numpy(),
                batch["buckets"].flatten().to_numpy(),
                batch["values"].flatten().to_numpy(),
                batches.get_list_offsets(batch["values"]),
            )
            for batch in sample.mapInArrow(_extract_sparse_features, schema)
            .toArrow()
            .to_batches(256)
        ]

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return (
            sum_segments(weights.take(self.buckets) * self.values, self.offsets)
            + weights[-1]
        )


def _fit_logistic_regression(training_batches: list[_SparseExamples]) -> np.ndarray:
    """Return the fitted weight of each bucket, followed by the intercept."""

    def objective(weights):
        loss = _L2_PENALTY / 2 * weights @ weights
        gradient = _L2_PENALTY * weights
        for examples in training_batches:
            margins = examples.margins(weights)
            residuals = sigmoid(margins) - examples.labels
            gradient_terms = (
                np.repeat(residuals, np.diff(examples.offsets)) * examples.values
            )
            gradient += np.bincount(examples.buckets, gradient_terms, len(weights))
            gradient[-1] += residuals.sum()
            loss += log_loss(margins, examples.labels)
        return loss, gradient

    return minimise(objective, np.zeros(2**_BUCKET_BITS + 1), steps=40)


@dataclass(frozen=True)
class NgramQualityModel:
    """A classifier whose calibrated log-odds of good quality are ``intercept`` plus weighted n-gram frequencies."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array, words: EncodedTerms) -> np.ndarray:
        logit_terms = (
            sum_segments(self.weights.take(buckets), offsets)
            * _compute_ngram_scales(offsets)
            for buckets, offsets in _hash_ngrams(texts, words)
        )
        return sigmoid(self.intercept + sum(logit_terms))


def fit_ngram_quality(
    docs: DataFrame, labels: DataFrame, sample_limit: SampleLimit = SAMPLE_LIMIT
) -> NgramQualityModel:
    """Fit the classifier on documents labelled 0 (bad) or 1 (good), sampled up to ``sample_limit``.

    One fifth is held out for calibration. With no labelled documents, every probability is 0.5.
    """
    sample = sample_labelled_docs(docs, labels, sample_limit)
    is_held_out = col("draw") % _CALIBRATION_FOLDS == 0
    weights = _fit_logistic_regression(
        _SparseExamples.collect(sample.filter(~is_held_out))
    )
    calibration_batches = _SparseExamples.collect(sample.filter(is_held_out))
    slope, bias = fit_platt_scaling(
        np.concatenate(
            [[], *(examples.margins(weights) for examples in calibration_batches)]
        ),
        np.concatenate([[], *(examples.labels for examples in calibration_batches)]),
    )
    weights = slope * weights
    return NgramQualityModel(weights[:-1].astype(np.float32), float(weights[-1] + bias))


@dataclass(frozen=True)
class QualityThresholds:
    min_words: int = 10
    max_repeat_percent: int = 20
    min_probability: float = 0.5


def apply_quality_rules(
    docs: DataFrame,
    model: NgramQualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add statistics for each full text, its ``probability`` of good quality, and filter flags.

    The statistics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in
    5-grams repeated within the text). ``base_failed`` flags texts that are too short or repetitive,
    and ``kept`` flags those that pass both checks and meet the probability threshold. Null and empty
    texts have no words, so they fail. Preserves all rows, requires no shuffle, and replaces existing
    columns with the same names.
    """

    def compute_metrics(texts):
        words = EncodedTerms.of(*batches.split_words(texts))
        return compute_text_statistics(texts, words) | {
            "probability": model.probabilities(texts, words)
        }

    counts_schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    n_words = col("n_words")
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    meets_min_probability = col("probability") >= thresholds.min_probability
    return (
        batches.add_text_metrics(
            docs, compute_metrics, f"{counts_schema}, probability double", _SLICE_BYTES
        )
        .withColumn("base_failed", (n_words < thresholds.min_words) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & meets_min_probability)
    )
