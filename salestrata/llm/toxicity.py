"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from salestrata.llm import batches, lexicons
from salestrata.llm.batches import EncodedTerms, to_numpy_mask, sum_segments
from salestrata.llm.boosting import BoostedTrees
from salestrata.llm.fitting import (
    IsotonicCalibrator,
    SampleLimit,
    sample_distinct_texts,
)
from salestrata.llm.lexicons import ABUSE, SECOND_PERSON_WORDS, NormalisedWords

SAMPLE_LIMIT = SampleLimit(documents=20_000, text_bytes=64 << 20)

StemWeights = Mapping[str, float]

_NUM_FOLDS = 5
_PROXIMITY_WINDOW_WORDS = 4
_BURST_WINDOW_WORDS = 100
# A word in the fixed lexicon has the weight of a learnt stem that multiplies the odds by 20.
_LEXICON_WEIGHT = 3.0


def _distance_to_nearest(
    targets: np.ndarray, positions: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return each position's distance to the nearest target in the same text, or infinity if none."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    next_indices = np.searchsorted(targets, positions)
    neighbours = targets[np.clip([next_indices - 1, next_indices], 0, len(targets) - 1)]
    return np.where(
        text_indices[neighbours] == text_indices[positions],
        abs(neighbours - positions),
        np.inf,
    ).min(axis=0)


def extract_toxicity_features(
    texts: pa.Array, stems: StemWeights
) -> dict[str, np.ndarray]:
    """Return the model's features by name, each with one value per text."""
    words = EncodedTerms.of(*batches.split_words(texts))
    normalised = NormalisedWords.of(words.distinct)
    text_indices = batches.get_segment_ids(words.offsets)
    lexicon_matches = {
        category: normalised.among(entries) for category, entries in ABUSE.items()
    }
    learnt_weights = normalised.weights(stems)
    severity = np.where(
        np.any(list(lexicon_matches.values()), axis=0), _LEXICON_WEIGHT, learnt_weights
    )
    is_abusive = severity > 0
    is_second_person = normalised.among(SECOND_PERSON_WORDS)

    hits = np.flatnonzero(is_abusive[words.codes])
    hit_offsets = np.searchsorted(hits, words.offsets)
    distances = _distance_to_nearest(
        np.flatnonzero(is_second_person[words.codes]), hits, text_indices
    )
    burst_ends = np.minimum(
        hits + _BURST_WINDOW_WORDS, words.offsets[text_indices[hits] + 1]
    )
    burst_counts = np.searchsorted(hits, burst_ends) - np.arange(len(hits))

    char_counts = batches.count_character_kinds(words.distinct)
    n_chars = np.maximum(words.totals(sum(char_counts.values())), 1)
    n_letters = np.maximum(
        words.totals(char_counts["capital"] + char_counts["small"]), 1
    )

    def mean_per_text(word_values):
        return words.totals(word_values) / np.maximum(words.counts, 1)

    def max_per_text(hit_values):
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, text_indices[hits], hit_values)
        return maxima

    return {
        "abuse_count": np.diff(hit_offsets),
        "abuse_weight": words.totals(severity),
        "abuse_density": mean_per_text(severity),
        "worst_word": max_per_text(severity[words.codes[hits]]),
        "abuse_burst": max_per_text(burst_counts),
        **{
            f"{category}_density": mean_per_text(matches)
            for category, matches in lexicon_matches.items()
        },
        "learnt_density": mean_per_text(learnt_weights),
        "second_person_rate": mean_per_text(is_second_person),
        "second_person_proximity": max_per_text(1 / (1 + distances)),
        "addressed_abuse_count": sum_segments(
            distances <= _PROXIMITY_WINDOW_WORDS, hit_offsets
        ),
        "capital_rate": words.totals(char_counts["capital"]) / n_letters,
        "shouted_word_rate": mean_per_text(
            (char_counts["capital"] > 1) & (char_counts["small"] == 0)
        ),
        "punctuation_rate": words.totals(
            char_counts["punctuation"] + char_counts["symbol"]
        )
        / n_chars,
        "exclamation_rate": mean_per_text(
            to_numpy_mask(pc.ends_with(words.distinct, "!"))
        ),
        "question_rate": mean_per_text(
            to_numpy_mask(pc.ends_with(words.distinct, "?"))
        ),
        "obfuscation_rate": mean_per_text(normalised.disguised),
        "obfuscated_abuse_rate": mean_per_text(normalised.disguised & is_abusive),
        "word_count": words.counts,
    }


def _build_feature_matrix(texts: pa.Array, stems: StemWeights) -> np.ndarray:
    return np.column_stack(list(extract_toxicity_features(texts, stems).values()))


def _build_out_of_fold_features(
    sample: DataFrame, stems_by_fold: Sequence[StemWeights]
) -> pa.Table:
    """Compute features for each sampled text using stem weights fitted on the other folds."""

    def featurise_partition(record_batches):
        for batch in batches.slice_batches(record_batches):
            for fold, stems in enumerate(stems_by_fold):
                fold_batch = batch.filter(batch["draw"].to_numpy() % _NUM_FOLDS == fold)
                features = pa.array(
                    list(_build_feature_matrix(fold_batch["text"], stems)),
                    pa.list_(pa.float64()),
                )
                yield fold_batch.drop_columns("text").append_column(
                    "features", features
                )

    schema = "draw long, label int, features array<double>"
    return sample.mapInArrow(featurise_partition, schema).toArrow().sort_by("draw")


@dataclass(frozen=True)
class ToxicityModel:
    stems: StemWeights
    trees: BoostedTrees
    calibration: IsotonicCalibrator

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.calibration(
            self.trees.margins(_build_feature_matrix(texts, self.stems))
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit = SAMPLE_LIMIT
) -> ToxicityModel:
    """Fit a model on documents labelled 0 (clean) or 1 (toxic), sampled up to ``limit``.

    Stem weights are also learnt from the labels, to cover languages that the fixed lexicon does
    not. Each stage is trained on held-out output of the previous one: the trees on out-of-fold
    features, and the calibrator on out-of-fold margins. Duplicate texts count once. If there are
    no labelled documents, every score is 0.
    """
    sample = sample_distinct_texts(docs, labels, limit)
    count_tables = lexicons.count_candidate_stems(
        sample
    ), lexicons.count_lexicon_matches(sample)

    def fit_stems_excluding(fold):
        training_counts = (
            table.filter(table["draw"].to_numpy() % _NUM_FOLDS != fold)
            for table in count_tables
        )
        return lexicons.fit_stem_weights(*training_counts)

    examples = _build_out_of_fold_features(
        sample, [fit_stems_excluding(fold) for fold in range(_NUM_FOLDS)]
    )
    n_features = _build_feature_matrix(pa.array([""]), {}).shape[1]
    features = pc.list_flatten(examples["features"]).to_numpy().reshape(-1, n_features)
    targets = examples["label"].to_numpy()
    fold_ids = examples["draw"].to_numpy() % _NUM_FOLDS
    margins = np.zeros(len(targets))
    for held_out in (fold_ids == fold for fold in range(_NUM_FOLDS)):
        trees = BoostedTrees.fit(features[~held_out], targets[~held_out])
        margins[held_out] = trees.margins(features[held_out])
    return ToxicityModel(
        lexicons.fit_stem_weights(*count_tables),
        BoostedTrees.fit(features, targets),
        IsotonicCalibrator.fit(margins, targets),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text as a whole is toxic, without a shuffle.

    Only the text is used, so identical texts get the same score regardless of id. Null and empty
    texts are scored as having no words. Every row is kept, and an existing ``score`` column is
    replaced.
    """
    return batches.add_text_metrics(
        docs, lambda texts: {"score": model.scores(texts)}, "score double"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving the schema."""
    nested_docs = docs.select("text", struct("*").alias("doc"))
    return (
        score_toxicity(nested_docs, model)
        .filter(col("score") < threshold)
        .select("doc.*")
    )
