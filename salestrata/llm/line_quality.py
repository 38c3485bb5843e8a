"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is either good or bad. Its unary score is linear in its own features and those of both
neighbours, and a learnt pairwise bonus rewards adjacent lines with the same label. Forward-backward
gives each line's marginal probability of being good, and their length-weighted mean is the
document's quality.

Only documents are labelled, so the CRF is fitted to make that mean match the labels. The gradient
comes from a second, slightly perturbed inference pass (Domke, "Implicit Differentiation by
Perturbation", 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from salestrata.llm import batches
from salestrata.llm.batches import (
    EncodedTerms,
    to_numpy_mask,
    to_list_array,
    sum_segments,
)
from salestrata.llm.fitting import SampleLimit, sample_labelled_docs, minimise, sigmoid

SAMPLE_LIMIT = SampleLimit(documents=8_000, text_bytes=24 << 20)

_SHORT_WORD_LENGTH = 3
# Regularise neighbour features more strongly; with only document-level labels they would otherwise
# outweigh the line's own features.
_OWN_RIDGE, _CONTEXT_RIDGE = 0.02, 1.0
_EPSILON = 1e-6
_LABEL_NOISE_RATE = 1e-3


def extract_line_features(
    lines: pa.Array, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute language-independent features per line. Every line must contain a word."""
    words = EncodedTerms.of(*batches.split_words(lines))
    char_counts = batches.count_character_kinds(words.distinct)
    lengths = sum(char_counts.values())
    n_letters = char_counts["capital"] + char_counts["small"]
    n_chars = words.totals(lengths)
    equals_next = (words.codes == np.roll(words.codes, -1)) & batches.valid_window_mask(
        words.offsets, 2
    )
    first = words.codes[words.offsets[:-1]]
    last = words.codes[words.offsets[1:] - 1]
    ends_sentence = to_numpy_mask(
        pc.match_substring_regex(words.distinct.take(last), r"[.?!。]\pP?$")
    )
    return {
        "constant": np.ones(len(lines)),
        "length": np.log(words.counts) / 4,
        "word_length": np.log(n_chars / words.counts),
        **{
            f"{kind}_share": words.totals(count) / n_chars
            for kind, count in char_counts.items()
        },
        "plain_words": words.totals(n_letters == lengths) / words.counts,
        "letterless_words": words.totals(n_letters == 0) / words.counts,
        "short_words": words.totals((n_letters > 0) & (lengths <= _SHORT_WORD_LENGTH))
        / words.counts,
        "doubled_words": sum_segments(equals_next, words.offsets) / words.counts,
        "repeated_words": sum_segments(words.seen_before(), words.offsets)
        / words.counts,
        "opens_with_capital": char_counts["capital"][first] == 1,
        "closes_sentence": ends_sentence,
        "repeated_line": EncodedTerms.of(lines, offsets).seen_before(),
    }


@dataclass(frozen=True)
class LineSequences:
    """Line features, line lengths and document offsets for a batch of documents."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> LineSequences:
        lines, offsets = batches.split_lines(texts)
        features = np.column_stack(list(extract_line_features(lines, offsets).values()))
        return cls(
            features, pc.utf8_length(lines).to_numpy().astype(np.float64), offsets
        )

    def with_neighbours(self) -> np.ndarray:
        """Stack current, previous and next line features, zero-padded at document boundaries."""
        has_next = batches.valid_window_mask(self.offsets, 2)[:, None]
        previous = np.roll(self.features * has_next, 1, axis=0)
        return np.hstack(
            [self.features, previous, np.roll(self.features, -1, axis=0) * has_next]
        )

    def shares(self) -> np.ndarray:
        doc_lengths = sum_segments(self.lengths, self.offsets)
        return self.lengths / np.repeat(doc_lengths, np.diff(self.offsets))


def forward_backward(
    unary_scores: np.ndarray, bonus: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's probabilities of being good and of sharing the next line's label.

    With binary labels, each message is a single log-odds value. All sequences are processed as one
    batch.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths)
    endpoints = np.stack([offsets[:-1][order], offsets[1:][order] - 1])
    direction = np.array([[0], [1]])
    stride = np.array([[1], [-1]])
    messages = np.zeros((2, len(unary_scores)))
    for step, n_active in enumerate(
        len(lengths) - np.cumsum(np.bincount(lengths))[1:-1]
    ):
        line_idx = endpoints[:, :n_active] + step * stride
        belief = unary_scores[line_idx] + messages[direction, line_idx]
        outgoing = np.logaddexp(belief + bonus, 0) - np.logaddexp(belief, bonus)
        messages[direction, line_idx + stride] = outgoing
    left = unary_scores + messages[0]
    right = np.roll(unary_scores + messages[1], -1)
    p_same = sigmoid(bonus + np.logaddexp(left + right, 0) - np.logaddexp(left, right))
    return sigmoid(left + messages[1]), p_same * batches.valid_window_mask(offsets, 2)


def _collect_labelled_sequences(
    sample_df: DataFrame, max_lines: int
) -> tuple[LineSequences, np.ndarray]:
    def extract_features(rows):
        for batch in batches.slice_batches(rows):
            sequences = LineSequences.of(batch["text"])
            matrix = np.column_stack([sequences.lengths, sequences.features])
            values = to_list_array(matrix.ravel(), sequences.offsets * matrix.shape[1])
            yield batch.drop_columns("text").append_column("lines", values)

    rows = sample_df.mapInArrow(
        extract_features, "draw long, label int, lines array<double>"
    )
    width = 1 + LineSequences.of(pa.array([""])).features.shape[1]
    rows = (
        rows.filter(size("lines").between(1, max_lines * width))
        .toArrow()
        .sort_by("draw")
    )
    values = rows["lines"].combine_chunks()
    matrix = values.flatten().to_numpy().reshape(-1, width)
    sequences = LineSequences(
        matrix[:, 1:], matrix[:, 0], batches.get_list_offsets(values) // width
    )
    return sequences, rows["label"].to_numpy()


@dataclass(frozen=True)
class LineQualityModel:
    weights: np.ndarray
    bonus: float

    def measure(self, texts: pa.Array) -> dict[str, object]:
        sequences = LineSequences.of(texts)
        unary_scores = sequences.with_neighbours() @ self.weights
        p_good, _ = forward_backward(unary_scores, self.bonus, sequences.offsets)
        good_length, total_length = (
            sum_segments(values, sequences.offsets)
            for values in (sequences.lengths * p_good, sequences.lengths)
        )
        return {
            "score": good_length / np.maximum(total_length, 1),
            "line_scores": to_list_array(p_good, sequences.offsets),
        }


def fit_line_quality(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SAMPLE_LIMIT,
    max_lines: int = 2_000,
) -> LineQualityModel:
    """Fit the CRF on a sample, capped by ``limit``, of documents labelled 0 (bad) or 1 (good).

    Texts with more than ``max_lines`` lines can be scored but are excluded from training, because
    the longest sequence determines the run time of every iteration. With no labelled documents,
    the model gives every line a probability of 0.5.
    """
    sequences, y_true = _collect_labelled_sequences(
        sample_labelled_docs(docs, labels, limit), max_lines
    )
    inputs = sequences.with_neighbours()
    line_weights = sequences.shares()
    offsets = sequences.offsets
    ridge = np.full(inputs.shape[1] + 1, _CONTEXT_RIDGE)
    ridge[: sequences.features.shape[1]] = _OWN_RIDGE

    def objective(parameters):
        unary_scores = inputs @ parameters[:-1]
        bonus = parameters[-1]
        p_good, p_same = forward_backward(unary_scores, bonus, offsets)
        quality = sum_segments(line_weights * p_good, offsets)
        likelihood = _LABEL_NOISE_RATE + np.where(y_true, quality, 1 - quality)
        marginal_grads = line_weights * np.repeat(
            (1 - 2 * y_true) / likelihood, np.diff(offsets)
        )
        perturbed = forward_backward(
            unary_scores + _EPSILON * marginal_grads, bonus, offsets
        )
        gradient = np.append(
            (perturbed[0] - p_good) @ inputs, np.sum(perturbed[1] - p_same)
        )
        loss = ridge @ parameters**2 / 2 - np.log(likelihood).sum()
        return loss, gradient / _EPSILON + ridge * parameters

    parameters = minimise(objective, np.zeros(len(ridge)), steps=80)
    return LineQualityModel(parameters[:-1], float(parameters[-1]))


def score_quality(docs: DataFrame, model: LineQualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``line_scores``, replacing existing columns with those names.

    ``line_scores`` holds the probability of being good for each line that contains a word. Texts
    with no such lines, including null and empty texts, score 0. Reads only the text column,
    preserves all rows and does not shuffle.
    """
    return batches.add_text_metrics(
        docs, model.measure, "score double, line_scores array<double>"
    )
