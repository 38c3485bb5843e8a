"""Shared classifier training utilities: bounded sampling, L-BFGS and probability calibration."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from salestrata.llm.batches import to_valid_utf8
from salestrata.llm.corpus import materialise, text_or_empty

_SAMPLE_HASH_RANGE = 1 << 62
_MAX_DOCUMENT_SHARE = 1 / 64


@dataclass(frozen=True)
class SampleLimit:
    """Maximum document count and total text bytes in a classifier's training sample."""

    documents: int
    text_bytes: int


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, limit: SampleLimit
) -> DataFrame:
    """Return a deterministic sample with ``draw``, ``label`` (0 or 1) and untruncated ``text``.

    ``labels_df`` has ``doc_id`` and ``label``. Ids are selected in order of their hash, ``draw``,
    until either limit is reached. Null ids and labels are dropped, and duplicate ids are merged
    using the maximum label and text. Texts larger than 1/64 of the byte limit are excluded.
    """
    labelled_df = labels_df.select(
        "doc_id", (col("label").cast("int") > 0).cast("int").alias("label")
    )
    labelled_df = labelled_df.dropna().withColumn(
        "draw", pmod(xxhash64("doc_id"), lit(_SAMPLE_HASH_RANGE))
    )
    n_ids = labelled_df.agg(approx_count_distinct("doc_id")).first()[0]
    sampled_labels_df = (
        labelled_df.filter(
            col("draw")
            <= min(
                _SAMPLE_HASH_RANGE,
                2 * _SAMPLE_HASH_RANGE * limit.documents // max(n_ids, 1),
            )
        )
        .groupBy("doc_id", "draw")
        .agg(F.max("label").alias("label"))
        .orderBy("draw")
        .limit(limit.documents)
    )
    sample_df = materialise(
        docs_df.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .select("draw", "label", to_valid_utf8())
        .filter(octet_length("text") <= limit.text_bytes * _MAX_DOCUMENT_SHARE)
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
    )
    sizes = (
        sample_df.select("draw", octet_length("text").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    excluded_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > limit.text_bytes
    ]
    return sample_df.filter(
        col("draw") < int(excluded_hashes.min(initial=_SAMPLE_HASH_RANGE))
    )


def sample_distinct_texts(
    docs_df: DataFrame, labels_df: DataFrame, limit: SampleLimit
) -> DataFrame:
    """Run ``sample_labelled_docs`` on distinct texts, labelled by majority vote across their ids.

    Texts are keyed by content hash instead of id, so duplicates neither count towards the limits
    nor leak across folds. Ties resolve to label 1.
    """
    digest = xxhash64(text_or_empty())
    votes_df = labels_df.groupBy("doc_id").agg(
        F.max(col("label").cast("int") > 0).alias("vote")
    )
    majority_labels_df = materialise(
        docs_df.select("doc_id", digest.alias("digest"))
        .distinct()
        .join(votes_df, "doc_id")
        .groupBy("digest")
        .agg((avg(col("vote").cast("int")) >= 0.5).alias("label"))
        .withColumnRenamed("digest", "doc_id")
    )
    return sample_labelled_docs(
        docs_df.select(digest.alias("doc_id"), "text"), majority_labels_df, limit
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * margins) + 0.5


def log_loss(margins: np.ndarray, labels: np.ndarray) -> float:
    return float(np.sum(np.logaddexp(0, margins) - labels * margins))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``objective`` returns the loss and gradient."""
    x, (loss, gradient) = x0, objective(x0)
    history = deque(maxlen=8)
    for _ in range(steps):
        direction = -_apply_inverse_hessian(gradient, history)
        for n_backtracks in range(25):
            step = direction / 2**n_backtracks
            new_loss, new_gradient = objective(x + step)
            if new_loss < loss + 1e-4 * (gradient @ step):
                break
        else:
            return x
        if step @ (new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        improvement = loss - new_loss
        x = x + step
        loss = new_loss
        gradient = new_gradient
        if improvement < 1e-6 * (1 + abs(loss)):
            break
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        result += (alphas.pop() - grad_diff @ result / (step @ grad_diff)) * step
    return result


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a slope and intercept mapping held-out margins to log-odds. Empty input gives (1, 0)."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    identity_params = np.array([1.0, 0.0])

    def objective(params):
        logits = inputs @ params
        deviation = params - identity_params
        loss = log_loss(logits, labels) + deviation @ deviation / 2
        return loss, (sigmoid(logits) - labels) @ inputs + deviation

    return tuple(minimise(objective, identity_params, 50))


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A non-decreasing, piecewise linear mapping from margins to probabilities."""

    margins: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
        """Fit with the pool adjacent violators algorithm. Empty input gives an all-zero curve."""
        if not len(margins):
            return cls(np.zeros(1), np.zeros(1))
        unique_margins, inverse = np.unique(margins, return_inverse=True)
        pools = []
        for margin, positives, size in zip(
            unique_margins, np.bincount(inverse, labels), np.bincount(inverse)
        ):
            min_margin = margin
            while pools and pools[-1][2] * size >= positives * pools[-1][3]:
                min_margin, _, pooled_positives, pooled_size = pools.pop()
                positives, size = positives + pooled_positives, size + pooled_size
            pools.append((min_margin, margin, positives, size))
        knots = {
            bound: positives / size
            for *bounds, positives, size in pools
            for bound in bounds
        }
        return cls(np.array(list(knots)), np.array(list(knots.values())))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.rates)
