"""Tests for labelled sampling, optimisation, calibration and boosted trees."""

import numpy as np
import pytest

from salestrata.llm.boosting import BoostedTrees
from salestrata.llm.fitting import (
    IsotonicCalibrator,
    SampleLimit,
    sample_distinct_texts,
    sample_labelled_docs,
    minimise,
    fit_platt_scaling,
    sigmoid,
)
from tests.comparing import assert_same_rows
from tests.llm.texts import make_docs_df, labels, make_numbered_docs_df


@pytest.mark.parametrize(
    "bound, size", [(SampleLimit(50, 9999), 50), (SampleLimit(999, 300), 100)]
)
def test_sample_respects_limits_regardless_of_partitioning(spark, bound, size):
    docs = make_numbered_docs_df(spark, [f"{n:03}" for n in range(500)])
    labels_df = labels(spark, [0, 1] * 250)
    sample = sample_labelled_docs(docs, labels_df, bound).collect()
    assert len(sample) == size and all(int(row.text) % 2 == row.label for row in sample)
    assert_same_rows(
        sample_labelled_docs(docs.repartition(5), labels_df.repartition(3), bound),
        sample,
    )


def test_sample_deduplicates_ids_and_drops_null_or_unmatched_labels(spark):
    texts = [(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d")]
    docs = make_docs_df(spark, [(doc_id, text, None) for doc_id, text in texts])
    label_rows = [(1, 0), (1, 1), (2, 0), (2, 0), (3, None), (None, 1), (9, 1)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, label int")
    sample = sample_labelled_docs(docs, labels_df, SampleLimit(10, 999))
    assert_same_rows(sample.select("text", "label"), [("b", 1), ("", 0)])


@pytest.mark.parametrize("bound", [SampleLimit(100, 9999), SampleLimit(999, 300)])
def test_duplicates_do_not_count_towards_sample_limits(spark, bound):
    numbers = [*range(100), *[7] * 400]
    docs = make_numbered_docs_df(spark, [f"{n:03}" for n in numbers])
    sample = sample_distinct_texts(docs, labels(spark, [n % 2 for n in numbers]), bound)
    assert_same_rows(
        sample.select("text", "label"), [(f"{n:03}", n % 2) for n in range(100)]
    )


def test_duplicate_texts_get_majority_label(spark):
    docs = make_numbered_docs_df(spark, ["a", "a", "a", "b", "b", None, "", "c", "d"])
    labels_df = labels(spark, [0, 0, 1, 0, 1, 0, 0, None])
    sample = sample_distinct_texts(docs, labels_df, SampleLimit(10, 999))
    assert_same_rows(sample.select("text", "label"), [("a", 0), ("b", 1), ("", 0)])


def test_optimiser_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 30.0, 900.0])
    optimum = np.array([3.0, -2.0, 0.5])

    def loss_and_gradient(x):
        return scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)

    assert minimise(loss_and_gradient, np.zeros(3), 100) == pytest.approx(
        optimum, abs=0.01
    )


def test_isotonic_calibration_pools_adjacent_violators():
    calibrator = IsotonicCalibrator.fit(
        np.array([1.0, 2, 3, 4, 4, 6]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert calibrator(np.array([0, 1.5, 2, 3, 4, 5, 9])).tolist() == [
        0,
        0.25,
        0.5,
        0.5,
        0.5,
        0.75,
        1,
    ]


def test_platt_scaling_recovers_slope_and_intercept():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    targets = rng.random(20_000) < sigmoid(0.4 * margins - 1)
    assert fit_platt_scaling(margins, targets) == pytest.approx((0.4, -1), abs=0.05)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    targets = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    model = BoostedTrees.fit(features[:2000], targets[:2000])
    assert np.mean((model.margins(features[2000:]) > 0) == targets[2000:]) > 0.95
