"""Tests for the line-level quality model and the quality rules."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from salestrata.llm.line_quality import (
    fit_line_quality,
    forward_backward,
    score_quality,
)
from salestrata.llm.quality_rules import apply_quality_rules, fit_ngram_quality
from tests.comparing import assert_same_rows
from tests.llm.texts import junk, labels, make_numbered_docs_df, prose, words_of

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_labeled_docs(spark, seeds):
    truth = [int(seed % 3 > 0) for seed in seeds]
    texts = [
        (prose if label else junk)(seed, 20 + seed % 50)
        for seed, label in zip(seeds, truth)
    ]
    return make_numbered_docs_df(spark, texts), truth


@pytest.fixture(scope="module")
def line_model(spark):
    docs, truth = make_labeled_docs(spark, range(300))
    return fit_line_quality(docs, labels(spark, truth))


@pytest.fixture(scope="module")
def ngram_model(spark):
    docs, truth = make_labeled_docs(spark, range(300))
    return fit_ngram_quality(docs, labels(spark, truth))


@pytest.mark.parametrize("bonus", [-1.0, 0.0, 2.5])
def test_marginals_match_brute_force_enumeration(bonus):
    offsets = np.array([0, 4, 4, 5, 11])
    logits = np.random.default_rng(0).normal(0, 2, 11)
    good_probs, agree_probs = forward_backward(logits, bonus, offsets)
    for start, stop in pairwise(np.unique(offsets)):
        paths = np.array(list(product([0, 1], repeat=stop - start)))
        agrees = paths[:, 1:] == paths[:, :-1]
        weights = np.exp(paths @ logits[start:stop] + bonus * agrees.sum(axis=1))
        assert good_probs[start:stop] == pytest.approx(weights @ paths / weights.sum())
        assert agree_probs[start:stop] == pytest.approx(
            [*(weights @ agrees / weights.sum()), 0]
        )


def test_both_models_classify_unseen_texts(spark, line_model, ngram_model):
    docs, truth = make_labeled_docs(spark, range(1000, 1200))
    result_df = apply_quality_rules(
        score_quality(docs, line_model), ngram_model
    ).orderBy("doc_id")
    assert [(row.score >= 0.3, row.kept) for row in result_df.collect()] == list(
        zip(truth, truth)
    )


def test_score_is_length_weighted_mean_of_line_scores(spark, line_model):
    lines = [*prose(1).split("\n"), *(junk(n, 30) for n in range(5))]
    (row,) = score_quality(
        make_numbered_docs_df(spark, ["\n\n".join(lines)]), line_model
    ).collect()
    assert row.line_scores[0] > 0.9 and row.line_scores[-1] < 0.1
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=list(map(len, lines)))
    )


def test_edge_case_scores_depend_only_on_text(docs, rows, line_model):
    scored = score_quality(docs, line_model).collect()
    assert_same_rows([(row.doc_id, row.text, row.source) for row in scored], rows)
    for row in scored:
        expected_score = line_model.measure(pa.array([row.text or ""]))["score"][0]
        assert row.score == pytest.approx(expected_score)
        assert 0 <= row.score <= bool(words_of(row.text))


def expected_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeats = len(
        {n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def test_edge_case_counts_match_reference(docs, rows, ngram_model):
    result_df = apply_quality_rules(docs, ngram_model)
    expected = [(doc_id, *expected_counts(text)) for doc_id, text, _ in rows]
    assert_same_rows(result_df.select("doc_id", *COUNT_COLUMNS), expected)
    assert all(
        r.kept == (not r.base_failed and r.probability >= 0.5)
        for r in result_df.collect()
    )


def test_rule_threshold_boundaries(spark, ngram_model):
    def make_unique_words(count):
        return " ".join(f"w{n}" for n in range(count))

    template = "a b c d e {} a b c d e"
    texts = [
        make_unique_words(9),
        make_unique_words(10),
        template.format(make_unique_words(40)),
        template.format(make_unique_words(39)),
        "a " * 6,
    ]
    result_df = apply_quality_rules(
        make_numbered_docs_df(spark, texts), ngram_model
    ).orderBy("doc_id")
    expected = [(0, True), (0, False), (10, False), (10, True), (6, True)]
    assert result_df.select("n_repeat_words", "base_failed").collect() == expected


@pytest.mark.parametrize("truth", [[], [None, 1, 0] * 4])
def test_fit_handles_edge_case_rows_and_missing_labels(spark, docs, truth):
    labels_df = labels(spark, truth)
    test_df = make_numbered_docs_df(spark, [prose(9)])
    scored_df = score_quality(test_df, fit_line_quality(docs, labels_df))
    (row,) = apply_quality_rules(
        scored_df, fit_ngram_quality(docs, labels_df)
    ).collect()
    assert 0 <= row.score <= 1 and 0 <= row.probability <= 1
    assert truth or (row.score, row.probability, row.kept) == (0.5, 0.5, True)
