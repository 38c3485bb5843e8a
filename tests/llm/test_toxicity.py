"""Tests for toxicity features and accuracy on unseen texts. All abusive text is synthetic."""

from itertools import islice, permutations

import pyarrow as pa
import pytest

from salestrata.llm.lexicons import count_candidate_stems
from salestrata.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    extract_toxicity_features,
)
from tests.comparing import assert_same_rows
from tests.llm.texts import abusive, labels, make_numbered_docs_df, prose

# Synthetic four-letter words. Each yields exactly one stem, the word itself.
RARE_WORDS = [
    "".join(letters) for letters in islice(permutations("bcdfhjpqwx", 4), 5000)
]


def make_labeled_texts(seeds):
    truth = [int(seed % 5 == 0) for seed in seeds]
    return [
        (abusive if toxic else prose)(seed, 80) for seed, toxic in zip(seeds, truth)
    ], truth


@pytest.fixture(scope="module")
def model(spark):
    texts, truth = make_labeled_texts(range(400))
    texts = [text.lower().replace(".", "") for text in texts]
    return fit_toxicity(
        make_numbered_docs_df(spark, texts + texts[:1] * 30),
        labels(spark, truth + [1] * 30),
    )


def test_features_match_expected_values():
    texts = [
        "YOU are an 1d!ot, truly!",
        "fine day you",
        "stuuupid grolks and s.c.u.m",
        "",
    ]
    features = extract_toxicity_features(pa.array(texts), {"grolk": 1.0})
    expected = {
        "abuse_count": [1, 0, 3, 0],
        "insults_density": [1 / 5, 0, 2 / 4, 0],
        "learnt_density": [0, 0, 1 / 4, 0],
        "second_person_proximity": [1 / 4, 0, 0, 0],
        "addressed_abuse_count": [1, 0, 0, 0],
        "capital_rate": [3 / 16, 0, 0, 0],
        "exclamation_rate": [1 / 5, 0, 0, 0],
        "obfuscation_rate": [1 / 5, 0, 2 / 4, 0],
    }
    assert {name: features[name].tolist() for name in expected} == expected


def test_classifies_unseen_texts(spark, model):
    texts, truth = make_labeled_texts(range(1000, 1200))
    scored = (
        score_toxicity(make_numbered_docs_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [int(row.score >= 0.5) for row in scored] == truth


def test_learns_toxic_stem_and_ignores_words_from_duplicated_text(model):
    assert model.stems and all(stem.startswith("grol") for stem in model.stems)


def test_all_stems_associated_with_toxic_label_are_candidates(spark):
    shared_text = " ".join(RARE_WORDS)
    rows = [
        (0, 1, f"{shared_text} idiot"),
        (1, 1, f"{shared_text} moron"),
        (2, 0, prose(1)),
    ]
    stem_counts = count_candidate_stems(
        spark.createDataFrame(rows, "draw long, label int, text string")
    )
    assert len(stem_counts) == 2 * len(RARE_WORDS)
    assert set(stem_counts["stem"].to_pylist()) == {f"{word} " for word in RARE_WORDS}


def test_duplicates_of_long_toxic_text_do_not_change_learned_stems(spark):
    texts, truth = make_labeled_texts(range(400))
    duplicated_text = " ".join([*RARE_WORDS, "idiot"])
    baseline_model, skewed_model = (
        fit_toxicity(
            make_numbered_docs_df(spark, texts + [duplicated_text] * n),
            labels(spark, truth + [1] * n),
        )
        for n in (1, 300)
    )
    assert skewed_model.stems and all(
        stem.startswith("grol") for stem in skewed_model.stems
    )
    assert skewed_model.stems == baseline_model.stems
    unseen_texts, expected = make_labeled_texts(range(1000, 1200))
    assert (skewed_model.scores(pa.array(unseen_texts)) >= 0.5).tolist() == expected


def test_detects_abuse_at_end_of_long_text(model):
    clean_text = prose(1, 20_000)
    clean_score, toxic_score = model.scores(
        pa.array([clean_text, f"{clean_text} {abusive(3)}"])
    )
    assert clean_score < 0.5 <= toxic_score


def test_edge_case_scores_depend_only_on_text_and_rows_are_retained(docs, rows, model):
    expected = [
        (doc_id, model.scores(pa.array([text or ""]))[0]) for doc_id, text, _ in rows
    ]
    assert_same_rows(score_toxicity(docs, model).select("doc_id", "score"), expected)
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(filtered_df.select("doc_id", "text", "source"), rows)


@pytest.mark.parametrize("truth", [[], [0] * 12, [None, 1, 0] * 4])
def test_fit_handles_edge_case_rows_and_missing_or_single_class_labels(
    spark, docs, truth
):
    scores = fit_toxicity(docs, labels(spark, truth)).scores(pa.array(["", abusive(1)]))
    assert all(0 <= score <= (1 in truth) for score in scores)
