"""Tests for substring deduplication against an in-memory index of all word windows."""

import random
from collections import defaultdict

import numpy as np
import pytest

from salestrata.llm.substrings import remove_repeated_passages, compute_rolling_hashes
from tests.comparing import assert_same_rows
from tests.llm.texts import make_docs_df, make_numbered_docs_df, words_of


def expected_words(rows, width, min_count=2):
    doc_ids_by_window = defaultdict(list)
    for doc_id, text, _ in rows:
        words = words_of(text) if doc_id is not None else []
        for start in range(len(words) - width + 1):
            doc_ids_by_window[tuple(words[start : start + width])].append(doc_id)
    for doc_id, text, _ in rows:
        words, removed = words_of(text), set()
        for start in range(len(words) - width + 1):
            ids = doc_ids_by_window[tuple(words[start : start + width])]
            if doc_id is not None and len(ids) >= min_count and min(ids) < doc_id:
                removed.update(range(start, start + width))
        yield doc_id, len(removed), " ".join(
            w for n, w in enumerate(words) if n not in removed
        )


def collect_results(deduped_df):
    return [
        (r.doc_id, r.n_removed, " ".join(words_of(r.text)))
        for r in deduped_df.collect()
    ]


@pytest.mark.parametrize("width", [2, 50])
def test_edge_case_rows_match_reference(docs, rows, width):
    assert_same_rows(
        collect_results(remove_repeated_passages(docs, width)),
        expected_words(rows, width),
    )


@pytest.mark.parametrize("batch_rows", [1, 7, 1000])
@pytest.mark.parametrize("width, min_count", [(1, 2), (6, 2), (5, 9)])
def test_removes_dense_repeats_at_any_batch_size(
    spark, configure, batch_rows, width, min_count
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(width)
    rows = [
        (rng.randint(-20, 20), " ".join(rng.choices("abc", k=rng.randint(0, 60))), "a")
        for _ in range(60)
    ]
    rows += [(doc_id + 100, text, source) for doc_id, text, source in rows[:10]]
    deduped_df = remove_repeated_passages(make_docs_df(spark, rows), width, min_count)
    assert_same_rows(
        collect_results(deduped_df), expected_words(rows, width, min_count)
    )


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    docs = make_numbered_docs_df(
        spark, [" a b c\td e f a b c", "x\ny a b c  d e z\nd e f a b c", None]
    )
    deduped = remove_repeated_passages(docs, width=3).orderBy("doc_id").collect()
    assert [row.text for row in deduped] == [" a b c\td e f a b c", "x\ny z\n", None]
    assert [row.removed_spans for row in deduped] == [[], [(2, 7), (8, 14)], []]


def test_rolling_hashes_match_polynomial_formula():
    tokens = np.random.default_rng(0).integers(0, 2**64, 20, np.uint64)
    expected = [
        sum(int(tokens[start + n]) * 101 ** (3 - n) for n in range(4)) % 2**64
        for start in range(17)
    ]
    assert compute_rolling_hashes(tokens, np.arange(17), 4, 101).tolist() == expected
