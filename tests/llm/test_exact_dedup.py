"""Test exact deduplication against a pure Python reference implementation."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from salestrata.llm import exact_dedup
from salestrata.llm.exact_dedup import (
    drop_exact_duplicates,
    ignoring_case_and_spacing,
    mark_exact_duplicates,
)
from tests.comparing import assert_same_rows
from tests.llm.texts import make_docs_df, make_numbered_docs_df

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def expected_dedup_rows(rows, select_id):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[text or ""].append(doc_id)
    for ids in groups.values():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for i, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), i == ids.index(keep_id)


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_keeps_one_row_per_distinct_text(docs, rows, keep, best):
    expected = list(expected_dedup_rows(rows, best))
    assert_same_rows(
        mark_exact_duplicates(docs, keep=keep).select(*DEDUP_COLUMNS), expected
    )

    deduped_df = drop_exact_duplicates(docs, keep=keep)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id"), [row[:1] for row in expected if row[-1]]
    )


@pytest.fixture
def crowded():
    """Build skewed rows: a third share one text, and the rest share a long common prefix."""
    return [
        (n, "hot" if n % 3 == 0 else f"{'x' * 99}{n % 700}", "a") for n in range(3000)
    ]


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_merges_duplicate_groups_across_range_partitions(
    spark, configure, crowded, keep, best
):
    configure("spark.sql.shuffle.partitions", 24)
    docs = make_docs_df(spark, crowded)
    expected = list(expected_dedup_rows(crowded, best))
    assert_same_rows(
        mark_exact_duplicates(docs, keep=keep, with_text=False).select(*DEDUP_COLUMNS),
        expected,
    )
    expected_ids = [row[:1] for row in expected if row[-1]]
    assert_same_rows(
        drop_exact_duplicates(docs, keep=keep).select("doc_id"), expected_ids
    )


def test_spreads_hot_key_across_range_partitions(spark, configure, crowded):
    configure("spark.sql.shuffle.partitions", 24)
    runs_df = exact_dedup._mark_duplicate_runs(
        make_docs_df(spark, crowded), exact_dedup.unchanged, "smallest"
    )
    partition_sizes = Counter(
        row[0] for row in runs_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < len(crowded) / 10


def test_normalisation_affects_matching_but_preserves_text(spark):
    docs = make_numbered_docs_df(spark, ["A  b\n", "a b", "a b."])
    assert drop_exact_duplicates(docs).count() == 3
    deduped_df = drop_exact_duplicates(docs, ignoring_case_and_spacing).select(
        "doc_id", "text"
    )
    assert_same_rows(deduped_df, [(0, "A  b\n"), (2, "a b.")])


def test_rejects_invalid_keep_option(spark):
    with pytest.raises(ValueError, match="smallest"):
        drop_exact_duplicates(make_numbered_docs_df(spark, ["a"]), keep="newest")
