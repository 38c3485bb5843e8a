"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from salestrata.llm import simhash
from salestrata.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.comparing import assert_same_rows
from tests.llm.texts import make_docs_df, generate_words, lowercase_ascii, words_of
from tests.plans import executed_plans


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text):
    words = words_of(lowercase_ascii(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return to_signed_int64(
        sum(1 << b for b in range(64) if 2 * (hashes >> b & 1).sum() > len(hashes))
    )


def expected_groups(rows):
    fingerprints = [fingerprint(row[1]) for row in rows]
    groups = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if hamming_distance(fingerprints[left], fingerprints[right]) <= 2:
            merged = groups[left] | groups[right]
            for member in merged:
                groups[member] = merged
    for row, row_fingerprint, group in zip(rows, fingerprints, groups):
        min_id = min({rows[member][0] for member in group} - {None}, default=None)
        yield row[0], row_fingerprint, min_id, min(group)


def test_edge_case_fingerprints_and_groups_match_reference(docs, rows):
    expected = list(expected_groups(rows))
    groups_df = group_near_duplicates(docs).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_same_rows(groups_df, [row[:3] for row in expected])

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id"),
        [(min_id,) for min_id, _ in {r[2:] for r in expected}],
    )


def test_incremental_edits_are_grouped_transitively(spark):
    words, rows = generate_words(0, 600), []
    for index in range(120):
        words[index * 5] = f"edit{index}"
        rows.append((1000 - index, " ".join(words), "a"))
    expected = [row[:3] for row in expected_groups(rows)]
    assert any(
        a[2] == b[2] and hamming_distance(a[1], b[1]) > 2
        for a, b in combinations(expected, 2)
    )

    groups_df = group_near_duplicates(make_docs_df(spark, rows))
    assert_same_rows(
        groups_df.select("doc_id", "fingerprint", "component_id"), expected
    )


def test_grouping_does_not_broadcast(spark, configure, monkeypatch):
    # With one edge per Arrow batch, the connected component must be resolved through joins.
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    schema = "row_key struct<doc_id long, digest long>, fingerprint long"
    chain_df = spark.createDataFrame(
        [((doc_id, 0), 4**doc_id - 1) for doc_id in range(4)], schema
    )
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: chain_df)
    with executed_plans(spark) as plans:
        groups_df = group_near_duplicates(make_docs_df(spark, [])).select(
            "doc_id", "component_id"
        )
        assert_same_rows(groups_df, [(doc_id, 0) for doc_id in range(4)])
    assert plans and not any("Broadcast" in plan for plan in plans)


@pytest.mark.parametrize("max_distance, segments", [(0, 2), (2, 2), (3, 2), (4, 3)])
def test_index_finds_all_pairs_within_max_distance(spark, max_distance, segments):
    rng = random.Random(max_distance)
    fingerprints = {
        to_signed_int64(
            base_hash
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        )
        for base_hash in (0, 2**64 - 1, rng.getrandbits(64))
        for _ in range(250)
    }
    distinct_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    pairs = [
        (b, a)
        for a, b in combinations(sorted(fingerprints), 2)
        if hamming_distance(a, b) <= max_distance
    ]
    assert_same_rows(
        find_near_duplicate_pairs(distinct_df, max_distance, segments).distinct(), pairs
    )


@pytest.mark.parametrize(
    "max_distance, segments", [(1, 1), (2, 2), (2, 4), (3, 2), (3, 3)]
)
def test_probes_cover_all_bit_flips_within_max_distance(max_distance, segments):
    probes = set(simhash._build_probes(max_distance, segments))
    table_masks = {mask for mask, _ in probes}
    for distance in range(max_distance + 1):
        for flipped_bits in map(
            simhash._build_bitmask, combinations(range(64), distance)
        ):
            assert any((mask, flipped_bits & mask) in probes for mask in table_masks)


def test_drop_near_duplicates_does_not_broadcast_index(spark):
    rows = [(doc_id, " ".join(generate_words(doc_id, 30)), "a") for doc_id in range(20)]
    with executed_plans(spark) as plans:
        assert drop_near_duplicates(make_docs_df(spark, rows)).count() == len(rows)
    search_plans = [plan for plan in plans if "bit_count" in plan]
    assert search_plans and not any("Broadcast" in plan for plan in search_plans)
