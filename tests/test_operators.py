"""Test the generic operators against brute-force references in plain Python."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import permutations, zip_longest

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from salestrata.operators.components import connected_components
from salestrata.operators.cooccurrence import top_cooccurring_items
from salestrata.operators.membership import build_bloom_predicate
from salestrata.operators.ranks import lower_medians, rank_by_count
from salestrata.operators.skew import SkewProfile, detect_hot_keys
from salestrata.operators.versions import (
    drop_unchanged_rows,
    get_latest_records,
    with_row_numbers,
    build_scd2,
)
from tests.awkward import INF, NAN
from tests.comparing import assert_same_rows

HISTORY = "id long, price double, note string, _ingested_at long"


@pytest.fixture
def shuffled_joins(configure):
    """Disable broadcast joins and partition coalescing so small data is planned like large data."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def max_partition_share(joined):
    """Return the largest partition's share of rows. Counts `v` so Spark cannot prune the join."""
    partition_counts = (
        joined.groupBy(spark_partition_id()).agg(F.count("*"), F.count("v")).collect()
    )
    sizes = [size for _, size, _ in partition_counts]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("partitions", [1, 5])
def test_latest_records_keeps_whole_row_and_breaks_ties_deterministically(
    spark, partitions
):
    latest = [
        (1, None, None, 2),
        (2, NAN, None, 1),
        (3, 1.0, "\U0001f600", 1),
        (4, -INF, "", 1),
    ]
    superseded = [
        (1, 9.0, "old", 1),
        (2, INF, "z", 1),
        (3, 1.0, "～", 1),
        (4, None, "z", 1),
    ]
    history = spark.createDataFrame(
        [*superseded, *latest, *latest, (None, 1.0, "", 9)], HISTORY
    )
    assert_same_rows(
        get_latest_records(history.repartition(partitions), ["id"]), latest
    )


def test_scd2_collapses_consecutive_duplicates_but_keeps_reverted_values(spark):
    prices = [None, None, NAN, NAN, 2.0, NAN]
    history = spark.createDataFrame(
        [(1, p, None, n) for n, p in enumerate(prices)] * 2, HISTORY
    )

    versions = build_scd2(history, "id", ["price"]).drop("id")
    closed_versions = [
        (1, None, 0, 2, False),
        (2, NAN, 2, 4, False),
        (3, 2.0, 4, 5, False),
    ]
    assert_same_rows(versions, [*closed_versions, (4, NAN, 5, None, True)])
    compacted = drop_unchanged_rows(history, "id", ["price"])
    assert_same_rows(drop_unchanged_rows(compacted, "id", ["price"]), compacted)


def test_scd2_versions_of_hot_keys_continue_across_range_buckets(spark, shuffled_joins):
    run_lengths = {1: 3, 2: 7000}
    rows = [
        (k, float(n // length % 2), None, n)
        for k, length in run_lengths.items()
        for n in range(15_000)
    ]
    history = spark.createDataFrame([*rows, (3, None, None, 5)], HISTORY)
    assert detect_hot_keys(history, ["id"])["id"].keys() == {1, 2}

    expected = [(3, 1, None, 5, None, True)]
    for key, length in run_lengths.items():
        starts = range(0, 15_000, length)
        for index, (start, end) in enumerate(zip_longest(starts, starts[1:])):
            expected.append((key, index + 1, float(index % 2), start, end, end is None))
    assert_same_rows(build_scd2(history, "id", ["price"]), expected)


def test_row_numbers_of_hot_key_continue_across_range_buckets(
    spark, shuffled_joins, skewed_facts
):
    df = skewed_facts.withColumn("at", expr("nullif(id % 1000, 5)"))
    over_clause = "OVER (PARTITION BY key, at IS NULL ORDER BY at, id)"
    expected_cols = (
        expr(f"if(key + at IS NULL, NULL, {window_fn} {over_clause})")
        for window_fn in ("row_number()", "lag(id)")
    )
    assert detect_hot_keys(df, ["key"])["key"].keys() == {7}
    numbered = with_row_numbers(df, "key", ["at", "id"])
    assert_same_rows(
        numbered.select("id", "number", "previous.id"), df.select("id", *expected_cols)
    )


@pytest.fixture
def skewed_facts(spark):
    key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 5000 END").alias("key")
    return spark.range(0, 60_000, 1, 4).select("id", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, shuffled_joins, skewed_facts, how):
    dimension = spark.createDataFrame(
        [(k, k) for k in (None, *range(99))], "key long, v long"
    )
    expected = skewed_facts.join(dimension, "key", how)

    skew = SkewProfile.measure(skewed_facts, ["key"], spread_by="id")

    assert skew.shares == {"key": {7: pytest.approx(1 / 3, abs=0.05)}}
    assert_same_rows(skew.join(skewed_facts, dimension, "key", how), expected)


def test_hot_and_null_keys_are_spread_across_partitions(
    spark, shuffled_joins, skewed_facts
):
    dimension = spark.range(5000).selectExpr("id AS key", "0L AS since", "id AS v")
    skew = SkewProfile.measure(skewed_facts, ["key"], spread_by="id")

    assert max_partition_share(skewed_facts.join(dimension, "key", "left")) > 0.33
    assert max_partition_share(skew.join(skewed_facts, dimension, "key")) < 0.22
    assert (
        max_partition_share(
            skew.join_as_of(skewed_facts, dimension, "key", "id", "since")
        )
        < 0.22
    )


def test_salted_join_rejects_join_type_that_duplicates_dimension_rows(skewed_facts):
    with pytest.raises(ValueError):
        SkewProfile({"key": {7: 0.3}}, "id").join(
            skewed_facts, skewed_facts, "key", "full"
        )


def test_as_of_join_selects_effective_version(spark):
    versions = [
        (1, 10, "a"),
        (1, 20, None),
        (1, 30, "c"),
        (2, 15, "x"),
        (None, 0, "never"),
    ]
    facts = [
        (key, ts) for key in (1, 2, 3, None) for ts in (None, 9, 10, 19, 20, 30, 99)
    ]

    def get_value_as_of(key, ts):
        is_joinable = None not in (key, ts)
        candidates = [
            v
            for k, valid_from, v in versions
            if is_joinable and k == key and valid_from <= ts
        ]
        return candidates[-1] if candidates else None

    joined = SkewProfile({"key": {1: 0.3}}, "at").join_as_of(
        spark.createDataFrame(facts, "key long, at long"),
        spark.createDataFrame(versions, "key long, since long, v string"),
        "key",
        at="at",
        valid_from="since",
    )
    assert_same_rows(joined, [(*fact, get_value_as_of(*fact)) for fact in facts])


@pytest.mark.parametrize("max_sorted", [100_000, 10])
def test_lower_medians_are_exact(spark, max_sorted):
    rng = random.Random(0)
    groups = {
        "one": [5.0],
        "even": [4.0, 1.0, 3.0, 2.0],
        "repeats": [1.0] * 7 + [9.0] * 7,
        "dense": [100 + rng.random() / 10 for _ in range(2001)],
        "wide": [rng.uniform(-1, 1) * 10.0 ** rng.randint(-99, 99) for _ in range(500)],
    }
    rows = [(key, x) for key, xs in groups.items() for x in (*xs, None, NAN, INF)] + [
        (None, 1.0)
    ]
    df = spark.createDataFrame(rows, "key string, x double")
    medians = lower_medians(df, "key", "x", max_sorted)
    assert_same_rows(
        medians, [(k, statistics.median_low(xs), len(xs)) for k, xs in groups.items()]
    )


def test_ranks_are_consecutive_and_ordered_by_descending_count(spark):
    counts = spark.range(1000).selectExpr("id", "id % 7 AS n")
    rows = rank_by_count(counts, "id", "n", "rank").orderBy("rank").collect()
    assert [row.rank for row in rows] == list(range(1, 1001))
    assert [row.n for row in rows] == sorted((row.n for row in rows), reverse=True)


def test_connected_components_of_long_chains_and_star_graph(
    spark, shuffled_joins, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    permuted_nodes = random.Random(0).sample(range(1000, 1600), 600)
    components = [range(-300, 300), permuted_nodes, [2**63 - 1, -(2**63)]]
    edges = [pair for chain in components for pair in zip(chain, chain[1:])]
    edges += [(9999, leaf) for leaf in range(5000, 5300)] + [
        (7000, 7000),
        (None, 1),
        edges[0],
    ]
    components.append([*range(5000, 5300), 9999])

    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long").repartition(8)
    )

    assert_same_rows(
        actual,
        [(n, min(nodes)) for nodes in components for n in nodes if n != min(nodes)],
    )


@pytest.mark.parametrize("items_per_block, rows_per_shard", [(4096, 10**6), (7, 40)])
def test_top_cooccurring_items_are_exact_for_any_block_and_shard_size(
    spark, items_per_block, rows_per_shard
):
    rng = random.Random(0)
    items = [-(2**63), *range(40), 2**63 - 1]
    baskets = [items, [777], *(rng.sample(items, 1 + n % 6) for n in range(150))]
    cooccurrences = defaultdict(list)
    for (item, other), count in Counter(
        p for b in baskets for p in permutations(b, 2)
    ).items():
        cooccurrences[item].append((-count, other))
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    actual = top_cooccurring_items(
        spark.createDataFrame(basket_items), 3, items_per_block, rows_per_shard
    )

    expected = [
        (item, other, -neg_count, rank)
        for item, candidates in cooccurrences.items()
        for rank, (neg_count, other) in enumerate(sorted(candidates)[:3], 1)
    ]
    assert_same_rows(actual, expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-50_000, 50_000).union(spark.sql("SELECT NULL"))
    might_contain = build_bloom_predicate(df.filter("id % 50 = 0 OR id IS NULL"), "id")
    matched_ids = {row.id for row in df.filter(might_contain).collect()}
    assert set(range(-50_000, 50_000, 50)) <= matched_ids and len(matched_ids) < 2100
    assert df.filter(~might_contain).count() == 100_001 - len(matched_ids)
