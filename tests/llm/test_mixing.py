"""Tests for source mixing: per-source targets, blocks and independence from partitioning."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, length, lit, sequence

from salestrata.llm.mixing import (
    round_robin_weights,
    mix_sources,
    weights_by_name,
    permute_index,
)
from tests.comparing import assert_same_rows
from tests.llm.texts import make_docs_df, prose, words_of

CYCLING_WEIGHTS = round_robin_weights([1, 2, 3])


def expected_targets(sizes):
    """Compute word targets, capping each at 3x its source size and redistributing the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: n % 3 + 1 for n, name in enumerate(names)}
    targets = {}
    while weights:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            name
            for name in weights
            if weights[name] * words_per_weight > 3 * sizes[name]
        ]
        if not capped:
            return targets | {
                name: weight * words_per_weight for name, weight in weights.items()
            }
        for name in capped:
            targets[name] = 3 * sizes[name]
            del weights[name]
    return targets


def assert_targets_are_met(usage, rows):
    sizes, sampled_counts = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    targets = expected_targets(sizes)
    assert_same_rows(
        [(row.doc_id, row.size, row.source, row.source_size) for row in usage],
        [
            (doc_id, len(words_of(text)), source, sizes[source])
            for doc_id, text, source in rows
        ],
    )
    for row in usage:
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 1 for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def traceable():
    """Return rows whose words encode their doc ID and position, with skewed source sizes."""
    sources = ["big"] * 70 + ["Zed"] * 20 + ["é"] * 9 + ["tiny", None, None]
    texts = (
        " ".join(f"{n}:{pos}" for pos in range(5 + n % 40)) for n in range(len(sources))
    )
    return list(zip(range(len(sources)), texts, sources))


def test_mixing_handles_edge_case_rows(docs, rows):
    mix = mix_sources(docs, CYCLING_WEIGHTS)
    usage = mix.usage().collect()
    mixed_df = mix.documents()
    assert_targets_are_met(usage, rows)
    assert mixed_df.dtypes == docs.dtypes
    assert sum(len(block.tokens) for block in mix.blocks().collect()) == sum(
        r.taken for r in usage
    )

    row_counts = Counter(
        (row.doc_id, row.text, row.source) for row in mixed_df.collect()
    )
    epochs_by_source = {row.source: row.target / row.source_size for row in usage}
    assert set(row_counts) <= set(rows)
    for (doc_id, text, source), copies in Counter(rows).items():
        epochs = epochs_by_source[source] if words_of(text) else 0
        assert (
            math.floor(epochs)
            <= row_counts[doc_id, text, source] / copies
            <= math.ceil(epochs)
        )


def test_blocks_match_usage_and_documents_are_sampled_by_first_word(spark, traceable):
    docs = make_docs_df(spark, traceable).withColumn("n_chars", length("text"))
    mix = mix_sources(docs, CYCLING_WEIGHTS, block_words=8, shard_blocks=50)
    usage = mix.usage().collect()
    blocks = mix.blocks().collect()
    mixed = mix.documents().collect()
    assert_targets_are_met(usage, traceable)

    token_counts = Counter(token for block in blocks for token in block.tokens)
    expected_rows = [
        row for row in traceable for _ in range(token_counts[f"{row[0]}:0"])
    ]
    assert_same_rows([row[:3] for row in mixed], expected_rows)
    assert all(row.n_chars == len(row.text) for row in mixed)
    tokens_per_doc = Counter(
        int(token.split(":")[0]) for token in token_counts.elements()
    )
    assert all(tokens_per_doc[row.doc_id] == row.taken for row in usage)

    assert sorted(50 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    for source, epochs in {
        row.source: row.target / row.source_size for row in usage
    }.items():
        counts = {
            token_counts[w]
            for _, text, name in traceable
            if name == source
            for w in text.split()
        }
        assert counts <= {math.floor(epochs), math.ceil(epochs)}
        partial_blocks = [
            b for b in blocks if b.source == source and len(b.tokens) != 8
        ]
        assert len(partial_blocks) <= math.ceil(epochs)
    assert len({block.source for block in blocks if block.shard == 0}) >= 4


def test_downsampling_keeps_documents_intact(spark):
    rows = [(n, f"  {prose(n, 3000)}\n", "a") for n in range(20)]
    mixed = (
        mix_sources(make_docs_df(spark, rows), CYCLING_WEIGHTS, budget=0.5)
        .documents()
        .collect()
    )
    assert 0 < len(mixed) == len(set(mixed)) < len(rows)
    assert set(map(tuple, mixed)) <= set(rows)


def test_sample_depends_on_seed_not_row_order_or_partitioning(
    spark, configure, traceable
):
    def collect_usage(docs, seed):
        return sorted(
            mix_sources(docs, CYCLING_WEIGHTS, block_words=8, seed=seed)
            .usage()
            .collect()
        )

    baseline = collect_usage(make_docs_df(spark, traceable), 0)
    configure("spark.sql.shuffle.partitions", 3)
    assert (
        collect_usage(make_docs_df(spark, traceable[::-1]).repartition(5), 0)
        == baseline
    )
    assert collect_usage(make_docs_df(spark, traceable), 1) != baseline


@pytest.mark.parametrize(
    "budget, taken", [(0.5, [3, 9, 0]), (1, [12, 12, 0]), (9, [30, 12, 0])]
)
def test_named_weights_give_expected_word_counts(spark, budget, taken):
    docs = make_docs_df(
        spark, [(0, "w " * 10, "a"), (1, "w " * 4, None), (2, "w " * 10, "unlisted")]
    )
    usage_df = mix_sources(docs, weights_by_name({"a": 1, None: 3}), budget).usage()
    assert_same_rows(usage_df.select("doc_id", "taken"), enumerate(taken))


def test_permute_index_is_bijective_for_any_size(spark):
    sizes_df = spark.createDataFrame([(1,), (2,), (7,), (1000,)], "size long")
    indices_df = sizes_df.withColumn(
        "index", explode(sequence(lit(0), col("size") - 1))
    )
    permuted = indices_df.withColumn(
        "image", permute_index(col("index"), col("size"), lit(5))
    ).collect()
    assert_same_rows([(row.size, row.image) for row in permuted], indices_df)
    assert sum(row["index"] == row.image for row in permuted) < 15


def test_texts_are_shuffled_once_and_slots_never_broadcast(
    spark, configure, traceable, capsys
):
    mix = mix_sources(make_docs_df(spark, traceable), CYCLING_WEIGHTS)
    mix.segments.explain()
    assert re.search(r"SortMergeJoin \[source#\d+, block", capsys.readouterr().out)

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    mix.documents().explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"Exchange hashpartitioning\((cast\()?row_key", plan)) == 2
    assert not re.search("Python|Arrow|Pandas", plan)
