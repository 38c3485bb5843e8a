"""Tests for the GRU and language model scores against reference formulas and token counts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from salestrata.llm import gru
from salestrata.llm.gru import END, Network, NetworkConfig
from salestrata.llm.language_model import (
    Vocabulary,
    fit_language_model,
    score_likelihood,
)
from tests.llm.texts import (
    make_docs_df,
    lowercase_ascii,
    make_numbered_docs_df,
    words_of,
)

TINY_SHAPE = NetworkConfig(hidden=3, classes=2, class_size=4, window=4)


@pytest.fixture
def network():
    size = len(Network.initial(TINY_SHAPE, np.ones(TINY_SHAPE.symbols)).weights)
    return Network(TINY_SHAPE, np.random.default_rng(0).normal(0, 0.7, size))


def reference_log_likelihood(net, symbols):
    def log_softmax(logits, target):
        return logits[target] - np.log(np.exp(logits).sum())

    state, total = np.zeros(3), 0.0
    for prev_symbol, symbol in zip([END, *symbols], symbols):
        input_proj = net.from_input @ np.append(net.embedding[prev_symbol], 1)
        state_proj = net.from_state @ state
        update, reset = np.split(1 / (1 + np.exp(-input_proj[:6] - state_proj[:6])), 2)
        state = (1 - update) * state + update * np.tanh(
            input_proj[6:] + reset * state_proj[6:]
        )
        class_id, member_id = divmod(symbol, 4)
        total += log_softmax(net.to_class @ np.append(state, 1), class_id)
        total += log_softmax(net.to_member[class_id] @ np.append(state, 1), member_id)
    return total


@pytest.mark.parametrize("sharpness", [1, 80])
def test_hidden_state_persists_through_each_document(network, monkeypatch, sharpness):
    network.to_member *= sharpness
    monkeypatch.setattr(gru, "_STEP_TOKENS", 5)
    rng = random.Random(0)
    documents = [[*rng.choices(range(1, 8), k=size), END] for size in (3, 0, 40, 3, 11)]
    offsets = np.cumsum([0, *map(len, documents)])
    scores = network.log_likelihoods(np.concatenate(documents), offsets)
    assert scores == pytest.approx(
        [reference_log_likelihood(network, doc) for doc in documents]
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    (inputs, targets), state = rng.integers(0, 8, (2, 5, 3)), rng.normal(size=(3, 3))
    inputs[2, 1] = END

    def loss(delta):
        return Network(TINY_SHAPE, network.weights + delta).backpropagate(
            inputs, targets, state
        )[0]

    expected = [
        (loss(step) - loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.weights))
    ]
    assert network.backpropagate(inputs, targets, state)[1] == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize("listed_words", [5, 1 << 18])
def test_counts_include_vocabulary_and_rare_words(spark, docs, rows, listed_words):
    def tokenize(text):
        return [*words_of(lowercase_ascii(text)), None]

    counts = Counter(token for _, text, _ in rows[1::2] for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    model = fit_language_model(
        make_docs_df(spark, rows[1::2]), TINY_SHAPE, listed_words
    )
    scored = score_likelihood(docs, model).collect()

    def compute_unigram_stats(text):
        freqs = [counts[token] for token in tokenize(text)]
        return (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((c + 1) / total) for c in freqs),
        )

    def sort_and_flatten(results):
        results = sorted(
            (-99 if doc_id is None else doc_id, *rest) for doc_id, *rest in results
        )
        return [value for result in results for value in result]

    assert model.train_tokens == counts.total()
    expected = sort_and_flatten(
        (doc_id, *compute_unigram_stats(text)) for doc_id, text, _ in rows
    )
    assert sort_and_flatten(row[:4] for row in scored) == pytest.approx(
        expected, rel=1e-9
    )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_empty_training_set_gives_finite_scores(spark):
    model = fit_language_model(make_numbered_docs_df(spark, []), TINY_SHAPE)
    (row,) = score_likelihood(
        make_numbered_docs_df(spark, ["new words"]), model
    ).collect()
    assert row[:4] == (0, 3, 0, 0.0) and -math.inf < row.score < 0


def test_symbol_probability_is_split_among_its_words(spark):
    words = [f"{letter}{number}" for letter in "abcd" for number in range(4)]
    model = fit_language_model(
        make_numbered_docs_df(spark, [" ".join(words[n:]) for n in range(16)]),
        TINY_SHAPE,
        7,
    )
    scored = score_likelihood(make_numbered_docs_df(spark, words), model).collect()

    network = Network(TINY_SHAPE, model.weights)
    oov_mass = np.append(np.zeros(5), 1 / model.masses[6:])
    probs = np.exp(
        [reference_log_likelihood(network, [symbol, END]) for symbol in range(1, 8)]
    )
    assert sum(10**row.score for row in scored) == pytest.approx(
        probs @ (1 - oov_mass), rel=1e-4
    )


def test_model_learns_word_order(spark):
    def make_sequence(start):
        return [f"w{(start + step) % 30}" for step in range(200)]

    model = fit_language_model(
        make_numbered_docs_df(spark, [" ".join(make_sequence(n)) for n in range(600)])
    )
    sequences = [
        make_sequence(7)[:150],
        random.Random(0).sample(make_sequence(7)[:150], 150),
    ]
    docs = make_numbered_docs_df(spark, map(" ".join, sequences))
    ordered, shuffled = sorted(score_likelihood(docs, model).collect())

    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score / 3 and shuffled.score < shuffled.base_score
    )


def test_symbol_lookup_does_not_hash_full_vocabulary(monkeypatch):
    vocab_words = pa.array(f"{number}w" for number in range(1000))
    vocabulary = Vocabulary(vocab_words, np.arange(1000, 0, -1), TINY_SHAPE.symbols)
    words = pa.array([*vocab_words.to_pylist(), "unseen"])
    expected = vocabulary.look_up(words)[1]
    index_in = pc.index_in
    value_set_sizes = []

    def spy_index_in(values, value_set):
        value_set_sizes.append(len(value_set))
        return index_in(values, value_set)

    monkeypatch.setattr(pc, "index_in", spy_index_in)
    assert vocabulary.symbols(words).tolist() == expected.tolist()
    assert value_set_sizes == [TINY_SHAPE.symbols]


def test_rare_word_scores_sum_exactly_without_decimal_type(spark, capsys):
    words = [f"w{number}" for number in range(40) for _ in range(number)]
    model = fit_language_model(
        make_numbered_docs_df(spark, [" ".join(words)]), TINY_SHAPE, 0
    )
    scored_df = score_likelihood(
        make_numbered_docs_df(spark, [" ".join(words), " ".join(words[::-1])]), model
    )
    scored_df.explain()
    assert "decimal" not in capsys.readouterr().out

    log_sum = math.fsum(
        [math.log10(2), *(count * math.log10(count + 1) for count in range(40))]
    )
    (score,) = {row.base_score for row in scored_df.collect()}
    assert score == pytest.approx(log_sum - 781 * math.log10(781 + 40 + 1), rel=1e-13)
