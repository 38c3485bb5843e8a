"""Tests that all word-splitting implementations agree on boundaries. All texts are synthetic."""

from itertools import chain

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from salestrata.llm.batches import hash_words
from salestrata.llm.corpus import split_words_with_whitespace, text_or_empty, words
from tests.llm.texts import EDGE_CASE_TEXTS, make_numbered_docs_df, words_of


@settings(deadline=None)
@given(
    st.lists(
        st.text("aab\0é漢\x08\x0e\x1c\x85\xa0 \t\n\x0b\x0c\r", max_size=60), max_size=8
    )
)
@example([text or "" for text in EDGE_CASE_TEXTS])
@example([" ".join(letter * size for size in range(1, 40)) for letter in "x\0x"])
@example(["aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa", "y" * 100_000, "y" * 99_999 + "z"])
def test_hashes_match_if_and_only_if_words_match(texts):
    hashes, offsets = hash_words(pa.array(["left out", *texts])[1:])
    assert np.diff(offsets).tolist() == [len(words_of(text)) for text in texts]
    all_words = list(chain.from_iterable(map(words_of, texts)))
    assert (
        len({*zip(all_words, hashes, strict=True)})
        == len({*all_words})
        == len({*hashes})
    )
    assert hash_words(pa.array(all_words, pa.string()))[0].tolist() == hashes.tolist()


def test_spark_splits_words_only_on_ascii_whitespace(spark):
    texts = [*EDGE_CASE_TEXTS, "x".join(map(chr, range(0x3100)))]
    split_df = make_numbered_docs_df(spark, texts).select(
        "text", words(text_or_empty()), split_words_with_whitespace(text_or_empty())
    )
    for text, plain_words, spaced_words in split_df.collect():
        assert plain_words == words_of(text)
        assert [words_of(word) for word in spaced_words] == [
            [word] for word in plain_words
        ]
        assert "".join(spaced_words) == (text or "").lstrip(" \t\n\x0b\x0c\r")
