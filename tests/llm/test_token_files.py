"""Tests for directly addressable codes, and for token files against full-text tokenization."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salestrata.llm.addressable_codes import (
    AddressableCodes,
    find_optimal_widths,
    encode,
)
from salestrata.llm.token_files import (
    TextEncoder,
    TokenFile,
    read_token_files,
    write_token_files,
)
from salestrata.sources.folders import Folder
from tests.comparing import assert_same_rows
from tests.llm.texts import make_numbered_docs_df, prose

FRAGMENTS = [*" \n\t\r.,'sa1é漢  \u0085", "  ", "'ll", "word", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30).map(
    "".join
)


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 20_000])
@pytest.mark.parametrize("bits", [1, 16, 32])
def test_codes_support_random_access(count, bits):
    rng = np.random.default_rng(count)
    values = rng.integers(0, 2**bits, count) >> rng.integers(0, bits, count)
    codes = AddressableCodes(encode(values))
    indices = rng.permutation(count)

    assert len(codes) == count
    assert (codes.take(indices) == values[indices]).all()
    assert (codes.between(count // 3, count) == values[count // 3 :]).all()
    with pytest.raises(IndexError):
        codes.take([count])


def test_encoding_stays_compact_with_large_outliers():
    values = np.arange(64_000) % 16
    values[::1000] = 2**20 - 1
    assert find_optimal_widths(values) == [4, 16]
    assert encode(values).nbytes * 8 < 5.5 * len(values)
    with pytest.raises(ValueError):
        encode(np.array([-1]))


@pytest.fixture(scope="module")
def byte_level(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    return tokenizer, TextEncoder(tokenizer.to_str(), by_word=True)


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=10))
def test_per_word_encoding_matches_full_text_encoding(byte_level, texts):
    tokenizer, word_encoder = byte_level
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert word_encoder(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_in_id_order(
    spark, tmp_path, docs, rows, tokenizer_file, name
):
    folder = Folder(spark, tmp_path / "a b%")
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    write_token_files(docs, folder, tokenizer_file(name), end_id=2, file_tokens=100)

    stored = read_token_files(folder).orderBy("start").collect()
    assert_same_rows(
        [(row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in stored],
        [
            (n, *tokenizer.encode(t or "", add_special_tokens=False).ids, 2)
            for n, t, _ in rows
        ],
    )
    ids = [row.doc_id for row in stored]
    sizes = [row.n_tokens for row in stored]
    assert ids == sorted(ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert sizes == [len(row.ids) // 4 for row in stored]
    assert [row.start for row in stored] == [sum(sizes[:n]) for n in range(len(sizes))]


def test_ignores_orphan_files_and_rejects_overwrite(spark, tmp_path, tokenizer_file):
    folder = Folder(spark, tmp_path)
    path = tokenizer_file("byte_bpe_50k.json")
    docs = make_numbered_docs_df(spark, [prose(n) for n in range(20)])
    write_token_files(docs, folder, path, end_id=2, file_tokens=500)
    orphan_uri = (tmp_path / "lost-attempt.dac").as_uri()
    TokenFile.write(orphan_uri, pa.array([99]), np.array([3]), np.array([7, 70_000, 2]))

    assert len(list(tmp_path.glob("*.dac"))) > 3
    assert_same_rows(read_token_files(folder).select("doc_id"), docs.select("doc_id"))
    assert TokenFile(orphan_uri).tokens.take([1]).tolist() == [70_000]
    with pytest.raises(FileExistsError):
        write_token_files(docs, folder, path, end_id=2)
