"""Shared fixtures for the corpus tests."""

import os

import pytest

from tests.llm.texts import make_docs_df, make_edge_case_rows, add_conflicting_columns


@pytest.fixture(params=["odd", "empty"])
def rows(request):
    return make_edge_case_rows() if request.param == "odd" else []


@pytest.fixture
def docs(spark, rows):
    """Build edge-case or empty documents, plus extra columns with conflicting names and types."""
    return add_conflicting_columns(make_docs_df(spark, rows))


@pytest.fixture(scope="session")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("set TOKENIZER_DIR to the folder of tokenizer files", pytrace=False)
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
