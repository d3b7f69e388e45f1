"""Fixtures for the corpus operators."""

import pytest

from playmart.llm import bpe
from tests.llm.corpus import edge_case_rows, stored, write_corpus


@pytest.fixture(scope="session")
def mixed_dir(small_dir, tmp_path_factory) -> str:
    """Write the sample corpus with edge-case rows and conflicting columns, and return its path."""
    return write_corpus(
        tmp_path_factory.mktemp("mixed"),
        stored(small_dir, "documents", "doc_id", "text") + edge_case_rows(),
        stored(small_dir, "labels", "doc_id", "quality")
        + [(None, 1), (900, None), (904, 1)] * 2,
        stored(small_dir, "benchmark", "item_id", "text")
        + [(None, None), (100, ""), (101, "?!")],
        stored(small_dir, "pages", "page_id", "html"),
    )


@pytest.fixture(scope="session")
def ranks() -> bpe.Ranks:
    return bpe.read_ranks()


@pytest.fixture(scope="session")
def library_encoder(ranks):
    """Return a reference tiktoken encoder built from the same vocabulary."""
    tiktoken = pytest.importorskip("tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary
