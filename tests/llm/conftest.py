"""Shared table and tokenizer fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from gatecast.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from gatecast.llm.vocabulary import resolve_tokenizer_path
from tests.llm.texts import edge_case_texts, write_corpus


@pytest.fixture(scope="session")
def corpus(sample_folder) -> dict[int, str | None]:
    """Return the sample and edge-case texts, keyed by document ID."""
    sample = pq.read_table(f"{sample_folder}/documents.parquet").to_pydict()
    edge_cases = {-i * 7919: text for i, text in enumerate(edge_case_texts(), 1)}
    return dict(zip(sample["doc_id"], sample["text"], strict=True)) | edge_cases


@pytest.fixture(scope="session")
def corpus_folder(corpus, sample_folder, tmp_path_factory) -> str:
    labels = pq.read_table(f"{sample_folder}/labels.parquet")
    return write_corpus(tmp_path_factory.mktemp("corpus"), corpus, labels)


@pytest.fixture(scope="session")
def byte_library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def word_library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_VOCABULARY))
