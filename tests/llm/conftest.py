"""Fixtures for the test corpus directories and the tokenizer path."""

import os
from pathlib import Path

import pytest

from deedmill.llm.queries import TOKENIZER_FILE
from tests.llm import corpora


@pytest.fixture(scope="session")
def small_corpus() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    texts = corpora.edge_case_texts()
    labels = [(doc_id, [1, 0, None][doc_id % 3]) for doc_id in [*texts, 5]]
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    return corpora.write_corpus(
        corpus_dir, texts.items(), corpora.BENCHMARK_ROWS, labels
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return corpora.write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["small_corpus", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def corpus_texts(corpus) -> dict[int, str | None]:
    return dict(corpora.read_pairs(corpus, "documents"))


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
