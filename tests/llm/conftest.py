"""Data directory fixtures for the corpus tests."""

import pytest

from tests.llm.corpora import make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    rows = make_edge_case_documents()
    junk_flags = [
        any(marker in (row["text"] or "") for marker in ("###", "!!", " |"))
        for row in rows
    ]
    labels = [
        {"doc_id": row["doc_id"], "quality": int(not is_junk)}
        for row, is_junk in zip(rows, junk_flags)
    ]
    invalid_labels = [
        {"doc_id": 10**12, "quality": 1},
        {"doc_id": rows[0]["doc_id"], "quality": None},
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd corpus"), rows, labels[1:] + invalid_labels
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty corpus"), [])


@pytest.fixture(params=["small_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
