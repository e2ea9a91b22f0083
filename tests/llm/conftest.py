"""Shared input directories and settings for the corpus tests."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyloom.operators import large_groups
from tests.llm.corpus import CONFLICTING_COLUMNS, to_arrow_table, make_edge_case_rows


def _write_corpus(folder, rows: list[tuple], labels: list[tuple]) -> str:
    documents_table = to_arrow_table(rows)
    for name in CONFLICTING_COLUMNS:
        documents_table = documents_table.append_column(
            name, pa.array(["extra"] * len(documents_table), pa.string())
        )
    pq.write_table(documents_table, folder / "documents.parquet")
    label_schema = pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32())])
    labels_table = pa.Table.from_pylist(
        [dict(zip(label_schema.names, label)) for label in labels], label_schema
    )
    pq.write_table(labels_table, folder / "labels.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    labels = [(1, 0), (2, None), (4, 0), (5, 0), (5, 0), (6, 0), (None, 1), (99, 1)]
    return _write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), make_edge_case_rows(), labels
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return _write_corpus(tmp_path_factory.mktemp("empty_corpus"), [], [])


@pytest.fixture(params=["small_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    """Run the test on a typical corpus, an edge-case corpus with extra columns, and an empty corpus."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def without_broadcasts(monkeypatch) -> None:
    """Force lookups to use the salted join meant for tables that are too large to broadcast."""
    monkeypatch.setattr(large_groups, "MAX_BROADCAST_BYTES", -1)
