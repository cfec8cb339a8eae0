from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_table


@pytest.fixture(scope="session")
def corpus(spark, tables) -> pa.Table:
    """Return the sample documents with the edge-case documents appended."""
    edge_cases = make_documents_table(EDGE_CASE_DOCUMENTS)
    return pa.concat_tables(
        [
            pq.read_table(tables / "sf0.01" / "documents.parquet").cast(
                edge_cases.schema
            ),
            edge_cases,
        ]
    )


@pytest.fixture(scope="session")
def corpus_texts(corpus) -> dict[int, str | None]:
    return dict(zip(corpus["doc_id"].to_pylist(), corpus["text"].to_pylist()))


@pytest.fixture(scope="session")
def corpus_dir(corpus, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(corpus, input_dir / "documents.parquet")
    return str(input_dir)
