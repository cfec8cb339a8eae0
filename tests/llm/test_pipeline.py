"""End-to-end tests for the five-stage corpus pipeline, with one synthetic case per stage."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sokolens.llm.documents import DOCUMENT_TYPES
from sokolens.session import run_concurrently
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    NULL_AND_DUPLICATE_ID_DOCUMENTS,
    make_documents_df,
    prose,
    make_documents_table,
    token_ids,
)

FOOTER = prose(500, 40)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {doc_id: prose(doc_id, 60) for doc_id in range(10, 50)}
    rows = [(doc_id, text, "common") for doc_id, text in clean_texts.items()]
    rows += [(1, "too short", "rare"), (2, f"{prose(2, 20)} " * 9, "rare")]
    # Documents 3 and 4 become near-duplicates only after the footer is removed from document 3.
    rows += [
        (doc_id, f"{prose(doc_id, 60)}\n{FOOTER}", "rare") for doc_id in (3, 5, 6, 7, 8)
    ]
    rows += [(4, prose(3, 61), "rare")]
    pq.write_table(make_documents_table(rows), tmp_path / "documents.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected_texts = (
        clean_texts
        | {doc_id: prose(doc_id, 60) for doc_id in (3, 5, 6, 7)}
        | {8: f"{prose(8, 60)}\n{FOOTER}"}
    )
    assert all(
        list(memoryview(piece.ids).cast("I"))
        == [*token_ids(expected_texts[piece.doc_id]), 1]
        for piece in pieces
    )
    # The rare source is capped at 1,020 of the 2,740 words, so the common source contributes 29 documents.
    copy_counts = Counter(piece.doc_id for piece in pieces)
    assert [copy_counts[doc_id] for doc_id in range(1, 9)] == [0, 0, 3, 0, 3, 3, 3, 3]
    assert Counter(copy_counts[doc_id] for doc_id in clean_texts) == {1: 29, 0: 11}
    assert len({(piece.doc_id, piece.sequence_id) for piece in pieces}) == len(pieces)


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_DOCUMENTS + NULL_AND_DUPLICATE_ID_DOCUMENTS, []],
    ids=["odd", "empty"],
)
def test_each_stage_handles_edge_case_and_empty_input_in_isolation(spark, rows):
    docs_df = make_documents_df(spark, rows)
    stages = (
        lambda stage=stage: stage(spark, docs_df, "").toArrow()
        for _, stage in corpus_pipeline.STAGES
    )
    filtered, trimmed, deduplicated, mixed, packed = run_concurrently(spark, stages)

    assert all(
        table.column_names == list(DOCUMENT_TYPES)
        for table in (filtered, trimmed, deduplicated, mixed)
    )
    assert len(filtered) == sum(len((text or "").split()) >= 50 for _, text in rows)
    assert (len(trimmed), len(deduplicated), len(mixed)) == (
        len(rows),
        len(set(rows)),
        len(rows),
    )
    assert trimmed["n_chars"].to_pylist() == [
        None if text is None else len(text) for text in trimmed["text"].to_pylist()
    ]
    assert sum(packed["length"].to_pylist()) == sum(
        len(token_ids(text)) + 1 for _, text in rows
    )
