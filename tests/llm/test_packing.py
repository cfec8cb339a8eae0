"""Tests for best-fit decreasing packing against a linear-search reference and the original documents."""

import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from sokolens.llm import queries
from sokolens.llm.packing import Piece, pack_best_fit, explode_pieces, pack_sequences
from sokolens.llm.tokenizer import tokenizer_file
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    NULL_AND_DUPLICATE_ID_DOCUMENTS,
    make_documents_df,
    prose,
    token_ids,
)


def expected_pieces(rows, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = np.array([*token_ids(text), 1], "<u4")
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            pieces.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
    return pieces


@pytest.mark.parametrize("capacity", [1, 2, 7, 64, 100])
def test_best_fit_matches_linear_search(capacity):
    rng = Random(capacity)
    lengths = sorted((rng.randint(1, capacity) for _ in range(500)), reverse=True)
    loads: list[int] = []
    for length in lengths:
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads.remove(max(candidate_loads))
        loads.append(max(candidate_loads, default=0) + length)

    windows = pack_best_fit(
        (Piece(0, 0, 0, length, length, b"") for length in lengths), capacity
    )
    assert sorted(
        sum(piece.length for piece in window) for window in windows
    ) == sorted(loads)


def test_duplicates_are_packed_in_separate_windows_with_high_utilization():
    rng = Random(0)
    lengths = sorted((rng.randint(1, 700) for _ in range(3000)), reverse=True)
    distinct_pieces = [
        Piece(0, doc_id, 0, length, length, b"")
        for doc_id, length in enumerate(lengths)
    ]
    pieces = [piece for piece in distinct_pieces for _ in range(rng.randint(1, 3))]

    windows = list(pack_best_fit(pieces, 2048, copies_apart=3))
    assert sorted(piece for window in windows for piece in window) == pieces
    assert all(len(set(window)) == len(window) for window in windows)
    assert sum(piece.length for piece in pieces) > 0.99 * 2048 * len(windows)


def test_duplicates_beyond_separation_limit_share_windows():
    windows = pack_best_fit([Piece(0, 7, 0, 10, 10, b"")] * 300, 100, copies_apart=3)
    assert list(map(len, windows)) == [10] * 30


def test_tokens_are_packed_exactly_once_without_gaps_at_high_utilization(
    spark, corpus_dir, corpus_texts
):
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    assert_same_rows(
        [piece[:5] for piece in pieces], expected_pieces(corpus_texts.items(), 2048)
    )

    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.99 * 2048 * len(sequence_lengths)


def test_edge_case_rows_are_packed_and_padded_independently_of_partitioning(spark):
    rows = (
        EDGE_CASE_DOCUMENTS
        + NULL_AND_DUPLICATE_ID_DOCUMENTS
        + [(doc_id, prose(doc_id, doc_id)) for doc_id in range(60)]
    )
    docs_df = make_documents_df(spark, rows)
    options = {"end_id": 1, "capacity": 100, "pad_id": 70_000, "pool_documents": 20}
    vocabulary_path = tokenizer_file(queries.VOCABULARY_FILE)
    packed_df, repacked_df = (
        pack_sequences(df, vocabulary_path, **options)
        for df in (docs_df, docs_df.coalesce(1))
    )
    sequences = packed_df.collect()

    assert sorted(sequences) == sorted(repacked_df.collect())
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert_same_rows(
        [piece[:5] for piece in explode_pieces(packed_df).collect()],
        expected_pieces(rows, 100),
    )
    for row in sequences:
        assert list(np.frombuffer(row.ids, "<u4")[row.n_tokens :]) == [70_000] * (
            100 - row.n_tokens
        )


def test_empty_input_produces_no_sequences(spark):
    assert (
        pack_sequences(
            make_documents_df(spark, []),
            tokenizer_file(queries.VOCABULARY_FILE),
            end_id=1,
        ).collect()
        == []
    )
