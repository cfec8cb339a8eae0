"""Tests for bit-packed token files: lossless round trips, file size and random access."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from sokolens.llm import queries
from sokolens.llm.token_files import read_document, read_token_files, write_token_files
from sokolens.llm.token_format import Shard, pack_bits, unpack_bits, write_shard
from sokolens.llm.tokenizer import tokenizer_file
from sokolens.session import session_settings
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    NULL_AND_DUPLICATE_ID_DOCUMENTS,
    make_documents_df,
    prose,
    token_ids,
)


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_uses_exact_width_and_round_trips(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(0, 2**bits, 36), 2**bits - 1
    ).astype(np.uint32)
    packed = pack_bits(ids, bits)
    assert packed == sum(
        int(value) << index * bits for index, value in enumerate(ids)
    ).to_bytes(5 * bits, "little")
    assert unpack_bits(packed, bits).tolist() == [*ids, 0, 0, 0]


def test_shard_supports_range_reads_across_blocks():
    ids = np.arange(1000, 1040, dtype=np.uint32)
    blocks = [
        ([None, 4], ids[:13], [1, 12]),
        ([5], ids[13:21], [8]),
        ([6, 9], ids[21:], [10, 9]),
    ]
    sink = pa.BufferOutputStream()
    write_shard(
        sink,
        (
            (pa.array(doc_ids, pa.int64()), tokens, np.array(counts))
            for doc_ids, tokens, counts in blocks
        ),
        11,
    )
    content = sink.getvalue()

    shard = Shard(pa.BufferReader(content))
    assert (shard.bits, shard.doc_ids.to_pylist()) == (11, [None, 4, 5, 6, 9])
    assert all(
        list(shard.read(start, end)) == list(ids[start:end])
        for end in range(41)
        for start in range(end + 1)
    )
    with pytest.raises(IndexError):
        shard.read(39, 41)
    # Truncate the shard to simulate an interrupted write.
    with pytest.raises(ValueError, match="not a complete shard"):
        Shard(pa.BufferReader(content[:-3]))


def test_token_files_round_trip_all_documents_in_order(spark, corpus_dir, corpus_texts):
    expected, start = [], 0
    for doc_id, text in sorted(corpus_texts.items()):
        ids = np.array([*token_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.stored_token_ids(spark, corpus_dir), expected)


def test_edge_case_rows_round_trip_across_shards_with_unaligned_bit_width(
    spark, tmp_path
):
    rows = (
        EDGE_CASE_DOCUMENTS
        + NULL_AND_DUPLICATE_ID_DOCUMENTS
        + [(doc_id, prose(doc_id, 30)) for doc_id in range(40)]
    )
    output_dir = str(tmp_path / "token ids")
    end_id = 100_000
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest_df = write_token_files(
            make_documents_df(spark, rows),
            output_dir,
            tokenizer_file(queries.VOCABULARY_FILE),
            end_id,
        )
    shard_paths = list(Path(output_dir, "shards").iterdir())
    assert manifest_df.count() == len(shard_paths) > 1
    # Simulate an orphaned partial shard from a task whose executor was lost.
    Path(output_dir, "shards", "000000-0000-lost.bin").write_bytes(b"half a shard")

    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = [(doc_id, [*token_ids(text), end_id]) for doc_id, text in rows]
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows],
        expected,
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    end_offsets = np.cumsum([row.n_tokens for row in stored_rows])
    assert [row.start for row in stored_rows] == [0, *end_offsets[:-1]]
    assert 8 * sum(path.stat().st_size for path in shard_paths) / end_offsets[
        -1
    ] == pytest.approx(17, abs=0.1)

    assert list(read_document(spark, output_dir, 23)) == [
        *token_ids(prose(23, 30)),
        end_id,
    ]
    with pytest.raises(KeyError):
        read_document(spark, output_dir, 50)


def test_empty_corpus_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    write_args = (
        make_documents_df(spark, []),
        str(tmp_path),
        tokenizer_file(queries.VOCABULARY_FILE),
        2,
    )
    write_token_files(*write_args)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_token_files(*write_args)
