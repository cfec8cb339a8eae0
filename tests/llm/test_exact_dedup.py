"""Tests for streaming exact deduplication: reference SQL parity, restarts, replays and hash collisions."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from sokolens.llm import exact_dedup, queries
from sokolens.session import session_settings
from tests.compare import assert_same_rows, assert_same_table
from tests.llm.corpus import (
    make_documents_df,
    get_executed_plan,
    run_reference_sql,
    make_documents_table,
)
from tests.stops import stopped_at


def test_query_matches_reference_sql(spark, corpus, corpus_dir):
    clusters = queries.exact_duplicates(spark, corpus_dir)
    assert "Python" not in get_executed_plan(clusters)
    assert_same_table(clusters, run_reference_sql("exact_duplicates", corpus))


def test_handles_hash_collisions_late_smaller_ids_and_batch_replay(spark, tmp_path):
    rng = Random(5)
    texts = [
        f"text{rng.choice([' ', '  ', chr(9), chr(10)])}{rng.randrange(400)}"
        for _ in range(900)
    ]
    rows = list(enumerate([*texts, None, "", " ", "\n\n", " text 1", "Text 1"]))[::-1]
    landing_dir = tmp_path / "landing place"
    state_dir = str(tmp_path / "state")
    landing_dir.mkdir()

    def run_dedup():
        with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            return exact_dedup.deduplicate_files(
                spark, str(landing_dir), state_dir, digest_bytes=1
            )

    pq.write_table(make_documents_table(rows[:400]), landing_dir / "first.parquet")
    run_dedup()
    initial_ledger = exact_dedup.read_ledger(spark, state_dir).collect()
    pq.write_table(make_documents_table(rows[400:]), landing_dir / "second.parquet")
    with stopped_at(exact_dedup, "_record_batch", after=True):
        run_dedup()
    assert_same_table(
        run_dedup(), run_reference_sql("exact_duplicates", make_documents_table(rows))
    )

    ledger = exact_dedup.read_ledger(spark, state_dir).collect()
    assert set(initial_ledger) < set(ledger) and any(
        row.colliding_text for row in ledger
    )
    assert (
        len({(row.text_sha256[:2], row.first_id) for row in ledger})
        == len({row.first_id for row in ledger})
        <= 256
    )
    digests = {row.doc_id: row.text_sha256 for row in ledger}
    for row in ledger:
        assert row.is_copy == (
            row.doc_id != row.first_id and digests[row.first_id] == row.text_sha256
        )
    assert "RocksDB" in Path(state_dir, "progress", "offsets", "0").read_text()


def test_keeps_one_row_per_text_with_duplicate_and_null_ids(spark, tmp_path):
    rows = [(5, "a"), (5, "a"), (None, "a"), (None, "b"), (None, "b"), (5, "c")]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "landing"))
    clusters = exact_dedup.deduplicate_files(
        spark, str(tmp_path / "landing"), str(tmp_path / "state")
    )
    expected = [(5, 5, 3, True), (5, 5, 3, False), (None, 5, 3, False), (5, 5, 1, True)]
    assert_same_rows(
        clusters.drop("text_sha256"),
        [*expected, (None, None, 2, True), (None, None, 2, False)],
    )


def test_empty_directory_and_empty_file_return_no_rows(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    state_dir = str(tmp_path / "state")
    landing_dir.mkdir()
    assert (
        exact_dedup.deduplicate_files(spark, str(landing_dir), state_dir).collect()
        == []
    )
    pq.write_table(make_documents_table([]), landing_dir / "empty.parquet")
    assert (
        exact_dedup.deduplicate_files(spark, str(landing_dir), state_dir).collect()
        == []
    )
