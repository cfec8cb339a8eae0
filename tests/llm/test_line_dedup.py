"""Tests for line deduplication: reference SQL parity and duplicate lines spread across many tasks."""

from random import Random

import pytest

from sokolens.llm import queries
from sokolens.llm.line_dedup import (
    apply_keep_bitmaps,
    drop_shared_lines,
    build_keep_bitmaps,
)
from sokolens.session import session_settings
from tests.compare import assert_same_rows, assert_same_table
from tests.llm.corpus import (
    make_documents_df,
    prose,
    run_reference_sql,
    make_documents_table,
)

BOILERPLATE_LINE = "Subscribe to our weekly letter for more news"


def test_query_matches_reference_sql(spark, corpus, corpus_dir):
    expected = run_reference_sql("deduplicated_lines", corpus)
    assert sum(expected["n_dropped"].to_pylist()) > 100
    assert_same_table(queries.deduplicated_lines(spark, corpus_dir), expected)


@pytest.mark.parametrize("rows_per_batch", [3, 10_000])
def test_deduplicates_lines_across_batch_and_task_boundaries(spark, rows_per_batch):
    rng = Random(3)
    lines = (
        [prose(seed, 6) for seed in range(90)]
        + [BOILERPLATE_LINE] * 60
        + [f"\t{BOILERPLATE_LINE.upper()} \r", "short", ""]
    )
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(12))))
        for doc_id in range(150)
    ]
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_batch),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        actual = (
            drop_shared_lines(make_documents_df(spark, rows))
            .selectExpr("doc_id", "sha2(text, 256)")
            .collect()
        )
    assert_same_rows(
        actual,
        run_reference_sql("deduplicated_lines", make_documents_table(rows)).select(
            ["doc_id", "kept_sha256"]
        ),
    )


def test_bitmaps_are_run_end_encoded_and_thresholds_are_inclusive(spark):
    long_enough = "é" * 40
    too_short = "é" * 39
    too_rare = "r" * 40
    rows = [
        (
            doc_id,
            f"{long_enough}\n{too_short}\n{too_rare}\n{long_enough}\n{long_enough}",
        )
        for doc_id in range(4)
    ]
    rows += [(4, f"{too_short}\n{long_enough}\n{long_enough}"), (5, "É" * 40)]
    bitmaps = build_keep_bitmaps(make_documents_df(spark, rows)).drop("text_hash")
    expected_with_drops = [(doc_id, 5, 3, [0, 1, 3, 5, 5]) for doc_id in range(4)]
    assert_same_rows(bitmaps, [*expected_with_drops, (4, 3, 0, [3]), (5, 1, 0, [1])])


def test_null_and_duplicate_ids_count_as_one_document_each(spark):
    rows = [
        (None, f"{BOILERPLATE_LINE}\na"),
        (None, f"b\n{BOILERPLATE_LINE}"),
        (0, BOILERPLATE_LINE),
        (0, BOILERPLATE_LINE),
        (1, f"c\n{BOILERPLATE_LINE}"),
        (2, None),
    ]
    docs = make_documents_df(spark, rows)
    assert_same_rows(drop_shared_lines(docs, min_documents=4), docs)

    deduplicated = apply_keep_bitmaps(docs, build_keep_bitmaps(docs, min_documents=3))
    expected = [
        (None, "a", 1),
        (None, "b", 1),
        (0, "", 1),
        (0, "", 1),
        (1, f"c\n{BOILERPLATE_LINE}", 0),
        (2, None, 0),
    ]
    assert_same_rows(
        deduplicated.select("row.doc_id", "row.text", "n_dropped"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_shared_lines(make_documents_df(spark, [])).collect() == []
