"""Tests for suffix arrays and repetition rules against brute-force reference implementations."""

import re
from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sokolens.llm import queries
from sokolens.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    evaluate_repetition,
)
from sokolens.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    NULL_AND_DUPLICATE_ID_DOCUMENTS,
    make_documents_df,
    get_executed_plan,
    prose,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def find_repeated_ngram_positions(words: list[str], ngram_size: int) -> set[int]:
    """Return the word positions covered by any n-gram that occurs more than once."""
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(ngram_size)
    }


def compute_base_counts(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    symbol_count, repeated_count = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        find_repeated_ngram_positions(words, 3)
    )
    failed = len(words) < 50 or 2 * repeated_count > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_count,
        failed,
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffix_and_lcp_arrays_match_naive_sort(values):
    symbols = [*values, 3]
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    suffix_array = build_suffix_array(np.array(symbols))
    assert [symbols[start:] for start in suffix_array] == suffixes
    expected_lcp = [len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)]
    assert build_lcp_array(np.array(symbols), suffix_array).tolist() == expected_lcp


def test_base_counts_match_reference_without_shuffle(spark, corpus_dir, corpus_texts):
    results_df = queries.repetition_verdicts(spark, corpus_dir)
    assert "Exchange" not in get_executed_plan(results_df)
    rows = results_df.collect()
    assert_same_rows(
        [row[:7] for row in rows],
        [(doc_id, *compute_base_counts(text)) for doc_id, text in corpus_texts.items()],
    )
    assert not any(row.kept and row.base_failed for row in rows)
    assert sum(row.kept for row in rows) > 0.98 * sum(
        not row.base_failed for row in rows
    )


def test_spans_and_longest_repeats_match_brute_force(spark):
    rng = Random(2)
    word_lists = [
        rng.choices(["a", "bé", "ccc"][: rng.randint(1, 3)], k=rng.randrange(60))
        for _ in range(150)
    ]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, word_lists)))
    for row in evaluate_repetition(
        docs_df, RepetitionRules(min_repeat_words=5)
    ).collect():
        words, positions = word_lists[row.doc_id], find_repeated_ngram_positions(
            word_lists[row.doc_id], 5
        )
        assert [
            position
            for start, end in row.repeated_spans
            for position in range(start, end)
        ] == sorted(positions)
        assert row.covered_chars == sum(len(words[position]) for position in positions)
        assert row.longest_repeat == sum(
            bool(find_repeated_ngram_positions(words, ngram_size))
            for ngram_size in range(1, 60)
        )


def test_threshold_boundaries(spark):
    def make_repeated_text(repeat_words: int, total_words: int) -> str:
        return " ".join(
            [
                prose(1, repeat_words),
                prose(2, total_words - 2 * repeat_words),
                prose(1, repeat_words),
            ]
        )

    cases = {
        prose(0, 50): True,
        prose(0, 49): False,
        make_repeated_text(15, 100): True,
        make_repeated_text(16, 100): False,
        make_repeated_text(200, 1500): True,
        make_repeated_text(201, 1500): False,
        make_repeated_text(300, 3000): True,
        "spam " * 300_000: False,
    }
    results_df = evaluate_repetition(make_documents_df(spark, enumerate(cases))).select(
        "doc_id", "kept"
    )
    assert_same_rows(results_df, enumerate(cases.values()))


def test_filter_preserves_retained_rows_and_columns_regardless_of_id(spark):
    docs_df = make_documents_df(
        spark, EDGE_CASE_DOCUMENTS + NULL_AND_DUPLICATE_ID_DOCUMENTS
    )
    filtered_df = drop_repetitive(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert_same_rows(filtered_df, docs_df.filter("length(text) > 400"))
    assert drop_repetitive(make_documents_df(spark, [])).collect() == []
