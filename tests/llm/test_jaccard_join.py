"""Tests for the Jaccard similarity join against reference SQL and a brute-force pairwise comparison."""

from fractions import Fraction
from random import Random

import numpy as np
import pytest

from sokolens.llm import queries, token_groups
from sokolens.llm.group_overlap import TokenGroup
from sokolens.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from tests.compare import assert_same_rows, assert_same_table
from tests.llm.corpus import (
    LONG_TEXT,
    make_documents_df,
    prose,
    run_reference_sql,
    make_documents_table,
)


def brute_force_jaccard_join(
    texts: list[str], width: int, threshold: Fraction
) -> list[tuple]:
    """Return (index, distinct shingle count, smallest index in its connected component, degree) for each text."""
    tokenized = [text.encode().lower().split() for text in texts]
    starts = [range(max(len(words) - width + 1, bool(words))) for words in tokenized]
    shingle_sets = [
        {tuple(words[i : i + width]) for i in offsets}
        for words, offsets in zip(tokenized, starts)
    ]
    adjacency = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if left and len(left & right) >= threshold * len(left | right)
        ]
        for left in shingle_sets
    ]
    labels, prev_labels = list(range(len(shingle_sets))), None
    while labels != prev_labels:
        prev_labels, labels = labels, [
            min([labels[i], *(labels[j] for j in ids)])
            for i, ids in enumerate(adjacency)
        ]
    return [
        (i, len(shingle_sets[i]), labels[i], max(len(ids) - 1, 0))
        for i, ids in enumerate(adjacency)
    ]


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.fixture
def small_groups(monkeypatch):
    monkeypatch.setattr(token_groups, "GROUP_MEMBERS", 8)


def test_query_matches_reference_sql(spark, corpus, corpus_dir):
    assert_same_table(
        queries.near_duplicate_classes(spark, corpus_dir),
        run_reference_sql("near_duplicate_classes", corpus),
    )


@pytest.mark.parametrize(
    "width, threshold, count_links", [(5, 0.8, False), (5, 0.8, True), (2, 0.6, False)]
)
def test_matches_brute_force_near_threshold(
    spark, small_groups, width, threshold, count_links
):
    rng = Random(6)
    words = prose(0, 400).split()
    shared_passage = prose(1, 60)
    texts = [
        apply_random_edits(prose(seed % 4 + 2, 120), rng.randrange(5), rng)
        for seed in range(120)
    ]
    texts += [
        " ".join(words[start : start + rng.randint(40, 60)])
        for start in range(0, 340, 3)
    ]
    texts += [
        f"{shared_passage} {prose(seed, rng.randrange(25))}" for seed in range(100, 160)
    ]
    texts += [" ".join(rng.choices("abcd", k=rng.randrange(14))) for _ in range(120)]
    texts += [
        prose(7, 44),
        prose(7, 54),
        prose(8, 44),
        prose(8, 55),
        "Few WORDS",
        "few\twords",
        "FÉW",
        "féw",
    ]
    rng.shuffle(texts)

    clusters = cluster_by_jaccard(
        make_documents_df(spark, enumerate(texts)), width, threshold, count_links
    )
    expected = [
        row[: 3 + count_links]
        for row in brute_force_jaccard_join(texts, width, Fraction(str(threshold)))
    ]
    assert_same_rows(clusters.drop("text_hash", "kept"), expected)


def test_prunes_group_pairs_for_large_cluster_and_shared_passage(
    spark, small_groups, monkeypatch
):
    rng = Random(7)
    variants = [apply_random_edits(prose(0, 200), 1, rng) for _ in range(800)]
    templated = [f"{prose(1, 170)} {prose(seed, 30)}" for seed in range(2, 802)]
    pair_counts = []
    original_open = token_groups.TokenGroupMatrix.open

    def spy_open(matrix, pairs):
        pair_counts.append(pairs.count())
        return original_open(matrix, pairs)

    monkeypatch.setattr(token_groups.TokenGroupMatrix, "open", spy_open)
    clusters = cluster_by_jaccard(
        make_documents_df(spark, enumerate(variants + templated))
    ).select("doc_id", "component_id")
    assert_same_rows(
        clusters, [(doc_id, doc_id * (doc_id >= 800)) for doc_id in range(1600)]
    )
    # The near-duplicate cluster spans about 100 groups, or about 5,000 group pairs without pruning.
    assert sum(pair_counts) < 1000


def test_token_union_prunes_queries_before_member_comparison():
    tokens = np.array([1, 2, 3, 4, 1, 2, 3, 9])
    owners = np.array([0, 0, 0, 0, 1, 1, 1, 1])
    group = TokenGroup(
        np.unique(tokens),
        np.array([10, 11]),
        np.array([5, 5]),
        np.array([1, 1]),
        tokens,
        owners,
    )
    assert list(group.qualifying(np.array([1, 2, 3, 4]), Fraction(4, 5)).set_ids) == [
        10
    ]


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    originals = [
        (3, prose(1, 90)),
        (3, prose(2, 90)),
        (None, prose(3, 90)),
        (5, LONG_TEXT),
        (7, None),
        (8, ""),
        (9, " "),
    ]
    duplicates = [
        (3, prose(1, 90)),
        (None, prose(1, 91)),
        (4, prose(2, 92)),
        (6, f"{LONG_TEXT} and more"),
        (7, None),
    ]
    assert_same_rows(
        drop_near_duplicates(make_documents_df(spark, originals + duplicates)),
        make_documents_df(spark, originals),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_drop_near_duplicates_shuffles_full_rows_once(spark, capsys):
    rows = [
        (1, prose(1, 60)),
        (1, prose(1, 60)),
        (2, prose(1, 61)),
        (3, prose(3, 60)),
        (None, None),
    ]
    deduplicated = drop_near_duplicates(
        spark.createDataFrame(make_documents_table(rows))
    )
    deduplicated.explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")
    assert (
        sum(
            ") Exchange" in node and ("row#" in node or "valueSet#" in node)
            for node in plan_nodes
        )
        == 1
    )
    assert_same_rows(deduplicated.select("doc_id"), [(1,), (3,), (None,)])
