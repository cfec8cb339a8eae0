"""Tests for source mixing against reference implementations of budget redistribution and sort-based sampling."""

from collections import Counter
from itertools import cycle
from random import Random

import pytest

from sokolens.llm import mixing, queries
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    NULL_AND_DUPLICATE_ID_DOCUMENTS,
    make_documents_df,
    get_executed_plan,
    prose,
)


def redistribute_budget(sizes: dict, weights: dict, budget: float = 1.0) -> dict:
    targets = dict.fromkeys(sizes, 0.0)
    uncapped, remaining = {
        source for source in sizes if weights.get(source)
    }, budget * sum(sizes.values())
    while uncapped:
        targets |= {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        capped = {
            source: 3.0 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not capped:
            break
        targets, uncapped, remaining = (
            targets | capped,
            uncapped - capped.keys(),
            remaining - sum(capped.values()),
        )
    return targets


def test_source_mix_meets_each_target_within_half_a_document(
    spark, corpus_dir, corpus_texts
):
    mix_df = queries.source_mix(spark, corpus_dir)
    assert "Python" not in get_executed_plan(
        mix_df
    ) and "Sort" not in get_executed_plan(mix_df)
    rows = mix_df.collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len((text or "").encode().split())
        for doc_id, text in corpus_texts.items()
    }
    sources = [*sorted({row.source for row in rows} - {None}), None]
    sizes = {
        source: sum(row.size for row in rows if row.source == source)
        for source in sources
    }
    for source, target in redistribute_budget(
        sizes, dict(zip(sources, cycle([1, 2, 3])))
    ).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
        assert all(row.taken <= 3 * row.size for row in source_rows)


def test_nested_budgets_match_sort_based_sampling(spark):
    rng = Random(4)
    sources = (
        ["hot"] * 6000
        + ["small"] * 10
        + ["middling"] * 700
        + [None] * 900
        + ["unweighted"] * 5
    )
    rows = [
        (doc_id, "w " * rng.randrange(9), source)
        for doc_id, source in enumerate(sources)
    ]
    weights = {
        "hot": 1.0,
        "small": 9.0,
        "middling": 2.0,
        None: 0.5,
        "wordless": 4.0,
        "absent": 7.0,
    }
    sizes_df = mixing.compute_document_sizes(
        make_documents_df(spark, [*rows, (-1, None, "wordless")])
    )
    weights_df = spark.createDataFrame(weights.items(), "source string, weight double")
    budgets = [0.0, 0.1, 1.0, 5.0]
    counts_pdf = (
        mixing.count_copies(sizes_df, mixing.plan_mix(sizes_df, weights_df, budgets))
        .toPandas()
        .sort_values("draw")
    )

    size_by_source = (
        counts_pdf[counts_pdf.budget == 0].groupby("source", dropna=False)["size"].sum()
    )
    sizes = {
        source if isinstance(source, str) else None: size
        for source, size in size_by_source.items()
    }
    for (budget, _), group in counts_pdf.groupby(["budget", "source"], dropna=False):
        target = redistribute_budget(sizes, weights, budget)[group.source.iloc[0]]
        full_epoch_words = group.epochs.iloc[0] * group["size"].sum()
        min_error = min(
            abs(full_epoch_words + prefix_words - round(target))
            for prefix_words in [0, *group["size"].cumsum()]
        )
        assert (
            group.target.iloc[0] == pytest.approx(target)
            and group.copies.is_monotonic_decreasing
        )
        assert abs((group.copies * group["size"]).sum() - round(target)) == min_error
    copies = counts_pdf.pivot(index="doc_id", columns="budget", values="copies")
    assert (copies.diff(axis=1).fillna(0) >= 0).all(axis=None) and copies.max(
        axis=None
    ) == 3


def test_sampling_preserves_edge_case_rows_and_is_deterministic(spark):
    rows = [
        (*row, "odd") for row in EDGE_CASE_DOCUMENTS + NULL_AND_DUPLICATE_ID_DOCUMENTS
    ] + [(1, prose(1, 10), "rare")]
    docs_df = make_documents_df(spark, rows)

    def collect_sample(df):
        sizes_df = mixing.compute_document_sizes(df)
        return mixing.sample_mix(
            df, mixing.plan_mix(sizes_df, mixing.assign_round_robin_weights(sizes_df))
        ).collect()

    sampled_rows = collect_sample(docs_df)
    assert (
        set(sampled_rows) <= set(docs_df.collect())
        and Counter(row.source for row in sampled_rows)["rare"] == 3
    )
    assert_same_rows(collect_sample(docs_df.coalesce(1)), sampled_rows)
    assert collect_sample(make_documents_df(spark, [])) == []
