"""Tests for deduplicating raw rows to one fact per URL and day."""

from random import Random

import pytest

from sokolens import schemas
from sokolens.operators import marts, staging
from sokolens.plans.quality import quarantine_rejects
from tests.compare import assert_same_rows, sql_result
from tests.samples import make_arrow_table, raw, make_raw_df

VALUES_BY_COLUMN = {
    "listing_id": ["a", "b", "b", "b", " ", None],
    "title": ["Kia", " Kia", "Audi", "é", "\N{FIRE}", "\N{FULLWIDTH TILDE}", ""],
    "price_kes": [1.0, 2.0, None, float("nan")],
    "location": ["Voi", "", None],
    "category": ["cars", "Cars", "phones"],
    "condition": ["New", " new", "used", None],
    "description_snippet": ["x", "y", None],
    "scraped_at": ["2024-03-04T06:00:00", None],
}


@pytest.fixture(scope="module")
def contested() -> list[dict]:
    """Generate rows with duplicate keys and low-cardinality columns to exercise every tie-breaker."""
    rng = Random(2)
    return [
        raw(f"url-{rng.randrange(30)}", rng.randrange(4))
        | {column: rng.choice(values) for column, values in VALUES_BY_COLUMN.items()}
        for _ in range(12_000)
    ]


def test_tie_breaking_is_independent_of_row_order(spark, contested):
    expected = sql_result(
        "stage_listings", raw_listings=make_arrow_table(schemas.RAW_LISTING, contested)
    )
    assert_same_rows(staging.stage_listings(make_raw_df(spark, contested)), expected)
    assert_same_rows(
        staging.stage_listings(make_raw_df(spark, contested[::-1] * 2).repartition(5)),
        expected,
    )


def test_dropping_description_does_not_affect_other_columns(spark, contested):
    raw_df = make_raw_df(spark, contested)
    pruned_facts_df = staging.build_facts(raw_df.drop("description_snippet"))
    assert_same_rows(
        pruned_facts_df, staging.build_facts(raw_df).drop("description_snippet")
    )


@pytest.mark.parametrize("pick", [staging.latest_adverts, staging.earliest_adverts])
def test_advert_selection_matches_for_cleaned_and_deduplicated_rows(
    spark, contested, pick
):
    raw_df = make_raw_df(spark, contested)
    assert_same_rows(
        pick(staging.clean_listings(raw_df)), pick(staging.stage_listings(raw_df))
    )


@pytest.mark.parametrize("mart", marts.MARTS.values())
def test_marts_match_for_preaggregated_and_row_level_facts(spark, contested, mart):
    facts_df = spark.createDataFrame(
        staging.build_facts(make_raw_df(spark, contested)).toArrow()
    )
    assert_same_rows(mart(marts.aggregate_facts(facts_df)), mart(facts_df))


def test_quarantine_contains_exactly_the_rows_dropped_by_staging(
    spark, warehouse, contested
):
    raw_df = make_raw_df(spark, contested).repartition(5)
    outcome_counts = quarantine_rejects(raw_df, warehouse).collect()
    retained_df = raw_df.exceptAll(warehouse.quarantine.read().drop("outcome"))

    assert_same_rows(
        staging.clean_listings(retained_df), staging.stage_listings(raw_df)
    )
    assert sum(row.row_count for row in outcome_counts) == len(contested)
    assert (
        sum(row.row_count for row in outcome_counts if row.outcome == "kept")
        == retained_df.count()
    )
