"""Tests for snapshot replacement and idempotency in the load job."""

from collections import defaultdict

import pytest

from sokolens import rules, schemas
from sokolens.plans import crawl, load
from sokolens.queries import quality
from sokolens.sources.tables import Table
from tests import odd_rows
from tests.compare import assert_same_rows, sql_result
from tests.samples import (
    day,
    make_df,
    make_timestamp,
    raw,
    make_raw_df,
    make_staging_file,
)
from tests.stops import list_data_files, stopped_at

HISTORY = [
    *(raw(f"old-{day_num}", day_num) for day_num in range(1, 7)),
    raw("phone", 1, category="phones"),
    raw("upper", 1, category="CARS"),
    raw("boat", 1, category="boats"),
]
STAGING_FILES = [
    make_staging_file([raw("first-try", 1)], 1),
    make_staging_file([raw("second-try", 1)] * 2, 1, attempt=2),
    make_staging_file(None, 1, attempt=2),
    make_staging_file([], 2),
    make_staging_file(None, 3),
    make_staging_file([raw("sound", 4)], 4),
    make_staging_file([raw("spoilt", scrape_date="soon")], 4),
    make_staging_file([raw("stale", 4)], 5),
    make_staging_file([raw("new-boat", 1, category="boats")], 1, run_category="boats"),
]
EXPECTED_LOADED_IDS = [
    "new-boat",
    "old-3",
    "old-4",
    "old-6",
    "phone",
    "second-try",
    "second-try",
    "stale",
    "upper",
]


@pytest.fixture
def run_load(spark, warehouse):
    files_df = make_df(spark, schemas.STAGING_FILE, STAGING_FILES)
    history_df = make_raw_df(spark, HISTORY)
    return lambda: load.load_deliveries(files_df, warehouse, history_df)


def read_stored_ids(warehouse) -> list[str]:
    return sorted(row.listing_id for row in warehouse.raw.read().collect())


def test_load_replaces_snapshots_and_reports_skipped_deliveries(
    spark, warehouse, run_load, caplog
):
    load.start_raw_table(warehouse, make_raw_df(spark, HISTORY))
    phone_files_before = list_data_files(warehouse.raw, "*/*_phones")
    for _ in range(2):
        run_load()
        assert read_stored_ids(warehouse) == EXPECTED_LOADED_IDS

    assert list_data_files(warehouse.raw, "*/*_phones") == phone_files_before
    newly_loaded_rows = (
        warehouse.raw.read().filter(f"loaded_at > '{make_timestamp(100)}'").collect()
    )
    assert {row.listing_id for row in newly_loaded_rows} == {
        "new-boat",
        "second-try",
        "stale",
    }
    assert_same_rows(
        warehouse.deliveries.read()
        .filter("status != 'loaded'")
        .select("run_date", "attempt", "status"),
        [(day(1), 1, "superseded"), (day(3), 1, "missing"), (day(4), 1, "refused")],
    )
    assert "refused" in caplog.text


@pytest.mark.parametrize("step", ["overwrite_partitions", "replace_where"])
def test_interrupted_load_can_be_retried(warehouse, run_load, step):
    with stopped_at(Table, step, after=True):
        run_load()
    run_load()
    assert read_stored_ids(warehouse) == EXPECTED_LOADED_IDS


def test_load_creates_raw_table_without_history(spark, warehouse):
    load.load_deliveries(
        make_df(spark, schemas.STAGING_FILE, STAGING_FILES[:1]), warehouse
    )
    assert read_stored_ids(warehouse) == ["first-try"]


def test_missing_files_and_unknown_categories_are_reported(
    spark, warehouse, run_load, caplog
):
    run_load()
    registry_df = make_df(
        spark,
        schemas.CATEGORY,
        [{"category": "cars", "base_url": "https://market.example/motors"}],
    )
    crawl.plan_crawl(
        make_df(spark, schemas.CRAWL_REQUEST, odd_rows.CRAWL_REQUESTS),
        registry_df,
        warehouse,
    )

    assert warehouse.missing_files.read().count() == 2
    assert [row.category for row in warehouse.rejected_requests.read().collect()] == [
        "cars "
    ]
    assert (
        "2 staging files were not found" in caplog.text
        and "unknown category" in caplog.text
    )


def test_post_load_check_matches_python_reconciliation_of_view_and_facts(
    spark, data_dir
):
    loaded_raw = sql_result("replace_snapshots", data_dir)
    view_and_facts = sql_result("stage_listings", raw_listings=loaded_raw), sql_result(
        "stage_listings", data_dir
    )
    snapshots = defaultdict(lambda: ({}, {}))
    for table_index, table in enumerate(view_and_facts):
        for row in table.to_pylist():
            snapshots[row["scrape_date"], row["category"]][table_index][
                row["listing_url"]
            ] = row

    expected = []
    for (scrape_date, category), (view, facts) in snapshots.items():
        changed_count = sum(
            view[url] != facts[url] for url in view.keys() & facts.keys()
        )
        diff_counts = (
            len(view.keys() - facts.keys()),
            len(facts.keys() - view.keys()),
            changed_count,
        )
        failed_checks = int(bool(view) and category not in rules.CATEGORIES)
        expected.append(
            (
                scrape_date,
                category,
                len(view),
                len(facts),
                *diff_counts,
                any(diff_counts),
                failed_checks,
            )
        )
    assert_same_rows(quality.check_after_load(spark, data_dir), expected)
    assert spark.table("stg_listings").count() == len(view_and_facts[0])
