"""Test the daily job end to end, from page captures to published reports."""

from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from sokolens import schemas
from sokolens.operators import losses
from sokolens.plans import build, daily, load, publish
from sokolens.queries import audits, jobs, streams
from sokolens.session import run_concurrently
from tests.compare import as_tuples, assert_same_rows, assert_same_table, sql_result
from tests.plain_pages import (
    parse_adverts,
    build_expected_raw_table,
    build_scraped_listings,
)
from tests.samples import (
    make_arrow_table,
    make_capture,
    day,
    make_df,
    page,
    make_page_html,
    raw,
    make_raw_df,
    make_staging_file,
)
from tests.stops import list_data_files, stopped_at

HISTORY = [
    raw("kept", 1),
    raw("replaced", 2),
    raw("phone", 2, category="phones"),
    raw("blocked", 3),
]
CAPTURES = [
    make_capture(make_page_html("a", "b"), 2),
    make_capture(make_page_html("b", "c", price=1), 2, page_num=2),
    make_capture(None, 3),
    make_capture(make_page_html("d", "e"), 4),
    make_capture(make_page_html("f"), 4, category="phones"),
]


def mask_generated_ids(listings) -> list[tuple]:
    return [
        (None if row[0].startswith("generated-") else row[0], *row[1:])
        for row in as_tuples(listings)
    ]


@pytest.fixture(scope="module")
def sample_raw(spark, data_dir):
    history, captures = (
        pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("raw_listings", "page_captures")
    )
    return build_expected_raw_table(history, captures)


@pytest.fixture(scope="module")
def sample_results(spark, data_dir):
    """Run the four end-to-end jobs concurrently on the sample tables and return results keyed by job."""
    queries = (
        jobs.scrape_to_staging,
        jobs.daily_run,
        jobs.run_summary,
        streams.incremental_refresh,
    )
    return dict(
        zip(
            queries,
            run_concurrently(
                spark, (partial(query, spark, data_dir) for query in queries)
            ),
        )
    )


@pytest.fixture
def run_daily(spark, warehouse):
    def run(captures=CAPTURES, **filters):
        captures_df = make_df(spark, schemas.PAGE_CAPTURE, captures)
        return daily.run_from_captures(
            captures_df, warehouse, make_raw_df(spark, HISTORY), **filters
        )

    return run


def assert_models_match_sql(captures, warehouse):
    expected_raw = build_expected_raw_table(
        make_arrow_table(schemas.RAW_LISTING, HISTORY),
        make_arrow_table(schemas.PAGE_CAPTURE, captures),
    )
    for name, model_df in build.get_or_build_models(warehouse).items():
        assert_same_table(model_df, sql_result(name, raw_listings=expected_raw))


def test_scrape_job_matches_reference_implementation(sample_results, data_dir):
    expected = [
        row.values()
        for row in build_scraped_listings(
            pq.read_table(f"{data_dir}/page_captures.parquet")
        )
    ]
    assert_same_rows(
        mask_generated_ids(sample_results[jobs.scrape_to_staging]),
        mask_generated_ids(expected),
    )


def test_daily_job_matches_reference_implementation(sample_results, sample_raw):
    expected = sql_result("fct_listings", raw_listings=sample_raw)
    assert_same_rows(
        mask_generated_ids(sample_results[jobs.daily_run]), mask_generated_ids(expected)
    )


def test_streaming_job_matches_batch_result(sample_results, sample_raw):
    expected = sql_result("mart_category_volume", raw_listings=sample_raw)
    assert_same_table(sample_results[streams.incremental_refresh], expected)


def test_run_summary_metrics_match_reference_sql(sample_results, data_dir):
    load_counts = sql_result("load_counts", data_dir).to_pylist()
    latest_run_date = max(row["run_date"] for row in load_counts)
    expected_raw = sql_result("replace_snapshots", data_dir)
    passed_count = sum(
        sql_result("quality_report", raw_listings=expected_raw)["passed"].to_pylist()
    )
    assert dict(sample_results[jobs.run_summary].collect()) == {
        **{
            f"loaded_{row['category']}": row["loaded_rows"]
            for row in load_counts
            if row["run_date"] == latest_run_date
        },
        "fact_rows": sql_result("fct_listings", raw_listings=expected_raw).num_rows,
        "checks_passed": passed_count,
        "checks_failed": 23 - passed_count,
    }


def test_restart_after_each_step_causes_no_data_loss_or_duplicates(
    warehouse, run_daily
):
    for step in (
        "start_raw_table",
        "scrape_to_staging",
        "replace_crawled_snapshots",
        "refresh_models",
    ):
        with stopped_at(daily, step, after=True):
            run_daily()
    result = run_daily()

    assert_models_match_sql(CAPTURES, warehouse)
    result.checks.raise_for_failures()
    assert dict(warehouse.run_summary.read().collect()) == {
        "loaded_cars": 5,
        "loaded_phones": 1,
        "loaded_total": 6,
        "fact_rows": 8,
        "checks_passed": 23,
        "checks_failed": 0,
    }


def test_rerun_of_one_day_and_category_leaves_other_partitions_unchanged(
    warehouse, run_daily
):
    run_daily()
    files_before = list_data_files(warehouse.raw, "*/*_phones"), list_data_files(
        warehouse.facts, f"*={day(2)}"
    )
    newer_capture = make_capture(make_page_html("g"), 4, hour=9)
    out_of_scope = [
        make_capture(make_page_html("x"), 2, hour=9),
        make_capture(make_page_html("y"), 4, hour=9, category="phones"),
    ]
    run_daily(
        [*CAPTURES, newer_capture, *out_of_scope], days=[day(4)], categories=["cars"]
    )

    assert_models_match_sql([*CAPTURES, newer_capture], warehouse)
    assert (
        list_data_files(warehouse.raw, "*/*_phones"),
        list_data_files(warehouse.facts, f"*={day(2)}"),
    ) == files_before


def test_adverts_without_ids_get_unique_deterministic_ids(spark, warehouse):
    html_without_ids = page(*[{"guid": None, "title": "Same"}] * 3)
    captures_df = make_df(
        spark,
        schemas.PAGE_CAPTURE,
        [make_capture(html_without_ids), make_capture(html_without_ids, page_num=2)],
    )
    first_run_ids, second_run_ids = (
        {
            row.listing_id
            for row in warehouse.staging.read(
                daily.scrape_to_staging(df, warehouse)
            ).collect()
        }
        for df in (captures_df, captures_df.repartition(2))
    )
    assert len(first_run_ids) == 6 and first_run_ids == second_run_ids


def test_rebuild_and_republish_leave_no_stale_rows(spark, warehouse):
    for rows in (HISTORY, []):
        publish.export_models(
            build.build_models(make_raw_df(spark, rows), warehouse), warehouse
        )
        published_reports = publish.publish_reports(
            publish.open_export(warehouse), warehouse
        )
        assert (
            spark.sql("SELECT * FROM fct_listings").count()
            == spark.table("stg_listings").count()
            == len(rows)
        )

    report_stats = publish.describe_reports(published_reports).collect()
    assert len(report_stats) == 14 and {
        row.listings_covered for row in report_stats
    } == {0}
    assert {row.report for row in report_stats if row.row_count} == {
        "total_stats",
        "cars_overview",
        "phones_overview",
    }
    assert warehouse.report("cars", "top_makes").read().columns[0] == "make"


def test_publish_scans_facts_twice_and_writes_each_report(
    spark, tables, warehouse, monkeypatch
):
    history_df = spark.read.parquet(str(tables / "sf0.001" / "raw_listings.parquet"))
    export = publish.export_models(build.build_models(history_df, warehouse), warehouse)
    scan_counts = []
    original_write = DataFrameWriter.parquet

    def count_scans_and_write(writer, *args, **kwargs):
        if any("export/fct_listings" in path for path in writer._df.inputFiles()):
            scan_counts.append(
                writer._df._jdf.queryExecution()
                .sparkPlan()
                .toString()
                .count("FileScan")
            )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_scans_and_write)
    for report, report_df in publish.publish_reports(export, warehouse).items():
        assert_same_table(report_df, sql_result(report.name, tables / "sf0.001"))
    assert scan_counts == [1, 1]


def test_scrape_overwrites_rows_from_stale_delivery(spark, warehouse, run_daily):
    staging_files = [
        make_staging_file(
            [
                raw("stale", 1),
                raw("stale-phone", 1, category="phones"),
                raw("fresh", 5),
            ],
            5,
        )
    ]
    load.load_deliveries(make_df(spark, schemas.STAGING_FILE, staging_files), warehouse)
    run_daily([make_capture(make_page_html("crawled"), 1)])
    for df in (
        warehouse.raw.read(),
        warehouse.facts.read(),
        spark.table("stg_listings"),
    ):
        assert sorted(row.listing_id for row in df.collect()) == [
            "crawled",
            "fresh",
            "stale-phone",
        ]


def test_retrying_interrupted_refresh_does_not_apply_deltas_twice(warehouse, run_daily):
    run_daily()
    newer_capture = make_capture(make_page_html(*"vwxyz", price=7), 4, hour=9)
    with stopped_at(build, "_restage_days", after=True):
        run_daily([newer_capture])
    run_daily([newer_capture])
    assert_models_match_sql([*CAPTURES, newer_capture], warehouse)


def test_loss_audit_matches_reference_implementation(spark, data_dir, monkeypatch):
    monkeypatch.setattr(losses, "PAGES_PER_STRETCH", 2)
    captures = pq.read_table(f"{data_dir}/page_captures.parquet")
    html_by_capture = dict(
        zip(captures["capture_id"].to_pylist(), captures["html"].to_pylist())
    )
    capture_id_by_page = {
        row[:3]: row[3] for row in as_tuples(sql_result("select_captures", data_dir))
    }
    ids_with_payload = set(
        sql_result("extract_payloads", data_dir)["capture_id"].to_pylist()
    )
    advert_counts = Counter(
        sql_result("explode_adverts", data_dir)["capture_id"].to_pylist()
    )
    expected_totals = Counter(
        (row["scrape_date"], row["category"])
        for row in build_scraped_listings(captures)
    )

    audit_rows = sorted(audits.scrape_loss_audit(spark, data_dir).collect())
    running_totals = Counter()
    page_keys = {
        (row["fetched_at"].date(), row["category"], row["page_num"])
        for row in captures.to_pylist()
    }
    assert [row[:3] for row in audit_rows] == sorted(page_keys)
    for row in audit_rows:
        capture_id = capture_id_by_page.get(row[:3])
        decoded_adverts = parse_adverts(html_by_capture.get(capture_id))
        untitled_count = sum(
            not (advert["title"] or "").strip() for advert in decoded_adverts
        )
        status = (
            "unfetched"
            if capture_id is None
            else "decoded" if capture_id in ids_with_payload else "no_payload"
        )
        running_totals[row[:2]] += row.kept_count
        assert row[3:7] == (
            status,
            advert_counts[capture_id],
            advert_counts[capture_id] - len(decoded_adverts),
            untitled_count,
        )
        assert (
            row.repeated_count + row.kept_count == len(decoded_adverts) - untitled_count
        )
        assert (row.running_total, row.empty_run) == (
            running_totals[row[:2]],
            expected_totals[row[:2]] == 0,
        )
    assert running_totals == expected_totals


def test_scrape_stores_losses_and_logs_warnings(spark, warehouse, caplog):
    # Synthetic payload: the first advert's title is a circular reference to the advert itself.
    malformed_html = page(
        {"guid": "loop", "title": 1},
        {"guid": "blank", "title": " "},
        {"guid": "a", "title": "Again"},
    )
    captures = [
        make_capture(make_page_html("a")),
        make_capture(malformed_html, page_num=2),
        make_capture("Blocked", page_num=3),
        make_capture(None, 2),
    ]
    daily.scrape_to_staging(make_df(spark, schemas.PAGE_CAPTURE, captures), warehouse)

    dropped_df = warehouse.dropped_adverts.read().select("capture_id", "slot", "reason")
    assert_same_rows(
        dropped_df,
        [
            (captures[1]["capture_id"], *slot_and_reason)
            for slot_and_reason in enumerate(losses.DROP_REASONS, 1)
        ],
    )
    expected_counts = [
        (day(1), "cars", 3, 0, 1, 4, 1, 1, 1, 1),
        (day(2), "cars", 1, 1, 0, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(warehouse.scrape_losses.read().drop("snapshot"), expected_counts)
    assert "1 of 3 pages" in caplog.text and f"{day(2)} has no listings" in caplog.text
