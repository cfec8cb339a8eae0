"""Incremental jobs produce the same tables regardless of batch order, replays and restarts."""

from functools import partial
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from sokolens import schemas
from sokolens.operators.staging import build_facts
from sokolens.plans import build, current, load
from sokolens.streaming import capture_health, facts, loads, refresh, sessions
from sokolens.streaming import price_drops as drops
from sokolens.streaming.batches import read_landing_stream
from tests.compare import assert_same_table, sql_result
from tests.plain_pages import build_expected_raw_table
from tests.samples import (
    make_arrow_table,
    make_capture,
    day,
    make_df,
    make_page_html,
    raw,
    make_raw_df,
    make_staging_file,
)
from tests.stops import list_data_files, stopped_at, unreadable

LATER_TIMESTAMP = "2024-12-31T00:00:00"
RAW_BATCHES = [
    [
        raw("a", 1, price_kes=1000.0),
        raw("a", 5, price_kes=900.0),
        raw("b", 15, price_kes=500.0),
        raw("old", -30),
    ],
    [
        raw("a", 3, price_kes=950.0),
        raw("a", 3, price_kes=950.0),
        raw("b", 1, price_kes=1000.0),
        raw("c", 7),
    ],
    [
        raw("a", 1, price_kes=5000.0, scraped_at=LATER_TIMESTAMP),
        raw("b", 15, price_kes=1.0, scraped_at=None),
        raw("c", 9),
    ],
]


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Return a function that writes rows to the landing directory and runs a stream over all available input."""
    landing_dir = tmp_path / "landing"
    file_ids = count()
    landing_dir.mkdir()

    def run_stream(start_stream, schema, rows=None):
        if rows is not None:
            pq.write_table(
                make_arrow_table(schema, rows),
                landing_dir / f"{next(file_ids)}.parquet",
            )
        start_stream(
            read_landing_stream(spark, str(landing_dir), schema), warehouse
        ).awaitTermination()

    return run_stream


def feed_batches_with_replay(feed, module, step, start_stream, schema, batches):
    """Yield the cumulative input after each batch. The second batch is replayed after a simulated failure."""
    for batch_index, batch in enumerate(batches):
        if batch_index == 1:
            with stopped_at(module, step, after=True):
                feed(start_stream, schema, batch)
            feed(start_stream, schema)
        else:
            feed(start_stream, schema, batch)
        yield make_arrow_table(
            schema,
            [
                row
                for ingested_batch in batches[: batch_index + 1]
                for row in ingested_batch
            ],
        )


@pytest.mark.parametrize(
    "query, module, step, start, stored",
    [
        (
            "stream_fact_upserts",
            facts,
            "upsert_facts",
            facts.start_fact_upserts,
            lambda warehouse: warehouse.facts.read(),
        ),
        (
            "stream_price_drops",
            drops,
            "update_price_drops",
            drops.start_price_drops,
            drops.stored_price_drops,
        ),
        (
            "stream_listing_sessions",
            sessions,
            "update_sessions",
            sessions.start_sessions,
            sessions.stored_sessions,
        ),
    ],
    ids=["facts", "price drops", "sessions"],
)
def test_raw_streams_match_reference_sql_after_each_batch(
    feed, warehouse, query, module, step, start, stored
):
    for ingested in feed_batches_with_replay(
        feed, module, step, start, schemas.RAW_LISTING, RAW_BATCHES
    ):
        assert_same_table(stored(warehouse), sql_result(query, raw_listings=ingested))


def test_late_captures_are_counted_in_their_event_time_window(feed, warehouse):
    batches = [
        [make_capture(make_page_html("a"), 1), make_capture(None, 9)],
        [
            make_capture("", 1, 6.1),
            make_capture("Prove you are a person", 1, 6.15, fetch_method="rendered"),
        ],
        [make_capture(make_page_html("a"), 1, 6.05), make_capture(None, 1, 6.5)],
    ]
    step = "update_capture_health"
    start_stream = capture_health.start_capture_health
    for ingested in feed_batches_with_replay(
        feed, capture_health, step, start_stream, schemas.PAGE_CAPTURE, batches
    ):
        expected = sql_result("stream_capture_health", page_captures=ingested)
        assert_same_table(capture_health.read_capture_health(warehouse), expected)


def test_late_files_extend_supersede_and_roll_back_deliveries(spark, feed, warehouse):
    history = [raw(f"old-{day_num}", day_num) for day_num in range(1, 5)]
    invalid_rows = [raw("spoilt", category="")]
    batches = [
        [
            make_staging_file([raw(f"new-{day_num}", day_num)], day_num, attempt=2)
            for day_num in range(1, 5)
        ],
        [
            make_staging_file([raw("more", 1)], 1, attempt=2),
            make_staging_file([raw("early", 2)], 2),
            make_staging_file(invalid_rows, 3, attempt=2),
        ],
        [
            make_staging_file(invalid_rows, 2, attempt=2),
            make_staging_file([raw("outdated", 4)], 4),
        ],
    ]
    start_stream = partial(
        loads.start_staging_loads, history=make_raw_df(spark, history)
    )
    day_4_files = []
    for ingested in feed_batches_with_replay(
        feed,
        loads.load,
        "replace_snapshots",
        start_stream,
        schemas.STAGING_FILE,
        batches,
    ):
        inputs = {
            "staging_files": ingested,
            "raw_listings": make_arrow_table(schemas.RAW_LISTING, history),
        }
        expected = sql_result("replace_snapshots", **inputs)
        assert_same_table(warehouse.raw.read().select(*schemas.LISTING), expected)
        day_4_files.append(list_data_files(warehouse.raw, f"*={day(4)}/*"))
    assert day_4_files[0] == day_4_files[-1]


@pytest.mark.parametrize("filled_by", ["history", "a batch load"])
def test_rollback_restores_original_rows_without_resupplying_history(
    spark, feed, warehouse, filled_by
):
    original_rows = [raw("old-1", 1), raw("old-2", 2)]
    start_stream = loads.start_staging_loads
    if filled_by == "history":
        start_stream = partial(start_stream, history=make_raw_df(spark, original_rows))
    else:
        load.load_deliveries(
            make_df(spark, schemas.STAGING_FILE, [make_staging_file(original_rows, 1)]),
            warehouse,
        )

    feed(start_stream, schemas.STAGING_FILE, [make_staging_file([raw("new", 1)], 1)])
    assert warehouse.raw.read([day(1)]).first().listing_id == "new"
    feed(
        loads.start_staging_loads,
        schemas.STAGING_FILE,
        [make_staging_file([raw("spoilt", category="")], 1)],
    )
    assert sorted(row.listing_id for row in warehouse.raw.read().collect()) == [
        "old-1",
        "old-2",
    ]


def test_refresh_handles_split_late_and_superseded_pages(spark, feed, warehouse):
    history = [raw(f"old-{day_num}", day_num) for day_num in range(1, 4)]
    batches = [
        [
            make_capture(
                make_page_html("a", "b"), 1, page_num=2, fetch_method="rendered"
            ),
            make_capture(make_page_html("c"), 5),
        ],
        [
            make_capture(make_page_html(*"bdef", price=9), 1),
            make_capture(None, 2),
            make_capture(make_page_html("boat"), 3, category="boats"),
        ],
        [
            make_capture(make_page_html("g"), 1, hour=5, page_num=2),
            make_capture(make_page_html(), 5, hour=7),
        ],
    ]
    start_stream = partial(refresh.start_refresh, history=make_raw_df(spark, history))
    for ingested in feed_batches_with_replay(
        feed, refresh, "apply_crawls", start_stream, schemas.PAGE_CAPTURE, batches
    ):
        expected_raw = build_expected_raw_table(
            make_arrow_table(schemas.RAW_LISTING, history), ingested
        )
        for name, model_df in build.get_or_build_models(warehouse).items():
            assert_same_table(model_df, sql_result(name, raw_listings=expected_raw))
        assert_same_table(
            warehouse.check_results.read(),
            sql_result("quality_report", raw_listings=expected_raw),
        )
    summary = dict(warehouse.run_summary.read().collect())
    assert (summary["checks_failed"], summary["fact_rows"]) == (
        2,
        warehouse.facts.read().count(),
    )


def test_refresh_decodes_pages_once_during_merge_staging_write(
    feed, warehouse, monkeypatch
):
    decode_writes = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **options):
        plan = writer._df._jdf.queryExecution().sparkPlan().toString()
        if "ArrowEvalPython" in plan:
            batch_size = writer._df.sparkSession.conf.get(
                "spark.sql.execution.arrow.maxBytesPerBatch"
            )
            decode_writes.append(
                (
                    path.removeprefix(warehouse.root),
                    plan.count("decode(payload"),
                    batch_size,
                )
            )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    feed(
        refresh.start_refresh,
        schemas.PAGE_CAPTURE,
        [make_capture(make_page_html("a", "b"))],
    )
    assert decode_writes == [("/state/best_pages/_merge/staged", 1, "2m")]
    assert sorted(row.listing_id for row in warehouse.facts.read().collect()) == [
        "a",
        "b",
    ]


def test_current_listings_upsert_handles_out_of_order_and_overlapping_batches(
    spark, tables, warehouse
):
    facts_df = spark.createDataFrame(sql_result("fct_listings", tables / "sf0.001"))
    even_days = "day(scrape_date) % 2 = 0"
    for date_filter in (
        "month(scrape_date) = 3",
        even_days,
        even_days,
        "month(scrape_date) != 3",
    ):
        current.merge_current_listings(facts_df.filter(date_filter), warehouse)
    assert_same_table(
        current.current_listings(warehouse),
        sql_result("upsert_current_listings", tables / "sf0.001"),
    )


def test_price_drop_alerts_handle_out_of_order_rows(spark, warehouse):
    rng = Random(9)
    prices = [None, 1.0, 500.0, 800.0, 1000.0]
    rows = [
        raw(str(rng.randrange(40)), rng.randrange(12), price_kes=rng.choice(prices))
        for _ in range(400)
    ]
    for offset in range(0, len(rows), 100):
        drops.update_price_drops(
            make_raw_df(spark, rows[offset : offset + 100]), warehouse
        )
    expected = sql_result(
        "stream_price_drops", raw_listings=make_arrow_table(schemas.RAW_LISTING, rows)
    )
    assert_same_table(drops.stored_price_drops(warehouse), expected)


LONG_HISTORY = [
    *(
        raw("ended", day_num, price_kes=price)
        for day_num, price in ((-90, 1000.0), (-89, 500.0))
    ),
    *(
        raw("lasting", day_num, price_kes=price)
        for day_num, price in ((-90, 1000.0), (-80, 800.0), (1, 800.0))
    ),
]


def list_last_year_files(warehouse) -> set[Path]:
    paths = set(Path(warehouse.root).rglob("*=2023-*/**/*.parquet"))
    assert paths
    return paths


def merge_current(rows, warehouse, _batch_id):
    current.merge_current_listings(build_facts(rows), warehouse)


@pytest.mark.parametrize(
    "query, update, stored",
    [
        ("stream_price_drops", drops.update_price_drops, drops.stored_price_drops),
        ("stream_listing_sessions", sessions.update_sessions, sessions.stored_sessions),
        ("upsert_current_listings", merge_current, current.current_listings),
    ],
    ids=["price drops", "sessions", "current listings"],
)
def test_incremental_update_does_not_read_old_partitions(
    spark, warehouse, query, update, stored
):
    new_rows = [raw("lasting", 2, price_kes=600.0), raw("new", 2)]
    update(make_raw_df(spark, LONG_HISTORY), warehouse, "history")
    with unreadable(list_last_year_files(warehouse)):
        update(make_raw_df(spark, new_rows), warehouse, "one more day")
    all_rows = make_arrow_table(schemas.RAW_LISTING, LONG_HISTORY + new_rows)
    assert_same_table(stored(warehouse), sql_result(query, raw_listings=all_rows))


def test_incremental_refresh_does_not_read_old_partitions(spark, feed, warehouse):
    start_stream = partial(
        refresh.start_refresh, history=make_raw_df(spark, LONG_HISTORY)
    )
    captures = [
        make_capture(make_page_html(*"abcde"), 2),
        make_capture(make_page_html("f", price=5), 3),
    ]
    feed(start_stream, schemas.PAGE_CAPTURE, captures[:1])
    with unreadable(list_last_year_files(warehouse)):
        feed(start_stream, schemas.PAGE_CAPTURE, captures[1:])
    expected_raw = build_expected_raw_table(
        make_arrow_table(schemas.RAW_LISTING, LONG_HISTORY),
        make_arrow_table(schemas.PAGE_CAPTURE, captures),
    )
    for name, model_df in build.get_or_build_models(warehouse).items():
        assert_same_table(model_df, sql_result(name, raw_listings=expected_raw))
