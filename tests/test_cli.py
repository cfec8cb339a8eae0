"""Test the CLI, both as individual pipeline steps and as a single job."""

import pyarrow.parquet as pq
import pytest

from sokolens import schemas
from sokolens.cli import main
from sokolens.plans.current import current_listings
from tests.samples import (
    make_arrow_table,
    make_capture,
    csv_text,
    day,
    make_page_html,
    raw,
    make_staging_file,
)


@pytest.fixture
def inputs(spark, tmp_path):
    input_dir = tmp_path / "inputs"
    (input_dir / "history").mkdir(parents=True)
    captures = [
        make_capture(make_page_html("a", "b"), 2),
        make_capture(make_page_html("c"), 3),
        make_capture(make_page_html("d"), 3, category="boats"),
    ]
    pq.write_table(
        make_arrow_table(schemas.PAGE_CAPTURE, captures),
        input_dir / "page_captures.parquet",
    )
    pq.write_table(
        make_arrow_table(schemas.RAW_LISTING, [raw("old", 1)]),
        input_dir / "history" / "rows.parquet",
    )
    return input_dir


def test_pipeline_steps_run_end_to_end(inputs, warehouse):
    steps = [
        ["scrape", "--input", str(inputs), "--category", "cars"],
        ["load-staging", "--history", str(inputs / "history"), "--day", str(day(2))],
        ["build"],
        ["check"],
        ["export"],
        ["publish"],
        ["current"],
        ["quarantine"],
        ["score", "category"],
    ]
    assert [main([*step, "--warehouse", warehouse.root]) for step in steps] == [
        0
    ] * len(steps)
    assert (
        warehouse.report("overview", "total_stats").read().first().total_listings == 3
    )
    assert current_listings(warehouse).filter("active").count() == 2
    assert warehouse.quarantine.read().isEmpty()
    assert warehouse.table("scores/category/predictions").read().count() == 3


def test_failed_check_exits_nonzero_but_keeps_built_tables(inputs, warehouse):
    assert main(["daily", "--input", str(inputs), "--warehouse", warehouse.root]) == 1
    assert main(["check", "--warehouse", warehouse.root]) == 1
    assert warehouse.facts.read().count() == 4
    assert main(["export", "--warehouse", warehouse.root]) == 1
    assert not warehouse.export("fct_listings").is_ready()
    assert main(["export", "--force", "--warehouse", warehouse.root]) == 0


def test_checks_include_newly_loaded_rows_without_rebuild(inputs, warehouse):
    staging_files = make_arrow_table(
        schemas.STAGING_FILE, [make_staging_file([raw("boat", 2, category="boats")], 2)]
    )
    pq.write_table(staging_files, inputs / "staging_files.parquet")
    warehouse_args = ["--warehouse", warehouse.root]
    history_path = str(inputs / "history")
    assert main(["build", "--raw", history_path, *warehouse_args]) == 0
    assert (
        main(
            ["load", "--input", str(inputs), "--history", history_path, *warehouse_args]
        )
        == 0
    )

    assert (
        main(["check", *warehouse_args]) == main(["check-load", *warehouse_args]) == 1
    )
    for results_table in (warehouse.check_results, warehouse.staging_checks):
        assert [
            row.model for row in results_table.read().filter("NOT passed").collect()
        ] == ["stg_listings"]
    assert (
        warehouse.staging_checks.read().count(),
        warehouse.facts.read().count(),
    ) == (6, 1)


def test_import_csv_handles_mixed_schemas_and_reports_missing_columns(
    spark, warehouse, tmp_path
):
    columns = list(schemas.LISTING)
    input_dir = tmp_path / "mixed"
    input_dir.mkdir()
    headers = {
        "backwards": columns[::-1],
        "wider": [*columns[:3], "seller", *columns[3:]],
        "short": columns[2:],
    }
    for name, header in headers.items():
        (input_dir / f"{name}.csv").write_bytes(
            csv_text([raw(name, seller="Someone")], header).encode()
        )

    assert main(["import-csv", str(input_dir), "--warehouse", warehouse.root]) == 0
    records_df = warehouse.imported_records.read().select(
        "listing_id", "location", "scrape_date", "ignored_columns"
    )
    assert sorted(records_df.collect()) == [
        ("backwards", "Nairobi", day(1), ""),
        ("wider", "Nairobi", day(1), "seller"),
    ]
    (rejected_file,) = warehouse.refused_files.read().collect()
    assert (
        rejected_file.path.endswith("short.csv")
        and rejected_file.lacking == "listing_id,title"
    )


def test_csv_files_on_disk_are_loaded_as_deliveries(warehouse, tmp_path):
    rows = [raw("a", 2, title='Kia, "as is"\nsecond line'), raw("b", 2)]
    for category, text in {
        "cars": csv_text(rows),
        "phones": csv_text([raw("bad", scrape_date="soon")]),
    }.items():
        partition_dir = (
            tmp_path / "delivered" / f"run_date={day(2)}" / f"run_category={category}"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "listings.csv").write_bytes(text.encode())

    assert (
        main(
            [
                "load",
                "--csv",
                str(tmp_path / "delivered"),
                "--warehouse",
                warehouse.root,
            ]
        )
        == 0
    )
    assert {row.title for row in warehouse.raw.read().collect()} == {
        row["title"] for row in rows
    }
    statuses_df = warehouse.deliveries.read().select("run_category", "status")
    assert dict(statuses_df.collect()) == {"cars": "loaded", "phones": "refused"}


def test_export_requires_completed_build(inputs, warehouse):
    with pytest.raises(FileNotFoundError, match="has not been built"):
        main(["export", "--warehouse", warehouse.root])
    assert (
        main(["build", "--raw", str(inputs / "history"), "--warehouse", warehouse.root])
        == 0
    )
    assert main(["export", "--warehouse", warehouse.root]) == 0


def test_stream_processes_files_in_landing_directory(inputs, warehouse):
    assert (
        main(
            [
                "stream",
                "facts",
                "--landing",
                str(inputs / "history"),
                "--warehouse",
                warehouse.root,
            ]
        )
        == 0
    )
    assert warehouse.facts.read().first().listing_id == "old"
    assert main(["check", "--warehouse", warehouse.root]) == 0

    pq.write_table(
        make_arrow_table(schemas.RAW_LISTING, [raw("new", 1)]),
        inputs / "history" / "more.parquet",
    )
    assert (
        main(
            [
                "stream",
                "facts",
                "--landing",
                str(inputs / "history"),
                "--warehouse",
                warehouse.root,
            ]
        )
        == 0
    )
    assert main(["export", "--warehouse", warehouse.root]) == 0
    assert warehouse.export("mart_category_volume").read().first().listing_count == 2


def test_query_command_writes_result(inputs, tmp_path):
    assert (
        main(
            [
                "query",
                "explode_adverts",
                "--input",
                str(inputs),
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "result").num_rows == 4
