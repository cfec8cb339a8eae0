"""Test CSV reading and writing. The corrupted files are synthetic test data."""

import csv
from pathlib import Path
from random import Random

from sokolens import schemas
from sokolens.operators.deliveries import validate_deliveries, read_records
from sokolens.sources.csv_files import read_csv_files
from sokolens.sources.snapshots import Run
from tests.compare import assert_same_rows
from tests.samples import csv_text, day, make_df, raw, make_raw_df, make_staging_file

FREE_TEXT_COLUMNS = (
    "listing_id",
    "title",
    "location",
    "condition",
    "description_snippet",
    "scraped_at",
)
EDGE_CASE_CHARS = '"",,\\\r\n\n\t #\0aé\N{FIRE}\N{BYTE ORDER MARK}\N{LINE SEPARATOR}'


def make_edge_case_rows(columns, size=1500) -> list[dict]:
    rng = Random(1)
    return [
        raw(str(i))
        | {
            name: "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(6)))
            for name in columns
        }
        for i in range(size)
    ]


def parse_csv_records(spark, *csv_texts):
    files_df = make_df(
        spark,
        schemas.STAGING_FILE,
        [make_staging_file([], csv_text=text) for text in csv_texts],
    )
    return read_records(files_df.select("csv_text"))


def test_csv_parsing_preserves_special_characters(spark):
    rows = make_edge_case_rows(schemas.LISTING)
    expected = [[row[name] or None for name in schemas.LISTING] for row in rows]
    assert_same_rows(parse_csv_records(spark, csv_text(rows)), expected)


def test_columns_are_resolved_by_header_regardless_of_line_endings(spark):
    row = {name: f"my {name}" for name in schemas.LISTING}
    reversed_csv = "\N{BYTE ORDER MARK}" + csv_text([row], list(schemas.LISTING)[::-1])
    unterminated_csv = csv_text([row]).replace("\r\n", "\n\n").strip()
    assert_same_rows(
        parse_csv_records(
            spark, reversed_csv, unterminated_csv, None, "", csv_text([])
        ),
        [row.values()] * 2,
    )


def test_schema_drift_is_handled_when_reading_from_table_and_disk(spark, tmp_path):
    columns = list(schemas.LISTING)
    rows = make_edge_case_rows([*columns, "seller"], size=300)
    uppercase_key_rows = [
        {name.upper(): value for name, value in row.items()} | {"NOTE": ""}
        for row in rows
    ]
    csv_texts = [
        csv_text(rows),
        csv_text(rows, [*columns[:3], "seller", *columns[3:]]),
        "\N{BYTE ORDER MARK}"
        + csv_text(
            uppercase_key_rows, ["SELLER", *map(str.upper, reversed(columns)), "NOTE"]
        ),
    ]
    expected = [[row[name] or None for name in columns] for row in rows] * len(
        csv_texts
    )
    assert_same_rows(parse_csv_records(spark, *csv_texts), expected)

    for i, text in enumerate([*csv_texts, "", "a,b\n" + "x," * 30_000]):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    entries_df = read_csv_files(spark, str(tmp_path))
    string_columns = [name for name in columns if schemas.LISTING[name] == "string"]
    rows_with_title = [
        [row[name] or None for name in string_columns] for row in rows if row["title"]
    ] * len(csv_texts)
    assert_same_rows(
        entries_df.filter("NOT is_file").select(*string_columns), rows_with_title
    )
    file_metadata_df = entries_df.filter("is_file").selectExpr(
        "ignored_columns", "lacking IS NULL"
    )
    assert_same_rows(
        file_metadata_df,
        [("", True), ("seller", True), ("SELLER,NOTE", True), ("", False)],
    )


def test_long_field_is_not_truncated(spark):
    title = 'a "long", long\n' * 50_000
    assert parse_csv_records(spark, csv_text([raw(title=title)])).first().title == title


def test_malformed_csv_is_rejected_without_raising(spark):
    malformed_texts = ['<html>\n<p>sorry, "try again', "a,b\n" + "x," * 30_000]
    files_df = make_df(
        spark,
        schemas.STAGING_FILE,
        [
            make_staging_file([], day_num, csv_text=text)
            for day_num, text in enumerate(malformed_texts)
        ],
    )
    assert [row.status for row in validate_deliveries(files_df).collect()] == [
        "refused",
        "refused",
    ]


def test_staging_round_trips_arbitrary_text_as_standard_csv(spark, warehouse):
    rows = make_edge_case_rows(FREE_TEXT_COLUMNS)
    runs = [Run(day(1), "cars")]
    warehouse.staging.write(make_raw_df(spark, rows), runs)
    staged_df = warehouse.staging.read(runs).select(*FREE_TEXT_COLUMNS)
    assert_same_rows(
        staged_df, [[row[name] or None for name in FREE_TEXT_COLUMNS] for row in rows]
    )

    (path,) = Path(warehouse.staging.path).rglob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        written_rows = [
            [record[name] for name in FREE_TEXT_COLUMNS]
            for record in csv.DictReader(file)
        ]
    assert_same_rows(
        written_rows, [[row[name] for name in FREE_TEXT_COLUMNS] for row in rows]
    )


def test_staging_output_is_preserved_when_compression_is_enabled(spark, warehouse):
    config_key = "mapreduce.output.fileoutputformat.compress"
    runs = [Run(day(1), "cars"), Run(day(1), "phones")]
    spark.conf.set(config_key, "true")
    try:
        warehouse.staging.write(make_raw_df(spark, [raw("car")]), runs)
    finally:
        spark.conf.unset(config_key)
    assert not list(Path(warehouse.staging.path).rglob("*.csv"))
    assert [row.listing_id for row in warehouse.staging.read(runs).collect()] == ["car"]


def test_rerun_overwrites_only_its_partition_and_empty_run_writes_header(
    spark, warehouse
):
    cars_run = Run(day(1), "cars")
    phones_run = Run(day(1), "phones")
    warehouse.staging.write(
        make_raw_df(spark, [raw("car"), raw("phone", category="phones")]),
        [cars_run, phones_run],
    )
    warehouse.staging.write(make_raw_df(spark, []), [cars_run])

    assert warehouse.staging.runs() == [cars_run, phones_run]
    assert [
        row.listing_id
        for row in warehouse.staging.read([cars_run, phones_run]).collect()
    ] == ["phone"]
    (path,) = Path(warehouse.staging.path).glob("*/run_category=cars/*.csv")
    assert path.read_text() == ",".join(schemas.LISTING) + "\n"
