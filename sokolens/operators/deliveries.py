"""Parse and validate the CSV files that crawlers deliver.

A delivery is the set of files for one run date, category and attempt. It is loaded in full or
not at all.

Files are parsed once, into *entries*: one metadata row per file and one typed row per record with a title.
Metadata rows have `is_file` set; `missing` flags an absent file and `lacking` lists its absent columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sokolens import schemas
from sokolens.functions.csv_layout import (
    FIELD_PATTERN,
    parse_header_layout,
    split_raw_fields,
)
from sokolens.functions.numbers import to_number, sum_or_zero
from sokolens.functions.times import to_day

RUN_KEY = ("run_date", "run_category")
DELIVERY_KEY = (*RUN_KEY, "attempt")

LOADED = "loaded"
SUPERSEDED = "superseded"
REFUSED = "refused"
MISSING = "missing"

# Group 1 captures a whole record and group 2 its first ten fields. At most ten are passed to the CSV
# parser, because it fails the task on a line with too many fields.
_RECORD_PATTERN = rf"(({FIELD_PATTERN}(?:,{FIELD_PATTERN}){{0,{len(schemas.LISTING) - 1}}}+)(?:,{FIELD_PATTERN})*+)(?:\r?\n|\z)"
_STANDARD_HEADER = ",".join(schemas.LISTING)


def _fields(record: Column) -> Column:
    """Parse a record into ten string fields by position.

    The parser treats a line's first and last fields specially, so both ends are padded with an empty field.
    """
    padded_schema = dict.fromkeys(["_start", *schemas.LISTING, "_end"], "string")
    return F.from_csv(
        F.concat(F.lit(","), record, F.lit(",")),
        schemas.ddl(padded_schema),
        schemas.CSV_QUOTING,
    )


def _parse_lines(files_df: DataFrame) -> DataFrame:
    """Explode `csv_text` into one row per line, with its ten fields and a `_layout` for non-standard headers.

    Every file gets one row with `is_file` set: its header row, or a placeholder if it has no header.
    """
    other_cols = [name for name in files_df.columns if name != "csv_text"]
    header = F.regexp_extract("csv_text", r"[^\r\n]+", 0)
    layout_df = files_df.withColumn(
        "_layout",
        F.when(~header.isin(_STANDARD_HEADER, ""), parse_header_layout(header)),
    )
    lines = F.array_remove(
        F.regexp_extract_all(
            "csv_text", F.lit(_RECORD_PATTERN), F.expr("nvl2(_layout, 1, 2)")
        ),
        "",
    )

    def reorder_fields(fields: Column) -> Column:
        return F.array_join(
            F.transform("_layout.places", lambda position: F.get(fields, position - 1)),
            ",",
            "",
        )

    record = F.nvl2(
        "_layout",
        F.transform(F.array(split_raw_fields(F.col("_record"))), reorder_fields)[0],
        "_record",
    )
    return (
        layout_df.select(
            *other_cols,
            "_layout",
            F.isnull("csv_text").alias("missing"),
            F.posexplode_outer(lines),
        )
        .selectExpr(
            *other_cols,
            "_layout",
            "missing",
            "nvl(pos, 0) = 0 AS is_file",
            "if(pos > 0, col, NULL) AS _record",
        )
        # Use a generator so that downstream filters on individual fields don't each reparse the record.
        .select(
            *other_cols,
            "_layout",
            "missing",
            "is_file",
            F.inline_outer(F.array(_fields(record))),
        )
        .drop("_start", "_end")
    )


def read_records(files_df: DataFrame) -> DataFrame:
    """Parse `csv_text` into one row of ten string fields per record. Empty fields become null.

    Columns are matched by header name. Extra columns are ignored, and missing columns are null.
    """
    return (
        _parse_lines(files_df)
        .filter("NOT is_file")
        .drop("_layout", "missing", "is_file")
    )


def _cast_and_validate(records_df: DataFrame) -> DataFrame:
    casts = {
        "price_kes": to_number(F.trim("price_kes")),
        "scrape_date": to_day(F.trim("scrape_date")),
    }
    return records_df.withColumns(casts).withColumn(
        "valid", F.expr("category IS NOT NULL AND scrape_date IS NOT NULL")
    )


def cast_records(records_df: DataFrame) -> DataFrame:
    """Cast price and date leniently and drop untitled records.

    `valid` is false for a record with no category or no parseable date, which invalidates its whole delivery.
    """
    return _cast_and_validate(records_df.filter("title IS NOT NULL"))


def lines_to_entries(lines_df: DataFrame) -> DataFrame:
    """Convert rows with `is_file`, `missing`, `_layout` and ten string fields to entries.

    A file with missing columns yields no records.
    """
    layout_cols = {
        "lacking": F.expr("nullif(array_join(_layout.lacking, ','), '')"),
        "ignored_columns": F.concat_ws(",", "_layout.ignored"),
    }
    usable_df = lines_df.withColumns(layout_cols).filter(
        "is_file OR (title IS NOT NULL AND lacking IS NULL)"
    )
    return _cast_and_validate(usable_df).drop("_layout")


def as_entries(files_df: DataFrame) -> DataFrame:
    """Parse `csv_text` into entries if the column is present. Files read from disk are already entries."""
    return (
        lines_to_entries(_parse_lines(files_df))
        if "csv_text" in files_df.columns
        else files_df
    )


def validate_deliveries(files_df: DataFrame) -> DataFrame:
    """Return one row per delivery with its counts and `status`.

    A delivery is `missing` if none of its files was found, and `refused` if a record is invalid or a file lacks
    a column. Among a run's remaining deliveries, the latest attempt is `loaded` and the rest are `superseded`.
    """
    count_conditions = {
        "files": "is_file",
        "missing_files": "missing",
        "records": "NOT is_file",
        "invalid_records": "NOT is_file AND NOT valid",
        "incomplete_files": "lacking IS NOT NULL",
    }
    count_exprs = (
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in count_conditions.items()
    )
    counts_df = as_entries(files_df).groupBy(*DELIVERY_KEY).agg(*count_exprs)
    error_status = F.when(F.expr("missing_files = files"), MISSING)
    error_status = error_status.when(
        F.expr("invalid_records + incomplete_files > 0"), REFUSED
    )
    latest_valid_attempt = F.max(F.when(error_status.isNull(), F.col("attempt"))).over(
        Window.partitionBy(*RUN_KEY)
    )
    status = error_status.when(
        F.col("attempt") == latest_valid_attempt, LOADED
    ).otherwise(SUPERSEDED)
    return counts_df.withColumn("status", status).select(*schemas.VERDICT)


def loaded_deliveries(verdicts: DataFrame) -> DataFrame:
    """Filter validation results to the deliveries that overwrite a snapshot, at most one per run."""
    return verdicts.filter(F.col("status") == LOADED)


def loaded_records(files_df: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the listings from loaded deliveries, with their run key."""
    loaded_files_df = files_df.join(
        loaded_deliveries(verdicts), list(DELIVERY_KEY), "left_semi"
    )
    return (
        as_entries(loaded_files_df)
        .filter("NOT is_file")
        .select(*RUN_KEY, *schemas.LISTING)
    )


def expected_runs(dates_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Return one run per registered category for each `run_date` in `dates_df`.

    The distinct dates are collected into a single array, which is bounded at one element per calendar day.
    """
    run_dates = dates_df.agg(F.collect_set("run_date")).scalar()
    category_dates_df = registry_df.select(
        F.col("category").alias("run_category"), run_dates.alias("run_dates")
    )
    return category_dates_df.select(
        F.explode("run_dates").alias("run_date"), "run_category"
    )


def load_counts(expected: DataFrame, loaded: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the rows in `stored` for each expected run, and add a `total` row per day.

    A run that isn't in `loaded` is marked `skipped` with a count of 0, even if older rows remain.
    """
    counts_df = stored.groupBy(
        F.col("scrape_date").alias("run_date"), F.col("category").alias("run_category")
    ).count()
    loaded_counts_df = loaded.select(*RUN_KEY, F.lit(False).alias("skipped")).join(
        counts_df, list(RUN_KEY), "left"
    )
    runs_df = expected.join(loaded_counts_df, list(RUN_KEY), "left").fillna(
        {"skipped": True}
    )
    category = F.when(F.grouping("run_category") == 1, "total").otherwise(
        F.col("run_category")
    )
    return (
        runs_df.groupingSets([RUN_KEY, ["run_date"]], *RUN_KEY)
        .agg(
            category.alias("category"),
            sum_or_zero("count").alias("loaded_rows"),
            F.every("skipped").alias("skipped"),
        )
        .drop("run_category")
    )
