"""Read folders of delivered CSV files record by record, regardless of file size or column layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sokolens import schemas
from sokolens.functions.csv_layout import parse_header_layout
from sokolens.operators.deliveries import lines_to_entries
from sokolens.session import materialize

# An explicit line separator makes the parser preserve line endings inside quoted fields.
_READ_OPTIONS = {"pathGlobFilter": "*.csv", "lineSep": "\n"}
_DIALECT = schemas.CSV_QUOTING | {
    "header": True,
    "multiLine": True,
    "maxColumns": 1 << 18,
}

_HEADER_COLUMN_PATTERN = (
    rf'(?i)(?:\A\W*|,[ "]*)(?:{"|".join(schemas.LISTING)})[ "]*(?:,|\r?\z)'
)


def _describe_files(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its first line's `_layout`. Lines that name no known column are blanked first."""
    file_columns = [
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        *lines_df.drop("value").columns,
    ]
    header = (
        F.when(F.col("value").rlike(_HEADER_COLUMN_PATTERN), F.col("value"))
        .otherwise("")
        .alias("header")
    )
    first_block_df = lines_df.filter(
        r"_metadata.file_block_start = 0 AND value NOT IN ('', '\r')"
    )
    return (
        first_block_df.select(
            F.struct(*file_columns).alias("file"),
            header,
            F.monotonically_increasing_id().alias("line"),
        )
        .groupBy("file", "header")
        .agg(F.min("line").alias("line"))
        .groupBy("file")
        .agg(F.min_by("header", "line").alias("header"))
        .select(
            "file.*",
            parse_header_layout(F.col("header")).alias("_layout"),
            F.col("header").endswith("\r").alias("_crlf"),
        )
    )


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all `*.csv` files as entries (see `operators.deliveries`), each with its source `path`.

    Partition folders named `<name>=<value>` become extra columns. Empty files are skipped.
    """
    files_df = materialize(
        _describe_files(spark.read.options(**_READ_OPTIONS).text(folder))
    )
    column_count = files_df.agg(
        F.greatest(F.max(F.array_max("_layout.places")), F.lit(1))
    ).first()[0]
    columns = [f"_{index}" for index in range(column_count)]
    parsed_df = spark.read.options(**_READ_OPTIONS, **_DIALECT).csv(
        folder, schemas.ddl(dict.fromkeys(columns, "string"))
    )
    records_df = parsed_df.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.array(*columns).alias("_fields"),
    )

    def extract_field(index: int) -> Column:
        position = F.col("_layout.places")[index]
        text = F.get("_fields", position - 1)
        is_last_crlf_field = F.col("_crlf") & (
            position == F.size("_layout.ignored") + len(schemas.LISTING)
        )
        return F.nullif(
            F.when(is_last_crlf_field, F.regexp_replace(text, r"\r\z", "")).otherwise(
                text
            ),
            F.lit(""),
        )

    fields = {name: extract_field(index) for index, name in enumerate(schemas.LISTING)}
    mapped_df = (
        records_df.join(files_df, "file_id")
        .withColumns(fields | {"is_file": F.lit(False)})
        .drop("_fields")
    )
    lines_df = mapped_df.unionByName(
        files_df.withColumn("is_file", F.lit(True)), allowMissingColumns=True
    )
    return lines_to_entries(lines_df.drop("_crlf").withColumn("missing", F.lit(False)))


def read_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """The entries of `run_date=<day>/run_category=<category>/*.csv`, ready to be loaded as deliveries.

    The folders may all have a further level, `attempt=<number>`.
    """
    entries_df = read_csv_files(spark, folder)
    attempt = (
        F.col("attempt").cast("int") if "attempt" in entries_df.columns else F.lit(1)
    )
    run_columns = {
        "run_date": F.col("run_date").cast("date"),
        "run_category": F.col("run_category").cast("string"),
    }
    return entries_df.withColumns(run_columns | {"attempt": attempt})
