"""Queries for writing, reading and validating staging CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sokolens import schemas
from sokolens.operators import deliveries
from sokolens.plans.crawl import restage_history
from sokolens.plans.load import report_missing_files
from sokolens.session import materialize
from sokolens.sources.inputs import Inputs
from sokolens.sources.warehouse import Warehouse


def write_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw listings to one CSV output per day and registered category, and read them back."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    runs = restage_history(inputs.raw_listings(), inputs.category_registry(), warehouse)
    return warehouse.staging.read(runs).select(*schemas.LISTING)


def read_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every delivered file into string columns, and report missing files."""
    files_df = Inputs(spark, data_dir).staging_files()
    report_missing_files(files_df, Warehouse.scratch(spark))
    return deliveries.read_records(files_df.select("file_id", "csv_text"))


def typed_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that have a title, casting price and date and flagging whether each is valid to load."""
    files_df = Inputs(spark, data_dir).staging_files()
    return deliveries.cast_records(
        deliveries.read_records(files_df.select("file_id", "csv_text"))
    )


def delivery_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load, classifying each delivery as loaded, superseded, rejected or missing."""
    return deliveries.validate_deliveries(Inputs(spark, data_dir).staging_files())


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows loaded each day, per category and in total."""
    inputs = Inputs(spark, data_dir)
    validation_df = materialize(delivery_verdicts(spark, data_dir))
    # A load overwrites the entire snapshot, so the raw history does not affect its row count.
    return deliveries.load_counts(
        expected=deliveries.expected_runs(validation_df, inputs.category_registry()),
        loaded=deliveries.loaded_deliveries(validation_df),
        stored=deliveries.loaded_records(inputs.staging_files(), validation_df),
    )
