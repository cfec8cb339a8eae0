"""Queries that run end-to-end batch jobs against a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sokolens import schemas
from sokolens.plans import build, crawl, current, daily, load, publish
from sokolens.queries.listings import slim_facts
from sokolens.session import materialize
from sokolens.sources.inputs import Inputs
from sokolens.sources.warehouse import Warehouse
from sokolens.streaming.replay import split_by_arrival


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job to add captured pages to the raw history, and return the fact table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    daily.run_from_captures(
        inputs.page_captures(), warehouse, history=inputs.raw_listings()
    )
    return warehouse.facts.read()


def scrape_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listings from every crawl run to staging CSV and read them back."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    runs = crawl.scrape_to_staging(inputs.page_captures(), warehouse)
    return warehouse.staging.read(runs).select(*schemas.LISTING)


def replace_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files, overwriting their snapshots, and return the raw table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load.load_deliveries(
        inputs.staging_files(), warehouse, history=inputs.raw_listings()
    )
    return warehouse.raw.read().select(*schemas.LISTING)


def materialize_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build and return the size of each model."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return build.describe_models(build.build_models(inputs.raw_listings(), warehouse))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load, build and check steps, and summarize loaded rows, fact rows and check results."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    files_df = inputs.staging_files()
    registry_df = inputs.category_registry()
    return daily.run_from_deliveries(
        files_df, registry_df, warehouse, history=inputs.raw_listings()
    ).summary


def export_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table and marts, and return row and null counts per column."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    models = build.build_models(inputs.raw_listings(), warehouse)
    return publish.describe_export(publish.export_models(models, warehouse))


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report datasets from a fresh export and return their row and listing counts."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    export = publish.export_models(
        build.build_models(inputs.raw_listings(), warehouse), warehouse
    )
    return publish.describe_reports(publish.publish_reports(export, warehouse))


def upsert_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert facts into the current listings table in whole-day batches and return each advert's latest state."""
    warehouse = Warehouse.scratch(spark)
    for batch_df in split_by_arrival(
        materialize(slim_facts(spark, data_dir)), "scrape_date"
    ):
        current.merge_current_listings(batch_df, warehouse)
    return current.current_listings(warehouse)
