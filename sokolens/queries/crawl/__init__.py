"""Queries for planning a crawl and parsing the captured pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sokolens.operators import crawl, payloads
from sokolens.plans.crawl import plan_crawl
from sokolens.sources.inputs import Inputs
from sokolens.sources.warehouse import Warehouse


def page_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages to crawl each day, and report requests for unknown categories."""
    inputs = Inputs(spark, data_dir)
    return plan_crawl(
        inputs.crawl_requests(), inputs.category_registry(), Warehouse.scratch(spark)
    )


def select_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best stored capture of each page."""
    return crawl.select_captures(Inputs(spark, data_dir).page_captures())


def extract_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the embedded JSON state from each capture, where present."""
    return payloads.extract_payloads(Inputs(spark, data_dir).page_captures())


def explode_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each payload into its advert objects, in page order."""
    return payloads.explode_adverts(extract_payloads(spark, data_dir))


def resolve_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each advert's payload references into typed fields."""
    return payloads.resolve_adverts(extract_payloads(spark, data_dir))
