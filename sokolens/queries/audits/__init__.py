"""Audit queries for crawl health and gaps in the tagging and location rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sokolens.analytics import audits
from sokolens.operators.crawl import page_manifest
from sokolens.operators.losses import with_running_total
from sokolens.operators.pages import crawl_runs, store_decoded_pages
from sokolens.plans.crawl import audit_losses
from sokolens.queries.listings import clean_rows, slim_facts
from sokolens.sources.inputs import Inputs
from sokolens.sources.snapshots import list_runs
from sokolens.sources.warehouse import Warehouse


def scrape_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each category's daily volume as missing, low or normal."""
    return audits.scrape_health(
        slim_facts(spark, data_dir), Inputs(spark, data_dir).category_registry()
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned pages with stored captures per day and category."""
    inputs = Inputs(spark, data_dir)
    manifest_df = page_manifest(inputs.crawl_requests(), inputs.category_registry())
    return audits.crawl_coverage(manifest_df, inputs.page_captures())


def shared_url_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing-days missing from the fact table because multiple adverts shared a URL."""
    return audits.shared_url_losses(clean_rows(spark, data_dir))


def tagger_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tag mismatches between the standard and extended make and brand lists."""
    return audits.tagger_disagreements(slim_facts(spark, data_dir))


def unmapped_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that do not map to a known city."""
    return audits.unmapped_locations(Inputs(spark, data_dir).adverts())


def frequent_untagged_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words in titles with no matching make or brand."""
    return audits.frequent_untagged_words(slim_facts(spark, data_dir))


def scrape_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adverts found, dropped and kept per page, and write the dropped adverts and per-run counts."""
    captures_df = Inputs(spark, data_dir).page_captures()
    pages = store_decoded_pages(captures_df)
    runs = list_runs(crawl_runs(captures_df))
    return with_running_total(audit_losses(pages, runs, Warehouse.scratch(spark)))
