"""Data quality checks on the raw table and the built models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sokolens import rules, schemas
from sokolens.operators import checks, marts
from sokolens.operators.staging import LISTING_DAY_KEY
from sokolens.plans.build import build_models
from sokolens.plans.load import load_deliveries
from sokolens.plans.quality import check_staging, quarantine_rejects, run_checks
from sokolens.queries.listings import slim_facts
from sokolens.sources.inputs import Inputs
from sokolens.sources.warehouse import Warehouse


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models, run all 23 checks and return the persisted results."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return run_checks(build_models(inputs.raw_listings(), warehouse), warehouse).results


def check_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fact staleness and failed staging checks per snapshot after loading without a rebuild."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    build_models(inputs.raw_listings(), warehouse)
    load_deliveries(inputs.staging_files(), warehouse, history=inputs.raw_listings())
    return check_staging(warehouse)[1]


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each listing column of the raw table, before cleaning masks them."""
    return checks.check_not_null(
        Inputs(spark, data_dir).raw_listings(), schemas.LISTING
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw categories and conditions that are not among the accepted values."""
    accepted_values = {"category": rules.CATEGORIES, "condition": rules.CONDITIONS}
    return checks.unaccepted_values(
        Inputs(spark, data_dir).raw_listings(), accepted_values
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the candidate keys of the raw table, fact table and make mart for duplicates."""
    raw_df = Inputs(spark, data_dir).raw_listings()
    facts_df = slim_facts(spark, data_dir)
    candidate_keys = [
        (
            raw_df,
            {
                "raw_url_day": LISTING_DAY_KEY,
                "raw_id_run": ["listing_id", "category", "scrape_date"],
            },
        ),
        (facts_df, {"fact_url_day": LISTING_DAY_KEY, "fact_id": ["listing_id"]}),
        (marts.cars_by_make(facts_df), {"make_rank": ["rank"]}),
    ]
    return checks.union_all(
        checks.check_unique(df, keys) for df, keys in candidate_keys
    )


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per day and staging outcome, and quarantine the rejected rows."""
    return quarantine_rejects(
        Inputs(spark, data_dir).raw_listings(), Warehouse.scratch(spark)
    )
