"""Base views of the raw listings, shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sokolens.operators import staging
from sokolens.sources.inputs import Inputs


def slim_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the facts without the description column to avoid reading and shuffling it."""
    return staging.build_facts(
        Inputs(spark, data_dir).raw_listings().drop("description_snippet")
    )


def latest_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fact row per URL, without the description and price tier."""
    raw_df = Inputs(spark, data_dir).raw_listings().drop("description_snippet")
    return staging.latest_adverts(staging.clean_listings(raw_df))


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid raw rows, cleaned but not deduplicated."""
    return staging.clean_listings(Inputs(spark, data_dir).raw_listings())
