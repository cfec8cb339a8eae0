"""Queries for the staging view, fact table, make and brand tags, and the three marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sokolens.operators import marts, staging, tagging
from sokolens.queries.listings import slim_facts
from sokolens.sources.inputs import Inputs


def stage_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw listings and deduplicate them to one row per URL and day."""
    return staging.stage_listings(Inputs(spark, data_dir).raw_listings())


def fct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: one row per listing and day, with its price tier."""
    return staging.build_facts(Inputs(spark, data_dir).raw_listings())


def tag_car_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each car fact row with a make from the mart's make list."""
    return tagging.tag_car_makes(slim_facts(spark, data_dir))


def tag_car_makes_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each car fact row with a make from the extended list, falling back to the title's first word."""
    return tagging.tag_car_makes(slim_facts(spark, data_dir), extended=True)


def tag_phone_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each phone fact row with a brand from the report's brand list."""
    return tagging.tag_phone_brands(slim_facts(spark, data_dir))


def tag_phone_brands_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each phone fact row with a brand from the extended list."""
    return tagging.tag_phone_brands(slim_facts(spark, data_dir), extended=True)


def mart_cars_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 car makes by listing count, with price statistics."""
    return marts.cars_by_make(slim_facts(spark, data_dir))


def mart_category_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily volume, prices and the new/used mix per category."""
    return marts.category_volume(slim_facts(spark, data_dir))


def mart_price_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize asking prices per category and city."""
    return marts.price_by_location(slim_facts(spark, data_dir))
