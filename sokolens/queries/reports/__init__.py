"""Datasets for the overview, cars and phones report pages, computed directly from the raw listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sokolens.operators import marts, reports
from sokolens.queries.listings import slim_facts


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize listing counts, typical prices and the latest crawl per category."""
    return reports.category_summary(slim_facts(spark, data_dir))


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 30 data points of daily listing volume."""
    # The chart needs only the mart's counts, not its medians.
    counts_df = slim_facts(spark, data_dir).groupBy("category", "scrape_date").count()
    return reports.daily_volume(counts_df.withColumnRenamed("count", "listing_count"))


def total_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage statistics over the full history."""
    return reports.total_stats(slim_facts(spark, data_dir))


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count budget, mid and premium listings per category."""
    return reports.price_tiers(slim_facts(spark, data_dir))


def cars_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for priced car listings."""
    return reports.cars_overview(slim_facts(spark, data_dir))


def cars_price_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a six-bucket histogram of car prices."""
    return reports.cars_price_buckets(slim_facts(spark, data_dir))


def top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 makes with prices in whole shillings."""
    return reports.top_makes(marts.cars_by_make(slim_facts(spark, data_dir)))


def cars_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prices in the ten cities with the most priced car listings."""
    return reports.cars_by_city(marts.price_by_location(slim_facts(spark, data_dir)))


def cars_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count car listings per price tier."""
    return reports.cars_price_tiers(slim_facts(spark, data_dir))


def phones_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for all phone listings."""
    return reports.phones_overview(slim_facts(spark, data_dir))


def brand_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price range of each phone brand."""
    return reports.brand_prices(slim_facts(spark, data_dir))


def condition_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of new and used phones."""
    return reports.condition_breakdown(slim_facts(spark, data_dir))


def phones_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median prices in the ten cities with the most priced phone listings."""
    return reports.phones_by_city(marts.price_by_location(slim_facts(spark, data_dir)))


def phones_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the phone listing count and mean price per price tier."""
    return reports.phones_tiers(slim_facts(spark, data_dir))
