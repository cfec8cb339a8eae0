"""Queries that train machine learning models on the listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sokolens.learning import catalog, price_effects, price_tiers
from sokolens.plans import scoring
from sokolens.queries.listings import clean_rows, latest_adverts
from sokolens.sources.warehouse import Warehouse


def asking_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a fair asking price for every advert, including those without a price."""
    return scoring.score_prices(clean_rows(spark, data_dir), Warehouse.scratch(spark))


def condition_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each car and phone advert as New or Used from its text."""
    return scoring.score_conditions(
        clean_rows(spark, data_dir), Warehouse.scratch(spark)
    )


def misfiled_advert_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each advert's category from its text."""
    return scoring.score_categories(
        clean_rows(spark, data_dir), Warehouse.scratch(spark)
    )


def sell_through_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each priced advert's probability of being delisted within a week."""
    return scoring.score_sell_through(
        clean_rows(spark, data_dir), Warehouse.scratch(spark)
    )


def car_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the multiplicative effect of each city, make and model year on car prices."""
    return price_effects.car_price_effects(latest_adverts(spark, data_dir))


def learned_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each category's budget, mid and premium price ranges from the data."""
    return price_tiers.learn_price_tiers(latest_adverts(spark, data_dir))


def model_name_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog of car and phone models from titles, with spelling variants and prices."""
    return catalog.model_name_catalog(latest_adverts(spark, data_dir))
