"""Queries that replay a full table through the streaming jobs in arrival order, restarting between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sokolens.sources.inputs import Inputs
from sokolens.sources.warehouse import Warehouse
from sokolens.streaming import (
    capture_health,
    facts,
    loads,
    price_drops,
    refresh,
    sessions,
)
from sokolens.streaming.replay import replay


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job incrementally as captures arrive, and return the daily volume mart."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    captures_df = inputs.page_captures()
    history_df = inputs.raw_listings()
    replay(
        captures_df,
        "landed_at",
        lambda stream: refresh.start_refresh(stream, warehouse, history=history_df),
    )
    return warehouse.mart("mart_category_volume").read()


def stream_staging_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging files as they arrive, and return row counts per raw snapshot."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    files_df = inputs.staging_files()
    history_df = inputs.raw_listings()
    replay(
        files_df,
        "landed_at",
        lambda stream: loads.start_staging_loads(stream, warehouse, history=history_df),
    )
    by_snapshot = warehouse.raw.read().groupBy("scrape_date", "category")
    return by_snapshot.agg(
        F.count("*").alias("row_count"),
        F.count("price_kes").alias("priced_count"),
        F.count_distinct("listing_id").alias("id_count"),
    )


def stream_fact_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of raw rows into the fact table and return the table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        inputs.raw_listings(),
        "loaded_at",
        lambda stream: facts.start_fact_upserts(stream, warehouse),
    )
    return warehouse.facts.read()


def stream_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for price drops of at least 10% that are still valid at the end of the stream."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        inputs.raw_listings(),
        "loaded_at",
        lambda stream: price_drops.start_price_drops(stream, warehouse),
    )
    return price_drops.stored_price_drops(warehouse)


def stream_listing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each advert's history into continuous periods online."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        inputs.raw_listings(),
        "loaded_at",
        lambda stream: sessions.start_sessions(stream, warehouse),
    )
    return sessions.stored_sessions(warehouse)


def stream_capture_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed, blocked and browser fetches per category in ten-minute windows."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        inputs.page_captures(),
        "landed_at",
        lambda stream: capture_health.start_capture_health(stream, warehouse),
    )
    return capture_health.read_capture_health(warehouse)
