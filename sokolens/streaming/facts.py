"""Streaming upserts of raw rows into the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sokolens.operators.staging import (
    deduplicate_listing_days,
    clean_listings,
    with_price_tier,
)
from sokolens.plans.build import mark_marts_stale
from sokolens.sources.merge import merge_into
from sokolens.sources.warehouse import Warehouse
from sokolens.streaming.batches import start_foreach_batch


def keep_preferred(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """Deduplicate existing and incoming rows using the staging rule, which may keep the existing row."""
    return deduplicate_listing_days(stored.unionByName(arriving))


def upsert_facts(
    raw: DataFrame, warehouse: Warehouse, batch_id: str | None = None
) -> None:
    """Upsert raw rows into the fact table, rewriting only the affected date partitions.

    The marts are marked stale and rebuilt from the facts when they are next checked or exported.
    """
    mark_marts_stale(warehouse)
    merge_into(
        warehouse.facts,
        with_price_tier(clean_listings(raw)),
        keep_preferred,
        batch_id=batch_id,
    )
    warehouse.facts.mark_ready()


def start_fact_upserts(
    raw: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Run `upsert_facts` on each micro-batch of a stream of raw rows."""
    return start_foreach_batch(raw, warehouse, "facts", upsert_facts, interval)
