"""Maintain a table with the latest state of every advert by upserting daily facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sokolens import schemas
from sokolens.functions.times import week_start
from sokolens.sources.merge import distinct_values, merge_into, read_merged
from sokolens.sources.tables import Table
from sokolens.sources.url_index import UrlIndex
from sokolens.sources.warehouse import Warehouse

_LATEST_VALUE_COLUMNS = ("listing_id", "title", "category", "location", "price_kes")

# Storing the distinct dates rather than a count keeps the merge idempotent.
_STATE_SCHEMA = {
    name: schemas.LISTING[name] for name in ("listing_url", *_LATEST_VALUE_COLUMNS)
} | {
    "first_price_kes": "double",
    "first_seen": "date",
    "last_seen": "date",
    "days": "array<date>",
    "last_week": "date",
}


def _state_table(warehouse: Warehouse) -> Table:
    """Return the state table, partitioned by week last seen so a daily merge doesn't rewrite expired adverts."""
    return warehouse.table("models/current_listings", _STATE_SCHEMA, "last_week")


def _merge_states(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """Merge to one state per URL. Incoming rows take precedence for the same day, so corrections take effect."""
    states = stored.withColumn("arrival", F.lit(0)).unionByName(
        arriving.withColumn("arrival", F.lit(1))
    )
    latest = F.max_by(
        F.struct(*_LATEST_VALUE_COLUMNS, "last_seen", "last_week"),
        F.struct("last_seen", "arrival"),
    )
    earliest = F.min_by(
        F.struct("first_price_kes", "first_seen"),
        F.struct("first_seen", F.negative("arrival")),
    )
    days = F.sort_array(F.array_distinct(F.flatten(F.collect_list("days"))))
    return (
        states.groupBy(F.xxhash64("listing_url"), "listing_url")
        .agg(latest.alias("latest"), earliest.alias("earliest"), days.alias("days"))
        .select("listing_url", "latest.*", "earliest.*", "days")
    )


def _lookup_and_update_index(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the current `last_week` partition of each URL in `facts`, or null for a new URL.

    The index is updated before the state table and records both the current and the target partition
    of each row, so it remains valid if the job fails between the two writes.
    """
    index = UrlIndex.named(warehouse, "current_weeks", {"weeks": "array<date>"})
    arriving = facts.groupBy("listing_url").agg(
        week_start(F.max("scrape_date")).alias("week")
    )
    index_entries = warehouse.hold("named_weeks", index.look_up(arriving))
    stored = read_merged(
        _state_table(warehouse), distinct_values(index_entries, F.explode("weeks"))
    )
    joined = index_entries.join(
        stored.select("listing_url", "last_week"), "listing_url", "left"
    )
    url_partitions = warehouse.hold("found_weeks", joined)
    index.put(
        url_partitions.selectExpr(
            "listing_url", "array(last_week, greatest(last_week, week)) AS weeks"
        )
    )
    return url_partitions


def merge_current_listings(facts: DataFrame, warehouse: Warehouse) -> None:
    """Upsert complete days of facts into the state table. Days may arrive out of order or more than once."""
    scrape_date = F.col("scrape_date")
    updates = facts.withColumns(
        {
            "first_price_kes": F.col("price_kes"),
            "first_seen": scrape_date,
            "last_seen": scrape_date,
            "days": F.array(scrape_date),
            "last_week": week_start(scrape_date),
        }
    )
    url_partitions = _lookup_and_update_index(facts, warehouse)
    urls = url_partitions.select("listing_url")
    weeks = distinct_values(url_partitions, "last_week")
    merge_into(
        _state_table(warehouse),
        updates.select(*_STATE_SCHEMA),
        _merge_states,
        affected_keys=urls,
        among=weeks,
    )


def current_listings(warehouse: Warehouse) -> DataFrame:
    """Return the current state per URL. `active` is derived on read because each new day would change old rows."""
    states = _state_table(warehouse).read()
    latest_day = states.agg(F.max("last_seen")).scalar()
    derived_columns = {
        "days_seen": F.size("days").cast("bigint"),
        "active": F.col("last_seen") == latest_day,
    }
    return states.withColumns(derived_columns).drop("days", "last_week")
