"""Sessionize listing observations into continuous periods during which each advert is online."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sokolens.functions.text import is_not_blank
from sokolens.functions.times import week_start
from sokolens.sources.merge import finish_last_merge, merge_into
from sokolens.sources.tables import Table
from sokolens.sources.warehouse import Warehouse
from sokolens.streaming.batches import start_foreach_batch

# Observations up to this many days apart share a session, so one missed crawl doesn't end it.
MAX_GAP_DAYS = 2

_SESSION_SCHEMA = {
    "listing_url": "string",
    "first_seen": "date",
    "last_seen": "date",
    "days": "array<date>",
    "row_count": "bigint",
    "last_week": "date",
}


def _sessions_table(warehouse: Warehouse) -> Table:
    return warehouse.table("live/listing_sessions", _SESSION_SCHEMA, "last_week")


def _merge_sessions(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """Merge a URL's sessions that overlap or are within `MAX_GAP_DAYS`. Input has at most two rows per URL and day."""
    url_keys = ["url_hash", "listing_url"]
    url_window = Window.partitionBy(*url_keys).orderBy("first_seen")
    max_previous_end = F.max("last_seen").over(
        url_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        stored.unionByName(arriving)
        .withColumn("url_hash", F.xxhash64("listing_url"))
        .withColumn(
            "after_gap", F.datediff("first_seen", max_previous_end) > MAX_GAP_DAYS
        )
        .withColumn("session", F.count_if("after_gap").over(url_window))
        .groupBy(*url_keys, "session")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("days")))).alias(
                "days"
            ),
            F.sum("row_count").alias("row_count"),
            F.max("last_week").alias("last_week"),
        )
    )


def update_sessions(raw: DataFrame, warehouse: Warehouse, batch_id: str) -> None:
    """Convert raw rows to one-day sessions and merge them in. `batch_id` prevents double counting on replay.

    Weekly partitions whose sessions ended too early to merge with the batch's first day are pruned.
    """
    observations = raw.filter(is_not_blank("listing_url"))
    day = F.col("scrape_date")
    daily_sessions = (
        observations.groupBy("listing_url", day)
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                "first_seen": day,
                "last_seen": day,
                "days": F.array(day),
                "last_week": week_start(day),
            }
        )
        .select(*_SESSION_SCHEMA)
    )
    first_week = observations.agg(week_start(F.min(day) - MAX_GAP_DAYS)).first()[0]
    if first_week is not None:
        table = _sessions_table(warehouse)
        finish_last_merge(table)
        weeks = [week for week in table.partitions() if week >= str(first_week)]
        merge_into(
            table,
            daily_sessions,
            _merge_sessions,
            observations.select("listing_url"),
            batch_id,
            among=weeks,
        )


def start_sessions(
    raw: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Run `update_sessions` on each micro-batch of a stream of raw rows."""
    return start_foreach_batch(raw, warehouse, "sessions", update_sessions, interval)


def stored_sessions(warehouse: Warehouse) -> DataFrame:
    """Return all sessions, including open ones."""
    days_seen = F.size("days").cast("bigint").alias("days_seen")
    return (
        _sessions_table(warehouse)
        .read()
        .select("listing_url", "first_seen", "last_seen", days_seen, "row_count")
    )
