"""Monitor a running crawl by counting failed, blocked and browser-rendered fetches in tumbling windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sokolens.functions.times import utc_day
from sokolens.operators.crawl import is_plain_fetch, has_advert_list
from sokolens.sources.merge import merge_into
from sokolens.sources.tables import Table
from sokolens.sources.warehouse import Warehouse
from sokolens.streaming.batches import start_foreach_batch

WINDOW_DURATION = "10 minutes"

_METRICS_SCHEMA = {
    "window_start": "timestamp",
    "category": "string",
    "captures": "bigint",
    "failed": "bigint",
    "blocked": "bigint",
    "rendered": "bigint",
    "alert": "boolean",
    "day": "date",
}


def _metrics_table(warehouse: Warehouse) -> Table:
    return warehouse.table("live/capture_health", _METRICS_SCHEMA, "day")


def _capture_metrics(captures: DataFrame) -> DataFrame:
    """Return one unaggregated metrics row per capture, tagged with its window."""
    is_failed = F.expr("html IS NULL OR html = ''")
    flags = {
        "failed": is_failed,
        "blocked": ~is_failed & ~has_advert_list(),
        "rendered": ~is_plain_fetch(),
    }
    return captures.select(
        F.window("fetched_at", WINDOW_DURATION)["start"].alias("window_start"),
        "category",
        F.lit(1).alias("captures"),
        *(flag.cast("int").alias(name) for name, flag in flags.items()),
        utc_day("fetched_at").alias("day"),
    )


def _merge_metrics(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    return (
        stored.drop("alert")
        .unionByName(arriving)
        .groupBy("window_start", "category", "day")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("captures", "failed", "blocked", "rendered")
            )
        )
        .withColumn("alert", F.expr("2 * (failed + blocked) > captures"))
    )


def update_capture_health(
    captures: DataFrame, warehouse: Warehouse, batch_id: str
) -> None:
    """Merge captures into the window metrics, setting `alert` where over half the fetches failed or were blocked.

    Windows never close, so captures that arrive days late are still counted. `batch_id` prevents
    double counting on replay.
    """
    merge_into(
        _metrics_table(warehouse),
        _capture_metrics(captures),
        _merge_metrics,
        batch_id=batch_id,
    )


def start_capture_health(
    captures: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Run `update_capture_health` on each micro-batch of a stream of captures."""
    return start_foreach_batch(
        captures, warehouse, "capture_health", update_capture_health, interval
    )


def read_capture_health(warehouse: Warehouse) -> DataFrame:
    """Read the current metrics for every window."""
    return _metrics_table(warehouse).read().drop("day")
