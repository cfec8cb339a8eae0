"""Run the daily job incrementally as new captures arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sokolens import rules, schemas
from sokolens.operators.crawl import best_capture_per_page
from sokolens.operators.pages import crawl_runs, page_listings, store_decoded_pages
from sokolens.operators.payloads import DECODED_ADVERTS
from sokolens.plans.crawl import audit_losses
from sokolens.plans.daily import apply_crawls
from sokolens.plans.load import start_raw_table
from sokolens.session import run_concurrently
from sokolens.sources.merge import merge_into
from sokolens.sources.snapshots import list_runs, with_snapshot
from sokolens.sources.warehouse import Warehouse
from sokolens.streaming.batches import start_foreach_batch

_DECODED_PAGE_SCHEMA = {
    "scrape_date": "date",
    "category": "string",
    "page_num": "int",
    "preference": "int",
    "fetched_at": "timestamp",
    "capture_id": "bigint",
    "slots": "array<int>",
    "adverts": DECODED_ADVERTS.simpleString(),
    "snapshot": "string",
}


def refresh_from_captures(
    captures: DataFrame,
    warehouse: Warehouse,
    batch_id: str | None = None,
    origin: str = rules.SITE_ORIGIN,
) -> None:
    """Merge new captures into the best-pages table and rebuild the affected crawl runs.

    A batch may contain only part of a crawl, so snapshots are built from the stored pages rather
    than the batch. Pages are stored decoded, so each capture is decoded only once. Failed checks
    are recorded and don't stop the stream.
    """
    runs = list_runs(crawl_runs(captures))
    best_pages = warehouse.table("state/best_pages", _DECODED_PAGE_SCHEMA, "snapshot")
    snapshots = [run.snapshot for run in runs]

    def select_best_captures(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        # Put the incoming pages first in the union so the merge uses their session and its decoding settings.
        return best_capture_per_page(
            with_snapshot(incoming, "scrape_date", "category").unionByName(stored)
        )

    def upsert_pages(decoded: DataFrame) -> DataFrame:
        merge_into(
            best_pages,
            decoded,
            select_best_captures,
            batch_id=batch_id,
            affected=snapshots,
        )
        return best_pages.read(snapshots)

    pages = store_decoded_pages(captures, upsert_pages)
    # Listings bypass the staging CSV here, so convert empty strings to null as the CSV round trip would.
    empty_to_null = {
        name: F.nullif(name, F.lit(""))
        for name, dtype in schemas.LISTING.items()
        if dtype == "string"
    }
    listings = with_snapshot(
        page_listings(pages, origin), "scrape_date", "category"
    ).withColumns(empty_to_null)
    steps = partial(apply_crawls, warehouse, runs, listings), partial(
        audit_losses, pages, runs, warehouse, origin
    )
    run_concurrently(warehouse.spark, steps)


def start_refresh(
    captures: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    history: DataFrame | None = None,
    origin: str = rules.SITE_ORIGIN,
) -> StreamingQuery:
    """Run `refresh_from_captures` on each micro-batch of a stream of captures."""
    start_raw_table(warehouse, history)
    return start_foreach_batch(
        captures,
        warehouse,
        "refresh",
        partial(refresh_from_captures, origin=origin),
        interval,
    )
