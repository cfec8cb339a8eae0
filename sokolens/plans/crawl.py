"""Jobs that run before and after fetching: plan a crawl and convert its captures to staging CSV."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date, datetime, time, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sokolens import rules
from sokolens.functions.times import utc_day
from sokolens.operators import losses
from sokolens.operators.crawl import page_manifest, rejected_requests
from sokolens.operators.deliveries import expected_runs
from sokolens.operators.pages import crawl_runs, page_listings, store_decoded_pages
from sokolens.session import release_materialized, run_concurrently
from sokolens.sources.snapshots import Run, list_runs, with_snapshot
from sokolens.sources.tables import Table
from sokolens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def plan_crawl(
    requests: DataFrame, registry: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """The pages to fetch. Requests for an unknown category are stored for review and logged."""
    n_rejected = warehouse.rejected_requests.overwrite(
        rejected_requests(requests, registry)
    ).count()
    if n_rejected:
        log.warning(
            "%d crawl requests name an unknown category: see %s",
            n_rejected,
            warehouse.rejected_requests.path,
        )
    return page_manifest(requests, registry)


def audit_losses(
    pages: DataFrame,
    runs: Collection[Run],
    warehouse: Warehouse,
    origin: str = rules.SITE_ORIGIN,
) -> DataFrame:
    """Write the runs' dropped adverts and loss counts, and return the counts per page.

    Logs a warning for pages without a payload and for empty runs. `pages` must contain all decoded
    pages of the runs. It is read several times, so it should be materialized.
    """
    snapshots = [run.snapshot for run in runs]

    def overwrite(table: Table, df: DataFrame) -> DataFrame:
        table.replace_where("snapshot", snapshots, with_snapshot(df, *losses.RUN_KEY))
        return table.read(snapshots)

    by_page = losses.page_losses(
        pages,
        overwrite(warehouse.dropped_adverts, losses.dropped_adverts(pages, origin)),
    )
    for run in overwrite(warehouse.scrape_losses, losses.run_losses(by_page)).collect():
        if n_lost := run.unfetched_pages + run.pages_without_payload:
            log.warning(
                "%d of %d pages of %s on %s have no payload",
                n_lost,
                run.pages,
                run.category,
                run.scrape_date,
            )
        if not run.kept_count:
            log.warning(
                "The crawl of %s on %s has no listings and empties its snapshot",
                run.category,
                run.scrape_date,
            )
    return by_page


def scrape_to_staging(
    captures: DataFrame,
    warehouse: Warehouse,
    days: Collection[date] = (),
    categories: Collection[str] = (),
    origin: str = rules.SITE_ORIGIN,
) -> list[Run]:
    """Write the listings of each crawled run to its staging output, audit data loss, and return the runs.

    `days` and `categories` filter the runs to process; the outputs of other runs are left unchanged.
    """
    if days:
        # The timestamp range predicate is pushed down to the scan, where it skips whole files.
        span = datetime.combine(min(days), time.min, timezone.utc), datetime.combine(
            max(days), time.max, timezone.utc
        )
        captures = captures.filter(
            F.col("fetched_at").between(*span) & utc_day("fetched_at").isin(*days)
        )
    if categories:
        captures = captures.filter(F.col("category").isin(*categories))
    runs = list_runs(crawl_runs(captures))
    pages = store_decoded_pages(captures)
    write_staging = partial(warehouse.staging.write, page_listings(pages, origin), runs)
    run_concurrently(
        warehouse.spark,
        (write_staging, partial(audit_losses, pages, runs, warehouse, origin)),
    )
    release_materialized(pages)
    log.info("Wrote %d runs to %s", len(runs), warehouse.staging.path)
    return runs


def restage_history(
    raw: DataFrame, registry: DataFrame, warehouse: Warehouse
) -> list[Run]:
    """Write historical listings as staging CSV, one output per scrape date and registered category."""
    runs = list_runs(
        expected_runs(raw.select(F.col("scrape_date").alias("run_date")), registry)
    )
    warehouse.staging.write(raw.join(registry, "category", "left_semi"), runs)
    return runs
