"""Load listings into the raw table as one snapshot per day and category."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sokolens import rules, schemas
from sokolens.operators import deliveries
from sokolens.plans.build import define_staging_view
from sokolens.session import materialize, release_materialized, run_concurrently
from sokolens.sources.snapshots import (
    Run,
    folder_name,
    list_runs,
    snapshot_name,
    with_snapshot,
)
from sokolens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Historical rows with unknown categories share one partition per day, so bad data can't inflate the partition count.
_STRAY_SNAPSHOT_SUFFIX = "stray.categories"


def start_raw_table(warehouse: Warehouse, history: DataFrame | None = None) -> None:
    """Initialise the raw table, seeding it from `history` if given. Does nothing if the table is already ready."""
    if warehouse.raw.is_ready():
        return
    if history is not None:
        suffix = F.when(
            F.col("category").isin(*rules.CATEGORIES), F.col("category")
        ).otherwise(_STRAY_SNAPSHOT_SUFFIX)
        warehouse.raw.overwrite_partitions(
            history.withColumn("snapshot", snapshot_name("scrape_date", suffix))
        )
    warehouse.raw.mark_ready()


def with_loaded_at(listings: DataFrame) -> DataFrame:
    """Add the load timestamp as `loaded_at`."""
    return listings.withColumn("loaded_at", F.current_timestamp())


def _split_stray_snapshots(warehouse: Warehouse, days: Collection[date]) -> None:
    """Move each unknown category in `days` into its own snapshot, so a run can overwrite it independently."""
    shared_snapshots = [Run(day, _STRAY_SNAPSHOT_SUFFIX).snapshot for day in days]
    unknown_rows = warehouse.raw.read(days).filter(
        F.col("snapshot").isin(shared_snapshots)
    )
    if not unknown_rows.isEmpty():
        warehouse.raw.replace_where(
            "snapshot",
            shared_snapshots,
            with_snapshot(unknown_rows, "scrape_date", "category"),
        )


def replace_snapshots(
    warehouse: Warehouse, runs: Collection[Run], listings: DataFrame
) -> None:
    """Overwrite the runs' snapshots with `listings`. A run without rows has its snapshot emptied."""
    unknown_category_days = {
        run.day for run in runs if run.category not in rules.CATEGORIES
    }
    if unknown_category_days:
        _split_stray_snapshots(warehouse, unknown_category_days)
    if runs:
        warehouse.raw.replace_where(
            "snapshot", [run.snapshot for run in runs], listings
        )


def replace_crawled_snapshots(
    warehouse: Warehouse, runs: Collection[Run], listings: DataFrame
) -> dict[str, int]:
    """Replace all raw rows for the runs' days and categories with `listings`, and return row counts per snapshot.

    Also deletes rows for those days and categories that a stale delivery loaded into another run's snapshot.
    """
    replace_snapshots(warehouse, runs, with_loaded_at(listings))
    snapshots = [run.snapshot for run in runs]
    is_replaced = snapshot_name("scrape_date", folder_name("category")).isin(snapshots)
    counts = dict(
        warehouse.raw.read({run.day for run in runs})
        .filter(is_replaced)
        .groupBy("snapshot")
        .count()
        .collect()
    )
    if overlapping := sorted(counts.keys() - snapshots):
        existing = warehouse.raw.read(snapshot_days(warehouse, overlapping)).filter(
            F.col("snapshot").isin(overlapping)
        )
        warehouse.raw.replace_where(
            "snapshot", overlapping, existing.filter(~is_replaced)
        )
    return {snapshot: counts.get(snapshot, 0) for snapshot in snapshots}


def snapshot_days(warehouse: Warehouse, snapshots: Collection[str]) -> set[date]:
    """Return the scrape dates in these snapshots. For a stale delivery, they differ from the run date."""
    partitions = warehouse.raw.partitions_where("snapshot", snapshots)
    return {date.fromisoformat(partition["scrape_date"]) for partition in partitions}


def load_staging_area(
    warehouse: Warehouse, days: Collection[date] = (), history: DataFrame | None = None
) -> None:
    """Load the runs in the warehouse's staging area, optionally filtered to `days`."""
    start_raw_table(warehouse, history)
    runs = [run for run in warehouse.staging.runs() if not days or run.day in days]
    replace_crawled_snapshots(warehouse, runs, warehouse.staging.read(runs))
    define_staging_view(warehouse.raw.read())


def _file_columns(files: DataFrame) -> list[str]:
    return [
        name
        for name in (*schemas.STAGING_FILE, "path")
        if name in files.columns and name != "csv_text"
    ]


def report_missing_files(files: DataFrame, warehouse: Warehouse) -> None:
    """Store and log the staging files that were expected but not found. Accepts files or their parsed entries."""
    missing_files = files.filter(
        "csv_text IS NULL" if "csv_text" in files.columns else "missing"
    )
    if n_missing := warehouse.missing_files.overwrite(
        missing_files.select(_file_columns(files))
    ).count():
        log.warning(
            "%d staging files were not found: see %s",
            n_missing,
            warehouse.missing_files.path,
        )


def report_refused_files(entries: DataFrame, warehouse: Warehouse) -> None:
    """Store and log the files rejected for missing required columns, which are listed in `lacking`."""
    rejected_files = entries.filter("lacking IS NOT NULL").select(
        *_file_columns(entries), "lacking"
    )
    if n_rejected := warehouse.refused_files.overwrite(rejected_files).count():
        log.warning(
            "%d files lack a listing column: see %s",
            n_rejected,
            warehouse.refused_files.path,
        )


def import_records(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store typed records from CSV files in any layout, separately from the snapshots, and report rejected files."""
    entries = materialize(deliveries.as_entries(files))
    report_refused_files(entries, warehouse)
    records = entries.filter("NOT is_file").select(
        "file_id", *schemas.LISTING, "valid", "ignored_columns"
    )
    imported = warehouse.imported_records.overwrite(records)
    release_materialized(entries)
    return imported


def record_verdicts(verdicts: DataFrame, warehouse: Warehouse) -> None:
    """Store each delivery's status and log counts by status, as a warning if any were missing or rejected."""
    warehouse.deliveries.overwrite_partitions(with_snapshot(verdicts))
    counts = dict(verdicts.groupBy("status").count().collect())
    level = (
        logging.WARNING
        if counts.keys() & {deliveries.MISSING, deliveries.REFUSED}
        else logging.INFO
    )
    log.log(
        level, "Deliveries by status: %s; see %s", counts, warehouse.deliveries.path
    )


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: each delivery's status and the days whose raw rows may have changed."""

    verdicts: DataFrame
    days: set[date]


def load_deliveries(
    files: DataFrame, warehouse: Warehouse, history: DataFrame | None = None
) -> LoadResult:
    """Overwrite each run's snapshot with its latest valid delivery. The files are parsed once.

    All deliveries are validated before any is loaded. A missing or rejected file leaves its snapshot
    unchanged, while a header-only file empties it.
    """
    setup_tasks = partial(materialize, deliveries.as_entries(files)), partial(
        start_raw_table, warehouse, history
    )
    entries, _ = run_concurrently(warehouse.spark, setup_tasks)
    verdicts = materialize(deliveries.validate_deliveries(entries))
    runs = list_runs(deliveries.loaded_deliveries(verdicts))
    snapshots = [run.snapshot for run in runs]
    days = {run.day for run in runs} | snapshot_days(warehouse, snapshots)

    def write_snapshots() -> None:
        replace_snapshots(
            warehouse,
            runs,
            with_loaded_at(with_snapshot(deliveries.loaded_records(entries, verdicts))),
        )
        define_staging_view(warehouse.raw.read())

    report_tasks = (
        partial(report, entries, warehouse)
        for report in (report_missing_files, report_refused_files)
    )
    run_concurrently(
        warehouse.spark,
        (write_snapshots, partial(record_verdicts, verdicts, warehouse), *report_tasks),
    )
    release_materialized(entries)
    return LoadResult(verdicts, days | snapshot_days(warehouse, snapshots))
