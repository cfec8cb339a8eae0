"""Incrementally load staging files into the raw table as they land."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sokolens import schemas
from sokolens.operators import deliveries
from sokolens.operators.skew import first_per_key
from sokolens.plans import load
from sokolens.session import run_concurrently
from sokolens.sources.files import read_marker, write_marker
from sokolens.sources.merge import merge_into
from sokolens.sources.snapshots import Run, list_runs, with_snapshot
from sokolens.sources.tables import Table
from sokolens.sources.warehouse import Warehouse
from sokolens.streaming.batches import start_foreach_batch


def _deduplicate_files(stored: DataFrame, landed: DataFrame) -> DataFrame:
    return first_per_key(stored.unionByName(landed), ["file_id"], [F.desc("landed_at")])


def _snapshot_backup_table(warehouse: Warehouse) -> Table:
    return warehouse.run_table("state/original_snapshots", schemas.RAW_LISTING)


def _back_up_snapshots(warehouse: Warehouse, runs: list[Run], batch_id: str) -> None:
    """Back up the snapshots that the stream is about to overwrite, so they can be restored on rollback.

    A marker file records which batch made each backup. A replay of that batch skips the backup,
    because the snapshot may already have been overwritten.
    """
    backup_table = _snapshot_backup_table(warehouse)
    marker_paths = {
        run.snapshot: f"{backup_table.path}/_copied_by/{run.snapshot}" for run in runs
    }
    pending_snapshots = [
        snapshot
        for snapshot, path in marker_paths.items()
        if read_marker(warehouse.spark, path) != batch_id
    ]
    if pending_snapshots:
        existing_df = warehouse.raw.read(
            load.snapshot_days(warehouse, pending_snapshots)
        )
        backup_table.replace_where(
            "snapshot",
            pending_snapshots,
            existing_df.filter(F.col("snapshot").isin(pending_snapshots)),
        )
    for snapshot in pending_snapshots:
        write_marker(warehouse.spark, marker_paths[snapshot], batch_id)


def load_landed_files(landed: DataFrame, warehouse: Warehouse, batch_id: str) -> None:
    """Revalidate the runs affected by `landed` using all files received so far, and apply any changes.

    A late-arriving file can invalidate a delivery that was already loaded. Its run then rolls back to
    an earlier attempt, or to the rows it had before the stream first overwrote them.
    """
    landed = with_snapshot(landed)
    affected_snapshots = [run.snapshot for run in list_runs(landed)]
    received_table = warehouse.run_table("state/received_files", schemas.STAGING_FILE)
    merge_into(received_table, landed, _deduplicate_files, batch_id=batch_id)

    # The stream tracks applied verdicts in its own state table, since batch loads also write to the audit table.
    applied_table = warehouse.run_table("state/applied_verdicts", schemas.VERDICT)
    entries_df = warehouse.hold(
        "entries", deliveries.as_entries(received_table.read(affected_snapshots))
    )
    verdicts_df = warehouse.hold("verdicts", deliveries.validate_deliveries(entries_df))
    accepted_df, previously_accepted_df = map(
        deliveries.loaded_deliveries,
        (verdicts_df, applied_table.read(affected_snapshots)),
    )
    to_load_df = accepted_df.join(
        previously_accepted_df, list(schemas.VERDICT), "left_anti"
    )
    list_actions = (
        partial(list_runs, df)
        for df in (to_load_df, accepted_df, previously_accepted_df)
    )
    changed_runs, accepted_runs, previously_accepted_runs = run_concurrently(
        warehouse.spark, list_actions
    )
    rollback_runs = sorted(set(previously_accepted_runs) - set(accepted_runs))

    _back_up_snapshots(
        warehouse, sorted(set(accepted_runs) - set(previously_accepted_runs)), batch_id
    )
    records_df = load.with_loaded_at(
        with_snapshot(deliveries.loaded_records(entries_df, to_load_df))
    ).drop(*deliveries.RUN_KEY)
    restored_df = _snapshot_backup_table(warehouse).read(
        [run.snapshot for run in rollback_runs]
    )
    load.replace_snapshots(
        warehouse, changed_runs + rollback_runs, records_df.unionByName(restored_df)
    )
    load.record_verdicts(verdicts_df, warehouse)
    # Commit the state last: until it is written, a replay detects the same changes and reapplies them.
    applied_table.overwrite_partitions(with_snapshot(verdicts_df))


def start_staging_loads(
    files: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    history: DataFrame | None = None,
) -> StreamingQuery:
    """Run `load_landed_files` on each micro-batch of a stream of staging files. `history` seeds a new raw table."""
    load.start_raw_table(warehouse, history)
    return start_foreach_batch(
        files, warehouse, "staging_loads", load_landed_files, interval
    )
