"""Crash-safe, replay-safe merges of change batches into a partitioned Parquet table.

A merge rewrites partitions from their existing rows, so a crash during the overwrite could lose the
only copy of those rows. The merged rows are therefore staged in a hidden folder first, and the next
merge completes any interrupted commit.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokolens.sources import files
from sokolens.sources.tables import Table


def merge_into(
    table: Table,
    changes_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    affected_keys: DataFrame | None = None,
    batch_id: str | None = None,
    among: Collection[object] | None = None,
    affected: Collection[object] | None = None,
) -> None:
    """Overwrite the affected partitions of `table` with `merge_fn(existing rows, changes_df)`.

    The table must have one partition column. A partition is affected if it receives a change or
    contains a row matching `affected_keys`, and the merged rows must stay within those partitions.
    `among` limits the key lookup to the given partitions; by default all are scanned. The batch is
    skipped if `batch_id` matches the last merge. Callers that know every affected partition can pass
    them as `affected`, so `changes_df` is evaluated only once and need not be materialized first.
    """
    if finish_last_merge(table) == batch_id and batch_id is not None:
        return
    if affected is None:
        affected = _affected_partitions(table, changes_df, affected_keys, among)
    partitions = list(map(str, affected))
    if not partitions:
        return
    _staging_table(table).overwrite(merge_fn(table.read(partitions), changes_df))
    plan = {"batch_id": batch_id or uuid.uuid4().hex, "partitions": partitions}
    files.write_marker(
        table.spark, f"{_staging_table(table).path}/_PLAN", json.dumps(plan)
    )
    finish_last_merge(table)


def _affected_partitions(
    table: Table,
    changes_df: DataFrame,
    affected_keys: DataFrame | None,
    among: Collection[object] | None,
) -> list:
    (partition_column,) = table.partition_by
    affected_df = changes_df.select(partition_column)
    if affected_keys is not None:
        # Shuffle only the key hashes. A collision just causes an unnecessary partition rewrite.
        key_hash = F.xxhash64(*affected_keys.columns).alias("key")
        matched_df = (
            table.read(among)
            .select(key_hash, partition_column)
            .join(affected_keys.select(key_hash).distinct(), "key", "left_semi")
        )
        affected_df = affected_df.union(matched_df.select(partition_column))
    return distinct_values(affected_df, partition_column)


def read_merged(table: Table, partitions: Collection[object]) -> DataFrame:
    """Complete any interrupted merge, then read the given partitions."""
    finish_last_merge(table)
    return table.read(partitions)


def distinct_values(df: DataFrame, column: Column | str) -> list:
    """Collect the distinct non-null values of a partition column, such as a date."""
    return [row[0] for row in df.select(column).distinct().dropna().collect()]


def _staging_table(table: Table) -> Table:
    return Table(table.spark, f"{table.path}/_merge/staged", table.schema)


def finish_last_merge(table: Table) -> str | None:
    """Commit any pending staged rows and return the ID of the last merged batch."""
    commit_marker_path = f"{table.path}/_merge/done"
    committed_batch_id = files.read_marker(table.spark, commit_marker_path) or None
    plan = json.loads(
        files.read_marker(table.spark, f"{_staging_table(table).path}/_PLAN") or "null"
    )
    if plan is None or plan["batch_id"] == committed_batch_id:
        return committed_batch_id
    table.replace_where(
        table.partition_by[0], plan["partitions"], _staging_table(table).read()
    )
    files.write_marker(table.spark, commit_marker_path, plan["batch_id"])
    return plan["batch_id"]
