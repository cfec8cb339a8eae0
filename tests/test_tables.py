"""Tests for partition overwrites and merges."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sokolens.sources.merge import merge_into
from sokolens.sources.tables import Table
from tests.compare import assert_same_rows
from tests.samples import make_df
from tests.stops import list_data_files, stopped_at

COUNTS_SCHEMA = {"name": "string", "seen": "bigint", "part": "string"}


@pytest.fixture
def counts(spark):
    return lambda *rows: make_df(
        spark, COUNTS_SCHEMA, [dict(zip(COUNTS_SCHEMA, row)) for row in rows]
    )


@pytest.fixture
def table(warehouse, counts) -> Table:
    table = warehouse.table("counts", COUNTS_SCHEMA, "part")
    table.overwrite(counts(("x", 1, "a"), ("y", 1, "b"), ("z", 1, "c")))
    return table


def add_up(stored, changes):
    return (
        stored.union(changes)
        .groupBy("name")
        .agg(F.sum("seen").alias("seen"), F.max("part").alias("part"))
    )


def test_missing_or_empty_table_returns_empty_df_with_schema(warehouse, table, counts):
    for empty_df in (
        warehouse.table("absent", COUNTS_SCHEMA, "part").read(),
        table.read([]),
        table.overwrite(counts()),
    ):
        assert (dict(empty_df.dtypes), empty_df.count()) == (COUNTS_SCHEMA, 0)


def test_replace_where_overwrites_or_clears_only_target_partitions(table, counts):
    original_files = list_data_files(table, "part=c")
    table.replace_where("part", ["a", "b"], counts(("w", 2, "a")))
    assert_same_rows(table.read(), [("w", 2, "a"), ("z", 1, "c")])
    assert list_data_files(table, "part=c") == original_files


def test_merge_moves_key_between_partitions_and_is_idempotent(table, counts):
    original_files = list_data_files(table, "part=c")
    changes = counts(("x", 5, "b"))
    for _ in range(2):
        merge_into(table, changes, add_up, changes.select("name"), batch_id="7")
        assert_same_rows(table.read(), [("x", 6, "b"), ("y", 1, "b"), ("z", 1, "c")])
    assert list_data_files(table, "part=c") == original_files


@pytest.mark.parametrize("swapped", [False, True])
def test_interrupted_merge_is_recovered_by_next_merge(table, counts, swapped):
    changes = counts(("x", 5, "a"))
    with stopped_at(Table, "replace_where", after=swapped):
        merge_into(table, changes, add_up, batch_id="7")
    # Truncate the data files to simulate a crash during the partition swap.
    for path in list_data_files(table, "part=a"):
        Path(path).write_bytes(b"")

    merge_into(table, changes, add_up, batch_id="7")
    merge_into(table, changes, add_up, batch_id="8")
    assert_same_rows(table.read(), [("x", 11, "a"), ("y", 1, "b"), ("z", 1, "c")])
