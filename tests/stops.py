"""Fault injection helpers for interrupting a job at a given step and checking which files it leaves untouched."""

from __future__ import annotations

from contextlib import contextmanager
from pathlib import Path

import pytest


@contextmanager
def stopped_at(owner: object, step: str, after: bool = False):
    """Inject a failure before `owner.step` runs (or afterwards, if `after` is set) and assert that the block raises it."""
    original = getattr(owner, step)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, step, inject_failure)
        yield


def list_data_files(table, partition_glob: str) -> set[Path]:
    """Return the table's Parquet files in directories matching `partition_glob`, asserting that at least one exists."""
    data_files = set(Path(table.path).glob(f"{partition_glob}/*.parquet"))
    assert data_files
    return data_files


@contextmanager
def unreadable(paths: set[Path]):
    """Temporarily overwrite files with invalid bytes so that any job reading them fails."""
    original_contents = {path: path.read_bytes() for path in paths}
    for path in paths:
        path.write_bytes(b"not to be read")
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)
