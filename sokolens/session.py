"""Spark session setup and helpers for storage shared across executors."""

from __future__ import annotations

import atexit
import contextlib
import functools
import io
import shutil
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from sokolens.sources import files

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A daily run generates several hundred classes, which every micro-batch reuses. The default codegen
    # cache holds 100, and isolated sessions, such as per-stream sessions, can't share cached classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Adaptive query execution (AQE) regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

CONCURRENT_JOBS = 8

_materialized_paths: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def create_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from spark-submit or `settings`."""
    builder = SparkSession.builder.appName("sokolens")
    return builder.config(map=SESSION_SETTINGS | (settings or {})).getOrCreate()


@contextlib.contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings to queries started inside the block, then restore the previous values."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@functools.cache
def _local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="sokolens-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset. It then gets a temporary folder of its own,
    which goes away with the process.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_temp_folder()


def new_work_folder(spark: SparkSession) -> str:
    """Return a unique path on shared storage."""
    return f"{get_checkpoint_folder(spark)}/work-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Compute `rows` once and truncate the lineage, in a way that survives executor loss.

    The result is written as Parquet on shared storage. Unlike a checkpoint, this allows column pruning
    and gives the planner accurate size statistics, so only small results are broadcast. A micro-batch
    can pass another session as `reader`, since its own may have AQE disabled.
    """
    spark = reader or rows.sparkSession
    path = new_work_folder(spark)
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They must not be read again."""
    for df in dfs:
        file_system, hadoop_path = files.resolve_hadoop_path(
            df.sparkSession, _materialized_paths.pop(df)
        )
        file_system.delete(hadoop_path, True)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so Python tasks can import it on executors where it isn't installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    package = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    path = f"{new_work_folder(spark)}/{package.name}-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.full_uri(spark, path))
    _contexts_with_package.add(spark.sparkContext)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small stages don't leave cores idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
