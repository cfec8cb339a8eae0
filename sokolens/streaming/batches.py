"""Helpers for reading a landing folder as a stream and processing it with `foreachBatch`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sokolens import schemas
from sokolens.sources.warehouse import Warehouse


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: schemas.Schema,
    max_files: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in `folder`, at most `max_files` per micro-batch."""
    reader = spark.readStream.schema(schemas.ddl(schema))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[DataFrame, Warehouse, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call `apply_batch(batch_df, warehouse, batch_id)` for each micro-batch, checkpointing under `name`.

    Batch IDs are stable across replays and unique across all streams.
    """
    spark_context = warehouse.spark.sparkContext

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        apply_batch(
            batch_df,
            warehouse,
            f"{spark_context.getLocalProperty('sql.streaming.queryId')}/{epoch_id}",
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/progress/{name}"
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()
