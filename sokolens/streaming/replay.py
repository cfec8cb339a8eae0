"""Backfill an incremental job by replaying a stored table in arrival order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sokolens.session import new_work_folder
from sokolens.streaming.batches import read_landing_stream

REPLAY_BATCHES = 3


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split `df` into consecutive batches of roughly equal size by a non-null date or timestamp column."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    arrival_ts = F.col(arrival_col).cast("timestamp")
    cutoffs = (
        df.agg(F.percentile_approx(F.unix_micros(arrival_ts), quantiles)).first()[0]
        if quantiles
        else None
    )
    batches, remaining = [], df
    for cutoff in cutoffs or []:
        within_cutoff = F.col(arrival_col) <= F.timestamp_micros(F.lit(cutoff)).cast(
            df.schema[arrival_col].dataType
        )
        batches.append(remaining.filter(within_cutoff))
        remaining = df.filter(~within_cutoff)
    return [*batches, remaining]


def replay(
    df: DataFrame,
    arrival_col: str,
    start: Callable[[DataFrame], StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Write `df` to a landing directory in batches, running the stream from its checkpoint after each one."""
    spark = df.sparkSession
    landing_dir = new_work_folder(spark)
    for batch in split_by_arrival(df, arrival_col, num_batches):
        batch.write.mode("append").parquet(landing_dir)
        start(
            read_landing_stream(spark, landing_dir, dict(df.dtypes))
        ).awaitTermination()
