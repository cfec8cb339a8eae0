"""Window, join and aggregation helpers that keep partitions balanced when keys are skewed.

Hot keys are common here: all paid slots share one URL, and one city has most of the listings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SALT_BUCKETS = 16
CROWDED_ROWS = 100
MAX_CROWDED_GROUPS = 10_000


def window_by_key(*keys: str) -> WindowSpec:
    """Return a window partitioned by `keys`.

    Spark sorts on the first eight bytes of the first key and compares whole rows on a tie. That
    prefix is `https://` in every URL, so a hash of the keys is used as the leading partition column.
    """
    return Window.partitionBy(F.xxhash64(*keys), *keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to `order_by`.

    Spark plans this as a window group limit on both sides of the shuffle, so each map task emits at
    most one row per key.
    """
    ranked = df.withColumn(
        "_place", F.row_number().over(window_by_key(*keys).orderBy(*order_by))
    )
    return ranked.filter("_place = 1").drop("_place")


def salted_join(
    df: DataFrame, summary: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join distinct rows to a much smaller table of aggregates, whose size isn't known in advance.

    Rows are salted and the summary is replicated for each salt value. Spark broadcasts the summary only
    if it is small enough, and adaptive query execution splits any partition that is still skewed.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), F.lit(SALT_BUCKETS)))
    replicated = summary.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each distinct row, like a window, without shuffling a hot key to one partition.

    The largest groups are salted and get their values from a partial aggregation, broadcast as at most
    `MAX_CROWDED_GROUPS` rows. The remaining, smaller groups use a regular window. Keys must not be null.
    """
    hot_key_aggregates = (
        df.groupBy(*keys)
        .agg(
            F.count("*").alias("_size"),
            *(expr.alias(f"_{name}") for name, expr in aggregates.items()),
        )
        .filter(F.col("_size") > CROWDED_ROWS)
        .orderBy(F.desc("_size"), *keys)
        .limit(MAX_CROWDED_GROUPS)
    )
    window = window_by_key(*keys, "_salt")
    agg_columns = (
        F.nvl2("_size", f"_{name}", expr.over(window)).alias(name)
        for name, expr in aggregates.items()
    )
    return (
        df.join(F.broadcast(hot_key_aggregates), list(keys), "left")
        .withColumn("_salt", F.when(F.isnotnull("_size"), F.hash(*df.columns)))
        .select(*df.columns, *agg_columns)
    )
