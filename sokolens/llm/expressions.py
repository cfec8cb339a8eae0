"""Building blocks for operators that run entirely as SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `func`. Spark would re-evaluate it at every use inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` so that it is evaluated once. Spark would inline a plain expression into every filter on it."""
    return F.explode(F.array(value))


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal of any size, sent to the JVM in one call and constant-folded before execution.

    Use it after a step with `evaluate_once`. Directly on a local table, Spark evaluates it without constant folding.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_local_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small JVM-local DataFrame via Arrow. Reading one built from a list would start Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "bigint"
    )


def sample_training_rows(labelled_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by hash into a single sorted partition, so that training is reproducible."""
    row_hash = F.xxhash64(*labelled_df.columns)
    return (
        labelled_df.orderBy(row_hash)
        .limit(max_rows)
        .repartition(1)
        .sortWithinPartitions(row_hash)
    )
